import gzip
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from shrinkfit.operators import frames, upsert
from shrinkfit.session import overriding
from shrinkfit.sources import saved, scratch
from shrinkfit.sources.tables import (
    LINE_SCHEMA,
    RATING_SCHEMA,
    as_ratings,
    read_rating_history,
)
from shrinkfit.sources.text import read_lines, write_lines
from tests.support import assert_rows, create_df, get_executed_plan, to_sorted_rows

SCHEMA = "key STRING, n BIGINT"


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = saved.SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert not table.exists() and table.load().isEmpty()
    table.replace(create_df(spark, [("old", 1)], SCHEMA))
    with pytest.raises(InterruptedError), table.versions.publish() as version_dir:
        create_df(spark, [("half", 2)], SCHEMA).write.parquet(version_dir)
        raise InterruptedError
    assert to_sorted_rows(table.load()) == [("old", 1)]
    table.replace(create_df(spark, [("new", 3)], SCHEMA))
    assert to_sorted_rows(saved.load_table(spark, str(tmp_path))) == [("new", 3)]


def test_save_table_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    saved.save_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_log_append_is_idempotent_per_batch(spark, tmp_path):
    log = saved.LogTable(spark, str(tmp_path), SCHEMA)
    for batch in (0, 1, 1):
        log.append(create_df(spark, [("same", batch)], SCHEMA), batch)
    assert to_sorted_rows(log.load()) == [("same", 0), ("same", 1)]


def test_log_compacts_small_parts_and_finds_versions_across_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved, "MAX_SMALL_PARTS", 3)
    monkeypatch.setattr(saved, "SHELF_VERSIONS", 4)
    log = saved.LogTable(spark, str(tmp_path), SCHEMA)
    batches = [0, 1, 2, 3, 3, 4, 13, 14]
    for batch in batches:
        log.append(create_df(spark, [("row", batch)], SCHEMA), batch)
        assert len(log.versions.note()) <= 3
    assert_rows(log.load(), {("row", batch) for batch in batches})
    assert [log.versions.latest(before).number for before in (None, 14, 13, 4)] == [
        14,
        13,
        4,
        3,
    ]


def test_totals_are_correct_after_replays_compaction_and_bucket_growth(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "BUCKET_ROWS", 2)
    monkeypatch.setattr(upsert, "MAX_GROWTH", 2)
    table = upsert.KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch in (0, 0, 1, 2, 2, 3, 4):
        table.accumulate(
            create_df(spark, [(None, 1), (f"only {batch}", 1)], SCHEMA),
            batch,
            n="sum(n)",
        )
    assert [len(table.versions.note(before)) for before in (1, None)] == [1, 3]
    assert_rows(
        table.load(), [(None, 5), *((f"only {batch}", 1) for batch in range(5))]
    )
    assert_rows(table.load(before=1), [(None, 1), ("only 0", 1)])


def test_small_batches_have_bounded_io_on_large_table(
    spark, event_log, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "BUCKET_ROWS", 1_000)
    monkeypatch.setattr(frames, "SMALL_INPUT_BYTES", 16_000)
    table = upsert.KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        spark.range(30_000).selectExpr("string(id) AS key", "0L AS n"), batch=0
    )
    for batch in range(1, 31):
        with event_log.measured(spark) as metrics:
            table.accumulate(
                create_df(spark, [(str(batch % 6), 1)], SCHEMA), batch, n="sum(n)"
            )
        assert (
            0 < metrics["input.recordsRead"] < 1_500
            and metrics["output.recordsWritten"] < 7
        )
    assert_rows(table.load().groupBy("n").count(), [(0, 29_994), (5, 6)])


def test_text_round_trip_preserves_content_and_order(spark, tmp_path):
    lines = [
        "\ufeffmarked",
        "",
        "windows\r",
        '"quoted"',
        *(f"line {number}" for number in range(500)),
    ]
    write_lines(
        create_df(spark, list(enumerate(lines))[::-1], LINE_SCHEMA),
        str(tmp_path / "text"),
        keep_order=True,
    )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines_df = read_lines(small_partition_session, str(tmp_path / "text"))
    assert [row.line for row in lines_df.orderBy("line_no").collect()] == lines


def test_read_lines_supports_gzip(spark, tmp_path):
    (tmp_path / "lines.dat.gz").write_bytes(gzip.compress("café\n".encode()))
    assert to_sorted_rows(read_lines(spark, str(tmp_path)).drop("line_no")) == [
        ("lines.dat.gz", "café")
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", f"{tmp_path}/")
    assert scratch.get_scratch_root(session) == scratch.get_scratch_root(session)
    scratch.checkpoint(scratch.materialize(session.range(3)))
    assert sorted(folder.name.partition("-")[0] for folder in tmp_path.glob("*/*")) == [
        "rdd",
        "table",
    ]


def test_config_is_restored_after_last_overlapping_override_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with overriding(spark, {config_key: "7"}):
            stack.enter_context(overriding(spark, {config_key: "7"}))
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key, None) is None


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_as_ratings_maps_columns_to_rating_schema(spark):
    reviews_df = spark.sql(
        "VALUES (timestamp_seconds(60), '7', 8, 4), (NULL, '7', 9, 4) AS t(sent, who, what, score)"
    )
    ratings_df = as_ratings(
        reviews_df, user="who", item="what", rating="score", time="sent"
    )
    assert ratings_df.dtypes == create_df(spark, [], RATING_SCHEMA).dtypes
    assert to_sorted_rows(ratings_df) == [(7, 8, 4.0, 60)]


def test_rating_history_pushes_down_not_null_filters(spark, odd_dir):
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)"
        in get_executed_plan(read_rating_history(spark, odd_dir))
    )
