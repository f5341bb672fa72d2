"""Test batch job output after an initial run, a rerun and an interruption."""

import os
import re

import pytest
from pyspark.errors import PySparkException

from shrinkfit import cli
from shrinkfit.jobs import ingest, merge, prepare, study
from shrinkfit.jobs.incremental import IncrementalItemModel
from shrinkfit.jobs.results import RESULT_SCHEMA, ResultsTable
from shrinkfit.operators.splits import RatingSets
from shrinkfit.plans import comparison, splitting, upkeep
from shrinkfit.sources import files
from shrinkfit.sources.saved import VersionStore, load_table, save_table
from shrinkfit.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA
from tests.odd_tables import (
    BAD_RATING_LINES,
    COMPLETE_RATINGS,
    FEED,
    GOOD_RATING_LINES,
    RATINGS,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_table_file,
    create_df,
    get_executed_plan,
    to_sorted_rows,
    stop,
)


def write_text_file(path, lines):
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def test_ingest_ratings_loads_or_quarantines_every_line_idempotently(spark, tmp_path):
    source = write_text_file(
        tmp_path / "ratings.dat", [*GOOD_RATING_LINES, *BAD_RATING_LINES]
    )
    for _ in range(2):
        result = ingest.ingest_ratings(spark, source, str(tmp_path / "out"))
        assert_rows(result.accepted, GOOD_RATING_LINES.values())
        assert_rows(
            result.quarantine,
            [("ratings.dat", *entry) for entry in BAD_RATING_LINES.items()],
        )


def test_ingest_movies_keeps_last_duplicate_across_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_text_file(
        tmp_path / "in" / "a.dat",
        ["1::Early::Saga", '2::"Hi" There::Farce', "x::Bad::Saga"] * 50,
    )
    write_text_file(
        tmp_path / "in" / "b.dat", ["1::Later::Saga", "01::Last::Saga::More\r"]
    )
    result = ingest.ingest_movies(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows(
        result.accepted, [(1, "Last", "Saga::More"), (2, '"Hi" There', "Farce")]
    )
    assert_rows(result.quarantine, [("a.dat", "x::Bad::Saga", "item_id")] * 50)


def test_saved_sets_are_reused_only_when_committed(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", stop)
        splitting.reload_saved_sets(spark, odd_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        prepare.load_sets(spark, str(tmp_path))
    first_run_rows = to_sorted_rows(
        splitting.reload_saved_sets(spark, odd_dir, str(tmp_path))
    )
    assert_rows(
        splitting.reload_saved_sets(
            spark, str(tmp_path / "no such folder"), str(tmp_path)
        ),
        first_run_rows,
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*= test",
        get_executed_plan(prepare.load_sets(spark, str(tmp_path))["test"]),
    )


def test_load_sets_rejects_schema_mismatch(spark, tmp_path):
    save_table(spark.range(3), prepare.sets_path(str(tmp_path)))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        prepare.load_sets(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("n_ratings", "complaint"), [(3, "hold 2 rows"), (2, "1 held-out")]
)
def test_validate_sets_rejects_invalid_sets(spark, n_ratings, complaint):
    sets = RatingSets(
        create_df(
            spark,
            [(1, 1, "train"), (1, 2, "test")],
            "user_id BIGINT, item_id BIGINT, split STRING",
        )
    )
    with pytest.raises(ValueError, match=complaint):
        prepare.validate_sets(sets, n_ratings)


def test_results_are_upserted_by_step_and_loaded_in_order(spark, tmp_path, capsys):
    results = ResultsTable(spark, str(tmp_path))
    results.record(
        create_df(spark, [(3, "c", 0.0, 9, 0.9), (2, "b", 0.0, 9, 1.0)], RESULT_SCHEMA)
    )
    results.record(
        create_df(
            spark, [(1, "a", 0.0, 9, 1.1), (2, "b again", 0.0, 9, 0.95)], RESULT_SCHEMA
        )
    )
    assert [row.method for row in results.load().collect()] == ["a", "b again", "c"]
    assert [row.step for row in results.load(first=2).collect()] == [1, 2]
    cli.main(["results", "--output", str(tmp_path), "--first", "1"])
    stdout = capsys.readouterr().out
    assert "1.1" in stdout and "b again" not in stdout


def test_merge_ratings_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    existing_rows = [(1, 1, 3.0, 100), (1, 2, 3.0, 100), (1, 3, 3.0, 100)]
    updates_df = create_df(
        spark,
        [(1, 1, 5.0, 99), (1, 2, 3.5, 100), (2, 1, 1.0, 5), (2, 1, 0.5, 6)],
        RATING_SCHEMA,
    )
    table = merge.current_rating_table(spark, str(tmp_path))
    merge.merge_ratings(table, create_df(spark, existing_rows, RATING_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", stop)
        merge.merge_ratings(table, updates_df)
    assert_rows(table.load(), existing_rows)

    expected = [
        (*existing_rows[0], "kept"),
        (1, 2, 3.5, 100, "updated"),
        (*existing_rows[2], "kept"),
        (2, 1, 0.5, 6, "inserted"),
    ]
    assert_rows(merge.merge_ratings(table, updates_df).report(), expected)
    assert_rows(
        merge.merge_ratings(table, updates_df).report(),
        [(*row[:4], "kept") for row in expected],
    )


@pytest.mark.parametrize("stars", [3.7, 10.0, -1.0])
def test_merge_ratings_rejects_invalid_rating_instead_of_coercing(
    spark, tmp_path, stars
):
    table = merge.current_rating_table(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="not a half-star rating"):
        merge.merge_ratings(table, create_df(spark, [(1, 1, stars, 0)], RATING_SCHEMA))


def test_merge_movies_updates_null_title_to_empty_string(spark, tmp_path):
    table = merge.catalogue_table(spark, str(tmp_path))
    table.upsert(create_df(spark, [(1, None, None)], MOVIE_SCHEMA))
    assert_rows(
        merge.merge_movies(
            table, create_df(spark, [(1, "", "")], MOVIE_SCHEMA)
        ).report(),
        [(1, "", "", "updated")],
    )


def test_merge_catalogue_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = to_sorted_rows(
        upkeep.merge_catalogue(spark, odd_dir, str(tmp_path))
    )
    assert_rows(
        upkeep.merge_catalogue(spark, odd_dir, str(tmp_path)),
        [(*row[:3], "kept") for row in first_run_rows],
    )
    assert load_table(spark, str(tmp_path / "quarantine")).count() == 5


def test_incremental_model_counts_replayed_batch_once(spark, tmp_path):
    model = IncrementalItemModel(spark, str(tmp_path))
    model.add(
        create_df(spark, [(1, 1, 5.0, 0), (1, 2, 1.0, 0)], RATING_SCHEMA), batch=0
    )
    for _ in range(2):
        model.add(create_df(spark, [(2, 1, 3.0, 0)], RATING_SCHEMA), batch=2)
    assert_rows(model.effects(lam=1), [(1, 2, 1, 3.0, 2 / 3), (2, 1, 0, 3.0, -1.0)])
    with pytest.raises(ValueError, match="too late"):
        model.add(create_df(spark, [], RATING_SCHEMA), batch=1)


def test_feed_files_are_processed_once_regardless_of_arrival_time(
    spark, odd_dir, tmp_path
):
    """The second file has an old modification time and rows received before, with and after those of the first."""
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    history_file = append_table_file(data_dir, "ratings", RATINGS)
    append_table_file(data_dir, "rating_feed", FEED[::2])
    upkeep.incremental_item_effects(spark, str(data_dir), output_dir)
    history_file.write_text("no longer readable")
    os.utime(append_table_file(data_dir, "rating_feed", FEED[1::2]), (1, 1))
    for _ in range(2):
        effects_df = upkeep.incremental_item_effects(spark, str(data_dir), output_dir)
        assert_matches_sql(effects_df, odd_dir, upkeep.INCREMENTAL_ITEM_EFFECTS_SQL)


def test_study_saves_all_outputs_and_resumes_without_source_files(
    spark, tmp_path, monkeypatch, capsys
):
    ratings_path = write_text_file(
        tmp_path / "ratings.dat", ["::".join(map(str, row)) for row in COMPLETE_RATINGS]
    )
    movies_path = write_text_file(
        tmp_path / "movies.dat",
        [f"{item}::Film {item}::{'ABCD'[item % 4]}" for item in range(40)],
    )
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "save_comparison", stop)
        patch.setattr(study, "save_report", stop)
        study.run_study(spark, ratings_path, movies_path, output_dir)

    cli.main(["study", "--ratings", "gone", "--movies", "gone", "--output", output_dir])
    assert "Regularized Movie Effect Model" in capsys.readouterr().out
    assert [
        row.step
        for row in ResultsTable(spark, output_dir).load().where("rmse > 0").collect()
    ] == [1, 2, 3, 4, 5, 6]
    assert to_sorted_rows(
        load_table(spark, f"{output_dir}/tuning_curves").groupBy("step").count()
    ) == [(4, 51), (5, 41), (6, 25)]
    report = {
        folder.name: load_table(spark, str(folder))
        for folder in (tmp_path / "out" / "report").iterdir()
    }
    assert len(report) == 10 and {
        "distributions",
        "sparsity",
        "main_genres",
        "genre_trends",
    } <= set(report)
    assert not any(table.isEmpty() for table in report.values())

    requests_path = append_table_file(
        tmp_path, "score_requests", [(1, 20, 1), (2, 777, 1)]
    )
    cli.main(["score", "--output", output_dir, "--requests", str(requests_path)])
    assert_rows(
        load_table(spark, f"{output_dir}/predictions").selectExpr(
            "request_id", "pred > 0"
        ),
        [(1, True), (2, None)],
    )
    cli.main(
        [
            "profile",
            "--output",
            output_dir,
            "--set",
            "test",
            "--only",
            "top_items_by_effect",
        ]
    )
    assert load_table(spark, f"{output_dir}/profiles/test").count() == 10

    results = to_sorted_rows(ResultsTable(spark, output_dir).load())
    assert_rows(
        comparison.run_full_analysis(
            spark, str(tmp_path / "no such folder"), output_dir
        ),
        results,
    )
    assert VersionStore(spark, prepare.sets_path(output_dir)).next_number() == 1


def test_cli_lists_queries_and_saves_results(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "model_leaderboard" in capsys.readouterr().out
    cli.main(["query", "mean_rating", "--data", odd_dir, "--output", str(tmp_path)])
    assert load_table(spark, str(tmp_path / "result")).first().n == len(
        COMPLETE_RATINGS
    )
