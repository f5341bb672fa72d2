import pytest

from shrinkfit.llm.stages import table_fingerprint, run_stages
from tests.support import to_sorted_rows, stop


def doubled(rows):
    return rows.selectExpr("2 * id AS id")


def failing_midway(rows):
    return rows.selectExpr("if(id > 4, raise_error('made-up failure'), id) AS id")


def list_stage_outputs(checkpoint_dir):
    return sorted(path.name.partition("-")[0] for path in checkpoint_dir.glob("*-*"))


def test_rerun_resumes_from_last_checkpoint_and_cleans_up_its_intermediates(
    spark, tmp_path
):
    def run(**stages):
        return to_sorted_rows(
            run_stages(spark.range(3), stages, str(tmp_path), "same input")
        )

    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(Exception, match="made-up failure"):
        run(a=doubled, b=doubled, c=failing_midway, d=doubled)
    assert list_stage_outputs(tmp_path) == ["b"]
    assert (
        run(a=stop, b=stop, c=doubled, d=doubled)
        == run(a=stop, b=stop, c=stop, d=stop)
        == [(0,), (16,), (32,)]
    )
    assert (
        list_stage_outputs(tmp_path) == ["b", "d"] and (tmp_path / "notes.txt").exists()
    )


def test_changed_input_or_stages_invalidate_checkpoints(spark, tmp_path):
    assert (
        run_stages(spark.range(0), {"a": doubled}, str(tmp_path), "first").count() == 0
    )
    assert run_stages(spark.range(0), {"a": stop}, str(tmp_path), "first").columns == [
        "id"
    ]
    assert (
        run_stages(spark.range(2), {"a": doubled}, str(tmp_path), "second").count() == 2
    )
    assert (
        run_stages(spark.range(3), {"b": doubled}, str(tmp_path), "second").count() == 3
    )


def test_fingerprint_changes_when_table_files_change(spark, tmp_path):
    fingerprints = []
    for name, content in [("a", "1"), ("b", "1"), ("b", "22")]:
        (tmp_path / name).write_text(content)
        fingerprints.append(table_fingerprint(spark, str(tmp_path)))
    assert (
        len(set(fingerprints)) == 3
        and table_fingerprint(spark, str(tmp_path)) == fingerprints[-1]
    )
