from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shrinkfit.llm.workspace import keep
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    replace_random_words,
)
from tests.support import arrow_table, create_df, to_sorted_rows, stop

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

PASSAGE = generate_text("passage", 60)
CLEAN_TEXTS = {n: generate_text(n, 120) for n in range(60)}
# Synthetic defects: low-quality texts, an unknown script, an exact duplicate, a near-duplicate, and a passage shared by two documents.
INJECTED_TEXTS = {
    **{n: "!! ".join(generate_text(n, 120).upper().split()) for n in range(60, 70)},
    70: "漢字 " * 2,
    71: CLEAN_TEXTS[1],
    72: replace_random_words(CLEAN_TEXTS[2], 1, 0),
    73: f"{generate_text(73, 80)} 1 {PASSAGE}",
    74: f"{generate_text(74, 80)} 2 {PASSAGE}",
}


def to_document_rows(rows):
    return [
        (doc_id, text, None if doc_id == 70 else "aa", None, text and len(text) or 0)
        for doc_id, text in rows
    ]


def write_corpus(corpus_dir, rows):
    pq.write_table(
        arrow_table(to_document_rows(rows), DOCUMENT_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 70, 2)]
    pq.write_table(
        arrow_table(labels, "doc_id BIGINT, quality INT"), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_resumed_run_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(tmp_path, (CLEAN_TEXTS | INJECTED_TEXTS).items())
    work_dir = tmp_path / "work"
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, lambda *_, **__: stop()) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, str(work_dir))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(work_dir))
    text_by_doc = defaultdict(str)
    tokens_per_bin = Counter()
    for row in packed_df.orderBy("piece").collect():
        assert row.lang_pred == "aa"
        text_by_doc[row.doc_id] += row.text
        tokens_per_bin[row.bin_id] += len(row.token_ids) // 4
    assert text_by_doc == CLEAN_TEXTS | {
        73: INJECTED_TEXTS[73],
        74: f"{generate_text(74, 80)} 2",
    }
    assert 1900 < max(tokens_per_bin.values()) <= 2048


def test_quality_filter_selects_labelled_edge_case_rows_by_text(spark, tmp_path):
    low_quality_rows = [(60, INJECTED_TEXTS[60]), (None, INJECTED_TEXTS[61])]
    docs = create_df(
        spark,
        to_document_rows(
            [
                *(CLEAN_TEXTS | INJECTED_TEXTS).items(),
                *EDGE_CASE_ROWS,
                (2, CLEAN_TEXTS[2]),
                *low_quality_rows,
            ]
        ),
        DOCUMENT_SCHEMA,
    )
    selected_df = corpus_pipeline.select_quality(
        spark, docs, write_corpus(tmp_path, [])
    )
    row_counts = Counter(to_sorted_rows(selected_df.select("doc_id", "text")))
    assert (
        row_counts[2, CLEAN_TEXTS[2]] == row_counts[EDGE_CASE_ROWS[7]] == 2
        and row_counts[EDGE_CASE_ROWS[11]] == 1
    )
    assert not any(row_counts[row] for row in low_quality_rows)


def test_predicted_language_overwrites_wrong_or_missing_label(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang, None, 0)
        for n, lang in enumerate(["aa", "cc"] * 10)
    ]
    rows += [
        (-1, generate_text(-1, 80, "cc"), "aa", None, 0),
        (-2, generate_text(-2, 80), None, None, 0),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_df(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert to_sorted_rows(filtered_df.select("doc_id", "lang"))[:4] == [
        (-2, "aa"),
        (-1, "cc"),
        (0, "aa"),
        (1, "cc"),
    ]


def test_sequence_fill_rate_stays_high_with_skewed_source(spark):
    rows = [
        (
            n,
            generate_text(n, 10 + n * n % 200),
            "aa",
            "large" if n % 5 else f"small {n % 7}",
            0,
        )
        for n in range(2000)
    ]
    packed_df = corpus_pipeline.pack_sequences(
        spark, create_df(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert (
        packed_df.selectExpr("sum(n_tokens) / count(DISTINCT bin_id) / 2048").first()[0]
        > 0.95
    )


def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [])
    conflicting_columns = ["selected", "score", "kept", "block", "document", "`a.b`"]
    docs = create_df(
        spark, to_document_rows(EDGE_CASE_ROWS), DOCUMENT_SCHEMA
    ).selectExpr("*", *(f"'x' AS {name}" for name in conflicting_columns))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    row_counts = []
    for _, stage in filter_stages:
        filtered_df = keep(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes and filtered_df.select(
            conflicting_columns
        ).distinct().collect() == [("x",) * 6]
        row_counts.append(filtered_df.count())
    # Four rows contain no letters, and one row is duplicated.
    assert row_counts == [14, 10, 13, 13]
    assert packing_stage(spark, docs, corpus_dir).where("piece = 0").count() == 14


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0


def test_stage_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    session = spark.newSession()
    columns = "id AS doc_id", "repeat('word ', 20000) AS text", "string(NULL) AS lang"
    filtered_df = corpus_pipeline.keep_known_languages(
        session, session.range(0, 100, 1, 1).selectExpr(*columns), ""
    )
    n_rows, n_bytes = zip(
        *filtered_df.mapInArrow(
            get_batch_sizes, "n_rows BIGINT, n_bytes BIGINT"
        ).collect()
    )
    assert sum(n_rows) == 100 and max(n_bytes) < 3 * 2**20


@pytest.mark.parametrize("own_bound", [None, "5m"])
def test_run_preserves_session_arrow_batch_size(
    spark, tmp_path, monkeypatch, own_bound
):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if own_bound:
        session.conf.set(conf_key, own_bound)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:2])
    corpus_pipeline.run(session, write_corpus(tmp_path, []))
    assert session.conf.get(conf_key, None) == own_bound


def test_sequences_are_independent_of_arrow_batch_size(spark):
    def pack_with_batch_size(max_batch_bytes):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_batch_bytes)
        docs = create_df(
            session,
            to_document_rows(
                [*CLEAN_TEXTS.items(), (98, None), (99, generate_text(99, 5000))]
            ),
            DOCUMENT_SCHEMA,
        )
        return to_sorted_rows(
            corpus_pipeline.pack_sequences(session, docs.coalesce(1), "")
        )

    assert pack_with_batch_size("1k") == pack_with_batch_size("64m")
