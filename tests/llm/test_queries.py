"""Test every query on empty tables and on tables with nulls, duplicate rows and conflicting column names."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shrinkfit.llm import queries
from shrinkfit.llm.sieve import split_by_bloom_filter
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS
from tests.support import arrow_table, assert_matches_sql

# Each query's expected output schema and its row count on the edge-case tables.
EXPECTED_RESULTS = {
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double,perplexity:double",
        len(EDGE_CASE_ROWS),
    ),
    queries.document_fingerprints: (
        "doc_id:bigint,fingerprint:string",
        len(EDGE_CASE_ROWS),
    ),
    queries.near_duplicate_groups: (
        "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
        len(EDGE_CASE_ROWS),
    ),
    queries.quality_sample: (
        "doc_id:bigint,log_weight:double,sample_key:double,selected:boolean",
        len(EDGE_CASE_ROWS),
    ),
    queries.packed_sequences: (
        "bin_id:bigint,offset:int,doc_id:bigint,piece:int,n_tokens:int,source:string,cluster:bigint,text:string",
        len(EDGE_CASE_ROWS) + 60_000 // 2048,
    ),
    queries.nearest_neighbours: (
        "query_id:bigint,rank:int,vec_id:bigint,score:double",
        1,
    ),
    queries.predicted_languages: (
        "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
        len(EDGE_CASE_ROWS),
    ),
    queries.repeated_passages: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
        len(EDGE_CASE_ROWS),
    ),
    queries.token_round_trip: (
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
        len(EDGE_CASE_ROWS),
    ),
    queries.infilled_documents: (
        "doc_id:bigint,n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,"
        "output_sha256:string,restored_sha256:string",
        len(EDGE_CASE_ROWS),
    ),
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean",
        len(EDGE_CASE_ROWS),
    ),
    queries.top_collocations: (
        "lang:string,rank:bigint,phrase:string,a:bigint,l:bigint,r:bigint,n:bigint,score:bigint",
        0,
    ),
}
WITH_SQL = {
    queries.infilled_documents: queries.INFILLED_DOCUMENTS_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.top_collocations: queries.TOP_COLLOCATIONS_SQL,
}
TABLES = {
    "documents": (
        [
            (*row, ("aa", None)[n % 2], None, None)
            for n, row in enumerate(EDGE_CASE_ROWS)
        ],
        DOCUMENT_SCHEMA,
    ),
    "labels": (
        [(905, 1), (905, 1), (906, 0), (907, None), (None, 0)],
        "doc_id BIGINT, quality INT",
    ),
    "benchmark": (
        [(1, "one"), (1, "one"), (None, "école"), (2, None)],
        "item_id BIGINT, text STRING",
    ),
    "embeddings": (
        [(0, [1.0]), (1, [2.0]), (1, [2.0]), (50, None)],
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
    ),
}
INTERNAL_COLUMN_NAMES = "block shard checksum version digest signature good is_target token_ids decoded removed cell slab count"


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize("empty", [False, True], ids=["odd", "empty"])
def test_queries_return_expected_schema_and_row_count(spark, tmp_path, empty):
    output_columns = {
        column.split(":")[0]
        for schema, _ in EXPECTED_RESULTS.values()
        for column in schema.split(",")
    }
    for name, (rows, schema) in TABLES.items():
        df = spark.createDataFrame([] if empty else rows, schema)
        conflicting_columns = {
            column: lit("clash")
            for column in {*output_columns, *INTERNAL_COLUMN_NAMES.split()}
            - set(df.columns)
        }
        df.withColumns(conflicting_columns).write.parquet(f"{tmp_path}/{name}.parquet")

    for query, (schema, n_rows) in EXPECTED_RESULTS.items():
        result = query(spark, str(tmp_path))
        assert (result.schema.simpleString(), len(result.collect())) == (
            f"struct<{schema}>",
            0 if empty else n_rows,
        )


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql_on_sample_tables(spark, data_dir, query):
    larger_data_dir = str(Path(data_dir).with_name("sf0.01"))
    assert_matches_sql(query(spark, larger_data_dir), larger_data_dir, WITH_SQL[query])


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql_on_edge_case_tables(spark, tmp_path, query):
    for name in ("documents", "benchmark"):
        rows, schema = TABLES[name]
        duplicate_rows = (
            [(7, "One b ÉCOLE école. One b\nb école", None, None, None)] * 100
            if name == "documents"
            else []
        )
        pq.write_table(
            arrow_table(rows + duplicate_rows, schema), tmp_path / f"{name}.parquet"
        )
    assert_matches_sql(query(spark, str(tmp_path)), str(tmp_path), WITH_SQL[query])


def test_completed_conversations_are_rendered_as_transcripts(spark, tmp_path):
    # Synthetic out-of-order turns, including one duplicate.
    turns = [
        *[(1, 1, "assistant", "b", "clash")] * 2,
        (1, 0, "user", "a", "clash"),
        (2, None, None, None, "clash"),
    ]
    schema = "conv_id BIGINT, turn INT, role STRING, text STRING, kind STRING"
    pq.write_table(arrow_table(turns, schema), tmp_path / "conversations.parquet")
    assert sorted(
        queries.chat_transcripts(spark, str(tmp_path))
        .drop("first_message_id")
        .collect()
    ) == [
        (1, 0, 2, "### user:\na</turn>\n### assistant:\nb</turn>\n", [(34, 35)], 0),
        (2, None, 1, "### :\n</turn>\n", [], None),
    ]


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr("shrinkfit.llm.sieve.SIEVE_WORDS", 4)
    candidate_ids, rejected_ids = (
        {row.id for row in df.collect()}
        for df in split_by_bloom_filter(spark.range(1000), spark.range(100), "id")
    )
    assert (
        set(range(100)) < candidate_ids
        and rejected_ids == set(range(1000)) - candidate_ids
        and len(rejected_ids) > 400
    )
