"""Queries that run the operators with production settings on Parquet tables, some with DuckDB SQL equivalents."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from shrinkfit.llm.bpe import ByteLevelBpe
from shrinkfit.llm.chat import format_conversations
from shrinkfit.llm.collocations import find_collocations, rank_collocations
from shrinkfit.llm.decontamination import BenchmarkIndex
from shrinkfit.llm.fingerprints import fingerprint
from shrinkfit.llm.importance import importance_resample
from shrinkfit.llm.infilling import fill_in_middle, restore_original_text
from shrinkfit.llm.language_id import LanguageProfiles
from shrinkfit.llm.language_model import NgramModel
from shrinkfit.llm.minhash import SimilarityConfig
from shrinkfit.llm.multi_index import MultiIndex
from shrinkfit.llm.near_duplicates import near_duplicates
from shrinkfit.llm.packing import pack
from shrinkfit.llm.repeats import find_repeats
from shrinkfit.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the held-out fold, based on the CRC-32 of its id. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteLevelBpe:
    """Load the tokenizer from the rank file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteLevelBpe.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under Bloom filter and exact unigram models trained on a 90% split."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(0, 10).alias("held_out")
    )
    model = NgramModel.train(docs.where("NOT held_out"))
    train_tokens = lit(model.corpus.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs, with_base=True).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quartile digest, to be stored for comparison with later crawls."""
    return fingerprint(read(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% similarity of three-word shingles, and flag the first document of each group."""
    return near_duplicates(
        read(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled good, and flag the ones selected by importance resampling."""
    sampled = importance_resample(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return sampled.select("doc_id", "log_weight", "sample_key", "selected")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into pieces and return each piece with its position in a training sequence."""
    return pack(read(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each vector whose id is divisible by 50, excluding the vector itself."""
    vectors = read(spark, data_dir, "embeddings")
    return MultiIndex.build(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using profiles trained on a 75% split."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(2, 4).alias("held_out")
    )
    profiles = LanguageProfiles.train(docs.where("NOT held_out"))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's passages of 100+ bytes that occur earlier in the corpus, and hash the remaining text."""
    repeats = find_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=100
    )
    return repeats.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training text and loss mask of completed conversations, with one full message per distinct row."""
    turns = read(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return format_conversations(
        turns.selectExpr(
            "*", "xxhash64(role, text) AS message_id", "0 AS seq", "'message' AS kind"
        )
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    bpe = load_tokenizer(tokenizer_dir)
    encoded = bpe.encode(
        read(spark, data_dir, "documents").select("doc_id", "text"), as_bytes=True
    )
    return bpe.decode(encoded.drop("text")).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points and the digests of its output and restored text."""
    return fill_in_middle(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_original_text(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


INFILLED_DOCUMENTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[ \t-\r]*[^ \t-\r]+|[ \t-\r]+') AS units, len(units) AS n,
        [CAST('0x' || substr(sha256(concat('42:', doc_id)), digit, 8) AS BIGINT) FOR digit IN [1, 9, 17, 25]] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn),
parts AS (
    SELECT *, concat(array_to_string(units[1:low], '')) AS prefix,
        concat(array_to_string(units[low + 1:high], '')) AS middle,
        concat(array_to_string(units[high + 1:], '')) AS suffix
    FROM cut)
SELECT doc_id, n, form, IF(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    IF(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle) ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM parts"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a ten-word benchmark window, and hash the ids of the matched items."""
    index = BenchmarkIndex.build(read(spark, data_dir, "benchmark"), window_words=10)
    return index.find(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0),
places AS (
    SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
        AS onward
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
passages AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS taken FROM places),
hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS names
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM passages JOIN windows ON passage = onward[1:taken])
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(names), 0) AS n_items,
    sha256(concat(array_to_string(names, ','))) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    collocations = find_collocations(
        read(spark, data_dir, "documents"), min_count=100, max_words=5
    )
    return rank_collocations(collocations.drop("cut"), per_language=2000)


TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(string_split_regex({_LOWERCASE_TEXT_SQL}, '[.,;:!?\n-\r]')), '[^ \t]+') AS words
    FROM documents),
sizes AS (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang),
places AS (
    SELECT lang, list(word) OVER (PARTITION BY piece ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS onward
    FROM (SELECT lang, piece, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, row_number() OVER () AS piece FROM pieces))),
runs AS (SELECT lang, unnest([onward[1:width] FOR width IN range(1, len(onward) + 1)]) AS words FROM places),
counts AS MATERIALIZED (SELECT lang, words, count(*) AS a FROM runs GROUP BY ALL HAVING a >= 100),
nested AS (
    SELECT lang, a, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
    FROM (SELECT *, unnest(range(2, len(words))) AS width FROM counts)),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN nested USING (lang, words, a)),
weakest AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, cuts.a, head.a AS l, tail.a AS r, n,
        CAST(1000 * CAST(cuts.a AS HUGEINT) * n // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
    FROM cuts JOIN sizes USING (lang)
    LEFT JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[1:k]
    LEFT JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM weakest QUALIFY rank <= 2000"""
