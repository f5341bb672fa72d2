"""Collocation extraction: find phrases that occur far more often than the frequencies of their parts predict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pmod, xxhash64

from shrinkfit.llm.phrases import frequent_phrases
from shrinkfit.operators.lookup import LookupTable, lookup
from shrinkfit.operators.ranking import get_top_k_per_group
from shrinkfit.operators.skew import get_shuffle_partitions

# With this many salt buckets, both a single bucket and the combined top-k of all buckets can be sorted in one task.
_MAX_RANKING_PARTS = 1024
# ``f[k]`` is the count of a phrase's k-word prefix, ``f[-k]`` of its k-word suffix, and ``f[0]`` the total word count.
# The products can overflow 64 bits, so they use decimals.
_WEAKEST_SPLIT_SQL = """array_min(transform(sequence(1, n_words - 1), k -> struct(
    CAST(a AS DECIMAL(38, 0)) * f[0] * 1000 div (CAST(f[k] AS DECIMAL(38, 0)) * f[k - n_words]) AS score,
    k AS cut, f[k] AS l, f[k - n_words] AS r)))"""


def find_collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, nested_percent: int = 100
) -> DataFrame:
    """Score the ``frequent_phrases`` of two or more words, returning ``lang, phrase, a, l, r, n, score, cut``.

    ``a`` is the phrase count and ``n`` the total word count for its language. ``l`` is the count of the first ``cut``
    words and ``r`` the count of the remainder. ``score`` is floor(1000 a n / (l r)), computed exactly. The split with
    the lowest score is used, with ties going to the earliest. A phrase is dropped if a longer frequent phrase that
    contains it accounts for at least ``nested_percent`` percent of its occurrences.

    Nulls, long texts, duplicate rows, other columns and empty input are handled as in ``frequent_phrases``.
    """
    counts_df = frequent_phrases(docs, min_count, max_words)
    subphrases_df = (
        counts_df.where("n_words > 1")
        .selectExpr(
            "lang",
            "phrase",
            "n_words",
            "count AS a",
            "explode(sequence(1 - n_words, n_words - 1)) AS k",
        )
        .withColumn("part", expr("substring_index(phrase, ' ', k)"))
    )
    subphrase_counts = LookupTable.measure(
        counts_df.selectExpr("lang", "phrase AS part", "count"), "lang", "part"
    )
    scored_df = (
        lookup(subphrases_df, subphrase_counts)
        .groupBy("lang", "phrase", "n_words", "a")
        .agg(expr("map_from_entries(collect_list(struct(k, count))) AS f"))
        .selectExpr(
            "lang", "phrase", "a", "f[0] AS n", f"{_WEAKEST_SPLIT_SQL} AS weakest"
        )
    )
    # A phrase is never more frequent than its subphrases, so only one-word extensions need to be checked.
    extensions = subphrases_df.where("n_words > 2 AND abs(k) = n_words - 1").groupBy(
        "lang", col("part").alias("phrase")
    )
    joined_df = scored_df.join(
        extensions.agg(F.max("a").alias("nested")).hint("merge"),
        ["lang", "phrase"],
        "left",
    )
    return joined_df.where(
        f"nested IS NULL OR 100 * nested < {nested_percent} * a"
    ).select(
        "lang",
        "phrase",
        "a",
        "weakest.l",
        "weakest.r",
        "n",
        "weakest.score",
        "weakest.cut",
    )


def rank_collocations(
    collocations_df: DataFrame, per_language: int = 2000
) -> DataFrame:
    """Return the top ``per_language`` rows of ``find_collocations`` for each language, with their ``rank``.

    Rows are ordered by descending score, descending ``a``, then phrase in byte order. One language may hold most of
    the rows, so to avoid skew the top-k is computed per salt bucket first and then per language.
    """
    ranked_df = collocations_df.withColumn(
        "part",
        pmod(
            xxhash64("phrase"),
            min(get_shuffle_partitions(collocations_df), _MAX_RANKING_PARTS),
        ),
    )
    for group_cols in (["lang", "part"], ["lang"]):
        ranked_df = get_top_k_per_group(
            ranked_df, group_cols, [desc("score"), desc("a"), "phrase"], per_language
        )
    return ranked_df.select(
        "lang",
        col("place").cast("bigint").alias("rank"),
        *collocations_df.drop("lang").columns,
    )
