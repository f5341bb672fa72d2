"""Detect benchmark contamination in training text by winnowing, using only built-in Spark expressions.

1. Winnow documents and benchmark items the same way, which keeps about a third of their k-grams.
2. Join the document fingerprints to the distinct benchmark fingerprints. This yields only candidate positions.
3. Expand each hit left and right to the extents of the benchmark windows that have that fingerprint.
4. Join the candidate windows to the distinct benchmark windows, so matches are verified on text rather than hashes.
   Overlapping or adjacent matches are merged into spans.

Every join is many-to-one, so a phrase shared by many items and many documents causes no row explosion. Texts are
shuffled only if there are too many hits to broadcast, and even then nearly all texts without a hit are filtered first.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shrinkfit.llm.sieve import prefiltered_lookup
from shrinkfit.llm.winnowing import Winnowing, unpack_fingerprint, winnow
from shrinkfit.llm.workspace import Workspace, keep
from shrinkfit.operators.lookup import LookupTable, lookup

# A word is a run of ASCII alphanumerics and non-ASCII characters. The delimiters are listed individually because
# Java matches single characters with a lookup table, which is several times faster than matching ranges.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# ``version`` is a hash of the text, which distinguishes rows with the same id.
_ROW_KEY = ("version", "doc_id")


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark lookup tables that map distinct windows to item ids and fingerprints to window extents."""

    winnowings: tuple[Winnowing, ...]
    fingerprints: LookupTable
    windows: LookupTable

    @classmethod
    def build(cls, benchmark: DataFrame, window_words: int = 10) -> BenchmarkIndex:
        """Index every window of ``window_words`` words in the ``item_id, text`` rows, lowercasing ASCII letters.

        A shorter item forms a single window. It uses a finer winnowing, with its length rounded down to a power of two,
        which is then also applied to documents. Null texts and texts without words have no windows. Rows with the same
        id count as one item. Items with a null id still match but are omitted from ``item_ids``. Other columns are ignored.
        """
        if window_words < 1:
            raise ValueError("window_words must be positive")
        candidate_spans = lit(
            [window_words, *(2**n for n in range(window_words.bit_length()))]
        )
        span = array_max(
            F.filter(candidate_spans, lambda candidate: candidate <= size("words"))
        )
        with Workspace(benchmark.sparkSession) as workspace:
            windows_df = workspace.store(
                _item_windows(benchmark, window_words).withColumn("span", span)
            )
            (distinct_spans,) = windows_df.agg(collect_set("span")).collect()[0]
            winnowings = tuple(map(Winnowing, sorted(distinct_spans or [window_words])))
            extents = _with_fingerprints(windows_df, winnowings).groupBy("fingerprint")
            extents = extents.agg(
                collect_set(_pack_extent(col("position"), size("words"))).alias(
                    "reaches"
                )
            )
            items = windows_df.groupBy(array_join("words", " ").alias("window"))
            items = items.agg(sort_array(collect_set("item_id")).alias("item_ids"))
            extents, items = keep(extents), keep(items)
        return cls(
            winnowings,
            LookupTable.measure(extents, "fingerprint"),
            LookupTable.measure(items, "window"),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_words, n_hit, spans, item_ids, contaminated`` for each input row.

        ``n_hit`` counts the words covered by any matching window. ``spans`` are the maximal runs of those words, as
        zero-based word offsets with an inclusive ``start`` and exclusive ``end``. ``item_ids`` lists every item that
        contains a matching window, sorted as strings.

        A null text has no words. Texts are never truncated. Each row is checked against its own text, even if its id is
        null or duplicated. Other columns are ignored. Empty input returns no rows, and an empty benchmark gives no hits.
        """
        word_counts_df, matches = self._search(docs)
        return lookup(word_counts_df, matches).selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(arrays_zip(start, end), array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
            "n_hit IS NOT NULL AS contaminated",
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``find`` does not flag as contaminated, preserving duplicates and all columns."""
        _, matches = self._search(docs)
        joined_df = prefiltered_lookup(
            _select_with_row_key(docs, struct("*").alias("document")),
            matches.select("n_hit"),
        )
        return joined_df.where("n_hit IS NULL").select("document.*")

    def _search(self, docs: DataFrame) -> tuple[DataFrame, LookupTable]:
        """Return ``n_words`` for every row and a lookup table of matches for the contaminated rows."""
        tokenized_df = _select_with_row_key(
            docs, _tokenize_words("text").alias("words")
        ).withColumn("n_words", size("words").cast("bigint"))
        joined_df = prefiltered_lookup(
            winnow(tokenized_df, self.winnowings), self.fingerprints
        )
        counts_and_hits_df = keep(
            joined_df.where("fingerprint IS NULL OR reaches IS NOT NULL")
        )
        with Workspace(docs.sparkSession) as workspace:
            hits = LookupTable.measure(
                workspace.store(_candidate_extents(counts_and_hits_df)), *_ROW_KEY
            )
            candidates_df = prefiltered_lookup(
                _select_with_row_key(docs, "text"), hits
            ).where("extents IS NOT NULL")
            windows_df = _extract_candidate_windows(
                candidates_df.select(
                    *_ROW_KEY, "extents", _tokenize_words("text").alias("words")
                )
            )
            matches_df = keep(
                _merge_match_spans(
                    lookup(windows_df, self.windows).where("item_ids IS NOT NULL")
                )
            )
        return counts_and_hits_df.where("fingerprint IS NULL").select(
            *_ROW_KEY, "n_words"
        ), LookupTable.measure(matches_df, *_ROW_KEY)


def _select_with_row_key(docs: DataFrame, column: Column | str) -> DataFrame:
    return docs.select(xxhash64("text").alias("version"), "doc_id", column)


def _tokenize_words(text_col: str) -> Column:
    # lower() is much faster than translate() but also changes non-ASCII letters, so use it only for ASCII-only text.
    lowered_if_ascii = when(
        F.length(text_col) == octet_length(text_col), lower(text_col)
    )
    lowered = coalesce(
        lowered_if_ascii,
        translate(text_col, string.ascii_uppercase, string.ascii_lowercase),
        lit(""),
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _pack_extent(offset: Column, length: Column) -> Column:
    """Pack an offset and a length, both in words, into one bigint, which is far cheaper to collect than a struct."""
    return offset * 2**32 + length


def _unpack_extent(extent: Column) -> tuple[Column, Column]:
    return shiftright(extent, 32).cast("int"), extent.bitwiseAND(2**32 - 1).cast("int")


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Explode benchmark items into one ``item_id, words`` row per sliding window."""
    items_df = benchmark.select(
        col("item_id").cast("string"), _tokenize_words("text").alias("all_words")
    )
    starts = sequence(lit(1), greatest(size("all_words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("all_words", start, window_words))
    return items_df.select("item_id", explode(windows).alias("words")).where(
        "size(words) > 0"
    )


def _with_fingerprints(
    windows_df: DataFrame, winnowings: tuple[Winnowing, ...]
) -> DataFrame:
    """Add the ``fingerprint`` that winnowing selects in any text containing the window, and its ``position`` in the window."""
    positions = range(winnowings[-1].span)
    hashes = [xxhash64(get("words", position)) for position in positions]
    minima = (
        when(col("span") == winnowing.span, winnowing.minimum(hashes, positions))
        for winnowing in winnowings
    )
    return windows_df.withColumn("mark", coalesce(*minima)).withColumns(
        unpack_fingerprint(col("mark"))
    )


def _candidate_extents(hits_df: DataFrame) -> DataFrame:
    """Collect the candidate window ``extents`` for each row that shares a fingerprint with the benchmark."""
    offset, length = _unpack_extent(col("reach"))
    start = col("position") - offset
    exploded_df = hits_df.withColumn("reach", explode("reaches")).where(start >= 0)
    return exploded_df.groupBy(*_ROW_KEY).agg(
        collect_set(_pack_extent(start, length)).alias("extents")
    )


def _extract_candidate_windows(candidates_df: DataFrame) -> DataFrame:
    """Explode ``extents`` into their ``window`` text, which is null if the extent runs past the end of the document."""

    def extract_window(extent: Column) -> Column:
        start, length = _unpack_extent(extent)
        window = when(
            start + length <= size("words"),
            array_join(F.slice("words", start + 1, length), " "),
        )
        return struct(extent.alias("extent"), window.alias("window"))

    return candidates_df.select(*_ROW_KEY, inline(transform("extents", extract_window)))


def _merge_match_spans(matches_df: DataFrame) -> DataFrame:
    """Aggregate each row's matches into ``n_hit``, the ``start`` and ``end`` arrays of merged spans, and ``item_ids``."""

    def expand_to_positions(extent: Column) -> Column:
        start, length = _unpack_extent(extent)
        return sequence(start, start + length - 1)

    def sorted_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(arrays)))

    aggregated_df = matches_df.groupBy(*_ROW_KEY).agg(
        sorted_union(transform(collect_set("extent"), expand_to_positions)).alias(
            "hit"
        ),
        sorted_union(collect_set("item_ids")).alias("item_ids"),
    )
    return aggregated_df.selectExpr(
        *_ROW_KEY,
        "bigint(size(hit)) AS n_hit",
        "filter(hit, (word, n) -> NOT get(hit, n - 1) <=> word - 1) AS start",
        "transform(filter(hit, (word, n) -> NOT get(hit, n + 1) <=> word + 1), word -> word + 1) AS end",
        "item_ids",
    )
