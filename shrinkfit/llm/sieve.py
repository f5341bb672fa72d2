"""Bloom filter prefiltering that reduces the shuffle size of joins in which few rows match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

from shrinkfit.operators.lookup import LookupTable, lookup

# Size of the Bloom filter bitmap in 64-bit words. Only the non-zero words are broadcast.
SIEVE_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose numeric ``key`` may be in ``keys_df`` and rows whose key definitely is not.

    The bitmap has a fixed size, so more keys raise the false positive rate. There are no false negatives.
    """
    word_col, bits_col = (
        "_" * max(map(len, df.columns)) + name for name in ("word", "bits")
    )
    bitmap = keys_df.groupBy(_bitmap_word_index(key).alias(word_col)).agg(
        bit_or(_bitmap_bit_mask(key)).alias(bits_col)
    )
    joined_df = df.join(
        broadcast(bitmap), _bitmap_word_index(key) == col(word_col), "left"
    )
    might_match = coalesce(
        col(bits_col).bitwiseAND(_bitmap_bit_mask(key)) != 0, lit(False)
    )
    return joined_df.where(might_match).drop(word_col, bits_col), joined_df.where(
        ~might_match
    ).drop(word_col, bits_col)


def prefiltered_lookup(df: DataFrame, table: LookupTable) -> DataFrame:
    """Run ``lookup``. If it needs a shuffle, prefilter the rows with a Bloom filter on the table's first key column."""
    if table.fits_broadcast:
        return lookup(df, table)
    candidates_df, unmatched_df = split_by_bloom_filter(df, table.rows, table.key[0])
    return lookup(candidates_df, table).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _bitmap_word_index(key: str) -> Column:
    return expr(f"pmod(xxhash64(bigint({key})) >> 6, {SIEVE_WORDS})")


def _bitmap_bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int(xxhash64(bigint({key})) & 63))")
