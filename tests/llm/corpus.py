"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq

from tests.support import create_df

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang STRING, source STRING, n_chars BIGINT"
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po we ha nu ki".split(),
    "bb": "sch berg ung ein über tz keit pf ach öl der st".split(),
    "cc": "при да ко мир но ст ра ве ль ть за ов".split(),
}


def generate_text(seed, n_words: int, lang: str = "aa") -> str:
    """Generate random words of one to four syllables, deterministically for a given seed."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_changes: int, seed) -> str:
    """Replace `n_changes` randomly chosen words in the text with new random words."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def plain_words(text: str | None) -> list[bytes]:
    """Reference tokenizer: lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_mix64(value: int) -> int:
    """Apply the SplitMix64 finaliser using Python integers."""
    value %= 2**64
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value


def plain_hash(word: bytes) -> int:
    """Compute the reference hash of a word in 8-byte blocks."""
    first, *rest = (
        reference_mix64(int.from_bytes(word[offset : offset + 8], "little"))
        for offset in range(0, len(word), 8)
    )
    return reference_mix64(
        first
        + len(word) * GOLDEN_GAMMA
        + sum(
            reference_mix64(block_hash + 8 * n) for n, block_hash in enumerate(rest, 1)
        )
    )


def create_texts_df(spark, rows, **extra_columns):
    """Create a DataFrame from (doc_id, text) rows, adding a literal column for each keyword argument."""
    docs_df = create_df(spark, rows, TEXT_SCHEMA)
    return docs_df.selectExpr(
        "*", *(f"{value!r} AS `{name}`" for name, value in extra_columns.items())
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


# Covers nulls, blank text, special characters, a very long text and word, a duplicate row, and a duplicate ID.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (904, "ÉCOLE école Straße \x00 \x1c 漢字 👩‍👩‍👧 İ"),
    (905, generate_text("long", 60_000)),
    (906, "z" * 70_000),
    (907, generate_text("twice", 40)),
    (907, generate_text("twice", 40)),
    (908, generate_text("first version", 40)),
    (908, generate_text("second version", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
    (-(2**63), generate_text("lowest", 30)),
]
