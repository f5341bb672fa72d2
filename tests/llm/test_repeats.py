import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shrinkfit.llm import blocks, queries, repeats
from shrinkfit.llm.repeats import find_repeats, remove_repeats
from shrinkfit.llm.suffixes import (
    find_anchored_runs,
    longest_previous_factors,
    suffix_array,
)
from shrinkfit.llm.texts import TextArray
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    replace_random_words,
    read_table_rows,
    create_texts_df,
)
from tests.support import assert_rows

SUMMARY_EXPRS = [
    "doc_id",
    "n_bytes",
    "n_removed",
    "to_json(transform(removed, span -> array(span.start, span.end)))",
    "kept",
]


def reference_repeats(rows, width):
    """Deduplicate substrings by brute force, using a set of all windows seen so far.

    Yields each row's id, size in bytes, removed byte count, removed spans and remaining bytes.
    """
    seen = set()
    for doc_id, text in sorted(
        rows,
        key=lambda row: (row[0] is None, row[0], zlib.crc32((row[1] or "").encode())),
    ):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [list(match.span()) for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(data), sum(mask), spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


def assert_repeats_match_reference(spark, rows, width):
    expected = [
        (*row[:3], str(row[3]).replace(" ", ""), row[4])
        for row in reference_repeats(rows, width)
    ]
    assert_rows(
        find_repeats(create_texts_df(spark, rows, kept=1, block="b"), width).selectExpr(
            *SUMMARY_EXPRS
        ),
        expected,
    )


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 8_000)


@given(
    st.lists(st.sampled_from(b"\0ab\xff"), min_size=6, max_size=80).map(bytes),
    st.integers(1, 6),
)
def test_longest_previous_factors_match_brute_force(data, depth):
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    expected = [
        max(
            (len(os.path.commonprefix([prefix, earlier])) for earlier in prefixes[:i]),
            default=0,
        )
        for i, prefix in enumerate(prefixes)
    ]
    arrays = suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), depth
    )
    assert longest_previous_factors(*arrays).tolist() == expected


@given(
    st.lists(st.text("ab", max_size=25).map(lambda text: text * 5), max_size=4),
    st.sampled_from([1, 5, 13, 50]),
)
def test_duplicate_windows_share_a_repeated_anchor(texts, width):
    batch = TextArray.of(pa.array(texts, pa.string()))
    runs = find_anchored_runs(batch, width)
    anchor_by_window = {}
    assert runs.count.sum() == sum(max(len(text) - width + 1, 0) for text in texts)
    for run_start, count, anchor in zip(runs.start, runs.count, runs.anchor):
        for start in range(run_start, run_start + count):
            if (
                window := batch.data[start : start + width].tobytes()
            ) in anchor_by_window:
                assert (
                    anchor_by_window[window] == anchor
                    and runs.occurrences[runs.anchor == anchor].sum() > 1
                )
            anchor_by_window[window] = anchor


@pytest.mark.parametrize("width", [12, 100])
def test_removes_later_duplicates_across_blocks(spark, small_blocks, width):
    passage = generate_text("passage", 60)
    texts = [
        generate_text(n, 20 + n) + passage[: 90 + n] + generate_text(-n, 30, "cc")
        for n in range(40)
    ]
    texts += [
        replace_random_words(texts[30], 3, 0),
        texts[7],
        "ab" * 400,
        "q" * width,
        "q" * (width + 1),
        "r" * (width + 1),
    ]
    # A passage split across two adjacent documents must not count as a duplicate of the whole passage.
    texts += [passage[200:260], passage[260:320], passage[200:320], passage + passage]
    assert_repeats_match_reference(
        spark, [(n * 37 % 101, text) for n, text in enumerate(texts)], width
    )


def test_finds_all_matches_with_salted_anchors_and_skewed_rows(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(repeats, "SUFFIXES_PER_SALT", 150)
    rows = [
        (
            n,
            generate_text(n % 50, 12)
            + generate_text("boilerplate", 13)
            + generate_text(n % 30, 12, "bb"),
        )
        for n in range(200)
    ]
    assert_repeats_match_reference(
        spark, rows + [(77, generate_text("hot", 40))] * 100, 100
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_repeats_match_reference(
        spark,
        [
            *EDGE_CASE_ROWS,
            (5, generate_text("no id", 40)),
            (2000, generate_text("long", 60_000)[-300:]),
        ],
        100,
    )
    assert find_repeats(create_texts_df(spark, [])).count() == 0


def test_removal_respects_character_boundaries_and_drops_emptied_documents(spark):
    # In UTF-8, "é" shares its last byte with "©" and its first byte with "è".
    shared = generate_text(0, 30)
    rows = [(1, f"é{shared}é"), (2, f"a©{shared}èb"), (3, shared), (4, None), (5, "")]
    deduplicated_df = remove_repeats(create_texts_df(spark, rows, left="kept"))
    assert_rows(
        deduplicated_df,
        [(*row, "kept") for row in [rows[0], (2, "a©èb"), (4, None), (5, "")]],
    )


def test_texts_are_shuffled_once(spark, data_dir):
    repeats_df = queries.repeated_passages(spark, data_dir)
    repeats_df.collect()
    assert (
        repeats_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_repeated_passages_query_matches_reference(spark, data_dir):
    rows = reference_repeats(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        ],
        100,
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in rows
    ]
    assert_rows(queries.repeated_passages(spark, data_dir), expected)
