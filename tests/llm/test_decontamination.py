"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import random
import re

import pytest

from shrinkfit.llm import winnowing
from shrinkfit.llm.decontamination import BenchmarkIndex
from shrinkfit.llm.winnowing import Winnowing, winnow
from tests.llm.corpus import create_texts_df
from tests.support import assert_rows, create_df, to_sorted_rows

ITEM_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = " ".join(f"q{n}" for n in range(30))


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def by_hand(doc_id, text, items, width=10):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text))
        for item_id, item_text in items
        if split_words(item_text)
    ):
        n = min(width, len(item_words))
        windows = {
            tuple(item_words[pos : pos + n]) for pos in range(len(item_words) - n + 1)
        }
        for pos in (
            pos for pos in range(len(words)) if tuple(words[pos : pos + n]) in windows
        ):
            hit_positions.update(range(pos, pos + n))
            matched_ids.add(item_id)
    starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        starts,
        ends,
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def assert_contamination_matches_reference(spark, rows, items, width=10):
    index = BenchmarkIndex.build(
        create_df(spark, items, ITEM_SCHEMA).selectExpr("*", "1 AS words"), width
    )
    result_df = index.find(
        create_texts_df(spark, rows, words=1, version="clash", n_hit=5)
    )
    columns = [
        "doc_id",
        "n_words",
        "n_hit",
        "spans.start",
        "spans.end",
        "item_ids",
        "contaminated",
    ]
    assert_rows(
        result_df.select(columns), [by_hand(*row, items, width) for row in rows]
    )


def test_winnowing_fingerprints_every_window_and_drops_most_ngrams(spark):
    words_df = spark.range(1).selectExpr(
        "transform(sequence(1, 3000), n -> string(n)) AS words"
    )
    *positions, marker = (
        position
        for (position,) in to_sorted_rows(
            winnow(words_df, [Winnowing(10)]).select("position")
        )
    )
    assert marker is None and 0.3 < len(positions) / 3000 < 0.37
    assert all(set(positions) & set(range(start, start + 5)) for start in range(2991))


@pytest.mark.parametrize("width", [1, 7, 10])
def test_finds_all_matching_windows_with_frequent_hash_ties(spark, monkeypatch, width):
    monkeypatch.setattr(winnowing, "SEGMENT_WINDOWS", 16)
    rng = random.Random(width)
    items = [
        (n, " ".join(rng.choices("ab" if n > 4 else "abcd", k=n)))
        for n in [*range(2, 16)] * 2
    ]
    rows = [(n, " ".join(rng.choices("abcd", [9, 9, 1, 1], k=n))) for n in range(120)]
    assert_contamination_matches_reference(
        spark, [*rows, (-1, "a " * 99)], [*items, (0, "a " * 12), (1, "d")], width
    )


def test_drop_contaminated_preserves_clean_rows_and_columns_without_python_workers(
    spark, event_log
):
    rows = [
        (1, QUESTION),
        (1, "clean"),
        (None, QUESTION),
        *[(2, "twice")] * 2,
        (3, None),
        (None, "q1 q2 q3"),
    ]
    with event_log.measured(spark) as metrics:
        index = BenchmarkIndex.build(create_df(spark, [(0, QUESTION)], ITEM_SCHEMA))
        clean_rows = to_sorted_rows(
            index.drop_contaminated(
                create_texts_df(spark, rows, version=1, document=2, n_hit=3)
            )
        )
    assert clean_rows == [(*row, 1, 2, 3) for row in rows if row[1] != QUESTION]
    assert metrics["executorRunTime"] and not metrics["data sent to Python workers"]


def test_handles_empty_tables(spark):
    assert_contamination_matches_reference(spark, [(1, QUESTION), (2, None)], [])
    assert_contamination_matches_reference(spark, [], [(1, QUESTION)])
