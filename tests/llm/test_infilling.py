import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shrinkfit.llm import chunks, infilling
from shrinkfit.llm.chunks import MAX_CHUNK_BYTES, ChunkCache, split_into_chunks
from shrinkfit.llm.infilling import Sentinels, fill_in_middle, restore_original_text
from shrinkfit.llm.texts import TextArray
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, create_texts_df
from tests.support import assert_rows, get_executed_plan

UNIT_PATTERN = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
SIZE_DTYPE = np.dtype([("n_bytes", np.int64)])


def as_texts(*texts):
    return TextArray.of(pa.array(texts, pa.string()))


def by_hand(doc_id, text, fim_percent=50, spm_percent=80):
    units = UNIT_PATTERN.findall(text := text or "")
    digest = hashlib.sha256(
        f"42:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= fim_percent:
        return doc_id, len(units), None, None, "plain", text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    if draws[3] % 100 < spm_percent:
        return (
            doc_id,
            len(units),
            len(prefix),
            len(middle),
            "spm",
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        len(prefix),
        len(middle),
        "psm",
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def create_tracking_cache(cache_misses):
    def summarize(batch):
        cache_misses.extend(map(bytes, batch))
        return batch.lengths.astype(SIZE_DTYPE)

    return ChunkCache(summarize, SIZE_DTYPE)


def test_chunks_respect_size_limit_and_text_boundaries():
    texts = as_texts("", generate_text(0, 5000), "z" * 9000, "", "ab" * 5000, "x", "")
    text_chunks = split_into_chunks(texts)
    assert set(texts.offsets) <= set(text_chunks.offsets)
    assert (
        0 < text_chunks.lengths.min()
        and text_chunks.lengths.max() <= MAX_CHUNK_BYTES
        and 200 < text_chunks.lengths.mean() < 600
    )


def test_shared_passage_is_summarized_once_regardless_of_offset():
    passage = generate_text("passage", 5000)
    cache_misses = []
    cache = create_tracking_cache(cache_misses)
    for n in range(20):
        text_chunks = split_into_chunks(
            as_texts(f"{generate_text(n, n)} {passage} {generate_text(n, 3)}")
        )
        assert (
            cache.summaries(text_chunks)["n_bytes"].tolist()
            == text_chunks.lengths.tolist()
        )
    assert len(set(cache_misses)) == len(cache_misses) and sum(
        map(len, cache_misses)
    ) < 2 * len(passage)


def test_full_cache_evicts_only_entries_not_recently_used(monkeypatch):
    monkeypatch.setattr(chunks, "GENERATION_BYTES", 2000)
    cache_misses = []
    cache = create_tracking_cache(cache_misses)
    for n in [*range(100), 0]:
        cache.summaries(as_texts("again", str(n)))
    assert (cache_misses.count(b"again"), cache_misses.count(b"0")) == (1, 2)


@given(
    st.lists(st.text(" \n\x1caé😀", max_size=30), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_finds_all_unit_boundaries_regardless_of_chunk_size(texts, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(chunks, "MAX_CHUNK_BYTES", chunk_bytes)
        unit_index = infilling._UnitIndex(
            as_texts(*texts),
            ChunkCache(infilling._summarize, infilling._CHUNK_SUMMARY_DTYPE),
        )
    assert unit_index.counts.tolist() == [
        len(UNIT_PATTERN.findall(text)) for text in texts
    ]
    for n in range(unit_index.counts.max() + 1):
        expected = [len("".join(UNIT_PATTERN.findall(text)[:n])) for text in texts]
        assert (
            unit_index.chars_in_first(np.minimum(unit_index.counts, n)).tolist()
            == expected
        )


@pytest.mark.parametrize("rates", [(50, 80), (100, 30)])
def test_outputs_match_reference_and_round_trip(spark, rates):
    edge_case_texts = ["a <S> b", "<P", "a <M M> <S", "  a  ", "\n", "😀 é\r\n" * 300]
    rows = [
        *enumerate(
            edge_case_texts * 8 + [generate_text(n, 9 * n, "cc") for n in range(60)]
        ),
        *EDGE_CASE_ROWS,
    ]
    result_df = fill_in_middle(
        create_texts_df(spark, rows, form=7, output="clash", other="kept"), *rates
    )
    assert "Exchange" not in get_executed_plan(result_df)
    columns = [
        "doc_id",
        "n_units",
        "prefix_chars",
        "middle_chars",
        "form",
        "output",
        "other",
    ]
    assert_rows(
        result_df.select(*columns, restore_original_text(col("output"), col("form"))),
        [(*by_hand(*row, *rates), "kept", row[1] or "") for row in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(create_texts_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks",
    [("a", "a", "b"), ("", "a", "b"), ("|p|", "[s]", "[m]"), ("<p", "p>", "[m]")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
