import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shrinkfit.llm.arrays import portions
from shrinkfit.llm.texts import TextArray, shingle_sets, words
from shrinkfit.llm.workspace import Workspace
from shrinkfit.sources import files
from tests.llm.corpus import plain_words

texts_strategy = st.lists(
    st.none() | st.text("aAbé \n\x00\x1c", max_size=40), max_size=6
)


@given(texts_strategy)
def test_word_hashes_match_only_for_equal_words(texts):
    word_hashes = words(TextArray.of(pa.array(texts, pa.string())))
    expected = [plain_words(text) for text in texts]
    assert word_hashes.lengths.tolist() == [len(row) for row in expected]
    all_words = [word for row in expected for word in row]
    assert (
        len(set(zip(all_words, word_hashes.values)))
        == len(set(all_words))
        == len(set(word_hashes.values))
    )


@given(texts_strategy, st.integers(1, 4))
def test_shingle_set_sizes_match_reference(texts, n):
    rows = map(plain_words, texts)
    expected = [
        {tuple(row[i : i + n]) for i in range(max(len(row) - n, 0) + 1)} - {()}
        for row in rows
    ]
    assert shingle_sets(
        TextArray.of(pa.array(texts, pa.string())), n
    ).lengths.tolist() == list(map(len, expected))


def test_chunking_preserves_texts_of_sliced_column():
    column = pa.array(["skipped", "ab", None, "", "cdef"]).slice(1)
    assert [
        bytes(text) for chunk in TextArray.of(column).portions(70) for text in chunk
    ] == [b"ab", b"", b"", b"cdef"]


def test_oversized_item_gets_its_own_chunk():
    assert list(portions(np.array([1, 2, 9, 3, 1]), 3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_workspace_deletes_tables_and_restores_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with Workspace(spark) as workspace:
        (path,) = workspace.store(spark.range(3).coalesce(1)).inputFiles()
        assert files.is_file(spark, path)
    assert not files.is_file(spark, path)
    assert spark.conf.getAll == original_conf
