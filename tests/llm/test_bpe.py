import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import pre_tokenizers

from shrinkfit.llm import queries
from shrinkfit.llm.bpe import SPLIT_PATTERN, ByteLevelBpe, byte_to_unicode_table
from tests.llm.corpus import EDGE_CASE_ROWS, read_table_rows, create_texts_df
from tests.support import assert_rows

SPACES = " \n\t\r\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}"
FRAGMENTS = [
    *SPACES,
    "  ",
    "\x00",
    "'",
    "'s",
    "'LL",
    "the",
    "é",
    ",",
    "—",
    "12",
    "½",
    "漢",
    "😀",
]


@pytest.fixture(scope="module")
def rank_file(tokenizer_dir):
    return Path(tokenizer_dir, queries.RANK_FILE)


@pytest.fixture(scope="module")
def bpe(rank_file):
    return ByteLevelBpe.from_rank_file(str(rank_file))


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_byte_table_matches_tokenizers_alphabet():
    assert sorted(byte_to_unicode_table()) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, bpe, expected_ids):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)]
    characters = [
        chr(code_point)
        for code_point in range(1, 0x20000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*texts, "<|endoftext|>", "".join(f"a{c}1{c}. {c}" for c in characters)]
        ),
    ]
    result_rows = bpe.decode(
        bpe.encode(create_texts_df(spark, rows, token_ids="clash", decoded=1))
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert row.token_ids == expected_ids(
            row.text
        ) and row.decoded_text == row.decoded.decode() == (row.text or "")


def test_offsets_cover_whole_character_when_split_across_tokens(spark, bpe):
    docs_df = create_texts_df(spark, [(0, "é"), (1, None), (2, "the 𓀀 end")])
    _, empty_row, row = (
        bpe.encode(docs_df, with_offsets=True).orderBy("doc_id").collect()
    )
    token_texts = [
        row.text[start:end]
        for start, end in zip(row.token_starts, row.token_ends, strict=True)
    ]
    assert empty_row.token_starts == [] and len(token_texts) == len(row.token_ids)
    assert (
        token_texts[0] == "the"
        and token_texts[-1] == " end"
        and sum("𓀀" in token_text for token_text in token_texts) > 1
    )


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, bpe, expected_ids):
    token_id_lists = [expected_ids("a𓀀")[:-1], [None, -1, 10**6], None, []]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            list(enumerate(token_id_lists)), "n INT, token_ids ARRAY<INT>"
        )
    ).orderBy("n")
    assert [row.decoded_text for row in decoded_df.collect()] == ["a�", "�" * 3, "", ""]


def test_handles_empty_input_and_null_text(spark, bpe):
    assert bpe.decode(bpe.encode(create_texts_df(spark, []))).count() == 0
    assert (
        bpe.encode(create_texts_df(spark, [(1, None)]), with_offsets=True)
        .first()
        .token_ids
        == []
    )


def test_round_trip_query_hashes_token_ids_and_text(spark, data_dir, expected_ids):
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        token_ids = np.array(expected_ids(row["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows(queries.token_round_trip(spark, data_dir), expected)
