import math
import zlib
from itertools import batched, combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shrinkfit.llm import fingerprints, queries
from shrinkfit.llm.fingerprints import (
    MAX_DIFFERENCE,
    bucket_counts,
    difference,
    fingerprint,
    fingerprint_similarity,
)
from shrinkfit.llm.texts import TextArray
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TEXT_SCHEMA,
    generate_text,
    replace_random_words,
    create_texts_df,
)
from tests.support import arrow_table, assert_rows, create_df

PAIR_SCHEMA = "a STRING, b STRING"


def compute_digests(spark, texts):
    return [
        row.fingerprint
        for row in fingerprint(create_texts_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def reference_difference(a, b):
    def parse_header(digest):
        return [int(digest[2:4], 16), int(digest[4], 16), int(digest[5], 16)]

    def parse_bucket_codes(digest):
        return [int(digit, 16) >> shift & 3 for digit in digest[6:] for shift in (2, 0)]

    header_diffs = [abs(x - y) for x, y in zip(parse_header(a), parse_header(b))]
    body_distance = sum(
        (0, 1, 2, 6)[abs(x - y)]
        for x, y in zip(parse_bucket_codes(a), parse_bucket_codes(b))
    )
    return min(
        MAX_DIFFERENCE,
        (a[:2] != b[:2])
        + sum(diff if diff < 2 else 12 * diff for diff in header_diffs)
        + body_distance,
    )


def reference_bucket_counts(data):
    counts = [0] * 128
    for end in range(4, len(data)):
        for (near_offset, far_offset), multiplier in zip(
            combinations(range(1, 5), 2), fingerprints._MULTIPLIERS.tolist()
        ):
            triplet = int.from_bytes(
                [data[end], data[end - near_offset], data[end - far_offset]], "little"
            )
            counts[triplet * multiplier % 2**32 >> 25] += 1
    return counts


def reference_digest(data):
    counts = reference_bucket_counts(data)
    quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
    ratios = [
        min(16 * quartile // max(quartiles[2], 1), 15) for quartile in quartiles[:2]
    ]
    codes = [sum(count > quartile for quartile in quartiles) for count in counts]
    hex_digits = "".join(
        f"{digit:x}"
        for digit in [*ratios, *(4 * high + low for high, low in batched(codes, 2))]
    )
    return f"{zlib.crc32(data) % 256:02x}{int(4 * math.log2(len(data) + 1)):02x}{hex_digits}"


def test_bucket_counts_match_reference(monkeypatch):
    monkeypatch.setattr(fingerprints, "_WINDOWS_AT_ONCE", 50)
    texts = [generate_text(0, 30), "", "abcd", "abcde", generate_text(1, 20, "cc")]
    assert bucket_counts(TextArray.of(pa.array(texts))).tolist() == [
        reference_bucket_counts(text.encode()) for text in texts
    ]


def test_digests_match_reference(spark, tmp_path):
    rows = [
        *enumerate(generate_text(n, n * n, ("aa", "cc")[n % 2]) for n in range(25)),
        *EDGE_CASE_ROWS,
    ]
    pq.write_table(arrow_table(rows, TEXT_SCHEMA), tmp_path / "documents.parquet")
    expected = [
        (doc_id, reference_digest((text or "").encode())) for doc_id, text in rows
    ]
    assert_rows(queries.document_fingerprints(spark, str(tmp_path)), expected)


def test_buckets_are_evenly_distributed_across_quartiles(spark):
    (digest,) = compute_digests(spark, [generate_text(0, 5000)])
    codes = [int(digit, 16) >> shift & 3 for digit in digest[6:] for shift in (2, 0)]
    assert all(30 <= n <= 34 for n in np.bincount(codes))


def test_difference_matches_reference(spark):
    text = generate_text(0, 400)
    edited_texts = [replace_random_words(text, n, n) for n in (1, 20, 150)]
    digests = compute_digests(
        spark, [text, "", "a", text[:900], *edited_texts, generate_text(1, 9, "bb")]
    )
    pairs_df = create_df(
        spark, [*product(digests, digests), (digests[0], None)], PAIR_SCHEMA
    )
    for a, b, actual in pairs_df.withColumn(
        "difference", difference("a", "b")
    ).collect():
        assert actual == (b and reference_difference(a, b))


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(0, 600)
    digests = compute_digests(
        spark,
        [
            text,
            text,
            *(replace_random_words(text, n, n) for n in (3, 40, 200)),
            generate_text(1, 600, "cc"),
        ],
    )
    pairs_df = create_df(
        spark, [(digests[0], other) for other in digests[1:]], PAIR_SCHEMA
    )
    scores = [
        score
        for (score,) in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ]
    assert scores[0] == 1 and scores[1] > 0.9 and 0 <= scores[-1] < 0.3
    assert scores == sorted(set(scores), reverse=True)


def test_edge_case_digests_depend_only_on_text(spark):
    rows = fingerprint(
        create_texts_df(spark, EDGE_CASE_ROWS, fingerprint=7, _fields="kept")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        (len(row.fingerprint), row["_fields"]) for row in rows
    } == {(70, "kept")}
    texts = sorted({row.text or "" for row in rows})
    assert {(row.text or "", row.fingerprint) for row in rows} == set(
        zip(texts, compute_digests(spark, texts))
    )
    assert compute_digests(spark, []) == []
