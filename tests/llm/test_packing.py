from collections import Counter, defaultdict
from itertools import batched

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shrinkfit.llm import packing, queries
from shrinkfit.llm.packing import BestFitPacker, pack
from tests.llm.corpus import EDGE_CASE_ROWS, plain_words, generate_text, read_table_rows
from tests.support import assert_rows, create_df

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
piece_strategy = st.tuples(
    st.integers(1, 10), st.sampled_from([0, 1, 2, 4]), st.sampled_from([0, 1, 2])
)


def validate_and_get_bins(rows, capacity, per_source):
    """Assert that all packing constraints hold and return the pieces grouped by bin ID."""
    bins = defaultdict(list)
    for row in rows:
        assert row.n_tokens == len(plain_words(row.text)) and (row.bin_id is None) == (
            row.n_tokens == 0
        )
        bins[row.bin_id].append(row)
    bins.pop(None, None)
    for pieces in bins.values():
        load = 0
        for piece in sorted(pieces, key=lambda piece: piece.offset):
            assert piece.offset == load
            load += piece.n_tokens
        assert load <= capacity
        assert (
            max(
                Counter(piece.source for piece in pieces if piece.source).values(),
                default=0,
            )
            <= per_source
        )
        assert (
            max(
                Counter(
                    piece.cluster for piece in pieces if piece.cluster is not None
                ).values(),
                default=0,
            )
            <= 1
        )
    return bins


@given(st.lists(piece_strategy), st.integers(1, 3))
def test_best_fit_selects_fullest_compatible_bin(pieces, per_source):
    packer = BestFitPacker(10, per_source)
    bins = defaultdict(list)
    for size, source, cluster in pieces:
        bin_loads = {
            bin_id: sum(other[0] for other in bin_pieces)
            for bin_id, bin_pieces in bins.items()
            if sum(other[1] == source != 0 for other in bin_pieces) < per_source
            and not any(other[2] == cluster != 0 for other in bin_pieces)
        }
        bin_id, offset = packer.place(size, source, cluster)
        assert offset == max(
            (load for load in bin_loads.values() if load + size <= 10), default=0
        )
        assert bin_loads[bin_id] == offset if offset else bin_id == len(bins)
        bins[bin_id].append((size, source, cluster))


def test_single_shard_matches_brute_force_best_fit(spark):
    rows = [
        (n, generate_text(n, 1 + n * n % 90), (None, "a", "b", "hot", "hot")[n % 5])
        for n in range(200)
    ]
    pieces = [
        (doc_id, piece, len(words), source, doc_id % 30)
        for doc_id, text, source in rows
        for piece, words in enumerate(batched(text.split(), 64))
    ]
    bins, expected = {}, []
    for piece in sorted(pieces, key=lambda piece: -piece[2]):
        *_, size, source, cluster = piece
        bin_loads = {
            bin_id: load
            for bin_id, bin_pieces in bins.items()
            if (load := sum(other[2] for other in bin_pieces)) + size <= 64
            and sum(source is not None and other[3] == source for other in bin_pieces)
            < 2
            and all(other[4] != cluster for other in bin_pieces)
        }
        bin_id = max(bin_loads, key=bin_loads.get, default=len(bins))
        expected.append((bin_id, bin_loads.get(bin_id, 0), *piece))
        # Reinsert the bin so that ties between equally full bins go to the least recently updated one.
        bins[bin_id] = [*bins.pop(bin_id, []), piece]
    assert_rows(
        pack(create_df(spark, rows, SCHEMA), 64, 2, col("doc_id") % 30).drop("text"),
        expected,
    )


def test_token_id_packing_respects_capacity_and_is_lossless(spark, tokenizer_dir):
    tokenizer = queries.load_tokenizer(tokenizer_dir)
    texts = [generate_text(n, n * 3, ("aa", "bb", "cc")[n % 3]) for n in range(60)]
    texts += [None, " \n", "z" * 900, "漢字😀" * 200]
    docs = create_df(
        spark, [(n, text, None) for n, text in enumerate(texts)], SCHEMA
    ).selectExpr("*", "-doc_id AS content")
    packed_df = pack(
        docs, capacity=50, tokenizer=tokenizer, labels=["content"]
    ).withColumnRenamed("token_ids", "ids")
    ids_by_doc = defaultdict(bytes)
    text_by_doc = defaultdict(str)
    bin_loads = Counter()
    for row in tokenizer.encode(packed_df, as_bytes=True).orderBy("piece").collect():
        assert len(row.ids or b"") == 4 * row.n_tokens and row.content == str(
            -row.doc_id
        )
        assert row.ids == row.token_ids or row.doc_id >= 60
        ids_by_doc[row.doc_id] += row.ids or b""
        text_by_doc[row.doc_id] += row.text or ""
        bin_loads[row.bin_id] += row.n_tokens
    assert ids_by_doc == dict(
        tokenizer.encode(docs, as_bytes=True).select("doc_id", "token_ids").collect()
    )
    assert text_by_doc == {n: text or "" for n, text in enumerate(texts)}
    assert (
        bin_loads.pop(None) == 0
        and max(bin_loads.values()) == 50
        and bin_loads.total() > 0.95 * 50 * len(bin_loads)
    )


def test_duplicates_and_skewed_source_are_spread_across_bins(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 400)
    rows = [
        (
            n,
            generate_text(n, 3 + n % 40) if n % 20 else "the same",
            f"s{n % 7}" if n % 3 else "hot",
        )
        for n in range(1200)
    ]
    packed_rows = pack(
        create_df(spark, rows, SCHEMA), capacity=64, per_source=2
    ).collect()
    bins = validate_and_get_bins(packed_rows, 64, 2)
    assert sorted((row.doc_id, row.text, row.source) for row in packed_rows) == rows
    assert len({row.bin_id for row in packed_rows if row.text == "the same"}) == 60
    assert sum(row.n_tokens for row in packed_rows) > 0.9 * 64 * len(bins)


def test_custom_cluster_column_overrides_default(spark):
    docs = create_df(spark, [(n, "same", None) for n in range(12)], SCHEMA)
    assert (
        len(
            validate_and_get_bins(
                pack(docs, cluster=col("doc_id") % 4).collect(), 2048, 4
            )
        )
        == 3
    )


def test_preserves_text_of_edge_case_rows(spark):
    docs = create_df(
        spark, [(*row, None) for row in EDGE_CASE_ROWS], SCHEMA
    ).selectExpr("*", "'x' AS cluster", "1 AS bin_id")
    packed_rows = pack(docs, capacity=500).collect()
    validate_and_get_bins(packed_rows, 500, 4)
    assert sum(row.piece == 0 for row in packed_rows) == len(EDGE_CASE_ROWS)
    assert sum(row.text is None for row in packed_rows) == 2
    assert sum(len(row.text or "") for row in packed_rows) == sum(
        len(text or "") for _, text in EDGE_CASE_ROWS
    )
    assert pack(docs.limit(0)).count() == 0


def test_query_packs_losslessly_with_high_fill_rate(spark, data_dir):
    packed_rows = (
        queries.packed_sequences(spark, data_dir).orderBy("doc_id", "piece").collect()
    )
    text_by_doc = defaultdict(str)
    for row in packed_rows:
        text_by_doc[row.doc_id] += row.text
    assert text_by_doc == {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert sum(row.n_tokens for row in packed_rows) > 0.95 * 2048 * len(
        validate_and_get_bins(packed_rows, 2048, 4)
    )
