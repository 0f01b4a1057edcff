from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from promolake.llm import packing
from promolake.session import create_local_dataframe
from tests.helpers import assert_same_rows

COSTS = {4: 5.0, 10: 10.0, 16: 20.0}


def reference_best_fit(
    sizes: list[int], costs: dict[int, float]
) -> list[tuple[int, list[int]]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        candidates = [bin_ for bin_ in bins if bin_[0] - sum(bin_[1]) >= size]
        if not candidates:
            candidates = [
                (min((n for n in costs if n >= size), key=lambda n: costs[n] / n), [])
            ]
            bins += candidates
        min(candidates, key=lambda bin_: bin_[0] - sum(bin_[1]))[1].append(size)
    return [
        (min((n for n in costs if n >= sum(piece_sizes)), key=costs.get), piece_sizes)
        for _, piece_sizes in bins
    ]


def get_packed_sequences(placements) -> list[tuple[int, list[int]]]:
    """Return each sequence's length and piece sizes, asserting that its pieces are contiguous."""
    by_sequence = defaultdict(list)
    for row in sorted(
        placements, key=lambda row: (row.sequence_id, row.sequence_offset)
    ):
        piece_sizes = by_sequence[
            row.sequence_id, row.sequence_length, row.sequence_tokens
        ]
        assert row.sequence_offset == sum(piece_sizes)
        piece_sizes.append(row.n_tokens)
    assert all(
        sum(piece_sizes) == n_tokens <= length
        for (_, length, n_tokens), piece_sizes in by_sequence.items()
    )
    return [
        (length, piece_sizes) for (_, length, _), piece_sizes in by_sequence.items()
    ]


@pytest.fixture
def lengths(spark):
    return lambda rows: create_local_dataframe(
        spark, list(rows), "doc_id bigint, n_tokens bigint"
    )


def test_single_shard_matches_reference_best_fit(lengths, draw):
    sizes = [draw.randint(1, 16) for _ in range(300)]
    assert get_packed_sequences(
        packing.pack_documents(lengths(enumerate(sizes)), COSTS).collect()
    ) == reference_best_fit(sizes, COSTS)


def test_new_sequences_use_lowest_cost_per_token_then_shrink_to_fit(lengths):
    placements = packing.pack_documents(
        lengths(enumerate([13, 9, 3, 2, 1])), COSTS
    ).collect()
    assert get_packed_sequences(placements) == [(16, [13, 3]), (10, [9, 1]), (4, [2])]


def test_shards_pack_each_token_once_with_low_padding_regardless_of_partitioning(
    lengths, draw
):
    sizes = dict(enumerate(int(draw.lognormvariate(6.5, 1.1)) + 1 for _ in range(6000)))
    placements = packing.pack_documents(lengths(sizes.items()), shard_pieces=1000)
    rows = placements.collect()
    pieces = [
        (doc_id, start, min(size - start, 8192))
        for doc_id, size in sizes.items()
        for start in range(0, size, 8192)
    ]
    assert sorted((row.doc_id, row.token_start, row.n_tokens) for row in rows) == pieces
    assert sum(length for length, _ in get_packed_sequences(rows)) < 1.005 * sum(
        sizes.values()
    )
    assert_same_rows(
        packing.pack_documents(
            lengths(reversed(sizes.items())).repartition(3), shard_pieces=1000
        ),
        rows,
    )


def test_handles_edge_case_rows_and_column_name_collisions(lengths):
    docs = lengths([(1, None), (2, 0), (3, -5), (None, 3), (4, 33), *[(5, 6)] * 500])
    rows = packing.pack_documents(
        docs.withColumns({"shard": F.lit(1), "size": F.lit(1)}), COSTS, shard_pieces=50
    ).collect()
    expected = [
        (None, 0, 0, 3),
        (4, 0, 0, 16),
        (4, 0, 16, 16),
        (4, 0, 32, 1),
        *[(5, copy, 0, 6) for copy in range(500)],
    ]
    assert Counter(row[:4] for row in rows) == Counter(
        expected
    ) and get_packed_sequences(rows)
    assert max(Counter(row.sequence_id >> 32 for row in rows).values()) < 100
    assert packing.pack_documents(lengths([])).isEmpty()


def test_documents_can_be_reconstructed_from_assembled_sequences(spark, draw):
    tokens_by_doc = {
        doc_id: [draw.randrange(1, 99) for _ in range(draw.randint(1, 40))]
        for doc_id in range(50)
    }
    encoded = create_local_dataframe(
        spark, list(tokens_by_doc.items()), "doc_id bigint, token_ids array<int>"
    )
    placements = packing.pack_documents(
        encoded.withColumn("n_tokens", F.size("token_ids")), COSTS
    )
    reconstructed = {
        doc_id: [None] * len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for row in packing.assemble_sequences(placements, encoded, pad_id=0).collect():
        assert len(row.token_ids) in COSTS and not any(
            row.token_ids[sum(piece.n_tokens for piece in row.pieces) :]
        )
        for offset, doc_id, start, size in row.pieces:
            reconstructed[doc_id][start : start + size] = row.token_ids[
                offset : offset + size
            ]
    assert reconstructed == tokens_by_doc


def test_assembles_each_row_once_with_duplicate_rows_and_keys(spark):
    rows = [
        *[(1, [1, 2, 3])] * 3,
        (1, [4, 5, 6]),
        (1, [7, 8]),
        (None, [9]),
        (None, [10]),
        (2, None),
        (3, []),
    ]
    rows += [(4, list(range(11, 31))), (4, list(range(31, 52)))]
    encoded = create_local_dataframe(spark, rows, "doc_id bigint, token_ids array<int>")
    placements = packing.pack_documents(
        encoded.selectExpr("doc_id", "size(token_ids) AS n_tokens"), {4: 5, 8: 9}
    )
    sequences = packing.assemble_sequences(placements, encoded, pad_id=0).collect()
    assert {len(row.token_ids) for row in sequences} <= {4, 8}
    actual = sorted(token for row in sequences for token in row.token_ids if token)
    assert actual == sorted(token for _, tokens in rows for token in tokens or [])
    assert packing.assemble_sequences(
        placements.limit(0), encoded.limit(0), pad_id=0
    ).isEmpty()
