"""Best-fit decreasing bin packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. Pieces are placed in descending
order of size, each in the open sequence with the least remaining capacity that fits it. If none fits,
a new sequence is opened with the lowest cost per token among the lengths that fit the piece. Finally,
each sequence is resized to the cheapest length that fits its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.operators.joins import join_null_safe, salted_join
from promolake.operators.ordering import with_running_total
from promolake.session import checkpoint_reliably

_PLACEMENT_COLUMNS = (
    "sequence_id",
    "sequence_length",
    "sequence_tokens",
    "sequence_offset",
)
_COPY_BATCH_SIZE = 4096


def training_costs(
    lengths: Iterable[int], overhead: float = 64, attention_parity: int = 65_536
) -> dict[int, float]:
    """Estimate the training cost of each sequence length, including padding, in units of per-token compute.

    The cost is the token count plus a fixed `overhead` and a quadratic attention term.
    `attention_parity` is the length at which attention costs as much as all other layers combined.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


DEFAULT_COSTS = training_costs((512, 1024, 2048, 4096, 8192))


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    key: str = "doc_id",
    length: str = "n_tokens",
    shard_pieces: int = 4096,
) -> DataFrame:
    """Return one row per document piece, with its placement in a training sequence.

    `costs` maps each allowed sequence length to its cost. A piece covers `n_tokens` of the `doc_tokens`
    tokens in document `key`, starting at `token_start`. It is placed at `sequence_offset` in sequence
    `sequence_id`, which has a capacity of `sequence_length` and holds `sequence_tokens` non-padding tokens.

    Pieces are hash-partitioned into shards of about `shard_pieces`, each packed independently, so the
    result does not depend on input order or partitioning. Ties in length are broken by key.
    Null, zero and negative lengths produce no pieces, and a null key is packed like any other. Rows with
    the same key and length are all packed, numbered from 0 in `copy_no`. Other columns are dropped, and
    empty input returns no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Name at least one sequence length, and only positive ones")
    max_length = max(costs)
    doc_sizes = docs.select(
        F.col(key).alias("id"), F.col(length).cast("bigint").alias("size")
    ).filter("size > 0")
    copy_counts = checkpoint_reliably(
        doc_sizes.groupBy("id", "size").agg(F.count("*").alias("n_copies"))
    )
    n_pieces = (
        copy_counts.agg(
            F.sum(F.ceil(F.col("size") / max_length) * F.col("n_copies"))
        ).first()[0]
        or 1
    )

    pieces = (
        _explode_copies(copy_counts)
        .selectExpr(
            "id",
            "size AS doc_tokens",
            "copy_no",
            f"explode(sequence(0, size - 1, {max_length})) AS token_start",
        )
        .selectExpr("*", f"least(doc_tokens - token_start, {max_length}) AS n_tokens")
        .withColumn(
            "shard", F.pmod(F.xxhash64("*"), F.lit(math.ceil(n_pieces / shard_pieces)))
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending")
            for name in ("id", "doc_tokens", "copy_no", "token_start")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
        bins, offsets, lengths, loads = map(
            np.array, pack_best_fit(shard["n_tokens"].to_numpy().tolist(), costs)
        )
        placements = [
            shard["shard"][0].as_py() << 32 | bins,
            lengths[bins],
            loads[bins],
            offsets,
        ]
        return pa.table(
            [*shard.columns, *placements], [*shard.column_names, *_PLACEMENT_COLUMNS]
        )

    schema = pieces.withColumns(
        {name: F.lit(None).cast("bigint") for name in _PLACEMENT_COLUMNS}
    ).schema
    packed = pieces.groupBy("shard").applyInArrow(pack_shard, schema.toNullable())
    return packed.select(
        F.col("id").alias(key),
        "copy_no",
        "token_start",
        "n_tokens",
        *_PLACEMENT_COLUMNS,
        "doc_tokens",
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Pack items by best fit in input order. Return each item's bin and offset, and each bin's length and load."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_bins, bins, offsets, loads = [], [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(length for length in by_unit_cost if length >= size)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bins,
        offsets,
        [next(length for length in by_cost if length >= load) for load in loads],
        loads,
    )


def assemble_sequences(
    placements: DataFrame, encoded: DataFrame, pad_id: int, key: str = "doc_id"
) -> DataFrame:
    """Build the sequences planned by `pack_documents`. `encoded` holds the same documents with their `token_ids`.

    Return `sequence_id`, the padded `token_ids`, and the `pieces` needed to build the attention mask.
    Each row's tokens appear exactly once, even with duplicate rows, duplicate keys or null keys.
    """
    tokens = encoded.select(
        F.col(key).alias("id"), F.xxhash64("token_ids").alias("version"), "token_ids"
    )
    tokens = checkpoint_reliably(
        tokens.groupBy(*tokens.columns).agg(F.count("*").alias("n_copies"))
    )
    doc_sizes = tokens.selectExpr(
        "id", "version", "n_copies", "bigint(size(token_ids)) AS doc_tokens"
    )
    doc_sizes = doc_sizes.filter("doc_tokens > 0")
    copies = _explode_copies(
        with_running_total(doc_sizes, ["id", "doc_tokens"], ["version"], "n_copies")
    )
    copies = copies.selectExpr(
        "id", "doc_tokens", "running_total - n_copies + copy_no AS copy_no", "version"
    )
    pieces = join_null_safe(
        placements.withColumnRenamed(key, "id"), copies, ["id", "doc_tokens", "copy_no"]
    )

    piece_tokens = F.slice(
        "token_ids", F.col("token_start").cast("int") + 1, F.col("n_tokens").cast("int")
    )
    piece = F.struct(
        "sequence_offset", F.col("id").alias(key), "token_start", "n_tokens"
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("sequence_length") - F.col("sequence_tokens")).cast("int")
    )
    return (
        salted_join(checkpoint_reliably(pieces), tokens, ["id", "version"])
        .groupBy("sequence_id", "sequence_length", "sequence_tokens")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(piece.alias("piece"), piece_tokens.alias("ids"))
                )
            ).alias("parts")
        )
        .select(
            "sequence_id",
            F.concat(F.flatten("parts.ids"), padding).alias("token_ids"),
            F.col("parts.piece").alias("pieces"),
        )
    )


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `n_copies` times, numbered by `copy_no`. Explode in two stages to keep the arrays small."""
    blocks = df.selectExpr(
        "*", f"explode(sequence(0, n_copies - 1, {_COPY_BATCH_SIZE})) AS base"
    )
    return blocks.selectExpr(
        "*",
        f"explode(sequence(base, least(base + {_COPY_BATCH_SIZE}, n_copies) - 1)) AS copy_no",
    )
