"""Near-duplicate detection using MinHash, LSH banding and connected components.

Documents with identical shingle sets are linked directly and reduced to one representative.
Representatives share an LSH bucket if a signature band matches. A bucket's pairs are never materialised:

1. Each member is compared with the bucket's hub, the member with the highest centrality (`company`,
   the total size of its non-singleton buckets). This connects most of a cluster at a cost linear in its size.
2. Members that remain unmatched are compared with every other member. Those with too many unique
   shingles to reach the similarity threshold are pruned first, which loses no edges.

Comparisons run in tiles of bounded size, first on signatures and then on the full shingle sets. Each
tile returns only the edges that merge two components.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.llm.batches import (
    Words,
    limit_arrow_batch_size,
    list_array,
    list_offsets,
    lengths_to_offsets,
    rolling_hashes,
)
from promolake.llm.columns import with_struct_fields, with_joined_columns
from promolake.llm.components import connected_components
from promolake.llm.groups import with_group_aggregates
from promolake.operators.joins import broadcast_if_small
from promolake.session import checkpoint_reliably

_SHINGLE_BATCH_SIZE = 512

# Fixed per-document overhead added to the shingle count, so tiles of tiny documents stay bounded too.
_DOCUMENT_WEIGHT = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH parameters.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent` percent. The bands and the signature filter are each sized for a false negative rate
    of at most `miss_rate` at that threshold. Each side of a tile holds about `tile_shingles` shingles,
    which affects only performance.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 128
    miss_rate: float = 1e-6
    seed: int = 0
    tile_shingles: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or not self.band_rows:
            raise ValueError(
                "MinHash needs a word per shingle, a percentage above 0 and enough hashes"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of hashes per band that satisfies `miss_rate`, which minimises false positives."""
        threshold, n = self.percent / 100, self.n_hashes
        return max(
            (
                rows
                for rows in range(1, n + 1)
                if (1 - threshold**rows) ** (n // rows) <= self.miss_rate
            ),
            default=0,
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature hashes required before a pair's shingle sets are compared."""
        threshold, n = self.percent / 100, self.n_hashes
        probabilities = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        )
        return sum(
            cumulative <= self.miss_rate for cumulative in accumulate(probabilities)
        )

    def reaches(self, n_shared, size, other_size):
        """Return whether two sets sharing `n_shared` shingles meet the threshold. Accepts scalars, arrays or columns."""
        return 100 * n_shared >= self.percent * (size + other_size - n_shared)


def find_components(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning only `key`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the smallest key in the connected component, and the document with that key is
    `kept`. Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle
    gets a single shingle of all its words. Shingles are compared by 64-bit hashes.

    Null or blank texts and rows with a null key match nothing and are kept. Keys must be integers.
    Rows that share a key are one document, which can match through any of its texts. The threshold
    is inclusive, long texts are not truncated, and empty input returns no rows.
    """
    texts = limit_arrow_batch_size(docs).select(
        F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")
    )
    sketches = with_struct_fields(texts, _sketch(minhash, with_shingles=False))
    sketches = checkpoint_reliably(
        sketches.select(
            "id", "n_shingles", "digest", _lsh_buckets(minhash).alias("buckets")
        )
    )
    eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    exact_groups = checkpoint_reliably(
        with_group_aggregates(eligible, "digest", {"original": F.min("id")})
    )

    edges = _find_similarity_edges(
        exact_groups.filter("id = original"), texts, minhash
    ).union(exact_groups.select("id", "original"))
    components = connected_components(edges).withColumnRenamed("node", "id")
    return with_joined_columns(sketches, "id", components).select(
        F.col("id").alias(key),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_components` marks as `kept`, unchanged."""
    duplicate_keys = checkpoint_reliably(
        find_components(docs, minhash, key, text).filter(~F.col("kept")).select(key)
    )
    return docs.join(
        broadcast_if_small(duplicate_keys),
        docs[key] == duplicate_keys[key],
        "left_anti",
    )


def _find_similarity_edges(
    representatives: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough edges between distinct shingle sets to connect all similar documents that share a bucket."""
    banded = representatives.select(
        "id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    candidates = checkpoint_reliably(
        with_group_aggregates(banded, "bucket", {"size": F.count("*")})
        .filter("size > 1")
        .groupBy("id", "n_shingles")
        .agg(F.collect_set("bucket").alias("buckets"), F.sum("size").alias("company"))
    )
    centrality = broadcast_if_small(
        checkpoint_reliably(
            candidates.groupBy("id").agg(F.max("company").alias("company"))
        )
    )
    shingle_sets = with_struct_fields(
        texts.join(centrality, "id").distinct(), _sketch(minhash, with_shingles=True)
    )
    shingle_sets = checkpoint_reliably(
        shingle_sets.select("id", "company", "signature", "shingles")
    )

    weight = (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    members = candidates.select(
        "id", "n_shingles", "company", weight, F.explode("buckets").alias("bucket")
    )
    aggregates = {
        "hub": _most_central("id"),
        "bucket_weight": F.sum("weight"),
        "size": F.count("*"),
    }
    spokes = checkpoint_reliably(
        with_group_aggregates(members, "bucket", aggregates).filter("id != hub")
    )
    hub_edges = checkpoint_reliably(
        _compare_within_tiles(_build_hub_tiles(spokes, minhash), shingle_sets, minhash)
    )

    # An anchor is a provisional component label: documents that share one are already connected.
    anchors = (
        hub_edges.groupBy("other")
        .agg(_most_central("id").alias("anchor"))
        .withColumnRenamed("other", "id")
    )
    spokes = spokes.filter("size > 2").drop(*aggregates).join(anchors, "id", "left")
    spokes = spokes.withColumn("anchor", F.coalesce("anchor", "id"))
    remaining_edges = _compare_within_tiles(
        _build_unmatched_tiles(
            _find_unresolved_spokes(checkpoint_reliably(spokes), shingle_sets, minhash),
            minhash,
        ),
        shingle_sets,
        minhash,
    )
    return hub_edges.union(remaining_edges).select("id", "other")


def _build_hub_tiles(spokes: DataFrame, minhash: MinHash) -> DataFrame:
    """Build tiles that pair a hub with a block of its spokes, deduplicating hub-spoke pairs across buckets.

    Only the hub is replicated across tiles, so these can be a quarter of the usual size.
    """
    pairs = spokes.groupBy("hub", "id").agg(
        (4 * F.max("bucket_weight")).alias("weight")
    )
    n_blocks = _n_blocks("weight", minhash)
    tile = F.xxhash64("hub", n_blocks, F.pmod(F.xxhash64("id"), n_blocks))
    assignments = pairs.select(
        tile.alias("tile"), F.expr("stack(2, hub, true, id, false) AS (id, asks)")
    ).distinct()
    return assignments.withColumn("anchor", F.col("id"))


def _find_unresolved_spokes(
    spokes: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the spokes of buckets with multiple anchors, pruning those that cannot match any other spoke."""
    aggregates = {
        "main": _most_central("anchor"),
        "low": F.min("anchor"),
        "high": F.max("anchor"),
        "smallest": F.min("n_shingles"),
    }
    unresolved = checkpoint_reliably(
        with_group_aggregates(spokes, "bucket", aggregates).filter("low != high")
    )
    unresolved_sets = shingle_sets.join(
        broadcast_if_small(unresolved.select("id").distinct()), "id", "left_semi"
    )
    unique_shingles = (
        unresolved_sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n_holders"), F.min("id").alias("id"))
        .filter("n_holders = 1")
    )
    max_overlap = (
        unresolved_sets.select("id", F.size("shingles").alias("n"))
        .union(unique_shingles.select("id", F.lit(-1)))
        .groupBy("id")
        .agg(F.sum("n").alias("n_shareable"))
    )
    can_match = minhash.reaches(
        F.col("n_shareable"), F.col("n_shingles"), F.col("smallest")
    )
    is_unmatched = (F.col("anchor") != F.col("main")).alias("is_stray")
    members = unresolved.join(max_overlap, "id").filter(can_match)
    return checkpoint_reliably(
        members.select("bucket", "id", "weight", "anchor", is_unmatched)
    )


def _build_unmatched_tiles(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Build tiles that pair each block of a bucket's unmatched members with each block of all its members.

    Buckets with the same members and `is_stray` flags map to the same tiles, so they are compared only once.
    """
    aggregates = {
        "roster": F.bit_xor(F.xxhash64("id", "weight", "is_stray")),
        "all_weight": F.sum("weight"),
        "stray_weight": F.sum(F.when(F.col("is_stray"), F.col("weight"))),
    }
    members = with_group_aggregates(members, "bucket", aggregates).filter(
        "stray_weight > 0 AND all_weight > weight"
    )
    n_rows = _n_blocks("stray_weight", minhash)
    n_columns = _n_blocks("all_weight", minhash)
    is_probe = F.col("asks")
    block = F.col("block")
    id_hash = F.xxhash64("id")
    row = F.when(is_probe, F.pmod(id_hash, n_rows)).otherwise(block)
    column = F.when(is_probe, block).otherwise(F.pmod(id_hash, n_columns))
    return (
        members.withColumn(
            "asks", F.explode(F.array_distinct(F.array("is_stray", F.lit(False))))
        )
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.lit(0), F.when(is_probe, n_columns).otherwise(n_rows) - 1)
            ),
        )
        .groupBy(F.xxhash64("roster", row, column).alias("tile"), "id", "anchor")
        .agg(F.max("asks").alias("asks"))
    )


def _compare_within_tiles(
    assignments: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find edges in each tile by comparing every probe row (`asks`) with the rows it is not yet connected to."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids, centrality, is_probe, labels = (
            tile[name].to_numpy().copy() for name in ("id", "company", "asks", "anchor")
        )
        signatures = (
            pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1)
        )
        shingles = np.split(
            pc.list_flatten(tile["shingles"]).to_numpy(),
            list_offsets(tile["shingles"])[1:-1],
        )
        unvisited, edges = np.ones(len(tile), bool), []
        for i in np.flatnonzero(is_probe):
            unvisited[i] = False
            is_candidate = (
                np.count_nonzero(signatures == signatures[i], axis=1)
                >= minhash.least_agreement
            )
            for j in np.flatnonzero(is_candidate & unvisited & (labels != labels[i])):
                if labels[j] != labels[i] and _are_similar(
                    shingles[i], shingles[j], minhash
                ):
                    labels[labels == labels[j]] = labels[i]
                    edges.append((i, j))
        src, dst = np.array(edges, int).reshape(-1, 2).T
        return pa.table({"id": ids[src], "company": centrality[src], "other": ids[dst]})

    return (
        assignments.join(shingle_sets, "id")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "id bigint, company bigint, other bigint")
    )


def _are_similar(left: np.ndarray, right: np.ndarray, minhash: MinHash) -> bool:
    n_shared = np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
    return minhash.reaches(n_shared, len(left), len(right))


def _sketch(minhash: MinHash, with_shingles: bool) -> Column:
    """Compute the size, digest and signature of the shingle set of `text`, optionally including the sorted set."""
    # Multiply-add-shift hashing: the upper 32 bits of (a * x + b) mod 2^64 are strongly universal for 32-bit x.
    multipliers, increments = np.random.PCG64(minhash.seed).random_raw(
        (2, minhash.n_hashes, 1)
    )

    def compute_signature(shingles: np.ndarray) -> np.ndarray:
        keys = shingles.view(np.uint64) >> 32
        min_hashes = np.full(minhash.n_hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashed = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
            hashed += increments
            np.minimum(min_hashes, hashed.min(axis=1), out=min_hashes)
        return (min_hashes >> 32).astype(np.int32)

    @F.arrow_udf(
        "n_shingles bigint, digest binary, signature array<int>, shingles array<bigint>"
    )
    def sketch(texts: pa.Array) -> pa.Array:
        shingle_sets = _shingle_sets(texts, minhash.shingle_words)
        output_sets = (
            shingle_sets
            if with_shingles
            else [shingles[:0] for shingles in shingle_sets]
        )
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": pa.array(
                map(compute_signature, shingle_sets), pa.list_(pa.int32())
            ),
            "shingles": list_array(
                np.concatenate(output_sets),
                lengths_to_offsets([len(shingles) for shingles in output_sets]),
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    return sketch("text")


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    pad_counts = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
    hashes = rolling_hashes(padded, size).view(np.int64)
    offsets = lengths_to_offsets(words.counts + pad_counts)
    sorted_hashes = (
        np.sort(hashes[start : max(start, end - size + 1)])
        for start, end in zip(offsets, offsets[1:])
    )
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in sorted_hashes
    ]


def _lsh_buckets(minhash: MinHash) -> Column:
    rows = minhash.band_rows
    bands = F.sequence(F.lit(0), F.lit(minhash.n_hashes // rows - 1))
    return F.transform(
        bands,
        lambda band: F.xxhash64(band, F.slice("signature", band * rows + 1, rows)),
    )


def _most_central(column: str) -> Column:
    return F.max_by(column, F.struct("company", "id"))


def _n_blocks(weight_column: str, minhash: MinHash) -> Column:
    return F.ceil(F.col(weight_column) / minhash.tile_shingles)
