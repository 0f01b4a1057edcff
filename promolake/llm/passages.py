"""Cross-document passage deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash of its word n-grams. Identical windows have the same
minimiser, and adjacent windows usually do too, so a whole run of windows is shuffled to its
minimiser's bucket as one string, a super-k-mer. Each bucket sorts its windows by their words.
Hashes are used only for partitioning; windows are always compared exactly.

1. Aggregate by minimiser, without shuffling any text, to find those that occur in multiple documents.
   Only their windows, the candidates (`suspects`), can be duplicates.
2. Merge the candidates into super-k-mers. Map-side aggregation keeps only the earliest of identical
   strings, so duplicates cannot skew a bucket. If a minimiser is a hot key, occurring in many distinct
   strings, its windows are instead partitioned individually by their own hash.
3. Find the earliest document for each window in a bucket. Remove the candidates in all other documents.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolake.functions.rows import unique_column_name
from promolake.llm.batches import (
    Words,
    find_equal_runs,
    limit_arrow_batch_size,
    list_array,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from promolake.llm.columns import WHITESPACE_PATTERN, WORD_PATTERN, with_struct_fields
from promolake.llm.groups import get_shuffle_partitions, with_group_aggregates
from promolake.session import checkpoint_reliably

# Target number of super-k-mers per bucket, also used as the Arrow batch size when emitting them.
_STRINGS_PER_BUCKET = 2048

_MAX_RANK = 2**63 - 1
_RUNS_SCHEMA = "rank bigint, version bigint, start int, n_windows int, minimiser bigint, variant int"
_SUPER_KMERS_SCHEMA = (
    "rank bigint, version bigint, minimiser bigint, words string, starts array<int>"
)
_FIRST_WINDOWS_SCHEMA = "rank bigint, version bigint, start int, n_windows int"
_REMOVALS_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, n_words: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    key: str = "doc_id",
    text: str = "text",
    minimiser_words: int = 10,
    crowd: int = 1024,
) -> DataFrame:
    """Remove every span of `window` consecutive words that also occurs in a document with a smaller key.

    Windows are matched against the original input, so the earliest document keeps every occurrence of a
    passage. Words are removed from `text` along with their trailing whitespace. Add `n_words` (before
    removal), `n_removed` and `removed_spans` (zero-based word offsets), replacing columns of the same names.

    Every row is returned, so empty input stays empty. Null texts and texts shorter than the window are
    unchanged, and long texts are not truncated. Keys must be integers, and nulls sort last. Different texts
    with the same key are ordered by hash, and duplicate rows count as one document and get the same result.
    `minimiser_words` and `crowd`, the hot-key threshold in distinct strings per minimiser, affect only performance.
    """
    if window < 1 or minimiser_words < 1:
        raise ValueError("A window and a minimiser need at least one word")
    doc_key = F.struct(
        F.coalesce(F.col(key).cast("bigint"), F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64(text).alias("version"),
    ).alias("doc")
    texts = limit_arrow_batch_size(docs).select(doc_key, F.col(text).alias("text"))
    runs = texts.mapInArrow(
        partial(_minimiser_runs, window=window, span=min(window, minimiser_words)),
        _RUNS_SCHEMA,
    )
    candidates = checkpoint_reliably(
        _find_candidate_runs(checkpoint_reliably(runs), crowd)
    )
    n_candidate_runs = candidates.agg(F.sum(F.size("suspects"))).first()[0] or 0
    n_buckets = max(
        n_candidate_runs // _STRINGS_PER_BUCKET, 8 * get_shuffle_partitions(docs)
    )

    # Both joins pass whole rows to Python, so Spark shuffles the texts once and reuses the exchange.
    rows = docs.select(doc_key, F.struct("*").alias("row"))
    text_field = docs.select(text).columns[0]

    def join_to_docs(doc_runs: DataFrame) -> DataFrame:
        keyed = doc_runs.withColumn("doc", F.struct("rank", "version")).drop(
            "rank", "version"
        )
        return rows.join(keyed, "doc", "left")

    first_windows = (
        join_to_docs(candidates)
        .mapInArrow(
            partial(_super_kmers, window=window, text=text_field), _SUPER_KMERS_SCHEMA
        )
        .groupBy(
            F.pmod(
                F.coalesce("minimiser", F.xxhash64("words")), F.lit(n_buckets)
            ).alias("bucket"),
            "words",
        )
        .agg(F.min(F.struct("rank", "version", "starts")).alias("earliest"))
        .select("bucket", "words", "earliest.*")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_first_windows(bucket, window), _FIRST_WINDOWS_SCHEMA
        )
        .groupBy("rank", "version")
        .agg(F.collect_list(F.struct("start", "n_windows")).alias("firsts"))
    )
    temp_column = unique_column_name(docs)
    result_fields = (
        StructType().add(text_field, "string").fields
        + StructType.fromDDL(_REMOVALS_SCHEMA).fields
    )
    deduplicated = join_to_docs(
        candidates.join(first_windows, ["rank", "version"], "left")
    ).mapInArrow(
        partial(_remove_repeats, window=window, text=text_field),
        StructType([rows.schema["row"]]).add("cut", StructType(result_fields)),
    )
    result_struct = F.col(temp_column).withField(
        f"`{text_field}`", F.coalesce(F.col(temp_column)[text_field], text)
    )
    return with_struct_fields(
        deduplicated.select("row.*", F.col("cut").alias(temp_column)), result_struct
    ).drop(temp_column)


def _minimiser_runs(
    batches: Iterator[pa.RecordBatch], window: int, span: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same minimiser. Runs with identical words share a `variant`."""
    for batch in batches:
        words = Words.of(batch["text"])
        n_windows = np.maximum(words.counts - window + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], n_windows)
        window_offsets = lengths_to_offsets(n_windows)
        minimisers = hashes = rolling_hashes(words.hashes(), span).view(np.int64)
        for step in _doubling_steps(window - span + 1):
            minimisers = np.minimum(minimisers[:-step], minimisers[step:])

        doc_indices, run_starts, run_lengths = find_equal_runs(
            minimisers[window_starts], window_offsets
        )
        word_starts = window_starts[run_starts]
        variant = (
            31 * hashes[word_starts]
            + hashes[word_starts + run_lengths - 1 + window - span]
        )
        yield pa.record_batch(
            {
                "rank": batch["doc"].field("rank").take(doc_indices),
                "version": batch["doc"].field("version").take(doc_indices),
                "start": (run_starts - window_offsets[doc_indices]).astype(np.int32),
                "n_windows": run_lengths.astype(np.int32),
                "minimiser": minimisers[word_starts],
                "variant": variant.astype(np.int32),
            }
        )


def _find_candidate_runs(runs: DataFrame, crowd: int) -> DataFrame:
    """Collect each document's runs whose minimiser occurs in another document. Hot minimisers are set to null."""
    doc_key = F.struct("rank", "version")
    aggregates = {
        "earliest": F.min(doc_key),
        "latest": F.max(doc_key),
        "n_variants": F.approx_count_distinct("variant", 0.2),
    }
    partition_key = F.when(F.col("n_variants") < crowd, F.col("minimiser")).alias(
        "minimiser"
    )
    return (
        with_group_aggregates(runs, "minimiser", aggregates)
        .filter("earliest != latest")
        .groupBy("rank", "version")
        .agg(
            F.collect_set(F.struct("start", "n_windows", partition_key)).alias(
                "suspects"
            )
        )
    )


def _super_kmers(
    batches: Iterator[pa.RecordBatch], window: int, text: str
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct super-k-mer in each document's candidate runs, with all its start offsets."""

    def generate_rows() -> Iterator[tuple]:
        for batch in batches:
            batch = batch.filter(batch["suspects"].is_valid())
            runs = zip(
                *[field.to_pylist() for field in batch["suspects"].flatten().flatten()]
            )
            texts = batch["row"].field(text).to_pylist()
            run_counts = np.diff(list_offsets(batch["suspects"]))
            for doc, content, n_runs in zip(
                batch["doc"].to_pylist(), texts, run_counts
            ):
                words, starts_by_kmer = content.encode().split(), defaultdict(list)
                for run_start, n_windows, minimiser in islice(runs, n_runs):
                    step = 1 if minimiser is None else n_windows
                    for start in range(run_start, run_start + n_windows, step):
                        starts_by_kmer[
                            minimiser,
                            b" ".join(words[start : start + step + window - 1]),
                        ].append(start)
                yield from (
                    (doc["rank"], doc["version"], *kmer, starts)
                    for kmer, starts in starts_by_kmer.items()
                )

    dtypes = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()))
    rows = generate_rows()
    while chunk := list(islice(rows, _STRINGS_PER_BUCKET)):
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*chunk), dtypes)
        ]
        yield pa.record_batch(
            columns, ["rank", "version", "minimiser", "words", "starts"]
        )


def _find_first_windows(bucket: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows in a bucket that do not occur in an earlier document.

    Windows are sorted by prefix doubling: two n-grams get the same ID if their halves have the same IDs.
    """
    (kmers,) = (
        bucket.sort_by([("rank", "ascending"), ("version", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    words = Words.of(kmers["words"])
    ngram_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    for step in _doubling_steps(window):
        ngram_ids = np.unique(
            ngram_ids[:-step] << 32 | ngram_ids[step:], return_inverse=True
        )[1]

    n_windows = words.counts - window + 1
    ngram_ids = ngram_ids[concat_ranges(words.offsets[:-1], n_windows)]
    source_rows = np.repeat(np.arange(len(kmers)), n_windows)
    first_row_by_id = np.full(ngram_ids.max() + 1, len(kmers))
    np.minimum.at(first_row_by_id, ngram_ids, source_rows)
    rank = kmers["rank"].to_numpy()
    version = kmers["version"].to_numpy()
    first_rows = first_row_by_id[ngram_ids]
    is_first = (rank[source_rows] == rank[first_rows]) & (
        version[source_rows] == version[first_rows]
    )

    kmer_indices, run_offsets, run_lengths = _find_true_runs(
        is_first, lengths_to_offsets(n_windows)
    )
    starts = kmers["starts"].take(kmer_indices)
    run_indices = starts.value_parent_indices().to_numpy()
    return pa.table(
        {
            "rank": rank[kmer_indices[run_indices]],
            "version": version[kmer_indices[run_indices]],
            "start": starts.flatten().to_numpy() + run_offsets[run_indices],
            "n_windows": run_lengths[run_indices],
        }
    )


def _remove_repeats(
    batches: Iterator[pa.RecordBatch], window: int, text: str
) -> Iterator[pa.RecordBatch]:
    """Emit each row with its word counts, removed spans and deduplicated text (null if nothing was removed)."""
    word_with_whitespace = re.compile(
        f"(?:^{WHITESPACE_PATTERN}+)?{WORD_PATTERN}{WHITESPACE_PATTERN}*"
    )
    for batch in batches:
        texts = batch["row"].field(text)
        offsets = Words.of(texts).offsets
        repeat_starts = np.flatnonzero(
            _window_start_mask(batch["suspects"], offsets)
            & ~_window_start_mask(batch["firsts"], offsets)
        )
        is_removed = _coverage_mask(repeat_starts, repeat_starts + window, offsets[-1])
        doc_indices, starts, lengths = _find_true_runs(is_removed, offsets)

        new_texts = [None] * len(batch)
        for row in set(doc_indices.tolist()):
            words = word_with_whitespace.findall(texts[row].as_py())
            new_texts[row] = "".join(
                compress(words, (~is_removed[offsets[row] : offsets[row + 1]]).tolist())
            )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        spans = list_array(
            pa.StructArray.from_arrays([starts, lengths], ["start", "n_words"]),
            span_offsets,
        )
        fields = [
            pa.array(new_texts, texts.type),
            np.diff(offsets),
            np.diff(lengths_to_offsets(lengths)[span_offsets]),
            spans,
        ]
        result = pa.StructArray.from_arrays(
            fields, [text, "n_words", "n_removed", "removed_spans"]
        )
        yield pa.record_batch({"row": batch["row"], "cut": result})


def _window_start_mask(runs: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask over a batch's words that is true where a window in `runs` starts."""
    flat_runs = runs.flatten()
    starts = (
        np.repeat(offsets[:-1], np.diff(list_offsets(runs)))
        + flat_runs.field("start").to_numpy()
    )
    return _coverage_mask(
        starts, starts + flat_runs.field("n_windows").to_numpy(), offsets[-1]
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start offset within the row, and length of each run of true values."""
    row, start, length = find_equal_runs(mask, offsets)
    is_true = mask[start]
    return (
        row[is_true],
        (start - offsets[row])[is_true].astype(np.int32),
        length[is_true].astype(np.int32),
    )


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from width 1 to `length`, at most doubling it at each step."""
    width = 1
    while width < length:
        step = min(width, length - width)
        yield step
        width += step
