"""Helpers for processing Arrow batches of text within a Spark task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The operators need up to 40 bytes of working memory per byte of text.
_BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes, unless a size is already configured."""
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    return df


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_equal_runs(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each row into runs of equal values. Return each run's row index, start offset in `values` and length."""
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        np.searchsorted(offsets, boundaries[:-1], "right") - 1,
        boundaries[:-1],
        np.diff(boundaries),
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists into their flattened values, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_unicode_characters() -> pa.StringArray:
    """Return one string per code point, for building lookup tables. Surrogates become question marks."""
    text = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    data = text.encode(errors="replace")
    return binary_array(data, character_offsets(data)).cast(pa.string())


def character_offsets(data: bytes) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset of the last one."""
    return np.flatnonzero(np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True))


def binary_array(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, with per-text offsets. Splitting matches `columns.split_words`."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        values = word_lists.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        offsets = list_offsets(word_lists)
        return cls(
            values.filter(is_word),
            offsets - np.searchsorted(np.flatnonzero(~is_word), offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            encoded.indices.to_numpy()
        ]


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash for each full sliding window of `window_size` items."""
    window_hashes = hashes[: max(0, len(hashes) - window_size + 1)].copy()
    for offset in range(1, window_size):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += hashes[offset : offset + len(window_hashes)]
    return window_hashes
