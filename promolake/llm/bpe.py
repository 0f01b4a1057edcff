"""Byte-level BPE encoding and decoding, with the same results as the `tokenizers` and `tiktoken` libraries.

Merges run once per distinct word in a batch. Each short word occupies a row in two contiguous arrays:
its symbols, and the merge rank of each adjacent pair. Each iteration finds the lowest-ranked pair in
every row, merges it and recomputes the ranks of the two neighbouring pairs.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.batches import (
    limit_arrow_batch_size,
    list_array,
    list_offsets,
    lengths_to_offsets,
)
from promolake.llm.columns import with_struct_fields
from promolake.llm.vocabulary import NO_MERGE, Vocabulary, load_vocabulary, pair_key

# Scanning is quadratic in word length, so longer words use a heap of candidate pairs instead.
SHORT_WORD_BYTES = 256

_NO_TOKEN = -1


def encode(
    df: DataFrame,
    tokenizer_path: str | None = None,
    text: str = "text",
    chained: bool = False,
) -> DataFrame:
    """Tokenize each text into a `token_ids` column. Requires no shuffle and supports streaming DataFrames.

    No tokens are inserted, truncated or padded, and special tokens in the text map to their ids. Null or
    empty text yields no tokens. Rank ties merge the leftmost pair first. Every row, including duplicates,
    gets its own result, overwriting any column of the same name. Empty input produces empty output.

    Set `chained` if the ids are consumed by a single Arrow UDF, such as the one in `decode`. Spark then runs both
    in one Python worker without sending the ids to the JVM, but any other consumer may trigger re-encoding.
    """
    vocab = load_vocabulary(tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        pre_tokens, text_offsets = vocab.pre_tokens(texts)
        ids = merge_words(pre_tokens.dictionary, vocab).take(pre_tokens.indices)
        return list_array(ids.flatten(), list_offsets(ids)[text_offsets])

    if chained:
        return limit_arrow_batch_size(df).withColumn("token_ids", encode_batch(text))
    return with_struct_fields(
        limit_arrow_batch_size(df), F.struct(encode_batch(text).alias("token_ids"))
    )


def decode(
    df: DataFrame,
    tokenizer_path: str | None = None,
    ids_col: str = "token_ids",
    with_ids: bool = False,
) -> DataFrame:
    """Decode token ids, including special tokens, into a `decoded` text column.

    A null list yields an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Every row gets its own result, overwriting any column of the same name.

    If `with_ids` is set, `decoded` is a struct of `ids` and `text`. Spark only chains single-argument
    UDFs, so this lets a downstream Arrow UDF read both in the same worker.
    """
    tokens = load_vocabulary(tokenizer_path).tokens

    @F.arrow_udf("ids array<int>, text string" if with_ids else "string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
            flat_ids,
            None,
        )
        text_bytes = pc.binary_join(
            list_array(tokens.take(valid_ids).fill_null(b""), list_offsets(id_lists)),
            b"",
        )
        texts = pa.array(
            [data.decode(errors="replace") for data in text_bytes.to_pylist()],
            pa.string(),
        )
        return (
            pa.StructArray.from_arrays([id_lists, texts], ["ids", "text"])
            if with_ids
            else texts
        )

    return limit_arrow_batch_size(df).withColumn("decoded", decode_batch(ids_col))


def merge_words(words: pa.Array, vocab: Vocabulary) -> pa.ListArray:
    """Apply BPE merges and return the token ids of each pre-token."""
    lengths = pc.binary_length(words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    data = pc.binary_join(list_array(words.cast(pa.binary()), [0, len(words)]), b"")[
        0
    ].as_py()
    byte_ids = vocab.byte_ids[np.frombuffer(data, np.uint8)]

    # Each word's tokens are written starting at the offset of its first byte.
    ids = np.full(len(data), _NO_TOKEN, np.int32)
    needs_merge = np.ones(len(words), bool)
    for token, token_id in vocab.special_ids.items():
        is_match = np.asarray(pc.equal(words, token.encode()))
        ids[offsets[:-1][is_match]] = token_id
        needs_merge &= ~is_match
    if vocab.listed_words_win:
        vocab_ids = pc.index_in(words.cast(pa.binary()), vocab.tokens)
        is_match = np.asarray(vocab_ids.is_valid(), bool) & (lengths > 0)
        ids[offsets[:-1][is_match]] = vocab_ids.filter(is_match)
        needs_merge &= ~is_match
    is_short = needs_merge & (lengths <= SHORT_WORD_BYTES)
    _merge_short_words(byte_ids, offsets[:-1][is_short], lengths[is_short], vocab, ids)
    for word_index in np.flatnonzero(needs_merge & ~is_short):
        merged = _merge_long_word(
            byte_ids[offsets[word_index] : offsets[word_index + 1]].tolist(), vocab
        )
        ids[offsets[word_index] : offsets[word_index] + len(merged)] = merged

    is_token = ids != _NO_TOKEN
    return list_array(ids[is_token], lengths_to_offsets(is_token)[offsets])


def _merge_short_words(
    byte_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    vocab: Vocabulary,
    out_ids: np.ndarray,
) -> None:
    """Merge words into `out_ids`. Rows shrink by one symbol per step; words are added when the width matches."""
    max_length = int(lengths.max(initial=0))
    offsets = np.empty((0, 1), np.int64)
    symbols, ranks = np.empty((0, max_length + 1), np.int32), np.empty(
        (0, max_length), np.uint32
    )
    for width in range(max_length, 0, -1):
        columns = np.arange(width)
        new_offsets = starts[lengths == width, None]
        if len(new_offsets):
            # The padding column is a sentinel both after the last symbol and, as index -1, before the first.
            new_symbols = np.pad(
                byte_ids[new_offsets + columns],
                ((0, 0), (0, 1)),
                constant_values=_NO_TOKEN,
            )
            offsets, symbols = np.concatenate([offsets, new_offsets]), np.concatenate(
                [symbols, new_symbols]
            )
            ranks = np.concatenate(
                [ranks, vocab.ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )

        merge_pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(ranks)), merge_pos]
        done = min_rank == NO_MERGE
        out_ids[offsets[done] + columns] = symbols[done, :-1]
        offsets, symbols, ranks, merge_pos, min_rank = (
            x[~done] for x in (offsets, symbols, ranks, merge_pos, min_rank)
        )

        rows = np.arange(len(symbols))
        is_before_merge = columns < merge_pos[:, None]
        symbols = np.where(is_before_merge, symbols[:, :-1], symbols[:, 1:])
        ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        symbols[rows, merge_pos] = merged = vocab.merged_ids[min_rank]
        ranks[rows, merge_pos - 1] = vocab.ranks(symbols[rows, merge_pos - 1], merged)
        ranks[rows, merge_pos] = vocab.ranks(merged, symbols[rows, merge_pos + 1])


def _merge_long_word(symbols: list[int], vocab: Vocabulary) -> list[int]:
    """Apply the same merges in the same order as `_merge_short_words`, using a heap and a linked list."""
    symbols = [_NO_TOKEN, *symbols, _NO_TOKEN]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    heap = []

    def push_pair(left: int) -> None:
        key = pair_key(symbols[left], symbols[next_pos[left]])
        if key in vocab.pairs:
            heapq.heappush(heap, (vocab.pairs.get_loc(key), left, key))

    for pos in range(1, len(symbols) - 2):
        push_pair(pos)
    while heap:
        rank, left, key = heapq.heappop(heap)
        right = next_pos[left]
        if pair_key(symbols[left], symbols[right]) == key:
            symbols[left], symbols[right] = int(vocab.merged_ids[rank]), _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_pair(prev_pos[left])
            push_pair(left)
    return [symbol for symbol in symbols if symbol != _NO_TOKEN]
