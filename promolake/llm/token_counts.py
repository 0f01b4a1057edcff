"""Exact BPE token counting that skips merging for pre-tokens known to encode as a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.batches import limit_arrow_batch_size, lengths_to_offsets
from promolake.llm.bpe import merge_words
from promolake.llm.columns import with_struct_fields
from promolake.llm.vocabulary import Vocabulary, load_vocabulary


def find_whole_tokens(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary entries that encode as a single token, verified by running BPE on each.

    Being in the vocabulary isn't enough: a higher-priority merge can prevent an entry's own merge from applying.
    """
    return vocabulary.tokens.filter(
        pc.equal(pc.list_value_length(merge_words(vocabulary.tokens, vocabulary)), 1)
    )


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, which matches `bpe.encode`, and `n_whole_tokens`, the number that needed no merging.

    Single-token entries are computed once, before any text is read. There is no shuffle, and `docs` may be a stream.
    Null or empty text has zero tokens, and long text is not truncated. Duplicate rows are preserved,
    existing columns with the same names are overwritten, and empty input produces empty output.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    whole_tokens = find_whole_tokens(vocabulary)

    @F.arrow_udf("n_tokens bigint, n_whole_tokens bigint")
    def token_counts(texts: pa.Array) -> pa.Array:
        pre_tokens, text_offsets = vocabulary.pre_tokens(texts)
        is_whole = np.asarray(pc.is_in(pre_tokens.dictionary, whole_tokens), bool)
        counts = np.ones(len(is_whole), np.int32)
        counts[~is_whole] = pc.list_value_length(
            merge_words(pre_tokens.dictionary.filter(~is_whole), vocabulary)
        )
        totals = [
            np.diff(
                lengths_to_offsets(values[pre_tokens.indices.to_numpy()])[text_offsets]
            )
            for values in (counts, is_whole)
        ]
        return pa.StructArray.from_arrays(totals, ["n_tokens", "n_whole_tokens"])

    return with_struct_fields(limit_arrow_batch_size(docs), token_counts(text))
