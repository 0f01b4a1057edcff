"""Test BPE encoding, decoding and token counting against the `tokenizers` library."""

import base64
import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promolake.llm import bpe, queries
from promolake.llm.token_counts import find_whole_tokens, with_token_counts
from promolake.llm.vocabulary import DEFAULT_TOKENIZER_FILE, load_vocabulary
from promolake.session import ConfigurationError, create_local_dataframe
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm import plain

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *" \n\t'stmdlrve1é²!\u00a0\u3000\u0301",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "the",
    "😀",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def encode_with_library(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_with_our_bpe(vocabulary, texts) -> list[list[int]]:
    pre_tokens, offsets = vocabulary.pre_tokens(pa.array(texts, pa.string()))
    merged = bpe.merge_words(pre_tokens.dictionary, vocabulary).take(pre_tokens.indices)
    return [
        merged[start:end].flatten().to_numpy().tolist()
        for start, end in zip(offsets, offsets[1:])
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_library_for_arbitrary_batches(library, vocabulary, texts):
    assert encode_with_our_bpe(vocabulary, texts) == encode_with_library(library, texts)


def test_pre_tokenizer_character_classes_match_library(library, vocabulary):
    characters = [
        chr(code_point)
        for code_point in [
            *range(0xD800),
            *range(0xE000, 0x33500),
            *range(0xE0000, 0xE0200),
        ]
    ]
    texts = [
        "".join(characters[start : start + 2000])
        for start in range(0, len(characters), 1999)
    ]
    pre_tokens, _ = vocabulary.pre_tokens(pa.array(texts))
    expected = [
        text[start:end]
        for text in texts
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [pre_token.decode() for pre_token in pre_tokens.to_pylist()] == expected


def test_encodes_words_near_and_far_above_short_word_limit(library, vocabulary, draw):
    lengths = [*range(bpe.SHORT_WORD_BYTES - 1, bpe.SHORT_WORD_BYTES + 3), 20_000]
    texts = [
        "".join(draw.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", "=", "etaoinsh", "01", " ")
    ]
    assert encode_with_our_bpe(vocabulary, texts) == encode_with_library(library, texts)


def test_round_trip_and_token_counts_match_library_on_sample_documents(
    spark, library, medium_dir, sample_texts
):
    def digest(data) -> str:
        return hashlib.sha256(data).hexdigest()

    encoded = encode_with_library(library, sample_texts.values())
    rows = [
        (doc_id, text.encode(), ids)
        for (doc_id, text), ids in zip(sample_texts.items(), encoded)
    ]
    round_trip = queries.bpe_round_trip(spark, medium_dir)
    assert_same_rows(
        round_trip,
        [
            (doc_id, len(ids), digest(np.array(ids, "<u4")), digest(data))
            for doc_id, data, ids in rows
        ],
    )
    assert get_executed_plan(round_trip).count("token_ids(") == 1
    counts = queries.document_token_counts(spark, medium_dir).drop("n_whole_tokens")
    assert_same_rows(
        counts,
        [(doc_id, len(data), len(ids), len(ids) > 1024) for doc_id, data, ids in rows],
    )


def test_round_trip_uses_one_python_worker_per_task(
    spark, documents, library, tmp_path
):
    texts = [*plain.EDGE_CASE_TEXTS, "a<|endoftext|> b", "It's a long text. " * 30_000]
    documents(texts).write.parquet(queries.DOCUMENTS.path(str(tmp_path)))
    expected = [
        (
            doc_id,
            len(ids),
            *[
                hashlib.sha256(data).hexdigest()
                for data in (np.array(ids, "<u4"), (text or "").encode())
            ],
        )
        for doc_id, (text, ids) in enumerate(
            zip(texts, encode_with_library(library, texts))
        )
    ]
    round_trip = queries.bpe_round_trip(spark, str(tmp_path))
    assert_same_rows(round_trip, expected)
    plan = get_executed_plan(round_trip)
    assert plan.count("ArrowEvalPython") == plan.count("decoded(token_ids(") == 1


def test_handles_edge_case_rows_and_column_name_collisions(documents, library):
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (None, "a<|endoftext|> b"),
        (3, "one"),
        (20, "It's a long text. " * 30_000),
    ]
    docs = documents(rows).withColumns(
        dict.fromkeys(["token_ids", "decoded", "N_TOKENS", "_result"], F.lit("old"))
    )
    result = with_token_counts(bpe.decode(bpe.encode(docs)))
    encoded = encode_with_library(library, [text for _, text in rows])
    expected = [
        (doc_id, ids, text or "", len(ids), "old")
        for (doc_id, text), ids in zip(rows, encoded)
    ]
    assert_same_rows(
        result.select("doc_id", "token_ids", "decoded", "n_tokens", "_result"), expected
    )
    assert with_token_counts(bpe.decode(bpe.encode(documents([])))).isEmpty()


def test_decode_handles_arbitrary_and_invalid_token_ids(spark, library, draw):
    id_sequences = [[draw.randrange(300) for _ in range(30)] for _ in range(50)] + [
        [50256, 60000, 11]
    ]
    rows = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_sequences
    ]
    rows += [(None, ""), ([None, -1, 64], "a")]
    decoded = bpe.decode(
        create_local_dataframe(spark, rows, "token_ids array<int>, wanted string")
    )
    assert all(row.decoded == row.wanted for row in decoded.collect())


def test_decode_with_ids_returns_ids_and_text(spark):
    rows = [([64, 65], "ab"), ([], ""), (None, ""), ([None, -1, 64], "a")]
    decoded = bpe.decode(
        create_local_dataframe(spark, rows, "token_ids array<int>, wanted string"),
        with_ids=True,
    )
    assert_same_rows(decoded.select("decoded.ids", "decoded.text"), rows)


def test_vocabulary_entry_unreachable_by_merges_is_not_a_whole_token(
    documents, tokenizer_file, tmp_path
):
    config = json.loads(tokenizer_file.read_text("utf-8"))
    single_bytes = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"] |= {
        "vocab": {**single_bytes, "bc": 256, "ab": 257, "abc": 258},
        "merges": ["b c", "a b", "ab c"],
    }
    path = tmp_path / "small.json"
    path.write_text(json.dumps({**config, "added_tokens": []}))
    assert [
        token
        for token in find_whole_tokens(load_vocabulary(str(path))).to_pylist()
        if len(token) > 1
    ] == [b"bc", b"ab"]
    counts = with_token_counts(documents(["abc", "ab"]), str(path))
    assert_same_rows(counts, [(0, "abc", 2, 0), (1, "ab", 1, 1)])


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(
    documents, tokenizer_file, sample_texts, draw, name
):
    path = str(tokenizer_file.with_name(name))
    lines = map(str.split, Path(path).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        *sample_texts.values(),
        *plain.EDGE_CASE_TEXTS,
        "\n".join(token.decode(errors="ignore") for token in ranks),
    ]
    texts += [
        "".join(draw.choices(alphabet, k=2000))
        for alphabet in (FRAGMENTS, "a", "etaoinsh", "01")
    ]
    encoded = [encoding.encode_ordinary(text or "") for text in texts]

    result = with_token_counts(
        bpe.decode(bpe.encode(documents(texts), path), path), path
    )
    expected = [
        (doc_id, ids, text or "", len(ids))
        for doc_id, (text, ids) in enumerate(zip(texts, encoded))
    ]
    assert_same_rows(
        result.select("doc_id", "token_ids", "decoded", "n_tokens"), expected
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ConfigurationError, match="byte-level"):
        load_vocabulary(str(tokenizer_file.with_name("word_bpe_49k.json")))
