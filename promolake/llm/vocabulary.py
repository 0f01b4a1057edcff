"""A byte-level BPE vocabulary as flat arrays, and the cutting of texts into pre-tokens."""

import base64
import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from promolake.llm.batches import (
    binary_array,
    character_offsets,
    code_points,
    all_unicode_characters,
    lengths_to_offsets,
)
from promolake.session import ConfigurationError

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
NO_MERGE = np.iinfo(np.uint32).max

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# The endings that form a pre-token of their own after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class Vocabulary:
    """What a task needs of a tokenizer. Its size, a few megabytes, is fixed by the tokenizer's file.

    With `listed_words_win`, a pre-token that is itself listed is that token, whatever merging would make of it.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    special_ids: dict[str, int]
    character_kinds: np.ndarray
    listed_words_win: bool = False

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair of token ids in the list of merges, or `NO_MERGE`."""
        found = self.pairs.get_indexer(pair_key(left.astype(np.int64), right).ravel())
        return found.astype(np.uint32).reshape(left.shape)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pre-tokens of a batch of texts, laid end to end, and the offsets of each text's among them.

        A special token's string is one pre-token wherever it stands.
        """
        special = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.special_ids, key=len)[::-1])) or '(?!)'})"
        )
        split_texts = [special.split(text or "") for text in texts.to_pylist()]
        segments = [segment for parts in split_texts for segment in parts]
        edges = lengths_to_offsets([len(segment) for segment in segments])
        joined = "".join(segments)

        is_start = _pre_token_starts(code_points(joined), edges, self.character_kinds)
        for place, segment in enumerate(segments):
            if segment in self.special_ids:
                is_start[edges[place] + 1 : edges[place + 1]] = False
        starts = np.flatnonzero(is_start)

        data = joined.encode()
        text_edges = edges[lengths_to_offsets([len(parts) for parts in split_texts])]
        pieces = binary_array(data, character_offsets(data)[starts])
        return pieces.dictionary_encode(), np.searchsorted(starts, text_edges)


def pair_key(left, right):
    """One number for a pair of token ids; negative if either is."""
    return left << 32 | right


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a `tokenizers` JSON file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`, or a `.tiktoken` file of ranks.

    A file of ranks names no special tokens and no split pattern; its texts are cut by the byte-level one.
    Executors needn't see the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "Pass the path of a tokenizer file, or set TOKENIZER_DIR"
        )
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    parse = _parse_ranks if file.suffix == ".tiktoken" else _parse_json
    return parse(file.read_text("utf-8"))


@lru_cache(maxsize=2)
def _parse_ranks(content: str) -> Vocabulary:
    """Any two tokens that spell a third may merge, at that one's rank."""
    ids = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, content.strip().splitlines())
    }
    tokens = {rank: token for token, rank in ids.items()}
    merges = {
        pair_key(ids[token[:cut]], ids[token[cut:]]): rank
        for rank, token in sorted(tokens.items())
        for cut in range(1, len(token))
        if token[:cut] in ids and token[cut:] in ids
    }
    return Vocabulary(
        tokens=_build_token_array(tokens),
        byte_ids=np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
        pairs=pd.Index(list(merges), dtype=np.int64),
        merged_ids=np.array(list(merges.values()), np.int32),
        special_ids={},
        character_kinds=_build_character_classes(),
        listed_words_win=True,
    )


@lru_cache(maxsize=2)
def _parse_json(content: str) -> Vocabulary:
    settings = json.loads(content)
    _require_plain_byte_level(settings)
    ids, merges = settings["model"]["vocab"], settings["model"]["merges"]
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    special_ids = {added["content"]: added["id"] for added in settings["added_tokens"]}

    # The file spells a visible Latin-1 byte as itself, and the other bytes as U+0100 onwards.
    hidden = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    spellings = [
        chr(0x100 + hidden.index(byte) if byte in hidden else byte)
        for byte in range(256)
    ]
    to_bytes = {ord(spelling): byte for byte, spelling in enumerate(spellings)}
    tokens = {token_id: token.encode() for token, token_id in special_ids.items()}
    tokens |= {
        at: token.translate(to_bytes).encode("latin-1")
        for token, at in ids.items()
        if at not in tokens
    }

    return Vocabulary(
        tokens=_build_token_array(tokens),
        byte_ids=np.array([ids[spelling] for spelling in spellings], np.int32),
        pairs=pd.Index(
            [pair_key(ids[left], ids[right]) for left, right in merges], dtype=np.int64
        ),
        merged_ids=np.array([ids[left + right] for left, right in merges], np.int32),
        special_ids=special_ids,
        character_kinds=_build_character_classes(),
    )


def _build_token_array(tokens: dict[int, bytes]) -> pa.BinaryArray:
    return pa.array(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)], pa.binary()
    )


def _require_plain_byte_level(settings: dict) -> None:
    model = settings["model"]
    splitter = settings.get("pre_tokenizer") or {}
    unsupported = [
        model.get("type", "BPE") != "BPE",
        splitter.get("type") != "ByteLevel"
        or splitter.get("add_prefix_space")
        or not splitter.get("use_regex", True),
        settings.get("normalizer"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            added.get(flag)
            for added in settings["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if any(unsupported):
        raise ConfigurationError(
            "The tokenizer must be a byte-level BPE that neither normalises nor prefixes its text"
        )


def _build_character_classes() -> np.ndarray:
    characters = all_unicode_characters()
    tests = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _SPACE: pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]"),
    }
    return np.select(
        [np.asarray(test) for test in tests.values()], list(tests), _OTHER
    ).astype(np.uint8)


def _pre_token_starts(
    points: np.ndarray, edges: np.ndarray, character_kinds: np.ndarray
) -> np.ndarray:
    r"""Mark where the byte-level pattern would begin a match, in all segments between `edges` at once:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """
    kinds = character_kinds[points]
    is_edge = np.zeros(len(points) + 1, bool)
    is_edge[edges] = True
    is_start = is_edge.copy()
    is_start[1:-1] |= kinds[1:] != kinds[:-1]

    # The last white space before anything else leaves its run. A plain space joins what follows.
    is_last_space = (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_edge[1:-1]
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((points == ord("'")) & is_start[:-1])
    for ending in _CONTRACTIONS:
        found = apostrophes
        for step, letter in enumerate(ending, start=1):
            found = found[~is_edge[found + step]]
            found = found[points[found + step] == ord(letter)]
        is_start[found + 1] = False
        is_start[found + 1 + len(ending)] = True
    return is_start
