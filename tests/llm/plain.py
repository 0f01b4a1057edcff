"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list[str], size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def weighted_jaccard(left: str, right: str) -> float:
    a = Counter(words(left.lower()))
    b = Counter(words(right.lower()))
    return (a & b).total() / (a | b).total()


def deduplicate_passages(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        doc_words = words(texts[doc_id])
        duplicate_starts = [
            start
            for start, ngram in enumerate(sliding_windows(doc_words, window))
            if ngram in seen
        ]
        duplicate_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        deduplicated[doc_id] = [
            word for pos, word in enumerate(doc_words) if pos not in duplicate_positions
        ]
        seen.update(sliding_windows(doc_words, window))
    return deduplicated


def shingles(text: str | None, size: int) -> set[tuple]:
    doc_words = words((text or "").encode().lower().decode())
    return (
        set(sliding_windows(doc_words, min(size, len(doc_words))))
        if doc_words
        else set()
    )


def components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_components(
    texts: dict[int, str | None], shingle_size: int, threshold_percent: int
) -> dict[int, int]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return components(texts, edges)


def compute_base_metrics(text: str | None) -> dict[str, int]:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(doc_words, 5))
    duplicate_starts = [
        start
        for start, ngram in enumerate(sliding_windows(doc_words, 5))
        if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {pos for start in duplicate_starts for pos in range(start, start + 5)}
        ),
    }


# Synthetic edge cases: null and blank texts, every kind of whitespace, and characters outside Latin-1.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two words  ",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul",
    "ÉCOLE İstanbul ΟΔΟΣ Straße",
    "日本語のテキスト、句読点。 😀👩‍👩‍👧 𝒜",
    "line\r\nline\r\nline\n\n \nline",
    "12 34 56 --- ### <b>",
]
