import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from promolake.llm.fingerprints import (
    signature_to_hex,
    compute_fingerprints,
    estimate_similarity,
)
from tests.helpers import get_executed_plan
from tests.llm import plain


def compute_signatures(docs, **options) -> dict:
    return {
        row.doc_id: np.array(row.signature)
        for row in compute_fingerprints(docs, **options).collect()
    }


def reference_sample(text: str, sample_index: int) -> tuple[str, int]:
    """Return the weighted MinHash sample (word, t), applying the paper's formulas to the same uniform variates."""
    candidates = []
    for word, weight in Counter(plain.words(text.lower())).items():
        bits = 42
        for part in (xxhash.xxh64_intdigest(word.encode(), 42), sample_index):
            bits = xxhash.xxh64_intdigest(part.to_bytes(8, "little"), bits)
        u1, u2, u3, u4 = (
            ((bits >> shift) % 2**n + 0.5) / 2**n
            for shift, n in ((0, 14), (14, 28), (42, 11), (53, 11))
        )
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        beta = -math.log(u1) / r
        t = math.floor(math.log(weight) / r + beta)
        candidates.append((c / math.exp(r * (t - beta + 1)), word, t))
    return min(candidates)[1:]


def test_signature_collisions_match_reference_samples(documents, draw):
    texts = [
        " ".join(draw.choices("abcdefg", range(1, 8), k=draw.randint(1, 60)))
        for _ in range(12)
    ]
    signatures = compute_signatures(documents(texts), n_samples=16)
    samples = [
        [reference_sample(text, sample_index) for sample_index in range(16)]
        for text in texts
    ]
    for i, j in combinations(range(len(texts)), 2):
        assert list(signatures[i] == signatures[j]) == [
            a == b for a, b in zip(samples[i], samples[j])
        ]


def test_collision_rate_approximates_weighted_jaccard_similarity(documents, new_words):
    weights = [
        ((1,), (4,)),
        ((9, 1), (1, 9)),
        ((1, 1, 0), (0, 1, 1)),
        ((50, 3, 1, 0), (40, 6, 0, 2)),
        ((2, 0), (0, 2)),
    ]
    texts = []
    for pair in weights:
        for vocabulary in (new_words(4) for _ in range(200)):
            texts += [
                " ".join(word for word, n in zip(vocabulary, counts) for _ in range(n))
                for counts in pair
            ]
    signatures = compute_signatures(documents(texts))
    for start in range(0, len(texts), 400):
        rate = np.mean(
            [signatures[i] == signatures[i + 1] for i in range(start, start + 400, 2)]
        )
        assert rate == pytest.approx(
            plain.weighted_jaccard(texts[start], texts[start + 1]), abs=0.015
        )


def test_handles_edge_cases_long_texts_and_duplicate_rows(documents, new_words):
    long_text = " ".join(new_words(60_000) * 2)
    rows = [*enumerate(plain.EDGE_CASE_TEXTS), (20, "One"), (20, "One"), (None, "one")]
    rows += [(21, long_text), (22, long_text + " x")]
    result = compute_fingerprints(
        documents(rows).withColumns({"signature": F.lit(1), "term": F.lit(2)}),
        n_samples=16,
    )
    assert result.columns == ["doc_id", "signature"] and result.count() == len(rows) - 1
    signatures = {row.doc_id: row.signature for row in result.collect()}
    assert (
        signatures[0]
        == signatures[1]
        == signatures[2]
        != signatures[3]
        == signatures[20]
        == signatures[None]
    )
    assert signatures[21] == signatures[22]
    assert compute_fingerprints(documents([])).isEmpty()


def test_similarity_estimate_and_hex_encoding(spark):
    left = F.lit([1, -1, 255, 7])
    right = F.lit([1, 0, 255, 7])
    actual = (
        spark.range(1)
        .select(estimate_similarity(left, right), signature_to_hex(left))
        .first()
    )
    assert actual == (0.75, "00000001ffffffff000000ff00000007")


def test_plan_has_no_python_udfs_and_shuffles_only_signatures(documents):
    plan = get_executed_plan(compute_fingerprints(documents(["a b", "c"]), n_samples=4))
    assert (
        "Python" not in plan and plan.count("Exchange") == 1 and "partial_min" in plan
    )
