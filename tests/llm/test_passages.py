import hashlib

import pytest
from pyspark.sql import functions as F

from promolake.llm import queries
from promolake.llm.passages import remove_repeated_passages
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm import plain


def assert_matches_brute_force(documents, texts: dict, window: int, **options) -> None:
    expected = plain.deduplicate_passages(texts, window)
    rows = remove_repeated_passages(
        documents(texts.items()), window, **options
    ).collect()
    assert {row.doc_id: plain.words(row.text) for row in rows} == expected
    assert len(rows) == len(texts) and any(row.n_removed for row in rows)
    for row in rows:
        words = plain.words(texts[row.doc_id])
        removed_indices = {
            i
            for span in row.removed_spans
            for i in range(span.start, span.start + span.n_words)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert [
            word for i, word in enumerate(words) if i not in removed_indices
        ] == expected[row.doc_id]


def test_sample_documents_match_brute_force_with_single_file_scan(
    spark, as_on_a_cluster, medium_dir, sample_texts
):
    expected = []
    for doc_id, retained in plain.deduplicate_passages(sample_texts, 50).items():
        n_words = len(plain.words(sample_texts[doc_id]))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(retained),
                hashlib.sha256(" ".join(retained).encode()).hexdigest(),
            )
        )
    result = queries.repeated_passages(spark, medium_dir)
    assert_same_rows(result, expected)
    assert get_executed_plan(result).count("FileScan") == 1


@pytest.mark.parametrize(
    "window, minimiser_words, crowd",
    [(1, 10, 1024), (7, 2, 1024), (9, 3, 4), (8, 8, 1)],
)
def test_small_vocabulary_texts_match_brute_force(
    documents, draw, window, minimiser_words, crowd
):
    ids = draw.sample(range(-(10**12), 10**12), 60)
    texts = {
        doc_id: " ".join(
            draw.choices(["a", "A", "ab"], [4, 3, 1], k=draw.randint(0, 50))
        )
        for doc_id in ids
    }
    assert_matches_brute_force(
        documents, texts, window, minimiser_words=minimiser_words, crowd=crowd
    )


def test_frequent_passage_and_long_periodic_texts_match_brute_force(
    documents, new_words, draw
):
    passage = new_words(70)
    below_threshold = new_words(49)
    at_threshold = new_words(50)
    texts = [
        [*new_words(draw.randint(0, 60)), *passage, *new_words(draw.randint(0, 60))]
        for _ in range(150)
    ]
    texts += [
        [*shared, *new_words(3)]
        for shared in (below_threshold, at_threshold)
        for _ in range(2)
    ]
    texts += [["echo"] * 100_000, ["echo"] * 60_000 + new_words(5), new_words(60) * 300]
    texts += [texts[-1][7:500], *texts[:1] * 80]
    assert_matches_brute_force(
        documents, dict(enumerate(map(" ".join, texts))), 50, crowd=32
    )


def test_preserves_whitespace_in_retained_text(documents):
    docs = documents(["x y z", " a\tb\n\nx  y\nz\nc\u00a0d\r\n", "x y z "])
    assert_same_rows(
        remove_repeated_passages(docs, 3).select("text"),
        [("x y z",), (" a\tb\n\nc\u00a0d\r\n",), ("",)],
    )


def test_handles_edge_case_rows_duplicate_keys_and_column_name_collisions(documents):
    duplicates = [
        (-1, "p q r"),
        (-1, "p q r"),
        (50, "p q r s"),
        (50, "p q r s"),
        (50, "t p q r"),
        (None, "p q r u"),
    ]
    extra_cols = dict.fromkeys(
        ["n_words", "row", "doc", "rank", "cut", "_result", "a.b"], F.lit("old")
    )
    result = remove_repeated_passages(
        documents([*enumerate(plain.EDGE_CASE_TEXTS), *duplicates]).withColumns(
            extra_cols
        ),
        3,
    )
    expected = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        *duplicates[:2],
        (50, "s"),
        (50, "s"),
        (50, "t "),
        (None, "u"),
    ]
    assert_same_rows(
        result.select("doc_id", "text", "row", "_result"),
        [(*row, "old", "old") for row in expected],
    )
    assert result.columns == [
        "doc_id",
        "text",
        *extra_cols,
        "n_removed",
        "removed_spans",
    ]
    assert remove_repeated_passages(documents([])).isEmpty()
