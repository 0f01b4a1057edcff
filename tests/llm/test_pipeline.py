import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from promolake.llm.queries import DOCUMENTS
from promolake.llm.vocabulary import DEFAULT_TOKENIZER_FILE
from tests.helpers import read_input_rows
from tests.llm import plain


@pytest.fixture(scope="module")
def tables(spark, medium_dir, tmp_path_factory):
    """Run the pipeline on sample and edge-case rows, returning each stage's input and the final output."""
    rows = read_input_rows(DOCUMENTS, medium_dir)
    rows += [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(plain.EDGE_CASE_TEXTS)
    ]
    for row in rows[::9]:
        row |= dict.fromkeys(["lang", "source", "n_chars"])
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    pq.write_table(pa.Table.from_pylist(rows), DOCUMENTS.path(corpus_dir))

    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            assert docs.dtypes == list(DOCUMENTS.columns.items())
            stage_inputs[name] = {row.doc_id: row for row in docs.collect()}
            return stage(spark, docs, sf_dir)

        return name, run

    stage_inputs = {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
        )
        return stage_inputs, corpus_pipeline.run(spark, corpus_dir).collect()


def get_texts_by_id(rows: dict) -> dict:
    return {doc_id: row.text for doc_id, row in rows.items()}


def test_filters_drop_only_unidentified_and_low_quality_documents(tables, medium_dir):
    stage_inputs, _ = tables
    raw = stage_inputs["language_id"]
    identified = stage_inputs["quality_rules"]
    filtered = stage_inputs["near_dedup"]
    assert not {-1, -2, -3, -8} & set(identified) and all(
        row.lang for row in identified.values()
    )
    assert (
        get_texts_by_id(filtered).items()
        < get_texts_by_id(identified).items()
        < get_texts_by_id(raw).items()
    )
    for label in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist():
        metrics = plain.compute_base_metrics(raw[label["doc_id"]].text)
        passes_base = metrics["n_words"] >= max(10, 5 * metrics["n_repeat_words"])
        assert (label["doc_id"] in filtered) == (passes_base and label["quality"] == 1)


def test_near_dedup_keeps_one_document_per_component(tables):
    stage_inputs, _ = tables
    components = plain.near_duplicate_components(
        get_texts_by_id(stage_inputs["near_dedup"]), 5, 80
    )
    assert stage_inputs["substring_dedup"] == {
        doc_id: stage_inputs["near_dedup"][doc_id] for doc_id in components.values()
    }


def test_substring_dedup_removes_repeated_passages(tables):
    stage_inputs, _ = tables
    expected = plain.deduplicate_passages(
        get_texts_by_id(stage_inputs["substring_dedup"]), 50
    )
    actual = {
        doc_id: plain.words(row.text) for doc_id, row in stage_inputs["packing"].items()
    }
    assert actual == {doc_id: words for doc_id, words in expected.items() if words}
    assert get_texts_by_id(stage_inputs["packing"]) != get_texts_by_id(
        stage_inputs["substring_dedup"]
    )
    assert all(row.n_chars == len(row.text) for row in stage_inputs["packing"].values())


def test_every_remaining_token_is_packed(tables):
    stage_inputs, placements = tables
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    packed_counts = Counter()
    for piece in placements:
        packed_counts[piece.doc_id] += piece.n_tokens
    assert packed_counts == {
        doc_id: len(tokenizer.encode(row.text))
        for doc_id, row in stage_inputs["packing"].items()
    }


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    pq.write_table(
        pq.read_table(DOCUMENTS.path(small_dir))[:0], DOCUMENTS.path(str(tmp_path))
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
