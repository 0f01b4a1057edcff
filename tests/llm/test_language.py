import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolake.llm import language, queries
from promolake.llm.language import (
    drop_unidentified,
    train_language_model,
    with_language,
)
from promolake.session import create_local_dataframe
from tests.helpers import assert_same_rows, read_input_rows
from tests.llm import plain


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return train_language_model(
        queries.DOCUMENTS.read(spark, medium_dir), sample_size=100
    )


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(spark, large_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_input_rows(queries.DOCUMENTS, large_dir)
    }
    rows = queries.language_predictions(spark, large_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.995
    assert np.mean([row.rejected for row in held_out]) < 0.005


def test_rejects_unknown_scripts_and_noise_but_reports_nearest_language(
    documents, model, draw
):
    # Synthetic test data: strings of random letters.
    alphabets = (
        "абвгдежзиклмнопрст ",
        "的一是不了人我在有他",
        "abcdefghijklmnopqrstuvwxyz ",
        "kyjwzpvai ",
    )
    rows = with_language(
        documents(["".join(draw.choices(letters, k=800)) for letters in alphabets]),
        model,
    ).collect()
    assert all(row.rejected and row.lang_pred in model.languages for row in rows)


def test_multi_script_language_gets_a_centroid_per_script(spark, draw):
    scripts = [("two", "abcdef "), ("two", "абвгде "), ("one", "uvwxyz ")]
    rows = [
        (lang, "".join(draw.choices(letters, k=1500))) for lang, letters in scripts * 20
    ]
    docs = create_local_dataframe(spark, rows, "lang string, text string")
    min_scores = {}
    for n_centroids in (1, 4):
        predictions = with_language(
            docs, train_language_model(docs, n_centroids=n_centroids)
        ).collect()
        assert all(row.lang_pred == row.lang for row in predictions)
        min_scores[n_centroids] = min(row.score for row in predictions)
    assert min_scores[1] < 0.75 and min_scores[4] > 0.9


def test_training_is_independent_of_partitioning(spark, medium_dir, model):
    other = train_language_model(
        queries.DOCUMENTS.read(spark, medium_dir).repartition(5, "source"),
        sample_size=100,
    )
    assert (
        np.array_equal(other.centroids, model.centroids)
        and other.typical == model.typical
    )


def test_handles_edge_case_rows_and_column_name_collisions(
    documents, model, sample_texts
):
    rows = [
        *enumerate([*plain.EDGE_CASE_TEXTS, "12 ½ \u0301 !"]),
        (None, sample_texts[1] * 3000),
        (3, "one"),
    ]
    predictions = with_language(
        documents(rows).withColumn("score", F.lit("old")), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in model.languages
            if has_letter
            else row[2:] == (0.0, "und", 0, True)
        )


def test_drop_unidentified_only_fills_missing_labels_in_retained_rows(
    spark, model, sample_texts
):
    rows = [(sample_texts[1], None, 1), (sample_texts[1], "xx", 2), (None, "en", 3)]
    docs = create_local_dataframe(spark, rows, "text string, lang string, rejected int")
    predicted = with_language(docs, model).first().lang_pred
    assert_same_rows(
        drop_unidentified(docs, model), [(sample_texts[1], predicted, 1), rows[1]]
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, "unlabelled"), ("en", None), ("en", "123")]]
)
def test_predicts_undetermined_without_usable_training_data(spark, documents, rows):
    model = train_language_model(
        create_local_dataframe(spark, rows, "lang string, text string")
    )
    assert_same_rows(
        with_language(documents(["some text"]), model).select("lang_pred", "score"),
        [("und", 0.0)],
    )


def test_breaks_ties_by_language_order(spark):
    docs = create_local_dataframe(
        spark, [("b", "same text"), ("a", "same text")], "lang string, text string"
    )
    assert {
        row.lang_pred
        for row in with_language(docs, train_language_model(docs)).collect()
    } == {"a"}


def test_model_round_trip_preserves_predictions_on_unlabelled_texts(
    spark, documents, model, sample_texts, tmp_path
):
    language.save_language_model(spark, model, str(tmp_path / "model"))
    loaded_model = language.load_language_model(spark, str(tmp_path / "model"))
    docs = documents([sample_texts[1], "абвгдежзик лмнопрст " * 9, None])
    assert_same_rows(
        with_language(docs, loaded_model), with_language(docs, model).toArrow()
    )
    assert_same_rows(drop_unidentified(docs, loaded_model), [(0, sample_texts[1])])
    assert loaded_model.typical == model.typical
