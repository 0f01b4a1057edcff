"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is an L2-normalised TF-IDF vector over the hashed character n-grams (n = 1 to 3) of its
lower-cased words. Spherical k-means fits a few centroids per language, so that different scripts or
registers are not averaged together. Short texts are further from every centroid than long ones, so
a text's distance is compared with that of training texts of a similar size.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm.batches import (
    code_points,
    all_unicode_characters,
    limit_arrow_batch_size,
)
from promolake.llm.columns import with_struct_fields
from promolake.operators.joins import broadcast_if_small
from promolake.session import checkpoint_reliably, create_local_dataframe

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_SEPARATOR, _MARK, _LETTER = range(3)
_MODEL_SCHEMA = (
    "idf array<float>, centroids array<float>, languages array<string>, typical string"
)

# Floor on document frequency. Without it, the IDF of a single foreign name would grow with the corpus size.
_MIN_DOC_FREQUENCY = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `centroids` has one 64 kB column per entry of `languages`, regardless of corpus size.

    `typical` maps each language to the size buckets of its training texts (log2 of the distinct
    feature count) and the mean cosine similarity in each bucket.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    typical: dict[str, tuple[list[int], list[float]]] = field(default_factory=dict)

    def nearest(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[str, float, float]:
        """Return the nearest language, its cosine similarity, and the expected similarity for a text of this size."""
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, 1.0
        cosines = _normalised_tfidf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        language = self.languages[cosines.argmax()]
        expected_score = np.interp(
            np.log2(len(features)), *self.typical.get(language, ([0], [0.0]))
        )
        return language, min(round(float(cosines.max()), 6), 1.0), float(expected_score)


def train_language_model(
    docs: DataFrame,
    label: str = "lang",
    text: str = "text",
    n_centroids: int = 4,
    sample_size: int = 500,
) -> LanguageModel:
    """Train on labelled rows whose text contains a letter. If there are none, the model has no languages.

    Document frequencies and expected similarities use all of those rows. Only clustering uses a
    sample: the `sample_size` distinct texts with the lowest hashes in each language.
    The model is independent of row order and partitioning.
    """
    train_df = limit_arrow_batch_size(docs).select(
        F.col(label).cast("string").alias("lang"), F.col(text).alias("text")
    )
    train_df = train_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _compute_idf(train_df)
    char_classes = _build_character_classes()

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"][:sample_size]
        vectors = np.zeros((len(texts), _N_FEATURES), np.float32)
        for vector, content in zip(vectors, texts):
            features, counts = _count_ngrams(content.as_py(), char_classes)
            vector[features] = _normalised_tfidf(features, counts, idf)
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "centroids": [_spherical_k_means(vectors, n_centroids).ravel()],
            }
        )

    fitted = (
        _sample_per_language(train_df, sample_size)
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids array<float>")
    )
    fitted = fitted.toArrow().sort_by("lang")
    centroids = pc.list_flatten(fitted["centroids"]).to_numpy().reshape(-1, _N_FEATURES)
    languages = np.repeat(
        fitted["lang"].to_numpy(),
        pc.list_value_length(fitted["centroids"]).to_numpy() // _N_FEATURES,
    )
    model = LanguageModel(idf, centroids.T.copy(), tuple(languages))
    return replace(model, typical=_typical_cosines(train_df, model))


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score_ratio: float = 0.5,
) -> DataFrame:
    """Add `lang_pred`, `score` (cosine similarity), `n_features` and `rejected` without a shuffle.

    A text is rejected, but keeps its predicted language, if its score is below `min_score_ratio` times
    the expected score for its size by more than a noise margin of 1 / sqrt(n_features).
    Null texts and texts without letters are rejected as `und` with score 0, as are all texts if the
    model has no languages. Ties go to the language that sorts first. Long texts are not truncated.
    Duplicate rows are kept, existing columns with the same names are overwritten, and empty input
    returns no rows. Supports streaming DataFrames.
    """
    char_classes = _build_character_classes()

    @F.arrow_udf("lang_pred string, score double, n_features bigint, rejected boolean")
    def nearest_language(texts: pa.Array) -> pa.Array:
        rows = []
        for content in texts.to_pylist():
            features, counts = _count_ngrams(content or "", char_classes)
            language, score, expected_score = model.nearest(features, counts)
            rejected = (
                score == 0
                or score + len(features) ** -0.5 < min_score_ratio * expected_score
            )
            rows.append(
                {
                    "lang_pred": language,
                    "score": score,
                    "n_features": len(features),
                    "rejected": rejected,
                }
            )
        return pa.Table.from_pylist(rows).to_struct_array().combine_chunks()

    return with_struct_fields(limit_arrow_batch_size(docs), nearest_language(text))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, label: str = "lang", text: str = "text"
) -> DataFrame:
    """Drop rows rejected by `with_language`. If the `label` column exists, fill its nulls with the prediction."""
    scored_df = with_language(
        docs.select(F.struct("*").alias("row")), model, f"row.{text}"
    ).filter(~F.col("rejected"))
    if label in docs.columns:
        scored_df = scored_df.withColumn(
            "row",
            F.col("row").withField(label, F.coalesce(f"row.{label}", "lang_pred")),
        )
    return scored_df.select("row.*")


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write a model as one Parquet row to a new directory, so later runs and streams score texts consistently."""
    row = (
        model.idf,
        model.centroids.ravel(),
        [*map(str, model.languages)],
        json.dumps(model.typical),
    )
    create_local_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    idf, centroids, languages, baselines = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    )
    centroids = np.array(centroids, np.float32).reshape(_N_FEATURES, len(languages))
    baselines = {
        language: tuple(curve) for language, curve in json.loads(baselines).items()
    }
    return LanguageModel(
        np.array(idf, np.float32), centroids, tuple(languages), baselines
    )


def _compute_idf(train_df: DataFrame) -> np.ndarray:
    char_classes = _build_character_classes()

    def count_docs_per_feature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot at the end holds the total document count.
        doc_counts = np.zeros(_N_FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for content in batch["text"].to_pylist():
                doc_counts[_count_ngrams(content, char_classes)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "n": doc_counts[doc_counts > 0]}
        )

    partial_counts_df = train_df.select("text").mapInArrow(
        count_docs_per_feature, "feature bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_counts = np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), _N_FEATURES + 1
    )
    return (
        1
        - np.log(
            np.maximum(doc_counts[:-1] / max(doc_counts[-1], 1), _MIN_DOC_FREQUENCY)
        )
    ).astype(np.float32)


def _sample_per_language(train_df: DataFrame, size: int) -> DataFrame:
    """Sample about 2 * `size` distinct texts per language, filtering on a hash scaled to [0, 1] before the shuffle."""
    hashed_df = train_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    rates_df = hashed_df.groupBy("lang").agg(
        (2 * max(size, 10) / F.approx_count_distinct("draw")).alias("share")
    )
    return (
        hashed_df.join(broadcast_if_small(checkpoint_reliably(rates_df)), "lang")
        .filter("draw <= share")
        .distinct()
    )


def _typical_cosines(
    train_df: DataFrame, model: LanguageModel
) -> dict[str, tuple[list[int], list[float]]]:
    mean_scores_df = (
        with_language(train_df, model)
        .filter("lang_pred = lang AND n_features > 1")
        .groupBy("lang", F.round(F.log2("n_features")).cast("int").alias("size"))
        .agg(F.avg(F.col("score").cast("decimal(7,6)")).cast("double"))
    )
    baselines = {}
    for language, size, cosine in sorted(mean_scores_df.collect()):
        sizes, cosines = baselines.setdefault(language, ([0], [0.0]))
        sizes.append(size)
        cosines.append(cosine)
    return baselines


def _spherical_k_means(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm from the first `n_centroids` vectors until total cosine similarity stops improving."""
    centroids = vectors[:n_centroids]
    objective = -np.inf
    while (cosines := vectors @ centroids.T).max(axis=1).sum() > objective:
        objective = cosines.max(axis=1).sum()
        assignments = cosines.argmax(axis=1)
        sums = (assignments == np.unique(assignments)[:, None]).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _count_ngrams(text: str, char_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hashed n-grams and their counts. Consecutive separators are collapsed into one."""
    codes = code_points(f" {text.lower()} ")
    classes = char_classes.take(codes)
    if classes.max() != _LETTER:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    in_word = classes != _SEPARATOR
    codes = (codes * in_word)[in_word | np.append(True, in_word[:-1])]

    hash_multiplier = np.uint32(0x9E3779B1)
    hashes = codes * hash_multiplier
    ngram_hashes = [hashes[codes != 0]]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + codes[length:] + (length << 24)
        ) * hash_multiplier
        ngram_hashes.append(hashes)
    counts = np.bincount(np.concatenate(ngram_hashes) >> 32 - _FEATURE_BITS)
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def _normalised_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.sqrt(weights @ weights)


@lru_cache(maxsize=1)
def _build_character_classes() -> np.ndarray:
    characters = all_unicode_characters()
    masks = [
        pc.utf8_is_alpha(characters),
        pc.match_substring_regex(characters, r"\p{M}"),
    ]
    return np.select(
        [np.asarray(mask) for mask in masks], [_LETTER, _MARK], _SEPARATOR
    ).astype(np.uint8)
