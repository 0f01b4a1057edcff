"""Preprocess raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the columns of `docs`. The first stage drops null and empty texts,
and empty input produces empty output. See the operator docstrings for other edge cases.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm import (
    language,
    near_duplicates,
    packing,
    passages,
    quality,
    token_counts,
)
from promolake.llm.queries import DOCUMENTS
from promolake.session import build_session, get_checkpoint_dir
from promolake.sources.files import HadoopFileSystem


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents that match no language."""
    return language.drop_unidentified(docs, language.train_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and drop documents emptied as a result."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("rest")
    deduplicated = passages.remove_repeated_passages(
        docs.select("doc_id", "text", metadata)
    )
    row = (
        F.col("rest")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return (
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per document chunk."""
    return packing.pack_documents(token_counts.with_token_counts(docs))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, keeping stage outputs in the checkpoint directory until the application exits."""
    return run_pipeline(
        spark,
        sf_dir,
        HadoopFileSystem(spark, get_checkpoint_dir(spark)).create_temporary_folder(
            "corpus-"
        ),
    )


def run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Write each stage's output as Parquet under its name, read it back for the next stage, and return the final output."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for every stage's result")
    args = parser.parse_args()
    run_pipeline(build_session("promolake corpus"), args.data, args.output)


if __name__ == "__main__":
    main()
