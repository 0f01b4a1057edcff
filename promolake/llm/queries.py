"""Queries that run each text operator on a full input table, replacing long outputs with SHA-256 digests."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm import (
    bpe,
    language,
    main_text,
    near_duplicates,
    packing,
    passages,
    quality,
    token_counts,
    urls,
)
from promolake.llm.batches import list_offsets
from promolake.llm.columns import null_to_empty, split_words
from promolake.sources.inputs import Input

DOCUMENTS = Input(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Input("pages", {"page_id": "bigint", "url": "string", "html": "string"})

CRAWL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    extracted = main_text.with_main_text(PAGES.read(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded text."""
    encoded = bpe.encode(DOCUMENTS.read(spark, data_dir), tokenizer_path, chained=True)
    docs = bpe.decode(encoded, tokenizer_path, with_ids=True).select(
        "doc_id", "decoded"
    )
    return docs.select("doc_id", _compute_digests("decoded").alias("digests")).select(
        "doc_id", "digests.*"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and return word counts and a digest of the result."""
    docs = passages.remove_repeated_passages(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.concat_ws(" ", split_words("text")), 256)
    return docs.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    max_tokens: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents longer than `max_tokens`."""
    return token_counts.with_token_counts(
        DOCUMENTS.read(spark, data_dir), tokenizer_path
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
        "n_whole_tokens",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using the crawl rules, falling back to a model trained on the matched URLs."""
    classified = urls.classify_urls(
        PAGES.read(spark, data_dir).select("page_id", "url"), CRAWL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules, and whether it passes the standard policy."""
    evaluated = quality.with_verdict(
        quality.with_quality_metrics(DOCUMENTS.read(spark, data_dir))
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words that each quality rule filters out under each policy."""
    return quality.compute_ablations(
        quality.with_quality_metrics(DOCUMENTS.read(spark, data_dir))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 85% similarity of three-word shingles."""
    minhash = near_duplicates.MinHash(shingle_words=3, percent=85)
    return near_duplicates.find_components(DOCUMENTS.read(spark, data_dir), minhash)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", is_held_out)
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens, and return their positions."""
    return packing.pack_documents(
        token_counts.with_token_counts(DOCUMENTS.read(spark, data_dir), tokenizer_path)
    )


def _compute_digests(decoded_col: str) -> Column:
    """Return the token count and SHA-256 digests of the ids (as little-endian uint32) and the decoded text."""

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batch: pa.Array) -> pa.Array:
        id_lists = batch.field("ids")
        texts = batch.field("text").cast(pa.binary())
        flat_ids = id_lists.flatten().to_numpy().astype("<u4")
        offsets = list_offsets(id_lists)
        id_digests = [
            hashlib.sha256(flat_ids[start:end]).hexdigest()
            for start, end in zip(offsets, offsets[1:])
        ]
        text_digests = [hashlib.sha256(data).hexdigest() for data in texts.to_pylist()]
        columns = [
            np.diff(offsets),
            pa.array(id_digests, pa.string()),
            pa.array(text_digests, pa.string()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    return digests(decoded_col)
