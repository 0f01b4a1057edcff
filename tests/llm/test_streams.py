"""Test that shuffle-free operators produce the same results in streaming and batch mode."""

from promolake.llm import bpe, language, main_text, quality, token_counts
from promolake.llm.queries import DOCUMENTS, PAGES
from promolake.sources.warehouse import Table
from promolake.streaming.sinks import build_append_sink, run_streams
from tests.helpers import assert_same_rows


def test_streaming_page_tokenization_matches_batch(spark, warehouse, small_dir):
    model = language.train_language_model(DOCUMENTS.read(spark, small_dir))
    table = Table("encoded", "corpus")

    def transform_pages(pages):
        docs = quality.drop_low_quality(main_text.with_main_text(pages))
        docs = token_counts.with_token_counts(
            bpe.encode(language.with_language(docs, model))
        )
        return docs.select("page_id", "lang_pred", "n_tokens", "token_ids")

    run_streams(
        build_append_sink(
            warehouse, table, transform_pages(PAGES.stream(spark, small_dir))
        )
    )
    expected = transform_pages(PAGES.read(spark, small_dir)).toArrow()
    assert expected.num_rows
    assert_same_rows(warehouse.read(table), expected)
