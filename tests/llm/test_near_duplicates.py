import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from promolake.llm import queries
from promolake.llm.components import connected_components
from promolake.llm.groups import with_group_aggregates
from promolake.llm.near_duplicates import MinHash, drop_near_duplicates, find_components
from promolake.session import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm import plain


def brute_force_near_duplicates(
    texts: dict, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    components = plain.near_duplicate_components(texts, shingle_size, threshold_percent)
    return [
        (
            doc_id,
            len(plain.shingles(text, shingle_size)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    ]


def test_sample_documents_match_brute_force(spark, medium_dir, sample_texts):
    assert_same_rows(
        queries.near_duplicate_components(spark, medium_dir),
        brute_force_near_duplicates(sample_texts, 3, 85),
    )


def test_clusters_chains_and_threshold_pairs_match_brute_force_with_small_tiles(
    documents, draw, new_words
):
    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        replacements = dict(
            zip(draw.sample(range(len(words)), n_edits), new_words(n_edits))
        )
        return [replacements.get(i, word) for i, word in enumerate(words)]

    base = new_words(150)
    cluster = [replace_random_words(base, draw.randint(1, 9)) for _ in range(90)]
    variants = [
        replace_random_words(member, draw.randint(2, 5)) for member in cluster[:50]
    ]
    chain = [new_words(100)]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 2))
    threshold_pairs = [
        words[:length]
        for prefix_length in (87, 86) * 5
        for words in [new_words(102)]
        for length in (102, prefix_length)
    ]
    texts = [
        *map(
            " ".join, [*cluster, *variants, *chain, *threshold_pairs, *cluster[:1] * 30]
        ),
        *plain.EDGE_CASE_TEXTS * 2,
        "ONE",
    ]
    texts = dict(zip(draw.sample(range(-1000, 1000), len(texts)), texts))

    actual = find_components(
        documents(texts.items()), MinHash(3, 85, tile_shingles=12_000)
    )
    assert_same_rows(actual, brute_force_near_duplicates(texts, 3, 85))


def test_handles_null_and_duplicate_keys_long_texts_and_column_name_collisions(
    documents, new_words
):
    long_text = " ".join(new_words(80_000))
    retained = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (4, long_text),
        (6, None),
        (7, None),
    ]
    dropped = [(2, "A  b c"), (2, "d e f"), (3, "d e f"), (5, long_text + " more")]
    docs = documents(retained + dropped).withColumns(
        dict.fromkeys(["kept", "id", "component_id"], F.lit("old"))
    )
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, "old", "old", "old") for row in retained]
    )


def test_empty_input_returns_no_components(documents):
    assert find_components(documents([])).isEmpty()


@pytest.mark.parametrize("percent, band_rows", [(50, 2), (80, 4), (85, 5), (100, 128)])
def test_uses_widest_bands_within_false_negative_limit(percent, band_rows):
    minhash = MinHash(percent=percent)
    assert minhash.band_rows == band_rows
    assert (
        percent / 100 - 0.25
        < minhash.least_agreement / minhash.n_hashes
        <= percent / 100
    )


def test_rejects_too_few_hashes():
    with pytest.raises(ValueError, match="enough hashes"):
        MinHash(n_hashes=4)


def test_connected_components_of_path_star_and_random_graphs(spark, draw):
    path = draw.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *[(1999, leaf) for leaf in range(1000, 1999)],
        (5000, 5000),
    ]
    edges += [
        (draw.randrange(3000, 3400), draw.randrange(3000, 3400)) for _ in range(250)
    ]
    expected = plain.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_local_dataframe(
            spark, [*edges, *edges[:50], (None, 7)], "a bigint, b bigint"
        )
    )
    assert_same_rows(
        actual,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )


def test_group_aggregates_handle_hot_key_without_partition_skew(spark, as_on_a_cluster):
    key = F.when(F.col("id") % 2 == 0, -1).when(F.col("id") > 10, F.col("id") % 999)
    df = spark.range(8000).withColumn("key", key)
    actual = with_group_aggregates(df, "key", {"total": F.sum("id")})
    assert_same_rows(
        actual,
        df.withColumn("total", F.sum("id").over(Window.partitionBy("key"))).toArrow(),
    )
    assert (
        max(
            size
            for _, size in actual.groupBy(F.spark_partition_id())
            .agg(F.count("total"))
            .collect()
        )
        < 1500
    )
