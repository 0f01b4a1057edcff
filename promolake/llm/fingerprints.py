"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in DataFrame functions alone.

A text is a bag of lower-cased words, each weighted by how often it occurs. For every sample, a word
of weight w draws r and c from Gamma(2, 1) and β from Uniform(0, 1), and bids

    c / exp(r (t - β + 1)),  where t = floor(ln w / r + β).

The draws depend only on the word and the sample's number. Two texts therefore have the same lowest
bid with a probability of Σ min(weights) / Σ max(weights), their generalised Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.llm.columns import bind_once, places, split_words


def compute_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    n_samples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return the `keys` and `signature`, an array of `n_samples` integers, for each distinct key and text.

    Words are counted within the row and the lowest bids are found on the map side, so only
    signatures are shuffled. Null, empty and blank texts share one signature. A null key is a key
    like any other, and repeated rows give one row. Long texts are read whole, tied bids give the
    same sample, other columns are left out, and an empty table gives no rows.
    """
    aliases = [f"key_{place}" for place in range(len(keys))]
    terms = docs.select(*keys, F.xxhash64(text), text).toDF(*aliases, "version", "text")
    terms = terms.select(
        *aliases, "version", F.inline_outer(_term_frequencies(F.col("text")))
    )
    draws = [f"draw_{sample}" for sample in range(n_samples)]
    terms = terms.selectExpr(
        "*",
        *[
            f"xxhash64(term, {seed * n_samples + sample}L) AS {draw}"
            for sample, draw in enumerate(draws)
        ],
    )
    # A bid is a function of the word and of t, so the lowest bid itself names the sample.
    signature = F.expr(
        f"array({', '.join(f'hash(min({_weighted_hash_sql(draw)}))' for draw in draws)})"
    )
    return (
        terms.groupBy(*aliases, "version")
        .agg(signature)
        .drop("version")
        .toDF(*keys, "signature")
    )


def estimate_similarity(one: Column | str, other: Column | str) -> Column:
    """The share of samples on which two signatures agree: an unbiased estimate of the texts' similarity."""
    return F.size(
        F.array_remove(F.zip_with(one, other, lambda a, b: a == b), False)
    ) / F.size(one)


def signature_to_hex(signature: Column | str) -> Column:
    """A signature as eight hexadecimal digits per sample."""
    digits = F.transform(
        signature, lambda sample: F.lpad(F.hex(sample.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _term_frequencies(text: Column) -> Column:
    """The hash and count of each distinct word, read off the runs in the sorted hashes."""

    def counted(hashes: Column) -> Column:
        edges = F.filter(
            places(0, F.size(hashes)),
            lambda at: ~F.get(hashes, at).eqNullSafe(F.get(hashes, at - 1)),
        )
        return bind_once(
            edges,
            lambda edge: F.transform(
                places(1, F.size(edge) - 1),
                lambda run: F.struct(
                    hashes[edge[run - 1]].alias("term"),
                    (edge[run] - edge[run - 1]).cast("double").alias("weight"),
                ),
            ),
        )

    return bind_once(
        F.sort_array(
            F.transform(split_words(F.lower(text)), lambda word: F.xxhash64(word))
        ),
        counted,
    )


def _weighted_hash_sql(draw: str) -> str:
    """SQL for a word's bid, from four uniform numbers cut out of the 64 bits of `draw`.

    r = -ln(u1 u2) is Gamma(2, 1), and β = -ln(u1) / r is uniform and independent of r. The bid is then
    c u2 (u1 u2)^t. Most words have t = 0, which shows without taking a logarithm.
    """
    u1, u2, u3, u4 = (
        f"(((shiftrightunsigned({draw}, {shift}) & {2**bits - 1}L) + 0.5D) * {2.0**-bits}D)"
        for shift, bits in ((0, 14), (14, 28), (42, 11), (53, 11))
    )
    t = f"floor(ln({u1} / weight) / ln({u1} * {u2}))"
    return (
        f"-ln({u3} * {u4}) * {u2} * if(weight * {u2} < 1D, 1D, pow({u1} * {u2}, {t}))"
    )
