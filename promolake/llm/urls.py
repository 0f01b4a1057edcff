"""URL filtering by host and path rules, falling back to character-level language models when no rule matches.

One variable-order Markov model is trained on allowed URLs and one on blocked URLs. Witten-Bell
smoothing interpolates each context with the next shorter one, giving more weight to frequent contexts.
A URL's score is the mean per-character log-likelihood ratio of the block model to the
allow model. Scores are calibrated to probabilities on held-out URLs.

The models are n-gram count tables over all training URLs, and scoring joins against them.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.rows import unique_column_name
from promolake.llm.columns import bind_once, null_to_empty, with_struct_fields
from promolake.operators.joins import lookup_join, salted_join
from promolake.session import checkpoint_reliably, create_local_dataframe

ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"

# Uniform base probability that smoothing backs off to for unseen characters.
_UNSEEN_PROBABILITY = 1 / 256

# Keeps the calibration finite when the held-out scores have zero variance within each verdict.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches `host` and its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Per-verdict counts for each character n-gram up to length `order`, and for each context.

    The log-odds that a URL should be blocked are `intercept + slope * score`.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame
    slope: float = 1.0
    intercept: float = 0.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add the columns of `with_rule_verdicts` and `with_url_scores`, and predict `verdict` where no rule matches.

    The models are trained on URLs that match a rule. An unmatched URL is blocked if its `block_probability`
    exceeds `threshold`; it is allowed on a tie or when there is no training data.
    Null URLs are treated as empty, and long URLs are not truncated. Duplicate rows are preserved,
    existing columns with the same names are overwritten, and empty input produces empty output.
    """
    labelled = with_rule_verdicts(pages, rules, url_col)
    scored = with_url_scores(labelled, train_url_model(labelled, url_col), url_col)
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def with_rule_verdicts(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` and its `verdict` (both null if no rule matches).

    The host follows the first `://`, with ASCII letters lower-cased. Host and path are empty if the URL
    is null or has no `://`. Block rules take precedence among rules of equal length.
    """
    url_parts = [
        F.regexp_extract(null_to_empty(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    ]
    url_parts[0] = F.translate(
        url_parts[0], string.ascii_uppercase, string.ascii_lowercase
    )

    def match_rules(host: Column, path: Column) -> Column:
        matches = [
            F.when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                F.struct(
                    F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in sorted(
                rules,
                key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name),
            )
        ]
        best_match = F.coalesce(
            *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
        )
        fields = {
            "host": host,
            "path": path,
            "rule": best_match["rule"],
            "verdict": best_match["verdict"],
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return with_struct_fields(
        pages,
        bind_once(F.array(*url_parts), lambda parts: match_rules(parts[0], parts[1])),
    )


def train_url_model(
    pages: DataFrame,
    url_col: str = "url",
    verdict_col: str = "verdict",
    order: int = 5,
    held_out_share: float = 0.2,
) -> UrlModel:
    """Train on URLs labelled `allow` or `block`, deduplicated so that a repeated URL counts once.

    A hash-based fraction of the URLs is held out for calibration. Scores are assumed to be normal within
    each verdict with a shared variance, so the log-odds are linear in the score. If the held-out
    set lacks either verdict, the raw score is used as the log-odds.
    """
    labelled = pages.select(
        null_to_empty(url_col).alias("url"), F.col(verdict_col).alias("verdict")
    )
    labelled = checkpoint_reliably(
        labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).distinct()
    )
    is_held_out = F.xxhash64("url") / 2.0**64 + 0.5 < held_out_share

    occurrences = labelled.filter(~is_held_out).select(
        "verdict", F.explode(_char_ngrams("url", order)).alias("longest")
    )
    verdict_counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    ngrams = _explode_suffixes(
        occurrences.groupBy("longest").agg(*verdict_counts), order
    ).groupBy("gram", "context")
    ngrams = checkpoint_reliably(
        ngrams.agg(
            *[F.sum(verdict).alias(f"{verdict}_count") for verdict in (ALLOW, BLOCK)]
        )
    )
    contexts = ngrams.groupBy("context").agg(
        *[
            F.sum(f"{verdict}_count").alias(f"{verdict}_total")
            for verdict in (ALLOW, BLOCK)
        ],
        *[
            F.count_if(F.col(f"{verdict}_count") > 0).alias(f"{verdict}_kinds")
            for verdict in (ALLOW, BLOCK)
        ],
    )
    model = UrlModel(order, ngrams.drop("context"), checkpoint_reliably(contexts))
    return _calibrate(model, labelled.filter(is_held_out))


def with_url_scores(
    pages: DataFrame, model: UrlModel, url_col: str = "url"
) -> DataFrame:
    """Add `log_ratio`, the score of the full URL, and `block_probability`. Each distinct URL is scored once."""
    temp_col = unique_column_name(pages)
    urls = checkpoint_reliably(
        pages.select(null_to_empty(url_col).alias("url")).distinct()
    )
    probability = 1 / (1 + F.exp(-(model.intercept + model.slope * F.col("log_ratio"))))
    result = F.struct("log_ratio", F.round(probability, 9).alias("block_probability"))
    scores = _with_log_ratios(urls, model).select(
        F.col("url").alias(f"{temp_col}_url"), result.alias(temp_col)
    )
    scored = salted_join(
        pages.withColumn(f"{temp_col}_url", null_to_empty(url_col)),
        scores,
        [f"{temp_col}_url"],
    )
    return with_struct_fields(scored, F.col(temp_col)).drop(temp_col, f"{temp_col}_url")


def save_url_model(spark: SparkSession, model: UrlModel, path: str) -> None:
    """Save a model as Parquet in a new directory. Settings are written last, so a partial save can't be loaded."""
    model.grams.write.parquet(f"{path}/grams")
    model.contexts.write.parquet(f"{path}/contexts")
    settings = [(model.order, model.slope, model.intercept)]
    create_local_dataframe(
        spark, settings, "order int, slope double, intercept double"
    ).write.parquet(f"{path}/settings")


def load_url_model(spark: SparkSession, path: str) -> UrlModel:
    settings, ngrams, contexts = (
        spark.read.parquet(f"{path}/{table}")
        for table in ("settings", "grams", "contexts")
    )
    return UrlModel(grams=ngrams, contexts=contexts, **settings.first().asDict())


def _with_log_ratios(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Add `log_ratio` to deduplicated rows. Smoothed probabilities are computed once per distinct n-gram."""
    occurrences = urls.withColumn(
        "longest", F.explode(_char_ngrams("url", model.order))
    )
    suffixes = _explode_suffixes(occurrences.select("longest").distinct(), model.order)
    counts = lookup_join(
        lookup_join(suffixes, model.contexts, ["context"], "left"),
        model.grams,
        ["gram"],
        "left",
    )
    suffix_stats = F.sort_array(
        F.collect_list(
            F.struct("length", *model.contexts.columns[1:], *model.grams.columns[1:])
        )
    )

    def smoothed_probability(verdict: str) -> Column:
        def interpolate(backoff_prob: Column, stats: Column) -> Column:
            count, total, n_distinct = (
                F.zeroifnull(stats[f"{verdict}_{field}"])
                for field in ("count", "total", "kinds")
            )
            return F.when(
                total > 0, (count + n_distinct * backoff_prob) / (total + n_distinct)
            ).otherwise(backoff_prob)

        return F.aggregate(suffix_stats, F.lit(_UNSEEN_PROBABILITY), interpolate)

    # Cast to decimal so that the sum does not depend on row order.
    log_ratio = F.log(smoothed_probability(BLOCK) / smoothed_probability(ALLOW)).cast(
        "decimal(8,5)"
    )
    log_ratios = checkpoint_reliably(
        counts.groupBy("longest").agg(log_ratio.alias("ratio"))
    )
    mean = F.sum("ratio").cast("double") / F.count("*")
    return (
        lookup_join(occurrences, log_ratios, ["longest"])
        .groupBy(*urls.columns)
        .agg(mean.alias("log_ratio"))
    )


def _calibrate(model: UrlModel, held_out: DataFrame) -> UrlModel:
    scores = _with_log_ratios(held_out, model)
    moments = scores.groupBy("verdict").agg(
        F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio")
    )
    by_verdict = {verdict: stats for verdict, *stats in moments.collect()}
    if len(by_verdict) < 2:
        return model
    (n_allow, allow_mean, allow_variance), (n_block, block_mean, block_variance) = (
        by_verdict[ALLOW],
        by_verdict[BLOCK],
    )
    pooled_variance = (n_allow * allow_variance + n_block * block_variance) / (
        n_allow + n_block
    )
    slope = max(block_mean - allow_mean, 0) / max(pooled_variance, _MIN_VARIANCE)
    return replace(
        model,
        slope=slope,
        intercept=math.log(n_block / n_allow) - slope * (allow_mean + block_mean) / 2,
    )


def _char_ngrams(url_col: str, order: int) -> Column:
    """Return the character n-grams of a URL padded with start and end markers, lower-cased and with digits set to 0."""
    padded = F.concat(
        F.lit(_START * (order - 1)),
        F.translate(F.lower(url_col), "123456789", "0" * 9),
        F.lit(_END),
    )
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."), 1)


def _explode_suffixes(df: DataFrame, order: int) -> DataFrame:
    """Explode `longest` into one row per suffix: its `length`, `gram` and `context` (all but the last character)."""
    df = df.withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(order))))
    ngram = F.right("longest", "length")
    return df.withColumns(
        {"gram": ngram, "context": F.left(ngram, F.col("length") - 1)}
    )
