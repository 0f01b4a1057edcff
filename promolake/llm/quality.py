"""Rule-based text quality filtering with a failure bitmask, using only built-in DataFrame functions.

`with_quality_metrics` reads each text once and records its metrics and one failure bit per rule. A
policy is a mask over those bits, so stored metrics can be re-evaluated and used for rule ablations
without rereading any text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    places,
    with_struct_fields,
    split_words,
)

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule that fails if a metric is outside [`least`, `most`], given as percentages of `of` if set."""

    name: str
    measurement: str
    of: str | None = None
    least: int = 0
    most: int | None = None

    def fails(self, metrics: Column) -> Column:
        value = metrics[self.measurement] * (100 if self.of else 1)
        denominator = metrics[self.of] if self.of else F.lit(1)
        too_low = value < self.least * denominator
        return (
            too_low
            if self.most is None
            else too_low | (value > self.most * denominator)
        )


# A rule's index is its bit position, and stored bitmasks depend on it: only append new rules.
RULES = (
    QualityRule("few_words", "n_words", least=10),
    QualityRule("repeated_phrases", "n_repeat_words", of="n_words", most=20),
    QualityRule("many_symbols", "n_symbols", of="n_words", most=10),
    QualityRule("repeated_line_text", "dup_line_chars", of="word_chars", most=30),
    QualityRule("odd_word_length", "word_chars", of="n_words", least=200, most=2000),
    QualityRule("mostly_capitals", "n_capitals", of="n_letters", most=60),
    QualityRule("few_letters", "n_letters", of="word_chars", least=40),
    QualityRule("stuttering", "n_stutters", of="n_words", most=35),
    QualityRule("repeated_lines", "n_dup_lines", of="n_lines", most=30),
    QualityRule("short_text", "n_words", least=50),
    QualityRule("unfinished_lines", "n_sentence_lines", of="n_lines", least=50),
)
RULE_BITS = {rule.name: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A filter policy that keeps a document if it fails no `fatal` rules and at most `tolerated` `minor` rules."""

    version: str
    fatal: Sequence[str]
    minor: Sequence[str] = ()
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        fatal, minor = (
            bits.bitwiseAND(sum({RULE_BITS[name] for name in names}))
            for names in (self.fatal, self.minor)
        )
        return (fatal == 0) & (F.bit_count(minor) <= self.tolerated)


BASE = QualityPolicy("base-1", ("few_words", "repeated_phrases"))
STANDARD = QualityPolicy(
    "standard-1",
    fatal=(
        *BASE.fatal,
        "many_symbols",
        "repeated_line_text",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
        "stuttering",
    ),
    minor=("repeated_lines", "short_text", "unfinished_lines"),
    tolerated=2,
)
STRICT = QualityPolicy("strict-1", tuple(RULE_BITS))
POLICIES = (BASE, STANDARD, STRICT)


def with_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add text quality metrics and `failure_bits` without a shuffle. `docs` may be a streaming DataFrame.

    Words are split on ASCII whitespace, and blank lines are ignored.

    - `n_words`, `word_chars`, `n_letters`, `n_capitals`, `n_lines`: basic counts, with characters as code points.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`, `dup_line_chars`: the number and total length of lines that duplicate an earlier line.
    - `n_sentence_lines`: lines that end in terminal punctuation.
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
    - `n_stutters`: words identical to the preceding word.

    A null text is treated as empty: its metrics are zero and it fails the minimum word count. A long text
    costs one sort of its n-grams. A metric exactly at a threshold passes. Every row, including duplicates,
    gets its own result, which replaces any columns of the same names. Empty input returns no rows.
    """

    def with_failure_bits(metrics: Column) -> Column:
        bits = sum(
            F.when(rule.fails(metrics), RULE_BITS[rule.name]).otherwise(0)
            for rule in RULES
        )
        return metrics.withField("failure_bits", bits.cast("bigint"))

    content = null_to_empty(text)
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = bind_once(
        split_words(content),
        lambda words: bind_once(
            lines, lambda lines: _compute_text_metrics(content, words, lines)
        ),
    )
    return with_struct_fields(docs, bind_once(metrics, with_failure_bits))


def with_verdict(metrics_df: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Apply a policy, adding the `kept` flag, the `policy` version and the names of the `failed_rules`."""
    bits = F.col("failure_bits")
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy": F.lit(policy.version),
            "failed_rules": decode_rule_names(bits),
        }
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD, text: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, unchanged."""
    metrics_df = with_quality_metrics(
        docs.select(F.struct("*").alias("row")), f"row.{text}"
    )
    return metrics_df.filter(policy.keeps(F.col("failure_bits"))).select("row.*")


def decode_rule_names(bits: Column) -> Column:
    return F.array_compact(
        F.array(
            *[
                F.when(bits.bitwiseAND(bit) != 0, name)
                for name, bit in RULE_BITS.items()
            ]
        )
    )


def compute_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the impact of each rule under each policy. Empty input returns no rows.

    `n_failing` documents fail the rule, and all of them also fail the rules in `always_with`. Without
    the rule, the policy would keep `n_regained` more documents with `words_regained` words. If the rule
    were fatal, the policy would keep `n_at_stake` fewer. The input is pre-aggregated by `failure_bits`.
    """
    bits = F.col("failure_bits")
    masks = metrics_df.groupBy(bits).agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = F.create_map(*[F.lit(part) for pair in RULE_BITS.items() for part in pair])
    masks = masks.select("*", F.explode(rules).alias("rule", "bit"))
    fails_rule = bits.bitwiseAND(F.col("bit")) != 0
    other_bits = bits.bitwiseAND(F.bitwise_not("bit"))
    outcomes = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            policy.keeps(bits).alias("kept"),
            policy.keeps(other_bits).alias("spared"),
        )
        for policy in policies
    ]
    is_regained = F.col("spared") & ~F.col("kept")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        masks.select("*", F.inline(F.array(*outcomes)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("n_docs", fails_rule).alias("n_failing"),
            sum_if("n_docs", is_regained).alias("n_regained"),
            sum_if("n_words", is_regained).alias("words_regained"),
            sum_if("n_docs", fails_rule & F.col("kept")).alias("n_at_stake"),
            F.array_join(
                decode_rule_names(F.bit_and(F.when(fails_rule, other_bits))), ","
            ).alias("always_with"),
        )
    )


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def sum_lengths(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    distinct_lines = F.array_distinct(lines)
    counts = {
        "n_words": F.size(words),
        "word_chars": sum_lengths(words),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(distinct_lines),
        "n_repeat_words": _count_repeated_words(words),
        "n_letters": sum_lengths(words)
        - F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "dup_line_chars": sum_lengths(lines) - sum_lengths(distinct_lines),
        "n_sentence_lines": F.size(
            F.filter(
                lines, lambda line: line.rlike(rf"[.!?\"”»。]{WHITESPACE_PATTERN}*\z")
            )
        ),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }
    return F.struct(
        *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram's hash and start offset are packed into one 64-bit integer, and sorting these finds the few
    candidate duplicates. Sorting the candidates by their words rules out hash collisions. Words in
    overlapping n-grams are counted once.
    """
    start_mask = (1 << 32) - 1

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def decode_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(start_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngram_starts = places(0, F.size(words) - REPEAT_WINDOW)
    packed_keys = F.transform(
        ngram_starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start,
    )
    candidates = _find_duplicates(
        packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    return bind_once(F.sort_array(duplicates["start"]), count_covered_words)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the array and return the items that have the same key as an adjacent item."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind_once(F.sort_array(items), keep_duplicates)
