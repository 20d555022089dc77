"""Quality rules learned from labels: an ordered list of threshold conditions.

Rules are learned one at a time by sequential covering. Each starts empty, gains the condition
that separates best until it covers no good document, and loses its last conditions again
where documents set aside say so. The list is turned into one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import fold, labelled_sample, read, unused_name
from ridelake.llm.statistics import shares, text_counts

#: Labelled rows that the learner reads at most.
SAMPLE_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class Condition:
    """``measure <= limit`` or, when ``above``, ``measure > limit``."""

    measure: str
    above: bool
    limit: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.measure]
        return x > self.limit if self.above else x <= self.limit

    def column(self, measures: dict[str, Column]) -> Column:
        x = measures[self.measure]
        return x > F.lit(self.limit) if self.above else x <= F.lit(self.limit)


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    inside = np.ones(n, bool)
    for condition in rule:
        inside &= condition.holds(values)
    return inside


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add conditions by information gain until no good document is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        base, best = np.log2(p / (p + n)), (1e-9, None, None)
        for name, x in values.items():
            for limit in np.unique(np.quantile(x[inside], np.linspace(0, 1, 65), method="lower"))[:-1]:
                for above in (False, True):
                    condition = Condition(name, above, float(limit))
                    covered = inside & condition.holds(values)
                    p1, n1 = (covered & bad).sum(), (covered & ~bad).sum()
                    if p1 and (gain := p1 * (np.log2(p1 / (p1 + n1)) - base)) > best[0]:
                        best = (gain, condition, covered)
        if best[1] is None:
            break
        rule, inside = (*rule, best[1]), best[2]
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float]:
    """The beginning of the rule that is worth most on documents set aside, and its share of bad ones."""
    best: tuple[float, Rule, float] = (-2.0, rule, 0.0)
    for k in range(1, len(rule) + 1):
        covered = _covers(rule[:k], values, len(bad))
        p, n = (covered & bad).sum(), (covered & ~bad).sum()
        worth = (p - n) / (p + n) if p + n else -1.0
        if worth > best[0]:
            best = (worth, rule[:k], p / (p + n) if p + n else 0.0)
    return best[1], best[2]


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.8, seed: int = 7) -> list[Rule]:
    """The ordered rules that name bad documents; none when the labels hold only one class.

    A rule is kept when at least ``precision`` of the documents set aside that it covers are bad.
    """
    rules: list[Rule] = []
    bad = bad.astype(bool)
    aside = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left = np.ones(len(bad), bool)
    while (left & ~aside & bad).any() and (left & aside & bad).any():
        grow, check = left & ~aside, left & aside
        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow])
        if not rule:
            break
        rule, share = _prune(rule, {k: v[check] for k, v in values.items()}, bad[check])
        covered = _covers(rule, values, len(bad)) & left
        if share < precision or not (covered & bad).any():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[Rule], measures: dict[str, Column]) -> Column:
    """The number of the first rule that holds, from 1, or 0: one conditional expression."""
    out: Column | None = None
    for k, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(measures)
        out = F.when(holds, k) if out is None else out.when(holds, k)
    return F.lit(0) if out is None else out.otherwise(0)


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, keep: Column | None = None) -> list[Rule]:
    """Learn rules from at most ``rows`` labelled documents (``doc_id``, ``quality`` 0 or 1)."""
    sample = labelled_sample(docs, labels, "quality", rows, keep).withColumn("_counts", text_counts(F.col("text")))
    table = sample.select("label", *(c.alias(k) for k, c in shares(F.col("_counts")).items())).toPandas()
    return learn_rules({k: table[k].to_numpy(float) for k in table.columns[1:]}, table["label"].to_numpy() == 0)


def apply_rules(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``docs`` with its counts, ``base_failed``, ``rule`` (the first that holds, or 0) and ``kept``.

    ``base_failed`` marks texts of under ten words and texts of which more than a fifth is
    repeated five-word windows. A null text is one without words and fails.
    """
    name, rule = unused_name(docs, "_counts"), unused_name(docs, "_rule")
    counted = docs.withColumn(name, text_counts(F.col(text)))
    c = F.col(name)
    failed = (c.n_words < MIN_WORDS) | (100 * c.n_repeat_words > MAX_REPEATED_PERCENT * c.n_words)
    return (
        counted.withColumns({
            **{k: c[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")},
            "base_failed": failed, rule: verdict(rules, shares(c)),
        })
        .withColumns({"kept": ~F.col("base_failed") & (F.col(rule) == 0), "rule": F.col(rule)})
        .drop(name, rule)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by rules learned from four fifths of the quality labels."""
    docs = read(spark, data_dir, "documents")
    rules = fit(docs, read(spark, data_dir, "labels"), keep=fold(F.col("doc_id"), 5) != 0)
    return apply_rules(docs.select("doc_id", "text"), rules).drop("text")
