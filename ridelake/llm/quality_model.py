"""Quality score of a text by an additive model with pairwise terms.

Every measure of a text has a lookup table over its bins, and the most useful pairs of
measures share a two-way table. The tables are learned by cyclic boosting: shallow trees on
one measure at a time, each adding a small correction. A score is a sum of table entries.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import fold, labelled_sample, read, unused_name
from ridelake.llm.statistics import shares, text_counts

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class AdditiveModel:
    """``edges``: bin edges per measure; ``tables``: scores by (measure,) or (measure, measure)."""

    base: float
    edges: tuple[np.ndarray, ...]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, values: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, np.nan_to_num(x), side="left") for e, x in zip(self.edges, values, strict=True)]

    def score(self, values: list[np.ndarray]) -> np.ndarray:
        """Probabilities of the label 1."""
        bins, total = self.bins(values), np.full(len(values[0]), self.base)
        for key, table in self.tables.items():
            total += table[tuple(bins[k] for k in key)]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, splits: int, ridge: float) -> np.ndarray:
    """Values per bin of a small tree: the best cuts of the bins, taken one after another."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])

    def worth(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + ridge)

    cuts = [0, len(gradient)]
    for _ in range(splits):
        best = (1e-12, None)
        for a, b in itertools.pairwise(cuts):
            if b - a > 1:
                k = np.arange(a + 1, b)
                gain = worth(a, k) + worth(k, b) - worth(a, b)
                if gain.max() > best[0]:
                    best = (gain.max(), int(k[gain.argmax()]))
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(gradient))
    for a, b in itertools.pairwise(cuts):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + ridge)
    return out


def learn(values: list[np.ndarray], label: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 48, pairs: int = 4, ridge: float = 2.0) -> AdditiveModel:
    """Fit the tables; with one class only, or no rows, the score is that class's smoothed share."""
    y = label.astype(float)
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    edges = tuple(np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for x in values)
    model = AdditiveModel(base, edges, {(k,): np.zeros(len(e) + 1) for k, e in enumerate(edges)})
    if not 0 < y.sum() < len(y):
        return model
    at, total = model.bins(values), np.full(len(y), base)

    def boost(keys: list[tuple[int, ...]], rounds: int) -> None:
        nonlocal total
        for _, key in itertools.product(range(rounds), keys):
            p = 1 / (1 + np.exp(-total))
            table = model.tables[key]
            cell = np.ravel_multi_index(tuple(at[k] for k in key), table.shape)
            gradient = np.bincount(cell, y - p, table.size)
            weight = np.bincount(cell, p * (1 - p), table.size)
            if len(key) == 1:
                step = _tree(gradient, weight, 3, ridge)
            else:  # a cut of one measure, and one of the other on either side
                g, h = gradient.reshape(table.shape), weight.reshape(table.shape)
                rows = _tree(g.sum(1), h.sum(1), 1, ridge)
                cut = int(np.argmax(rows != rows[0])) or len(rows)
                step = np.zeros(table.shape)
                for part in (slice(0, cut), slice(cut, None)):
                    if g[part].size:
                        step[part] = _tree(g[part].sum(0), h[part].sum(0), 1, ridge)
                step = step.ravel()
            table += rate * step.reshape(table.shape)
            total = total + rate * step[cell]

    boost([(k,) for k in range(len(values))], rounds)
    gains = {}
    residual = y - 1 / (1 + np.exp(-total))
    for a, b in itertools.combinations(range(len(values)), 2):
        cell = at[a] * (len(edges[b]) + 1) + at[b]
        gains[a, b] = (np.bincount(cell, residual) ** 2 / (np.bincount(cell) + 20)).sum()
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.tables.update({(a, b): np.zeros((len(edges[a]) + 1, len(edges[b]) + 1)) for a, b in chosen})
    boost(chosen, rounds // 3)
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, keep: Column | None = None) -> AdditiveModel:
    """Learn from at most ``rows`` labelled documents (``doc_id``, ``quality`` 0 or 1)."""
    sample = labelled_sample(docs, labels, "quality", rows, keep).withColumn("_counts", text_counts(F.col("text")))
    table = sample.select("label", *(c.alias(k) for k, c in shares(F.col("_counts")).items())).toPandas()
    return learn([table[k].to_numpy(float) for k in table.columns[1:]], table["label"].to_numpy())


def score(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality; a null text scores as an empty one."""
    name = unused_name(docs, "_counts")

    @F.arrow_udf("double")
    def add_up(measures: pa.Array) -> pa.Array:
        return pa.array(model.score([x.to_numpy(zero_copy_only=False) for x in measures.flatten()]), pa.float64())

    counted = docs.withColumn(name, text_counts(F.col(text)))
    measures = F.struct(*(c.cast("double").alias(k) for k, c in shares(F.col(name)).items()))
    return counted.withColumn("score", add_up(measures)).drop(name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; the labels of one fifth of the ids are held out of the fit."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit(docs, read(spark, data_dir, "labels"), keep=~held_out)
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
