"""Toxic documents by a chain of linear classifiers over the words of the whole text.

Label columns are predicted one after the other.  Each model sees which words
occur and the probabilities of the categories before it.  While training, those
probabilities come from models that did not see the document (out of fold), so a
later model learns how far an earlier one can be trusted on new texts.  The same
held-out probabilities set the threshold of each category.

The models are sparse logistic regressions, so that the many words of a long
text that say nothing about toxicity weigh nothing.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
WORD = re.compile(r"[^\W\d_]+")
# A word must occur in this many labelled texts, and its share of positive ones must differ from
# the average by this many standard deviations, before a model considers it.
LEAST_TEXTS, LEAST_SCORE = 3, 3.0


def word_buckets(text: str | None) -> np.ndarray:
    """The hash buckets of the different words of a text, lower-cased."""
    words = set(WORD.findall((text or "").lower()))
    return np.fromiter({zlib.crc32(w.encode()) % BUCKETS for w in words}, dtype=np.int64)


@dataclass
class LinearModel:
    """A logistic model over word buckets and earlier probabilities."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, texts: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        """One probability per text; ``earlier`` has a column per category before this one."""
        score = np.array([self.words[t].sum() for t in texts], dtype=np.float64) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-score))


def fit_linear(texts: list[np.ndarray], earlier: np.ndarray, target: np.ndarray, penalty: float, steps: int = 200) -> LinearModel:
    """Logistic regression with an absolute-value penalty, by accelerated proximal gradient steps."""
    if not texts:  # nothing to learn from: even odds for every text
        return LinearModel(np.zeros(BUCKETS, dtype=np.float32), np.zeros(earlier.shape[1]), 0.0)
    count, share = len(texts), (target.sum() + 0.5) / (len(target) + 1)
    row, column = np.repeat(np.arange(count), [len(t) for t in texts]), np.concatenate([*texts, np.empty(0, np.int64)])
    seen = np.bincount(column, minlength=BUCKETS)
    hits = np.bincount(column, weights=target[row], minlength=BUCKETS)
    score = np.abs(hits - seen * share) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    chosen = np.flatnonzero((seen >= LEAST_TEXTS) & (score >= LEAST_SCORE))
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    row, column = row[place[column] >= 0], place[column[place[column] >= 0]]
    size, extra = len(chosen), earlier.shape[1]
    # Columns are scaled to length one; the constant and the earlier probabilities are columns of their own.
    dense = np.column_stack([np.ones(count), earlier])
    scale = 1 / np.sqrt(np.concatenate([seen[chosen], (dense**2).sum(axis=0) + 1e-9]))

    def forward(w: np.ndarray) -> np.ndarray:
        w = w * scale
        return np.bincount(row, weights=w[column], minlength=count) + dense @ w[size:]

    def backward(v: np.ndarray) -> np.ndarray:
        return scale * np.concatenate([np.bincount(column, weights=v[row], minlength=size), dense.T @ v])

    probe = np.random.default_rng(0).standard_normal(size + 1 + extra)
    for _ in range(20):
        probe = backward(forward(probe / np.linalg.norm(probe)))
    pace = 1 / (0.25 * 1.1 * np.linalg.norm(probe))
    threshold = np.full(size + 1 + extra, penalty * pace)
    threshold[size] = 0
    weights = ahead = np.zeros(size + 1 + extra)
    momentum = 1.0
    for _ in range(steps):
        moved = ahead - pace * backward(1 / (1 + np.exp(-forward(ahead))) - target)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - threshold, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = moved + (momentum - 1) / following * (moved - weights), moved, following
    weights = weights * scale
    words = np.zeros(BUCKETS, dtype=np.float32)
    words[chosen] = weights[:size]
    return LinearModel(words, weights[size + 1:], float(weights[size]))


def best_threshold(probability: np.ndarray, target: np.ndarray) -> float:
    """The threshold with the best balance of precision and recall (F1), halfway to the next lower probability."""
    order = np.argsort(-probability, kind="stable")
    ranked, hits = probability[order], np.cumsum(target[order])
    cut = np.append(ranked[:-1] > ranked[1:], True)
    quality = np.where(cut, 2 * hits / (np.arange(1, len(order) + 1) + target.sum()), -1)
    best = int(np.argmax(quality))
    return float((ranked[best] + ranked[best + 1]) / 2) if best + 1 < len(ranked) else float(ranked[best])


@dataclass
class ToxicityChain:
    """Fitted models and thresholds, one per category in chain order."""

    categories: list[str]
    models: list[LinearModel]
    thresholds: list[float]

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``p_<category>`` per category and ``rejected``: the last category reaches its threshold.

        Null and empty texts have no words and get the models' base rates.  Columns
        of ``docs`` with the names of new columns are replaced.
        """
        docs = docs.drop("rejected", *(f"p_{c}" for c in self.categories))
        models = self.models

        @F.pandas_udf("array<double>")
        def chain(texts: pd.Series) -> pd.Series:
            words, found = [word_buckets(t) for t in texts], np.empty((len(texts), 0))
            for model in models:
                found = np.column_stack([found, model.probability(words, found)])
            return pd.Series(list(found))

        scored = docs.withColumn("rejected", chain(text))
        columns = {f"p_{c}": F.col("rejected")[at] for at, c in enumerate(self.categories)}
        return scored.withColumns(columns).withColumn("rejected", F.col(f"p_{self.categories[-1]}") >= self.thresholds[-1])


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = 10_000, folds: int = 3,
                       penalty: float = 0.5, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> ToxicityChain:
    """Train on the labelled documents, or on about ``sample`` of them chosen by hash if there are more.

    ``labels`` has ``doc_id`` and a 0/1 column per category; rows with a null there
    are not used.  Without any labelled document, nothing is rejected.
    """
    known = labels.select(F.col("doc_id").alias("label_id"), *categories).dropna()
    share = min(1.0, sample / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(F.lit(seed), "label_id"), F.lit(1_000_000)) < round(1_000_000 * share))

    @F.pandas_udf("array<int>")
    def buckets(texts: pd.Series) -> pd.Series:
        return pd.Series([word_buckets(t).astype(np.int32) for t in texts])

    chosen = docs.select(F.col(doc_id).alias("label_id"), F.col(text).alias("text")).join(known, "label_id")
    rows = chosen.select("label_id", *categories, buckets("text").alias("words")).toArrow().to_pandas().sort_values("label_id")
    texts, fold = [w.astype(np.int64) for w in rows["words"]], np.random.default_rng(seed).permutation(len(rows)) % folds
    earlier, models, thresholds = np.empty((len(rows), 0)), [], []
    for category in categories:
        target = rows[category].to_numpy(dtype=np.float64)
        models.append(fit_linear(texts, earlier, target, penalty))
        held_out = np.empty(len(rows))
        for f in range(folds):
            seen, new = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            model = fit_linear([texts[i] for i in seen], earlier[seen], target[seen], penalty)
            held_out[new] = model.probability([texts[i] for i in new], earlier[new])
        thresholds.append(best_threshold(held_out, target) if target.any() else 2.0)
        earlier = np.column_stack([earlier, held_out])
    return ToxicityChain(list(categories), models, thresholds)
