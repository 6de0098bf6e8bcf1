"""Toxicity from document labels, located in sentences.

Only documents are labelled, but what makes one toxic stands in some of its
sentences.  Each sentence that holds a telling word gets a probability, and a
document is toxic unless all of its sentences are harmless (noisy-or).  The
weights are fitted on that document probability, so the labels find their
sentences by themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.common import map_texts
from procurelens.session import ship_with_tasks

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Words share a feature with all words that begin alike.
STEM = 5


def features(word: str) -> tuple[str, ...]:
    """A lower-case word, and its beginning if it is longer."""
    return (word, word[:STEM] + "*") if len(word) > STEM else (word,)


def logistic(z: float) -> float:
    """1 / (1 + exp(-z)), safe for large ``z``."""
    return 1 / (1 + exp(-max(min(z, 30.0), -30.0)))


@dataclass
class ToxicityModel:
    """Weights by word or word beginning; ``leak`` is the chance of a toxic text without any of them."""

    weights: dict[str, float]
    bias: float
    leak: float

    def __post_init__(self) -> None:
        self.heads = {f.rstrip("*")[:3] for f in self.weights}

    def sentences(self, text: str) -> Iterator[tuple[int, int, list[str]]]:
        """(start, end, known features) of the sentences that have any."""
        heads, weights = self.heads, self.weights
        for sentence in SENTENCE.finditer(text):
            known = [f for w in WORD.findall(sentence.group().lower()) if w[:3] in heads for f in features(w) if f in weights]
            if known:
                yield sentence.start(), sentence.end(), known

    def score(self, text: str | None, least: float) -> tuple[float, list[dict]]:
        """A text's probability, and its sentences that reach ``least`` by themselves."""
        harmless, offending = 1 - self.leak, []
        for start, end, known in self.sentences(text or ""):
            p = logistic(self.bias + sum([self.weights[f] for f in known]))
            harmless *= 1 - p
            if p >= least:
                offending.append({"start": start, "end": end, "score": p})
        return float(1 - harmless), offending


def telling_features(rows: DataFrame, most: int) -> list[str]:
    """Words and word beginnings clearly more frequent among toxic documents, strongest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                (toxic if label else clean).update({f for w in set(WORD.findall((text or "").lower())) for f in features(w)})
        names = list(toxic.keys() | clean.keys())
        for at in range(0, len(names), 10_000):
            part = names[at : at + 10_000]
            yield pa.RecordBatch.from_pydict({"feature": part, "toxic": [toxic[f] for f in part], "clean": [clean[f] for f in part]})

    ship_with_tasks(__name__)
    counted = rows.select("text", "toxic").mapInArrow(run, "feature string, toxic long, clean long")
    counted = counted.groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where("t >= 4")
    labels = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    odds = f"ln((t + 0.5) / ({labels.get(1, 0)} - t + 0.5)) - ln((c + 0.5) / ({labels.get(0, 0)} - c + 0.5))"
    strength = F.expr(f"({odds}) / sqrt(1 / (t + 0.5) + 1 / (c + 0.5))")
    chosen = counted.withColumn("z", strength).where("z > 3").orderBy(F.desc("z"), "feature").limit(most)
    return [r["feature"] for r in chosen.collect()]


def fit_noisy_or(hits: list[list[list[int]]], toxic: np.ndarray, size: int, steps: int = 400, penalty: float = 0.02) -> tuple[np.ndarray, float, float]:
    """(weights, bias, leak) from each document's sentences as lists of feature numbers, by gradient descent."""
    of_doc = np.array([d for d, doc in enumerate(hits) for _ in doc], np.int64)
    sentences = [s for doc in hits for s in doc]
    of_sentence = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences]) if sentences else np.empty(0, np.int64)
    feature = np.array([f for s in sentences for f in s], np.int64)
    silent = np.array([not doc for doc in hits], bool)
    leak = float(np.clip((toxic[silent].sum() + 0.5) / (silent.sum() + 1), 1e-4, 0.3)) if len(hits) else 0.05
    theta = np.zeros(size + 1)
    theta[-1] = -2.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if sentences else 1):
        z = theta[-1] + np.bincount(of_sentence, theta[feature], len(sentences))
        p = np.clip(1 / (1 + np.exp(-np.clip(z, -30, 30))), 1e-9, 1 - 1e-9)
        harmless = (1 - leak) * np.exp(np.bincount(of_doc, np.log1p(-p), len(hits)))
        pull = np.where(toxic == 1, -harmless / np.maximum(1 - harmless, 1e-6), 1.0)
        slope = p * pull[of_doc]
        gradient = np.append(np.bincount(feature, slope[of_sentence], size), slope.sum())
        gradient[:-1] += penalty * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1]), leak


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_features: int = 2000) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    At most ``most_rows`` labelled documents are used, chosen by a hash of their
    ids, and at most ``most_features`` words or word beginnings are weighed.
    Without any toxic document every text gets the same low score.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    names = telling_features(rows, most_features)
    number = {f: i for i, f in enumerate(names)}
    plain = ToxicityModel(dict.fromkeys(names, 0.0), 0.0, 0.0)

    def compute(texts: list[str | None]) -> dict[str, list]:
        return {"hits": [[[number[f] for f in known] for _, _, known in plain.sentences(t or "")] for t in texts]}

    found = map_texts(rows, compute, "hits array<array<int>>", keep=("doc_id", "toxic")).orderBy("doc_id").collect()
    weights, bias, leak = fit_noisy_or([r["hits"] for r in found], np.array([r["toxic"] for r in found]), len(names))
    return ToxicityModel(dict(zip(names, weights.tolist(), strict=True)), bias, leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` and the offending ``sentences`` of each whole text.

    ``score`` is the probability (0 to 1) that the document would be labelled
    toxic; a NULL or empty text gets the leak, the share of toxic documents
    without a telling word.  ``sentences`` holds (start, end, score) of those
    that reach ``least`` by themselves, in code points.  One row per row of
    ``docs``, whose other columns are not read.
    """

    def compute(texts: list[str | None]) -> dict[str, list]:
        scored = [model.score(t, least) for t in texts]
        return {"score": [s for s, _ in scored], "sentences": [o for _, o in scored]}

    return map_texts(docs, compute, "score double, sentences array<struct<start: bigint, `end`: bigint, score: double>>")


def with_scores(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text in a new column ``name``."""

    def compute(texts: list[str | None]) -> dict[str, list]:
        return {name: [model.score(t, 2.0)[0] for t in texts]}

    return map_texts(docs, compute, f"`{name}` double", keep=tuple(docs.columns))
