"""Language identification with character language models.

One interpolated Kneser-Ney model of order four per language.  Every four
characters pack into one 64-bit number, which serves as its hash; each order is
a sorted array of such numbers with its counts beside it.  A text gets the
language whose model needs the fewest nats per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.common import blocks, map_texts
from procurelens.session import ship_with_tasks

ORDER = 4
#: Stands before the first character of a text.
EDGE, SPACE = 1, 32


def symbol_table() -> np.ndarray:
    """Code point -> 16-bit symbol: letters in lower case, everything else a space.

    Letters beyond the first 65,535 code points share one symbol.
    """
    table = np.full(0x110000, SPACE, np.uint16)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = min(ord(char.lower()[0]), 0xFFFF)
    return table


def symbols(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols in one array, each text behind ``ORDER - 1`` edges, and where each text's part begins.

    Runs of spaces count as one, and none opens a text.
    """
    codes = np.frombuffer(("\x01" * (ORDER - 1)).join(["", *texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    mapped = table[codes]
    starts = np.cumsum([0, *(len(t) + ORDER - 1 for t in texts)])[:-1]
    for edge in range(ORDER - 1):
        mapped[starts + edge] = EDGE
    repeat = np.zeros(len(mapped), bool)
    repeat[1:] = (mapped[1:] == SPACE) & (mapped[:-1] <= SPACE)
    kept_before = np.cumsum(~repeat) - ~repeat
    return mapped[~repeat], kept_before[starts]


def grams(stream: np.ndarray) -> np.ndarray:
    """For each symbol, it and the three before it packed into one number, the latest in the lowest bits."""
    wide = np.concatenate([np.full(ORDER - 1, EDGE, np.uint16), stream]).astype(np.uint64)
    packed = wide[: len(stream)]
    for n in range(1, ORDER):
        packed = (packed << np.uint64(16)) | wide[n : n + len(stream)]
    return packed


def count_grams(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each four characters occur in each language, over all of ``labelled`` (text, lang)."""
    ship_with_tasks(__name__)
    table = symbol_table()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counted: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for a, b in blocks([len(t) for t in texts]):
                    stream, _ = symbols(texts[a:b], table)
                    found = np.unique(grams(stream)[stream != EDGE], return_counts=True)
                    counted[lang] = add_counts(counted[lang], found) if lang in counted else found
        for lang, (gram, n) in counted.items():
            yield pd.DataFrame({"lang": lang, "gram": gram.view(np.int64), "n": n})

    counted = labelled.where("text is not null and lang is not null").select("text", "lang").mapInPandas(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def add_counts(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of distinct numbers and counts as one."""
    keys, at = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([one[1], other[1]])).astype(np.int64)


@dataclass
class CharacterModel:
    """Interpolated Kneser-Ney estimates of one language, by order, in sorted arrays."""

    keys: list[np.ndarray] = field(default_factory=list)
    discounted: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    totals: list[np.ndarray] = field(default_factory=list)
    reserved: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, gram: np.ndarray, n: np.ndarray) -> CharacterModel:
        """From distinct four-symbol numbers and their counts; lower orders count distinct left neighbours."""
        order = np.argsort(gram)
        levels = [(gram[order], n[order].astype(float))]
        for length in range(ORDER - 1, 0, -1):
            levels.insert(0, tuple(x.astype(t) for x, t in zip(np.unique(levels[0][0] & mask(length), return_counts=True), (np.uint64, float), strict=True)))
        model = cls()
        for keys, counts in levels:
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, at, types = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
            model.keys.append(keys)
            model.discounted.append(np.maximum(counts - discount, 0))
            model.contexts.append(contexts)
            model.totals.append(np.bincount(at, counts))
            model.reserved.append(discount * types)
        return model

    def probability(self, gram: np.ndarray, length: int = ORDER) -> np.ndarray:
        """P(last symbol | the ones before it) for packed numbers of ``length`` symbols."""
        if length == 0:
            return np.full(len(gram), 1 / (len(self.keys[0]) + 1))
        shorter = self.probability(gram & mask(length - 1), length - 1)
        at, known = find(self.contexts[length - 1], gram >> np.uint64(16))
        own, seen = find(self.keys[length - 1], gram)
        mass = np.where(seen, self.discounted[length - 1][own], 0) + self.reserved[length - 1][at] * shorter
        return np.where(known, mass / self.totals[length - 1][at], shorter)


def mask(length: int) -> np.uint64:
    """The bits of the last ``length`` symbols."""
    return np.uint64((1 << 16 * length) - 1)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a sorted array, and whether the value is really there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """One model per language, and the log probabilities of all symbols seen in any of them."""

    langs: list[str]
    models: list[CharacterModel]
    table: np.ndarray
    keys: np.ndarray
    logs: np.ndarray
    #: Largest cross-entropy at which a language is accepted.
    limits: np.ndarray

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModels:
        """From (lang, gram, n)."""
        langs = sorted(counts["lang"].unique())
        models = []
        for lang in langs:
            own = counts[counts["lang"] == lang]
            models.append(CharacterModel.fit(own["gram"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy()))
        keys = np.unique(counts["gram"].to_numpy(np.int64).view(np.uint64)) if len(counts) else np.empty(0, np.uint64)
        logs = np.stack([np.log(m.probability(keys)) for m in models], axis=1).astype(np.float32) if models else np.empty((0, 0), np.float32)
        return cls(langs, models, symbol_table(), keys, logs, np.full(len(langs), np.inf))

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per symbol of each text under each language, and how many symbols each text has."""
        stream, starts = symbols(texts, self.table)
        gram = grams(stream)
        at, seen = find(self.keys, gram)
        logs = self.logs[at]
        if not seen.all():
            missing, back = np.unique(gram[~seen], return_inverse=True)
            logs[~seen] = np.stack([np.log(m.probability(missing)) for m in self.models], axis=1)[back]
        real = stream != EDGE
        logs[~real] = 0
        length = np.add.reduceat(real, starts, dtype=np.int64)
        return -np.add.reduceat(logs, starts, axis=0, dtype=np.float64) / np.maximum(length, 1)[:, None], length

    def identify(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """lang, score, cross_entropy and accepted of each text."""
        texts = [t or "" for t in texts]
        entropy, length = self.cross_entropy(texts)
        best, least = entropy.argmin(axis=1), entropy.min(axis=1)
        # The posterior as if the text had at most 40 independent symbols.
        odds = np.exp(-(entropy - least[:, None]) * np.minimum(length, 40)[:, None]).sum(axis=1)
        lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        return {
            "lang": np.where(lettered, np.array(self.langs, object)[best], None),
            "score": np.where(lettered, 1 / odds, 0.0),
            "cross_entropy": np.where(lettered, least, 0.0),
            "accepted": lettered & (least <= self.limits[best]),
        }


def train(labelled: DataFrame, false_rejection: float = 0.005) -> LanguageModels:
    """Models of all languages in ``labelled`` (doc_id, text, lang), counted over all of its rows.

    A language's limit for acceptance is the cross-entropy that all but the
    share ``false_rejection`` of its own texts stay below, measured on all rows.
    """
    models = LanguageModels.fit(count_grams(labelled).toPandas())
    if not models.langs:
        return models
    own = labelled.where("text is not null and lang is not null").select(F.struct("lang").alias("doc_id"), "text")
    measured = identify_language(own, models).where("doc_id.lang = lang")
    for lang, limit in measured.groupBy("lang").agg(F.percentile_approx("cross_entropy", 1 - false_rejection)).collect():
        models.limits[models.langs.index(lang)] = 1.05 * limit
    return models


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id`` with lang, score (0 to 1), cross_entropy and accepted for the whole text of each document.

    One row per row of ``docs``.  ``lang`` is NULL and the score 0 for a text
    that is NULL or has no letter, and for every text if no language was
    learned.  ``accepted`` is false where even the best model finds the text
    unusual, which marks languages that were not learned.  Other columns are
    not read.
    """
    added = "lang string, score double, cross_entropy double, accepted boolean"
    if not models.langs:
        return docs.selectExpr("doc_id", "cast(null as string) lang", "0D score", "0D cross_entropy", "false accepted")
    ship_with_tasks(__name__)
    # Packed with its class, so that executors need no copy of this library.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(models))
    unpacked: list[LanguageModels] = []

    def identify(texts: list[str | None]) -> dict[str, np.ndarray]:
        if not unpacked:
            unpacked.append(cloudpickle.loads(shared.value))
        return unpacked[0].identify(texts)

    return map_texts(docs, identify, added)
