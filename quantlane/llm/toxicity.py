"""Toxicity of texts from a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, negation, reported speech or other. Small weighted
transducers run over each clause that holds an insult or a threat, and their weights multiply, as in a
composition: "not a moron" and "he said moron" weigh less than "you are a moron". The insults, whole
words or word beginnings, and their weights are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane.llm.additive_model import AdditiveModel, fit_additive
from quantlane.llm.labelled import labelled_sample

#: Labelled documents that a grammar is fitted on at most.
SAMPLE = 10_000
#: Letters of a word beginning.
STEM = 5
#: Documents that must hold an insult, and how many times likelier it must be in toxic ones.
LEAST_DOCUMENTS, LEAST_LIFT = 3, 12.0

#: English, French, German and Spanish words by their part in a clause.
TARGETS = frozenset("you your yours yourself they them he she tu toi vous votre ils elles "
                    "du dich dir ihr euch ihnen ustedes usted tus vosotros".split())
NEGATIONS = frozenset("not never isn aren wasn don doesn didn nobody jamais aucun "
                      "nicht kein keine niemals nunca jamás tampoco".split())
REPORTS = frozenset("said says wrote writes quoted claimed reported according dit disait écrit "
                    "sagte schrieb behauptete dijo escribió".split())
THREATS = frozenset("kill hurt destroy beat strangle shoot stab tuer frapper détruire "
                    "töten schlagen vernichten matar golpear destruir".split())

_WORD = re.compile(r"\w+")
_CLAUSE = re.compile(r"[.!?;\n]+")


@dataclass(frozen=True)
class Transducer:
    """Moves from (state, symbol) to (state, weight); other pairs keep the state at weight 1."""

    moves: dict[tuple[str, str], tuple[str, float]]

    def weights(self, symbols: Iterable[str]) -> np.ndarray:
        state, out = "start", []
        for symbol in symbols:
            state, weight = self.moves.get((state, symbol), (state, 1.0))
            out.append(weight)
        return np.array(out)


#: A negation reaches two words ahead; reported speech and a target reach to the end of the clause.
#: A threat counts only with a target before it or after it in the clause.
GRAMMAR = (
    Transducer({("start", "negation"): ("near", 1.0), ("near", "other"): ("far", 1.0),
                ("far", "other"): ("start", 1.0), ("near", "insult"): ("start", 0.2),
                ("far", "insult"): ("start", 0.2), ("near", "threat"): ("start", 0.1),
                ("far", "threat"): ("start", 0.1)}),
    Transducer({("start", "report"): ("told", 1.0), ("told", "insult"): ("told", 0.6),
                ("told", "threat"): ("told", 0.4)}),
    Transducer({("start", "target"): ("aimed", 1.0), ("aimed", "insult"): ("aimed", 1.5)}),
)
_AIMED_THREAT = Transducer({
    ("start", "target"): ("aimed", 0.0), ("start", "threat"): ("open", 0.0),
    ("aimed", "threat"): ("done", 2.0), ("open", "target"): ("done", 2.0)})


@dataclass
class ToxicityModel:
    """Insults with their weights, and how clause weights become a probability."""

    insults: dict[str, float]
    scale: AdditiveModel | None = None

    def clause_weight(self, words: list[str]) -> float:
        """The weight of one clause of lower-case words."""
        symbols, weights = [], []
        for word in words:
            weight = self.insults.get(word) or self.insults.get(word[:STEM] + "*", 0.0)
            symbols.append("insult" if weight else "threat" if word in THREATS else
                           "target" if word in TARGETS else "negation" if word in NEGATIONS else
                           "report" if word in REPORTS else "other")
            weights.append(weight)
        if "insult" not in symbols and "threat" not in symbols:
            return 0.0
        factor = np.ones(len(symbols))
        for machine in GRAMMAR:
            factor *= machine.weights(symbols)
        # Outside its moves the threat machine weighs 1; only its aimed threats add to the clause.
        threats = _AIMED_THREAT.weights(symbols)
        aimed = 2.0 * (threats == 2.0).any() * factor[np.array(symbols) == "threat"].min(initial=1.0)
        return float(np.array(weights) @ factor + aimed)

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: total and largest clause weight, clauses that match, and total by length."""
        single = {w for w in self.insults if w[-1] != "*"} | THREATS
        stems = {w[:-1] for w in self.insults if w[-1] == "*"}
        out = np.zeros((len(texts), 4))
        for row, text in enumerate(texts):
            lowered = (text or "").lower()
            words = _WORD.findall(lowered)
            if single.isdisjoint(words) and stems.isdisjoint([w[:STEM] for w in words]):
                continue
            found = [self.clause_weight(_WORD.findall(c)) for c in _CLAUSE.split(lowered)]
            total = sum(found)
            out[row] = total, max(found), sum(x > 0 for x in found), total / np.log2(len(words) + 2)
        return out

    def predict(self, texts: list[str | None]) -> np.ndarray:
        return self.scale.predict(self.features(texts))


def _learn_insults(texts: list[str], labels: np.ndarray) -> dict[str, float]:
    """Words and word beginnings that toxic documents hold far more often, with log-odds as weight."""
    held = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels.tolist(), strict=True):
        words = Counter(_WORD.findall(text.lower()))
        stems = Counter()
        for word, n in words.items():
            if len(word) >= STEM:
                stems[word[:STEM] + "*"] += n
        # One chance word shares a beginning with an insult now and then; several do not.
        held[label].update([*words, *(s for s, n in stems.items() if n > 1)])
    toxic, clean = max(int(labels.sum()), 1), max(int((1 - labels).sum()), 1)
    insults = {}
    for unit, n in held[1].items():
        lift = (n / toxic) / ((held[0][unit] + 0.5) / clean)
        if n >= LEAST_DOCUMENTS and lift >= LEAST_LIFT and len(unit) > 2:
            insults[unit] = float(np.log(lift))
    return insults


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, label: str = "toxic",
                 limit: int = SAMPLE) -> ToxicityModel:
    """A grammar from at most `limit` labelled documents where `learn_from` holds."""
    sample = labelled_sample(docs, labels, label, learn_from, limit).toPandas()
    known = sample["label"].to_numpy(dtype=np.int64)
    model = ToxicityModel(_learn_insults(sample["text"].tolist(), known))
    model.scale = fit_additive(model.features(sample["text"].tolist()), known)
    return model


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(texts.to_pylist()))

    return score(text)
