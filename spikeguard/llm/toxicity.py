"""Toxicity scores from a learned weighted lexicon.

Texts are folded first: compatibility forms, case, look-alike letters of other
scripts and digits or signs that stand for letters. An Aho-Corasick automaton
then finds all lexicon terms in one pass over the whole text. A term is a whole
word or the beginning of a word. Words inside an exception phrase do not count.
The score is a logistic function of the summed weights and of the same sum per
hundred words, so long texts are not toxic for their length alone.

The lexicon, the exception phrases and the two coefficients are learned from a
bounded sample of labelled documents (``max_toxic`` and ``max_clean`` rows, taken
by the smallest hash of their id). Scoring reads each document once, without a shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikeguard.session import reliable

# Letters of other scripts that look like Latin ones, and the Latin letters.
LOOKALIKES = str.maketrans(
    "авекмнорстухіѕјԁԛԝαβεικνορτυχ",
    "abekmhopctyxisjdqwabeiknoptux",
)
# Digits and signs written for letters.
STAND_INS = str.maketrans("01345789@$!", "oieastbgasi")
WORD_BREAK = re.compile(r"[\W\d_]+")
PREFIX_LENGTHS = range(3, 9)


def fold(text: str | None) -> str:
    """Lower-case folded words, each with one space before it and after it; '' for no text."""
    if not text:
        return " "
    plain = unicodedata.normalize("NFKC", text).lower().translate(LOOKALIKES)
    return " " + WORD_BREAK.sub(" ", plain.translate(STAND_INS)).strip() + " "


def terms_of(folded: str) -> set[str]:
    """Candidate terms of a folded text: its words (' word ') and word beginnings (' wor')."""
    words = set(folded.split())
    found = {f" {w} " for w in words if len(w) > 2}
    for n in PREFIX_LENGTHS:
        found.update(" " + w[:n] for w in words if len(w) >= n)
    return found


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases and the coefficients of the score.

    Terms and phrases start with a space; one that also ends with a space matches
    whole words only. ``coefficients`` are the intercept and the factors of
    log(1 + sum) and log(1 + sum per hundred words).
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    coefficients: tuple[float, float, float] = (-4.0, 3.0, 1.0)
    _automaton: list = field(default_factory=list, compare=False, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": []}

    def matcher(self):
        if not self._automaton:
            import ahocorasick

            automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                automaton.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                automaton.add_word(phrase, (len(phrase), None))
            automaton.make_automaton()
            self._automaton.append(automaton)
        return self._automaton[0]

    def hits(self, folded: str) -> dict[int, float]:
        """The weight of each matched word, by the place where the word starts."""
        if not self.weights:
            return {}
        found: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for last, (length, weight) in self.matcher().iter(folded):
            start = last - length + 1
            if weight is None:
                excused.append((start, last))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        for start, last in excused:
            for at in [at for at in found if start <= at < last]:
                del found[at]
        return found

    def features(self, folded: str) -> tuple[float, float]:
        total = sum(self.hits(folded).values())
        return np.log1p(total), np.log1p(100.0 * total / max(1, folded.count(" ") - 1))

    def scores(self, texts: pd.Series) -> pd.Series:
        x = np.array([self.features(fold(t)) for t in texts], dtype=float).reshape(-1, 2)
        return pd.Series(1.0 / (1.0 + np.exp(-(self.coefficients[0] + x @ np.array(self.coefficients[1:])))))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The score of each text, from 0 to 1. A null or empty text gets the score of no match."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return lexicon.scores(texts)

    return score(text)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_toxic: int, max_clean: int, seed: int = 5
) -> DataFrame:
    """At most ``max_toxic + max_clean`` labelled documents as ``toxic, body``, equal texts once.

    ``labels`` has ``doc_id, toxic``. Rows with a null in either are left out; so
    are documents whose labels disagree.
    """
    agreed = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most"))
        .where("toxic = _most")
        .select("doc_id", "toxic")
    )
    order = F.xxhash64(F.lit(seed), "doc_id")
    picked = agreed.where("toxic = 1").orderBy(order, "doc_id").limit(max_toxic).unionByName(
        agreed.where("toxic = 0").orderBy(order, "doc_id").limit(max_clean)
    )
    texts = docs.select("doc_id", F.col("text").alias("body")).where("body is not null")
    joined = texts.join(F.broadcast(picked), "doc_id")
    return joined.groupBy("body").agg(F.min("toxic").alias("toxic"))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 4_000,
    max_clean: int = 8_000,
    max_terms: int = 2_000,
    min_documents: int = 4,
) -> Lexicon:
    """Learn a :class:`Lexicon` from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Terms are ranked by how much more often toxic documents hold them. Of those, a
    term enters the lexicon while it still marks toxic documents that fewer than
    three chosen terms mark. Without both kinds of documents the lexicon is empty
    and every text gets the same low score.
    """
    sample = reliable(labelled_sample(docs, labels, max_toxic, max_clean), "labelled-documents")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({})

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter()
            for body in batch["body"]:
                counts.update(terms_of(fold(body)))
            yield pd.DataFrame({"term": list(counts.keys()), "n": list(counts.values())})

    schema = "term string, n long"
    in_toxic = (
        sample.where("toxic = 1").select("body").mapInPandas(count_terms, schema)
        .groupBy("term").agg(F.sum("n").alias("toxic_docs")).where(F.col("toxic_docs") >= min_documents)
    )
    in_clean = sample.where("toxic = 0").select("body").mapInPandas(count_terms, schema)
    log_odds = F.log((F.col("toxic_docs") + 0.5) / F.lit(n_toxic + 1.0)) - F.log(
        (F.col("clean_docs") + 0.5) / F.lit(n_clean + 1.0)
    )
    candidates = (
        in_toxic.join(in_clean.groupBy("term").agg(F.sum("n").alias("clean_docs")), "term", "left")
        .na.fill(0, ["clean_docs"])
        .withColumn("weight", log_odds)
        .where("weight > 2")
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic_docs")), "term")
        .limit(max_terms)
        .collect()
    )
    ranked = Lexicon({r["term"]: float(r["weight"]) for r in candidates})
    if not ranked.weights:
        return Lexicon({})
    chosen = Lexicon({t: ranked.weights[t] for t in _cover(sample, list(ranked.weights))})
    excused = Lexicon(chosen.weights, _exceptions(sample, chosen))
    return Lexicon(excused.weights, excused.exceptions, _fit_coefficients(sample, excused))


def _cover(sample: DataFrame, terms: list[str], marks: int = 3, clean_penalty: float = 3.0) -> list[str]:
    """The terms to keep, best first, so that most toxic documents hold ``marks`` of them.

    A term's gain is the number of toxic documents that still need a mark and hold
    it, less ``clean_penalty`` times what its rate in clean documents would give.
    """
    finder = Lexicon({t: float(i + 1) for i, t in enumerate(terms)})

    @F.pandas_udf("array<int>")
    def held(bodies: pd.Series) -> pd.Series:
        return bodies.map(
            lambda b: sorted({int(v[1]) - 1 for _, v in finder.matcher().iter(fold(b))})
        )

    rows = sample.select("toxic", held("body").alias("held")).collect()
    toxic = np.array([r["toxic"] == 1 for r in rows])
    has = np.zeros((len(rows), len(terms)), dtype=np.float32)
    for at, row in enumerate(rows):
        has[at, row["held"]] = 1.0
    need = np.where(toxic, float(marks), 0.0).astype(np.float32)
    clean_cost = has[~toxic].sum(axis=0) * (clean_penalty * toxic.sum() / max(1, (~toxic).sum()))
    longer_first = np.array([0.001 * len(t) for t in terms])
    least = max(3.0, 0.002 * toxic.sum())
    kept: list[str] = []
    while True:
        gain = (need > 0).astype(np.float32) @ has - clean_cost
        best = int(np.argmax(np.where(gain >= least, gain + longer_first, -np.inf)))
        if gain[best] < least:
            return kept
        kept.append(terms[best])
        need -= has[:, best]
        # Terms that begin the same words are the same mark: one of them is enough.
        same = [i for i, t in enumerate(terms) if t.startswith(kept[-1].rstrip()) or kept[-1].startswith(t.rstrip())]
        has[:, same] = 0.0


def _exceptions(sample: DataFrame, lexicon: Lexicon, limit: int = 1_000) -> tuple[str, ...]:
    """Two-word phrases around a matched word that only clean documents use, at least three of them."""

    @F.pandas_udf("array<string>")
    def phrases(bodies: pd.Series) -> pd.Series:
        def around(body: str) -> list[str]:
            folded, found = fold(body), set()
            for start in lexicon.hits(folded):
                end = folded.index(" ", start + 1)
                after = folded.find(" ", end + 1)
                before = folded.rfind(" ", 0, start) if start else -1
                if after > 0:
                    found.add(folded[start : after + 1])
                if before >= 0:
                    found.add(folded[before : end + 1])
            return sorted(found)

        return bodies.map(around)

    counted = (
        sample.select("toxic", F.explode(phrases("body")).alias("phrase"))
        .groupBy("phrase")
        .agg(F.sum("toxic").alias("toxic_docs"), F.count(F.lit(1)).alias("all_docs"))
        .where("toxic_docs = 0 and all_docs >= 3")
        .orderBy(F.desc("all_docs"), "phrase")
        .limit(limit)
    )
    return tuple(r["phrase"] for r in counted.collect())


def _fit_coefficients(sample: DataFrame, lexicon: Lexicon, ridge: float = 1e-3) -> tuple[float, float, float]:
    """Logistic regression of the labels on the two features, both classes weighing the same."""

    @F.pandas_udf("array<double>")
    def features(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda b: [float(v) for v in lexicon.features(fold(b))])

    rows = sample.select("toxic", features("body").alias("x")).collect()
    x = np.array([[1.0, *r["x"]] for r in rows])
    y = np.array([float(r["toxic"]) for r in rows])
    weight = np.where(y == 1, 0.5 / max(1.0, y.sum()), 0.5 / max(1.0, (1 - y).sum()))
    beta = np.zeros(3)
    penalty = ridge * np.diag([0.01, 1.0, 1.0])
    for _ in range(30):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + penalty @ beta
        hessian = (x * (weight * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, gradient)
        beta -= step * min(1.0, 5.0 / max(1e-12, float(np.abs(step).max())))
    return tuple(float(b) for b in beta)
