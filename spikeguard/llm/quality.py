"""Text quality by a generalised additive model with pairwise interactions.

A text becomes a few measures of its form (``MEASURES``). For each measure the model has a
lookup table: the score that each range of values adds. Some pairs of measures have a table
of their own, for what they only tell together. A text's score is the sum of its entries,
turned into a probability, so each table can be read to see what counts for or against a text.

The tables are learned by boosting: the measures take turns, and each turn adds a shallow
tree over one measure to its table. Pairs follow in the same way, on what is left to explain.

Null and empty texts, and those without a word, have all measures 0 and get a score like
any other. Texts of any length are measured whole. Without labels every score is 0.5, and
with labels of one kind all scores lie close to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikeguard.session import reliable

MEASURES = [
    "words", "word_length", "long_words", "distinct_words", "distinct_pairs", "repeated_words", "upper", "digits",
    "symbols", "stops", "commas", "wordless", "words_a_line", "distinct_lines", "wide_characters",
]

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
WIDE = bytes(range(128, 256))
STOPS = b".!?"
COMMAS = b",;:"
SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~[]"
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + WIDE


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def measure(text: bytes | None) -> list[float]:
    """The values of ``MEASURES`` for a text in UTF-8."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(MEASURES)
    n, size = len(words), len(text)
    pairs = n - 1
    lines = text.split(b"\n")
    return [
        np.log1p(n),
        size / n,
        sum(map((20).__lt__, map(len, words))) / n,
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / pairs if pairs else 1.0,
        sum(map(eq, words, words[1:])) / pairs if pairs else 0.0,
        _count(text, UPPER) / size,
        _count(text, DIGITS) / size,
        _count(text, SYMBOLS) / n,
        _count(text, STOPS) / n,
        _count(text, COMMAS) / n,
        1 - len(text.translate(None, _NO_LETTERS).split()) / n,
        n / len(lines),
        len(set(lines)) / len(lines),
        _count(text, WIDE) / size,
    ]


# All bytes but letters and white space.
_NO_LETTERS = bytes(b for b in range(256) if b not in LETTERS and b not in b" \t\n\r\x0b\x0c")


def measures(text: pd.Series) -> np.ndarray:
    return np.array([measure(t) for t in text], dtype=np.float64).reshape(-1, len(MEASURES))


@dataclass
class AdditiveModel:
    """Per measure its cuts and table; per pair of measures its coarse cuts and table."""

    start: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        for i, (cuts, table) in enumerate(zip(self.cuts, self.tables)):
            out += table[np.searchsorted(cuts, x[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            row = np.searchsorted(self.coarse[i], x[:, i], side="right")
            out += table[row, np.searchsorted(self.coarse[j], x[:, j], side="right")]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-self.log_odds(x)))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Values that cut a measure into at most ``bins`` ranges with about as many rows each."""
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1], method="higher"))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """The gain and place of the best cut through a row of bins; no gain where there is none."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    gain = g**2 / (h + ridge) + (g[-1] - g) ** 2 / (h[-1] - h + ridge) - g[-1] ** 2 / (h[-1] + ridge)
    at = int(np.argmax(gain[:-1])) if len(gain) > 1 else 0
    return (float(gain[at]), at + 1) if len(gain) > 1 else (0.0, 0)


def _leaf(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> float:
    return float(gradient.sum() / (weight.sum() + ridge))


def _tree(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """What a tree of two levels adds to each bin of one measure."""
    step = np.zeros(len(gradient))
    _, middle = _best_cut(gradient, weight, ridge)
    for side in (slice(0, middle), slice(middle, None)):
        g, h = gradient[side], weight[side]
        _, cut = _best_cut(g, h, ridge) if len(g) else (0.0, 0)
        part = step[side]
        part[:cut], part[cut:] = _leaf(g[:cut], h[:cut], ridge), _leaf(g[cut:], h[cut:], ridge)
    return step


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The gain and steps of a tree that cuts the first measure, then the second on each side."""
    best, step = 0.0, np.zeros_like(gradient)
    _, middle = _best_cut(gradient.sum(axis=1), weight.sum(axis=1), ridge)
    for side in (slice(0, middle), slice(middle, None)):
        g, h = gradient[side].sum(axis=0), weight[side].sum(axis=0)
        gain, cut = _best_cut(g, h, ridge)
        best += gain
        step[side, :cut], step[side, cut:] = _leaf(g[:cut], h[:cut], ridge), _leaf(g[cut:], h[cut:], ridge)
    return best, step


def fit(
    x: np.ndarray, y: np.ndarray, bins: int = 32, coarse_bins: int = 8, n_pairs: int = 8, rounds: int = 150,
    rate: float = 0.1, ridge: float = 2.0,
) -> AdditiveModel:
    """Learn the tables from measures ``x`` and labels ``y`` (0 or 1)."""
    if not len(y):
        return AdditiveModel()
    share = (y.sum() + 1) / (len(y) + 2)
    width = x.shape[1]
    model = AdditiveModel(start=float(np.log(share / (1 - share))))
    model.cuts = [_cuts(x[:, i], bins) for i in range(width)]
    model.coarse = [_cuts(x[:, i], coarse_bins) for i in range(width)]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    places = [np.searchsorted(c, x[:, i], side="right") for i, c in enumerate(model.cuts)]
    odds = np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1.0 / (1.0 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, place in enumerate(places):
            error, weight = slopes()
            n = len(model.tables[i])
            step = rate * _tree(np.bincount(place, error, n), np.bincount(place, weight, n), ridge)
            model.tables[i] += step
            odds += step[place]

    rough = [np.searchsorted(c, x[:, i], side="right") for i, c in enumerate(model.coarse)]
    sizes = [len(c) + 1 for c in model.coarse]

    def pair_tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        i, j = pair
        cell, shape = rough[i] * sizes[j] + rough[j], (sizes[i], sizes[j])
        sums = [np.bincount(cell, s, shape[0] * shape[1]).reshape(shape) for s in slopes()]
        return _pair_tree(*sums, ridge)

    gains = {pair: pair_tree(pair)[0] for pair in combinations(range(width), 2)}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:n_pairs]
    model.pairs = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in chosen}
    for _ in range(rounds // 3):
        for i, j in chosen:
            step = rate * pair_tree((i, j))[1]
            model.pairs[i, j] += step
            odds += step[rough[i], rough[j]]
    return model


def learn_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    sample_size: int = 20_000,
) -> AdditiveModel:
    """Fit the model on at most ``sample_size`` labelled documents, chosen by a hash of the id.

    Only the measures of the sample come to the driver (``sample_size`` rows of 15 numbers).
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, label_col)
    order = F.xxhash64(F.lit("quality"), id_col)
    share = min(1.0, 1.2 * sample_size / max(1, usable.count()))
    # The cut by hash leaves few rows to sort; both limits hold whatever the number of labels.
    low = usable.where(F.pmod(order, F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    chosen = reliable(low.orderBy(order, id_col, label_col).limit(sample_size), "quality-labels")
    texts = docs.select(id_col, F.col(text_col).cast("string").cast("binary").alias("text"))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(measures(batch["text"]), columns=MEASURES)
            found["label"] = batch["label"].to_numpy(dtype=np.float64)
            yield found

    labelled = texts.join(F.broadcast(chosen), id_col).select("text", F.col(label_col).alias("label"))
    schema = ", ".join(f"{name} double" for name in [*MEASURES, "label"])
    # An id that many rows share would bring more rows than labels.
    sample = labelled.mapInPandas(measured, schema).limit(2 * sample_size).toPandas()
    sample = sample.sort_values(list(sample.columns))
    return fit(sample[MEASURES].to_numpy(dtype=np.float64), sample["label"].to_numpy(dtype=np.float64))


def quality(text: Column, model: AdditiveModel) -> Column:
    """The probability that a text is good, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(measures(texts)))

    return score(text.cast("string").cast("binary"))
