"""Personal data in texts: strict patterns, and a skip-chain conditional random field beside them.

The patterns find e-mail and IP addresses, card and phone numbers; what they find always
counts. The random field labels the tokens that hold a digit or an '@' (no other token
can be part of these kinds, so the chain breaks there). Neighbouring tokens are joined by
chain edges. Skip edges join tokens with the same content anywhere in a document, and the
tokens of numbers that end alike, such as one with and one without a country code. Loopy
message passing then spreads a label from a clear mention, such as a full phone number,
to a bare repetition of it elsewhere. Confident labels outside the patterns' spans add spans.

The weights are fitted by pseudo-likelihood to what the patterns find in a bounded sample
of documents. Documents are read in place, without a shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikeguard.functions.columns import uniform

KINDS = ("email", "ip", "card", "phone")
N_LABELS = len(KINDS) + 1

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A text holds a match of DOMAIN where it holds one of this, which is found in one pass.
IN_DOMAIN = re.compile(r"[A-Za-z0-9-]\.[A-Za-z0-9-]")
# A match starts where a run of digits does, so long runs are read once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"\S+")
HELD = re.compile(r"[0-9@]")

# The driver holds the sample that the weights are fitted to, so its documents are of bounded length.
SAMPLE_CHARS = 20_000

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """(kind number, start, end) of every valid pattern match, by kind and then start."""
    found: list[Span] = []
    at = text.find("@")
    free = 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAILBOX:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


@dataclass
class Graph:
    """Tokens of several documents with their features, and the edges between them."""

    document: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


# Two numbers that share this many last digits are joined by skip edges.
ALIKE_DIGITS = 7
LENGTHS = (1, 3, 4, 6, 7, 10, 11, 15, 16, 19)
N_FEATURES = 12 + 2 * (len(LENGTHS) + 1)


def _features(token: str, digits: str, run: str) -> np.ndarray:
    """What a token looks like. ``run`` holds the digits of the unbroken row of number tokens around it."""
    x = np.zeros(N_FEATURES, dtype=np.float64)
    valid_card = 16 <= len(run) <= 19 and passes_luhn(run)
    x[:12] = (
        1, "@" in token, bool(IN_DOMAIN.search(token.partition("@")[2])), token.count(".") == 3, token.startswith("+"),
        "(" in token, "-" in token, any(c.isalpha() for c in token), valid_card, not digits, "." in token, ":" in token,
    )
    x[12 + int(np.searchsorted(LENGTHS, len(digits)))] = 1
    x[12 + len(LENGTHS) + 1 + int(np.searchsorted(LENGTHS, len(run)))] = 1
    return x


def build_graph(texts: list[str]) -> Graph:
    document, start, end, features, chain, skip = [], [], [], [], [], []
    for number, text in enumerate(texts):
        if not HELD.search(text):
            continue
        tokens, last_end, same = [], -1, {}
        for m in TOKEN.finditer(text):
            if HELD.search(m[0]):
                # A row goes on while only white space stands between its tokens.
                tokens.append((m.start(), m.end(), m[0], _digits(m[0]), bool(tokens) and text[last_end : m.start()].isspace()))
                last_end = m.end()
        first = len(document)
        runs: list[list[int]] = []
        for i, (_, _, token, _, joined) in enumerate(tokens):
            numeric = not any(c.isalpha() for c in token)
            if runs and joined and numeric and runs[-1][-1] == i - 1:
                runs[-1].append(i)
            else:
                runs.append([i])
        row, key_of = {}, {}
        for run in runs:
            whole = "".join(tokens[i][3] for i in run)
            for place, i in enumerate(reversed(run)):
                row[i] = whole[:20]
                # Numbers that end in the same digits are alike, however they begin; their tokens match from the end.
                key_of[i] = (whole[-ALIKE_DIGITS:], place) if len(whole) >= 5 else None
        for i, (a, b, token, digits, joined) in enumerate(tokens):
            document.append(number)
            start.append(a)
            end.append(b)
            features.append(_features(token, digits, row[i]))
            if joined:
                chain.append((first + i - 1, first + i))
            key = token.lower().strip(".,;:()<>\"'") if "@" in token else key_of[i]
            if key is not None:
                if key in same:
                    skip.append((same[key], first + i))
                same[key] = first + i
    pairs = lambda edges: np.array(edges, dtype=np.int64).reshape(-1, 2)
    return Graph(
        np.array(document, dtype=np.int64), np.array(start, dtype=np.int64), np.array(end, dtype=np.int64),
        np.array(features, dtype=np.float64).reshape(-1, N_FEATURES), pairs(chain), pairs(skip),
    )


def _normal(logs: np.ndarray) -> np.ndarray:
    top = logs.max(axis=1, keepdims=True)
    return logs - top - np.log(np.exp(logs - top).sum(axis=1, keepdims=True))


@dataclass
class SkipChainField:
    """Weights of the labels (none, then ``KINDS``) for features, chain edges and skip edges."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def label(self, graph: Graph, rounds: int = 12) -> np.ndarray:
        """The probability of each label for each token, by loopy message passing."""
        own = graph.features @ self.unary
        edges = np.concatenate([graph.chain, graph.skip])
        if not len(edges):
            return np.exp(_normal(own)) if len(own) else own
        weights = np.concatenate(
            [np.broadcast_to(self.chain, (len(graph.chain), N_LABELS, N_LABELS)),
             np.broadcast_to(self.skip, (len(graph.skip), N_LABELS, N_LABELS))]
        )
        # Every edge carries a message each way; the way back has the weights transposed.
        source = np.concatenate([edges[:, 0], edges[:, 1]])
        target = np.concatenate([edges[:, 1], edges[:, 0]])
        weights = np.concatenate([weights, weights.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), N_LABELS))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            outgoing = belief[source] - messages[back]
            sums = outgoing[:, :, None] + weights
            top = sums.max(axis=1)
            new = _normal(top + np.log(np.exp(sums - top[:, None, :]).sum(axis=1)))
            messages = 0.5 * messages + 0.5 * new
        belief = own.copy()
        np.add.at(belief, target, messages)
        return np.exp(_normal(belief))


def pattern_labels(texts: list[str], graph: Graph) -> np.ndarray:
    """The label that the patterns give to each token: the kind whose span touches it, else none."""
    labels = np.zeros(len(graph.document), dtype=np.int64)
    for number in np.unique(graph.document):
        rows = np.flatnonzero(graph.document == number)
        for kind, a, b in pattern_spans(texts[number]):
            labels[rows[(graph.start[rows] < b) & (graph.end[rows] > a)]] = kind + 1
    return labels


def fit_field(texts: list[str], steps: int = 300, ridge: float = 1e-3, agreement: float = 4.0) -> SkipChainField:
    """Fit by pseudo-likelihood: each token's label given its features and its neighbours' labels.

    ``agreement`` is the weight that equal labels on a skip edge start from, and keep
    where the sample has no repeated entities to learn it from.
    """
    graph = build_graph(texts)
    labels = pattern_labels(texts, graph)
    one_hot = np.eye(N_LABELS)[labels]
    before, after, same = (np.zeros_like(one_hot) for _ in range(3))
    if len(labels):
        before[graph.chain[:, 1]] = one_hot[graph.chain[:, 0]]
        after[graph.chain[:, 0]] = one_hot[graph.chain[:, 1]]
        np.add.at(same, graph.skip[:, 0], one_hot[graph.skip[:, 1]])
        np.add.at(same, graph.skip[:, 1], one_hot[graph.skip[:, 0]])
    start = np.zeros((N_FEATURES + 3 * N_LABELS, N_LABELS))
    start[0, 0] = 2.0
    start[-N_LABELS:][np.arange(1, N_LABELS), np.arange(1, N_LABELS)] = agreement
    weights, speed = start.copy(), np.zeros_like(start)
    x = np.concatenate([graph.features, before, after, same], axis=1)
    for _ in range(steps if len(labels) else 0):
        p = np.exp(_normal(x @ weights))
        speed = 0.9 * speed - 0.5 * (x.T @ (p - one_hot) / len(labels) + ridge * (weights - start))
        weights += speed
    left, right, skip = (weights[N_FEATURES + i * N_LABELS : N_FEATURES + (i + 1) * N_LABELS] for i in range(3))
    return SkipChainField(weights[:N_FEATURES], (left + right.T) / 2, (skip + skip.T) / 2)


def added_spans(texts: list[str], field: SkipChainField, sure: float = 0.9) -> list[list[Span]]:
    """For each text the spans of confident labels; neighbouring tokens with one label make one span."""
    graph = build_graph(texts)
    found: list[list[Span]] = [[] for _ in texts]
    if not len(graph.document):
        return found
    p = field.label(graph)
    kind = np.where(p.max(axis=1) >= sure, p.argmax(axis=1), 0)
    joined = set(graph.chain[:, 1].tolist())
    for i in np.flatnonzero(kind):
        spans, text = found[graph.document[i]], texts[graph.document[i]]
        a, b = int(graph.start[i]), int(graph.end[i])
        while b > a + 1 and not text[b - 1].isalnum():
            b -= 1
        while a < b - 1 and not (text[a].isalnum() or text[a] in "+("):
            a += 1
        if i in joined and kind[i - 1] == kind[i] and spans and kind[i] > 2:
            spans[-1] = (int(kind[i]) - 1, spans[-1][1], b)
        else:
            spans.append((int(kind[i]) - 1, a, b))
    return found


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for kind, a, b in spans)


def _drawn(texts: DataFrame, size: int) -> DataFrame:
    """The ``size`` rows of ``texts(doc_id, text)`` with the smallest hashes.

    A cut-off ten standard deviations above the expected one comes first, so that the
    partitions together send the driver little more than the sample, however many they are.
    """
    share = (size + 10.0 * size**0.5 + 50.0) / max(1, texts.count())
    draw = uniform(F.col("doc_id"), F.col("text"))
    return texts.where(draw < F.lit(share)).select("text", draw.alias("draw")).orderBy("draw", "text").limit(size)


def find_personal_data(
    docs: DataFrame, sample_size: int = 2_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for each row.

    The counts and the hash are of the pattern matches alone; ``spans`` also has what the
    random field adds. Places count characters, ends are exclusive. Null and empty texts
    have no spans; very long ones are read whole. Repeated rows are read alike; other columns are ignored. The field is
    fitted on ``sample_size`` documents of at most ``SAMPLE_CHARS`` characters that hold a
    digit or an '@', taken by the hash of their id and text.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = _drawn(texts.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= SAMPLE_CHARS)), sample_size)
    field = fit_field([r["text"] for r in sample.collect()])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                bodies = part["text"].tolist()
                base = [pattern_spans(t) for t in bodies]
                spans = []
                for own, more in zip(base, added_spans(bodies, field)):
                    new = [s for s in more if not any(s[1] < b and s[2] > a for _, a, b in own)] if more else []
                    spans.append(written(sorted(own + new)))
                counts = {f"n_{k}": [sum(s[0] == i for s in own) for own in base] for i, k in enumerate(KINDS)}
                digests = [hashlib.sha256(written(own).encode()).hexdigest() for own in base]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, **counts, "base_sha256": digests, "spans": spans})

    id_type = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return texts.mapInPandas(find, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")
