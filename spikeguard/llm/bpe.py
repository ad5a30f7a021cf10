"""Byte-pair encoding and decoding with an index of pair occurrences.

The words of many documents are encoded together. An index maps every pair of
neighbouring symbols that the vocabulary can merge to all its places. The ranks
that occur are taken in ascending order, all places of a pair merge at once, and
only the pairs beside them are looked up again. Each word is thus merged in the
order of ranks, as when it is encoded alone.

Documents are read once, in place, without a shuffle. A task holds one Arrow
batch of documents and a bounded table of the pieces of text it has already encoded.

Supported files are those of the ``tokenizers`` library with a BPE model over
bytes, an end-of-word suffix, and lower-cased words split by a pattern.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
MAX_KNOWN_PIECES = 500_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """A vocabulary and its merges, and the pieces of text encoded so far."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("expected a BPE tokenizer whose words end in " + WORD_END)
        vocab = model["vocab"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = np.empty(1 + max([*vocab.values(), *added.values()]), dtype=object)
        for token, number in [*vocab.items(), *added.items()]:
            self.tokens[number] = token
        self.added = added
        self.added_pattern = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True)) + ")"
        ) if added else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(split["pattern"]["Regex"])
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.final = np.array([vocab[c + WORD_END] for c in letters], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        self.right = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        keys = (self.left << 32) | self.right
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids = np.empty(0, dtype=np.uint32)
        self.known_ends = np.zeros(1, dtype=np.int64)

    def words(self, text: str) -> list[str]:
        """The words of a text, and its special tokens as they are."""
        parts = self.added_pattern.split(text) if self.added_pattern else [text]
        found: list[str] = []
        for part in parts:
            if part in self.added:
                found.append(part)
            elif part:
                # Lower-casing goes letter by letter, so a capital sigma never becomes a final one.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found.extend(self.word_pattern.findall(plain))
        return found

    def ranks(self, sym: np.ndarray, nxt: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merge rank of the pair that starts at each place; -1 where there is none."""
        keys = (sym[at] << 32) | sym[nxt[at]]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, self.by_key[found], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and the number of ids of each word."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(r) for r in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        ends = np.cumsum(lengths) - 1
        sym = self.inner[data]
        sym[ends] = self.final[data[ends]]
        nxt = np.arange(1, len(sym) + 1)
        prv = np.arange(-1, len(sym) - 1)
        nxt[ends] = -1
        prv[ends - lengths + 1] = -1

        places: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            rank = self.ranks(sym, nxt, at)
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(rank)]):
                if end > start:
                    r = int(rank[start])
                    if r not in places:
                        heapq.heappush(active, r)
                    places[r].append(at[start:end])

        index(np.flatnonzero(nxt >= 0))
        while active:
            rank = heapq.heappop(active)
            at = np.unique(np.concatenate(places.pop(rank)))
            a, b = self.left[rank], self.right[rank]
            at = at[(sym[at] == a) & (nxt[at] >= 0)]
            at = at[sym[nxt[at]] == b]
            if a == b:
                at = _leftmost(at, nxt)
            gone = nxt[at]
            after = nxt[gone]
            sym[at] = self.merged[rank]
            sym[gone] = -1
            nxt[at] = after
            prv[after[after >= 0]] = at[after >= 0]
            before = prv[at]
            index(np.unique(np.concatenate([before[before >= 0], at[after >= 0]])))
        alive = sym >= 0
        counts = np.add.reduceat(alive.astype(np.int64), ends - lengths + 1)
        return sym[alive].astype(np.uint32), counts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text.

        No word holds a space or a line end, so the pieces between them are encoded
        once each and kept for later texts.
        """
        if len(self.known) > MAX_KNOWN_PIECES:
            self._forget()
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = [p for p in set().union(*split) if p not in self.known]
        if new:
            self._learn(new)
        known = self.known
        return [
            _gather(self.known_ids, self.known_ends, np.array([known[p] for p in pieces], dtype=np.int64))
            for pieces in split
        ]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: first their distinct words, then each piece from its words."""
        split = [self.words(p) for p in pieces]
        number = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words))}
        special = [w for w in number if w in self.added]
        plain = [w for w in number if w not in self.added] if special else list(number)
        number = {w: i for i, w in enumerate(plain + special)} if special else number
        ids, counts = self.encode_words(plain) if plain else (np.empty(0, np.uint32), np.empty(0, np.int64))
        ids = np.concatenate([ids, np.array([self.added[w] for w in special], np.uint32)])
        ends = np.concatenate([[0], np.cumsum(np.concatenate([counts, np.ones(len(special), np.int64)]))])
        flat = np.array([number[w] for words in split for w in words], dtype=np.int64)
        last_word = np.cumsum([len(words) for words in split])
        id_ends = np.concatenate([[0], np.cumsum(ends[flat + 1] - ends[flat])])[last_word]
        self.known_ids = np.concatenate([self.known_ids, _gather(ids, ends, flat)])
        self.known_ends = np.concatenate([self.known_ends, self.known_ends[-1] + id_ends])
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them, which is how a file without a decoder reads."""
        return " ".join(self.tokens[ids])


def _gather(ids: np.ndarray, ends: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The ids of the numbered items one after the other; item i has ids[ends[i]:ends[i + 1]]."""
    length = ends[number + 1] - ends[number]
    shift = ends[number] - np.cumsum(length) + length
    return ids[np.repeat(shift, length) + np.arange(int(length.sum()))]


def _leftmost(at: np.ndarray, nxt: np.ndarray) -> np.ndarray:
    """Of places where the same pair overlaps itself, those taken from the left."""
    taken: list[int] = []
    blocked = -1
    for place, following in zip(at.tolist(), nxt[at].tolist()):
        if place != blocked:
            taken.append(place)
            blocked = following
        else:
            blocked = -1
    return np.array(taken, dtype=np.int64)


_LOADED: dict[str, WordBpe] = {}


def _tokenizer(definition: str) -> WordBpe:
    """One tokenizer for each Python worker, so that what one task has encoded helps the next."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(definition)
    return _LOADED[key]


def encode_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, on request, ``token_ids`` of each row.

    The hashes are those of the ids as little-endian 32-bit integers and of the
    decoded text in UTF-8. A null text has no tokens, like an empty one. Rows that
    repeat are each encoded; other columns of ``docs`` are ignored. The driver reads
    ``tokenizer_file`` (a few MB) and sends it to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part = batch.iloc[start : start + 1_000]
                ids = tokenizer.encode([t or "" for t in part["text"]])
                out = {
                    "doc_id": part["doc_id"].array,
                    "n_tokens": [len(i) for i in ids],
                    "ids_sha256": [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids],
                    "decoded_sha256": [
                        hashlib.sha256(tokenizer.decode(i).encode("utf-8", "surrogatepass")).hexdigest() for i in ids
                    ],
                }
                yield pd.DataFrame(out | ({"token_ids": [i.astype(np.int32) for i in ids]} if with_ids else {}))

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(encode, schema + (", token_ids array<int>" if with_ids else ""))
