"""Token counts of fields and sections, from one encoding of the whole document.

The fields of a document are joined with line ends and encoded once, as a model will
read them. The tokens' lengths give the part of the text that each covers. Joining these
intervals to those of the sections tells which section a token belongs to. A token that
crosses a boundary counts for the section that holds most of its bytes, the earlier one
on a tie. So the counts of the sections always add up to the tokens of the document.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are split into words before their bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The library fails on a million white spaces in a row, so long rows are cut before it sees them.
LONG_SPACE = re.compile(r"(?<!\s)\s{4096,}")
SAME_SPACE = re.compile(r"(\s)\1*")
SPACES_PER_PART = 4_096
MOST_SPACES = 100_000


def parts(text: str) -> Iterator[str]:
    """A text cut inside its long rows of white space.

    Equal characters are merged in pairs from the left, so a cut after a power of two of them
    changes no token. Only a row that changes its character all the time, for
    ``MOST_SPACES`` characters, may get a token more where it is cut.
    """
    last = 0
    for row in LONG_SPACE.finditer(text):
        # The last character of a row may belong to the word after it.
        for same in SAME_SPACE.finditer(text, row.start(), row.end() - 1):
            if same.start() - last >= MOST_SPACES:
                yield text[last : same.start()]
                last = same.start()
            for cut in range(same.start() + SPACES_PER_PART, same.end(), SPACES_PER_PART):
                yield text[last:cut]
                last = cut
    yield text[last:]


def section_ends(fields: Sequence[str], section_end: re.Pattern) -> tuple[list[int], list[int]]:
    """The field number and the end (exclusive) of each section of the joined fields.

    A section reaches to the end of the next match of ``section_end``; the line end
    between two fields belongs to the first of them. An empty field has no section.
    """
    owners: list[int] = []
    ends: list[int] = []
    at = 0
    for number, field in enumerate(fields):
        whole = field + "\n" if number < len(fields) - 1 else field
        cuts = [m.end() for m in section_end.finditer(whole) if m.end() > m.start()]
        if whole and (not cuts or cuts[-1] < len(whole)):
            cuts.append(len(whole))
        owners += [number] * len(cuts)
        ends += [at + c for c in cuts]
        at += len(whole)
    return owners, ends


def attribute(token_ends: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of tokens of each section, from the ends of the tokens and of the sections."""
    if not len(ends) or not len(token_ends):
        return np.zeros(len(ends), dtype=np.int64)
    token_starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(ends, token_starts, side="right")
    last = np.searchsorted(ends, token_ends - 1, side="right")
    section = first.copy()
    for token in np.flatnonzero(last > first):
        edges = [token_starts[token], *ends[first[token] : last[token]], token_ends[token]]
        section[token] = first[token] + int(np.argmax(np.diff(edges)))
    return np.bincount(section, minlength=len(ends))


def load_encoding(ranks: str, pattern: str):
    """The byte-level encoding of a rank file's text, and the number of bytes of each token."""
    import tiktoken

    by_token = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    lengths = np.zeros(1 + max(by_token.values()), dtype=np.int64)
    for token, rank in by_token.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=by_token, special_tokens={}), lengths


def count_tokens(
    docs: DataFrame,
    rank_file: str,
    fields: Sequence[str] = ("text",),
    section_end: str = r"\n",
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
) -> DataFrame:
    """``doc_id, n_tokens, sections`` for each row of ``docs``.

    ``sections`` lists, in order, the field, the end (exclusive, in characters of the
    joined fields) and the tokens of each section. A null field is an empty one; the line
    end that joins it to the next field is all it has.
    Repeated rows are counted alike, very long texts whole; other columns are ignored. The driver reads
    ``rank_file``, a vocabulary of the ``tiktoken`` library, and sends it to the
    executors; ``pattern`` is the one that splits texts for it.
    """
    with open(rank_file, encoding="ascii") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    ends_section = re.compile(section_end)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, lengths = load_encoding(ranks.value, pattern)
        for batch in batches:
            out = {"doc_id": batch["_id"].array, "n_tokens": [], "owners": [], "ends": [], "counts": []}
            for row in batch.drop(columns="_id").itertuples(index=False):
                texts = [t or "" for t in row]
                whole = "\n".join(texts)
                owners, ends = section_ends(texts, ends_section)
                in_bytes = np.cumsum([len(whole[a:b].encode()) for a, b in zip([0, *ends], ends)], dtype=np.int64)
                ids = [encoding.encode_to_numpy(part, disallowed_special=()) for part in parts(whole)]
                tokens = lengths[np.concatenate(ids)]
                out["n_tokens"].append(len(tokens))
                out["owners"].append(owners)
                out["ends"].append(ends)
                out["counts"].append(attribute(np.cumsum(tokens), in_bytes))
            yield pd.DataFrame(out)

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, owners array<int>, ends array<long>, counts array<long>"
    texts = [F.col(name).alias(f"_{i}") for i, name in enumerate(fields)]
    counted = docs.select(F.col(id_col).alias("_id"), *texts).mapInPandas(count, schema)
    names = F.array(*[F.lit(name) for name in fields])
    sections = F.transform(
        F.arrays_zip("owners", "ends", "counts"),
        lambda s: F.struct(
            F.get(names, s["owners"]).alias("field"), s["ends"].alias("end"), s["counts"].alias("n_tokens")
        ),
    )
    return counted.select("doc_id", "n_tokens", sections.alias("sections"))
