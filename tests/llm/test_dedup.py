"""Exact and near deduplication against brute force on small rows."""

import hashlib
import re

from spikeguard.llm import exact_dedup, near_dedup
from spikeguard.llm.components import connected_components

SCHEMA = "doc_id long, text string, keep_id string, body string"


def _docs(spark, rows):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def test_exact_copies_follow_white_space_rule_and_smallest_id(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (4, None), (2, ""), (7, "A b"), (None, "a b"), (8, "é\xa0b")]
    got = {r["doc_id"]: r for r in exact_dedup.find_copies(_docs(spark, rows)).collect()}
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    for text, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(ids), i == keep)
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_drop_copies_keeps_one_row_of_repeated_rows_and_all_columns(spark):
    docs = _docs(spark, [(1, "a b"), (1, "a b"), (2, "a  b"), (3, "c"), (3, "d"), (None, None)])
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect() if r["text"]) == [(1, "a b"), (3, "c"), (3, "d")]
    assert left.count() == 4


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(empty).count() == 0
    assert exact_dedup.drop_copies(empty).count() == 0
    assert near_dedup.near_duplicates(empty).count() == 0


def _brute_force(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= 85 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    # Made-up texts: a chain of edits in which the ends are linked only through the middle.
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 400)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for n in range(40):
        edited = list(words)
        for at in range(0, n, 3):
            edited[at * 2] = f"edit{at}"
        rows.append((100 - n, " ".join(edited)))
    rows += [(200, None), (201, "  "), (202, "One two"), (203, "one  TWO"), (204, "one two three"), (205, "É x"), (206, "é x")]
    got = near_dedup.near_duplicates(_docs(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _brute_force(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_duplicates_of_a_table_match_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = near_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _brute_force(rows)


def test_rows_without_id_stay_alone(spark):
    got = near_dedup.near_duplicates(_docs(spark, [(None, "a b c"), (1, "a b c"), (2, "a b c")])).toPandas()
    assert got[got["doc_id"].isna()]["component_id"].isna().all() and got["kept"].sum() == 2


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, j) for j in range(101, 130)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).toPandas()
    want = {i: 0 for i in range(21)} | {j: 100 for j in range(100, 130)}
    assert dict(zip(got["node"], got["component"])) == want and len(got) == len(want)
