import random
import re

import pytest

from lendlens.llm import near_duplicates
from lendlens.llm.graph import components


def shingles(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = min(5, len(words))
    return {tuple(words[i: i + n]) for i in range(len(words) - n + 1)} if words else set()


def expected(rows):
    """Groups by comparing every pair of documents."""
    sets = [(d, shingles(t)) for d, t in rows]
    group = {d: d for d, _ in rows}
    def root(d):
        while group[d] != d:
            d = group[d]
        return d
    for i, (a, sa) in enumerate(sets):
        for b, sb in sets[:i]:
            common = len(sa & sb)
            if common and 100 * common >= 75 * (len(sa) + len(sb) - common):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {d: (len(s), root(d), root(d) == d) for d, s in sets}


@pytest.mark.parametrize("block", [2000, 4])
def test_groups_equal_all_pairs_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one\ttwo "), (905, "one two three"),
            (906, "É a b c d e f"), (907, "é a b c d e f")]
    for family in range(25):  # made-up copies at many distances from each other, chains included
        base = [rng.choice(words) for _ in range(rng.choice([6, 40, 120, 400]))]
        for k in range(rng.choice([1, 2, 20])):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(text) // 20))):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((family * 20 + k, " ".join(text)))
            if rng.random() < 0.3:
                base = text
    rng.shuffle(rows)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component_id string")
    out = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert out == expected(rows)


def test_missing_and_repeated_ids_stay_and_empty_table_is_empty(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (2, "a b"), (2, "a b")],
                                 "doc_id long, text string")
    out = sorted(near_duplicates.near_duplicate_components(docs).collect(), key=str)
    assert [(r[0], r[2], r[3]) for r in out] == [(2, 2, True), (2, 2, True), (3, 2, False), (None, None, True), (None, None, True)]
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200)]
    random.Random(3).shuffle(edges)
    out = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100)}
