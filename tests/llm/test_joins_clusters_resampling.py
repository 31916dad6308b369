"""Shingle join, vector clusters and resampling against plain versions, on made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from spendscope.llm import centroid_clusters, shingle_join, target_resampling

SCHEMA = "doc_id long, text string, n string, class string, key int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts):
    """A table whose other columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], SCHEMA).repartition(3)


def sets_of(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def components(texts, percent=80):
    """Every document compared with every other."""
    sets = {i: sets_of(t) for i, t in texts}
    first = {i: i for i in sets}

    def top(i):
        while first[i] != i:
            i = first[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                first[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of every small size and some large ones, with copies edited here and there."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdé", k=4))
    out = []
    for size in [*range(1, 40), 60, 90, 150, 400]:
        base = [word() for _ in range(size)]
        out.append(base)
        for edits in (0, 1, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                at = rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])
                change = rng.choice(["swap", "add", "drop"])
                copy[at : at + 1] = {"swap": [word()], "add": [copy[at], word()], "drop": []}[change] or [word()]
            out.append(copy)
    passage = [word() for _ in range(70)]
    out += [passage + [word() for _ in range(rng.randint(5, 30))] for _ in range(40)]
    texts = [" ".join(words) for words in out]
    rng.shuffle(texts)
    return [*enumerate([*texts, None, "", " \n", "z " * 3000, "q" * 50_000, "one\0two  THREE", "one\0two three"])]


@pytest.mark.parametrize("block, scanned", [(shingle_join.BLOCK_SHINGLES, shingle_join.SCANNED), (300, 10)])
def test_components_match_a_comparison_of_all_pairs(spark, texts, block, scanned, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(shingle_join, "SCANNED", scanned)
    got = shingle_join.shingle_components(documents(spark, texts))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == components(texts)


def test_components_without_small_sets_and_with_small_sets_alone(spark, texts, monkeypatch):
    want = components(texts)
    for boundary in (0, 16):
        monkeypatch.setattr(shingle_join, "cheapest_boundary", lambda *_: boundary)
        got = shingle_join.shingle_components(documents(spark, texts))
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


@pytest.mark.parametrize("block", [shingle_join.BLOCK_SHINGLES, 2_000])
def test_a_large_group_of_copies_around_the_threshold(spark, block, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    rng = random.Random(11)
    base = [f"w{k}" for k in range(120)]
    copies = []
    for i in range(250):
        copy = list(base)
        for at in rng.sample(range(120), rng.choice([1, 2, 3, 4, 5])):
            copy[at] = f"x{i}-{at}"
        copies.append((i, " ".join(copy)))
    want = components(copies)
    assert 20 < len({top for _, top in want.values()}) < 230
    got = shingle_join.shingle_components(documents(spark, copies))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


def test_only_texts_that_can_be_linked_are_compared(spark, monkeypatch):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    # Texts of their own that share a passage of a third of their words, one of them with copies and a near copy.
    passage = words(50)
    texts = [passage + words(100) for _ in range(60)]
    texts += [texts[0], texts[0], [*texts[0][:-1], "end"]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    posting, keys = [], shingle_join._keys
    monkeypatch.setattr(shingle_join, "_keys", lambda docs, *rest: posting.extend(r.doc_id for r in docs.collect()) or keys(docs, *rest))
    got = shingle_join.shingle_components(documents(spark, rows))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == components(rows)
    assert sorted(posting) == [0, 62]


def test_components_of_odd_tables(spark):
    empty = shingle_join.shingle_components(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["doc_id", "n_shingles", "component_id"] and empty.count() == 0
    # A repeated row, a repeated id with another text, and rows without an id.
    rows = [(5, "a b c d e"), (5, "a b c d e"), (3, "a b c d e"), (4, "b"), (4, "a b c d e"), (None, "b"), (9, "b")]
    got = shingle_join.shingle_components(documents(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [(3, 1, 3), (4, 1, 3), (5, 1, 3), (9, 1, 9)]


def test_the_boundary_follows_the_sizes_that_occur():
    assert shingle_join.cheapest_boundary({8: 1000}, 80) >= 8
    assert shingle_join.cheapest_boundary({20: 1000}, 80) < 20


def plain_clusters(rows, clusters, rounds):
    points = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in points.items()}
        for k in range(len(centres)):
            if group := [points[i] for i in own if own[i] == k]:
                centres[k] = [sum(x) // len(group) for x in zip(*group)]
    found = {i: nearest(v) for i, v in points.items()}
    inertia = Counter()
    for distance, k in found.values():
        inertia[k] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (k, d, inertia[k], sum(inertia.values()), digest[k]) for i, (d, k) in found.items()}


@pytest.mark.parametrize("clusters", [1, 7, 40])
def test_clusters_match_plain_rounds(spark, clusters):
    rng = random.Random(clusters)
    # Coarse values make many ties.
    rows = [(i, [rng.randint(-3, 3) / 4 for _ in range(6)]) for i in range(400)]
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [math.inf] * 6), (None, [0.0] * 6)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "id long, v array<double>, vector int").repartition(5)
    got = centroid_clusters.cluster_vectors(table, "id", "v", clusters=clusters, components=6)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_clusters(rows, clusters, 5)


def test_clusters_of_few_repeated_and_huge_vectors(spark):
    schema = "id long, v array<float>"
    assert centroid_clusters.cluster_vectors(spark.createDataFrame([], schema), "id", "v").count() == 0
    rows = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [1e30, -1e30])]
    got = centroid_clusters.cluster_vectors(spark.createDataFrame(rows, schema), "id", "v", components=2).collect()
    assert len(got) == 4 and {r.distance for r in got} == {0}


def test_the_tree_finds_what_a_full_comparison_finds():
    rng = np.random.default_rng(3)
    for size, spread in ((2, 3), (16, 40), (64, 1 << 27)):
        centroids, vectors = rng.integers(-spread, spread, (90, size)), rng.integers(-spread, spread, (500, size))
        number, distance = centroid_clusters.VantageTree(centroids).nearest(vectors)
        full = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assert (number == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def plain_resampling(docs, target, longest, percent, least, buckets=10_000):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))

    def hashed(text):
        own = words(text)
        runs = (" ".join(own[k : k + n]) for n in range(1, longest + 1) for k in range(len(own) - n + 1))
        return [zlib.crc32(run.encode()) % buckets for run in runs]

    s, t = (Counter(b for _, text in rows for b in hashed(text)) for rows in (docs, target))
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets))))
    out = {}
    for i, text in docs:
        own = hashed(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own)) // len(own) if own else 0
        out[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((i for i, text in docs if len(words(text)) >= least), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(eligible[: percent * len(eligible) // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 55), (2, 100), (1, 0)])
def test_resampling_matches_a_plain_version(spark, texts, longest, percent):
    target = [(i, t) for i, t in texts if i % 17 == 0] + [(None, "x" * 70 + " é"), (1, None)]
    got = target_resampling.resample(
        documents(spark, texts), documents(spark, target), longest=longest, percent=percent, least_words=4
    )
    assert {r.doc_id: tuple(r[1:]) for r in got.collect()} == plain_resampling(texts, target, longest, percent, 4)


def test_resampling_of_odd_tables(spark):
    docs = lambda rows: documents(spark, rows)
    none = target_resampling.resample(docs([]), docs([]))
    assert none.columns == ["doc_id", "n_features", "weight", "score", "rank"] and none.count() == 0
    # Equal rows share their score; half of them are drawn all the same.
    rows = [(1, "a b c")] * 10 + [(None, "a b c")]
    got = target_resampling.resample(docs(rows), docs([]), percent=50, least_words=1).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4, 5] and len(got) == 11
    assert [r.score for r in got if r.doc_id is None] == [None]
