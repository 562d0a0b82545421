import hashlib
import math
import random

import numpy as np
import pytest

from lendlens.llm import centroids


def plain_clusters(rows, clusters, rounds, dimensions, scale):
    """The same clustering with whole numbers and every distance worked out."""
    whole = [(i, tuple(math.floor(scale * x) for x in v)) for i, v in rows
             if v is not None and len(v) == dimensions and all(x is not None and abs(x * scale) < 1 << 27 for x in v)]
    whole.sort(key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in whole[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(middle)) for _, v in whole]

    for _ in range(rounds):
        own = [n for _, n in assign()]
        for n in set(own):
            members = [v for (_, v), k in zip(whole, own, strict=True) if k == n]
            middle[n] = tuple(sum(x) // len(members) for x in zip(*members, strict=True))
    return [(i, n, d) for (i, _), (d, n) in zip(whole, assign(), strict=True)], middle


@pytest.mark.parametrize("case", ["clouds", "few", "one line", "equal", "large", "none"])
def test_equals_the_plain_clustering(spark, case):
    rng = random.Random(case)
    if case == "clouds":
        tops = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
        vectors = [[x + rng.gauss(0, 0.2) for x in rng.choice(tops)] for _ in range(500)]
        vectors += [None, [], [0.0] * 5, [None] + [0.0] * 5, [float("nan")] + [0.0] * 5, [float("-inf")] + [0.0] * 5, [1e30] + [0.0] * 5]
    else:
        vectors = {"few": [[rng.random() for _ in range(6)] for _ in range(3)], "one line": [[k / 7] * 6 for k in range(-99, 99)],
                   "equal": [[0.5] * 6] * 40, "large": [[rng.uniform(-2e6, 2e6) for _ in range(6)] for _ in range(99)], "none": [None]}[case]
    rows = list(enumerate(vectors)) + [(None, vectors[0]), (0, vectors[0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, components string")
    got, middle = centroids.cluster_vectors(table, clusters=8, rounds=3, dimensions=6, scale=64)
    want, want_middle = plain_clusters(rows, 8, 3, 6, 64)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert list(map(tuple, middle.tolist())) == want_middle


def test_bounds_hold_and_rule_out_centroids():
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(400, 64)) * 20 + rng.choice([-60, 0, 60], size=(400, 1))).astype(np.int64)
    simplex = centroids.Simplex(points[:16])
    apexes = simplex.apexes(points)
    true = np.linalg.norm(points[:, None] - points[None, :16], axis=2)
    lower = np.linalg.norm(apexes[:, None] - apexes[None, :16], axis=2)
    upper = np.linalg.norm(apexes[:, None] - apexes[None, :16] * np.r_[np.ones(7), -1], axis=2)
    assert (lower <= true + 1e-6).all() and (true <= upper + 1e-6).all()
    possible = centroids.possible_nearest(apexes, apexes[:16])
    assert possible[np.arange(400), true.argmin(1)].all() and possible.mean() < 0.7
