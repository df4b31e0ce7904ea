"""Source targets and sliding-window entropy against plain loops, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cohortlens.llm.curriculum_mix import source_targets
from cohortlens.llm.secret_scan import WINDOW, best_window_entropy


def _shared_out(sizes: dict, weights: list[float], percent: int, most: int) -> dict:
    """Share the budget by weight; hold sources at their limit and share the excess anew until none is above."""
    places = {s: i for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    weight = {s: weights[i % len(weights)] for s, i in places.items()}
    held, budget = {}, sum(sizes.values()) * percent / 100
    while True:
        free = [s for s in sizes if s not in held]
        level = (budget - sum(held.values())) / max(sum(weight[s] for s in free), 1)
        above = [s for s in free if level * weight[s] > most * sizes[s]]
        if not above:
            return held | {s: level * weight[s] for s in free}
        held |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [
    {"b": 10, "a": 1000, None: 500, "": 40, "Z": 700, "é": 3},
    {"a": 100, "b": 100, "c": 100},
    {"a": 5, None: 0},
    {"only": 7},
])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = [(s, n // 2) for s, n in sizes.items()] + [(s, n - n // 2) for s, n in sizes.items()]
    found = source_targets(spark.createDataFrame(rows, "source string, size long"), [3, 1, 2], 150, 2).collect()
    assert {r["source"]: r["source_size"] for r in found} == sizes
    assert {r["source"]: r["target"] for r in found} == pytest.approx(_shared_out(sizes, [3, 1, 2], 150, 2))


def test_window_entropy_equals_a_count_of_every_window(spark):
    random = np.random.default_rng(12)
    values = ["a" * WINDOW, "ab" * WINDOW, "a" * 50 + "".join(map(chr, range(65, 65 + WINDOW))) + "b" * 50]
    values += ["".join(random.choice(list("abcdefgh0123/+"), random.integers(WINDOW, 90))) for _ in range(30)]
    got = {r["row"]: r["bits"] for r in best_window_entropy(spark.createDataFrame(list(enumerate(values)), "row long, value string"), ["row"]).collect()}

    def entropy(window: str) -> float:
        share = np.array(list(Counter(window).values())) / len(window)
        return float(-(share * np.log2(share)).sum())

    assert got == pytest.approx({i: max(entropy(v[j : j + WINDOW]) for j in range(len(v) - WINDOW + 1)) for i, v in enumerate(values)}, abs=1e-9)
