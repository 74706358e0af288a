"""Runs of repeated words against a search over all periods, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fieldlens.llm.periodic_runs import PRIMES, _backward, _forward, find_runs, periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if i > start and length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up(seed: int) -> list[str]:
    draw = random.Random(seed)
    words = []
    while len(words) < draw.choice((15, 60, 300, 900)):
        passage = [f"w{draw.randrange(draw.choice((2, 3, 50)))}" for _ in range(draw.choice((1, 2, 5, 9, 40, 130)))]
        words += passage * draw.randrange(1, 5) + passage[:draw.randrange(len(passage) + 1)]
    return words


def test_runs_equal_a_search_over_all_periods(spark):
    lists = {i: made_up(i) for i in range(250)} | {900: ["a"] * 3000, 901: ["a", "b", "b"] * 500 + ["a"] * 30, 902: ["x"] * 11}
    rows = [(k, " \n"[k % 2].join(w)) for k, w in lists.items()] + [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "é" * 50_000)]
    found = {r.id: r.f for r in spark.createDataFrame(rows, "id long, text string").repartition(3)
             .select("id", periodic_runs("text").alias("f")).collect()}
    assert [(found[k].n_words, found[k].runs, found[k].collapsed) for k in (1000, 1001, 1002)] == [(0, [], "")] * 3
    assert found[1003].n_words == 1 and len(found) == len(rows)
    for key, words in lists.items():
        runs = all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in found[key].runs] == runs
        assert found[key].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert sum(len(f.runs) for f in found.values()) > 300


@pytest.mark.parametrize("prime, root", PRIMES)
def test_transform_gives_exact_cyclic_products(prime, root):
    draw = np.random.default_rng(1)
    for size in (1, 2, 8, 64):
        a, b = draw.integers(0, prime, (2, 3, size))
        product = _backward(_forward(a, prime, root) * _forward(b, prime, root) % prime, prime, root)
        plain = [[sum(int(x[j]) * int(y[(i - j) % size]) for j in range(size)) % prime for i in range(size)] for x, y in zip(a, b)]
        assert product.tolist() == plain


def test_long_periods_are_found_with_small_blocks():
    words = next(w for w in map(made_up, range(1000)) if any(p > 100 for _, _, p in all_runs(w)))
    codes = np.unique(words, return_inverse=True)[1] + 1
    gaps = np.array([next((j - i for j in range(i + 1, len(codes)) if codes[j] == codes[i]), 1 << 40) for i in range(len(codes))])
    ends = np.full(len(codes), len(codes))
    assert find_runs(codes, gaps, ends, largest_block=4) == find_runs(codes, gaps, ends) == all_runs(words)
