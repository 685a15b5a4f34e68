import random

import numpy as np
import pyarrow as pa

from grovewatch.llm.repetition import WaveletTree, find_runs, periodic_runs
from grovewatch.llm.textarrays import word_hashes


def brute(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch, tried for every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((s, p, n) for (s, n), p in found.items())


def collapsed(words: list[str]) -> str:
    gone = {i for s, p, n in brute(words) for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts(seed: int, n: int) -> list[str]:
    """Random words, periods and periods within periods; made up for the test."""
    draw, out = random.Random(seed), []
    for _ in range(n):
        words = []
        for _ in range(draw.randrange(5)):
            unit = [draw.choice("abc") for _ in range(draw.choice([1, 2, 3, 4, 5, 7, 8, 9, 12, 16, 17, 33]))]
            words += (unit * draw.randrange(1, 9))[: draw.randrange(1, 200)]
            words += [draw.choice("abcdef") for _ in range(draw.randrange(6))]
        out.append(" ".join(words))
    return out


def test_runs_match_a_plain_search():
    many = texts(4, 600)
    hashes, counts = word_hashes(pa.array(many, pa.string()))
    start, length, period = find_runs(hashes, counts)
    first = np.cumsum(counts) - counts
    text = np.searchsorted(np.cumsum(counts), start, "right")
    got = [[] for _ in many]
    for t, s, n, p in zip(text, start, length, period):
        got[t].append((s - first[t], p, n))
    assert got == [brute(t.split()) for t in many]


def test_wavelet_tree_finds_the_next_value():
    draw = np.random.default_rng(2)
    values = draw.permutation(97)
    tree = WaveletTree(values)
    for _ in range(200):
        low, high = sorted(draw.integers(0, 98, 2))
        if low == high:
            continue
        inside = np.sort(values[low:high])
        value = draw.choice(inside)
        args = np.array([low]), np.array([high])
        assert tree.rank(*args, np.array([value]))[0] == np.searchsorted(inside, value) + 1
        n = draw.integers(len(inside))
        assert tree.nth(*args, np.array([n]))[0] == inside[n]


def test_rows_of_all_kinds(spark):
    many = texts(9, 40) + [None, "", " \t\n ", "é é\té\né é  é", "one two three", "x " * 30_000, ("long period " + "w%d " * 2000 % tuple(range(2000))) * 5]
    rows = [(i, t, 0) for i, t in enumerate(many)] + [(3, many[3], 0), (None, "a a a a a a b", 0)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [r["doc_id"] for r in got] == [r[0] for r in rows]
    for row, (_, text, _) in zip(got, rows):
        words = (text or "").split()
        assert row["n_words"] == len(words)
        if len(words) < 10_000:
            assert [(r["start"], r["period"], r["length"]) for r in row["runs"]] == brute(words)
            assert row["collapsed"] == collapsed(words)
    whole = got[len(many) - 2 :][:2]
    assert [[tuple(r) for r in x["runs"]] for x in whole] == [[(0, 30_000, 1)], [(0, 10_010, 2002)]]
    assert whole[0]["collapsed"] == "x" and periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
