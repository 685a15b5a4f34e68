import hashlib
import random
from collections import defaultdict

import pytest

from grovewatch.llm.exact_dedup import PatriciaOwners, exact_groups

ROWS = [(1, "a"), (2, "ab"), (3, "a"), (4, None), (5, ""), (6, "a "), (7, "ab"), (8, "é"), (9, "x" * 200_000), (10, "x" * 200_000), (10, "x" * 200_000), (None, "a"), (None, "only"), (11, "A")]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_match_a_dictionary(spark, keep):
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[t or ""].append(i)
    pick = min if keep == "smallest" else max
    want = []
    for i, t in ROWS:
        ids = [x for x in groups[t or ""] if x is not None]
        owner = pick(ids) if ids else None
        want.append((i, owner, len(groups[t or ""]), i == owner, hashlib.sha256((t or "").encode()).hexdigest()))
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, keep_id int")
    got = [tuple(r) for r in exact_groups(docs, keep).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact_groups(docs.limit(0), keep).count() == 0


def test_trie_keeps_every_string():
    draw = random.Random(5)
    trie, want = PatriciaOwners(), defaultdict(list)
    for i in range(3000):
        key = bytes(draw.choice(b"ab") for _ in range(draw.randrange(9)))
        trie.insert(key, i)
        want[key].append(i)
    assert {k: (r, n) for k, r, n in trie.items()} == {k: (min(v), len(v)) for k, v in want.items()}


def test_one_trie_of_sorted_texts_keeps_only_the_current_path():
    draw = random.Random(6)
    keys = sorted({bytes(draw.choice(b"ab\xff") for _ in range(draw.randrange(12))) for _ in range(4000)})
    trie, out, most = PatriciaOwners(), [], 0
    for i, key in enumerate(keys):
        if i % 50 == 0:
            out += trie.before(key)
            assert trie.held <= len(key) and not list(trie.items())
        trie.insert(key, i)
        trie.insert(key, i + 1)
        most = max(most, trie.held)
    out += trie.items()
    assert sorted(out) == [(k, i, 2) for i, k in enumerate(keys)]
    assert most < 100 * 400


def test_tries_hold_shared_prefixes_once():
    trie = PatriciaOwners()
    for i in range(1000):
        trie.insert(b"x" * 10_000 + str(i).encode(), i)
    assert trie.held < 10_000 + 1000 * 1000


@pytest.mark.parametrize("spill_bytes", [0, 2000])
def test_groups_do_not_depend_on_the_memory_of_a_task(spark, spill_bytes):
    draw = random.Random(7)
    rows = [(i, "p" * draw.randrange(40) + draw.choice(["", "a", "é", "\U0001f600", "ab"])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    small, large = (exact_groups(docs, spill_bytes=n).collect() for n in (spill_bytes, 1 << 30))
    assert sorted(small) == sorted(large) and len(small) == len(rows)
