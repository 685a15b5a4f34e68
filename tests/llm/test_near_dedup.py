import random
from collections import Counter

import numpy as np
import pyarrow as pa

import pytest

from grovewatch.llm.near_dedup import _across_classes, near_duplicate_classes, shingle_bags, signatures


def bag(text, n=5):
    words = (text or "").split()
    return Counter(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else Counter()


def similarity(a, b):
    a, b = bag(a), bag(b)
    both = sum((a | b).values())
    return sum((a & b).values()) / both if both else 1.0


def corpus():
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    docs = {}
    for group in range(12):
        text = [word() for _ in range(draw.choice([8, 60, 300]))]
        for _ in range(draw.randrange(1, 7)):
            own = list(text)
            for _ in range(draw.randrange(0, max(1, len(text) // 60))):
                own[draw.randrange(len(own))] = word()
            docs[len(docs)] = " ".join(own)
    docs |= {100: None, 101: "", 102: "  \n", 103: "one two", 104: "one  two", 105: "one three", 106: "rep " * 200, 107: "rep " * 190, 108: "rep " * 100}
    return docs


def joined(ids, links):
    """The smallest member of the component of each id."""
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in links:
        a, b = sorted((top(i), top(j)))
        parent[b] = a
    return {i: top(i) for i in ids}


def classes_by_all_pairs(docs):
    # The k-th occurrence of a shingle is an element of its own.
    sets = {i: frozenset((x, k) for x, n in bag(t).items() for k in range(n)) for i, t in docs.items()}
    near = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    return joined(docs, [(i, j) for i in docs for j in docs if i < j and near(sets[i], sets[j])])


def test_classes_match_all_pairs(spark):
    docs = corpus()
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, label int")
    got = near_duplicate_classes(frame).collect()
    assert {r.doc_id: r.class_id for r in got} == classes_by_all_pairs(docs)
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)


@pytest.mark.parametrize("times", [1, 10])
def test_near_copies_amid_texts_that_resemble_each_other_less(spark, times):
    """All texts share many buckets, but only neighbours in the middle reach the threshold."""
    draw = random.Random(5)
    base = [f"w{i}" for i in range(300)]

    def changed(words, n):
        words = list(words)
        for i in draw.sample(range(5, 295), n):
            words[i] = f"x{draw.random()}"
        return words

    docs = {i: changed(base, 5) for i in (*range(20 * times), *range(40 * times, 60 * times))}
    for i in range(20 * times, 40 * times, 2):
        own = changed(base, 5)
        docs |= {i: changed(own, 2), i + 1: changed(own, 2)}
    docs = {i: " ".join(words) for i, words in sorted(docs.items())}
    expected = classes_by_all_pairs(docs)
    assert len(set(expected.values())) > 30
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(frame).collect()} == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_no_link_between_classes_is_lost(spark, threshold):
    """Random groups around one or two centres, with sizes and distances on either side of the threshold."""
    draw = random.Random(int(threshold * 10))
    members, bags, links = [], {}, []
    for group in range(30):
        centres = [set(draw.sample(range(500), draw.randrange(5, 60))) for _ in range(2)]
        own = range(100 * group, 100 * group + draw.randrange(2, 40))
        for i in own:
            bag_ = set(draw.choice(centres))
            for _ in range(draw.randrange(0, len(bag_) // 2 + 1)):
                bag_ ^= {draw.choice([draw.randrange(500), draw.randrange(10**9)])}
            bags[i] = bag_ or {1}
        links += [(i, j) for i in own for j in own if i < j and len(bags[i] & bags[j]) >= threshold * len(bags[i] | bags[j])]
    # Some links are known before.
    known = draw.sample(links, len(links) // 3)
    labels = joined(bags, known)
    members = spark.createDataFrame([(i // 100, i, labels[i]) for i in bags], "group long, head long, label long")
    frame = spark.createDataFrame([(i, list(b)) for i, b in bags.items()], "node long, bag array<long>")
    found = {tuple(r) for r in _across_classes(members, frame, threshold).collect()}
    assert joined(bags, known + [x for x in links if x in found]) == joined(bags, links)
    assert all(labels[a] != labels[b] for a, b in found)


def test_signature_agreement_estimates_weighted_jaccard():
    texts = ["a b c d e f g h " * 4 + "x y z", "a b c d e f g h " * 2 + "x y z q r s", "a b c d e f g h " * 7]
    docs, shingles, times = shingle_bags(pa.array(texts), 2)
    signed = signatures(docs, shingles, times, 3, 4000)
    for i, j in ((0, 1), (0, 2), (1, 2)):
        a, b = bag(texts[i], 2), bag(texts[j], 2)
        exact = sum((a & b).values()) / sum((a | b).values())
        assert abs(np.mean(signed[i] == signed[j]) - exact) < 0.03


def test_empty_table_repeated_and_unnamed_rows(spark):
    docs = spark.createDataFrame([(3, "same text here"), (3, "same text here"), (5, "same text here"), (None, "alone"), (None, "same text here")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.class_id), r.kept) for r in near_duplicate_classes(docs).collect())
    assert got == [("3", "3", True), ("3", "3", True), ("5", "3", False), ("None", "3", False), ("None", "None", True)]
    assert near_duplicate_classes(docs.limit(0)).count() == 0
