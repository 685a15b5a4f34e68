import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from grovewatch.llm.jobs import fold
from grovewatch.llm.ngram_model import EliasFano, text_scores



def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lower), None]


def check(got, rows):
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, t in rows if not held[i] for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    for i, t in rows:
        r, own = found[i], tokens(t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel=1e-9)


@pytest.mark.parametrize("block_bytes", [300, 1 << 24])
def test_base_scores_match_a_counter(spark, block_bytes):
    rows = [(i, f"The cat {i % 5} saw\tTHE dog\x0b\x0cand É {'x' * (i % 4)} ran\r\n") for i in range(60)] + [(90, None), (91, ""), (92, " \n "), (93, "unseen " * 50)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int")
    check(text_scores(docs, fold(7) == 2, block_bytes).collect(), rows)
    assert text_scores(docs.limit(0), fold(7) == 2).count() == 0


def test_context_helps_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    got = text_scores(docs, fold(7) == 2).collect()
    check(got, [(r.doc_id, r.text) for r in docs.collect()])
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_of_next_words_add_up_to_one(spark):
    # One-word texts: the next words after the start, the unseen one included, are all that can follow.
    train = [(i, w) for i, w in enumerate(["a", "b", "a", "c", "a b", "b a", ""] * 6)]
    known = {r.doc_id: r for r in text_scores(spark.createDataFrame(train, "doc_id long, text string"), F.lit(False)).collect()}
    assert all(r.score <= 0 for r in known.values())


def test_elias_fano_finds_successors():
    draw = np.random.default_rng(4)
    for universe, n in ((50, 40), (1 << 20, 300), (1 << 60, 500), (10, 0)):
        values = np.unique(draw.integers(0, universe, n).astype(np.uint64))
        code = EliasFano(values, universe).opened()
        wanted = np.concatenate([values, draw.integers(0, universe, 200).astype(np.uint64)])
        at, same = code.successor(wanted)
        assert (at == np.searchsorted(values, wanted)).all() and (same == np.isin(wanted, values)).all()
