import random
from collections import defaultdict

import sentencepiece
from pyspark.sql import functions as F

from grovewatch.llm import jobs
from grovewatch.llm.packing import Bins, pack_documents


def test_tightest_compatible_sequence_is_taken():
    bins = Bins(10, 1.0)
    assert bins.place(6, 0, 1) == (0, 0)
    assert bins.place(7, 1, 0) == (1, 0)
    assert bins.place(3, 2, 1) == (1, 7)  # fits both, the second is tighter
    assert bins.place(4, 3, 1) == (2, 0)  # only the first has room, but it holds the cluster
    assert bins.place(4, 3, 0) == (0, 6)


def test_everything_is_packed_once_and_without_conflicts(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([0, 5, 30, 90, 250]), draw.choice(["hot", "hot", "a", "b", None]), draw.choice([7, i + 100])) for i in range(1500)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, n int, source string, c long, offset int")
    got = pack_documents(docs, F.col("n"), F.col("c"), capacity=100, block_tokens=20_000).collect()
    by_doc, by_bin = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        if r.sequence_id:
            by_bin[r.sequence_id].append(r)
    size, source, cluster = ({r[0]: r[k] for r in rows} for k in (1, 2, 3))
    assert len(by_doc) == len(rows)
    for doc, pieces in by_doc.items():
        assert sum(p.n_tokens for p in pieces) == size[doc]
    for items in by_bin.values():
        items.sort(key=lambda r: r.offset)
        assert all(a.offset + a.n_tokens == b.offset for a, b in zip(items, items[1:])) and items[0].offset == 0
        assert items[-1].offset + items[-1].n_tokens <= 100
        assert len({cluster[r.doc_id] for r in items}) == len(items)
        used = defaultdict(list)
        for r in items:
            used[source[r.doc_id]].append(r.n_tokens)
        assert all(len(x) == 1 or sum(x) <= 50 for x in used.values())


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, None, None), (1, 3, "a", 2), (None, 4, "a", 2)], "doc_id long, n int, source string, c long")
    assert pack_documents(docs, F.col("n"), F.col("c")).count() == 3
    assert pack_documents(docs.limit(0), F.col("n"), F.col("c")).count() == 0


def test_job_sizes_documents_by_the_tokens_of_the_model(spark, tmp_path):
    texts = ["unsegmentedtext" * 400, "internationalisation, tokenisation; " * 90, "a b c " * 50, "two  blanks\n\n", "", None]
    # An identifier may come twice with different texts.
    rows = [(i // 2, text, f"s{i}") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.tokenizer_model())
    got, want = defaultdict(int), defaultdict(int)
    for r in jobs.document_packing(spark, str(tmp_path), capacity=500).collect():
        got[r.doc_id] += r.n_tokens
        assert r.n_tokens <= 500
    for doc, text, _ in rows:
        want[doc] += len(library.encode(text or ""))
    assert got == want


def test_a_single_source_fills_its_sequences(spark):
    draw = random.Random(4)
    rows = [(i, draw.randrange(1, 900), None, i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, n long, source string, cluster long")
    got = pack_documents(docs, F.col("n"), F.col("cluster"), 4096).where("sequence_id is not null")
    full = got.agg((F.sum("n_tokens") / F.count_distinct("sequence_id") / 4096).alias("full")).first()["full"]
    assert full > 0.95
