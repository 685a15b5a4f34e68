import pytest
from pyspark.sql import functions as F

from grovewatch.llm import source_mix
from grovewatch.llm.source_mix import fill, leaf_budgets, mix_sources


def test_shortage_goes_to_siblings_before_the_parent_level():
    sizes = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100}
    # Half of 100 for a: x has 10, so y takes 40; b keeps its half.
    assert leaf_budgets(sizes, {}, 100, 1) == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50})
    # a can't take 100 as a whole, so b takes what is over.
    sizes = {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 300}
    assert leaf_budgets(sizes, {}, 200, 1) == pytest.approx({("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 170})
    assert fill(100, {"a": (0.0, 50), "b": (1.0, 30)}) == {"a": 0.0, "b": 30}


def test_without_a_budget_no_leaf_loses_tokens():
    sizes = {("a", "x"): 90, ("a", "y"): 10, ("b", "x"): 30, ("c", "x"): 5}
    # a fills its weight with 100, so b takes 100; c has 5 and stops after four epochs.
    assert leaf_budgets(sizes, {}, None, 4) == pytest.approx({("a", "x"): 90, ("a", "y"): 10, ("b", "x"): 100, ("c", "x"): 20})
    assert leaf_budgets(sizes, {("a",): 0.0}, None, 4) == pytest.approx({("a", "x"): 0, ("a", "y"): 0, ("b", "x"): 30, ("c", "x"): 20})


def test_each_leaf_meets_its_budget_within_one_document(spark):
    rows = [(i, "en" if i % 3 else None, f"s{i % 4}", 1 + i % 7, "clash") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n int, epoch string")
    levels, weights = [F.col("lang"), F.col("source")], {("en",): 1.0, ("none",): 3.0, ("none", "s1"): 2.0}
    got = mix_sources(docs, levels, F.col("n"), weights, share=0.7, epochs=2).collect()
    sizes = {}
    for i, lang, source, n, _ in rows:
        sizes[lang or "none", source] = sizes.get((lang or "none", source), 0) + n
    want = leaf_budgets(sizes, weights, 0.7 * sum(sizes.values()), 2)
    used = dict.fromkeys(sizes, 0)
    for r in got:
        used[r.lang or "none", r.source] += r.n
    for leaf, budget in want.items():
        assert budget - 1e-6 <= used[leaf] < budget + 7
    # A document comes a second time only when its leaf has been used up.
    again = {(r.doc_id, r.epoch) for r in got}
    assert len(again) == len(got) and max(r.epoch for r in got) == 2
    assert all((i, 1) in again for i, e in again if e == 2)


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "a", 5), (2, "a", 0)], "doc_id long, source string, n int")
    got = mix_sources(docs, [F.col("source")], F.col("n"), {}, share=1.0)
    assert got.count() == 4
    assert mix_sources(docs.limit(0), [F.col("source")], F.col("n"), {}).count() == 0


def test_number_of_buckets_does_not_change_the_selection(spark, monkeypatch):
    docs = spark.range(5000).selectExpr("id as doc_id", "concat('s', id % 3) as source", "1 + id % 7 as n")
    select = lambda: sorted(tuple(r) for r in mix_sources(docs, [F.col("source")], F.col("n"), {("s0",): 3.0}, share=0.9, epochs=3).collect())
    few = select()
    monkeypatch.setattr(source_mix, "BUCKET_DOCUMENTS", 3)
    assert select() == few


def test_epochs_cut_short_repeat_different_documents(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "1 as n")
    last = []
    for epoch, share in ((1, 0.3), (2, 1.3), (3, 2.3)):
        rows = mix_sources(docs, [F.lit("all")], F.col("n"), {}, share=share, epochs=3)
        last.append({r.doc_id for r in rows.where(F.col("epoch") == epoch).collect()})
    assert [len(x) for x in last] == [1200] * 3
    # With one order for all epochs these would be the same 1,200 documents.
    assert all(len(a & b) < 400 for a, b in zip(last, last[1:]))
