"""Mixing a corpus to target weights over a tree of domains, languages and sources.

The token budget flows from the root to the leaves by the weights of the
children. A child that has too few tokens, even when its documents are repeated,
leaves its shortage to its siblings; only what all siblings together can't fill
goes up to the siblings of their parent. Each leaf then gives whole documents in
a seeded order, epoch after epoch, until its budget is used. The documents lie on
a circle, and each epoch starts elsewhere on it, so epochs that are cut short
repeat different documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grovewatch.session import cut_lineage

#: A leaf's circle is cut into equal arcs, and only the arc at the cut is sorted.
#: There are at least so many arcs, doubled until there is one for each so many
#: documents in all. Their number has no influence on what is selected.
LEAST_BUCKETS, BUCKET_DOCUMENTS = 256, 100_000
#: How many of 256 parts of the circle an epoch starts after the one before.
EPOCH_TURN = 158
#: Leaves whose cuts are broadcast, a few numbers each.
BROADCAST_LEAVES = 100_000


def fill(budget: float, children: Mapping[str, tuple[float, float]]) -> dict[str, float]:
    """Share a budget by weight; what a child can't take goes to its siblings. children: name -> (weight, capacity)."""
    given = dict.fromkeys(children, 0.0)
    open_ones = {k for k, (w, c) in children.items() if w > 0 and c > 0}
    left = min(budget, sum(children[k][1] for k in open_ones))
    while open_ones and left > 1e-9 * max(budget, 1):
        total = sum(children[k][0] for k in open_ones)
        full = {k for k in open_ones if children[k][1] - given[k] <= left * children[k][0] / total}
        if not full:
            for k in open_ones:
                given[k] += left * children[k][0] / total
            break
        for k in full:
            left -= children[k][1] - given[k]
            given[k] = children[k][1]
        open_ones -= full
    return given


def fill_above(budget: float, children: Mapping[str, tuple[float, float]], least: Mapping[str, float]) -> dict[str, float]:
    """Like fill, but no child gets less than its ``least``; the budget must hold their sum."""
    held: set[str] = set()
    while True:
        given = fill(budget - sum(least[k] for k in held), {k: v for k, v in children.items() if k not in held})
        short = {k for k, x in given.items() if x < least[k]}
        if not short:
            return given | {k: least[k] for k in held}
        held |= short


def whole_budget(sizes: Mapping[tuple[str, ...], int], weights: Mapping[tuple[str, ...], float], epochs: int) -> float:
    """The smallest budget that holds all tokens of each top branch and brings the others up to their weights, as far as ``epochs`` allow."""
    top: dict[tuple[str, ...], int] = {}
    for leaf, n in sizes.items():
        top[leaf[:1]] = top.get(leaf[:1], 0) + n * _open(leaf, weights)
    parts = [(weights.get(k, 1.0), n) for k, n in top.items() if n]
    scale = max((n / w for w, n in parts), default=0.0)
    return sum(min(scale * w, epochs * n) for w, n in parts)


def leaf_budgets(
    sizes: Mapping[tuple[str, ...], int],
    weights: Mapping[tuple[str, ...], float],
    budget: float | None,
    epochs: int,
) -> dict[tuple[str, ...], float]:
    """Token budget of each leaf. sizes: leaf path -> tokens; weights: path of a node -> weight among its siblings, 1 if absent.

    Without a ``budget`` each leaf gets at least its own tokens, and the sum is that of whole_budget.
    """
    depth = len(next(iter(sizes), ()))
    least = 1 if budget is None else 0

    def share(path: tuple[str, ...], amount: float) -> dict[tuple[str, ...], float]:
        if len(path) == depth:
            return {path: amount}
        below: dict[str, float] = {}
        for leaf, n in sizes.items():
            if leaf[: len(path)] == path:
                below[leaf[len(path)]] = below.get(leaf[len(path)], 0) + n * epochs * (_open(leaf, weights))
        children = {k: (weights.get((*path, k), 1.0), c) for k, c in below.items()}
        given = fill_above(amount, children, {k: least * c / epochs for k, c in below.items()})
        return {leaf: x for k, part in given.items() for leaf, x in share((*path, k), part).items()}

    return share((), whole_budget(sizes, weights, epochs) if budget is None else budget) if sizes else {}


def _open(leaf: tuple[str, ...], weights: Mapping[tuple[str, ...], float]) -> int:
    """0 for a leaf that a weight of 0 on its path excludes."""
    return int(all(weights.get(leaf[:i], 1.0) > 0 for i in range(1, len(leaf) + 1)))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column],
    tokens: Column,
    weights: Mapping[tuple[str, ...], float],
    share: float | None = 0.8,
    epochs: int = 1,
    seed: int = 7,
    doc_id: str = "doc_id",
) -> DataFrame:
    """All columns of ``docs`` for the selected documents, and ``epoch`` from 1, one row for each time a document is used.

    ``levels`` are the columns of the tree from the top, ``share`` is the
    budget as a part of all tokens, ``epochs`` is how often a document may be
    used. If ``share`` is None, every document is used at least once, and scarce
    branches repeat until the top level has its weights. The document that crosses a leaf's budget is the last one taken, so a
    leaf exceeds it by less than one document. Null levels form a branch named
    "none". Documents without tokens belong to every selection. Null
    identifiers and repeated rows are ordered by content. The tree is held by
    the driver: one number for each combination of levels.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    own = docs.select("*", *[F.coalesce(x.cast("string"), F.lit("none")).alias(n) for x, n in zip(levels, names)], F.coalesce(tokens, F.lit(0)).cast("long").alias("_tokens"))
    order = F.xxhash64(F.lit(seed), F.col(doc_id))
    buckets, n_docs = LEAST_BUCKETS, docs.count()
    while buckets * BUCKET_DOCUMENTS < n_docs:
        buckets *= 2
    # The high bits of the order; more bits only refine the same order.
    bucket = F.shiftrightunsigned(order, 65 - buckets.bit_length())
    place = F.pmod(F.col("_bucket") - F.col("_whole") * EPOCH_TURN % 256 * (buckets // 256), F.lit(buckets))
    slim = own.select(*names, "_tokens", bucket.alias("_bucket"))
    filled = cut_lineage(slim.groupBy(*names, "_bucket").agg(F.sum("_tokens").alias("_held")))
    sizes = {tuple(r[:-1]): r[-1] for r in filled.groupBy(*names).agg(F.sum("_held")).collect()}
    budgets = leaf_budgets(sizes, weights, None if share is None else share * sum(sizes.values()), epochs)
    spark = docs.sparkSession
    schema = ", ".join([*(f"{n} string" for n in names), "_whole int, _rest double"])
    # Whole epochs first, then the part of the next one.
    plan = [(*leaf, int(b // n), float(b - b // n * n)) if (n := sizes[leaf]) else (*leaf, 0, 0.0) for leaf, b in budgets.items()]
    goals = spark.createDataFrame(plan, schema)
    upto = F.sum("_held").over(Window.partitionBy(*names).orderBy("_place"))
    # The cut of a leaf lies in the first bucket that doesn't fit whole.
    over = filled.join(goals, names).withColumn("_place", place).withColumn("_upto", upto).withColumn("_room", F.col("_rest") - F.col("_upto") + F.col("_held"))
    cut = F.min(F.when(F.col("_upto") > F.col("_rest"), F.struct("_place", "_room")))
    cuts = over.groupBy(*names, "_whole").agg(cut.alias("_cut"))
    placed = own.withColumn("_order", order).withColumn("_bucket", bucket).join(F.broadcast(cuts) if len(plan) <= BROADCAST_LEAVES else cuts, names)
    side = F.when(F.col("_cut").isNull() | (place < F.col("_cut._place")), 1).when(place == F.col("_cut._place"), 0).otherwise(-1)
    return _select(placed.withColumn("_side", side).withColumn("_room", F.col("_cut._room")).drop("_cut"), names, doc_id)


def _select(placed: DataFrame, names: list[str], doc_id: str) -> DataFrame:
    """Rows by whole epochs, and once more for those before the cut; only buckets at a cut are sorted."""
    inner = ["_bucket", "_whole", "_side", "_room", "_order", "_tokens", "_before", *names]
    before = F.sum("_tokens").over(Window.partitionBy(*names, "_bucket").orderBy("_order", doc_id).rowsBetween(Window.unboundedPreceding, -1))
    at_cut = placed.where("_side = 0").withColumn("_before", F.coalesce(before, F.lit(0)))
    clear = placed.where("_side <> 0").withColumn("_before", F.lit(0).cast("long"))
    more = F.when((F.col("_side") == 1) | ((F.col("_side") == 0) & (F.col("_before") < F.col("_room"))) | (F.col("_tokens") == 0) & (F.col("_whole") == 0), 1).otherwise(0)
    times = F.col("_whole") + more
    rows = clear.unionByName(at_cut).withColumn("_times", times).where("_times > 0")
    return rows.drop("epoch").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_times")))).drop(*inner, "_times")
