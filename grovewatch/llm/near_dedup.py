"""Near duplicates: documents whose bags of word shingles overlap.

Similarity is the weighted Jaccard index of the two bags: shared occurrences
over all occurrences. BagMinHash signatures estimate it. A shingle that occurs
w times owns the levels up to w of a discretised weight axis; the axis is cut
into stretches of doubling length, each with its own Poisson process of points
(time, component, level). Each signature component keeps the earliest point
below the shingle's weight, and two documents agree in a component with a
probability equal to their similarity.

Signatures are banded. Documents of a band's bucket are first compared with its
first and last one on the exact bags, and verified links join them into classes.
Where a bucket then still holds several classes, the links between these are
found through what sets each document apart from the shingles that most of the
group have. Texts that resemble each other less than asked for differ from them
in different places, so hardly any of their pairs become candidates, while no
pair that meets in a bucket and is similar enough is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovewatch.llm.components import components
from grovewatch.llm.textarrays import mix, slices, text_buffer, word_hashes
from grovewatch.session import cut_lineage

SHINGLE_STEP = np.uint64(0x9E3779B97F4A7C15)
LOW48 = np.uint64((1 << 48) - 1)
#: More than sums of a few fractions are off by, and less than they can differ.
ROUNDING = 1e-6
#: Texts hashed at once, in bytes.
CHUNK_BYTES = 4 << 20


def shingle_bags(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, 48-bit shingle and number of occurrences, by document; a shorter text is one shingle."""
    hashes, counts = word_hashes(texts)
    docs = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    total = np.zeros(len(hashes), np.uint64)
    weight = np.uint64(1)
    for j in range(words):
        weight = np.uint64((int(weight) * int(SHINGLE_STEP)) % 2**64)
        own = hashes[j:] * weight
        # Past the end of its text a shingle takes no more words.
        own[docs[j:] != docs[: max(0, len(docs) - j)]] = 0
        total[: len(own)] += own
    keep = np.arange(len(hashes)) + words <= ends[docs] if len(docs) else np.empty(0, bool)
    short = (counts > 0) & (counts < words)
    keep[(ends - counts)[short]] = True
    keys = (docs[keep].astype(np.uint64) << np.uint64(48)) | (mix(total[keep]) >> np.uint64(16))
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1))) if len(keys) else np.empty(0, np.int64)
    times = np.diff(first, append=len(keys))
    keys = keys[first]
    return (keys >> np.uint64(48)).astype(np.int64), keys & LOW48, times


def signatures(docs: np.ndarray, shingles: np.ndarray, times: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """BagMinHash signature of each document: the identity of the earliest point of each component."""
    best = np.full(n_docs * size, np.inf)
    identity = np.zeros(n_docs * size, np.uint64)
    # One process for (0, 1] and one for each (2**(j-1), 2**j] that the weight reaches into.
    stretches = [(np.arange(len(docs)), 0)]
    reach = 1
    while (over := np.flatnonzero(times > reach)).size:
        stretches.append((over, reach))
        reach *= 2
    active = np.concatenate([s for s, _ in stretches])
    low = np.concatenate([np.full(len(s), at) for s, at in stretches])
    width = np.maximum(low, 1).astype(float)
    doc, weight = docs[active], times[active]
    seed = mix(shingles[active] + low.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    clock = np.zeros(len(active))
    step, done = 1, 0
    while len(doc):
        points = np.arange(done, done + step, dtype=np.uint64)
        mark = mix(seed[:, None] + (points * np.uint64(0x8CB92BA72F3D8DD7))[None, :])
        gaps = -np.log(((mark >> np.uint64(24)).astype(float) + 0.5) / 2.0**40) / width[:, None]
        when = clock[:, None] + np.cumsum(gaps, axis=1)
        at = doc[:, None] * size + ((mark & np.uint64(0xFFFFFF)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        level = low[:, None] + width[:, None] * ((mix(mark) >> np.uint64(11)).astype(float) / 2.0**53)
        valid = (level < weight[:, None]) & (when < best[at])
        at, t, m = at[valid], when[valid], mark[valid]
        np.minimum.at(best, at, t)
        won = best[at] == t
        identity[at[won]] = m[won]
        clock = when[:, -1]
        stay = clock <= best.reshape(n_docs, size).max(axis=1)[doc]
        doc, weight, seed, clock, low, width = (x[stay] for x in (doc, weight, seed, clock, low, width))
        done += step
        # Few shingles need many points each; blocks of them keep the passes few.
        step = int(min(done, max(1, 500_000 // max(len(doc), 1))))
    return identity.reshape(n_docs, size)


def _by_chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    _, starts = text_buffer(texts)
    return slices(starts, CHUNK_BYTES)


def _signature_rows(words: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = np.array([(2 * i + 1) * 0x9E3779B97F4A7C15 % 2**64 for i in range(rows)], np.uint64)
        for batch in batches:
            for a, b in _by_chunks(batch.column(1)):
                part = batch.slice(a, b - a)
                docs, shingles, times = shingle_bags(part.column(1), words)
                made = signatures(docs, shingles, times, b - a, bands * rows).reshape(b - a, bands, rows)
                keys = mix((made * scale).sum(axis=2, dtype=np.uint64)).view(np.int64)
                first, has = np.flatnonzero(np.diff(docs, prepend=-1)), np.bincount(docs, minlength=b - a) > 0
                bag = []
                for salt in (1, 2):
                    whole = np.zeros(b - a, np.uint64)
                    each = mix(shingles * np.uint64(2 * salt + 1) + mix(times.astype(np.uint64) + np.uint64(salt)))
                    whole[has] = np.add.reduceat(each, first) if len(first) else 0
                    bag.append(pa.array(whole.view(np.int64)))
                ends = np.concatenate([[0], np.cumsum(np.where(has, bands, 0))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[has].ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), *bag, lists], ["doc_id", "bag1", "bag2", "bands"])

    return sign


def _bag_rows(words: int):
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _by_chunks(batch.column(1)):
                part = batch.slice(a, b - a)
                docs, shingles, times = shingle_bags(part.column(1), words)
                # The k-th occurrence of a shingle is an element of its own, so sets of them overlap as bags do.
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                each = mix(np.repeat(shingles, times) + nth.astype(np.uint64) * SHINGLE_STEP).view(np.int64)
                sizes = np.bincount(docs, weights=times, minlength=b - a).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(each))], ["node", "bag"])

    return bags


def _bags(wanted: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """node, bag: the elements of the bag of each wanted doc_id."""
    return cut_lineage(rows.join(wanted, "doc_id", "left_semi").mapInArrow(_bag_rows(words), "node long, bag array<long>"))


def _links(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose exact bags reach the threshold."""
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    compared = (
        pairs.join(bags.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a")
        .join(bags.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b")
        .select("a", "b", shared.alias("shared"), (F.size("bag_a") + F.size("bag_b")).alias("both"))
    )
    return cut_lineage(compared.where(F.col("shared") >= threshold * (F.col("both") - F.col("shared"))).select("a", "b"))


def _mixed_groups(heads: DataFrame, classes: DataFrame) -> DataFrame:
    """group, head, label: the documents of all buckets with several classes, by the largest class of the bucket."""
    named = heads.where("head is not null").join(classes.withColumnRenamed("node", "head"), "head", "left")
    known = named.select("head", F.coalesce("label", "head").alias("label"), F.posexplode("bands").alias("band", "bucket"))
    sizes = known.groupBy("band", "bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("band", "bucket").agg(F.max_by("label", F.struct("n", -F.col("label"))).alias("group"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    return known.join(mixed, ["band", "bucket"]).select("group", "head", "label").distinct()


def _differences(members: DataFrame, bags: DataFrame) -> DataFrame:
    """``members`` with the number of elements of the bag, ``size``, and those by which it differs from the centre of its group.

    The centre holds what more than half of the group have, so it is at most
    twice as large as an average bag.
    """
    held = members.join(bags.withColumnRenamed("node", "head"), "head")
    counts = held.select("group", F.explode("bag").alias("e")).groupBy("group", "e").agg(F.count(F.lit(1)).alias("n"))
    centres = counts.join(members.groupBy("group").agg(F.count(F.lit(1)).alias("of")), "group").where("2 * n > of").groupBy("group").agg(F.collect_list("e").alias("centre"))
    centre = F.coalesce("centre", F.array().cast("array<long>"))
    lacks = F.transform(F.array_except(centre, "bag"), F.bitwise_not)
    return cut_lineage(held.join(centres, "group", "left").select("group", "head", "label", F.size("bag").alias("size"), F.concat(F.array_except("bag", centre), lacks).alias("off")))


def _across_classes(members: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of a group but different classes that may reach the threshold, without listing the others.

    Let the excess of a document be the size of its difference from the centre,
    less its allowance: the share (1 - t) / (1 + t) of its bag. Two documents
    are similar if and only if their differences have half of their summed
    excess in common. So if the sum is not positive they are, and then both are
    similar to the document with the smallest excess, which stands for all such
    pairs. For the others the common part is searched: of a difference with n
    elements that others have too, one of the n - c + 1 rarest is among the c in
    common. Partners are looked up by levels of excess, as c depends on both.
    """
    share = (1 - threshold) / (1 + threshold)
    rows = _differences(members, bags).withColumn("excess", F.size("off") - share * F.col("size"))
    least = rows.groupBy("group").agg(
        F.min_by(F.struct("head", "label", "excess"), F.struct("excess", "head")).alias("best"), F.greatest(F.lit(1.0), share * F.avg("size") / 2).alias("step")
    )
    rows = cut_lineage(rows.join(least, "group").withColumn("near", F.col("excess") <= ROUNDING - F.col("best.excess")))
    sure = rows.where("near and label <> best.label").select(F.col("best.head").alias("a"), F.col("head").alias("b"))

    # Only groups with documents that are not near can have further links.
    open_ = rows.join(rows.where("not near").select("group").distinct(), "group", "left_semi")
    each = open_.select("group", "head", F.explode("off").alias("e"))
    common = each.groupBy("group", "e").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = each.join(common, ["group", "e"]).groupBy("group", "head").agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "e"))), lambda x: x["e"]).alias("shared"))
    found = open_.drop("off").join(rarest, ["group", "head"])
    # The least and the largest excess that a similar document can have.
    low = F.greatest("best.excess", F.col("excess") - 2 * share / threshold * F.col("size"), F.when(F.col("near"), -F.col("best.excess")))
    found = found.withColumns({"low": low, "high": 2 * F.size("shared") - F.col("excess")}).where("low <= high")
    level = lambda x: F.floor(F.col(x) / F.col("step")).cast("int")
    asked = found.withColumn("own", level("excess")).withColumn("other", F.explode(F.sequence(level("low"), level("high"))))
    # Few levels have partners that look for them too.
    answered = asked.select("group", F.col("other").alias("own"), F.col("own").alias("other")).distinct()
    asked = asked.join(answered, ["group", "own", "other"], "left_semi")
    in_common = F.greatest(F.lit(1), F.ceil((F.col("excess") + F.greatest("low", F.col("other") * F.col("step"))) / 2 - ROUNDING)).cast("int")
    first = F.slice("shared", 1, F.greatest(F.lit(0), F.size("shared") - in_common + 1))
    keys = asked.select("group", "own", "other", "near", "label", "head", F.explode(first).alias("e"))
    others = keys.select("group", F.col("other").alias("own"), F.col("own").alias("other"), "e", F.col("head").alias("b"), F.col("label").alias("label_b"), F.col("near").alias("near_b"))
    met = keys.join(others, ["group", "own", "other", "e"]).where("head < b and label <> label_b and not (near and near_b)")
    pairs = sure.unionByName(met.select(F.col("head").alias("a"), "b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    bands: int = 21,
    rows: int = 6,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The near-duplicate class of each document, named by its smallest identifier.

    Returns doc_id, class_id and kept (true for the document that names the
    class), one row for each row of ``docs``. Documents with the same bag of
    shingles form one class at once and are compared through one of them. With
    the defaults a pair of similarity 0.8 meets in a bucket with probability
    0.998. Texts without words, null ones too, form one class. Rows with a
    null identifier are classes of their own unless a copy has an identifier.
    """
    rows_in = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    signed = cut_lineage(rows_in.mapInArrow(_signature_rows(words, bands, rows), "doc_id long, bag1 long, bag2 long, bands array<long>"))
    # One document stands for all with its bag.
    heads = signed.groupBy("bag1", "bag2").agg(F.min("doc_id").alias("head"), F.first("bands").alias("bands"))
    heads = cut_lineage(heads)
    entries = heads.where(F.col("head").isNotNull()).select("head", F.posexplode("bands").alias("band", "bucket"))
    ends = entries.groupBy("band", "bucket").agg(F.min("head").alias("low"), F.max("head").alias("high")).where("low < high")
    met = entries.join(ends, ["band", "bucket"]).select(
        F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("head").alias("b")), F.struct(F.col("head").alias("a"), F.col("high").alias("b")))).alias("pair")
    )
    pairs = cut_lineage(met.select("pair.a", "pair.b").where("a < b").distinct())
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    links = _links(pairs, _bags(paired, rows_in, words), threshold)
    classes = components(links)
    members = cut_lineage(_mixed_groups(heads, classes))
    bags = _bags(members.select(F.col("head").alias("doc_id")).distinct(), rows_in, words)
    missing = cut_lineage(_across_classes(members, bags, threshold).join(pairs, ["a", "b"], "left_anti"))
    more = _links(missing, bags, threshold)
    if not more.isEmpty():
        classes = components(links.unionByName(more))
    named = heads.select("bag1", "bag2", "head").join(classes, F.col("head") == F.col("node"), "left")
    named = named.select("bag1", "bag2", F.coalesce("label", "head").alias("class_id"))
    return signed.select("doc_id", "bag1", "bag2").join(named, ["bag1", "bag2"]).select(
        "doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    )
