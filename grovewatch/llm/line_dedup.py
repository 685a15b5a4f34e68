"""Repeated runs of lines across documents, of which only the first copy stays.

Every line gets a number, and prefix doubling ranks the suffixes of the line
sequences by their first 1, 2, 4, ... lines: the rank for twice the length is
that of the pair (rank here, rank half-way on) among all sorted pairs. Suffixes
that share their first d lines form one interval of the suffix array with a
common prefix of at least d; two overlapping ranks name it for any d. Runs are
looked up at the depth where they reach the least number of words, which bounds
the doubling whatever the length of the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from grovewatch.session import cut_lineage

DOC = ["doc_id", "doc_hash"]


def _lines(docs: DataFrame) -> DataFrame:
    """Numbered lines that hold words; words are what single blanks part."""
    line = F.trim(F.col("line"))
    return (
        docs.select("doc_id", "doc_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select("doc_id", "doc_hash", "line_no", F.xxhash64(line).alias("rank0"), (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("words"), F.length(line).alias("chars"))
        .where("chars > 0")
        .drop("chars")
    )


def _candidates(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines within stretches of repeated lines that have enough words; no other line can be in a repeated run."""
    numbered = lines.withColumn("place", F.dense_rank().over(Window.partitionBy(*DOC).orderBy("line_no")))
    # Written, so that the join has an exchange on either side and a frequent line can be split over tasks.
    repeated = cut_lineage(lines.groupBy("rank0").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rank0"))
    kept = numbered.join(repeated, "rank0", "left_semi")
    by_place = Window.partitionBy(*DOC).orderBy("place")
    stretch = kept.withColumn("stretch", F.col("place") - F.dense_rank().over(by_place))
    total = F.sum("words").over(Window.partitionBy(*DOC, "stretch"))
    found = stretch.withColumn("total", total).where(F.col("total") >= min_words)
    # A document listed twice counts once.
    return found.select(*DOC, "place", "line_no", "words", "rank0").dropDuplicates([*DOC, "place"])


def _double(state: DataFrame, level: int) -> DataFrame:
    """Add the rank of each suffix by its first 2**level lines; null where that many lines occur once or don't exist."""
    half, before, now = 2 ** (level - 1), f"rank{level - 1}", f"rank{level}"
    by_place = Window.partitionBy(*DOC).orderBy("place")
    # A line between them may have gone, so the place decides and not the row.
    on = F.last(before).over(by_place.rangeBetween(half, half)) if half else None
    paired = state.withColumn("next", on)
    pairs = paired.where(F.col(before).isNotNull() & F.col("next").isNotNull()).groupBy(before, "next").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Sorted by range over all tasks, so the running number keeps the order of the pairs.
    ranked = pairs.repartitionByRange(before, "next").sortWithinPartitions(before, "next").select(before, "next", F.monotonically_increasing_id().alias(now))
    return cut_lineage(paired.join(ranked, [before, "next"], "left").drop("next"))


def _runs(min_words: int, levels: int):
    """Shortest runs of enough words from each line on and up to each line, named by depth and two ranks."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            ids = table.column("doc_id").fill_null(-(2**63)).to_numpy(), table.column("doc_hash").to_numpy()
            new = np.flatnonzero((np.diff(ids[0]) != 0) | (np.diff(ids[1]) != 0)) + 1
            # The last document may go on in the next batch.
            cut = int(new[-1]) if len(new) else 0
            held = table.slice(cut)
            if cut:
                yield from out(table.slice(0, cut))
        if held is not None and held.num_rows:
            yield from out(held)

    def out(table: pa.Table) -> Iterator[pa.RecordBatch]:
        doc, extra = table.column("doc_id").fill_null(-(2**63)).to_numpy(), table.column("doc_hash").to_numpy()
        place, line, words = (table.column(c).to_numpy() for c in ("place", "line_no", "words"))
        names = np.stack([table.column(f"rank{k}").fill_null(-1).to_numpy() for k in range(levels)])
        known = np.stack([table.column(f"rank{k}").is_valid().to_numpy() for k in range(levels)])
        n = len(place)
        border = np.ones(n, bool)
        border[1:] = (np.diff(doc) != 0) | (np.diff(extra) != 0) | (np.diff(place) != 1)
        stretch = np.cumsum(border)
        sums = np.concatenate([[0], np.cumsum(words)])
        at = np.arange(n)
        onward = np.searchsorted(sums, sums[:-1] + min_words, "left") - 1
        back = np.searchsorted(sums, sums[1:] - min_words, "right") - 1
        first, last = np.concatenate([at, back]), np.concatenate([onward, at])
        good = (first >= 0) & (last < n)
        first, last = first[good], last[good]
        good = stretch[first] == stretch[last]
        first, last = np.unique(np.stack([first[good], last[good]]), axis=1)
        depth = last - first + 1
        level = np.frexp(depth.astype(float))[1] - 1
        second = last + 1 - (1 << level)
        good = known[level, first] & known[level, second]
        first, last, depth, level, second = (x[good] for x in (first, last, depth, level, second))
        columns = [pa.array(depth), pa.array(names[level, first]), pa.array(names[level, second])]
        columns += [table.column(c).combine_chunks().take(pa.array(first)) for c in ("doc_id", "doc_hash", "line_no")]
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(line[last], pa.int32())], ["depth", "head", "tail", "doc_id", "doc_hash", "from_line", "to_line"])

    return runs


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines to delete, by document: those in a later copy of a run of lines with at least ``min_words`` words.

    ``docs`` has doc_id, doc_hash and text. The first copy is the one in the
    smallest doc_id, then the earliest line.
    """
    levels = max(1, min_words.bit_length())
    state = cut_lineage(_candidates(_lines(docs), min_words))
    for level in range(1, levels):
        state = _double(state, level)
    fields = "depth long, head long, tail long, doc_id long, doc_hash long, from_line int, to_line int"
    runs = cut_lineage(state.repartition(*DOC).sortWithinPartitions(*DOC, "place").mapInArrow(_runs(min_words, levels), fields))
    start = F.struct("doc_id", "doc_hash", "from_line")
    first = cut_lineage(runs.groupBy("depth", "head", "tail").agg(F.min(start).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    later = runs.join(first, ["depth", "head", "tail"]).where(~start.eqNullSafe(F.col("first")))
    spans = later.groupBy(*DOC).agg(F.collect_set(F.struct("from_line", "to_line")).alias("spans"))
    every = F.flatten(F.transform("spans", lambda s: F.sequence(s["from_line"], s["to_line"])))
    return spans.select(*DOC, F.array_sort(F.array_distinct(every)).alias("deleted_lines"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts less the lines with the given numbers; null where no text is given."""

    def cut(text: str | None, lines: np.ndarray | None) -> str | None:
        if text is None or lines is None:
            return None
        drop = set(lines.tolist())
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop)

    return pd.Series([cut(t, g) for t, g in zip(texts, gone)], dtype=object)


def delete_repeated_lines(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated runs of lines cut from ``text``, and the numbers of the ``deleted_lines``.

    Lines are compared without blanks at their ends; numbers start at 0, and
    ``deleted_lines`` is null where nothing was cut. Runs of fewer than
    ``min_words`` words stay wherever they occur. Null and empty texts stay as
    they are; a text that is a later copy as a whole becomes empty. Rows that
    repeat both identifier and text count as one document and lose the same
    lines. An own column named deleted_lines is replaced.
    """
    key = F.xxhash64(F.col(text))
    gone = repeated_lines(docs.select(F.col(doc_id).cast("long").alias("doc_id"), key.alias("doc_hash"), F.col(text).alias("text")), min_words)
    gone = gone.select(F.col("doc_id").alias("_gone_id"), F.col("doc_hash").alias("_gone_hash"), F.col("deleted_lines").alias("_gone"))
    same = F.col(doc_id).cast("long").eqNullSafe(F.col("_gone_id")) & (key == F.col("_gone_hash"))
    joined = docs.drop("deleted_lines").join(gone, same, "left")
    # Only texts that lose lines go through Python.
    cut = _without(F.when(F.col("_gone").isNotNull(), F.col(text)), F.col("_gone"))
    return joined.withColumn(text, F.coalesce(cut, F.col(text))).withColumnRenamed("_gone", "deleted_lines").drop("_gone_id", "_gone_hash")
