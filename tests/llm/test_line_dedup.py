import random

from grovewatch.llm.line_dedup import delete_repeated_lines


def brute_force(docs, least):
    """Deleted lines by comparing every run of lines with every earlier place."""
    lines = [(d, i, x.strip(" ")) for d, t in sorted(docs) for i, x in enumerate((t or "").split("\n")) if x.strip(" ")]
    words = [x.count(" ") + 1 for _, _, x in lines]
    gone = {d: set() for d, _ in docs}
    for a in range(len(lines)):
        for b in range(a):
            n = 0
            while a + n < len(lines) and lines[a + n][0] == lines[a][0] and lines[b + n][0] == lines[b][0] and lines[a + n][2] == lines[b + n][2]:
                n += 1
            if sum(words[a : a + n]) >= least:
                gone[lines[a][0]].update(range(lines[a][1], lines[a + n - 1][1] + 1))
    return gone


def check(spark, rows, least):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, place string")
    got = {r.doc_id: r for r in delete_repeated_lines(docs, least).collect()}
    want = brute_force(rows, least)
    for doc, text in rows:
        assert set(got[doc].deleted_lines or []) == want[doc], doc
        assert got[doc].text == (None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in want[doc]))


def test_random_line_sequences_match_brute_force(spark):
    draw = random.Random(3)
    pool = ["a", "b b", "c c c", "d", "", "e e", " a "]
    rows = [(i, "\n".join(draw.choice(pool[: 3 + i % 5]) for _ in range(draw.randrange(12)))) for i in range(40)]
    check(spark, rows, 6)


def test_runs_with_short_middles_self_repeats_and_odd_rows(spark):
    long = " ".join(["word"] * 30)
    rows = [(1, f"{long}\nx\n{long} end\nunique one"), (2, f"before\n{long}\nx\n{long} end"), (3, "again\n" * 70), (4, None), (5, ""), (6, f"{long}\nx"), (7, "\n\n")]
    check(spark, rows, 50)


def test_repeated_rows_lose_the_same_lines(spark):
    text = " ".join(["w"] * 60)
    docs = spark.createDataFrame([(1, text), (2, text), (2, text), (None, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text == "") for r in delete_repeated_lines(docs).collect())
    # Missing identifiers come first, so theirs is the copy that stays.
    assert got == [("1", True), ("2", True), ("2", True), ("None", False)]
    assert delete_repeated_lines(docs.limit(0)).count() == 0
