import random
import re

import pytest

from grovewatch.llm.license_scan import MENTIONS, Automaton, license_matches, license_summary

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def as_pattern(template: str) -> re.Pattern:
    """The template as an expression over words that each end with a blank."""
    out = ""
    for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        if token == "[":
            out += "(?:"
        elif token == "]":
            out += ")?"
        elif token[0] == "{":
            out += r"(?:\S+ ){0,%s}" % token[1:-1]
        else:
            out += re.escape(token) + " "
    return re.compile(out)


def brute(text: str, templates: dict[str, str]) -> set[tuple[str, int, int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = set()
    for label, template in templates.items():
        for start in range(len(words)):
            ends = [e for e in range(start + 1, len(words) + 1) if as_pattern(template).fullmatch("".join(w + " " for w in words[start:e]))]
            if ends:
                found.add((label, start, max(ends)))
    return found


def test_random_texts_match_regular_expressions(spark):
    draw = random.Random(8)
    templates = {"plain": "a b", "gap": "a {2} b c", "option": "c [b [a] a] b", "both": "b [{1} a] {3} c c", "last": "c c [a]"}
    texts = [" ".join(draw.choice(["a", "B", "c", "C.", "d"]) for _ in range(draw.randrange(25))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in license_matches(docs, templates).collect():
        assert {(m["label"], m["start"], m["end"]) for m in row["matches"]} == brute(texts[row["doc_id"]], templates)
        covered = {w for _, a, b in brute(texts[row["doc_id"]], templates) for w in range(a, b)}
        assert (row["n_covered"], row["n_words"]) == (len(covered), len(WORD.findall(texts[row["doc_id"]].lower())))


def test_summary_counts_names_of_licenses(spark):
    long = "word " * 60_000 + "Apache-License"
    rows = [
        (1, "Released under the MIT License. The mit\nlicense, MIT licenses"), (2, None), (3, ""), (4, "GNU General Public License, version 3."),
        (5, long), (1, "admit license mit İ license"), (None, "MIT mit license"), (7, "Licensed under CC BY-NC 4.0."),
    ]
    got = license_summary(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, labels string")).collect()
    assert [(r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in got] == [
        (1, 10, 2, 3, 6, "mit"), (2, 0, 0, None, None, ""), (3, 0, 0, None, None, ""), (4, 6, 1, 1, 1, "gpl"),
        (5, 60_002, 1, 60_000, 60_000, "apache"), (1, 5, 0, None, None, ""), (None, 3, 1, 1, 1, "mit"), (7, 7, 0, None, None, ""),
    ]
    assert [r["labels"] for r in got] == ["mit,mit-release", "", "", "gpl,gpl-3.0", "apache", "", "mit", "cc-by-nc-4.0"]
    assert all(0 <= r["score"] <= 1 for r in got) and got[3]["score"] == 1
    assert license_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("template", ["[a b", "a ] b", "[a]", "{3}"])
def test_templates_that_cannot_be_right(template):
    with pytest.raises(ValueError):
        Automaton((MENTIONS["mit"], template))
