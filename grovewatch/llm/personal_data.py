"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Spans of a strict pattern that pass its checks are always reported. Looser
patterns propose more spans. Labelers vote on every span: the pattern's own
check, a gazetteer of known prefixes and endings, the words before it, its
borders and its digits. Expectation-maximisation estimates from agreement alone
how far each labeler can be trusted, and the resulting probabilities train the
classifier that decides about the looser spans. All of it is DataFrame
expressions and aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grovewatch.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")

# A match may begin where the last one ended or where no character of its first
# class stands before it: the same matches as without this condition, but a long
# run of such characters is read once and not once for each of them.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Written-out e-mail addresses, IPv6 addresses, cards parted by dots or bars, phone numbers without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9./_])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    "phone": r"(?<![0-9+./-])(?:\(0[0-9]{2,4}\)|0[0-9]{2,4})[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])",
}

#: Gazetteers: generic and large national domains, card issuers' first digits, country calling codes.
DOMAINS = r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|us|at|ch|be|pl|pt|mx|ar|br|ca|au|jp|cn|in)$"
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35|36|38|62)"
CALLING = r"^(1|7|2[07]|3[0-4]|3[69]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|21|22|23|24|25|26|29|35|37|38|42|50|59|67|68|69|80|85|87|88|96|97|99)"
HINTS = r"(?i)(mail|contact|write to|phone|tel|call|fax|mobile|card|visa|host|server|address|ip)\W{0,3}$"
CONTRARY = r"(?i)(version|release|section|isbn|issn|invoice|order|part|serial|no\.|nr\.)\W{0,3}$"
LABELERS = ("check", "gazetteer", "context", "border", "digits")


def _found(text: Column, kind: str, loose: bool) -> Column:
    """Matches with the length and end of the text since the match before."""
    pattern = (LOOSE if loose else STRICT)[kind]
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    items = F.transform(
        parts,
        lambda x: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), F.lit(loose).alias("loose"), F.length(x["gap"]).alias("gap"), F.right(x["gap"], F.lit(24)).alias("before"), x["value"].alias("value")
        ),
    )
    numbered = F.transform(F.filter(items, lambda x: x["value"].isNotNull()), lambda x, i: x.withField("nth", i))
    sign = F.contains(text, F.lit("[at]" if loose else "@")) | F.contains(text, F.lit("(at)")) if kind == "email" else F.contains(text, F.lit({"ip": ":" if loose else ".", "phone": "0" if loose else "+"}.get(kind, ""))) & text.rlike("[0-9]")
    return F.when(sign, numbered)


def _checked(kind: Column, loose: Column, value: Column, digits: Column) -> Column:
    """Whether a match passes its kind's own check."""
    parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    small = F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(F.left(p, F.lit(4)).try_cast("int"), F.lit(0)) <= 255))
    n = F.length(digits)
    # Luhn: from the right every second digit counts double, less 9 above 9.
    places = F.sequence(F.lit(0), F.least(n, F.lit(19)) - 1)
    double = F.aggregate(
        F.when(n.between(12, 19), places),
        F.lit(0),
        lambda total, i: total + F.when(i % 2 == 0, F.substring(digits, n - i, F.lit(1)).cast("int")).otherwise(
            F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(digits, n - i, F.lit(1)).cast("int") + 1)
        ),
    )
    card = F.coalesce(n.between(12, 19) & (double % 10 == 0), F.lit(False))
    return F.when(kind == 0, True).when(kind == 1, loose | small).when(kind == 2, card).otherwise(n.between(9, 15))


def candidate_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every match of every pattern with its position; documents without one keep a row with a null kind."""
    body = F.coalesce(F.col("text"), F.lit(""))
    lists = [F.coalesce(_found(body, kind, loose), F.array()) for loose in (False, True) for kind in KINDS]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*lists).alias("found"))
    spans = cut_lineage(rows.select("row", "doc_id", F.explode_outer("found").alias("x")).select("row", "doc_id", "x.*"))
    order = Window.partitionBy("row", "kind", "loose").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(order)
    return spans.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))


def _votes(spans: DataFrame) -> DataFrame:
    """The labelers' votes: 1 for personal data, -1 against, 0 for none."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    spans = spans.withColumn("digits", digits)
    kind, value, own = F.col("kind"), F.col("value"), F.col("digits")
    yes = lambda c: F.when(c, 1).otherwise(-1)
    spans = spans.withColumn("valid", _checked(kind, F.col("loose"), value, own))
    known = F.when(kind == 0, value.rlike(DOMAINS)).when(kind == 1, F.col("loose") | ~value.rlike(r"^(0|127|22[4-9]|2[3-5][0-9])\.")).when(kind == 2, own.rlike(ISSUERS)).otherwise(F.col("loose") | own.rlike(CALLING))
    varied = F.size(F.array_distinct(F.split(own, ""))) > 3
    return spans.withColumns(
        {
            "check": yes(F.col("valid")),
            "gazetteer": yes(known),
            "context": F.when(F.col("before").rlike(HINTS), 1).when(F.col("before").rlike(CONTRARY), -1).otherwise(0),
            "border": yes(~F.col("before").rlike(r"[\p{L}\p{N}_]$")),
            "digits": F.when(kind == 0, 0).otherwise(yes(varied)),
            "base": ~F.col("loose") & F.col("valid"),
        }
    )


def _log_odds(weights: dict[tuple[str, int], float], prior: float) -> Column:
    total = F.lit(prior)
    for name in LABELERS:
        total = total + F.when(F.col(name) == 1, weights[name, 1]).when(F.col(name) == -1, weights[name, -1]).otherwise(weights[name, 0])
    return total


def estimate_reliability(patterns: DataFrame, passes: int = 12) -> tuple[dict[tuple[str, int], float], float]:
    """Log-odds of each labeler's votes and of the prior, by expectation-maximisation over counts ``n`` of vote patterns."""
    weights = {(name, vote): float(vote) for name in LABELERS for vote in (-1, 0, 1)}
    prior = 0.0
    for _ in range(passes):
        chance = 1 / (1 + F.exp(-_log_odds(weights, prior)))
        scored = patterns.withColumn("yes", F.col("n") * chance).withColumn("no", F.col("n") * (1 - chance))
        sums = [F.sum(F.when(F.col(name) == vote, F.col(side)).otherwise(0.0)).alias(f"{name}{vote}{side}") for name, vote in weights for side in ("yes", "no")]
        got = scored.agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), *sums).first()
        yes, no = (got["yes"] or 0.0) + 3, (got["no"] or 0.0) + 3
        weights = {(name, vote): math.log(((got[f"{name}{vote}yes"] or 0.0) + 1) / yes) - math.log(((got[f"{name}{vote}no"] or 0.0) + 1) / no) for name, vote in weights}
        prior = math.log(yes / no)
    return weights, prior


def _features() -> list[Column]:
    """What the classifier sees of a span beside the votes: its kind with its form, its length and what stands before it."""
    kind = F.col("kind").cast("string")
    last = F.right("before", F.lit(1))
    place = F.when(last == "", "start").when(last.rlike(r"\s"), "blank").when(last.rlike(r"[\p{L}\p{N}]"), "word").otherwise("sign")
    return [
        F.concat_ws(":", F.lit("form"), kind, F.col("loose").cast("string"), F.col("valid").cast("string")),
        F.concat_ws(":", F.lit("length"), kind, F.least(F.length("value") / 4, F.lit(8)).cast("int").cast("string")),
        F.concat_ws(":", F.lit("place"), kind, place),
        F.concat_ws(":", F.lit("context"), F.col("context").cast("string")),
        F.concat_ws(":", F.lit("gazetteer"), kind, F.col("gazetteer").cast("string")),
    ]


def personal_spans(docs: DataFrame, threshold: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data: row, doc_id, kind, start, end (exclusive, in characters), value, base and probability.

    ``base`` marks spans of the strict patterns that pass their checks. Others
    are reported from ``threshold`` on, unless they overlap one before them or
    a base span. Every row of ``docs`` has a ``row`` number of its own, so
    repeated rows are kept apart; rows of a null kind stand for rejected matches
    and for texts without any. Null texts count as empty.
    """
    spans = cut_lineage(_votes(candidate_spans(docs, doc_id, text)))
    real = spans.where("kind is not null")
    # At most 3 votes to the power of 5 labelers.
    patterns = cut_lineage(real.groupBy(*LABELERS).agg(F.count(F.lit(1)).alias("n")))
    weights, prior = estimate_reliability(patterns)
    spans = spans.withColumn("label", 1 / (1 + F.exp(-_log_odds(weights, prior))))
    features = F.array(*_features())
    counts = spans.where("kind is not null").select("label", F.explode(features).alias("feature")).groupBy("feature")
    # The features are categories, fewer than 200 in all.
    learned = counts.agg(F.sum("label").alias("yes"), F.sum(1 - F.col("label")).alias("no")).collect()
    whole = real.agg(F.count(F.lit(1))).first()[0] or 1
    yes = sum(r["yes"] for r in learned if r["feature"].startswith("place"))
    pairs = [F.lit(x) for r in learned for x in (r["feature"], math.log((r["yes"] + 0.5) / (yes + 1)) - math.log((r["no"] + 0.5) / (whole - yes + 1)))]
    table = F.create_map(*pairs) if pairs else F.create_map(F.lit(""), F.lit(0.0))
    score = F.lit(math.log((yes + 1) / (whole - yes + 1)))
    for feature in _features():
        score = score + F.coalesce(F.element_at(table, feature), F.lit(0.0))
    spans = spans.withColumn("probability", 1 / (1 + F.exp(-score)))
    # Rejected matches lose their kind but stay, so that every row of the input remains.
    accepted = F.col("base") | (F.col("loose") & F.col("valid") & (F.col("probability") >= threshold))
    wanted = spans.select("row", "doc_id", "loose", "value", "base", "probability", *[F.when(accepted, F.col(c)).alias(c) for c in ("kind", "start", "end")])
    order = Window.partitionBy("row").orderBy("start", "kind", "loose")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("base"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    marked = wanted.withColumn("free", free)
    return marked.select(
        "row", "doc_id", F.when(F.col("base") | F.col("free"), F.col("kind")).alias("kind"), "start", "end", "value", "base", "probability"
    )


def personal_data_digest(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: numbers of base spans by kind, a hash of the base spans, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))
    spans = personal_spans(docs, doc_id=doc_id, text=text)
    item = F.struct("start", "kind", "end", "base")
    rows = spans.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), item))).alias("all"))
    as_text = lambda items: F.array_join(F.transform(items, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    base = F.filter("all", lambda s: s["base"])
    number = lambda k: F.size(F.filter("all", lambda s: s["base"] & (s["kind"] == k))).cast("long")
    return rows.select(
        "doc_id", *[number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)], F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("all")).alias("spans")
    )
