import hashlib
import re

from grovewatch.llm.personal_data import KINDS, personal_data_digest

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def fits(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def base_spans(text):
    found = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text or "") if fits(kind, m.group())]
    return [f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found)]


# All addresses and numbers are made up for the test.
TEXTS = [
    None, "", "no data", "mail a.b+c@mail.example.com, then x@y and x@y.z.", "a@b.c_x@d.e a@b@c.d é🙂 q@é.com me@x-1.org.", "1.2.3.4.5.6.7.8 256.1.1.1 010.000.0000255.1 1.2.3 999999999999.1.1.1",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111", "+1 (212) 555-0100 4111111111111111", "call +49 30 1234567. or +1-2 +12345678901234567", "0" * 16 + " " + "9" * 5000, "x" * 60000 + "@", "a." * 20000 + "@b.c" + ".d" * 20000,
    "write to jane [at] example [dot] com or (030) 1234 5678", "tel 030 123 45678, ip 2001:0db8:0000:0000:0000:ff00:0042:8329", "1-" * 9000 + "1", "+1" + "(" * 9000,
]


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kind string, row int")
    got = personal_data_digest(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows)
    texts = dict(rows)
    for r in got:
        want = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (r, want[:9])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in KINDS]
        assert set(want) <= set(r.spans.split(",")) | {""}
    return got


def test_base_spans_match_plain_regular_expressions(spark):
    check(spark, [*enumerate(TEXTS), (3, TEXTS[3]), (3, TEXTS[3])])


def test_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    check(spark, [(r.doc_id, r.text) for r in docs.collect()])
    assert personal_data_digest(docs.limit(0)).count() == 0


def test_written_out_addresses_are_added(spark):
    rows = [(i, f"reach me: user{i}@mail.example.com or tel: +1 (212) 555-01{i:02d}") for i in range(60)]
    rows += [(100, "mail to jane.doe [at] example [dot] com today"), (101, "order 123456789012345 shipped")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data_digest(docs).collect()}
    assert got[100] == "email:8:39" and got[101] == ""
