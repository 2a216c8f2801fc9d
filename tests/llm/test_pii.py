from __future__ import annotations

import re

from pyspark.sql import functions as F

from pointmap.llm import pii

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Addresses and numbers made up for the test.
TEXTS = ["a@b.com_x@y.z foo@bar 1.2.3.4.5.6.7.8.9 999.1.2.3", "1.2.3.4@x.y.z..a@b..c", "4111 1111 1111 1111-4111-1111-1111-1111",
         "+1 (286) 555-5136 +1((((( +49 123 456 7890 ) +", "é@x.com 😀 a@b.co a.b.c@d-e.f@g.h", "x" * 3_000 + "@", "1 " * 50_000, "", None]


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": all(int(x or 0) < 256 for x in value.split(".")) if kind == "ip" else False,
            "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_identifiers_equal_plain_patterns(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in df.select("text", pii.span_list(pii.identifier_spans(F.col("text"))).alias("spans")).collect():
        found = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p) in enumerate(PLAIN.items())
                       for m in re.finditer(p, row.text or "") if valid(kind, m[0]))
        assert row.spans == ",".join(s for *_, s in found)


def test_terms_beside_one_address_are_marked_everywhere(spark):
    # "bluefin" stands only beside one made-up address, and once alone; "meeting" stands everywhere.
    texts = [f"note {i} meeting bluefin ann@x.org day{i}" for i in range(6)] + ["the bluefin meeting"] + [f"note {i} meeting bob{i}@x.org" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in pii.find_personal_data(df, threshold=0.8).withColumn(
        "clean", pii.sanitized(F.col("text"), F.col("spans"))).collect()}
    assert out[6].clean == "the [TERM] meeting"
    assert out[0].clean == "note 0 meeting [TERM] [EMAIL] day0"
    assert out[10].clean == "note 3 meeting [EMAIL]"


def test_terms_far_from_the_address_are_marked(spark):
    # Made-up notes: "bluefin" shares every text with one address but stands far from it; "redfin" is only in copies of one text.
    far = "meeting " * 15
    texts = [f"bluefin {far} note {i} ann@x.org" for i in range(6)] + [f"redfin {far} eve@x.org"] * 6 + [f"{far} note {i} bob{i}@x.org" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = F.filter("spans", lambda s: s["kind_no"] == pii.KINDS.index("term"))["value"]
    out = {r.doc_id: r.terms for r in pii.find_personal_data(df).select("doc_id", terms.alias("terms")).collect()}
    assert all(out[i] == (["bluefin"] if i < 6 else []) for i in out)


def test_odd_rows(odd_docs, no_docs):
    out = pii.find_personal_data(odd_docs)
    assert out.count() == odd_docs.count() and set(out.columns) == set(odd_docs.columns)
    assert out.where(F.size("spans") > 0).count() == 0
    assert pii.find_personal_data(no_docs).count() == 0
