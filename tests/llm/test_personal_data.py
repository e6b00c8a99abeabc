"""Spans of personal data against a plain pattern search; all data here is made up for the test."""

import random
import re

from pyspark.sql import functions as F

from matchday.llm.personal_data import find_personal_data, mask_personal_data

PARTS = [
    "a.b@c.de", "x@y", "a@b.c.d@e.f", "@", "1.2.3.4", "300.1.1.1", "10.20.30.40.50", "4111 1111 1111 1111", "4111-1111-1111-1112",
    "+49 (30) 123-4567", "+1 2", "++4930123456 7", "é𝒳", "word", "12", "-", ".", "card 5500000000000004", "mail", "\n",
]


def luhn(digits):
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def digits(found):
    return re.sub("[^0-9]", "", found)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(p) <= 255 for p in found.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 12 <= len(digits(found)) <= 19 and luhn(digits(found))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15),
}


def test_spans_equal_a_plain_search(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(PARTS) + rng.choice(["", " ", " "]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts.append(" ".join(rng.choice(PARTS) for _ in range(20_000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in find_personal_data(docs).collect():
        for kind, (pattern, test) in PLAIN.items():
            plain = [m.span() for m in re.finditer(pattern, row.text) if test(m[0])]
            assert [(s.start, s.end) for s in row.spans if s.kind == kind] == plain, (kind, row.text[:200])


def test_masks_equal_replacing_one_by_one(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) + " " * rng.choice([0, 1, 1, 3000]) for _ in range(40)) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, [i]) for i, t in enumerate(texts)], "doc_id int, text string, own_spans array<int>")
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    for row in mask_personal_data(docs.withColumn("spans", F.lit(7))).collect():
        parts, at = [], 0
        for s in found[row.doc_id]:
            if s.start >= at:
                parts += [texts[row.doc_id][at : s.start], f"<{s.kind}>"]
            at = max(at, s.end)
        assert row.text == "".join(parts) + texts[row.doc_id][at:]
        assert row.own_spans == [row.doc_id] and row.spans == 7
