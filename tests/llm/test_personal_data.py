"""Personal data against plain patterns. All addresses and numbers here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from recruitlens.llm import personal_data as personal


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain(text):
    """Checked kinds by the patterns as stated."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
    found = [(m.start(), i, kind, m.end()) for i, (kind, pattern, good) in enumerate(kinds)
             for m in re.finditer(pattern, text) if good(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


PARTS = ["a.b", "@", "x-y", ".com", ".", "_", "1.2.3.4", "255", "0300", "4111 1111 1111 1111", "+49", " ", "(30)", "-",
         "1234567", "42", "é🎉", "\n", "tel ", "+", "5", "7"]


def test_checked_kinds(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(3_000)]
    texts += [None, "", "1" * 300_000, "a" * 300_000 + "@", "a.b@c.de " * 5_000, "1." * 20_000, "+1" + " " * 100_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0)],
                                 "doc_id long, text string, found int")
    found = personal.personal_data(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        spans = [(s.kind, s.start, s.end) for s in r.found if s.kind in personal.CHECKED]
        text = texts[r.doc_id] or ""
        assert spans == (plain(text) if len(text) < 100_000 else []), text[:300]
    assert personal.personal_data(docs.limit(0)).count() == 0


def test_likely_numbers(spark):
    """Numbers in the form and context of confirmed ones are chosen, others are left alone."""
    rng = random.Random(5)
    rows = []
    for i in range(1_500):
        number = f"{rng.randint(200, 999)}-{rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
        rows.append((i, f"please call phone +{number}" if i % 2 else f"order total {rng.randint(10 ** 7, 10 ** 8)} pieces"))
    rows.append((9_000, "order total 12345678 pieces"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.found] for r in personal.personal_data(docs).collect()}
    assert all(("phone" in found[i]) == bool(i % 2) for i in range(1_500)) and found[9_000] == []


def test_likely_spans(spark):
    """Disguised addresses and national phone numbers are found, amounts and dates are not."""
    wanted = {"jane.doe @ example.com": "address", "jane@example[dot]com": "address", "jane [at] example [dot] com": "address",
              "555-123-9876": "number", "030 7654321": "number"}
    others = ["order total 23456789 pieces", "on 2024-11-30 at noon", "pears @ 35.00 each", "meet me @ noon. then we go"]
    rng = random.Random(6)
    common = [f"call +{rng.randint(1, 99)} ({rng.randint(200, 999)}) {rng.randint(100, 999)}-{rng.randint(1000, 9999)} or "
              f"mail {rng.choice('abc')}o.{i}@mail{i % 9}.example.com from 10.0.{i % 200}.7" for i in range(600)]
    orders = [f"order total {rng.randint(10 ** 7, 10 ** 8)} pieces" for _ in range(300)]
    texts = [f"please call or write: {w} today" for w in wanted] + others
    for more in ([], common, common + orders):
        docs = spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string")
        found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.found]
                 for r in personal.personal_data(docs).where(f"doc_id < {len(texts)}").collect()}
        assert [found[i] for i in range(len(texts))] == [[(k, w)] for w, k in wanted.items()] + [[] for _ in others]


def test_trees_learn_from_all_labelled_spans(spark):
    texts = ["order total 12345678 pieces. " * 5_000] * 5 + ["call +49 30 1234567. " * 1_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = personal.found_spans(docs, "doc_id", "text").where("kind = 'number'").withColumn(
        "label", F.when(F.col("before").endswith("+"), 1.0).otherwise(0.0))
    looks = personal.known_looks(spans).where("part > 0")
    # Phone numbers count twice: with and without their country code.
    assert {r.label: r.n for r in looks.groupBy("label").agg(F.sum("n").alias("n")).collect()} == {0.0: 25_000, 1.0: 2_000}
    assert looks.count() < 20
