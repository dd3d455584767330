import math
import re
from collections import Counter

import pytest

from recruitlens.operators import audience as au
from recruitlens.operators import reasons as rs
from recruitlens.plans import reasons
from recruitlens.operators import sites as st


def test_full_versus_search_matching(spark):
    df = spark.createDataFrame([("No show", "Other"), ("was a no show", "Other"), ("no show\n", "Other"),
                                ("no show", "Site Capacity")], "status_note string, reason_code string")
    rules = [("No Show", r"no\s+show")]
    full = [r.reason for r in rs.classify_reasons(df, rules, match="full").collect()]
    search = [r.reason for r in rs.classify_reasons(df, rules, match="search").collect()]
    assert full == ["No Show", "Other", "Other", "Site Capacity"]
    assert search == ["No Show", "No Show", "No Show", "Site Capacity"]


def test_rule_table_overrides_every_code(spark):
    df = spark.createDataFrame([("hung up twice", "Site Capacity"), ("nothing", "Other"), ("nothing", "Site Capacity")],
                               "status_note string, reason_code string")
    got = [r.reason for r in rs.classify_by_rule_table(df, list(rs.DEFAULT_NOTE_RULES)).collect()]
    assert got == ["No Longer Interested", "Other", "Site Capacity"]


def test_search_form_keeps_meaning():
    for _, p in rs.DEFAULT_NOTE_RULES:
        for text in ["i am not interested now", "travel is hard", "exclusion #12 applies", "no show", "x"]:
            assert bool(re.search(p, text)) == bool(re.search(rs.search_form(p), text))


def test_key_phrases_match_brute_force(spark):
    notes = ["Not interested at all", "not interested", "travel far, travel long", "ok", "a b"]
    docs = spark.createDataFrame(list(enumerate(notes)), "doc_id long, text string")
    got = [(r.term, round(r.score, 9)) for r in rs.key_phrases(docs, "doc_id", "text", k=50).collect()]
    per_doc = []
    for n in notes:
        toks = re.findall(r"[a-z0-9]{2,}", n.lower())
        per_doc.append(Counter(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]))
    df = Counter(t for c in per_doc for t in c)
    idf = {t: math.log((1 + len(notes)) / (1 + d)) + 1 for t, d in df.items()}
    score = Counter()
    for c in per_doc:
        w = {t: tf * idf[t] for t, tf in c.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            score[t] += v / norm
    want = sorted(((t, round(s, 9)) for t, s in score.items()), key=lambda x: (-x[1], x[0]))
    assert got == want


def test_reply_lines_are_labels_skipped_or_malformed(spark):
    # Made-up model replies for the test.
    text = ("Here are the categories:\r\n REASON | Category |ID \r\n\r\nfar away| Travel |0010\r\n|No Show|11\n"
            "a|b|c|12\nx||13\nx|y|-4\nx|y|+4\nx|y|99999999999999999999\nx|y|\n  \t\nlast|Cut|9")
    replies = spark.createDataFrame([(2, text), (1, "late|Other|11\nagain|Other|11"), (3, "")], "response_id long, text string")
    lines = rs.reply_lines(replies)
    kinds = {(r.response_id, r.line): r.kind for r in lines.collect()}
    assert [kinds[2, i] for i in range(1, 14)] == ["malformed", "skipped", "skipped", "label", "label", "malformed", "malformed",
                                                   "malformed", "malformed", "malformed", "malformed", "skipped", "label"]
    assert kinds[3, 1] == "skipped"
    got = {r.row_id: (r.reason, r.category, r.response_id, r.line) for r in rs.first_labels(lines).collect()}
    assert got == {10: ("far away", "Travel", 2, 4), 11: ("late", "Other", 1, 1), 9: ("last", "Cut", 2, 13)}
    notes = spark.createDataFrame([(10,), (11,), (12,)], "enrolment_id long")
    found = rs.attach_labels(notes, rs.first_labels(lines), "enrolment_id").collect()
    assert {r.enrolment_id: r.category for r in found} == {10: "Travel", 11: "Other", 12: None}


def test_malformed_lines_are_written_with_reply_and_line(spark, small, scratch):
    labels, quarantine = f"{scratch}/labels", f"{scratch}/malformed"
    reasons.land_label_responses(spark, small, labels, quarantine)
    lines = rs.reply_lines(spark.read.parquet(f"{small}/label_responses.parquet"))
    bad = spark.read.parquet(quarantine)
    assert bad.columns == ["response_id", "line", "raw"]
    assert bad.count() == lines.where("kind = 'malformed'").count() > 0
    assert spark.read.parquet(labels).count() == lines.where("kind = 'label'").select("row_id").distinct().count()


def test_affinity_shares_and_dropped_zero(spark):
    people = spark.createDataFrame([("Y", "Y", None, "Y", "F", 1980, 1), ("Y", None, None, None, "F", 1990, 7),
                                    ("Y", None, None, None, None, None, 1)],
                                   "cohort_x string, hobby_a string, hobby_c string, hobby_b string, gender string, "
                                   "birth_year int, birth_month int")
    rows = au.profile_rows(people.where(au.is_flag("cohort_x")), "cohort_x", "2020-07-01").collect()
    got = {(r.section, r.label): r.value for r in rows}
    assert got[("affinity:hobby", "a")] == 0.5 and got[("affinity:hobby", "b")] == 0.5
    assert ("affinity:hobby", "c") not in got
    assert got[("size", "x")] == 3.0 and got[("gender_count", None)] == 1.0
    assert abs(got[("headline", "mean_age")] - (40.5 + 30.0) / 2) < 1e-12


def test_rate_index_bands(spark):
    people = spark.createDataFrame([(10, "Y"), (10, "N"), (25, "Y"), (101, "N")], "age int, responded string")
    got = {r.label: r.value for r in au.rate_index(au.response_counts(people)).collect()}
    assert got == {"0-18": 1.0, "19-30": 2.0, "31-45": None, "46-60": None, "60+": None}


def test_fill_coordinates_and_tiers(spark):
    sites = spark.createDataFrame(
        [(1, "Leeds", "UK", 53.0, -1.0, "High", "high"), (2, "Leeds", "GB", 55.0, -3.0, "low", "High"),
         (3, "Leeds", "GB", None, None, "Low", "Low"), (4, "York", "GB", None, 1.0, None, "Low"),
         (5, None, "GB", None, None, "High", "Low")],
        "site_id long, city string, country_code string, latitude double, longitude double, "
        "potential_tier string, enrolling_tier string")
    filled = {r.site_id: (r.latitude, r.longitude, r.c) for r in
              st.fill_coordinates(sites).withColumn("c", st.tier_colour()).collect()}
    assert filled[3] == (54.0, -2.0, "red") and filled[4] == (None, None, "blue")
    assert filled[1][2] == "green" and filled[2][2] == "orange" and filled[5] == (None, None, "lightgreen")


def test_merge_geocodes_prefers_resolved_then_existing(spark):
    existing = spark.createDataFrame([("a", None, None, 1), ("b", 1.0, 2.0, 2)],
                                     "full_address string, latitude double, longitude double, site_id long")
    new = spark.createDataFrame([("a", 5.0, 6.0, 3), ("b", 9.0, 9.0, 1), (None, 1.0, 1.0, 0)],
                                "full_address string, latitude double, longitude double, site_id long")
    got = {r.full_address: (r.latitude, r.source) for r in st.merge_geocodes(existing, new).collect()}
    assert got == {"a": (5.0, "new"), "b": (1.0, "existing")}


def test_audience_drivers_fixed_rows_and_importances(spark, small):
    from oracle import duck
    from recruitlens.plans import audience
    rows = audience.audience_drivers(spark, small).collect()
    by = {}
    for r in rows:
        by.setdefault(r.section, {})[r.label] = r.value
    con = duck(small)
    bands = con.execute("""
        WITH p AS (SELECT CASE WHEN responded = 'Y' THEN 1 ELSE 0 END AS y,
                          CASE WHEN age > 0 AND age <= 18 THEN '0-18' WHEN age > 18 AND age <= 30 THEN '19-30'
                               WHEN age > 30 AND age <= 45 THEN '31-45' WHEN age > 45 AND age <= 60 THEN '46-60'
                               WHEN age > 60 AND age <= 100 THEN '60+' END AS band FROM people)
        SELECT b.band, avg(p.y) / (SELECT avg(y) FROM p)
        FROM (VALUES ('0-18'), ('19-30'), ('31-45'), ('46-60'), ('60+')) b(band) LEFT JOIN p USING (band)
        GROUP BY b.band""").fetchall()
    assert set(by["age_index"]) == {b for b, _ in bands}
    for band, value in bands:
        got = by["age_index"][band]
        assert (got is None and value is None) or abs(got - value) < 1e-9
    n, ones, cols = con.execute(
        "SELECT count(*), count(*) FILTER (WHERE responded = 'Y'), "
        "(SELECT count(*) FROM (DESCRIBE people)) - 2 FROM people").fetchall()[0]
    assert by["class"] == {"0": pytest.approx((n - ones) / n), "1": pytest.approx(ones / n),
                           "rows": float(n), "features": float(cols)}
    imp = sorted(by["importance"].items(), key=lambda kv: -kv[1])
    assert len(imp) == cols and all(v >= 0 for _, v in imp)
    assert sum(v for _, v in imp) == pytest.approx(1.0)
    assert imp[0][0] == "treatment_diabetes"
    assert "diet_low_sugar" in [k for k, _ in imp[:5]]
