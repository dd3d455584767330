import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from recruitlens.operators import ads as ad
from recruitlens.operators import traffic as tr
from recruitlens.operators.ranking import global_rank
from recruitlens.sources.payloads import flatten_ads, flatten_web_report

T0 = dt.datetime(2024, 1, 1)


def _page(ads):
    return json.dumps({"data": ads, "paging": {}})


def test_flatten_ads_first_insight_text_numbers_and_bad_pages(spark):
    pages = [
        (1, T0, _page([
            {"id": "7", "creative": {"title": "T", "body": "B\\né", "call_to_action_type": "APPLY"},
             "insights": {"data": [{"reach": "12.0", "impressions": "n/a", "clicks": 3}, {"reach": "1"}]}},
            {"id": "8", "creative": {}, "insights": {"data": []}},
            {"id": "9"},
        ])),
        (2, T0, '{"data": [{"id": "10", "creative": {"title": "cut'),
    ]
    df = spark.createDataFrame(pages, "page_id long, fetched_at timestamp_ntz, payload string")
    flat, bad = flatten_ads(df)
    rows = sorted(flat.collect(), key=lambda r: r.position)
    assert [(r.ad_id, r.position) for r in rows] == [("7", 0), ("8", 1), ("9", 2)]
    assert (rows[0].reach, rows[0].impressions, rows[0].clicks) == (12, None, 3)
    assert rows[0].call_to_action == "APPLY" and rows[0].body == "B\\né"
    assert rows[1].title is None and rows[1].reach is None and rows[2].reach is None
    assert [r.page_id for r in bad.collect()] == [2]


def test_dedupe_creatives_sums_and_first_present(spark):
    ads = spark.createDataFrame(
        [("2", "Same", "Text", None, "LEARN", "10"), ("1", "Same", "Text", "img1", None, "5"),
         ("3", "same", "Text", "img3", "GO", "1"), ("4", None, None, None, None, None),
         ("5", None, None, "img5", None, "2")],
        "ad_id string, title string, body string, image_url string, call_to_action string, clicks string")
    ads = ads.withColumn("clicks", F.col("clicks").cast("long")).withColumn("reach", F.lit(None).cast("long")) \
             .withColumn("impressions", F.lit(1).cast("long"))
    got = {r.ad_id: r for r in ad.dedupe_creatives(ads).collect()}
    assert got["1"].ad_ids == ["1", "2"] and got["2"].clicks == 15 and got["1"].clicks == 15
    assert got["1"].image_url == "img1" and got["1"].call_to_action == "LEARN"
    assert got["3"].ad_ids == ["3"] and got["4"].ad_ids == ["4", "5"] and got["4"].image_url == "img5"
    assert got["1"].reach is None and got["1"].impressions == 2


def test_global_rank_matches_brute_force(spark):
    rows = [(str(i), float((i * 37) % 11)) for i in range(300)] + [("x", None)]
    df = spark.createDataFrame(rows, "ad_id string, impressions double")
    got = {r.ad_id: r.rank for r in global_rank(df, [F.col("impressions").desc_nulls_last(),
                                                    F.col("ad_id").asc()]).collect()}
    pdf = pd.DataFrame(rows, columns=["ad_id", "impressions"])
    pdf["_null"] = pdf.impressions.isna()
    pdf = pdf.sort_values(["_null", "impressions", "ad_id"], ascending=[True, False, True]).reset_index(drop=True)
    want = {a: i + 1 for i, a in enumerate(pdf.ad_id)}
    assert got == want


def test_global_rank_spreads_equal_values(spark):
    rows = spark.range(20_000).select(F.concat(F.lit("ad"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("ad_id"),
                                      F.when(F.col("id") < 19_000, 0).otherwise(F.col("id")).alias("impressions"))
    order = [F.col("impressions").desc(), F.col("ad_id").asc()]
    merge = "spark.sql.adaptive.coalescePartitions.enabled"  # Spark would merge ranges as small as these
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        ranked = global_rank(rows.repartition(5), order)
    finally:
        spark.conf.set(merge, before)
    assert ranked.where(F.col("impressions") == 0).select(F.spark_partition_id()).distinct().count() > 4
    want = [r.ad_id for r in rows.orderBy(*order).collect()]
    assert [(r.rank, r.ad_id) for r in ranked.orderBy("rank").collect()] == list(enumerate(want, 1))


def test_source_medium_rules_in_order(spark):
    df = spark.createDataFrame(
        [(" FB ", "Paid Social"), ("google", "cpc"), ("Google", "email"), (None, "cpc"), ("(direct)", None),
         ("instagram", "CPC"), ("bing", None)], "source string, medium string")
    got = [(r.source, r.medium) for r in tr.rewrite_source_medium(df).collect()]
    assert got == [("facebook", "paid_social"), ("google", "cpc"), ("google", "organic"), ("direct", "none"),
                   ("direct", "none"), ("facebook", "cpc"), ("bing", None)]


def test_traffic_counts_match_brute_force(spark, small):
    events = spark.read.parquet(f"{small}/web_events.parquet").withColumn("date", F.to_date("ts"))
    got = {tuple(r[:6]): tuple(r[6:]) for r in tr.traffic_counts(events).collect()}
    pdf = events.toPandas()
    dims = ["property_id", "date", "country", "city", "source", "medium"]
    want = {}
    for key, g in pdf.groupby(dims, dropna=False):
        key = tuple(None if (isinstance(k, float) and pd.isna(k)) else k for k in key)
        want[key] = (g.session_id.nunique(), g.user_id.nunique(), g[g.engaged].user_id.nunique())
    assert got == want


def test_sessionize_gap_and_repeats(spark):
    rows = [(1, "u", "p", T0, True, "s1", "m1"), (1, "u", "p", T0, True, "s1", "m1"),
            (2, "u", "p", T0 + dt.timedelta(minutes=30), False, "s2", "m2"),
            (3, "u", "p", T0 + dt.timedelta(minutes=61), False, "s3", "m3"),
            (4, "v", "p", T0, False, None, None)]
    df = spark.createDataFrame(rows, "event_id long, user_id string, property_id string, ts timestamp_ntz, "
                                     "engaged boolean, source string, medium string")
    got = sorted((r.user_id, r.session_start, r.events, r.engaged, r.source) for r in tr.sessionize(df).collect())
    assert got == [("u", T0, 2, True, "s1"), ("u", T0 + dt.timedelta(minutes=61), 1, False, "s3"),
                   ("v", T0, 1, False, None)]


def test_flatten_web_report_positions(spark):
    page = json.dumps({"rows": [
        {"dimension_values": [{"value": "20240105"}, {"value": "US"}, {"value": "Austin"}, {"value": "google"},
                              {"value": "cpc"}], "metric_values": [{"value": "3"}, {"value": "2"}]},
        {"dimension_values": [{"value": "2024-01-05"}], "metric_values": []}]})
    df = spark.createDataFrame([("p1", page), ("p2", page[:-3])], "property_id string, payload string")
    rows, bad = flatten_web_report(df)
    got = sorted(rows.collect(), key=lambda r: r.date is None)
    assert got[0].date == dt.date(2024, 1, 5) and got[0].sessions == 3 and got[0].active_users is None
    assert got[1].date is None and got[1].country is None
    assert [r.property_id for r in bad.collect()] == ["p2"]


def test_sessionize_across_chunks_matches_brute_force(spark):
    import random
    random.seed(11)
    base = dt.datetime(2024, 1, 1)
    rows, event_id = [], 0
    for user in ("u1", "u2", "u3"):
        t = 0.0
        for _ in range(120):
            t += random.choice([5, 20, 45, 80, 95, 200, 400])
            event_id += 1
            row = (event_id, user, "p1", base + dt.timedelta(seconds=t), random.random() < 0.3,
                   random.choice(["google", None, "fb"]), random.choice(["cpc", None]))
            rows.append(row)
            if random.random() < 0.1:
                rows.append(row)
    df = spark.createDataFrame(rows, "event_id long, user_id string, property_id string, ts timestamp_ntz, "
                                     "engaged boolean, source string, medium string")
    got = sorted(tuple(r) for r in tr.sessionize(df, gap_seconds=90, chunk_seconds=60).collect())
    want = []
    for user in ("u1", "u2", "u3"):
        events = sorted({r for r in rows if r[1] == user}, key=lambda r: (r[3], r[0]))
        session = [events[0]]
        for prev, cur in zip(events, events[1:]):
            if (cur[3] - prev[3]).total_seconds() > 90:
                want.append(session)
                session = []
            session.append(cur)
        want.append(session)
    want = sorted((s[0][1], s[0][2], s[0][3], s[-1][3], len(s), any(e[4] for e in s), s[0][5], s[0][6])
                  for s in want)
    assert got == want


def test_rank_within_matches_row_number(spark):
    from pyspark.sql import Window
    from recruitlens.operators.ranking import rank_within
    import random
    random.seed(5)
    # One hot group, a NULL group, NULL values and NULL tie keys.
    rows = [(random.choice(["hot"] * 6 + ["a", "b", None]), random.choice([1, 2, 3, 3, 9, None]),
             random.choice([None] + list(range(500))), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v int, t int, i int")
    got = {r.i: r.rank for r in rank_within(df, "g", "v", "t").collect()}
    window = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("t").asc_nulls_first(), F.col("i"))
    ranks = {r.i: r.rn for r in df.withColumn("rn", F.row_number().over(window)).collect()}
    # Ties in (v, t) may be numbered in either order; the multiset of ranks per (g, v, t) must agree.
    key = {r[3]: (r[0], r[1], r[2]) for r in rows}
    by_key_got, by_key_want = {}, {}
    for i, rank in got.items():
        by_key_got.setdefault(key[i], []).append(rank)
    for i, rank in ranks.items():
        by_key_want.setdefault(key[i], []).append(rank)
    assert {k: sorted(v) for k, v in by_key_got.items()} == {k: sorted(v) for k, v in by_key_want.items()}


def test_traffic_counts_read_events_once(spark, tiny):
    from recruitlens.plans.traffic import traffic_extract
    plan = traffic_extract(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
