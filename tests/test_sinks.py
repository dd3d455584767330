import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, rows_of_spark
from recruitlens import sinks
from recruitlens.plans import ads, costs, funnel, publish, referrals, sites, traffic
from recruitlens.session import checkpoint_root
from recruitlens.sources.tables import Tables


def test_funnel_table_partitioned_by_month_round_trip(spark, tiny, scratch):
    counts = funnel.referral_funnel(spark, tiny)
    path = os.path.join(scratch, "funnel")
    funnel.write_funnel_table(counts, path)
    months = sorted(p for p in os.listdir(path) if p.startswith("ref_month="))
    assert months and all(len(m) == len("ref_month=2024-01") for m in months)
    back = spark.read.parquet(path).drop("ref_month").select(*counts.columns)
    assert_same_rows(rows_of_spark(back), rows_of_spark(counts))


def test_site_feed_keeps_null_fields(spark, tiny, scratch):
    path = os.path.join(scratch, "feed")
    sites.publish_site_feed(spark, tiny, path)
    lines = [json.loads(x) for f in os.listdir(path) if f.endswith(".json")
             for x in open(os.path.join(path, f), encoding="utf-8")]
    assert lines and all(set(x) == set(sites.SITE_COLUMNS) for x in lines)
    assert all(x["latitude"] is not None for x in lines)


def test_landing_quarantines_with_reasons(spark, tiny, scratch):
    referrals.land_enrolments(spark, tiny, os.path.join(scratch, "clean"), os.path.join(scratch, "bad"))
    bad = spark.read.parquet(os.path.join(scratch, "bad"))
    assert bad.where(F.col("reject_reason").isNull()).count() == 0
    clean = spark.read.parquet(os.path.join(scratch, "clean"))
    assert clean.count() == clean.select("enrolment_id").distinct().count()
    ads.land_ad_payloads(spark, tiny, os.path.join(scratch, "ads"), os.path.join(scratch, "bad_pages"))
    bad_pages = {r.page_id for r in spark.read.parquet(os.path.join(scratch, "bad_pages")).collect()}
    pages = Tables(spark, tiny).ad_payloads.collect()
    want = set()
    for p in pages:
        try:
            json.loads(p.payload)
        except ValueError:
            want.add(p.page_id)
    assert bad_pages == want and want


def test_cost_tables_by_month(spark, tiny, scratch):
    from recruitlens.operators.costs import ingest_costs
    t = Tables(spark, tiny)
    clean, rejected = ingest_costs(t.costs, t.projects)
    costs.write_cost_tables(clean, rejected, os.path.join(scratch, "costs"), os.path.join(scratch, "rejected"))
    assert any(p.startswith("spend_month=") for p in os.listdir(os.path.join(scratch, "costs")))
    reasons = {r.reject_reason for r in spark.read.parquet(os.path.join(scratch, "rejected")).collect()}
    assert reasons <= {"null value", "unknown protocol"} and reasons


def test_snapshot_rerun_replaces_only_its_run(spark, scratch):
    root = os.path.join(scratch, "snap")
    r1, r2 = dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 2, 1, 6)
    sinks.publish_snapshot(spark.createDataFrame([(1,), (2,)], "x int"), root, r1)
    sinks.publish_snapshot(spark.createDataFrame([(3,)], "x int"), root, r2)
    sinks.publish_snapshot(spark.createDataFrame([(4,)], "x int"), root, r2)
    runs = {(r.run_ts, r.x) for r in sinks.read_snapshot_runs(spark, root).collect()}
    assert runs == {(r1, 1), (r1, 2), (r2, 4)}
    assert [r.x for r in sinks.read_snapshot(spark, root).collect()] == [4]


def test_a_run_of_several_tables_is_visible_as_a_whole_or_not_at_all(spark, scratch, monkeypatch):
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    one = spark.createDataFrame([(1, 'a "b"\nc'), (2, None)], "n long, s string")
    other = spark.createDataFrame([(dt.date(2024, 1, 1), 1.5)], "d date, x double")
    sinks.publish_tables({"one": one, "other": other}, scratch, first)
    write, calls = sinks.write_csv, []

    def stops_at_the_second(table, path):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        write(table, path)

    monkeypatch.setattr(sinks, "write_csv", stops_at_the_second)
    for run_ts in (first, second):
        calls.clear()
        with pytest.raises(RuntimeError):
            sinks.publish_tables({"one": one.limit(1), "other": other}, scratch, run_ts)
    assert sinks.published_runs(spark, scratch) == [(first, ["one", "other"])]
    assert_same_rows(rows_of_spark(sinks.read_published(spark, scratch, first, "one")), rows_of_spark(one))
    monkeypatch.setattr(sinks, "write_csv", write)
    sinks.publish_tables({"one": one, "other": other}, scratch, second)
    sinks.publish_tables({"one": one.limit(1), "other": other}, scratch, first)
    assert [r for r, _ in sinks.published_runs(spark, scratch)] == [first, second]
    assert sinks.read_published(spark, scratch, first, "one").count() == 1
    assert sinks.read_published(spark, scratch, second, "one").count() == 2
    with pytest.raises(ValueError):
        sinks.read_published(spark, scratch, second, "third")


def test_report_set_counts_what_had_landed_by_each_run(spark, tiny):
    rows = {(r.run_ts, r.dataset): r for r in publish.publish_report_set(spark, tiny).collect()}
    assert len(rows) == 9 and {t for (t, _), r in rows.items() if r.latest} == {dt.datetime(2025, 1, 1)}
    late = dt.datetime(2025, 1, 1)
    enrolments = Tables(spark, tiny).enrolments.where(F.col("loaded_at") <= F.lit(late).cast("timestamp_ntz"))
    t = Tables(spark, tiny)
    want = funnel.fn.funnel_counts(funnel.fn.referral_rows(enrolments, t.status_log, t.trial_records, t.sites, t.campaigns),
                                   funnel.FUNNEL_DIMS)
    found = rows[late, "referral_funnel"]
    assert (found.row_count, found.total) == tuple(want.agg(F.count("*"), F.sum("referrals")).first())


def test_corrupt_report_pages_are_recorded(spark, scratch):
    row = '{"dimension_values":[{"value":"20240105"},{"value":"US"}],"metric_values":[{"value":"3"},{"value":"2"},{"value":"x"}]}'
    pages = spark.createDataFrame([("p1", 1, f'{{"rows":[{row},{row}]}}'), ("p1", 2, f'{{"rows":[{row}'), ("p2", 1, '{"rows":[]}')],
                                  "property_id string, page int, payload string")
    traffic.land_web_report(pages, f"{scratch}/rows", f"{scratch}/corrupt")
    rows = spark.read.parquet(f"{scratch}/rows").collect()
    assert [(r.property_id, r.page, r.date, r.country, r.sessions, r.users, r.active_users) for r in rows] == [
        ("p1", 1, dt.date(2024, 1, 5), "US", 3, 2, None)] * 2
    assert [(r.property_id, r.page, r.reason) for r in spark.read.parquet(f"{scratch}/corrupt").collect()] == [("p1", 2, "invalid JSON")]


def test_a_cluster_without_a_shared_folder_is_an_error():
    class Session:
        class conf:
            get = staticmethod(lambda key, default=None: default)

        class sparkContext:
            master = "spark://somewhere"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)
