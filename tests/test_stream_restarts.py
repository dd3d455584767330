"""A stream that is stopped and started again ends with the result of one run over all deliveries."""

import os

import pytest
from pyspark.sql import functions as F

from recruitlens.operators.dedupe import current_enrolments
from recruitlens.sources.tables import ENROLMENTS, WEB_EVENTS, Tables
from recruitlens.streaming import landed


def deliveries(df, order, n=3):
    """The rows in ``n`` parts, oldest first."""
    edges = [r[0] for r in df.select(F.col(order).cast("date").alias("day")).distinct().orderBy("day").collect()]
    starts = edges[::-(-len(edges) // n)]
    day = F.col(order).cast("date")
    return [df.where((day >= a) & (day < b if b else F.lit(True))) for a, b in zip(starts, [*starts[1:], None])]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job", ("daily_referrals", "hourly_traffic", "current_enrolments"))
def test_restart_changes_nothing(spark, tiny, scratch, job):
    t = Tables(spark, tiny)
    parts = deliveries(t.web_events, "received_at") if job == "hourly_traffic" else deliveries(t.enrolments, "loaded_at")

    def run(landing, state):
        places = os.path.join(scratch, state, "state"), os.path.join(scratch, state, "checkpoint")
        if job == "daily_referrals":
            return landed.stream_daily_referrals(spark, landing, ENROLMENTS, t.campaigns, *places)
        if job == "hourly_traffic":
            return landed.stream_hourly_traffic(spark, landing, WEB_EVENTS, *places)
        return landed.stream_upsert(spark, landing, ENROLMENTS, *places)

    landing = os.path.join(scratch, "landing")
    after = []
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(landing, f"delivery={i}"))
        if i != 1:  # the second and third deliveries wait for the restart
            after.append(rows(run(landing, "stopped")))
    assert len(after) == 2 and after[0] != after[1]
    assert rows(run(landing, "stopped")) == after[1]  # nothing new has landed
    assert after[1] == rows(run(landing, "whole"))


def test_versions_are_found_without_reading_rows(spark, scratch):
    root = os.path.join(scratch, "delta")
    assert landed._versions(spark, root) == []
    for version in (1, 2, 10):
        spark.range(3).write.parquet(os.path.join(root, f"v={version}"))
    with open(os.path.join(root, "v=2", "part-damaged.parquet"), "wb") as file:
        file.write(b"made up: no rows can be read from this file")
    os.makedirs(os.path.join(root, "v=11", "_temporary"))  # a version whose writing was cut off
    assert landed._versions(spark, root) == [1, 2, 10]


def test_upsert_with_missing_keys_repeated_rows_and_an_empty_delivery(spark, tiny, scratch):
    """The missing keys and the repeated rows are made up from the test table."""
    some = Tables(spark, tiny).enrolments.where("enrolment_id < 300").withColumns({
        "enrolment_id": F.expr("if(enrolment_id % 50 = 0, null, enrolment_id)"),
        "status": F.expr("if(enrolment_id % 7 = 0, null, status)")})
    parts = [*deliveries(some.unionByName(some), "loaded_at"), some.where("false")]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(scratch, "landing", f"delivery={i}"))
    got = landed.stream_upsert(spark, os.path.join(scratch, "landing"), ENROLMENTS, os.path.join(scratch, "state"),
                               os.path.join(scratch, "checkpoint"), compact_every=2)
    columns = ["enrolment_id", "loaded_at", "status_ts", "status"]
    assert rows(got.select(*columns)) == rows(current_enrolments(some).select(*columns))
