import os
import uuid

import pytest
from pyspark.sql import functions as F

from recruitlens.operators.dedupe import current_enrolments
from recruitlens.plans import funnel, incremental
from recruitlens.plans.incremental import UPSERT_COLUMNS
from recruitlens.sources.tables import Tables
from oracle import assert_same_rows, rows_of_spark


def _state(spark, name):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), name, uuid.uuid4().hex)


def test_upsert_resumes_after_a_stop_and_equals_current_versions(spark, tiny):
    state = _state(spark, "upsert")
    first = incremental.upsert_enrolments_into(spark, tiny, state, days_per_commit=120, stop_after=2,
                                               compact_every=3)
    version, _, _ = incremental.last_commit(spark, state)
    assert version == 2
    final = incremental.upsert_enrolments_into(spark, tiny, state, days_per_commit=120, compact_every=3)
    assert incremental.last_commit(spark, state)[2] > 0
    want = current_enrolments(Tables(spark, tiny).enrolments).select(*UPSERT_COLUMNS)
    assert first.count() < final.count()
    assert_same_rows(rows_of_spark(final), rows_of_spark(want))


def test_funnel_refresh_equals_full_recompute_after_restart(spark, tiny):
    state = _state(spark, "refresh")
    incremental.refresh_funnel(spark, tiny, state, days_per_commit=150, stop_after=1, compact_every=2)
    refreshed = incremental.refresh_funnel(spark, tiny, state, days_per_commit=150, compact_every=2)
    assert_same_rows(rows_of_spark(refreshed), rows_of_spark(funnel.referral_funnel(spark, tiny)))


def test_refresh_reads_other_months_only_of_moved_referrals(spark):
    stored = spark.createDataFrame([(1, "2024-01"), (2, "2024-01"), (2, "2024-03"), (3, "2024-03"), (4, None)],
                                   "enrolment_id long, ref_month string")
    moved = spark.createDataFrame([(2, "2024-01"), (2, "2024-01")], "enrolment_id long, ref_month string")
    rows = incremental.versions_of_months(stored, moved, ["2024-01"])
    assert sorted(map(tuple, rows.collect())) == [(1, "2024-01"), (2, "2024-01"), (2, "2024-03")]


def test_funnel_refresh_follows_referrals_that_move_between_months(spark, tiny, scratch):
    """Re-sent records change their referral month, some to and fro; the records are made up from the test tables."""
    for name in ("status_log", "trial_records", "sites", "campaigns"):
        os.symlink(os.path.join(tiny, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    first = Tables(spark, tiny).enrolments.where("loaded_at < '2023-07-01'")
    again = [first.where(f"enrolment_id % {share} = 0").withColumns({
        "ref_ts": F.expr(f"ref_ts + INTERVAL {months} MONTHS"), "loaded_at": F.expr(f"loaded_at + INTERVAL {later} DAYS")})
        for share, months, later in ((2, 2, 200), (6, 0, 400), (5, -3, 600))]
    all_rows = first.unionByName(again[0]).unionByName(again[1]).unionByName(again[2])
    all_rows.write.parquet(os.path.join(scratch, "enrolments.parquet"))
    refreshed = incremental.refresh_funnel(spark, scratch, _state(spark, "refresh"), days_per_commit=120, compact_every=3)
    assert_same_rows(rows_of_spark(refreshed), rows_of_spark(funnel.referral_funnel(spark, scratch)))


def _counted(df, passes):
    """The same rows; every pass over them adds their number to the accumulator."""
    def count(batches):
        for batch in batches:
            passes.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def test_funnel_refresh_reads_landed_rows_twice_whatever_the_number_of_commits(spark, tiny, monkeypatch):
    passes, records = spark.sparkContext.accumulator(0), incremental.refresh_records
    monkeypatch.setattr(incremental, "refresh_records", lambda enrolments: _counted(records(enrolments), passes))
    state = _state(spark, "refresh")
    incremental.refresh_funnel(spark, tiny, state, days_per_commit=200)
    assert incremental.last_commit(spark, state)[0] > 2
    assert passes.value == 2 * Tables(spark, tiny).enrolments.count()  # once for the days and months, once for the deltas


def test_funnel_refresh_with_missing_values_and_repeated_rows(spark, tiny, scratch):
    """Referral days, people and screening ids that are missing, some only in a later version, and rows that come twice;
    the records are made up from the test tables. Referrals without a day belong to no month and are left out."""
    for name in ("status_log", "trial_records", "sites", "campaigns"):
        os.symlink(os.path.join(tiny, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    first = Tables(spark, tiny).enrolments.where("loaded_at < '2023-07-01'").withColumns({
        "participant_id": F.expr("if(enrolment_id % 5 = 0, null, participant_id)"),
        "screening_id": F.expr("if(enrolment_id % 7 = 0, null, screening_id)"),
        "ref_ts": F.expr("if(enrolment_id % 11 = 0, null, ref_ts)")})
    later = first.where("enrolment_id % 3 = 0").withColumns({
        "ref_ts": F.expr("if(enrolment_id % 2 = 0, null, ref_ts)"), "loaded_at": F.expr("loaded_at + INTERVAL 300 DAYS")})
    first.unionByName(first).unionByName(later).write.parquet(os.path.join(scratch, "enrolments.parquet"))
    refreshed = incremental.refresh_funnel(spark, scratch, _state(spark, "refresh"), days_per_commit=90, compact_every=3)
    want = funnel.referral_funnel(spark, scratch).where("ref_date IS NOT NULL")
    assert_same_rows(rows_of_spark(refreshed), rows_of_spark(want))


def test_funnel_refresh_after_a_failure_between_two_commits(spark, tiny, monkeypatch):
    """The deltas of later commits are there already; they must count only once their commit is made."""
    state, commit = _state(spark, "refresh"), incremental._commit

    def failing(spark_, state_, version, days, base):
        if version == 3:
            raise RuntimeError("made up for the test")
        commit(spark_, state_, version, days, base)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="made up"):
        patched.setattr(incremental, "_commit", failing)
        incremental.refresh_funnel(spark, tiny, state, days_per_commit=150, compact_every=2)
    landed = Tables(spark, tiny).enrolments
    covered = landed.where(F.to_date("loaded_at") <= F.lit(incremental.last_commit(spark, state)[1]))
    assert incremental.read_current(spark, state).count() == covered.select("enrolment_id").distinct().count()
    refreshed = incremental.refresh_funnel(spark, tiny, state, days_per_commit=100, compact_every=2)
    assert_same_rows(rows_of_spark(refreshed), rows_of_spark(funnel.referral_funnel(spark, tiny)))


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_funnel_plan_has_no_row_copies_python_or_cartesian(spark, small):
    plan = _plan_text(funnel.referral_funnel(spark, small))
    assert "Expand" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_prune_columns_and_push_filters(spark, small):
    from recruitlens.plans import traffic
    plan = _plan_text(traffic.traffic_report(spark, small))
    assert "PushedFilters: [IsNotNull(ts)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "received_at" not in scan


def test_detail_funnel_reads_trial_records_once_without_row_copies(spark, small):
    plan = _plan_text(funnel.referral_funnel_detail(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "trial_records" in line]
    assert len(scans) == 1
    assert "Expand" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_prior_max_matches_brute_force(spark):
    import datetime as dt
    import random
    from recruitlens.streaming.landed import prior_max
    random.seed(3)
    base = dt.datetime(2024, 5, 1)
    # Receive times cluster in a few minutes and hours, with ties, so every level of the lookup is used.
    rows = [(i, base + dt.timedelta(seconds=random.choice([0, 5, 5, 59, 61, 130, 3599, 3600, 3700, 7300])
                                    + random.randint(0, 3) * 17),
             base + dt.timedelta(minutes=random.randint(-500, 500))) for i in range(300)]
    df = spark.createDataFrame(rows, "i int, received_at timestamp_ntz, ts timestamp_ntz")
    got = {r.i: r.prior for r in prior_max(df, "received_at", "ts", "prior").collect()}
    epoch = dt.datetime(1970, 1, 1)
    for i, received, _ in rows:
        earlier = [(t - epoch) // dt.timedelta(microseconds=1) for _, r, t in rows if r < received]
        assert got[i] == (max(earlier) if earlier else None), i
