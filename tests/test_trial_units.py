"""Trial-system reports, ad attribution and plan pacing on made-up rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from recruitlens.operators import ads, forecast, trial
from recruitlens.plans import ads as ad_plans
from recruitlens.plans import costs

DAY = dt.date(2024, 5, 1)


def test_participants_count_under_every_outcome_their_records_show(spark):
    referrals = spark.createDataFrame(
        [(1, "p1", "AB0-1", "S1", 1), (2, "p1", "ZZ-1", "S2", 1), (3, "p2", "AB-02", "S1", 2), (4, "p3", None, "S1", None),
         (5, "p4", "ZZ-9", "S2", 1)],
        "enrolment_id long, participant_id string, screening_id string, protocol string, attribution_id long")
    records = spark.createDataFrame(
        [("S1", "AB01", "Screening", None), ("S1", "A-B01", "Enrolled", DAY), ("S1", "AB01", "Enrolled", DAY),
         ("S2", "ZZ1", None, DAY), ("S2", "ZZ9", "enrolled", None), ("S1", None, "Withdrawn", None), ("QX", "AB01", "Withdrawn", None)],
        "protocol string, patient_id string, trial_status string, randomized_date date")
    campaigns = spark.createDataFrame([(1, "Media"), (2, None)], "attribution_id long, record_type string")
    found = trial.trial_outcomes(referrals, records, campaigns, {"AB0": "QX"})
    got = {(r.protocol, r.record_type): tuple(r[c] for c in ("referrals", *trial.OUTCOMES)) for r in found.collect()}
    # in_trial, screening, screen_failed, enrolled, randomized, withdrawn
    assert got == {("QX", "Media"): (1, 1, 1, 0, 1, 1, 0), ("S2", "Media"): (2, 1, 0, 0, 0, 1, 0), ("S1", None): (2, 0, 0, 0, 0, 0, 0)}


def test_systems_that_disagree_about_a_study_stay_visible(spark):
    projects = spark.createDataFrame([(p,) for p in ("same ", "different", "zero", "one\t", "neither", "unreferred")], "protocol string")
    funnel = spark.createDataFrame([(p, 2) for p in ("same", "same", "different", "zero", "one", "neither")],
                                   "protocol string, randomized long")
    records = spark.createDataFrame(
        [("same", "a", DAY), ("different", "a", DAY), ("different", "a", DAY), ("zero", "a", None), ("zero", None, DAY),
         ("one", "a", DAY), ("unreferred", "a", DAY)], "protocol string, patient_id string, randomized_date date")
    irt = spark.createDataFrame(
        [("same", "b", "Randomized", None), ("same", "b", "randomized", None), ("different ", "b", "Withdrawn", DAY),
         ("zero", "b", None, None)], "protocol string, subject_code string, subject_status string, randomized_date date")
    found = trial.study_randomizations(projects, funnel, records, irt).collect()
    assert sorted((r.protocol, r.study_rands or 0, r.study_rands is None, r.dtp_rands, r.share) for r in found) == [
        ("different", 1, False, 2, 2.0), ("different", 2, False, 2, 1.0), ("neither", 0, True, None, None),
        ("one", 1, False, 2, 2.0), ("same", 1, False, 4, 4.0), ("unreferred", 0, True, None, None), ("zero", 0, False, 2, None)]


def test_attribution_loses_and_repeats_no_outcome(spark, small):
    outcomes = spark.createDataFrame(
        [("1", "Spend", 2.0, None), ("1", "Spend", None, None), ("1", "spend", 1.0, 1.0), (None, "Spend", 5.0, 1.0),
         (None, "Spend", 6.0, 1.0), ("9", "Clicks", None, None)], "content string, milestone string, value double, segment_value double")
    known = spark.createDataFrame([("1", "T", None, "i"), ("2", "U", "b", None), (None, "V", "b", None)],
                                  "ad_id string, title string, body string, image_url string")
    got = {(r.content, r.milestone): tuple(r)[2:] for r in ads.attribute_outcomes(outcomes, known).collect()}
    assert got == {("1", "Spend"): (2, 2.0, None, True, "T", None, "i"), ("1", "spend"): (1, 1.0, 1.0, True, "T", None, "i"),
                   (None, "Spend"): (2, 11.0, 2.0, False, None, None, None), ("9", "Clicks"): (1, None, None, False, None, None, None)}
    table = spark.read.parquet(f"{small}/ad_outcomes.parquet")
    want = table.agg(F.count("*"), F.round(F.sum("value"), 3), F.round(F.sum("segment_value"), 3)).first()
    found = ad_plans.ad_attribution(spark, small)
    assert found.agg(F.sum("outcomes"), F.round(F.sum("value"), 3), F.round(F.sum("segment_value"), 3)).first() == want


def test_pacing_reads_months_and_keeps_unusable_lines_aside(spark):
    plans = spark.createDataFrame(
        [(1, "P ", "Radio", "Aug 24", Decimal(10)), (2, "P", "Radio", " aug 24\t", Decimal(5)), (3, "P", "Radio", "TBC", Decimal(5)),
         (4, "P", "Radio", "Sep 24", None), (5, "P", "Radio", "Agu 24", Decimal(1)), (6, "P", "Radio", "Oct 2024", Decimal(1)),
         (7, "P", "Radio", "Oct 24", Decimal(0)), (8, "P", "TV", "Jan 25", Decimal(4))],
        "line_id long, protocol string, channel string, month string, spend decimal(18,2)")
    booked = spark.createDataFrame(
        [("P", "Radio", dt.date(2024, 8, 3), Decimal(20)), ("P", "Radio", dt.date(2024, 8, 9), Decimal(-2)),
         ("P", "Radio", dt.date(2024, 9, 9), None), ("P\t", "Radio", dt.date(2024, 10, 1), Decimal(3)), ("P", "radio", dt.date(2024, 8, 1), Decimal(1))],
        "protocol string, channel string, spend_date date, value decimal(18,2)")
    lines = forecast.plan_lines(plans)
    assert {r.line_id: r.reason for r in lines.collect() if r.reason} == {
        3: "unreadable month", 4: "no spend", 5: "unreadable month", 6: "unreadable month"}
    got = {(r.channel, r.month.isoformat()): tuple(map(float, (r.planned, r.actual, r.difference, -1 if r.pace is None else r.pace, r.planned_to_date, r.actual_to_date)))
           for r in forecast.plan_pacing(lines, booked).collect()}
    assert got == {("Radio", "2024-08-01"): (15, 18, 3, 1.2, 15, 18), ("Radio", "2024-10-01"): (0, 3, 3, -1, 15, 21),
                   ("TV", "2025-01-01"): (4, 0, -4, 0, 4, 0),
                   ("radio", "2024-08-01"): (0, 1, 1, -1, 0, 1)}


def test_own_rates_in_the_grid_give_the_budget_forecast(spark, small):
    own = costs.budget_forecast(spark, small).join(spark.read.parquet(f"{small}/scenarios.parquet").select(
        "scenario_id", "fov_pct", "consent_pct", "screen_fail_pct"), "scenario_id")
    one = own.orderBy("scenario_id").first()
    grid = costs.scenario_sensitivity(spark, small, [one.fov_pct, 3, one.fov_pct], [one.consent_pct], [one.screen_fail_pct])
    rows = defaultdict(list)
    for r in grid.collect():
        rows[r.scenario_id].append(r)
    assert {len(r) for r in rows.values()} == {2}
    same = next(r for r in rows[one.scenario_id] if r.fov_pct == one.fov_pct)
    for c in ("referrals", "fovs", "consents", "rands", "cost_per_patient", "budget"):
        assert same[c] == one[c]
