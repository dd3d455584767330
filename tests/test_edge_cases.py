"""Inputs at the edge of what jobs accept, with expected values written out."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from recruitlens.functions.columns import title_case
from recruitlens.operators import forecast, reasons
from recruitlens.plans import incremental
from recruitlens.sources.tables import Tables


def test_rows_that_land_after_their_day_was_committed_are_merged(spark, tiny):
    landed = Tables(spark, tiny).enrolments
    day = landed.agg(F.min(F.to_date("loaded_at"))).first()[0]
    first_day = landed.where(F.to_date("loaded_at") == F.lit(day))
    row = first_day.limit(1).withColumn("enrolment_id", F.lit(-1).cast("long"))
    state = os.path.join(spark.conf.get("spark.checkpoint.dir"), "late", uuid.uuid4().hex)
    before = incremental.upsert_batches(spark, first_day, state).count()
    after = incremental.upsert_batches(spark, first_day.union(row), state)
    assert after.count() == before + 1 and after.where("enrolment_id = -1").count() == 1


def test_budget_is_truncated_in_doubles_and_fovs_need_no_fov_rate(spark):
    rows = [(1, 224 * (70 / 100), 5595.0, 100.0, 100.0, 0.0), (2, 10.0, 100.0, 0.0, 50.0, 0.0)]
    scenarios = spark.createDataFrame(rows, "scenario_id long, volume double, final_cpr double, fov_pct double, "
                                            "consent_pct double, screen_fail_pct double")
    found = {r.scenario_id: r for r in forecast.funnel_budget(scenarios).collect()}
    assert found[1].budget == 877_295
    assert found[2].fovs == 20 and found[2].referrals is None and found[2].budget is None


def test_scenarios_without_sites_have_no_country_rows(spark):
    scenarios = spark.createDataFrame([(1, "a", "b", 10.0, 5.0, 0)], "scenario_id long, therapy_area string, "
                                      "indication string, volume double, cpr double, total_sites long")
    sites = spark.createDataFrame([(1, "US", 0)], "scenario_id long, country string, sites_c long")
    means = spark.createDataFrame([("a", "b", "US", 1.0)],
                                  "f_area string, f_indication string, country string, mean_cpr double")
    mix = forecast.country_mix(scenarios, sites, means)
    assert mix.count() == 0
    assert forecast.blended_cpr(scenarios, mix).first().final_cpr == 5.0


def test_apostrophes_stay_within_words(spark):
    row = spark.createDataFrame([("don't know/o'neill-smith",)], "s string").select(title_case("s")).first()
    assert row[0] == "Don't Know/O'neill-Smith"


def test_lazy_and_possessive_wildcards_stay_valid(spark):
    assert reasons.search_form(".*?foo|.*bar.*") == ".*?foo|bar"
    notes = spark.createDataFrame([("a foo",)], "n string")
    assert notes.where(reasons.matches(F.col("n"), ".*?foo", "search")).count() == 1
