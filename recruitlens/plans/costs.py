"""Cost jobs: costed activity, cost per referral, budget forecasts, media plans and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.functions.columns import country_gb, safe_div, strip_ws
from recruitlens.operators import costs as co
from recruitlens.operators import forecast as fc
from recruitlens.operators.aggregates import distinct_counts
from recruitlens.operators.dedupe import current_enrolments
from recruitlens.plans.funnel import referral_funnel
from recruitlens.session import materialize
from recruitlens.sources.tables import Tables


def cost_history(spark: SparkSession, root: str) -> DataFrame:
    """Costed recruitment activity per protocol, country and channel with the country's CPR."""
    t = Tables(spark, root)
    return co.cost_history(referral_funnel(spark, root), t.projects, t.costs)


def channel_cost_per_referral(spark: SparkSession, root: str, therapy_area: str = "All",
                              indication: str = "All") -> DataFrame:
    """Historical CPR per channel plus an 'All' row, optionally for one therapy area and indication."""
    hist = co.filter_optional(cost_history(spark, root), therapy_area=therapy_area, indication=indication)
    return co.cost_per_referral(hist, "channel")


def _scenario_frames(spark: SparkSession, root: str, baseline: str = "US"):
    t = Tables(spark, root)
    totals, means = fc.history_by_filter(materialize(cost_history(spark, root)))
    scen = fc.scenario_cpr(t.scenarios, totals)
    mix = fc.country_mix(scen, fc.scenario_sites(t.scenarios), means, baseline)
    return fc.blended_cpr(scen, mix), mix


def budget_forecast(spark: SparkSession, root: str, baseline: str = "US") -> DataFrame:
    """Per scenario: base and final CPR, funnel volumes, cost per patient and budget."""
    scen, _ = _scenario_frames(spark, root, baseline)
    return fc.funnel_budget(scen).select(
        "scenario_id", "base_cpr", "final_cpr", "referrals", "fovs", "consents", "rands",
        "cost_per_patient", "budget")


def scenario_sensitivity(spark: SparkSession, root: str, fov: Sequence[float] = (0.5, 4, 20),
                         consent: Sequence[float] = (40, 85, 99), screen_fail: Sequence[float] = (1, 50, 100),
                         baseline: str = "US") -> DataFrame:
    """Funnel volumes, cost per patient and budget of each scenario over a grid of visit, consent and screen-fail rates."""
    scen, _ = _scenario_frames(spark, root, baseline)
    return fc.funnel_budget(fc.rate_grid(scen, fov, consent, screen_fail)).select(
        "scenario_id", "fov_pct", "consent_pct", "screen_fail_pct", "referrals", "fovs", "consents", "rands",
        "cost_per_patient", "budget")


def scenario_country_mix(spark: SparkSession, root: str, baseline: str = "US") -> DataFrame:
    """Per scenario and country: modifier, sites, patients and country CPR, plus a Summary row."""
    scen, mix = _scenario_frames(spark, root, baseline)
    return fc.country_summary(mix, scen)


def media_plan_forecast(spark: SparkSession, root: str,
                        types: Sequence[tuple[int, int, int]] = fc.DEFAULT_CONVERSION_TYPES,
                        extend: bool = False) -> DataFrame:
    """Daily spend and whole conversions per type for media plans built from monthly costs."""
    plans = fc.monthly_plans(Tables(spark, root).costs)
    days = fc.spread_spend(plans, ["protocol", "channel"])
    return fc.lagged_whole_conversions(days, ["protocol", "channel"], types, extend)


def media_plan_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Planned against booked media spend per protocol, channel and month, to see where spending runs ahead or behind."""
    t = Tables(spark, root)
    return fc.plan_pacing(fc.plan_lines(t.media_plans), t.costs)


def quarantine_plan_lines(spark: SparkSession, root: str, path: str) -> None:
    """Write the plan lines that pacing leaves out, each with the reason."""
    lines = fc.plan_lines(Tables(spark, root).media_plans)
    lines.where(F.col("reason").isNotNull()).drop("month_start").write.mode("overwrite").parquet(path)


def ingest_costs(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily cost table per protocol, channel, country and day."""
    t = Tables(spark, root)
    clean, _ = co.ingest_costs(t.costs, t.projects)
    return clean


def write_cost_tables(clean: DataFrame, rejected: DataFrame, clean_path: str, rejected_path: str) -> None:
    """Write the daily cost table partitioned by month and the quarantined lines."""
    (clean.withColumn("spend_month", F.date_format("spend_date", "yyyy-MM"))
     .write.mode("overwrite").partitionBy("spend_month").parquet(clean_path))
    rejected.write.mode("overwrite").parquet(rejected_path)


def monthly_cpr_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend, referrals and CPR per protocol and country, with change from the previous month."""
    t = Tables(spark, root)
    cur = current_enrolments(t.enrolments)
    sites = t.sites.select("site_id", country_gb("country_code").alias("country"))
    refs = (cur.join(sites, "site_id", "left")
            .groupBy(strip_ws("study_id").alias("protocol"), "country",
                     F.trunc("ref_ts", "month").alias("month"))
            .agg(F.count_distinct("participant_id").alias("referrals")))
    spend = (co.conformed_costs(t.costs).where(F.col("value").isNotNull())
             .groupBy("protocol", "country", F.trunc("spend_date", "month").alias("month"))
             .agg(F.sum("value").cast(co.MONEY_SUM).alias("spend")))
    keys = ["protocol", "country", "month"]
    cond = None
    for k in keys:
        c = refs[k].eqNullSafe(spend[k])
        cond = c if cond is None else cond & c
    both = refs.join(spend, cond, "full").select(
        *[F.coalesce(refs[k], spend[k]).alias(k) for k in keys],
        F.coalesce(spend["spend"], F.lit(0).cast(co.MONEY_SUM)).alias("spend"),
        F.coalesce(refs["referrals"], F.lit(0)).cast("long").alias("referrals"))
    both = both.withColumn("cpr", safe_div("spend", "referrals"))
    prev = both.select(*[F.col(k).alias(f"_p_{k}") for k in ("protocol", "country")],
                       F.add_months("month", 1).alias("_p_month"), F.col("cpr").alias("_p_cpr"))
    joined = both.join(prev, both["protocol"].eqNullSafe(prev["_p_protocol"])
                       & both["country"].eqNullSafe(prev["_p_country"])
                       & (both["month"] == prev["_p_month"]), "left")
    change = F.when((F.col("cpr") != 0) & (F.col("_p_cpr") != 0), F.col("cpr") / F.col("_p_cpr") - 1)
    return joined.select("protocol", "country", "month", "spend", "referrals", "cpr",
                         change.alias("cpr_change"))


def vendor_cost_performance(spark: SparkSession, root: str) -> DataFrame:
    """Spend, referrals and cost per referral and per randomization per media vendor."""
    t = Tables(spark, root)
    cur = current_enrolments(t.enrolments)
    camp = t.campaigns.select("attribution_id", "vendor_name")
    refs = distinct_counts(cur.join(camp, "attribution_id", "inner"), ["vendor_name"],
                           "participant_id", {"randomized": F.col("randomized_date").isNotNull()})
    spend = (t.costs.where(F.col("value").isNotNull()).groupBy("vendor_name")
             .agg(F.sum("value").cast(co.MONEY_SUM).alias("spend")))
    both = refs.join(spend, refs["vendor_name"].eqNullSafe(spend["vendor_name"]), "full").select(
        F.coalesce(refs["vendor_name"], spend["vendor_name"]).alias("vendor_name"),
        F.coalesce(spend["spend"], F.lit(0).cast(co.MONEY_SUM)).alias("spend"),
        F.coalesce(refs["referrals"], F.lit(0)).cast("long").alias("referrals"),
        F.coalesce(refs["randomized"], F.lit(0)).cast("long").alias("randomized"))
    return both.withColumns({"cpr": safe_div("spend", "referrals"),
                             "cost_per_rand": safe_div("spend", "randomized")})


def cost_per_consent(spark: SparkSession, root: str) -> DataFrame:
    """Spend over consents per protocol and country: the late-funnel counterpart of country CPR.

    Sums the costed activity over channels, so only activity with cost lines counts.
    """
    hist = cost_history(spark, root)
    return (hist.groupBy("protocol", "country")
            .agg(F.sum("costs").cast(co.MONEY_SUM).alias("costs"),
                 F.sum("referrals").cast("long").alias("referrals"),
                 F.sum("consents").cast("long").alias("consents"))
            .withColumns({"cost_per_referral": safe_div("costs", "referrals"),
                          "cost_per_consent": safe_div("costs", "consents")}))
