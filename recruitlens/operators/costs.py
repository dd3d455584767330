"""Cost lines: conforming, totals, costed activity and cost per referral."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recruitlens.functions.columns import country_gb, safe_div, strip_ws
from recruitlens.operators.dedupe import keep_first

MONEY_SUM = "decimal(28,2)"


def cost_totals(costs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of cost values per key; NULL values are skipped (NULL when all are)."""
    return costs.groupBy(*keys).agg(F.sum("value").cast(MONEY_SUM).alias("costs"))


def conformed_costs(costs: DataFrame) -> DataFrame:
    """Cost lines with trimmed protocol and the UK spelt GB."""
    return costs.withColumns({"protocol": strip_ws("protocol"), "country": country_gb("country")})


def channel_activity(funnel: DataFrame) -> DataFrame:
    """Per protocol, country and channel: active period, sites and funnel sums."""
    act = funnel.withColumn("country", country_gb("country_code"))
    return act.groupBy("protocol", "country", "channel").agg(
        F.min("ref_date").alias("first_ref_date"),
        F.max("ref_date").alias("last_ref_date"),
        F.count_distinct("site_number").alias("sites"),
        F.sum("referrals").cast("long").alias("referrals"),
        F.sum("fov").cast("long").alias("fovs"),
        F.sum("consented").cast("long").alias("consents"),
        F.sum("randomized").cast("long").alias("rands"),
    ).withColumn(
        "months_active",
        (12 * (F.year("last_ref_date") - F.year("first_ref_date"))
         + F.month("last_ref_date") - F.month("first_ref_date")).cast("int"))


def study_attributes(projects: DataFrame) -> DataFrame:
    """One attribute row per trimmed protocol."""
    p = projects.withColumn("_raw", F.col("protocol")).withColumn("protocol", strip_ws("protocol"))
    return keep_first(p, ["protocol"], [F.col("_raw").asc()]).select(
        "protocol", "therapy_area", "phase", "indication")


def country_cpr(history: DataFrame, country: str = "country") -> DataFrame:
    """Country cost per referral on every row: Σ costs / Σ referrals over the country's rows.

    The window runs over the already aggregated history, one row per
    protocol, country and channel, so its partitions stay small.
    """
    w = Window.partitionBy(country)
    return history.withColumn(
        "country_cpr", safe_div(F.sum("costs").over(w), F.sum("referrals").over(w)))


def cost_history(funnel: DataFrame, projects: DataFrame, costs: DataFrame) -> DataFrame:
    """Costed recruitment activity per protocol, country and channel with study attributes."""
    activity = channel_activity(funnel)
    spend = cost_totals(conformed_costs(costs), ["protocol", "channel", "country"])
    joined = (activity.join(spend, ["protocol", "channel", "country"], "inner")
              .where(F.col("costs").isNotNull())
              .join(study_attributes(projects), "protocol", "left"))
    return country_cpr(joined).select(
        "protocol", "country", "channel", "first_ref_date", "last_ref_date", "months_active",
        "sites", "referrals", "fovs", "consents", "rands", "therapy_area", "phase",
        "indication", "costs", "country_cpr")


def filter_optional(df: DataFrame, all_value: str = "All", **equals: str | None) -> DataFrame:
    """Equality filters where ``all_value`` (or None) means no filter."""
    for column, value in equals.items():
        if value is not None and value != all_value:
            df = df.where(F.col(column) == F.lit(value))
    return df


def cost_per_referral(history: DataFrame, by: str = "channel", all_label: str = "All") -> DataFrame:
    """Σ costs / Σ referrals per ``by`` value plus one overall row labelled ``all_label``.

    The overall figure is 0 when there are no referrals; a per-value figure is NULL.
    """
    rolled = history.rollup(by).agg(
        F.sum("costs").cast(MONEY_SUM).alias("costs"),
        F.sum("referrals").cast("long").alias("referrals"),
        F.grouping(by).alias("_total"))
    is_total = F.col("_total") == 1
    cpr = safe_div("costs", "referrals")
    return rolled.select(
        F.when(is_total, F.lit(all_label)).otherwise(F.col(by)).alias(by),
        "costs", "referrals",
        F.when(is_total, F.coalesce(cpr, F.lit(0.0))).otherwise(cpr).alias("cpr"))


def ingest_costs(costs: DataFrame, projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate cost lines and conform them to a daily table.

    Returns (clean, rejected). A line is rejected when its value is NULL or
    its trimmed protocol names no project; refunds (negative values) stay.
    Clean rows hold one row per protocol, channel, country and day.
    """
    known = projects.select(strip_ws("protocol").alias("_known")).distinct()
    lines = costs.withColumn("_protocol", strip_ws("protocol"))
    tagged = (lines.join(known, lines["_protocol"] == known["_known"], "left")
              .withColumn("reject_reason",
                          F.when(F.col("value").isNull(), F.lit("null value"))
                          .when(F.col("_known").isNull(), F.lit("unknown protocol"))))
    rejected = tagged.where(F.col("reject_reason").isNotNull()).drop("_protocol", "_known")
    accepted = (tagged.where(F.col("reject_reason").isNull())
                .select(F.col("_protocol").alias("protocol"), "channel",
                        country_gb(F.upper("country")).alias("country"), "spend_date", "value"))
    clean = accepted.groupBy("protocol", "channel", "country", "spend_date").agg(
        F.sum("value").cast(MONEY_SUM).alias("cost"), F.count(F.lit(1)).alias("lines"))
    return clean, rejected
