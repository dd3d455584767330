"""Ad attribution: latest ad records, creative de-duplication, outcome pivots and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recruitlens.operators.dedupe import keep_first
from recruitlens.operators.ranking import top_k

LEADERBOARD_MILESTONES = ("Sessions", "Referrals")
DELIVERY_MILESTONES = ("Impressions", "Clicks", "Spend")


def latest_ads(occurrences: DataFrame) -> DataFrame:
    """One record per ad id: from the latest fetched page, then the greater page id, then the lower position."""
    return keep_first(occurrences.where(F.col("ad_id").isNotNull()), ["ad_id"],
                      [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("position").asc()])


def pivot_milestones(outcomes: DataFrame, milestones: Sequence[str],
                     measures: Sequence[str] = ("value",), key: str = "content") -> DataFrame:
    """Sums per content id and milestone as flat columns; absent sums are 0, NULL keys dropped.

    Milestones match exactly. The pivot values are given, so no job runs to
    discover them, and the sums are conditional aggregates in one pass.
    Columns are named ``<milestone lower-cased>`` for ``value`` and
    ``segment_<milestone>`` for ``segment_value``.
    """
    kept = outcomes.where(F.col(key).isNotNull() & F.col("milestone").isin(*milestones))
    aggs = []
    for m in milestones:
        for meas in measures:
            name = m.lower() if meas == "value" else f"segment_{m.lower()}"
            aggs.append(F.coalesce(F.sum(F.when(F.col("milestone") == m, F.col(meas))), F.lit(0.0)).alias(name))
    return kept.groupBy(key).agg(*aggs)


def ad_totals(ads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Impressions, clicks and spend per ad with its title and body; ads without such outcomes drop out."""
    sums = pivot_milestones(outcomes, DELIVERY_MILESTONES)
    ads = ads.select("ad_id", "title", "body")
    return (ads.join(sums, ads["ad_id"] == sums["content"], "inner")
            .select("ad_id", "title", "body", "impressions", "clicks", "spend"))


def attribute_outcomes(outcomes: DataFrame, ads: DataFrame) -> DataFrame:
    """Outcomes per content and milestone beside the ad with that id; those without a known ad stay.

    Outcomes are summed before the join, so each counts exactly once, and
    the outcomes without a content, however many, reach it as one row for
    each milestone. ``ads`` holds one row per ad id.
    """
    sums = outcomes.groupBy("content", "milestone").agg(
        F.count(F.lit(1)).alias("outcomes"), F.sum("value").alias("value"), F.sum("segment_value").alias("segment_value"))
    known = ads.select(F.col("ad_id").alias("_ad_id"), "title", "body", "image_url")
    return (sums.join(known, F.col("content") == F.col("_ad_id"), "left")
            .withColumn("ad_known", F.col("_ad_id").isNotNull())
            .select("content", "milestone", "outcomes", "value", "segment_value", "ad_known", "title", "body", "image_url"))


def first_present(value: str, order_key: str = "ad_id") -> F.Column:
    """The value of the row with the lowest ``order_key`` among rows where ``value`` is not NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order_key)))


def creative_groups(ads: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Ads grouped by exact title and body (NULL equal to NULL), with summed metrics.

    Keeps the sorted distinct ids, the lowest id, and the image URL and call
    to action of the lowest id that has one.
    """
    return ads.groupBy("title", "body").agg(
        F.sort_array(F.collect_set("ad_id")).alias("ad_ids"),
        F.min("ad_id").alias("first_id"),
        first_present("image_url").alias("image_url"),
        first_present("call_to_action").alias("call_to_action"),
        *[F.sum(m).alias(m) for m in metrics])


def dedupe_creatives(ads: DataFrame, metrics: Sequence[str] = ("reach", "impressions", "clicks"),
                     explode_ids: bool = True) -> DataFrame:
    """Collapse ads with identical text into creatives.

    With ``explode_ids`` every id gets a row carrying its group's totals
    (so totals must not be summed again); otherwise one row per creative.
    """
    groups = creative_groups(ads, metrics)
    if not explode_ids:
        return groups
    ids = ads.select("ad_id", F.col("title").alias("_t"), F.col("body").alias("_b"))
    joined = ids.join(groups, ids["_t"].eqNullSafe(groups["title"]) & ids["_b"].eqNullSafe(groups["body"]), "inner")
    return joined.select("ad_id", "ad_ids", "title", "body", "image_url", "call_to_action",
                         *[F.col(m).cast("long").alias(m) for m in metrics])


def ad_leaderboard(ads: DataFrame, outcomes: DataFrame, k: int = 50) -> tuple[DataFrame, DataFrame]:
    """Creatives ranked by segment referrals, segment sessions, referrals and sessions.

    Returns (top k with rank, all creatives unranked). Outcome sums are
    joined to ads by id before ads are grouped into creatives.
    """
    sums = pivot_milestones(outcomes, LEADERBOARD_MILESTONES, ("value", "segment_value"))
    ads = ads.select("ad_id", "title", "body", "image_url", "call_to_action")
    joined = ads.join(sums, ads["ad_id"] == sums["content"], "inner")
    metrics = ["sessions", "referrals", "segment_sessions", "segment_referrals"]
    creatives = creative_groups(joined, metrics).select(
        F.col("first_id").alias("ad_id"), "title", "body", "image_url", "call_to_action",
        *[F.col(m).cast("double").alias(m) for m in metrics])
    order = [F.col("segment_referrals").desc_nulls_last(), F.col("segment_sessions").desc_nulls_last(),
             F.col("referrals").desc_nulls_last(), F.col("sessions").desc_nulls_last(), F.col("ad_id").asc()]
    best = top_k(creatives, order, k)
    return best.select("rank", "ad_id", "title", "body", "image_url", "call_to_action", *metrics), creatives


def short_label(title: str = "title", width: int = 20) -> F.Column:
    """First ``width`` characters of the title followed by '...'; NULL stays NULL."""
    return F.concat(F.substring(F.col(title), 1, width), F.lit("..."))
