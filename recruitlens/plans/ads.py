"""Ad jobs: landing ad pages, creative de-duplication, totals, rankings and the leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.operators import ads as ad
from recruitlens.operators.ranking import global_rank
from recruitlens.session import materialize
from recruitlens.sinks import write_csv
from recruitlens.sources.payloads import flatten_ads
from recruitlens.sources.tables import Tables


def ingest_ad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per ad occurrence in every parsable landed ad page."""
    flat, _ = flatten_ads(Tables(spark, root).ad_payloads)
    return flat.select("page_id", "position", "fetched_at", "ad_id", "title", "body", "image_url",
                       "call_to_action", "reach", "impressions", "clicks")


def land_ad_payloads(spark: SparkSession, root: str, ads_path: str, quarantine_path: str) -> None:
    """Write flattened ads as a table and the unparsable pages, with page_id, to quarantine."""
    flat, bad = flatten_ads(Tables(spark, root).ad_payloads)
    flat.write.mode("overwrite").parquet(ads_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def _latest(spark: SparkSession, root: str) -> DataFrame:
    flat, _ = flatten_ads(Tables(spark, root).ad_payloads)
    return ad.latest_ads(flat)


def creative_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Ads with identical text collapsed into creatives; one row per ad id with its group's totals."""
    return ad.dedupe_creatives(materialize(_latest(spark, root)))


def ad_totals(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicks and spend per ad, with its title and body."""
    return ad.ad_totals(_latest(spark, root), Tables(spark, root).ad_outcomes)


def rank_ads(spark: SparkSession, root: str) -> DataFrame:
    """Every ad numbered by impressions (then id) with a short display label."""
    totals = materialize(ad.ad_totals(_latest(spark, root), Tables(spark, root).ad_outcomes))
    ranked = global_rank(totals, [F.col("impressions").desc_nulls_last(), F.col("ad_id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "ad_id", ad.short_label().alias("short_label"), "impressions")


def ad_leaderboard(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Top creatives by segment and total referrals and sessions."""
    best, _ = ad.ad_leaderboard(_latest(spark, root), Tables(spark, root).ad_outcomes, k)
    return best


def ranked_creatives(spark: SparkSession, root: str) -> DataFrame:
    """The full ranked creative table the leaderboard is cut from, for export."""
    _, creatives = ad.ad_leaderboard(_latest(spark, root), Tables(spark, root).ad_outcomes)
    order = [F.col("segment_referrals").desc_nulls_last(), F.col("segment_sessions").desc_nulls_last(),
             F.col("referrals").desc_nulls_last(), F.col("sessions").desc_nulls_last(), F.col("ad_id").asc()]
    ranked = global_rank(materialize(creatives), order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "ad_id", "title", "body", "image_url", "call_to_action",
                         "sessions", "referrals", "segment_sessions", "segment_referrals")


def export_ranked_creatives(spark: SparkSession, root: str, path: str) -> None:
    """Write the full ranked creative table as CSV with a header."""
    write_csv(ranked_creatives(spark, root), path)


def ad_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every ad outcome, spend included, attributed to its creative or shown as one whose ad is unknown."""
    return ad.attribute_outcomes(Tables(spark, root).ad_outcomes, _latest(spark, root))


def export_ad_attribution(spark: SparkSession, root: str, path: str) -> None:
    """Write the attributed outcomes as CSV with a header."""
    write_csv(ad_attribution(spark, root), path)
