"""Landed API response pages: ad-platform pages and web-analytics report pages.

Pages are stored as JSON text, one page per row. Parsing happens in Spark
with a declared schema; pages that are not valid JSON are split off with
their id so they can be quarantined instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

INSIGHT = T.StructType([T.StructField("reach", S), T.StructField("impressions", S),
                        T.StructField("clicks", S)])
CREATIVE = T.StructType([
    T.StructField("title", S), T.StructField("body", S), T.StructField("image_url", S),
    T.StructField("call_to_action_type", S), T.StructField("call_to_action", S)])
AD = T.StructType([
    T.StructField("id", S), T.StructField("creative", CREATIVE),
    T.StructField("insights", T.StructType([T.StructField("data", T.ArrayType(INSIGHT))]))])
AD_PAGE = T.StructType([T.StructField("data", T.ArrayType(AD)), T.StructField("_corrupt", S)])

REPORT_ROW = T.StructType([
    T.StructField("dimension_values", T.ArrayType(T.StructType([T.StructField("value", S)]))),
    T.StructField("metric_values", T.ArrayType(T.StructType([T.StructField("value", S)])))])
REPORT_PAGE = T.StructType([T.StructField("rows", T.ArrayType(REPORT_ROW)), T.StructField("_corrupt", S)])

_PARSE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def whole_number(c) -> F.Column:
    """A count written as a JSON number or text ('12', '12.0'); anything else is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("double").try_cast("bigint")


def parse_pages(pages: DataFrame, text: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Parse page text with ``schema``; return (parsed pages with column ``_page``, corrupt pages)."""
    parsed = pages.withColumn("_page", F.from_json(F.col(text), schema, _PARSE))
    bad = F.col("_page._corrupt").isNotNull() | F.col("_page").isNull()
    return parsed.where(~bad), parsed.where(bad).drop("_page")


def flatten_ads(pages: DataFrame, text: str = "payload",
                keep: Sequence[str] = ("page_id", "fetched_at")) -> tuple[DataFrame, DataFrame]:
    """One row per ad occurrence in every parsable page, and the unparsable pages.

    Creative fields come from the ad's creative; the call to action is
    ``call_to_action_type``, else ``call_to_action``. Reach, impressions and
    clicks come from the first insight only; an empty or absent list, or a
    value that is not a number, gives NULL.
    """
    good, bad = parse_pages(pages, text, AD_PAGE)
    ads = good.select(*keep, F.posexplode("_page.data").alias("position", "ad"))
    first = F.get(F.col("ad.insights.data"), 0)
    flat = ads.select(
        *keep, F.col("position").cast("int").alias("position"),
        F.col("ad.id").alias("ad_id"),
        F.col("ad.creative.title").alias("title"),
        F.col("ad.creative.body").alias("body"),
        F.col("ad.creative.image_url").alias("image_url"),
        F.coalesce(F.col("ad.creative.call_to_action_type"), F.col("ad.creative.call_to_action")).alias("call_to_action"),
        whole_number(first["reach"]).alias("reach"),
        whole_number(first["impressions"]).alias("impressions"),
        whole_number(first["clicks"]).alias("clicks"))
    return flat, bad.select(*[c for c in keep if c in bad.columns], F.lit("invalid JSON").alias("reason"))


REPORT_DIMENSIONS = ("date", "country", "city", "source", "medium")
REPORT_METRICS = ("sessions", "users", "active_users")


def flatten_web_report(pages: DataFrame, text: str = "payload", keep: Sequence[str] = ("property_id",),
                       dims: Sequence[str] = REPORT_DIMENSIONS,
                       metrics: Sequence[str] = REPORT_METRICS) -> tuple[DataFrame, DataFrame]:
    """Name the positional values of report rows; return (rows, corrupt pages).

    Dimension values are taken in ``dims`` order and metric values in
    ``metrics`` order; a missing position gives NULL, a 'date' dimension is
    parsed from yyyyMMdd and metrics are parsed as whole numbers.
    """
    good, bad = parse_pages(pages, text, REPORT_PAGE)
    rows = good.select(*keep, F.explode("_page.rows").alias("r"))
    cols = []
    for i, d in enumerate(dims):
        v = F.get(F.col("r.dimension_values"), i)["value"]
        cols.append((F.try_to_date(v, "yyyyMMdd") if d == "date" else v).alias(d))
    for i, m in enumerate(metrics):
        cols.append(whole_number(F.get(F.col("r.metric_values"), i)["value"]).alias(m))
    return rows.select(*keep, *cols), bad.select(*[c for c in keep if c in bad.columns],
                                                  F.lit("invalid JSON").alias("reason"))
