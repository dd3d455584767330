"""Site jobs: the site map dataset and feed, centres, grid clusters and geocode lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recruitlens.operators import sites as st
from recruitlens.operators.aggregates import distinct_counts
from recruitlens.operators.dedupe import current_enrolments
from recruitlens.sinks import write_csv, write_json_records
from recruitlens.sources.tables import Tables

SITE_COLUMNS = ("site_id", "site_number", "name", "latitude", "longitude", "colour", "referrals", "label")


def site_referrals(enrolments: DataFrame) -> DataFrame:
    """Distinct referred participants per site among current referral records."""
    cur = current_enrolments(enrolments).where("site_id IS NOT NULL")
    return distinct_counts(cur, ["site_id"], "participant_id", {}, total="referrals")


def site_dataset(spark: SparkSession, root: str) -> DataFrame:
    """One row per site: coordinates (stored or filled from its place), tier colour, referrals and label."""
    t = Tables(spark, root)
    return st.site_markers(t.sites, site_referrals(t.enrolments)).select(*SITE_COLUMNS)


def publish_site_feed(spark: SparkSession, root: str, path: str) -> None:
    """Write located sites as one JSON object per line, NULL fields kept."""
    sites = site_dataset(spark, root)
    write_json_records(sites.where(st.located(sites)), path)


def site_grid_clusters(spark: SparkSession, root: str, cell: float = 1.0) -> DataFrame:
    """Located sites clustered into grid cells with counts, referrals and centroids."""
    return st.cluster_sites(site_dataset(spark, root), cell)


def site_center(spark: SparkSession, root: str) -> DataFrame:
    """Map centre per country and overall."""
    return st.site_center(Tables(spark, root).sites)


def pending_geocodes(spark: SparkSession, root: str) -> DataFrame:
    """Site addresses that still need geocoding."""
    return st.pending_addresses(Tables(spark, root).sites)


def merge_geocodes(spark: SparkSession, root: str) -> DataFrame:
    """Stored site geocodes merged with the coordinates filled for the site map, one row per address."""
    t = Tables(spark, root)
    existing = st.geocode_rows(t.sites)
    filled = st.fill_coordinates(t.sites)
    return st.merge_geocodes(existing, st.geocode_rows(filled))


def geocode_sites(spark: SparkSession, root: str) -> DataFrame:
    """Every site located from the stored address list, by its full address or else by its city."""
    t = Tables(spark, root)
    return st.geocode_sites(t.sites, t.gazetteer).select("site_id", "latitude", "longitude", "matched")


def export_site_geocodes(spark: SparkSession, root: str, path: str) -> None:
    """Write the located sites as CSV with a header."""
    write_csv(geocode_sites(spark, root), path)
