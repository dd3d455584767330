"""Site geography: addresses, coordinate filling, tiers, centres, grid clusters and geocode lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recruitlens.functions.columns import country_gb
from recruitlens.operators.dedupe import keep_first

# Map colour per (potential tier, enrolling tier), compared case-insensitively.
TIER_COLOURS = {("high", "high"): "green", ("high", "low"): "lightgreen",
                ("low", "high"): "orange", ("low", "low"): "red"}
DEFAULT_COLOUR = "blue"


def full_address(address: str = "address", city: str = "city", zip_: str = "zip",
                 country: str = "country_code") -> Column:
    """'address, city, zip, country' with the UK spelt GB; NULL if any part is NULL."""
    return F.concat(F.col(address), F.lit(", "), F.col(city), F.lit(", "), F.col(zip_), F.lit(", "),
                    country_gb(country))


def lookup_text() -> Column:
    """The full address, else 'city, country' when only the street address or zip is missing."""
    city_only = F.when(F.col("city").isNotNull() & F.col("country_code").isNotNull(),
                       F.concat(F.col("city"), F.lit(", "), country_gb("country_code")))
    return F.coalesce(full_address(), city_only)


def located(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> Column:
    return F.col(lat).isNotNull() & F.col(lon).isNotNull()


def fill_coordinates(sites: DataFrame) -> DataFrame:
    """Stored coordinates when both are present; else the medians of located sites in the same
    city and country (exact text); else NULL. Both coordinates always come from the same source."""
    keyed = sites.withColumn("_cc", country_gb("country_code"))
    centres = (keyed.where(located(keyed) & F.col("city").isNotNull() & F.col("_cc").isNotNull())
               .groupBy(F.col("city").alias("_city"), F.col("_cc").alias("_ccc"))
               .agg(F.median("latitude").alias("_mlat"), F.median("longitude").alias("_mlon")))
    joined = keyed.join(centres, (keyed["city"] == centres["_city"]) & (keyed["_cc"] == centres["_ccc"]), "left")
    own = located(joined)
    return joined.withColumns({
        "latitude": F.when(own, F.col("latitude")).otherwise(F.col("_mlat")),
        "longitude": F.when(own, F.col("longitude")).otherwise(F.col("_mlon")),
    }).drop("_cc", "_city", "_ccc", "_mlat", "_mlon")


def tier_colour(potential: str = "potential_tier", enrolling: str = "enrolling_tier") -> Column:
    p, e = F.lower(F.col(potential)), F.lower(F.col(enrolling))
    expr = None
    for (a, b), colour in TIER_COLOURS.items():
        cond = (p == a) & (e == b)
        expr = F.when(cond, F.lit(colour)) if expr is None else expr.when(cond, F.lit(colour))
    return F.coalesce(expr.otherwise(F.lit(DEFAULT_COLOUR)), F.lit(DEFAULT_COLOUR))


def site_markers(sites: DataFrame, referrals: DataFrame) -> DataFrame:
    """Sites with filled coordinates, tier colour, referral count and a display label."""
    filled = fill_coordinates(sites)
    out = filled.join(referrals, "site_id", "left").withColumn(
        "referrals", F.coalesce(F.col("referrals"), F.lit(0)).cast("long"))
    label = F.concat(F.col("name"), F.lit(" ("), F.col("referrals").cast("string"), F.lit(" referrals)"))
    return out.withColumns({"colour": tier_colour(), "label": label})


def site_center(sites: DataFrame, all_label: str = "ALL") -> DataFrame:
    """Per country (UK as GB, NULL its own group) and overall: separate medians of latitude and longitude."""
    keyed = sites.withColumn("country_code", country_gb("country_code"))
    rolled = keyed.rollup("country_code").agg(
        F.grouping("country_code").alias("_total"),
        F.median("latitude").alias("center_lat"), F.median("longitude").alias("center_lon"),
        F.count(F.lit(1)).alias("sites"))
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit(all_label)).otherwise(F.col("country_code")).alias("country_code"),
        "center_lat", "center_lon", "sites")


def cluster_sites(markers: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Site count, referral total and centroid per grid cell of located sites."""
    pts = markers.where(located(markers))
    d = F.lit(float(cell_degrees))
    return (pts.groupBy(F.floor(F.col("latitude") / d).cast("long").alias("cell_lat"),
                        F.floor(F.col("longitude") / d).cast("long").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("sites"), F.sum("referrals").cast("long").alias("referrals"),
                 F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon")))


def pending_addresses(sites: DataFrame) -> DataFrame:
    """Distinct lookup texts of unlocated sites that no located site has as its own lookup text."""
    keyed = sites.withColumn("lookup", lookup_text())
    done = keyed.where(located(keyed) & F.col("lookup").isNotNull()).select("lookup").distinct()
    todo = keyed.where(~located(keyed) & F.col("lookup").isNotNull()).select("lookup").distinct()
    return todo.join(done, "lookup", "left_anti")


def merge_geocodes(existing: DataFrame, new: DataFrame, prefer: str = "existing") -> DataFrame:
    """One row per full address from stored and newly resolved geocodes.

    Resolved rows (both coordinates) beat unresolved ones; then the
    preferred source; then the lowest site_id. Inputs hold
    (full_address, latitude, longitude, site_id).
    """
    rank = {"existing": 0, "new": 1} if prefer == "existing" else {"existing": 1, "new": 0}
    both = (existing.withColumn("source", F.lit("existing")).withColumn("_src", F.lit(rank["existing"]))
            .unionByName(new.withColumn("source", F.lit("new")).withColumn("_src", F.lit(rank["new"]))))
    both = both.where(F.col("full_address").isNotNull()).withColumn("_resolved", located(both).cast("int"))
    best = keep_first(both, ["full_address"], [F.col("_resolved").desc(), F.col("_src").asc(),
                                               F.col("site_id").asc()])
    return best.select("full_address", "latitude", "longitude", "source")


def geocode_rows(sites: DataFrame, cols: Sequence[str] = ("site_id", "latitude", "longitude")) -> DataFrame:
    return sites.select(full_address().alias("full_address"), *cols)


def geocode_sites(sites: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates from a stored address list: by the full address, else by 'city, country', else NULL.

    Only entries with both coordinates take part, so an address that was
    looked up in vain leaves its site to the city's entry, and the two
    coordinates always come from one entry. ``matched`` says which text gave
    them. The list holds one row per address.
    """
    points = gazetteer.where(located(gazetteer)).select("address", F.struct("latitude", "longitude").alias("_point"))
    by_address, by_city = (points.select(F.col("address").alias(f"_{k}"), F.col("_point").alias(f"_by_{k}"))
                           for k in ("full", "city"))
    city = F.concat(F.col("city"), F.lit(", "), country_gb("country_code"))
    keyed = sites.drop("latitude", "longitude").withColumns({"_full_key": full_address(), "_city_key": city})
    found = (keyed.join(by_address, F.col("_full_key") == F.col("_full"), "left")
             .join(by_city, F.col("_city_key") == F.col("_city"), "left"))
    point = F.coalesce("_by_full", "_by_city")
    matched = F.when(F.col("_by_full").isNotNull(), "address").when(F.col("_by_city").isNotNull(), "city")
    return (found.withColumns({"latitude": point["latitude"], "longitude": point["longitude"], "matched": matched})
            .drop("_full_key", "_city_key", "_full", "_city", "_by_full", "_by_city"))
