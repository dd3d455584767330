import pytest
from pyspark.sql import functions as F

from recruitlens.operators import clean as cl
from recruitlens.operators import sites as st


def test_conform_requires_and_defaults(spark):
    df = spark.createDataFrame([(1, "a")], "Id long, Name string")
    out = cl.conform(df, {"id": "Id", "name": "Name", "tier": "Tier"}, required=["id"], defaults={"tier": "blue"})
    assert out.columns == ["id", "name", "tier"] and out.collect()[0].tier == "blue"
    with pytest.raises(ValueError):
        cl.conform(df, {"x": "Missing"}, required=["x"])


def test_rename_by_dictionary(spark):
    df = spark.createDataFrame([(1, 2)], "AGE_BAND long, other long")
    d = spark.createDataFrame([("age_band", "Age band")], "field_name string, display_name string")
    assert cl.rename_by_dictionary(df, d).columns == ["Age band", "other"]


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("12.5",), ("n/a",), (None,), ("NaN",)], "v string")
    assert [r.v for r in cl.coerce_numeric(df, ["v"]).collect()] == [12.5, None, None, None]
    assert [r.v for r in cl.coerce_numeric(df, ["v"], fill=0).collect()] == [12.5, 0.0, 0.0, 0.0]


def test_override_by_prefix_and_recode(spark):
    df = spark.createDataFrame([("AB1-0001", "P1", "GB"), ("ZZ9-1", "P2", "UK"), (None, "P3", None)],
                               "screening_id string, study_id string, c string")
    out = cl.override_by_prefix(df, "screening_id", {"AB1": "PX"}, "study_id")
    assert [r.protocol for r in out.collect()] == ["PX", "P2", "P3"]
    assert [r.c for r in cl.recode(df, {"c": {"UK": "GB"}}).collect()] == ["GB", "GB", None]


def test_rewrite_rules_see_earlier_results(spark):
    df = spark.createDataFrame([("fb", "x")], "source string, medium string")
    rules = [(F.col("source") == "fb", {"source": F.lit("facebook")}),
             (F.col("source") == "facebook", {"medium": F.lit("social")})]
    assert tuple(cl.rewrite_rules(df, rules).collect()[0]) == ("facebook", "social")


def test_union_study_counts_conflicts(spark):
    a = spark.createDataFrame([("P", 3), ("Q", 1)], "protocol string, study_rands long")
    b = spark.createDataFrame([("P", 4), ("Q", 1)], "protocol string, study_rands long")
    assert cl.union_study_counts(a, b).count() == 3
    assert {tuple(r) for r in cl.union_study_counts(a, b, on_conflict="max").collect()} == {("P", 4), ("Q", 1)}


def test_geocode_sites_uses_complete_entries_only(spark):
    sites = spark.createDataFrame(
        [(1, "1 Main St", "Leeds", "LS1", "UK"), (2, None, "Leeds", "LS2", "GB"), (3, "x", "Nowhere", "1", "FR"),
         (4, "2 Main St", "Leeds", "LS1", "GB"), (5, "3 Main St", "Leeds", "LS1", "GB"), (6, "x", None, "1", "FR")],
        "site_id long, address string, city string, zip string, country_code string")
    gaz = spark.createDataFrame([("1 Main St, Leeds, LS1, GB", 1.0, 2.0), ("Leeds, GB", 3.0, 4.0), ("Nowhere, FR", 1.0, None),
                                 ("2 Main St, Leeds, LS1, GB", None, None), ("3 Main St, Leeds, LS1, GB", 9.0, None)],
                                "address string, latitude double, longitude double")
    got = {r.site_id: (r.latitude, r.longitude, r.matched) for r in st.geocode_sites(sites, gaz).collect()}
    city = (3.0, 4.0, "city")
    assert got == {1: (1.0, 2.0, "address"), 2: city, 3: (None,) * 3, 4: city, 5: city, 6: (None,) * 3}
