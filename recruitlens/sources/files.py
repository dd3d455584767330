"""File sources: exported CSV tables and project-list exports with escaped field names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types of an ad-results export.
AD_RESULTS = T.StructType([
    T.StructField("rank", T.StringType()), T.StructField("ad_id", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("image_url", T.StringType()), T.StructField("call_to_action", T.StringType()),
    T.StructField("sessions", T.DoubleType()), T.StructField("referrals", T.DoubleType()),
    T.StructField("segment_sessions", T.DoubleType()), T.StructField("segment_referrals", T.DoubleType()),
])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV whose quoted fields may hold line breaks, doubled quotes and blank lines.

    Records that span lines need ``multiLine``, which reads each file in one
    task; exports are written as many files when they are large.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("quote", '"').option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE").csv(path))


_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def readable_name(name: str) -> str:
    """Decode '_xHHHH_' escapes, lower-case, drop '#' and turn spaces into '_'."""
    decoded = _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), name)
    return decoded.lower().replace("#", "").strip().replace(" ", "_")


def _typed(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.BooleanType):
        low = F.lower(F.trim(c))
        return F.when(low.isin("true", "1", "yes"), F.lit(True)).when(low.isin("false", "0", "no"), F.lit(False))
    if isinstance(dtype, T.StringType):
        return c
    return c.try_cast("double").try_cast(dtype) if isinstance(dtype, T.DecimalType) else c.try_cast(dtype)


def read_projects(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a project-list export (JSON lines) into readable, typed columns.

    Every value is read as text first, so numbers written as text and as
    numbers both parse; unparsable values become NULL. Only names, not
    data, are handled on the driver.
    """
    raw = spark.read.option("primitivesAsString", True).json(path)
    renamed = raw.select(*[F.col(f"`{c}`").alias(readable_name(c)) for c in raw.columns])
    present = set(renamed.columns)
    return renamed.select(*[
        (_typed(F.col(f.name), f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])
