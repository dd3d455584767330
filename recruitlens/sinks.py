"""Sinks: CSV exports, JSON-lines feeds, month-partitioned tables and versioned snapshots."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recruitlens.session import sub_path
from recruitlens.sources.files import read_csv

RUN_ID_FORMAT = "%Y%m%dT%H%M%S"


def write_csv(df: DataFrame, *paths: str, single_file: bool = False) -> None:
    """UTF-8 CSV with a header to one or more destinations.

    Text with quotes, separators or line breaks is quoted and inner quotes
    are doubled, so multi-line fields survive a round trip. With several
    destinations the result is computed once and kept while it is written.
    """
    out = df.coalesce(1) if single_file else df
    if len(paths) > 1:
        out = out.persist()
    try:
        for p in paths:
            (out.write.mode("overwrite").option("header", True).option("escape", '"')
             .option("quoteAll", False).option("encoding", "UTF-8").csv(p))
    finally:
        if len(paths) > 1:
            out.unpersist()


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row, NULL fields kept, as a feed for map front ends."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def publish_snapshot(df: DataFrame, root: str, run_ts: dt.datetime) -> None:
    """Publish ``df`` as one run under ``root``.

    Runs are partitions keyed by the run time, written with dynamic partition
    overwrite: earlier runs stay readable and publishing the same run again
    replaces only that run.
    """
    run_id = run_ts.strftime(RUN_ID_FORMAT)
    (df.withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz"))
     .withColumn("run_id", F.lit(run_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(root))


def read_snapshot_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every published run, with its run_ts."""
    return spark.read.parquet(root).drop("run_id")


def read_snapshot(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """One published run: the given one, or the latest."""
    runs = spark.read.parquet(root)
    if run_ts is None:
        latest = runs.agg(F.max("run_id")).first()[0]
        return runs.where(F.col("run_id") == F.lit(latest)).drop("run_id")
    return runs.where(F.col("run_id") == F.lit(run_ts.strftime(RUN_ID_FORMAT))).drop("run_id")


# --- sets of tables ------------------------------------------------------

# One row for each completed publication: where its tables are and what columns they have.
PUBLICATIONS = "run_ts timestamp_ntz, published_at timestamp_ntz, folder string, schemas map<string,string>"


def publish_tables(tables: Mapping[str, DataFrame], root: str, run_ts: dt.datetime) -> None:
    """Publish several tables as one run: readers see all of them or none.

    The tables are written as CSV into a folder of their own. Only then is
    the run entered in the list of publications, in one write of one row.
    After a stop in between, readers still see the earlier runs. Publishing a
    run again adds a later entry for it, which replaces the earlier one.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = f"{run_ts.strftime(RUN_ID_FORMAT)}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        write_csv(table, sub_path(root, "tables", folder, name))
    entry = (run_ts, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), folder,
             {name: table.schema.json() for name, table in tables.items()})
    spark.createDataFrame([entry], PUBLICATIONS).coalesce(1).write.mode("append").parquet(sub_path(root, "publications"))


def _publications(spark: SparkSession, root: str) -> DataFrame:
    """The last entry of each run."""
    entries = spark.read.schema(PUBLICATIONS).parquet(sub_path(root, "publications"))
    last = F.max_by(F.struct("folder", "schemas"), F.struct("published_at", "folder"))
    return entries.groupBy("run_ts").agg(last.alias("entry")).select("run_ts", "entry.*")


def published_runs(spark: SparkSession, root: str) -> list[tuple[dt.datetime, list[str]]]:
    """Run times, ascending, with the names of their tables; one small row is read for each run."""
    return [(r["run_ts"], sorted(r["schemas"])) for r in _publications(spark, root).orderBy("run_ts").collect()]


def read_published(spark: SparkSession, root: str, run_ts: dt.datetime, name: str) -> DataFrame:
    """One table of a published run."""
    entry = _publications(spark, root).where(F.col("run_ts") == F.lit(run_ts).cast("timestamp_ntz")).first()
    if entry is None or name not in entry["schemas"]:
        raise ValueError(f"no table {name} was published for {run_ts}")
    schema = T.StructType.fromJson(json.loads(entry["schemas"][name]))
    return read_csv(spark, sub_path(root, "tables", entry["folder"], name), schema)
