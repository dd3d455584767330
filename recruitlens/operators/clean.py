"""General clean-up operators: conforming columns, renames, numeric coercion, recodes and rule rewrites."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, columns: Mapping[str, str], required: Sequence[str] = (),
            defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Select, order and rename columns (output name -> input name) in one projection.

    A missing required input column raises; a missing optional one becomes
    its default (NULL unless given).
    """
    defaults = defaults or {}
    present = set(df.columns)
    missing = [src for out, src in columns.items() if src not in present and out in required]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    cols = []
    for out, src in columns.items():
        if src in present:
            cols.append(F.col(f"`{src}`").alias(out))
        else:
            cols.append(F.lit(defaults.get(out)).alias(out))
    return df.select(*cols)


def rename_by_dictionary(df: DataFrame, dictionary: DataFrame, field: str = "field_name",
                         display: str = "display_name") -> DataFrame:
    """Lower-case column names, then map field names to display names; unmapped names stay.

    Only entries for the table's own columns are read, one for each.
    """
    own = dictionary.where(F.lower(field).isin([c.lower() for c in df.columns]) & F.col(display).isNotNull())
    names = {r["f"]: r["d"] for r in own.groupBy(F.lower(field).alias("f")).agg(F.min(display).alias("d")).collect()}
    return df.toDF(*[names.get(c.lower(), c.lower()) for c in df.columns])


def coerce_numeric(df: DataFrame, cols: Sequence[str], fill: float | None = None) -> DataFrame:
    """Parse columns as doubles; unparsable values and NaN become NULL, then optionally ``fill``."""
    out = {}
    for c in cols:
        v = F.col(c).cast("string").try_cast("double")
        v = F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)
        out[c] = F.coalesce(v, F.lit(float(fill))) if fill is not None else v
    return df.withColumns(out)


def override_by_prefix(df: DataFrame, id_col: str, mapping: Mapping[str, str], fallback: str,
                       out: str = "protocol", width: int = 3) -> DataFrame:
    """The first ``width`` characters of ``id_col`` choose the value through ``mapping``, else ``fallback``."""
    if not mapping:
        return df.withColumn(out, F.col(fallback))
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out, F.coalesce(F.try_element_at(m, F.substring(F.col(id_col), 1, width)), F.col(fallback)))


def recode(df: DataFrame, mappings: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Exact value replacement per column; other values, NULL included, pass through."""
    out = {}
    for c, table in mappings.items():
        expr = None
        for old, new in table.items():
            cond = F.col(c) == F.lit(old)
            expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
        out[c] = F.col(c) if expr is None else expr.otherwise(F.col(c))
    return df.withColumns(out)


def rewrite_rules(df: DataFrame, rules: Sequence[tuple[Column, Mapping[str, Column]]]) -> DataFrame:
    """Ordered rules: each tests a condition and sets one or more columns; later rules see earlier results."""
    for cond, sets in rules:
        hit = F.coalesce(cond, F.lit(False))
        df = df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})
    return df


def union_study_counts(a: DataFrame, b: DataFrame, key: str = "protocol", value: str = "study_rands",
                       on_conflict: str = "keep") -> DataFrame:
    """Distinct union of (key, value) rows from two sources.

    With ``on_conflict='keep'`` sources that disagree leave two rows for the
    key; ``'max'`` keeps one row with the larger value.
    """
    both = a.select(key, value).unionByName(b.select(key, value)).distinct()
    if on_conflict == "max":
        return both.groupBy(key).agg(F.max(value).alias(value))
    return both
