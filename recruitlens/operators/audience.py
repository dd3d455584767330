"""Audience files: cohort sizes, demographic profiles, affinity shares, samples and response drivers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recruitlens.functions.columns import safe_div
from recruitlens.operators.ranking import global_rank
from recruitlens.session import materialize

COHORT_PREFIX = "cohort_"
# Interest families of the audience file, as column-name prefixes.
AFFINITY_FAMILIES = ("hobby", "music", "owns", "occupation", "collect", "card", "diet", "mailorder",
                     "invest", "reading", "donor", "sport", "travel", "electronics", "purchase",
                     "group", "retail", "treatment")
# Age bands of the response model, right-closed: (low, high, label).
RESPONSE_AGE_BANDS = ((0, 18, "0-18"), (18, 30, "19-30"), (30, 45, "31-45"), (45, 60, "46-60"),
                      (60, 100, "60+"))
FLAG = "Y"
# Leading bits of a row's hash by which an exact share is cut: at most this many counts per group are ordered.
PREFIX_BITS = 16
# Distinct texts of a column that fit an expression; longer lists are joined.
MOST_LITERALS = 1000


def is_flag(c: str) -> Column:
    return F.col(c) == F.lit(FLAG)


def cohort_columns(people: DataFrame, prefix: str = COHORT_PREFIX) -> list[str]:
    """Flag columns whose name starts with ``prefix``, compared case-insensitively."""
    return [c for c in people.columns if c.lower().startswith(prefix.lower())]


def unpivot_counts(wide: DataFrame, columns: Sequence[str], name: str = "column",
                   value: str = "count") -> DataFrame:
    """Turn a one-row table of counts into (column, count) rows."""
    return wide.unpivot([], list(columns), name, value)


def cohort_sizes(people: DataFrame, prefix: str = COHORT_PREFIX) -> DataFrame:
    """People per cohort flag column, over every row; the name loses the prefix."""
    cols = cohort_columns(people, prefix)
    wide = people.agg(*[F.count_if(is_flag(c)).alias(c) for c in cols])
    long = unpivot_counts(wide, cols, "column", "people")
    return long.select(F.expr(f"substring(column, {len(prefix) + 1})").alias("cohort"),
                       F.col("people").cast("long"))


def age_as_of(as_of) -> Column:
    """(year(as_of) - birth_year) + (month(as_of) - birth_month) / 12; NULL if a part is missing."""
    d = F.lit(as_of).cast("date")
    return ((F.year(d) - F.col("birth_year")).cast("double")
            + (F.month(d) - F.col("birth_month")).cast("double") / F.lit(12.0))


def family_columns(columns: Sequence[str], families: Sequence[str] = AFFINITY_FAMILIES) -> dict[str, list[str]]:
    """Columns per family: those starting with the family name followed by '_'."""
    return {f: [c for c in columns if c.startswith(f + "_")] for f in families}


def affinity_label(column: str, family: str) -> str:
    """Column name without the family prefix and its '_', remaining '_' as spaces."""
    return column[len(family) + 1:].replace("_", " ")


def profile_rows(members: DataFrame, cohort: str, as_of, size: Column | None = None,
                 families: Sequence[str] = AFFINITY_FAMILIES) -> DataFrame:
    """(section, label, value) rows describing a set of cohort members.

    Sections: 'size', 'gender_count' and 'gender_mean_age' per stored
    gender (NULL its own label), 'headline' mean age, and one
    'affinity:<family>' section per interest family holding each flag's
    share of the family's 'Y' answers (zero counts give no row). The members
    are read once, into one row of sums for each gender; every figure comes
    from those few rows.
    """
    aged = members.withColumn("_age", age_as_of(as_of))
    fams = family_columns(members.columns, families)
    flag_cols = [c for cols in fams.values() for c in cols]
    gender = materialize(aged.groupBy("gender").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_age").alias("_ages"), F.count("_age").alias("_aged"),
        *[F.count_if(is_flag(c)).alias(c) for c in flag_cols]))
    wide = gender.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_size"), (F.sum("_ages") / F.nullif(F.sum("_aged"), F.lit(0))).alias("_mean_age"),
                      *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in flag_cols])
    head = wide.select(
        F.explode(F.array(
            F.struct(F.lit("size").alias("section"), F.lit(cohort[len(COHORT_PREFIX):] if cohort.startswith(COHORT_PREFIX) else cohort).alias("label"),
                     (size if size is not None else F.col("_size")).cast("double").alias("value")),
            F.struct(F.lit("headline").alias("section"), F.lit("mean_age").alias("label"),
                     F.col("_mean_age").cast("double").alias("value")))).alias("r")).select("r.*")
    gender_rows = gender.select(F.explode(F.array(
        F.struct(F.lit("gender_count").alias("section"), F.col("gender").alias("label"),
                 F.col("_n").cast("double").alias("value")),
        F.struct(F.lit("gender_mean_age").alias("section"), F.col("gender").alias("label"),
                 safe_div("_ages", "_aged").alias("value")))).alias("r")).select("r.*")
    out = head.unionByName(gender_rows)
    if flag_cols:
        family_of = F.create_map(*[x for f, cols in fams.items() for c in cols for x in (F.lit(c), F.lit(f))])
        label_of = F.create_map(*[x for f, cols in fams.items() for c in cols
                                  for x in (F.lit(c), F.lit(affinity_label(c, f)))])
        long = unpivot_counts(wide.select(*flag_cols), flag_cols, "column", "n")
        long = long.withColumns({"family": family_of[F.col("column")], "label": label_of[F.col("column")]})
        share = F.col("n") / F.sum("n").over(Window.partitionBy("family"))
        aff = (long.withColumn("value", share).where(F.col("n") > 0)
               .select(F.concat(F.lit("affinity:"), F.col("family")).alias("section"), "label",
                       F.col("value").cast("double")))
        out = out.unionByName(aff)
    return out


def hashed_sample(df: DataFrame, n: int, key: str, seed: int | str) -> DataFrame:
    """The n rows with the smallest md5 of '<seed>:<key>' (ties by key); all rows if fewer.

    Reproducible across runs and partitionings. Planned as a distributed
    top-n: each task keeps its n best rows before one merge.
    """
    h = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col(key).cast("string")))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def response_label(c: str = "responded") -> Column:
    return F.when(F.col(c) == F.lit(FLAG), F.lit(1)).otherwise(F.lit(0))


def response_age_band(age: str = "age") -> Column:
    expr = None
    for lo, hi, label in RESPONSE_AGE_BANDS:
        cond = (F.col(age) > lo) & (F.col(age) <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def response_counts(people: DataFrame, target: str = "responded", age: str = "age") -> DataFrame:
    """People per response label and age band: a dozen rows, from which rate_index and label_shares are worked out."""
    return people.groupBy(response_label(target).alias("label"), response_age_band(age).alias("band")).agg(
        F.count(F.lit(1)).alias("people"))


def rate_index(counts: DataFrame) -> DataFrame:
    """Response rate per age band over the overall rate, from response_counts; unbanded people count in the overall rate.

    Every band appears; an empty band gets NULL.
    """
    spark = counts.sparkSession
    per_band = counts.groupBy("band").agg(F.sum(F.col("label") * F.col("people")).alias("_pos"), F.sum("people").alias("_n"))
    whole = Window.partitionBy()
    # per_band holds one row per band plus one for unbanded ages, so this
    # window's single partition is bounded by the band list.
    per_band = per_band.withColumn("_overall", F.sum("_pos").over(whole) / F.sum("_n").over(whole))
    bands = spark.createDataFrame([(b[2], i) for i, b in enumerate(RESPONSE_AGE_BANDS)], "band string, _order int")
    joined = bands.join(per_band.where(F.col("band").isNotNull()), "band", "left")
    return joined.select(F.lit("age_index").alias("section"), F.col("band").alias("label"),
                         safe_div(F.col("_pos") / F.col("_n"), F.col("_overall")).alias("value"))


def feature_columns(people: DataFrame, exclude: Sequence[str] = ("person_id", "responded")) -> list[str]:
    return [c for c in people.columns if c not in exclude]


def class_balance(people: DataFrame, target: str = "responded") -> DataFrame:
    """Rows and share per response class, with the feature count on every row."""
    features = len(feature_columns(people, ("person_id", target)))
    return label_shares(response_counts(people, target), features)


def label_shares(counts: DataFrame, features: int) -> DataFrame:
    """Rows and share per response label, from response_counts."""
    counts = counts.groupBy("label").agg(F.sum("people").alias("rows"))
    return counts.select(F.col("label").cast("int"), "rows",
                         (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"),
                         F.lit(features).cast("int").alias("features"))


def encode_features(people: DataFrame, features: Sequence[str], target: str = "responded",
                    also: Sequence[str] = ()) -> DataFrame:
    """Label 1 for 'Y' else 0, and one ordinal code per feature; columns in ``also`` stay as they are.

    Text features get sorted codes (alphabetical, missing as its own value
    'None'); numeric features keep their value with missing as -1. Codes
    carry no nominal metadata, so trees split them as ordered values.
    """
    from pyspark.ml.feature import StringIndexer
    dtypes = dict(people.dtypes)
    text = [c for c in features if dtypes[c] == "string"]
    numeric = [c for c in features if dtypes[c] != "string"]
    df = people.select(*also, response_label(target).alias("label"),
                       *[F.coalesce(F.col(c), F.lit("None")).alias(c) for c in text],
                       *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in numeric])
    if text:
        indexer = StringIndexer(inputCols=text, outputCols=[f"{c}__code" for c in text],
                                stringOrderType="alphabetAsc", handleInvalid="keep")
        df = indexer.fit(df).transform(df)
        df = df.select(*also, "label", *[F.col(f"{c}__code").alias(c) for c in text], *numeric)
    return df.select(*also, "label", *[F.col(c).cast("double").alias(c) for c in features])


def in_exact_share(df: DataFrame, key: str, group: str, share: float, seed: int = 42,
                   out: str = "chosen") -> DataFrame:
    """Add ``out``: whether a row is among the chosen ``share`` of its group, rounded to a whole number of rows.

    Rows are chosen by the hash of ``seed`` and their key, smallest first, so
    the same rows always give the same choice. Instead of ordering a whole
    group in one task, rows are counted per group and leading bits of the
    hash. Those counts show the prefix at which the share is reached: rows
    below it are chosen, rows above are not, and only the rows with that very
    prefix are ordered.
    """
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(seed), F.col(key)))
    hashed = hashed.withColumn("_prefix", F.shiftright("_hash", 64 - PREFIX_BITS))
    counts = hashed.groupBy(F.col(group).alias("_group"), "_prefix").agg(F.count(F.lit(1)).alias("_n"))
    rising = Window.partitionBy("_group").orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumns({
        "_before": F.coalesce(F.sum("_n").over(rising), F.lit(0)),
        "_wanted": F.round(F.sum("_n").over(Window.partitionBy("_group")) * F.lit(share)).cast("long")})
    # One row for each group: where its share ends, and how many rows of that prefix still belong to it.
    last = (counts.where((F.col("_before") < F.col("_wanted")) & (F.col("_before") + F.col("_n") >= F.col("_wanted")))
            .select("_group", F.col("_prefix").alias("_last"), (F.col("_wanted") - F.col("_before")).alias("_rest")))
    rows = hashed.join(last, hashed[group].eqNullSafe(last["_group"]), "left")
    at_end = F.coalesce(F.col("_prefix") == F.col("_last"), F.lit(False))
    below = F.coalesce(F.col("_prefix") < F.col("_last"), F.lit(False))
    order = Window.partitionBy(group, "_hash_part").orderBy("_hash", key)
    ordered = (rows.where(at_end).withColumn("_hash_part", F.col("_prefix"))
               .withColumn(out, F.row_number().over(order) <= F.col("_rest")))
    return (rows.where(~at_end).withColumn(out, below).select(*df.columns, out)
            .unionByName(ordered.select(*df.columns, out)))


def display_names(columns: Sequence[str], dictionary: Mapping[str, str]) -> list[str]:
    """The dictionary's display name of each column, case ignored; without an entry, the name in lower case."""
    names = {field.lower(): name for field, name in dictionary.items()}
    return [names.get(c.lower(), c.lower()) for c in columns]


def text_codes(df: DataFrame, columns: Sequence[str], missing: str = "None") -> dict[str, Column | DataFrame]:
    """The position of each text among its column's distinct texts, from 0 and ascending by code point.

    The distinct texts of all columns come from one pass. A column with at
    most MOST_LITERALS of them gets an expression that looks the position up;
    any other gets a table (text, code) to join.
    """
    if not columns:
        return {}
    texts = F.array(*[F.struct(F.lit(i).alias("i"), F.coalesce(F.col(f"`{c}`"), F.lit(missing)).alias("text"))
                      for i, c in enumerate(columns)])
    distinct = materialize(df.select(F.inline(texts)).distinct())
    sizes = {r["i"]: r["n"] for r in distinct.groupBy("i").agg(F.count(F.lit(1)).alias("n")).collect()}
    short = [i for i, n in sizes.items() if n <= MOST_LITERALS]
    known: dict[int, list[str]] = {}
    for r in distinct.where(F.col("i").isin(short)).orderBy("i", "text").collect():
        known.setdefault(r["i"], []).append(r["text"])
    codes: dict[str, Column | DataFrame] = {}
    for i, c in enumerate(columns):
        if i in known or i not in sizes:
            text = F.coalesce(F.col(f"`{c}`"), F.lit(missing))
            codes[c] = F.array_position(F.array(*[F.lit(t) for t in known.get(i, [missing])]), text) - 1
        else:
            ranked = global_rank(distinct.where(F.col("i") == i).select("text"), [F.col("text").asc()], "code")
            codes[c] = ranked.withColumn("code", F.col("code") - 1)
    return codes


def training_rows(people: DataFrame, dictionary: Mapping[str, str], key: str = "person_id",
                  target: str = "responded", test: float = 0.3, seed: int = 42) -> DataFrame:
    """(key, label, split, features): every other column as a named number, in stored order.

    Numbers stay as they are, missing ones included. Texts are encoded by
    ``text_codes``. ``split`` puts the share ``test`` of each label aside.
    """
    columns = feature_columns(people, (key, target))
    text = [c for c, kind in people.dtypes if kind == "string" and c in columns]
    rows = people
    values = {c: F.col(f"`{c}`").cast("double") for c in columns}
    for c, code in text_codes(people, text).items():
        if isinstance(code, DataFrame):
            name = f"_code_{columns.index(c)}"
            table = code.select(F.col("text").alias("_text"), F.col("code").alias(name))
            rows = rows.join(table, F.coalesce(rows[f"`{c}`"], F.lit("None")) == table["_text"], "left").drop("_text")
            code = F.col(name)
        values[c] = code.cast("double")
    features = F.array(*[F.struct(F.lit(name).alias("name"), values[c].alias("value"))
                         for c, name in zip(columns, display_names(columns, dictionary))])
    labelled = rows.select(key, response_label(target).alias("label"), features.alias("features"))
    split = in_exact_share(labelled, key, "label", test, seed, "_test")
    return split.select(key, "label", F.when(F.col("_test"), "test").otherwise("train").alias("split"), "features")


def feature_importance(encoded: DataFrame, features: Sequence[str], trees: int = 100, seed: int = 42,
                       max_depth: int = 5, max_bins: int = 64) -> list[tuple[str, float]]:
    """Random-forest impurity importances per feature, descending; they sum to 1."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(encoded)
    model = RandomForestClassifier(numTrees=trees, seed=seed, featureSubsetStrategy="sqrt",
                                   maxDepth=max_depth, maxBins=max_bins, labelCol="label",
                                   featuresCol="features").fit(assembled)
    values = model.featureImportances.toArray()
    pairs = [(f, float(v)) for f, v in zip(features, values)]
    return sorted(pairs, key=lambda p: (-p[1], p[0]))
