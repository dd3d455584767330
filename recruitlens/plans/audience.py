"""Audience jobs: cohort sizes, cohort profiles (whole or sampled), class balance and response drivers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.operators import audience as au
from recruitlens.operators import scoring
from recruitlens.session import materialize
from recruitlens.sources.tables import Tables

DEFAULT_COHORT = "cohort_uc_sufferer"
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """People per audience cohort flag, over all people."""
    return au.cohort_sizes(Tables(spark, root).people)


def audience_profile(spark: SparkSession, root: str, cohort: str = DEFAULT_COHORT,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Size, gender counts and ages, and affinity shares of one cohort."""
    people = Tables(spark, root).people
    members = people.where(au.is_flag(cohort))
    return au.profile_rows(members, cohort, as_of)


def sampled_audience_profile(spark: SparkSession, root: str, cohort: str = DEFAULT_COHORT,
                             as_of=DEFAULT_AS_OF, n: int = 200, seed: int = 42) -> DataFrame:
    """The cohort profile over a reproducible sample of n members; 'size' still counts the whole cohort."""
    people = Tables(spark, root).people
    members = people.where(au.is_flag(cohort))
    size = members.agg(F.count(F.lit(1))).first()[0]
    sample = au.hashed_sample(members, n, "person_id", seed)
    return au.profile_rows(sample, cohort, as_of, size=F.lit(size))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Share of each response class with row and feature counts."""
    return au.class_balance(Tables(spark, root).people)


# Display names of profile fields in the training set.
FIELD_NAMES = {"GENDER": "Gender", "BIRTH_YEAR": "Year of Birth", "HOBBY_GARDENING": "Hobby - Gardening"}


def audience_training_set(spark: SparkSession, root: str, dictionary: Mapping[str, str] = FIELD_NAMES,
                          seed: int = 42) -> DataFrame:
    """One row per person for model training: label, train or test, and all profile fields as named numbers.

    Of the people with each label, exactly 30% are set aside for tests. The
    choice depends on the people alone, not on the order of their rows.
    """
    return au.training_rows(Tables(spark, root).people, dictionary, seed=seed)


def response_scores(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """How likely each person is to respond, learned from 70% of the people and banded from 1 (likeliest) to 10."""
    return scoring.response_scores(Tables(spark, root).people, seed=seed)


def write_band_check(scores: DataFrame, path: str) -> None:
    """Write the response rate and mean score per band over the people that the model has not learned from."""
    (scores.where("split = 'test'").groupBy("band")
     .agg(F.count(F.lit(1)).alias("people"), F.avg("label").alias("response_rate"), F.avg("score").alias("mean_score"))
     .write.mode("overwrite").parquet(path))


def audience_drivers(spark: SparkSession, root: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """Age-band response index, ranked feature importances and class balance as (section, label, value)."""
    people = Tables(spark, root).people
    features = au.feature_columns(people)
    responses = materialize(au.response_counts(people))
    index = au.rate_index(responses)
    balance = au.label_shares(responses, len(features))
    classes = balance.select(F.lit("class").alias("section"), F.col("label").cast("string").alias("label"),
                             F.col("share").alias("value"))
    counts = balance.agg(F.sum("rows").alias("rows"), F.first("features").alias("features"))
    count_rows = counts.select(F.explode(F.array(
        F.struct(F.lit("class").alias("section"), F.lit("rows").alias("label"), F.col("rows").cast("double").alias("value")),
        F.struct(F.lit("class").alias("section"), F.lit("features").alias("label"), F.col("features").cast("double").alias("value")),
    )).alias("r")).select("r.*")
    encoded = materialize(au.encode_features(people, features, also=("person_id",)))
    train = materialize(au.in_exact_share(encoded, "person_id", "label", 0.7, seed, "_train").where("_train"))
    importances = au.feature_importance(train, features, trees, seed)
    imp = spark.createDataFrame([("importance", f, v) for f, v in importances],
                                "section string, label string, value double")
    return index.unionByName(classes).unionByName(count_rows).unionByName(imp)
