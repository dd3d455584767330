"""Score how likely people are to respond, from a model fitted on part of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recruitlens.operators.audience import feature_columns, in_exact_share, response_label
from recruitlens.operators.ranking import global_rank
from recruitlens.session import materialize

# Numbers are cut into so many ranges with about equal numbers of people, so the chance need not rise with them.
RANGES = 8
# Texts of a field that get a weight of their own; rarer ones have none.
MOST_TEXTS = 50
BANDS = 10


def profile_signs(people: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Conditions that describe a person: which frequent text a field has, or how many cuts a number exceeds.

    Missing values have a condition of their own. Cuts and texts come from
    ``people``; what reaches the driver is bounded by RANGES and MOST_TEXTS
    for each column.
    """
    kinds = dict(people.dtypes)
    text = [c for c in columns if kinds[c] == "string"]
    numbers = [c for c in columns if kinds[c] != "string"]
    signs = [F.col(f"`{c}`").isNull() for c in columns]
    if text:
        texts = F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").alias("text")) for c in text])
        counts = people.select(F.inline(texts)).where("text IS NOT NULL").groupBy("c", "text").agg(F.count(F.lit(1)).alias("n"))
        nth = F.expr("row_number() OVER (PARTITION BY c ORDER BY n DESC, text)")
        frequent = counts.withColumn("nth", nth).where(F.col("nth") <= MOST_TEXTS).orderBy("c", "text").collect()
        signs += [F.col(f"`{r['c']}`") == F.lit(r["text"]) for r in frequent]
    if numbers:
        shares = [i / RANGES for i in range(1, RANGES)]
        cuts = people.agg(*[F.percentile_approx(F.col(f"`{c}`").cast("double"), shares) for c in numbers]).first()
        signs += [F.col(f"`{c}`") > F.lit(cut) for c, own in zip(numbers, cuts) for cut in sorted(set(own or []))]
    return [F.coalesce(s, F.lit(False)).cast("double") for s in signs]


def response_scores(people: DataFrame, key: str = "person_id", target: str = "responded", test: float = 0.3,
                    seed: int = 42) -> DataFrame:
    """Per person: label, train or test, the estimated chance to respond, and the band of the score.

    A penalised logistic regression learns from the train people only; its
    chances need no further calibration. Bands number ten runs of people by
    falling score, larger runs first.
    """
    labelled = people.withColumn("_label", response_label(target))
    rows = materialize(in_exact_share(labelled, key, "_label", test, seed, "_test"))
    signs = profile_signs(rows.where(~F.col("_test")), feature_columns(people, (key, target)))
    # Fitting passes over these rows many times, so they are worked out once.
    fields = materialize(rows.select(key, F.col("_label").cast("double").alias("_label"), "_test",
                                     array_to_vector(F.array(*signs)).alias("features")))
    model = LogisticRegression(labelCol="_label", regParam=0.01, elasticNetParam=0.5, maxIter=50)
    scored = model.fit(fields.where(~F.col("_test"))).transform(fields).select(
        key, F.col("_label").cast("int").alias("label"), F.when(F.col("_test"), "test").otherwise("train").alias("split"),
        vector_to_array("probability")[1].alias("score"))
    return with_bands(scored, key)


def with_bands(scored: DataFrame, key: str, bands: int = BANDS) -> DataFrame:
    """Add the band, from 1: runs of rows by falling score whose sizes differ by at most one, larger ones first."""
    ranked = global_rank(scored, [F.col("score").desc(), F.col(key).asc()], "_rank")
    total = scored.count()
    size, larger = divmod(total, bands)
    place = F.col("_rank") - 1
    in_larger = F.floor(place / (size + 1))
    after = larger + F.floor((place - larger * (size + 1)) / max(size, 1))
    band = F.when(place < larger * (size + 1), in_larger).otherwise(after) + 1
    return ranked.withColumn("band", band.cast("int")).drop("_rank")
