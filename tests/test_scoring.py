"""Response scores: the quality on people set aside, and the bands."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from recruitlens.operators import scoring
from recruitlens.plans import audience


def test_bands_differ_by_one_at_most_with_larger_ones_first(spark):
    for n in (0, 3, 10, 47, 100):
        rows = spark.range(n).select(F.col("id").alias("person_id"), (F.col("id") % 7 / 7).alias("score"))
        found = scoring.with_bands(rows, "person_id").orderBy(F.desc("score"), "person_id").collect()
        want = [band + 1 for band in range(10) for _ in range(n // 10 + (band < n % 10))]
        assert [r.band for r in found] == want


def test_scores_hold_on_people_the_model_has_not_seen(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.1"
    scores = audience.response_scores(spark, folder).cache()
    people = spark.read.parquet(f"{folder}/people.parquet")
    assert scores.count() == people.count() == scores.select("person_id").distinct().count()
    unseen = scores.where("split = 'test'")
    ranking = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(unseen)
    score, label = unseen.agg(F.avg("score"), F.avg("label")).first()
    assert ranking >= 0.65 and abs(score - label) < 0.03
    audience.write_band_check(scores, f"{scratch}/bands")
    rates = [r.response_rate for r in spark.read.parquet(f"{scratch}/bands").orderBy("band").collect()]
    assert len(rates) == 10 and rates[0] > 3 * rates[-1]
    scores.unpersist()
