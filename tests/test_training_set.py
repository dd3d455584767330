"""The audience training set: exact shares, codes and names, on made-up people."""

import random

from pyspark.sql import functions as F

from recruitlens.operators import audience as au
from recruitlens.plans import audience


def test_exact_share_of_each_group_whatever_the_row_order(spark, monkeypatch):
    rows = [(i, "a" if i % 10 else "b") for i in range(1_003)] + [(2_000, None), (2_001, "c")]
    for bits in (1, 16):  # few prefixes: most rows share the one at which the share ends
        monkeypatch.setattr(au, "PREFIX_BITS", bits)
        chosen = []
        for order in (1, 2):
            random.Random(order).shuffle(rows)
            people = spark.createDataFrame(rows, "person_id long, label string").repartition(order + 2)
            found = au.in_exact_share(people, "person_id", "label", 0.3)
            assert found.count() == len(rows)
            chosen.append({r.person_id for r in found.where("chosen").collect()})
        assert chosen[0] == chosen[1]
        label = dict(rows)
        sizes = {g: sum(label[i] == g for i in chosen[0]) for g in ("a", "b", "c")}
        assert sizes == {"a": round(0.3 * 902), "b": round(0.3 * 101), "c": 0}


def test_codes_follow_code_points_and_names_the_dictionary(spark, monkeypatch):
    people = spark.createDataFrame(
        [(1, "Y", "é", 1980, None), (2, "y", None, None, "b"), (3, None, "Z", 1990, "a"), (4, "Y", "a", 7, "a")],
        "person_id long, responded string, Hobby string, birth_year int, `odd.name` string")
    want = {1: (1, [3.0, 1980.0, 0.0]), 2: (0, [0.0, None, 2.0]), 3: (0, [1.0, 1990.0, 1.0]), 4: (1, [2.0, 7.0, 1.0])}
    for literals in (1_000, 1):  # few and many distinct texts
        monkeypatch.setattr(au, "MOST_LITERALS", literals)
        found = au.training_rows(people, {"HOBBY": "Pastime"}).collect()
        assert {r.person_id: (r.label, [f.value for f in r.features]) for r in found} == want
        assert {tuple(f.name for f in r.features) for r in found} == {("Pastime", "birth_year", "odd.name")}


def test_training_set_of_the_audience_file(spark, small):
    found = audience.audience_training_set(spark, small)
    people = spark.read.parquet(f"{small}/people.parquet")
    assert found.count() == people.count()
    for r in found.groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("test")).collect():
        assert abs(r.test - 0.3 * r.n) < 1
    assert [f.name for f in found.first().features][:2] == ["Gender", "Year of Birth"]
    assert len(found.first().features) == len(people.columns) - 2
