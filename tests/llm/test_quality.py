"""Co-trained quality classifiers on held-out invented documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from recruitlens.llm import quality


def invented(n, seed):
    """Documents of made-up words; unfit ones hold a word of a small list, or are shouted. Source s9 is mostly unfit."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 80))]
        unfit = rng.random() < 0.3
        if unfit and i % 2:
            words[rng.randrange(len(words))] = rng.choice(["zzgrump", "zzgrumpily", "qqsnarl"])
        text = " ".join(words)
        source = "s9" if unfit and rng.random() < 0.7 else f"s{rng.randint(0, 8)}"
        rows.append((i, text.upper() + "!!" if unfit and not i % 2 else text, source, len(text), unfit))
    return rows


def test_held_out_accuracy(spark):
    rows = invented(4_000, 1)
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, source string, keep long")
    labels = spark.createDataFrame([(i, int(not u or i % 2), int(u and i % 2)) for i, *_, u in rows if i % 3],
                                   "doc_id long, quality int, toxic int")
    judged = quality.judge_documents(docs, labels, ("source",)).collect()
    held = [(r.keep, rows[r.doc_id][4]) for r in judged if r.doc_id % 3 == 0]
    assert sum(not keep for keep, unfit in held if unfit) > 0.85 * sum(unfit for _, unfit in held)
    assert sum(not keep for keep, unfit in held if not unfit) < 0.03 * len(held)


def test_words_are_learned_from_unlabelled_documents_of_a_telling_source(spark):
    """Only unlabelled documents hold the word 'vvsneer', all of one source that is known to be unfit."""
    rows = invented(3_000, 2)
    docs = [(i, text, "bad" if unfit else "good") for i, text, _, _, unfit in rows]
    docs = [(i, f"{text} vvsneer" if source == "bad" and i % 2 else text, source) for i, text, source in docs]
    docs += [(9_000, "a calm word", "new"), (9_001, "a calm word vvsneer", "new")]
    labels = spark.createDataFrame([(i, int(not u), 0) for i, *_, u in rows if i % 2 == 0], "doc_id long, quality int, toxic int")
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    score = {r.doc_id: r.text_score for r in quality.judge_documents(frame, labels, ("source",)).collect()}
    assert score[9_001] > score[9_000] + 2


def test_exchange_counts_what_the_other_view_is_sure_about(spark):
    rows = invented(600, 3)
    frame = spark.createDataFrame([(t, s) for _, t, s, *_ in rows], "_text string, source string").repartition(5)
    frame = frame.withColumn("_metadata", quality.metadata_features(frame, ("source",)))
    table = frame.select("_text", "_metadata").toPandas()
    source = sorted({slot for m in table["_metadata"] for slot in m})
    metadata = quality.Classifier(np.array(source), np.where(np.arange(len(source)) % 3 == 0, 9.0, -9.0), 0.0)
    silent = quality.Classifier(np.zeros(1, dtype=np.int64), np.zeros(1), 0.0)
    counts = {0: Counter(), 1: Counter()}
    totals = Counter()
    for text, (slot,) in zip(table["_text"], table["_metadata"]):
        kind = int(source.index(slot) % 3 == 0)
        totals[kind] += 1
        counts[kind].update(set(quality.text_features(pa.array([text]))[1].tolist()))
    arrays = [np.array([counts[kind][slot] for slot in range(quality.SLOTS)]) for kind in (0, 1)]
    want = quality.taught(*arrays, totals[0], totals[1])
    words, nothing = quality.exchange(frame, (silent, metadata))
    assert np.array_equal(words.slots, want.slots) and np.allclose(words.weights, want.weights)
    assert not nothing.weights.any()


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "a", 0), (2, "", "a", 0), (None, "x " * 200_000, "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    labels = spark.createDataFrame([(1, 1, None), (2, None, None)], "doc_id long, quality int, toxic int")
    kept = quality.drop_unfit(docs, labels, ("source", "n_chars"))
    assert kept.columns == docs.columns and kept.count() == 4
    assert quality.drop_unfit(docs.limit(0), labels, ("source",)).count() == 0
    clashing = docs.select("doc_id", "text", F.col("source").alias("keep"), F.col("n_chars").alias("unfit"))
    kept = quality.drop_unfit(clashing, labels, ("keep", "unfit"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, clashing.collect()))
