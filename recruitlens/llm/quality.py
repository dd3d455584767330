"""Classify documents as fit or unfit for training, by two classifiers that teach each other."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.llm.shared import ALPHANUMERIC, SEPARATOR, add_columns, joined_bytes, mix, text_slices, word_hashes
from recruitlens.session import materialize

#: Labelled rows that the classifiers are fitted on at most. They label all other rows for each other.
LABELLED_ROWS = 10_000

#: Rounds of exchange, and the calibrated probability from which on one classifier's label is passed to the other.
ROUNDS = 2
CONFIDENT = 0.98

#: Share of the labelled rows that is held out to calibrate the classifiers and to set the threshold.
HELD_OUT = 0.25

#: Precision that rejections must have on the held-out rows: clean documents are worth more than caught ones.
PRECISION = 0.985

#: Features are hashed to so many slots.
SLOTS = 2 ** 20

#: Columns that a judgement adds to the documents.
JUDGED = ("text_score", "metadata_score", "unfit", "keep")

_SHARES = np.array([0.002, 0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.4])


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and slots of what occurs in each text: words, beginnings of words, and how it is written.

    How it is written: the shares of capitals, digits, other signs and line feeds, repeated words and the length, each
    as a step on a scale.
    """
    data, starts = joined_bytes(texts)
    begin, end, words = word_hashes(data, ALPHANUMERIC)
    row = np.searchsorted(starts, begin, side="right") - 1
    rows, slots = [row], [words]
    for size in (4, 5):  # beginnings, which inflected and compound forms share
        long = np.flatnonzero(end - begin > size)
        head = np.full(len(long), size, dtype=np.uint64)
        for k in range(size):
            head = head << np.uint64(8) | (data[begin[long] + k] | np.uint8(32)).astype(np.uint64)
        rows.append(row[long])
        slots.append(mix(head))
    each = np.arange(len(texts))
    size = np.maximum(1, np.diff(starts) - 1)
    signs = (data > 32) & (data < 128) & (ALPHANUMERIC[data] == SEPARATOR)
    feeds = data == 10
    feeds[starts[1:] - 1] = False  # those that stand between the texts
    kinds = [(data >= 65) & (data <= 90), (data >= 48) & (data <= 57), signs, feeds]
    steps = [np.digitize(np.add.reduceat(k.astype(np.int64), starts[:-1]) / size, _SHARES) for k in kinds]
    order = np.lexsort((words, row))
    again = np.concatenate(([False], (words[order][1:] == words[order][:-1]) & (row[order][1:] == row[order][:-1])))
    count = np.bincount(row, minlength=len(texts))
    steps.append((10 * np.bincount(row[order], again, len(texts)) / np.maximum(1, count)).astype(np.int64))
    steps.append(np.log2(size).astype(np.int64))
    for kind, step in enumerate(steps):
        rows.append(each)
        slots.append(mix(np.uint64(1_000_003 * (kind + 1)) + step.astype(np.uint64)))
    return np.concatenate(rows), (np.concatenate(slots) >> np.uint64(44)).astype(np.int64)


def _once(row: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each slot of a row once."""
    return np.divmod(np.unique(row * SLOTS + slot), SLOTS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Classifier:
    """Logistic regression on the presence of features. The score is the log odds that a document is unfit."""
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, row: np.ndarray, slot: np.ndarray, n: int) -> np.ndarray:
        """Log odds of n rows."""
        at = np.minimum(np.searchsorted(self.slots, slot), len(self.slots) - 1)
        used = self.slots[at] == slot
        row, at = _once(row[used], at[used])
        return self.bias + np.bincount(row, self.weights[at], n)


def _descend(row, column, columns, y, penalty, steps=200):
    """Weights of a penalised logistic regression, by gradient descent with momentum and a step size per weight."""
    weights, bias = np.zeros(columns), 0.0
    speed, size = np.zeros(columns + 1), np.full(columns + 1, 1e-8)
    for _ in range(steps):
        error = _sigmoid(bias + np.bincount(row, weights[column], len(y))) - y
        slope = np.append(np.bincount(column, error[row], columns) + penalty * weights, error.sum()) / len(y)
        size = np.maximum(0.99 * size, np.abs(slope))
        speed = 0.9 * speed - 0.02 * slope / size * np.minimum(1, size * 1e4)
        weights, bias = weights + speed[:-1], bias + speed[-1]
    return weights, bias


def fit(row: np.ndarray, slot: np.ndarray, y: np.ndarray) -> Classifier:
    """Fit a classifier on the features that tell the classes apart more than chance would (log-likelihood ratio)."""
    n, share = np.bincount(slot, minlength=SLOTS), y.mean()
    unfit = np.bincount(slot, y[row], SLOTS)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.nan_to_num(unfit * np.log(unfit / (n * share)))
                     + np.nan_to_num((n - unfit) * np.log((n - unfit) / (n * (1 - share)))))
    chosen = np.flatnonzero((n >= 4) & (ratio > 12))
    if not len(chosen):
        chosen = np.zeros(1, dtype=np.int64)
    column = np.searchsorted(chosen, slot)
    used = chosen[np.minimum(column, len(chosen) - 1)] == slot
    weights, bias = _descend(row[used], column[used], len(chosen), y, penalty=1.0)
    return Classifier(chosen, weights, bias)


def taught(fit_rows: np.ndarray, unfit_rows: np.ndarray, fit_total: int, unfit_total: int) -> Classifier:
    """A classifier from the number of rows with each slot, among those that the other view is sure about.

    Each feature that tells the classes apart weighs as much as it is more frequent among unfit rows.
    """
    n, share = fit_rows + unfit_rows, unfit_total / max(1, fit_total + unfit_total)
    weights = np.log((unfit_rows + 0.5) / (unfit_total + 1)) - np.log((fit_rows + 0.5) / (fit_total + 1))
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.nan_to_num(unfit_rows * np.log(unfit_rows / (n * share)))
                     + np.nan_to_num(fit_rows * np.log(fit_rows / (n * (1 - share)))))
    chosen = np.flatnonzero((ratio > 12) & (np.abs(weights) > 1)) if fit_total and unfit_total else []
    chosen = chosen if len(chosen) else np.zeros(1, dtype=np.int64)
    return Classifier(chosen, weights[chosen] if fit_total and unfit_total else np.zeros(1), 0.0)


def _calibrated(parts: list[Classifier], row: np.ndarray, slot: np.ndarray, y: np.ndarray) -> Classifier:
    """One classifier from several, weighed so that the log odds of their sum fit held-out labels (Platt scaling).

    Each is taken at its word where held-out rows don't say otherwise: they may lack what only other rows showed.
    """
    shares, bias = _weigh(np.column_stack([c.score(row, slot, len(y)) for c in parts]), y, prior=1.0)
    slots, at = np.unique(np.concatenate([c.slots for c in parts]), return_inverse=True)
    weights = np.bincount(at, np.concatenate([w * c.weights for w, c in zip(shares, parts)]), len(slots))
    return Classifier(slots, weights, bias + float(sum(w * c.bias for w, c in zip(shares, parts))))


def _weigh(scores: np.ndarray, y: np.ndarray, prior: float = 0.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on a few columns, by Newton's method; weights are drawn to ``prior``."""
    x = np.column_stack((scores, np.ones(len(y))))
    expected = np.append(np.full(scores.shape[1], prior), 0.0)
    weights = expected.copy()
    for _ in range(25):
        p = _sigmoid(x @ weights)
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        weights = weights - np.linalg.solve(bend, x.T @ (p - y) + weights - expected)
    return weights[:-1], float(weights[-1])


@dataclass
class Judge:
    """Two calibrated views of a document, their weights, and the log odds from which on it is rejected."""
    views: tuple[Classifier, Classifier]
    weights: np.ndarray
    bias: float
    threshold: float

    def combine(self, scores: np.ndarray) -> np.ndarray:
        return scores @ self.weights + self.bias


def exchange(rows: DataFrame, views: tuple[Classifier, Classifier]) -> list[Classifier]:
    """What each view can learn from the rows that the other one is sure about; ``rows`` has _text and _metadata.

    Both views score every row. Spark adds up, for each view, how many rows of either class have each feature, so no
    row leaves its task and the sums have at most SLOTS entries a view.
    """
    shared = rows.sparkSession.sparkContext.broadcast(views)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views = shared.value
        counts = np.zeros((2, 2, SLOTS + 1), dtype=np.int64)  # view, class, slot; the last place counts rows
        for batch in batches:
            for first, last in text_slices(batch.column("_text")):
                part = batch.slice(first, last - first)
                features = (_once(*text_features(part.column("_text"))), _flat(part.column("_metadata")))
                for view, other in ((0, 1), (1, 0)):
                    chance = _sigmoid(views[view].score(*features[view], len(part)))
                    row, slot = features[other]
                    for kind, sure in enumerate((chance <= 1 - CONFIDENT, chance >= CONFIDENT)):
                        np.add.at(counts[other, kind], slot[sure[row]], 1)
                        counts[other, kind, SLOTS] += sure.sum()
        for view in (0, 1):
            slot = np.flatnonzero(counts[view].any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slot), view)), pa.array(slot), *map(pa.array, counts[view][:, slot])],
                                             ["view", "slot", "fit", "unfit"])

    sums = (rows.select("_text", "_metadata").mapInArrow(work, "view long, slot long, fit long, unfit long")
            .groupBy("view", "slot").agg(F.sum("fit").alias("fit"), F.sum("unfit").alias("unfit")).toArrow())
    result = []
    for view in (0, 1):
        own = sums.filter(pc.equal(sums["view"], view))
        counts = np.zeros((2, SLOTS + 1), dtype=np.int64)
        counts[:, own["slot"].to_numpy()] = own["fit"].to_numpy(), own["unfit"].to_numpy()
        result.append(taught(*counts[:, :SLOTS], *counts[:, SLOTS].tolist()))
    return result


def co_train(views: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
             teach: Callable[[tuple[Classifier, Classifier]], list[Classifier]]) -> Judge | None:
    """Fit two views on labelled rows, and let each label all other rows for the other where it is sure.

    ``views`` has rows and slots of both kinds of features of the labelled rows; ``labels`` is 1 for unfit, 0 for fit.
    ``teach`` gives what both views learn from each other (see exchange). A part of the labelled rows is held out to
    calibrate both views and to weigh them against each other, so a view that knows little has little say and passes
    on no labels. None if the labels hold one class only.
    """
    held = np.random.default_rng(1).random(len(labels)) < HELD_OUT
    if any(len(np.unique(labels[part])) < 2 for part in (held, ~held)):
        return None

    def part(view: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, slot = views[view]
        inside = chosen[row]
        return (np.cumsum(chosen) - 1)[row[inside]], slot[inside]

    own = [fit(*part(view, ~held), labels[~held]) for view in (0, 1)]
    fitted = [_calibrated([c], *part(view, held), labels[held]) for view, c in enumerate(own)]
    for _ in range(ROUNDS):
        learned = teach(tuple(fitted))
        fitted = [_calibrated([own[view], learned[view]], *part(view, held), labels[held]) for view in (0, 1)]
    scores = np.column_stack([f.score(*part(view, held), int(held.sum())) for view, f in enumerate(fitted)])
    weights, bias = _weigh(scores, labels[held])
    judge = Judge(tuple(fitted), weights, bias, 0.0)
    judge.threshold = _threshold(judge.combine(scores), labels[held])
    return judge


def _threshold(scores: np.ndarray, y: np.ndarray) -> float:
    """The lowest score, not below even odds, from which on rejections have the wanted precision."""
    order = np.argsort(-scores)
    precision = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    enough = np.flatnonzero((precision >= PRECISION) & (scores[order] >= 0))
    return float(scores[order][enough[-1]]) if len(enough) else float("inf")


def metadata_features(docs: DataFrame, columns: tuple[str, ...]) -> Column:
    """Slots of a row's metadata: each value as it is, numbers by their order of magnitude; null is a value too."""
    kinds = dict(docs.dtypes)
    values = [F.when(F.col(c) > 0, F.floor(F.log2(F.col(c).cast("double")))).cast("string")
              if kinds[c] in ("int", "bigint", "double", "float", "smallint") else F.col(c).cast("string")
              for c in columns]
    slots = [F.pmod(F.xxhash64(F.lit(c), F.coalesce(v, F.lit(""))), F.lit(SLOTS)).cast("int")
             for c, v in zip(columns, values)]
    return F.array(*slots)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and slots of a column of lists."""
    length = np.diff(lists.offsets.to_numpy())
    return np.repeat(np.arange(len(lists), dtype=np.int32), length), lists.flatten().to_numpy()


def train_judge(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...], key: str = "doc_id",
                text: str = "text") -> Judge | None:
    """Fit a judge on at most LABELLED_ROWS labelled documents, chosen by a hash of the key, and on all others.

    ``labels`` has the key, quality (0 is poor) and toxic (1 is toxic); a document that is either counts as unfit.
    """
    unfit = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1.0).when(F.col("quality") == 1, 0.0)
    known = (labels.select(F.col(key).alias("_id"), unfit.alias("_label")).where("_label IS NOT NULL AND _id IS NOT NULL")
             .groupBy("_id").agg(F.max("_label").alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_ROWS))
    known = F.broadcast(materialize(known))
    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"), metadata_features(docs, metadata).alias("_metadata"))

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            row, slot = _once(*text_features(texts))
            return [pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()),
                                             pa.array(slot, pa.int32()))]

        return compute

    found = add_columns(rows.join(known, "_id"), "_text", "_words array<int>", start).select("_id", "_label", "_words", "_metadata")
    table = found.toArrow().sort_by("_id").combine_chunks()
    if not len(table):
        return None
    views = [_flat(table[c].chunk(0)) for c in ("_words", "_metadata")]
    others = rows.join(known, "_id", "left_anti")
    return co_train(views, table["_label"].to_numpy().astype(float), lambda fitted: exchange(others, fitted))


def judge_documents(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("lang", "source", "n_chars"),
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Append what two co-trained classifiers say about each document.

    - text_score, metadata_score: calibrated log odds that it is unfit, by its text and by its metadata
    - unfit: the probability from both together
    - keep: false if the document is rejected

    Null texts count as empty, and nulls in metadata as a value of their own. If ``labels`` lacks one of the classes,
    nothing can be learned: scores are null and every document is kept. Other columns stay, but for those named so.
    """
    judge = train_judge(docs, labels, metadata, key, text)

    def start():
        def compute(texts: pa.Array, slots: pa.Array) -> list[pa.Array]:
            if judge is None:
                return [*[pa.nulls(len(texts), pa.float64())] * 3, pa.array([True] * len(texts))]
            scores = np.column_stack([view.score(*features, len(texts)) for view, features in
                                      zip(judge.views, (text_features(texts), _flat(slots)))])
            both = judge.combine(scores)
            return [pa.array(scores[:, 0]), pa.array(scores[:, 1]), pa.array(_sigmoid(both)),
                    pa.array(both < judge.threshold)]

        return compute

    return add_columns(docs.withColumn("_metadata", metadata_features(docs, metadata)), text,
                       "text_score double, metadata_score double, unfit double, keep boolean", start,
                       ("_metadata",)).drop("_metadata")


def drop_unfit(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("lang", "source", "n_chars"),
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that the classifiers don't reject; columns stay as they are, whatever their names."""
    own = {c: f"_own_{c}" for c in docs.columns if c in JUDGED}
    renamed = docs.withColumnsRenamed(own)
    judged = judge_documents(renamed, labels.withColumnRenamed(key, own.get(key, key)), tuple(own.get(c, c) for c in metadata),
                             own.get(key, key), own.get(text, text))
    return judged.where("keep").select([F.col(own.get(c, c)).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every document, and whether it is kept."""
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    return judge_documents(docs, labels).select("doc_id", "text_score", "metadata_score", "unfit", "keep")
