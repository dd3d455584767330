"""Disqualification-reason jobs: reports, rule tables, monthly trends, key phrases and model labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.functions.columns import strip_ws
from recruitlens.operators import reasons as rs
from recruitlens.operators.dedupe import current_enrolments
from recruitlens.sources.tables import Tables

DEFAULT_RULE_TABLE = tuple((i + 1, c, p) for i, (c, p) in enumerate(rs.DEFAULT_NOTE_RULES))


def classified_rows(enrolments: DataFrame, studies: Sequence[str] | None = None) -> DataFrame:
    """Current disqualified referrals with a classified reason, test rows dropped."""
    rows = rs.disqualified(current_enrolments(enrolments), studies)
    return rs.drop_test_rows(rs.classify_reasons(rows))


def dnq_report(spark: SparkSession, root: str, studies: Sequence[str] | None = None) -> DataFrame:
    """Disqualified referrals counted by status note and classified reason."""
    rows = classified_rows(Tables(spark, root).enrolments, studies)
    return rs.reason_counts(rows).select("status_note", "reason", "n")


def dnq_report_rule_table(spark: SparkSession, root: str, rules: DataFrame | None = None,
                          studies: Sequence[str] | None = None) -> DataFrame:
    """Reason counts and shares where a prioritised rule table overrides every reason code."""
    if rules is None:
        rules = spark.createDataFrame(list(DEFAULT_RULE_TABLE), "priority int, category string, pattern string")
    compiled = rs.rules_from_table(rules)
    rows = rs.disqualified(current_enrolments(Tables(spark, root).enrolments), studies)
    rows = rs.drop_test_rows(rs.classify_by_rule_table(rows, compiled))
    return rs.with_share(rs.reason_counts(rows, ["reason"])).select("reason", "n", "share")


def reason_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly reason counts per protocol with each reason's share of the month."""
    rows = classified_rows(Tables(spark, root).enrolments).select(
        strip_ws("study_id").alias("protocol"), F.trunc("status_ts", "month").alias("month"), "reason")
    counts = rs.reason_counts(rows, ["protocol", "month", "reason"])
    return rs.with_share(counts, ["protocol", "month"]).select("protocol", "month", "reason", "n", "share")


def note_key_phrases(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top weighted words and word pairs in the notes of disqualified referrals."""
    docs = classified_rows(Tables(spark, root).enrolments).select("enrolment_id", "status_note")
    return rs.key_phrases(docs, "enrolment_id", "status_note", k)


def ingest_label_responses(spark: SparkSession, root: str) -> DataFrame:
    """One disqualification category per enrolment from the stored labelling replies, with its place in them."""
    labels = rs.first_labels(rs.reply_lines(Tables(spark, root).label_responses))
    return labels.select(F.col("row_id").alias("enrolment_id"), "reason", "category", "response_id", "line")


def land_label_responses(spark: SparkSession, root: str, labels_path: str, quarantine_path: str) -> None:
    """Write the labels as a table, and every malformed line with its reply and line number to quarantine."""
    ingest_label_responses(spark, root).write.mode("overwrite").parquet(labels_path)
    lines = rs.reply_lines(Tables(spark, root).label_responses)
    (lines.where("kind = 'malformed'").select("response_id", "line", "raw")
     .write.mode("overwrite").parquet(quarantine_path))


def dnq_model_labels(spark: SparkSession, root: str) -> DataFrame:
    """Disqualified referrals per model-made category; those without a usable label count under NULL."""
    notes = classified_rows(Tables(spark, root).enrolments).select("enrolment_id")
    labels = rs.first_labels(rs.reply_lines(Tables(spark, root).label_responses))
    return rs.attach_labels(notes, labels, "enrolment_id").groupBy("category").agg(F.count(F.lit(1)).alias("n"))
