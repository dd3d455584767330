"""Disqualification reasons: filters, rule-based classification, counts and key phrases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recruitlens.functions.columns import strip_ws
from recruitlens.operators.dedupe import keep_first
from recruitlens.session import materialize

# CRM statuses of referrals that failed to qualify.
DISQUALIFIED_STATUSES = ("Contacted - Not Suitable", "Pre-review Failed", "Screen Failed")
# Reason codes too generic to report as they are; their notes are classified.
GENERIC_REASON_CODES = ("Does Not Meet Eligibility Criteria", "Other")
# Default note rules in priority order as (category, pattern).
DEFAULT_NOTE_RULES = (
    ("No Show / Unable to Reach", r"no show|unable to reach"),
    ("No Longer Interested", r".*not interested.*|.*hung up.*|.*no longer interested.*"),
    ("Not in Flare", r".*not in flare.*|.*not having symptoms.*"),
    ("Exclusion", r"exclusion #\d+.*"),
    ("Not on Required Medication", r"not on required medication"),
    ("Inadequate Documentation", r"inadequate documentation"),
    ("Transportation Issues", r".*(location far|travel|another country).*"),
)
FALLBACK = "Other"


def disqualified(df: DataFrame, studies: Sequence[str] | None = None,
                 statuses: Sequence[str] = DISQUALIFIED_STATUSES) -> DataFrame:
    """Referrals in a failure status, optionally for some studies only (trimmed study ids)."""
    out = df.where(F.col("status").isin(*statuses))
    if studies:
        out = out.where(strip_ws("study_id").isin(*studies))
    return out


def drop_test_rows(df: DataFrame, reason: str = "reason", note: str = "status_note") -> DataFrame:
    """Drop rows whose reason or note is NULL or is 'test' in any case."""
    return df.where(F.col(reason).isNotNull() & F.col(note).isNotNull()
                    & (F.lower(F.col(reason)) != "test") & (F.lower(F.col(note)) != "test"))


def top_level_alternatives(pattern: str) -> list[str]:
    """Split a regular expression at its top-level '|' (outside groups and classes)."""
    parts, depth, in_class, escaped, start = [], 0, False, False, 0
    for i, ch in enumerate(pattern):
        if escaped:
            escaped = False
        elif ch == "\\":
            escaped = True
        elif in_class:
            in_class = ch != "]"
        elif ch == "[":
            in_class = True
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "|" and depth == 0:
            parts.append(pattern[start:i])
            start = i + 1
    parts.append(pattern[start:])
    return parts


def search_form(pattern: str) -> str:
    """The same search with leading and trailing '.*' of each top-level alternative removed.

    For a search (match anywhere) they change nothing, but a leading '.*'
    makes the engine rescan the rest of the line from every position, which
    is quadratic on long notes.
    """
    out = []
    for alt in top_level_alternatives(pattern):
        while alt.startswith(".*") and alt[2:3] not in ("?", "+", "{"):
            alt = alt[2:]
        while alt.endswith(".*") and not alt.endswith("\\.*"):
            alt = alt[:-2]
        out.append(alt)
    return "|".join(out)


def matches(text: Column, pattern: str, match: str) -> Column:
    """Case-insensitive match of ``pattern`` against the whole text ('full') or anywhere ('search').

    A whole-text match is anchored with \\A and \\z so a trailing line break
    is not silently accepted.
    """
    if match == "full":
        return text.rlike(rf"(?i)\A(?:{pattern})\z")
    return text.rlike(f"(?i)(?:{search_form(pattern)})")


def classify_reasons(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_NOTE_RULES,
                     generic_codes: Sequence[str] = GENERIC_REASON_CODES, match: str = "full",
                     note: str = "status_note", code: str = "reason_code") -> DataFrame:
    """Add ``reason``: for generic codes the first rule matching the lower-cased note, else 'Other';
    other codes pass through. Rules compile to one ordered CASE expression."""
    text = F.lower(F.col(note))
    chain = None
    for category, pattern in rules:
        cond = F.coalesce(matches(text, pattern, match), F.lit(False))
        chain = F.when(cond, F.lit(category)) if chain is None else chain.when(cond, F.lit(category))
    classified = F.lit(FALLBACK) if chain is None else chain.otherwise(F.lit(FALLBACK))
    reason = F.when(F.col(code).isin(*generic_codes), classified).otherwise(F.col(code))
    return df.withColumn("reason", reason)


def rules_from_table(rules: DataFrame) -> list[tuple[str, str]]:
    """The (priority, category, pattern) rows of a rule table as configuration, in priority order."""
    return [(r["category"], r["pattern"]) for r in rules.orderBy("priority").collect()]


def classify_by_rule_table(df: DataFrame, rules: Sequence[tuple[str, str]],
                           generic_codes: Sequence[str] = GENERIC_REASON_CODES, match: str = "search",
                           note: str = "status_note", code: str = "reason_code") -> DataFrame:
    """Add ``reason``: the matching rule with the lowest priority wins for any code.

    Without a match, generic codes become 'Other' and other codes stay.
    """
    text = F.lower(F.col(note))
    chain = None
    for category, pattern in rules:
        cond = F.coalesce(matches(text, pattern, match), F.lit(False))
        chain = F.when(cond, F.lit(category)) if chain is None else chain.when(cond, F.lit(category))
    fallback = F.when(F.col(code).isin(*generic_codes), F.lit(FALLBACK)).otherwise(F.col(code))
    return df.withColumn("reason", fallback if chain is None else chain.otherwise(fallback))


def reason_counts(df: DataFrame, keys: Sequence[str] = ("status_note", "reason")) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def with_share(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add share = n / total n within ``by`` (overall when empty).

    The window runs over already counted rows, one per reason and group.
    """
    w = Window.partitionBy(*by)
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


# --- key phrases ---------------------------------------------------------

TOKEN_PATTERN = r"[\p{L}\p{Nd}]{2,}"


# Scores are sums of floating-point weights whose order depends on how the
# rows are partitioned, so terms with mathematically equal scores (words that
# always occur together, such as a word and the pair it starts) differ in the
# last bits. Ranking compares scores at this many significant digits, and
# equal ones fall back to the term.
SCORE_DIGITS = 12

# A term counts as frequent if it holds more than one in so many rows.
FREQUENT_TERMS = 10_000


def significant(c: Column, digits: int) -> Column:
    """``c`` rounded to ``digits`` significant decimal digits."""
    return F.format_string(f"%.{digits - 1}e", c).cast("double")


def note_terms(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, term, tf): lower-cased runs of two or more letters or digits, and adjacent pairs."""
    with_tokens = docs.select(doc_id, F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), 0)
                              .alias("_tokens"))
    tokens = F.col("_tokens")
    pairs = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - 1),
        lambda i: F.concat_ws(" ", F.element_at(tokens, i), F.element_at(tokens, i + 1)))
    terms = F.when(F.size(tokens) > 1, F.concat(tokens, pairs)).otherwise(tokens)
    return (with_tokens.select(doc_id, F.explode(terms).alias("term"))
            .groupBy(doc_id, "term").agg(F.count(F.lit(1)).alias("tf")))


def key_phrases(docs: DataFrame, doc_id: str, text: str, k: int = 20) -> DataFrame:
    """Top k terms by summed, per-document L2-normalised TF-IDF.

    idf = ln((1 + N) / (1 + df)) + 1. All steps are grouped aggregations
    and joins on term or document; only two totals reach the driver. Weights
    of the terms that hold more than one in FREQUENT_TERMS of all rows are
    broadcast (there are fewer than FREQUENT_TERMS of them), so a word that
    stands in most notes does not gather its rows in one task. Documents and
    terms are written below the checkpoint folder, so no step runs its
    upstream job a second time.
    """
    docs = materialize(docs.select(doc_id, text))
    n_docs = docs.count()
    tf = materialize(note_terms(docs, doc_id, text))
    total = tf.count()
    idf = (tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
           .withColumn("idf", F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)))
    idf = materialize(idf)
    frequent = F.col("df") * FREQUENT_TERMS > total
    common = F.broadcast(idf.where(frequent).select("term", "idf"))
    rare = tf.join(common, "term", "left_anti").join(idf.where(~frequent).select("term", "idf"), "term")
    weighted = tf.join(common, "term").unionByName(rare).withColumn("w", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy(doc_id).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    scores = (weighted.join(norms, doc_id)
              .groupBy("term").agg(F.sum(F.col("w") / F.col("norm")).alias("score"))
              .withColumn("_key", significant(F.col("score"), SCORE_DIGITS)))
    order = [F.col("_key").desc(), F.col("term").asc()]
    best = scores.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "term", "score")



# --- model-made labels ---------------------------------------------------

LABEL_FIELDS = ("reason", "category", "id")


def reply_lines(responses: DataFrame, text: str = "text") -> DataFrame:
    """Every line of stored labelling replies, sorted into labels, skipped and malformed lines.

    A label line has three fields between '|': a reason, a category that is
    not empty, and an id of digits that fits a bigint. Fields are read without
    outer white space. Blank lines and header lines (the names of the three
    fields) are skipped wherever they stand. Columns: response_id, line (from
    1), raw, kind ('label', 'skipped', 'malformed'), and the label's reason
    (NULL if empty), category and row_id.
    """
    lines = responses.select("response_id", F.posexplode(F.split(F.col(text), "\n")).alias("line", "raw"))
    lines = lines.select("response_id", (F.col("line") + 1).alias("line"), F.regexp_replace("raw", "\r$", "").alias("raw"))
    fields = F.transform(F.split("raw", "[|]"), strip_ws)
    rows = lines.withColumn("_fields", fields)
    reason, category, number = (F.get("_fields", F.lit(i)) for i in range(3))
    row_id = F.when(number.rlike("^[0-9]+$"), number.try_cast("bigint"))
    header = F.transform(F.col("_fields"), F.lower) == F.array(*[F.lit(f) for f in LABEL_FIELDS])
    label = (F.size("_fields") == 3) & (category != "") & row_id.isNotNull()
    kind = F.when((strip_ws("raw") == "") | header, "skipped").when(label, "label").otherwise("malformed")
    rows = rows.withColumn("kind", kind)
    own = F.col("kind") == "label"
    return rows.select("response_id", "line", "raw", "kind", F.when(own & (reason != ""), reason).alias("reason"),
                       F.when(own, category).alias("category"), F.when(own, row_id).alias("row_id"))


def first_labels(lines: DataFrame) -> DataFrame:
    """One label per row id: that of the lowest response, then of the lowest line."""
    return keep_first(lines.where("kind = 'label'"), ["row_id"], [F.col("response_id").asc(), F.col("line").asc()])


def attach_labels(df: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Left-join the category of each row's label."""
    return df.join(labels.select(F.col("row_id").alias(id_col), "category"), id_col, "left")
