"""Find personal data: addresses and numbers of checked formats, and likely ones that boosted trees choose.

Everything runs as DataFrame functions within Spark; no text leaves the JVM.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recruitlens.session import materialize

#: Patterns of the checked kinds, in the order in which spans of one start are listed, and a character that every match
#: has. They find what [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ and its like find from left to right, but begin
#: only where a run of characters does and never go back, so long runs cost no more than others.
CHECKED = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", ""),
    "phone": (r"\+(?=[0-9](?:[ ().-]*+[0-9]){8,14}+(?![ ().-]*+[0-9]))[0-9][ ().0-9-]+[0-9]", "+"),
}

#: Wide patterns that propose further spans, which may overlap: any longer number, and addresses in disguise. A full stop
#: with a space after it only ends a sentence.
PROPOSED = {
    "number": (r"(?<![0-9A-Za-z])[0-9](?:[ ().-]{0,2}+[0-9]){6,18}+(?![0-9A-Za-z])", ""),
    "address": (r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[(\[{] ?at ?[)\]}]) ?[A-Za-z0-9-]{1,64}+"
                r"(?:(?: \. | ?\.| ?[(\[{] ?dot ?[)\]}] ?)[A-Za-z0-9-]{1,64}+){1,9}+", ""),
}

#: Characters before a proposed span that tell its context, and words there that speak for personal data.
CONTEXT_CHARS = 30
CONTEXT = {
    "calls": r"(?i)\b(tel|telephone|phone|call|mobile|cell|fax|dial)", "pays": r"(?i)\b(card|visa|iban|account|pay)",
    "writes": r"(?i)\b(mail|e-?mail|contact|write|reach)", "names": r"(?i)\b(ssn|passport|patient|born|id)\b",
}

#: What stands right before amounts and reference numbers, and the look of dates and years.
COUNTED = (r"(?i)(?:\b(?:order|invoice|version|isbn|total|page|price|sum|amount)[ :#.]*(?:\b(?:no|nr|number|total|of|is)[ :#.]*)*"
           r"|[$€£] ?)$")
DATED = (r"^(?:(?:19|20)[0-9]{2}([.-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([.-])[01]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])"
         r"|^(?:19|20)[0-9]{2} ?- ?(?:19|20)[0-9]{2}$")

#: Made-up examples of both classes, so that the trees know some of each whatever the documents hold.
EXAMPLES = {
    1.0: ("call 030 1234567", "tel. (555) 123-4567", "phone 555-123-4567", "my mobile is 0171 2345678", "fax 040/ 87 65 43 21",
          "dial 02079460018", "phone: 5551234567", "reach me at 555.123.4567", "(212) 555-0187", "ask for Jo, 212-555-0143",
          "jo.doe [at] example [dot] com", "write to kim @ example.org", "lee(at)mail.example.net", "sam@example[dot]com"),
    0.0: ("order total 12345678 pieces", "in all 48213377 rows", "about 1000000 people", "the key 20481234567 was used",
          "it took 1234567890 steps", "build 10.15.7.2021", "on 2023-10-15", "from 1998-2004", "grew to 12.345.678 tons",
          "a file of 73400320 bytes", "apples @ 25.00", "ran 10 @ 3.50", "row 100000234 failed", "3.14159265 and so on"),
}

#: The precision that chosen spans must reach on held-out ones.
PRECISION = 0.98


def _matches(text: Column, kind: str, pattern: str, needed: str) -> Column:
    """All matches in order, each with the length and the last characters of the text between it and the one before."""
    between = F.split(text, pattern, -1)
    pairs = F.filter(F.zip_with(between, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, found: F.struct(
        F.char_length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"), found.alias("found"))),
        lambda x: x["found"].isNotNull())
    listed = F.transform(pairs, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("nth"), x["gap"].alias("gap"),
                                                      x["before"].alias("before"), x["found"].alias("found")))
    return F.when(F.contains(text, F.lit(needed)), listed) if needed else listed


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether 12 to 19 digits have a right check digit."""
    def worth(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return value - F.when(value > 9, 9).otherwise(0)

    values = F.transform(F.split(F.reverse(digits), "(?!$)"), worth)
    return F.length(digits).between(12, 19) & (F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0)


def _is_address(found: Column) -> Column:
    """Whether all four parts of a dotted number are at most 255."""
    part = F.split(found, r"\.")
    return F.forall(part, lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3)
                    & (F.right(F.concat(F.lit("00"), p), F.lit(3)).cast("int") <= 255))


def found_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """A row for each document (kind null) and for each match of all patterns, with start, end, found and before.

    Starts and ends count code points; ends are exclusive.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lists = [_matches(F.col("_text"), kind, *p) for kind, p in {**CHECKED, **PROPOSED}.items()]
    matches = F.concat(*[F.coalesce(m, F.array()) for m in lists])
    rows = (docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_id"), whole.alias("_text"))
            .select("_row", "_id", F.explode_outer(matches).alias("m")).select("_row", "_id", "m.*"))
    # A document's first row in the order of all its matches also stands for the document.
    end = F.expr("sum(gap + char_length(found)) OVER (PARTITION BY _row, kind ORDER BY nth)").cast("long")
    return rows.select("_row", "_id", "kind", "found", "before", end.alias("end")).withColumn(
        "start", F.col("end") - F.char_length("found"))


def is_checked(kind: Column, found: Column) -> Column:
    """Whether a match of a checked kind also has the right digits."""
    return (F.when(kind == "card", _passes_luhn(_digits(found))).when(kind == "ip", _is_address(found))
            .otherwise(kind.isin("email", "phone")))


def _refuted(found: Column, before: Column, kind: Column) -> Column:
    """Whether a proposed span is surely something else: an amount, a date, or a number that fails its format's check."""
    digits = _digits(found)
    card = found.rlike("^[1-9][0-9]{11,18}$|^[1-9][0-9]{3}([ -][0-9]{4}){2,3}([ -][0-9]{1,3})?$") & ~_passes_luhn(digits)
    number = before.rlike(COUNTED) | found.rlike(DATED) | card | (found.rlike(r"^[0-9]+(\.[0-9]+){3}$") & ~_is_address(found)
                                                                 & ~before.endswith("+"))
    return F.when(kind == "address", ~found.rlike("[A-Za-z]{2,}$")).otherwise(number)


def _described(proposed: DataFrame) -> DataFrame:
    """Proposed spans with features of format and context.

    The signs that tell confirmed spans from others (plus, brackets, the way at and dot are written, and spaces around
    them) are hidden, so that a disguised address looks like a plain one.
    """
    plain = F.regexp_replace(F.regexp_replace("found", r"(?i) ?(?:@|[(\[{] ?at ?[)\]}]) ?", "@"),
                             r"(?i) ?[(\[{] ?dot ?[)\]}] ?| \. ?", ".")
    is_address = F.col("kind") == "address"
    look = F.when(is_address, plain).otherwise(F.regexp_replace("found", "[ ()]+", " "))
    groups = F.split(look, "[^0-9A-Za-z]+")
    columns = {
        "address": is_address, "length": F.length(look), "digits": F.length(_digits(look)), "groups": F.size(groups),
        "last": F.length(F.element_at(groups, -1)), "zero": look.startswith("0"),
        **{name: F.regexp_count(look, F.lit(sign)) for name, sign in {"dots": "[.]", "hyphens": "-", "letters": "[A-Za-z]"}.items()},
        **{name: F.col("before").rlike(words) for name, words in CONTEXT.items()}}
    described = F.struct(*[c.cast("double").alias(n) for n, c in columns.items()])
    return proposed.withColumn("look", described)


def _with_features(described: DataFrame) -> DataFrame:
    names = described.schema["look"].dataType.names
    flat = described.withColumns({f"f_{n}": F.col("look")[n] for n in names})
    return VectorAssembler(inputCols=[f"f_{n}" for n in names], outputCol="features").transform(flat).drop(
        "look", *[f"f_{n}" for n in names])


def _examples(spark: SparkSession) -> DataFrame:
    texts = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"))
                      for label, texts in EXAMPLES.items() for text in texts])
    return found_spans(spark.range(1).select(F.inline(texts)), "label", "text").where(F.col("kind").isin(*PROPOSED)).select(
        "kind", "found", "before", F.col("_id").alias("label"), F.lit(-1).cast("long").alias("o"))


def known_looks(judged: DataFrame) -> DataFrame:
    """What the trees learn from: each look of the labelled spans and of EXAMPLES with its label, part and number n.

    Part 0 has the examples, 1 the spans to fit on and 2 those held out. All labelled spans count; many share a look, so
    there are far fewer rows than spans.
    """
    order = F.pmod(F.xxhash64("_row", "start", "kind"), F.lit(2 ** 62))
    known = judged.where("label IS NOT NULL").select("kind", "found", "before", "label", order.alias("o"))
    national = F.regexp_replace("found", "^[0-9]{1,3}[ ().-]+", "")
    forms = F.when(F.col("before").endswith("+") & (F.length(_digits(national)) >= 7), F.array("found", national)).otherwise(
        F.array("found"))
    known = known.withColumn("found", F.explode(forms)).union(_examples(judged.sparkSession))
    part = F.when(F.col("o") < 0, 0).when(F.col("o") % 4 != 0, 1).otherwise(2)
    return _described(known).groupBy("look", "label", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))


def likely_spans(proposed: DataFrame) -> DataFrame:
    """Proposed spans that no check confirms (covered) or refutes, but that boosted trees take for personal data.

    The trees learn from all confirmed and refuted spans and from EXAMPLES, by format and context; spans that are neither
    are only judged. International phone numbers are also learned without their country code. Both classes weigh the
    same. On held-out spans the lowest probability is found from which on PRECISION of the chosen spans are confirmed.
    """
    label = F.when(F.col("covered"), 1.0).when(_refuted(F.col("found"), F.col("before"), F.col("kind")), 0.0)
    judged = proposed.withColumn("label", label)
    known = materialize(_with_features(known_looks(judged)))
    sizes = known.groupBy("label", "part").agg(F.sum("n").alias("spans")).collect()
    weight = F.coalesce(*[F.when((F.col("label") == s.label) & (F.col("part") == s.part), 1000.0 / s.spans) for s in sizes])
    known = known.withColumn("weight", weight * F.col("n"))
    trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1, weightCol="weight").fit(known.where("part < 2"))

    def chance(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("chance", vector_to_array("probability")[1])

    steps = (chance(known.where("part = 2")).where("chance >= 0.5").groupBy(F.floor(F.col("chance") * 100).alias("step"))
             .agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("right"))
             .orderBy(F.desc("step")).collect())
    threshold, n, right, enough = 0.5, 0.0, 0.0, []
    for step in steps:
        n, right = n + step.n, right + step.right
        enough.append(right >= PRECISION * n)
    if enough and not enough[-1]:
        threshold = min((s.step / 100 for s, good in zip(steps, enough) if good), default=1.0)
    return chance(_with_features(_described(judged.where("label IS NULL")))).where(F.col("chance") >= threshold)


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data in each whole text, as one row per document: ``key`` and found.

    found lists (start, kind_order, kind, end) by start and kind. Kinds email, ip, card and phone have checked formats;
    number and address are further spans that the model chooses and no checked one covers. Spans of different kinds may overlap. Null and empty
    texts have none. Repeated rows stay. Other columns are ignored.
    """
    checked = F.col("kind").isin(*CHECKED) & is_checked(F.col("kind"), F.col("found"))
    reached = F.max(F.when(F.col("checked"), F.col("end"))).over(Window.partitionBy("_row").orderBy("start"))
    rows = materialize(found_spans(docs, key, text).withColumn("checked", checked).withColumn(
        "covered", F.coalesce(reached >= F.col("end"), F.lit(False))))
    base = rows.select("_row", "_id", F.when(F.col("checked"), F.col("kind")).alias("kind"), "start", "end")
    likely = likely_spans(rows.where(F.col("kind").isin(*PROPOSED))).select("_row", "_id", "kind", "start", "end")
    order = F.array_position(F.array(*[F.lit(k) for k in (*CHECKED, *PROPOSED)]), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("kind_order"), "kind", "end"))
    return base.union(likely).groupBy("_row", "_id").agg(F.array_sort(F.collect_list(span)).alias("found")).select(
        F.col("_id").alias(key), "found")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the personal data in every document; base_sha256 covers the checked kinds only."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*CHECKED))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in CHECKED]
    return personal_data(spark.read.parquet(os.path.join(tables, "documents.parquet"))).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
