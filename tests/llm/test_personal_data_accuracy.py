"""Recall and precision of the likely spans on varied sentences that the trees have not seen. All of them are made up."""

import os
import random

from recruitlens.llm import personal_data as personal

# d stands for any digit, D for one from 2 to 9.
PERSONAL = {
    "number": ("ring our nurse on Ddd-ddd-dddd after six", "Telephone: 020 Dddd dddd", "her cell is (Ddd) ddd-dddd", "Tel 0D0/dd dd dd dd",
               "mobile 01Dd ddddddd, evenings only", "fax to Ddd.ddd.dddd please", "you can phone 0Ddd dddddd", "dial Ddd ddd dddd for help",
               "call back: 0D dd dd dd dd"),
    "address": ("send it to WORD.WORD [at] WORD [dot] org", "mail WORD @ WORD.net", "contact WORD(at)WORD.com", "WORD_WORD {at} WORD {dot} de",
                "write WORD@WORD[dot]edu for details")}
OTHER = ("the total was Ddddddd units", "invoice no. Dddddddd", "between 19DD and 19DD we grew", "dated 20dd-0D-1d", "ISBN 978-D-dd-dddddd-d",
         "a sum of $ D,ddd,ddd", "Ddddddd rows were read", "version D.dd.dddd.d", "WORDS @ DD.dd a piece", "page DDddddd of the log",
         "it weighs Ddddddd grams", "order Dddddddd has shipped", "the price is Ddddddd", "born to run @ noon. fine")
WORDS = "anna ben carla dmitri elif farid grace hugo ines jonas kira liam mona nils olga".split()


def sentence(rng, template):
    """The template with digits and words filled in; letters d inside words stay."""
    out, i = "", 0
    while i < len(template):
        if template.startswith("WORD", i):
            out, i = out + rng.choice(WORDS), i + 4
            continue
        before, after = template[i - 1:i], template[i + 1:i + 2]
        alone = not (before.isalpha() and before not in "dD") and not (after.isalpha() and after not in "dD")
        digit = template[i] in "dD" and alone
        out += rng.choice("23456789" if template[i] == "D" else "0123456789") if digit else template[i]
        i += 1
    return out


def test_recall_and_precision(spark, small):
    rng = random.Random(21)
    rows = [(kind, sentence(rng, t)) for kind, templates in PERSONAL.items() for t in templates for _ in range(20)]
    rows += [(None, sentence(rng, t)) for t in OTHER for _ in range(20)]
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).selectExpr("-1 - doc_id AS doc_id", "text")
    docs = docs.union(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string"))
    found = {r.doc_id: [s.kind for s in r.found] for r in personal.personal_data(docs).where("doc_id >= 0").collect()}
    right = sum(bool(found[i]) for i, (kind, _) in enumerate(rows) if kind)
    wrong = [t for i, (kind, t) in enumerate(rows) if not kind and found[i]]
    missed = [t for i, (kind, t) in enumerate(rows) if kind and not found[i]]
    print("recall", right / (right + len(missed)), "precision", right / max(1, right + len(wrong)))
    print("missed", missed[::9], "wrong", wrong[::5])
    assert right >= 0.8 * (right + len(missed)) and right >= 0.95 * (right + len(wrong))
