import datetime as dt

from recruitlens.functions.columns import title_case
from recruitlens.operators import funnel as fn


def test_week_label_rules(spark):
    df = spark.createDataFrame([(dt.date(2024, 9, 1),), (dt.date(2024, 9, 7),)], "d date")
    got = df.select(fn.week_label("d").alias("a"), fn.week_label("d", "sunday").alias("b")).collect()
    assert [r.a for r in got] == [dt.date(2024, 9, 9), dt.date(2024, 9, 9)]
    assert [r.b for r in got] == [dt.date(2024, 9, 1), dt.date(2024, 9, 8)]


def test_age_bands_left_closed_and_null(spark):
    df = spark.createDataFrame([(0,), (18,), (65,), (101,), (None,)], "age int")
    got = [r[0] for r in df.select(fn.age_band("age")).collect()]
    assert got == ["< 18", "18 - 24", "65+", "65+", None]


def test_title_case_breaks_at_slash_and_hyphen(spark):
    df = spark.createDataFrame([("AMERICAN INDIAN/ALASKA NATIVE",), ("two-or more",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["American Indian/Alaska Native", "Two-Or More", None, ""]


def test_harmonized_demographics_from_codes_and_trial(spark):
    rows = [
        ("1- Hispanic/Latino;5- Caucasian/White", None, None),
        ("5- Caucasian/White;7- Prefer not to say", None, None),
        ("7- Prefer not to say", None, None),
        (None, "white", "HISPANIC OR LATINO"),
        (None, None, None),
        ("2- Black/African American", None, "Not Hispanic or Latino"),
    ]
    df = spark.createDataFrame(rows, "ethnicity_codes string, _t_race string, _t_ethnicity string")
    got = [(r.race, r.ethnicity) for r in fn.harmonize_demographics(df).collect()]
    assert got == [
        ("White", "Hispanic/Latino"),
        ("Two or more races", "Not Hispanic Or Latino"),
        ("Prefer not to say", "Not Hispanic Or Latino"),
        ("White", "Hispanic/Latino"),
        (None, "Not Hispanic Or Latino"),
        ("Black/AfricanAmerican", "Not Hispanic Or Latino"),
    ]


def _flag_row(status, has_history=False, **kw):
    base = dict(status=status, has_history=has_history, visit_scheduled_date=None, visit_scheduled_ind=0,
                visit_date=None, visit_ind=False, consent_date=None, consent_code=None,
                randomized_date=None, _trial_rand=None)
    base.update(kw)
    return base


SCHEMA = ("status string, has_history boolean, visit_scheduled_date date, visit_scheduled_ind int, "
          "visit_date date, visit_ind boolean, consent_date date, consent_code string, randomized_date date, "
          "_trial_rand boolean")


def test_stage_flags_unable_to_reach_needs_history(spark):
    rows = [_flag_row("Unable to Reach"), _flag_row("Unable to Reach", True), _flag_row("Received"),
            _flag_row(None), _flag_row("Received", visit_ind=True), _flag_row("Received", consent_code="TRUE")]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    got = [(r.contact_attempted, r.contact_successful, r.fov, r.consented) for r in fn.stage_flags(df).collect()]
    assert got == [(True, False, False, False), (True, True, False, False), (False, False, False, False),
                   (False, False, False, False), (True, False, True, False), (True, True, False, True)]


def test_status_history_sorted_and_filtered(spark):
    log = spark.createDataFrame(
        [(1, 10, "status", "Screen Failed"), (2, 10, "status", "Consented"), (3, 10, "status", "Received"),
         (4, 10, "site", "12"), (5, 10, "status", None), (6, 10, "status", "Consented"),
         (7, 11, "status", "Unable to Reach")],
        "log_id long, enrolment_id long, field string, old_value string")
    got = {r.enrolment_id: r.status_history for r in fn.status_history(log).collect()}
    assert got == {10: "Consented,Consented,Screen Failed"}


def test_funnel_counts_distinct_participants(spark):
    df = spark.createDataFrame(
        [("A", "p1", True), ("A", "p1", False), ("A", "p2", False), ("B", "p3", True), (None, "p4", True)],
        "protocol string, participant_id string, fov boolean")
    got = {r.protocol: (r.referrals, r.fov) for r in fn.funnel_counts(df, ["protocol"], ["fov"]).collect()}
    assert got == {"A": (2, 1), "B": (1, 1), None: (1, 1)}


def test_funnel_counts_averages_match_brute_force(spark):
    # Repeated participants, NULL participants, NULL values and a NULL group key.
    rows = [("a", "p1", True, 10), ("a", "p1", False, None), ("a", "p2", False, 4), ("a", None, True, 99),
            (None, "p3", True, 7), (None, "p3", True, 7), ("b", "p4", False, None)]
    df = spark.createDataFrame(rows, "g string, participant_id string, consented boolean, days int")
    got = {r.g: (r.referrals, r.consented, r.avg_days)
           for r in fn.funnel_counts(df, ["g"], ("consented",), averages=("days",)).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        kept = [r for r in rows if r[0] == g and r[1] is not None]
        if not kept:
            continue
        days = [r[3] for r in kept if r[3] is not None]
        want[g] = (len({r[1] for r in kept}), len({r[1] for r in kept if r[2]}),
                   sum(days) / len(days) if days else None)
    assert got == want


def test_trial_attributes_lowest_record_and_earliest_randomization(spark):
    rows = [(5, "P", "A-1", "white", None, dt.date(2024, 3, 1)), (2, "P", "A1", None, "x", None),
            (9, "P", "A--1", "asian", "y", dt.date(2024, 1, 1)), (3, "P", None, "z", "z", dt.date(2023, 1, 1)),
            (4, "P", "B-2", "black", None, None)]
    df = spark.createDataFrame(rows, "record_id long, protocol string, patient_id string, race string, "
                                     "ethnicity string, randomized_date date")
    got = sorted(tuple(r) for r in fn.trial_attributes(df).collect())
    assert got == [("P", "A1", None, "x", dt.date(2024, 1, 1), True), ("P", "B2", "black", None, None, False)]


def test_status_history_long_log_matches_brute_force(spark):
    import random
    random.seed(7)
    values = ["Consented", "Screen Failed", "Dropped", "Éligible", "Received", None, "consented"]
    rows = [(i, 1 if i % 3 else random.randint(2, 20), random.choice(["status", "status", "site"]),
             random.choice(values)) for i in range(3000)]
    log = spark.createDataFrame(rows, "log_id long, enrolment_id long, field string, old_value string")
    got = {r.enrolment_id: r.status_history for r in fn.status_history(log).collect()}
    want = {}
    for _, e, f, v in rows:
        if f == "status" and v is not None and v not in fn.PRE_CONTACT_STATUSES:
            want.setdefault(e, []).append(v)
    assert got == {e: ",".join(sorted(vs, key=lambda x: x.encode("utf-8"))) for e, vs in want.items()}
