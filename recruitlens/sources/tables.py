"""Declared schemas of the raw recruitment tables and a reader that enforces them.

Jobs read their inputs by these schemas instead of trusting whatever a file
carries, so a renamed or retyped column fails at the scan rather than deep in
a plan. Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recruitlens.session import sub_path

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ENROLMENTS = _schema(
    ("enrolment_id", L), ("participant_id", S), ("screening_id", S), ("study_id", S),
    ("site_id", L), ("attribution_id", L), ("source_type", S), ("ref_ts", TS),
    ("utm_source", S), ("utm_medium", S), ("utm_campaign", S), ("status", S),
    ("status_note", S), ("reason_code", S), ("status_ts", TS),
    ("visit_scheduled_date", DT), ("visit_scheduled_ind", I), ("visit_date", DT),
    ("visit_ind", B), ("consent_date", DT), ("consent_code", S), ("enrolled_date", DT),
    ("randomized_date", DT), ("high_risk_ind", B), ("days_unprocessed", I),
    ("gender_code", S), ("ethnicity_codes", S), ("age", I), ("loaded_at", TS),
)

STATUS_LOG = _schema(
    ("log_id", L), ("enrolment_id", L), ("field", S), ("old_value", S), ("changed_at", TS),
)

TRIAL_RECORDS = _schema(
    ("record_id", L), ("protocol", S), ("patient_id", S), ("trial_status", S),
    ("race", S), ("ethnicity", S), ("randomized_date", DT),
)

SITES = _schema(
    ("site_id", L), ("site_number", S), ("name", S), ("protocol", S), ("country", S),
    ("country_code", S), ("city", S), ("state", S), ("zip", S), ("address", S),
    ("potential_tier", S), ("enrolling_tier", S), ("latitude", D), ("longitude", D),
)

CAMPAIGNS = _schema(
    ("attribution_id", L), ("record_type", S), ("vendor_name", S), ("channel", S),
    ("protocol", S), ("campaign_name", S), ("ad_group", S), ("ad_name", S),
    ("headline", S), ("body", S), ("display_url", S), ("screener_flow", S),
    ("allocation_model", S),
)

PROJECTS = _schema(
    ("protocol", S), ("sponsor", S), ("title", S), ("therapy_area", S), ("indication", S),
    ("phase", S), ("active", B), ("performance", B), ("duration_weeks", D), ("markup", D),
    ("target_referrals", D), ("target_fovs", D), ("target_consents", D), ("target_rands", D),
    ("referral_price", MONEY), ("consent_price", MONEY), ("rand_price", MONEY),
    ("fixed_fee", MONEY), ("external_budget", MONEY), ("internal_budget", MONEY),
)

COSTS = _schema(
    ("cost_id", L), ("protocol", S), ("channel", S), ("country", S), ("spend_date", DT),
    ("value", MONEY), ("vendor_name", S), ("loaded_at", TS),
)

AD_PAYLOADS = _schema(
    ("page_id", L), ("account_id", S), ("fetched_at", TS), ("payload", S),
)

AD_OUTCOMES = _schema(
    ("outcome_id", L), ("content", S), ("milestone", S), ("value", D),
    ("segment_value", D), ("outcome_date", DT),
)

WEB_EVENTS = _schema(
    ("event_id", L), ("property_id", S), ("ts", TS), ("user_id", S), ("session_id", S),
    ("engaged", B), ("country", S), ("city", S), ("source", S), ("medium", S),
    ("received_at", TS),
)

SCENARIOS = _schema(
    ("scenario_id", L), ("therapy_area", S), ("indication", S), ("patient_goal", I),
    ("contribution_pct", I), ("months", I), ("complexity", S), ("fov_pct", D),
    ("consent_pct", D), ("screen_fail_pct", D),
    ("sites", T.ArrayType(T.StructType([
        T.StructField("country", S, True), T.StructField("sites", I, True)]))),
)

GAZETTEER = _schema(("address", S), ("latitude", D), ("longitude", D))

MEDIA_PLANS = _schema(
    ("line_id", L), ("plan_id", L), ("protocol", S), ("channel", S), ("month", S), ("spend", MONEY),
)

IRT_SUBJECTS = _schema(
    ("row_id", L), ("protocol", S), ("subject_code", S), ("subject_status", S), ("randomized_date", DT),
)

LABEL_RESPONSES = _schema(("response_id", L), ("text", S))

# The audience file is wide and its flag families are discovered from the
# column names, so it is read with the schema the file carries.
SCHEMAS: dict[str, T.StructType | None] = {
    "enrolments": ENROLMENTS,
    "status_log": STATUS_LOG,
    "trial_records": TRIAL_RECORDS,
    "sites": SITES,
    "campaigns": CAMPAIGNS,
    "projects": PROJECTS,
    "costs": COSTS,
    "ad_payloads": AD_PAYLOADS,
    "ad_outcomes": AD_OUTCOMES,
    "web_events": WEB_EVENTS,
    "scenarios": SCENARIOS,
    "gazetteer": GAZETTEER,
    "media_plans": MEDIA_PLANS,
    "irt_subjects": IRT_SUBJECTS,
    "label_responses": LABEL_RESPONSES,
    "people": None,
}


def table_path(root: str, name: str) -> str:
    return sub_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table below ``root`` by its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
