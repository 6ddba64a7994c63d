"""Published table contracts: column names and types of every output.

A contract is a DDL string; `enforce_contract` rejects a DataFrame with
missing, extra or incompatible columns and otherwise casts it to the
contract in the declared order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTRACTS: dict[str, str] = {
    "events": ("activity_date date, session_id string, user_id string, event_id string, "
               "event_name string, event_type string, number_of_documents bigint, "
               "feedback_score bigint, created_at timestamp_ntz, _updated_at timestamp_ntz"),
    "users": ("activation_date date, user_id string, firm_id string, first_name string, "
              "last_name string, email_address string, title string, is_active boolean, "
              "is_verified boolean, is_admin boolean, user_activated_at timestamp_ntz, "
              "last_login_at timestamp_ntz, sys_created_at timestamp_ntz, "
              "sys_modified_at timestamp_ntz, _updated_at timestamp_ntz"),
    "firms": ("firm_id string, firm_name string, practice_area string, client_base string, "
              "client_service_region string, client_service_sub_region string, "
              "market_segment string, country string, state string, city string, zip_code string, "
              "firm_size bigint, arr_in_thousands_usd decimal(16,2), is_active boolean, "
              "registered_month string, sys_created_at timestamp_ntz, "
              "sys_modified_at timestamp_ntz, _updated_at timestamp_ntz"),
    "dim_calendar": ("core_calendar_id string, calendar_date date, year_month string, "
                     "month_start date, month_end date, year_quarter string, week_number bigint, "
                     "calendar_year bigint, _updated_at timestamp_ntz"),
    "fact_daily_event_summary": (
        "activity_date date, event_type string, event_id string, event_name string, "
        "unique_users bigint, total_users bigint, total_queries bigint, "
        "total_documents_uploaded bigint, average_feedback_score decimal(16,2), "
        "event_launch_date date, _unique_key string, _updated_at timestamp_ntz"),
    "fact_monthly_user_engagement": (
        "activity_month string, user_id string, firm_id string, total_queries bigint, "
        "last_active_date date, unique_query_types bigint, total_documents_uploaded bigint, "
        "average_feedback_score decimal(16,2), feedbacks_submitted bigint, "
        "days_since_last_active bigint, engagement_level string, _unique_key string, "
        "_updated_at timestamp_ntz"),
    "fact_user_cohort_analysis": (
        "cohort_month string, reporting_month string, firm_id string, "
        "months_since_acquisition bigint, retained_users bigint, users_in_cohort bigint, "
        "total_queries bigint, retention_rate decimal(16,2), _unique_key string, "
        "_updated_at timestamp_ntz"),
    "firm_usage_summary": (
        "reporting_month string, firm_id string, firm_name string, practice_area string, "
        "client_base string, client_service_region string, client_service_sub_region string, "
        "market_segment string, country string, state string, city string, zip_code string, "
        "firm_size bigint, arr_in_thousands_usd decimal(16,2), active_users bigint, "
        "total_queries bigint, total_documents_uploaded bigint, "
        "average_feedback_score decimal(16,2), feedbacks_submitted bigint, "
        "average_queries_per_user decimal(16,2), prior_month_active_users bigint, "
        "prior_month_total_queries bigint, prior_month_total_documents_uploaded bigint, "
        "prior_month_average_feedback_score decimal(16,2), "
        "prior_month_average_queries_per_user decimal(16,2), active_users_trend string, "
        "total_queries_trend string, total_documents_uploaded_trend string, "
        "average_feedback_score_trend string, average_queries_per_user_trend string, "
        "firm_health string, firm_growth_trend string, _unique_key string, "
        "_updated_at timestamp_ntz"),
    "power_user_insights": (
        "activity_month string, firm_id string, firm_name string, practice_area string, "
        "client_base string, client_service_region string, client_service_sub_region string, "
        "market_segment string, country string, firm_size bigint, firm_size_category string, "
        "unique_users bigint, power_users bigint, power_users_ratio double, "
        "power_user_rank bigint, power_user_category string, power_user_ratio_category string, "
        "p90_threshold double, _updated_at timestamp_ntz"),
}

# Columns that identify a row of each published table.
KEYS: dict[str, list[str]] = {
    "events": ["session_id"],
    "users": ["user_id"],
    "firms": ["firm_id"],
    "dim_calendar": ["core_calendar_id"],
    "fact_daily_event_summary": ["event_id", "event_type", "event_name", "activity_date"],
    "fact_monthly_user_engagement": ["user_id", "activity_month"],
    "fact_user_cohort_analysis": ["cohort_month", "reporting_month", "firm_id"],
    "firm_usage_summary": ["firm_id", "reporting_month"],
    "power_user_insights": ["firm_id", "activity_month"],
}

# Columns declared NOT NULL in each contract.
NOT_NULL: dict[str, list[str]] = {
    "events": ["activity_date", "session_id", "user_id", "event_id", "created_at"],
    "users": ["activation_date", "user_id", "firm_id", "first_name", "last_name",
              "email_address", "user_activated_at"],
    "firms": ["firm_id", "firm_name", "practice_area", "client_base", "client_service_region",
              "client_service_sub_region", "market_segment", "country", "state", "firm_size",
              "arr_in_thousands_usd"],
    "dim_calendar": ["core_calendar_id", "calendar_date", "year_month", "month_start",
                     "month_end", "year_quarter", "week_number", "calendar_year"],
    "fact_daily_event_summary": ["activity_date", "event_type", "event_id", "event_name",
                                 "_unique_key"],
    "fact_monthly_user_engagement": ["activity_month", "user_id", "firm_id",
                                     "engagement_level", "_unique_key"],
    "fact_user_cohort_analysis": ["cohort_month", "reporting_month", "firm_id", "_unique_key"],
    "firm_usage_summary": ["reporting_month", "_unique_key"],
    "power_user_insights": [],
}

# Declared accepted values (NULL passes).
ACCEPTED_VALUES: dict[tuple[str, str], list[str]] = {
    ("events", "event_type"): ["assistant", "vault", "workflow"],
    ("firms", "practice_area"): ["Litigation", "Corporate Law", "Intellectual Property",
                                 "Family/Immigration", "Employment/Labor"],
    ("firms", "client_base"): ["B2B-Centric", "B2C-Centric", "Mixed"],
    ("firms", "client_service_region"): ["North America", "Europe", "Asia-Pacific",
                                         "Latin America", "Africa"],
    ("firms", "client_service_sub_region"): ["east", "west", "central", "north", "south",
                                             "northeast", "southeast", "northwest", "southwest"],
    ("firms", "market_segment"): ["Small Firms", "Mid-sized Firms", "Large Firms",
                                  "Enterprise Firms"],
}


class ContractError(ValueError):
    """A DataFrame does not satisfy a published contract."""


def contract_schema(name_or_ddl: str) -> T.StructType:
    """The schema of a named contract, or of a DDL string."""
    return T.StructType.fromDDL(CONTRACTS.get(name_or_ddl, name_or_ddl))


def _compatible(actual: T.DataType, expected: T.DataType) -> bool:
    if actual == expected:
        return True
    numeric = (T.IntegralType, T.DecimalType, T.FractionalType)
    if isinstance(actual, numeric) and isinstance(expected, numeric):
        return True
    timestamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(actual, timestamps) and isinstance(expected, timestamps):
        return True
    if isinstance(actual, T.NullType):
        return True
    return False


def enforce_contract(df: DataFrame, name_or_schema) -> DataFrame:
    """Check names and types against a contract, then cast to it in order.

    Missing or extra columns and incompatible types raise ContractError
    (Spark's `DataFrame.to` alone would silently add missing nullable
    columns).
    """
    schema = contract_schema(name_or_schema) if isinstance(name_or_schema, str) else name_or_schema
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in schema.fields}
    missing = [c for c in expected if c not in actual]
    extra = [c for c in actual if c not in expected]
    bad = [c for c in expected if c in actual and not _compatible(actual[c], expected[c])]
    if missing or extra or bad:
        raise ContractError(f"contract violated: missing={missing} extra={extra} incompatible={bad}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
