"""Raw sources: declared schemas and scans.

The three product sources (telemetry events, user directory, CRM
accounts) and the monthly headcount snapshots are read with a declared
schema, so a drifted file fails at the scan instead of feeding wrong
types downstream.  Scans are plain Parquet reads: Catalyst pushes
filters and column pruning into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _TS, _D, _B, _L, _DT = (T.StringType(), T.TimestampNTZType(), T.DoubleType(),
                            T.BooleanType(), T.LongType(), T.DateType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared raw schemas, in delivery column order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "telemetry_events": _schema(
        ("sessionid", _S), ("eventts", _TS), ("userid", _S), ("eventid", _S),
        ("eventname", _S), ("eventtype", _S), ("numdocs", _D), ("feedbackscore", _D),
        ("ingestedat", _TS)),
    "app_users": _schema(
        ("id", _S), ("firmid", _S), ("firstname", _S), ("lastname", _S), ("email", _S),
        ("roletitle", _S), ("isactive", _B), ("isverified", _B), ("isadmin", _B),
        ("activatedat", _TS), ("lastloginat", _TS), ("createdat", _TS), ("modifiedat", _TS)),
    "crm_firms": _schema(
        ("id__c", _S), ("account_name__c", _S), ("practice_area__c", _S),
        ("client_base__c", _S), ("client_service_region__c", _S),
        ("client_service_sub_region__c", _S), ("market_segment__c", _S),
        ("country__c", _S), ("state__c", _S), ("city__c", _S), ("zip__c", _S),
        ("firm_size__c", _D), ("arr_in_usd__c", T.DecimalType(18, 2)),
        ("is_active__c", _B), ("created_at__c", _TS), ("last_modified_date__c", _TS)),
    "firm_size_snapshots": _schema(
        ("firm_id", _S), ("snapshot_date", _DT), ("firm_size", _L), ("captured_at", _TS)),
}

# Column that tells when a source row last changed or arrived.
FRESHNESS_COLUMNS: dict[str, str] = {
    "telemetry_events": "ingestedat",
    "app_users": "modifiedat",
    "crm_firms": "last_modified_date__c",
    "firm_size_snapshots": "captured_at",
}


def source_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(source_path(data_dir, table))


def read_as_delivered(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan one raw table with the schema stored in its files (for schema checks)."""
    return spark.read.parquet(source_path(data_dir, table))


def read_sources(spark: SparkSession, data_dir: str, *tables: str) -> dict[str, DataFrame]:
    names = tables or tuple(RAW_SCHEMAS)
    return {t: read_source(spark, data_dir, t) for t in names}
