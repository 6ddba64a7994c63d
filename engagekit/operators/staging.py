"""Staging: rename and type raw rows into the published base contracts.

Staging never filters, trims or de-duplicates: a base table has one row
per raw row, so every later count can be reconciled with the source.
The eligibility filters used by the reports live here too.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import audit_stamp, month_label, whole_number


def stage_events(raw: DataFrame, run_ts: datetime, keep_ingested_at: bool = False) -> DataFrame:
    """Base events: one row per delivered interaction, repeats included."""
    cols = [
        F.to_date("eventts").alias("activity_date"),
        F.col("sessionid").alias("session_id"),
        F.col("userid").alias("user_id"),
        F.col("eventid").alias("event_id"),
        F.col("eventname").alias("event_name"),
        F.col("eventtype").alias("event_type"),
        whole_number("numdocs").alias("number_of_documents"),
        whole_number("feedbackscore").alias("feedback_score"),
        F.col("eventts").cast("timestamp_ntz").alias("created_at"),
        audit_stamp(run_ts).alias("_updated_at"),
    ]
    if keep_ingested_at:
        cols.append(F.col("ingestedat").alias("ingested_at"))
    return raw.select(*cols)


def stage_users(raw: DataFrame, run_ts: datetime) -> DataFrame:
    """Base users: one row per directory record, values as delivered."""
    return raw.select(
        F.to_date("activatedat").alias("activation_date"),
        F.col("id").alias("user_id"),
        F.col("firmid").alias("firm_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        F.col("email").alias("email_address"),
        F.col("roletitle").alias("title"),
        F.col("isactive").alias("is_active"),
        F.col("isverified").alias("is_verified"),
        F.col("isadmin").alias("is_admin"),
        F.col("activatedat").cast("timestamp_ntz").alias("user_activated_at"),
        F.col("lastloginat").cast("timestamp_ntz").alias("last_login_at"),
        F.col("createdat").cast("timestamp_ntz").alias("sys_created_at"),
        F.col("modifiedat").cast("timestamp_ntz").alias("sys_modified_at"),
        audit_stamp(run_ts).alias("_updated_at"),
    )


def stage_firms(raw: DataFrame, run_ts: datetime) -> DataFrame:
    """Base firms: CRM accounts with whole-number headcount and a registration month."""
    return raw.select(
        F.col("id__c").alias("firm_id"),
        F.col("account_name__c").alias("firm_name"),
        F.col("practice_area__c").alias("practice_area"),
        F.col("client_base__c").alias("client_base"),
        F.col("client_service_region__c").alias("client_service_region"),
        F.col("client_service_sub_region__c").alias("client_service_sub_region"),
        F.col("market_segment__c").alias("market_segment"),
        F.col("country__c").alias("country"),
        F.col("state__c").alias("state"),
        F.col("city__c").alias("city"),
        F.col("zip__c").alias("zip_code"),
        whole_number("firm_size__c").alias("firm_size"),
        F.col("arr_in_usd__c").cast("decimal(16,2)").alias("arr_in_thousands_usd"),
        F.col("is_active__c").alias("is_active"),
        month_label("created_at__c").alias("registered_month"),
        F.col("created_at__c").cast("timestamp_ntz").alias("sys_created_at"),
        F.col("last_modified_date__c").cast("timestamp_ntz").alias("sys_modified_at"),
        audit_stamp(run_ts).alias("_updated_at"),
    )


def is_eligible_user() -> F.Column:
    """Active, verified and not an admin; a NULL flag fails."""
    return (F.coalesce(F.col("is_active"), F.lit(False))
            & F.coalesce(F.col("is_verified"), F.lit(False))
            & ~F.coalesce(F.col("is_admin"), F.lit(True)))


def eligible_users(users: DataFrame, as_of: date | None = None) -> DataFrame:
    """Users counted by the engagement reports, with their cohort month.

    With `as_of`, users activated later (or never) are dropped too.
    """
    out = users.filter(is_eligible_user() & F.col("activation_date").isNotNull())
    if as_of is not None:
        out = out.filter(F.col("activation_date") <= F.lit(as_of))
    return out.withColumn("cohort_month", F.trunc("activation_date", "month"))


def active_firms(firms: DataFrame) -> DataFrame:
    """Firms marked active in the CRM, with their registration month as a date."""
    return (firms.filter(F.col("is_active") == F.lit(True))
            .withColumn("registered_month_start", F.trunc(F.to_date("sys_created_at"), "month")))


def events_until(events: DataFrame, as_of: date) -> DataFrame:
    """Events dated on or before the reporting date (later clock times are ignored)."""
    return events.filter(F.col("activity_date") <= F.lit(as_of))
