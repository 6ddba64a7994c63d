"""A drifted raw table is reported column by column and stops staging."""

import os

import pytest
from pyspark.sql import functions as F

from engagekit.plans import models
from engagekit.plans.schema_checks import SchemaDriftError, compare_files, raw_schema_check, stored_schemas
from engagekit.settings import new_output_dir


def test_drift_is_reported_and_blocks_staging(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    drifted = new_output_dir(spark, "drifted").replace("file:", "")
    # Made-up drift for the test: one column dropped, one added, one retyped.
    users = (spark.read.parquet(f"{src}/app_users.parquet").drop("roletitle")
             .withColumn("nickname", F.lit("x")).withColumn("isadmin", F.col("isadmin").cast("string")))
    users.write.parquet(f"{drifted}/app_users.parquet")
    for t in ("telemetry_events", "crm_firms", "firm_size_snapshots"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{drifted}/{t}.parquet")
    report = {(r["table_name"], r["column_name"]): r["status"] for r in raw_schema_check(spark, drifted).collect()}
    assert report[("app_users", "roletitle")] == "missing"
    assert report[("app_users", "nickname")] == "extra"
    assert report[("app_users", "isadmin")] == "type_mismatch"
    assert report[("app_users", "id")] == "ok"
    assert all(v == "ok" for (t, _), v in report.items() if t != "app_users")
    with pytest.raises(SchemaDriftError):
        models.stage_users_job(spark, drifted)
    assert models.stage_firms_job(spark, drifted).count() > 0


def test_one_drifted_file_among_many_is_found(spark):
    folder = new_output_dir(spark, "many-files")
    # Made-up drift for the test: one file of twenty lacks a column, another stores a number as text.
    spark.range(2000).select("id", F.lit(1.5).alias("size"), F.current_date().alias("day")).repartition(20).write.parquet(folder)
    spark.range(5).select("id", F.lit(1.5).alias("size")).coalesce(1).write.mode("append").parquet(folder)
    spark.range(5).select("id", F.lit("x").alias("size"), F.current_date().alias("day")).coalesce(1).write.mode("append").parquet(folder)
    files = spark.read.parquet(folder).inputFiles()
    declared = spark.range(1).select("id", F.lit(1.5).alias("size"), F.current_date().alias("day")).schema
    assert len(stored_schemas(spark, files)) == 3
    found = {row[1]: row[4] for row in compare_files(spark, "t", files, declared)}
    assert found == {"id": "ok", "size": "type_mismatch", "day": "missing"}
