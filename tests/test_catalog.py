"""Models published as catalog tables."""

import os

import pytest

from engagekit.plans import catalog
from engagekit.sources.catalog import publish_to
from engagekit.sources.tables import ConstraintError


def test_violations_leave_the_table_in_place(spark):
    publish_to("catalog_test", "t", spark.createDataFrame([(1, "a"), (2, None)], "k long, v string"), key=["k"], not_null=["k"])
    for rows in ([(1, "a"), (1, "b")], [(None, "a")]):
        with pytest.raises(ConstraintError):
            publish_to("catalog_test", "t", spark.createDataFrame(rows, "k long, v string"), key=["k"], not_null=["k"])
    assert spark.table("catalog_test.t").count() == 2


def test_raw_and_published_tables_need_two_databases(spark):
    with pytest.raises(ValueError):
        catalog.publish_models(spark, "one", "one")
