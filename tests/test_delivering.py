"""Test extracts, samples and database tables for BI tools, using an in-process database."""

import math
import uuid

import pytest
from pyspark.sql import functions as F
from blotter.sources.jdbc import SETTINGS_PREFIX, Database
from tests.support.compare import values
from tests.support.rows import landing


@pytest.fixture
def database(spark) -> Database:
    return Database.in_process(spark, uuid.uuid4().hex)


def test_failed_publish_preserves_all_existing_tables(spark, database):
    database.replace_tables("s", {"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(2).where(F.assert_true(F.col("id") < 0).isNull())
    with pytest.raises(Exception, match="is not true"):
        database.replace_tables("s", {"a": spark.range(2), "b": failing_df})
    assert values(database.read_table("s", "a"), "id") == [0]
    database.replace_tables("s", {"a": spark.range(3), "b": spark.range(0)})
    assert [values(database.read_table("s", table, "id"), "id") for table in "ab"] == [
        [0, 1, 2],
        [],
    ]


def test_connection_details_are_read_from_config_and_omitted_from_repr(
    spark, configure
):
    assert Database.from_settings(spark) is None
    # The URL and credentials are dummy values.
    for name, value in {
        "url": "jdbc:none:made-up",
        "user": "made-up-user",
        "password": "made-up-word",
    }.items():
        configure(SETTINGS_PREFIX + name, value)
    database = Database.from_settings(spark)
    assert (database.url, database.credentials["user"]) == (
        "jdbc:none:made-up",
        "made-up-user",
    )
    assert "made-up" not in repr(database)
