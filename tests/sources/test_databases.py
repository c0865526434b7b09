"""Tests for named JDBC sources and query pushdown."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from tariffloom.session import settings
from tariffloom.sources.databases import EMBEDDED, SETTING_PREFIX, Database
from tariffloom.sources.reports import create_report_df
from tariffloom.sources.templates import QueryTemplate
from tests.support.frames import collect_row_counts, values


def test_source_loads_from_config_and_hides_password_in_repr(spark):
    # The URL and password are dummy test values.
    options = {
        "url": "jdbc:example:billing",
        "password": "made-up",
        "numPartitions": "3",
    }
    conf = {
        f"{SETTING_PREFIX}.billing.{option}": value for option, value in options.items()
    }
    with settings(spark, conf):
        database = Database.named(spark, "billing")
    assert (database.options["password"], database.connections) == ("made-up", 3)
    assert "made-up" not in repr(database)


def test_unknown_source_reports_missing_config_key(spark):
    with pytest.raises(LookupError, match=f"{SETTING_PREFIX}.nowhere.url"):
        Database.named(spark, "nowhere")


def test_partitioned_query_returns_each_row_once_with_declared_schema(spark):
    database = Database.named(spark, EMBEDDED)
    numbers_df = create_report_df(spark, zip([*range(-20, 80), None]), "number int")
    database.table("numbers").replace(numbers_df)

    result_df = database.query(
        "SELECT * FROM numbers", "id bigint", split_by='"number"'
    )
    assert collect_row_counts(result_df) == collect_row_counts(numbers_df)
    assert (
        len(collect_row_counts(result_df.select(F.spark_partition_id())))
        == database.connections
    )

    empty_df = database.query(
        "SELECT * FROM numbers WHERE 1 = 0", "id bigint", split_by='"number"'
    )
    assert (empty_df.count(), empty_df.dtypes) == (0, [("id", "bigint")])


def test_database_query_treats_parameters_as_literals(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    day = date(2021, 3, 1)
    timestamp = datetime(2021, 3, 1, 12)
    database = Database.named(spark, EMBEDDED)
    database.execute(
        "CREATE TABLE notes (note VARCHAR(20), due DATE, sent TIMESTAMP, score INT)"
    )
    insert_query = QueryTemplate(
        "INSERT INTO notes VALUES (:note, :day, :time, 0 -:score)"
    )
    for note in (payload, "other", ":day"):
        params = {"note": note, "day": day, "time": timestamp, "score": -1}
        database.execute(insert_query.for_database(params))

    query = QueryTemplate("""
        SELECT note FROM notes -- a comment's :word is no parameter
        WHERE note IN (:note, ':day') AND due = :day AND sent = :time AND score = 1""")
    result_df = database.query(
        query.for_database({"note": payload, "day": day, "time": timestamp})
    )
    assert sorted(values(result_df)) == [":day", payload]
    with pytest.raises(ValueError, match="backslashes"):
        query.for_database({"note": "x\\", "day": day, "time": timestamp})


def test_exists_is_false_for_missing_table_and_propagates_other_errors(spark):
    database = Database.named(spark, EMBEDDED)
    assert not database.table("never_made").exists()
    with pytest.raises(Py4JJavaError, match="Syntax error"):
        database.table("not a name").exists()
