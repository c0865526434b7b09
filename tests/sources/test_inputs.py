"""Tests for running jobs on configured sources and externally produced CSV files."""

import csv

import pytest

from tariffloom.cli import main
from tariffloom.plans.mapping.components import component_mapping
from tariffloom.session import settings
from tariffloom.sources.tables import INPUT_PREFIX, SourceTables


def write_crlf_csv_with_sorted_columns(path, rows):
    """With carriage returns, and the columns in the order of their names."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, sorted(rows[0]))
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def test_rejects_unknown_source_type(spark):
    with settings(spark, {f"{INPUT_PREFIX}.patches": "excel:book"}), pytest.raises(
        ValueError
    ):
        SourceTables(spark, "anywhere").read("patches")
