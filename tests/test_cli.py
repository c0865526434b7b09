"""Tests for the command-line interface."""

from datetime import date

import pytest

from tariffloom.cli import build_parser, main


def parse(command: str) -> dict:
    return vars(build_parser().parse_args(command.split()))


def test_run_date_defaults_to_today():
    assert (
        parse("month_end_structure_run --input in --output out")["run_date"]
        == date.today()
    )


def test_options_are_parsed_to_parameter_types():
    upsert_args = parse(
        "reading_correction_upsert --input a --output b --cutoffs 2021-01-01 2021-02-01"
    )
    assert upsert_args["cutoffs"] == [date(2021, 1, 1), date(2021, 2, 1)]
    assert (
        parse("closest_network_tariff --input in --tolerance 0.5")["tolerance"] == 0.5
    )
    no_wrap_args = parse(
        "retail_hourly_structure --input in --output out --no-wrap-seasons"
    )
    assert no_wrap_args["wrap_seasons"] is False
    source_args = parse("orphan_review --input in --read patches=table:catalog.patches")
    assert source_args["sources"] == [("patches", "table:catalog.patches")]


@pytest.mark.parametrize("job", ["hourly_structure_roll_forward"])
def test_write_job_requires_output_option(job):
    with pytest.raises(SystemExit):
        parse(f"{job} --input in")
