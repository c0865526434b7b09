"""Test contract ownership and overlaps against brute force, with many contracts on few meters."""

from datetime import date, timedelta
from itertools import combinations
from random import Random
from typing import NamedTuple

import pytest

from tariffloom.operators.ownership import (
    find_contract_overlaps,
    ownership_spans,
    join_ownership_spans,
)
from tariffloom.sources.reports import create_report_df
from tests.support.frames import collect_row_counts

DAYS = [date(2021, 1, 1) + timedelta(days=offset) for offset in range(40)]
REGISTERS_PER_METER = {"QUIET": 1, "USUAL": 4, "BUSY": 15, "CROWDED": 150}
SCHEMA = """
    row_id bigint, contract string, nmi string, suffix string,
    contract_start_date date, contract_end_date date"""


class Register(NamedTuple):
    row_id: int
    contract: str
    nmi: str
    suffix: str
    start: date | None
    end: date | None

    def covers(self, day: date) -> bool:
        return (self.start or date.min) <= day <= (self.end or date.max)


@pytest.fixture(scope="module")
def registers() -> list[Register]:
    rng = Random(7)
    sites = [nmi for nmi, count in REGISTERS_PER_METER.items() for _ in range(count)]
    row_ids = rng.sample(range(-1000, 1000), len(sites))
    return [
        Register(
            row_id, f"C{row_id}", nmi, "E1", *rng.choices([None, *DAYS[1:-1]], k=2)
        )
        for row_id, nmi in zip(row_ids, sites, strict=True)
    ]


def test_owner_is_chosen_by_latest_start_then_lowest_row_id(spark, registers):
    def find_owner(nmi: str, day: date) -> str | None:
        candidates = [r for r in registers if r.nmi == nmi and r.covers(day)]
        candidates.sort(key=lambda r: (r.start or date.min, -r.row_id))
        return candidates[-1].contract if candidates else None

    days = [
        (nmi, "E1", day) for nmi in [*REGISTERS_PER_METER, "UNKNOWN"] for day in DAYS
    ]
    spans_df = ownership_spans(create_report_df(spark, registers, SCHEMA))
    readings_df = create_report_df(
        spark, days, "nmi string, suffix string, read_date date"
    )

    expected = {
        (nmi, suffix, day, find_owner(nmi, day)): 1 for nmi, suffix, day in days
    }
    assert (
        collect_row_counts(join_ownership_spans(readings_df, spans_df, "left"))
        == expected
    )


@pytest.mark.parametrize("shard_size", [2, 1000])
def test_each_overlapping_pair_is_found_once(spark, registers, shard_size):
    expected = {}
    for left, right in combinations(registers, 2):
        if left.nmi == right.nmi and any(
            left.covers(day) and right.covers(day) for day in DAYS
        ):
            start = max(filter(None, [left.start, right.start]), default=None)
            end = min(filter(None, [left.end, right.end]), default=None)
            expected[
                (left.nmi, "E1", *sorted([left.contract, right.contract]), start, end)
            ] = 1

    assert (
        collect_row_counts(
            find_contract_overlaps(
                create_report_df(spark, registers, SCHEMA), shard_size
            )
        )
        == expected
    )
