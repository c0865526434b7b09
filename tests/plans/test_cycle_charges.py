"""Test billing cycle charges for the synthetic household against hand-calculated values."""

from datetime import date, datetime
from decimal import Decimal

from tariffloom.plans.pricing.charges import cycle_charge_run
from tests.support.frames import collect_row_counts, reading, write_sources
from tests.support.household import HOLIDAY, make_household_tables, register


def make_rate(
    rate_id: int, component: str, unit: str, price: str, **dates: date
) -> dict:
    charge = {"side": "network", "tariff_code": "TOU", "component_code": component}
    return {
        "rate_id": rate_id,
        **charge,
        "unit": unit,
        "price": Decimal(price),
        **dates,
    }


def test_peak_is_charged_only_in_its_cycle_and_open_cycle_is_excluded(spark, tmp_path):
    tables = make_household_tables()
    spike = {
        "read_date": HOLIDAY,
        "kwh": Decimal(3),
        "received_at": datetime(2030, 1, 1),
    }
    tables["meter_readings"].append(reading(1, **spike))
    # Without a state, the register is billed on 25 December, 25 January and 25 February.
    tables["contract_registers"] = [register(1, contract_start_date=date(2020, 11, 25))]
    tables["component_rates"] = [
        make_rate(1, "DEMAND", "demand", "0.5"),
        make_rate(2, "SUPPLY", "day", "2", valid_to=date(2020, 12, 31)),
    ]
    data_dir = write_sources(tmp_path / "in", **tables)

    charges_df = cycle_charge_run(
        spark, data_dir, run_date=date(2021, 2, 1), output_dir=str(tmp_path)
    )
    network_df = charges_df.where("side = 'network'")
    assert collect_row_counts(
        network_df[
            "cycle_no", "component", "days", "unpriced_days", "quantity", "amount"
        ]
    ) == {
        (1, "SUPPLY", 30, 0, 30, 60): 1,
        (1, "PEAK", 1, 1, 6, None): 1,
        (1, "DEMAND", 24, 0, 24 * 1, 12): 1,
        (2, "SUPPLY", 31, 24, 31, 14): 1,
        (2, "PEAK", 1, 1, 6, None): 1,
        (2, "DEMAND", 31, 0, 31 * 6, 93): 1,
    }
    unpriced_df = spark.read.parquet(f"{tmp_path}/unpriced_cycles")
    assert collect_row_counts(
        unpriced_df.selectExpr("cycle_no", "size(components)")
    ) == {(1, 4): 1, (2, 4): 1}
