"""Test that offers are exact for any tile size and avoid a register-by-plan cross join."""

from decimal import Decimal

from tariffloom.operators import offers
from tariffloom.plans.pricing.offers import cheapest_retail_offer
from tariffloom.session import settings
from tariffloom.specifications import load_specification
from tests.support.comparison import assert_same_rows
from tests.support.frames import reading, write_sources
from tests.support.household import THURSDAY, make_household_tables, register
from tests.support.query_plans import max_operator_output_rows


def market(data_dir, night_prices: list[Decimal], night_kwh: list[Decimal]) -> str:
    """Write one synthetic tariff per price and, on the first tariff, one register per reading."""
    tables = make_household_tables()
    codes = [f"T{index:03}" for index in range(len(night_prices))]
    for name, column in (
        ("retail_tariffs", "code"),
        ("retail_component_timebands", "tariff_code"),
    ):
        tables[name] = [row | {column: code} for row in tables[name] for code in codes]
    tables["component_rates"] = [
        {
            "rate_id": 2 * index + (unit == "day"),
            "side": "retail",
            "tariff_code": codes[index],
        }
        | {"component_code": component, "unit": unit, "price": price}
        for index, night_price in enumerate(night_prices)
        for component, unit, price in (
            ("SUPPLY", "day", Decimal(1)),
            ("OFFPEAK", "kWh", night_price),
        )
    ]
    tables["contract_registers"] = [
        register(i, contract_pod=f"S{i}", retail_tariff=codes[0])
        for i in range(len(night_kwh))
    ]
    tables["meter_readings"] = [
        reading(i, nmi=f"S{i}", read_date=THURSDAY, kwh=kwh)
        for i, kwh in enumerate(night_kwh)
    ]
    return write_sources(data_dir, **tables)


def test_avoids_cross_join_of_registers_and_plans(spark, tmp_path):
    prices = [Decimal(60 - index) for index in range(60)]
    data_dir = market(tmp_path, prices, [Decimal(2)] * 60)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        offers_df = cheapest_retail_offer(spark, data_dir)
        assert max_operator_output_rows(offers_df) < 600
        assert [row[4:] for row in offers_df.collect()] == [
            (60, 121, "T059", 3, 118)
        ] * 60


def test_compares_extreme_costs_at_full_precision(spark, tmp_path):
    prices = [
        Decimal(price)
        for price in ("9999999.99999", "-9999999.99998", "-9999999.99999")
    ]
    data_dir = market(tmp_path, prices, [Decimal("999999999.999")])
    (offer,) = cheapest_retail_offer(spark, data_dir).collect()
    energy_cost = (10**12 - 1) ** 2
    supply_cost = 10**8
    assert offer.current_cost == Decimal(f"{supply_cost + energy_cost}e-8")
    assert (offer.best_tariff, offer.best_cost) == (
        "T002",
        Decimal(f"{supply_cost - energy_cost}e-8"),
    )


def test_offers_match_specification_with_small_tiles(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(offers, "LOADS_PER_TILE", 2)
    monkeypatch.setattr(offers, "PLANS_PER_TILE", 1)
    offers_df = cheapest_retail_offer(spark, awkward_dir)
    assert_same_rows(
        offers_df, load_specification("cheapest_retail_offer"), awkward_dir
    )
