"""Hand-calculated tests of ties, nulls and boundaries on variants of the synthetic household."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tariffloom.jobs import JOBS
from tariffloom.session import settings
from tariffloom.sources.tables import INPUT_PREFIX
from tests.support.frames import CURRENT_VERSION_FLAGS, reading, write_sources
from tests.support.household import HOLIDAY, THURSDAY, make_household_tables, register


@pytest.fixture
def tables():
    return make_household_tables()


@pytest.fixture
def run(spark, tmp_path, tables):
    """Return a function that runs a job on the current tables and collects the given columns."""

    def run_job(job: str, columns: str, **options) -> list[tuple]:
        result_df = JOBS[job](
            spark, write_sources(tmp_path / "in", **tables), **options
        )
        return sorted(map(tuple, result_df.select(*columns.split()).collect()), key=str)

    return run_job


def metered(*rows: tuple, **overrides) -> list[dict]:
    """Build readings from (id, day, period, kWh) tuples."""
    return [
        reading(
            reading_id, read_date=day, period_no=period, kwh=Decimal(kwh), **overrides
        )
        for reading_id, day, period, kwh in rows
    ]


def make_rate(
    rate_id, side, component, unit, price, valid_from=None, valid_to=None, tariff="TOU"
):
    codes = {
        "side": side,
        "tariff_code": tariff,
        "component_code": component,
        "unit": unit,
    }
    dates = {"valid_from": valid_from, "valid_to": valid_to}
    return {"rate_id": rate_id, "price": price and Decimal(price), **codes, **dates}


def test_peak_demand_picks_earliest_tie_and_ignores_superseded_spike(run, tables):
    tables["network_tariffs"][0]["kva_demand_code"] = "Y"
    tables["meter_readings"] = [
        *metered((1, THURSDAY, 3, "3"), kvarh=Decimal(-4)),
        *metered((2, HOLIDAY, 1, "5"), (3, THURSDAY, 1, "99"), (4, THURSDAY, 1, "1")),
        *metered((5, date(2021, 2, 1), 1, "50")),
    ]
    assert run(
        "monthly_peak_demand", "cal_month unit readings peak_demand peak_start"
    ) == [("2020-12", "kVA", 3, 10, datetime(2020, 12, 24, 1))]


def test_contract_end_date_is_inclusive_and_unmatched_readings_are_reported(
    run, tables
):
    tables["contract_registers"] = [register(1, contract_end_date=THURSDAY)]
    tables["meter_readings"] += metered((1, THURSDAY, 1, "7"), nmi="OTHER")
    assert run("banding_reconciliation", "outcome readings kwh") == [
        ("banded_once", 48, 24),
        ("no_contract", 48, 24),
        ("no_register", 1, 7),
    ]
    assert run("unowned_energy", "nmi has_register days kwh") == [
        ("OTHER", False, 1, 7),
        ("SITE", True, 1, 24),
    ]


def test_retail_share_is_null_when_usage_is_zero(run, tables):
    for row in tables["meter_readings"][:48]:
        row["kwh"] = Decimal(0)
    assert run("mapped_component_usage", "retail_component kwh retail_share") == [
        ("OFFPEAK", 6, 6 / 24),
        ("PEAK", 0, None),
    ]


def test_month_closes_at_midnight_and_unchanged_value_is_not_a_revision(run, tables):
    cutoff = datetime(2021, 1, 5)
    epsilon = timedelta(microseconds=1)
    on_time = metered(
        (1, THURSDAY, 1, "1"), (2, THURSDAY, 2, "1"), received_at=cutoff - epsilon
    )
    late = metered(*((2 + n, THURSDAY, n, n) for n in (1, 2, 3)), received_at=cutoff)
    tables["meter_readings"] = on_time + late
    columns = "late_periods revised_periods kwh_at_close kwh_now"
    assert run("usage_restatements", columns) == [(1, 1, 2, 6)]


def test_peak_is_negative_when_every_period_is_a_net_export(run, tables):
    tables["contract_registers"] += [
        register(2, suffix="B1", retail_tariff_type="Solar")
    ]
    exports = metered((2, THURSDAY, 1, "3"), (3, THURSDAY, 2, "5"), suffix="B1")
    tables["meter_readings"] = metered((1, THURSDAY, 1, "1")) + exports
    columns = "import_kwh export_kwh net_import_kwh net_export_kwh peak_net_kwh"
    assert run("site_net_energy", columns) == [(1, 8, 0, 7, -2)]


def test_state_without_dst_loses_dst_timeband_hours(run, tables):
    tables["patches"][0]["state_code"] = "QLD"
    tables["timebands"][-1]["date_from"] = "AEST-DST ON"
    tables["dst_windows"] = [
        {
            "calendar_code": "VIC",
            "start_date": date(year, 4, 1),
            "end_date": date(year, 9, 30),
        }
        for year in (2020, 2021)
    ]
    columns = "component state hours_gained hours_lost"
    assert run("state_dst_differences", columns) == [("DEMAND", "QLD", 0, 182 * 24)]


def test_tariff_without_type_splits_costs_across_populated_slots(run, tables):
    tables["retail_tariffs"][0] |= {"c7_code": "PEAK", "c8_code": "UNKNOWN"}
    tables["regulatory_definitions"] = [{"controlled_load_2_code": "TOU"}] * 2
    columns = "has_supply_charge fixed_cost_proportion regulated_type"
    assert (
        run("retail_tariff_construct", columns)
        == [("No", 0.25, "Controlled Load 2")] * 4
    )


def test_regulated_offer_with_null_patch_matches_no_tariff(run, tables):
    controlled_load = {
        "code": "CL",
        "patch_id_code": "NORTH",
        "retail_tariff_type_code": "Controlled Load",
    }
    tables["retail_tariffs"] += [controlled_load | CURRENT_VERSION_FLAGS]
    tables["regulatory_definitions"] = [
        {
            "patch_code": patch,
            "controlled_load_1_code": "CL",
            "controlled_load_2_code": load_2_code,
        }
        for patch, load_2_code in (("NORTH", "TOU"), ("NORTH", None), (None, "GONE"))
    ]
    assert run("regulated_offer_check", "retail_tariff status") == [
        ("CL", "ok"),
        ("CL", "other_patch"),
        ("GONE", "unknown"),
        ("TOU", "other_type"),
    ]


def test_switches_include_null_tariffs_and_vacancies_but_require_readings(run, tables):
    days = [date(2021, 3, day) for day in range(1, 9)]
    tariff_by_day = dict(zip(days, ["A", "A", "B", "A", None, "A"])) | {days[-1]: "A"}
    tables["contract_registers"] = [
        register(
            day.day + offset,
            contract=f"C{day.day}",
            suffix=suffix,
            retail_tariff=tariff,
        )
        | {"contract_start_date": day, "contract_end_date": day}
        for suffix, offset in (("E1", 0), ("UNREAD", 10))
        for day, tariff in tariff_by_day.items()
    ]
    tables["meter_readings"] = metered(*((day.day, day, 1, day.day) for day in days))
    columns = "side switch_date contract old_tariff new_tariff kwh_before kwh_after"
    assert run("tariff_switches", columns) == [
        ("network", days[6], None, "TOU", None, 21, 7),
        ("network", days[7], "C8", None, "TOU", 7, 8),
        ("retail", days[2], "C3", "A", "B", 1 + 2, 3),
        ("retail", days[3], "C4", "B", "A", 3, 4),
        ("retail", days[4], "C5", "A", None, 4, 5),
        ("retail", days[5], "C6", None, "A", 5, 6),
        ("retail", days[6], None, "A", None, 6, 7),
        ("retail", days[7], "C8", None, "A", 7, 8),
    ]


def test_gaps_at_year_boundaries_are_estimated_from_full_history(run, tables):
    def make_readings(nmi, first_day, last_day, is_missing):
        days = [
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 1)
        ]
        periods = [
            (day, n) for day in days for n in range(1, 49) if not is_missing(day, n)
        ]
        rows = (
            (i, day, n, day.weekday() // 5 + 1) for i, (day, n) in enumerate(periods)
        )
        return metered(*rows, nmi=nmi)

    start, end = date(2020, 7, 1), date(2021, 6, 30)
    tables["meter_readings"] = [
        *make_readings(
            "A",
            date(2020, 6, 1),
            start,
            lambda day, n: n == 5 and day >= date(2020, 6, 30),
        ),
        *make_readings(
            "B",
            date(2021, 6, 27),
            date(2021, 7, 1),
            lambda day, n: (day, n) == (end, 48),
        ),
        *make_readings(
            "C", THURSDAY, HOLIDAY, lambda day, n: n == 7 or (day, n) == (THURSDAY, 9)
        ),
    ]
    assert run("gap_estimates", "nmi read_date period_no estimated_kwh basis") == [
        ("A", start, 5, 1, "similar_days"),
        ("B", end, 48, 1, "earlier_days"),
        ("C", THURSDAY, 7, 1, "meter_average"),
        ("C", THURSDAY, 9, 1, "later_days"),
        ("C", HOLIDAY, 7, 1, "meter_average"),
    ]


def test_day_load_estimate_uses_all_similar_days_regardless_of_age(run, tables):
    mondays = [date(2020, 7, 6) + timedelta(weeks=week) for week in range(46)]
    rows = [
        (0, day, n, 1 + (week >= 25))
        for week, day in enumerate(mondays)
        for n in range(1, 49)
    ]
    tables["meter_readings"] = metered(*rows)
    assert run("day_load_estimates", "actual_kwh estimated_kwh") == [(2, 1)] * 48


def test_charges_use_latest_rate_and_report_unpriced_days(spark, run, tables, tmp_path):
    tables["contract_registers"] = [
        register(
            1,
            contract_start_date=date(2020, 12, 22),
            contract_end_date=date(2020, 12, 31),
        )
    ]
    tables["component_rates"] = [
        make_rate(9, "retail", "SUPPLY", "day", "1"),
        make_rate(1, "retail", "SUPPLY", "day", "2", date(2020, 12, 30)),
        make_rate(2, "retail", "PEAK", "kWh", "9"),
        make_rate(3, "retail", "PEAK", "kWh", "0.3"),
        make_rate(4, "retail", "PEAK", "kWh", None, THURSDAY),
        make_rate(5, "retail", "OFFPEAK", "kWh", "0.1", None, THURSDAY),
        make_rate(6, "network", "PEAK", "kWh", "0.5"),
        make_rate(7, "network", "DEMAND", "demand", "0.25"),
        make_rate(8, "network", "SUPPLY", "kWh", "1"),
    ]
    columns = "side component days unpriced_days quantity amount"
    assert run("monthly_charge_run", columns, output_dir=f"{tmp_path}/out") == [
        ("network", "DEMAND", 10, 0, 10, Decimal("2.5")),
        ("network", "PEAK", 2, 0, 12, 6),
        ("network", "SUPPLY", 10, 10, 10, None),
        ("retail", "OFFPEAK", 2, 1, 32, Decimal("0.8")),
        ("retail", "PEAK", 1, 0, 16, Decimal("4.8")),
        ("retail", "SUPPLY", 10, 0, 10, 8 + 2 * 2),
    ]
    unpriced_df = spark.read.parquet(f"{tmp_path}/out/unpriced")["side", "component"]
    assert dict(unpriced_df.collect()) == {"network": "SUPPLY", "retail": "OFFPEAK"}
    assert run(
        "component_margins", "retail_component kwh unpriced_kwh network_amount margin"
    ) == [
        ("OFFPEAK", 6, 6, None, None),
        ("PEAK", 6, 0, 3, Decimal("-1.2")),
    ]


@pytest.mark.parametrize(
    ("price", "best", "saving"), [("0.2", "TOU", 0), ("0.1", "A", "4.8")]
)
def test_offer_is_selected_only_if_priced_and_cheaper(run, tables, price, best, saving):
    current_tariff = tables["retail_tariffs"][0]
    links = tables["retail_component_timebands"][:]
    tables["component_rates"] = []
    for code, per_kwh in {
        "TOU": "0.2",
        "B": price,
        "A": price,
        "FREE": None,
        "DAYS": "0",
    }.items():
        rates = [
            ("SUPPLY", "day", "1"),
            ("PEAK", "kWh", per_kwh),
            ("OFFPEAK", "kWh", per_kwh),
        ]
        tables["component_rates"] += [
            make_rate(1, "retail", *rate, tariff=code) for rate in rates
        ]
        if code != "TOU":
            tables["retail_tariffs"] += [current_tariff | {"code": code}]
            offer_links = links[:2] if code == "DAYS" else links
            tables["retail_component_timebands"] += [
                link | {"tariff_code": code} for link in offer_links
            ]
    assert run("cheapest_retail_offer", "offers current_cost best_tariff saving") == [
        (3, Decimal("11.6"), best, Decimal(saving))
    ]


def test_orphan_review_reports_each_reason(run, tables):
    tables["retail_tariffs"] += [
        {"code": "LOST", "patch_id_code": "NOWHERE"} | CURRENT_VERSION_FLAGS
    ]
    tables["contract_registers"] = [
        register(i, contract=str(i), retail_tariff=tariff)
        for i, tariff in enumerate(["TOU", None, "GONE", "LOST"])
    ]
    orphans = run("orphan_review", "contract component reason orphan_hours")
    assert [row[2] for row in orphans if row[1] == "DEMAND"] == [
        "no_group",
        "no_tariff",
        "unknown_tariff",
        "no_patch",
    ]
    assert ("0", "PEAK", "other_hours", 260 * 10) in orphans


def test_interrupted_contract_has_two_spans_and_overridden_contract_has_none(
    run, tables
):
    one_day = {"contract_start_date": HOLIDAY, "contract_end_date": HOLIDAY}
    tables["contract_registers"] += [
        register(n, contract=f"C{n}", **one_day) for n in (2, 3)
    ]
    tables["meter_readings"] += metered((1, date(2021, 1, 1), 1, "2")) * 2
    assert run(
        "meter_day_store", "contract span_start span_end days complete_days kwh"
    ) == [
        ("C2", HOLIDAY, HOLIDAY, 1, 1, 24),
        ("HOME", None, THURSDAY, 1, 1, 24),
        ("HOME", date(2020, 12, 26), None, 1, 0, 2),
    ]


def test_holiday_shifts_all_subsequent_billing_days(run, tables):
    dates = {
        "contract_start_date": date(2020, 11, 25),
        "contract_end_date": date(2020, 12, 28),
    }
    tables["contract_registers"] = [
        register(1, state="VIC", **dates),
        register(2, contract="STATELESS", **dates),
    ]
    assert run(
        "billing_cycles", "contract cycle_no cycle_end billing_day readings kwh"
    ) == [
        ("HOME", 1, date(2020, 12, 27), date(2020, 12, 28), 96, 48),
        ("HOME", 2, date(2020, 12, 28), date(2021, 1, 28), 0, 0),
        ("STATELESS", 1, THURSDAY, HOLIDAY, 0, 0),
        ("STATELESS", 2, date(2020, 12, 28), date(2021, 1, 25), 0, 0),
    ]


def test_fixed_costs_are_allocated_to_supply_charge_or_split_or_unallocated(
    run, tables
):
    tables["tariff_components"][0]["component_l3"] = "Daily Supply Charge"
    slots = {
        "c1_code": "PEAK",
        "c2_code": "OFFPEAK",
        "c4_code": "PEAK",
        "c5_code": "UNKNOWN",
    }
    tables["retail_tariffs"] += [
        {"code": code, "retail_tariff_type_code": tariff_type}
        | slots
        | CURRENT_VERSION_FLAGS
        for code, tariff_type in (("BARE", None), ("SUN", "Solar"))
    ]
    tables["contract_registers"] = [
        register(i, contract=tariff, retail_tariff=tariff, contract_start_date=HOLIDAY)
        for i, tariff in enumerate(["TOU", "BARE", "SUN"])
    ]
    tables["component_rates"] = [
        make_rate(1, "network", "SUPPLY", "day", "2", None, date(2020, 12, 27))
    ]
    assert run(
        "fixed_cost_allocation", "contract cal_month retail_component basis amount"
    ) == [
        ("BARE", "2020-12", "OFFPEAK", "split", 2),
        ("BARE", "2020-12", "PEAK", "split", 4),
        ("SUN", "2020-12", None, "unallocated", 6),
        ("TOU", "2020-12", "SUPPLY", "supply_charge", 6),
    ]


def test_row_with_backfilled_date_is_purged_only_by_later_statement(
    spark, run, tables, tmp_path
):
    october = datetime(2020, 10, 1)
    epsilon = timedelta(microseconds=1)
    contract_end = date(2020, 9, 29)
    tables["contract_registers"] = [register(1, contract_end_date=contract_end)]
    tables["meter_readings"] = [
        *metered((1, None, 1, "-1"), received_at=october - epsilon),
        *metered((2, None, 1, "-2"), received_at=october),
        *metered((3, None, 1, "4"), received_at=datetime(2020, 7, 1), nmi="OTHER"),
    ]
    columns = "statement_no cal_month rows_before rows_affected rows_after kwh_after"
    assert run("reading_history_maintenance", columns, output_dir=str(tmp_path)) == [
        (1, "none", 3, 0, 3, 1),
        (2, "none", 3, 1, 3, 3),
        (3, "2020-06", 0, 0, 1, 4),
        (3, "2020-09", 0, 0, 1, -1),
        (3, "none", 3, 2, 1, 0),
        (4, "2020-06", 1, 0, 1, 4),
        (4, "2020-09", 1, 1, 0, 0),
        (4, "none", 1, 0, 1, 0),
    ]
    history_conf = {
        f"{INPUT_PREFIX}.meter_readings": f"snapshot:{tmp_path}/reading_history"
    }
    with settings(spark, history_conf):
        assert run("newest_readings_preview", "reading_id kwh") == [(2, None), (3, 4)]


@pytest.mark.parametrize(("flag", "totals"), [(None, (24, 12, 6)), ("YES", (12, 6, 0))])
def test_network_peak_applies_on_holiday_unless_treated_as_weekend(
    run, tables, flag, totals
):
    tables["network_tariffs"][0]["netw_holiday_as_weekend"] = flag
    assert run("network_usage_banding", "readings kwh holiday_kwh") == [totals]


def test_contract_dates_are_inclusive_and_null_tariff_excludes_only_its_side(
    run, tables
):
    tables["contract_registers"] = [
        register(
            1,
            network_tariff=None,
            contract_start_date=THURSDAY,
            contract_end_date=HOLIDAY,
        ),
        register(
            2,
            contract="BACKWARDS",
            contract_start_date=HOLIDAY,
            contract_end_date=THURSDAY,
        ),
    ]
    assert run("contract_component_hours", "contract side component days hours") == [
        ("HOME", "retail", "OFFPEAK", 2, 8 + 24),
        ("HOME", "retail", "PEAK", 1, 16),
        ("HOME", "retail", "SUPPLY", 2, 48),
    ]


def test_network_controlled_load_is_rematched_to_retail_usage(run, tables):
    tables["network_tariffs"][0]["netw_tariff_structure_code"] = "Controlled Load"
    tables["contract_registers"] += [register(2, suffix="E2"), register(3, suffix="E2")]
    summer_peak_hours = 43 * 16
    assert run(
        "orphan_rematch", "retail_component network_component registers shared_hours"
    ) == [
        ("OFFPEAK", "DEMAND", 2, 62 * 24 - summer_peak_hours),
        ("OFFPEAK", "PEAK", 2, 6),
        ("PEAK", "DEMAND", 2, summer_peak_hours),
        ("PEAK", "PEAK", 2, 260 * 6),
    ]


def test_tariff_missing_from_draft_loses_all_hours(run, tables):
    tables["contract_registers"] = []
    hours_lost = 8760 + 261 * 6 + 62 * 24
    assert run("draft_version_impact", "*") == [
        ("TOU", 8760, datetime(2020, 7, 1), 0, hours_lost, 0)
    ]


def test_reports_overlaps_for_non_business_day_nights_and_duplicate_links(run, tables):
    tables["network_component_timebands"] += tables["network_component_timebands"][-1:]
    non_business_days, summer_hours = 104 + 1, 62 * 24
    columns = "component hours overlap_hours surplus_rows max_cover first_overlap"
    assert run("timeband_overlaps", columns) == [
        ("DEMAND", summer_hours, summer_hours, summer_hours, 2, datetime(2020, 12, 1)),
        (
            "OFFPEAK",
            8760 - 260 * 16,
            non_business_days * 8,
            non_business_days * 8,
            2,
            datetime(2020, 7, 4),
        ),
    ]


def test_coverage_counts_overlapping_bands_once_per_component(run):
    assert run("usage_hour_coverage", "*") == [
        ("network", "TOU", 8760 - 261 * 6, 261 * 6, 0, datetime(2020, 7, 1)),
        ("retail", "TOU", 0, 8760, 0, None),
    ]
