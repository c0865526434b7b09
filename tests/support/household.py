"""Synthetic data for one household on a time-of-use tariff, simple enough to verify by hand.

The retail peak runs from 07:00 to 23:00 on working days, the network peak from 15:00 to 21:00 on
every weekday, including holidays. The tariff year has 261 weekdays, one of them a holiday.
"""

from datetime import date
from decimal import Decimal

from tests.support.frames import CURRENT_VERSION_FLAGS, reading

THURSDAY = date(2020, 12, 24)
HOLIDAY = date(2020, 12, 25)
TIMEBANDS = {
    "ALWAYS": ("Any", "Any", "Any", "Any", "Anyday"),
    "DAY": ("Any", "Any", "07", "22", "Weekday"),
    "NIGHT": ("Any", "Any", "23", "06", "Anyday"),
    "REST": ("Any", "Any", "Any", "Any", "Weekend"),
    "EVENING": ("Any", "Any", "15", "20", "Weekday"),
    "SUMMER": ("12-01", "01-31", "Any", "Any", "Anyday"),
}
CHARGES = {
    "retail": {"SUPPLY": ["ALWAYS"], "PEAK": ["DAY"], "OFFPEAK": ["NIGHT", "REST"]},
    "network": {"SUPPLY": ["ALWAYS"], "PEAK": ["EVENING"], "DEMAND": ["SUMMER"]},
}


def slots(prefix: str, codes) -> dict[str, str]:
    return {
        f"{prefix}{number}_code": code for number, code in enumerate(codes, start=1)
    }


def make_household_tables() -> dict[str, list[dict]]:
    """Build the household's source tables as a baseline for tests to modify."""
    fields = ("date_from", "date_to", "time_from", "time_to", "weekday")
    catalog = {
        "patches": [{"code": "NORTH", "state_code": "VIC"}],
        "timebands": [
            {"code": code, **dict(zip(fields, band, strict=True))}
            for code, band in TIMEBANDS.items()
        ],
        "tariff_components": [
            {
                "side": side,
                "code": code,
                "component_l1": "Fixed" if code == "SUPPLY" else "Variable",
                "component_l3": code.title(),
            }
            for side, charges in CHARGES.items()
            for code in charges
        ],
    }
    for side, charges in CHARGES.items():
        tariff = {"code": "TOU", "patch_id_code": "NORTH"} | slots("c", charges)
        catalog[f"{side}_tariffs"] = [tariff]
        catalog[f"{side}_component_timebands"] = [
            {"tariff_code": "TOU", "tariff_component_code": code} | slots("tb", bands)
            for code, bands in charges.items()
        ]
    return {
        **{
            name: [row | CURRENT_VERSION_FLAGS for row in rows]
            for name, rows in catalog.items()
        },
        "calendar_holidays": [{"calendar_code": "VIC", "calendar_day": HOLIDAY}],
        "contract_registers": [register(1)],
        "meter_readings": [
            reading(
                day.day * 100 + period,
                read_date=day,
                period_no=period,
                kwh=Decimal("0.5"),
            )
            for day in (THURSDAY, HOLIDAY)
            for period in range(1, 49)
        ],
    }


def register(row_id: int, **overrides: object) -> dict:
    """Build the household's contract register row, with optional column overrides."""
    defaults = {"contract": "HOME", "contract_pod": "SITE", "suffix": "E1"}
    return {
        "row_id": row_id,
        "retail_tariff": "TOU",
        "network_tariff": "TOU",
        **defaults,
        **overrides,
    }
