"""Generate small source tables in which nearly every row covers an edge case.

All data is synthetic, including the deliberately malformed codes, timestamps and text.
Values are sampled from short lists to produce key collisions, duplicates and conflicting rows.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from tariffloom.sources.schemas import COMPONENT_SLOTS, TIMEBAND_SLOTS

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "007",
    " padded ",
    'a,"b"',
    '"',
    '""',
    "back\\slash\\",
    "\\N",
    "#hash",
    "two\nlines",
    "carriage\rreturn\r\n",
    "tab\t",
    "Müller é \U0001f50c 電",
    "long " * 2000,
]

_PATCHES = {
    "KELDOR": ("VIC", "01"),
    'N,"1"': ("NSW", "01"),
    "QUARRY": ("QLD", None),
    "NATION": ("NEM", "02"),
    "NOWHERE": (None, "01"),
}
_TIMEBANDS = [
    ("Any", "Any", "Any", "Any", "Anyday"),
    ("Any", None, "07", "22", "Weekday"),
    ("Any", "Any", "23", "6", "Anyday"),
    ("Any", "Any", "7", "22", "Weekend"),
    ("Any", "03-31", None, "Any", None),
    ("11-01", "03-31", "14", "19", "Weekday"),
    ("04-01", "10-31", "Any", "junk", "Anyday"),
    ("12-25", "12-25", "9", "9", "weekday"),
    ("02-29", "03-01", "0", "24", "Anyday"),
    ("AEST-DST ON", None, "15", "20", "Weekday"),
    ("AEST-DST OFF", "Any", "24", "03", "Anyday"),
    ("AEST-DST ON", "AEST-DST ON", "22", "99", "Anyday"),
    ("10-01", "Any", "30", "25", "Anyday"),
    ("any", "", "1", "2", "Anyday"),
    ("06-01", None, "Any", "Any", "Anyday"),
    (None, "06-01", "Any", "Any", "Anyday"),
    ("Any", "Any", " 7", "22", "Anyday"),
    ("Any", "Any", "7", "22\n", "Anyday"),
    ("Any", "Any", "007", "٢٢", "Weekday"),
]
_COMPONENT_LEVELS = {
    "SUPPLY": ("Fixed", "Daily Supply Charge"),
    "MINIMUM": ("fixed", "Minimum Charge"),
    "PEAK": ("Variable", "Peak"),
    "PEAK 2": ("Variable", "Peak"),
    'OFF,"PEAK"': ("Variable", "Off, peak"),
    "SUN": ("Variable", "Solar"),
    "HEATER": ("Variable", "Controlled Load"),
    "DEMAND": ("Variable", "Demand"),
    "": (None, None),
}
_TARIFFS = [
    "T1",
    "T2",
    "T3",
    "T4",
    "T5",
    "T6",
    "007",
    "",
    " T1",
    'Té,"8"',
    "a:b",
    "\U0001f50c",
]
_DEMAND_TARIFFS = {"KVA": "Y", "KW": "y"}
_TARIFF_TYPES = ["Primary Elec"] * 4 + ["Controlled Load"] * 2 + ["Solar", "Gas", None]
_CHANGE_TIMES = [
    "2021-03-04 05:06:07.089",
    "2020-02-29 23:59:59",
    "0001-01-01 00:00:00",
    "0000-01-01 00:00:00",
    "2021-02-29 00:00:00",
    "2021-03-04 24:00:00",
    "2021-03-04 05:06:60",
    "2021-03-04 05:06:07.1",
    "2021-03-04T05:06:07",
    "2021-03-04 05:06:07 ",
    "2021-03-04",
    "",
    None,
]
_SUPPLY_POINTS = [
    "SITE0000011",
    "SITE0000019",
    "SITE000002",
    "00300",
    "",
    'Ü\U0001f50c,"34567890',
]
_SUFFIXES = ["E1", "B1", ""]
_CONTRACT_DAYS = [
    date(2019, 2, 28),
    date(2020, 2, 29),
    date(2020, 10, 3),
    date(2020, 10, 4),
    date(2020, 12, 25),
    date(2021, 1, 1),
    date(2021, 2, 28),
    date(2021, 4, 4),
    date(2099, 12, 31),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    return {
        **_generate_catalog(rng),
        **_generate_calendars(),
        "regulatory_definitions": _generate_regulated_offers(rng),
        "contract_registers": _generate_contract_rows(rng),
        "meter_readings": _generate_readings(rng),
        "embeddings": _generate_vectors(rng),
        "component_rates": _generate_rates(rng),
        "documents": [
            {"doc_id": -index, "text": text}
            for index, text in enumerate(EDGE_CASE_STRINGS)
        ],
    }


def _generate_rates(rng: Random) -> list[dict]:
    """Generate mostly open-ended rates per unit, plus overrides with overlapping or invalid dates."""
    days = [
        None,
        date(2020, 7, 1),
        date(2020, 10, 4),
        date(2020, 12, 25),
        date(2021, 4, 3),
    ]
    prices = [None, *map(Decimal, ["0", "-0.05", "0.12345", "0.12345", "7.5", "20"])]
    rows = [
        {"side": side, "tariff_code": tariff, "component_code": component, "unit": unit}
        | {"price": rng.choice(prices if is_override else prices[1:])}
        | {
            bound: rng.choice(days)
            for bound in ("valid_from", "valid_to")
            if is_override
        }
        for side in ("retail", "network", "Retail")
        for tariff in [*_TARIFFS, *_DEMAND_TARIFFS, "TWIN", "WATER", None]
        for component in _COMPONENT_LEVELS
        for unit in ("day", "demand", "kWh", "kwh")
        for is_override in rng.choice(
            [[0], [0], [0], [0, 1], [0, 1, 1], [0, 1, 0], [1, 1]]
        )
    ]
    return [row | {"rate_id": index - 50} for index, row in enumerate(rows)]


def _generate_catalog(rng: Random) -> dict[str, list[dict]]:
    fields = ("date_from", "date_to", "time_from", "time_to", "weekday")
    current_tables = {
        "patches": [
            {"code": code, "state_code": state, "fuel_code": fuel}
            for code, (state, fuel) in _PATCHES.items()
        ],
        "timebands": [
            {"code": f"B{index}", **dict(zip(fields, band, strict=True))}
            for index, band in enumerate(_TIMEBANDS)
        ],
        "tariff_components": [
            {
                "side": side,
                "code": code,
                "component_name": rng.choice(EDGE_CASE_STRINGS[:-1]),
                "component_l1": level_1,
                "component_l3": level_3,
                "component_sort_order": rng.choice([None, Decimal(1), Decimal(10**37)]),
                "last_changed": rng.choice(_CHANGE_TIMES),
            }
            for side in ("retail", "network")
            for code, (level_1, level_3) in _COMPONENT_LEVELS.items()
        ],
    }
    for side in ("retail", "network"):
        tariffs = [_tariff(rng, code) for code in _TARIFFS]
        links = [
            link
            for tariff in tariffs
            for link in _generate_tariff_component_links(rng, tariff)
        ]
        links += [
            link | {"tariff_code": "TWIN"}
            for link in links
            if link["tariff_code"] == "T1"
        ]
        tariffs.append(tariffs[0] | {"code": "TWIN"})
        for code, kva_flag in _DEMAND_TARIFFS.items():
            demand_fields = {"c3_code": "DEMAND", "kva_demand_code": kva_flag}
            tariffs.append({"code": code, "patch_id_code": "KELDOR", **demand_fields})
            links.append(
                {
                    "tariff_code": code,
                    "tariff_component_code": "DEMAND",
                    "tb2_code": "B1",
                }
            )
        # The retail and network tariffs assign this load to different component groups.
        water_component = "HEATER" if side == "retail" else "PEAK"
        tariffs.append(
            {"code": "WATER", "patch_id_code": "KELDOR", "c1_code": water_component}
        )
        links.append(
            {
                "tariff_code": "WATER",
                "tariff_component_code": water_component,
                "tb1_code": "B2",
            }
        )
        current_tables[f"{side}_tariffs"] = tariffs
        current_tables[f"{side}_component_timebands"] = [*links, {"tb1_code": "B0"}]
    return {name: _add_row_versions(rng, rows) for name, rows in current_tables.items()}


def _tariff(rng: Random, code: str) -> dict:
    components = rng.choices([*_COMPONENT_LEVELS, "UNKNOWN"], k=rng.randint(2, 6))
    tariff_type = rng.choice(_TARIFF_TYPES)
    return {
        "code": code,
        "patch_id_code": rng.choice(
            [*_PATCHES, *_PATCHES, "KELDOR", "KELDOR", "GONE", None]
        ),
        "retail_tariff_type_code": tariff_type,
        "netw_tariff_structure_code": tariff_type,
        "netw_holiday_as_weekend": rng.choice(
            ["1", "TRUE", "y", "Yes", "0", " 1", "", None]
        ),
        "default_network_tariff_code": rng.choice([*_TARIFFS, "UNKNOWN", None]),
        "kva_demand_code": rng.choice(["Y", "Y", "y", "N", None]),
        "last_changed": rng.choice(_CHANGE_TIMES),
        **dict(
            zip(rng.sample(COMPONENT_SLOTS, len(components)), components, strict=True)
        ),
    }


def _generate_tariff_component_links(rng: Random, tariff: dict) -> list[dict]:
    bands = [f"B{index}" for index in range(len(_TIMEBANDS) + 1)] + ["B0", "B1", "B2"]
    components = [tariff[slot] for slot in COMPONENT_SLOTS if slot in tariff]
    return [
        {
            "tariff_code": tariff["code"],
            "tariff_component_code": component,
            **{
                slot: rng.choice(bands)
                for slot in rng.sample(TIMEBAND_SLOTS, slot_count)
            },
        }
        for component in [*components, "PEAK"]
        for slot_count in rng.choice([[1], [1], [2], [3], [1, 1], []])
    ]


def _add_row_versions(rng: Random, current_rows: list[dict]) -> list[dict]:
    """Return current rows plus prior and draft versions, some deleted or with another row's values."""
    key_columns = ("side", "code", "tariff_code", "tariff_component_code")
    rows = [
        row | {"row_state": "Active", "version_flag": "Active"} for row in current_rows
    ]
    rows.append(rows[0] | {"code": "GONE", "row_state": "Deleted"})
    for version in ("Prior", "Draft"):
        for row in current_rows:
            source_row = rng.choice(current_rows) if rng.random() < 0.15 else row
            state = "Deleted" if rng.random() < 0.05 else "Active"
            keys = {name: row.get(name) for name in key_columns}
            rows.append(
                source_row | keys | {"row_state": state, "version_flag": version}
            )
    rng.shuffle(rows)
    return [row | {"member_id": index} for index, row in enumerate(rows)]


def _generate_calendars() -> dict[str, list[dict]]:
    windows = [
        ("VIC", date(2019, 4, 7), date(2020, 3, 15)),
        ("VIC", date(2020, 4, 5), date(2020, 10, 3)),
        ("VIC", date(2020, 4, 12), date(2020, 9, 1)),
        ("VIC", date(2020, 10, 4), date(2021, 4, 3)),
        ("VIC", date(2021, 4, 4), date(2021, 10, 2)),
        ("NSW", date(2020, 4, 5), date(2020, 10, 24)),
        ("NSW", date(2021, 4, 4), None),
        ("vic", date(2021, 4, 1), date(2021, 12, 31)),
    ]
    holidays = [
        ("VIC", date(2020, 12, 25)),
        ("VIC", date(2020, 12, 25)),
        ("nsw_vic", date(2020, 12, 26)),
        ("NSW", date(2020, 10, 5)),
        ("Nsw", date(2021, 1, 1)),
        ("QLD_SALES", date(2021, 4, 2)),
        ("QLD", date(2021, 4, 5)),
        ("SERVICE", date(2021, 4, 5)),
        ("VıC", date(2020, 12, 28)),
        (None, date(2020, 10, 6)),
        ("VIC", None),
    ]
    return {
        "dst_windows": [
            {"calendar_code": code, "start_date": start, "end_date": end}
            for code, start, end in windows
        ],
        "calendar_holidays": [
            {"calendar_code": code, "calendar_day": day} for code, day in holidays
        ],
    }


def _generate_regulated_offers(rng: Random) -> list[dict]:
    offers = [
        {
            "patch_code": rng.choice(["KELDOR", "QUARRY", None]),
            "controlled_load_1_code": rng.choice([*_TARIFFS, "UNKNOWN", None]),
            "controlled_load_2_code": rng.choice([*_TARIFFS, "UNKNOWN", None]),
        }
        for _ in range(8)
    ]
    return [*offers, offers[0], {}]


def _generate_contract_rows(rng: Random) -> list[dict]:
    contracts = [f"C{number}" for number in range(12)] + [
        "",
        "00300",
        'C,"x"',
        "\U0001f50c",
        None,
    ]
    rows = []
    for _ in range(50):
        start, end = sorted(
            rng.choices(_CONTRACT_DAYS, k=2), reverse=rng.random() < 0.1
        )
        row = {
            "contract": rng.choice(contracts),
            "contract_pod": rng.choice(
                [*_SUPPLY_POINTS, *_SUPPLY_POINTS, "LONE", None]
            ),
            "suffix": rng.choice([*_SUFFIXES, *_SUFFIXES, "E1", None]),
            "contract_start_date": rng.choice([start, start, None]),
            "contract_end_date": rng.choice([end, end, None]),
            "patch": rng.choice(["KELDOR", "KELDOR", *_PATCHES, "GONE", None]),
            "retail_tariff": rng.choice([*_TARIFFS, "GONE", None]),
            "retail_tariff_type": rng.choice(_TARIFF_TYPES),
            "network_tariff": rng.choice(
                [*_TARIFFS, *list(_DEMAND_TARIFFS) * 3, "t1", None]
            ),
            "logical_register_number": rng.choice(EDGE_CASE_STRINGS),
        }
        conflicting_row = row | {
            rng.choice(["retail_tariff", "network_tariff", "rate_type"]): None
        }
        rows += rng.choice([[row], [row], [row, row], [row, conflicting_row]])
    rows.append(
        {
            "contract": "FAR",
            "contract_pod": "FAR",
            "suffix": "E1",
            "network_tariff": "X",
        }
    )
    water_tariffs = {"retail_tariff": "WATER", "network_tariff": "WATER"}
    rows.append(
        {"contract": "TANK", "contract_pod": "TANK", "suffix": "E2", **water_tariffs}
    )
    row_ids = rng.sample(range(-500, 500), len(rows))
    return [
        row | {"row_id": row_id * 2**50}
        for row, row_id in zip(rows, row_ids, strict=True)
    ]


def _generate_readings(rng: Random) -> list[dict]:
    rows = []
    for nmi in sorted({point[:10] for point in _SUPPLY_POINTS} | {"STRANGER"}):
        for suffix in _SUFFIXES:
            start_date = rng.choice(
                [date(2020, 9, 27), date(2020, 12, 22), date(2021, 3, 28)]
            )
            days = [
                start_date + timedelta(days=offset)
                for offset in range(rng.randint(6, 14))
            ]
            outlier_date = rng.choice(
                [date(1969, 12, 31), date(2000, 1, 1), date(2020, 2, 29)]
            )
            for day in [*days, outlier_date]:
                key = {"nmi": nmi, "suffix": suffix, "read_date": day}
                rows += [key | values for values in _deliveries(rng, day)]

    invalid_values = [
        ("nmi", None),
        ("suffix", None),
        ("read_date", None),
        ("kwh", None),
    ]
    invalid_values += [
        ("period_no", None),
        ("period_no", 0),
        ("period_no", 49),
        ("kwh", Decimal("-0.001")),
    ]
    latest_arrival = {"received_at": datetime(2022, 1, 1)}
    rows += [
        rng.choice(rows) | latest_arrival | {name: value}
        for name, value in invalid_values * 3
    ]

    reading_ids = rng.sample(range(-(2**20), 2**20), len(rows))
    rows = [
        row | {"reading_id": base_id * 2**43}
        for row, base_id in zip(rows, reading_ids, strict=True)
    ]
    rows += [*rng.choices(rows, k=200), *rows[-20:]]
    rng.shuffle(rows)
    return rows


def _deliveries(rng: Random, day: date) -> list[dict]:
    """Generate a day's readings, with possible gaps and simultaneous, prompt or late corrections."""
    arrival = datetime.combine(
        day + timedelta(days=rng.choice([1, 1, 1, 40])), time(2, 30)
    )
    deliveries = [(arrival, rng.choice([48] * 12 + [47, 20, 1, 0]))]
    for delay in (timedelta(0), timedelta(microseconds=1), timedelta(days=45)):
        deliveries.append((arrival + delay, rng.choice([0, 0, 0, 0, 3, 48])))
    usage_levels = rng.choice([[0], [5, 3, 4], [10**12 - 1, 1]] + [range(2000)] * 12)
    return [
        {
            "period_no": period,
            "kwh": Decimal(rng.choice(usage_levels)) / 1000,
            "kvarh": rng.choice([None, Decimal(-rng.choice(usage_levels)) / 1000]),
            "quality": rng.choice(["A", "A", "A", "E", "S", "a", "", None]),
            "received_at": received_at,
            "remark": rng.choice(EDGE_CASE_STRINGS) if rng.random() < 0.02 else None,
        }
        for received_at, count in deliveries
        for period in rng.sample(range(1, 49), count)
    ]


def _generate_vectors(rng: Random) -> list[dict]:
    valid = [[rng.gauss(100, 1 + index % 7) for index in range(64)] for _ in range(60)]
    invalid = [None, [], [1.0] * 63, [1.0] * 65]
    invalid += [
        [value] + [1.0] * 63
        for value in (None, float("nan"), float("inf"), -float("inf"))
    ]
    vectors = [*valid, *valid[:5], *invalid]
    vec_ids = rng.sample(range(-(10**12), 10**12), len(vectors))
    return [
        {"vec_id": vec_id, "embedding": vec}
        for vec_id, vec in zip(vec_ids, vectors, strict=True)
    ]
