"""Explicit schemas for all source tables. Types are never inferred from the data."""

SLOT_COUNT = 10
COMPONENT_SLOTS = tuple(f"c{slot}_code" for slot in range(1, SLOT_COUNT + 1))
TIMEBAND_SLOTS = tuple(f"tb{slot}_code" for slot in range(1, SLOT_COUNT + 1))


def _text(*columns: str) -> str:
    return ", ".join(f"{column} string" for column in columns)


def _versioned(*columns: str) -> str:
    return ", ".join(["member_id bigint", *columns, _text("row_state", "version_flag")])


_LINKS_SCHEMA = _versioned(
    _text("tariff_code", "tariff_component_code", *TIMEBAND_SLOTS)
)

CATALOG_SCHEMAS = {
    "patches": _versioned(_text("code", "state_code", "fuel_code")),
    "retail_tariffs": _versioned(
        _text("code", "patch_id_code", "retail_tariff_id", "class_code"),
        _text("retail_tariff_type_code", "default_network_tariff_code"),
        _text(*COMPONENT_SLOTS, "kva_demand_code", "last_changed"),
    ),
    "network_tariffs": _versioned(
        _text("code", "patch_id_code", "network_tariff_id", "netw_class_code"),
        _text("netw_tariff_structure_code", "netw_holiday_as_weekend"),
        _text(*COMPONENT_SLOTS, "kva_demand_code", "last_changed"),
    ),
    "tariff_components": _versioned(
        _text(
            "side",
            "code",
            "component_name",
            "component_l1",
            "component_l2",
            "component_l3",
        ),
        "calculation_type string, component_sort_order decimal(38,0), last_changed string",
    ),
    "retail_component_timebands": _LINKS_SCHEMA,
    "network_component_timebands": _LINKS_SCHEMA,
    "timebands": _versioned(
        _text("code", "date_from", "date_to", "time_from", "time_to", "weekday")
    ),
}

SCHEMAS = {
    **CATALOG_SCHEMAS,
    "regulatory_definitions": """
        patch_code string, class_code string,
        solo_annual_bill decimal(38,2), combined_annual_bill decimal(38,2),
        controlled_load_1_code string, controlled_load_2_code string""",
    "dst_windows": """
        calendar_code string, start_date date, start_hh tinyint, end_date date, end_hh tinyint,
        offset_minutes int, source_last_changed timestamp_ntz""",
    "calendar_holidays": """
        calendar_code string, calendar_day date, day_type string, holiday_name string""",
    "contract_registers": """
        row_id bigint, contract string, state string, contract_pod string,
        contract_start_date date, contract_end_date date, fuel string, class_code string,
        patch string, retail_tariff string, retail_tariff_type string,
        network_tariff string, network_tariff_type string,
        suffix string, logical_register_number string, rate_type string""",
    "meter_readings": """
        reading_id bigint, nmi string, suffix string, read_date date, period_no int,
        kwh decimal(12,3), kvarh decimal(12,3), quality string,
        received_at timestamp_ntz, remark string""",
    "component_rates": """
        rate_id bigint, side string, tariff_code string, component_code string,
        valid_from date, valid_to date, unit string, price decimal(12,5)""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}
