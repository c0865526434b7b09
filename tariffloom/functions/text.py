"""Functions for parsing strings and slicing them by code point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?\z"

_ISO_DATE = r"[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = rf"{_ISO_DATE}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?)?)?"
_ISO_PATTERNS = {
    DateType(): rf"\A{_ISO_DATE}\z",
    TimestampNTZType(): rf"\A{_ISO_TIME}\z",
    TimestampType(): rf"\A{_ISO_TIME}(Z|[+-][0-9:]+)?\z",
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as the given atomic type, returning null if it is invalid.

    Dates and timestamps must be complete and in ISO format. A plain cast would parse a truncated
    value such as '2021-03' as 1 March.
    """
    value = text.try_cast(data_type)
    return (
        F.when(text.rlike(_ISO_PATTERNS[data_type]), value)
        if data_type in _ISO_PATTERNS
        else value
    )


def parse_wall_clock(text: Column, pattern: str) -> Column:
    """Parse a string as ``timestamp_ntz`` with a Spark datetime pattern, returning null on failure.

    Parses in UTC because the session time zone would shift times that fall in a DST gap.
    """
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(utc_timestamp), epoch)


def parse_flag(text: Column) -> Column:
    """Return true for '1', 'true', 'y' or 'yes' (ignoring ASCII case) and false otherwise.

    Null input returns false.
    """
    return text.rlike(r"(?i)\A(1|true|y|yes)\z").eqNullSafe(True)


def parse_timestamp(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.SSS]' as ``timestamp_ntz``, returning null if it is invalid.

    Validates the format first because a plain cast also accepts padding, zones and partial dates.
    """
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def character_at(text: Column, index: int) -> Column:
    """Return the character at a zero-based index, or null if the index is out of bounds.

    Negative indices count from the end.
    """
    return F.nullif(F.substring(text, index + 1 if index >= 0 else index, 1), F.lit(""))


def every_nth_character(text: Column, step: int) -> Column:
    """Return every ``step``-th character starting at index 0, like ``text[::step]``."""
    return F.regexp_replace(text, f"(?s)(.).{{0,{step - 1}}}", "$1")
