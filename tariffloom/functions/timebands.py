"""Rules that determine the days and hours in which a timeband applies.

A timeband's free-text fields are parsed once into a *band* (:func:`build_band_rule`), and each date
is reduced to the three attributes that bands match on (:func:`day_attributes`). A component stores
its bands as an array, which the other functions evaluate for one day or every day in a window.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffloom.functions.clock import ALL_HOURS, HOURS_PER_DAY
from tariffloom.functions.schedules import union_all

# Hour mask from time_from to time_to inclusive, wrapping past midnight if time_from is later.
_START_HOUR_MASK = (
    f"({ALL_HOURS} & -shiftleft(1, least(int(time_from), {HOURS_PER_DAY})))"
)
_END_HOUR_MASK = f"(shiftleft(1, least(int(time_to) + 1, {HOURS_PER_DAY})) - 1)"
_COVERED_HOURS_MASK = rf"""
    CASE
        WHEN 'Any' IN (time_from, time_to) THEN {ALL_HOURS}
        WHEN concat(time_from, ' ', time_to) RLIKE r'\A[0-9][0-9]? [0-9][0-9]?\z'
        THEN IF(int(time_from) <= int(time_to),
                {_START_HOUR_MASK} & {_END_HOUR_MASK},
                {_START_HOUR_MASK} | {_END_HOUR_MASK})
        ELSE 0
    END"""


def build_band_rule(*, ignore_time: bool = False) -> Column:
    """Parse a timeband row into a struct of conditions, where a null field means unrestricted.

    ``hours`` is the mask of covered hours (all hours if ``ignore_time``), ``is_rest_day`` is the
    required day type, ``dst_flag`` is the required daylight-saving flag, and ``season`` is the
    'MM-dd' date range. Unparseable hours and null season bounds match nothing.
    """
    return F.expr(f"""struct(
        {ALL_HOURS if ignore_time else _COVERED_HOURS_MASK} AS hours,
        CASE weekday WHEN 'Anyday' THEN NULL WHEN 'Weekday' THEN false ELSE true END AS is_rest_day,
        CASE date_from WHEN 'AEST-DST ON' THEN 'ON' WHEN 'AEST-DST OFF' THEN 'OFF' END AS dst_flag,
        IF(date_from IN ('Any', 'AEST-DST ON', 'AEST-DST OFF'),
           NULL,
           struct(date_from AS first, date_to AS last)) AS season)""")


def is_holiday(state_col: str) -> Column:
    """Check whether a calendar-enriched row falls on a holiday for the state in ``state_col``."""
    return F.expr(f"array_contains(holiday_states, {state_col}) IS TRUE")


def day_attributes(calendar_col: str = "holiday_calendar") -> Column:
    """Build a (``month_day``, ``dst_flag``, ``is_rest_day``) struct from a calendar-enriched row.

    ``calendar_col`` names the column that selects which calendar's holidays count as rest days.
    """
    is_rest_day = F.col("is_weekend") | is_holiday(calendar_col)
    return F.struct("month_day", "dst_flag", is_rest_day.alias("is_rest_day"))


def hours_on_day(bands: str = "bands", day: str = "day") -> Column:
    """Return the hour mask covered by the ``bands`` column for the day attributes in ``day``."""
    return F.expr(_hours_on_day_sql(bands, day))


def hours_by_component(components: str, day: str = "day") -> Column:
    """Apply :func:`hours_on_day` to each component's bands in the ``components`` array column."""
    return F.expr(
        f"transform({components}, bands -> {_hours_on_day_sql('bands', day)})"
    )


def hours_by_day(
    bands: str = "bands", days: str = "days", *, wrap_seasons: bool = True
) -> Column:
    """Build a schedule from the ``bands`` column, with one hour mask per element of ``days``.

    If ``wrap_seasons`` is false, seasons cannot cross the year boundary, as in legacy structures.
    """
    band_schedules_sql = f"""transform({bands}, band -> IF(
        band.is_rest_day IS NULL AND band.dst_flag IS NULL AND band.season IS NULL,
        array_repeat(band.hours, size({days})),
        transform({days}, day -> IF({_band_matches_day_sql("day", wrap_seasons)}, band.hours, 0))))"""
    return union_all(F.expr(band_schedules_sql))


def bands_by_day(bands: str = "bands", days: str = "days") -> Column:
    """Return an array of the bands matching each element of ``days`` by date and day type."""
    return F.expr(
        f"transform({days}, day -> filter({bands}, band -> {_band_matches_day_sql('day')}))"
    )


def _hours_on_day_sql(bands: str, day: str) -> str:
    predicate = _band_matches_day_sql(day)
    return f"aggregate({bands}, 0, (hours, band) -> IF({predicate}, hours | band.hours, hours))"


def _band_matches_day_sql(day: str, wrap_seasons: bool = True) -> str:
    """Build a SQL predicate matching the lambda variable ``band`` to ``day`` by date and type."""
    on_or_after_start = f"{day}.month_day >= band.season.first"
    on_or_before_end = f"{day}.month_day <= band.season.last"
    wraps = "band.season.first >= band.season.last" if wrap_seasons else "false"
    return f"""
        (band.is_rest_day IS NULL OR band.is_rest_day = {day}.is_rest_day)
        AND (band.dst_flag IS NULL OR band.dst_flag = {day}.dst_flag)
        AND (band.season IS NULL OR IF({wraps}, {on_or_after_start} OR {on_or_before_end}, {on_or_after_start} AND {on_or_before_end}))"""
