"""Assign meter readings to registers across consecutive and overlapping contracts.

Among the registers whose contract dates include a day, the one with the latest start owns the
meter's readings for that day. Ties are broken by the lowest ``row_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.operators.registers import CONTRACT_DATES, METER_KEY
from tariffloom.operators.relational import (
    add_shuffle_barrier,
    join_skewed_lookup,
    prevent_broadcast,
    repartition_for_expansion,
)

CONTRACT_STARTS_PER_SHARD = 1_000

# Sentinel day numbers for an open start and an open end, far outside the range of real dates.
_OPEN_START = -(2**30)
_OPEN_END = 2**30

# _TIMELINE_SQL applies a meter's ``claims`` (candidate date ranges) to a vacant timeline, lowest
# precedence first. They are sorted by start, so spans before the current claim are final
# (``settled``) and only the few remaining spans (``ahead``) are rescanned. A span's ``holder`` is
# an index into ``claims``.
_SPANS_TYPE = "array<struct<first_day int, last_day int, holder int>>"
_SPANS_BEFORE_CLAIM_SQL = """transform(
    filter(timeline.ahead, s -> s.first_day < claim.first_day),
    s -> struct(s.first_day, least(s.last_day, claim.first_day - 1) AS last_day, s.holder))"""
_SPANS_AFTER_CLAIM_SQL = """transform(
    filter(timeline.ahead, s -> s.last_day > claim.last_day),
    s -> struct(greatest(s.first_day, claim.last_day + 1) AS first_day, s.last_day, s.holder))"""
_TIMELINE_SQL = f"""aggregate(
    transform(claims, (claim, holder) -> struct(claim.first_day, claim.last_day, holder)),
    struct(
        CAST(array() AS {_SPANS_TYPE}) AS settled,
        CAST(array(struct({_OPEN_START}, {_OPEN_END}, NULL)) AS {_SPANS_TYPE}) AS ahead),
    (timeline, claim) -> struct(
        timeline.settled || {_SPANS_BEFORE_CLAIM_SQL} AS settled,
        array(claim) || {_SPANS_AFTER_CLAIM_SQL} AS ahead),
    timeline -> transform(
        timeline.settled || timeline.ahead,
        s -> struct(s.first_day, s.last_day, claims[s.holder].owner AS owner)))"""


def ownership_spans(registers: DataFrame, *, keep_vacant: bool = False) -> DataFrame:
    """Split each meter's timeline into single-owner spans from ``owned_from`` to ``owned_to``.

    Open bounds are null. All other columns come from the owning register. With ``keep_vacant``,
    spans without a contract are also returned, with nulls in those columns.

    Resolving overlaps on the registers lets readings be matched to their owner with a plain join,
    with no fan-out and no ranking afterwards.
    """
    spans = resolve_overlapping_spans(
        registers, METER_KEY, *CONTRACT_DATES, "row_id", keep_vacant=keep_vacant
    )
    return spans.withColumnsRenamed(
        dict(zip(CONTRACT_DATES, ("owned_from", "owned_to")))
    )


def resolve_overlapping_spans(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    rank: str,
    *,
    keep_vacant: bool = False,
) -> DataFrame:
    """Resolve each key's date ranges into non-overlapping spans and drop the ``rank`` column.

    Where rows overlap, the latest ``start`` takes precedence, then the lowest ``rank``.
    """
    owner = F.struct(*rows.drop(*keys, start, end, rank).columns)
    date_ranges = _with_day_numbers(rows, start, end).withColumn("owner", owner)
    sortable_claim = F.struct("first_day", F.bitwise_not(rank), "last_day", "owner")
    claims = F.collect_list(F.when(F.expr("first_day <= last_day"), sortable_claim))
    spans = (
        _prune_dominated_claims(date_ranges, keys, rank)
        .groupBy(*keys)
        .agg(F.sort_array(claims).alias("claims"))
        .selectExpr(*keys, f"inline({_TIMELINE_SQL})")
    )
    return (spans if keep_vacant else spans.where("owner IS NOT NULL")).select(
        *keys,
        _as_date(F.col("first_day")).alias(start),
        _as_date(F.col("last_day")).alias(end),
        "owner.*",
    )


def join_ownership_spans(
    readings: DataFrame, spans: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the ownership span of its meter that contains its ``read_date``."""
    # Stateful streams run without adaptive execution, so the extra shuffle would not help them.
    owners = spans if readings.isStreaming else add_shuffle_barrier(spans, METER_KEY)
    owners = owners.withColumnsRenamed({name: f"owned_{name}" for name in METER_KEY})
    join_condition = F.expr("""
        nmi = owned_nmi AND suffix = owned_suffix
        AND (owned_from IS NULL OR owned_from <= read_date)
        AND (owned_to IS NULL OR read_date <= owned_to)""")
    joined = readings.join(owners, join_condition, how)
    return joined.drop("owned_nmi", "owned_suffix", "owned_from", "owned_to")


def join_days_to_ownership_spans(
    days: DataFrame, spans: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply :func:`join_ownership_spans` to meter-day rows without broadcasting them."""
    return join_ownership_spans(prevent_broadcast(days), spans, how)


def find_contract_overlaps(
    registers: DataFrame, shard_size: int = CONTRACT_STARTS_PER_SHARD
) -> DataFrame:
    """Return pairs of contracts that overlap on a meter, with the overlap's first and last day.

    Two contracts overlap if and only if one starts while the other is active. Each register is
    therefore replicated only to the start days within its own dates, and joins only to contracts
    it overlaps. A start day with more than ``shard_size`` contracts is sharded to spread its pairs
    across tasks.
    """
    valid_registers = _with_day_numbers(registers, *CONTRACT_DATES).where(
        "first_day <= last_day"
    )
    start_days = (
        valid_registers.groupBy(*METER_KEY, F.col("first_day").alias("start_day"))
        .agg(F.ceil(F.count("*") / shard_size).cast("int").alias("shards"))
        .groupBy(*METER_KEY)
        .agg(F.collect_list(F.struct("start_day", "shards")).alias("starts"))
    )
    active_contracts = join_skewed_lookup(
        valid_registers, start_days, METER_KEY
    ).selectExpr(
        *METER_KEY,
        "contract",
        "first_day",
        "last_day",
        "inline(filter(starts, s -> first_day <= s.start_day AND s.start_day <= last_day))",
    )
    starting_contracts = active_contracts.where("first_day = start_day").selectExpr(
        *METER_KEY,
        "start_day",
        "pmod(hash(contract), shards) AS shard",
        "contract AS starter",
        "last_day AS starter_last_day",
    )
    shard_key = [*METER_KEY, "start_day", "shard"]
    return (
        repartition_for_expansion(
            active_contracts.selectExpr(
                "*", "explode(sequence(0, shards - 1)) AS shard"
            ),
            *shard_key,
        )
        .join(starting_contracts, shard_key)
        .where("first_day < start_day OR contract < starter")
        .select(
            *METER_KEY,
            F.least("contract", "starter").alias("contract_a"),
            F.greatest("contract", "starter").alias("contract_b"),
            _as_date(F.col("start_day")).alias("overlap_start"),
            _as_date(F.least("last_day", "starter_last_day")).alias("overlap_end"),
        )
    )


def _prune_dominated_claims(
    claims: DataFrame, keys: Sequence[str], rank: str
) -> DataFrame:
    """Drop claims that can never take precedence, so distinct dates bound the claims per key.

    Among claims with identical dates, only the lowest rank is kept. Among claims with the same
    start, only those that end after all claims with a lower rank value are kept.
    """
    preceding_window = (
        Window.partitionBy(*keys, "first_day")
        .orderBy(rank)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        claims.groupBy(*keys, "first_day", "last_day")
        .agg(F.min(rank).alias(rank), F.min_by("owner", rank).alias("owner"))
        .repartition(*keys)
        .withColumn("taken_until", F.max("last_day").over(preceding_window))
        .where("taken_until IS NULL OR last_day > taken_until")
    )


def _with_day_numbers(rows: DataFrame, start: str, end: str) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"coalesce(unix_date({start}), {_OPEN_START}) AS first_day",
        f"coalesce(unix_date({end}), {_OPEN_END}) AS last_day",
    )


def _as_date(day_number: Column) -> Column:
    return F.when(
        ~day_number.isin(_OPEN_START, _OPEN_END), F.date_from_unix_date(day_number)
    )
