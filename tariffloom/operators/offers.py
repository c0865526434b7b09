"""Price every customer against every plan in their market without materializing the cross join.

Each market's customers and plans are hashed into blocks, and each pair of blocks is cogrouped into
a *tile*. A tile's costs are a matrix product of quantities and prices, and the task emits only one
row per customer. Costs are integers in units of 1e-8 of the currency, and exact at any magnitude.
"""

import sys
from collections import defaultdict
from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tariffloom.functions.clock import HOURS_PER_DAY
from tariffloom.functions.energy import WH_PER_KWH
from tariffloom.operators.pricing import MONEY_TYPE, PER_DAY, PER_KWH
from tariffloom.operators.registers import REGISTER_KEY
from tariffloom.operators.relational import repartition_for_expansion
from tariffloom.sources.workspace import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CUSTOMER_KEY = [*REGISTER_KEY, "retail_tariff"]
PRICE_SCALE = 10**5
LOADS_PER_TILE, PLANS_PER_TILE = 4096, 2048

# In this base, a month's 744 hourly digit products sum to less than 2**53, so float64 is exact.
_BASE = 2**21
_NO_READING = -1


def find_best_offers(loads: DataFrame, charges: DataFrame) -> DataFrame:
    """Return each customer's ``offers`` count, ``current_cost``, ``best_tariff`` and ``best_cost``.

    ``loads`` has a row per customer and ``cal_month``, with its ``market``, ``own_plan`` and
    ``days``. ``charges`` has a row per ``plan`` and ``charge_no``, whose ``schedule`` and
    ``day_prices`` (times ``PRICE_SCALE``) are indexed by the days' ``day_no``. Both are read twice.
    Customers without an offer are excluded.
    """
    key_schema = ", ".join(f"{name} string" for name in CUSTOMER_KEY)
    schema = f"{key_schema}, offers bigint, current_cost {MONEY_TYPE}, best_tariff string, best_cost {MONEY_TYPE}"
    load_tiles, charge_tiles = _group_into_tiles(loads, charges)
    cheapest_tariff = F.min(F.struct("best_cost", "best_tariff"))["best_tariff"]
    is_current_cheapest = F.max("current_cost") == F.min("best_cost")
    return (
        load_tiles.cogroup(charge_tiles)
        .applyInArrow(_find_best_offers_in_tile, schema)
        .where("offers > 0")
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.sum("offers").alias("offers"),
            F.max("current_cost").alias("current_cost"),
            F.when(is_current_cheapest, F.col("retail_tariff"))
            .otherwise(cheapest_tariff)
            .alias("best_tariff"),
            F.min("best_cost").alias("best_cost"),
        )
    )


def _group_into_tiles(
    loads: DataFrame, charges: DataFrame
) -> tuple[GroupedData, GroupedData]:
    """Hash each row into a block, replicate it across the other side's blocks and group by tile."""
    load_blocks = F.ceil(F.count("*") / LOADS_PER_TILE).alias("load_blocks")
    plan_blocks = F.ceil(F.count_distinct("plan") / PLANS_PER_TILE).alias("plan_blocks")
    plan_block_counts = charges.groupBy("market").agg(plan_blocks)
    markets = materialize(
        loads.groupBy("market").agg(load_blocks).join(plan_block_counts, "market"),
        "markets",
    )

    def group_by_tile(
        rows: DataFrame, side: str, other_side: str, *hash_keys: str
    ) -> GroupedData:
        replicated = (
            rows.join(markets, "market")
            .withColumn(
                f"{side}_block", F.pmod(F.xxhash64(*hash_keys), f"{side}_blocks")
            )
            .withColumn(
                f"{other_side}_block",
                F.expr(f"explode(sequence(0, {other_side}_blocks - 1))"),
            )
        )
        tile = F.struct("market", "load_block", "plan_block").alias("tile")
        return repartition_for_expansion(
            replicated.select(tile, *rows.drop("market").columns), "tile"
        ).groupBy("tile")

    return group_by_tile(loads, "load", "plan", *CUSTOMER_KEY), group_by_tile(
        charges, "plan", "load", "plan"
    )


def _find_best_offers_in_tile(loads: pa.Table, charges: pa.Table) -> pa.Table:
    if not charges.num_rows:
        loads = loads.slice(0, 0)
    charges = charges.sort_by("first_tariff")
    customers, customer_indices = _factorize(loads, *CUSTOMER_KEY, "own_plan")
    plans, plan_indices = _factorize(charges, "plan", "first_tariff", "tariffs")
    costs = _CostMatrix(len(customers), len(plans), charges, plan_indices)
    for month in loads["cal_month"].unique():
        month_mask = pc.equal(loads["cal_month"], month)
        days = loads["days"].filter(month_mask).combine_chunks()
        costs.add_month(customer_indices[month_mask.to_numpy()], days)

    column_by_plan = {plan: column for column, (plan, _, _) in enumerate(plans)}
    tariff_counts = np.array([count for _, _, count in plans])
    best_columns = [costs.cheapest(row) for row in range(len(customers))]
    current_columns = [
        column_by_plan.get(current_plan) for *_, current_plan in customers
    ]
    string_type = pa.string()
    money_type = pa.decimal128(30, 8)
    result = {
        name: pa.array([key[i] for key in customers], string_type)
        for i, name in enumerate(CUSTOMER_KEY)
    }
    result["offers"] = pa.array(
        [tariff_counts[eligible].sum() for eligible in costs.qualifies], pa.int64()
    )
    result["current_cost"] = pa.array(
        [costs.cost(*cell) for cell in enumerate(current_columns)], money_type
    )
    result["best_tariff"] = pa.array(
        [None if i is None else plans[i][1] for i in best_columns], string_type
    )
    result["best_cost"] = pa.array(
        [costs.cost(*cell) for cell in enumerate(best_columns)], money_type
    )
    return pa.table(result)


class _CostMatrix:
    """Costs and plan eligibility for one tile, with a row per customer and a column per plan."""

    def __init__(
        self,
        num_customers: int,
        num_plans: int,
        charges: pa.Table,
        plan_indices: np.ndarray,
    ) -> None:
        self.qualifies = np.ones((num_customers, num_plans), bool)
        self._places = defaultdict(
            lambda: np.zeros((num_customers, num_plans), np.int64)
        )
        # Each layer holds charges of one type, with at most one charge per plan.
        layer_keys, layer_indices = _factorize(charges, "charge_no", "unit", "in_kva")
        self._layers = []
        for i, (_, unit, in_kva) in enumerate(layer_keys):
            layer = charges.filter(layer_indices == i)
            hours, prices = (
                _to_matrix(layer[name], 0) for name in ("schedule", "day_prices")
            )
            null_mask = (
                pc.list_flatten(layer["day_prices"])
                .is_null()
                .to_numpy()
                .reshape(prices.shape)
            )
            self._layers.append(
                (
                    unit,
                    in_kva,
                    plan_indices[layer_indices == i],
                    hours,
                    prices,
                    null_mask,
                )
            )

    def add_month(self, rows: np.ndarray, days: pa.ListArray) -> None:
        """Add the costs of ``days``, which must be in one month, to the customers at ``rows``."""
        day_nos, wh, watts, volt_amperes = _build_hourly_arrays(days)
        has_reading = watts != _NO_READING
        has_day = has_reading.any(axis=2)
        shape = (self.qualifies.shape[1], len(day_nos), HOURS_PER_DAY)
        hourly_prices = np.zeros(shape, np.int64)
        daily_prices = np.zeros(shape[:2], np.int64)
        covered = np.zeros(shape, bool)
        unpriced = np.zeros(shape, bool)

        for unit, in_kva, columns, *daily_arrays in self._layers:
            hours, prices, null_mask = (values[:, day_nos] for values in daily_arrays)
            prices = prices * (hours != 0)
            null_mask = null_mask & (hours != 0)
            if unit == PER_KWH:
                applies = _unpack_hour_masks(hours)
                hourly_prices[columns] += applies * prices[..., None]
                covered[columns] |= applies
                unpriced[columns] |= applies & null_mask[..., None]
            elif unit == PER_DAY:
                daily_prices[columns] += prices
                unpriced[columns] |= null_mask[..., None]
            else:
                cells = np.ix_(rows, columns)
                peaks = _compute_peak_demand(volt_amperes if in_kva else watts, hours)
                self._add(
                    cells,
                    np.multiply,
                    peaks.clip(0),
                    _pairwise_dot_products(has_day, prices),
                )
                self.qualifies[cells] &= (peaks == _NO_READING) | (
                    _pairwise_dot_products(has_day, null_mask) == 0
                )

        self._add(rows, _pairwise_dot_products, wh.clip(0), hourly_prices)
        self._add(rows, _pairwise_dot_products, has_day * WH_PER_KWH, daily_prices)
        self.qualifies[rows] &= (
            _pairwise_dot_products(has_reading, unpriced | ~covered) == 0
        )

    def cost(self, row: int, column: int | None) -> Decimal | None:
        """Return a customer's cost under a plan, or None if it is ineligible or not in the tile."""
        if column is None or not self.qualifies[row, column]:
            return None
        units = sum(
            int(sums[row, column]) * _BASE**exponent
            for exponent, sums in self._places.items()
        )
        return Decimal(f"{units}e-8")

    def cheapest(self, row: int) -> int | None:
        """Return the column of a customer's cheapest eligible plan (the first on ties), or None."""
        columns = np.flatnonzero(self.qualifies[row])
        if not columns.size:
            return None
        carry, digits = 0, []
        for exponent in sorted(self._places):
            carry, digit = np.divmod(self._places[exponent][row] + carry, _BASE)
            digits.append(digit)
        for digit in (carry, *reversed(digits)):
            columns = columns[digit[columns] == digit[columns].min()]
        return columns[0]

    def _add(
        self,
        cells: np.ndarray | tuple,
        multiply: Callable,
        quantities: np.ndarray,
        prices: np.ndarray,
    ) -> None:
        """Add costs using long multiplication. Typical quantities and prices have one digit."""
        price_digits = _split_digits(prices)
        for i, quantity in enumerate(_split_digits(quantities)):
            for j, price in enumerate(price_digits):
                self._places[i + j][cells] += multiply(quantity, price)


def _build_hourly_arrays(days: pa.ListArray) -> list[np.ndarray]:
    """Return the distinct day numbers, then Wh, W and VA arrays indexed by customer, day, hour."""
    flat_days = days.flatten()
    rows = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    day_nos, day_indices = np.unique(
        flat_days.field("day_no").to_numpy(), return_inverse=True
    )
    names = ("hour_wh", "hour_watts", "hour_volt_amperes")
    arrays = np.full(
        (len(names), len(days), len(day_nos), HOURS_PER_DAY), _NO_READING, np.int64
    )
    for array, name in zip(arrays, names, strict=True):
        array[rows, day_indices] = _to_matrix(flat_days.field(name), _NO_READING)
    return [day_nos, *arrays]


def _compute_peak_demand(demand: np.ndarray, schedules: np.ndarray) -> np.ndarray:
    """Return each customer's peak demand within each schedule."""
    unique_schedules, inverse = np.unique(schedules, axis=0, return_inverse=True)
    peaks = [
        demand[:, hours].max(axis=1, initial=_NO_READING)
        for hours in _unpack_hour_masks(unique_schedules)
    ]
    return np.column_stack(peaks)[:, inverse.ravel()]


def _pairwise_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of each left row with each right row, exact below 2**53."""
    left, right = (
        side.reshape(len(side), -1).astype(np.float64) for side in (left, right)
    )
    return (left @ right.T).astype(np.int64)


def _split_digits(values: np.ndarray) -> list[np.ndarray]:
    """Split integers into base-``_BASE`` digits, least significant first. The last is signed."""
    digits = []
    while np.abs(values).max() >= _BASE:
        values, digit = np.divmod(values, _BASE)
        digits.append(digit)
    return [*digits, values]


def _unpack_hour_masks(hours: np.ndarray) -> np.ndarray:
    return (hours[..., None] & (1 << np.arange(HOURS_PER_DAY, dtype=np.int32))) != 0


def _to_matrix(lists: pa.ListArray | pa.ChunkedArray, missing: int) -> np.ndarray:
    return pc.list_flatten(lists).fill_null(missing).to_numpy().reshape(len(lists), -1)


def _factorize(rows: pa.Table, *columns: str) -> tuple[list[tuple], np.ndarray]:
    """Return the distinct keys in order of appearance, and each row's index into them."""
    code_by_key: dict[tuple, int] = {}
    keys = zip(*(rows[name].to_pylist() for name in columns), strict=True)
    codes = np.array(
        [code_by_key.setdefault(key, len(code_by_key)) for key in keys], np.int64
    )
    return list(code_by_key), codes
