"""Operations on registers, which map a meter channel to its tariffs under a contract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.operators.catalog import SIDES
from tariffloom.operators.relational import first_per_key

NMI_LENGTH = 10
METER_KEY = ["nmi", "suffix"]
REGISTER_KEY = ["contract", *METER_KEY]
CONTRACT_DATES = ["contract_start_date", "contract_end_date"]
TARIFF_PAIR_KEY = ["retail_tariff", "network_tariff"]
REGISTER_ATTRIBUTES = [
    "state",
    *CONTRACT_DATES,
    "class_code",
    "patch",
    "retail_tariff",
    "retail_tariff_type",
    "network_tariff",
    "network_tariff_type",
    "logical_register_number",
    "rate_type",
]
HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in REGISTER_KEY)


def with_nmi(contract_rows: DataFrame) -> DataFrame:
    """Add the site identifier ``nmi``: the supply point ID without its check digit."""
    return contract_rows.withColumn("nmi", F.substring("contract_pod", 1, NMI_LENGTH))


def deduplicate_registers(
    rows: DataFrame, *attributes: str, keep_keyless: bool = False
) -> DataFrame:
    """Keep the first row (lowest ``row_id``) per contract, nmi and suffix, with ``attributes``.

    Rows with a null key column are dropped unless ``keep_keyless`` is set, in which case null is
    treated as an ordinary key value.
    """
    filtered = rows if keep_keyless else rows.where(HAS_KEY)
    projected = filtered.select(*REGISTER_KEY, "row_id", *attributes)
    return first_per_key(projected, REGISTER_KEY, ["row_id"])


def unpivot_tariffs_by_side(rows: DataFrame, *, keep_null: bool = False) -> DataFrame:
    """Unpivot tariffs into ``side`` and ``tariff``, dropping null tariffs unless ``keep_null``."""
    stack_args = ", ".join(f"'{side}', {side}_tariff" for side in SIDES)
    unpivoted = rows.selectExpr(
        "*", f"stack({len(SIDES)}, {stack_args}) AS (side, tariff)"
    )
    return unpivoted if keep_null else unpivoted.where("tariff IS NOT NULL")
