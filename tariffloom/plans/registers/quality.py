"""Data quality checks for contract attribute errors that would affect matching or billing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.operators.catalog import NETWORK, RETAIL, SIDES, Catalog
from tariffloom.operators.ownership import find_contract_overlaps
from tariffloom.operators.registers import (
    CONTRACT_DATES,
    HAS_KEY,
    REGISTER_KEY,
    TARIFF_PAIR_KEY,
)
from tariffloom.operators.relational import union_by_name
from tariffloom.plans.inputs import Inputs
from tariffloom.sources.parquet_files import PARQUET
from tariffloom.sources.publication import Publication
from tariffloom.sources.workspace import materialize, create_scratch_folder

_VERDICT_SQL = f"""
    CASE
        WHEN NOT ({HAS_KEY}) THEN 'missing_key'
        WHEN is_first IS NULL THEN 'repeat'
        WHEN contract_end_date < contract_start_date THEN 'bad_dates'
        WHEN retail_known IS NULL THEN 'unknown_retail'
        WHEN network_known IS NULL THEN 'unknown_network'
        WHEN patch = retail_patch AND patch = network_patch THEN 'ok'
        ELSE 'patch_mismatch'
    END"""


def register_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate each raw contract row and write it to ``accepted`` or ``quarantine``.

    Each row gets the first matching verdict: 'missing_key', 'repeat', 'bad_dates',
    'unknown_retail', 'unknown_network', 'patch_mismatch' or 'ok'.
    """
    inputs = Inputs(spark, data_dir)
    contract_rows = inputs.contract_rows()
    first_rows = inputs.registers().selectExpr("row_id", "true AS is_first")
    enriched = contract_rows.join(first_rows, "row_id", "left")
    for side in SIDES:
        enriched = enriched.join(
            _get_known_tariffs(inputs.catalog, side), f"{side}_tariff", "left"
        )
    validated = materialize(
        enriched.selectExpr(*contract_rows.columns, f"{_VERDICT_SQL} AS verdict"),
        "verdicts",
    )

    is_valid = F.col("verdict") == "ok"
    datasets = {
        "accepted": validated.where(is_valid),
        "quarantine": validated.where(~is_valid),
    }
    with Publication(
        spark, output_dir or create_scratch_folder(spark, "register-validation")
    ) as outputs:
        outputs.save_all(datasets, PARQUET)
    return union_by_name(outputs[name] for name in datasets).select(
        "row_id", *REGISTER_KEY, "verdict"
    )


def register_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registers whose duplicate rows have conflicting tariffs, with the retained row."""
    # Wrap the tariff in a struct so that null counts as a distinct value.
    distinct_counts = (
        F.count_distinct(F.struct(f"{side}_tariff")).alias(f"{side}_values")
        for side in SIDES
    )
    first_row = F.min(F.struct(F.col("row_id").alias("kept_row_id"), *TARIFF_PAIR_KEY))
    return (
        Inputs(spark, data_dir)
        .contract_rows()
        .where(HAS_KEY)
        .groupBy(*REGISTER_KEY)
        .agg(F.count("*").alias("row_count"), *distinct_counts, first_row.alias("kept"))
        .where("retail_values > 1 OR network_values > 1")
        .select("*", "kept.*")
        .drop("kept")
    )


def default_network_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registers that are not on the network tariff their retail tariff was priced for.

    ``kva_differs`` flags registers whose two tariffs also use different demand units.
    """
    inputs = Inputs(spark, data_dir)
    return (
        filter_non_default_network(inputs.registers(*TARIFF_PAIR_KEY), inputs.catalog)
        .join(_get_known_tariffs(inputs.catalog, NETWORK), "network_tariff", "left")
        .selectExpr(
            *REGISTER_KEY,
            *TARIFF_PAIR_KEY,
            "default_network_tariff",
            "network_known IS TRUE AS network_known",
            "IF(network_known, retail_kva IS DISTINCT FROM network_kva, NULL) AS kva_differs",
        )
    )


def overlapping_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract pairs with overlapping dates on the same meter, which risk double billing.

    A null overlap start or end means both contracts are open-ended in that direction.
    """
    overlaps = find_contract_overlaps(
        Inputs(spark, data_dir).registers(*CONTRACT_DATES)
    )
    return overlaps.withColumn(
        "overlap_days", F.datediff("overlap_end", "overlap_start") + 1
    )


def filter_non_default_network(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep rows that are not on their retail tariff's ``default_network_tariff``, if it has one."""
    defaults = (
        catalog.only(RETAIL).tariffs().where("default_network_tariff IS NOT NULL")
    )
    retail_lookup = defaults.selectExpr(
        "tariff AS retail_tariff", "default_network_tariff", "kva AS retail_kva"
    )
    is_mismatch = "network_tariff IS DISTINCT FROM default_network_tariff"
    return df.join(retail_lookup, "retail_tariff").where(is_mismatch)


def _get_known_tariffs(catalog: Catalog, side: str) -> DataFrame:
    prefixed_columns = (
        f"{name} AS {side}_{name}" for name in ("tariff", "patch", "kva")
    )
    return (
        catalog.only(side)
        .tariffs()
        .selectExpr(*prefixed_columns, f"true AS {side}_known")
    )
