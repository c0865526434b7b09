"""Command-line interface: ``python -m tariffloom.llm REPORT --input FOLDER --output FOLDER``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tariffloom.llm import queries
from tariffloom.session import apply_recommended_settings
from tariffloom.sources.parquet_files import save_parquet

REPORTS = {
    name: func
    for name, func in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getfullargspec(func).args == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report and save it as Parquet under the output directory."""
    parser = ArgumentParser("tariffloom.llm", description=queries.__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="folder to save the report under"
    )
    options = parser.parse_args(argv)
    spark = apply_recommended_settings(
        SparkSession.builder.appName(f"tariffloom {options.report}").getOrCreate()
    )
    report_df = REPORTS[options.report](spark, options.input)
    save_parquet(report_df, f"{options.output}/{options.report}")


if __name__ == "__main__":
    main()
