"""Command-line interface: ``python -m tariffloom JOB --input FOLDER [options]``.

Each job's keyword-only parameters become CLI options, and its docstring becomes the help text.
"""

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    BooleanOptionalAction,
    RawDescriptionHelpFormatter,
)
from collections.abc import Sequence
from datetime import date
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from tariffloom.jobs import JOBS
from tariffloom.operators.meter_store import STORE_SETTING
from tariffloom.session import apply_recommended_settings
from tariffloom.sources.parquet_files import save_parquet
from tariffloom.sources.schemas import SCHEMAS
from tariffloom.sources.tables import INPUT_PREFIX

# Scheduled runs default to today and need an explicit output location: scratch space is temporary.
_DEFAULT_TODAY_PARAMS = ("run_date", "as_of")
_OUTPUT_PARAMS = ("output_dir", "table", "database")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then save or show its result."""
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, result_dir = (
        options.pop(key) for key in ("job", "input", "result")
    )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tariffloom").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tariffloom {job_name}")
    spark = apply_recommended_settings(
        builder.config("spark.scheduler.mode", "FAIR").getOrCreate()
    )
    for table, source in options.pop("sources"):
        spark.conf.set(f"{INPUT_PREFIX}.{table}", source)
    if meter_store := options.pop("meter_store"):
        spark.conf.set(STORE_SETTING, meter_store)

    result_df = JOBS[job_name](spark, data_dir, **options)
    if result_dir:
        save_parquet(result_df, f"{result_dir}/{job_name}")
    else:
        result_df.show()


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(
        "tariffloom", description="Tariff structures and banding on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job_name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the source tables"
        )
        subparser.add_argument(
            "--result", help="folder to save the returned rows under"
        )
        subparser.add_argument(
            "--read",
            dest="sources",
            action="append",
            default=[],
            type=_parse_table_source,
            metavar="TABLE=SOURCE",
            help="take a table from parquet:PATH, csv:PATH, csv-lines:PATH, csv-lenient:PATH,"
            " snapshot:PATH, table:NAME or database:NAME:SQL",
        )
        subparser.add_argument(
            "--meter-store",
            metavar="DATABASE",
            help="take meter days from where meter_day_store put them, and not from raw readings",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                flag = param.name.removesuffix("_dir").replace("_", "-")
                subparser.add_argument(
                    f"--{flag}", dest=param.name, **_argument_options(param)
                )
    return parser


def _parse_table_source(text: str) -> tuple[str, str]:
    table, source = text.split("=", 1)
    if table not in SCHEMAS:
        raise ArgumentTypeError(f"There is no source table {table!r}.")
    return table, source


def _argument_options(param: inspect.Parameter) -> dict[str, Any]:
    """Derive ``add_argument`` options from a parameter's type annotation and default value."""
    annotation = param.annotation
    default = date.today() if param.name in _DEFAULT_TODAY_PARAMS else param.default
    if annotation is bool:
        return {"action": BooleanOptionalAction, "default": default}
    value_type = next(iter(get_args(annotation)), annotation)
    is_list = get_origin(annotation) is Sequence
    display_default = " ".join(map(str, default)) if is_list else default
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": "+" if is_list else None,
        "default": default,
        "required": default is None and param.name in _OUTPUT_PARAMS,
        "help": None if default is None else f"default: {display_default}",
    }
