"""Command-line interface with one subcommand per main job, plus ``query`` to run any named query."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.als import search_grid
from earshot.jobs.comparison import compare_models
from earshot.jobs.popularity import sweep_betas
from earshot.jobs.preparation import audit_duplicates, prepare
from earshot.jobs.warp import train_precision
from earshot.models.protocols import PROTOCOLS
from earshot.models.settings import AlsConfig
from earshot.plans.registry import get_all_queries
from earshot.session import build_session
from earshot.sources import files
from earshot.sources.schemas import SchemaError
from earshot.sources.scratch import scratch_scope, write_table

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and either display its result or write it to ``--result``."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job, master, spark_conf, result_path = map(
        options.pop, ("job", "master", "conf", "result")
    )
    if job is None:
        for name, query in get_all_queries().items():
            print(f"{name:33}{_docstring_summary(query)}")
        return
    spark = build_session(master, dict(spark_conf))
    try:
        if result_path:
            files.require_absent(spark, result_path)
        with scratch_scope(spark):
            result_df = job(spark, **options)
            if result_df is not None and result_path:
                write_table(result_df, result_path)
            elif result_df is not None:
                result_df.show(MAX_DISPLAY_ROWS, truncate=40)
    except (SchemaError, FileExistsError, FileNotFoundError) as exc:
        parser.exit(1, f"earshot: {exc}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Argument names match job parameters, and omitted options use the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="earshot", description="Build and evaluate music recommendations."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--result",
        help=f"write the result here as Parquet, instead of showing {MAX_DISPLAY_ROWS} rows",
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command("audit", audit_duplicates, "log_path")

    prepare_parser = add_command(
        "prepare", prepare, "history_path", "test_path", "output"
    )
    prepare_parser.add_argument("--train-share", type=float)
    prepare_parser.add_argument("--deduplicate", action="store_true")

    popularity_parser = add_command("popularity", sweep_betas, "splits_dir")
    popularity_parser.add_argument("--betas", type=int, nargs="+")
    popularity_parser.add_argument("--k", type=int, help="length of the list")

    als_parser = add_command("als", search_grid, "splits_dir")
    als_parser.add_argument("--protocol", choices=PROTOCOLS)
    als_parser.add_argument(
        "--grid", type=als_setting, nargs="+", metavar="FACTORS,REG,ALPHA"
    )
    als_parser.add_argument("--final", type=als_setting, metavar="FACTORS,REG,ALPHA")
    als_parser.add_argument("--iterations", type=int)
    als_parser.add_argument(
        "--progress-dir",
        help="keep every iteration here, so that a stopped search resumes",
    )

    add_command("warp", train_precision, "splits_dir").add_argument(
        "--epochs", type=int
    )
    add_command(
        "compare",
        compare_models,
        "history_path",
        "small_history_path",
        "test_path",
        "output",
    )

    query_parser = add_command("query", run_query)
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="folder for what the query stores, if it stores anything"
    )

    subparsers.add_parser("list", help="Name and describe every query.").set_defaults(
        job=None
    )
    return parser


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a data directory."""
    query = get_all_queries()[name]
    if output is None:
        return query(spark, data_dir)
    if "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"earshot: {name} stores nothing; use --result to keep its rows"
        )
    return query(spark, data_dir, output)


def als_setting(text: str) -> AlsConfig:
    """Parse an ALS config from a 'FACTORS,REG,ALPHA' string such as '5,0.001,1'."""
    n_factors, reg, alpha = text.split(",")
    return AlsConfig(int(n_factors), float(reg), float(alpha))


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
