"""Runs spatial jobs on a folder of Parquet tables or on raw files."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quadrille import jobs
from quadrille.jobs import custom_sql, numbered_joins, pickups
from quadrille.jobs.inputs import Source
from quadrille.session import session_builder
from quadrille.sql import Pairing


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Usage errors are reported before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quadrille").setLevel(logging.INFO)
    try:
        options.command(options)
    except argparse.ArgumentTypeError as exc:
        parser.error(str(exc))


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in :mod:`quadrille.jobs` that take ``spark`` and ``source``."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if _get_parameter_names(job)[:2] == [
                "spark",
                "source",
            ] and not name.startswith("_"):
                jobs_by_name[name] = job
    return jobs_by_name


def _list(_: argparse.Namespace) -> None:
    for name, job in available_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = available_jobs()[options.job]
    job_kwargs = {"output": options.output, "offset": options.offset}
    job_kwargs = {
        name: value for name, value in job_kwargs.items() if value is not None
    }
    if unsupported := job_kwargs.keys() - _get_parameter_names(job):
        raise argparse.ArgumentTypeError(
            f"{options.job} takes no --{unsupported.pop()}"
        )
    result_df = job(_get_spark(), _source(options), **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=60)


def _joins(options: argparse.Namespace) -> None:
    suite = numbered_joins.PAIR_JOINS
    job = numbered_joins.numbered_join_counts
    if options.grouped:
        suite = numbered_joins.GROUP_JOINS
        job = numbered_joins.numbered_group_counts
    try:
        numbered_joins.select_joins(suite, options.numbers)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(exc) from None
    for number in options.numbers:
        for _ in range(options.repeat):
            print(
                *job(_get_spark(), _source(options), [number]).first(),
                sep=",",
                flush=True,
            )


def _sql(options: argparse.Namespace) -> None:
    views = dict(options.view or [(name, name) for name, _ in options.file or ()])
    job_args = [options.statement], views, dict(options.pairs or ())
    counts_df = custom_sql.custom_spatial_sql(_get_spark(), _source(options), *job_args)
    print(counts_df.first().row_count)


def _colocation(options: argparse.Namespace) -> None:
    print(
        *pickups.colocation_report(pickups.colocation(_get_spark(), _source(options))),
        sep="\n",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadrille", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name the jobs").set_defaults(command=_list)

    def add_command_with_source(
        name: str, command: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--tables", metavar="FOLDER", help="a folder of Parquet tables"
        )
        source_group.add_argument(
            "--file",
            metavar="INPUT=PATH",
            type=_pair,
            action="append",
            help="a raw file or folder",
        )
        return subparser

    run_parser = add_command_with_source("run", _run, "run one job")
    run_parser.add_argument(
        "job", choices=available_jobs(), metavar="JOB", help="see the list command"
    )
    run_parser.add_argument(
        "--output", help="where the job writes its image, table or report"
    )
    run_parser.add_argument(
        "--offset", type=int, help="position of the x field in a point file"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="otherwise show this many rows"
    )

    joins_parser = add_command_with_source(
        "joins", _joins, "run numbered joins and print each one's size"
    )
    joins_parser.add_argument("numbers", type=int, nargs="+", metavar="NUMBER")
    joins_parser.add_argument(
        "--grouped", action="store_true", help="use the suite of grouped joins"
    )
    joins_parser.add_argument(
        "--repeat", type=int, default=1, help="runs per join; each logs its time"
    )

    sql_parser = add_command_with_source(
        "sql", _sql, "run a spatial SQL statement and print its row count"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--view",
        metavar="VIEW=LAYER",
        type=_pair,
        action="append",
        help="default: each --file",
    )
    sql_parser.add_argument(
        "--pairs",
        metavar="VIEW=LEFT,PREDICATE,RIGHT[,DISTANCE]",
        type=_named_pairing,
        action="append",
        help="a view of the pairs of two other views, such as bridges=roads,crosses,lakes",
    )

    add_command_with_source(
        "colocation", _colocation, "print the co-location curve as CSV"
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _named_pairing(text: str) -> tuple[str, Pairing]:
    view, join_spec = _pair(text)
    left, predicate, right, *distance = join_spec.split(",")
    return view, Pairing(left, predicate, right, *map(float, distance))


def _get_parameter_names(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)


def _source(options: argparse.Namespace) -> Source:
    return options.tables or dict(options.file)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()
