"""Text corpora on Spark: reports on documents and pages, and fixity audits of WARC archives."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from millwright.llm import queries
from millwright.llm.fixity import MerkleTrees, audit_replica
from millwright.llm.warc import index_archives

# A command handler returns the process exit code.
Command = Callable[[SparkSession, argparse.Namespace], int]

EXIT_CORRUPTED = 3

_REPORTS = {
    name: report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if report.__module__ == queries.__name__ and not name.startswith("_")
}


def _report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply one operator to a whole table and write the result to a new folder."""
    _REPORTS[args.name](spark, args.data_folder).write.parquet(args.output_folder)
    return 0


def _seal(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build Merkle trees from intact WARC archives and save them to a new folder for audits."""
    MerkleTrees.of(index_archives(spark, args.archive_folder)).save(args.tree_folder)
    return 0


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Verify archives against saved Merkle trees and write the results; exit with 3 on mismatch."""
    replica = MerkleTrees.of(index_archives(spark, args.archive_folder, salvage=True))
    audit_replica(MerkleTrees.load(spark, args.tree_folder), replica).write.parquet(
        args.output_folder
    )
    status_counts = dict(
        spark.read.parquet(args.output_folder).groupBy("status").count().collect()
    )
    for status, count in sorted(status_counts.items()):
        print(f"{status}: {count}")
    return EXIT_CORRUPTED if status_counts.keys() - {"intact"} else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m millwright.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args.split():
            subparser.add_argument(path_arg)
        return subparser

    report_parser = add_command("report", _report, "data_folder")
    report_parser.add_argument(
        "name", choices=_REPORTS, metavar="name", help=", ".join(_REPORTS)
    )
    report_parser.add_argument("output_folder")
    add_command("seal", _seal, "archive_folder tree_folder")
    add_command("audit", _audit, "tree_folder archive_folder output_folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a Spark session configured by the environment."""
    args = _build_parser().parse_args(argv)
    return args.run(SparkSession.builder.appName("millwright-llm").getOrCreate(), args)
