"""CLI argument parsing. Parsed options are passed to the command function as keyword arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

import citeloom
from citeloom.cli import commands, streams
from citeloom.graph.communities import DEFAULT_SEED
from citeloom.jobs import (
    citations,
    clustering,
    consolidate,
    deliveries,
    export,
    papers,
    vectors,
)
from citeloom.operators.clusters import LARGE_CLUSTER_SIZE
from citeloom.queries.catalog import QUERIES
from citeloom.session import build_session
from citeloom.sources.tsv import Dialect

# Options shared by several commands. An omitted option with no default here uses the function's.
_OPTIONS = {
    "--inputs": {"nargs": "+", "required": True, "help": "files, folders or globs"},
    "--output": {"required": True, "help": "where to write"},
    "--edges": {"required": True, "help": "a Parquet edge list"},
    "--papers": {"required": True, "help": "a Parquet paper table"},
    "--clusters": {"required": True, "help": "a cluster dump"},
    "--word-vectors": {"required": True, "help": "a Parquet table of token and vec"},
    "--url": {"required": True, "help": "the JDBC address of the database"},
    "--user": {"help": f"the password is read from ${commands.PASSWORD_ENV_VAR}"},
    "--id-column": {"help": "the column of paper ids (default: uid)"},
    "--cited-column": {"help": "the column of cited ids (default: cited_uid)"},
    "--header": {
        "nargs": 2,
        "metavar": ("CITING", "CITED"),
        "help": "the names of the two ids in citation dumps (default: UID cited_UID)",
    },
    "--seed": {"type": int, "default": DEFAULT_SEED, "help": "default: %(default)s"},
    "--min-size": {
        "type": int,
        "default": LARGE_CLUSTER_SIZE,
        "help": "the nodes that make a cluster large (default: %(default)s)",
    },
    "--dialect": {
        "type": Dialect,
        "choices": list(Dialect),
        "default": Dialect.PLAIN,
        "help": "how the dumps protect special characters (default: %(default)s)",
    },
}
_SHORT_FLAGS = {"--inputs": ["-i"], "--output": ["-o"]}


class _Commands:
    """A group of subcommands, each using its function's docstring as help text."""

    def __init__(self, parser: argparse.ArgumentParser) -> None:
        self._choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, name: str, function: Callable, *options: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        parser = self._choices.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        parser.set_defaults(function=function)
        for flag in options:
            parser.add_argument(*_SHORT_FLAGS.get(flag, []), flag, **_OPTIONS[flag])
        return parser


def _add_source_commands(group: _Commands) -> None:
    parser = group.add("extract", commands.extract, "--url", "--user", "--output")
    parser.add_argument("kind", choices=commands.EXTRACTORS)
    parser.add_argument(
        "--table", help="the table's name, if it is not that of its kind"
    )
    parser.add_argument(
        "--split-by", help="an indexed column, to read ranges of it in parallel"
    )
    parser.add_argument(
        "--parts", type=int, help="the number of ranges of an integer column"
    )
    parser.add_argument(
        "--at", nargs="+", help="the values at which to cut a text column"
    )

    parser = group.add("list-fields", commands.list_fields, "--url", "--user")
    parser.add_argument("--tables", nargs="+", required=True)

    parser = group.add("describe-catalog", commands.describe_catalog, "--url", "--user")
    parser.add_argument("--tables", nargs="+", required=True)

    parser = group.add(
        "load-word-vectors", vectors.load_word_vectors, "--inputs", "--output"
    )
    parser.add_argument(
        "--width", type=int, required=True, help="the numbers on each line"
    )

    parser = group.add(
        "load-delivery", deliveries.load_delivery, "--inputs", "--output"
    )
    parser.add_argument("kind", choices=deliveries.PARSERS)

    group.add("import-pajek", deliveries.import_pajek, "--inputs", "--output")
    group.add("check-pajek", deliveries.check_pajek, "--inputs")


def _add_table_commands(group: _Commands) -> None:
    dump_options = ("--output", "--dialect")
    options = ("--inputs", "--header", *dump_options)
    parser = group.add("build-citations", citations.build_citations, *options)
    parser.add_argument("--no-prune", dest="pruned", action="store_false")
    parser.add_argument(
        "--by-position", action="store_true", help="ignore the names in headers"
    )

    parser = group.add("build-papers", papers.build_papers, "--clusters", *dump_options)
    parser.add_argument("--papers", nargs="+", required=True, help="paper dumps")
    parser.add_argument("--cluster-dialect", type=Dialect, choices=list(Dialect))

    options = ("--papers", "--output", "--id-column", "--cited-column")
    parser = group.add(
        "filter-citations", citations.filter_citations, "--edges", *options
    )
    parser.add_argument(
        "--fan-out", action="store_true", help="one edge per pair of paper rows"
    )

    options = ("--papers", "--word-vectors", "--output", "--id-column")
    parser = group.add("embed", vectors.embed_pieces, *options)
    parser.add_argument("--text-column", help="the column of texts (default: title)")
    parser.add_argument("--piece", type=int, help="run only this piece of the table")
    parser.add_argument(
        "--resume", action="store_true", help="run only the missing pieces"
    )
    parser.add_argument(
        "--pieces-per-job", type=int, help="how many pieces a stop can lose"
    )
    parser.add_argument(
        "--width", type=int, help="read the word vectors as text of this width"
    )

    for name, job, *options in [
        ("consolidate", consolidate.consolidate, "--clusters", "--word-vectors"),
        ("build-corpus", consolidate.build_clustered_corpus, "--header", "--seed"),
    ]:
        parser = group.add(name, job, *options, *dump_options)
        parser.add_argument(
            "--citations", nargs="+", required=True, help="citation dumps"
        )
        parser.add_argument("--papers", nargs="+", required=True, help="paper dumps")

    group.add("merge-citations", commands.merge_citations, "--inputs", *dump_options)
    group.add("number-vertices", commands.number_vertices, "--inputs", *dump_options)
    group.add("upsert-papers", commands.upsert_papers, "--inputs", "--output")

    parser = group.add(
        "merge-duplicates", commands.merge_duplicates, "--edges", "--output"
    )
    parser.add_argument(
        "--records", nargs="+", required=True, help="paper records in Parquet"
    )


def _add_network_commands(group: _Commands) -> None:
    paths = ("--edges", "--output")
    group.add(
        "export-pajek", export.export_pajek, *paths, "--id-column", "--cited-column"
    )
    options = (*paths, "--clusters", "--dialect", "--min-size")
    group.add("export-subnetworks", commands.export_subnetworks, *options)
    parser = group.add(
        "cluster", clustering.cluster_in_two_steps, *paths, "--seed", "--min-size"
    )
    parser.add_argument(
        "--method", type=clustering.Method, choices=list(clustering.Method)
    )


def _add_stream_commands(group: _Commands) -> None:
    for function, *options in [
        (streams.new_citations, "--edges"),
        (streams.citation_counts,),
        (streams.pruned_citations,),
        (streams.clustered_citations, "--papers"),
        (streams.paper_table, "--clusters", "--dialect"),
        (streams.weekly_loads,),
        (streams.title_vectors, "--word-vectors"),
    ]:
        name = f"stream-{function.__name__.replace('_', '-')}"
        parser = group.add(name, function, "--output", *options)
        parser.add_argument(
            "--folder", required=True, help="where the Parquet files arrive"
        )
        parser.add_argument(
            "--checkpoint", required=True, help="where the stream keeps its state"
        )
        parser.add_argument(
            "--interval", help="keep running, with a batch every '5 minutes', say"
        )
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument("--state-partitions", type=int)


def _add_query_commands(group: _Commands) -> None:
    query_group = _Commands(group.add("query", commands.run_query))
    for name, query in QUERIES.items():
        parser = query_group.add(name, query)
        parser.set_defaults(function=commands.run_query, name=name)
        parser.add_argument("corpus", help="the folder with the tables")
        parser.add_argument(
            "-o", "--output", help="write the whole result here as Parquet"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="citeloom", description=citeloom.__doc__)
    parser.add_argument(
        "--debug", action="store_true", help="log every intermediate table"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="the most rows to print of a report"
    )
    group = _Commands(parser)
    _add_source_commands(group)
    _add_table_commands(group)
    _add_network_commands(group)
    _add_stream_commands(group)
    _add_query_commands(group)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print its counts or report, or wait for its stream to terminate."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("citeloom").setLevel(
        logging.DEBUG if options.pop("debug") else logging.INFO
    )
    function = options.pop("function")
    max_rows = options.pop("show")
    match function(build_session(), **options):
        case StreamingQuery() as stream:
            stream.awaitTermination()
        case DataFrame() as report:
            report.show(max_rows, truncate=False)
        case dict() as counts:
            print(json.dumps(counts))
