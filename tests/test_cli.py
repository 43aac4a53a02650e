"""Tests for the command-line interface."""

import inspect
import json

import pytest

from citeloom.cli.main import build_parser, main
from citeloom.sources.history import VersionedTable
from tests.helpers import to_multiset, create_df, write_text_file, write_parquet

STREAM_ARGS = "--folder f --checkpoint c -o o --interval 1s --files-per-batch 1 --state-partitions 2"


@pytest.mark.parametrize(
    "line",
    [
        "extract papers --url u --user r -o o --table t --split-by id --parts 2",
        "list-fields --url u --tables a b",
        "load-delivery clusters -i a b -o o",
        "import-pajek -i a -o o",
        "check-pajek -i a",
        "build-citations -i a b -o o --no-prune --by-position --dialect quoted",
        "build-papers --papers a b --clusters c -o o --cluster-dialect escaped",
        "filter-citations --edges e --papers p -o o --id-column i --cited-column c --fan-out",
        "embed --papers p --word-vectors w -o o --piece 3 --id-column i --text-column t",
        "consolidate --citations a b --papers p q --clusters c --word-vectors w -o o",
        "merge-citations -i a -o o",
        "number-vertices -i a -o o",
        "upsert-papers -i a -o o",
        "export-pajek --edges e -o o --id-column i --cited-column c",
        "export-subnetworks --edges e --clusters c -o o",
        "cluster --edges e -o o --seed 1",
        "cluster --edges e -o o --min-size 10 --method multilevel",
        "build-corpus --citations a b --papers p -o o --header id to --seed 1",
        "describe-catalog --url u --tables a b",
        "load-word-vectors -i a b -o o --width 300",
        "embed --papers p --word-vectors w -o o --width 300 --resume --pieces-per-job 9",
        "merge-duplicates --edges e --records a b -o o",
        f"stream-new-citations --edges e {STREAM_ARGS}",
        f"stream-citation-counts {STREAM_ARGS}",
        f"stream-pruned-citations {STREAM_ARGS}",
        f"stream-clustered-citations --papers p {STREAM_ARGS}",
        f"stream-paper-table --clusters c {STREAM_ARGS}",
        f"stream-weekly-loads {STREAM_ARGS}",
        f"stream-title-vectors --word-vectors w {STREAM_ARGS}",
        "query node_flow corpus -o o",
    ],
)
def test_command_options_match_handler_signature(line):
    options = vars(build_parser().parse_args(line.split()))
    del options["debug"], options["show"]
    inspect.signature(options.pop("function")).bind("spark", **options)


def test_batch_job_prints_counts_and_stream_runs_to_completion(spark, tmp_path, capsys):
    dump_path = write_text_file(tmp_path / "dump", "UID\tcited_UID", "a\tb", "b\tc")
    main(["build-citations", "-i", dump_path, "-o", f"{tmp_path}/edges"])
    assert json.loads(capsys.readouterr().out)["edges_written"] == 1

    rows = [("a", "1", 1, 0.5), ("b", "2", 2, 0.5)]
    papers = create_df(spark, "uid string, cl string, cl_top bigint, flow float", rows)
    stream_args = (
        f"--folder {tmp_path}/edges --checkpoint {tmp_path}/state -o {tmp_path}/links"
    )
    main(
        [
            "stream-clustered-citations",
            "--papers",
            write_parquet(papers, tmp_path / "p"),
            *stream_args.split(),
        ]
    )
    assert to_multiset(
        VersionedTable(spark, f"{tmp_path}/links").all_rows()
    ) == to_multiset([("a", "b", 1, 2)])


def test_query_result_is_printed_or_written(spark, odd_corpus, tmp_path, capsys):
    main(["query", "large_clusters", odd_corpus])
    assert "node_share" in capsys.readouterr().out
    main(["query", "large_clusters", odd_corpus, "-o", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 4
