"""Tests for dumps, delivered files, databases and versioned tables. Malformed data is synthetic."""

import gzip
import uuid

import pytest

from citeloom.jobs.deliveries import check_pajek, import_pajek, load_delivery
from citeloom.jobs.vectors import load_word_vectors
from citeloom.queries import sources as queries
from citeloom.sources.files import published
from citeloom.sources.history import ENTRIES_PER_FULL_SNAPSHOT, VersionedTable
from citeloom.sources.lines import read_lines
from tests.helpers import to_multiset, create_df, settings, write_text_file
from tests.odd_corpus import DUMP_FILES


def test_loads_word_vectors_and_reports_malformed_lines(spark, tmp_path):
    valid = {
        "NULL": "1 -2",
        '"a\\': ".5 1e-1",
        ". . 3": "+0 2.",
        " ": "1 1",
        "中": "4 4",
    }
    malformed = [
        "",
        "1 2",
        " 1 2",
        "short 1",
        "x 1 NaN",
        "x 1e99 1",
        "x 1f 1",
        "x 1 2 ",
        "x 1\t 2",
    ]
    lines = [f"{token} {values}" for token, values in valid.items()]
    path = write_text_file(tmp_path / "vectors.txt", *lines, *malformed, "中 5 5")
    counts = load_word_vectors(spark, [path], f"{tmp_path}/out", width=2)
    assert counts == {"tokens": len(valid), "malformed_lines": len(malformed)}
    assert dict(spark.read.parquet(f"{tmp_path}/out/vectors").collect()) == {
        token: pytest.approx(list(map(float, values.split())))
        for token, values in valid.items()
    }
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/malformed").drop("file_name")
    ) == to_multiset(zip(malformed))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = [
        write_text_file(tmp_path / name, *map(str, range(1, 2001))) for name in "ab"
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, files)
    assert to_multiset(lines_df.drop("file_name")) == to_multiset(
        [(n, str(n)) for n in range(1, 2001)] * 2
    )


def write_dump_files(base_dir, kind):
    files = DUMP_FILES[kind]
    return [
        write_text_file(base_dir / "delivered" / name, *lines)
        for name, lines in files.items()
    ]


@pytest.mark.parametrize(
    ("kind", "query", "n_lacking"),
    [
        ("citations", queries.read_citation_dumps, 1),
        ("papers", queries.read_paper_dumps, 5),
        ("clusters", queries.read_cluster_files, 0),
    ],
)
def test_load_delivery_matches_corpus_query(
    spark, odd_corpus, tmp_path, kind, query, n_lacking
):
    counts = load_delivery(
        spark, kind, write_dump_files(tmp_path, kind), f"{tmp_path}/out"
    )
    expected = to_multiset(query(spark, odd_corpus).drop("file_name"))
    assert counts == {"rows": expected.total(), "rejected_files": 1}
    assert (
        to_multiset(spark.read.parquet(f"{tmp_path}/out/rows").drop("file_name"))
        == expected
    )
    assert (
        len(spark.read.parquet(f"{tmp_path}/out/rejected").first().lacking_columns)
        == n_lacking
    )


def test_pajek_import_and_check_match_corpus_queries(spark, odd_corpus, tmp_path):
    files = write_dump_files(tmp_path, "network")
    import_pajek(spark, files, f"{tmp_path}/out")
    for result, query in [
        (spark.read.parquet(f"{tmp_path}/out"), queries.read_pajek_networks),
        (check_pajek(spark, files), queries.check_pajek_networks),
    ]:
        assert to_multiset(result.drop("file_name")) == to_multiset(
            query(spark, odd_corpus).drop("file_name")
        )


def test_failed_write_leaves_no_output(spark, tmp_path):
    with pytest.raises(InterruptedError), published(
        spark, f"{tmp_path}/table"
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise InterruptedError
    assert not list(tmp_path.iterdir())


def test_upserts_are_periodically_compacted_into_full_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    interval = ENTRIES_PER_FULL_SNAPSHOT
    for version, keys in [
        (0, "abc"),
        (interval - 1, "b"),
        (interval, "cd"),
        (interval + 1, "d"),
    ]:
        changes_df = create_df(
            spark, "key string, written_in int", [(key, version) for key in keys]
        )
        table.upsert(changes_df, ["key"], version)
    assert spark.read.parquet(table.folder(interval)).count() == 4
    current = dict(table.current_rows(["key"]).collect())
    assert current == {"a": 0, "b": interval - 1, "c": interval, "d": interval + 1}
