"""End-to-end tests for the batch jobs. All ids and records are synthetic."""

from datetime import UTC, datetime

import pytest

from citeloom.jobs import vectors
from citeloom.jobs.export import export_pajek, export_subnetworks
from citeloom.jobs.incremental import IncrementalNetwork, PaperTable, VertexRegistry
from citeloom.jobs.vectors import embed_pieces
from citeloom.sources import files
from citeloom.sources.schemas import RECORD_SCHEMA
from tests.helpers import (
    to_multiset,
    citations,
    create_df,
    parse_links,
    write_text_file,
    write_parquet,
)


def write_dump_file(path, header, rows):
    return write_text_file(path, *["\t".join(row) for row in (header, *rows)])


def write_citation_dump(path, links_text):
    return write_dump_file(path, ("UID", "cited_UID"), parse_links(links_text))


def stop(*_, **__):
    raise InterruptedError


def test_pajek_part_files_concatenate_in_name_order(spark, tmp_path):
    ids = [f'w"{number:02d}' for number in range(1, 41)]
    rows = [*zip(ids, ids[1:]), (None, "only cited by null")]
    edges_path = write_parquet(
        citations(spark, rows).toDF("UID", "cited_UID"), tmp_path / "edges"
    )
    counts = export_pajek(spark, edges_path, f"{tmp_path}/net")
    lines = "".join(
        part_file.read_text() for part_file in sorted(tmp_path.glob("net/part-*"))
    ).splitlines()
    assert lines[:42] == [
        "*Vertices 40",
        *[f'{n} "{uid}"' for n, uid in enumerate(ids, 1)],
        "*Arcs",
    ]
    assert sorted(lines[42:]) == sorted(f"{n} {n + 1}" for n in range(1, 40))
    assert counts == {"edges_read": 40, "vertices": 40, "arcs": 39}


def test_subnetwork_partition_can_be_read_independently(spark, tmp_path):
    members = create_df(
        spark, "uid string, cl_top bigint", zip("abcde", [7, 7, 7, 8, 8])
    )
    export_subnetworks(
        citations(spark, parse_links("c>a a>d d>e")), members, f"{tmp_path}/out", 3
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/members/cl_top=7")
    ) == to_multiset(zip("abc", [1, 2, 3]))
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/arcs/cl_top=7")
    ) == to_multiset([("c", "a", 3, 1)])
    assert not (tmp_path / "out/members/cl_top=8").exists()


def test_embedding_rerun_overwrites_only_the_selected_partition(
    spark, odd_corpus, tmp_path
):
    df = create_df(
        spark, "id string, text string", [("a", "on"), ("b", "on on"), ("c", "NULL")]
    )
    papers_path = write_parquet(df.repartitionByRange(3, "id"), tmp_path / "the papers")
    model_path = write_parquet(
        create_df(spark, "token string, vec array<float>", [("on", [4.0])]),
        tmp_path / "m",
    )
    output_dir = tmp_path / "vectors"
    column_args = {"id_column": "id", "text_column": "text"}
    with pytest.raises(FileNotFoundError):
        embed_pieces(spark, papers_path, model_path, str(output_dir), **column_args)
    output_dir.mkdir()
    with pytest.raises(FileNotFoundError):
        embed_pieces(
            spark, f"{tmp_path}/absent", model_path, str(output_dir), **column_args
        )

    embed_pieces(
        spark,
        papers_path,
        f"{odd_corpus}/word_vectors.parquet",
        str(output_dir),
        **column_args,
    )
    before = sorted(spark.read.parquet(str(output_dir)).collect())
    untouched_files = set(output_dir.glob("*[02]/*"))
    embed_pieces(
        spark, papers_path, model_path, str(output_dir), piece=1, **column_args
    )
    after = sorted(spark.read.parquet(str(output_dir)).collect())
    assert after == [before[0], ("b", 2, 2, [4.0], 1), ("c", 0, 0, None, 2)]
    assert spark.read.parquet(str(output_dir / "piece=00001")).count() == 1
    assert sorted(p.name for p in output_dir.glob("[!_]*")) == [
        f"piece=0000{n}" for n in range(3)
    ]
    assert set(output_dir.glob("*[02]/*")) == untouched_files


def test_embedding_resumes_after_interruption_and_accepts_text_vectors(
    spark, tmp_path, monkeypatch
):
    df = create_df(
        spark, "uid string, title string", [("a", "on"), ("b", "on off"), ("c", "off")]
    )
    papers_path = write_parquet(df.repartitionByRange(3, "uid"), tmp_path / "papers")
    model_path = write_text_file(tmp_path / "words.txt", "on 4 2")
    output_dir = tmp_path / "vectors"
    output_dir.mkdir()

    def publish_once(*args):
        files.supersede(*args)
        patch.setattr(vectors, "_texts", stop)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(vectors, "supersede", publish_once)
        embed_pieces(
            spark, papers_path, model_path, str(output_dir), pieces_per_job=1, width=2
        )
    counts = embed_pieces(
        spark, papers_path, model_path, str(output_dir), resume=True, width=2
    )
    assert counts == {"pieces": 2}
    actual = dict(spark.read.parquet(str(output_dir)).select("uid", "vec").collect())
    assert actual == {"a": [4, 2], "b": [2, 1], "c": [0, 0]}


TRIANGLES = "a>b b>c c>a x>y y>z z>x c>z"


def test_vertex_ids_are_stable_across_batches(spark, tmp_path):
    registry = VertexRegistry(spark, str(tmp_path))
    for links_text in ["d>b d>NULL", "c>b a>d d>b", "c>b a>d d>b"]:
        registry.extend(citations(spark, parse_links(links_text)))
    assert to_multiset(registry.vertices()) == to_multiset(
        [("b", 1, 0), ("d", 2, 0), ("a", 3, 1), ("c", 4, 1)]
    )
    assert to_multiset(registry.arcs()) == to_multiset([(2, 1), (4, 1), (3, 2)])


def test_later_dumps_restore_pruned_links_once(spark, tmp_path):
    network = IncrementalNetwork(spark, str(tmp_path))
    for links_text in ["a>b a>c a>d", "x>b c>y a>d", "x>b c>y a>d"]:
        network.merge(citations(spark, parse_links(links_text)))
    expected = [("a", "b", True, 1), ("a", "c", True, 1), ("x", "b", False, 1)]
    assert to_multiset(network.links()) == to_multiset(expected)


def test_upsert_keeps_latest_record_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    table = PaperTable(spark, str(tmp_path))

    def upsert(*rows):
        records = [
            {"uid": uid, "title": title, "loaded_at": datetime(year, 1, 1, tzinfo=UTC)}
            for uid, title, year in rows
        ]
        table.merge(create_df(spark, RECORD_SCHEMA, records))
        return [(row.title, row.outcome) for row in sorted(table.papers().collect())]

    upsert(("a", "A", 2018), ("b", "B", 2018))
    second_batch = [("a", "older", 2017), ("b", "newer", 2019), ("c", "C", 2019)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", stop)
        upsert(*second_batch)
    assert to_multiset(table.papers().select("title")) == to_multiset("AB")
    assert upsert(*second_batch) == [
        ("A", "kept"),
        ("newer", "updated"),
        ("C", "inserted"),
    ]
    assert upsert(*second_batch) == [
        ("A", "kept"),
        ("newer", "unchanged"),
        ("C", "unchanged"),
    ]
