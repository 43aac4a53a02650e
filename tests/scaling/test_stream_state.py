"""Writes to the streaming state store do not trigger key lookups."""

from citeloom.sources.history import VersionedTable
from citeloom.streaming.citations import grow_pruned_network
from citeloom.streaming.feed import FileStreamSource
from tests.helpers import to_multiset, citations, parse_links, write_parquet


def test_state_store_does_not_track_total_row_count(spark, tmp_path):
    input_path = write_parquet(
        citations(spark, parse_links("a>b c>b a>d")), tmp_path / "arrivals"
    )
    source = FileStreamSource(
        spark, input_path, str(tmp_path / "checkpoint"), state_partitions=1
    )
    output = VersionedTable(spark, str(tmp_path / "output"))
    query = grow_pruned_network(source, output)
    query.awaitTermination()
    assert max(state.numRowsTotal for state in query.lastProgress.stateOperators) <= 0
    assert to_multiset(output.all_rows().drop("had_waited")) == to_multiset(
        parse_links("a>b c>b")
    )
