"""The number of streaming state partitions scales with the number of keys to load."""

from citeloom.sources.history import VersionedTable
from citeloom.streaming import feed as feeds
from citeloom.streaming.citations import append_new_links
from tests.helpers import to_multiset, citations, parse_links, write_parquet


def test_state_partitions_scale_with_edge_list_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "_KEYS_PER_PARTITION", 2)
    existing_path = write_parquet(
        citations(spark, parse_links("a>b a>c a>d a>e a>f")), tmp_path / "known"
    )
    input_path = write_parquet(
        citations(spark, parse_links("a>b x>y x>y")), tmp_path / "arrivals"
    )
    source = feeds.FileStreamSource(
        spark, input_path, str(tmp_path / "checkpoint"), state_partitions=1
    )
    output = VersionedTable(spark, str(tmp_path / "output"))
    query = append_new_links(source, existing_path, output)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert to_multiset(output.all_rows()) == to_multiset(parse_links("x>y"))
