"""Tables loaded incrementally, one dump at a time, without rewriting existing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.graph.network import assign_vertex_numbers, encode_arcs
from citeloom.operators.links import (
    ENDPOINT_COLUMNS,
    degrees,
    distinct_links,
    linked_ids,
    survives_prune,
)
from citeloom.operators.papers import get_latest_records
from citeloom.plans.joins import lookup_join, prefilter_by_keys, exclude_existing_rows
from citeloom.plans.scratch import materialize_if_needed, materialize, temporary_tables
from citeloom.sources.history import VersionedTable
from citeloom.sources.schemas import CITATION_SCHEMA, PAPER_FIELDS


class VertexRegistry:
    """A mapping from ids to consecutive vertex numbers that never change once assigned."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._history = VersionedTable(spark, path)

    def vertices(self) -> DataFrame:
        """Return ``(uid, vertex_no, dump_no)``; ``dump_no`` is the id's first dump, from 0."""
        return self._history.part(
            "vertices", "uid string, vertex_no bigint, dump_no int"
        )

    def arcs(self) -> DataFrame:
        """Return the distinct links of all dumps as ``(src, dst)`` vertex numbers."""
        return self._history.part("arcs", "src bigint, dst bigint")

    @temporary_tables()
    def extend(self, citations: DataFrame) -> None:
        """Assign the next numbers to a dump's new ids, in id order, and append its new links."""
        links = materialize(distinct_links(citations))
        existing_vertices = self.vertices()
        ids = materialize_if_needed(linked_ids(links))
        dump_no = self._history.next_entry()
        new_vertices = assign_vertex_numbers(
            exclude_existing_rows(ids, existing_vertices, "uid"),
            start=existing_vertices.count() + 1,
        )
        new_vertices = new_vertices.withColumn("dump_no", F.lit(dump_no))
        arcs = materialize(
            encode_arcs(
                links,
                prefilter_by_keys(existing_vertices, ids, "uid").union(new_vertices),
            )
        )
        with self._history.draft(dump_no) as staging_dir:
            new_vertices.write.parquet(f"{staging_dir}/vertices")
            exclude_existing_rows(arcs, self.arcs(), ["src", "dst"]).write.parquet(
                f"{staging_dir}/arcs"
            )


class IncrementalNetwork:
    """An incrementally pruned network, equivalent to one pruning pass over all merged links.

    Pruned links are stored in ``held`` because a later dump can restore them. Each merge appends
    the links it retains, the links it prunes, and the newly retained ids. A pruned link remains
    pending until its target is retained.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._history = VersionedTable(spark, path)

    def links(self) -> DataFrame:
        """Return the retained links with their ``merge_no``; ``had_waited`` flags restored ones."""
        return self._history.part(
            "links", f"{CITATION_SCHEMA}, had_waited boolean, merge_no bigint"
        )

    def _held(self) -> DataFrame:
        return self._history.part("held", CITATION_SCHEMA)

    def _kept_ids(self) -> DataFrame:
        return self._history.part("kept_ids", "cited_uid string")

    @temporary_tables()
    def merge(self, citations: DataFrame) -> None:
        """Merge the raw rows of a dump, ignoring links that have already been merged."""
        existing_links = self.links().select(*ENDPOINT_COLUMNS).union(self._held())
        new_links = materialize(
            exclude_existing_rows(
                distinct_links(citations), existing_links, ENDPOINT_COLUMNS
            )
        )
        self._add_new_links(new_links, self._history.next_entry())

    def _add_new_links(self, links: DataFrame, merge_no: int) -> None:
        """Merge a materialized table of distinct links, none of which has been merged before."""
        # Evaluate the endpoints of new links that are not yet retained, counting any pending link.
        affected_works = degrees(links).withColumnRenamed("uid", "cited_uid")
        candidates = exclude_existing_rows(
            affected_works, self._kept_ids(), "cited_uid"
        )
        pending_links = prefilter_by_keys(self._held(), affected_works, "cited_uid")
        works = materialize(
            candidates.join(pending_links, "cited_uid", "left")
            .withColumn(
                "in_degree", F.col("in_degree") + F.col("uid").isNotNull().cast("int")
            )
            .select(*ENDPOINT_COLUMNS, survives_prune().alias("is_kept"))
        )
        retained_works = works.filter("is_kept")
        pruned_ids = works.filter("NOT is_kept").select("cited_uid")
        restored_links = retained_works.dropna().selectExpr(
            *ENDPOINT_COLUMNS, "true AS had_waited"
        )
        accepted_links = lookup_join(
            links, pruned_ids, "cited_uid", "left_anti"
        ).selectExpr(*ENDPOINT_COLUMNS, "false")
        retained_links = restored_links.union(accepted_links).withColumn(
            "merge_no", F.lit(merge_no).cast("bigint")
        )
        with self._history.draft(merge_no) as staging_dir:
            retained_links.write.parquet(f"{staging_dir}/links")
            lookup_join(links, pruned_ids, "cited_uid", "left_semi").write.parquet(
                f"{staging_dir}/held"
            )
            retained_works.select("cited_uid").write.parquet(f"{staging_dir}/kept_ids")


class PaperTable:
    """A table of the latest record for each paper. A merge writes only the affected papers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._history = VersionedTable(spark, path)

    def papers(self) -> DataFrame:
        """Return the current records, each with its ``outcome`` in the last merge.

        The outcome is ``inserted``, ``updated``, ``unchanged`` (the incoming fields were identical)
        or ``kept`` (there was no incoming record, or only an older one).
        """
        in_last_merge = F.col("merge_no") == self._history.next_entry() - 1
        outcome = F.when(in_last_merge, F.col("outcome")).otherwise("kept")
        return (
            self._history.current_rows(["uid"])
            .withColumn("outcome", outcome)
            .drop("merge_no")
        )

    @temporary_tables()
    def merge(self, records: DataFrame) -> None:
        """Upsert the latest raw record for each paper, unless the stored record is newer."""
        merge_no = self._history.next_entry()
        incoming = get_latest_records(records)
        if merge_no == 0:
            changes = incoming.withColumn("outcome", F.lit("inserted"))
        else:
            changes = self._changes(materialize_if_needed(incoming))
        self._history.upsert(
            changes.withColumn("merge_no", F.lit(merge_no)), ["uid"], merge_no
        )

    def _changes(self, incoming: DataFrame) -> DataFrame:
        fields = F.struct(*PAPER_FIELDS)
        existing = prefilter_by_keys(self.papers(), incoming, "uid").select(
            "uid", fields.alias("old_fields"), F.col("loaded_at").alias("old_loaded_at")
        )
        outcome = (
            F.when(F.col("old_fields").isNull(), "inserted")
            .when(F.col("old_fields") == fields, "unchanged")
            .otherwise("updated")
        )
        return (
            incoming.join(existing, "uid", "left")
            .filter("old_loaded_at IS NULL OR loaded_at >= old_loaded_at")
            .select(*incoming.columns, outcome.alias("outcome"))
        )
