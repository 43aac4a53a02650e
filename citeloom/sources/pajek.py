"""Read and write Pajek network files, the input format of most network clustering tools::

    *Vertices 2
    1 "first id"
    2 "second id"
    *Arcs
    1 2

A vertex name is everything between the first and last quote on its line, so embedded quotes need
no escaping.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.plans.joins import lookup_join_all
from citeloom.plans.scratch import materialize_if_needed
from citeloom.sources.lines import strip_carriage_returns

# Section header labels.
VERTICES_LABEL = "*Vertices"
ARCS_LABEL = "*Arcs"

_VERTEX_LINE_PATTERN = r'(?s)\A\d{1,18} "(.*)"\z'
_ARC_LINE_PATTERN = r"\A\d{1,18} \d{1,18}\z"
_VERTICES_HEADER_PATTERN = rf"\A\Q{VERTICES_LABEL}\E (\d{{1,18}})\z"

# Spark pads part file numbers to five digits, so names sort correctly for up to 100,000 files.
_MAX_PART_FILES_PER_SECTION = 49_000
_VERTICES_PER_PART_FILE = 5_000_000


def write_network(vertices: DataFrame, arcs: DataFrame, path: str) -> int:
    """Write a folder of part files that form a ``.net`` file when concatenated in name order.

    ``vertices`` holds ``(uid, vertex_no)``, numbered 1..N, and ``arcs`` holds ``(src, dst)``.
    Only the vertices are sorted; arcs are written without a shuffle. Returns the vertex count.
    """
    spark = vertices.sparkSession
    n_vertices = vertices.count()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_vertices // _VERTICES_PER_PART_FILE
    )
    vertex_name = F.when(
        F.col("uid").contains("\n"),
        F.raise_error(F.concat(F.lit("a Pajek name cannot hold a line feed: "), "uid")),
    ).otherwise(F.col("uid"))
    vertex_lines = (
        vertices.repartitionByRange(
            min(n_partitions, _MAX_PART_FILES_PER_SECTION), "vertex_no"
        )
        .sortWithinPartitions("vertex_no")
        .select(F.concat("vertex_no", F.lit(' "'), vertex_name, F.lit('"')))
    )
    arc_lines = arcs.select(F.concat("src", F.lit(" "), "dst")).coalesce(
        _MAX_PART_FILES_PER_SECTION
    )

    def build_header(text: str) -> DataFrame:
        return spark.range(1, numPartitions=1).select(F.lit(text))

    lines = build_header(f"{VERTICES_LABEL} {n_vertices}").union(vertex_lines)
    lines.union(build_header(ARCS_LABEL)).union(arc_lines).write.text(path)
    return n_vertices


def _is_vertex() -> Column:
    return F.col("line_text").rlike(_VERTEX_LINE_PATTERN)


def _is_arc() -> Column:
    return F.col("line_text").rlike(_ARC_LINE_PATTERN)


def _extract_number(position: int) -> Column:
    """Extract the first (1) or last (-1) number from a line."""
    return F.substring_index("line_text", " ", position).try_cast("bigint")


def _parse_vertices(lines: DataFrame) -> DataFrame:
    columns = {
        "vertex_no": _extract_number(1),
        "name": F.regexp_extract("line_text", _VERTEX_LINE_PATTERN, 1),
    }
    return lines.filter(_is_vertex()).withColumns(columns).drop("line_text")


def _parse_arcs(lines: DataFrame) -> DataFrame:
    columns = {"src_no": _extract_number(1), "dst_no": _extract_number(-1)}
    return lines.filter(_is_arc()).withColumns(columns).drop("line_text")


def _with_vertex_names(
    arcs: DataFrame, vertex_names: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    lookups = [
        (
            vertex_names.withColumnsRenamed(
                {"vertex_no": join_key, "name": name_column}
            ),
            [*within, join_key],
        )
        for join_key, name_column in (("src_no", "uid"), ("dst_no", "cited_uid"))
    ]
    return lookup_join_all(arcs, lookups, "left")


def read_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(vertex_no, name)`` from a network written by ``write_network``."""
    return _parse_vertices(spark.read.text(path, lineSep="\n").toDF("line_text"))


def read_network(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(uid, cited_uid, src_no, dst_no)`` from a network written by ``write_network``."""
    arcs = _parse_arcs(spark.read.text(path, lineSep="\n").toDF("line_text"))
    resolved_arcs = _with_vertex_names(arcs, read_vertices(spark, path))
    return resolved_arcs.select("uid", "cited_uid", "src_no", "dst_no")


def parse_network_files(lines: DataFrame) -> DataFrame:
    """Parse delivered files into one ``(file_name, line_no, uid, cited_uid)`` row per arc line.

    A vertex number resolves to the first name defined for it in the same file, or null if none is.
    """
    lines = strip_carriage_returns(lines)
    vertex_names = (
        _parse_vertices(lines)
        .groupBy("file_name", "vertex_no")
        .agg(F.min_by("name", "line_no").alias("name"))
    )
    resolved_arcs = _with_vertex_names(
        _parse_arcs(lines), materialize_if_needed(vertex_names), within=["file_name"]
    )
    return resolved_arcs.select("file_name", "line_no", "uid", "cited_uid")


def validate_network_files(lines: DataFrame) -> DataFrame:
    """Count vertices, arcs and errors per delivered file, and flag files valid for clustering.

    A file is valid if its distinct vertex names and numbers both match the declared count, it has
    an arc section, and it has no malformed lines or arcs that reference undefined vertices.
    """
    unresolved_counts = (
        parse_network_files(lines)
        .filter(F.col("uid").isNull() | F.col("cited_uid").isNull())
        .groupBy("file_name")
        .agg(F.count("*").alias("n_unresolved"))
    )
    lines = strip_carriage_returns(lines)
    text = F.col("line_text")
    declared_count = F.regexp_extract(text, _VERTICES_HEADER_PATTERN, 1).try_cast(
        "bigint"
    )
    is_parseable = (text == "") | text.startswith("*") | _is_arc() | _is_vertex()
    totals = lines.groupBy("file_name").agg(
        F.min_by(declared_count, "line_no").alias("declared_vertices"),
        F.count_if(_is_vertex()).alias("n_vertices"),
        F.count_if(_is_arc()).alias("n_arcs"),
        F.count_if(~is_parseable).alias("n_bad_lines"),
        F.bool_or(text.startswith(ARCS_LABEL)).alias("has_arc_section"),
    )
    distinct_counts = (
        _parse_vertices(lines)
        .groupBy("file_name")
        .agg(
            F.count_distinct("name").alias("n_names"),
            F.count_distinct("vertex_no").alias("n_numbers"),
        )
    )
    is_valid = F.col("has_arc_section") & (
        F.col("n_unresolved") + F.col("n_bad_lines") == 0
    )
    for count_column in ("n_vertices", "n_names", "n_numbers"):
        is_valid &= F.col("declared_vertices").eqNullSafe(F.col(count_column))
    count_columns = [
        "n_vertices",
        "n_names",
        "n_numbers",
        "n_arcs",
        "n_unresolved",
        "n_bad_lines",
    ]
    return (
        totals.join(distinct_counts, "file_name", "left")
        .join(unresolved_counts, "file_name", "left")
        .fillna(0, count_columns)
        .select(
            "file_name", "declared_vertices", *count_columns, is_valid.alias("is_valid")
        )
    )
