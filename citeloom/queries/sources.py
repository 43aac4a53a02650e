"""Queries for parsing raw input files and checking the data quality of both source databases."""

import logging

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.links import distinct_links
from citeloom.operators.papers import merge_metadata, aggregate_paper_attributes
from citeloom.queries.definitions import COMMON_CTES, date_sql
from citeloom.reports import quality
from citeloom.sources import deliveries, pajek
from citeloom.sources.corpus import SOURCES, Corpus
from citeloom.sources.schemas import (
    CITATION_HEADER,
    CLUSTER_HEADER,
    PAPER_FIELDS,
    PAPER_HEADER,
)

logger = logging.getLogger(__name__)

_LOGGED_REJECTIONS = 100


def _get_accepted_rows(parsed_dump: deliveries.ParsedDump) -> DataFrame:
    """Log the rejected files with their rejection reasons and return the accepted rows."""
    rejected_files = parsed_dump.rejected.orderBy("file_name").take(_LOGGED_REJECTIONS)
    for file in rejected_files:
        missing_cols = ", ".join(file.lacking_columns)
        reason = (
            f"it lacks {missing_cols}"
            if missing_cols
            else f"its header is {file.header!r}"
        )
        logger.warning("rejected %s: %s", file.file_name, reason)
    if len(rejected_files) == _LOGGED_REJECTIONS:
        logger.warning("%d files were rejected in all", parsed_dump.rejected.count())
    return parsed_dump.rows


def _parsed_rows_sql(
    kind: str, columns: tuple[str, ...], predicate: str = "true"
) -> str:
    fields = ", ".join(
        f"nullif(f[list_position(h, '{c}')], '') AS {c.lower()}" for c in columns
    )
    return rf"""
        WITH lines AS (
            SELECT file_name, line_no,
                   string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS f
            FROM dump_lines WHERE file_kind = '{kind}'),
        headers AS (
            SELECT file_name, min(line_no) AS header_no, arg_min(f, line_no) AS h
            FROM lines GROUP BY ALL)
        SELECT file_name, line_no, {fields}, len(f) <> len(h) OR f = h AS is_malformed
        FROM lines JOIN headers USING (file_name)
        WHERE line_no > header_no AND f <> [''] AND list_has_all(h, {list(columns)})
          AND {predicate}"""


def read_citation_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw citation files and flag malformed lines.

    Returns one row per data line, with its ``file_name`` and ``line_no``. Both ID columns are
    resolved by header name. ``is_malformed`` flags a wrong field count or a repeated header. Files
    missing either column are skipped and logged.
    """
    lines = Corpus(spark, folder).delivered_lines("citations")
    return _get_accepted_rows(deliveries.parse_citation_files(lines))


READ_CITATION_DUMPS_SQL = _parsed_rows_sql("citations", CITATION_HEADER)


def read_paper_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the selected columns of the raw paper files and flag malformed lines.

    Works like ``read_citation_dumps``, for the ID and the six selected fields. Quotes are treated
    as literal characters, and an invalid ``pub_date`` becomes null.
    """
    lines = Corpus(spark, folder).delivered_lines("papers")
    return _get_accepted_rows(deliveries.parse_paper_files(lines))


READ_PAPER_DUMPS_SQL = f"""
SELECT * REPLACE ({date_sql("pub_date")} AS pub_date)
FROM ({_parsed_rows_sql("papers", PAPER_HEADER)})
"""


def read_cluster_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw cluster files into typed rows; unparseable numbers become null.

    Returns one row per data line. Fields are read by position, so the header must match the
    expected one exactly; other files are skipped and logged.
    """
    lines = Corpus(spark, folder).delivered_lines("clusters")
    return _get_accepted_rows(deliveries.parse_cluster_files(lines))


READ_CLUSTER_FILES_SQL = rf"""
SELECT file_name, line_no,
       try_cast(regexp_extract(node_id, '^[+-]?\d+$') AS BIGINT) AS node_id, node_name, cl,
       try_cast(regexp_extract(cl_top, '^[+-]?\d+$') AS BIGINT) AS cl_top,
       try_cast(regexp_extract(flow, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS FLOAT) AS flow
FROM ({_parsed_rows_sql("clusters", CLUSTER_HEADER, f"h = {list(CLUSTER_HEADER)}")})
"""

_NETWORK_LINES = r"""
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS line,
           regexp_full_match(line, '\d{1,18} ".*"') AS is_vertex,
           regexp_full_match(line, '\d{1,18} \d{1,18}') AS is_arc,
           try_cast(split_part(line, ' ', 1) AS BIGINT) AS first_no,
           try_cast(split_part(line, ' ', 2) AS BIGINT) AS second_no,
           regexp_extract(line, '"(.*)"', 1) AS name
    FROM dump_lines WHERE file_kind = 'network'),
names AS (
    SELECT file_name, first_no AS vertex_no, arg_min(name, line_no) AS name
    FROM lines WHERE is_vertex GROUP BY ALL),
arcs AS (
    SELECT l.file_name, line_no, s.name AS uid, t.name AS cited_uid
    FROM lines l
    LEFT JOIN names s ON s.file_name = l.file_name AND s.vertex_no = first_no
    LEFT JOIN names t ON t.file_name = l.file_name AND t.vertex_no = second_no
    WHERE is_arc)
"""


def read_pajek_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the arcs in the raw Pajek network files into pairs of paper IDs.

    Returns one row per arc line, including duplicates. Endpoints not defined in the file are null.
    """
    return pajek.parse_network_files(Corpus(spark, folder).delivered_lines("network"))


READ_PAJEK_NETWORKS_SQL = f"{_NETWORK_LINES} SELECT * FROM arcs"


def check_pajek_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that each Pajek network file is complete and has unique vertices.

    Returns one row per file, with counts of declared and actual vertices, arcs, unresolved arcs and
    malformed lines. ``is_valid`` combines the checks, to avoid clustering a truncated file.
    """
    return pajek.validate_network_files(
        Corpus(spark, folder).delivered_lines("network")
    )


CHECK_PAJEK_NETWORKS_SQL = rf"""{_NETWORK_LINES},
counts AS (
    SELECT file_name,
           try_cast(regexp_extract(arg_min(line, line_no), '^\*Vertices (\d{{1,18}})$', 1)
                    AS BIGINT) AS declared_vertices,
           count(*) FILTER (is_vertex) AS n_vertices,
           count(DISTINCT name) FILTER (is_vertex) AS n_names,
           count(DISTINCT first_no) FILTER (is_vertex) AS n_numbers,
           count(*) FILTER (is_arc) AS n_arcs,
           count(*) FILTER (is_arc AND (uid IS NULL OR cited_uid IS NULL)) AS n_unresolved,
           count(*) FILTER (NOT (is_vertex OR is_arc OR line = '' OR line LIKE '*%'))
               AS n_bad_lines,
           bool_or(line LIKE '*Arcs%') AS has_arcs
    FROM lines LEFT JOIN arcs USING (file_name, line_no) GROUP BY file_name)
SELECT * EXCLUDE (has_arcs),
       coalesce(declared_vertices = n_vertices AND n_vertices = n_names AND n_names = n_numbers
                AND has_arcs AND n_unresolved = 0 AND n_bad_lines = 0, false) AS is_valid
FROM counts
"""


def list_source_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the schemas of both sources' paper tables.

    Returns one row per source and column, with its position and whether the other source has it.
    """
    corpus = Corpus(spark, folder)
    return quality.describe_source_fields(
        {source: corpus.table(f"papers_{source}") for source in SOURCES}
    )


def paper_field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness of each selected paper field in each source.

    Returns one row per source and field, with counts of null or empty values, literal ``NULL``
    strings and populated values. ``n_bad_dates`` counts populated dates that cannot be parsed.
    """
    corpus = Corpus(spark, folder)
    return quality.compute_field_completeness(
        {source: corpus.records(source) for source in SOURCES}
    )


PAPER_FIELD_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source_db, '{field}' AS field_name,
           count(*) FILTER (coalesce(v, '') = '') AS n_null,
           count(*) FILTER (v = 'NULL') AS n_null_text,
           count(*) FILTER (is_filled) AS n_filled,
           count(DISTINCT v) FILTER (is_filled) AS n_distinct,
           CASE WHEN '{field}' = 'pub_date'
                THEN count(*) FILTER (is_filled AND {date_sql("v")} IS NULL) END AS n_bad_dates
    FROM (SELECT {field} AS v, v NOT IN ('', 'NULL') AS is_filled FROM papers_{source})"""
    for source in SOURCES
    for field in ("uid", *PAPER_FIELDS)
)


def paper_record_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields with conflicting values across records of the same paper.

    Shows what is lost by deduplicating to one record per paper. Returns one row per paper and field
    with multiple distinct raw values; ``within_source`` flags conflicts within a single source.
    """
    corpus = Corpus(spark, folder)
    return quality.find_record_conflicts(
        {source: corpus.records(source) for source in SOURCES}
    )


PAPER_RECORD_CONFLICTS_SQL = f"""{COMMON_CTES}
SELECT uid, field_name, count(DISTINCT v) AS n_values, min(v) AS min_value, max(v) AS max_value,
       count(DISTINCT v) FILTER (source_db = 'a') > 1
           OR count(DISTINCT v) FILTER (source_db = 'b') > 1 AS within_source
FROM records UNPIVOT (v FOR field_name IN ({", ".join(PAPER_FIELDS)}))
WHERE v NOT IN ('', 'NULL') GROUP BY uid, field_name HAVING n_values > 1
"""


def papers_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each paper's metadata across its records, dropping papers with no metadata.

    Conflicts resolve to the earliest date and the lexicographically smallest string.
    """
    return merge_metadata(Corpus(spark, folder).records())


PAPERS_WITH_METADATA_SQL = f"""{COMMON_CTES}
SELECT * FROM (
    SELECT uid, min(nullif(nullif(title, ''), 'NULL')) AS title,
           min({date_sql("pub_date")}) AS pub_date,
           min(nullif(nullif(doi, ''), 'NULL')) AS doi,
           min(nullif(nullif(title_source, ''), 'NULL')) AS title_source,
           min(nullif(nullif(subject_extended, ''), 'NULL')) AS subject_extended,
           min(nullif(nullif(subject_traditional, ''), 'NULL')) AS subject_traditional
    FROM records GROUP BY uid)
WHERE coalesce(title, pub_date::TEXT, doi, title_source, subject_extended, subject_traditional)
      IS NOT NULL
"""


def shared_dois(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct paper IDs that share a DOI.

    These are likely duplicates that deduplication by ID misses. Returns one row per DOI and paper,
    with the DOI's paper count and smallest paper ID. DOIs are trimmed and lowercased before
    comparison.
    """
    return quality.find_duplicate_dois(Corpus(spark, folder).records())


SHARED_DOIS_SQL = f"""{COMMON_CTES}
SELECT doi, uid, count(*) OVER same AS n_papers, min(uid) OVER same AS first_uid
FROM (SELECT DISTINCT lower(trim(doi, ' ')) AS doi, uid FROM records)
WHERE doi NOT IN ('', 'null') WINDOW same AS (PARTITION BY doi) QUALIFY n_papers > 1
"""


def id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs that count as separate works but differ only in case or surrounding spaces.

    Returns one row per variant, with its link count and whether it has a paper record. Variants of
    the same ID share a ``canonical_uid``.
    """
    corpus = Corpus(spark, folder)
    return quality.find_id_variants(
        distinct_links(corpus.citations()), aggregate_paper_attributes(corpus.records())
    )


ID_VARIANTS_SQL = f"""{COMMON_CTES}
SELECT upper(trim(uid, ' ')) AS canonical_uid, uid, coalesce(in_degree + out_degree, 0) AS n_links,
       papers.uid IS NOT NULL AS has_record,
       count(*) OVER (PARTITION BY canonical_uid) AS n_spellings
FROM degrees FULL JOIN papers USING (uid) QUALIFY n_spellings > 1
"""


def compare_citation_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each paper's reference list across the two sources.

    Returns one row per paper with references in both sources, with counts of shared and
    source-specific references. ``overlap`` is the fraction listed by both.
    """
    corpus = Corpus(spark, folder)
    return quality.compare_reference_lists(corpus.citations("a"), corpus.citations("b"))


COMPARE_CITATION_SOURCES_SQL = f"""{COMMON_CTES}
SELECT uid, count(*) FILTER (a.uid = b.uid) AS n_both, count(*) FILTER (b.uid IS NULL) AS n_only_a,
       count(*) FILTER (a.uid IS NULL) AS n_only_b, n_both / count(*) AS overlap
FROM links_a a FULL JOIN links_b b USING (uid, cited_uid)
GROUP BY uid HAVING count(a.uid) > 0 AND count(b.uid) > 0
"""


def audit_cluster_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find nodes in the cluster file that are duplicated or have invalid values.

    Returns one row per affected node name, with its row count and flags for conflicting cluster
    assignments, a malformed path, a top-level cluster/path mismatch, and a flow outside [0, 1].
    """
    return quality.audit_cluster_rows(Corpus(spark, folder).cluster_rows())


AUDIT_CLUSTER_ROWS_SQL = """
SELECT node_name, count(*) AS n_rows, count(DISTINCT (cl, cl_top)) > 1 AS is_conflicting,
       bool_or(NOT is_path) AS bad_path,
       bool_or(cl_top IS NULL OR is_path AND cl_top::TEXT <> split_part(cl, ':', 1)) AS bad_top,
       bool_or(flow IS NULL OR isnan(flow) OR flow < 0 OR flow > 1) AS bad_flow
FROM (SELECT *, coalesce(regexp_full_match(cl, '[0-9]+(:[0-9]+)*'), false) AS is_path
      FROM paper_clusters)
GROUP BY node_name
HAVING n_rows > 1 OR bad_path OR bad_top OR bad_flow OR coalesce(node_name, '') IN ('', 'NULL')
"""
