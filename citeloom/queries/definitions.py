"""The terms of the corpus in plain SQL (DuckDB dialect), for the statements beside the queries.

A statement says what its query returns without any regard for scale; the tests compare the two.
"""


def date_sql(text: str) -> str:
    """SQL for a date written ``yyyy``, ``yyyy-mm`` or ``yyyy-mm-dd`` with an optional time."""
    return rf"""CASE WHEN {text} NOT LIKE '0000%'
        AND regexp_full_match({text}, '\d{{4}}(-\d\d(-\d\d( \d\d?:\d\d.*)?)?)?')
        THEN try_cast(left({text} || '-01-01', 10) AS DATE) END"""


def tokens_sql(text: str) -> str:
    """SQL for the list of tokens of a text."""
    return rf"regexp_extract_all({text}, '[\pL\pN]+|[^\pZ\t-\r\x{{85}}]')"


def vectors_sql(texts: str) -> str:
    """SQL for ``uid, text, n_tokens, n_known, vec`` from a query that gives ``uid, text``."""
    return f"""
        WITH texts AS ({texts}),
        found AS (
            SELECT uid, text, token, vec
            FROM (SELECT *, unnest({tokens_sql("text")}) AS token FROM texts)
            LEFT JOIN word_vectors USING (token)),
        elements AS (
            SELECT uid, text, i, count(*) AS n_tokens, count(vec) AS n_known,
                   coalesce(sum(vec[i]::DOUBLE), 0) / count(*) AS x
            FROM (SELECT *, unnest(range(1, 1 + (SELECT max(len(vec)) FROM word_vectors))) AS i
                  FROM found)
            GROUP BY ALL)
        SELECT uid, text, coalesce(max(n_tokens), 0)::INT AS n_tokens,
               coalesce(max(n_known), 0)::INT AS n_known,
               list(x ORDER BY i) FILTER (i IS NOT NULL) AS vec
        FROM texts LEFT JOIN elements USING (uid, text) GROUP BY ALL"""


def latest_records_sql(records: str) -> str:
    """SQL for the newest record of each paper among the rows of a ``FROM`` clause."""
    return f"""
        SELECT uid, title, {date_sql("raw.pub_date")} AS pub_date, doi, title_source,
               subject_extended, subject_traditional, loaded_at
        FROM (FROM {records}) raw
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY
            loaded_at DESC, title DESC, raw.pub_date DESC, doi DESC, title_source DESC,
            subject_extended DESC, subject_traditional DESC) = 1"""


def pruned_links_sql(links: str) -> str:
    """SQL for the one-pass prune of a table of distinct links."""
    return f"""
        SELECT * FROM {links}
        WHERE cited_uid IN (SELECT uid FROM {links})
           OR cited_uid IN (SELECT cited_uid FROM {links} GROUP BY ALL HAVING count(*) > 1)"""


COMMON_CTES = f"""
WITH citation_rows AS (
    SELECT 'a' AS source_db, * FROM citations_a UNION ALL SELECT 'b', * FROM citations_b),
complete_rows AS (
    FROM citation_rows WHERE uid NOT IN ('', 'NULL') AND cited_uid NOT IN ('', 'NULL')),
links AS (SELECT DISTINCT uid, cited_uid FROM complete_rows),
links_a AS (SELECT DISTINCT uid, cited_uid FROM complete_rows WHERE source_db = 'a'),
links_b AS (SELECT DISTINCT uid, cited_uid FROM complete_rows WHERE source_db = 'b'),
proper_links AS (FROM links WHERE uid <> cited_uid),
pruned_links AS ({pruned_links_sql("links")}),
resolved_pairs AS (
    SELECT DISTINCT nullif(uid, '') AS uid, cited_uid FROM citation_rows
    WHERE cited_uid NOT IN ('', 'NULL')),
pruned_pairs AS ({pruned_links_sql("resolved_pairs")}),
neighbours AS (
    SELECT uid, cited_uid AS neighbour FROM proper_links
    UNION SELECT cited_uid, uid FROM proper_links),
degrees AS (
    SELECT uid, coalesce(n_in, 0) AS in_degree, coalesce(n_out, 0) AS out_degree
    FROM (SELECT uid, count(*) AS n_out FROM links GROUP BY ALL)
    FULL JOIN (SELECT cited_uid AS uid, count(*) AS n_in FROM links GROUP BY ALL) USING (uid)),
citation_counts AS (
    SELECT cited_uid AS uid, count(*) AS n_citations FROM proper_links GROUP BY ALL),
record_rows AS (
    SELECT 'a' AS source_db, * FROM papers_a
    UNION ALL BY NAME SELECT 'b' AS source_db, * FROM papers_b),
records AS (FROM record_rows WHERE uid NOT IN ('', 'NULL')),
papers AS (
    SELECT uid,
           min(title) FILTER (title NOT IN ('', 'NULL')) AS title,
           min(abstract) FILTER (abstract NOT IN ('', 'NULL')) AS abstract,
           year(min({date_sql("pub_date")}))::INT AS pub_year,
           min(nullif(nullif(upper(trim(title_source, ' ')), ''), 'NULL')) AS journal,
           coalesce(bool_or(doc_type = 'Review'), false) AS is_review
    FROM records GROUP BY uid),
subjects AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY uid) AS fraction
    FROM (SELECT DISTINCT uid, trim(unnest(string_split(subject_extended, ';')), ' ') AS subject
          FROM records)
    WHERE subject NOT IN ('', 'NULL')),
nodes AS (
    SELECT node_name AS uid, min(cl_top) AS cl_top,
           min(cl) FILTER (regexp_full_match(cl, '[0-9]+(:[0-9]+)*')) AS cl,
           max(flow) FILTER (isfinite(flow)) AS flow,
           count(nullif(cl, '')) > 0 AS has_cl
    FROM paper_clusters WHERE node_name NOT IN ('', 'NULL') GROUP BY node_name),
members AS (SELECT uid, cl_top FROM nodes WHERE cl_top IS NOT NULL),
paths AS (SELECT uid, cl, string_split(cl, ':') AS parts, flow FROM nodes WHERE cl IS NOT NULL)
"""
