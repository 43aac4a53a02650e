"""Assertions for queries whose expected results cannot be expressed in SQL.

Each check is named after its query and validates the result against the corpus, using a brute-force
reference implementation or held-out accuracy. Checks that compute a quality metric return it.
"""

import bisect
import functools
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pytest import approx

from citeloom.queries.definitions import COMMON_CTES, tokens_sql, vectors_sql
from tests import brute_force
from tests.comparison import run_sql, to_tuples

Rows = list[tuple]

NEW_PAPERS = (
    "SELECT uid FROM records WHERE source_db = 'b' EXCEPT SELECT uid FROM papers_a"
)


def _run_query(folder: str, sql: str) -> Rows:
    return to_tuples(run_sql(folder, f"{COMMON_CTES} {sql}"))


def _group_by_key(pairs: Rows) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _index_by_key(rows: Rows) -> dict:
    index = {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }
    assert len(index) == len(rows)
    return index


def _load_unit_vectors(folder: str) -> dict[str, np.ndarray]:
    title_vectors_sql = vectors_sql("SELECT uid, title AS text FROM papers")
    vectors = _run_query(
        folder, f"SELECT uid, vec FROM ({title_vectors_sql}) WHERE n_known > 0"
    )
    return {
        uid: np.array(vec) / np.linalg.norm(vec) for uid, vec in vectors if any(vec)
    }


def list_source_fields(rows: Rows, folder: str) -> None:
    columns = {
        source: pq.read_schema(f"{folder}/papers_{source}.parquet").names
        for source in "ab"
    }
    assert [
        (source, name, position, in_both)
        for source, name, position, _, in_both, _ in rows
    ] == [
        (source, name, position, name in columns["a"] and name in columns["b"])
        for source in "ab"
        for position, name in enumerate(columns[source], start=1)
    ]
    assert {row[3] for row in rows} == {"string", "timestamp"}


def approx_network_size(rows: Rows, folder: str) -> None:
    sql = """
        SELECT count(*), count(DISTINCT (uid, cited_uid)), count(DISTINCT uid),
               count(DISTINCT cited_uid),
               coalesce(len(list_distinct(list(uid) || list(cited_uid))), 0)
        FROM complete_rows"""
    assert _index_by_key(rows).keys() == {"a", "b", "all"}
    for source, n_rows, *estimates in rows:
        [(expected_n_rows, *exact_counts)] = _run_query(
            folder, f"{sql} WHERE '{source}' IN (source_db, 'all')"
        )
        assert n_rows == expected_n_rows
        assert estimates == approx(exact_counts, rel=0.05, abs=2)


def approx_most_cited(rows: Rows, folder: str) -> None:
    sql = "SELECT cited_uid, count(*) FROM citation_rows WHERE cited_uid IS NOT NULL GROUP BY 1"
    counts = Counter(dict(_run_query(folder, sql)))
    estimates = _index_by_key(rows)
    total = counts.total()
    assert {uid for uid, n in counts.items() if n >= 0.0005 * total} <= estimates.keys()
    for uid, estimate in estimates.items():
        assert counts[uid] >= 0.0003 * total
        assert abs(estimate - counts[uid]) <= 0.0001 * total


def approx_citation_quantiles(rows: Rows, folder: str) -> None:
    sql = """
        SELECT pub_year, coalesce(n_citations, 0) AS n
        FROM papers LEFT JOIN citation_counts USING (uid) ORDER BY n"""
    counts_by_year = _group_by_key(_run_query(folder, sql))
    assert _index_by_key(rows).keys() == counts_by_year.keys()
    for year, n_papers, *quantiles in rows:
        counts = counts_by_year[year]
        assert n_papers == len(counts)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in counts
            assert bisect.bisect_left(counts, value) / n_papers <= probability + 0.005
            assert bisect.bisect_right(counts, value) / n_papers >= probability - 0.005


def approx_journal_reach(rows: Rows, folder: str) -> None:
    sql = """
        SELECT journal, count(DISTINCT p.uid), count(DISTINCT l.uid)
        FROM papers p LEFT JOIN proper_links l ON l.cited_uid = p.uid
        WHERE journal IS NOT NULL GROUP BY journal"""
    assert _index_by_key(rows) == {
        journal: (n_papers, approx(n_citers, rel=0.05, abs=2))
        for journal, n_papers, n_citers in _run_query(folder, sql)
    }


def journal_flow(rows: Rows, folder: str) -> None:
    sql = """
        SELECT s.journal, t.journal
        FROM proper_links l JOIN papers s ON s.uid = l.uid JOIN papers t ON t.uid = l.cited_uid
        WHERE s.journal <> t.journal"""
    links = _run_query(folder, sql)
    paper_counts = Counter(
        journal for [journal] in _run_query(folder, "SELECT journal FROM papers")
    )
    del paper_counts[None]
    ranks = brute_force.compute_pagerank(links, paper_counts)
    in_degree = Counter(cited for _, cited in links)
    assert _index_by_key(rows) == {
        j: (paper_counts[j], in_degree[j], approx(ranks[j], rel=1e-8))
        for j in paper_counts
    }


def node_flow(rows: Rows, folder: str) -> float:
    expected = brute_force.compute_pagerank(_run_query(folder, "FROM pruned_links"))
    actual = _index_by_key(rows)
    assert actual.keys() == expected.keys()
    assert sum(actual.values()) == approx(sum(expected.values()), abs=1e-6)
    max_relative_error = max(
        (abs(actual[uid] / expected[uid] - 1) for uid in expected), default=0
    )
    assert max_relative_error <= 0.01, max_relative_error
    return max_relative_error


def prune_until_stable(rows: Rows, folder: str) -> None:
    expected = brute_force.compute_removal_passes(set(_run_query(folder, "FROM links")))
    assert (
        _index_by_key([((uid, cited), pass_number) for uid, cited, pass_number in rows])
        == expected
    )


def network_components(rows: Rows, folder: str) -> None:
    assert _index_by_key(rows) == brute_force.find_connected_components(
        _run_query(folder, "FROM pruned_links")
    )


def citation_cycles(rows: Rows, folder: str) -> None:
    assert _index_by_key(rows) == brute_force.find_strongly_connected_components(
        _run_query(folder, "FROM proper_links")
    )


def core_numbers(rows: Rows, folder: str) -> None:
    links = _run_query(folder, "FROM proper_links")
    adjacency = brute_force.build_adjacency_sets(links)
    cores = brute_force.compute_core_numbers(links)
    assert _index_by_key(rows) == {
        uid: (len(adjacency[uid]), cores[uid]) for uid in adjacency
    }


def main_path_weights(rows: Rows, folder: str) -> None:
    sql = """
        SELECT l.* FROM links l JOIN papers s ON s.uid = l.uid JOIN papers t ON t.uid = l.cited_uid
        WHERE s.pub_year > t.pub_year"""
    links = _run_query(folder, sql)
    adjacency = {
        "down": _group_by_key(links),
        "up": _group_by_key([link[::-1] for link in links]),
    }

    @functools.cache
    def count_paths(uid: str, direction: str) -> int:
        return (
            sum(
                count_paths(neighbor, direction)
                for neighbor in adjacency[direction][uid]
            )
            or 1
        )

    counts = {
        (uid, cited): count_paths(uid, "up") * count_paths(cited, "down")
        for uid, cited in links
    }
    total_paths = sum(
        count for (uid, _), count in counts.items() if not adjacency["up"][uid]
    )
    actual = _index_by_key(
        [((uid, cited), n_paths, weight) for uid, cited, n_paths, weight in rows]
    )
    assert actual == {
        link: approx((count, count / total_paths)) for link, count in counts.items()
    }


def _compute_top_cluster_modularity(assignments: dict, folder: str) -> float:
    links = _run_query(folder, "FROM pruned_links")
    components = brute_force.find_connected_components(links)
    assert assignments.keys() == components.keys()
    assert len({(assignments[uid], components[uid]) for uid in assignments}) == len(
        set(assignments.values())
    )
    modularity = brute_force.compute_modularity(links, assignments)
    assert modularity >= 0.3, modularity
    return modularity


def flat_clusters(rows: Rows, folder: str) -> float:
    for (min_uid, size), members in _group_by_key(
        [(row[1:], row[0]) for row in rows]
    ).items():
        assert (min_uid, size) == (min(members), len(members))
    return _compute_top_cluster_modularity(_index_by_key(rows), folder)


def _check_splits(assignments: Rows) -> None:
    sizes = Counter(cl_top for cl_top, _ in assignments)
    assert brute_force.is_valid_tree([path for _, path in assignments])
    for cl_top, path in assignments:
        assert (path if sizes[cl_top] < 100 else path.split(":")[0]) == str(cl_top)


def nested_subclusters(rows: Rows, folder: str) -> float | None:
    assert _index_by_key([row[:2] for row in rows]) == dict(
        _run_query(folder, "FROM members")
    )
    _check_splits([row[1:] for row in rows])
    sql = """
        SELECT DISTINCT s.cl_top, least(s.uid, t.uid), greatest(s.uid, t.uid)
        FROM proper_links l JOIN members s ON s.uid = l.uid JOIN members t ON t.uid = l.cited_uid
        WHERE s.cl_top = t.cl_top
          AND s.cl_top IN (SELECT cl_top FROM members GROUP BY 1 HAVING count(*) >= 100)"""
    if not (internal_edges := _run_query(folder, sql)):
        return None
    subclusters = {uid: tuple(path.split(":")[:2]) for uid, _, path in rows}
    cluster_edges = _group_by_key(
        [(row[0], row[1:]) for row in internal_edges]
    ).values()
    mean_modularity = sum(
        len(edges) * brute_force.compute_modularity(edges, subclusters)
        for edges in cluster_edges
    ) / len(internal_edges)
    assert mean_modularity >= 0.25, mean_modularity
    return mean_modularity


def _check_cluster_file(rows: Rows, folder: str) -> None:
    assert sorted(row[0] for row in rows) == list(range(1, len(rows) + 1))
    assert all(
        cl_top > 0 and path.split(":")[0] == str(cl_top)
        for _, _, path, cl_top, _ in rows
    )
    node_flow([(uid, flow) for _, uid, _, _, flow in rows], folder)


def cluster_network_two_step(rows: Rows, folder: str) -> float:
    _check_cluster_file(rows, folder)
    _check_splits([(cl_top, path) for _, _, path, cl_top, _ in rows])
    return _compute_top_cluster_modularity(
        {uid: cl_top for _, uid, _, cl_top, _ in rows}, folder
    )


def _load_cluster_paths(links: Rows, folder: str) -> dict[str, tuple]:
    paths_by_uid = dict(_run_query(folder, "SELECT uid, parts FROM paths"))
    return {uid: tuple(paths_by_uid.get(uid, [uid])) for link in links for uid in link}


def map_equation_hierarchy(rows: Rows, folder: str) -> tuple[float, ...]:
    _check_cluster_file(rows, folder)
    assert brute_force.is_valid_tree([row[2] for row in rows])
    links = _run_query(folder, "FROM pruned_links")
    actual = {uid: tuple(path.split(":")) for _, uid, path, _, _ in rows}
    baseline = _load_cluster_paths(links, folder)
    code_lengths = [
        brute_force.compute_code_length(links, p)
        for p in (actual, baseline, dict.fromkeys(actual, ()))
    ]
    assert code_lengths[0] < min(code_lengths[1:]), code_lengths
    return tuple(code_lengths)


def similar_titles(rows: Rows, folder: str) -> float:
    unit_vectors = _load_unit_vectors(folder)
    matrix = np.array(list(unit_vectors.values()), np.float32)
    hits = 0
    for uid, neighbors in _group_by_key(
        [(row[0], row[1:]) for row in sorted(rows)]
    ).items():
        ranks, neighbor_ids, cosines = zip(*neighbors)
        assert ranks == (1, 2, 3, 4, 5)[: len(neighbors)]
        assert len({uid, *neighbor_ids}) == len(neighbors) + 1
        assert list(cosines) == sorted(cosines, reverse=True)
        exact_cosines = (
            np.array([unit_vectors[neighbor_id] for neighbor_id in neighbor_ids])
            @ unit_vectors[uid]
        )
        assert np.allclose(cosines, exact_cosines, rtol=0, atol=1e-4)
        fifth_best = np.partition(matrix @ unit_vectors[uid].astype(np.float32), -6)[-6]
        hits += sum(exact_cosines >= fifth_best - 0.02)
    assert hits >= 4 * len(unit_vectors), hits / len(unit_vectors)
    return hits / len(unit_vectors)


def learn_title_topics(rows: Rows, folder: str) -> tuple[float, float]:
    unit_vectors = _load_unit_vectors(folder)
    topics = _index_by_key(rows)
    assert topics.keys() == unit_vectors.keys()
    assert set(topics.values()) <= set(range(25))
    points = np.array([unit_vectors[uid] for uid in topics])
    topic_ids, labels = np.unique(list(topics.values()), return_inverse=True)
    centroids = [
        points[labels == label].mean(axis=0) for label in range(len(topic_ids))
    ]
    distances = np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
    nearest_centroid_rate = np.mean(distances.argmin(axis=1) == labels)
    inertia_ratio = (
        distances[np.arange(len(labels)), labels].sum()
        / ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert nearest_centroid_rate >= 0.9 and inertia_ratio <= 0.7, (
        nearest_centroid_rate,
        inertia_ratio,
    )
    return nearest_centroid_rate, inertia_ratio


def learn_subjects_from_titles(rows: Rows, folder: str) -> float:
    assert _index_by_key(rows).keys() == {
        uid for [uid] in _run_query(folder, NEW_PAPERS)
    }
    assert all(subject and 0 <= confidence <= 1 for _, subject, confidence in rows)
    subjects = _group_by_key(_run_query(folder, "SELECT uid, subject FROM subjects"))
    accuracy = np.mean(
        [subject in subjects[uid] for uid, subject, _ in rows if uid in subjects]
    )
    [[n_training]] = _run_query(folder, "SELECT count(DISTINCT uid) FROM papers_a")
    assert accuracy >= 0.6 or n_training < 1000, accuracy
    return accuracy


def learn_review_papers(rows: Rows, folder: str) -> float | None:
    scores = _index_by_key(rows)
    assert scores.keys() == {uid for [uid] in _run_query(folder, NEW_PAPERS)}
    assert all(0 <= score <= 1 for score in scores.values())
    is_review = dict(_run_query(folder, "SELECT uid, is_review FROM papers"))
    scores_by_label = _group_by_key(
        [(is_review[uid], score) for uid, score in scores.items()]
    )
    positives = scores_by_label[True]
    negatives = np.sort(scores_by_label[False])
    if min(len(positives), len(negatives)) < 30:
        return None
    doubled_ranks = np.searchsorted(negatives, positives) + np.searchsorted(
        negatives, positives, "right"
    )
    roc_auc = doubled_ranks.mean() / 2 / len(negatives)
    assert roc_auc >= 0.8, roc_auc
    return roc_auc


def learn_review_references(rows: Rows, folder: str) -> float | None:
    sql = f"""
        SELECT uid, list(cited_uid ORDER BY cited_uid) FROM proper_links JOIN papers USING (uid)
        WHERE is_review AND uid IN ({NEW_PAPERS}) GROUP BY uid HAVING count(*) >= 10"""
    bibliographies = dict(_run_query(folder, sql))
    recommendations = _group_by_key([(row[0], row[1:]) for row in sorted(rows)])
    assert recommendations.keys() == bibliographies.keys()
    hits = []
    for review, cited in bibliographies.items():
        ranks, works, scores = zip(*recommendations[review])
        held_out = set(cited[4::5])
        assert ranks == tuple(range(1, 21))[: len(set(works))]
        assert not set(works) & ({review, *cited} - held_out)
        assert all(map(math.isfinite, scores))
        sort_keys = [(-score, work) for work, score in zip(works, scores)]
        assert sort_keys == sorted(sort_keys)
        hits += [work in works for work in held_out]
    if len(hits) < 100:
        return None
    assert np.mean(hits) >= 0.2, np.mean(hits)
    return np.mean(hits)


def learn_word_vectors(rows: Rows, folder: str) -> tuple[float, float]:
    """Check that nearest-neighbor words tend to share a subject, a label not used in training."""
    vectors = _index_by_key(rows)
    assert vectors.keys() - {
        token for [token] in _run_query(folder, "SELECT token FROM word_vectors")
    }
    sql = f"""
        SELECT token, mode(subject ORDER BY subject)
        FROM (SELECT subject, unnest({tokens_sql("title")}) AS token
              FROM papers JOIN subjects USING (uid))
        GROUP BY token HAVING count(*) >= 3"""
    tokens, subjects = zip(
        *[row for row in _run_query(folder, sql) if row[0] in vectors]
    )
    matrix = np.array([vectors[token] for token in tokens], np.float32)
    assert np.allclose(np.linalg.norm(matrix, axis=1), 1, atol=1e-4)
    nearest = [np.argpartition(matrix @ vector, -2)[-2] for vector in matrix]
    agreement = np.mean(np.array(subjects) == np.array(subjects)[nearest])
    chance_agreement = sum((n / len(subjects)) ** 2 for n in Counter(subjects).values())
    assert agreement >= 2 * chance_agreement, (agreement, chance_agreement)
    return agreement, chance_agreement


def hierarchy_code_length(rows: Rows, folder: str) -> None:
    links = _run_query(folder, "FROM pruned_links")
    paths = _load_cluster_paths(links, folder)
    flat_length, nested_length = (
        brute_force.compute_code_length(links, p)
        for p in (dict.fromkeys(paths, ()), paths)
    )
    assert rows == [
        approx((flat_length, nested_length, 1 - nested_length / flat_length), abs=1e-3)
    ]


def clustering_agreement(rows: Rows, folder: str) -> tuple[float, float]:
    sql = """
        SELECT count(*), count(DISTINCT cl_top) FROM members
        WHERE uid IN (SELECT unnest([uid, cited_uid]) FROM pruned_links)"""
    [(n_nodes, _, n_reference_clusters, mutual_information, rand_index)] = rows
    assert [(n_nodes, n_reference_clusters)] == _run_query(folder, sql)
    assert 0.3 < mutual_information <= 1 and 0 < rand_index <= 1
    return mutual_information, rand_index
