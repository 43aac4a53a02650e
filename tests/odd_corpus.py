"""A small corpus with planted communities, heavy skew and a wide range of edge-case rows.

All ids, titles, DOIs and malformed lines are synthetic test data.
"""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from citeloom.sources.schemas import PAPER_FIELDS

N_PAPERS = 1600
N_FIELDS = 6
N_GROUPS = 48
DIMENSIONS = 8
HUB_UID = "P0000"

# Source a has the papers before the end of this range, and source b those from its start onward.
_SOURCE_OVERLAP_RANGE = (1050, 1150)
_MONDAY = datetime(2019, 1, 7, tzinfo=UTC)

_CITATIONS_SCHEMA = dict.fromkeys(["uid", "cited_uid"], pa.string())
_PAPERS_A_SCHEMA = dict.fromkeys(
    ["uid", *PAPER_FIELDS, "doc_type", "authors", "abstract"], pa.string()
)
_PAPERS_B_SCHEMA = {
    "loaded_at": pa.timestamp("us", "UTC"),
    "page_count": pa.string(),
    **_PAPERS_A_SCHEMA,
}
_CLUSTERS_SCHEMA = {
    "node_id": pa.int64(),
    "node_name": pa.string(),
    "cl": pa.string(),
    "cl_top": pa.int64(),
    "flow": pa.float32(),
}
_LINES_SCHEMA = {
    "file_name": pa.string(),
    "file_kind": pa.string(),
    "line_no": pa.int64(),
    "line_text": pa.string(),
}
_WORD_VECTORS_SCHEMA = {"token": pa.string(), "vec": pa.list_(pa.float32())}

_MISSING_VALUES = (None, "", "NULL")

_EDGE_CASE_CITATIONS = [
    *[
        (uid, cited)
        for uid in (*_MISSING_VALUES, "P0007")
        for cited in (*_MISSING_VALUES, "null", "P0001")
    ],
    (None, "cited by null"),
    (None, "cited by two missing ids"),
    ("NULL", "cited by two missing ids"),
    ("cites only NULL", "NULL"),
    ("P0007", "cites only NULL"),
    ("loses its link", "placeholder"),
    ("only itself", "only itself"),
    ("P0009", "P0009"),
    ("p0010", " P0011"),
    ('say "x"', "back\\t"),
    ("back\\t", 'say "x"'),
    ("Ａ", "\U0001d400"),
    ("\U0001d400", "Ａ"),
    ("P0048", "P1584"),
    *[(f"chain {n}", f"chain {n + 1}") for n in range(6)],
    *[(f"ring {n}", f"ring {(n + 1) % 5}") for n in range(5)],
]

_EDGE_CASE_RECORDS = [
    *[{"uid": uid, "title": "no id", "doi": "10.0/filler"} for uid in _MISSING_VALUES],
    {"uid": "bare"},
    {"uid": "all NULL", **dict.fromkeys(PAPER_FIELDS, "NULL")},
    {
        "uid": "blank",
        "title": "  ",
        "title_source": " null ",
        "doi": " NULL ",
        "abstract": " ",
    },
    {
        "uid": "unknown words",
        "title": "zzz\N{NO-BREAK SPACE}e\N{COMBINING ACUTE ACCENT} 中文",
    },
    {"uid": "no subject", "subject_extended": "; NULL ;"},
    {"uid": "P0001", "title": '"Open quote \\t \\n \\', "pub_date": "2011-02-30"},
    {
        "uid": "P0002",
        "title": "F2W1, f2w1 f2w1!",
        "pub_date": "1970-05",
        "doi": "10.0/FILLER ",
    },
    {
        "uid": "P0003",
        "pub_date": "1971-01-02 03:04:05",
        "subject_extended": "S3; S1;S3;",
    },
    {"uid": "P0004", "pub_date": "0000-00-00", "title_source": " journal 4"},
    {"uid": "P0005", "pub_date": "SPR 2011", "abstract": "f5w1 f5w2. " * 3000},
    {"uid": "p0010", "pub_date": "1999"},
    {"uid": "review of nothing", "doc_type": "Review"},
    {
        "uid": HUB_UID,
        "authors": ";".join(
            ["NULL", " ", *[f"Author {n % 2500}" for n in range(3000)]]
        ),
    },
    *[{"uid": f"P002{n}", "doi": f"10.1/same{n}", "title": "Same"} for n in range(4)],
    *[
        {"uid": f"P002{n + 1}", "doi": f"10.1/SAME{n} ", "title": "same "}
        for n in range(4)
    ],
]

_EDGE_CASE_CLUSTER_ROWS = [
    *[(1, name, "1:1", 1, 0.1) for name in _MISSING_VALUES],
    (None, "P0001", "9:1", 9, float("nan")),
    (2, "P0002", "1:", 1, float("inf")),
    (3, "P0003", "1:?", None, -1.0),
    (4, "P0004", "NULL", 2, None),
    (5, "P0009", "", 2, 2.0),
    (6, "P0014", None, None, 0.5),
    (7, "no record", "01:23:4:5", 1, 0.0),
    (7, "no record", "01:23:4:5", 1, 0.0),
    (8, "bare", "77", 77, 0.25),
]

_PAPER_HEADER = "\t".join(["UID", *PAPER_FIELDS])
_CLUSTER_HEADER = "node_id\tnode_name\tcl\tcl_top\tflow"

DUMP_FILES = {
    "citations": {
        "plain": [
            "UID\tcited_UID",
            "a\tb",
            "",
            "a",
            "a\tb\tc",
            "\t",
            "UID\tcited_UID",
            '"a\tNULL',
        ],
        "swapped": ["cited_UID\tx\tUID\tUID\r", "b\t1\ta\tz\r", "\r", "b\t1\ta\tz\r\r"],
        "lacking": ["UID\tcited_uid", "a\tb"],
    },
    "papers": {
        "plain": [
            _PAPER_HEADER,
            'a\t"T\\t\t2001-02\t\tJ\tS\ts',
            "b\tT\t2001-02-30",
            _PAPER_HEADER,
        ],
        "lacking": ["UID\ttitle", "a\tT"],
    },
    "clusters": {
        "plain": [
            _CLUSTER_HEADER,
            "+1\ta\t1:2\t-1\t.5e-3\tsurplus",
            " 2\tNULL\t\t1.0\tNaN",
            "9223372036854775808\tc\t1\t007\t1f",
            "4",
            _CLUSTER_HEADER,
        ],
        "reordered": ["node_name\tnode_id\tcl\tcl_top\tflow", "a\t1\t1\t1\t0.1"],
    },
    "network": {
        "valid": [
            "*Vertices 2\r",
            '1 "a "b""\r',
            '2 ""\r',
            "*Arcs 2\r",
            "1 2\r",
            "01 2\r",
            "",
        ],
        "flawed": ["*Vertices 3", '1 "a"', '1 "b"', '3 "a"', "*Arcs", "1 2", "3 1"],
        "unreadable": ["*Vertices 1", '1 "a"', "*Arcs", "1  1", "1 1 1"],
        "cut off": ["*Vertices 2", '1 "a"', '2 "b'],
    },
}


def _format_uid(paper_index: int) -> str:
    return f"P{paper_index:04d}"


def _is_review(paper_index: int) -> bool:
    return paper_index > 700 and paper_index % 7 == 0


def _generate_record(paper_index: int, rng: random.Random) -> dict:
    field = paper_index % N_FIELDS
    words = [f"f{field}w{rng.randrange(24)}" for _ in range(5)]
    return {
        "uid": _format_uid(paper_index),
        "title": " ".join(["Review:" if _is_review(paper_index) else "On", *words]),
        "pub_date": f"{1990 + paper_index // 60}-0{1 + paper_index % 9}-15",
        "doi": "10.0/filler" if paper_index % 3 == 0 else f"10.0/{paper_index}",
        "title_source": f"Journal {rng.choice([0, field, field + 6])}",
        "subject_extended": (
            f"S{field}" if paper_index % 5 else f"S{field};S{rng.randrange(N_FIELDS)}"
        ),
        "subject_traditional": f"s{paper_index % N_GROUPS}",
        "doc_type": "Review" if _is_review(paper_index) else "Article",
        "authors": f"Author {paper_index % 96}; Author {paper_index % 3 or 'of a third'};",
        "abstract": " ".join(words * 3) if paper_index % 50 == 0 else None,
        "loaded_at": _MONDAY + timedelta(hours=rng.randrange(-500, 500)),
    }


def _generate_citations(paper_index: int, rng: random.Random) -> list[tuple[str, str]]:
    """Generate a paper's citations: most within its group, some within its field, and one to the hub."""
    cited_uids = [HUB_UID, f"placeholder {paper_index}"]
    for _ in range(20 if _is_review(paper_index) else 4):
        step = rng.choices([N_GROUPS, N_FIELDS, 1], [16, 3, 1])[0]
        cited_uids.append(
            _format_uid(rng.randrange(paper_index % step, paper_index + 1, step))
        )
    return [(_format_uid(paper_index), cited_uid) for cited_uid in cited_uids]


def _generate_cluster_rows() -> list[tuple]:
    rows = []
    for index in range(N_PAPERS):
        top_cluster = (
            100 + index % N_GROUPS
            if index % N_FIELDS == 5
            else max(1, index % N_FIELDS)
        )
        if index % 5 != 4:
            rows.append(
                (
                    index,
                    _format_uid(index),
                    f"{top_cluster}:{1 + index % 4}",
                    top_cluster,
                    index % 9 / 1000,
                )
            )
    return rows + _EDGE_CASE_CLUSTER_ROWS


def _generate_word_vectors(rng: random.Random) -> list[tuple]:
    def sample_near_axis(axis: int) -> list[float]:
        return [rng.gauss(dim == axis, 0.2) for dim in range(DIMENSIONS)]

    words = [
        (f"f{field}w{n}", sample_near_axis(field))
        for field in range(N_FIELDS)
        for n in range(20)
    ]
    return [
        *words,
        ("Review", sample_near_axis(6)),
        ("on", sample_near_axis(7)),
        (":", sample_near_axis(7)),
    ]


def write_corpus(output_dir: Path, *, empty: bool = False) -> str:
    """Write the corpus tables as Parquet files. If ``empty`` is set, only the word vectors have rows."""

    def write_table(name: str, schema: dict, rows: Iterable[tuple | dict]) -> None:
        records = [
            row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows
        ]
        rng.shuffle(records)
        output_records = [] if empty and schema is not _WORD_VECTORS_SCHEMA else records
        pq.write_table(
            pa.Table.from_pylist(output_records, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )

    rng = random.Random(1)
    for source, schema, paper_indices in [
        ("a", _PAPERS_A_SCHEMA, range(_SOURCE_OVERLAP_RANGE[1])),
        ("b", _PAPERS_B_SCHEMA, range(_SOURCE_OVERLAP_RANGE[0], N_PAPERS)),
    ]:
        links = [
            link
            for paper_index in paper_indices
            for link in _generate_citations(paper_index, rng)
        ]
        duplicate_links = [("P0001", HUB_UID)] * (len(links) // 2)
        write_table(
            f"citations_{source}",
            _CITATIONS_SCHEMA,
            links + duplicate_links + _EDGE_CASE_CITATIONS,
        )
        records = [_generate_record(paper_index, rng) for paper_index in paper_indices]
        write_table(
            f"papers_{source}",
            schema,
            [*records, *_EDGE_CASE_RECORDS, {"uid": f"bare {source}"}],
        )
    write_table("paper_clusters", _CLUSTERS_SCHEMA, _generate_cluster_rows())
    write_table("word_vectors", _WORD_VECTORS_SCHEMA, _generate_word_vectors(rng))
    lines = [
        (f"{kind} {name}", kind, line_no, line)
        for kind, files in DUMP_FILES.items()
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    write_table("dump_lines", _LINES_SCHEMA, lines)
    return str(output_dir)
