"""Column names and schemas for the corpus tables."""

# Fields selected from a paper record, in addition to its ID.
PAPER_FIELDS = (
    "title",
    "pub_date",
    "doi",
    "title_source",
    "subject_extended",
    "subject_traditional",
)

# Header names in dump files. The corresponding table columns are lowercase.
CITATION_HEADER = ("UID", "cited_UID")
PAPER_HEADER = ("UID", *PAPER_FIELDS)

# Cluster file columns and their types, in file order.
CLUSTER_TYPES = {
    "node_id": "bigint",
    "node_name": "string",
    "cl": "string",
    "cl_top": "bigint",
    "flow": "float",
}
CLUSTER_HEADER = tuple(CLUSTER_TYPES)

CITATION_SCHEMA = "uid string, cited_uid string"
CLUSTER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CLUSTER_TYPES.items()
)
WORD_VECTOR_SCHEMA = "token string, vec array<float>"

# Read schema for paper records. `loaded_at` is null for sources that lack the column.
RECORD_SCHEMA = ", ".join(
    [f"{name} string" for name in ("uid", *PAPER_FIELDS, "doc_type", "abstract")]
    + ["loaded_at timestamp"]
)
