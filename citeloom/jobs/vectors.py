"""Load word vectors, and compute text embeddings for a stored paper table in batches of files."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.missing import missing_as_null
from citeloom.operators.embedding import WordModel
from citeloom.plans.scratch import materialize, temporary_tables, write_measured
from citeloom.sources.files import (
    TempFolder,
    exists,
    literal_path,
    published,
    require_folder,
    supersede,
)
from citeloom.sources.word_vectors import (
    deduplicate_by_token,
    parse_vector_lines,
    read_word_vectors,
)

VECTOR_TABLE = "vectors"
MALFORMED_LINES = "malformed"


@temporary_tables()
def load_word_vectors(
    spark: SparkSession, inputs: Sequence[str], output: str, width: int
) -> dict[str, int]:
    """Load pretrained vector text files (a token and ``width`` numbers per line) into Parquet.

    ``OUTPUT/vectors`` contains one row per token, and ``OUTPUT/malformed`` the unparseable lines.
    """
    with published(spark, output) as staging_dir:
        lines = materialize(parse_vector_lines(spark, inputs, width))
        malformed = lines.select("file_name", "malformed_line").dropna()
        return {
            "tokens": write_measured(
                deduplicate_by_token(lines), f"{staging_dir}/{VECTOR_TABLE}"
            )["rows"],
            "malformed_lines": write_measured(
                malformed, f"{staging_dir}/{MALFORMED_LINES}"
            )["rows"],
        }


def _partition_path(output: str, piece: int) -> str:
    return f"{output}/piece={piece:05d}"


def _texts(table: DataFrame, files: Mapping[int, str]) -> DataFrame:
    """Read ``(piece, row_no, id, text)`` from the given files of a table of ids and texts."""
    id_column, text_column = table.columns
    df = table.sparkSession.read.schema(table.schema).parquet(
        *map(literal_path, files.values())
    )
    source_path, *piece_paths = (
        F.regexp_replace(uri, r"\A[\w+.-]+:/+", "")
        for uri in (F.col("_metadata.file_path"), *map(F.lit, files.values()))
    )
    return df.select(
        F.map_from_arrays(F.array(*piece_paths), F.lit(list(files)))[source_path].alias(
            "piece"
        ),
        F.col("_metadata.row_index").alias("row_no"),
        id_column,
        missing_as_null(text_column).alias("text"),
    )


def _publish_partitions(vectors: DataFrame, pieces: Sequence[int], output: str) -> None:
    spark = vectors.sparkSession
    staging_dir = TempFolder(spark, output, "_draft")
    try:
        vectors.write.partitionBy("piece").parquet(staging_dir.path)
        for piece in pieces:
            if not exists(spark, staged_path := f"{staging_dir.path}/piece={piece}"):
                vectors.drop("piece").limit(0).write.parquet(staged_path)
            supersede(spark, staged_path, _partition_path(output, piece))
    finally:
        staging_dir.remove()


@temporary_tables()
def embed_pieces(
    spark: SparkSession,
    papers: str,
    word_vectors: str,
    output: str,
    *,
    piece: int | None = None,
    resume: bool = False,
    pieces_per_job: int = 200,
    width: int | None = None,
    id_column: str = "uid",
    text_column: str = "title",
) -> dict[str, int]:
    """Write the mean word vector of each row's text, for one or all pieces of a table.

    A piece is one input Parquet file, numbered from 0 in name order. Piece 7 is published to the
    plain Parquet directory ``OUTPUT/piece=00007`` as soon as its Spark job finishes, so an
    interruption loses only one job's pieces, and ``resume`` computes only the missing ones.
    Rerunning a piece replaces only its partition and moves the old one to ``OUTPUT/_superseded``.

    ``word_vectors`` is a Parquet table, or a pretrained vector text file if ``width`` is given.
    """
    if not exists(spark, papers):
        raise FileNotFoundError(f"no such table: {papers}")
    require_folder(spark, output)
    table = spark.read.parquet(papers).select(id_column, text_column)
    files = dict(enumerate(sorted(table.inputFiles())))
    if piece is not None and piece not in files:
        raise IndexError(f"{papers} has the pieces 0 to {len(files) - 1}, not {piece}")
    pending_pieces = list(files) if piece is None else [piece]
    if resume:
        pending_pieces = [
            index
            for index in pending_pieces
            if not exists(spark, _partition_path(output, index))
        ]
    model = WordModel(read_word_vectors(spark, word_vectors, width))
    for pieces in itertools.batched(pending_pieces, pieces_per_job):
        with temporary_tables():
            texts = _texts(table, {index: files[index] for index in pieces})
            vectors = model.embed(texts, "text", ["piece", "row_no", id_column])
            _publish_partitions(vectors.drop("row_no", "length"), pieces, output)
    return {"pieces": len(pending_pieces)}
