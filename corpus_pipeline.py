"""Pipeline that converts crawled documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` columns and drop any others. Every stage accepts empty
input. To run the whole pipeline: ``spark-submit corpus_pipeline.py FOLDER OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm.documents import checkpoint_rows, remove_white_space
from citeloom.llm.exact_dedup import exact_duplicates
from citeloom.llm.language import identify_languages, train_language_model
from citeloom.llm.mixing import mix_sources, explode_copies
from citeloom.llm.near_dedup import near_duplicates
from citeloom.llm.packing import pack_pieces
from citeloom.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    cycling_weights,
    word_tokenizer,
)
from citeloom.llm.tokens import tokenize_into_pieces
from citeloom.plans.scratch import temporary_tables
from citeloom.session import build_session
from citeloom.sources.corpus import Corpus
from citeloom.sources.files import published

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language identification score exceeds ``MIN_LANGUAGE_SCORE``.

    The model is trained on rows with a ``lang`` label but predicts from the text alone. Documents
    whose text is null or has no letters are dropped. If no row has a ``lang``, all are dropped.
    """
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.filter(F.col("score") > MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest row, or the first on a tie."""
    return (
        exact_duplicates(docs, remove_white_space())
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates, and all rows without words."""
    return near_duplicates(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document up to three times with the same id.

    Null is treated as a separate source. Documents without words are dropped.
    """
    return explode_copies(mix_sources(docs, cycling_weights(docs))).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each piece a position in a sequence."""
    pieces = tokenize_into_pieces(
        docs, word_tokenizer(), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``, storing each result in the checkpoint folder."""
    docs = Corpus(spark, sf_dir).table("documents")
    checkpoint = None
    for _, stage in STAGES:
        with temporary_tables():
            if checkpoint:
                checkpoint.temporary()
            checkpoint = checkpoint_rows(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where to write the packed pieces")
    args, spark = parser.parse_args(), build_session()
    with published(spark, args.output) as staging_path:
        run(spark, args.folder).write.parquet(staging_path)


if __name__ == "__main__":
    main()
