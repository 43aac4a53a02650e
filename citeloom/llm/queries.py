"""Queries that run the operators with production settings, as functions of ``(spark, folder)``.

The folder contains ``documents.parquet`` and ``pages.parquet``. The queries cover every row and
return counts and digests instead of full text, so runs are cheap to compare. Where a query can be
expressed in SQL, the equivalent statement is defined next to it.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citeloom.llm.documents import utf8_bytes, remove_white_space
from citeloom.llm.exact_dedup import exact_duplicates
from citeloom.llm.language import identify_languages, train_language_model
from citeloom.llm.mixing import mix_sources
from citeloom.llm.near_dedup import near_duplicates
from citeloom.llm.packing import pack_pieces
from citeloom.llm.pii.detection import find_personal_data, train_tagger
from citeloom.llm.pii.examples import bootstrap_examples
from citeloom.llm.pii.patterns import PATTERN_KINDS
from citeloom.llm.substring_dedup import remove_seen_passages
from citeloom.llm.suffix_dedup import remove_repeated_bytes
from citeloom.llm.tokens import tokenize_into_pieces
from citeloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from citeloom.plans.ranking import with_row_number
from citeloom.sources.corpus import Corpus

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Corpus(spark, folder).table("documents")


def _total_length(spans_column: str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans_column, zero, lambda total, span: total + span["end"] - span["start"]
    )


def word_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the training sequence tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))


def cycling_weights(documents: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = documents.select("source").distinct()
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "place", start=0)
    return numbered.select("source", (F.col("place") % 3 + 1).alias("weight"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = _read_documents(spark, folder).withColumn("held_out", is_held_out)
    model = train_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, including repeats."""
    documents = _read_documents(spark, folder)
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed = mix_sources(documents, cycling_weights(documents))
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's connected component at Jaccard similarity 0.75 on 5-word shingles."""
    is_canonical = F.coalesce(F.col("doc_id") == F.col("component_id"), "kept").alias(
        "kept"
    )
    groups = near_duplicates(_read_documents(spark, folder))
    return groups.select("doc_id", "n_shingles", "component_id", is_canonical)


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS (SELECT doc_id, {_LOWER_SQL.format("text")} AS text FROM documents),
split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0
    ]) AS shingles
    FROM split
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for removing repeated 400-byte substrings."""
    return remove_repeated_bytes(_read_documents(spark, folder)).select(
        "doc_id",
        F.octet_length(utf8_bytes()).cast("bigint").alias("n_bytes"),
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    documents = _read_documents(spark, folder)
    pieces = tokenize_into_pieces(
        documents, word_tokenizer(), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    digests = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(digests, SEQUENCE_LENGTH)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL, training the model on the URLs labelled by a rule."""
    pages = Corpus(spark, folder).table("pages")
    model = train_url_model(apply_rules(pages, URL_RULES))
    classified = classify_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    documents = _read_documents(spark, folder).withColumn(
        "text_sha256", F.sha2(remove_white_space(), 256)
    )
    groups = exact_duplicates(documents, remove_white_space())
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM squeezed
"""


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document as comma-separated ``kind:start:end`` spans."""

    def format_spans(spans_column: str) -> Column:
        return F.array_join(
            F.transform(
                spans_column,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda span: span.kind == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    documents = _read_documents(spark, folder)
    return find_personal_data(
        documents, train_tagger(bootstrap_examples(documents))
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def seen_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for removing word 13-grams seen in an earlier document."""
    return remove_seen_passages(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


SEEN_PASSAGE_REMOVAL_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
seen AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
covered AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM seen),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
