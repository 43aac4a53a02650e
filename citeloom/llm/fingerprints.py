"""Bottom-k fingerprints of documents (Broder, 1997), in built-in functions only.

A fingerprint is the sorted array of the ``k`` least hashes of a text's word shingles. The least
``k`` of several fingerprints are the fingerprint of the union, so parts are sketched apart and
merged. A set with fewer than ``k`` shingles is held whole, and what is said of it is exact.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.columns import ColumnOrName
from citeloom.llm.documents import split_words
from citeloom.plans.ranking import top_k_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_SHINGLES_PER_CHUNK = 2048
_MAX_HASH = 2**63 - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(first: ColumnOrName, second: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """The fingerprint of the union of two sets of shingles."""
    return _bottom_k(F.concat(first, second), k)


def fingerprint(
    text: ColumnOrName = "text",
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """The fingerprint of a whole text, which is sketched part by part.

    A text with fewer words than a shingle is a single shingle. One that is null or has no word
    has the empty fingerprint.
    """

    def sketch(word_hashes: Column) -> Column:
        n_shingles = F.greatest(F.size(word_hashes) - shingle_words + 1, F.lit(1))

        def with_part(so_far: Column, first: Column) -> Column:
            starts = F.sequence(
                first, F.least(first + _SHINGLES_PER_CHUNK - 1, n_shingles)
            )
            part = F.transform(
                starts, lambda at: F.xxhash64(F.slice(word_hashes, at, shingle_words))
            )
            return merge(so_far, part, k)

        empty = F.array().cast("array<bigint>")
        parts = F.sequence(F.lit(1), n_shingles, F.lit(_SHINGLES_PER_CHUNK))
        merged = F.aggregate(parts, empty, with_part)
        return F.when(F.size(word_hashes) > 0, merged).otherwise(empty)

    return _let(F.transform(split_words(text), lambda word: F.xxhash64(word)), sketch)


def _sketch_threshold(sketch: ColumnOrName, k: int) -> Column:
    """The hash up to which a fingerprint lists all members of its set."""
    return F.coalesce(F.get(sketch, k - 1), F.lit(_MAX_HASH))


def _n_comparable(sketch: ColumnOrName, other: ColumnOrName, k: int) -> Column:
    """Of how many of its hashes it is known whether the other set has them."""
    return F.size(F.filter(sketch, lambda value: value <= _sketch_threshold(other, k)))


def resemblance(
    first: ColumnOrName, second: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """The estimated share of all their shingles that two texts have in common; 1 if none."""
    shared = F.size(F.array_intersect(first, second))
    either = _n_comparable(first, second, k) + _n_comparable(second, first, k) - shared
    return F.coalesce(F.try_divide(shared, either), F.lit(1.0))


def containment(
    part: ColumnOrName, whole: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has; 1 if it has none.

    It is null if ``whole`` is so much larger that its fingerprint tells nothing about ``part``.
    """
    share = F.try_divide(
        F.size(F.array_intersect(part, whole)), _n_comparable(part, whole, k)
    )
    return F.when(F.size(part) == 0, 1.0).otherwise(share)


def estimate_distinct_shingles(sketch: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """The estimated number of distinct shingles, with a relative error of about 1/sqrt(k)."""
    covered = _sketch_threshold(sketch, k) / 2.0**64 + 0.5
    return F.when(F.size(sketch) < k, F.size(sketch)).otherwise(
        F.try_divide(F.lit(k - 1), covered)
    )


def as_hex(sketch: ColumnOrName) -> Column:
    """A fingerprint as text, with 16 digits for each hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint`` and the estimate ``n_shingles``. Equal texts get equal values."""
    sketched = documents.withColumn(
        "fingerprint", fingerprint("text", k, shingle_words)
    )
    return sketched.withColumn(
        "n_shingles", estimate_distinct_shingles("fingerprint", k)
    )


def merge_fingerprints_by_group(
    parts: DataFrame, by: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """One ``fingerprint`` for each value of ``by``, null included, from those of its rows.

    Each task cuts a group to its least hashes before they meet, so a group can be of any size.
    """
    hashes = parts.select(
        F.col(by).alias("group"), F.explode_outer("fingerprint").alias("hash")
    )
    least = top_k_per_group(hashes.distinct(), "group", [F.asc_nulls_last("hash")], k)
    merged = least.groupBy("group").agg(F.sort_array(F.collect_list("hash")))
    return merged.toDF(by, "fingerprint")
