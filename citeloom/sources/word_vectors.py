"""Read pretrained word vectors from text files with one token and its vector per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.numeric import finite_or_null
from citeloom.plans.scratch import materialize

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_vector_lines(
    spark: SparkSession, paths: Sequence[str], dim: int
) -> DataFrame:
    """Parse each line of the files into ``(file_name, token, vec, malformed_line)``.

    The last ``dim`` space-separated fields form the vector. Everything before them is the token,
    which may itself contain spaces. A line that has no token or does not end in ``dim`` finite
    numbers is returned in ``malformed_line``, with null ``token`` and ``vec``.
    """
    fields = F.col("fields")
    vector = F.transform(
        F.slice(fields, -dim, dim),
        lambda field: F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast("float")),
    )
    token = F.array_join(
        F.slice(fields, 1, F.greatest(F.size(fields) - dim, F.lit(0))), " "
    )
    is_valid = (F.col("token") != "") & F.forall(
        "vec", lambda x: finite_or_null(x).isNotNull()
    )
    return (
        spark.read.text(list(paths))
        .select("_metadata.file_path", "value", F.split("value", " ").alias("fields"))
        .withColumns({"token": token, "vec": vector})
        .withColumn("is_whole", is_valid)
        .selectExpr(
            "file_path AS file_name",
            "if(is_whole, token, NULL) AS token",
            "if(is_whole, vec, NULL) AS vec",
            "if(is_whole, NULL, value) AS malformed_line",
        )
    )


def deduplicate_by_token(lines: DataFrame) -> DataFrame:
    """Return one ``(token, vec)`` row per token in the parsed lines, keeping the minimum vector."""
    return (
        lines.filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.min("vec").alias("vec"))
    )


def read_word_vectors(
    spark: SparkSession, path: str, dim: int | None = None
) -> DataFrame:
    """Read ``(token, vec)`` from a Parquet table, or from text if ``dim`` is given."""
    if dim is None:
        return spark.read.parquet(path)
    return materialize(deduplicate_by_token(parse_vector_lines(spark, [path], dim)))
