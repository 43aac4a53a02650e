"""Distribute this library to Python workers on clusters where it is not installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from citeloom.plans.scratch import new_scratch_folder
from citeloom.sources.files import qualify_path, write_bytes

_PACKAGE_DIR = Path(__file__).resolve().parent.parent

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source files and send them to the executors, once per application.

    Skipped if the library was imported from an archive, since ``--py-files`` already shipped it.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = qualify_path(spark, f"{new_scratch_folder(spark, 'library').path}.zip")
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _shipped_app_ids.add(context.applicationId)
