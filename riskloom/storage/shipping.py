"""Make the library importable by Python workers on machines where it isn't installed."""

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from riskloom.storage import files
from riskloom.storage.scratch import get_application_folder

_PACKAGE = Path(__file__).parent.parent


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to the executors once per application. No-op if it was already submitted as a zip."""
    if _PACKAGE.is_dir():
        _add_package_zip(spark.sparkContext)


@cache
def _add_package_zip(context: SparkContext) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{get_application_folder(spark)}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes_atomic(spark, path, zip_buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
