"""Distribute this package to the executors so that it need not be installed on them."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from handmill.storage.files import TemporaryFolder, write_bytes
from handmill.storage.scratch import get_checkpoint_root

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python tasks. Repeat calls in an application are no-ops."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive was already distributed through `--py-files`.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{TemporaryFolder(spark, get_checkpoint_root(spark)).path}/{package_dir.name}-modules.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)
