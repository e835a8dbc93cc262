"""Distribute the library to the executors so that its Python helpers can run there."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from feedmend.storage.files import TempFolder

_shipped_to = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable by Python workers, even if it is not installed on their nodes."""
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it was loaded from an archive that ``--py-files`` already distributed.
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        folder = TempFolder.shared(spark, "code")
        folder.publish(f"{folder.name}.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri()}/{folder.name}.zip")
        _shipped_to.add(spark.sparkContext)
