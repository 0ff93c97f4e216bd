"""Making this package importable in the Python workers of a session that doesn't have it installed."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _ship_once(application: str) -> None:
    folder = tempfile.mkdtemp(prefix="panelspark-package-")  # read again by workers that start later
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    archive = shutil.make_archive(f"{folder}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
    SparkSession.getActiveSession().sparkContext.addPyFile(archive)


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the session's workers, once per application."""
    _ship_once(spark.sparkContext.applicationId)
