"""The library for Python workers that have no installed copy."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame

_SHIPPED: set[str] = set()


def ship_library(df: DataFrame) -> None:
    """Send this package to all Python workers of the session of ``df``, once for each application."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _SHIPPED:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        folder = os.path.realpath(tempfile.mkdtemp(prefix="tallyspark-"))
        context.addPyFile(shutil.make_archive(
            os.path.join(folder, "tallyspark"), "zip", os.path.dirname(package), os.path.basename(package)))
        _SHIPPED.add(context.applicationId)
