"""Python workers that can import this package."""

from __future__ import annotations

import shutil
from functools import lru_cache
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark import SparkContext
from pyspark.sql import DataFrame


@lru_cache(maxsize=1)
def send_package(context: SparkContext) -> TemporaryDirectory:
    """Send the package's source to the workers of an application, once.

    Workers may run on machines, or in folders, where it is not installed. Spark
    serves the archive until the application ends, so its folder is kept until then.
    """
    package = Path(__file__).resolve().parents[1]
    folder = TemporaryDirectory(prefix=f"{package.name}-")
    context.addPyFile(shutil.make_archive(f"{folder.name}/{package.name}", "zip", package.parent, package.name))
    return folder


def python_ready(docs: DataFrame) -> DataFrame:
    """``docs``, once its session's workers can run this package's functions."""
    send_package(docs.sparkSession.sparkContext)
    return docs
