"""Prepare a session for Python work on whole texts."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import driftwatch


def ship_package(spark: SparkSession) -> None:
    """Send the package's modules to all executors, once for each Spark application, so that
    their Python workers need no installed copy."""
    context = spark.sparkContext
    name = f"driftwatch-{context.applicationId}.zip"
    if any(file.endswith(name) for file in context.listFiles):
        return
    top = os.path.dirname(driftwatch.__file__)
    archive = os.path.join(tempfile.mkdtemp(prefix="driftwatch-"), name)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as package:
        for folder, _, files in os.walk(top):
            for file in files:
                if file.endswith(".py"):
                    path = os.path.join(folder, file)
                    package.write(path, os.path.relpath(path, os.path.dirname(top)))
    context.addPyFile(archive)
