"""Reading the text tables and cutting lineage, shared by the text operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.session import shared_folder, stored

__all__ = ["ascii_lower", "read", "shared_folder", "ship_package", "stored", "texts", "whole_text"]


@lru_cache
def ship_package(application_id: str) -> None:
    """Give the application's Python workers this package, wherever they run."""
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def read(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    ship_package(spark.sparkContext.applicationId)
    return spark.read.parquet(f"{lake_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text as it is; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(array: pa.Array, rows: int = 100) -> Iterator[list[str]]:
    """The strings of an Arrow array, a few at a time so that few are held as Python objects."""
    for start in range(0, len(array), rows):
        yield [text or "" for text in array.slice(start, rows).to_pylist()]
