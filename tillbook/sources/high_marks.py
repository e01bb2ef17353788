"""The highest id of each file of a table, remembered so that later runs read the ids of new files only."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What tells a file from others and from its own earlier content.
_FILE = ["file_path", "file_modification_time", "file_size"]


def _files(spark: SparkSession, location: str) -> DataFrame | None:
    """Path and identity of each data file, from the listing alone; None if nothing was written there yet."""
    try:
        return spark.read.format("binaryFile").load(location).select("path", *(f"_metadata.{c}" for c in _FILE))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def highest_ids(spark: SparkSession, locations: list[str], marks: str) -> DataFrame:
    """``id``: the highest one of each Parquet file at the locations.

    ``marks`` is the folder where they are remembered.  A file is read if it has no mark, or if it has changed since.
    """
    listed = [files for place in locations if (files := _files(spark, place)) is not None]
    if not listed:
        return spark.createDataFrame([], "id long")
    files = reduce(DataFrame.union, listed)
    known = _known(spark, marks)
    fresh = files if known is None else files.join(known, _FILE, "left_anti")
    # One path for each file added since the last run, as any reader of these files needs.
    paths = [row["path"] for row in fresh.select("path").collect()]
    if paths:
        rows = spark.read.schema("id long").parquet(*paths).select("id", *(f"_metadata.{c}" for c in _FILE))
        rows.groupBy(*_FILE).agg(F.max("id").alias("id")).write.mode("append").parquet(marks)
    return _known(spark, marks).join(files, _FILE, "left_semi").select("id")


def _known(spark: SparkSession, marks: str) -> DataFrame | None:
    try:
        return spark.read.schema("file_path string, file_modification_time timestamp, file_size long, id long").parquet(marks)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
