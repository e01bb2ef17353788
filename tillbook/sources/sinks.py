"""Writing results: tables, printable CSV statements and JSON documents.

Writers never overwrite their own input: callers pass a fresh location (see
``tillbook.session.new_run_dir``).  Part files are written by the tasks in
parallel; only results known to be one row are written as a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


#: Timestamps in CSV and JSON keep microseconds and the offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_dated_table(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 5_000_000) -> str:
    """Write a fact table (movements, takings, expenses) partitioned by its business ``date``.

    Period jobs filter ``date`` with literal ranges, so on this layout Spark
    prunes whole date folders before reading any file.  Rows are brought
    together by date first, so a date is a few files of about ``rows_per_file``
    rows, not one from every task; a date with more rows is spread over several
    tasks.
    """
    per_day = df.groupBy(F.col("date").alias("_day")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    # One row per date: small however many rows the table has.
    placed = df.join(F.broadcast(per_day), F.col("date").eqNullSafe(F.col("_day")))
    part = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_files"))
    arranged = placed.withColumn("_part", part).repartition("date", "_part").sortWithinPartitions("date")
    arranged.select(df.columns).write.mode(mode).partitionBy("date").parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", null_value: str = "") -> str:
    """Write ``df`` as UTF-8 CSV with a header row, one part file per task.

    Text is kept exactly: the CSV writer's default trimming of leading and
    trailing white space is turned off.  NULL is written as ``null_value``;
    pass a marker such as ``\\N`` when empty strings must read back as empty.
    """
    (df.write.mode(mode).option("header", "true").option("encoding", "UTF-8")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("escape", '"').option("nullValue", null_value).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
       .csv(path))
    return path


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> str:
    """Write ``df`` as JSON lines; ``single_file`` for results of one row."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("ignoreNullFields", "false").option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .json(path))
    return path
