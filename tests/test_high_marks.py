"""Highest ids are read once from each file."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillbook.sources.high_marks import highest_ids


def test_a_later_run_reads_new_files_only(spark, tmp_path):
    table, added, marks = (str(tmp_path / name) for name in ("a table", "added", "marks"))

    def highest():
        return highest_ids(spark, [table, added], marks).agg(F.max("id")).first()[0]

    assert highest() is None
    spark.range(1, 101).repartition(3).write.parquet(table)
    assert highest() == 100
    # Made up for the test: old files are spoilt, but keep size and time, so only a run that reads them would notice.
    for file in (tmp_path / "a table").glob("part-*"):
        times = file.stat()
        file.write_bytes(b"x" * times.st_size)
        os.utime(file, ns=(times.st_atime_ns, times.st_mtime_ns))
    assert highest() == 100
    spark.range(200, 301).write.parquet(added)
    assert highest() == 300


def test_a_rewritten_file_is_read_again(spark, tmp_path):
    table, marks = str(tmp_path / "table"), str(tmp_path / "marks")
    for last in (50, 20, 70):
        spark.range(last + 1).coalesce(1).write.mode("overwrite").parquet(table)
        assert [r["id"] for r in highest_ids(spark, [table], marks).collect()] == [last]


def test_an_empty_table_has_no_highest_id(spark, tmp_path):
    table = str(tmp_path / "table")
    spark.range(0).write.parquet(table)
    assert highest_ids(spark, [table], str(tmp_path / "marks")).agg(F.max("id")).first()[0] is None
