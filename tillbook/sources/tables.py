"""Reading the stored tables and the intakes with their declared schemas.

Tables live in a folder as ``<folder>/<name>.<format>`` (a file or a directory
of part files).  Parquet is the default; CSV and JSON read the same declared
schema, and a database table can be read over JDBC and cast to it.  Reading
with a declared schema means no inference pass over the data and a stable
plan: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import SCHEMAS

_EXTENSIONS = {"parquet": "parquet", "csv": "csv", "json": "json", "orc": "orc"}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.{_EXTENSIONS[fmt]}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               path: str | None = None, null_value: str = "") -> DataFrame:
    """Scan one stored table or intake with its declared schema.

    ``path`` overrides the conventional location.  CSV input needs a header
    row; its text is not trimmed, timestamps may carry microseconds, and
    ``null_value`` is the text that stands for NULL (an empty field by default).
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("encoding", "UTF-8")
                        .option("multiLine", "true").option("escape", '"')
                        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
                        .option("nullValue", null_value))
    if fmt in ("csv", "json"):
        reader = reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    return reader.load(path or table_path(folder, name, fmt))


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
              id_range: tuple[int, int] | None = None, connections: int = 1, key: str = "id") -> DataFrame:
    """Read a table from a database and cast it to its declared schema.

    With ``id_range`` (roughly the smallest and largest ``key``), the table is
    read over ``connections`` connections, each one range of the key.
    """
    split = {"column": key, "lowerBound": id_range[0], "upperBound": id_range[1], "numPartitions": connections} if id_range else {}
    raw = spark.read.jdbc(url, name, properties=properties or {}, **split)
    schema = SCHEMAS[name]
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Ledger:
    """The four stored tables of one back office."""

    products: DataFrame
    inventory: DataFrame
    takings: DataFrame
    expenses: DataFrame


def load_ledger(spark: SparkSession, folder: str, fmt: str = "parquet") -> Ledger:
    """Read products, inventory, takings and expenses from ``folder``."""
    return Ledger(*(read_table(spark, folder, name, fmt)
                    for name in ("products", "inventory", "takings", "expenses")))
