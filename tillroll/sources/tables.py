"""Reading and writing stored tables.

Tables are addressed by path; nothing is registered in a catalog.  Parquet is
the default format.  Other formats (for example ``delta``) are passed through to
Spark and work where their connector is installed.

Spark's own overwrite removes the old files before it writes the new ones, so a
write that fails part-way would leave no table.  ``write_table`` writes beside the
table first and then swaps folders: until the new table is complete, readers find
the old one.  The replaced copy stays beside the table, named with ``.replaced-``,
for the storage's retention policy.  Formats with a transaction log do this
themselves and are overwritten in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


#: Formats whose own transaction log keeps the old table until a write is complete.
TRANSACTIONAL = ("delta", "iceberg", "hudi")


class SchemaMismatchError(ValueError):
    """Raised when a write would change the schema of a table that keeps its schema."""


def table_path(root: str, name: str) -> str:
    """Location of the table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current content of the table stored at ``path``."""
    return spark.read.format(fmt).load(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` from a folder holding ``<name>.parquet`` tables."""
    return read_table(spark, table_path(root, name))


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """Schema of the table at ``path``, or None when there is none."""
    try:
        return read_table(spark, path, fmt).schema
    except AnalysisException:
        return None


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    keep_schema: bool = False,
    partition_by: list[str] | None = None,
) -> None:
    """Replace the rows of the table at ``path`` with ``df``.

    With ``keep_schema`` the write is rejected, before anything is touched, when
    a table already stored there has other column names or types.  Without it
    the schema is replaced together with the rows.
    """
    if keep_schema:
        old = stored_schema(df.sparkSession, path, fmt)
        if old is not None and _shape(old) != _shape(df.schema):
            raise SchemaMismatchError(
                f"table at {path} has schema {_shape(old)}, refusing {_shape(df.schema)}"
            )
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt in TRANSACTIONAL:
        writer.option("overwriteSchema", str(not keep_schema).lower()).save(path)
        return
    mark, path = uuid.uuid4().hex[:12], path.rstrip("/")
    draft = f"{path}.draft-{mark}"
    jvm = df.sparkSession.sparkContext._jvm
    table, new, old = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, draft, f"{path}.replaced-{mark}"))
    files = table.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    try:
        writer.save(draft)
    except Exception:
        files.delete(new, True)
        raise
    if files.exists(table) and not files.rename(table, old):
        raise OSError(f"could not move the earlier table at {path} aside")
    if not files.rename(new, table):
        raise OSError(f"could not put the new table in place; it is at {draft}")
