"""New versions of a table that share the files that did not change.

A version is a folder ``<table>.parquet`` with its new Parquet files in ``data`` and, written last, the list
of all files that make it up in ``files``: the new ones and those it takes over from the version before. A
reader that follows the list sees the old table or the new one, never a mix; a folder without a list is an
ordinary Parquet table. Files that a list names must be kept as long as the version is.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partsledger.session import hadoop_path, materialize
from partsledger.sources.sinks import apply_patch


def read_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, be it a version or an ordinary Parquet table."""
    files, listed = hadoop_path(spark, f"{path}/files/_SUCCESS")
    # The list has one name for each file, which any scan of the table needs on the driver too.
    paths = [row.value for row in spark.read.text(f"{path}/files").collect()] if files.exists(listed) else [path]
    return spark.read.schema(schema).parquet(*paths)


def _files(table: DataFrame) -> list[str]:
    return [unquote(file) for file in table.inputFiles()]


def _name(file: str) -> str:
    """A file's address without what differs in writing: escapes, and slashes after the scheme."""
    scheme, _, place = unquote(file).partition(":")
    return f"{scheme}:{place.lstrip('/')}"


def _write(spark: SparkSession, rows: DataFrame | None, kept: Sequence[str], path: str) -> str:
    """A version at ``path`` of the files ``kept`` and new ones with ``rows``."""
    new = []
    if rows is not None:
        rows.write.mode("errorifexists").parquet(f"{path}/data")
        new = _files(spark.read.schema(rows.schema).parquet(f"{path}/data"))
    names = spark.createDataFrame([(file,) for file in sorted([*kept, *new])], "value string")
    names.coalesce(1).write.mode("errorifexists").text(f"{path}/files")
    return path


def append_version(table: DataFrame, rows: DataFrame, path: str) -> str:
    """A version of ``table`` with ``rows`` added; writes only these. ``table`` is one as ``read_version`` gives
    it, without any change."""
    rows = rows.select(*(F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in table.schema))
    return _write(table.sparkSession, rows, _files(table), path)


def patch_version(table: DataFrame, patch: DataFrame, keys: Sequence[str], path: str, order: Sequence[str] = ()) -> str:
    """A version of ``table`` after :func:`partsledger.sources.sinks.apply_patch`, which rewrites only the files
    that hold a patched key. ``table`` is one as ``read_version`` gives it, without any change."""
    patch = materialize(patch, "patch")
    wanted = patch.select(*keys).distinct()
    holding = table.select(*keys, F.col("_metadata.file_path").alias("file")).join(wanted, list(keys), "left_semi")
    changed = {_name(row.file) for row in holding.select("file").distinct().collect()}  # one name for each file
    files = _files(table)
    touched = [file for file in files if _name(file) in changed]
    rows = apply_patch(table.sparkSession.read.schema(table.schema).parquet(*touched), patch, keys, order) if touched else None
    return _write(table.sparkSession, rows, [file for file in files if file not in touched], path)
