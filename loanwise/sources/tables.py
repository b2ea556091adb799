"""Checked reads of the source tables.

Each table is read with its declared schema after the stored schema has been
compared with it, so a missing or mistyped column is reported before any job
starts rather than surfacing as a NULL column or a cast error mid-job.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanwise.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """Raised when stored tables do not carry the declared columns and types."""


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``; one Parquet file or folder per table."""
    return os.path.join(location, f"{name}.parquet")


def _problems(name: str, stored: T.StructType, declared: T.StructType) -> list[str]:
    have = {f.name: f.dataType for f in stored.fields}
    out = []
    for field in declared.fields:
        if field.name not in have:
            out.append(f"{name}.{field.name}: missing (want {field.dataType.simpleString()})")
        elif have[field.name] != field.dataType:
            out.append(
                f"{name}.{field.name}: stored {have[field.name].simpleString()}, "
                f"want {field.dataType.simpleString()}"
            )
    return out


def _checked(spark: SparkSession, location: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read each table once, compare stored and declared schemas, raise listing every problem.

    Only Parquet footers are read to learn the stored schema (schema
    inference reads metadata, not data), so this is cheap even for very
    large tables.  The returned frames hold the declared columns only.
    """
    problems: list[str] = []
    frames: dict[str, DataFrame] = {}
    for name in names:
        stored = spark.read.parquet(table_path(location, name))
        problems.extend(_problems(name, stored.schema, SOURCE_SCHEMAS[name]))
        frames[name] = stored.select(*[F.col(f.name) for f in SOURCE_SCHEMAS[name].fields])
    if problems:
        raise SchemaMismatch("source tables do not match their declared schemas:\n  " + "\n  ".join(problems))
    return frames


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (extra stored columns are not read)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(location, name))


def read_tables(
    spark: SparkSession, location: str, names: Iterable[str] = SOURCE_TABLES, check: bool = True
) -> dict[str, DataFrame]:
    """Check, then lazily read, the named source tables; returns ``{name: DataFrame}``."""
    names = list(names)
    if check:
        return _checked(spark, location, names)
    return {name: read_table(spark, location, name) for name in names}


def load_sources(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows read per table and the width of its declared schema.

    One global count per table; the counts are unioned into one small result
    (one row per table), so no table is ever collected.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(SOURCE_SCHEMAS[name].fields)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out if parts else spark.createDataFrame([], "table_name string, row_count bigint, column_count int")


def stream_source_path(path: str) -> str:
    """A path a file stream source can watch.

    Tables are normally folders, which a stream watches for new files.  A
    table stored as one local file is watched through a glob that matches
    only that file, since the source needs a folder to list.
    """
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def stream_table(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files, with its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(table_path(location, name)))
