"""Reading the feed's tables and writing layer tables.

Every table is plain Parquet. Reads declare nothing but the path, so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import spec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the feed's tables (``places``, ``raw_forecasts``, ...) under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; missing columns become NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        col = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty_table(spark: SparkSession, schema) -> DataFrame:
    """No rows, in ``schema``'s columns.

    ``createDataFrame([], schema)`` would start Python workers on every executor, which then stay
    in memory, and its size is unknown to the planner.
    """
    return conform_to(spark.range(0).select(), schema)


def as_flat(df: DataFrame) -> DataFrame:
    return conform_to(df, spec.FLAT_SCHEMA)


def as_history(df: DataFrame) -> DataFrame:
    return conform_to(df, spec.HISTORY_SCHEMA)