"""The layers as named, typed tables in Spark's catalog, for users who query them by name.

The tables are external ones in folders of their own. To replace or empty a table, its name is pointed
to a new folder, so no file is ever deleted and readers of the old rows aren't disturbed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold import spec
from skyfold.functions import jsontext as J

#: Where a table keeps the names of its required columns; Parquet tables can't declare them.
REQUIRED = "required_columns"

RAW_COLUMNS = (
    f"filename varchar({spec.RAW_FILENAME_MAX}), src_json variant, created_ts timestamp default current_timestamp()"
)


def columns_of(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class LayerCatalog:
    """Tables under ``root``, which must be a folder that the driver and all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table}-{uuid.uuid4().hex[:12]}".replace("'", "\\'")

    def _properties(self, table: str) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"show tblproperties {table}").collect()}

    def create(self, table: str, columns: str, required: list[str] = []) -> None:
        """Declare ``table`` anew and empty. A managed table of that name is refused: dropping it deletes its files."""
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType == "MANAGED":
                raise ValueError(f"{table} is a managed table; rename it first, since replacing it would delete its rows")
            self.spark.sql(f"drop table {table}")
        self.spark.sql(
            f"create table {table} ({columns}) using parquet location '{self._folder(table)}' "
            f"tblproperties ('{REQUIRED}' = '{','.join(required)}')"
        )

    def create_empty_like(self, table: str, model: str) -> None:
        """Declare ``table`` with the columns of ``model`` and no rows; one that exists keeps its rows."""
        self.spark.sql(f"create table if not exists {table} like {model} using parquet location '{self._folder(table)}'")

    def empty(self, table: str) -> None:
        """Leave ``table`` without rows; its columns stay."""
        self.spark.sql(f"alter table {table} set location '{self._folder(table)}'")

    def append(self, table: str, rows: DataFrame) -> None:
        """Add ``rows``; columns they lack take their defaults. A NULL in a required column fails the whole write."""
        required = [c for c in self._properties(table).get(REQUIRED, "").split(",") if c]
        missing = [c for c in required if c not in rows.columns]
        if missing:
            raise ValueError(f"{table} needs the columns {', '.join(missing)}")
        if required:
            filled = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in required))
            rows = rows.where(F.assert_true(filled, f"{table} takes no NULL in {', '.join(required)}").isNull())
        names = ", ".join(f"`{c}`" for c in rows.columns)
        self.spark.sql(f"insert into {table} ({names}) select {names} from {{rows}}", rows=rows)

    def describe(self, table: str) -> DataFrame:
        """Each column of ``table`` with its type, whether it is required or has a default, and how many rows fill it."""
        rows = self.spark.table(table)
        required = self._properties(table).get(REQUIRED, "").split(",")

        def entry(position: int, field):
            declared = field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", field.dataType.simpleString())
            return F.struct(
                F.lit(table).alias("table_name"),
                F.lit(position).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(declared).alias("data_type"),
                F.lit(field.name in required).alias("required"),
                F.lit("CURRENT_DEFAULT" in field.metadata).alias("has_default"),
                F.col(field.name).alias("filled"),
            )

        counts = rows.agg(*[F.count(f"`{c}`").alias(c) for c in rows.columns])
        return counts.select(F.inline(F.array(*[entry(i, f) for i, f in enumerate(rows.schema.fields, 1)])))


def judge_raw(raw: DataFrame) -> DataFrame:
    """RAW rows with ``refused``: why the RAW table can't take them, or NULL."""
    too_long = F.char_length("filename") > spec.RAW_FILENAME_MAX
    reason = F.when(too_long, f"file name longer than {spec.RAW_FILENAME_MAX} characters").when(
        ~J.is_single_value(F.col("src_json")), "not one JSON value"
    )
    return raw.withColumn("refused", reason)


def publish(catalog: LayerCatalog, raw: DataFrame, flat: DataFrame, history: DataFrame, queue: DataFrame) -> None:
    """Declare the tables raw, flat, history and flat_queue, and fill them.

    RAW rows that its table can't take go to the table raw_refused, with the reason.
    """
    catalog.create("raw", RAW_COLUMNS)
    catalog.create("raw_refused", "filename string, reason string")
    catalog.create("flat", columns_of(spec.FLAT_SCHEMA))
    catalog.create("history", columns_of(spec.HISTORY_SCHEMA), spec.HISTORY_NOT_NULL)
    catalog.create_empty_like("flat_queue", "flat")
    catalog.empty("flat_queue")

    judged = judge_raw(raw.select("filename", "src_json"))
    # The load time fills itself.
    catalog.append("raw", judged.where("refused is null").select("filename", J.parse("src_json").alias("src_json")))
    catalog.append("raw_refused", judged.where("refused is not null").select("filename", F.col("refused").alias("reason")))
    catalog.append("flat", flat.select(*spec.FLAT_COLUMNS))
    catalog.append("history", history.select(*spec.HISTORY_COLUMNS))
    catalog.append("flat_queue", queue.select(*spec.FLAT_COLUMNS))
