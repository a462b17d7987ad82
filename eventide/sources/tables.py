"""Table input and output: Parquet and CSV tables, session names, catalog tables and views."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schemas of the event tables, so file streams never infer one.
SCHEMAS = {
    "car_readings": "reading_id bigint, car_id int, speed int, distance double, ts_ms bigint, gateway string",
    "car_positions": "point_id bigint, car_id int, ts_ms bigint, lon float, lat float",
    "trips": "trip_id bigint, car_id int, pickup_ts timestamp, lon1 float, lat1 float, lon2 float, lat2 float",
    "regular_orders": "order_id bigint, product_name string, price int, customer_name string, order_ts timestamp",
    "vip_orders": "order_id bigint, product_name string, price int, customer_name string, order_ts timestamp",
    "text_lines": "line_id bigint, doc_name string, line_no int, line string",
    "word_rows": "row_no bigint, word string",
    "sink_outbox": "record_id bigint, created_ts timestamp, value string",
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the folder ``root`` (one ``<name>.parquet`` per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``root``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def from_rows(spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str,
              seq: str = "seq") -> DataFrame:
    """A bounded source that keeps the given order in an added zero-based ``seq`` column."""
    df = spark.createDataFrame([tuple(r) + (i,) for i, r in enumerate(rows)],
                               _with_seq(spark, schema, seq))
    return df


def _with_seq(spark: SparkSession, schema: StructType | str, seq: str) -> str:
    text = schema.simpleString()[len("struct<"):-1].replace(":", " ") if isinstance(schema, StructType) else schema
    return f"{text}, {seq} bigint"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless CSV with a declared schema; a malformed row fails the read instead of vanishing."""
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)


def write_csv_column(df: DataFrame, col: str, path: str) -> None:
    """Writes one column as a headerless CSV folder, one value per line, values kept exactly.

    Leading and trailing spaces are kept (the writer quotes such values). Null is written as a
    quoted empty value rather than a blank line, because the reader skips blank lines; the reader
    turns a quoted empty value into null, so null and the empty string both read back as null.
    """
    (df.select(col).write.mode("overwrite").option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", '""').csv(path))


def register_table(df: DataFrame, name: str) -> DataFrame:
    """Names ``df`` for this session (a temporary view) and returns the table read by that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def declare_table(spark: SparkSession, name: str, schema: str, fmt: str, location: str,
                  options: Mapping[str, str] | None = None) -> None:
    """Declares a typed table of format ``fmt`` stored at ``location`` .

    Fails if the name is taken: a table that someone else made is never dropped.
    """
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {name} ({schema}) USING {fmt}{opts} LOCATION '{location}'")


def own_database(spark: SparkSession, folder: str) -> str:
    """A new database stored in ``folder``, so that a job's tables never meet others of the same name."""
    name = f"eventide_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}/{name}'")
    return name


def insert_csv(df: DataFrame, name: str, location: str, schema: str) -> DataFrame:
    """Declares a CSV table ``name`` with ``schema`` at ``location``, appends ``df`` and reads it back."""
    spark = df.sparkSession
    declare_table(spark, name, schema, "csv", location)
    df.write.insertInto(name)
    return spark.table(name)


def save_table(df: DataFrame, name: str, location: str | None = None, fmt: str = "parquet",
               database_location: str | None = None) -> DataFrame:
    """Saves a permanent catalog table (``catalog.db.table`` names allowed) and reads it back.

    With ``location`` the table's files live there; otherwise in the session's warehouse. A missing
    database is created, at ``database_location`` when given.
    """
    parts = name.split(".")
    spark = df.sparkSession
    if len(parts) >= 2:
        db = ".".join(parts[:-1])
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    writer = df.write.mode("overwrite").format(fmt)
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """A permanent view over permanent tables; it lives in the catalog, not in the session."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def read_table(spark: SparkSession, fmt: str, path: str | None = None, schema: StructType | str | None = None,
               **options: str) -> DataFrame:
    """Connector-described input: any installed format with its options (Parquet, CSV, JDBC, ...)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def write_table(df: DataFrame, fmt: str, path: str | None = None, mode: str = "overwrite",
                partition_by: Sequence[str] = (), **options: str) -> None:
    """Connector-described output: any installed format with its options and partition columns."""
    writer = df.write.format(fmt).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer.save(path)
    else:
        writer.save()


def insert_many(spark: SparkSession, source: str, inserts: Sequence[tuple[str, str]]) -> None:
    """Several inserts from one source in one statement: ``FROM source INSERT INTO t SELECT ...``.

    ``inserts`` holds ``(target, select_clause)`` pairs such as ``("t", "SELECT a, b WHERE c")``.
    Cache the source view first so the statement reads its input once.
    """
    body = " ".join(f"INSERT INTO {target} {select}" for target, select in inserts)
    spark.sql(f"FROM {source} {body}")


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """SQL over the given tables or streams, each registered under its keyword name first."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back, so that later steps don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utc_day_of_ms(ts_ms: str) -> "F.Column":
    """The UTC date of an epoch-millisecond column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts_ms) / F.lit(86_400_000)).cast("int"))


def utc_day_of_ts(ts: str) -> "F.Column":
    """The UTC date of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))
