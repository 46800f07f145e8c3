"""Copy the three call tables into columnar tables, checking their schemas.

The source is the call database through JDBC, read in parallel by ranges
of the id column (``partitionColumn``/``lowerBound``/``upperBound``), or a
folder of Parquet exports of it.  A table whose columns or types differ
from the expected description is not written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from callweave.config import fresh_run_dir

# Expected columns and types of the three call tables.
CALL_TABLE_SCHEMAS = {
    "cdr": [("id", LongType()), ("calldate", TimestampNTZType()), ("id_sensor", IntegerType()), ("connect_duration", StringType())],
    "cdr_next": [("cdr_ID", LongType()), ("fbasename", StringType())],
    "cdr_tar_part": [("cdr_id", LongType()), ("pos", LongType())],
}
# The id column each table is split on for parallel JDBC reads.
ID_COLUMNS = {"cdr": "id", "cdr_next": "cdr_ID", "cdr_tar_part": "cdr_id"}


def schema_ok(df: DataFrame, name: str) -> bool:
    want = [(n, t) for n, t in CALL_TABLE_SCHEMAS[name]]
    got = [(f.name, f.dataType) for f in df.schema.fields]
    return got == want


def id_range_query(name: str) -> str:
    """The least and the largest id of a table as a derived table, so that the database finds them."""
    return f"(SELECT MIN({ID_COLUMNS[name]}) AS lo, MAX({ID_COLUMNS[name]}) AS hi FROM {name}) id_range"


def read_call_table(
    spark: SparkSession, name: str, folder: str | None = None, jdbc_url: str | None = None,
    jdbc_properties: dict | None = None, partitions: int = 64,
) -> DataFrame:
    """One call table, from JDBC split by id ranges, or from ``<folder>/<name>.parquet``."""
    if jdbc_url is None:
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    # Call times have no zone, so they must not come as instants.
    props = {"preferTimestampNTZ": "true", **(jdbc_properties or {})}
    low, high = spark.read.jdbc(jdbc_url, id_range_query(name), properties=props).first()
    if low is None:
        return spark.read.jdbc(jdbc_url, name, properties=props)
    return spark.read.jdbc(
        jdbc_url, name, column=ID_COLUMNS[name], lowerBound=int(low), upperBound=int(high) + 1,
        numPartitions=partitions, properties=props,
    )


def ingest_call_tables(
    spark: SparkSession, target: str, folder: str | None = None, jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Copy cdr, cdr_next and cdr_tar_part unchanged to ``<target>/<name>``; one report row per table.

    Each source table is read once: the rows read are counted by an
    observation during the write itself, and the rows written are counted
    from the Parquet footers of the copy.
    """
    report = []
    for name in CALL_TABLE_SCHEMAS:
        df = read_call_table(spark, name, folder, jdbc_url, jdbc_properties)
        ok = schema_ok(df, name)
        written = 0
        if ok:
            path = os.path.join(target, name)
            seen = Observation(f"ingest_{name}")
            df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
            rows_read = seen.get["rows"]
            written = spark.read.parquet(path).count()
        else:
            rows_read = df.count()
        report.append((name, rows_read, written, ok))
    schema = StructType(
        [
            StructField("table_name", StringType(), False),
            StructField("rows_read", LongType(), False),
            StructField("rows_written", LongType(), False),
            StructField("schema_ok", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(report, schema)


def call_tables_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the three call tables of ``folder`` into a fresh columnar copy and report the counts."""
    return ingest_call_tables(spark, os.path.join(fresh_run_dir(spark, "ingest"), "tables"), folder=folder)
