"""Bring customer records from other systems into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.session import new_output_dir
from churnforge.sources.tables import SUBSCRIBERS_SCHEMA, read_csv, write_table


def import_subscribers(spark: SparkSession, csv_path: str) -> DataFrame:
    """Import a CSV export of subscriber records, write it as a table and return that table.

    Every record keeps its values as the file has them. Records that don't fit the schema are set aside
    with their raw text: the written table holds them under ``fits=false``.
    """
    out = new_output_dir(spark, "imported_subscribers")
    records = read_csv(spark, csv_path, SUBSCRIBERS_SCHEMA)
    write_table(records.withColumn("fits", F.col("raw_record").isNull()), out, partition_by=["fits"])
    written = spark.read.schema(f"{records.schema.toDDL()}, fits boolean").parquet(out)
    return written.where("fits").drop("raw_record", "fits")
