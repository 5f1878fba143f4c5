"""Reading and writing tables.

Tables are stored as Parquet, one folder or file per table name. Readers take
a declared schema where a job must not infer types, so a malformed file fails
fast instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUBSCRIBER_ATTRIBUTES = [
    T.StructField("gender", T.StringType()),
    T.StructField("senior_citizen", T.LongType()),
    T.StructField("partner", T.StringType()),
    T.StructField("dependents", T.StringType()),
    T.StructField("tenure", T.LongType()),
    T.StructField("phone_service", T.StringType()),
    T.StructField("multiple_lines", T.StringType()),
    T.StructField("internet_service", T.StringType()),
    T.StructField("online_security", T.StringType()),
    T.StructField("online_backup", T.StringType()),
    T.StructField("device_protection", T.StringType()),
    T.StructField("tech_support", T.StringType()),
    T.StructField("streaming_tv", T.StringType()),
    T.StructField("streaming_movies", T.StringType()),
    T.StructField("contract", T.StringType()),
    T.StructField("paperless_billing", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("monthly_charges", T.DoubleType()),
    T.StructField("total_charges", T.StringType()),
]

SUBSCRIBERS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType())] + SUBSCRIBER_ATTRIBUTES
    + [T.StructField("churn", T.StringType())]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("customer_id", T.StringType()),
    ]
    + SUBSCRIBER_ATTRIBUTES
)

DECLARED_SCHEMAS = {"subscribers": SUBSCRIBERS_SCHEMA, "score_requests": SCORE_REQUESTS_SCHEMA}


#: What an unquoted empty CSV field is called while it is read, so that a quoted one stays an empty text.
ABSENT = "\0absent\0"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, declared: bool = False) -> DataFrame:
    """Read table ``name`` under ``base_dir``; ``declared`` applies the declared schema."""
    reader = spark.read
    if declared:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV with every value as it stands in the file, and ``raw_record``.

    Quotes inside quoted text are doubled; a quoted empty text is empty, an unquoted one null. Nothing is trimmed and no
    type is guessed. ``raw_record`` is null, or the text of a record that doesn't fit ``schema``. Records may span lines,
    so a file is read by one task: large exports should have many files.
    """
    fields = T.StructType([*schema.fields, T.StructField("raw_record", T.StringType())])
    return (spark.read.schema(fields).option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("escape", '"').option("nullValue", ABSENT).option("columnNameOfCorruptRecord", "raw_record").csv(path))


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """UTF-8 CSV with a header row and no index column, one file per partition, which :func:`read_csv` reads back unchanged.

    ``path`` must not exist yet: existing data is never replaced.
    """
    writer = df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").option("escape", '"')
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table to a new ``path`` (existing data is never replaced)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
