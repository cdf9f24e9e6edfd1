"""Read Kafka topics into the same two JSON columns as a CSV export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.csv_files import CELL_COLUMNS


def stream_kafka_cells(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Subscribe to ``topics`` as a stream. Requires Spark's Kafka connector on the classpath."""
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return to_json_cells(
        spark.readStream.format("kafka").options(**{**defaults, **options}).load()
    )


def to_json_cells(messages_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``metadata_json`` and ``value_json``."""
    metadata = F.struct(
        F.unix_millis("timestamp").alias("CreateTime"),
        "offset",
        "partition",
        "topic",
        F.try_parse_json(F.col("key").cast("string")).alias("key"),
    )
    return messages_df.select(F.to_json(metadata), F.col("value").cast("string")).toDF(
        *CELL_COLUMNS
    )
