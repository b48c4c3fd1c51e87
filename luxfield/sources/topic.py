"""Kafka source that maps records to the message schema used by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import base64, col, lit, replace, shiftleft

from luxfield.session import configure

# Number of low bits of a message id that hold the offset. The high bits hold the partition number.
OFFSET_BITS = 48

# Maximum messages per core in each micro-batch when catching up on a backlog.
BATCH_MESSAGES_PER_CORE = 500_000


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from a single Kafka topic to ``message_id``, ``publish_time`` and ``payload_base64``."""
    return records.select(
        (shiftleft(col("partition").cast("long"), OFFSET_BITS) + col("offset")).alias(
            "message_id"
        ),
        col("timestamp").alias("publish_time"),
        replace(base64("value"), lit("\r\n"), lit("")).alias("payload_base64"),
    )


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    rate_limited: bool = True,
    **options: str,
) -> DataFrame:
    """Subscribe to a topic, capping the batch size if ``rate_limited``. Requires ``spark-sql-kafka-0-10``."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if rate_limited:
        defaults["maxOffsetsPerTrigger"] = str(
            spark.sparkContext.defaultParallelism * BATCH_MESSAGES_PER_CORE
        )
    return parse_kafka_records(
        configure(spark)
        .readStream.format("kafka")
        .options(**(defaults | options))
        .load()
    )
