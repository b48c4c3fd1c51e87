"""Reader for downloaded weather API response files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from luxfield.session import configure


def read_response_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """The files ``<folder>/sensor_set_id=<set>/*.json`` as rows of the responses table.

    A file counts as a successful answer, fetched when it was last written, and is identified by its path.
    """
    reader = configure(spark).read.schema("value string, sensor_set_id string")
    return reader.text(input_dir, wholetext=True, pathGlobFilter="*.json").select(
        xxhash64("_metadata.file_path").alias("response_id"),
        "sensor_set_id",
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("response_json"),
    )
