"""Reload the manually maintained device and site lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from luxfield.operators.keyed import any_of
from luxfield.session import work_folder
from luxfield.sources.files import Folder
from luxfield.sources.table import Table


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or directory with one JSON array per file, failing on malformed JSON."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read newline-delimited JSON, failing on malformed records."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def reload_list(path: str, target: Table, staging_path: str | None = None) -> bool:
    """Overwrite ``target`` with the list at ``path`` and return whether the file exists.

    The list is staged as newline-delimited JSON, so validation and the load see the same rows even if the
    file is edited concurrently. A list with null or duplicate keys is rejected, leaving ``target`` unchanged.
    """
    spark = target.spark
    schema = target.layout.schema
    keys = list(target.layout.keys)
    if not Folder(spark, path).exists():
        return False
    staging_path = staging_path or work_folder(spark)
    read_json_arrays(spark, path, schema).write.json(staging_path)
    staged_df = read_json_lines(spark, staging_path, schema)
    invalid_key = (
        staged_df.groupBy(*keys)
        .count()
        .filter((col("count") > 1) | any_of(map(isnull, keys)))
        .first()
    )
    if invalid_key:
        raise ValueError(
            f"{path} has missing or repeated ids, such as {invalid_key.asDict()}"
        )
    target.overwrite(staged_df)
    return True
