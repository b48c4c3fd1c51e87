"""Data quality checks and repairs for duplicates, gaps, lag, stuck values, spikes and unregistered sensors."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from luxfield.functions.times import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    QUARTER_HOUR_SECONDS,
    floor_time,
    timestamp_lit,
    is_plausible_timestamp,
    local_day_bounds,
    plus_seconds,
    seconds_between,
    utc_date,
)
from luxfield.operators.charts import DAY_KEYS, LEVEL_COLUMN
from luxfield.operators.joins import (
    BLOCK_SIZE,
    expand_periods_by_member,
    join_summary_where,
    join_summary,
)
from luxfield.operators.keyed import min_struct, merge_duplicates
from luxfield.operators.projections import exclude_test_set
from luxfield.operators.ranking import exact_percentiles
from luxfield.operators.sequences import (
    find_runs,
    aggregate_by_timestamp,
    sessionize,
    with_neighbours,
)
from luxfield.operators.sites import with_local_date
from luxfield.operators.status import SILENCE_SECONDS
from luxfield.session import materialize

# Thresholds for late arrivals, stuck values and the longest gap that can be interpolated.
LATE_SECONDS = 900
STUCK_SECONDS = 900
MAX_INTERPOLATION_GAP_SECONDS = 900

# A spike exceeds both adjacent samples by more than SPIKE_LUX; both must be within SPIKE_WINDOW_SECONDS of it.
SPIKE_LUX = 10_000
SPIKE_WINDOW_SECONDS = 60


def deduplicate(readings: DataFrame) -> DataFrame:
    """Keep the earliest ingested row per sensor and timestamp, adding a ``copies`` count and a ``conflicting`` flag.

    The output is range-partitioned by day and sensor, so it can be written by day without another shuffle.
    """
    return merge_duplicates(
        readings.withColumn("_day", utc_date("reading_time")),
        ["_day", "sensor_id", "reading_time"],
        min_struct(
            "ingestion_time", "light_intensity", "sensor_set_id", "last_updated"
        ).alias("kept"),
        count("*").alias("copies"),
        (F.min("light_intensity") < F.max("light_intensity")).alias("conflicting"),
    ).select(
        "sensor_id",
        "reading_time",
        "kept.light_intensity",
        "kept.sensor_set_id",
        "kept.ingestion_time",
        "kept.last_updated",
        "copies",
        "conflicting",
    )


def correct_invalid_timestamps(readings: DataFrame, now: datetime) -> DataFrame:
    """Return samples with an implausible ``device_time``, along with an estimated ``reading_time``.

    An unset clock still advances, and devices upload immediately after sampling. Each upload is therefore
    shifted by a single offset that aligns its latest sample with its ingestion time. Duplicates of a sample
    all use their earliest ingestion time; if none has one, the estimate is null.
    """
    invalid_readings = readings.filter(
        ~is_plausible_timestamp("reading_time", now)
    ).withColumnRenamed("reading_time", "device_time")
    sample_keys = ["sensor_id", "sensor_set_id", "device_time", "light_intensity"]
    upload_keys = ["sensor_id", "arrival", "runs_ahead"]
    first_arrivals = materialize(
        invalid_readings.groupBy(*sample_keys).agg(
            F.min("ingestion_time").alias("arrival")
        )
    )
    first_arrivals = first_arrivals.withColumn(
        "runs_ahead", col("device_time") > timestamp_lit(now)
    )
    latest_per_upload = first_arrivals.groupBy(*upload_keys).agg(
        F.max("device_time").alias("newest")
    )
    offset_micros = unix_micros("arrival") - unix_micros("newest")
    corrected_time = timestamp_micros(unix_micros("device_time") + offset_micros).alias(
        "reading_time"
    )
    corrections = join_summary(first_arrivals, latest_per_upload, upload_keys).select(
        *sample_keys, corrected_time
    )
    return join_summary_where(
        invalid_readings, corrections, sample_keys, lit(True), "left"
    ).select(
        "sensor_id",
        "sensor_set_id",
        "device_time",
        "reading_time",
        "light_intensity",
        "ingestion_time",
    )


def find_unregistered_senders(
    readings: DataFrame, sensors: DataFrame, sensor_sets: DataFrame
) -> DataFrame:
    """Find senders whose sensor or set is unregistered, or whose reported set differs from their registered set."""
    senders = readings.groupBy("sensor_id", "sensor_set_id").agg(
        count("*").alias("reading_count"),
        F.min("reading_time").alias("first_reading"),
        F.max("reading_time").alias("last_reading"),
    )
    registered_sensors = sensors.select(
        "sensor_id", struct("sensor_set_id").alias("device")
    )
    registered_sets = sensor_sets.select("sensor_set_id", lit(True).alias("site"))
    return (
        senders.join(registered_sensors, "sensor_id", "left")
        .join(registered_sets, "sensor_set_id", "left")
        .select(
            "sensor_id",
            "sensor_set_id",
            isnull("device").alias("unknown_sensor"),
            isnull("site").alias("unknown_set"),
            (col("device.sensor_set_id") != col("sensor_set_id"))
            .eqNullSafe(True)
            .alias("set_mismatch"),
            "reading_count",
            "first_reading",
            "last_reading",
        )
        .filter(col("unknown_sensor") | col("unknown_set") | col("set_mismatch"))
    )


def find_reporting_gaps(readings: DataFrame, now: datetime) -> DataFrame:
    """Find gaps longer than ``SILENCE_SECONDS`` per sensor, including the open gap from its last sample to ``now``."""
    monitored = exclude_test_set(readings).filter(
        col("reading_time") <= timestamp_lit(now)
    )
    gap_end = coalesce("next_start", timestamp_lit(now))
    return (
        sessionize(monitored, ["sensor_id"], "reading_time", SILENCE_SECONDS)
        .select(
            "sensor_id",
            col("session_end").alias("gap_start"),
            gap_end.alias("gap_end"),
            seconds_between("session_end", gap_end).alias("gap_seconds"),
            isnull("next_start").alias("is_open"),
        )
        .filter(col("gap_seconds") > SILENCE_SECONDS)
    )


def compute_ingestion_lag(readings: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingestion lag, in seconds, per sensor set and ingestion date."""
    keys = ["sensor_set_id", "ingestion_date"]
    lags = readings.filter(isnotnull("ingestion_time")).select(
        "sensor_set_id",
        utc_date("ingestion_time").alias("ingestion_date"),
        (unix_micros("ingestion_time") - unix_micros("reading_time")).alias("lag"),
    )
    percentiles = {"median_lag": 50, "p95_lag": 95, "max_lag": 100}
    count_conditions = {
        "late_rows": col("lag") > LATE_SECONDS * MICROS_PER_SECOND,
        "future_rows": col("lag") < 0,
    }
    return exact_percentiles(lags, keys, "lag", percentiles, count_conditions).select(
        *keys,
        col("row_count").alias("reading_count"),
        *((col(name) / MICROS_PER_SECOND).alias(name) for name in percentiles),
        *count_conditions,
    )


def compute_stage_freshness(
    readings: DataFrame, minutes: DataFrame, docs: DataFrame, now: datetime
) -> DataFrame:
    """Compute, per set, each stage's latest timestamp up to ``now`` and its lag in minutes behind the prior stage."""
    stages = {
        "newest_reading": readings.select(
            "sensor_set_id", col("reading_time").alias("time")
        ),
        "newest_minute": minutes.select(
            "sensor_set_id", col("observation_minute").alias("time")
        ),
        "newest_level": docs.select(
            "sensor_set_id", col("observation_minute").alias("time")
        ),
    }
    stage_times = reduce(
        DataFrame.unionByName,
        (df.withColumn("stage", lit(name)) for name, df in stages.items()),
    )
    latest_per_stage = (
        F.max(when(col("stage") == name, col("time"))).alias(name) for name in stages
    )
    return (
        stage_times.filter(col("time") <= timestamp_lit(now))
        .groupBy("sensor_set_id")
        .agg(*latest_per_stage)
        .withColumns(
            {
                "upload_lag_minutes": seconds_between(
                    "newest_reading", timestamp_lit(now)
                )
                / MINUTE_SECONDS,
                "downsample_lag_minutes": seconds_between(
                    "newest_minute", "newest_reading"
                )
                / MINUTE_SECONDS,
                "export_lag_minutes": seconds_between("newest_level", "newest_minute")
                / MINUTE_SECONDS,
            }
        )
    )


def compute_daily_coverage(
    docs: DataFrame,
    sensors: DataFrame,
    sensor_sets: DataFrame,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the fraction of 15-minute intervals with a light level, per registered sensor and local day.

    Only days on which the sensor's set reported are included.
    """
    actual_counts = materialize(
        with_local_date(docs, sensor_sets, "observation_minute")
        .groupBy(*DAY_KEYS, "zone", "sensor_id")
        .agg(count(LEVEL_COLUMN).alias("present_docs"))
    )
    day_length = seconds_between("day_start", "day_end")
    expected_counts = (
        actual_counts.select(*DAY_KEYS, "zone")
        .distinct()
        .withColumns(local_day_bounds("local_date", col("zone")))
        .select(
            *DAY_KEYS,
            (day_length / QUARTER_HOUR_SECONDS).cast("int").alias("expected_docs"),
        )
    )
    registered_sensors = sensors.select("sensor_id", "sensor_set_id")
    present_docs = coalesce("present_docs", lit(0))
    return (
        expand_periods_by_member(
            expected_counts,
            registered_sensors,
            "sensor_set_id",
            "sensor_id",
            block_size,
        )
        .join(actual_counts, [*DAY_KEYS, "sensor_id"], "left")
        .select(
            "sensor_id",
            "local_date",
            "sensor_set_id",
            "expected_docs",
            present_docs.alias("present_docs"),
            (present_docs / col("expected_docs")).alias("coverage"),
        )
    )


def fill_minute_gaps(
    minutes: DataFrame, max_gap_seconds: int = MAX_INTERPOLATION_GAP_SECONDS
) -> DataFrame:
    """Return the observed minutes, filling gaps of up to ``max_gap_seconds`` by linear interpolation."""
    observed = minutes.select(
        "sensor_id",
        col("observation_minute").alias("known_at"),
        col(LEVEL_COLUMN).alias("value"),
    ).filter(isnotnull("value"))
    with_adjacent = with_neighbours(
        observed, ["sensor_id"], "known_at", ["value"], max_gap_seconds, DAY_SECONDS
    )
    minute = floor_time("known_at", MINUTE_SECONDS)
    missing_count = coalesce(
        ceil(seconds_between(minute, "next.known_at") / MINUTE_SECONDS) - 1, lit(0)
    )
    is_filled = col("step") > 0
    timestamp = when(
        is_filled, plus_seconds(minute, col("step") * MINUTE_SECONDS)
    ).otherwise(col("known_at"))
    weighted_delta = (col("next.value") - col("value")) * seconds_between(
        "known_at", timestamp
    )
    interpolated = col("value") + weighted_delta / seconds_between(
        "known_at", "next.known_at"
    )
    return with_adjacent.withColumn(
        "step", explode(sequence(lit(0), missing_count.cast("int")))
    ).select(
        "sensor_id",
        timestamp.alias("observation_minute"),
        when(is_filled, interpolated).otherwise(col("value")).alias("light_intensity"),
        is_filled.alias("is_filled"),
    )


def _deduplicate_samples(readings: DataFrame) -> DataFrame:
    """Deduplicate by sensor and timestamp, keeping the minimum light intensity."""
    return aggregate_by_timestamp(
        readings,
        ["sensor_id"],
        "reading_time",
        F.min("light_intensity").alias("light_intensity"),
    )


def stuck_runs(readings: DataFrame) -> DataFrame:
    """Find runs in which a sensor repeats the same positive value for at least 15 minutes.

    Constant zero readings are expected in darkness and are not flagged.
    """

    def is_same_run(previous: Column, current: Column) -> Column:
        is_within_max_gap = (
            seconds_between(previous["reading_time"], current["reading_time"])
            <= SILENCE_SECONDS
        )
        return is_within_max_gap & (
            previous["light_intensity"] == current["light_intensity"]
        )

    meets_min_duration = (
        seconds_between("first.reading_time", "last.reading_time") >= STUCK_SECONDS
    )
    runs = find_runs(
        _deduplicate_samples(readings),
        ["sensor_id"],
        "reading_time",
        is_same_run,
        values=["light_intensity"],
        keep=meets_min_duration & (col("first.light_intensity") > 0),
    )
    return runs.select(
        "sensor_id",
        col("first.reading_time").alias("started_at"),
        col("last.reading_time").alias("ended_at"),
        "first.light_intensity",
        col("row_count").alias("sample_count"),
    )


def spikes(readings: DataFrame) -> DataFrame:
    """Find samples that exceed both neighbours within ``SPIKE_WINDOW_SECONDS`` by more than ``SPIKE_LUX``.

    ``first_of_minute`` flags the spikes that would propagate to the minute table.
    """
    value, previous_value, next_value = (
        col(f"{prefix}light_intensity") for prefix in ("", "previous.", "next.")
    )
    with_adjacent = with_neighbours(
        _deduplicate_samples(readings),
        ["sensor_id"],
        "reading_time",
        ["light_intensity"],
        SPIKE_WINDOW_SECONDS,
        QUARTER_HOUR_SECONDS,
    )
    return with_adjacent.filter(
        (value - previous_value > SPIKE_LUX) & (value - next_value > SPIKE_LUX)
    ).select(
        "sensor_id",
        "reading_time",
        value,
        previous_value.alias("previous_value"),
        next_value.alias("next_value"),
        (
            col("previous.reading_time") < floor_time("reading_time", MINUTE_SECONDS)
        ).alias("first_of_minute"),
    )
