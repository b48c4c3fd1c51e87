"""Tests for estimates and models, checked against brute-force results or held-out data."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, when, xxhash64

from luxfield.functions.times import timestamp_lit
from luxfield.jobs import models
from luxfield.models import (
    anomalies,
    calibration,
    imputation,
    prediction,
    profiles,
    zones,
)
from luxfield.models.yards import TileLimits, build_daylight_series, split_by_size
from luxfield.operators import traffic
from luxfield.operators.charts import LEVEL_COLUMN
from luxfield.plans.expected import load_expected_sql
from luxfield.plans.light import TRAINING_CUTOFF
from luxfield.plans.workspace import AS_OF
from luxfield.sources.datasets import Dataset
from tests.support import (
    add_seconds,
    assert_same_rows,
    at,
    connect_duckdb,
    frame,
    read_json_lines,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sample(spark, sample_dir):
    return Dataset(spark, sample_dir)


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    query = "SELECT sensor_set_id, reading_time::DATE, list(light_intensity) FROM light_readings GROUP BY ALL"
    groups = {
        (set_id, day): np.array(values)
        for set_id, day, values in connect_duckdb(data_dir).sql(query).fetchall()
    }
    actual = collect_dicts(
        traffic.estimate_light_quantiles(
            Dataset(spark, data_dir).read("light_readings").repartition(5)
        )
    )
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["sensor_set_id"], row["reading_date"]]
        assert row["reading_count"] == len(values)
        for name, quantile in traffic.QUANTILES.items():
            assert row[name] in values
            assert (
                np.mean(values < row[name]) - 0.01
                <= quantile
                <= np.mean(values <= row[name]) + 0.01
            )


def test_active_sensor_estimates_are_exact_at_low_cardinality(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT grain, date_trunc(grain, reading_time) AS period_start, count(*) AS reading_count,
            count(DISTINCT sensor_id) AS active_sensors,
            count(DISTINCT (sensor_id, date_trunc('minute', reading_time))) AS sensor_minutes
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM light_readings) GROUP BY ALL
    """)
    assert_same_rows(
        traffic.active_sensors(Dataset(spark, data_dir).read("light_readings")),
        expected.to_arrow_table(),
    )


def test_high_cardinality_sensor_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    readings_df = spark.range(300_000).selectExpr(
        "string(id div 3) AS sensor_id",
        "timestamp_seconds(id % 3 * 60) AS reading_time",
    )
    baseline, with_duplicates = (
        collect_tuples(traffic.active_sensors(df), "active_sensors", "sensor_minutes")
        for df in (
            readings_df.coalesce(1),
            readings_df.union(readings_df).repartition(7),
        )
    )
    assert baseline == with_duplicates and baseline[0] == pytest.approx(
        (100_000, 300_000), rel=0.03
    )


@pytest.mark.parametrize("limits", [TileLimits(sensors=2), TileLimits(levels=100)])
def test_zones_of_tiled_sensor_sets_match_reference_sql(spark, awkward_dir, limits):
    actual_df = zones.light_zones(
        Dataset(spark, awkward_dir).read("level_docs"), limits
    )
    assert_same_rows(
        actual_df,
        connect_duckdb(awkward_dir)
        .sql(load_expected_sql("light_zones"))
        .to_arrow_table(),
    )


@pytest.fixture
def relay():
    """Return rows for twelve sensors that each overlap only the next in time, a constant sensor and an isolated pair."""
    rng = Random(4)
    base_levels = [rng.randrange(1000, 30000) for _ in range(400)]
    active_steps = {
        f"r{(7 * n) % 12:02}": range(20 * n, 20 * n + 40) for n in range(12)
    }
    active_steps |= dict.fromkeys("xy", range(300, 319))
    rows = [
        (
            sensor,
            add_seconds(900 * step),
            round(base_levels[step] * (1 + n / 10) * rng.uniform(0.98, 1.02)),
            "s",
        )
        for n, (sensor, steps) in enumerate(active_steps.items())
        for step in steps
    ]
    return (
        rows
        + [("flat", add_seconds(900 * step), 65535, "s") for step in range(100)]
        + [("alone", add_seconds(-900), 500, "s")]
    )


@pytest.mark.parametrize("limits", [TileLimits(), TileLimits(sensors=3)])
def test_transitively_connected_sensors_form_one_zone(spark, relay, limits):
    actual = collect_tuples(
        zones.light_zones(frame(spark, "level_docs", relay), limits),
        "sensor_id",
        "zone_id",
        "zone_size",
    )
    connected_rows = [(f"r{n:02}", "r00", 12) for n in range(12)]
    assert actual == sorted(
        connected_rows + [(sensor, sensor, 1) for sensor in ("alone", "flat", "x", "y")]
    )


def compute_least_squares_gains(rows):
    """Compute gains from the full design matrix. The minimum-norm solution has zero mean log gain in every group."""
    logs_by_set_and_time = defaultdict(list)
    for sensor, time, level, set_id in rows:
        if set_id is not None and level is not None and level >= 100:
            logs_by_set_and_time[set_id, time].append(
                ((set_id, sensor), math.log(level))
            )
    multi_sensor_groups = [
        docs for docs in logs_by_set_and_time.values() if len(docs) > 1
    ]
    sensors = sorted({key for docs in multi_sensor_groups for key, _ in docs})
    design = []
    target = []
    counts = np.zeros(len(sensors), int)
    for docs in multi_sensor_groups:
        indicators = np.array(
            [[key == sensor for sensor in sensors] for key, _ in docs], int
        )
        log_levels = np.array([log_level for _, log_level in docs])
        design.append(indicators - indicators.mean(axis=0))
        target.append(log_levels - log_levels.mean())
        counts += indicators.sum(axis=0)
    gains = np.exp(
        np.linalg.lstsq(np.vstack(design), np.concatenate(target), rcond=1e-10)[0]
    )
    sensor_gains = zip(sensors, counts, gains, strict=True)
    return [
        (*key, count, pytest.approx(gain, rel=1e-8))
        for key, count, gain in sensor_gains
    ]


@pytest.mark.parametrize("limits", [TileLimits(), TileLimits(sensors=3)])
def test_gains_match_least_squares_solution(spark, awkward, relay, limits):
    rows = awkward["level_docs"] + relay
    assert collect_tuples(
        calibration.estimate_sensor_gains(frame(spark, "level_docs", rows), limits)
    ) == compute_least_squares_gains(rows)


def test_predictions_halve_baseline_error_on_held_out_days(
    sample, sample_dir, tmp_path
):
    docs_df = sample.read("level_docs")
    weather_df = sample.read("hourly_weather")
    scored_df = models.train_and_evaluate(
        docs_df, weather_df, TRAINING_CUTOFF, str(tmp_path)
    )
    held_out = connect_duckdb(sample_dir).sql(f"""
        SELECT sensor_id, observation_minute, lux AS actual_level FROM ({load_expected_sql("parts/daytime_pairs")})
        QUALIFY count(*) FILTER (observation_minute < '{TRAINING_CUTOFF}') OVER (PARTITION BY sensor_id) >= 100
            AND observation_minute >= '{TRAINING_CUTOFF}'
    """)
    assert_same_rows(scored_df.drop("predicted_level"), held_out.to_arrow_table())
    [errors] = read_json_lines(tmp_path / "errors")
    assert errors["model_error"] < errors["baseline_error"] / 2

    is_held_out = col("observation_minute") >= timestamp_lit(TRAINING_CUTOFF)
    zeroed_df = docs_df.withColumn(
        LEVEL_COLUMN,
        when(is_held_out, col(LEVEL_COLUMN) * 0).otherwise(col(LEVEL_COLUMN)),
    ).repartition(5)
    rescored_df = prediction.score(
        prediction.train(zeroed_df, weather_df, TRAINING_CUTOFF),
        zeroed_df,
        weather_df,
        TRAINING_CUTOFF,
    )
    compared_columns = ("sensor_id", "observation_minute", "predicted_level")
    assert collect_tuples(rescored_df, *compared_columns) == collect_tuples(
        scored_df, *compared_columns
    )


def test_clustering_converges_and_is_deterministic(spark, data_dir, lake):
    hourly_means = connect_duckdb(data_dir).sql(f"""
        SELECT sensor_id, hour(frame_time AT TIME ZONE zone), avg(lux)
        FROM ({load_expected_sql("parts/local_docs")}) WHERE lux IS NOT NULL GROUP BY ALL
    """)
    means = defaultdict(lambda: np.zeros(24))
    for sensor, hour, mean in hourly_means.fetchall():
        means[sensor][hour] = mean
    day_profiles = {
        sensor: values / values.sum()
        for sensor, values in means.items()
        if values.sum() > 0
    }

    docs_df, sets_df = map(Dataset(spark, data_dir).read, ("level_docs", "sensor_sets"))
    actual = collect_tuples(
        models.cluster_sensors(docs_df, sets_df, lake.table("cluster_profiles"))
    )
    assert [(sensor, peak_hour) for sensor, peak_hour, *_ in actual] == sorted(
        (key, v.argmax()) for key, v in day_profiles.items()
    )
    centroids = np.array(
        [
            np.mean([day_profiles[row[0]] for row in actual if row[2] == n], axis=0)
            for n in range(4)
        ]
    )
    assert np.allclose(
        [
            profile
            for _, profile in collect_tuples(lake.table("cluster_profiles").read())
        ],
        centroids,
    )
    distances = [
        np.linalg.norm(centroids - day_profiles[row[0]], axis=1) for row in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [
            row_distances[row[2]]
            for row, row_distances in zip(actual, distances, strict=True)
        ]
    )
    assert (
        np.mean(
            [
                row_distances.argmin() == row[2]
                for row, row_distances in zip(actual, distances, strict=True)
            ]
        )
        >= 0.98
    )
    assert (
        collect_tuples(
            models.cluster_sensors(
                docs_df.repartition(5), sets_df, lake.table("cluster_profiles")
            )
        )
        == actual
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    levels = [
        ("a", "08:00", 5),
        ("b", "08:00", 9),
        ("c", "16:00", 1),
        ("dark", "08:00", 0),
    ]
    rows = [(sensor, at(time), level, "s") for sensor, time, level in levels]
    profiles_df = profiles.compute_day_profiles(
        frame(spark, "level_docs", rows), frame(spark, "sensor_sets", [("s",)])
    )
    assignments_df, centroids_df = profiles.cluster_profiles(profiles_df)
    a, b, c = (
        cluster
        for _, cluster in collect_tuples(assignments_df, "sensor_id", "cluster_id")
    )
    assert a == b and {a, c} == {0, 1} and centroids_df.count() == 2


@pytest.mark.parametrize(
    ("unit", "method"), [("sensor_id", "neighbours"), ("sensor_set_id", "weather")]
)
def test_imputed_levels_approximate_masked_values(sample, unit, method):
    docs_df = sample.read("level_docs")
    join_keys = ["sensor_id", "observation_minute"]
    in_mask_period = col("observation_minute").between(
        timestamp_lit(at("2025-04-02T00:00")), timestamp_lit(at("2025-04-03T00:00"))
    )
    is_masked = in_mask_period & (pmod(xxhash64(unit), lit(3)) == 0)
    imputed_df = imputation.impute_levels(
        docs_df.filter(~is_masked), *sample.read_all("sensors", "hourly_weather"), AS_OF
    )
    means_df = (
        docs_df.filter(~is_masked)
        .groupBy("sensor_id")
        .agg(avg(LEVEL_COLUMN).alias("mean"))
    )
    ground_truth_df = (
        docs_df.filter(is_masked)
        .select(*join_keys, col(LEVEL_COLUMN).alias("truth"))
        .dropna()
        .join(means_df, "sensor_id")
    )
    joined_pdf = ground_truth_df.join(imputed_df, join_keys, "left").toPandas()
    assert (joined_pdf["method"] == method).mean() > 0.6 and joined_pdf[
        "method"
    ].notna().mean() > 0.9
    joined_pdf = joined_pdf.dropna(subset="method")
    assert (joined_pdf[LEVEL_COLUMN] - joined_pdf["truth"]).abs().mean() < (
        joined_pdf["mean"] - joined_pdf["truth"]
    ).abs().mean() / 4
    assert joined_pdf[LEVEL_COLUMN].sum() == pytest.approx(
        joined_pdf["truth"].sum(), rel=0.1
    )


def test_imputation_preserves_observed_levels_and_skips_clock_jumps(spark, data_dir):
    docs_df, sensors_df, weather_df = map(
        Dataset(spark, data_dir).read, ("level_docs", "sensors", "hourly_weather")
    )
    imputed_df = imputation.impute_levels(
        docs_df, sensors_df, weather_df, AS_OF
    ).cache()
    assert_same_rows(
        imputed_df.filter("NOT is_imputed").select(*docs_df.columns),
        docs_df.dropna(subset=LEVEL_COLUMN),
    )
    assert (
        imputed_df.count()
        == imputed_df.select("sensor_id", "observation_minute").distinct().count()
    )
    year = F.year("observation_minute").alias("year")
    yearly_bounds_df = docs_df.groupBy(year).agg(
        F.min("observation_minute").alias("first"),
        F.max("observation_minute").alias("last"),
    )
    joined_df = imputed_df.select("observation_minute", year).join(
        yearly_bounds_df, "year", "left"
    )
    assert joined_df.filter(
        "(observation_minute BETWEEN first AND last) IS NOT TRUE"
    ).isEmpty()
    assert imputed_df.filter(
        f"is_imputed AND ({LEVEL_COLUMN} IS NULL OR {LEVEL_COLUMN} < 0)"
    ).isEmpty()
    imputed_df.unpersist()


def test_failed_sensor_is_imputed_only_while_registered(spark):
    rows = [("steady", add_seconds(900 * step), 100, "s") for step in range(4)]
    docs_df = frame(
        spark,
        "level_docs",
        [
            *rows,
            ("failed", add_seconds(0), 50, "s"),
            ("removed", add_seconds(0), 50, "s"),
        ],
    )
    sensors_df = frame(
        spark,
        "sensor_id string, sensor_set_id string",
        [("steady", "s"), ("failed", "s")],
    )
    imputed_df = imputation.impute_levels(
        docs_df, sensors_df, frame(spark, "hourly_weather", []), AS_OF
    )
    assert collect_tuples(
        imputed_df.filter("is_imputed"),
        "sensor_id",
        "observation_minute",
        "outage_hours",
    ) == [("failed", add_seconds(900 * step), 0.75) for step in (1, 2, 3)]


def test_imputation_fills_45_day_sensor_set_outage_but_skips_clock_jumps(spark):
    times = (
        "1970-01-01T00:00",
        "2025-02-01T12:00",
        "2025-03-18T12:00",
        "2036-02-07T06:15",
    )
    docs_df = frame(
        spark, "level_docs", [("alone", at(time), 100, "s") for time in times]
    )
    imputed_df = imputation.impute_levels(
        docs_df, frame(spark, "sensors", []), frame(spark, "hourly_weather", []), AS_OF
    )
    summary_df = imputed_df.filter("is_imputed").agg(
        F.count("*"), F.min("observation_minute"), F.max("observation_minute")
    )
    assert collect_tuples(summary_df) == [
        (45 * 96 - 1, at("2025-02-01T12:15"), at("2025-03-18T11:45"))
    ]


@pytest.mark.parametrize("weeks", [1, 30])
def test_series_replication_does_not_grow_with_history_length(spark, weeks):
    steps = range(28 * weeks)
    patterns = {
        "a": lambda step: step % 7,
        "b": lambda step: 3 * (step % 7),
        "c": lambda step: step % 2,
    }
    rows = [
        (sensor, add_seconds(21_600 * step), 500 + pattern(step), "s")
        for sensor, pattern in patterns.items()
        for step in steps
    ]
    docs_df = frame(spark, "level_docs", rows)
    limits = TileLimits(sensors=2, levels=10)
    assert collect_tuples(
        split_by_size(build_daylight_series(docs_df), limits)[1]
        .select("blocks")
        .distinct()
    ) == [(2,)]
    assert collect_tuples(
        zones.light_zones(docs_df, limits), "sensor_id", "zone_id"
    ) == [("a", "a"), ("b", "a"), ("c", "c")]


def test_sensors_with_injected_faults_rank_first(spark):
    rng = Random(6)
    irradiance = [rng.uniform(50, 900) for _ in range(48)]
    hourly_weather = [
        {
            "weather_time": add_seconds(3600 * hour),
            "sensor_set_id": "s",
            "shortwave_radiation": watts,
        }
        for hour, watts in enumerate(irradiance)
    ]
    docs = [("only levels", add_seconds(0), None, None)]
    history = [("only history", add_seconds(0), None, add_seconds(0))]
    for sensor in [*anomalies.SYMPTOMS, *map(str, range(30))]:
        gain = 5 if sensor == "light_too_dim" else rng.uniform(55, 65)
        initial_charge, drain_rate = {
            "battery_drains_fast": (100, 0.8),
            "battery_low": (12, 0.2),
        }.get(sensor, (80, 0.2))
        for hour, watts in enumerate(irradiance):
            time = add_seconds(3600 * hour)
            docs.append(
                (
                    sensor,
                    time,
                    30000 if sensor == "light_ignores_sun" else round(gain * watts),
                    "s",
                )
            )
            history.append(
                {
                    "sensor_id": sensor,
                    "reading_time": time,
                    "ingestion_time": time,
                    "status": (
                        "[boot] watchdog"
                        if sensor == "reboots_often" or not hour
                        else "[boot] battery"
                    ),
                    "battery_percent": round(initial_charge - drain_rate * hour),
                    "wifi_dbm": (
                        -92 if sensor == "signal_weak" else rng.randrange(-65, -55)
                    ),
                }
            )
    tables = {
        "level_docs": docs,
        "live_readings": history,
        "hourly_weather": hourly_weather,
    }
    metrics_df = anomalies.compute_health_metrics(
        *(frame(spark, name, rows) for name, rows in tables.items())
    )
    ranked = collect_tuples(
        anomalies.score_anomalies(metrics_df), "visit_rank", "sensor_id", "main_symptom"
    )
    assert [rank for rank, *_ in ranked] == list(range(1, 39))
    assert {(sensor, symptom) for _, sensor, symptom in ranked[:6]} == {
        (name, name) for name in anomalies.SYMPTOMS
    }
