"""Tests for charts and heatmaps, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from luxfield.operators import charts, cross_check, heatmap, quality
from luxfield.plans import dashboard
from luxfield.plans.expected import load_expected_sql
from luxfield.session import CASE_SENSITIVE
from luxfield.sources.datasets import Dataset
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    frame,
    collect_dicts,
    settings,
    collect_tuples,
    write_tables,
)

DAY = date(2025, 4, 7)


@pytest.fixture(autouse=True)
def ignoring_case(spark):
    with settings(spark, {CASE_SENSITIVE: "false"}):
        yield


@pytest.fixture
def sets(spark):
    return frame(spark, "sensor_sets", [("s", "America/New_York")])


def make_level_docs(spark, *rows):
    return frame(
        spark,
        "level_docs",
        [(sensor_id, at(time), level, "s") for sensor_id, time, level in rows],
    )


def test_daily_pivot_and_frame_maps(spark, tmp_path):
    levels = [
        ("a", "14:00", 250),
        ("b.2", "14:00", 260),
        ("A", "14:00", None),
        ("a", "04:00", 150),
        ("a", "03:45", 1),
    ]
    tables = {
        "sensor_sets": [("s", "America/New_York"), ("small", "UTC")],
        "sensors": [{"sensor_id": name, "sensor_set_id": "s"} for name in ("a", 'q"é')],
        "level_docs": [
            *((name, at(time), lux, "s") for name, time, lux in levels),
            ("x", at("14:00"), 1, "small"),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert collect_dicts(dashboard.day_level_pivot(spark, data_dir, day=DAY)) == [
        {"frame_time": at("04:00"), "A": None, "a": 150, "b.2": None, 'q"é': None},
        {"frame_time": at("14:00"), "A": None, "a": 250, "b.2": 260, 'q"é': None},
    ]
    maps = dashboard.heatmap_frame_maps(
        spark, data_dir, "s", DAY, as_json=False
    ).collect()
    assert [row.levels for row in maps] == [
        {"a": 150},
        {"A": None, "a": 250, "b.2": 260},
    ]
    assert collect_tuples(
        dashboard.heatmap_frame_maps(spark, data_dir),
        "local_date",
        "frame_index",
        "levels_json",
    ) == [
        (date(2025, 4, 6), 0, '{"a":1}'),
        (DAY, 0, '{"a":150}'),
        (DAY, 1, '{"A":null,"a":250,"b.2":260}'),
    ]


@pytest.mark.parametrize("names", [("lx-a1", "LX-A1"), ("é", "É"), ("a", "Frame_Time")])
def test_pivot_with_case_collisions_round_trips_through_parquet(spark, tmp_path, names):
    levels = dict(zip(names, (150, 250), strict=True))
    docs = [(name, at("14:00"), level, "s") for name, level in levels.items()]
    data_dir = write_tables(
        tmp_path, {"sensor_sets": [("s", "UTC")], "level_docs": docs}
    )
    dashboard.day_level_pivot(spark, data_dir, day=DAY).write.parquet(
        f"{data_dir}/saved"
    )
    saved_df = spark.read.parquet(f"{data_dir}/saved")
    assert collect_dicts(saved_df) == [{"frame_time": at("14:00"), **levels}]
    assert collect_tuples(saved_df, names[1]) == [(250,)]


def test_pivot_without_case_collisions_preserves_session_config(spark):
    pivot_df = charts.pivot_levels_by_sensor(
        make_level_docs(spark, ("a", "14:00", 1), ("A ", "14:00", 2)),
        frame(spark, "sensors", []),
    )
    assert (
        pivot_df.columns == ["frame_time", "A ", "a"]
        and spark.conf.get(CASE_SENSITIVE) == "false"
    )


def test_radiation_forward_fill_preserves_source_nulls(spark, sets):
    docs_df = make_level_docs(
        spark, *(("a", time, 1) for time in ("09:45", "10:30", "11:00", "11:45"))
    )
    hourly_rows = [
        ("03:00", 1.0, 2.0),
        ("10:00", 30.0, 40.0),
        ("11:00", None, 50.0),
        ("12:00", 60.0, 70.0),
    ]
    hourly_df = frame(
        spark,
        "sensor_set_id string, weather_time timestamp, direct_radiation double, shortwave_radiation double",
        [("s", at(time), *values) for time, *values in hourly_rows],
    )
    sensors_df = frame(spark, "sensor_id string, sensor_set_id string", [("z", "s")])
    series_df = charts.build_chart_series(docs_df, sets, sensors_df, hourly_df)
    assert collect_tuples(
        series_df, "point_time", "levels", "direct_radiation", "shortwave_radiation"
    ) == [
        (at("09:45"), [1], None, None),
        (at("10:00"), [], 30.0, 40.0),
        (at("10:30"), [1], 30.0, 40.0),
        (at("11:00"), [1], None, 50.0),
        (at("11:45"), [1], None, 50.0),
        (at("12:00"), [], 60.0, 70.0),
    ]


@pytest.mark.parametrize(
    ("sunrise", "sunset", "indexes"),
    [
        ("06:07:30", "06:37:30", (0, 3)),
        ("06:37:30", "06:22:30", (2, 1)),
        (None, None, (0, 3)),
    ],
)
def test_sunrise_and_sunset_frame_tie_breaking(spark, sets, sunrise, sunset, indexes):
    docs_df = make_level_docs(
        spark, *(("a", time, None) for time in ("06:00", "06:15", "06:30", "06:45"))
    )
    daily_df = frame(
        spark,
        "daily_weather",
        [(DAY, "s", sunrise and at(sunrise), sunset and at(sunset))],
    )
    assert collect_tuples(
        charts.find_sun_frames(docs_df, sets, daily_df), "sunrise_index", "sunset_index"
    ) == [indexes]
    assert charts.get_daylight_frames(docs_df, sets, daily_df).count() == len(
        range(indexes[0], indexes[1] + 1)
    )


def test_renders_raster_at_given_timestamp(spark, sets):
    positions = [("a", 0.5, 0.5), ("b", 0.5, 2.5), ("blind", 0.5, 1.5)]
    sensor_schema = "sensor_id string, position_x_ft double, position_y_ft double, sensor_set_id string"
    sensors_df = frame(
        spark, sensor_schema, [(*position, "s") for position in positions]
    )
    docs_df = make_level_docs(
        spark,
        ("a", "12:00", 100),
        ("b", "12:00", 0),
        ("blind", "12:00", None),
        ("unlisted", "20:00", 200),
    )
    raster_df = heatmap.render_rasters_at(docs_df, sensors_df, sets, at("12:00"))
    cells = {(row["cell_x"], row["cell_y"]): row for row in collect_dicts(raster_df)}
    assert len(cells) == 133 * 33
    assert cells[0, 0]["intensity"] == pytest.approx(400 / 4.25)
    assert [cells[1, 0][name] for name in ("intensity", "red", "green", "blue")] == [
        50,
        87,
        91,
        76,
    ]
    assert (
        heatmap.render_rasters_at(docs_df, sensors_df, sets, at("20:00")).count() == 0
    )


SMALL_TILES = heatmap.Grid(block_size=2, span_seconds=4 * 3600)
SMALL_BLOCK_QUERIES = {
    "heatmap_field_per_frame": lambda series_df, *_: heatmap.summarize_fields(
        series_df, SMALL_TILES
    ),
    "yard_exposure_map": lambda series_df, *_: heatmap.build_exposure_map(
        series_df, SMALL_TILES
    ),
    "yard_sun_hours": lambda series_df, *_: heatmap.build_sun_hours_map(
        series_df, SMALL_TILES
    ),
    "interpolation_cross_check": lambda series_df, *_: cross_check.cross_validate_sensors(
        series_df, SMALL_TILES
    ),
    "heatmap_raster": lambda _, *tables: heatmap.render_brightest_rasters(
        *tables, SMALL_TILES
    ),
    "heatmap_frame_points": lambda _, *tables: charts.build_frame_points(
        *tables, block_size=2
    ),
    "sensor_daily_coverage": lambda _, *tables: quality.compute_daily_coverage(
        *tables, block_size=2
    ),
}


@pytest.mark.parametrize("name", SMALL_BLOCK_QUERIES)
def test_results_are_independent_of_block_size(spark, awkward_dir, name):
    docs_df, sensors_df, sets_df = map(
        Dataset(spark, awkward_dir).read, ("level_docs", "sensors", "sensor_sets")
    )
    series_df = heatmap.build_heatmap_series(docs_df, sensors_df, SMALL_TILES)
    assert collect_tuples(series_df.select("blocks").distinct()) == [(1,), (2,)]
    expected = connect_duckdb(awkward_dir).sql(load_expected_sql(name)).to_arrow_table()
    assert_same_rows(
        SMALL_BLOCK_QUERIES[name](series_df, docs_df, sensors_df, sets_df), expected
    )


def test_colocated_sensors_are_aggregated_before_replication_to_other_blocks(
    spark, monkeypatch
):
    y_positions = [1.0] * 39 + [3.0]
    sensors = [
        (f"a{n}", 1.0, y, None, None, None, None, None, "s")
        for n, y in enumerate(y_positions)
    ]
    docs = [
        (f"a{n}", at("12:00"), 100 if y == 1 else 709, "s")
        for n, y in enumerate(y_positions)
    ]
    series_df = heatmap.build_heatmap_series(
        frame(spark, "level_docs", docs), frame(spark, "sensors", sensors), SMALL_TILES
    )
    tile_inputs = []
    over_tiles = cross_check.over_tiles
    monkeypatch.setattr(
        cross_check,
        "over_tiles",
        lambda df, *args: tile_inputs.append(df) or over_tiles(df, *args),
    )
    result_df = cross_check.cross_validate_sensors(series_df, SMALL_TILES)
    # The 38 colocated neighbours each have weight 4 and the sensor 2 ft away has 1/4: (15200 + 709/4) / 152.25 = 101.
    assert collect_tuples(
        result_df, "mean_level", "mean_estimate", "mean_abs_error"
    ) == [(100, 101, 1)] * 39 + [(709, 100, 609)]
    assert tile_inputs[0].count() == 40 + 2 * 20


@pytest.mark.parametrize(
    "name",
    [
        "levels_chart_series",
        "chart_day_axes",
        "sunrise_sunset_frames",
        "heatmap_frame_points",
    ],
)
def test_set_and_day_query_matches_filtered_full_result(spark, awkward_dir, name):
    full_result = connect_duckdb(awkward_dir).sql(load_expected_sql(name))
    expected = full_result.filter(
        "sensor_set_id = 'Yard' AND local_date = '2025-04-06'"
    ).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(
        getattr(dashboard, name)(spark, awkward_dir, "Yard", date(2025, 4, 6)), expected
    )


def test_single_day_query_prunes_lake_table_partitions(spark, awkward_dir, lake):
    for name in ("level_docs", "sensor_sets"):
        lake.table(name).append(Dataset(spark, awkward_dir).read(name))
    result_df = dashboard.local_day_levels(spark, lake.root)
    assert_same_rows(
        result_df,
        connect_duckdb(awkward_dir)
        .sql(load_expected_sql("local_day_levels"))
        .to_arrow_table(),
    )
    assert all(
        "day=2025-03" in path for path in result_df.inputFiles() if "level_docs" in path
    )
