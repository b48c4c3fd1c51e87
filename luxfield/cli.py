"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from luxfield.functions.times import timestamp_lit, wall_clock
from luxfield.jobs import exports, ingest, maintenance, metadata, warehouse, weather
from luxfield.jobs.cycle import run_cycle
from luxfield.operators.documents import with_level_doc_id
from luxfield.operators.live import live_readings
from luxfield.plans.directory import discover_queries
from luxfield.session import build_session
from luxfield.sources import pattern, topic
from luxfield.sources.catalog import LAYOUTS, Lake
from luxfield.sources.datasets import INPUT_SCHEMAS, Dataset
from luxfield.sources.responses import read_response_files
from luxfield.sources.table import Stamp
from luxfield.streaming import live as live_streams
from luxfield.streaming import monitoring, watermarked
from luxfield.streaming import warehouse as warehouse_streams
from luxfield.streaming.batches import append_to_folder, append_and_count_late_rows


def _make_topic_stream_job(
    start: Callable[..., StreamingQuery],
) -> Callable[..., StreamingQuery]:
    """Adapt a live-readings job to consume the topic, since the history table is rewritten and cannot be streamed."""
    return wraps(start)(
        lambda messages_df, lake, every: start(live_readings(messages_df), lake, every)
    )


# Job name -> (function that starts the stream, source table).
STREAMING_JOBS = {
    "land": (warehouse_streams.land_messages, "topic_messages"),
    "clean": (warehouse_streams.clean_messages, "raw_messages"),
    "minutes": (warehouse_streams.keep_first_samples, "light_readings"),
    "quarter-hours": (warehouse_streams.keep_quarter_hours, "light_readings"),
    "marked-minutes": (warehouse_streams.downsample_with_marks, "light_readings"),
    "hourly-light": (warehouse_streams.keep_hourly_light, "light_readings"),
    "distinct-messages": (live_streams.drop_redeliveries, "topic_messages"),
    "process": (live_streams.process_messages, "topic_messages"),
    "statuses": (live_streams.classify_statuses, "topic_messages"),
    "last-values": (
        _make_topic_stream_job(live_streams.keep_last_values),
        "topic_messages",
    ),
    "change-feed": (
        _make_topic_stream_job(live_streams.publish_changes),
        "topic_messages",
    ),
    "ping-counts": (monitoring.count_pings, "topic_messages"),
    "ping-alerts": (monitoring.watch_pings, "topic_messages"),
    "sessions": (monitoring.track_sessions, "light_readings"),
}

# Job name -> (watermarked transformation, source table).
WATERMARKED_QUERIES = {
    "minutes": (watermarked.closed_minutes, "light_readings"),
    "quarter-hours": (watermarked.closed_quarter_hours, "light_readings"),
    "distinct-messages": (watermarked.first_deliveries, "topic_messages"),
    "ping-counts": (watermarked.closed_ping_metrics, "topic_messages"),
}

Option = tuple[str, dict]
Command = Callable[[Lake, Namespace], object]
COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}

DATA_OPTION = (
    "--data",
    {"help": "folder of input tables, if they are not in the lake"},
)
OUT_OPTION = ("--out", {"required": True, "help": "a new folder to write to"})
GRAINS_OPTION = (
    "--grains",
    {"nargs": "+", "choices": weather.GRAINS, "default": weather.GRAINS},
)
PAGE_SIZE_OPTION = (
    "--page-size",
    {"type": int, "help": "export only this many rows and their ties"},
)
SNAPSHOTS_OPTION = (
    "--snapshots",
    {"required": True, "help": "the folder that holds the snapshots"},
)
TABLE_ARGUMENT = ("table", {"choices": LAYOUTS, "metavar": "table"})
SET = ("--set", {"dest": "sensor_set_id", "help": "only this sensor set"})
KAFKA_OPTION = (
    "--kafka",
    {
        "nargs": 2,
        "metavar": ("SERVERS", "TOPIC"),
        "help": "read topic messages from Kafka",
    },
)
TRIGGER_INTERVAL_OPTION = (
    "--every",
    {
        "help": "keep running at this interval, such as '1 minute'; by default, stop once caught up"
    },
)

# Optional arguments accepted by some predefined queries.
QUERY_OPTIONS = (
    SET,
    (
        "--day",
        {"dest": "day", "type": date.fromisoformat, "help": "only this local day"},
    ),
    (
        "--at",
        {
            "dest": "frame_time",
            "type": datetime.fromisoformat,
            "help": "the frame to draw",
        },
    ),
    (
        "--since",
        {
            "dest": "since",
            "type": datetime.fromisoformat,
            "help": "the bookmark of an export",
        },
    ),
    (
        "--cut",
        {
            "dest": "cut",
            "type": datetime.fromisoformat,
            "help": "the end of a model's training data",
        },
    ),
)


def _make_flag_option(name: str, help_text: str) -> Option:
    return name, {"action": "store_true", "help": help_text}


def command(*options: Option) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand named after it, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


def _get_input_dataset(lake: Lake, args: Namespace) -> Dataset:
    return Dataset(lake.spark, args.data or lake.root)


@command(
    DATA_OPTION,
    ("tables", {"nargs": "+", "choices": INPUT_SCHEMAS, "metavar": "table"}),
)
def load(lake: Lake, args: Namespace):
    """Overwrite lake tables with the Parquet tables of the same names."""
    for name in args.tables:
        df = _get_input_dataset(lake, args).read(name)
        lake.table(name).overwrite(
            with_level_doc_id(df) if name == "level_docs" else df
        )


@command(
    ("table", {"choices": ("sensors", "sensor_sets")}),
    ("file", {"help": "a JSON array of objects"}),
)
def reload(lake: Lake, args: Namespace):
    """Overwrite the sensor or sensor set metadata from a JSON file."""
    return (
        "loaded"
        if metadata.reload_list(args.file, lake.table(args.table))
        else "no such file; nothing changed"
    )


@command(
    (
        "bodies",
        {"help": "Parquet with payload and ingestion_time; each path is screened once"},
    )
)
def screen(lake: Lake, args: Namespace):
    """Append valid request bodies to the raw table and quarantine invalid ones."""
    bodies_df = lake.spark.read.schema(INPUT_SCHEMAS["raw_messages"]).parquet(
        args.bodies
    )
    timestamped_df = bodies_df.withColumn(
        "ingestion_time", coalesce("ingestion_time", timestamp_lit(args.now))
    )
    ingest.validate_and_route_bodies(
        timestamped_df,
        lake.table("raw_messages"),
        lake.table("refused_bodies"),
        Stamp(args.bodies, 0),
    )


@command(
    ("first_day", {"type": date.fromisoformat}),
    ("--days", {"type": int, "default": 1}),
    ("--sensors", {"type": int, "default": 4}),
    ("--zone", {"default": "UTC"}),
)
def post_pattern(lake: Lake, args: Namespace):
    """Append synthetic messages with the test light pattern to the raw table."""
    readings_df = pattern.generate_light_pattern(
        lake.spark, args.first_day, args.zone, args.sensors, args.days
    )
    lake.table("raw_messages").append(
        pattern.to_messages(readings_df).withColumn(
            "ingestion_time", timestamp_lit(args.now)
        )
    )


@command(
    _make_flag_option(
        "--strict", "fail on an unreadable time or intensity instead of quarantining it"
    )
)
def clean(lake: Lake, args: Namespace):
    """Parse new raw messages and append their readings."""
    tables = map(lake.table, ("raw_messages", "light_readings", "rejected_readings"))
    return warehouse.clean_new_messages(*tables, args.now, args.strict).count()


@command(
    _make_flag_option("--inclusive", "also take samples exactly at a sensor's mark")
)
def downsample(lake: Lake, args: Namespace):
    """Merge the first sample of each new minute into the minute table."""
    warehouse.downsample_new_readings(
        lake.table("light_readings"), lake, args.now, args.inclusive
    )


@command()
def backfill(lake: Lake, args: Namespace):
    """Backfill the minute table with readings that arrived too late for downsampling."""
    return warehouse.backfill_minutes(
        lake.table("light_readings"), lake.table("minute_readings"), args.now
    ).count()


@command()
def deduplicate(lake: Lake, args: Namespace):
    """Write the readings deduplicated by sensor and timestamp."""
    warehouse.deduplicate_readings(
        lake.table("light_readings"), lake.table("distinct_readings")
    )


@command()
def rebuild(lake: Lake, args: Namespace):
    """Rebuild the readings, minute and quarter-hour tables from all raw messages."""
    warehouse.rebuild_levels(lake.table("raw_messages"), lake, args.now)


@command(
    PAGE_SIZE_OPTION,
    _make_flag_option(
        "--whole-buckets",
        "average all minutes of a quarter hour, not only the changed ones",
    ),
)
def export_levels(lake: Lake, args: Namespace):
    """Upsert chart documents for the quarter-hour buckets that changed since the last export."""
    minute_table = lake.table("minute_readings")
    docs_table = lake.table("level_docs")
    return exports.export_levels(
        minute_table,
        docs_table,
        lake.bookmark("levels"),
        args.now,
        args.whole_buckets,
        args.page_size,
    )


@command()
def cycle(lake: Lake, args: Namespace):
    """Run the clean, downsample and export-levels jobs in sequence."""
    return run_cycle(lake.table("raw_messages"), lake, args.now)


@command(
    DATA_OPTION,
    GRAINS_OPTION,
    (
        "--files",
        {"help": "read the responses from sensor_set_id=<set>/*.json in this folder"},
    ),
)
def import_weather(lake: Lake, args: Namespace):
    """Merge landed weather responses into the weather tables."""
    if args.files:
        responses_df = read_response_files(lake.spark, args.files)
    else:
        responses_df = _get_input_dataset(lake, args).read("weather_responses")
    return weather.import_weather(
        responses_df, lake.table("sensor_sets").read(), lake, args.grains
    )


@command(
    GRAINS_OPTION,
    PAGE_SIZE_OPTION,
    _make_flag_option(
        "--by-update", "go by update time, so that corrections are exported too"
    ),
)
def export_weather(lake: Lake, args: Namespace):
    """Incrementally upsert weather documents, resuming from the last export."""
    daily_table = lake.table("daily_weather")
    hourly_table = lake.table("hourly_weather")
    return exports.export_weather(
        daily_table,
        hourly_table,
        lake,
        args.now,
        args.grains,
        args.by_update,
        args.page_size,
    )


@command(OUT_OPTION, SET)
def export_latest(lake: Lake, args: Namespace):
    """Export each sensor's latest values as JSON Lines."""
    exports.export_latest_values(
        lake.table("latest_state"), args.out, args.sensor_set_id
    )


@command(
    OUT_OPTION,
    (
        "--sensors-per-record",
        {"type": int, "help": "split updates into parts of about this size"},
    ),
)
def export_feed(lake: Lake, args: Namespace):
    """Export each sensor set's change feed as JSON Lines."""
    exports.export_change_feed(
        lake.table("live_readings"), args.out, args.sensors_per_record
    )


@command()
def refresh_alerts(lake: Lake, args: Namespace):
    """Fire the inactivity alerts that are due and list those not yet sent to the pager."""
    return monitoring.fire_alerts(lake, args.now)


@command(SNAPSHOTS_OPTION, ("tables", {"nargs": "+", "metavar": "table"}))
def backup(lake: Lake, args: Namespace):
    """Copy tables into a new snapshot."""
    paths = {name: lake.path(name) for name in args.tables}
    return maintenance.backup_tables(lake.spark, paths, args.snapshots, args.now)


@command(
    SNAPSHOTS_OPTION,
    ("--keep-days", {"type": int, "default": maintenance.SNAPSHOT_RETENTION_DAYS}),
)
def drop_snapshots(lake: Lake, args: Namespace):
    """Drop snapshots older than the retention period and list their directories."""
    return maintenance.drop_old_snapshots(
        lake.spark, args.snapshots, args.now, args.keep_days
    )


@command(("snapshot", {"help": "the folder of one snapshot"}))
def restore(lake: Lake, args: Namespace):
    """Restore lake tables from a snapshot, overwriting their current contents."""
    return maintenance.restore_tables(lake.spark, args.snapshot, lake.root)


@command(("--keep-days", {"type": int, "default": maintenance.RAW_RETENTION_DAYS}))
def expire(lake: Lake, args: Namespace):
    """Delete raw messages older than the retention period."""
    return maintenance.expire_rows(lake.table("raw_messages"), args.now, args.keep_days)


@command(
    ("sensor_set_id", {}),
    ("--tables", {"nargs": "+", "choices": LAYOUTS, "metavar": "table"}),
)
def purge(lake: Lake, args: Namespace):
    """Delete a sensor set from the given tables (default: all tables with a sensor_set_id or payload column)."""
    default_table_names = (
        name
        for name, layout in LAYOUTS.items()
        if {"sensor_set_id", "payload"} & set(layout.schema.names)
    )
    tables = {
        name: lake.table(name)
        for name in args.tables or default_table_names
        if lake.table(name).version()
    }
    return maintenance.purge_set(lake.spark, tables, args.sensor_set_id)


@command(TABLE_ARGUMENT)
def compact(lake: Lake, args: Namespace):
    """Compact daily or hourly partitions that appends have fragmented across many directories."""
    return lake.table(args.table).compact()


@command(TABLE_ARGUMENT)
def superseded(lake: Lake, args: Namespace):
    """List the data directories that a table no longer references."""
    return lake.table(args.table).superseded_folders()


def _read_input_stream(
    lake: Lake,
    args: Namespace,
    table_name: str,
    checkpoint_path: str,
    in_portions: bool,
) -> DataFrame:
    if not args.kafka:
        return _get_input_dataset(lake, args).stream(
            table_name, checkpoint_path, in_portions
        )
    if table_name != "topic_messages":
        raise SystemExit(
            f"{args.job} reads {table_name}, which does not come from Kafka"
        )
    return topic.stream_kafka(lake.spark, *args.kafka, in_portions)


@command(
    ("job", {"choices": STREAMING_JOBS}),
    DATA_OPTION,
    KAFKA_OPTION,
    TRIGGER_INTERVAL_OPTION,
)
def stream(lake: Lake, args: Namespace):
    """Run a streaming job that keeps lake tables up to date, accepting arbitrarily late data."""
    start, table_name = STREAMING_JOBS[args.job]
    checks_lateness = start is warehouse_streams.downsample_with_marks
    input_df = _read_input_stream(
        lake,
        args,
        table_name,
        lake.checkpoint(start.__name__),
        in_portions=not checks_lateness,
    )
    start(input_df, lake, every=args.every).awaitTermination()


@command(
    ("job", {"choices": WATERMARKED_QUERIES}),
    OUT_OPTION,
    ("--delay", {"default": "15 minutes", "help": "how long to wait for late rows"}),
    DATA_OPTION,
    KAFKA_OPTION,
    TRIGGER_INTERVAL_OPTION,
)
def emit(lake: Lake, args: Namespace):
    """Run a watermarked stream that appends finalized results to a Parquet directory."""
    transform, table_name = WATERMARKED_QUERIES[args.job]
    checkpoint_path = lake.checkpoint(f"emit-{args.job}")
    quarantine_query = None
    input_df = _read_input_stream(
        lake, args, table_name, checkpoint_path, in_portions=False
    )
    if table_name == "light_readings":
        input_df, clock_skewed_df = watermarked.split_by_clock_skew(
            input_df, current_timestamp() if args.every else timestamp_lit(args.now)
        )
        quarantine_query = append_to_folder(
            clock_skewed_df,
            lake.path(f"misdated/{args.job}"),
            f"{checkpoint_path}/misdated",
            args.every,
        )
    late_row_count = append_and_count_late_rows(
        transform(input_df, args.delay), args.out, checkpoint_path, args.every
    )
    if quarantine_query:
        quarantine_query.awaitTermination()
    return f"{late_row_count} late rows dropped"


@command()
def queries(lake: Lake, args: Namespace):
    """List the predefined queries."""
    return [
        f"{name}: {query_fn.__doc__}" for name, query_fn in discover_queries().items()
    ]


@command(
    ("name", {"choices": discover_queries(), "metavar": "name"}),
    DATA_OPTION,
    *QUERY_OPTIONS,
    ("--out", {"help": "write Parquet to this new folder"}),
)
def query(lake: Lake, args: Namespace):
    """Run a predefined query and show or save the result."""
    query_fn = discover_queries()[args.name]
    accepted_params = inspect.signature(query_fn).parameters
    for flag, settings in QUERY_OPTIONS:
        if (
            getattr(args, settings["dest"]) is not None
            and settings["dest"] not in accepted_params
        ):
            raise SystemExit(f"{args.name} does not take {flag}")
    query_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in accepted_params and value is not None
    }
    result_df = query_fn(lake.spark, args.data or lake.root, **query_kwargs)
    return result_df.write.parquet(args.out) if args.out else result_df


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="luxfield", description="Light-sensor and weather analytics on Spark."
    )
    parser.add_argument(
        "--lake", default="lake", help="root folder of the tables that the jobs keep"
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=wall_clock(),
        help="run as of this time",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, settings in options:
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("luxfield").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    result = handler(Lake(build_session(), args.lake), args)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)
