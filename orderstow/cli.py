"""Order analytics and storage-format comparison on Spark. Each command runs one job and shows its result."""

import argparse
import logging
import platform
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderstow.operators.rollups import aggregate_sales
from orderstow.operators.scorecard import summarize_runs
from orderstow.plans import forecast, lookalike
from orderstow.plans.compaction import compact_avro
from orderstow.plans.comparison import (
    benchmark_presets,
    benchmark_synthetic,
    compare_codecs,
    compare_formats,
    warm_up,
)
from orderstow.plans.daily_totals import apply_daily_batches
from orderstow.plans.erasure import erase_customers
from orderstow.plans.export import (
    export_validated_avro,
    export_in_date_order,
    export_orders,
    verify_export,
)
from orderstow.plans.ingest import (
    consolidate,
    load_files,
    load_records,
    get_record_statuses,
)
from orderstow.plans.reports import publish_latest_reports
from orderstow.plans.sizing import (
    DEFAULT_TARGET_BYTES,
    estimate_export_sizes,
    generate_to_size,
)
from orderstow.plans.upsert import merge_feed
from orderstow.queries.catalogue import get_all_queries
from orderstow.schema import PRESET_ROWS
from orderstow.session import build_session, create_local_dataframe
from orderstow.sources.foreign import read_orders
from orderstow.sources.formats import FORMATS, find_format, write_and_read
from orderstow.sources.landed_csv import decode_csv
from orderstow.sources.landed_json import decode_json
from orderstow.sources.landing_folder import LANDING_FORMATS, decode_folder
from orderstow.sources.layouts import BY_CATEGORY_AND_YEAR, with_order_year
from orderstow.sources.run_history import RunHistory
from orderstow.sources.synthetic import DEFAULT_SEED, generate_orders
from orderstow.sources.tables import (
    read_benchmark_history,
    read_landing_tables,
    read_table,
    stream_table,
)
from orderstow.sources.vocabulary import STANDARD_VOCABULARY, Vocabulary
from orderstow.streaming.avro_loader import AvroLoader
from orderstow.streaming.category_totals import LiveCategoryTotals
from orderstow.streaming.daily_changes import DailyChanges
from orderstow.streaming.fanout import FormatFanout
from orderstow.streaming.latest_orders import LatestOrders
from orderstow.streaming.text_loader import TextLoader

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]
Option = tuple[str, dict]

_STREAMING_JOBS = {
    "latest-orders": (LatestOrders, "order_feed"),
    "category-totals": (LiveCategoryTotals, "order_feed"),
    "daily-changes": (DailyChanges, "order_feed"),
    "fanout": (FormatFanout, "shop_orders"),
    "avro-to-parquet": (AvroLoader, "avro_files"),
    "csv-to-parquet": (partial(TextLoader, decode=decode_csv), "csv_files"),
    "json-to-parquet": (partial(TextLoader, decode=decode_json), "json_lines"),
}
_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def whole_number(text: str) -> int:
    number = int(text)
    if number < 0:
        raise ValueError(text)
    return number


def _option(name: str, **kwargs) -> Option:
    return name, kwargs


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


_OUTPUT_OPTION = _option(
    "--output", required=True, help="folder for everything that the job writes"
)
_TABLES_OPTION = _option("tables", help="folder that holds the input tables")
_ROWS_OPTION = _option("rows", type=whole_number, help="number of orders")
_FORMATS_OPTION = _option(
    "formats",
    nargs="*",
    default=[],
    help="formats to write, in any case (default: all four)",
)
_REPEATS_OPTION = _option(
    "--repeats",
    type=whole_number,
    default=1,
    help="runs per workload; the median time counts",
)
_BENCHMARK_OPTIONS = (
    _REPEATS_OPTION,
    _option("--history", help="folder of tables whose benchmark history gets this run"),
    _option(
        "--machine",
        default=platform.node(),
        help="name of this machine or cluster in the history",
    ),
)
_SEED_OPTION = _option(
    "--seed", type=int, default=DEFAULT_SEED, help="the same seed gives the same orders"
)
_GENERATOR_OPTIONS = (
    _SEED_OPTION,
    _option(
        "--value-lists",
        help="Parquet table of value lists (default: the standard lists)",
    ),
)
_DATASET_OPTIONS = (
    _option("dataset", help="file or folder of orders"),
    _option(
        "--stored-as",
        default="parquet",
        type=str.lower,
        choices=[fmt.folder for fmt in FORMATS],
    ),
    _option(
        "--one-line-each",
        action="store_true",
        help="no CSV field holds a line break, so files can be split",
    ),
)


def _build_generator_kwargs(spark: SparkSession, arguments: Arguments) -> dict:
    path = arguments.value_lists
    vocabulary = (
        Vocabulary.from_table(spark.read.parquet(path)) if path else STANDARD_VOCABULARY
    )
    return {"seed": arguments.seed, "vocabulary": vocabulary}


def _prepare_benchmark(spark: SparkSession, arguments: Arguments) -> dict:
    warm_up(spark)
    history = (
        RunHistory(arguments.history, arguments.machine) if arguments.history else None
    )
    return {"repeats": arguments.repeats, "history": history}


def _read_dataset(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return read_orders(
        spark,
        arguments.dataset,
        find_format(arguments.stored_as),
        arguments.one_line_each,
    )


def _read_orders_and_feed(spark: SparkSession, arguments: Arguments) -> list[DataFrame]:
    return [
        read_table(spark, arguments.tables, name)
        for name in ("shop_orders", "order_feed")
    ]


@_command(
    "benchmark",
    _option(
        "--rows",
        type=whole_number,
        default=PRESET_ROWS["full"],
        help="number of orders",
    ),
    *_GENERATOR_OPTIONS,
    *_BENCHMARK_OPTIONS,
    _OUTPUT_OPTION,
)
def _cmd_benchmark(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Generate and profile orders, compare the four formats on them, and publish results and report."""
    kwargs = _build_generator_kwargs(spark, arguments) | _prepare_benchmark(
        spark, arguments
    )
    return benchmark_synthetic(spark, arguments.output, arguments.rows, **kwargs)


@_command(
    "preset",
    _option("names", nargs="+", type=str.lower, choices=PRESET_ROWS),
    *_GENERATOR_OPTIONS,
    *_BENCHMARK_OPTIONS,
    _OUTPUT_OPTION,
)
def _cmd_preset(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run the benchmark at preset sizes, keeping one report per preset."""
    kwargs = _build_generator_kwargs(spark, arguments) | _prepare_benchmark(
        spark, arguments
    )
    return benchmark_presets(spark, arguments.output, arguments.names, **kwargs)


@_command(
    "compare",
    *_DATASET_OPTIONS,
    _option("--test-type", default="general", help="names the report"),
    *_BENCHMARK_OPTIONS,
    _OUTPUT_OPTION,
)
def _cmd_compare(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compare the four formats on your own orders."""
    orders = _read_dataset(spark, arguments)
    return compare_formats(
        orders,
        arguments.output,
        arguments.test_type,
        **_prepare_benchmark(spark, arguments),
    )


@_command("codecs", *_DATASET_OPTIONS, _REPEATS_OPTION, _OUTPUT_OPTION)
def _cmd_codecs(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compare every codec of every format on your own orders."""
    orders = _read_dataset(spark, arguments)
    warm_up(spark)
    return compare_codecs(orders, arguments.output, arguments.repeats)


@_command(
    "generate", _ROWS_OPTION, _FORMATS_OPTION, *_GENERATOR_OPTIONS, _OUTPUT_OPTION
)
def _cmd_generate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Generate orders and save them in the chosen formats."""
    orders = generate_orders(
        spark, arguments.rows, **_build_generator_kwargs(spark, arguments)
    )
    return export_orders(orders, arguments.output, arguments.formats)


@_command(
    "target-size",
    _option(
        "--bytes",
        type=whole_number,
        default=DEFAULT_TARGET_BYTES,
        help="size on disk (default: 10 GiB)",
    ),
    *_GENERATOR_OPTIONS,
    _OUTPUT_OPTION,
)
def _cmd_target_size(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Generate a dataset of the target size on disk for each format."""
    return generate_to_size(
        spark,
        arguments.output,
        arguments.bytes,
        **_build_generator_kwargs(spark, arguments),
    )


@_command(
    "lookalike",
    *_DATASET_OPTIONS,
    _ROWS_OPTION,
    _FORMATS_OPTION,
    _SEED_OPTION,
    _OUTPUT_OPTION,
)
def _cmd_lookalike(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Save a profile of your orders and use it to generate synthetic orders without personal data."""
    profile_path = f"{arguments.output}/profile"
    lookalike.learn_profile(_read_dataset(spark, arguments), profile_path)
    orders = lookalike.generate_from_profile(
        spark, profile_path, arguments.rows, arguments.seed
    )
    return export_orders(orders, arguments.output, arguments.formats)


@_command(
    "export",
    *_DATASET_OPTIONS,
    _FORMATS_OPTION,
    _option("--export-id", help="give the same id to resume after a stop"),
    _OUTPUT_OPTION,
)
def _cmd_export(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Save your orders in the chosen formats."""
    return export_orders(
        _read_dataset(spark, arguments),
        arguments.output,
        arguments.formats,
        arguments.export_id,
    )


@_command(
    "verify", *_DATASET_OPTIONS, _option("export", help="output folder of an export")
)
def _cmd_verify(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Check every format of an export against your orders, listing mismatched columns first."""
    return verify_export(_read_dataset(spark, arguments), arguments.export).orderBy(
        "is_identical", "format_name"
    )


@_command(
    "erase",
    _option(
        "export", help="output folder of an export, whose files are changed for good"
    ),
    _option("customers", help="Parquet table with the column customer_id"),
)
def _cmd_erase(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Delete the given customers' orders from every format of an export."""
    return erase_customers(spark.read.parquet(arguments.customers), arguments.export)


@_command("estimate", *_DATASET_OPTIONS)
def _cmd_estimate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Estimate the disk space that your orders would take in each format."""
    return estimate_export_sizes(_read_dataset(spark, arguments))


@_command(
    "partition",
    *_DATASET_OPTIONS,
    _option("--category", help="rewrite only this category's folder"),
    _OUTPUT_OPTION,
)
def _cmd_partition(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write your orders as Parquet partitioned by category and year."""
    orders = with_order_year(_read_dataset(spark, arguments))
    layout = BY_CATEGORY_AND_YEAR
    if arguments.category is None:
        layout.write(orders, arguments.output)
    else:
        layout.rewrite_folder(orders, arguments.output, arguments.category)
    return aggregate_sales(layout.read(spark, arguments.output), *layout.folder_keys)


@_command(
    "sort",
    *_DATASET_OPTIONS,
    _option("--files", type=whole_number, help="number of files to write"),
    _OUTPUT_OPTION,
)
def _cmd_sort(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write your orders as Parquet sorted by date, and list each file's date range."""
    return export_in_date_order(
        _read_dataset(spark, arguments), arguments.output, arguments.files
    )


@_command("export-feed", _TABLES_OPTION, _OUTPUT_OPTION)
def _cmd_export_feed(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the feed as Avro, quarantining messages that fail strict schema validation."""
    return export_validated_avro(
        read_table(spark, arguments.tables, "order_feed"), arguments.output
    )


@_command(
    "ingest",
    _option("format", type=str.lower, choices=[fmt.folder for fmt in LANDING_FORMATS]),
    _option("folder", help="delivered files"),
    _OUTPUT_OPTION,
)
def _cmd_ingest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load a landing folder into Parquet, quarantining invalid records."""
    return load_records(
        decode_folder(spark, arguments.folder, find_format(arguments.format)),
        arguments.output,
    ).orders


@_command(
    "load",
    _option("files", nargs="+", help="CSV, JSON Lines or Avro files of any size"),
    _OUTPUT_OPTION,
)
def _cmd_load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load individual files into Parquet, and count their valid and invalid records."""
    statuses = get_record_statuses(load_files(spark, arguments.files, arguments.output))
    return (
        statuses.groupBy("file_name", "status").count().orderBy("file_name", "status")
    )


@_command("consolidate", _TABLES_OPTION, _OUTPUT_OPTION)
def _cmd_consolidate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Migrate the three landing tables into one Parquet table with one row per order."""
    return consolidate(
        *read_landing_tables(spark, arguments.tables), arguments.output
    ).orders


@_command("compact", _TABLES_OPTION, _OUTPUT_OPTION)
def _cmd_compact(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compact the landed Avro files into a few large files per day."""
    return compact_avro(
        read_table(spark, arguments.tables, "avro_files"), arguments.output
    )


@_command("merge", _TABLES_OPTION, _OUTPUT_OPTION)
def _cmd_merge(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Merge the feed into the stored orders."""
    return merge_feed(*_read_orders_and_feed(spark, arguments), arguments.output)


@_command("daily-totals", _TABLES_OPTION, _OUTPUT_OPTION)
def _cmd_daily_totals(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Add a snapshot of the category totals for each new day of the feed."""
    return apply_daily_batches(
        *_read_orders_and_feed(spark, arguments), arguments.output
    )


@_command(
    "stream",
    _option("job", choices=_STREAMING_JOBS),
    _TABLES_OPTION,
    _option(
        "--interval",
        help="keep running and look for new files this often, such as '1 minute'",
    ),
    _OUTPUT_OPTION,
)
def _cmd_stream(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a streaming job, or resume it from its output folder."""
    job_factory, table = _STREAMING_JOBS[arguments.job]
    return job_factory(spark, arguments.output).run(
        stream_table(spark, arguments.tables, table), arguments.interval
    )


@_command("report", _TABLES_OPTION, _OUTPUT_OPTION)
def _cmd_report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Publish the latest report of every test type in the benchmark history."""
    history = read_benchmark_history(spark, arguments.tables)
    publish_latest_reports(*history, arguments.output)
    return summarize_runs(*history)


@_command("train-forecast", _TABLES_OPTION, _OUTPUT_OPTION)
def _cmd_train_forecast(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train a model to predict run times from the full benchmark history, and save it."""
    return forecast.train(
        *read_benchmark_history(spark, arguments.tables), f"{arguments.output}/model"
    )


@_command(
    "forecast",
    _option("model", help="folder of a saved model"),
    _option("machine"),
    _ROWS_OPTION,
)
def _cmd_forecast(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Forecast the run times of a planned benchmark from a saved model."""
    run = {"machine": arguments.machine, "record_count": arguments.rows}
    planned_runs = create_local_dataframe(
        spark, [run], "machine string, record_count bigint"
    )
    return forecast.predict(forecast.load_model(spark, arguments.model), planned_runs)


@_command(
    "query",
    _option(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    ),
    _TABLES_OPTION,
    _option(
        "--output",
        help="also save the whole result as Parquet, in the folder result in here",
    ),
)
def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a predefined query on a folder of tables."""
    result = get_all_queries()[arguments.name](spark, arguments.tables)
    return (
        write_and_read(result, f"{arguments.output}/result")
        if arguments.output
        else result
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderstow", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master (default: that of spark-submit, else this machine)",
    )
    parser.add_argument(
        "--show", type=whole_number, default=20, help="rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, kwargs in options:
            subparser.add_argument(option, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderstow").setLevel(logging.INFO)
    try:
        arguments.run(build_session(arguments.master), arguments).show(
            arguments.show, truncate=60
        )
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        print(f"orderstow: {error}", file=sys.stderr)
        return 2
    return 0
