"""Report storage usage and plan small-file compaction from the directory listings of past exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import first_matching_label
from orderstow.functions.values import sum_or_zero
from orderstow.operators.ordered import with_positions
from orderstow.schema import BYTES_PER_MB
from orderstow.sources.formats import FORMAT_NAMES, FORMATS, TARGET_FILE_BYTES


def get_latest_file_listing(listings: DataFrame) -> DataFrame:
    """Return one row per file with its latest size.

    ``format_name`` is null for marker files, hidden files and files in unrecognized folders.
    """
    is_data_file = ~F.substring("file_name", 1, 1).isin("_", ".")
    format_name = first_matching_label(
        {fmt.name: F.col("folder") == fmt.folder for fmt in FORMATS}
    )
    latest_size = F.max(F.struct("listed_at", "size_bytes"))["size_bytes"]
    return (
        listings.groupBy("export_id", "folder", "file_name")
        .agg(F.coalesce(latest_size, F.lit(0)).alias("size_bytes"))
        .select(
            "export_id",
            F.when(is_data_file, format_name).alias("format_name"),
            "file_name",
            "size_bytes",
        )
    )


def summarize_export_sizes(listings: DataFrame) -> DataFrame:
    """Return the data file count and total size per export and format, with zeros for formats not written."""
    sizes_by_format = {
        name: F.when(F.col("format_name") == name, F.col("size_bytes"))
        for name in FORMAT_NAMES
    }
    format_stats = [
        F.struct(
            F.lit(name).alias("format_name"),
            F.count(size).alias("file_count"),
            sum_or_zero(size).alias("size_bytes"),
        )
        for name, size in sizes_by_format.items()
    ]
    return (
        get_latest_file_listing(listings)
        .groupBy("export_id")
        .agg(F.inline(F.array(format_stats)))
        .withColumn("storage_mb", F.col("size_bytes") / BYTES_PER_MB)
    )


def plan_compaction_groups(
    listings: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Assign small files, in name order, to compaction groups of about ``target_bytes`` per export and format.

    A file is small if it is under half the target size, so no group exceeds the target by more than 50%.
    Single-file groups are omitted. The input may be arbitrarily skewed toward one export.
    """
    small_files = get_latest_file_listing(listings).filter(
        F.isnotnull("format_name") & (F.col("size_bytes") < target_bytes // 2)
    )
    group_no = F.call_function("div", F.col("position"), F.lit(target_bytes))
    return (
        with_positions(
            small_files,
            ["export_id", "format_name"],
            ["file_name"],
            weight="size_bytes",
        )
        .groupBy("export_id", "format_name", group_no.alias("group_no"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("size_bytes"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .filter(F.col("file_count") > 1)
    )
