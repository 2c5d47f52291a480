"""Read order datasets written by other tools and conform them to the order schema.

For example, pandas stores the quantity as a 64-bit integer and a nullable rating as a float.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstow.functions.values import known
from orderstow.schema import ORDER_TYPES
from orderstow.sources import files
from orderstow.sources.formats import CSV, JSON, StorageFormat

_TEXT_SCHEMA = ", ".join(
    f"{name} {'double' if dtype == 'int' else dtype}"
    for name, dtype in ORDER_TYPES.items()
)


def read_orders(
    spark: SparkSession, path: str, storage: StorageFormat, one_line_each: bool = False
) -> DataFrame:
    """Read orders from a file or directory, accepting any numeric type that casts losslessly to the order schema.

    A CSV file must list the order columns in its header and may use LF or CRLF line endings. It is read by a single
    task unless ``one_line_each`` guarantees that no record spans multiple lines. Extra columns keep their positions
    and, in CSV, are read as strings. In JSON they follow the order columns, and inferring their types takes a scan.
    """
    if not files.has_data(spark, path):
        raise FileNotFoundError(f"no {storage.name} files in {path}")
    reader = spark.read.options(
        **{
            name: value
            for name, value in storage.read_options.items()
            if name != "lineSep"
        }
    )
    if storage is CSV:
        reader = reader.options(multiLine=not one_line_each, enforceSchema=False)
    raw_df = reader.load(path, storage.source)
    if storage in (CSV, JSON):
        declared_fields = {
            field.name: field for field in StructType.fromDDL(_TEXT_SCHEMA)
        }
        source_fields = {
            field.name: declared_fields.get(field.name, field)
            for field in raw_df.schema
        }
        fields = source_fields if storage is CSV else declared_fields | source_fields
        raw_df = reader.load(path, storage.source, StructType(list(fields.values())))
    return raw_df.withColumns(
        {name: _cast_lossless(name, dtype) for name, dtype in ORDER_TYPES.items()}
    )


def _cast_lossless(name: str, dtype: str) -> Column:
    if dtype != "int":
        return F.col(name).cast(dtype)
    value = known(F.col(name).cast("double"))
    cast_error = F.raise_error(
        F.concat(F.lit(f"{name} is not a 32-bit integer: "), value.cast("string"))
    )
    return F.when(
        F.equal_null(value.try_cast("int"), value), value.try_cast("int")
    ).otherwise(cast_error)
