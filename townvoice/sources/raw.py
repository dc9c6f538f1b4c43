"""Read and validate raw Parquet tables from upstream systems."""

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from townvoice.schemas import TABLES
from townvoice.sources import files
from townvoice.sources.tables import Table

# Allowed casts, as (target types, source types) pairs.
_COMPATIBLE_TYPES = (
    (FractionalType, NumericType),
    (IntegralType, IntegralType),
    ((DateType, TimestampNTZType), (TimestampType, TimestampNTZType)),
)

# Sentinel value for each source type, outside the range of real data.
_SENTINEL_LITERALS = {
    "string": "'\U0010ffff'",
    "double": "1.7e308D",
    "float": "3.4e38F",
    "bigint": f"{2**63 - 1}L",
    "int": f"{2**31 - 1}",
    "smallint": "32767S",
    "tinyint": "127Y",
    "date": "DATE '9999-12-31'",
    "timestamp": "TIMESTAMP '9999-12-31'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31'",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    return actual == expected or any(
        isinstance(expected, target) and isinstance(actual, source)
        for target, source in _COMPATIBLE_TYPES
    )


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select and cast columns to match `schema`, or raise a `SchemaError` listing all mismatches."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    if df.schema == schema:
        return df
    return df.select([col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def _get_sentinel_literal(dtype: str) -> str:
    fallback = "array()" if dtype.startswith("array") else "0"
    return _SENTINEL_LITERALS.get(dtype, f"CAST({fallback} AS {dtype})")


def _validate_file_schemas(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise a `SchemaError` if any file at `path` is incompatible with `schema`.

    Footers are read on the executors. Schema merging detects type conflicts, but not columns that
    are missing from only some files. To find those, each column defaults to a sentinel outside the
    range of real data. Filtering on the sentinel lets footer statistics prune files that have the
    column, and any file that returns the sentinel is validated individually.
    """
    try:
        options = {"pathGlobFilter": files.PARQUET_GLOB}
        merged_df = spark.read.options(mergeSchema=True, **options).parquet(path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"{path}: its files store a column with different types"
        ) from error
    conform_to_schema(merged_df, schema, path)

    source_dtypes = merged_df.select(schema.names).dtypes
    defaults = {name: _get_sentinel_literal(dtype) for name, dtype in source_dtypes}
    fields = [
        StructField(
            name, DataType.fromDDL(dtype), metadata={"EXISTS_DEFAULT": defaults[name]}
        )
        for name, dtype in source_dtypes
    ]
    df = spark.read.options(**options).schema(StructType(fields)).parquet(path)
    flagged_df = df.filter(
        " OR ".join(f"`{name}` = {value}" for name, value in defaults.items())
    )
    for (uri,) in flagged_df.select("_metadata.file_path").distinct().collect():
        conform_to_schema(spark.read.parquet(unquote(uri)), schema, unquote(uri))


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files at `path`, validating each against `schema` and ignoring other files.

    The path may also hold a `Table`, such as an ingested dump. A directory with no Parquet files
    returns an empty DataFrame.
    """
    table = Table(spark, path)
    if files.exists(spark, path) and not table.exists():
        return spark.createDataFrame([], schema)
    df = table.read()
    if len(df._jdf.inputFiles()) > 1:
        _validate_file_schemas(spark, path, schema)
    return conform_to_schema(df, schema, path)


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema.

    Unlike `read_layer`, this does not run a Spark job to validate the files first, so it suits
    reports over tables that have already been validated.
    """
    reader = spark.read.schema(TABLES[table_name]).option(
        "pathGlobFilter", files.PARQUET_GLOB
    )
    return reader.parquet(get_table_path(data_dir, table_name))
