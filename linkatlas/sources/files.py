"""Read and write text, CSV and Parquet files with explicit schemas. A path may be a file or a directory."""

from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linkatlas.schemas import column_names
from linkatlas.sources.storage import (
    exists,
    read_first_bytes,
    overwrite_writer,
    require_path,
)

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can treat as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read the Parquet files under ``path``, or return an empty DataFrame if it doesn't exist."""
    if not exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and return a DataFrame that reads the written files."""
    overwrite_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read lines from the plain or gzipped text files under ``path``. LF or CRLF ends a line; a bare CR doesn't."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    line = F.col("value")
    return lines.select(
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias(column)
    )


def write_lines(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite a directory of text files with a single-column DataFrame."""
    overwrite_writer(lines).text(path, compression=compression)


def read_csv(
    spark: SparkSession, path: str, schema: str, description: str, header: bool = True
) -> DataFrame:
    """Read the columns of ``schema`` from a CSV file as strings. Empty values become null.

    With a header, columns may be in any order, extra columns are ignored, and each file's line separator (LF or CRLF)
    is detected from its header. Quoted line breaks are preserved. ``description`` names the file in error messages.
    """
    require_path(spark, path, description)
    required_cols = column_names(schema)
    files_by_line_sep = defaultdict(list)
    for uri in spark.read.text(path).inputFiles() if header else []:
        file = unquote(uri)
        is_crlf = read_first_bytes(spark, file).partition(b"\n")[0].endswith(b"\r")
        files_by_line_sep["\r\n" if is_crlf else "\n"].append(file)

    def read_files(line_sep: str, files: list[str]) -> DataFrame:
        # Set lineSep explicitly: with auto-detection, the parser also rewrites line breaks inside quoted values.
        options = {
            **_CSV_OPTIONS,
            "header": header,
            "multiLine": True,
            "lineSep": line_sep,
        }
        actual_cols = (
            spark.read.options(**options).csv(files).columns
            if header
            else required_cols
        )
        if missing := [name for name in required_cols if name not in actual_cols]:
            raise ValueError(
                f"The {description} at {path} lacks the column {', '.join(missing)}; its header has {actual_cols}"
            )
        read_schema = StructType(
            [StructField(name, StringType()) for name in actual_cols]
        )
        return (
            spark.read.options(**options)
            .csv(files, schema=read_schema, enforceSchema=False)
            .select(*required_cols)
        )

    return reduce(
        DataFrame.union,
        (read_files(*group) for group in (files_by_line_sep or {"\n": [path]}).items()),
    )


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite a directory of CSV files. Values round-trip through ``read_csv``, except empty strings become null."""
    overwrite_writer(df).options(**_CSV_OPTIONS, header=header, quoteAll=header).csv(
        path
    )
