"""Run small Python generators in Spark tasks, for file and socket I/O that has no built-in Spark function."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 4096
BATCH_CHARACTERS = 8 << 20


def flat_map(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as tuples, emitting its output in size-bounded Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        buffer, buffered_chars = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffered_chars += sum(len(value) for value in row if isinstance(value, str))
            if len(buffer) >= BATCH_ROWS or buffered_chars >= BATCH_CHARACTERS:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def open_folder(uri: str) -> fs.FileSystem:
    """Return a PyArrow file system rooted at a Hadoop-style URI, so Python tasks can use relative paths."""
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return fs.SubTreeFileSystem(path, filesystem)
