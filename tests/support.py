"""Helpers for building small test inputs and comparing results."""

import gzip
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkatlas.schemas import SNAPSHOT_TABLES


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(spark, rows, schema):
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_snapshot(folder, **tables):
    """Write a Parquet snapshot with the given rows and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in SNAPSHOT_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table_rows(snapshot, table_name):
    return pq.read_table(f"{snapshot}/{table_name}.parquet").to_pylist()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or row iterable to a multiset of tuples. Floats keep nine significant digits."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_sql(snapshot, sql):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SNAPSHOT_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{snapshot}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result, snapshot, sql):
    """Assert that the result has the same column names, types and rows as the DuckDB query, ignoring row order."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(snapshot, sql)
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert to_multiset(actual) == to_multiset(expected)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def warc_record(
    block, rec_type="response", uri="http://page.test/", date="2025-01-02T03:04:05Z"
):
    record_id = f"<urn:{zlib.crc32(block):x}>"
    headers = {
        "WARC-Type": rec_type,
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.0\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def build_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def anchors(*links):
    return "".join(f'<a href="{link}">link</a>' for link in links)


def build_page_record(*links):
    return warc_record(build_http_response(anchors(*links).encode()))


def gzip_records(*records):
    return b"".join(gzip.compress(record, mtime=0) for record in records)


def write_file(root, path, content):
    target = Path(root, path)
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content if isinstance(content, bytes) else content.encode())
