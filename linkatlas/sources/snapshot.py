"""Snapshots of all inputs, stored in one directory as one '<table>.parquet' per table.

A snapshot is an immutable copy of a data folder's inputs, which makes analyses reproducible. Analyses read it
directly, while file-based jobs run on a data folder restored from it with the same rows.
"""

import posixpath
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkatlas.schemas import SNAPSHOT_TABLES
from linkatlas.session import run_concurrently
from linkatlas.sizing import repartition_if_small
from linkatlas.sources.files import write_csv, write_lines
from linkatlas.sources.folder import DataFolder
from linkatlas.sources.lookups import Lookups
from linkatlas.sources.scratch import Scratch
from linkatlas.sources.storage import as_uri, list_entry_names, exists
from linkatlas.sources.tasks import flat_map, open_folder

LOOKUP_TABLES = (
    "cctld_map",
    "dns_lookups",
    "ip_replies",
    "iso_countries",
    "url_directory",
    "ad_host_lines",
)


def read_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(SNAPSHOT_TABLES[name]).parquet(
        f"{snapshot}/{name}.parquet"
    )


def read_snapshot_lookups(spark: SparkSession, snapshot: str) -> Lookups:
    """Read the lookup tables from a snapshot."""
    return Lookups(*(read_table(spark, snapshot, name) for name in LOOKUP_TABLES))


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``path`` relative to ``root``. The writes run on the executors.

    Paths with an empty, '.' or '..' component are skipped because they don't uniquely identify a file under ``root``.
    """
    root_uri = as_uri(files.sparkSession, root)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        filesystem = open_folder(root_uri)
        for path, content in rows:
            filesystem.create_dir(posixpath.dirname(path) or ".")
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(content)
            yield (path,)

    valid_files = files.filter(~F.col("path").rlike(r"(?:^|/)\.{0,2}(?:/|\z)")).select(
        "path", "content"
    )
    flat_map(
        repartition_if_small(valid_files), write_partition, "path string"
    ).write.format("noop").mode("append").save()


_TABLE_WRITERS = {
    "warc_files": lambda df, folder: write_files(df, folder.root),
    "crawl_paths": lambda df, folder: write_lines(
        df, folder.listing, compression="gzip"
    ),
    "processed_files": lambda df, folder: write_lines(
        df, f"{folder.ledger}/batch=restored"
    ),
    "crawled_urls": lambda df, folder: df.write.parquet(
        f"{folder.urls}/batch=restored"
    ),
    "cctld_map": lambda df, folder: write_csv(df, folder.tld_map),
    "url_directory": lambda df, folder: write_csv(df, folder.directory),
    "iso_countries": lambda df, folder: write_csv(df, folder.iso_countries),
    "ad_host_lines": lambda df, folder: write_lines(df, folder.block_list),
    "dns_lookups": lambda df, folder: df.write.parquet(folder.dns_log),
    "ip_replies": lambda df, folder: df.write.parquet(folder.reply_log),
}


def restore(
    spark: SparkSession, snapshot: str, folder: DataFolder, tables: Sequence[str] = ()
) -> None:
    """Restore ``tables`` (default: all in the snapshot) to a new data folder, in the formats the jobs expect."""
    tables = tables or [
        name for name in _TABLE_WRITERS if exists(spark, f"{snapshot}/{name}.parquet")
    ]
    if not tables:
        raise FileNotFoundError(f"There is no snapshot at {snapshot}")
    if list_entry_names(spark, folder.root):
        raise FileExistsError(
            f"A snapshot is restored only to a new folder, and {folder.root} is not empty"
        )
    run_concurrently(
        spark,
        *(
            partial(_TABLE_WRITERS[name], read_table(spark, snapshot, name), folder)
            for name in tables
        ),
    )


def create_working_copy(spark: SparkSession, snapshot: str, *tables: str) -> DataFolder:
    """Restore ``tables`` to a new data folder in shared scratch space, which is deleted on application exit."""
    folder = DataFolder(Scratch(spark).path)
    if tables:
        restore(spark, snapshot, folder, tables)
    return folder
