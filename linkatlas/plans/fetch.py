"""Plan archive downloads and run them across the cluster."""

import logging
import posixpath
import shutil
import uuid
from collections.abc import Iterator
from urllib.parse import quote
from urllib.request import urlopen

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkatlas.functions.paths import build_archive_path, is_archive_path
from linkatlas.operators import fetching
from linkatlas.plans.reporting import report
from linkatlas.session import run_concurrently
from linkatlas.sources.files import read_lines, overwrite_parquet
from linkatlas.sources.folder import DataFolder
from linkatlas.sources.remote import CALL_ERRORS, TIMEOUT_SECONDS, CallPolicy
from linkatlas.sources.scratch import keep
from linkatlas.sources.storage import as_uri, exists, require_path, unique_name
from linkatlas.sources.tasks import flat_map, open_folder
from linkatlas.sources.url_table import read_ledger

log = logging.getLogger(__name__)

# Path of a crawl's file listing, relative to the mirror's base URL.
LISTING_PATH = "crawl-data/{crawl}/warc.paths.gz"

# Stage in-progress downloads outside the archive folder so that ingest does not pick them up.
_PARTIAL_FOLDER = "partial_downloads"


def plan_requests(requests: DataFrame, folder: DataFolder) -> DataFrame:
    """Return the files to fetch for each download request, and report requests blocked by a missing segment."""
    spark = requests.sparkSession
    require_path(spark, folder.listing, "crawl listing")
    files = keep(
        fetching.requested_files(read_lines(spark, folder.listing, "path"), requests)
    )
    segments = keep(fetching.request_segments(requests, files))
    stopped_requests = segments.filter(F.col("state") == "missing").groupBy(
        "request_id", "crawl"
    )
    stopped_requests = stopped_requests.agg(
        F.min_by("segment", "segment_no").alias("segment")
    )
    plan, _ = run_concurrently(
        spark,
        lambda: fetching.planned_files(
            segments, files, read_ledger(spark, folder.ledger)
        ),
        lambda: report(
            stopped_requests,
            folder.stopped_requests,
            "Requests that stop at an unlisted segment",
        ),
    )
    return plan


def plan_fetch(
    spark: SparkSession,
    folder: DataFolder,
    crawl: str,
    segments: str,
    max_files: int | None = None,
) -> DataFrame:
    """Plan downloads for one crawl: up to ``max_files`` from each of the comma- or space-separated segments."""
    request = {
        "crawl": F.lit(crawl),
        "segments": F.lit(segments),
        "max_files": F.lit(max_files).cast("int"),
    }
    return plan_requests(
        spark.range(1, 2).toDF("request_id").withColumns(request), folder
    )


def fetch_file(url: str, folder: FileSystem, target: str) -> int:
    """Download via a staging file, so that ``target`` is never partially written. Return the size in bytes."""
    staging_path = f"{_PARTIAL_FOLDER}/{uuid.uuid4().hex}"
    with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
        folder.create_dir(_PARTIAL_FOLDER)
        stream = folder.open_output_stream(staging_path, compression=None)
        try:
            with stream:
                shutil.copyfileobj(response, stream)
                size = stream.tell()
            if size != int(response.headers.get("Content-Length", size)):
                raise ConnectionError(f"the download ended after {size} bytes")
            folder.create_dir(posixpath.dirname(target))
            folder.move(staging_path, target)
        except CALL_ERRORS:
            folder.delete_file(staging_path)
            raise
    return size


def _mirror_url(base_url: str, path: str) -> str:
    return f"{base_url.rstrip('/')}/{quote(path)}"


def fetch_listing(
    spark: SparkSession,
    folder: DataFolder,
    crawl: str,
    base_url: str,
    policy: CallPolicy = CallPolicy(),
) -> None:
    """Download a crawl's file listing to the listing folder, alongside those of other crawls."""
    target = f"{posixpath.basename(folder.listing)}/{quote(crawl, safe='')}.paths.gz"
    url = _mirror_url(base_url, LISTING_PATH.format(crawl=crawl))
    policy.caller()(fetch_file, url, open_folder(as_uri(spark, folder.root)), target)


def _register_refetch_files(spark: SparkSession, folder: DataFolder) -> DataFrame:
    """Register the files on the refetch list for the next ingest, and map each ``target`` to its mirror ``path``.

    Files missing from all listings fall back to their local path as the mirror path.
    """
    require_path(spark, folder.refetch_list, "refetch list")
    refetch_paths = (
        read_lines(spark, folder.refetch_list, "path")
        .distinct()
        .filter(is_archive_path("path"))
    )
    targets = overwrite_parquet(
        refetch_paths, f"{folder.repairs}/{unique_name('repair')}"
    ).toDF("target")
    if not exists(spark, folder.listing):
        return targets.withColumn("path", F.col("target"))
    files = fetching.listed_files(read_lines(spark, folder.listing, "path"))
    sources = files.select(
        "path", build_archive_path("segment", "file_name").alias("target")
    )
    joined = targets.join(
        sources.join(targets, "target", "left_semi"), "target", "left"
    )
    return joined.groupBy("target").agg(
        F.coalesce(F.min("path"), "target").alias("path")
    )


def download(
    plan: DataFrame,
    folder: DataFolder,
    base_url: str,
    policy: CallPolicy = CallPolicy(),
    refetch: bool = False,
) -> DataFrame:
    """Download each planned ``path`` from ``base_url`` to its ``target``, deduplicating targets across requests.

    Returns one row per target with a ``state`` of 'fetched', 'present' or 'failed'. A failure does not affect other
    files, and a rerun downloads only the missing ones. With ``refetch``, files on the refetch list are also replaced,
    regardless of the plan and the ledger, and the next ingest backfills their missing links.
    """
    spark = plan.sparkSession
    root_uri = as_uri(spark, folder.root)
    downloads = plan.groupBy("target").agg(
        F.min("path").alias("path"), F.lit(False).alias("replace")
    )
    if refetch:
        refetch_files = _register_refetch_files(spark, folder)
        downloads = downloads.join(refetch_files, "target", "left_anti").unionByName(
            refetch_files.withColumn("replace", F.lit(True))
        )

    def download_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, call = open_folder(root_uri), policy.caller()
        for target, path, overwrite in rows:
            if not overwrite and (file_info := fs.get_file_info(target)).is_file:
                yield target, path, "present", file_info.size, None
                continue
            try:
                yield target, path, "fetched", call(
                    fetch_file, _mirror_url(base_url, path), fs, target
                ), None
            except CALL_ERRORS as error:
                yield target, path, "failed", None, str(error)

    schema = "target string, path string, state string, size_bytes bigint, error string"
    results = keep(
        flat_map(downloads.repartition(policy.workers), download_partition, schema)
    )
    if failed_count := results.filter(F.col("state") == "failed").count():
        log.warning(
            "%d archives could not be fetched; run the download again to retry them",
            failed_count,
        )
    return results
