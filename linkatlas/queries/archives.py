"""Archive queries: fetch planning, download status, contents and ingestion."""

from pyspark.sql import DataFrame, SparkSession

from linkatlas.operators import fetching
from linkatlas.plans import manifest
from linkatlas.plans.fetch import plan_requests
from linkatlas.plans.ingest import ingest, ingested_links, links_of_first_page
from linkatlas.sources.archives import (
    intact,
    only_archives,
    scan_decoded_records,
    scan_guessed_pages,
    scan_pages,
)
from linkatlas.sources.snapshot import read_table, create_working_copy


def fetch_plan(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the files to fetch for each download request, excluding those already in the ledger."""
    folder = create_working_copy(spark, snapshot, "crawl_paths", "processed_files")
    return plan_requests(read_table(spark, snapshot, "fetch_requests"), folder)


def fetch_request_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify each request's segments as found, missing from the listing, or not reached."""
    files = fetching.listed_files(read_table(spark, snapshot, "crawl_paths"))
    segments = fetching.request_segments(
        read_table(spark, snapshot, "fetch_requests"), files
    )
    return segments.select(
        "request_id", "segment", "segment_no", "listed_files", "state"
    )


def segment_progress(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the listed files in each segment that are processed, downloaded, or pending download."""
    files = fetching.listed_files(read_table(spark, snapshot, "crawl_paths"))
    ledger = read_table(spark, snapshot, "processed_files")
    downloaded = read_table(spark, snapshot, "warc_files")
    return fetching.segment_progress(files, ledger, downloaded)


def archive_manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write and read back the sorted manifest of the segment folders, adding each archive's size and line number."""
    folder = create_working_copy(spark, snapshot, "warc_files")
    archives = manifest.await_archives(spark, folder)
    manifest.write_manifest(archives, folder)
    lines = fetching.numbered_lines(manifest.read_manifest(spark, folder))
    return lines.join(archives, "path").select(
        "path", "segment", "file_name", "size_bytes", "line_no"
    )


def manifest_chunks(spark: SparkSession, snapshot: str, chunks: int = 2) -> DataFrame:
    """Split the manifest into balanced, contiguous chunks of files."""
    folder = create_working_copy(spark, snapshot)
    manifest.write_manifest(
        only_archives(read_table(spark, snapshot, "warc_files")), folder
    )
    return manifest.chunk_manifest(spark, folder, chunks)


def warc_record_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """List each archive's records, stopping at the first corruption in the file."""
    return manifest.catalogue_records(
        spark, create_working_copy(spark, snapshot, "warc_files")
    )


def warc_response_pages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Dechunk and decompress each archived response, and decode it using its declared charset."""
    return intact(scan_pages(only_archives(read_table(spark, snapshot, "warc_files"))))


def page_charset_guess(spark: SparkSession, snapshot: str) -> DataFrame:
    """Decode each archived response using its detected charset, and include the declared charset for comparison."""
    return intact(
        scan_guessed_pages(only_archives(read_table(spark, snapshot, "warc_files")))
    )


def archive_record_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Decode the archives into the record table used by the link and graph queries."""
    return intact(
        scan_decoded_records(only_archives(read_table(spark, snapshot, "warc_files")))
    )


def archive_integrity_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify each downloaded file as misplaced, empty, unreadable, damaged or ok, and identify duplicates."""
    refetch_list = create_working_copy(spark, snapshot).refetch_list
    return manifest.check_files(
        read_table(spark, snapshot, "warc_files"), None, refetch_list
    )


def ingest_archives(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest into an empty URL table and return each archive's distinct links, marked as inserted or quarantined."""
    folder = create_working_copy(spark, snapshot, "warc_files")
    ingest(spark, folder)
    return ingested_links(spark, folder).drop("record_no")


def ingest_first_page_links(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run a quick ingest of each archive's first page with links, and return its links. Inserts are all-or-nothing."""
    folder = create_working_copy(spark, snapshot, "warc_files")
    ingest(spark, folder, extract=links_of_first_page)
    return ingested_links(spark, folder)
