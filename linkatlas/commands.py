"""CLI subcommands. Each command's docstring is its help text, and its parameters define its CLI arguments."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkatlas import schemas
from linkatlas.operators.links import count_pages_per_link
from linkatlas.operators.sketches import rolling_distinct_counts
from linkatlas.plans import fetch, folders, incremental, tables, url_upkeep
from linkatlas.plans import ingest as ingest_job
from linkatlas.plans.locate import locate_hosts
from linkatlas.plans.manifest import (
    await_archives,
    check_downloads,
    chunk_manifest,
    write_manifest,
)
from linkatlas.plans.repair import repair_archives
from linkatlas.queries import archives, enrichment, estimates, gold, graph, links, urls
from linkatlas.sources.database import Database, read_url_rows
from linkatlas.sources.files import read_parquet
from linkatlas.sources.folder import DataFolder
from linkatlas.sources.lookups import read_lookups
from linkatlas.sources.remote import CallPolicy, GeoServices
from linkatlas.sources.snapshot import restore
from linkatlas.sources.storage import require_path
from linkatlas.sources.url_table import read_urls
from linkatlas.streaming.archives import start_archive_ingest
from linkatlas.streaming.monitors import ad_host_spells, hourly_ad_share
from linkatlas.streaming.run import record_stream, url_stream
from linkatlas.streaming.urls import emit_new_urls, enrich_urls, upsert_gold

ANALYSES = {
    name: function
    for module in (archives, links, urls, enrichment, gold, graph, estimates)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
URL_STREAMS = {
    "enriched": enrich_urls,
    "gold": upsert_gold,
    "ad-share": hourly_ad_share,
    "ad-spells": ad_host_spells,
}
COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def _command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _get_link_extractor(first_page: bool) -> ingest_job.Extraction:
    return (
        ingest_job.links_of_first_page if first_page else ingest_job.links_of_all_pages
    )


def _build_database_config(
    jdbc_url: str | None, table: str, properties_file: str | None, connections: int
) -> Database | None:
    lines = Path(properties_file).read_text().splitlines() if properties_file else []
    pairs = (
        line.partition("=")
        for line in lines
        if "=" in line and not line.startswith("#")
    )
    properties = {key.strip(): value.strip() for key, _, value in pairs}
    return Database(jdbc_url, table, properties, connections) if jdbc_url else None


@_command
def init(spark: SparkSession, folder: DataFolder) -> None:
    """Create a data folder with the default country and TLD lookups. Existing lookup files are preserved."""
    folders.prepare_folder(spark, folder)


@_command
def plan(
    spark: SparkSession,
    folder: DataFolder,
    crawl: str,
    segments: str,
    max_files: int | None,
) -> DataFrame:
    """List the files that a download would fetch, based on the listings in the data folder."""
    return fetch.plan_fetch(spark, folder, crawl, segments, max_files)


@_command
def download(
    spark: SparkSession,
    folder: DataFolder,
    base_url: str,
    crawl: str,
    segments: str,
    max_files: int | None,
    workers: int,
    calls_per_second: float,
    refetch: bool,
) -> DataFrame:
    """Fetch a crawl's listing, then download the unprocessed files in the selected segments."""
    policy = CallPolicy(workers, calls_per_second)
    fetch.fetch_listing(spark, folder, crawl, base_url, policy)
    plan_df = fetch.plan_fetch(spark, folder, crawl, segments, max_files)
    result_df = fetch.download(plan_df, folder, base_url, policy, refetch)
    if failure := result_df.filter(F.col("state") == "failed").first():
        raise ConnectionError(
            f"Not all files were fetched, for instance {failure.path}: {failure.error}"
        )
    return result_df


@_command
def check(spark: SparkSession, folder: DataFolder) -> DataFrame:
    """Report corrupt, misplaced or duplicate downloads, and record the corrupt ones for 'download --refetch'."""
    return check_downloads(spark, folder).filter(
        (F.col("state") != "ok") | F.col("copy_of").isNotNull()
    )


@_command
def repair(
    spark: SparkSession,
    folder: DataFolder,
    base_url: str,
    workers: int,
    calls_per_second: float,
    database: str | None,
    table: str,
    properties_file: str | None,
    connections: int,
) -> DataFrame:
    """Re-download corrupt archives, including those already ingested, and backfill their missing links."""
    db_config = _build_database_config(database, table, properties_file, connections)
    result_df = repair_archives(
        spark, folder, base_url, CallPolicy(workers, calls_per_second), db_config
    )
    return result_df.filter(F.col("state_before") != "ok")


@_command
def manifest(spark: SparkSession, folder: DataFolder, chunks: int) -> DataFrame:
    """Write the sorted archive manifest and show how it is split into chunks."""
    write_manifest(await_archives(spark, folder), folder)
    return chunk_manifest(spark, folder, chunks)


@_command
def ingest(
    spark: SparkSession, folder: DataFolder, first_page: bool, chunks: int
) -> None:
    """Load links into the URL table from archives not yet recorded in the ingestion ledger."""
    ingest_job.ingest(
        spark, folder, extract=_get_link_extractor(first_page), chunks=chunks
    )


@_command
def locate(
    spark: SparkSession,
    folder: DataFolder,
    location_url: str,
    workers: int,
    calls_per_second: float,
) -> DataFrame:
    """Geolocate linked hosts that have no country yet using live services, and log the responses."""
    services = GeoServices(location_url)
    policy = CallPolicy(workers, calls_per_second)
    return locate_hosts(
        read_urls(spark, folder.urls),
        read_lookups(spark, folder),
        folder,
        services,
        policy,
    )


@_command
def build(spark: SparkSession, folder: DataFolder) -> None:
    """Rebuild the silver and gold tables from the URL table."""
    tables.build_silver_and_gold(
        read_urls(spark, folder.urls), read_lookups(spark, folder), folder
    )


@_command
def run(
    spark: SparkSession,
    folder: DataFolder,
    wait: float,
    first_page: bool,
    chunks: int,
    database: str | None,
    table: str,
    properties_file: str | None,
    connections: int,
    locate_with: str | None,
    workers: int,
    calls_per_second: float,
) -> None:
    """Run the scheduled pipeline: wait for archives, ingest them, geolocate new hosts, and rebuild silver and gold."""
    db_config = _build_database_config(database, table, properties_file, connections)
    services = GeoServices(locate_with) if locate_with else None
    policy = CallPolicy(workers, calls_per_second)
    tables.scheduled_run(
        spark,
        folder,
        wait,
        _get_link_extractor(first_page),
        chunks,
        db_config,
        services,
        policy,
    )


@_command
def metrics(spark: SparkSession, gold_folder: str) -> DataFrame:
    """Compute the metrics for the five standard charts from a gold table."""
    return tables.gold_metrics(spark, gold_folder).orderBy("metric", "place")


@_command
def build_sites(spark: SparkSession, folder: DataFolder) -> None:
    """Rebuild the cleaned gold table, which has one row per site."""
    tables.build_gold_sites(
        read_urls(spark, folder.urls), read_lookups(spark, folder), folder
    )


@_command
def append_silver(spark: SparkSession, folder: DataFolder) -> None:
    """Incrementally load new URL rows into the append-only silver table."""
    incremental.append_silver(read_urls(spark, folder.urls), folder.appended_silver)


@_command
def merge_gold(
    spark: SparkSession, folder: DataFolder, source: str, delivery: str
) -> None:
    """Merge a batch of URL rows into the gold table without a full rebuild."""
    require_path(spark, source, "delivery")
    incremental.merge_delivery(
        read_urls(spark, source), read_lookups(spark, folder), folder.gold, delivery
    )


@_command
def refresh_gold(spark: SparkSession, folder: DataFolder) -> DataFrame:
    """Update host countries in the gold table from the latest lookups."""
    return incremental.refresh_countries(
        spark, read_lookups(spark, folder), folder.gold
    )


@_command
def merge_links(spark: SparkSession, folder: DataFolder, source: str) -> DataFrame:
    """Extract links from a table of archive records and insert those missing from the URL table."""
    require_path(spark, source, "record table")
    return url_upkeep.insert_missing(
        count_pages_per_link(read_parquet(spark, source, schemas.ARCHIVE_RECORDS)),
        folder,
    )


@_command
def summarise(spark: SparkSession, folder: DataFolder) -> DataFrame:
    """Store the URL table's Bloom filter and daily sketches, and estimate weekly distinct host and URL counts."""
    urls_df = read_urls(spark, folder.urls)
    url_upkeep.store_url_filter(urls_df, folder)
    return rolling_distinct_counts(
        url_upkeep.store_daily_summaries(urls_df, folder)
    ).orderBy(F.desc("crawl_date"))


@_command
def compact(spark: SparkSession, folder: DataFolder) -> None:
    """Write a deduplicated copy of the URL table with one row per URL."""
    url_upkeep.compact(read_urls(spark, folder.urls), folder)


@_command
def load_database(
    spark: SparkSession,
    folder: DataFolder,
    jdbc_url: str,
    table: str,
    properties_file: str | None,
    connections: int,
) -> None:
    """Load the URL table into a relational database, skipping rows that already exist."""
    db_config = _build_database_config(jdbc_url, table, properties_file, connections)
    url_upkeep.load_database(read_urls(spark, folder.urls), db_config, folder)


@_command
def build_from_database(
    spark: SparkSession,
    folder: DataFolder,
    jdbc_url: str,
    table: str,
    properties_file: str | None,
    connections: int,
) -> None:
    """Rebuild the silver and gold tables from URL rows in a relational database."""
    urls_df = read_url_rows(
        spark, _build_database_config(jdbc_url, table, properties_file, connections)
    )
    tables.build_silver_and_gold(urls_df, read_lookups(spark, folder), folder)


@_command
def watch_archives(spark: SparkSession, folder: DataFolder, every: str | None) -> None:
    """Ingest archives as they arrive."""
    start_archive_ingest(
        spark, folder, f"{folder.streams}/archives/checkpoint", every
    ).awaitTermination()


@_command
def watch_urls(
    spark: SparkSession, folder: DataFolder, stream: str, every: str | None
) -> None:
    """Update the table in 'streams/<stream>/output' as rows arrive in the URL table."""
    urls_df = url_stream(spark, folder.urls)
    stream_dir = f"{folder.streams}/{stream}"
    query = URL_STREAMS[stream](
        urls_df,
        read_lookups(spark, folder),
        f"{stream_dir}/output",
        f"{stream_dir}/checkpoint",
        every,
    )
    query.awaitTermination()


@_command
def watch_records(
    spark: SparkSession, folder: DataFolder, source: str, every: str | None
) -> None:
    """Stream links from incoming archive records to 'streams/new-urls/output', skipping those in the URL table."""
    records_df = record_stream(spark, source)
    stream_dir = f"{folder.streams}/new-urls"
    query = emit_new_urls(
        records_df,
        read_urls(spark, folder.urls),
        f"{stream_dir}/output",
        f"{stream_dir}/checkpoint",
        every,
    )
    query.awaitTermination()


@_command
def take_snapshot(spark: SparkSession, folder: DataFolder, snapshot: str) -> None:
    """Write the data folder's tables and decoded archive records to a new snapshot for use with 'analyse'."""
    folders.take_snapshot(spark, folder, snapshot)


@_command
def restore_snapshot(spark: SparkSession, snapshot: str, folder: DataFolder) -> None:
    """Restore a snapshot's tables into a new data folder."""
    restore(spark, snapshot, folder)


@_command
def analyse(spark: SparkSession, analysis: str, snapshot: str) -> DataFrame:
    """Run one of the built-in analyses on a snapshot."""
    return ANALYSES[analysis](spark, snapshot)
