"""Streaming jobs that maintain enriched URL rows, the gold table, and newly seen links."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linkatlas.functions.urls import fits_url_table, primary_link
from linkatlas.operators.gold import build_host_labels, build_host_profiles
from linkatlas.operators.joins import lookup_join
from linkatlas.operators.links import extract_distinct_links
from linkatlas.operators.stored_urls import silver_rows
from linkatlas.plans.incremental import merge_delivery
from linkatlas.sources.files import overwrite_parquet
from linkatlas.sources.lookups import Lookups
from linkatlas.sources.scratch import keep
from linkatlas.sources.storage import overwrite_writer
from linkatlas.sources.url_index import UrlIndex
from linkatlas.streaming.run import start_foreach_batch


def enrich_urls(
    urls: DataFrame,
    lookups: Lookups,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich URL rows with host, homepage flag, category and ad flag, appending one Parquet directory per batch.

    The lookups are aggregated to one row per host at query start. Each batch is joined separately so that its skewed
    hosts can be detected. A replayed batch overwrites its own directory.
    """
    labels = keep(build_host_labels(lookups.directory, lookups.ad_lines))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver_df = silver_rows(batch_df)
        enriched_df = lookup_join(
            silver_df, labels, "primary_link", stored=True
        ).fillna(False, "is_ad")
        overwrite_writer(
            enriched_df.select(*silver_df.columns, "category", "is_ad")
        ).parquet(f"{output}/batch={batch_id}")

    return start_foreach_batch(urls, append_batch, output, checkpoint, every)


def upsert_gold(
    urls: DataFrame,
    lookups: Lookups,
    gold_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of URL rows into the gold table, which tracks applied batches to avoid double-counting replays.

    The lookups are aggregated to one row per host at query start and are not reloaded for each batch.
    """
    profiles = keep(build_host_profiles(lookups))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_delivery(batch_df, lookups, gold_path, f"stream-{batch_id}", profiles)

    return start_foreach_batch(
        urls.select("url"), upsert_batch, gold_path, checkpoint, every
    )


def emit_new_urls(
    records: DataFrame,
    known_urls: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write deduplicated links that fit the URL table and are not in ``known_urls``, one Parquet directory per batch.

    A link can recur at any time, so streaming state could never be evicted. Deduplication instead uses an index stored
    with the output. New ``known_urls`` rows are indexed at query start, and each batch shuffles only its own links.
    """
    index = UrlIndex(records.sparkSession, f"{output}/_index")
    index.catch_up(known_urls)

    def write_new_links(batch_df: DataFrame, batch_id: int) -> None:
        links = keep(extract_distinct_links(batch_df).filter(fits_url_table("url")))
        # A replayed batch overwrites its own directory, so deduplicate against earlier batches only.
        new_links = links.join(index.known_before(links, batch_id), "url", "left_anti")
        written_links = overwrite_parquet(
            new_links.withColumn("primary_link", primary_link("url")),
            f"{output}/batch={batch_id}",
        )
        index.add(written_links, batch_id)

    return start_foreach_batch(
        records.select("rec_type", "body"), write_new_links, output, checkpoint, every
    )
