"""Streaming tests that restart queries between batches and replay a batch to simulate crash recovery."""

import os
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from linkatlas import schemas
from linkatlas.plans.incremental import merge_delivery
from linkatlas.queries.gold_sql import HOST_LABELS
from linkatlas.queries.urls_sql import SILVER_URLS
from linkatlas.sources.folder import DataFolder
from linkatlas.sources.scratch import keep
from linkatlas.sources.snapshot import read_table, read_snapshot_lookups
from linkatlas.sources.url_index import UrlIndex
from linkatlas.sources.url_table import read_urls
from linkatlas.streaming import monitors, urls
from linkatlas.streaming.archives import start_archive_ingest
from linkatlas.streaming.run import record_stream, url_stream
from tests import models
from tests.odd_tables import START
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_dataframe,
    gzip_records,
    build_page_record,
    write_file,
    run_sql,
    read_table_rows,
)


def delete_last_commit(checkpoint):
    """Delete the last commit log entry to simulate a crash between the sink write and the checkpoint commit."""
    last_batch_id = max(
        int(file.name)
        for file in Path(checkpoint, "commits").iterdir()
        if file.name.isdigit()
    )
    for file in Path(checkpoint, "commits").iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


@pytest.fixture
def feed(spark, odd_snapshot, tmp_path):
    """Return a function that runs a streaming job once per batch, replays the last batch, and returns the output path."""
    landing, output, checkpoint = (
        str(tmp_path / name) for name in ("landing", "output", "checkpoint")
    )

    def process_batches(job, batches, source=url_stream, static_tables=None):
        def run_job():
            tables = static_tables or read_snapshot_lookups(spark, odd_snapshot)
            job(source(spark, landing), tables, output, checkpoint).awaitTermination()

        for batch_df in batches:
            batch_df.write.parquet(landing, mode="append")
            run_job()
        delete_last_commit(checkpoint)
        run_job()
        return output

    return process_batches


@pytest.fixture
def url_batches(spark, odd_snapshot):
    urls_df = read_table(spark, odd_snapshot, "crawled_urls")
    return [urls_df.filter("id > 1000"), urls_df.limit(0), urls_df.filter("id <= 1000")]


def test_enriched_rows_are_appended_exactly_once(
    spark, feed, url_batches, odd_snapshot, as_if_large
):
    labels = {
        host: (category, is_ad)
        for host, _, category, is_ad in to_multiset(run_sql(odd_snapshot, HOST_LABELS))
    }
    expected = [
        (*row, *labels[row[3]])
        for row in to_multiset(run_sql(odd_snapshot, SILVER_URLS))
    ]
    assert to_multiset(
        spark.read.parquet(feed(urls.enrich_urls, url_batches)).drop("batch")
    ) == to_multiset(expected)


def test_new_checkpoint_is_rejected_for_existing_output(
    spark, feed, url_batches, odd_snapshot, tmp_path
):
    output = feed(urls.upsert_gold, url_batches[:1])
    stream_df = url_stream(spark, str(tmp_path / "landing"))
    with pytest.raises(ValueError, match="was not written from the checkpoint"):
        urls.upsert_gold(
            stream_df,
            read_snapshot_lookups(spark, odd_snapshot),
            output,
            str(tmp_path / "new checkpoint"),
        )


def test_url_index_updates_idempotently_and_is_not_shuffled(
    spark, tmp_path, as_if_large
):
    urls_df = spark.range(-3000, 3000).selectExpr(
        "id * 1000 AS id", "string(id) AS url"
    )
    for source_df in (urls_df.filter("id < 0"), urls_df, urls_df):
        index = UrlIndex(spark, str(tmp_path / "it's an index"))
        index.catch_up(source_df)
    known_df = index.known_before(
        spark.range(-4000, 4000).selectExpr("string(id) AS url"), batch=0
    )
    assert to_multiset(known_df) == to_multiset(urls_df.select("url"))
    assert get_executed_plan(known_df).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_executed_plan(known_df)


def test_new_urls_are_emitted_exactly_once(spark, feed, odd_snapshot):
    records_df, known_df = (
        read_table(spark, odd_snapshot, name)
        for name in ("warc_records", "crawled_urls")
    )
    batches = [
        records_df.limit(0),
        records_df.filter("record_no > 3"),
        records_df.filter("record_no < 6"),
    ]
    output = feed(urls.emit_new_urls, batches, record_stream, known_df)
    links = {
        url
        for row in models.responses(odd_snapshot).values()
        for url in models.links(row["body"])
    }
    new_urls = {url for url in links if len(url) <= 500} - {
        row["url"] for row in read_table_rows(odd_snapshot, "crawled_urls")
    }
    assert to_multiset(spark.read.parquet(output).drop("batch")) == to_multiset(
        (url, models.primary_link(url)) for url in new_urls
    )


def read_monitor_output(spark, output):
    return to_multiset(spark.read.parquet(output).drop("day"))


def create_url_events_df(spark, url, *hour_offsets):
    event_times = [
        None if offset is None else START + timedelta(hours=offset)
        for offset in hour_offsets
    ]
    return create_dataframe(
        spark, [(0, url, event_time) for event_time in event_times], schemas.URLS
    )


def test_late_rows_update_hourly_aggregates(spark, feed, as_if_large):
    initial_df = create_url_events_df(spark, "http://ads.test", 0, 900.5)
    late_df = create_url_events_df(spark, None, 0.5, 0.99, None).union(
        create_url_events_df(spark, "http://both.test/", 0.25)
    )
    assert read_monitor_output(
        spark, feed(monitors.hourly_ad_share, [initial_df, late_df])
    ) == to_multiset(
        [(START, 4, 1, 1, 25.0), (START + timedelta(hours=900), 1, 1, 1, 100.0)]
    )


def test_late_row_merges_two_sessions(spark, feed):
    hour_past_gap = 96 + 1 / 3_600_000_000
    initial_df = create_url_events_df(
        spark, "http://ads.test", 0, 48, 48, 72, hour_past_gap, None
    )
    initial_df = initial_df.union(create_url_events_df(spark, "http://both.test", 0))
    last_session = (
        "ads.test",
        START + timedelta(hours=hour_past_gap),
        START + timedelta(hours=hour_past_gap),
        1,
    )
    middle_session = (
        "ads.test",
        START + timedelta(days=2),
        START + timedelta(days=3),
        3,
    )
    assert read_monitor_output(
        spark, feed(monitors.ad_host_spells, [initial_df])
    ) == to_multiset([("ads.test", START, START, 1), middle_session, last_session])
    assert read_monitor_output(
        spark,
        feed(
            monitors.ad_host_spells,
            [create_url_events_df(spark, "http://ads.test", 24)],
        ),
    ) == to_multiset([("ads.test", START, START + timedelta(days=3), 5), last_session])


@pytest.mark.parametrize("monitor", [monitors.hourly_ad_share, monitors.ad_host_spells])
def test_batch_does_not_rewrite_other_day_partitions(spark, feed, monitor):
    output = feed(monitor, [create_url_events_df(spark, "http://ads.test", 0)])
    initial_files = set(Path(output).glob("day=*/*.parquet"))
    feed(
        monitor,
        [
            create_url_events_df(spark, "http://ads.test", None),
            create_url_events_df(spark, "http://ads.test", 500),
        ],
    )
    assert initial_files and initial_files < set(Path(output).glob("day=*/*.parquet"))


def test_running_stream_discovers_new_segment_folders_with_any_file_name(
    spark, tmp_path
):
    folder = DataFolder(str(tmp_path / "data"))
    file_names = ["_a", ".b", "g._COPYING_"]
    query = start_archive_ingest(
        spark, folder, str(tmp_path / "checkpoint"), every="100 milliseconds"
    )
    try:
        for name in file_names:
            write_file(
                tmp_path,
                f"arriving/{name}",
                gzip_records(build_page_record(f"http://{name}")),
            )
        (tmp_path / "arriving").rename(Path(folder.archives, "segment=new"))
        deadline = time.monotonic() + 120
        while (
            not any(Path(folder.ledger).glob("*/_SUCCESS"))
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    finally:
        query.stop()
    assert to_multiset(read_urls(spark, folder.urls).select("url")) == to_multiset(
        (f"http://{name}",) for name in file_names
    )
