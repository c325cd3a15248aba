from pathlib import Path

import pytest
from linkatlas.plans.folders import prepare_folder
from linkatlas.queries import archives
from linkatlas.sources.snapshot import LOOKUP_TABLES, read_table
from linkatlas.sources.url_table import append_urls, read_urls
from tests import models
from tests.support import (
    to_multiset,
    read_table_rows,
    write_snapshot,
)


def test_ingest_matches_reference_model(spark, snapshot):
    assert to_multiset(archives.ingest_archives(spark, snapshot)) == to_multiset(
        models.archive_links(snapshot)
    )


def test_first_page_ingest_matches_reference_model(spark, snapshot):
    first_pages = {}
    for path, record_no, *_, text in models.archive_pages(snapshot):
        if links := models.links(text):
            first_pages.setdefault(path, (record_no, links))
    expected = [
        (path, url, record_no, max(map(len, links)) <= 500)
        for path, (record_no, links) in first_pages.items()
        for url in links
    ]
    assert to_multiset(
        archives.ingest_first_page_links(spark, snapshot)
    ) == to_multiset(expected)


class SimulatedCrash(Exception):
    pass


def test_partially_written_batch_is_overwritten(spark, tmp_path):
    links_df = spark.range(5000, numPartitions=20).selectExpr(
        "concat('http://a.test/', id) AS url"
    )
    append_urls(links_df.limit(10), str(tmp_path), "1")
    Path(tmp_path, "batch=1", "_SUCCESS").unlink()
    for batch_id in ("1", "2", "2"):
        append_urls(links_df, str(tmp_path), batch_id)
    assert read_urls(spark, str(tmp_path)).selectExpr(
        "count(*)", "count(DISTINCT id)"
    ).first() == (10000, 10000)


def build_post_ingest_snapshot(snapshot, folder):
    """Write a snapshot with the same lookup tables and the links from pending archives appended to the URL table."""
    table_names = ("crawled_urls", *LOOKUP_TABLES)
    tables = {
        name: [tuple(row.values()) for row in read_table_rows(snapshot, name)]
        for name in table_names
    }
    tables["crawled_urls"] += [(0, url, None) for url in models.pending_links(snapshot)]
    return write_snapshot(folder, **tables)
