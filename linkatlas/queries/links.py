"""Queries on the links extracted from archive records."""

from pyspark.sql import DataFrame, SparkSession

from linkatlas.operators import links
from linkatlas.sources.snapshot import read_table


def page_links(spark: SparkSession, snapshot: str) -> DataFrame:
    """Extract the distinct absolute links from each archived page."""
    return links.extract_page_links(read_table(spark, snapshot, "warc_records"))


def offsite_links(spark: SparkSession, snapshot: str) -> DataFrame:
    """Extract the links whose target site differs from their source site."""
    return links.extract_offsite_links(read_table(spark, snapshot, "warc_records"))


def site_anchor_texts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate the anchor texts of each site's inbound off-site links, with source site and nofollow counts."""
    return links.aggregate_anchor_texts(read_table(spark, snapshot, "warc_records"))


def resolved_relative_links(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resolve each page's relative links to absolute URLs."""
    return links.resolve_relative_links(read_table(spark, snapshot, "warc_records"))


def broken_markup_links(spark: SparkSession, snapshot: str) -> DataFrame:
    """Extract each page's links, tolerating malformed HTML, and flag those that only lenient parsing recovers."""
    return links.extract_page_links_lenient(read_table(spark, snapshot, "warc_records"))


def page_link_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the links added, removed and kept between consecutive captures of each page."""
    return links.compute_link_changes(read_table(spark, snapshot, "warc_records"))


def links_per_file(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the links in each archive file, and how many of them the quick ingest would extract."""
    return links.count_links_per_file(read_table(spark, snapshot, "warc_records"))
