"""Host enrichment queries: country, category and ad lookups."""

from pyspark.sql import DataFrame, SparkSession

from linkatlas.operators import ads, categories, geo
from linkatlas.operators.gold import compute_enrichment_coverage, with_labels
from linkatlas.operators.hosts import count_by_host
from linkatlas.operators.validation import validate_lookups
from linkatlas.sources.lookups import read_block_list, read_directory, read_tld_map
from linkatlas.sources.snapshot import (
    read_table,
    read_snapshot_lookups,
    create_working_copy,
)


def _read_host_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    return count_by_host(read_table(spark, snapshot, "crawled_urls"))


def lookup_files_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the TLD map and URL directory from CSV, and return each row's validation status."""
    folder = create_working_copy(spark, snapshot, "cctld_map", "url_directory")
    return validate_lookups(
        read_tld_map(spark, folder.tld_map), read_directory(spark, folder.directory)
    )


def tld_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count hosts and links per top-level domain, and list the countries it maps to."""
    return geo.summarize_tlds(
        _read_host_counts(spark, snapshot), read_table(spark, snapshot, "cctld_map")
    )


def ip_country(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one country per IP address, based on the latest geolocation response."""
    return geo.get_ip_countries(
        read_table(spark, snapshot, "ip_replies"),
        read_table(spark, snapshot, "iso_countries"),
    )


def host_country(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each linked host's countries, and whether they were derived from its TLD or its IP address."""
    return geo.with_countries(
        _read_host_counts(spark, snapshot).select("primary_link"),
        read_snapshot_lookups(spark, snapshot),
    )


def geo_lookup_backlog(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the hostnames and IP addresses pending lookup, with the hosts and links that depend on each."""
    return geo.get_pending_lookups(
        _read_host_counts(spark, snapshot), read_snapshot_lookups(spark, snapshot)
    )


def ip_country_by_network(spark: SparkSession, snapshot: str) -> DataFrame:
    """Geolocate each resolved IP address by longest prefix match against known networks."""
    return geo.geolocate_by_network(read_snapshot_lookups(spark, snapshot))


def dns_address_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each host's IP address history as validity intervals."""
    return geo.build_address_history(read_table(spark, snapshot, "dns_lookups"))


def url_country_at_insert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each stored link's IP address and country as of its insert time."""
    return geo.get_countries_as_of_insert(
        read_table(spark, snapshot, "crawled_urls"),
        read_snapshot_lookups(spark, snapshot),
    )


def tld_versus_hosting_country(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare each ccTLD's country with the countries its hosts are served from."""
    return geo.compare_tld_and_hosting_countries(
        _read_host_counts(spark, snapshot), read_snapshot_lookups(spark, snapshot)
    )


def host_category(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate the URL directory by host, keeping the entry with the shortest URL."""
    return categories.summarize_directory_hosts(
        read_table(spark, snapshot, "url_directory")
    )


def url_category_by_prefix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Categorize each URL by longest prefix match against the URL directory."""
    urls = read_table(spark, snapshot, "crawled_urls")
    directory = read_table(spark, snapshot, "url_directory")
    return categories.categorize_by_longest_prefix(urls, directory)


def ad_host_list(spark: SparkSession, snapshot: str) -> DataFrame:
    """List all hosts in the block list file, flagging those found by simple parsing."""
    return ads.summarize_blocklist_hosts(
        read_block_list(
            spark, create_working_copy(spark, snapshot, "ad_host_lines").block_list
        )
    )


def hidden_ad_hosts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find hosts not flagged in gold that match the block list directly, by parent domain or by alias."""
    lookups = read_snapshot_lookups(spark, snapshot)
    return ads.find_unflagged_ad_hosts(
        with_labels(_read_host_counts(spark, snapshot), lookups),
        lookups.ad_lines,
        lookups.dns_lookups,
    )


def enrichment_coverage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the hosts and links covered by the country, category and ad lookups."""
    return compute_enrichment_coverage(
        _read_host_counts(spark, snapshot), read_snapshot_lookups(spark, snapshot)
    )
