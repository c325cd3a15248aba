"""The gold table: linked hosts with their frequency, country, content category and ad flag.

URL rows are counted per host first. Every later join is either keyed on the host or against a small table, so the
counts are shuffled only once.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkatlas import schemas
from linkatlas.functions.urls import primary_link
from linkatlas.operators.ads import get_blocklisted_sites, parse_simple_ad_hosts
from linkatlas.operators.categories import get_host_entries, get_site_categories
from linkatlas.operators.geo import (
    UNKNOWN_COUNTRY,
    resolve_countries,
    get_hosting_countries,
    exclude_country_tlds,
    with_countries,
)
from linkatlas.operators.hosts import count_by_host, count_by_site
from linkatlas.sources.lookups import Lookups
from linkatlas.sources.scratch import keep


def build_host_labels(directory: DataFrame, ad_lines: DataFrame) -> DataFrame:
    """Return ``category`` and ``is_ad`` for hosts that have either. A categorized host is never flagged as an ad."""
    ad_hosts = parse_simple_ad_hosts(ad_lines).selectExpr(
        "host AS primary_link", "true AS listed"
    )
    entries = get_host_entries(directory).unionByName(
        ad_hosts, allowMissingColumns=True
    )
    category = F.min("entry")["category"]
    labels = entries.groupBy("primary_link").agg(
        category.alias("category"),
        (category.isNull() & (F.count("listed") > 0)).alias("is_ad"),
    )
    return labels.filter(F.col("category").isNotNull() | F.col("is_ad"))


def with_labels(hosts: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``category`` and ``is_ad`` to distinct hosts."""
    labelled = hosts.join(
        build_host_labels(lookups.directory, lookups.ad_lines), "primary_link", "left"
    )
    return labelled.fillna(False, "is_ad")


def enrich_hosts(host_counts: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich host counts to produce one gold row per host and country."""
    return with_countries(with_labels(host_counts, lookups), lookups).select(
        *schemas.column_names(schemas.GOLD)
    )


def filter_lookups_by_hosts(hosts: DataFrame, lookups: Lookups) -> Lookups:
    """Filter the lookup tables to the rows relevant to ``hosts`` before any shuffle. ``hosts`` must be materialized."""
    hostnames = hosts.selectExpr("primary_link AS name")
    dns_lookups = lookups.dns_lookups.join(
        hostnames, F.col("host") == F.col("name"), "left_semi"
    )
    addresses = dns_lookups.select(F.get("addresses", 0).alias("ip")).distinct()
    return replace(
        lookups,
        dns_lookups=dns_lookups,
        ip_replies=lookups.ip_replies.join(keep(addresses), "ip", "left_semi"),
        directory=lookups.directory.join(
            hostnames, primary_link("url") == F.col("name"), "left_semi"
        ),
    )


def build_host_profiles(lookups: Lookups) -> DataFrame:
    """Combine all lookup attributes for each ``primary_link``, except those derived from its TLD."""
    hosting = get_hosting_countries(lookups).withColumnRenamed("host", "primary_link")
    return build_host_labels(lookups.directory, lookups.ad_lines).join(
        hosting, "primary_link", "full"
    )


def join_profiles(
    hosts: DataFrame, profiles: DataFrame, tld_map: DataFrame
) -> DataFrame:
    """Like ``enrich_hosts``, using precomputed profiles from ``build_host_profiles``."""
    joined = hosts.join(profiles, "primary_link", "left")
    return resolve_countries(joined.fillna(False, "is_ad"), tld_map).select(
        *schemas.column_names(schemas.GOLD)
    )


def join_filtered_profiles(
    hosts: DataFrame, profiles: DataFrame, tld_map: DataFrame
) -> DataFrame:
    """Like ``join_profiles``, for a small, materialized set of hosts. Only the matching profiles are shuffled."""
    return join_profiles(
        hosts, profiles.join(hosts, "primary_link", "left_semi"), tld_map
    )


def build_gold_rows(urls: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the gold table from a URL table."""
    return enrich_hosts(count_by_host(urls), lookups)


def build_gold_site_rows(urls: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the cleaned gold table: one row per site with a single country, using the fully parsed blocklist."""
    sites = (
        count_by_site(urls)
        .join(get_site_categories(lookups.directory), "site", "left")
        .join(
            get_blocklisted_sites(lookups.ad_lines).withColumn("listed", F.lit(True)),
            "site",
            "left",
        )
        .withColumn("is_ad", F.col("category").isNull() & F.col("listed").isNotNull())
    )
    return with_countries(sites, lookups, "site", single=True).select(
        *schemas.column_names(schemas.GOLD_SITES)
    )


def find_relocated_hosts(gold: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the gold rows whose IP-based country has changed, with the new ``country`` and the ``old_country``."""
    candidates = exclude_country_tlds(gold, lookups.tld_map).withColumnRenamed(
        "country", "old_country"
    )
    hosting = get_hosting_countries(lookups).selectExpr(
        "host AS primary_link", "hosting_country AS country"
    )
    return candidates.join(hosting, "primary_link", "left").filter(
        ~F.col("country").eqNullSafe(F.col("old_country"))
    )


def with_merge_actions(gold: DataFrame, url_batch: DataFrame) -> DataFrame:
    """Tag each merged gold row with the ``action`` that the URL batch caused: 'inserted', 'updated' or 'unchanged'."""
    batch_counts = count_by_host(url_batch).toDF("host", "added")
    action = (
        F.when(F.col("added").isNull(), "unchanged")
        .when(F.col("added") == F.col("frequency"), "inserted")
        .otherwise("updated")
    )
    joined = gold.join(
        batch_counts, F.col("primary_link").eqNullSafe(F.col("host")), "left"
    )
    return joined.select(*gold.columns, action.alias("action"))


def compute_enrichment_coverage(host_counts: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute the count and share of hosts and links by geolocation source and label type."""
    enriched = with_countries(with_labels(host_counts, lookups), lookups)
    per_host = enriched.groupBy(
        "primary_link", "frequency", "category", "is_ad", "source"
    ).agg(
        F.count("*").alias("countries"),
        F.bool_or(F.col("country") == UNKNOWN_COUNTRY).alias("is_unknown"),
    )
    geo_source = (
        F.when(F.col("countries") > 1, "shared_tld")
        .when((F.col("source") == "address") & F.col("is_unknown"), "unknown")
        .otherwise(F.col("source"))
    )
    label_type = (
        F.when(F.col("category").isNotNull(), "categorised")
        .when(F.col("is_ad"), "ad")
        .otherwise("none")
    )
    coverage = per_host.groupBy(
        geo_source.alias("placed_by"), label_type.alias("content")
    ).agg(F.count("*").alias("hosts"), F.sum("frequency").alias("url_count"))
    # An unpartitioned window is safe here because there are at most 15 rows.
    global_window = Window.partitionBy()
    return coverage.withColumns(
        {
            "host_share": F.col("hosts") / F.sum("hosts").over(global_window),
            "url_share": F.col("url_count") / F.sum("url_count").over(global_window),
        }
    )
