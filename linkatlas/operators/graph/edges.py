"""Build the site graph from archived pages and compute non-iterative graph reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkatlas.functions.markup import extract_absolute_links
from linkatlas.functions.urls import site
from linkatlas.operators.ads import get_blocklisted_sites
from linkatlas.operators.geo import with_countries
from linkatlas.operators.joins import lookup_join
from linkatlas.operators.links import (
    explode_offsite_links,
    extract_link_sets,
    filter_responses,
)
from linkatlas.sources.lookups import Lookups


def build_site_edges(records: DataFrame) -> DataFrame:
    """Return the distinct ``source_site`` -> ``target_site`` edges, excluding self-loops."""
    pages = filter_responses(records).select(
        site("target_uri").alias("source_site"),
        extract_absolute_links("body").alias("links"),
    )
    return explode_offsite_links(pages).select("source_site", "target_site").distinct()


def build_link_graph(records: DataFrame) -> DataFrame:
    """Return site edges with their link count, linking page count, and first and last capture times."""
    pages = extract_link_sets(
        records, "captured_at", site("target_uri").alias("source_site")
    )
    links_per_page = (
        explode_offsite_links(pages)
        .groupBy("record_id", "captured_at", "source_site", "target_site")
        .count()
    )
    return links_per_page.groupBy("source_site", "target_site").agg(
        F.sum("count").alias("link_count"),
        F.count("*").alias("pages"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
    )


def get_sites(edges: DataFrame) -> DataFrame:
    """Return each distinct ``site`` that is the source or target of an edge."""
    return edges.select(
        F.explode(F.array("source_site", "target_site")).alias("site")
    ).distinct()


def compute_country_flows(graph: DataFrame, lookups: Lookups) -> DataFrame:
    """Count edges and links per country pair, with each pair's share of the source country's links.

    ``graph`` is the materialized output of ``build_link_graph``.
    """
    site_countries = with_countries(
        get_sites(graph), lookups, "site", single=True
    ).select("site", "country")
    with_source_country = lookup_join(
        graph,
        site_countries.toDF("source_site", "source_country"),
        "source_site",
        stored=True,
    )
    # Pre-aggregate to limit join skew: a heavily linked site is reduced to one row per source country.
    inbound = with_source_country.groupBy("source_country", "target_site").agg(
        F.count("*").alias("site_pairs"), F.sum("link_count").alias("link_count")
    )
    inbound = inbound.join(
        site_countries.toDF("target_site", "target_country"), "target_site", "left"
    )
    flows = inbound.groupBy("source_country", "target_country").agg(
        F.sum("site_pairs").alias("site_pairs"), F.sum("link_count").alias("link_count")
    )
    outbound_total = F.sum("link_count").over(Window.partitionBy("source_country"))
    return flows.withColumn("share", F.col("link_count") / outbound_total)


def compute_ad_exposure(graph: DataFrame, ad_lines: DataFrame) -> DataFrame:
    """Count each source site's links to blocklisted ad sites and find the ad site it links to most.

    ``graph`` is the output of ``build_link_graph``.
    """
    blocklist = get_blocklisted_sites(ad_lines, "target_site").withColumn(
        "is_ad", F.lit(True)
    )
    ad_links = F.when(F.col("is_ad"), F.col("link_count"))
    ad_sort_key = F.when(F.col("is_ad"), F.struct(-F.col("link_count"), "target_site"))
    totals = lookup_join(
        graph.select("source_site", "target_site", "link_count"),
        blocklist,
        "target_site",
    )
    totals = totals.groupBy("source_site").agg(
        F.coalesce(F.sum(ad_links), F.lit(0)).alias("ad_links"),
        F.count(ad_links).alias("ad_sites"),
        F.min(ad_sort_key)["target_site"].alias("top_ad_site"),
        F.sum("link_count").alias("link_count"),
    )
    ad_share = (F.col("ad_links") / F.col("link_count")).alias("ad_share")
    return totals.select(
        "source_site", "link_count", "ad_links", "ad_sites", ad_share, "top_ad_site"
    )
