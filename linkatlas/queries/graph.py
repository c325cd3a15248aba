"""Queries on the site link graph and URL redirects."""

from pyspark.sql import DataFrame, SparkSession

from linkatlas.operators.graph import edges, redirects, spreading
from linkatlas.operators.graph.communities import communities
from linkatlas.operators.graph.components import connected_components
from linkatlas.operators.graph.pagerank import pagerank
from linkatlas.operators.links import count_pages_per_link
from linkatlas.sources.scratch import keep
from linkatlas.sources.snapshot import read_table, read_snapshot_lookups


def _build_site_edges(spark: SparkSession, snapshot: str) -> DataFrame:
    return keep(edges.build_site_edges(read_table(spark, snapshot, "warc_records")))


def site_link_graph(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the site-to-site edge list with link counts and first-seen and last-seen timestamps."""
    return edges.build_link_graph(read_table(spark, snapshot, "warc_records"))


def country_link_flows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate off-site links by source and target country."""
    return edges.compute_country_flows(
        keep(site_link_graph(spark, snapshot)), read_snapshot_lookups(spark, snapshot)
    )


def site_ad_exposure(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each crawled site's ad link count, ad link share and most-linked ad host."""
    return edges.compute_ad_exposure(
        site_link_graph(spark, snapshot), read_table(spark, snapshot, "ad_host_lines")
    )


def site_pagerank(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each site's PageRank using twenty iterations."""
    return pagerank(_build_site_edges(spark, snapshot))


def site_components(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the connected components of the site graph, separating isolated link rings from the main component."""
    return connected_components(
        edges.build_site_edges(read_table(spark, snapshot, "warc_records"))
    )


def site_communities(spark: SparkSession, snapshot: str) -> DataFrame:
    """Detect communities of densely interlinked sites and measure how self-contained each one is."""
    return communities(_build_site_edges(spark, snapshot))


def ad_link_distance(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the shortest-path distance, in hops, from each site to its nearest ad host."""
    return spreading.compute_ad_distances(
        _build_site_edges(spark, snapshot), read_table(spark, snapshot, "ad_host_lines")
    )


def category_propagation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Propagate category labels through the link graph, seeded from the sites in the URL directory."""
    return spreading.propagate_categories(
        _build_site_edges(spark, snapshot), read_table(spark, snapshot, "url_directory")
    )


def redirect_targets(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resolve each archived redirect to its final URL."""
    return redirects.resolve_redirects(read_table(spark, snapshot, "warc_records"))


def site_links_after_redirects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the links to each site before and after resolving redirects."""
    records = read_table(spark, snapshot, "warc_records")
    return redirects.attribute_links_to_targets(
        count_pages_per_link(records), redirects.resolve_redirects(records)
    )
