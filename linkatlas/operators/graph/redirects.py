"""Resolve redirect chains to their final URLs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.functions.urls import site
from linkatlas.operators.joins import lookup_join
from linkatlas.sources.scratch import keep

REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def get_latest_responses(records: DataFrame) -> DataFrame:
    """Return the ``http_status`` and ``redirect_to`` of the latest response for each ``url``."""
    responses = records.filter(
        (F.col("rec_type") == "response") & F.col("target_uri").isNotNull()
    )
    latest = F.max_by(
        F.struct("http_status", "redirect_to"), F.struct("captured_at", "record_id")
    )
    return (
        responses.groupBy(F.col("target_uri").alias("url"))
        .agg(latest.alias("newest"))
        .select("url", "newest.*")
    )


def _extend_chains(unresolved: DataFrame, all_chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the chain that starts at its ``target``.

    A chain is marked ``ended`` if it has no successor or its successor has already ended.
    """
    successors = all_chains.select(
        F.col("url").alias("target"),
        F.struct("target", "hops", "ended").alias("onward"),
    )
    return lookup_join(unresolved, successors, "target", stored=True).select(
        "url",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )


def resolve_redirects(records: DataFrame) -> DataFrame:
    """Return the final URL, hop count and final status of each redirecting URL, or flag it with ``is_loop``.

    Pointer jumping doubles the distance covered per iteration, so a chain of n hops takes log n iterations. Every
    unresolved chain that terminates contains a subchain that resolves in the next iteration, so once an iteration
    resolves nothing, the remaining chains are loops.
    """
    latest = keep(get_latest_responses(records))
    redirects = latest.filter(
        F.col("http_status").isin(*REDIRECT_STATUSES)
        & F.col("redirect_to").rlike("^https?://")
    )
    unresolved = redirects.selectExpr(
        "url", "redirect_to AS target", "1L AS hops", "false AS ended"
    )
    resolved_batches = []
    while not resolved_batches or not resolved_batches[-1].isEmpty():
        extended = keep(
            _extend_chains(
                unresolved, reduce(DataFrame.unionByName, resolved_batches, unresolved)
            )
        )
        resolved_batches.append(extended.filter("ended"))
        unresolved = extended.filter("NOT ended")

    chains = reduce(DataFrame.unionByName, resolved_batches, unresolved).select(
        "url",
        F.when(F.col("ended"), F.col("target")).alias("final_url"),
        F.when(F.col("ended"), F.col("hops")).cast("int").alias("hops"),
        (~F.col("ended")).alias("is_loop"),
    )
    statuses = latest.selectExpr("url AS final_url", "http_status AS final_status")
    with_status = lookup_join(chains, statuses, "final_url", stored=True)
    return with_status.select("url", "final_url", "hops", "final_status", "is_loop")


def attribute_links_to_targets(
    links: DataFrame, redirect_targets: DataFrame
) -> DataFrame:
    """Count links to each site before (``direct_links``) and after (``credited_links``) resolving redirects.

    ``links`` holds distinct URLs with their ``pages`` count. A link into a redirect loop is not credited to any site.
    """
    resolved_url = F.when(F.col("is_loop").isNull(), F.col("url")).otherwise(
        F.col("final_url")
    )
    resolved_links = links.join(redirect_targets, "url", "left").select(
        "pages", "url", resolved_url.alias("ending")
    )
    endpoints = resolved_links.select(
        "pages", F.posexplode(F.array(site("url"), site("ending"))).alias("end", "site")
    )
    direct, credited = (
        F.sum(F.when(F.col("end") == pos, F.col("pages")).otherwise(0))
        for pos in (0, 1)
    )
    valid_endpoints = endpoints.filter(F.col("site").isNotNull())
    return valid_endpoints.groupBy("site").agg(
        direct.alias("direct_links"), credited.alias("credited_links")
    )
