"""Approximate aggregations using bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkatlas.functions.urls import primary_link
from linkatlas.functions.utc import utc_date
from linkatlas.operators.categories import get_host_categories
from linkatlas.operators.hosts import count_by_host

# A HyperLogLog sketch with 2**14 registers takes 16 kB at most, and has a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILES = (25, 50, 75, 90, 99)


def _with_host(urls: DataFrame) -> DataFrame:
    return urls.filter(F.col("url").contains("://"))


def _build_sketch(column: Column) -> Column:
    """Build an HLL sketch of the non-null values. Hash them first, since the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS)


def distinct_urls_per_host(urls: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct URL count for each host."""
    return (
        _with_host(urls)
        .groupBy(primary_link("url").alias("primary_link"))
        .agg(
            F.count("*").alias("frequency"),
            F.hll_sketch_estimate(_build_sketch(F.col("url"))).alias("distinct_urls"),
        )
    )


def build_daily_summaries(urls: DataFrame) -> DataFrame:
    """Aggregate each UTC day into an exact ``url_count`` and mergeable host and URL sketches."""
    return (
        urls.filter(F.col("crawled_at").isNotNull())
        .groupBy(utc_date("crawled_at").alias("crawl_date"))
        .agg(
            F.count("*").alias("url_count"),
            _build_sketch(primary_link("url")).alias("host_sketch"),
            _build_sketch(F.col("url")).alias("url_sketch"),
        )
    )


def rolling_distinct_counts(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Count rows and estimate distinct hosts and URLs over the trailing ``days`` for each date in ``summaries``."""
    exploded = summaries.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    rolling_counts = exploded.groupBy(
        F.date_add("crawl_date", "age").alias("crawl_date")
    ).agg(
        F.sum("url_count").alias("url_count"),
        F.hll_sketch_estimate(F.hll_union_agg("host_sketch")).alias("hosts"),
        F.hll_sketch_estimate(F.hll_union_agg("url_sketch")).alias("urls"),
        F.min("age").alias("age"),
    )
    return rolling_counts.filter(F.col("age") == 0).drop("age")


def find_heavy_hitter_hosts(urls: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return hosts with at least ``min_share`` of the rows that have a host, with exact frequencies and that total.

    The first pass finds candidates using ``2 / min_share`` counters per task, with no false negatives. The second
    counts each candidate exactly and aggregates all other rows into one group.
    """
    hosts = _with_host(urls).select(primary_link("url").alias("primary_link"))
    candidates = hosts.freqItems(["primary_link"], min_share / 2)
    candidates = candidates.select(F.explode(candidates.columns[0]).alias("candidate"))
    joined = hosts.join(
        F.broadcast(candidates), F.col("primary_link") == F.col("candidate"), "left"
    )
    counts = joined.groupBy(F.col("candidate").alias("primary_link")).agg(
        F.count("*").alias("frequency")
    )
    summary = counts.agg(
        F.collect_list(F.struct("primary_link", "frequency")).alias("counts"),
        F.sum("frequency").alias("total"),
    )
    is_heavy_hitter = F.col("primary_link").isNotNull() & (
        F.col("frequency") / F.col("total") >= min_share
    )
    return summary.select(F.inline("counts"), "total").filter(is_heavy_hitter)


def frequency_quantiles(urls: DataFrame, directory: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTILES`` of host frequency per category, with at most 0.1% rank error."""
    hosts = count_by_host(_with_host(urls)).join(
        get_host_categories(directory), "primary_link", "left"
    )
    quantiles = F.percentile_approx(
        "frequency", [percentile / 100 for percentile in PERCENTILES], 1000
    )
    per_category = hosts.groupBy("category").agg(
        F.count("*").alias("hosts"), quantiles.alias("quantiles")
    )
    by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "quantiles")
    exploded = per_category.select(
        "category", "hosts", F.explode(by_percentile).alias("percentile", "frequency")
    )
    return exploded.select("category", "percentile", "hosts", "frequency")
