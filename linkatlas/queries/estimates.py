"""Sketch-based approximate queries, and predictions from models trained on the lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from linkatlas.operators import bloom, learning, sketches
from linkatlas.operators.links import count_pages_per_link
from linkatlas.plans.reporting import report_measure
from linkatlas.plans.url_upkeep import store_daily_summaries, store_url_filter
from linkatlas.sources.snapshot import read_table, create_working_copy


def approx_distinct_urls_per_host(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the distinct URL count per host. Duplicate inserts don't inflate the estimate."""
    return sketches.distinct_urls_per_host(read_table(spark, snapshot, "crawled_urls"))


def approx_rolling_reach(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate distinct host and URL counts over a rolling seven-day window, using only stored daily sketches."""
    daily_sketches = store_daily_summaries(
        read_table(spark, snapshot, "crawled_urls"),
        create_working_copy(spark, snapshot),
    )
    return sketches.rolling_distinct_counts(daily_sketches)


def approx_heavy_hosts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find heavy-hitter hosts (at least 0.5% of all links) without counting every host."""
    return sketches.find_heavy_hitter_hosts(read_table(spark, snapshot, "crawled_urls"))


def approx_frequency_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute approximate quantiles of host link frequency for each content category."""
    urls = read_table(spark, snapshot, "crawled_urls")
    directory = read_table(spark, snapshot, "url_directory")
    return sketches.frequency_quantiles(urls, directory)


def approx_known_url_filter(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag each link in the archive records that may already be in the URL table, using a stored Bloom filter."""
    bloom_filter = store_url_filter(
        read_table(spark, snapshot, "crawled_urls"),
        create_working_copy(spark, snapshot),
    )
    return bloom.probe_bloom_filter(
        count_pages_per_link(read_table(spark, snapshot, "warc_records")), bloom_filter
    )


def learn_host_category(
    spark: SparkSession, snapshot: str, report_path: str | None = None
) -> DataFrame:
    """Predict categories for hosts missing from the URL directory.

    Accuracy on held-out hosts is written to ``report_path``, which defaults to the shared scratch space.
    """
    urls = read_table(spark, snapshot, "crawled_urls")
    directory = read_table(spark, snapshot, "url_directory")
    predictions = learning.predict_categories(urls, directory)
    report_path = report_path or create_working_copy(spark, snapshot).model_quality
    report_measure(
        spark,
        report_path,
        "accuracy on held-out hosts",
        learning.compute_accuracy(predictions),
    )
    return predictions


def learn_ad_hosts(
    spark: SparkSession, snapshot: str, report_path: str | None = None
) -> DataFrame:
    """Score every linked site by its similarity to known ad hosts.

    ROC AUC on held-out sites is written to ``report_path``, which defaults to the shared scratch space.
    """
    urls = read_table(spark, snapshot, "crawled_urls")
    ad_lines = read_table(spark, snapshot, "ad_host_lines")
    scores = learning.score_ad_sites(urls, ad_lines)
    report_path = report_path or create_working_copy(spark, snapshot).model_quality
    report_measure(
        spark,
        report_path,
        "area under the ROC curve on held-out sites",
        learning.compute_roc_auc(scores),
    )
    return scores
