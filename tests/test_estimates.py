import hashlib
import logging
import math
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from linkatlas.operators import learning, sketches
from linkatlas.queries import estimates
from linkatlas.queries.enrichment_sql import AD_HOST_LIST, HOST_CATEGORY
from linkatlas.session import configured
from linkatlas.sources.snapshot import read_table
from tests import models
from tests.conftest import LARGE_DATA_SETTINGS
from tests.support import to_multiset, create_dataframe, run_sql, read_table_rows


@pytest.fixture(params=["sample_snapshot", "odd_snapshot", "empty_snapshot"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def get_urls_by_host(snapshot):
    urls_by_host = defaultdict(list)
    for row in read_table_rows(snapshot, "crawled_urls"):
        urls_by_host[models.primary_link(row["url"])].append(row["url"])
    return {host: urls for host, urls in urls_by_host.items() if host is not None}


def get_host_categories(snapshot):
    return {
        host: category
        for host, _, category, *_ in to_multiset(run_sql(snapshot, HOST_CATEGORY))
        if category
    }


def is_held_out(host):
    return hashlib.md5(host.encode()).hexdigest()[0] in "012"


def test_distinct_urls_per_host(spark, snapshot):
    urls_by_host = get_urls_by_host(snapshot)
    rows = estimates.approx_distinct_urls_per_host(spark, snapshot).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (host, len(urls)) for host, urls in urls_by_host.items()
    )
    assert all(
        is_close(row.distinct_urls, len(set(urls_by_host[row.primary_link])))
        for row in rows
    )


def test_distinct_urls_for_high_cardinality_host(spark):
    urls_df = spark.range(600_000).selectExpr(
        "concat('http://a.test/', id div 2) AS url"
    )
    assert is_close(
        sketches.distinct_urls_per_host(urls_df).first().distinct_urls, 300_000
    )


def test_rolling_reach(spark, snapshot):
    crawled_rows = read_table_rows(snapshot, "crawled_urls")
    dated_urls = [
        (row["crawled_at"].date(), row["url"])
        for row in crawled_rows
        if row["crawled_at"]
    ]
    rows = estimates.approx_rolling_reach(spark, snapshot).collect()
    assert sorted(row.crawl_date for row in rows) == sorted(
        {day for day, _ in dated_urls}
    )
    for row in rows:
        window_urls = [
            url
            for day, url in dated_urls
            if row.crawl_date - timedelta(days=6) <= day <= row.crawl_date
        ]
        assert row.url_count == len(window_urls)
        assert is_close(row.urls, len(set(window_urls) - {None}))
        assert is_close(
            row.hosts, len(set(map(models.primary_link, window_urls)) - {None})
        )


def test_heavy_hitter_counts_are_exact(spark, snapshot):
    counts = {host: len(urls) for host, urls in get_urls_by_host(snapshot).items()}
    total_count = sum(counts.values())
    expected = [
        (host, count, total_count)
        for host, count in counts.items()
        if 200 * count >= total_count
    ]
    assert to_multiset(estimates.approx_heavy_hosts(spark, snapshot)) == to_multiset(
        expected
    )


def test_heavy_hitter_threshold_is_inclusive(spark):
    urls_df = spark.range(20_000, numPartitions=13).selectExpr(
        "concat('http://', if(id % 200 = 0, -1, id)) AS url"
    )
    assert to_multiset(sketches.find_heavy_hitter_hosts(urls_df)) == to_multiset(
        [("-1", 100, 20_000)]
    )


def test_frequency_quantiles(spark, snapshot):
    category_by_host = get_host_categories(snapshot)
    frequencies = defaultdict(list)
    for host, urls in get_urls_by_host(snapshot).items():
        frequencies[category_by_host.get(host)].append(len(urls))
    rows = estimates.approx_frequency_quantiles(spark, snapshot).collect()
    expected = [
        (name, p, len(values))
        for name, values in frequencies.items()
        for p in (25, 50, 75, 90, 99)
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    for category, percentile, host_count, frequency in rows:
        values = frequencies[category]
        assert frequency in values
        assert sum(value < frequency for value in values) <= math.ceil(
            host_count * (percentile + 0.5) / 100
        )
        assert sum(value <= frequency for value in values) >= math.floor(
            host_count * (percentile - 0.5) / 100
        )


def test_known_url_filter_has_no_false_negatives(spark, snapshot):
    known_urls = {row["url"] for row in read_table_rows(snapshot, "crawled_urls")}
    page_counts = Counter(
        url
        for row in models.responses(snapshot).values()
        for url in models.links(row["body"])
    )
    rows = estimates.approx_known_url_filter(spark, snapshot).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(page_counts.items())
    assert all(row.maybe_known for row in rows if row.url in known_urls)
    false_positive_flags = [
        row.maybe_known for row in rows if row.url not in known_urls
    ]
    assert sum(false_positive_flags) <= max(0.02 * len(false_positive_flags), 5)


def test_categories_are_predicted_for_held_out_and_new_hosts(spark, snapshot, caplog):
    caplog.set_level(logging.INFO, "linkatlas")
    labels = get_host_categories(snapshot)
    rows = estimates.learn_host_category(spark, snapshot).collect()
    expected = [
        (host, "test", label) for host, label in labels.items() if is_held_out(host)
    ]
    expected += [
        (host, "new", None)
        for host in get_urls_by_host(snapshot)
        if host and host not in labels
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    train_label_counts = Counter(
        label for host, label in labels.items() if not is_held_out(host)
    )
    assert all(
        row.predicted in train_label_counts and 0 <= row.confidence <= 1 for row in rows
    )

    test_rows = [row for row in rows if row.subset == "test"]
    if len(test_rows) >= 100:
        accuracy = sum(row.predicted == row.category for row in test_rows) / len(
            test_rows
        )
        majority_baseline = sum(
            row.category == train_label_counts.most_common(1)[0][0] for row in test_rows
        ) / len(test_rows)
        assert accuracy >= majority_baseline + 0.15
        assert str(accuracy) in caplog.text


def test_listed_ad_sites_score_higher_than_unlisted_sites(spark, snapshot):
    ad_hosts = {host for host, *_ in to_multiset(run_sql(snapshot, AD_HOST_LIST))}
    sites = {
        models.site(row["url"]) for row in read_table_rows(snapshot, "crawled_urls")
    } - {None}
    scores_df = estimates.learn_ad_hosts(spark, snapshot)
    rows = scores_df.collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (s, "test" if is_held_out(s) else "train", s in ad_hosts) for s in sites
    )
    assert all(0 <= row.score <= 1 for row in rows)

    pos_scores, neg_scores = (
        [row.score for row in rows if row.subset == "test" and row.listed == flag]
        for flag in (True, False)
    )
    if min(len(pos_scores), len(neg_scores)) >= 15:
        auc = (
            sum(
                (pos > neg) + (pos == neg) / 2
                for pos in pos_scores
                for neg in neg_scores
            )
            / len(pos_scores)
            / len(neg_scores)
        )
        assert auc >= 0.75
        assert learning.compute_roc_auc(scores_df) == pytest.approx(auc)


def test_predictions_do_not_depend_on_held_out_labels_or_partitioning(
    spark, odd_snapshot
):
    urls_df = read_table(spark, odd_snapshot, "crawled_urls")
    directory_rows = read_table_rows(odd_snapshot, "url_directory")

    def predict(held_out_label, num_partitions):
        relabelled_rows = [
            (
                row["url"],
                (
                    held_out_label
                    if is_held_out(models.primary_link(row["url"]) or "")
                    else row["category"]
                ),
            )
            for row in directory_rows
        ]
        directory_df = create_dataframe(
            spark, relabelled_rows, "url string, category string"
        )
        return to_multiset(
            learning.predict_categories(
                urls_df.repartition(num_partitions), directory_df
            ).drop("category")
        )

    expected = predict("Arts", 1)
    with configured(spark, LARGE_DATA_SETTINGS):
        assert predict("Unseen", 5) == expected


def test_ad_scores_do_not_depend_on_held_out_labels(spark, odd_snapshot):
    urls_df = read_table(spark, odd_snapshot, "crawled_urls")
    lines_df = read_table(spark, odd_snapshot, "ad_host_lines")
    expected = to_multiset(learning.score_ad_sites(urls_df, lines_df).drop("listed"))
    held_out_df = create_dataframe(
        spark,
        [(f"0.0.0.0 {site}",) for site, subset, _ in expected if subset == "test"],
        "line string",
    )
    assert not held_out_df.isEmpty()
    assert (
        to_multiset(
            learning.score_ad_sites(urls_df, lines_df.union(held_out_df)).drop("listed")
        )
        == expected
    )


def test_classifier_handles_hundreds_of_categories(spark):
    topic_expr = "translate(string(id % 600), '0123456789', 'abcdefghij')"
    url_expr = f"concat('http://h', id, '.test/', {topic_expr}) AS url"
    directory_df = spark.range(6000).selectExpr(url_expr, f"{topic_expr} AS category")
    assert (
        learning.compute_accuracy(
            learning.predict_categories(directory_df.limit(0), directory_df)
        )
        == 1
    )


def test_roc_auc_is_written_to_parquet(spark, odd_snapshot, tmp_path):
    scores_df = estimates.learn_ad_hosts(spark, odd_snapshot, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).first().value == learning.compute_roc_auc(
        scores_df
    )
