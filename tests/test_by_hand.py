"""Tests for tie-breaking, null handling and rounding, using small inputs with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from linkatlas import schemas
from linkatlas.operators import metrics
from linkatlas.queries import enrichment
from tests.odd_tables import START
from tests.support import to_multiset, create_dataframe, write_snapshot


def create_gold_df(spark, host_counts):
    """Create a gold DataFrame with the given number of hosts for each (country, category, ad flag)."""
    rows = [key for key, count in host_counts.items() for _ in range(count)]
    return create_dataframe(
        spark,
        [(f"h{n}", country, 7, *rest) for n, (country, *rest) in enumerate(rows)],
        schemas.GOLD,
    )


def timestamp_for_day(day):
    return START + timedelta(days=day)


@pytest.fixture
def tallies(spark):
    host_counts = {
        ("b", "News", False): 2,
        ("b", None, True): 1,
        ("b", None, False): 1,
        ("Z", "arts", False): 2,
        ("Z", "News", False): 2,
        (None, None, True): 3,
        (None, "arts", False): 1,
        ("c", None, True): 2,
        ("c", None, False): 5,
        ("c", "arts", False): 1,
    }
    return metrics.count_by_country_category(create_gold_df(spark, host_counts))


def test_tied_countries_sort_by_code_point_with_nulls_last(tallies):
    assert to_multiset(metrics.country_distribution(tallies)) == to_multiset(
        [("c", 8, 1), ("Z", 4, 2), ("b", 4, 3), (None, 4, 4)]
    )


def test_category_distribution_includes_null_category(tallies):
    assert to_multiset(metrics.category_distribution(tallies)) == to_multiset(
        [(None, 12, 1), ("News", 4, 2), ("arts", 4, 3)]
    )


def test_null_category_can_rank_first_but_sorts_last_in_ties(tallies):
    expected = [
        ("c", None, 7, 1),
        (None, None, 3, 2),
        ("Z", "News", 2, 3),
        ("b", "News", 2, 4),
    ]
    assert to_multiset(metrics.top_category_by_country(tallies)) == to_multiset(
        expected
    )


def test_ad_percentage_breaks_ties_by_country_and_ignores_null_country_ads(tallies):
    expected = [
        ("b", 4, 1, 25.0, 1),
        ("c", 8, 2, 25.0, 2),
        ("Z", 4, 0, 0.0, 3),
        (None, 4, 0, 0.0, 4),
    ]
    assert to_multiset(metrics.ad_percentage_by_country(tallies)) == to_multiset(
        expected
    )


def test_ad_shares_round_half_up_and_cover_top_ten_countries(spark):
    host_counts = {(country, None, True): 1 for country in [*"bcdefghij", None]}
    host_counts |= {("a", None, True): 7, ("x", None, False): 1}
    # The top ten countries have 16 ad hosts: 7/16 = 43.75% and 1/16 = 6.25%.
    expected = [
        ("a", 7, 1, 43.8),
        *((country, 1, rank, 6.3) for rank, country in enumerate("bcdefghij", 2)),
    ]
    shares_df = metrics.ad_hosts_by_country(
        metrics.count_by_country_category(create_gold_df(spark, host_counts))
    )
    assert to_multiset(shares_df) == to_multiset([*expected, (None, 1, 11, None)])


def test_totals_count_distinct_hosts_across_countries(spark):
    rows = [
        ("two", "A", 5, "Arts", False),
        ("two", "B", 5, "Arts", False),
        (None, None, 3, None, True),
    ]
    assert to_multiset(
        metrics.country_category_totals(create_dataframe(spark, rows, schemas.GOLD))
    ) == to_multiset(
        [
            ("both", "A", "Arts", 1, 5, 0),
            ("both", "B", "Arts", 1, 5, 0),
            ("both", None, None, 1, 3, 1),
            ("country", "A", None, 1, 5, 0),
            ("country", "B", None, 1, 5, 0),
            ("country", None, None, 1, 3, 1),
            ("category", None, "Arts", 1, 5, 0),
            ("category", None, None, 1, 3, 1),
            ("all", None, None, 2, 8, 1),
        ]
    )


def test_unflagged_ad_hosts_report_first_matching_reason(spark, tmp_path):
    hosts = [
        "ads.test",
        "ADS.test:80",
        "x.cdn.ads.test",
        "notads.test",
        "masked.test",
        "reformed.test",
    ]
    snapshot = write_snapshot(
        tmp_path,
        crawled_urls=[
            (index, f"http://{host}/", START) for index, host in enumerate(hosts)
        ],
        ad_host_lines=[("0.0.0.0 ads.test cdn.ads.test",)],
        dns_lookups=[
            (
                "masked.test",
                timestamp_for_day(0),
                "NOERROR",
                ["clean.test", "cdn.ads.test", "ads.test"],
                [],
            ),
            ("x.cdn.ads.test", timestamp_for_day(0), "NOERROR", ["ads.test"], []),
            ("reformed.test", timestamp_for_day(0), "NOERROR", ["ads.test"], []),
            ("reformed.test", timestamp_for_day(1), "TIMEOUT", None, None),
        ],
    )
    assert to_multiset(enrichment.hidden_ad_hosts(spark, snapshot)) == to_multiset(
        [
            ("ADS.test:80", "listed", "ads.test", 1, None),
            ("x.cdn.ads.test", "subdomain", "cdn.ads.test", 1, None),
            ("masked.test", "alias", "cdn.ads.test", 1, None),
        ]
    )


def test_ip_country_uses_majority_vote_of_longest_prefix_match(spark, tmp_path):
    votes = [("10.0.0.0/8", "xb"), ("10.9.9.9/8", "XB"), ("10.0.0.0/8", "XA")]
    votes += [
        ("10.1.0.0/16", "XB"),
        ("10.1.0.0/16", "XA"),
        ("10.1.1.0/24", "ZZ"),
        ("10.2.0.0/33", "XA"),
    ]
    replies = [
        f'{{"network": "{network}", "country": "{code}"}}' for network, code in votes
    ]
    snapshot = write_snapshot(
        tmp_path,
        dns_lookups=[
            (
                "a",
                START,
                "NOERROR",
                [],
                ["10.1.1.1", "10.2.0.1", "11.0.0.1", "10.01.1.1"],
            )
        ],
        ip_replies=[(str(index), START, body) for index, body in enumerate(replies)],
        iso_countries=[("XA", "Aland"), ("XB", "Bland")],
    )
    expected = [
        ("10.1.1.1", 16, "Aland", 1),
        ("10.2.0.1", 8, "Bland", 2),
        ("11.0.0.1", None, None, 0),
    ]
    assert to_multiset(
        enrichment.ip_country_by_network(spark, snapshot)
    ) == to_multiset(expected)


def test_json_reply_is_valid_regardless_of_field_values(spark, tmp_path):
    expected = {
        '{"country":"xa","network":{"a":1,"a":2}}': ("XA", "Aland"),
        '{"country":{"a":1,"a":2}}': (None, "Unknown"),
        '{"country":12}': (None, "Unknown"),
        '{"country":1e999}': (None, "Unknown"),
        '{"country":"12","network":{"a":1,"a":2}}': ("12", "Unknown"),
        '{"country":"true"}': ("TRUE", "Unknown"),
        '{"country":"xa"': (None, None),
    }
    replies = [(body, START, body) for body in expected]
    snapshot = write_snapshot(
        tmp_path, ip_replies=replies, iso_countries=[("XA", "Aland")]
    )
    assert {
        row.ip: row[2:] for row in enrichment.ip_country(spark, snapshot).collect()
    } == expected


def test_dns_history_ignores_failed_lookups_and_starts_new_period_when_address_reverts(
    spark, tmp_path
):
    answers = [["1"], [], ["1", "2"], ["2", "1"], ["1"]]
    lookups = [
        ("a", timestamp_for_day(day), "NOERROR", [], addresses)
        for day, addresses in enumerate(answers)
    ]
    history_df = enrichment.dns_address_history(
        spark, write_snapshot(tmp_path, dns_lookups=lookups + lookups[:1])
    )
    expected = [
        ("a", timestamp_for_day(0), timestamp_for_day(3), "1", 2),
        ("a", timestamp_for_day(3), timestamp_for_day(4), "2", 1),
        ("a", timestamp_for_day(4), None, "1", 1),
    ]
    assert to_multiset(history_df) == to_multiset(expected)
