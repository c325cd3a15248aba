"""Tests for categorising URLs by longest prefix match against the URL directory. All URLs are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkatlas.operators.categories import categorize_by_longest_prefix
from linkatlas.session import configured
from linkatlas.sources.scratch import Scratch
from tests.conftest import LARGE_DATA_SETTINGS
from tests.support import to_multiset, create_dataframe
from tests.test_skew import max_partition_fraction


def categorise_urls(spark, urls, directory):
    urls_df = create_dataframe(spark, [(url,) for url in urls], "url string")
    return categorize_by_longest_prefix(
        urls_df, create_dataframe(spark, directory, "url string, category string")
    )


def split_url_segments(url):
    return [
        segment
        for segment in re.split("[?#]", (url or "").partition("://")[2])[0].split("/")
        if segment
    ]


def categorise_by_brute_force(urls, directory):
    entries = [
        (split_url_segments(url), category)
        for url, category in directory
        if split_url_segments(url) and category
    ]
    for url in set(urls) - {None}:
        segments = split_url_segments(url)
        matches = [
            (len(prefix), category)
            for prefix, category in entries
            if segments[: len(prefix)] == prefix
        ]
        yield url, *min(
            matches, key=lambda entry: (-entry[0], entry[1]), default=(None, None)
        )


def test_intermediate_row_count_does_not_grow_with_url_depth(spark, as_if_large):
    def count_intermediate_rows(depth):
        prefix = "http://a.test" + "/x" * (depth - 1)
        urls = [f"{prefix}/{n}" for n in range(100)]
        with Scratch(spark) as scratch:
            result_df = categorise_urls(
                spark, urls, [("http://a.test", "News"), (prefix, "Arts")]
            )
            assert to_multiset(result_df) == to_multiset(
                (url, depth, "Arts") for url in urls
            )
            files = Path(scratch.path.removeprefix("file:")).rglob("*.parquet")
            return sum(pq.read_metadata(file).num_rows for file in files)

    assert 0 < count_intermediate_rows(200) <= count_intermediate_rows(2)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        LARGE_DATA_SETTINGS,
        LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"},
    ],
    ids=["small", "as if large", "not adaptive"],
)
def test_selects_longest_prefix_among_nested_and_similar_entries(spark, settings):
    rng = random.Random(3)
    hosts = ["big.test"] * 40 + [
        "big.test0",
        "big.test.x",
        "BIG.test",
        "",
        *(f"h{n}.test" for n in range(40)),
    ]
    # Include characters that sort just before and just after a segment's trailing '/'.
    segments = [
        "a",
        "a",
        "a",
        "a.",
        "a-b",
        "a0",
        "a ",
        "ab",
        "0",
        "é",
        "\U0001f600",
        "",
    ]

    def random_url(max_depth):
        path = "/".join(
            [rng.choice(hosts), *rng.choices(segments, k=rng.randrange(max_depth))]
        )
        return (
            rng.choice(["http://", "https://", "http:///", ""])
            + path
            + rng.choice(["", "", "/", "?a/a", "#/a"])
        )

    invalid_urls = [None, "", "http://", "http://?a"]
    directory = [
        (random_url(5), rng.choice(["Arts", "News", "arts", "", None]))
        for _ in range(700)
    ]
    directory += [(url, "Odd") for url in invalid_urls]
    urls = [random_url(7) for _ in range(3000)] + invalid_urls
    with configured(spark, settings):
        assert to_multiset(
            categorise_urls(spark, urls * 2, directory * 2)
        ) == to_multiset(categorise_by_brute_force(urls, directory))


def test_urls_with_same_host_and_path_do_not_skew_partitions(spark, as_if_large):
    directory = [
        ("http://a.test", "News"),
        *((f"http://a.test/{n}", "Arts") for n in range(200)),
    ]
    urls = [f"http://a.test/watch?v={n}" for n in range(5000)]
    result_df = categorise_urls(spark, urls, directory)
    assert to_multiset(result_df) == to_multiset((url, 1, "News") for url in urls)
    assert max_partition_fraction(result_df) < 0.6
