import json
import random
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from linkatlas.functions import urls
from linkatlas.functions.addresses import (
    ipv4_to_long,
    is_ipv4_address,
    network_prefix,
    parse_ip_response,
)
from linkatlas.functions.resolve import resolve_uri, parse_uri
from linkatlas.functions.utc import utc_date, utc_hour, utc_week
from tests import models
from tests.support import to_multiset, create_dataframe


def evaluate_columns(spark, texts, *columns):
    rows = (
        create_dataframe(spark, [(text,) for text in texts], "text string")
        .select("text", *columns)
        .collect()
    )
    return {row[0]: tuple(row[1:]) for row in rows}


def generate_random_strings(tokens, count, token_limit):
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(count)
    }


def test_primary_link_does_not_normalize_host(spark):
    expected = {
        "http://a.com": ("a.com", True, ".com"),
        "http://a.com/": ("a.com", False, ".com"),
        "http://a.com?x=1": ("a.com?x=1", True, ".com?x=1"),
        "http://a.com?u=http://b.com/z": ("a.com?u=http", True, ".com?u=http"),
        "http://": ("", True, "."),
        "https://A.CO.UK:80/p": ("A.CO.UK:80", False, ".UK:80"),
        "http://a.com./x": ("a.com.", False, "."),
        "http://u:p@h.nl/x/y": ("u:p@h.nl", False, ".nl"),
        "nourl": (None, False, None),
        None: (None, False, None),
    }
    host = urls.primary_link("text")
    assert (
        evaluate_columns(
            spark, expected, host, urls.is_homepage("text"), urls.extract_tld(host)
        )
        == expected
    )


def test_hosts_of_random_urls_match_reference_model(spark):
    texts = generate_random_strings(["://", "://", *":/.?#@aZÉ08 \n "], 6000, 12)
    texts |= {f"https://{text}" for text in texts}
    expected = {text: (models.primary_link(text), models.site(text)) for text in texts}
    assert (
        evaluate_columns(spark, texts, urls.primary_link("text"), urls.site("text"))
        == expected
    )


def test_extract_url_parts(spark):
    expected = {
        " HTTP://u@v@Ex.TEST.:080/a/b?x=?#f#g\n": (
            "http",
            "ex.test",
            80,
            "/a/b",
            "x=?",
            "f#g",
        ),
        "http://[::1]:65536#a?b/c": ("http", "[::1]", None, "", None, "a?b/c"),
        "http://É.test:?/": ("http", "É.test", None, "", "/", None),
        "://:1/?#": ("", None, 1, "/", "", ""),
        "a.test/x?y#z": (None,) * 6,
    }
    assert (
        evaluate_columns(spark, expected, *urls.extract_url_parts("text")) == expected
    )


def test_domain_suffixes(spark):
    expected = {
        "a.b.c": (["a.b.c", "b.c", "c"],),
        "a..b.": (["a..b.", ".b.", "b."],),
        "a": (["a"],),
        None: (None,),
    }
    assert (
        evaluate_columns(spark, expected, urls.domain_suffixes(F.col("text")))
        == expected
    )


def test_relative_links_resolve_per_rfc_3986(spark):
    examples = {
        "g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "g?y/../x#s": "http://a/b/c/g?y/../x",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "g;x=1/../y": "http://a/b/c/y",
    }
    resolved_url = resolve_uri(
        parse_uri(F.lit("http://a/b/c/d;p?q")), parse_uri("text")
    )
    assert evaluate_columns(spark, examples, resolved_url) == {
        link: (url,) for link, url in examples.items()
    }


def test_random_relative_links_match_reference_model(spark):
    base_urls = [
        "http://h",
        "https://h?q",
        "http://h/a/../b//c?q#f",
        "http://",
        "http://h/a\n/b/",
    ]
    pairs = [
        (base, link)
        for base in base_urls
        for link in generate_random_strings(["/", "/", ".", "..", *"a1:?#\n"], 1500, 9)
    ]
    links_df = create_dataframe(spark, pairs, "base string, link string")
    resolved_df = links_df.select(
        "*", resolve_uri(parse_uri("base"), parse_uri("link"))
    )
    assert to_multiset(resolved_df) == to_multiset(
        (base, link, models.resolve(base, link)) for base, link in pairs
    )


def test_ipv4_conversion_and_validation(spark):
    valid = {
        "0.0.0.0": (0, 0),
        "10.0.1.255": (0x0A0001FF, 10),
        "255.255.255.255": (2**32 - 1, 255),
    }
    invalid = [
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.256",
        "01.2.3.4",
        "1.2.3.4\n",
        " 1.2.3.4",
        "1.2.3.٤",
        "",
    ]
    ip_long = ipv4_to_long("text")
    assert (
        evaluate_columns(spark, valid, ip_long, network_prefix(ip_long, F.lit(8)))
        == valid
    )
    expected_validity = {text: (text in valid,) for text in [*valid, *invalid]}
    assert (
        evaluate_columns(spark, expected_validity, is_ipv4_address(F.col("text")))
        == expected_validity
    )


def test_ip_responses_are_parsed_as_strict_json(spark):
    valid_json = (
        '{"a": [1.5, {"country": "N"}], "country": "X\\u00e9", "network": 7, "b": true}'
    )
    insertions = ["", *",]}\"'0\t"]
    mutations = [
        valid_json[:pos] + insertion + valid_json[pos + skip :]
        for pos in range(80)
        for insertion in insertions
        for skip in (0, 1)
    ]
    texts = {
        *mutations,
        *(valid_json[:pos] for pos in range(80)),
        "[]",
        "null",
        "1",
        '"x"',
        f"[{valid_json}]",
        f"{valid_json},{valid_json}",
    }

    def parse_with_stdlib(text):
        try:
            response = json.loads(text)
        except ValueError:
            return None
        if isinstance(response, dict):
            return tuple(
                response[field] if isinstance(response.get(field), str) else None
                for field in ("country", "network")
            )
        return None

    assert evaluate_columns(spark, texts, parse_ip_response("text")) == {
        text: (parse_with_stdlib(text),) for text in texts
    }


def test_hours_days_and_weeks_are_in_utc(spark):
    timestamps = [
        (datetime(2025, 3, 2, 23, 59, 59, 999999, UTC),),
        (datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),),
    ]
    actual_df = create_dataframe(spark, timestamps, "at timestamp").select(
        utc_hour("at"), utc_date("at"), utc_week("at")
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            (datetime(2025, 3, 2, 23, tzinfo=UTC), date(2025, 3, 2), date(2025, 2, 24)),
            (
                datetime(1969, 12, 31, 23, tzinfo=UTC),
                date(1969, 12, 31),
                date(1969, 12, 29),
            ),
        ]
    )
