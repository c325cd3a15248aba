"""A small snapshot in which nearly every row is an edge case. All data, including the corrupt files, is synthetic."""

import gzip
import json
import random
import re
from datetime import UTC, datetime, timedelta

from tests.support import (
    anchors,
    gzip_records,
    build_http_response,
    build_page_record,
    warc_record,
)

START = datetime(2025, 3, 1, tzinfo=UTC)
LONGEST_URL = "http://long.test/" + "😀" * 483
TOO_LONG_URL = LONGEST_URL + "x"

EDGE_CASE_HOSTS = [
    "a.test",
    "A.test",
    "a.test:80",
    "a.test.",
    "u:p@a.test",
    "www.a.test",
    "b.xa",
    "B.XA",
    "c.xb",
    "d.xc",
    "e.xd",
    "f.xe",
    "ads.test",
    "ADS.test",
    "x.y.ads.test",
    "y.ads.test",
    "banner.xb",
    "hidden.test",
    "both.test",
    "",
    "é.test",
    "é.test",
    "É.test",
    "😀.test",
    "￿.test",
    "10.0.0.1",
    "[::1]:8080",
    "a..test",
    ".test",
    "localhost",
    "g.test:",
    "g.test:99999999999",
    "g.test:0080",
    "slow.test",
    "gone.test",
    "it's.test",
    "lone",
]
URL_PATHS = [
    "",
    "",
    "/",
    "/art",
    "/arts",
    "/art/",
    "/art//old/1",
    "/art/old?x=/y",
    "//x",
    "?q=1",
    "#top",
    "/#a?b",
    "/?",
    "/news ",
    "?u=http://b.xa/z",
    "/go/http://c.xb/",
    "\n",
    "\t",
    "/😀",
    "/￿",
    '/a,b"c\\',
]
IP_ADDRESSES = [
    "240.0.0.1",
    "240.0.0.2",
    "240.0.1.9",
    "240.1.0.0",
    "255.255.255.255",
    "0.0.0.0",
    "9.9.9.9",
    "1.2.3.04",
    "",
]
CIDR_BLOCKS = [
    "240.0.0.0/24",
    "240.0.0.7/16",
    "128.0.0.0/1",
    "255.255.255.255/32",
    "240.0.0.0/33",
    "240.0.0.0",
    None,
]
MALFORMED_REPLIES = [
    None,
    "",
    "<html>502</html>",
    "[]",
    "null",
    "7",
    '{"country": "XA"',
    '{"country": "XA"} trailing',
    "{}",
    '{"country": "XA"}{"country": "XB"}',
    "{'country': 'XA'}",
    '{"error": {"country": "XA"}}',
    '{"Country": "XA"}',
]
LINK_TEMPLATES = [
    '<a href="{}">x</a>',
    "<A\nclass='c' HREF = '{}'>",
    '<a title="a > b" href="{}"/>',
    '<a href="/old" href="{}">',
    '<a href="{}" href="/new">',
    '<a data-href="{}">',
    '<!-- <a href="{}"> -->',
    '<script>"<a href="{}">"</script>',
    '<STYLE><a href="{}"></STYLE>',
    '<area href="{}">',
    '<a href=" {}">',
    '<a href="{}?a=1&amp;b=2&c=3&amp;amp;&#233;">',
]
RELATIVE_URLS = [
    "../up",
    "./a/../b/.",
    "?page=2",
    "//other.test/a/../b#c",
    " /x//y ",
    "#top",
    "",
    "mailto:a@b.test",
    "1a:b/../c",
]


def _random_timestamp(rng):
    """Return a timestamp on or next to an hour or day boundary, mostly within three weeks with a gap in the second."""
    day = rng.choice([0, 1, 2, 3, 8, 15, 16, 17, 18, 30])
    return START + timedelta(
        days=day, hours=rng.choice([0, 0, 13]), microseconds=rng.choice([0, 0, 1, -1])
    )


def _random_url(rng):
    host = rng.choice(EDGE_CASE_HOSTS) if rng.random() > 0.3 else "ads.test"
    return (
        rng.choice(["http://", "http://", "https://", "HTTP://", " ftp://", "://"])
        + host
        + rng.choice(URL_PATHS)
    )


def _generate_url_rows(rng):
    urls = [_random_url(rng) for _ in range(700)] + [
        None,
        None,
        "",
        "a.test/x",
        " ",
        LONGEST_URL,
        TOO_LONG_URL,
    ]
    rows = [
        (url, _random_timestamp(rng) if rng.random() > 0.05 else None) for url in urls
    ]
    for second, batch in enumerate(["ab", "ba", "aab", "abc", "a", "a"], 1):
        rows += [
            (f"http://{name}.test", START + timedelta(seconds=second)) for name in batch
        ]
    rng.shuffle(rows)
    return [(3 * index - 5, *row) for index, row in enumerate(rows)] + [
        (2**40, "http://a.test", START)
    ]


def _generate_warc_record_rows(rng):
    target_uris = [
        f"http://{host}{path}"
        for host in EDGE_CASE_HOSTS[:24]
        for path in ("", "/dir/page?q=1#f")
    ] + ["urn:x", None]
    rows = []
    for index in range(220):
        link_tags = [
            rng.choice(LINK_TEMPLATES).format(re.sub("[\"']", "", _random_url(rng)))
            for _ in range(rng.randrange(7))
        ]
        suffix = rng.choice(
            ["", "", '<a href="http://cut.test/"', anchors(TOO_LONG_URL, LONGEST_URL)]
        )
        body = "".join(link_tags) + anchors(*rng.sample(RELATIVE_URLS, 2)) + suffix
        rows.append(
            (
                f"<urn:{index:x}>",
                f"file-{rng.randrange(6)}",
                rng.randrange(1, 9),
                rng.choice(["response"] * 5 + ["request", "Response"]),
                rng.choice(target_uris),
                _random_timestamp(rng),
                rng.choice([200, 200, 200, 301, 302, 308, 304, None]),
                rng.choice(["text/html", None]),
                rng.choice([*target_uris, "/moved", "http://uncrawled.test"]),
                rng.choice([body] * 8 + ["", None]),
            )
        )
    warcinfo_body = anchors("http://a.test")
    rows.append(
        (
            "<urn:info>",
            "file-without-pages",
            1,
            "warcinfo",
            None,
            START,
            None,
            None,
            None,
            warcinfo_body,
        )
    )
    return rows + rng.sample(rows, 40) + rows[:1] * 30


def _generate_warc_file_rows():
    page = build_page_record("http://a.test/1", "http://b.xa")
    other_page = build_page_record("http://a.test/1", "http://c.xb/é")
    relative_link_page = build_page_record("/relative")
    cp1252_body = anchors("http://legacy.test/ü").encode("cp1252")
    compressed = gzip.compress(anchors("http://packed.test").encode())
    uncompressed = anchors("http://not-packed.test").encode()
    chunked = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_cases = [
        build_http_response(
            chunked, "transfer-encoding: Chunked", "Content-Encoding: gzip"
        ),
        build_http_response(
            uncompressed, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        build_http_response(
            cp1252_body, 'CONTENT-TYPE:  text/html;Charset="Windows-1252" '
        ),
        build_http_response(
            b"<META charset='latin1'>" + cp1252_body, "Content-Type: text/html"
        ),
        build_http_response(
            b"<meta charset=latin1>" + cp1252_body,
            "Content-Type: text/html; charset=none",
        ),
        build_http_response(b""),
        anchors("http://no-http.test").encode() + b"\r\n\r\n" + page,
    ]
    bad_checksum = bytearray(gzip_records(other_page))
    bad_checksum[-6] ^= 1
    files = {
        "warc/segment=7.4/good.warc.gz": gzip_records(
            warc_record(b"", "warcinfo", None, "soon"),
            relative_link_page,
            page,
            other_page,
        ),
        "warc/segment=7.40/good.warc.gz": gzip_records(page),
        'warc/segment=7.40/copy, "é" 100%.gz': gzip_records(page),
        "warc/segment=7.40/_hidden": gzip_records(other_page),
        "warc/segment=a=b c/.plain.gz": page + other_page,
        "warc/segment=8/encodings": gzip_records(*map(warc_record, encoding_cases)),
        "warc/segment=8/empty": b"",
        "warc/segment=8/empty-too": b"",
        "warc/segment=8/error-page": b"<html>503</html>",
        "warc/segment=8/cut": gzip_records(page, other_page)[:-3],
        "warc/segment=8/cut-plain": (page + other_page)[:-1],
        "warc/segment=8/junk-between": gzip_records(page)
        + b"junk"
        + gzip_records(other_page),
        "warc/segment=8/bad-checksum": gzip_records(page)
        + bytes(bad_checksum)
        + gzip_records(page),
        "warc/segment=8/late-links": gzip_records(
            *[relative_link_page] * 20, other_page, page
        ),
        "warc/segment=8/no-links": gzip_records(
            *[relative_link_page] * 8,
            warc_record(anchors("http://a.test").encode(), "resource"),
        ),
        "warc/segment=8/long-links": gzip_records(
            build_page_record(LONGEST_URL, TOO_LONG_URL), page
        ),
        "warc/segment=8/only-long": gzip_records(build_page_record(TOO_LONG_URL)),
        "warc/segment=8/f1": gzip_records(page, page),
        "warc/segment=8/f2": gzip_records(other_page, other_page),
        "warc/segment=8/old/deep": gzip_records(page),
        "warc/segment=/unnamed": gzip_records(other_page, page),
        "warc/stray": gzip_records(page),
        "outside": b"",
    }
    return [
        (path, START - timedelta(days=7 * index % 23), files[path])
        for index, path in enumerate(files)
    ]


def _generate_log_rows(rng):
    lookups = {
        (rng.choice(EDGE_CASE_HOSTS), _random_timestamp(rng)): (
            rng.choice(["NOERROR"] * 4 + ["NXDOMAIN", "TIMEOUT"]),
            rng.choice(
                [None, [], ["edge.test", None, "banner.xb", "ads.test"], ["ADS.test"]]
            ),
            rng.choice(
                [None, [], [None, "240.0.0.1"]]
                + [rng.sample(IP_ADDRESSES, 2) for _ in range(9)]
            ),
        )
        for _ in range(130)
    }

    def random_reply():
        country = rng.choice(["XA", "XA", "xb", "XC", "XD", "ZZ", " XA", "", None, 5])
        return json.dumps(
            {
                "abuse": {"country": "XD"},
                "country": country,
                "network": rng.choice(CIDR_BLOCKS),
            }
        )

    replies = {
        (rng.choice(IP_ADDRESSES[:6]), _random_timestamp(rng)): rng.choice(
            [random_reply(), random_reply(), None]
        )
        for _ in range(30)
    }
    replies |= {
        (f"voter-{n}", START): body
        for n, body in enumerate(
            MALFORMED_REPLIES + [random_reply() for _ in range(40)]
        )
    }
    dns_rows = [(*key, *answer) for key, answer in lookups.items()]
    reply_rows = [(*key, body) for key, body in replies.items()]
    return dns_rows + dns_rows[:20], reply_rows + reply_rows[:10]


def generate_edge_case_tables():
    rng = random.Random(7)
    dns_lookups, ip_replies = _generate_log_rows(rng)
    folders = [
        f"data/C{crawl}/segments/{segment}/warc"
        for crawl in (1, 2)
        for segment in ("7.4", "7.40", "8")
    ]
    crawl_paths = [f"{folder}/f{n}" for folder in folders for n in range(12)]
    crawl_paths += [
        f"data/C1/segments/big/warc/g{n}" for n in range(600)
    ] + crawl_paths[:5]
    crawl_paths += [
        "",
        "data/C1/segments/9/warc/",
        "data/C1/segments/9/warc/a/b",
        "/C1/segments/9/warc/a",
    ]
    crawl_paths += ["data/C1/segments/8/wet/f2"]
    categories = [
        "Arts",
        "Arts",
        "arts",
        "Arts ",
        "News",
        "😀",
        "￿",
        'line\r\nbreak, "quoted" \\',
        "",
        None,
    ]
    hosts = EDGE_CASE_HOSTS[:11] + EDGE_CASE_HOSTS[18:]
    directory = [
        (f"http://{rng.choice(hosts)}{rng.choice(URL_PATHS)}", rng.choice(categories))
        for _ in range(70)
    ]
    directory += directory[:5] + [
        (None, "Arts"),
        (None, None),
        ("", ""),
        ("a.test", "Arts"),
    ]
    directory += [("http://both.test", "News")] + [
        ("http://b.xa", category) for category in ("News", "", "Arts", None)
    ]
    return {
        "crawled_urls": _generate_url_rows(rng),
        "warc_files": _generate_warc_file_rows(),
        "warc_records": _generate_warc_record_rows(rng),
        "crawl_paths": [(path,) for path in crawl_paths],
        "fetch_requests": [
            (1, "C1", "7.4", None),
            (2, "C1", " 8,,7.40\t8 7.4,", 2),
            (3, "C1", "7.4 9 8 7", 5),
            (4, "C3", "8", 1),
            (5, "C2", " , ", 3),
            (6, "C2", "8", 0),
            (7, "C2", "8", -1),
            (8, "C1", "big", 257),
            (9, "C1", "big", 2**31 - 1),
        ],
        "processed_files": [
            (line,)
            for line in ["/a/warc/segment=8/f1"] * 2
            + ["f3", "/b/f", "", "/a/f2/", "/f4 "]
        ],
        "url_directory": directory,
        "ad_host_lines": [
            (line,)
            for line in [
                "# ads",
                "",
                "127.0.0.1 localhost",
                "127.0.0.1 ads.test",
                "127.0.0.1 ads.test",
                "::1  spaced.test",
                "a.test",
                "0.0.0.0 banner.xb,y.ads.test ADS.TEST. # twice",
                "0.0.0.0\tHidden.test",
                " # slow.test",
                "#0.0.0.0 gone.test",
                "0.0.0.0 both.test",
                "0.0.0.0 É.test . lone..",
                "0.0.0.0 f.xe#new",
                " 0.0.0.0 x.test",
            ]
        ],
        "dns_lookups": dns_lookups,
        "ip_replies": ip_replies,
        "cctld_map": [
            ("Aland", ".xa"),
            ("Aland", ".xa"),
            ("Öland", ".xb"),
            ("Bland", ".xb"),
            ("007", ".xb"),
            (None, ".xb"),
            (None, ".xc"),
            ("", ".xd"),
            ("Eland", "xe"),
            ("Fland", None),
            ("Upland", ".XA"),
            ("Unknown", ".1"),
        ],
        "iso_countries": [
            ("XA", "Aland"),
            ("XB", "B/land (East=West)"),
            ("XC", "Côte d'C, 100% of"),
            ("XD", "1.50"),
        ],
    }


def generate_sparse_tables(seed=1):
    """Downsample the edge-case tables so most rows have no join match, and add a last day with only a duplicate URL."""
    rng = random.Random(seed)
    tables = {
        name: rng.sample(rows, min(len(rows) // 2, 25))
        for name, rows in generate_edge_case_tables().items()
    }
    tables["crawled_urls"] += [
        (-100 - day, "http://ads.test", START + timedelta(days=day)) for day in (0, 45)
    ]
    return tables
