"""Extract hosts and other components from URLs.

Hosts have two representations. The *primary link* is the raw host, preserving case, port and username; it is the key
of the silver and gold tables. The *site* is the normalized host, shared by all of its variants.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkatlas.functions.text import (
    lower_ascii,
    null_if_empty,
    text_after,
    text_before,
    trim_ascii,
)

MAX_URL_LENGTH = 500
MAX_PORT = 65535

# Matches the username, host (group 1), trailing dot and port digits (group 2) after the first "://".
_AUTHORITY_PATTERN = r"://(?:[^/?#]*@)?([^/?#]*?)\.?(?::([0-9]*+))?(?:[/?#]|\z)"
# Fast path: nearly all hosts are already normalized. Java matches explicit character lists much faster than ranges.
_NORMALIZED_HOST_PATTERN = (
    rf"^https?://([{string.ascii_lowercase}{string.digits}.-]+)(?<!\.)(?![^/])"
)


def _extract_after_scheme(url: Column | str) -> Column:
    return F.when(
        F.contains(url, F.lit("://")),
        F.substring_index(F.substring_index(url, "://", 2), "://", -1),
    )


def primary_link(url: Column | str) -> Column:
    """Extract the raw host between the first '://' and the next '/' or '://'. Return null if there is no '://'."""
    return text_before(_extract_after_scheme(url), "/")


def is_homepage(url: Column | str) -> Column:
    """Whether no '/' follows the primary link, so 'http://a.test/' is no homepage. Never null."""
    return F.coalesce(~_extract_after_scheme(url).contains("/"), F.lit(False))


def extract_section(url: Column | str) -> Column:
    """Extract the first path segment after the primary link, without query or fragment; empty or null if missing."""
    host_and_section = F.substring_index(
        F.concat(_extract_after_scheme(url), F.lit("/")), "/", 2
    )
    return text_before(F.substring_index(host_and_section, "/", -1), "?", "#")


def extract_tld(host: Column | str) -> Column:
    """Extract the host's last label with a leading dot, without normalizing it."""
    return F.concat(F.lit("."), F.substring_index(host, ".", -1))


def site(url: Column | str) -> Column:
    """Extract the normalized host: strip username, port and trailing dot, and lowercase A-Z. Return null if empty."""
    normalized_host = lower_ascii(
        null_if_empty(F.regexp_extract(trim_ascii(url), _AUTHORITY_PATTERN, 1))
    )
    return F.coalesce(
        null_if_empty(F.regexp_extract(url, _NORMALIZED_HOST_PATTERN, 1)),
        normalized_host,
    )


def host_to_site(host: Column | str) -> Column:
    """Normalize a primary link to its site."""
    return site(F.concat(F.lit("http://"), host))


def domain_suffixes(host: Column) -> Column:
    """Return the host and each of its non-empty domain suffixes, longest first."""
    label_counts = F.sequence(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(1))
    suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    return F.array_remove(suffixes, "")


def extract_host_path(url: Column | str) -> Column:
    """Join the host and non-empty path segments with '/', excluding query and fragment. Return null if empty."""
    segments = F.array_remove(
        F.split(text_before(text_after(url, "://"), "?", "#"), "/"), ""
    )
    return null_if_empty(F.array_join(segments, "/"))


def fits_url_table(url: Column | str) -> Column:
    """Return whether the value fits in the URL table: null, or at most ``MAX_URL_LENGTH`` code points."""
    return F.isnull(url) | (F.length(url) <= MAX_URL_LENGTH)


def extract_url_parts(url: Column | str) -> list[Column]:
    """Return undecoded scheme, site, port, path, query and fragment columns. All are null if there is no '://'."""
    trimmed = trim_ascii(url)
    after_scheme = text_after(trimmed, "://")
    before_fragment = text_before(after_scheme, "#")
    path = F.concat(F.lit("/"), text_after(text_before(before_fragment, "?"), "/"))
    port_str = F.when(
        text_before(after_scheme, "/").contains(":"),
        null_if_empty(F.regexp_extract(trimmed, _AUTHORITY_PATTERN, 2)),
    )
    port = port_str.try_cast("int")
    return [
        F.when(
            trimmed.contains("://"), lower_ascii(F.substring_index(trimmed, "://", 1))
        ).alias("scheme"),
        site(url).alias("site"),
        F.when(port <= MAX_PORT, port).alias("port"),
        F.when(trimmed.contains("://"), F.coalesce(path, F.lit(""))).alias("path"),
        text_after(before_fragment, "?").alias("query"),
        text_after(after_scheme, "#").alias("fragment"),
    ]
