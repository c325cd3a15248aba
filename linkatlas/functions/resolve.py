"""Resolve relative links against a page's base URI, as defined in RFC 3986 section 5.2."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, authority, path and query with their delimiters, so a missing component is an empty string.
_URI_PARTS_PATTERN = r"^([^:/?#]++:)?+(//[^/?#]*+)?+([^?#]*+)(\?[^#]*+)?+"
_DOT_SEGMENT_PATTERN = r"(?:^|/)\.\.?(?:/|\z)"


def is_relative(href: Column) -> Column:
    """Return whether a trimmed href has no scheme and is neither empty nor fragment-only."""
    return ~href.rlike(r"^(?:\z|#|[a-zA-Z][a-zA-Z0-9+.\-]*+:)")


def parse_uri(uri: Column | str) -> Column:
    """Parse a URI into a struct of scheme, authority, path and query, which concatenate to it minus the fragment."""
    names = ("scheme", "authority", "path", "query")
    return F.struct(
        *(
            F.regexp_extract(uri, _URI_PARTS_PATTERN, group).alias(name)
            for group, name in enumerate(names, 1)
        )
    )


def _apply_path_segment(kept: Column, segment: Column) -> Column:
    parent = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
    return (
        F.when(segment == "/.", kept)
        .when(segment == "/..", parent)
        .otherwise(F.array_append(kept, segment))
    )


def remove_dot_segments(path: Column) -> Column:
    """Resolve '.' and '..' segments in a path, preserving repeated slashes."""
    stripped_path = F.regexp_replace(path, r"^(?:\.\.?(?:/|\z))++", "")
    segments = F.regexp_extract_all(
        F.regexp_replace(stripped_path, r"/\.\.?\z", "$0/"), F.lit("/[^/]*|[^/]+"), 0
    )
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), _apply_path_segment
    )
    return F.when(
        path.rlike(_DOT_SEGMENT_PATTERN), F.array_join(resolved_segments, "")
    ).otherwise(path)


def resolve_uri(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base``, omitting the fragment. Both are structs returned by ``parse_uri``."""
    has_scheme = link.scheme != ""
    has_origin = has_scheme | (link.authority != "")
    base_dir = F.when(base.path == "", "/").otherwise(
        F.regexp_extract(base.path, "(?s)^.*/", 0)
    )
    merged = F.when(has_origin | link.path.startswith("/"), link.path).otherwise(
        F.concat(base_dir, link.path)
    )
    same_page = F.concat(
        base.path, F.when(link.query != "", link.query).otherwise(base.query)
    )
    return F.concat(
        F.when(has_scheme, link.scheme).otherwise(base.scheme),
        F.when(has_origin, link.authority).otherwise(base.authority),
        F.when(
            has_origin | (link.path != ""),
            F.concat(remove_dot_segments(merged), link.query),
        ).otherwise(same_page),
    )
