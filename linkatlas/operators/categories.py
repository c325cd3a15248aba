"""Content categories from the web directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkatlas.functions.text import null_if_empty, text_before
from linkatlas.functions.urls import extract_host_path, primary_link, site
from linkatlas.operators.ordered import last_non_null, add_running_aggregates, total
from linkatlas.operators.skew import detect_hot_keys
from linkatlas.sizing import repartition_if_small
from linkatlas.sources.scratch import keep

# '0' sorts immediately after '/', so the range ['a/b/', 'a/b0') contains exactly the strings with the prefix 'a/b/'.
_RANGE_START, _RANGE_END = "/", "0"


def _sortable_entry() -> Column:
    """Build a struct ordered by URL length, URL, then category (nulls last). The minimum entry represents its host."""
    category = null_if_empty("category")
    return F.struct(
        F.length("url"), "url", category.isNull(), category.alias("category")
    )


def get_host_entries(directory: DataFrame) -> DataFrame:
    """Return the ``primary_link`` and sortable ``entry`` of each directory row that has a host."""
    with_host = directory.filter(F.col("url").contains("://"))
    return with_host.select(
        primary_link("url").alias("primary_link"), _sortable_entry().alias("entry")
    )


def get_host_categories(directory: DataFrame) -> DataFrame:
    """Return the ``category`` of each host's shortest URL, dropping hosts where that URL has none."""
    host_categories = (
        get_host_entries(directory)
        .groupBy("primary_link")
        .agg(F.min("entry")["category"].alias("category"))
    )
    return host_categories.filter(F.col("category").isNotNull())


def summarize_directory_hosts(directory: DataFrame) -> DataFrame:
    """Return each host's shortest URL, that URL's category, and the host's entry and distinct category counts."""
    per_category = (
        get_host_entries(directory)
        .groupBy("primary_link", "entry.category")
        .agg(F.min("entry").alias("entry"), F.count("*").alias("entries"))
    )
    per_host = per_category.groupBy("primary_link").agg(
        F.min("entry").alias("entry"),
        F.sum("entries").alias("entries"),
        F.count("category").alias("categories"),
    )
    return per_host.select(
        "primary_link", "entry.url", "entry.category", "entries", "categories"
    )


def get_site_categories(directory: DataFrame) -> DataFrame:
    """Return one ``category`` per site, taken from its shortest categorized URL."""
    entries = directory.filter(F.col("category") != "")
    return entries.groupBy(site("url").alias("site")).agg(
        F.min(_sortable_entry())["category"].alias("category")
    )


def _path_depth(path_col: str) -> Column:
    return (
        F.octet_length(path_col) - F.octet_length(F.replace(path_col, F.lit("/"))) + 1
    )


def _sort_keys(path_col: str, suffix: Column) -> list[Column]:
    return [
        text_before(path_col, "/").alias("host"),
        F.concat(path_col, suffix).alias("place"),
    ]


def _build_range_boundaries(directory: DataFrame) -> DataFrame:
    """Return each prefix range's start and end keys (``place``), with the deepest ``entry`` in effect from that key.

    Ranges are either nested or disjoint, so the deepest open range is the last one opened at the current nesting level.
    """
    entries = repartition_if_small(directory.filter(F.col("category") != ""))
    prefixes = keep(
        entries.groupBy(extract_host_path("url").alias("prefix")).agg(
            F.min("category").alias("category")
        )
    )

    is_start = F.col("starts")
    entry = F.struct(_path_depth("prefix").alias("depth"), "category")
    boundaries = prefixes.filter(F.col("prefix").isNotNull()).withColumn(
        "starts", F.explode(F.lit([True, False]))
    )
    suffix = F.when(is_start, _RANGE_START).otherwise(_RANGE_END)
    boundaries = boundaries.select(
        *_sort_keys("prefix", suffix), is_start, F.when(is_start, entry).alias("entry")
    )

    hot_keys = detect_hot_keys(boundaries, ["host"])
    boundaries = add_running_aggregates(
        boundaries,
        ["host"],
        ["place"],
        hot_keys,
        level=total(F.when(is_start, 1).otherwise(-1)),
    )
    boundaries = add_running_aggregates(
        boundaries,
        ["host", "level"],
        ["place"],
        hot_keys,
        deepest=last_non_null(F.col("entry")),
    )
    empty_entry = F.struct(F.lit(None).alias("depth"), F.lit(None).alias("category"))
    return boundaries.select(
        "host", "place", F.coalesce("deepest", empty_entry).alias("entry")
    )


def categorize_by_longest_prefix(urls: DataFrame, directory: DataFrame) -> DataFrame:
    """Categorize each distinct URL by its longest matching path prefix in the directory.

    The paths under a prefix form one contiguous range in sort order. URLs are sorted together with the range
    boundaries and forward-filled from the preceding boundary, so each URL stays one row regardless of path depth.
    """
    url_paths = keep(
        urls.select("url").filter(F.col("url").isNotNull()).distinct()
    ).withColumn("fields", extract_host_path("url"))
    keyed_urls = url_paths.select(*_sort_keys("fields", F.lit(_RANGE_START)), "url")
    rows = keyed_urls.unionByName(
        _build_range_boundaries(directory), allowMissingColumns=True
    )
    order_by = ["place", F.asc_nulls_first("url")]
    filled = add_running_aggregates(
        rows,
        ["host"],
        order_by,
        detect_hot_keys(rows, ["host"]),
        deepest=last_non_null(F.col("entry")),
    )
    return filled.filter(F.col("url").isNotNull()).select(
        "url", "deepest.depth", "deepest.category"
    )
