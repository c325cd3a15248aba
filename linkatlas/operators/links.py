"""Extract links from archived pages.

Pages are parsed in the task that reads them, so only their links are shuffled. Records are deduplicated after
parsing, with partial aggregation before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkatlas.functions import markup
from linkatlas.functions.once import evaluate_once
from linkatlas.functions.resolve import is_relative, resolve_uri, parse_uri
from linkatlas.functions.text import trim_ascii
from linkatlas.functions.urls import fits_url_table, site
from linkatlas.operators.ordered import previous_non_null, add_running_aggregates
from linkatlas.operators.skew import detect_hot_keys
from linkatlas.sizing import repartition_if_small


def filter_responses(records: DataFrame) -> DataFrame:
    """Return the response records, regardless of HTTP status or content type."""
    return repartition_if_small(records.filter(F.col("rec_type") == "response"))


def extract_link_sets(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per response with its ``record_id``, the given columns, and its distinct absolute ``links``.

    The result is partitioned by all columns except ``links``, so grouping a page's links needs no further shuffle.
    """
    links = markup.extract_absolute_links(F.coalesce("body", F.lit("")))
    pages = filter_responses(records).select(
        "record_id", *columns, links.alias("links")
    )
    return pages.dropDuplicates(pages.columns[:-1])


def explode_non_null(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode an array column into one row per non-null element.

    A plain explode makes Spark infer a filter on the array's size, which would parse every page a second time.
    """
    return (
        df.withColumn(output_col, F.explode_outer(array_col))
        .drop(array_col)
        .filter(F.col(output_col).isNotNull())
    )


def extract_page_links(records: DataFrame) -> DataFrame:
    """Return one row per distinct absolute link in each response."""
    links = explode_non_null(
        extract_link_sets(records, "path", "target_uri"), "links", "url"
    )
    return links.select("record_id", "url", "path", "target_uri")


def count_pages_per_link(records: DataFrame) -> DataFrame:
    """Count the pages that contain each distinct link."""
    return (
        explode_non_null(extract_link_sets(records), "links", "url")
        .groupBy("url")
        .agg(F.count("*").alias("pages"))
    )


def extract_distinct_links(records: DataFrame) -> DataFrame:
    """Return the distinct absolute links across all responses."""
    return (
        filter_responses(records)
        .select(F.explode(markup.extract_absolute_links("body")).alias("url"))
        .distinct()
    )


def explode_offsite_links(pages: DataFrame) -> DataFrame:
    """Explode ``links`` into one row per ``url`` whose ``target_site`` differs from the page's ``source_site``."""
    links = explode_non_null(pages, "links", "url").withColumn(
        "target_site", evaluate_once(site("url"))
    )
    return links.filter(F.col("source_site") != F.col("target_site"))


def extract_offsite_links(records: DataFrame) -> DataFrame:
    """Return each page's links to other sites. A subdomain counts as a separate site."""
    pages = extract_link_sets(records, site("target_uri").alias("source_site"))
    return explode_offsite_links(pages).select(
        "record_id", "url", "source_site", "target_site"
    )


def aggregate_anchor_texts(records: DataFrame) -> DataFrame:
    """Count offsite links, distinct source sites and nofollow links per ``target_site`` and ``anchor_text``.

    A link counts once per page and anchor text, and is nofollow if any of its anchors with that text is nofollow.
    """
    pages = filter_responses(records).select(
        "record_id", "body", site("target_uri").alias("source_site")
    )
    anchors = pages.withColumn(
        "element", F.explode(markup.extract_anchor_elements("body"))
    ).drop("body")
    anchors = anchors.withColumn(
        "url", evaluate_once(markup.extract_element_href("element"))
    ).filter(markup.is_absolute(F.col("url")))
    anchors = anchors.withColumn("target_site", evaluate_once(site("url"))).filter(
        F.col("source_site") != F.col("target_site")
    )
    anchors_with_text = anchors.withColumn(
        "anchor_text", evaluate_once(markup.extract_element_text("element"))
    )
    links = anchors_with_text.groupBy(
        "target_site", "anchor_text", "source_site", "record_id", "url"
    ).agg(F.bool_or(markup.is_nofollow("element")).alias("nofollow"))
    return links.groupBy("target_site", "anchor_text").agg(
        F.count("*").alias("link_count"),
        F.count_distinct("source_site").alias("source_sites"),
        F.count_if("nofollow").alias("nofollow_count"),
    )


def resolve_relative_links(records: DataFrame) -> DataFrame:
    """Resolve each HTTP(S) page's relative hrefs to distinct absolute URLs. <base> tags are ignored."""
    pages = filter_responses(records).filter(F.col("target_uri").rlike("^https?://"))
    pages = pages.select("record_id", "body", parse_uri("target_uri").alias("base"))
    hrefs = pages.select(
        "record_id",
        "base",
        F.explode(markup.extract_anchor_hrefs("body")).alias("href"),
    )
    hrefs = hrefs.filter(~markup.is_absolute(F.col("href"))).withColumn(
        "href", trim_ascii("href")
    )
    links = hrefs.filter(is_relative(F.col("href"))).withColumn(
        "link", evaluate_once(parse_uri("href"))
    )
    return links.select(
        "record_id", resolve_uri(F.col("base"), F.col("link")).alias("url")
    ).distinct()


def extract_page_links_lenient(records: DataFrame) -> DataFrame:
    """Extract each page's links with lenient parsing; ``recovered`` flags those that ``extract_page_links`` misses."""
    link_columns = [
        markup.extract_links_lenient("body").alias("lenient"),
        markup.extract_absolute_links("body").alias("strict"),
    ]
    pages = (
        filter_responses(records)
        .select("record_id", "path", "target_uri", *link_columns)
        .distinct()
    )
    links_by_recovered_flag = F.create_map(
        F.lit(False),
        F.array_intersect("lenient", "strict"),
        F.lit(True),
        F.array_except("lenient", "strict"),
    )
    link_groups = pages.select(
        "record_id",
        "path",
        "target_uri",
        F.explode(links_by_recovered_flag).alias("recovered", "links"),
    )
    return explode_non_null(link_groups, "links", "url").select(
        "record_id", "url", "path", "target_uri", "recovered"
    )


def compute_link_changes(records: DataFrame) -> DataFrame:
    """Count the links added, removed and retained between consecutive HTTP 200 captures of each URL."""
    captures = records.filter(
        (F.col("http_status") == 200) & F.col("target_uri").isNotNull()
    )
    with_previous = add_running_aggregates(
        extract_link_sets(captures, "target_uri", "captured_at"),
        groups=["target_uri"],
        order=["captured_at", "record_id"],
        hot=detect_hot_keys(captures, ["target_uri"]),
        before=previous_non_null(F.struct("record_id", "links")),
    )
    retained_count = F.size(F.array_intersect("links", "before.links")).cast("bigint")
    return with_previous.filter(F.col("before").isNotNull()).select(
        "record_id",
        "target_uri",
        "captured_at",
        F.col("before.record_id").alias("previous_record_id"),
        (F.size("links") - retained_count).alias("added"),
        (F.size("before.links") - retained_count).alias("removed"),
        retained_count.alias("kept"),
    )


def count_links_per_file(records: DataFrame) -> DataFrame:
    """Count responses and links per archive file, including the link count of its first page that has links."""
    is_response = F.col("rec_type") == "response"
    pages = (
        repartition_if_small(records)
        .select(
            "path",
            F.when(is_response, F.struct("record_no", "record_id")).alias("page"),
            markup.extract_absolute_links(F.when(is_response, F.col("body"))).alias(
                "links"
            ),
        )
        .distinct()
    )
    has_links = F.array_size("links") > 0
    first_page_links = F.min_by(F.array_size("links"), F.when(has_links, F.col("page")))
    page_stats = pages.groupBy("path").agg(
        F.count("page").alias("responses"),
        F.count_if(has_links).alias("linking_pages"),
        F.coalesce(first_page_links, F.lit(0)).cast("bigint").alias("first_page_links"),
    )
    file_links = pages.select(
        F.col("path").alias("file"), F.explode_outer("links").alias("url")
    ).distinct()
    link_stats = file_links.groupBy("file").agg(
        F.count("url").alias("links"),
        F.count_if(~fits_url_table("url")).alias("long_links"),
    )
    # Neither side filters the pages (the null-safe join avoids inferred null filters), so both share a scan and shuffle.
    file_stats = page_stats.join(link_stats, F.col("path").eqNullSafe(F.col("file")))
    return file_stats.select(
        "path", "responses", "linking_pages", "links", "long_links", "first_page_links"
    )
