"""Statistics on linked hosts, computed directly from the URL table.

Every job aggregates map-side before shuffling, so even a host with a third of all rows shuffles one row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkatlas.functions.once import evaluate_once
from linkatlas.functions.urls import (
    domain_suffixes,
    is_homepage,
    primary_link,
    extract_section,
    site,
)
from linkatlas.functions.utc import utc_date, utc_week
from linkatlas.operators.ordered import (
    running_row_number,
    add_global_running_aggregates,
    top_n_per_group,
    total,
)


def count_by_host(urls: DataFrame) -> DataFrame:
    """Return the ``frequency`` of each ``primary_link``, including null."""
    return urls.groupBy(primary_link("url").alias("primary_link")).agg(
        F.count("*").alias("frequency")
    )


def count_by_site(urls: DataFrame) -> DataFrame:
    """Return the ``frequency`` of each site, excluding rows with a null site."""
    sites = urls.select(evaluate_once(site("url")).alias("site")).filter(
        F.col("site").isNotNull()
    )
    return sites.groupBy("site").agg(F.count("*").alias("frequency"))


def rank_hosts(urls: DataFrame) -> DataFrame:
    """Rank all hosts by descending frequency, with their cumulative share of all links."""
    order_by = [F.desc("frequency"), F.asc_nulls_last("primary_link")]
    ranked = add_global_running_aggregates(
        count_by_host(urls),
        order_by,
        place=running_row_number(),
        so_far=total(F.col("frequency")),
    )
    cumulative_share = F.col("so_far") / urls.agg(F.count("*")).scalar()
    return ranked.select(
        "primary_link", "frequency", "place", cumulative_share.alias("cumulative_share")
    )


def count_subsections(urls: DataFrame) -> DataFrame:
    """Count homepage links, non-homepage links and distinct non-homepage URLs per host."""
    url_counts = urls.groupBy("url").agg(F.count("*").alias("rows"))
    url_counts = url_counts.withColumns(
        {"primary_link": primary_link("url"), "is_homepage": is_homepage("url")}
    )
    is_home = F.col("is_homepage")
    row_count = F.col("rows")
    return url_counts.groupBy("primary_link").agg(
        F.sum(F.when(is_home, row_count).otherwise(0)).alias("homepage_count"),
        F.sum(F.when(is_home, 0).otherwise(row_count)).alias("subsection_count"),
        F.count_if(~is_home & F.col("url").isNotNull()).alias("subsection_urls"),
    )


def get_top_sections(urls: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each host's most linked sections (first path segments), with their share of its links that have one."""
    # Count only non-empty sections and filter on that count, so each URL is parsed only once.
    section_counts = (
        urls.select(
            primary_link("url").alias("primary_link"),
            extract_section("url").alias("section"),
        )
        .groupBy("primary_link", "section")
        .agg(
            F.count_if((F.col("primary_link") != "") & (F.col("section") != "")).alias(
                "url_count"
            )
        )
        .filter(F.col("url_count") > 0)
    )
    host_totals = section_counts.groupBy(F.col("primary_link").alias("host")).agg(
        F.sum("url_count").alias("host_total")
    )
    top_sections = top_n_per_group(
        section_counts, ["primary_link"], [F.desc("url_count"), "section"], top_n
    )
    return top_sections.join(
        host_totals, F.col("primary_link").eqNullSafe(F.col("host"))
    ).select(
        "primary_link",
        "place",
        "section",
        "url_count",
        (F.col("url_count") / F.col("host_total")).alias("share"),
    )


def count_by_domain_suffix(urls: DataFrame) -> DataFrame:
    """Count sites and links per domain suffix, from subdomains up to top-level domains. IP hosts are excluded."""
    site_counts = count_by_site(urls)
    is_domain_name = ~F.col("site").rlike(r"^\[|^[0-9.]+\z")
    suffixes = site_counts.select(
        F.explode(F.when(is_domain_name, domain_suffixes(F.col("site")))).alias(
            "suffix"
        ),
        "frequency",
    )
    totals = suffixes.groupBy("suffix").agg(
        F.count("*").alias("sites"), F.sum("frequency").alias("url_count")
    )
    depth = F.regexp_count("suffix", F.lit(r"\.")) + 1
    return totals.select("suffix", depth.alias("depth"), "sites", "url_count")


def compute_daily_discovery(urls: DataFrame) -> DataFrame:
    """Count links, distinct hosts, and first-seen hosts and URLs per UTC day, including days with no data."""
    dated_urls = urls.filter(F.col("crawled_at").isNotNull()).select(
        "url", utc_date("crawled_at").alias("crawl_date")
    )
    host_days = dated_urls.groupBy(primary_link("url").alias("host"), "crawl_date").agg(
        F.count("*").alias("rows")
    )
    host_days = host_days.withColumn(
        "first_day", F.min("crawl_date").over(Window.partitionBy("host"))
    )
    daily_host_stats = host_days.groupBy("crawl_date").agg(
        F.sum("rows").alias("url_count"),
        F.count("host").alias("hosts"),
        F.count(F.when(F.col("crawl_date") == F.col("first_day"), F.col("host"))).alias(
            "new_hosts"
        ),
    )
    url_first_seen = (
        dated_urls.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.min("crawl_date").alias("crawl_date"))
    )
    daily_stats = daily_host_stats.join(
        url_first_seen.groupBy("crawl_date").agg(F.count("*").alias("new_urls")),
        "crawl_date",
        "left",
    )

    # The unpartitioned window sees only one row per day. Each row is exploded to fill the date gap after it.
    date_window = Window.orderBy("crawl_date")
    daily_stats = daily_stats.withColumns(
        {
            "known_hosts": F.sum("new_hosts").over(date_window),
            "until": F.coalesce(
                F.date_sub(F.lead("crawl_date").over(date_window), 1), "crawl_date"
            ),
        }
    ).withColumn(
        "day", F.explode(F.sequence(F.unix_date("crawl_date"), F.unix_date("until")))
    )
    has_rows = F.col("day") == F.unix_date("crawl_date")
    count_columns = ("url_count", "hosts", "new_hosts", "new_urls")
    return daily_stats.select(
        F.date_from_unix_date("day").alias("crawl_date"),
        *(
            F.coalesce(F.when(has_rows, F.col(name)), F.lit(0)).alias(name)
            for name in count_columns
        ),
        "known_hosts",
    )


def get_weekly_top_gainers(urls: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the hosts with the largest week-over-week link count increase for each calendar week after the first."""
    dated_urls = urls.filter(
        F.col("crawled_at").isNotNull() & F.col("url").contains("://")
    )
    weekly_counts = dated_urls.groupBy(
        utc_week("crawled_at").alias("week_start"),
        primary_link("url").alias("primary_link"),
    )
    weekly_counts = weekly_counts.agg(F.count("*").alias("url_count"))

    # A host has at most one row per calendar week.
    host_window = Window.partitionBy("primary_link").orderBy("week_start")
    is_consecutive_week = F.lag("week_start").over(host_window) == F.date_sub(
        "week_start", 7
    )
    previous_count = F.when(
        is_consecutive_week, F.lag("url_count").over(host_window)
    ).otherwise(0)
    weekly_changes = weekly_counts.withColumn("previous_count", previous_count)
    weekly_changes = weekly_changes.withColumn(
        "gain", F.col("url_count") - F.col("previous_count")
    )

    # Referencing url_count keeps the plan identical for both uses of weekly_counts, so they share a scan and shuffle.
    first_week = weekly_counts.agg(
        F.min(F.when(F.col("url_count") > 0, F.col("week_start")))
    ).scalar()
    gainers = weekly_changes.filter(
        (F.col("gain") > 0) & (F.col("week_start") > first_week)
    )
    return top_n_per_group(
        gainers, ["week_start"], [F.desc("gain"), "primary_link"], top_n
    ).select(
        "week_start", "place", "primary_link", "url_count", "previous_count", "gain"
    )
