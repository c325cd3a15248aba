"""Metrics over the gold table.

The five standard metrics derive from ``count_by_country_category``, so a full report scans the gold table once.
Countries come from the TLD map and the country list, a few hundred at most, so they are ranked with an unpartitioned
window. Categories are free text from the directory, so their ranking is distributed across partitions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkatlas.operators.ordered import add_row_numbers, top_n_per_group
from linkatlas.sources.scratch import keep

CHART_ROWS = 10


def count_by_country_category(gold: DataFrame) -> DataFrame:
    """Count the gold table's ``rows`` and ``ad_rows`` per country and category."""
    return gold.groupBy("country", "category").agg(
        F.count("*").alias("rows"), F.count_if("is_ad").alias("ad_rows")
    )


def _rank_countries(countries: DataFrame, score: Column) -> DataFrame:
    return countries.withColumn(
        "place",
        F.row_number().over(Window.orderBy(score.desc(), F.asc_nulls_last("country"))),
    )


def country_distribution(counts: DataFrame) -> DataFrame:
    """Rank countries by host count."""
    return _rank_countries(
        counts.groupBy("country").agg(F.sum("rows").alias("count")), F.col("count")
    )


def category_distribution(counts: DataFrame) -> DataFrame:
    """Rank categories by gold row count. A host with several countries counts once per country."""
    category_counts = counts.groupBy("category").agg(F.sum("rows").alias("count"))
    ranked = add_row_numbers(
        category_counts, [F.desc("count"), F.asc_nulls_last("category")], "place"
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def top_category_by_country(counts: DataFrame) -> DataFrame:
    """Return each country's most common category, ranked by count. The null category is eligible but loses ties."""
    top_entry = F.min(F.struct(-F.col("rows"), F.isnull("category"), "category"))
    top_categories = counts.groupBy("country").agg(
        top_entry["category"].alias("category"), F.max("rows").alias("count")
    )
    return _rank_countries(top_categories, F.col("count"))


def ad_hosts_by_country(counts: DataFrame) -> DataFrame:
    """Rank countries by ad host count, giving each of the top ``CHART_ROWS`` its percentage of their combined total."""
    ad_counts = (
        counts.groupBy("country")
        .agg(F.sum("ad_rows").alias("count"))
        .filter(F.col("count") > 0)
    )
    charted_count = F.when(F.col("place") <= CHART_ROWS, F.col("count"))
    ranked = _rank_countries(ad_counts, F.col("count")).withColumn(
        "shown", charted_count
    )
    ranked = ranked.withColumn("all_shown", F.sum("shown").over(Window.partitionBy()))
    # Integer arithmetic gives exact half-up rounding, which floating-point division does not.
    pct_tenths = F.expr("(2000 * shown + all_shown) div (2 * all_shown)")
    return ranked.select(
        "country", "count", "place", (pct_tenths / 10).alias("share_pct")
    )


def ad_percentage_by_country(
    counts: DataFrame, include_null_country_ads: bool = False
) -> DataFrame:
    """Rank countries by their percentage of ad hosts.

    Hosts with a null country get their own row, whose ad count is 0 unless ``include_null_country_ads`` is set.
    """
    ad_count = F.when(
        F.col("country").isNotNull() | F.lit(include_null_country_ads), F.sum("ad_rows")
    ).otherwise(0)
    country_counts = counts.groupBy("country").agg(
        F.sum("rows").alias("total_count"), ad_count.alias("ad_count")
    )
    country_counts = country_counts.withColumn(
        "ad_percentage", F.col("ad_count") / F.col("total_count") * 100
    )
    # 25 decimal places are enough to distinguish unequal ratios for counts up to a trillion.
    ratio = F.col("ad_count").cast("decimal(25,12)") / F.col("total_count").cast(
        "decimal(13,0)"
    )
    return _rank_countries(country_counts, ratio)


def build_chart_data(gold: DataFrame) -> DataFrame:
    """Build the data for the five standard charts as one table of metric, rank, labels and value."""
    counts = keep(count_by_country_category(gold))
    is_charted = F.col("place") <= CHART_ROWS
    charts = {
        "country_distribution": (
            country_distribution(counts).filter(is_charted),
            "count",
        ),
        "category_distribution": (category_distribution(counts), "count"),
        "top_category_by_country": (
            top_category_by_country(counts).filter(is_charted),
            "count",
        ),
        "ad_hosts_by_country": (
            ad_hosts_by_country(counts).filter(is_charted),
            "count",
        ),
        "ad_percentage_by_country": (
            ad_percentage_by_country(counts).filter(is_charted),
            "ad_percentage",
        ),
    }
    metric_dfs = (
        df.withColumns(
            {"metric": F.lit(metric), "value": F.col(value_col).cast("double")}
        )
        for metric, (df, value_col) in charts.items()
    )
    report = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    return report.select("metric", "place", "country", "category", "value", "share_pct")


def top_hosts_per_country(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's most linked hosts, with their share of its links.

    Scans ``gold`` twice, so materialize it first.
    """
    valid_hosts = gold.filter(F.col("primary_link") != "")
    country_totals = valid_hosts.groupBy(F.col("country").alias("of_country")).agg(
        F.sum("frequency").alias("links")
    )
    top_hosts = top_n_per_group(
        valid_hosts, ["country"], [F.desc("frequency"), "primary_link"], top_n
    )
    top_hosts = top_hosts.join(
        country_totals, F.col("country").eqNullSafe(F.col("of_country"))
    )
    share = F.col("frequency") / F.col("links")
    return top_hosts.select(
        "country",
        "place",
        "primary_link",
        "frequency",
        "category",
        "is_ad",
        share.alias("share"),
    )


def country_category_totals(gold: DataFrame) -> DataFrame:
    """Count hosts, links and ad hosts over a cube of country and category, without double-counting hosts."""
    # A host has one row per country of its TLD, so cross-country totals use only its first row.
    is_first = (
        F.row_number().over(Window.partitionBy("primary_link").orderBy("country")) == 1
    )
    partial_totals = (
        gold.withColumn("is_first", is_first)
        .groupBy("country", "category", "is_first")
        .agg(
            F.count("*").alias("hosts"),
            F.sum("frequency").alias("url_count"),
            F.count_if("is_ad").alias("ad_hosts"),
        )
    )

    def sum_deduplicated(measure: str) -> Column:
        cross_country_total = F.sum(F.when(F.col("is_first"), F.col(measure)))
        return (
            F.when(F.grouping("country") == 1, cross_country_total)
            .otherwise(F.sum(measure))
            .alias(measure)
        )

    level = F.get(
        F.lit(["both", "country", "category", "all"]), F.grouping_id().cast("int")
    )
    totals = partial_totals.cube("country", "category").agg(
        level.alias("level"),
        sum_deduplicated("hosts"),
        sum_deduplicated("url_count"),
        sum_deduplicated("ad_hosts"),
    )
    return totals.select(
        "level", "country", "category", "hosts", "url_count", "ad_hosts"
    )
