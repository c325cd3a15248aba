"""As-of join: point-in-time lookup of a key's value in a log.

Each key's history is split into sorted pages of bounded size. A row is joined to the page that covers its timestamp
and binary-searches it, which avoids joining the row to every entry for its key. Most histories fit in one page. For
longer ones, the page is first located by the same search over an index of page start times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkatlas.operators.joins import lookup_join
from linkatlas.operators.ordered import running_row_number, add_running_aggregates
from linkatlas.operators.skew import detect_hot_keys
from linkatlas.sources.scratch import keep

PAGE_ENTRIES = 64


def _group_into_pages(entries: DataFrame, key: str, page: Column) -> DataFrame:
    sorted_entries = F.sort_array(F.collect_list(F.struct("_time", "_value")))
    return entries.groupBy(key, page.cast("bigint").alias("_page")).agg(
        sorted_entries.alias("_entries")
    )


def _known(at: str, max_page_size: int) -> Column:
    """Count a row's ``_entries`` at or before ``at``. The common all-or-none cases skip the binary search."""

    def is_at_or_before(position: Column) -> Column:
        return F.try_element_at("_entries", position)["_time"] <= F.col(at)

    def advance(acc: Column, step: Column) -> Column:
        return F.when(is_at_or_before(acc + step), acc + step).otherwise(acc)

    size = F.array_size("_entries")
    steps = F.lit([2**bit for bit in reversed(range(max_page_size.bit_length()))])
    return (
        F.when(is_at_or_before(size), size)
        .when(is_at_or_before(F.lit(1)), F.aggregate(steps, F.lit(0), advance))
        .otherwise(0)
    )


def as_of_join(
    rows: DataFrame,
    log: DataFrame,
    key: str,
    at: str,
    logged_at: str,
    value: str,
    stored: bool = False,
) -> DataFrame:
    """Add the ``value`` of the latest log entry for each row's key at or before ``at``, or null if there is none.

    ``log`` must be materialized, and entries with the same key and timestamp must be exact duplicates. Set ``stored``
    if ``rows`` is also read directly from files and is cheap to rescan.
    """
    entries = log.select(
        key, F.col(logged_at).alias("_time"), F.col(value).alias("_value")
    )
    max_entries = entries.groupBy(key).count().agg(F.max("count")).first()[0] or 1
    index, stride = F.lit(0), 1
    if max_entries > PAGE_ENTRIES:
        entries = keep(
            add_running_aggregates(
                entries.distinct(),
                [key],
                ["_time"],
                detect_hot_keys(entries, [key]),
                _place=running_row_number(),
            )
        )
        index = F.col("_place") - 1
    while stride * PAGE_ENTRIES < max_entries:
        stride *= PAGE_ENTRIES

    paged_rows = rows.withColumn("_page", F.lit(0).cast("bigint"))
    while stride > 1:
        # Every stride-th entry is a boundary. The number of boundaries at or before a row's time selects its child page.
        span = stride * PAGE_ENTRIES
        boundaries = _group_into_pages(
            entries.filter((index % stride == 0) & (index % span != 0)),
            key,
            F.floor(index / span),
        )
        child_page = (
            F.col("_page") * PAGE_ENTRIES + _known(at, PAGE_ENTRIES - 1)
        ).alias("_page")
        paged_rows = lookup_join(
            paged_rows, keep(boundaries), [key, "_page"], stored=stored
        ).select(*rows.columns, child_page)
        stride //= PAGE_ENTRIES

    pages = _group_into_pages(entries, key, F.floor(index / PAGE_ENTRIES))
    latest = F.get("_entries", _known(at, min(max_entries, PAGE_ENTRIES)) - 1)
    return lookup_join(paged_rows, pages, [key, "_page"], stored=stored).select(
        *rows.columns, latest["_value"].alias(value)
    )
