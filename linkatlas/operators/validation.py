"""Input validation for manually maintained lookup files and downloaded archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.functions.paths import is_archive_path
from linkatlas.operators.joins import lookup_join

REFETCH_STATES = ("empty", "unreadable", "damaged")


def validate_lookups(tld_map: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each distinct row of both lookup files with its occurrence count and first validation error, if any."""
    tlds = tld_map.selectExpr(
        "'cctld_map' AS source", "tld AS entry", "country AS label"
    )
    urls = directory.selectExpr(
        "'url_directory' AS source", "url AS entry", "category AS label"
    )
    entries = tlds.unionByName(urls)
    ambiguity_flags = entries.groupBy("source", "entry").agg(
        (F.min("label") != F.max("label")).alias("ambiguous")
    )
    distinct_entries = entries.groupBy("source", "entry", "label").agg(
        F.count("*").alias("copies")
    )

    entry = F.col("entry")
    is_well_formed = F.when(
        F.col("source") == "cctld_map", entry.startswith(".")
    ).otherwise(entry.contains("://"))
    status = (
        F.when(entry.isNull(), "no_entry")
        .when(~is_well_formed, "bad_entry")
        .when(F.col("label").isNull(), "no_label")
        .when(F.col("ambiguous"), "ambiguous")
        .otherwise("ok")
    )
    joined = lookup_join(
        distinct_entries, ambiguity_flags.filter("ambiguous"), ["source", "entry"]
    )
    return joined.select("source", "entry", "label", "copies", status.alias("verdict"))


def classify_archives(file_stats: DataFrame) -> DataFrame:
    """Return each downloaded file's ``state`` and, for duplicates, the first path with the same content.

    ``file_stats`` is the materialized output of ``inspect_files``.
    """
    originals = (
        file_stats.filter(F.col("size_bytes") > 0)
        .groupBy("digest")
        .agg(F.min("path").alias("original"), F.count("*").alias("copies"))
    )
    state = (
        F.when(~is_archive_path("path"), "misplaced")
        .when(F.col("size_bytes") == 0, "empty")
        .when(F.col("records") == 0, "unreadable")
        .when(F.col("problem").isNotNull(), "damaged")
        .otherwise("ok")
    )
    copy_of = F.when(F.col("original") != F.col("path"), F.col("original"))
    joined = lookup_join(
        file_stats, originals.filter(F.col("copies") > 1), "digest", stored=True
    )
    return joined.select(
        "path", state.alias("state"), "records", "responses", copy_of.alias("copy_of")
    )
