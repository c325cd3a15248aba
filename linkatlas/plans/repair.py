"""Refetch corrupt archives and backfill their missing links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkatlas.operators.validation import REFETCH_STATES
from linkatlas.plans.fetch import download
from linkatlas.plans.ingest import ingest, links_per_archive
from linkatlas.plans.manifest import check_files, find_archives
from linkatlas.plans.reporting import report
from linkatlas.sources.database import Database
from linkatlas.sources.files import empty_dataframe
from linkatlas.sources.folder import DataFolder
from linkatlas.sources.remote import CallPolicy
from linkatlas.sources.scratch import keep


def _audit_archives(archives: DataFrame, folder: DataFolder, suffix: str) -> DataFrame:
    """Return each archive's state and row count in the URL table, and write corrupt archives to the refetch list."""
    states = check_files(archives, folder.root, folder.refetch_list)
    with_counts = states.join(
        links_per_archive(archives.sparkSession, folder), "path", "left"
    ).fillna(0, "inserted")
    return keep(
        with_counts.selectExpr(
            "path", f"state AS state_{suffix}", f"inserted AS rows_{suffix}"
        )
    )


def repair_archives(
    spark: SparkSession,
    folder: DataFolder,
    base_url: str,
    policy: CallPolicy = CallPolicy(),
    database: Database | None = None,
) -> DataFrame:
    """Validate all archives, refetch corrupt ones from ``base_url``, and ingest their missing links.

    Returns each archive's ``state_before`` and ``state_after``, plus its ``rows_before`` and ``rows_added`` in the URL
    table. Existing rows are unchanged, and archives that remain corrupt are reported. Rows are attributed to an archive
    by the source path recorded during ingest, so rows loaded any other way are not counted.
    """
    before = _audit_archives(find_archives(spark, folder), folder, "before")
    download(
        empty_dataframe(spark, "path string, target string"),
        folder,
        base_url,
        policy,
        refetch=True,
    )
    corrupt = before.filter(F.col("state_before").isin(*REFETCH_STATES))
    refetched = keep(find_archives(spark, folder).join(corrupt, "path", "left_semi"))
    ingest(spark, folder, refetched, database=database)

    after = _audit_archives(refetched, folder, "after")
    still_corrupt = after.filter(F.col("state_after").isin(*REFETCH_STATES)).selectExpr(
        "path", "state_after AS state"
    )
    report(still_corrupt, folder.still_broken, "Archives that are still broken")
    return before.join(after, "path", "left").selectExpr(
        "path",
        "state_before",
        "coalesce(state_after, state_before) AS state_after",
        "rows_before",
        "coalesce(rows_after - rows_before, 0) AS rows_added",
    )
