"""Lookup tables for host enrichment."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from linkatlas import schemas
from linkatlas.sources.files import read_csv, read_lines, read_parquet
from linkatlas.sources.folder import DataFolder
from linkatlas.sources.storage import require_path


@dataclass(frozen=True)
class Lookups:
    """Host reference data. See ``linkatlas.schemas`` for the schemas; ``ad_lines`` has a single ``line`` column."""

    tld_map: DataFrame
    dns_lookups: DataFrame
    ip_replies: DataFrame
    iso_countries: DataFrame
    directory: DataFrame
    ad_lines: DataFrame


def read_tld_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the country-code top-level domain mapping from CSV."""
    return read_csv(spark, path, schemas.TLD_MAP, "TLD map")


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the web directory from CSV."""
    return read_csv(spark, path, schemas.DIRECTORY, "web directory")


def read_block_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the ad block list, one row per line."""
    require_path(spark, path, "block list")
    return read_lines(spark, path, "line")


def _read_logs(spark: SparkSession, folder: DataFolder) -> dict[str, DataFrame]:
    return {
        "dns_lookups": read_parquet(spark, folder.dns_log, schemas.DNS_LOOKUPS),
        "ip_replies": read_parquet(spark, folder.reply_log, schemas.IP_REPLIES),
    }


def read_lookups(spark: SparkSession, folder: DataFolder) -> Lookups:
    """Read the lookup tables from a data folder. The DNS and IP reply logs are empty until the first live lookup."""
    return Lookups(
        tld_map=read_tld_map(spark, folder.tld_map),
        iso_countries=read_csv(
            spark, folder.iso_countries, schemas.ISO_COUNTRIES, "country list"
        ),
        directory=read_directory(spark, folder.directory),
        ad_lines=read_block_list(spark, folder.block_list),
        **_read_logs(spark, folder),
    )


def with_current_logs(
    spark: SparkSession, lookups: Lookups, folder: DataFolder
) -> Lookups:
    """Return a copy of ``lookups`` with the DNS and IP reply logs reloaded from the data folder."""
    return replace(lookups, **_read_logs(spark, folder))
