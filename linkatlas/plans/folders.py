"""Initialize a data folder and snapshot it for analysis."""

import csv
import io
import logging

from pyspark.sql import SparkSession

from linkatlas import schemas
from linkatlas.plans.manifest import find_archives
from linkatlas.sources.archives import intact, scan_decoded_records
from linkatlas.sources.files import read_lines
from linkatlas.sources.folder import DataFolder
from linkatlas.sources.lookups import read_lookups
from linkatlas.sources.storage import exists, make_folder, write_small_file
from linkatlas.sources.url_table import read_ledger, read_urls

log = logging.getLogger(__name__)

# ccTLDs that differ from their country's ISO 3166 code, mapped to that code.
_OTHER_TLDS = {".ac": "SH", ".uk": "GB"}


def get_iso_countries(spark: SparkSession) -> dict[str, str]:
    """Map ISO 3166 codes to English country names using the JVM's locale data."""
    locale = spark._jvm.java.util.Locale
    return {
        code: locale("", code).getDisplayCountry(locale.ENGLISH)
        for code in locale.getISOCountries()
    }


def _as_csv(schema: str, rows: list[tuple]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [schemas.column_names(schema), *rows]
    )
    return buffer.getvalue()


def prepare_folder(spark: SparkSession, folder: DataFolder) -> None:
    """Create any missing lookup files: standard countries and TLDs, and an empty URL directory and block list."""
    countries = get_iso_countries(spark)
    tlds = {f".{code.lower()}": code for code in countries} | _OTHER_TLDS
    default_files = {
        folder.iso_countries: _as_csv(schemas.ISO_COUNTRIES, list(countries.items())),
        folder.tld_map: _as_csv(
            schemas.TLD_MAP,
            [(countries[code], tld) for tld, code in sorted(tlds.items())],
        ),
        folder.directory: _as_csv(schemas.DIRECTORY, []),
        folder.block_list: "# One ad host per line, after an address and a space.\n",
    }
    make_folder(spark, folder.archives)
    for path, content in default_files.items():
        if not exists(spark, path):
            write_small_file(spark, path, content)
            log.info("Created %s", path)


def take_snapshot(spark: SparkSession, folder: DataFolder, snapshot: str) -> None:
    """Write the folder's tables to a new snapshot. Archives are stored as decoded records rather than raw files."""
    lookups = read_lookups(spark, folder)
    tables = {
        "crawled_urls": read_urls(spark, folder.urls),
        "warc_records": intact(
            scan_decoded_records(find_archives(spark, folder), folder.root)
        ),
        "processed_files": read_ledger(spark, folder.ledger),
        "cctld_map": lookups.tld_map,
        "dns_lookups": lookups.dns_lookups,
        "ip_replies": lookups.ip_replies,
        "iso_countries": lookups.iso_countries,
        "url_directory": lookups.directory,
        "ad_host_lines": lookups.ad_lines,
    }
    if exists(spark, folder.listing):
        tables["crawl_paths"] = read_lines(spark, folder.listing, "path")
    for name, df in tables.items():
        df.write.parquet(f"{snapshot}/{name}.parquet")
