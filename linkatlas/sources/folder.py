"""Data folder layout. The folder can be on any file system accessible to Spark and its executors."""

from dataclasses import dataclass

from linkatlas.functions.paths import ARCHIVE_FOLDER


def _path_property(relative_path: str, description: str) -> property:
    return property(
        lambda folder: f"{folder.root.rstrip('/')}/{relative_path}", doc=description
    )


@dataclass(frozen=True)
class DataFolder:
    """Paths of all inputs and tables under a root directory."""

    root: str

    listing = _path_property(
        "listing", "Published crawl listings: text or gzip text, one path per line."
    )
    archives = _path_property(
        ARCHIVE_FOLDER,
        "Downloaded archives, in one 'segment=<segment>' folder per segment.",
    )
    manifest = _path_property(
        "manifest", "The sorted list of archives: CSV, one column, no header."
    )
    claims = _path_property("claims", "Which archives each ingest run took on.")
    repairs = _path_property(
        "repairs",
        "Which archives each download replaced, for ingest to read them again.",
    )
    incoming = _path_property(
        "incoming",
        "The links of a running ingest, until they are moved into the URL table.",
    )
    ledger = _path_property(
        "ledger", "The archives that are ingested: text, one path per line."
    )
    urls = _path_property("urls", "The URL table: Parquet.")
    silver = _path_property("silver", "URL rows with host and homepage flag: Parquet.")
    gold = _path_property("gold", "Enriched hosts: Parquet, partitioned by country.")
    gold_sites = _path_property(
        "gold_sites", "Enriched sites: Parquet, partitioned by country."
    )
    compacted_urls = _path_property(
        "compacted_urls", "The URL table with one row per URL: Parquet."
    )
    appended_silver = _path_property(
        "appended_silver", "The silver table kept by appending: Parquet, by run."
    )
    daily_summaries = _path_property(
        "summaries/daily", "One sketch of hosts and URLs per day: Parquet."
    )
    profiles = _path_property(
        "summaries/profiles",
        "The lookups by host, for each of their versions: Parquet, a cache.",
    )
    url_filter = _path_property(
        "summaries/url_filter", "The Bloom filter of the URL table: Parquet."
    )

    tld_map = _path_property(
        "lookups/tld_map.csv", "CSV with the columns country and tld."
    )
    directory = _path_property(
        "lookups/directory.csv", "CSV with the columns url and category."
    )
    iso_countries = _path_property(
        "lookups/countries.csv", "CSV with the columns alpha2 and country."
    )
    block_list = _path_property("lookups/ad_hosts.txt", "Ad hosts in hosts-file form.")
    dns_log = _path_property("lookups/dns_log", "The log of name lookups: Parquet.")
    reply_log = _path_property(
        "lookups/reply_log", "The log of the location service's replies: Parquet."
    )

    streams = _path_property(
        "streams",
        "One folder per streaming job, with its 'checkpoint' and its 'output'.",
    )

    long_links = _path_property(
        "quarantine/long_links", "Links that are too long for the URL table."
    )
    long_rows = _path_property(
        "quarantine/long_rows", "URL rows that are too long for the database."
    )
    siteless_rows = _path_property(
        "quarantine/siteless_rows", "URL rows that name no site."
    )
    file_problems = _path_property(
        "reports/file_problems", "Archives that were found damaged, or were rejected."
    )
    refetch_list = _path_property(
        "reports/refetch", "Archives to download again: text, one path per line."
    )
    still_broken = _path_property(
        "reports/still_broken", "Archives that a repair could not mend."
    )
    model_quality = _path_property(
        "reports/model_quality", "How well a learned model did on held-out rows."
    )
    stopped_requests = _path_property(
        "reports/stopped_requests",
        "The segment at which each download request stopped.",
    )
