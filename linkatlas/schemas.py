"""DDL schemas of the tables that the jobs read and write."""

URLS = "id bigint, url string, crawled_at timestamp"
SILVER = f"{URLS}, primary_link string, is_homepage boolean"
ENRICHED_URLS = f"{SILVER}, category string, is_ad boolean"
NEW_URLS = "url string, primary_link string"
GOLD = "primary_link string, country string, frequency bigint, category string, is_ad boolean"
GOLD_SITES = (
    "site string, country string, frequency bigint, category string, is_ad boolean"
)
HOURLY_AD_SHARE = "hour_start timestamp, url_count bigint, homepage_count bigint, ad_count bigint, ad_percentage double, day string"
AD_HOST_SESSIONS = "primary_link string, first_seen timestamp, last_seen timestamp, url_count bigint, day string"

ARCHIVE_RECORDS = (
    "record_id string, path string, record_no int, rec_type string, target_uri string, captured_at timestamp, "
    "http_status int, content_type string, redirect_to string, body string"
)
TLD_MAP = "country string, tld string"
DIRECTORY = "url string, category string"
DNS_LOOKUPS = "host string, resolved_at timestamp, outcome string, aliases array<string>, addresses array<string>"
IP_REPLIES = "ip string, fetched_at timestamp, body string"
ISO_COUNTRIES = "alpha2 string, country string"

SNAPSHOT_TABLES = {
    "crawled_urls": URLS,
    "warc_files": "path string, modified_at timestamp, content binary",
    "warc_records": ARCHIVE_RECORDS,
    "crawl_paths": "path string",
    "fetch_requests": "request_id bigint, crawl string, segments string, max_files int",
    "processed_files": "path string",
    "url_directory": DIRECTORY,
    "ad_host_lines": "line string",
    "dns_lookups": DNS_LOOKUPS,
    "ip_replies": IP_REPLIES,
    "cctld_map": TLD_MAP,
    "iso_countries": ISO_COUNTRIES,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the schemas above, in order."""
    return [field.split()[0] for field in schema.split(",")]
