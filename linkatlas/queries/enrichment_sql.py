"""DuckDB SQL equivalents of ``linkatlas.queries.enrichment``. Queries on the gold table are in ``gold_sql``."""

from linkatlas.queries.urls_sql import (
    HOST_COUNTS,
    SILVER_URLS,
    lower_ascii,
    primary_link,
)

TLD_COUNTRIES = "SELECT DISTINCT tld, country FROM cctld_map WHERE country <> '' AND tld IS NOT NULL"

LATEST_LOOKUPS = """
SELECT host, outcome, aliases, addresses[1] AS address
FROM dns_lookups QUALIFY row_number() OVER (PARTITION BY host ORDER BY resolved_at DESC) = 1
"""

_REPLIES = """
WITH objects AS (
    SELECT DISTINCT ip, fetched_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS reply
    FROM ip_replies
), coded AS (
    SELECT *, CASE WHEN json_type(reply, '$.country') = 'VARCHAR' THEN upper(reply ->> '$.country') END AS country_code
    FROM objects
)
SELECT ip, fetched_at, country_code, CASE WHEN reply IS NOT NULL THEN coalesce(country, 'Unknown') END AS country,
       alpha2, reply ->> '$.network' AS network
FROM coded LEFT JOIN iso_countries ON alpha2 = country_code
"""

_LATEST_REPLIES = f"FROM ({_REPLIES}) QUALIFY row_number() OVER (PARTITION BY ip ORDER BY fetched_at DESC) = 1"

IP_COUNTRY = f"SELECT ip, fetched_at, country_code, country FROM ({_LATEST_REPLIES})"

_HOSTING = f"""
SELECT host, outcome, address, country AS hosting_country
FROM ({LATEST_LOOKUPS}) LEFT JOIN ({IP_COUNTRY}) ON ip = address
"""

_HOST_TLDS = (
    f"SELECT *, '.' || string_split(primary_link, '.')[-1] AS tld FROM ({HOST_COUNTS})"
)


def host_countries_sql(hosts_query: str, host_col: str) -> str:
    """Return SQL that looks up the countries of the distinct hosts in column ``host_col`` of ``hosts_query``."""
    return f"""
SELECT {host_col}, coalesce(mapped.country, hosting_country) AS country,
       CASE WHEN tld IS NOT NULL THEN 'tld' WHEN hosting_country IS NOT NULL THEN 'address' ELSE 'none' END AS source,
       CASE WHEN tld IS NULL THEN address END AS address
FROM ({hosts_query}) LEFT JOIN ({TLD_COUNTRIES}) mapped ON tld = '.' || string_split({host_col}, '.')[-1]
LEFT JOIN ({_HOSTING}) ON host = {host_col}
"""


HOST_COUNTRY = host_countries_sql(HOST_COUNTS, "primary_link")

LOOKUP_FILES_LOAD = """
WITH entries AS (
    SELECT source, nullif(entry, '') AS entry, nullif(label, '') AS label, count(*) AS copies
    FROM (SELECT 'cctld_map' AS source, tld AS entry, country AS label FROM cctld_map
          UNION ALL SELECT 'url_directory', url, category FROM url_directory)
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN entry IS NULL THEN 'no_entry'
               WHEN entry NOT LIKE CASE source WHEN 'cctld_map' THEN '.%' ELSE '%://%' END THEN 'bad_entry'
               WHEN label IS NULL THEN 'no_label'
               WHEN count(label) OVER (PARTITION BY source, entry) > 1 THEN 'ambiguous' ELSE 'ok' END AS verdict
FROM entries
"""

TLD_SUMMARY = f"""
SELECT tld, hosts, url_count, coalesce(countries, []) AS countries
FROM (SELECT tld, count(*) AS hosts, sum(frequency)::BIGINT AS url_count FROM ({_HOST_TLDS}) GROUP BY tld)
LEFT JOIN (SELECT tld, list(country ORDER BY country) AS countries FROM ({TLD_COUNTRIES}) GROUP BY tld) USING (tld)
"""

GEO_LOOKUP_BACKLOG = f"""
WITH waiting AS (
    SELECT *, CASE WHEN host IS NULL OR outcome = 'TIMEOUT' THEN 'dns'
                   WHEN address IS NOT NULL AND hosting_country IS NULL THEN 'ip' END AS kind
    FROM ({_HOST_TLDS}) ANTI JOIN ({TLD_COUNTRIES}) USING (tld) LEFT JOIN ({_HOSTING}) ON host = primary_link
    WHERE primary_link <> ''
)
SELECT kind, CASE kind WHEN 'dns' THEN primary_link ELSE address END AS target,
       count(*) AS hosts, sum(frequency)::BIGINT AS url_count
FROM waiting WHERE kind IS NOT NULL GROUP BY 1, 2
"""

TLD_VERSUS_HOSTING_COUNTRY = f"""
SELECT tld, hosting_country, count(*) AS hosts, count(*) / sum(count(*)) OVER (PARTITION BY tld) AS share
FROM ({_HOST_TLDS}) SEMI JOIN ({TLD_COUNTRIES}) USING (tld) LEFT JOIN ({_HOSTING}) ON host = primary_link
GROUP BY tld, hosting_country
"""

_ADDRESS = r"\.".join(["(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"] * 4)


def _ipv4_to_int(address: str) -> str:
    octets = (
        f"try_cast(split_part({address}, '.', {part}) AS BIGINT) * {256 ** (4 - part)}"
        for part in range(1, 5)
    )
    return " + ".join(octets)


IP_COUNTRY_BY_NETWORK = f"""
WITH addresses AS (
    SELECT DISTINCT address, {_ipv4_to_int("address")} AS number
    FROM (SELECT unnest(addresses) AS address FROM dns_lookups) WHERE regexp_full_match(address, '{_ADDRESS}')
), networks AS MATERIALIZED (
    SELECT country, split_part(network, '/', 1) AS base,
           try_cast(split_part(network, '/', 2) AS INTEGER) AS prefix_length
    FROM ({_LATEST_REPLIES}) WHERE alpha2 IS NOT NULL AND regexp_full_match(network, '{_ADDRESS}/(3[0-2]|[12]?[0-9])')
), ranges AS (
    SELECT *, 1::BIGINT << (32 - prefix_length) AS size, ({_ipv4_to_int("base")}) // size * size AS low FROM networks
)
SELECT address, prefix_length, country, count(country) AS votes
FROM addresses LEFT JOIN ranges ON number >= low AND number < low + size
GROUP BY address, prefix_length, country
QUALIFY row_number() OVER (PARTITION BY address ORDER BY prefix_length DESC, count(country) DESC, country) = 1
"""

DNS_ADDRESS_HISTORY = """
WITH answers AS (
    SELECT DISTINCT host, resolved_at, addresses[1] AS address FROM dns_lookups WHERE addresses[1] IS NOT NULL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY resolved_at)
            - row_number() OVER (PARTITION BY host, address ORDER BY resolved_at) AS island
    FROM answers
)
SELECT host, min(resolved_at) AS valid_from,
       lead(min(resolved_at)) OVER (PARTITION BY host ORDER BY min(resolved_at)) AS valid_to,
       address, count(*) AS lookups
FROM islands GROUP BY host, address, island
"""

URL_COUNTRY_AT_INSERT = f"""
WITH resolved AS (
    SELECT id, primary_link, crawled_at, addresses[1] AS address
    FROM ({SILVER_URLS}) ASOF LEFT JOIN dns_lookups ON primary_link = host AND crawled_at >= resolved_at
)
SELECT id, primary_link, address, country
FROM resolved ASOF LEFT JOIN ({_REPLIES}) ON address = ip AND crawled_at >= fetched_at
"""

HOST_CATEGORY = f"""
WITH entries AS (SELECT {primary_link("url")} AS primary_link, url, nullif(category, '') AS category FROM url_directory)
SELECT *, count(*) OVER host AS entries, count(DISTINCT category) OVER host AS categories
FROM entries WHERE primary_link IS NOT NULL WINDOW host AS (PARTITION BY primary_link)
QUALIFY row_number() OVER (PARTITION BY primary_link ORDER BY length(url), url, category NULLS LAST) = 1
"""

_FIELDS = "[field FOR field IN string_split(regexp_extract(url, '://([^?#]*)', 1), '/') IF field <> '']"

URL_CATEGORY_BY_PREFIX = f"""
SELECT url, len(prefix)::INTEGER AS depth, category
FROM (SELECT DISTINCT url, {_FIELDS} AS fields FROM crawled_urls WHERE url IS NOT NULL)
LEFT JOIN (SELECT DISTINCT {_FIELDS} AS prefix, category FROM url_directory WHERE category <> '')
  ON fields[1] = prefix[1] AND fields[:len(prefix)] = prefix
QUALIFY row_number() OVER (PARTITION BY url ORDER BY len(prefix) DESC, category) = 1
"""

PLAIN_AD_HOSTS = """
SELECT string_split(string_split(line, ',')[1], ' ')[2] AS host FROM ad_host_lines
WHERE NOT starts_with(line, '#') AND host IS NOT NULL
"""

AD_HOST_LIST = rf"""
WITH lines AS (
    SELECT regexp_extract_all({lower_ascii("string_split(line, '#')[1]")}, '[^\s\v,]+')[2:] AS pieces FROM ad_host_lines
), mentions AS (
    SELECT unnest(list_distinct([regexp_replace(piece, '\.$', '') FOR piece IN pieces])) AS host FROM lines
)
SELECT host, count(*) AS line_count, host IN ({PLAIN_AD_HOSTS}) AS plain
FROM mentions WHERE host NOT IN ('', 'localhost') GROUP BY host
"""
