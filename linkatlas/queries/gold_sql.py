"""DuckDB SQL for the gold table and its downstream queries."""

from linkatlas.queries.enrichment_sql import (
    AD_HOST_LIST,
    HOST_CATEGORY,
    HOST_COUNTRY,
    LATEST_LOOKUPS,
    PLAIN_AD_HOSTS,
    host_countries_sql,
)
from linkatlas.queries.urls_sql import HOST_COUNTS, SITE_COUNTS, STORABLE_URL_ROWS, site

HOST_LABELS = f"""
SELECT primary_link, frequency, category,
       category IS NULL AND coalesce(primary_link IN ({PLAIN_AD_HOSTS}), false) AS is_ad
FROM ({HOST_COUNTS}) LEFT JOIN ({HOST_CATEGORY}) USING (primary_link)
"""

GOLD_HOSTS = f"""
SELECT labels.primary_link, country, frequency, category, is_ad
FROM ({HOST_LABELS}) labels JOIN ({HOST_COUNTRY}) places ON labels.primary_link IS NOT DISTINCT FROM places.primary_link
"""

GOLD_OF_STORABLE_ROWS = GOLD_HOSTS.replace(
    "FROM crawled_urls", f"FROM ({STORABLE_URL_ROWS})"
)

GOLD_SITES = f"""
WITH categories AS (
    SELECT {site("url")} AS site, first(category ORDER BY length(url), url, category) AS category
    FROM url_directory WHERE category <> '' GROUP BY 1
), places AS (
    SELECT site, min(country) AS country FROM ({host_countries_sql(SITE_COUNTS, "site")}) GROUP BY site
)
SELECT site, country, frequency, category, category IS NULL AND site IN (SELECT host FROM ({AD_HOST_LIST})) AS is_ad
FROM ({SITE_COUNTS}) JOIN places USING (site) LEFT JOIN categories USING (site)
"""

COUNTRY_DISTRIBUTION = f"""
SELECT country, count(*) AS count, (row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST))::INTEGER AS place
FROM ({GOLD_HOSTS}) GROUP BY country
"""

CATEGORY_DISTRIBUTION = f"""
SELECT category, count(*) AS count, (row_number() OVER (ORDER BY count(*) DESC, category NULLS LAST))::INTEGER AS place
FROM ({GOLD_HOSTS}) GROUP BY category
"""

TOP_CATEGORY_BY_COUNTRY = f"""
WITH winners AS (
    SELECT country, category, count(*) AS count FROM ({GOLD_HOSTS}) GROUP BY country, category
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, category NULLS LAST) = 1
)
SELECT *, (row_number() OVER (ORDER BY count DESC, country NULLS LAST))::INTEGER AS place FROM winners
"""

AD_HOSTS_BY_COUNTRY = f"""
WITH ranked AS (
    SELECT country, count(*) AS count,
           (row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST))::INTEGER AS place
    FROM ({GOLD_HOSTS}) WHERE is_ad GROUP BY country
)
SELECT *, CASE WHEN place <= 10 THEN round(1000 * count / sum(count) FILTER (place <= 10) OVER ()) / 10 END AS share_pct
FROM ranked
"""

AD_PERCENTAGE_BY_COUNTRY = f"""
WITH counts AS (
    SELECT country, count(*) AS total_count, count(country) FILTER (is_ad) AS ad_count
    FROM ({GOLD_HOSTS}) GROUP BY country
)
SELECT *, ad_count / total_count * 100 AS ad_percentage,
       (row_number() OVER (ORDER BY ad_count / total_count DESC, country NULLS LAST))::INTEGER AS place
FROM counts
"""

METRICS_REPORT = f"""
WITH charts AS (
    SELECT 'country_distribution' AS metric, *, count::DOUBLE AS value FROM ({COUNTRY_DISTRIBUTION})
    UNION ALL BY NAME SELECT 'category_distribution' AS metric, *, count AS value FROM ({CATEGORY_DISTRIBUTION})
    UNION ALL BY NAME SELECT 'top_category_by_country' AS metric, *, count AS value FROM ({TOP_CATEGORY_BY_COUNTRY})
    UNION ALL BY NAME SELECT 'ad_hosts_by_country' AS metric, *, count AS value FROM ({AD_HOSTS_BY_COUNTRY})
    UNION ALL BY NAME
    SELECT 'ad_percentage_by_country' AS metric, *, ad_percentage AS value FROM ({AD_PERCENTAGE_BY_COUNTRY})
)
SELECT metric, place, country, category, value, share_pct FROM charts
WHERE place <= 10 OR metric = 'category_distribution'
"""

TOP_HOSTS_PER_COUNTRY = f"""
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY frequency DESC, primary_link))::INTEGER AS place,
       primary_link, frequency, category, is_ad, frequency / sum(frequency) OVER (PARTITION BY country) AS share
FROM ({GOLD_HOSTS}) WHERE primary_link <> '' QUALIFY place <= 10
"""

COUNTRY_CATEGORY_TOTALS = f"""
WITH gold AS ({GOLD_HOSTS}), members AS (
    SELECT 'both' AS level, country, category, primary_link, frequency, is_ad FROM gold
    UNION SELECT 'country', country, NULL, primary_link, frequency, is_ad FROM gold
    UNION SELECT 'category', NULL, category, primary_link, frequency, is_ad FROM gold
    UNION SELECT 'all', NULL, NULL, primary_link, frequency, is_ad FROM gold
)
SELECT level, country, category, count(*) AS hosts, sum(frequency)::BIGINT AS url_count,
       count(*) FILTER (is_ad) AS ad_hosts
FROM members GROUP BY level, country, category
"""

ENRICHMENT_COVERAGE = f"""
WITH places AS (
    SELECT primary_link,
           CASE WHEN count(*) > 1 THEN 'shared_tld' WHEN min(source) = 'tld' THEN 'tld'
                WHEN min(country) IS NULL THEN 'none' WHEN min(country) = 'Unknown' THEN 'unknown'
                ELSE 'address' END AS placed_by
    FROM ({HOST_COUNTRY}) GROUP BY primary_link
), classes AS (
    SELECT placed_by, CASE WHEN category IS NOT NULL THEN 'categorised' WHEN is_ad THEN 'ad' ELSE 'none' END AS content,
           count(*) AS hosts, sum(frequency)::BIGINT AS url_count
    FROM ({HOST_LABELS}) labels JOIN places ON labels.primary_link IS NOT DISTINCT FROM places.primary_link
    GROUP BY 1, 2
)
SELECT *, hosts / sum(hosts) OVER () AS host_share, url_count / sum(url_count) OVER () AS url_share FROM classes
"""

HIDDEN_AD_HOSTS = f"""
WITH hosts AS (
    SELECT *, {site("'http://' || primary_link")} AS site FROM ({HOST_LABELS}) WHERE NOT is_ad
), listed AS (
    SELECT host AS listed_host FROM ({AD_HOST_LIST})
), reasons AS (
    SELECT hosts.*, 'listed' AS reason, listed_host, [1] AS rank FROM hosts JOIN listed ON site = listed_host
    UNION ALL SELECT hosts.*, 'subdomain', listed_host, [2, -length(listed_host)]
    FROM hosts JOIN listed ON ends_with(site, '.' || listed_host)
    UNION ALL SELECT hosts.*, 'alias', listed_host, [3, list_position(aliases, listed_host)]
    FROM hosts JOIN ({LATEST_LOOKUPS}) ON host = site JOIN listed ON list_contains(aliases, listed_host)
)
SELECT primary_link, reason, listed_host, frequency, category
FROM reasons QUALIFY row_number() OVER (PARTITION BY primary_link ORDER BY rank) = 1
"""
