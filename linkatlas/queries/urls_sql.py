"""DuckDB SQL equivalents of ``linkatlas.queries.urls``."""


def primary_link(url: str) -> str:
    """Return a SQL expression that extracts the primary link from a URL."""
    return f"string_split(string_split({url}, '://')[2], '/')[1]"


def trim_whitespace(text: str) -> str:
    """Return a SQL expression that trims leading and trailing ASCII whitespace."""
    return rf"regexp_replace({text}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def lower_ascii(text: str) -> str:
    """Return a SQL expression that lowercases ASCII letters only."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _host_and_port(url: str) -> str:
    return f"string_split(regexp_extract({trim_whitespace(url)}, '://([^/?#]*)', 1), '@')[-1]"


def site(url: str) -> str:
    """Return a SQL expression that extracts the site (normalised hostname) from a URL."""
    host = rf"regexp_replace(regexp_replace({_host_and_port(url)}, ':[0-9]*$', ''), '\.$', '')"
    return f"nullif({lower_ascii(host)}, '')"


STORABLE_URL_ROWS = "SELECT id, url, crawled_at FROM crawled_urls WHERE url IS NULL OR length(url) <= 500"

SILVER_URLS = f"""
SELECT id, url, crawled_at, {primary_link("url")} AS primary_link,
       coalesce(len(string_split(string_split(url, '://')[2], '/')) = 1, false) AS is_homepage
FROM crawled_urls
"""

HOST_COUNTS = (
    f"SELECT primary_link, count(*) AS frequency FROM ({SILVER_URLS}) GROUP BY 1"
)

SITE_COUNTS = f"""
SELECT site, count(*) AS frequency FROM (SELECT {site("url")} AS site FROM crawled_urls)
WHERE site IS NOT NULL GROUP BY 1
"""

URL_COMPONENTS = rf"""
WITH split AS (
    SELECT id, url, try_cast(regexp_extract({_host_and_port("url")}, ':([0-9]+)$', 1) AS INTEGER) AS number,
           CASE WHEN contains(url, '://') THEN regexp_extract(
               {trim_whitespace("url")}, '(?s)^(.*?)://[^/?#]*([^?#]*)(\?[^#]*)?(#.*)?$',
               ['scheme', 'path', 'query', 'fragment']
           ) END AS part
    FROM crawled_urls
)
SELECT id, {lower_ascii("part.scheme")} AS scheme, {site("url")} AS site,
       CASE WHEN number <= 65535 THEN number END AS port, part.path AS path,
       nullif(part.query, '')[2:] AS query, nullif(part.fragment, '')[2:] AS fragment
FROM split
"""

URL_TABLE_COMPACTION = """
SELECT url, min(id) AS id, count(*) AS copies, min(crawled_at) AS first_seen, max(crawled_at) AS last_seen
FROM crawled_urls WHERE url IS NOT NULL GROUP BY url
"""

REPEATED_INSERT_BATCHES = """
WITH batches AS (
    SELECT crawled_at, list_sort(list(DISTINCT url)) AS urls, count(*) AS url_count
    FROM crawled_urls WHERE url IS NOT NULL AND crawled_at IS NOT NULL GROUP BY crawled_at
)
SELECT crawled_at, min(crawled_at) OVER same AS first_crawled_at, row_number() OVER same - 1 AS repeat_no, url_count
FROM batches WINDOW same AS (PARTITION BY urls ORDER BY crawled_at) QUALIFY repeat_no > 0
"""

HOST_FREQUENCY_WITHOUT_REPEATS = f"""
SELECT primary_link, count(*) AS frequency,
       count(*) FILTER (crawled_at IN (SELECT crawled_at FROM ({REPEATED_INSERT_BATCHES}))) AS repeated_rows,
       count(*) FILTER (crawled_at IS NULL OR crawled_at NOT IN (SELECT crawled_at FROM ({REPEATED_INSERT_BATCHES})))
           AS corrected_frequency
FROM ({SILVER_URLS}) GROUP BY primary_link
"""

HOST_FREQUENCY = f"""
SELECT primary_link, frequency, row_number() OVER ranked AS place,
       sum(frequency) OVER ranked / sum(frequency) OVER () AS cumulative_share
FROM ({HOST_COUNTS}) WINDOW ranked AS (ORDER BY frequency DESC, primary_link NULLS LAST)
"""

HOST_SUBSECTION_COUNTS = f"""
SELECT primary_link, count(*) FILTER (is_homepage) AS homepage_count,
       count(*) FILTER (NOT is_homepage) AS subsection_count,
       count(DISTINCT url) FILTER (NOT is_homepage) AS subsection_urls
FROM ({SILVER_URLS}) GROUP BY primary_link
"""

TOP_SECTIONS_PER_HOST = f"""
WITH sections AS (
    SELECT primary_link, regexp_extract(string_split(string_split(url, '://')[2], '/')[2], '^[^?#]*') AS section,
           count(*) AS url_count
    FROM ({SILVER_URLS}) GROUP BY 1, 2
)
SELECT primary_link, (row_number() OVER (PARTITION BY primary_link ORDER BY url_count DESC, section))::INTEGER AS place,
       section, url_count, url_count / sum(url_count) OVER (PARTITION BY primary_link) AS share
FROM sections WHERE primary_link <> '' AND section <> '' QUALIFY place <= 3
"""

DOMAIN_SUFFIX_TOTALS = f"""
WITH named AS (
    SELECT string_split(site, '.') AS labels, frequency FROM ({SITE_COUNTS})
    WHERE NOT starts_with(site, '[') AND NOT regexp_full_match(site, '[0-9.]+')
), suffixes AS (
    SELECT unnest([array_to_string(labels[i:], '.') FOR i IN range(1, len(labels) + 1)]) AS suffix, frequency FROM named
)
SELECT suffix, len(string_split(suffix, '.'))::INTEGER AS depth, count(*) AS sites, sum(frequency)::BIGINT AS url_count
FROM suffixes WHERE suffix <> '' GROUP BY suffix
"""

_DATED = f"""
SELECT *, make_timestamp(epoch_us(crawled_at))::DATE AS day FROM ({SILVER_URLS}) WHERE crawled_at IS NOT NULL
"""

DAILY_HOST_DISCOVERY = f"""
WITH dated AS (
    SELECT *, min(day) OVER (PARTITION BY primary_link) AS host_day, min(day) OVER (PARTITION BY url) AS url_day
    FROM ({_DATED})
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated
), days AS (
    SELECT day AS crawl_date, count(id) AS url_count, count(DISTINCT primary_link) AS hosts,
           count(DISTINCT primary_link) FILTER (host_day = day) AS new_hosts,
           count(DISTINCT url) FILTER (url_day = day) AS new_urls
    FROM calendar LEFT JOIN dated USING (day) GROUP BY day
)
SELECT *, (sum(new_hosts) OVER (ORDER BY crawl_date))::BIGINT AS known_hosts FROM days
"""

HOST_WEEKLY_MOVERS = f"""
WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, primary_link, count(*) AS url_count
    FROM ({_DATED}) WHERE primary_link IS NOT NULL GROUP BY 1, 2
), compared AS (
    SELECT now.*, coalesce(before.url_count, 0) AS previous_count, now.url_count - previous_count AS gain
    FROM weekly now LEFT JOIN weekly before
      ON now.primary_link = before.primary_link AND now.week_start = before.week_start + 7
)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, primary_link))::INTEGER AS place,
       primary_link, url_count, previous_count, gain
FROM compared WHERE gain > 0 AND week_start > (SELECT min(week_start) FROM weekly) QUALIFY place <= 20
"""
