"""DuckDB SQL equivalents of the ``linkatlas.queries.graph`` queries that plain or recursive SQL can express."""

from linkatlas.queries.enrichment_sql import AD_HOST_LIST, host_countries_sql
from linkatlas.queries.links_sql import OFFSITE_LINKS, PAGE_LINKS, RESPONSES
from linkatlas.queries.urls_sql import site

SITE_LINK_GRAPH = f"""
SELECT source_site, target_site, count(*) AS link_count, count(DISTINCT record_id) AS pages,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM ({OFFSITE_LINKS}) JOIN ({RESPONSES}) USING (record_id) GROUP BY source_site, target_site
"""

_GRAPH = f"""
edges AS MATERIALIZED ({SITE_LINK_GRAPH}),
sites AS MATERIALIZED (SELECT source_site AS site FROM edges UNION SELECT target_site FROM edges)
"""

COUNTRY_LINK_FLOWS = f"""
WITH {_GRAPH},
places AS (SELECT site, min(country) AS country FROM ({host_countries_sql("FROM sites", "site")}) GROUP BY site)
SELECT origin.country AS source_country, goal.country AS target_country, count(*) AS site_pairs,
       sum(edges.link_count)::BIGINT AS link_count,
       sum(edges.link_count) / sum(sum(edges.link_count)) OVER (PARTITION BY origin.country) AS share
FROM edges JOIN places origin ON origin.site = source_site JOIN places goal ON goal.site = target_site
GROUP BY origin.country, goal.country
"""

SITE_AD_EXPOSURE = f"""
SELECT source_site, sum(edges.link_count)::BIGINT AS link_count,
       coalesce(sum(edges.link_count) FILTER (host IS NOT NULL), 0)::BIGINT AS ad_links, count(host) AS ad_sites,
       ad_links / sum(edges.link_count) AS ad_share,
       first(host ORDER BY edges.link_count DESC, host) FILTER (host IS NOT NULL) AS top_ad_site
FROM ({SITE_LINK_GRAPH}) edges LEFT JOIN ({AD_HOST_LIST}) ON host = target_site GROUP BY source_site
"""

SITE_PAGERANK = f"""
WITH RECURSIVE {_GRAPH}, nodes AS MATERIALIZED (
    SELECT site, (SELECT count(*) FROM edges WHERE target_site = site) AS in_degree,
           (SELECT count(*) FROM edges WHERE source_site = site) AS out_degree, count(*) OVER () AS n
    FROM sites
), ranks AS (
    SELECT 0 AS step, site, out_degree, 1 / n AS pagerank FROM nodes
    UNION ALL
    SELECT step + 1, site, nodes.out_degree, 0.15 / n + 0.85 * (coalesce(received, 0) + dangling / n)
    FROM (SELECT step, site, sum(CASE out_degree WHEN 0 THEN pagerank ELSE 0 END) OVER () AS dangling FROM ranks)
    JOIN nodes USING (site)
    LEFT JOIN (SELECT target_site, sum(pagerank / out_degree) AS received
               FROM ranks JOIN edges ON source_site = site GROUP BY target_site) ON target_site = site
    WHERE step < 20
)
SELECT site, in_degree, nodes.out_degree, pagerank FROM ranks JOIN nodes USING (site) WHERE step = 20
"""

REDIRECT_TARGETS = f"""
WITH RECURSIVE latest AS MATERIALIZED (
    SELECT target_uri AS address, http_status,
           CASE WHEN http_status IN (301, 302, 303, 307, 308) AND regexp_matches(redirect_to, '^https?://')
                THEN redirect_to END AS onward
    FROM ({RESPONSES}) WHERE target_uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target_uri ORDER BY captured_at DESC, record_id DESC) = 1
), walks AS (
    SELECT address AS url, onward AS reached, [address] AS passed FROM latest WHERE onward IS NOT NULL
    UNION ALL
    SELECT url, onward, list_append(passed, address) FROM walks JOIN latest ON address = reached
    WHERE onward IS NOT NULL AND NOT list_contains(passed, address)
), ends AS (
    SELECT *, list_contains(passed, reached) AS is_loop
    FROM walks QUALIFY row_number() OVER (PARTITION BY url ORDER BY len(passed) DESC) = 1
)
SELECT url, CASE WHEN NOT is_loop THEN reached END AS final_url,
       CASE WHEN NOT is_loop THEN len(passed)::INTEGER END AS hops,
       CASE WHEN NOT is_loop THEN http_status END AS final_status, is_loop
FROM ends LEFT JOIN latest ON address = reached
"""

SITE_LINKS_AFTER_REDIRECTS = f"""
WITH followed AS MATERIALIZED (
    SELECT url, CASE WHEN is_loop IS NULL THEN url ELSE final_url END AS ending
    FROM ({PAGE_LINKS}) LEFT JOIN ({REDIRECT_TARGETS}) USING (url)
)
SELECT site, coalesce(direct, 0) AS direct_links, coalesce(credited, 0) AS credited_links
FROM (SELECT {site("url")} AS site, count(*) AS direct FROM followed GROUP BY 1)
FULL JOIN (SELECT {site("ending")} AS site, count(*) AS credited FROM followed GROUP BY 1) USING (site)
WHERE site IS NOT NULL
"""
