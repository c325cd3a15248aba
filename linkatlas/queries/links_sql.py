"""DuckDB SQL equivalents of ``linkatlas.queries.links``.

The only named character references that the SQL decodes are the five predefined XML entities.
"""

from linkatlas.queries.urls_sql import site

_VALUE = r"""(?:"[^"]*"|''[^'']*''|[^\s>"''][^\s>]*)"""
_TAG = rf"<[a-z](?:=\s*{_VALUE}|[^>=])*=?\s*>"
_MARKUP = rf"(?is)<!--.*?(?:-->|$)|<script[\s/>].*?(?:</script|$)|<style[\s/>].*?(?:</style|$)|{_TAG}|<[a-z].*"

_DECODED_TOKEN = """
CASE WHEN regexp_full_match(token, '&#[0-9]+;') THEN chr(token[3:-2]::INTEGER)
     WHEN regexp_full_match(token, '&#[xX][0-9a-fA-F]+;') THEN chr(('0x' || token[4:-2])::INTEGER)
     WHEN token = '&amp;' THEN '&' WHEN token = '&lt;' THEN '<' WHEN token = '&gt;' THEN '>'
     WHEN token = '&quot;' THEN '"' WHEN token = '&apos;' THEN '''' ELSE token END
"""

RESPONSES = "SELECT DISTINCT * FROM warc_records WHERE rec_type = 'response'"

PAGE_LINKS = rf"""
WITH tags AS (
    SELECT record_id, path, target_uri, unnest(regexp_extract_all(body, '{_MARKUP}')) AS tag FROM ({RESPONSES})
), anchors AS (
    SELECT *, regexp_extract_all(tag[3:], '[^\s/>=]+(?:\s*=\s*{_VALUE})?') AS attributes
    FROM tags WHERE regexp_matches(tag, '(?i)^<a[\s/]') AND regexp_full_match(tag, '(?is){_TAG}')
), written AS (
    SELECT *, regexp_extract(
        [a FOR a IN attributes IF regexp_matches(a, '(?i)^href\s*(=|$)')][-1], '(?s)=\s*(.*)', 1
    ) AS value FROM anchors
), hrefs AS (
    SELECT *, CASE WHEN value[1] IN ('"', '''') THEN value[2:-2] ELSE value END AS href FROM written
), decoded AS (
    SELECT *, array_to_string([{_DECODED_TOKEN} FOR token IN regexp_extract_all(href, '&#?\w+;|&|[^&]+')], '') AS url
    FROM hrefs
)
SELECT DISTINCT record_id, url, path, target_uri FROM decoded WHERE regexp_matches(url, '^https?://')
"""

OFFSITE_LINKS = f"""
SELECT record_id, url, {site("target_uri")} AS source_site, {site("url")} AS target_site
FROM ({PAGE_LINKS}) WHERE source_site <> target_site
"""

_LINK_SETS = f"""
SELECT responses.*, coalesce(links, []) AS links
FROM ({RESPONSES}) responses
LEFT JOIN (SELECT record_id, list(url) AS links FROM ({PAGE_LINKS}) GROUP BY record_id) USING (record_id)
"""

PAGE_LINK_CHANGES = f"""
WITH paired AS (
    SELECT *, lag(record_id) OVER captures AS previous_record_id, lag(links) OVER captures AS before
    FROM ({_LINK_SETS}) WHERE http_status = 200 AND target_uri IS NOT NULL
    WINDOW captures AS (PARTITION BY target_uri ORDER BY captured_at, record_id)
)
SELECT record_id, target_uri, captured_at, previous_record_id,
       len([url FOR url IN links IF NOT list_contains(before, url)]) AS added,
       len([url FOR url IN before IF NOT list_contains(links, url)]) AS removed,
       len([url FOR url IN links IF list_contains(before, url)]) AS kept
FROM paired WHERE previous_record_id IS NOT NULL
"""

LINKS_PER_FILE = f"""
WITH by_page AS (
    SELECT path, count(*) AS responses, count(*) FILTER (len(links) > 0) AS linking_pages,
           first(len(links) ORDER BY record_no, record_id) FILTER (len(links) > 0) AS first_page_links
    FROM ({_LINK_SETS}) GROUP BY path
), by_link AS (
    SELECT path, count(DISTINCT url) AS links, count(DISTINCT url) FILTER (length(url) > 500) AS long_links
    FROM ({PAGE_LINKS}) GROUP BY path
)
SELECT path, coalesce(responses, 0) AS responses, coalesce(linking_pages, 0) AS linking_pages,
       coalesce(links, 0) AS links, coalesce(long_links, 0) AS long_links,
       coalesce(first_page_links, 0) AS first_page_links
FROM (SELECT DISTINCT path FROM warc_records) LEFT JOIN by_page USING (path) LEFT JOIN by_link USING (path)
"""

LINK_INSERT_ACTIONS = f"""
SELECT url, count(*) AS pages,
       CASE WHEN length(url) > 500 THEN 'too_long'
            WHEN url IN (SELECT url FROM crawled_urls) THEN 'present' ELSE 'inserted' END AS action
FROM ({PAGE_LINKS}) GROUP BY url
"""
