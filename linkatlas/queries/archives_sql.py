"""DuckDB SQL equivalents of the queries in ``linkatlas.queries.archives`` that do not parse file contents."""

_LISTED_FILES = """
SELECT DISTINCT path, fields[2] AS crawl, fields[4] AS segment, fields[6] AS file_name
FROM (SELECT path, string_split(path, '/') AS fields FROM crawl_paths)
WHERE len(fields) = 6 AND NOT list_contains(fields, '')
"""

_LEDGER_NAMES = "SELECT string_split(path, '/')[-1] AS file_name, count(*) AS lines FROM processed_files GROUP BY 1"

FETCH_REQUEST_CHECK = rf"""
WITH split AS (
    SELECT request_id, crawl, regexp_split_to_array(segments, '[\s\v,]') AS pieces FROM fetch_requests
), wanted AS (
    SELECT request_id, crawl, segment, min(place) AS place
    FROM (SELECT request_id, crawl, unnest(pieces) AS segment, generate_subscripts(pieces, 1) AS place FROM split)
    WHERE segment <> '' GROUP BY ALL
), sized AS (
    SELECT request_id, segment, place, count(path) AS listed_files
    FROM wanted LEFT JOIN ({_LISTED_FILES}) USING (crawl, segment) GROUP BY ALL
)
SELECT request_id, segment, (row_number() OVER so_far)::INTEGER AS segment_no, listed_files,
       CASE WHEN listed_files = 0 THEN 'missing'
            WHEN min(listed_files) OVER so_far = 0 THEN 'not_reached' ELSE 'found' END AS state
FROM sized WINDOW so_far AS (PARTITION BY request_id ORDER BY place)
"""

FETCH_PLAN = f"""
SELECT request_id, path, segment, file_name,
       (row_number() OVER (PARTITION BY request_id, segment ORDER BY path))::INTEGER AS file_no,
       'warc/segment=' || segment || '/' || file_name AS target
FROM ({FETCH_REQUEST_CHECK}) JOIN fetch_requests USING (request_id)
JOIN ({_LISTED_FILES}) USING (crawl, segment) ANTI JOIN ({_LEDGER_NAMES}) USING (file_name)
WHERE state = 'found' QUALIFY file_no <= coalesce(max_files, 90000)
"""

SEGMENT_PROGRESS = f"""
WITH marked AS (
    SELECT *, 'warc/segment=' || segment || '/' || file_name IN (SELECT path FROM warc_files) AS on_disk
    FROM ({_LISTED_FILES}) LEFT JOIN ({_LEDGER_NAMES}) USING (file_name)
)
SELECT crawl, segment, count(*) AS listed, count(lines) AS processed, count(*) FILTER (lines > 1) AS reprocessed,
       count(*) FILTER (lines IS NULL AND on_disk) AS waiting,
       count(*) FILTER (lines IS NULL AND NOT on_disk) AS to_fetch
FROM marked GROUP BY crawl, segment
"""

ARCHIVE_MANIFEST = """
SELECT path, string_split(path, '/')[2][9:] AS segment, string_split(path, '/')[3] AS file_name,
       octet_length(content) AS size_bytes, row_number() OVER (ORDER BY path) AS line_no
FROM warc_files WHERE regexp_full_match(path, 'warc/segment=[^/]+/[^/]+')
"""

MANIFEST_CHUNKS = f"""
SELECT path, chunk_no, row_number() OVER (PARTITION BY chunk_no ORDER BY path) AS file_no
FROM (SELECT path, (ntile(2) OVER (ORDER BY path))::INTEGER AS chunk_no FROM ({ARCHIVE_MANIFEST}))
"""
