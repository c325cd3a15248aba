"""Brute-force reference implementations of the jobs in plain Python, used to verify the Spark results."""

import gzip
import io
import re
import string
import zlib
from collections import Counter, defaultdict
from datetime import datetime
from html.parser import HTMLParser

from tests.support import read_table_rows


def primary_link(url):
    return url.split("://")[1].split("/")[0] if url and "://" in url else None


def site(url):
    if not url or "://" not in url:
        return None
    host = re.split("[/?#]", url.strip(string.whitespace).split("://", 1)[1])[0].split(
        "@"
    )[-1]
    host = re.sub(r":[0-9]*\Z", "", host).removesuffix(".")
    return "".join(char.lower() if char.isascii() else char for char in host) or None


def extract_hrefs(html):
    hrefs = []

    class HrefParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            if tag == "a":
                hrefs.append(dict(attributes).get("href") or "")

    HrefParser().feed(html or "")
    return hrefs


def links(html):
    return {
        href for href in extract_hrefs(html) if href.startswith(("http://", "https://"))
    }


def relative_links(html):
    trimmed = {href.strip(string.whitespace) for href in extract_hrefs(html)}
    return {
        href
        for href in trimmed
        if href and not re.match("#|[a-zA-Z][a-zA-Z0-9+.-]*:", href)
    }


def remove_dot_segments(path):
    """Remove "." and ".." path segments, following each rule of RFC 3986, section 5.2.4."""
    output = []
    while path:
        if path.startswith(("../", "./")):
            path = path.split("/", 1)[1]
        elif path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path, output = "/" + path[4:], output[:-1]
        elif path in (".", ".."):
            path = ""
        else:
            output.append(re.match("/?[^/]*", path)[0])
            path = path[len(output[-1]) :]
    return "".join(output)


def resolve(base, link):
    """Resolve a link against a base URL per RFC 3986, section 5.2.2, dropping the fragment."""
    pattern = re.compile(r"^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?")
    base_scheme, base_authority, base_path, base_query = pattern.match(base).groups()
    scheme, authority, path, query = pattern.match(link).groups()
    if scheme is not None or authority is not None:
        path = remove_dot_segments(path)
    else:
        authority = base_authority
        if not path:
            path = base_path
            query = base_query if query is None else query
        elif path.startswith("/"):
            path = remove_dot_segments(path)
        else:
            path = remove_dot_segments(
                (base_path[: base_path.rfind("/") + 1] or "/") + path
            )
    origin = f"{scheme or base_scheme}:" + (
        "" if authority is None else f"//{authority}"
    )
    return origin + path + ("" if query is None else f"?{query}")


def parse_headers(raw_headers):
    fields = (
        line.decode(errors="replace").partition(":")
        for line in raw_headers.split(b"\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}


def parse_archive_records(content):
    """Return the (headers, block) of each record before any corruption, and whether unparsed bytes remain."""
    data, compressed = content, b""
    if content.startswith(b"\x1f\x8b"):
        data, compressed = b"", content
        while compressed:
            decompressor = zlib.decompressobj(31)
            try:
                decompressed = decompressor.decompress(compressed)
            except zlib.error:
                break
            if not decompressor.eof:
                break
            data = data + decompressed
            compressed = decompressor.unused_data
    records = []
    while data.startswith(b"WARC/"):
        raw_headers, _, rest = data.partition(b"\r\n\r\n")
        headers = parse_headers(raw_headers)
        size = int(headers.get("content-length") or 0)
        if rest[size : size + 4] != b"\r\n\r\n":
            break
        records.append((headers, rest[:size]))
        data = rest[size + 4 :]
    return records, bool(data or compressed)


def archives(snapshot):
    files = read_table_rows(snapshot, "warc_files")
    return {
        row["path"]: row["content"]
        for row in files
        if re.fullmatch("warc/segment=[^/]+/[^/]+", row["path"])
    }


def parse_timestamp(text):
    return datetime.fromisoformat(text) if text and text[0].isdigit() else None


def _decode_chunked(body):
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().split(b";")[0], 16):
        chunks.append(stream.read(size + 2)[:-2])
    return b"".join(chunks)


def parse_response(block):
    """Parse a response block into (status, content type, body length, text)."""
    status, headers, body = None, {}, block
    if block.startswith(b"HTTP/"):
        raw_headers, _, body = block.partition(b"\r\n\r\n")
        status = int(raw_headers.split()[1])
        headers = parse_headers(raw_headers)
    decoders = ("transfer-encoding", "chunked", _decode_chunked), (
        "content-encoding",
        "gzip",
        gzip.decompress,
    )
    for header, encoding, decode in decoders:
        if headers.get(header, "").lower() == encoding:
            try:
                body = decode(body)
            except (ValueError, OSError, EOFError):
                pass
    content_type = headers.get("content-type")
    charset_match = re.search(r"(?i)charset=\W?([\w-]+)", content_type or "")
    charset_match = charset_match or re.search(
        r"(?i)<meta charset=\W?([\w-]+)", body.decode("latin-1")
    )
    try:
        text = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    return status, content_type, len(body), text


def archive_pages(snapshot):
    """Return (path, record number, target URI, status, content type, body length, text) for each response."""
    return [
        (path, record_number, headers.get("warc-target-uri"), *parse_response(block))
        for path, content in archives(snapshot).items()
        for record_number, (headers, block) in enumerate(
            parse_archive_records(content)[0], 1
        )
        if headers.get("warc-type") == "response"
    ]


def archive_links(snapshot):
    """Return distinct (path, URL, whether the URL is within the storage length limit) rows."""
    return {
        (path, url, len(url) <= 500)
        for path, *_, text in archive_pages(snapshot)
        for url in links(text)
    }


def pending_links(snapshot):
    """Return the storable links from archives not listed in processed_files, deduplicated per file."""
    processed = {
        row["path"].split("/")[-1]
        for row in read_table_rows(snapshot, "processed_files")
    }
    return [
        url
        for path, url, storable in archive_links(snapshot)
        if storable and path.split("/")[-1] not in processed
    ]


def responses(snapshot):
    return {
        row["record_id"]: row
        for row in read_table_rows(snapshot, "warc_records")
        if row["rec_type"] == "response"
    }


class _AnchorParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.found, self._texts = [], []
        self.feed(html or "")

    def handle_starttag(self, tag, attributes):
        if tag == "a":
            self._texts = []
            self.found.append((dict(attributes), self._texts))

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if tag == "a":
            self._texts = []

    def handle_data(self, text):
        if not self.cdata_elem:
            self._texts.append(text)


def anchor_texts(snapshot):
    """Return (target site, anchor text, link count, source site count, nofollow link count) rows."""
    groups = defaultdict(lambda: defaultdict(bool))
    for record_id, row in responses(snapshot).items():
        for attributes, texts in _AnchorParser(row["body"]).found:
            url = attributes.get("href") or ""
            source = site(row["target_uri"])
            if (
                url.startswith(("http://", "https://"))
                and source
                and site(url) not in (None, source)
            ):
                text = b" ".join("".join(texts).encode().lower().split()).decode()
                rel_values = (attributes.get("rel") or "").lower().split()
                groups[site(url), text][source, record_id, url] |= (
                    "nofollow" in rel_values
                )
    return [
        (*key, len(group), len({link[0] for link in group}), sum(group.values()))
        for key, group in groups.items()
    ]


def site_edges(snapshot):
    pairs = {
        (site(row["target_uri"]), site(url))
        for row in responses(snapshot).values()
        for url in links(row["body"])
    }
    return {
        (source, target)
        for source, target in pairs
        if source and target and source != target
    }


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
        adjacency[target].add(source)
    return adjacency


def components(edges):
    """Return (site, minimum site in its connected component, component size) rows."""
    adjacency, rows = build_adjacency(edges), []
    unvisited = set(adjacency)
    while unvisited:
        members = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbor for member in frontier for neighbor in adjacency[member]
            }
            - members
        ):
            members = members | frontier
        unvisited -= members
        rows += [(member, min(members), len(members)) for member in members]
    return rows


def propagate_from_seeds(in_neighbors, seeds, aggregate):
    """Propagate seed values breadth-first and return the (value, step) of each reachable site."""
    visited, step = {seed: (value, 0) for seed, value in seeds.items()}, 0
    while True:
        step += 1
        messages = {
            node: [visited[s][0] for s in sources if s in visited]
            for node, sources in in_neighbors.items()
        }
        updates = {
            node: (aggregate(values), step)
            for node, values in messages.items()
            if values and node not in visited
        }
        if not updates:
            return visited
        visited |= updates


def modularity(edges, communities):
    adjacency = build_adjacency(edges)
    total_degree = sum(map(len, adjacency.values()))
    internal_degree = sum(
        communities[node] == communities[other]
        for node in adjacency
        for other in adjacency[node]
    )
    volumes = Counter(communities[node] for node in adjacency for _ in adjacency[node])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )
