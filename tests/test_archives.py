"""Tests for reading WARC files. The corrupt files and legacy-charset texts are synthetic."""

import gzip
import io
import random

import pytest
from linkatlas.queries import archives
from tests import models
from tests.support import (
    to_multiset,
    gzip_records,
    build_http_response,
    read_table_rows,
    warc_record,
    write_snapshot,
)

LEGACY_TEXTS = {
    "cp1252": "Les élèves ont déjà visité le château – très tôt.",
    "cp1250": "Dzień dobry, proszę zamknąć okno, bo będzie padał śnieg.",
    "cp1251": "Сегодня в городе открылась новая библиотека для детей.",
    "koi8-r": "Сегодня в городе открылась новая библиотека для детей.",
    "cp1253": "Σήμερα άνοιξε στην πόλη μια νέα βιβλιοθήκη για τα παιδιά.",
    "shift_jis": "今日は町に新しい図書館ができました。",
    "euc_jp": "今日は町に新しい図書館ができました。",
    "euc_kr": "오늘 도시에 어린이를 위한 새 도서관이 문을 열었습니다.",
    "gb18030": "今天，我们的城市开了一个新的图书馆。",
    "big5": "今天，我們的城市開了一個新的圖書館。",
}


def test_charset_detection_flags_corrected_pages(spark, tmp_path):
    text = LEGACY_TEXTS["cp1251"]
    header = "Content-Type: text/html; charset=utf-8"
    pages = [
        build_http_response(text.encode(charset), header)
        for charset in ("utf-8", "cp1251")
    ]
    files = [
        (
            "warc/segment=1/a",
            models.parse_timestamp("2025-01-01T00:00Z"),
            gzip_records(*map(warc_record, pages)),
        )
    ]
    result_df = archives.page_charset_guess(
        spark, write_snapshot(tmp_path, warc_files=files)
    )
    assert to_multiset(
        result_df.select("charset", "basis", "corrected", "html")
    ) == to_multiset(
        [("utf-8", "declared", False, text), ("cp1251", "guessed", True, text)]
    )


def test_charset_detection_preserves_correctly_declared_pages(spark, sample_snapshot):
    detected_pages = archives.page_charset_guess(spark, sample_snapshot).collect()
    expected_html = {row[:2]: row[-1] for row in models.archive_pages(sample_snapshot)}
    assert len(detected_pages) == len(expected_html)
    assert all(
        row.html == expected_html[row[:2]]
        for row in detected_pages
        if row.basis != "binary"
    )


def test_records_match_reference(spark, snapshot):
    expected = [
        (
            path,
            record_number,
            path.split("/")[1][8:],
            headers["warc-type"],
            headers["warc-record-id"],
        )
        + (
            headers.get("warc-target-uri"),
            models.parse_timestamp(headers["warc-date"]),
            len(block),
        )
        for path, content in models.archives(snapshot).items()
        for record_number, (headers, block) in enumerate(
            models.parse_archive_records(content)[0], 1
        )
    ]
    assert to_multiset(archives.warc_record_scan(spark, snapshot)) == to_multiset(
        expected
    )


def test_pages_match_reference(spark, snapshot):
    assert to_multiset(archives.warc_response_pages(spark, snapshot)) == to_multiset(
        models.archive_pages(snapshot)
    )


def test_decoded_records_match_reference(spark, snapshot):
    def parse_http_fields(block):
        status, content_type, _, text = models.parse_response(block)
        location = (
            models.parse_headers(block.partition(b"\r\n\r\n")[0]).get("location")
            if status
            else None
        )
        return status, content_type, location, text

    expected = [
        (
            headers["warc-record-id"],
            path,
            record_number,
            headers["warc-type"],
            headers.get("warc-target-uri"),
        )
        + (models.parse_timestamp(headers["warc-date"]),)
        + (
            parse_http_fields(block)
            if headers["warc-type"] == "response"
            else (None,) * 4
        )
        for path, content in models.archives(snapshot).items()
        for record_number, (headers, block) in enumerate(
            models.parse_archive_records(content)[0], 1
        )
    ]
    assert to_multiset(archives.archive_record_table(spark, snapshot)) == to_multiset(
        expected
    )


def compute_expected_states(snapshot):
    files = read_table_rows(snapshot, "warc_files")
    archives_by_path = models.archives(snapshot)
    for row in files:
        path, content = row["path"], row["content"]
        records, is_damaged = models.parse_archive_records(
            archives_by_path.get(path, b"")
        )
        states = {
            "misplaced": path not in archives_by_path,
            "empty": not content,
            "unreadable": not records,
        }
        state = next(
            (name for name, applies in states.items() if applies),
            "damaged" if is_damaged else "ok",
        )
        canonical_path = min(
            other["path"] for other in files if other["content"] == content
        )
        response_count = sum(
            headers["warc-type"] == "response" for headers, _ in records
        )
        yield path, state, len(records), response_count, (
            canonical_path if content and canonical_path != path else None
        )


def test_integrity_report_matches_reference(spark, snapshot):
    assert to_multiset(
        archives.archive_integrity_report(spark, snapshot)
    ) == to_multiset(compute_expected_states(snapshot))
