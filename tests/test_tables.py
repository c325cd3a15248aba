"""Tests for table rebuilds, appends, merges, and recovery from interrupted runs."""

from dataclasses import replace
from pathlib import Path

import pytest
from linkatlas.plans import incremental
from linkatlas.queries.urls_sql import SILVER_URLS
from linkatlas.sources.lookups import read_block_list, read_directory, read_tld_map
from linkatlas.sources.snapshot import read_table, read_snapshot_lookups, write_files
from tests.support import assert_matches_sql, to_multiset, create_dataframe, write_file


@pytest.fixture
def urls(spark, odd_snapshot):
    return read_table(spark, odd_snapshot, "crawled_urls")


@pytest.fixture
def lookups(spark, odd_snapshot):
    return read_snapshot_lookups(spark, odd_snapshot)


def list_data_files(folder):
    return set(Path(folder).rglob("part-*.parquet"))


def test_silver_appends_late_rows_without_rewriting_files(
    spark, urls, odd_snapshot, tmp_path
):
    path = str(tmp_path / "silver")
    incremental.append_silver(urls.filter("id > 1000"), path)
    initial_files = list_data_files(path)
    incremental.append_silver(urls, path)
    all_files = list_data_files(path)
    incremental.append_silver(urls, path)
    assert initial_files < all_files == list_data_files(path)
    expected_sql = f"SELECT *, CASE WHEN id > 1000 THEN 1 ELSE 2 END AS run_no FROM ({SILVER_URLS})"
    assert_matches_sql(
        incremental.read_appended_silver(spark, path), odd_snapshot, expected_sql
    )


def test_merge_delivery_rejects_path_as_name(urls, lookups, tmp_path):
    with pytest.raises(ValueError, match="named by"):
        incremental.merge_delivery(urls, lookups, str(tmp_path), "../outside")


def test_lookup_readers_accept_lf_and_crlf_line_endings(spark, tmp_path):
    for name, line_ending in (("unix.csv", "\n"), ("dos 100%.csv", "\r\n")):
        write_file(
            tmp_path,
            f"directory/{name}",
            line_ending.join(["url,category", 'a,"x\r\ny\nz\r"', "b,plain", "c,", ""]),
        )
    expected = [("a", "x\r\ny\nz\r"), ("b", "plain"), ("c", None)]
    assert to_multiset(
        read_directory(spark, str(tmp_path / "directory"))
    ) == to_multiset(expected * 2)
    write_file(tmp_path, "hosts", "one\r\ntwo\nlone\rreturn\r\n")
    assert to_multiset(read_block_list(spark, str(tmp_path / "hosts"))) == to_multiset(
        [("one",), ("two",), ("lone\rreturn",)]
    )


def test_missing_lookup_file_or_column_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="TLD map is missing"):
        read_tld_map(spark, str(tmp_path / "absent.csv"))
    write_file(tmp_path, "directory.csv", "url,topic\nhttp://a.test,Arts\n")
    with pytest.raises(ValueError, match="lacks the column category"):
        read_directory(spark, str(tmp_path / "directory.csv"))


def test_write_files_prevents_path_traversal(spark, tmp_path):
    paths = ["../escaped", f"{tmp_path}/absolute", "a//b", "a/./b", "a/", "", "a/kept"]
    write_files(
        create_dataframe(
            spark, [(path, b"x") for path in paths], "path string, content binary"
        ),
        str(tmp_path / "root"),
    )
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [
        tmp_path / "root/a/kept"
    ]
