import gzip
import io
import time

import pytest

from linkatlas.plans import fetch
from linkatlas.sources.folder import DataFolder
from linkatlas.sources.tasks import open_folder
from tests.support import to_multiset, write_file

WARC_PATHS = [
    f"data/C1/segments/{segment}/warc/{name}"
    for segment, name in [(1, "a"), (1, "b c"), (1, "d"), (2, "e")]
]


@pytest.fixture
def folder(tmp_path):
    write_file(
        tmp_path, "data/listing/paths.gz", gzip.compress("\n".join(WARC_PATHS).encode())
    )
    return DataFolder(str(tmp_path / "data"))


def test_request_stops_at_first_unlisted_segment(spark, folder, caplog):
    plan_df = fetch.plan_fetch(spark, folder, "C1", "1, 9 2,8", max_files=2)
    assert to_multiset(plan_df.select("file_no", "target")) == to_multiset(
        [(1, "warc/segment=1/a"), (2, "warc/segment=1/b c")]
    )
    assert to_multiset(spark.read.parquet(folder.stopped_requests)) == to_multiset(
        [(1, "C1", "9")]
    )
    assert "'segment': '9'" in caplog.text


def test_files_in_ledger_are_skipped(spark, folder):
    write_file(folder.root, "ledger/earlier.txt", "/elsewhere/warc/segment=1/a\n")
    assert to_multiset(
        fetch.plan_fetch(spark, folder, "C1", "1,2").select("file_name")
    ) == to_multiset([("b c",), ("d",), ("e",)])


def test_missing_listing_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="crawl listing"):
        fetch.plan_fetch(spark, DataFolder(str(tmp_path)), "C1", "1")


def test_truncated_download_leaves_no_partial_file(tmp_path, monkeypatch):
    class TruncatedResponse(io.BytesIO):
        headers = {"Content-Length": "100"}

    monkeypatch.setattr(
        fetch, "urlopen", lambda url, timeout: TruncatedResponse(b"short")
    )
    with pytest.raises(ConnectionError):
        fetch.fetch_file(
            "http://mirror.test/a", open_folder(tmp_path.as_uri()), "warc/segment=1/a"
        )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]
