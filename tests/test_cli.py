"""End-to-end CLI tests, from an empty data folder to the metrics. The mirror and the password are test-only fakes."""

import gzip
import inspect
import re
from pathlib import Path

import pytest

from linkatlas import schemas
from linkatlas.cli import CLI_ARGUMENTS, main
from linkatlas.commands import ANALYSES, COMMANDS
from linkatlas.sources.folder import DataFolder
from tests.odd_tables import START
from tests.support import (
    anchors,
    to_multiset,
    create_dataframe,
    gzip_records,
    build_page_record,
    write_file,
)

ARCHIVES = {
    "1/warc/a.warc.gz": gzip_records(
        build_page_record("http://a.it/x", "http://ads.co.uk")
    ),
    "2/warc/b.warc.gz": gzip_records(
        build_page_record("http://a.it"), build_page_record("http://b.de")
    ),
}
EXPECTED_GOLD_ROWS = [
    ("a.it", "Italy", 2, None, False),
    ("ads.co.uk", "United Kingdom", 1, None, True),
    ("b.de", "Germany", 1, None, False),
]


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def mirror(tmp_path):
    files = {
        f"crawl-data/C1/segments/{name}": content for name, content in ARCHIVES.items()
    }
    for path, content in {
        **files,
        "crawl-data/C1/warc.paths.gz": gzip.compress("\n".join(files).encode()),
    }.items():
        write_file(tmp_path / "mirror", path, content)
    return tmp_path / "mirror"


@pytest.fixture
def folder(spark, tmp_path):
    """Initialise a data folder with a custom ad blocklist and the test archives."""
    write_file(tmp_path, "data/lookups/ad_hosts.txt", "127.0.0.1 ads.co.uk\n")
    for name, content in ARCHIVES.items():
        write_file(tmp_path, f"data/warc/segment={name.replace('/warc', '')}", content)
    run("init", tmp_path / "data")
    return DataFolder(str(tmp_path / "data"))


def test_failures_exit_with_error_message(spark, mirror, tmp_path):
    with pytest.raises(SystemExit, match="gold table is missing"):
        run("metrics", tmp_path / "nothing")
    (tmp_path / "cut off/_temporary").mkdir(parents=True)
    with pytest.raises(SystemExit, match="never written to its end"):
        run("metrics", tmp_path / "cut off")
    with pytest.raises(SystemExit, match="no snapshot"):
        run("restore-snapshot", tmp_path / "nothing", tmp_path / "data")
    write_file(
        mirror,
        "crawl-data/C2/warc.paths.gz",
        gzip.compress(b"crawl-data/C2/segments/1/warc/lost"),
    )
    with pytest.raises(SystemExit, match="Not all files were fetched.*lost"):
        run("download", tmp_path / "data", mirror.as_uri(), "C2", "1")


def test_links_are_merged_and_summarised(spark, tmp_path):
    record = (
        "<urn:1>",
        "f",
        1,
        "response",
        None,
        START,
        200,
        None,
        None,
        anchors("http://a.it/1", "http://a.it/2"),
    )
    create_dataframe(spark, [record], schemas.ARCHIVE_RECORDS).write.parquet(
        f"{tmp_path}/records"
    )
    run("merge-links", tmp_path / "data", tmp_path / "records")
    run("summarise", tmp_path / "data", "--output", tmp_path / "reach")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/reach").drop("crawl_date")
    ) == to_multiset([(2, 1, 2)])


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(name, "--help")
    assert inspect.getdoc(COMMANDS[name]) in capsys.readouterr().out


def test_all_cli_arguments_are_used_and_readme_lists_commands_and_analyses():
    used_params = {
        parameter
        for command in COMMANDS.values()
        for parameter in inspect.signature(command).parameters
    }
    assert set(CLI_ARGUMENTS) - {"output"} == used_params - {"spark"}
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in [*COMMANDS, *ANALYSES] if f"`{name}`" not in readme] == []
