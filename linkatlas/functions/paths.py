"""Helpers for archive paths of the form 'warc/segment=<segment>/<file name>', relative to the data folder."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_FOLDER = "warc"

_ARCHIVE_PATH_PATTERN = rf"^{ARCHIVE_FOLDER}/segment=([^/]+)/[^/]+\z"


def is_archive_path(path: Column | str) -> Column:
    """Return whether the relative path points to a file directly inside a segment folder."""
    return F.rlike(path, F.lit(_ARCHIVE_PATH_PATTERN))


def extract_archive_segment(path: Column | str) -> Column:
    """Extract an archive path's segment as a string, because '7.4' and '7.40' are different segments."""
    return F.regexp_extract(path, _ARCHIVE_PATH_PATTERN, 1)


def build_archive_path(segment: Column | str, file_name: Column | str) -> Column:
    """Build the path of a segment's file, relative to the data folder."""
    return F.concat(F.lit(f"{ARCHIVE_FOLDER}/segment="), segment, F.lit("/"), file_name)


def file_name(path: Column | str) -> Column:
    """Extract the last '/'-separated component of a path."""
    return F.substring_index(path, "/", -1)


def to_relative_path(path: Column | str) -> Column:
    """Return an archive's path relative to the data folder, regardless of that folder's location."""
    return F.substring_index(path, "/", -3)
