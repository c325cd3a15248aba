"""A persistent URL index, stored as a Parquet table bucketed by URL so that joins don't shuffle it."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkatlas.session import get_parallelism
from linkatlas.sources.files import read_parquet
from linkatlas.sources.scratch import Scratch, keep
from linkatlas.sources.storage import (
    list_entry_names,
    make_folder,
    overwrite_writer,
    qualify_path,
)

ID_RANGE_BITS = 20


class UrlIndex:
    """A bucketed index that stores each ``url`` with the ID of the ``batch`` that added it.

    The bucket count is fixed at creation to the session's shuffle partition count. Spark only reads bucketing metadata
    from its catalog, so the directory is registered as an external table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._ranges = f"{path}/id_ranges"
        [layout] = list_entry_names(spark, f"{path}/urls") or [
            f"{get_parallelism(spark)}-buckets"
        ]
        self._buckets = int(layout.removesuffix("-buckets"))
        location = qualify_path(spark, f"{path}/urls/{layout}")
        self._table = f"url_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        make_folder(spark, location)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (url STRING, batch BIGINT) USING parquet "
            f"CLUSTERED BY (url) INTO {self._buckets} BUCKETS LOCATION '{escaped_location}'"
        )

    def add(self, urls: DataFrame, batch: int) -> None:
        """Append already deduplicated ``url`` values, writing one file per bucket. Re-adding a URL is safe."""
        urls.select("url", F.lit(batch)).repartition(
            self._buckets, "url"
        ).write.insertInto(self._table)

    def catch_up(self, url_table: DataFrame) -> None:
        """Index the URL table as batch -1. All IDs are scanned, but URLs are read only for changed ID ranges."""
        urls = url_table.withColumn("id_range", F.shiftright("id", ID_RANGE_BITS))
        with Scratch(self._spark):
            checksums = keep(
                urls.groupBy("id_range").agg(
                    F.bit_xor(F.xxhash64("id")).alias("checksum")
                )
            )
            changed_ranges = keep(
                checksums.exceptAll(
                    read_parquet(
                        self._spark, self._ranges, "id_range long, checksum long"
                    )
                )
            )
            if not changed_ranges.isEmpty():
                self.add(
                    urls.join(changed_ranges, "id_range", "left_semi")
                    .select("url")
                    .distinct(),
                    batch=-1,
                )
                overwrite_writer(checksums).parquet(self._ranges)

    def known_before(self, links: DataFrame, batch: int) -> DataFrame:
        """Return the URLs in ``links`` that an earlier batch indexed. The index is scanned but never shuffled."""
        spark = links.sparkSession
        spark.catalog.refreshTable(self._table)
        indexed_urls = (
            spark.table(self._table).filter(F.col("batch") < batch).select("url")
        )
        candidate_urls = links.select("url").repartition(self._buckets, "url")
        return indexed_urls.join(
            candidate_urls.hint("shuffle_hash"), "url", "left_semi"
        )
