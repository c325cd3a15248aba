"""Hot key detection and salting to mitigate data skew.

A key is *hot* if its row count reaches both half the average rows per task and the session setting
``spark.linkatlas.hotKeyRows``. Hot key detection only affects how work is partitioned, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkatlas.session import get_parallelism

HOT_KEY_ROWS_SETTING = "spark.linkatlas.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5000
MAX_HOT_KEYS = 2048
# Salt buckets are hashed to tasks, so use several per task to balance the load.
SALT_BUCKETS_PER_TASK = 4
MAX_SALT_BUCKETS = 4096

_SAMPLED_ROWS_PER_HOT_KEY = 200
_SALT = "_lane"


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys, which may include the null key, or None if there are none.

    Key frequencies are estimated from a sample in a single pass over the key columns.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / min_rows, 1.0)
    max_keys = min(2 * get_parallelism(spark), MAX_HOT_KEYS)

    # The rollup's grand total row has a null hash and sorts first.
    counts = (
        df.select(key_hash.alias("hash"))
        .sample(fraction, seed=0)
        .rollup("hash")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count"), "hash").take(max_keys + 1))
    threshold = max(min_rows * fraction, top_counts.pop(None, 0) / max_keys)
    hot_hashes = [
        hash_value for hash_value, count in top_counts.items() if count >= threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


@dataclass(frozen=True)
class Salting:
    """Distributes hot-key rows across salt buckets and replicates the matching lookup rows to every bucket."""

    keys: list[str]
    is_hot: Column | None
    lanes: int

    @classmethod
    def of(cls, df: DataFrame, keys: list[str]) -> "Salting":
        """Configure salting from the hot keys in ``df`` and the session's parallelism."""
        return cls(
            keys,
            detect_hot_keys(df, keys),
            min(
                SALT_BUCKETS_PER_TASK * get_parallelism(df.sparkSession),
                MAX_SALT_BUCKETS,
            ),
        )

    @property
    def join_keys(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return self.keys if self.is_hot is None else [*self.keys, _SALT]

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row a salt derived from its values, so that task retries are deterministic."""
        if self.is_hot is None:
            return df
        salt = F.pmod(F.hash(*df.columns), F.lit(self.lanes))
        return df.withColumn(_SALT, F.when(self.is_hot, salt).otherwise(0))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row to every salt bucket in which its key can occur."""
        if self.is_hot is None:
            return lookup
        max_salt = F.when(self.is_hot, self.lanes - 1).otherwise(0)
        return lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(self, salted: DataFrame, replicated: DataFrame, how: str) -> DataFrame:
        """Join the salted and replicated sides, then drop the salt column."""
        return salted.join(replicated, self.join_keys, how).drop(_SALT)
