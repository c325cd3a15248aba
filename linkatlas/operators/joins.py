"""Many-to-one joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Most lookup tables
here come from an aggregation on the join key, so hot keys are salted explicitly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.operators.skew import Salting
from linkatlas.sizing import fits_broadcast
from linkatlas.sources.scratch import keep


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "left",
    stored: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, broadcasting it if small and salting otherwise.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Rows that share a key should differ in another column.
    Salting scans ``df`` twice, so it is materialized first unless ``stored`` indicates it is read directly from files.
    """
    join_keys = [on] if isinstance(on, str) else on
    if any(
        df.schema[key].dataType != lookup_df.schema[key].dataType for key in join_keys
    ):
        raise TypeError(
            f"The keys {join_keys} need the same types on both sides, because hot keys are known by their hash"
        )
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    if not stored:
        df = keep(df)
    salting = Salting.of(df, join_keys)
    return salting.join(salting.scatter(df), salting.replicate(lookup_df), how)
