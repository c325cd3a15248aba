"""Exact deduplication with separate handling of heavy hitters.

Misra-Gries summaries find the digests that are frequent enough to skew a shuffle. An exact count verifies them and
selects the canonical row for each. These few rows are broadcast, so their duplicates are marked map-side. All other
rows are shuffled by digest, and none of their groups exceeds ``1 / (counters + 1)`` of the rows.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkatlas.llm.documents import (
    to_keyed_documents,
    collapse_whitespace,
    materialize_to_scratch,
)
from linkatlas.session import get_parallelism
from linkatlas.sources.scratch import keeps_only_result

COUNTERS_PER_TASK = 16


def misra_gries(
    batches: Iterator[pd.DataFrame], counters: int
) -> Iterator[pd.DataFrame]:
    """Yield at most ``counters`` digests, including all that occur in more than ``1 / (counters + 1)`` of the rows.

    Each batch is merged in as a separate summary (Agarwal et al., "Mergeable summaries", 2012).
    """
    summary = pd.Series(dtype="int64")
    for batch in batches:
        summary = summary.add(
            batch["text_sha256"].value_counts(sort=False), fill_value=0
        )
        if len(summary) > counters:
            summary -= summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > 0]
    if len(summary):
        yield pd.DataFrame(
            {"text_sha256": summary.index, "weight": summary.to_numpy("int64")}
        )


@keeps_only_result
def heavy_winners(digested: DataFrame, counters: int) -> DataFrame:
    """Return each verified heavy hitter's ``group_size`` and the ``keep_key`` and ``keep_id`` of its first row."""
    digests = materialize_to_scratch(digested.select("key", "doc_id", "text_sha256"))
    summaries = digests.select("text_sha256").mapInPandas(
        partial(misra_gries, counters=counters), "text_sha256 string, weight long"
    )
    merged = summaries.groupBy("text_sha256").agg(F.sum("weight").alias("weight"))
    candidates = materialize_to_scratch(
        merged.orderBy(F.desc("weight"), "text_sha256").limit(counters)
    )
    groups = digests.join(F.broadcast(candidates), "text_sha256", "left_semi").groupBy(
        "text_sha256"
    )
    group_stats = groups.agg(
        F.min("key").alias("keep_key"),
        F.min_by("doc_id", "key").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    return group_stats.where(
        F.col("group_size") > max(1, digests.count() // (counters + 1))
    )


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Mark texts that are identical after collapsing ASCII whitespace, flagging the first row of each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``document`` for every row. Null and
    empty texts form one group. Each group keeps exactly one row, even among identical rows, and prefers rows with a
    non-null id. At most ``counters`` rows are broadcast; the default is 16 per shuffle task.
    """
    digested = (
        to_keyed_documents(docs)
        .withColumn("text_sha256", F.sha2(collapse_whitespace("text"), 256))
        .drop("text")
    )
    heavy_hitters = F.broadcast(
        heavy_winners(
            digested, counters or COUNTERS_PER_TASK * get_parallelism(docs.sparkSession)
        )
    )

    window = Window.partitionBy("text_sha256")
    agg_exprs = {
        "keep_key": F.min("key"),
        "keep_id": F.min_by("doc_id", "key"),
        "group_size": F.count("*"),
    }
    non_skewed = digested.join(heavy_hitters, "text_sha256", "left_anti")
    non_skewed = non_skewed.withColumns(
        {name: expr.over(window) for name, expr in agg_exprs.items()}
    )
    combined = non_skewed.unionByName(digested.join(heavy_hitters, "text_sha256"))
    is_canonical = (F.col("key") == F.col("keep_key")).alias("kept")
    return combined.select(
        "doc_id", "keep_id", "group_size", is_canonical, "text_sha256", "document"
    )
