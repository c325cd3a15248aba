"""Shared training utilities for the classifiers: size-limited sampling of labelled texts, and gradient descent."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.llm.documents import to_documents, materialize_to_scratch

# A single text may use at most 1 / _LARGEST_PART of the sample's byte limit.
_LARGEST_PART = 16
_SPARE_ROWS = 100


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of documents and text bytes in a training sample. Scoring always covers all rows."""

    rows: int
    text_bytes: int


def draw_balanced_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Return a materialized, roughly class-balanced sample of full texts and their ``label``, selected by id hash.

    ``labels`` has ``doc_id`` and ``label``. Rows where either is null are skipped, as are empty texts and texts larger
    than 1/16 of the byte limit. Rows are deduplicated by id and label, keeping the lexicographically smallest text.
    Sorting by the ``draw`` column gives a deterministic order.
    """
    labels = labels.select(F.col("doc_id").cast("long"), "label").dropna()
    label_counts = materialize_to_scratch(
        labels.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(limit.rows)
    )
    # A uniform value times the label's row count approximates the row's rank within its label.
    approx_rank = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "label"), 11) / 2**53 * F.col("count")
    ).alias("draw")
    ranked = labels.join(F.broadcast(label_counts), "label").select(
        "doc_id", "label", approx_rank
    )
    # Without the filter, every task would send its own top rows to the single task that applies the global limit.
    sampled_ids = materialize_to_scratch(
        ranked.filter(F.col("draw") < 2 * limit.rows + _SPARE_ROWS)
        .orderBy("draw")
        .limit(limit.rows)
    )

    text_bytes = F.octet_length("text")
    eligible_docs = to_documents(docs).filter(
        text_bytes.between(1, limit.text_bytes // _LARGEST_PART)
    )
    sample = materialize_to_scratch(
        eligible_docs.join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    ranks, lengths = (
        np.array(sorted(sample.select("draw", text_bytes).collect())).reshape(-1, 2).T
    )
    return sample.filter(
        F.col("draw")
        <= float(ranks[np.cumsum(lengths) <= limit.text_bytes].max(initial=-1))
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with the default decay rates. Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient descent update."""
        self._steps += 1
        for param, gradient, (mean, mean_square) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            param -= (
                learning_rate
                * mean
                / (1 - 0.9**self._steps)
                / (np.sqrt(mean_square / (1 - 0.999**self._steps)) + 1e-8)
            )
