"""Compression-based quality scoring: texts that compress better with a dictionary of good texts score higher."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.llm.arrays import map_texts
from linkatlas.llm.documents import to_documents
from linkatlas.llm.training import SampleLimit, draw_balanced_sample, sigmoid
from linkatlas.sources.scratch import Scratch

SAMPLE_LIMIT = SampleLimit(rows=6000, text_bytes=16 << 20)
DICTIONARY_BYTES = 1 << 20
COMPRESSION_LEVEL = 3
# Compress each text in segments of at most this size, since a long text would otherwise act as its own dictionary.
SEGMENT_BYTES = 2048
_NUM_FOLDS = 3
_RIDGE_PENALTY = 0.01


def _split_into_segments(text: bytes) -> list[bytes]:
    n_segments = -(-len(text) // SEGMENT_BYTES)
    return [
        text[len(text) * i // n_segments : len(text) * (i + 1) // n_segments]
        for i in range(n_segments)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated texts if there are too few to train on."""
    segments = [segment for text in texts for segment in _split_into_segments(text)]
    try:
        return zstandard.train_dictionary(
            size, segments, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join([b"", *texts])[:size]


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return np.array(
        [
            sum(
                len(compressor.compress(segment))
                for segment in _split_into_segments(text)
            )
            for text in texts
        ]
    )


def _fit_calibration(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept by damped Newton steps. A small L2 penalty keeps both finite."""
    scale = np.abs(margins).mean() or 1.0
    features = np.stack((margins / scale, np.ones(len(margins))), axis=1)
    coefs = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(features @ coefs)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + _RIDGE_PENALTY * np.eye(2)
        coefs -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probs - is_good) + _RIDGE_PENALTY * coefs
        )
    return float(coefs[0] / scale), float(coefs[1])


def _log_odds(n_good: int, n_bad: int) -> float:
    return float(np.log((n_good + 1) / (n_bad + 1)))


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for good and bad texts, with a linear calibration from margin to log odds."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Return the bytes saved by the good dictionary over the bad one, per input byte (0 for an empty text)."""
        bytes_saved = _compressed_sizes(texts, self.bad) - _compressed_sizes(
            texts, self.good
        )
        return bytes_saved / np.maximum([len(text) for text in texts], 1)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good."""
        return pa.array(
            sigmoid(
                self.slope * self.margins(texts.cast(pa.large_binary()).to_pylist())
                + self.intercept
            )
        )


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SAMPLE_LIMIT
) -> QualityModel:
    """Fit a classifier on a sample of the documents marked good (1) or bad (0) in ``labels`` (``doc_id``, ``label``).

    ``sample_limit`` caps the sample size. Scores are calibrated on out-of-fold margins and adjusted to the class prior
    of the full label set. Other label values, including null, are ignored. If either class is missing from the sample,
    the model predicts the prior for every text.
    """
    labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    prior_log_odds = _log_odds(
        *labels.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
    )
    with Scratch(docs.sparkSession):
        examples = (
            draw_balanced_sample(docs, labels, sample_limit).toArrow().sort_by("draw")
        )
    texts = examples["text"].cast(pa.large_binary()).to_numpy()
    is_good = examples["label"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        return QualityModel(b"", b"", intercept=prior_log_odds)

    # Use the same size for both dictionaries so that a larger one cannot bias the margin.
    size = min(
        DICTIONARY_BYTES,
        *(sum(map(len, texts[class_mask])) // 2 for class_mask in (is_good, ~is_good))
    )

    def fit_dictionaries(train_mask: np.ndarray) -> QualityModel:
        return QualityModel(
            *(
                _train_dictionary(list(texts[train_mask & class_mask]), size)
                for class_mask in (is_good, ~is_good)
            )
        )

    folds = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % _NUM_FOLDS
    margins = np.zeros(len(texts))
    for fold in np.unique(folds):
        margins[folds == fold] = fit_dictionaries(folds != fold).margins(
            list(texts[folds == fold])
        )
    slope, intercept = _fit_calibration(margins, is_good)
    intercept += prior_log_odds - _log_odds(is_good.sum(), (~is_good).sum())
    return replace(
        fit_dictionaries(np.ones(len(texts), bool)), slope=slope, intercept=intercept
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability that the full text is good) and ``document`` for each row.

    Null and empty texts are scored with a margin of 0. Scores depend only on the text.
    """
    return to_documents(docs).select(
        "doc_id", map_texts("text", model.scores, "double").alias("score"), "document"
    )
