"""A toxicity classifier trained with positive-unlabelled (PU) learning, without any labelled non-toxic examples.

A known fraction of the unlabelled text, the class *prior*, is toxic. The loss on non-toxic texts can therefore be
estimated as the loss on unlabelled texts minus the prior times the loss on toxic texts. A flexible model can drive this
estimate below zero by overfitting the toxic examples, so it is clamped at zero (Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator", 2017).

The model is linear in binary word and stem features. Weights are non-negative, so adding harmless text can't hide
abuse.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.llm.arrays import to_list_array, map_texts
from linkatlas.llm.documents import to_documents
from linkatlas.llm.training import Adam, SampleLimit, draw_balanced_sample, sigmoid
from linkatlas.llm.words import Words, dictionary_encode_sets
from linkatlas.sources.scratch import Scratch

SAMPLE_LIMIT = SampleLimit(rows=16_000, text_bytes=64 << 20)
MAX_FEATURES = 4096
STEM_BYTES = (4, 5, 6, 7)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_STEPS, _RATE = 600, 0.1
# L1 penalty per unit of weight, measured in misclassified toxic examples.
_WEIGHT_PENALTY = 0.002
# Minimum log-likelihood ratio for a feature: over all examples, or else over those that no selected feature explains.
_EVIDENCE, _RESIDUAL_EVIDENCE = 8, 6
_FILTER_SHIFT = np.uint64(44)
# Each word produces several features, so blocks are smaller than usual.
_BLOCK_BYTES = 1 << 20


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word and stem, lowercased and without ASCII punctuation."""
    words = Words.of(pc.utf8_lower(texts), _SEPARATORS)
    row_indices = np.repeat(np.arange(len(texts)), words.counts)
    features = [(words.hashes(), row_indices)]
    for size in STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts >= size)
        starts = words.starts[word_indices]
        features.append(
            (
                ~replace(words, starts=starts, ends=starts + size).hashes(),
                row_indices[word_indices],
            )
        )
    return tuple(map(np.concatenate, zip(*features)))


def _extract_feature_sets(texts: pa.Array) -> pa.Array:
    unique_hashes, indices, offsets = dictionary_encode_sets(
        *_extract_features(texts), len(texts)
    )
    return to_list_array(unique_hashes[indices].view(np.int64), offsets)


def _find_feature_indices(texts: pa.Array, features: np.ndarray) -> pa.ListArray:
    """Return the features present in each text, as indices into the sorted ``features`` array."""
    hashes, row_indices = _extract_features(texts)
    prefilter = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
    prefilter[features >> _FILTER_SHIFT] = True
    hits = np.flatnonzero(prefilter[(hashes >> _FILTER_SHIFT).view(np.int64)])
    hits = hits[np.isin(hashes[hits], features)]
    unique_hashes, indices, offsets = dictionary_encode_sets(
        hashes[hits], row_indices[hits], len(texts)
    )
    return to_list_array(np.searchsorted(features, unique_hashes)[indices], offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted word and stem hashes, their weights, and the bias (log odds with no features present)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return a toxicity score from 0 to 1 for each text."""
        feature_indices = _find_feature_indices(texts, self.features)
        sums = np.bincount(
            feature_indices.value_parent_indices(),
            self.weights[feature_indices.values.to_numpy()],
            len(texts),
        )
        return pa.array(sigmoid(sums + self.bias))


def risk_gradient(
    margins: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk with respect to each margin, using the sigmoid loss.

    ``is_toxic`` marks the confirmed examples; the rest are unlabelled. While the estimated risk on non-toxic texts is
    negative, a descent step only pushes that estimate back up.
    """
    scores = sigmoid(margins)
    positive_weights = is_toxic * prior / is_toxic.sum()
    negative_weights = ~is_toxic / (~is_toxic).sum() - positive_weights
    return (
        (
            negative_weights - positive_weights
            if negative_weights @ scores >= 0
            else -negative_weights
        )
        * scores
        * (1 - scores)
    )


def _select_features(
    examples: DataFrame,
    num_toxic: int,
    num_unlabelled: int,
    prior: float,
    max_features: int,
) -> np.ndarray:
    """Select the top features, by strength of evidence, among those estimated to occur mostly in toxic texts."""
    features = map_texts("text", _extract_feature_sets, "array<long>", _BLOCK_BYTES)
    exploded = examples.select("label", F.explode(features).alias("feature"))
    counts = exploded.groupBy("feature").agg(
        F.expr("count_if(label) AS toxic"), F.expr("count_if(NOT label) AS others")
    )
    lift = (F.col("toxic") / num_toxic) / ((F.col("others") + 1) / (num_unlabelled + 1))
    candidates = counts.filter(
        (F.col("toxic") >= min(2, num_toxic)) & (prior * lift >= 0.5)
    )
    top_features = (
        candidates.orderBy(F.desc(F.col("toxic") * F.log(lift)), "feature")
        .select("feature")
        .take(max_features)
    )
    return np.sort(
        np.array([row.feature for row in top_features], np.int64).view(np.uint64)
    )


def _significant_feature_mask(
    rows: np.ndarray, columns: np.ndarray, is_toxic: np.ndarray, num_features: int
) -> np.ndarray:
    """Return a mask of the features significant enough to get a weight.

    A long non-toxic text contains nearly every word, so spurious features would make it a false positive.
    """
    unexplained = np.ones(len(is_toxic), bool)

    def compute_log_likelihood_ratios() -> np.ndarray:
        class_masks = is_toxic & unexplained, ~is_toxic & unexplained
        observed, unlabelled_counts = (
            np.bincount(columns, mask[rows], num_features) for mask in class_masks
        )
        expected = (
            max(class_masks[0].sum(), 1)
            * (unlabelled_counts + 1)
            / (class_masks[1].sum() + 1)
        )
        return np.where(
            observed > expected,
            observed * np.log(np.maximum(observed, 1) / expected) - observed + expected,
            0,
        )

    selected = compute_log_likelihood_ratios() >= min(
        _EVIDENCE, compute_log_likelihood_ratios().max(initial=0)
    )
    while True:
        unexplained[rows[selected[columns]]] = False
        if (residual := compute_log_likelihood_ratios()).max(
            initial=0
        ) < _RESIDUAL_EVIDENCE:
            return selected
        selected[residual.argmax()] = True


def _minimise_risk(
    feature_indices: pa.ListArray, is_toxic: np.ndarray, prior: float, num_features: int
) -> tuple[np.ndarray, float]:
    rows = feature_indices.value_parent_indices().to_numpy()
    columns = feature_indices.flatten().to_numpy()
    is_significant = _significant_feature_mask(rows, columns, is_toxic, num_features)[
        columns
    ]
    rows = rows[is_significant]
    columns = columns[is_significant]
    weights = np.zeros(num_features)
    bias = np.array([np.log(prior / (1 - prior))])
    optimiser = Adam([weights, bias])
    l1_penalty = _WEIGHT_PENALTY * prior / is_toxic.sum()
    for _ in range(_STEPS):
        gradients = risk_gradient(
            np.bincount(rows, weights[columns], len(is_toxic)) + bias, is_toxic, prior
        )
        optimiser.step(
            [
                np.bincount(columns, gradients[rows], num_features) + l1_penalty,
                gradients.sum(keepdims=True),
            ],
            _RATE,
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def fit_toxicity_classifier(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    sample_limit: SampleLimit = SAMPLE_LIMIT,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model using documents whose ``doc_id`` is in ``confirmed`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of all documents that are toxic. ``sample_limit`` caps the combined training sample, and
    the model has at most ``max_features`` weights. Null ids are ignored. With no confirmed texts, all texts score 0.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1")
    labels = confirmed.selectExpr("doc_id", "true AS label").union(
        docs.selectExpr("doc_id", "false")
    )
    with Scratch(docs.sparkSession):
        examples = draw_balanced_sample(docs, labels, sample_limit)
        num_toxic, num_unlabelled = examples.agg(
            F.count_if("label"), F.count_if(~F.col("label"))
        ).first()
        if not num_toxic or not num_unlabelled:
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
        features = _select_features(
            examples, num_toxic, num_unlabelled, prior, max_features
        )
        feature_indices = map_texts(
            "text",
            lambda texts: _find_feature_indices(texts, features),
            "array<long>",
            _BLOCK_BYTES,
        )
        table = (
            examples.select("draw", "label", feature_indices.alias("held"))
            .toArrow()
            .sort_by("draw")
        )
    weights, bias = _minimise_risk(
        table["held"].combine_chunks(), table["label"].to_numpy(), prior, len(features)
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1, higher means more likely toxic) and ``document`` for every row.

    The score is computed on the full text and depends on nothing else. A null or empty text gets the lowest score.
    """
    score = map_texts("text", model.scores, "double", _BLOCK_BYTES)
    return to_documents(docs).select("doc_id", score.alias("score"), "document")
