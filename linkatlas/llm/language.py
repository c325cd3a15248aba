"""Language identification with a small byte-level convolutional neural network.

Each text is lowercased and split into fixed-length windows. Each window passes through convolutions of several kernel
widths, global max pooling, ReLU and a softmax layer. A text's probabilities are the length-weighted mean over all its
windows. Bytes are one-hot encoded, so each convolution is computed as a sum of table lookups.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    map_texts,
    get_element_indices,
)
from linkatlas.llm.documents import to_documents
from linkatlas.llm.training import Adam, SampleLimit, draw_balanced_sample
from linkatlas.sources.scratch import Scratch

SAMPLE_LIMIT = SampleLimit(rows=4000, text_bytes=8 << 20)
UNDETERMINED = "und"
WINDOW_BYTES = 96
KERNEL_WIDTHS = (2, 3, 4)
NUM_FILTERS = 16
TRAINING_STEPS = 1000

_PADDING_ID = 256
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_LETTER_PATTERN = r"\p{L}"


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split lowercased texts into padded byte windows. Return the windows, their text indices and their lengths."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    text_lengths = np.diff(offsets)
    text_indices, window_indices = get_element_indices(-(-text_lengths // WINDOW_BYTES))
    lengths = np.minimum(
        text_lengths[text_indices] - window_indices * WINDOW_BYTES, WINDOW_BYTES
    )
    windows = np.full((len(text_indices), WINDOW_BYTES), _PADDING_ID, np.int16)
    windows[np.arange(WINDOW_BYTES) < lengths[:, None]] = data
    return windows, text_indices, lengths


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN language classifier.

    ``filters`` holds one array per kernel width, indexed by (offset, byte, filter). ``weights`` and ``biases`` are the
    parameters of the softmax layer.
    """

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, languages: list[str], num_filters: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        """Initialize a network with small random weights and ``num_filters`` filters per kernel width."""
        kernels = [
            0.1 * rng.standard_normal((width, _PADDING_ID + 1, num_filters), np.float32)
            for width in KERNEL_WIDTHS
        ]
        weights = 0.1 * rng.standard_normal(
            (num_filters * len(KERNEL_WIDTHS), len(languages)), np.float32
        )
        return cls(languages, kernels, weights, np.zeros(len(languages), np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameter arrays."""
        return [*self.filters, self.weights, self.biases]

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the feature maps (position, window, filter) per kernel width, pooled features and probabilities."""
        inputs = windows.T.astype(np.intp, order="C")
        feature_maps = []
        for kernel in self.filters:
            n_positions = WINDOW_BYTES - len(kernel) + 1
            feature_maps.append(kernel[0].take(inputs[:n_positions], axis=0))
            for offset in range(1, len(kernel)):
                feature_maps[-1] += kernel[offset].take(
                    inputs[offset : offset + n_positions], axis=0
                )
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logits = pooled @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return feature_maps, pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        result = np.empty((len(windows), len(self.languages)), self.weights.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            result[start : start + _BATCH_WINDOWS] = self._forward(
                windows[start : start + _BATCH_WINDOWS]
            )[2]
        return result

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each array in ``parameters``."""
        feature_maps, pooled, logit_grads = self._forward(windows)
        logit_grads[np.arange(len(windows)), targets] -= 1
        logit_grads /= len(windows)
        pooled_grads = np.hsplit(
            logit_grads @ self.weights.T * (pooled > 0), len(self.filters)
        )
        kernel_grads = []
        for kernel, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            kernel_grad = np.zeros_like(kernel)
            for offset in range(len(kernel)):
                byte_ids = np.take_along_axis(windows, max_positions + offset, axis=1)
                np.add.at(
                    kernel_grad[offset],
                    (byte_ids, np.arange(kernel.shape[2])),
                    pooled_grad,
                )
            kernel_grads.append(kernel_grad)
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely ``language`` of each text and its probability as ``score``."""
        windows, text_indices, lengths = split_into_windows(texts)
        weighted_probs = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_probs, text_indices, self.probabilities(windows) * lengths[:, None]
        )
        languages = pa.array(self.languages, pa.string()).take(
            weighted_probs.argmax(axis=1)
        )
        scores = pa.array(
            weighted_probs.max(axis=1) / np.maximum(weighted_probs.sum(axis=1), 1e-9)
        )
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])


def fit_language_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SAMPLE_LIMIT,
    num_filters: int = NUM_FILTERS,
    steps: int = TRAINING_STEPS,
) -> ByteNetwork:
    """Train a language classifier on a sample of the documents in ``labels`` (``doc_id``, ``label``).

    ``sample_limit`` caps the sample size. Null ids, null labels and texts without letters are ignored. If no examples
    remain, the network always predicts 'und'. For dozens of languages, increase ``sample_limit``, ``num_filters`` (per
    kernel width) and ``steps``.
    """
    labels = labels.select("doc_id", F.col("label").cast("string"))
    with Scratch(docs.sparkSession):
        examples = (
            draw_balanced_sample(docs, labels, sample_limit)
            .filter(F.col("text").rlike(_LETTER_PATTERN))
            .toArrow()
            .sort_by("draw")
        )
    rng = np.random.default_rng(0)
    if not len(examples):
        return ByteNetwork.untrained([UNDETERMINED], num_filters, rng)
    languages, targets = np.unique(examples["label"].to_numpy(), return_inverse=True)
    windows, text_indices, _ = split_into_windows(examples["text"].combine_chunks())
    offsets = lengths_to_offsets(np.bincount(text_indices))

    network = ByteNetwork.untrained(languages.tolist(), num_filters, rng)
    optimizer = Adam(network.parameters)
    for step in range(steps):
        example_indices = rng.integers(len(targets), size=_BATCH_WINDOWS)
        batch = windows[
            rng.integers(offsets[example_indices], offsets[example_indices + 1])
        ]
        optimizer.step(
            network.gradients(batch, targets[example_indices]),
            _LEARNING_RATE * (1 - step / steps),
        )
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Classify each row's full text and return ``doc_id``, ``language``, ``score`` (its probability) and ``document``.

    Null texts and texts without letters get 'und' with score 0. Ties are broken alphabetically by language.
    Predictions depend only on the text.
    """
    predictions = to_documents(docs).withColumn(
        "found", map_texts("text", network.predict, "language string, score double")
    )
    has_letter = F.col("text").rlike(_LETTER_PATTERN)
    language = (
        F.when(has_letter, F.col("found.language"))
        .otherwise(UNDETERMINED)
        .alias("language")
    )
    score = F.when(has_letter, F.col("found.score")).otherwise(0.0).alias("score")
    return predictions.select("doc_id", language, score, "document")
