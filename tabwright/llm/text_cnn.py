"""A small NumPy CNN text classifier with a static and a trainable channel (Kim, 2014).

Hashed words are embedded and passed through convolutions of several widths, max pooling, ReLU and
a logistic output unit. Each word is hashed in full and by stems of several lengths, so that rare
word forms share parameters with more common ones.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from xxhash import xxh32_intdigest

from tabwright.llm.words import folded_words

_STEM_BYTES = np.array([4, 5, 6, 7], np.uint64)
HASHES_PER_WORD = 1 + len(_STEM_BYTES)

_STEM_MASKS = 256**_STEM_BYTES - 1
# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BATCH_SIZE = 256
_WINDOWS_AT_ONCE = 2**14
# A hash is indicative if this fraction of the texts containing it are positive. Few hashes are.
_INDICATIVE_POSITIVE_RATE = 0.9
_INDICATIVE_PRIOR_LOG_ODDS = -5.0


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters. ``filters`` is the number of filters per width.

    Embeddings use a lower learning rate because they alone can memorize the training set.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    dimensions: int = 8
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.001
    seed: int = 0


def hash_words(text: str) -> np.ndarray:
    """Return flattened 32-bit hashes of each word and its stems, ignoring case and punctuation."""
    words = folded_words(text)
    stems = np.array(words, "S8").view("<u8")[:, np.newaxis] & _STEM_MASKS
    hashes = np.empty((len(words), HASHES_PER_WORD), np.uint32)
    hashes[:, 0] = np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))
    hashes[:, 1:] = (stems << 8 | _STEM_BYTES) * _GOLDEN_RATIO_MULTIPLIER >> 32
    return hashes.ravel()


@dataclass(frozen=True)
class TextCnn:
    """A trained text CNN.

    Only ``hashes`` seen in at least two training texts have a row in ``evidence`` and
    ``embeddings``. To avoid collisions, out-of-vocabulary hashes map to row 0, which stays zero
    and is also used for padding. ``kernel`` has shape (filters, positions, dimensions) and is zero
    beyond each filter's width.
    """

    hashes: np.ndarray
    evidence: np.ndarray
    embeddings: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the weights in NumPy's ``.npz`` format."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "TextCnn":
        """Deserialize a model written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def probability(self, text: str) -> float:
        """Predict the probability of label 1, pooling over every window of the text."""
        peaks = self.peak_windows(self.rows(hash_words(text)))
        return float(self.forward(self.vectors(peaks)[np.newaxis])[-1][0])

    def rows(self, word_hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to vocabulary ids, padded so each word reaches every filter position."""
        # Sorted lookups are several times faster than random access.
        unique_hashes, inverse = np.unique(word_hashes, return_inverse=True)
        indices = np.searchsorted(self.hashes, unique_hashes, side="right") - 1
        ids = np.where(self.hashes[indices] == unique_hashes, indices, 0)[inverse]
        padding = np.zeros(self.kernel.shape[1] * HASHES_PER_WORD, np.int32)
        return np.concatenate([padding, ids, padding], dtype=np.int32).reshape(
            -1, HASHES_PER_WORD
        )

    def vectors(self, ids: np.ndarray) -> np.ndarray:
        """Build word vectors by concatenating per-hash evidence with the summed hash embeddings."""
        embedded = self.embeddings.take(np.moveaxis(ids, -1, 0), axis=0).sum(axis=0)
        return np.concatenate([self.evidence.take(ids), embedded], axis=-1)

    def peak_windows(self, ids: np.ndarray) -> np.ndarray:
        """Return the vocabulary ids of each filter's highest-activation window (max pooling)."""
        n_filters, width, _ = self.kernel.shape
        running_max = np.full(n_filters, -np.inf)
        starts = np.zeros(n_filters, int)
        for offset in range(0, len(ids) - width + 1, _WINDOWS_AT_ONCE):
            vectors = self.vectors(ids[offset : offset + _WINDOWS_AT_ONCE + width - 1])
            n_windows = len(vectors) - width + 1
            windows = np.concatenate(
                [vectors[n : n + n_windows] for n in range(width)], axis=1
            )
            activations = self.kernel.reshape(n_filters, -1) @ windows.T
            chunk_argmax = activations.argmax(axis=1)
            chunk_max = activations[np.arange(n_filters), chunk_argmax]
            starts = np.where(chunk_max > running_max, offset + chunk_argmax, starts)
            running_max = np.maximum(chunk_max, running_max)
        return ids[starts[:, np.newaxis] + np.arange(width)]

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return filter activations and probabilities for a batch of peak-window vectors."""
        hidden = np.maximum(
            (inputs * self.kernel).sum(axis=(2, 3)) + self.filter_bias, 0
        )
        return hidden, _sigmoid((hidden @ self.weights + self.bias).astype(np.float64))


def train_cnn(
    texts: Sequence[np.ndarray], labels: np.ndarray, settings: CnnSettings
) -> TextCnn:
    """Train on hashed texts with Adam. With fewer than two classes, the score is constant.

    Each text uses leave-one-out evidence, so the filters rely on evidence only to the extent that
    it generalizes to unseen texts. Every batch also includes an empty text with label 0.
    """
    rng = np.random.default_rng(settings.seed)
    hashes, doc_freqs = _document_frequencies_by_class(texts, labels)
    base_rate = (doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2)
    vocab_mask = (doc_freqs.sum(axis=0) > 1) | (hashes == 0)
    neg_counts, pos_counts = doc_freqs[:, vocab_mask]
    evidence = _compute_evidence(neg_counts, pos_counts, base_rate)
    net = _initialize_network(hashes[vocab_mask], evidence, labels, settings, rng)
    if len(np.unique(labels)) < 2:
        net.weights[:] = 0
        return net
    leave_one_out_nets = (
        replace(net, evidence=_compute_evidence(neg_counts - 1, pos_counts, base_rate)),
        replace(net, evidence=_compute_evidence(neg_counts, pos_counts - 1, base_rate)),
    )
    ids, labels = [net.rows(text) for text in (*texts, hash_words(""))], np.append(
        labels, 0
    )
    example_nets = [leave_one_out_nets[label] for label in labels]
    kernel_mask = net.kernel != 0
    parameters = (net.embeddings, net.kernel, net.filter_bias, net.weights, net.bias)
    embeddings_opt, kernel_opt, filter_bias_opt, weights_opt, bias_opt = map(
        _Adam, parameters
    )
    for step in range(settings.steps):
        batch = np.append(
            rng.integers(len(texts), size=settings.batch_size), len(texts)
        )
        peaks = np.stack([example_nets[i].peak_windows(ids[i]) for i in batch])
        inputs = np.stack(
            [example_nets[i].vectors(peak_ids) for i, peak_ids in zip(batch, peaks)]
        )
        hidden, probabilities = net.forward(inputs)
        grad_logits = (probabilities - labels[batch]) / len(batch)
        grad_filters = np.outer(grad_logits, net.weights) * (hidden > 0)
        grad_inputs = (
            grad_filters[..., np.newaxis, np.newaxis]
            * net.kernel[..., HASHES_PER_WORD:]
        )
        in_vocab = peaks.nonzero()
        unique_ids, inverse = np.unique(peaks[in_vocab], return_inverse=True)
        grad_embeddings = np.zeros((len(unique_ids), settings.dimensions))
        np.add.at(grad_embeddings, inverse, grad_inputs[in_vocab[:-1]])

        decay = min(1, 2 - 2 * step / settings.steps)
        lr = settings.learning_rate * decay
        embeddings_opt.step(
            grad_embeddings, settings.embedding_rate * decay, unique_ids
        )
        kernel_opt.step(
            np.einsum("tf,tfpd->fpd", grad_filters, inputs) * kernel_mask, lr
        )
        filter_bias_opt.step(grad_filters.sum(axis=0), lr)
        weights_opt.step(grad_logits @ hidden, lr)
        bias_opt.step(grad_logits.sum(), lr)
    return net


def _compute_evidence(
    neg_counts: np.ndarray, pos_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the probability that each hash is indicative, given per-class document frequencies."""
    indicative_rate = max(_INDICATIVE_POSITIVE_RATE, (1 + base_rate) / 2)
    log_odds = (
        _INDICATIVE_PRIOR_LOG_ODDS
        + pos_counts * np.log(indicative_rate / base_rate)
        + neg_counts * np.log((1 - indicative_rate) / (1 - base_rate))
    )
    log_odds[0] = -np.inf
    return _sigmoid(log_odds).round(6).astype(np.float32)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _initialize_network(
    hashes: np.ndarray,
    evidence: np.ndarray,
    labels: np.ndarray,
    settings: CnnSettings,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize weights so each filter responds to a random mix of its first word's evidence.

    Max pooling propagates gradients to only a few windows per text. With fully random
    initialization these are rarely the indicative ones, and the network overfits instead.
    """
    embeddings = 0.015 * rng.standard_normal(
        (len(hashes), settings.dimensions), np.float32
    )
    embeddings[0] = 0

    widths = np.repeat(settings.widths, settings.filters)
    shape = (len(widths), widths.max(), HASHES_PER_WORD + settings.dimensions)
    kernel = 0.3 * rng.standard_normal(shape, np.float32)
    kernel[:, 0, :HASHES_PER_WORD] = 2 * rng.dirichlet(
        np.ones(HASHES_PER_WORD), len(widths)
    )
    kernel[:, 1:, :HASHES_PER_WORD] = 0.01
    kernel[np.arange(widths.max()) >= widths[:, np.newaxis]] = 0
    prior_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    return TextCnn(
        hashes,
        evidence,
        embeddings,
        kernel,
        filter_bias=np.zeros(len(widths), np.float32),
        weights=np.full(len(widths), 0.2, np.float32),
        bias=np.array([prior_log_odds], np.float32),
    )


def _document_frequencies_by_class(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes, starting at 0, and their per-class document frequencies."""
    hashes = np.zeros(1, np.uint32)
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        hashes = np.sort(
            np.concatenate([hashes, *texts[start : start + _TEXT_BATCH_SIZE]])
        )
        hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
    doc_freqs = np.zeros((2, len(hashes)), np.int32)
    for word_hashes, label in zip(texts, labels):
        # Fancy indexing increments a repeated index only once.
        doc_freqs[label, np.searchsorted(hashes, np.sort(word_hashes))] += 1
    return hashes, doc_freqs


class _Adam:
    """Adam optimizer for one parameter array. Updates all or selected rows in place."""

    def __init__(self, values: np.ndarray):
        self._values, self._steps = values, 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray, lr: float, rows=slice(None)) -> None:
        self._steps += 1
        self._mean[rows] += 0.1 * (gradient - self._mean[rows])
        self._square[rows] += 0.01 * (gradient**2 - self._square[rows])
        first_moment = self._mean[rows] / (1 - 0.9**self._steps)
        second_moment = self._square[rows] / (1 - 0.99**self._steps)
        self._values[rows] -= lr * first_moment / (np.sqrt(second_moment) + 1e-4)
