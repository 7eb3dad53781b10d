"""Toxicity network: word and character n-gram features, sliding windows, and training.

Labels are per document, but toxic content is often only a word or two. A document's score is
therefore the maximum over its windows, and training backpropagates through that window only.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latewing.llm import arrays, recurrent
from latewing.llm.arrays import Sequences
from latewing.llm.learning import Adam, Parameters, sigmoid
from latewing.llm.words import WordBatch, hash_sequences

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
HIDDEN_UNITS = 16
EMBEDDING_WIDTH = 8
GRAM_BYTES = 5
# The word and n-gram vocabularies each keep the most frequent symbols seen in at least 3 examples.
MAX_SYMBOLS = 60_000
MIN_EXAMPLES_PER_SYMBOL = 3

EPOCHS = 4
MIN_STEPS = 150

_SYMBOL_KINDS = ("words", "grams")
_BATCH_SIZE = 48
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.001
_WINDOWS_PER_CHUNK = 1024
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@dataclass(frozen=True)
class EncodedBatch:
    """Network input for a batch: each distinct word's symbols by kind, and all word windows."""

    symbols: dict[str, Sequences]
    windows: np.ndarray
    window_offsets: np.ndarray


@dataclass(frozen=True)
class ToxicityNetwork:
    """Vocabularies and model weights; ``weights[kind]`` holds the embeddings of ``known[kind]``."""

    known: dict[str, pa.Array]
    weights: Parameters

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[pa.Array, np.ndarray]], seed: int
    ) -> ToxicityNetwork:
        """Train on batches of texts and labels. Both classes must be present."""
        rng = np.random.default_rng(seed)
        weights = recurrent.initialize_weights(
            len(_SYMBOL_KINDS) * EMBEDDING_WIDTH, HIDDEN_UNITS, rng
        )
        base_rate = np.concatenate([labels for _, labels in examples]).mean()
        vocabularies = {}
        for kind, counts in _count_examples(examples).items():
            vocabularies[kind] = counts["symbol"].combine_chunks()
            weights[kind] = np.zeros((len(counts), EMBEDDING_WIDTH), np.float32)
            weights[kind][:, 0] = _shrunk_log_odds_ratios(counts, base_rate)
        network = cls(vocabularies, weights)
        optimizer = Adam(weights)
        encoded_batches = [(network._read(texts), labels) for texts, labels in examples]
        steps_per_epoch = sum(-(-len(labels) // _BATCH_SIZE) for _, labels in examples)
        epochs = max(EPOCHS, -(-MIN_STEPS // steps_per_epoch))
        for iteration, (encoded, labels) in enumerate(encoded_batches * epochs):
            lr_scale = 1 - iteration / (epochs * len(encoded_batches))
            top_windows = encoded.windows[
                :, network._worst_windows(encoded, by_evidence=lr_scale > 0.75)
            ]
            order = rng.permutation(len(labels))
            for batch in np.array_split(order, -(-len(labels) // _BATCH_SIZE)):
                network._learn(
                    encoded, top_windows[:, batch], labels[batch], optimizer, lr_scale
                )
        return network

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window logit for each text."""
        encoded = self._read(texts)
        return np.maximum.reduceat(
            self._window_logits(encoded), encoded.window_offsets[:-1]
        )

    def _read(self, texts: pa.Array) -> EncodedBatch:
        words = WordBatch.of(texts, fold_case=True)
        symbols = {}
        for kind, (values, offsets) in _extract_symbols(words).items():
            ids = pc.index_in(values, self.known[kind]).fill_null(-1).to_numpy()
            # Append a padding word with no symbols for texts shorter than a window.
            offsets = arrays.lengths_to_offsets(ids >= 0)[
                np.append(offsets, offsets[-1])
            ]
            symbols[kind] = ids[ids >= 0], offsets
        return EncodedBatch(symbols, *_windows(words))

    def _embed(self, symbols: dict[str, Sequences]) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its character n-gram embeddings."""
        embeddings = []
        for kind, (ids, offsets) in symbols.items():
            sizes = np.diff(offsets)
            sums = np.zeros((len(sizes), EMBEDDING_WIDTH), np.float32)
            sums[sizes > 0] = np.add.reduceat(
                self.weights[kind][ids], offsets[:-1][sizes > 0]
            )
            embeddings.append(sums)
        return np.hstack(embeddings)

    def _window_logits(self, encoded: EncodedBatch) -> np.ndarray:
        projected = recurrent.project_inputs(self.weights, self._embed(encoded.symbols))
        chunks = np.array_split(
            encoded.windows, 1 + len(encoded.windows.T) // _WINDOWS_PER_CHUNK, 1
        )
        return np.concatenate(
            [recurrent.ForwardPass(self.weights, projected, c).logits for c in chunks]
        )

    def _worst_windows(self, encoded: EncodedBatch, by_evidence: bool) -> np.ndarray:
        """Return the index of each text's highest-scoring window.

        ``by_evidence`` ranks by per-symbol scores instead of logits, which are unreliable early in
        training.
        """
        if by_evidence:
            word_scores = self._embed(encoded.symbols)[:, ::EMBEDDING_WIDTH].sum(axis=1)
            window_scores = word_scores[encoded.windows].max(axis=0)
        else:
            window_scores = self._window_logits(encoded)
        order = np.lexsort(
            (-window_scores, arrays.sequence_indices(encoded.window_offsets))
        )
        return order[encoded.window_offsets[:-1]]

    def _learn(
        self,
        encoded: EncodedBatch,
        windows: np.ndarray,
        labels: np.ndarray,
        optimizer: Adam,
        lr_scale: float,
    ) -> None:
        words, word_indices = np.unique(windows, return_inverse=True)
        symbols = {
            kind: arrays.select(*seqs, words) for kind, seqs in encoded.symbols.items()
        }
        embeddings = self._embed(symbols)
        projected = recurrent.project_inputs(self.weights, embeddings)
        forward = recurrent.ForwardPass(
            self.weights, projected, word_indices, train=True
        )
        logit_grads = (sigmoid(forward.logits) - labels).astype(
            np.float32
        ) / _BATCH_SIZE
        weight_grads, input_grads = forward.gradients(embeddings, logit_grads)
        optimizer.step(weight_grads, _LEARNING_RATE * lr_scale)
        for (kind, (ids, offsets)), word_grads in zip(
            symbols.items(), np.hsplit(input_grads, 2)
        ):
            unique_ids, inverse = np.unique(ids, return_inverse=True)
            symbol_grads = np.zeros((len(unique_ids), EMBEDDING_WIDTH), np.float32)
            np.add.at(
                symbol_grads, inverse, word_grads[arrays.sequence_indices(offsets)]
            )
            optimizer.update(
                kind, symbol_grads, _EMBEDDING_LEARNING_RATE * lr_scale, unique_ids
            )


def _extract_symbols(words: WordBatch) -> dict[str, Sequences]:
    """Strip punctuation from each distinct word and return its hash and space-padded n-grams."""
    data, offsets = arrays.unpack(words.vocabulary)
    keep_mask = ~_IS_PUNCTUATION[data]
    data = data[keep_mask]
    offsets = arrays.lengths_to_offsets(keep_mask)[offsets]
    padded = np.pad(np.insert(data, offsets, ord(" ")), (0, GRAM_BYTES)).astype(
        np.uint64
    )
    ngrams = sum(
        padded[n : n - GRAM_BYTES] << np.uint64(8 * n) for n in range(GRAM_BYTES)
    )
    sizes = np.maximum(np.diff(offsets) + 3 - GRAM_BYTES, 0)
    indices = np.arange(len(offsets))
    return {
        "words": (hash_sequences(data, offsets), indices),
        "grams": (
            ngrams[arrays.ranges((offsets + indices)[:-1], sizes)],
            arrays.lengths_to_offsets(sizes),
        ),
    }


def _windows(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Build sliding windows covering every word, aligning each text's last window to its end."""
    max_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
    n_windows = 1 - (-max_starts // WINDOW_STRIDE)
    offsets = arrays.lengths_to_offsets(n_windows)
    text_ids = arrays.sequence_indices(offsets)
    starts = np.minimum(
        arrays.ranges(0, n_windows) * WINDOW_STRIDE, max_starts[text_ids]
    )
    positions = words.offsets[text_ids] + starts + np.arange(WINDOW_WORDS)[:, None]
    codes = np.append(words.codes, np.int32(len(words.vocabulary)))
    return (
        codes[np.where(positions < words.offsets[text_ids + 1], positions, -1)],
        offsets,
    )


def _count_examples(
    examples: Sequence[tuple[pa.Array, np.ndarray]],
) -> dict[str, pa.Table]:
    """Return total and toxic document frequencies for the most frequent symbols of each kind."""
    partial_counts: dict[str, list[pa.Table]] = {kind: [] for kind in _SYMBOL_KINDS}
    for texts, labels in examples:
        words = WordBatch.of(texts, fold_case=True)
        for kind, (values, offsets) in _extract_symbols(words).items():
            symbols, codes = np.unique(values, return_inverse=True)
            codes, offsets = arrays.select(codes, offsets, words.codes)
            pairs = np.sort(
                arrays.sequence_indices(offsets[words.offsets]) * len(symbols) + codes
            )
            text_ids, symbol_ids = np.divmod(
                pairs[arrays.changes(pairs)], max(len(symbols), 1)
            )
            n_toxic = np.bincount(
                symbol_ids[labels[text_ids] == 1], minlength=len(symbols)
            )
            counts = {
                "symbol": symbols,
                "all": np.bincount(symbol_ids),
                "toxic": n_toxic,
            }
            partial_counts[kind].append(pa.table(counts))
    return {
        kind: pa.concat_tables(tables)
        .group_by("symbol", use_threads=False)
        .aggregate([("all", "sum"), ("toxic", "sum")])
        .filter(pc.field("all_sum") >= MIN_EXAMPLES_PER_SYMBOL)
        .sort_by([("all_sum", "descending"), ("symbol", "ascending")])
        .slice(0, MAX_SYMBOLS)
        for kind, tables in partial_counts.items()
    }


def _shrunk_log_odds_ratios(counts: pa.Table, base_rate: float) -> np.ndarray:
    """Compute initial embedding values from log odds ratios, shrinking insignificant ones to 0."""
    n_toxic = counts["toxic_sum"].to_numpy()
    n_total = counts["all_sum"].to_numpy()
    rate = (n_toxic + base_rate) / (n_total + 1)
    toxic_llr = np.log(rate / base_rate)
    clean_llr = np.log((1 - rate) / (1 - base_rate))
    log_likelihood_ratio = n_toxic * toxic_llr + (n_total - n_toxic) * clean_llr
    confidence = sigmoid(log_likelihood_ratio - 0.7 * np.log(len(counts) + 1))
    return np.tanh(np.maximum(toxic_llr - clean_llr, 0) / 3) * rate * confidence
