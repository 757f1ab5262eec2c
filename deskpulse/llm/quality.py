"""Quality classifier based on supervised subword embeddings (Joulin et al., 2016).

Words and their character n-grams are hashed into an embedding table. Each document is represented by its
mean embedding, which a softmax layer maps to class probabilities. The embeddings and output layer are
trained jointly with stochastic gradient descent on a bounded sample. Scoring uses the full text of each
document and requires no shuffle.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from deskpulse.llm import arrays
from deskpulse.llm.characters import Characters, Features
from deskpulse.llm.tables import AliasedFrame, select_document_texts
from deskpulse.llm.texts import map_texts, slice_batches
from deskpulse.llm.training import SampleLimits, sample_labelled_documents


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters. Training runs about ``updates`` steps, capped at ``max_epochs`` epochs."""

    sample: SampleLimits = SampleLimits(rows=5_000, text_bytes=20 << 20)
    ngram_sizes: tuple[int, ...] = (3, 4)
    repeat_weight: int = 4
    bucket_bits: int = 18
    dimensions: int = 8
    updates: int = 15_000
    max_epochs: int = 40
    learning_rate: float = 0.15
    seed: int = 0


class QualityModel:
    """Linear classifier with a softmax layer over embeddings for the hash buckets and two reserved tokens.

    An end-of-text token is added to every text so that the mean embedding reflects text length. A repeat
    token marks each consecutive duplicate word so that the model can detect repetitive text. It is
    counted ``repeat_weight`` times because each word also contributes about a dozen n-grams.
    """

    def __init__(self, settings: QualitySettings = QualitySettings()):
        self.settings = settings
        self.vectors = np.zeros(
            ((1 << settings.bucket_bits) + 2, settings.dimensions), np.float32
        )
        self.output = (
            np.random.default_rng(settings.seed)
            .normal(size=(settings.dimensions, 2))
            .astype(np.float32)
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # The output layer is linear, so it can be applied to the embedding table before mean pooling.
        margins = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        tokens = self._tokens(texts)
        margin_sums = sum(
            arrays.row_sums(margins[token_ids], offsets, np.float64)
            for token_ids, offsets in tokens
        )
        return _binary_softmax(
            margin_sums / sum(np.diff(offsets) for _, offsets in tokens)
        )

    def fit(self, sample: pa.Table) -> Self:
        """Train on ``text`` and ``label`` with per-document SGD, decaying the learning rate linearly to 0."""
        settings = self.settings
        labels = sample["label"].to_numpy()
        bags = [
            bag
            for batch in slice_batches(sample.to_batches())
            for bag in self._bags(batch["text"])
        ]
        rng = np.random.default_rng(settings.seed)
        epochs = min(settings.max_epochs, -(-settings.updates // max(len(bags), 1)))
        sorted_indices = (
            pc.sort_indices(sample, [("text", "ascending"), ("label", "ascending")])
            .to_numpy()
            .copy()
        )
        train_order = np.concatenate(
            [rng.permutation(sorted_indices) for _ in range(epochs)]
        )
        for step, example_idx in enumerate(train_order):
            (token_ids, counts), lr = bags[example_idx], settings.learning_rate * (
                1 - step / len(train_order)
            )
            vectors = self.vectors.take(token_ids, axis=0)
            weights = counts.astype(np.float32) / float(counts.sum())
            doc_vector = weights @ vectors
            logits = doc_vector @ self.output
            error = _binary_softmax(logits[1] - logits[0]) - labels[example_idx]
            gradient = np.array([-error, error], np.float32) * lr
            # Normalize the update so that the change in the mean embedding is independent of document length.
            self.vectors[token_ids] = vectors - np.outer(
                weights / (weights @ weights), self.output @ gradient
            )
            self.output -= np.outer(doc_vector, gradient) / (
                1 + doc_vector @ doc_vector
            )
        return self

    def _tokens(self, texts: pa.Array) -> list[Features]:
        """Return each text's embedding table indices, grouped by feature type."""
        characters = Characters.of(texts)
        bits = self.settings.bucket_bits
        words = characters.words()
        hashed_features = [words, *characters.ngrams(self.settings.ngram_sizes)]
        is_repeat = np.append(np.diff(words.hashes, prepend=np.uint64(0)) == 0, False)
        is_repeat[words.offsets] = False
        repeat_indices = np.flatnonzero(is_repeat).repeat(self.settings.repeat_weight)
        return [
            *(
                Features((hashes >> 64 - bits).view(np.int64), offsets)
                for hashes, offsets in hashed_features
            ),
            Features(np.full(len(texts), 1 << bits), np.arange(len(texts) + 1)),
            Features(
                np.full(len(repeat_indices), (1 << bits) + 1),
                np.searchsorted(repeat_indices, words.offsets),
            ),
        ]

    def _bags(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the distinct token ids and their counts for each text."""
        keys = np.concatenate(
            [
                arrays.row_indices(offsets) << 32 | ids
                for ids, offsets in self._tokens(texts)
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        split_points = np.searchsorted(keys, np.arange(1, len(texts)) << 32)
        counts = counts.astype(np.min_scalar_type(counts.max()))
        return list(
            zip(
                np.split(keys.astype(np.int32), split_points),
                np.split(counts, split_points),
            )
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on a sample of documents, using ``labels`` (``doc_id``, ``label``) where 1 is good and 0 is bad.

    The model is independent of row order. With no labelled rows, it scores every document 0.5.
    """
    return QualityModel(settings).fit(
        sample_labelled_documents(docs, labels, settings.sample).toArrow()
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each input row, computed only from its full text.

    Null and empty texts are scored on the end-of-text token alone. Null and duplicate ids are preserved,
    empty input returns an empty result, and other columns are ignored.
    """
    return map_texts(
        select_document_texts(docs), lambda texts: [model.score(texts)], "score double"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.score(batch["text"])
            for batch in slice_batches([pa.record_batch([texts], ["text"])])
        ]
        return pa.array(np.concatenate([[], *scores]))

    docs = AliasedFrame(docs)
    return docs.restore(docs.rows.filter(score(docs.text) >= min_score))


def _binary_softmax(margin: np.ndarray) -> np.ndarray:
    """Return the probability of class 1 from the logit margin (class 1 minus class 0)."""
    return 0.5 + 0.5 * np.tanh(margin / 2)
