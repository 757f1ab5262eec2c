"""Toxicity scoring for texts normalized by ``deobfuscation``.

A few words can make a document toxic regardless of its length, so the score is a noisy-OR: each cue
(a word or character n-gram in the deobfuscated text) has an independent probability of making the text
toxic. The probabilities are fitted by expectation-maximization (EM), which attributes a toxic label to
the cues that best explain it rather than to harmless rare words that happen to co-occur with them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from deskpulse.llm import arrays
from deskpulse.llm.characters import BLANK, Characters, Features
from deskpulse.llm.deobfuscation import NoisyChannel, fit_channel
from deskpulse.llm.tables import select_document_texts
from deskpulse.llm.texts import map_texts, slice_batches
from deskpulse.llm.training import SampleLimits, sample_labelled_documents
from deskpulse.storage.scratch import materialized

# Prior for the leak probability: one in this many texts without cues is assumed to be toxic.
_LEAK_PRIOR_DOCUMENTS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for selecting and fitting cues.

    A candidate cue must occur in at least two toxic sample documents, with a precision of at least
    ``min_precision``. The ``max_cues`` most frequent are fitted, each smoothed with a pseudo-count of
    ``prior`` non-toxic documents, and are kept if their fitted probability is at least ``min_chance``.
    """

    sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=80 << 20)
    ngram_sizes: tuple[int, ...] = (4, 5)
    min_precision: float = 0.9
    max_cues: int = 200_000
    prior: float = 0.5
    iterations: int = 30
    min_chance: float = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR model: deobfuscation channel, cue hashes, cue probabilities and leak (the score with no cues)."""

    channel: NoisyChannel
    cues: pd.Index
    chances: np.ndarray
    leak: float
    settings: ToxicitySettings

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability as a noisy-OR over its distinct cues."""
        hits = []
        for hashes, offsets in _extract_features(texts, self.channel, self.settings):
            cue_ids = self.cues.get_indexer(hashes.view(np.int64))
            hits.append(
                arrays.row_indices_at(offsets, np.flatnonzero(cue_ids >= 0)) << 32
                | cue_ids[cue_ids >= 0]
            )
        hits = np.unique(np.concatenate(hits))
        offsets = np.searchsorted(hits, np.arange(len(texts) + 1) << 32)
        return _noisy_or(self.chances[hits & 0xFFFFFFFF], offsets, self.leak)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the language model on all documents and learn cues from a bounded sample of the labelled ones.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Without toxic examples, the model has no cues.
    """
    channel = fit_channel(docs)

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            feature_sets = _extract_feature_sets(batch["text"], channel, settings)
            codes, features = pd.factorize(np.concatenate(feature_sets))
            is_toxic = np.repeat(
                batch["label"].to_numpy() == 1, [len(hashes) for hashes in feature_sets]
            )
            toxic_counts = np.bincount(codes[is_toxic], minlength=len(features))
            yield pa.record_batch(
                {
                    "feature": features,
                    "toxic": toxic_counts,
                    "documents": np.bincount(codes),
                }
            )

    def find_cue_ids(texts: pa.Array) -> list[pa.Array]:
        ids_per_doc = [
            cues.get_indexer(hashes)
            for hashes in _extract_feature_sets(texts, channel, settings)
        ]
        return [pa.array([ids[ids >= 0] for ids in ids_per_doc], pa.list_(pa.int64()))]

    with materialized(
        sample_labelled_documents(docs, labels, settings.sample), "toxicity-sample"
    ) as sample:
        candidates = (
            sample.mapInArrow(
                count_document_frequencies, "feature long, toxic long, documents long"
            )
            .groupBy("feature")
            .agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
            .where(f"toxic >= 2 AND toxic >= {settings.min_precision} * documents")
            .orderBy(desc("toxic"), "feature")
            .limit(settings.max_cues)
            .toArrow()
        )
        cues = pd.Index(candidates["feature"].to_numpy())
        cue_ids = map_texts(
            sample.where("label = 1"), find_cue_ids, "cues array<long>"
        ).toArrow()["cues"]
        num_docs = sample.count()
    cue_ids, offsets = pc.list_flatten(cue_ids).to_numpy(), arrays.lengths_to_offsets(
        pc.list_value_length(cue_ids).to_numpy()
    )
    probs, leak = fit_cue_probabilities(
        cue_ids, offsets, candidates["documents"].to_numpy(), num_docs, settings
    )
    keep_mask = probs >= settings.min_chance
    return ToxicityModel(channel, cues[keep_mask], probs[keep_mask], leak, settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row. The score depends only on the row's full text.

    Null and empty texts have no cues and get the leak probability. Null and duplicate ids pass through, empty
    input gives an empty result, and other columns are ignored. No shuffle is required.
    """
    return map_texts(
        select_document_texts(docs), lambda texts: [model.score(texts)], "score double"
    )


def fit_cue_probabilities(
    cue_ids: np.ndarray,
    offsets: np.ndarray,
    doc_freqs: np.ndarray,
    num_docs: int,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Use EM to fit each cue's probability and the leak, which accounts for toxic labels that no cue explains.

    ``cue_ids`` and ``offsets`` list the cues in each toxic document. ``doc_freqs`` is each cue's document
    frequency across all ``num_docs`` documents.
    """
    doc_indices = arrays.row_indices(offsets)
    smoothed_freqs = doc_freqs + settings.prior
    probs = 0.5 * np.bincount(cue_ids, minlength=len(doc_freqs)) / smoothed_freqs
    leak = 1 / _LEAK_PRIOR_DOCUMENTS
    for _ in range(settings.iterations):
        doc_probs = _noisy_or(probs[cue_ids], offsets, leak)
        probs = (
            np.bincount(
                cue_ids, probs[cue_ids] / doc_probs[doc_indices], len(doc_freqs)
            )
            / smoothed_freqs
        )
        leak = (1 + (leak / doc_probs).sum()) / (num_docs + _LEAK_PRIOR_DOCUMENTS)
    # Round away floating-point differences caused by summation order.
    return probs.round(9), round(float(leak), 9)


def _noisy_or(probs: np.ndarray, offsets: np.ndarray, leak: float) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(
        arrays.row_sums(np.log1p(-probs), offsets, np.float64)
    )


def _extract_features(
    texts: pa.Array, channel: NoisyChannel, settings: ToxicitySettings
) -> list[Features]:
    """Extract words and n-grams from the deobfuscated texts, treating every non-letter as a word boundary."""
    code_points, offsets = channel.restore(texts)
    letters = Characters(
        np.where(
            channel.alphabet.is_letter.take(code_points), code_points, np.uint32(BLANK)
        ),
        offsets,
    )
    return [letters.words(), *letters.ngrams(settings.ngram_sizes)]


def _extract_feature_sets(
    texts: pa.Array, channel: NoisyChannel, settings: ToxicitySettings
) -> list[np.ndarray]:
    features = _extract_features(texts, channel, settings)
    hashes_by_type = [
        np.split(hashes.view(np.int64), offsets[1:-1]) for hashes, offsets in features
    ]
    return [
        pd.unique(np.concatenate(doc_hashes)) for doc_hashes in zip(*hashes_by_type)
    ]
