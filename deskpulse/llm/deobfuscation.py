"""Deobfuscation of leetspeak, spaced-out letters and elongated words with a noisy-channel model.

The source model is a character 4-gram model of words, fitted on the whole corpus. The channel models
homoglyph substitution, character repetition and separators inserted between letters. Each observed
character therefore has up to four candidates, so each word forms a lattice, and the Viterbi algorithm
finds its lowest-cost path. Costs are negative log probabilities in hundredths of a nat.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm import arrays
from deskpulse.llm.characters import BLANK, Characters
from deskpulse.llm.tables import select_document_texts
from deskpulse.llm.texts import Texts, map_texts, slice_batches

# Maps each digit or symbol to the letters it commonly replaces.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = ".-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

# Channel costs for substituting a homoglyph, keeping a literal digit or symbol, and dropping a
# separator, the second character of a repeated pair, or a character in a run of three or more.
_SWAP_COST = 250
_LITERAL_COST = 150
_SEPARATOR_COST = 100
_DOUBLE_COST = 600
_STRETCH_COST = 50
_INFINITE_COST = np.iinfo(np.int16).max

# Model alphabet: word boundary, a to z, any digit, any other non-letter, and buckets for the remaining letters.
_EDGE = 0
_DIGIT = 27
_SIGN = 28
_OTHER_LETTERS = 29
_SYMBOLS = 42
_NGRAM_ORDER = 4
_NUM_STATES = _SYMBOLS ** (_NGRAM_ORDER - 1)

# Sentinel for the candidate that drops a character.
_EMPTY_CODE_POINT = 0x110000
# Longer words are split and decoded as consecutive lattices.
_MAX_LATTICE_LENGTH = 128


class Alphabet:
    """Lookup tables indexed by code point."""

    def __init__(self):
        code_points = np.arange(_EMPTY_CODE_POINT, dtype=np.uint32)
        self.is_letter = np.strings.isalpha(code_points.view("U1"))
        classes = np.where(
            self.is_letter,
            _OTHER_LETTERS + code_points % (_SYMBOLS - _OTHER_LETTERS),
            _SIGN,
        )
        self.symbols = np.append(classes, _EDGE).astype(np.uint8)
        self.symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
        self.symbols[ord("0") : ord("9") + 1] = _DIGIT
        self.symbols[BLANK] = _EDGE
        self.is_separator = np.isin(
            code_points, [ord(separator) for separator in SEPARATORS]
        )
        self.is_look_alike = np.isin(
            code_points, [ord(homoglyph) for homoglyph in HOMOGLYPHS]
        )
        self.meant = np.zeros((128, 2), np.uint32)
        self.usually_meant = code_points
        for homoglyph, letters in HOMOGLYPHS.items():
            self.meant[ord(homoglyph), : len(letters)] = [
                ord(letter) for letter in letters
            ]
            self.usually_meant[ord(homoglyph)] = ord(letters[0])

    def grams(self, characters: Characters) -> np.ndarray:
        """Return the id of the 4-gram ending at each character or word end. Context never crosses a word boundary."""
        symbols = np.pad(self.symbols.take(characters.points), (_NGRAM_ORDER - 1, 0))
        ngram_ids = symbols[_NGRAM_ORDER - 1 :].astype(np.int32)
        in_word = True
        for lag in range(1, _NGRAM_ORDER):
            lagged_symbols = symbols[_NGRAM_ORDER - 1 - lag : -lag]
            in_word = in_word & (lagged_symbols != _EDGE)
            ngram_ids += lagged_symbols * in_word * np.int32(_SYMBOLS**lag)
        return ngram_ids[ngram_ids > 0]


class NoisyChannel:
    """A noisy-channel decoder whose language model is a lookup table of 4-gram costs."""

    def __init__(self, alphabet: Alphabet, counts: np.ndarray):
        """Smooth the 4-gram counts by Witten-Bell interpolation with lower-order n-grams."""
        self.alphabet = alphabet
        counts = counts.reshape((_SYMBOLS,) * _NGRAM_ORDER).astype(np.float32)
        probs = 1 / _SYMBOLS
        for num_summed_axes in reversed(range(_NGRAM_ORDER)):
            ngram_counts = counts.sum(axis=tuple(range(num_summed_axes)))
            num_types = (ngram_counts > 0).sum(
                axis=-1, keepdims=True, dtype=np.float32
            ) + 1
            probs = (ngram_counts + num_types * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_types
            )
        # The probability floor prevents out-of-vocabulary words from being miscorrected to known words.
        self._costs = (
            np.round(-100 * np.log(np.maximum(probs, 1e-5))).astype(np.int16).ravel()
        )
        # Extra spaces between words have zero cost.
        self._costs[_EDGE] = 0

    def restore(self, texts: pa.Array) -> Characters:
        """Return the most likely original of each text, in lowercase. Duplicate words are decoded only once."""
        code_points, offsets = Characters.of(texts, lower=True)
        drop_costs = self._drop_costs(code_points)
        is_droppable = drop_costs < _INFINITE_COST
        starts, ends = arrays.find_true_runs(
            (code_points != BLANK) | is_droppable, offsets
        )
        ambiguous = arrays.row_indices_at(
            starts,
            np.flatnonzero(
                is_droppable | self.alphabet.is_look_alike.take(code_points)
            ),
        )
        ambiguous = ambiguous[arrays.run_offsets(ambiguous)[:-1]]
        _, starts, lengths = arrays.split_ranges(
            starts[ambiguous], (ends - starts)[ambiguous] + 1, _MAX_LATTICE_LENGTH
        )

        all_positions = arrays.expand_ranges(starts, lengths)
        word_ids = Texts.packing(
            code_points[all_positions], arrays.lengths_to_offsets(lengths)
        ).distinct()[1]
        first_idx = np.unique(word_ids, return_index=True)[1]
        pos = arrays.expand_ranges(starts[first_idx], lengths[first_idx])
        lattice_offsets = arrays.lengths_to_offsets(lengths[first_idx])
        decoded = self.best_paths(
            *self.lattice(code_points[pos], drop_costs[pos]), lattice_offsets
        )
        # A span with no letters is a number or punctuation, not an obfuscated word.
        is_word = (
            arrays.row_sums(self.alphabet.is_letter[code_points[pos]], lattice_offsets)
            > 0
        )
        decoded = np.where(
            is_word[arrays.row_indices(lattice_offsets)], decoded, code_points[pos]
        )
        code_points[all_positions] = decoded[
            arrays.expand_ranges(lattice_offsets[word_ids], lengths)
        ]
        dropped = np.flatnonzero(code_points == _EMPTY_CODE_POINT)
        return Characters(
            np.delete(code_points, dropped), offsets - np.searchsorted(dropped, offsets)
        )

    def lattice(
        self, code_points: np.ndarray, drop_costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's candidates (literal, two substitutions, deletion) and their channel costs."""
        substitutions = self.alphabet.meant.take(code_points, axis=0, mode="clip")
        literal_costs = np.where(
            self.alphabet.is_letter[code_points] | (code_points == BLANK),
            0,
            _LITERAL_COST,
        )
        candidates = np.column_stack(
            [code_points, substitutions, np.full_like(code_points, _EMPTY_CODE_POINT)]
        )
        return candidates, np.column_stack(
            [
                literal_costs,
                np.where(substitutions > 0, _SWAP_COST, _INFINITE_COST),
                drop_costs,
            ]
        )

    def best_paths(
        self, candidates: np.ndarray, costs: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi on all lattices at once and return each character's candidate on the lowest-cost path."""
        symbols = self.alphabet.symbols[candidates]
        is_possible = costs < _INFINITE_COST
        is_last = np.zeros(len(candidates), bool)
        is_last[offsets[1:] - 1] = True
        pos, backpointers = offsets[:-1], []
        states, path_costs, survivors = (
            np.zeros_like(pos),
            np.zeros_like(pos),
            np.zeros_like(pos),
        )
        while len(pos):
            path, arc = np.nonzero(is_possible[pos])
            pos, states, emits = (
                pos[path],
                states[path],
                candidates[pos[path], arc] != _EMPTY_CODE_POINT,
            )
            ngram_ids = states * _SYMBOLS + symbols[pos, arc]
            path_costs = (
                path_costs[path] + costs[pos, arc] + self._costs[ngram_ids] * emits
            )
            states = (
                np.where(
                    emits,
                    ngram_ids % _NUM_STATES * (symbols[pos, arc] != _EDGE),
                    states,
                )
                * ~is_last[pos]
            )
            nodes = np.cumsum(np.diff(pos, prepend=0) > 0) * _NUM_STATES + states
            order = np.argsort(nodes << 20 | path_costs, kind="stable")
            best = order[arrays.run_offsets(nodes[order])[:-1]]
            backpointers.append((pos[best], arc[best], survivors[path[best]]))
            survivors = np.flatnonzero(~is_last[pos[best]])
            pos, states, path_costs = (
                column[best[survivors]] for column in (pos + 1, states, path_costs)
            )
        decoded = np.empty(len(candidates), np.uint32)
        on_path = np.empty(0, np.int64)
        for pos, arc, predecessors in reversed(backpointers):
            on_path = np.append(on_path, np.flatnonzero(is_last[pos]))
            decoded[pos[on_path]] = candidates[pos[on_path], arc[on_path]]
            on_path = predecessors[on_path]
        return decoded

    def cost_of(self, characters: Characters) -> int:
        """Return the total language model cost of the texts."""
        return int(self._costs[self.alphabet.grams(characters)].sum())

    def _drop_costs(self, code_points: np.ndarray) -> np.ndarray:
        """Return the channel cost of treating each character as an insertion and dropping it."""
        costs = np.full(len(code_points), _INFINITE_COST, np.int16)
        is_word_char = np.pad(
            self.alphabet.is_letter.take(code_points)
            | self.alphabet.is_look_alike.take(code_points),
            (0, 2),
        )
        letters = self.alphabet.usually_meant.take(code_points)
        repeats = np.flatnonzero((letters[1:] == letters[:-1]) & is_word_char[1:-2]) + 1
        is_long_run = (letters[repeats + 1] == letters[repeats]) | (
            letters[repeats - 2] == letters[repeats]
        )
        costs[repeats] = np.where(is_long_run, _STRETCH_COST, _DOUBLE_COST)

        gaps = (
            np.flatnonzero(is_word_char[:-2] & ~is_word_char[1:-1] & is_word_char[2:])
            + 1
        )
        costs[gaps[self.alphabet.is_separator[code_points[gaps]]]] = _SEPARATOR_COST
        # Treat spaces as separators only within a run of at least three isolated characters.
        gaps = gaps[code_points[gaps] == BLANK]
        gaps = gaps[
            ~self.alphabet.is_letter[code_points[gaps - 2]]
            & ~self.alphabet.is_letter[code_points[gaps + 2]]
        ]
        consecutive = np.flatnonzero(np.diff(gaps) == 2)
        costs[gaps[consecutive]] = costs[gaps[consecutive + 1]] = _SEPARATOR_COST
        return costs


def fit_channel(docs: DataFrame) -> NoisyChannel:
    """Fit the model on the corpus's character 4-gram counts. The alphabet limits these to 3.1 million entries."""
    alphabet = Alphabet()

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                counts, alphabet.grams(Characters.of(batch["text"], lower=True)), 1
            )
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partition_counts = (
        select_document_texts(docs)
        .select("text")
        .mapInArrow(count_ngrams, "gram long, count long")
    )
    totals = (
        partition_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return NoisyChannel(alphabet, counts)


def deobfuscate(docs: DataFrame, channel: NoisyChannel) -> DataFrame:
    """Return ``doc_id`` and the full lowercase ``restored_text`` for each input row. Null text is treated as empty."""
    return map_texts(
        select_document_texts(docs),
        lambda texts: [channel.restore(texts).to_arrow()],
        "restored_text string",
    )
