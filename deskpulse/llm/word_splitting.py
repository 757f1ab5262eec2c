r"""Vectorized pre-tokenization of texts into words for byte-level BPE.

The words are the matches of this pattern, which together cover every byte:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Sequence

import numpy as np

from deskpulse.llm import arrays
from deskpulse.llm.texts import Texts

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class WordSplitter:
    """Finds word boundaries. Each special token is one word, and the text on either side is split independently."""

    def __init__(self, special_tokens: Sequence[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def word_offsets(self, texts: Texts) -> np.ndarray:
        """Return the byte offsets of the word boundaries in valid UTF-8 texts."""
        data = np.pad(texts.data, (0, 3))
        char_classes = self._kinds_of_bytes(texts.data)
        special_starts, special_ends = self._special_spans(texts)
        is_hard_boundary = np.zeros(len(data), bool)
        is_hard_boundary[
            np.concatenate([texts.offsets, special_starts, special_ends])
        ] = True
        is_boundary = is_hard_boundary.copy()
        is_boundary[1 : len(char_classes)] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word: a space joins the word, any other is its own word.
        last_ws = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1 : len(char_classes)]
        )
        is_boundary[last_ws[data[last_ws] == ord(" ")] + 1] = False
        while (is_continuation := data[last_ws] & 0xC0 == 0x80).any():
            last_ws -= is_continuation
        is_boundary[last_ws] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary)
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for i in range(1, len(contraction)):
                matches = matches[
                    (data[matches + i] == contraction[i])
                    & ~is_hard_boundary[matches + i]
                ]
            is_boundary[matches + 1], is_boundary[matches + len(contraction)] = (
                False,
                True,
            )

        is_boundary[
            arrays.expand_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        spans = []
        if self._special and self._special.search(texts.data):
            bounds = zip(texts.offsets[:-1], texts.offsets[1:])
            spans = [
                match.span()
                for start, end in bounds
                for match in self._special.finditer(texts.data, start, end)
            ]
        return tuple(np.array(spans, np.int64).reshape(-1, 2).T)

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        char_classes = self._kinds.take(code_points)
        if len(unknown := code_points[char_classes == _UNKNOWN]):
            for code_point in np.unique(unknown):
                self._kinds[code_point] = _classify_character(chr(code_point))
            char_classes = self._kinds.take(code_points)
        return char_classes.take(np.cumsum(data & 0xC0 != 0x80) - 1)


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library's Unicode tables, which differ from Python's."""
    from tokenizers.pre_tokenizers import ByteLevel

    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
    return next(
        (
            char_class
            for probe, char_class in probes.items()
            if len(pre_tokenize(probe + character)) == 1
        ),
        _SPACE,
    )
