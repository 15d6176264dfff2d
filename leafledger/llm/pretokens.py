r"""Pre-tokenization for byte-level BPE, using a vectorized scan instead of a regex.

The pre-token boundaries match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, and each class defines a transition function of a
small finite automaton. Function composition is associative, so a prefix scan with recursive
doubling computes the state after every code point in a batch at once.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from leafledger.llm.arrays import TokenizedTexts, binary_array, code_points

# Character classes. The last four encode the pattern's lookahead: a space or other whitespace just
# before a non-whitespace character, and an apostrophe starting a one- or two-letter contraction.
OTHER, LETTER, NUMBER, WHITE, LAST_SPACE, LAST_WHITE, QUOTE_1, QUOTE_2 = _CLASSES = (
    range(8)
)
# Automaton states. States 0-3 represent a run of the character class with the same value.
_AFTER_SPACE, _CLOSED, _OWES_1, _OWES_2 = range(4, 8)
_STATES = range(8)

_CONTRACTIONS = {QUOTE_1: ("s", "t", "m", "d"), QUOTE_2: ("re", "ve", "ll")}


def _next_state(state: int, kind: int) -> tuple[int, bool]:
    """Return the state after a code point of class ``kind``, and whether it starts a pre-token."""
    if kind == LETTER and state in (_OWES_1, _OWES_2):
        return (_CLOSED if state == _OWES_1 else _OWES_1), False
    if kind in (QUOTE_1, QUOTE_2):
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, False
        return (_OWES_1 if kind == QUOTE_1 else _OWES_2), True
    if kind in (LAST_SPACE, LAST_WHITE):
        return (_AFTER_SPACE if kind == LAST_SPACE else _CLOSED), True
    return kind, state not in (kind, _AFTER_SPACE)


@cache
def code_point_classes() -> np.ndarray:
    """Return a cached lookup table from code point to character class.

    Uses the same Unicode tables as the tokenizer libraries. Python's built-in tables follow a
    different Unicode version and disagree on thousands of letters.
    """
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    all_chars = (
        np.arange(len(classes), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for kind, pattern in {LETTER: r"\p{L}", NUMBER: r"\p{N}", WHITE: r"\s"}.items():
        matcher = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[code_points(bytes(matcher.encode_ordinary(all_chars)).decode())] = kind
    return classes


class PreTokenizer:
    """Table-driven automaton that precomputes the small set of composed transition functions."""

    def __init__(self, classes: np.ndarray):
        self._classes = classes
        self._begins = np.array(
            [[_next_state(s, kind)[1] for kind in _CLASSES] for s in _STATES]
        )
        # Index ``kind`` is the transition for that class; ``8 + kind`` is its start-of-text variant.
        transitions = [
            tuple(_next_state(s, kind)[0] for s in _STATES) for kind in _CLASSES
        ]
        transitions += [
            (transition[_CLOSED],) * len(_STATES) for transition in transitions
        ]
        for first in transitions:
            for second in transitions[: len(_CLASSES)]:
                if (composed := tuple(second[s] for s in first)) not in transitions:
                    transitions.append(composed)
        self._then = np.array(
            [
                [transitions.index(tuple(g[s] for s in f)) for g in transitions]
                for f in transitions
            ],
            np.uint16,
        )
        self._is_constant = np.array(
            [len(set(transition)) == 1 for transition in transitions]
        )
        self._outcome = np.array(
            [transition[_CLOSED] for transition in transitions], np.uint8
        )

    def split(self, data: bytes, offsets: np.ndarray) -> TokenizedTexts:
        """Split the UTF-8 texts delimited by ``offsets`` into pre-tokens that cover every byte."""
        if not data:
            return TokenizedTexts.of(pa.array([], pa.binary()), offsets)
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        is_text_start = np.zeros(len(char_offsets) + 1, bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True
        kinds = self._classify(code_points(data.decode()), is_text_start)

        prev_states = np.roll(self._scan(kinds, is_text_start[:-1]), 1)
        prev_states[is_text_start[:-1]] = _CLOSED
        starts = char_offsets[self._begins.take(prev_states * len(_CLASSES) + kinds)]
        pieces = binary_array(data, np.append(starts, len(data)))
        return TokenizedTexts.of(pieces, np.searchsorted(starts, offsets))

    def _classify(self, chars: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        kinds = self._classes.take(chars)
        last_whitespace = np.flatnonzero(
            (kinds[:-1] == WHITE) & (kinds[1:] != WHITE) & ~is_text_start[1:-1]
        )
        kinds[last_whitespace] = np.where(
            chars[last_whitespace] == ord(" "), LAST_SPACE, LAST_WHITE
        )
        apostrophes = np.flatnonzero(chars == ord("'"))
        for kind, suffixes in _CONTRACTIONS.items():
            for suffix in suffixes:
                matches = apostrophes
                for lookahead, letter in enumerate(suffix, 1):
                    matches = matches[~is_text_start[matches + lookahead]]
                    matches = matches[chars[matches + lookahead] == ord(letter)]
                kinds[matches] = kind
        return kinds

    def _scan(self, kinds: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Return the state after each code point.

        The scan stops once every composed function is constant, as earlier input cannot affect it.
        """
        composed = kinds.astype(np.uint16)
        composed[is_text_start] += len(_CLASSES)
        stride = 1
        while not self._is_constant.take(composed).all():
            pair_indices = composed[:-stride] * len(self._then) + composed[stride:]
            composed[stride:] = self._then.take(pair_indices)
            stride *= 2
        return self._outcome.take(composed)
