r"""Vectorized pre-tokenization for byte-level BPE, using array operations instead of a regex.

BPE merges are applied within pieces (pre-tokens), which are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class using two code points of lookahead, and a small
finite-state machine over those classes marks where pieces start. Each class defines a state
transition function. Since these compose associatively, a prefix scan computes the state at every
position without looping over the text.
"""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHORT_SUFFIXES = ("s", "t", "m", "d")
LONG_SUFFIXES = ("re", "ve", "ll")
# Arrow treats these four control codes as whitespace, but Unicode does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


class CharClass(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3
    LEADING_SPACE = 4  # a space before non-whitespace; attaches to the following piece
    LAST_BLANK = 5  # other whitespace before non-whitespace; forms its own piece
    SHORT_SUFFIX = 6  # the apostrophe in 's
    LONG_SUFFIX = 7  # the apostrophe in 're


class State(IntEnum):
    """Splitter states. The first four continue a run of the ``CharClass`` with the same value."""

    LETTERS = 0
    NUMBERS = 1
    OTHERS = 2
    BLANKS = 3
    BETWEEN_PIECES = 4
    AFTER_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


def transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the state after a code point and whether that code point starts a piece."""
    if state == State.TWO_TO_GO:
        return State.ONE_TO_GO, False
    if state == State.ONE_TO_GO:
        return State.BETWEEN_PIECES, False
    if char_class == CharClass.LEADING_SPACE:
        return State.AFTER_SPACE, True
    if char_class == CharClass.LAST_BLANK:
        return State.BETWEEN_PIECES, True
    if char_class in (CharClass.SHORT_SUFFIX, CharClass.LONG_SUFFIX):
        if state in (State.OTHERS, State.AFTER_SPACE):
            return State.OTHERS, False
        return (
            State.ONE_TO_GO if char_class == CharClass.SHORT_SUFFIX else State.TWO_TO_GO
        ), True
    return State(char_class), state not in (State(char_class), State.AFTER_SPACE)


class Splitter:
    """Table-driven state machine. Each reachable transition function is assigned an integer ID."""

    def __init__(self):
        class_transitions = [
            tuple(transition(state, char_class)[0] for state in State)
            for char_class in CharClass
        ]
        reset = (State.BETWEEN_PIECES,) * len(State)
        transitions = list(dict.fromkeys([reset, *class_transitions]))
        for t in transitions:
            transitions.extend(
                sorted(
                    {
                        _compose_transitions(t, next_t) for next_t in class_transitions
                    }.difference(transitions)
                )
            )
        ids = {t: index for index, t in enumerate(transitions)}
        self.reset = ids[reset]
        self.move_of_kind = np.array([ids[t] for t in class_transitions], np.uint16)
        self.composed = np.array(
            [
                [ids[_compose_transitions(a, b)] for b in transitions]
                for a in transitions
            ],
            np.uint16,
        )
        self.state_after = np.array(
            [t[State.BETWEEN_PIECES] for t in transitions], np.uint8
        )
        self.starts_piece = np.array(
            [
                [transition(state, char_class)[1] for char_class in CharClass]
                for state in State
            ]
        )

    def piece_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of piece boundaries in ``data``, a concatenation of UTF-8 texts."""
        if not len(data):
            return np.zeros(1, np.int64)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        code_point_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        text_ends = (
            np.searchsorted(code_point_offsets, text_offsets[text_offsets > 0]) - 1
        )
        char_classes = _classify_code_points(code_points, text_ends)
        transitions = self.move_of_kind.take(char_classes)
        transitions[text_ends] = self.reset
        previous_states = np.roll(self.state_after.take(self._scan(transitions)), 1)
        is_piece_start = self.starts_piece.take(
            previous_states * len(CharClass) + char_classes
        )
        return np.append(code_point_offsets[is_piece_start], len(data))

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan of transitions by recursively composing adjacent pairs."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._compose(transitions[:-1:2], transitions[1::2])
        )
        prefixes[2::2] = self._compose(prefixes[1:-1:2], transitions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.composed.take(first.astype(np.intp) * len(self.composed) + second)


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _classify_code_points(code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    def lookahead(values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[text_ends] = fill_value
        return shifted

    classes = _build_char_class_table().take(code_points)
    whitespace_ends = np.flatnonzero(
        (classes == CharClass.BLANK)
        & (lookahead(classes, CharClass.BLANK) != CharClass.BLANK)
    )
    is_space = code_points[whitespace_ends] == ord(" ")
    classes[whitespace_ends] = np.where(
        is_space, CharClass.LEADING_SPACE, CharClass.LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    next_code_points = lookahead(code_points, 0)
    first = next_code_points[apostrophes]
    second = lookahead(next_code_points, 0)[apostrophes]
    for letter in SHORT_SUFFIXES:
        classes[apostrophes[first == ord(letter)]] = CharClass.SHORT_SUFFIX
    for first_letter, second_letter in LONG_SUFFIXES:
        classes[
            apostrophes[(first == ord(first_letter)) & (second == ord(second_letter))]
        ] = CharClass.LONG_SUFFIX
    return classes


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_array = pa.LargeStringArray.from_buffers(
        len(all_chars), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    classes = np.full(len(all_chars), CharClass.OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(char_array))] = CharClass.LETTER
    classes[np.asarray(pc.utf8_is_numeric(char_array))] = CharClass.NUMBER
    classes[np.asarray(pc.utf8_is_space(char_array))] = CharClass.BLANK
    classes[_INFORMATION_SEPARATORS] = CharClass.OTHER
    return classes
