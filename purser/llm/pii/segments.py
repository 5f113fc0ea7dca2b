"""Candidate segment generation and feature extraction for PII detection.

A candidate is any sequence of at most ``MAX_TOKENS`` tokens on one line that starts with a word, a
plus sign or an opening parenthesis and ends with a word. ``screening`` computes the same features
for whole passages.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np

from purser.llm.pii.spans import extract_digits, passes_luhn

MAX_TOKENS = 10
N_FEATURES = 2**15

TOKEN_PATTERN = re.compile(
    r"(?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4}\b|\w+(?:[.@%+/-]\w+)*|\S"
)
CUE_DISTANCE = 4
MAX_SHAPE_LENGTH = 13


class _TokenShape(NamedTuple):
    """Word shape features of a token. ``Ab-123`` has shape ``Aa-9`` and outline ``Aa-3``."""

    shape: str
    outline: str
    digits: str
    is_word: bool


@lru_cache(maxsize=2**14)
def look(token: str) -> _TokenShape:
    classes = "".join(map(_classify_char, token))
    digits = extract_digits(token) if "9" in classes else ""
    return _TokenShape(*_shape_and_outline(classes), digits, token[0].isalnum())


@lru_cache(maxsize=2**14)
def _classify_char(c: str) -> str:
    return "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c


def mask_characters(text: str) -> str:
    """Replace letters and ASCII digits with their classes: ``Öl-12`` becomes ``Aa-99``."""
    return text.translate(
        {
            ord(c): ord(_classify_char(c) if c.isalpha() or c.isascii() else c)
            for c in set(text)
        }
    )


@lru_cache(maxsize=2**14)
def _shape_and_outline(classes: str) -> tuple[str, str]:
    # Collapse long runs of mixed letters and digits, such as keys, which have no useful pattern.
    normalized = re.sub(
        "[Aa9]{6,}", lambda match: _classify_char_mix(match[0]) or match[0], classes
    )
    collapsed = re.sub(r"([Aa])\1+", r"\1", normalized)
    shape = re.sub("9+", "9", collapsed)
    outline = re.sub("9+", lambda match: str(min(len(match[0]), 20)), collapsed)
    return shape[:MAX_SHAPE_LENGTH], outline[:MAX_SHAPE_LENGTH]


def _classify_char_mix(classes: str) -> str | None:
    if "9" not in classes or not classes.strip("9"):
        return None
    return "m" if "A" not in classes else "M" if "a" not in classes else "x"


def hash_features(*features: str) -> list[int]:
    return [crc32(feature.encode()) % N_FEATURES for feature in features]


class LatticeColumn(NamedTuple):
    """The first token index and feature row of each candidate that ends at a given token."""

    firsts: list[int]
    features: np.ndarray


class TokenWindow:
    """Consecutive tokens on one line that are decoded together, plus their context tokens."""

    def __init__(self, tokens: list[re.Match], first: int, stop: int) -> None:
        self._tokens = tokens
        self._first, self._stop = first, stop

    def __len__(self) -> int:
        return self._stop - self._first

    def characters(self, first: int, last: int) -> tuple[int, int]:
        """Return a segment's start and end text offsets, given window-relative token indices."""
        return (
            self._tokens[self._first + first].start(),
            self._tokens[self._first + last].end(),
        )

    def _text(self, index: int) -> str:
        return self._tokens[index][0] if 0 <= index < len(self._tokens) else "\n"

    def _touches_next(self, index: int) -> bool:
        tokens = self._tokens
        return (
            0 <= index < len(tokens) - 1
            and tokens[index].end() == tokens[index + 1].start()
        )

    def _cue(self, index: int) -> str:
        """Return the nearest preceding word within ``CUE_DISTANCE`` tokens, lowercased."""
        preceding = (
            self._text(index - distance) for distance in range(1, CUE_DISTANCE + 1)
        )
        return next((word.lower() for word in preceding if look(word).is_word), "")

    def _opening(self, index: int) -> list[int]:
        token = self._text(index)
        prev_token = self._text(index - 1)
        shape = look(token).shape
        return hash_features(
            f"cue {self._cue(index)}",
            f"first {shape}",
            f"begins {token[:3]}",
            f"before {prev_token.lower()}",
            f"opens {look(prev_token).outline} {self._touches_next(index - 1)} {shape}",
        )

    def _closing(self, index: int) -> list[int]:
        token = self._text(index)
        next_token = self._text(index + 1)
        shape = look(token).shape
        return hash_features(
            "entity",
            f"last {shape}",
            f"ends {token[-6:].lower()}",
            f"after {next_token.lower()}",
            f"closes {shape} {self._touches_next(index)} {look(next_token).outline}",
        )

    def _whole(
        self, first: int, last: int, token_shapes: list[_TokenShape]
    ) -> list[int]:
        """Return the segment-level features, which a token-level model cannot capture."""
        shapes, outlines, digit_runs, _ = zip(*token_shapes)
        digits = "".join(digit_runs)
        n_digits = min(len(digits), 24)
        n_plain = shapes.count("a")
        n_characters = self._tokens[last].end() - self._tokens[first].start()
        return hash_features(
            f"shapes {' '.join(shapes)}",
            f"outlines {' '.join(outlines)}",
            f"tokens {len(token_shapes)}",
            f"plain words {n_plain}",
            f"digits {n_digits} {n_plain > 0} {12 <= n_digits <= 19 and passes_luhn(digits)}",
            f"characters {min(n_characters // 4, 12)} {shapes[0] if first == last else ''}",
            f"brackets {shapes.count('(') - shapes.count(')')}",
        )

    def columns(self) -> Iterator[LatticeColumn]:
        """Lazily yield one lattice column per token to limit memory use on long windows."""
        start_features: dict[int, list[int]] = {}
        token_shapes: list[_TokenShape] = []
        for last in range(self._first, self._stop):
            token = self._text(last)
            token_shapes = [*token_shapes[1 - MAX_TOKENS :], look(token)]
            start_features.pop(last - MAX_TOKENS, None)
            if token_shapes[-1].is_word or token in "+(":
                start_features[last] = self._opening(last)
            firsts = list(start_features) if token_shapes[-1].is_word else []
            end_features = self._closing(last) if firsts else []
            rows = [
                start_features[first]
                + end_features
                + self._whole(first, last, token_shapes[first - last - 1 :])
                for first in firsts
            ]
            yield LatticeColumn(
                [first - self._first for first in firsts], np.array(rows, np.intp)
            )


def stretches(text: str) -> Iterator[TokenWindow]:
    """Yield one token window per non-blank line, without pruning any candidates."""
    for line in re.finditer(r"\S.*", text):
        tokens = list(TOKEN_PATTERN.finditer(text, *line.span()))
        yield TokenWindow(tokens, 0, len(tokens))
