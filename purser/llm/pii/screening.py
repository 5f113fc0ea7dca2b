"""Prune candidate segments using the model's weights so that little of a text needs decoding.

An entity in the best segmentation scores at least as much as its tokens would if labelled outside;
otherwise, relabelling them would improve the segmentation. This module computes a vectorized upper
bound on that gain for every candidate. Decoding only where the bound is non-negative gives the same
spans as decoding everything.

The bound is tightened in three stages, each more expensive and applied to fewer candidates: a
single bound across all entity kinds, a bound per kind, and finally a bound that uses the weights of
the candidate's actual form (its shape and outline sequences).
"""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import product, repeat, starmap
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from purser.llm.pii.segments import (
    CUE_DISTANCE,
    MAX_SHAPE_LENGTH,
    MAX_TOKENS,
    N_FEATURES,
    TOKEN_PATTERN,
    TokenWindow,
    look,
    mask_characters,
    hash_features,
)
from purser.llm.workers import to_list_array, offsets_of

# Tokens use many times the memory of their text, so a text is processed in passages split at
# whitespace. Within a passage, each distinct word is processed only once.
_PASSAGE = re.compile(r"\S.{0,500000}\S*\s*", re.DOTALL)
# Bounds take on the order of a hundred bytes per piece (a token or line feed), so they are computed
# in windows of this size.
_PIECES_PER_WINDOW = 6000
# Passages and windows overlap by enough pieces to cover a candidate and its cue word.
_OVERLAP = CUE_DISTANCE + MAX_TOKENS
# Matches a token, a line feed or other whitespace, including the trailing space that ends a word.
_PART = re.compile(rf"(?:{TOKEN_PATTERN.pattern}|[^\S ]) ?| ")
_INLINE_WHITESPACE = "".join(filter(str.isspace, map(chr, range(2**16)))).replace(
    "\n", ""
)
# Well above any float32 rounding difference caused by summation order.
_ROUNDING_TOLERANCE = 0.01


class _TokenAttributes(NamedTuple):
    """Parallel arrays with one entry per piece (a token or line feed)."""

    # Checksums of the lexical features. The remaining fields depend only on character classes.
    cue: np.ndarray
    before: np.ndarray
    after: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    # Sizes and type flags.
    length: np.ndarray
    is_line_feed: np.ndarray
    is_word: np.ndarray
    can_open: np.ndarray
    n_digits: np.ndarray
    # Checksums of single-token shape features.
    first: np.ndarray
    last: np.ndarray
    characters: np.ndarray
    # Partial checksums of multi-token features.
    opens_apart: np.ndarray
    opens_touching: np.ndarray
    closes_apart: np.ndarray
    closes_touching: np.ndarray
    shape: np.ndarray
    outline: np.ndarray
    # Counts. The bracket balance is stored with an offset of +1.
    shape_bytes: np.ndarray
    outline_bytes: np.ndarray
    is_plain: np.ndarray
    brackets: np.ndarray


@lru_cache(maxsize=2**12)
def _compute_token_attributes(piece: str) -> tuple[int, ...]:
    """Return the ``_TokenAttributes`` values for one piece, from ``length`` onwards."""
    shape, outline, digits, is_word = look(piece)
    base_attributes = (
        len(piece),
        piece == "\n",
        is_word,
        is_word or piece in "+(",
        len(digits),
    )
    features = (
        f"first {shape}",
        f"last {shape}",
        f"characters {min(len(piece) // 4, 12)} {shape}",
        f"opens {outline} False",
        f"opens {outline} True",
        f"closes {shape} False",
        f"closes {shape} True",
        f" {shape}",
        f" {outline}",
    )
    encoded = [feature.encode() for feature in features]
    counts = *map(len, encoded[-2:]), shape == "a", 1 + (shape == "(") - (shape == ")")
    return *base_attributes, *map(crc32, encoded), *counts


def _join_words(words: pa.Array) -> str:
    """Join words with spaces so that one call can tokenize, lowercase or mask them all."""
    return pc.binary_join(to_list_array(words, [len(words)]), " ")[0].as_py()


def _words(text: str) -> pa.DictionaryArray:
    """Split the text on spaces and dictionary-encode the words."""
    return pc.split_pattern(text, " ").values.dictionary_encode()


def _checksums(text: str, *prefixes: bytes) -> list[np.ndarray]:
    """For each prefix, return the CRC-32 of ``prefix + word`` for every space-separated word."""
    words = text.encode().split(b" ")
    return [
        np.fromiter(map(crc32, words, repeat(crc32(prefix))), np.uint32)
        for prefix in prefixes
    ]


def _build_attribute_matrix(pieces: pa.Array) -> np.ndarray:
    """Build a matrix with one row of ``_TokenAttributes`` values per piece."""
    joined = _join_words(pieces)
    lexical_checksums = (
        *_checksums(joined.lower(), b"cue ", b"before ", b"after "),
        *_checksums(_join_words(pc.utf8_slice_codeunits(pieces, 0, 3)), b"begins "),
        *_checksums(_join_words(pc.utf8_slice_codeunits(pieces, -6)).lower(), b"ends "),
    )
    masks = _words(mask_characters(joined))
    mask_attributes = np.array(
        [_compute_token_attributes(mask) for mask in masks.dictionary.to_pylist()],
        np.uint32,
    )
    return np.hstack(
        [np.transpose(lexical_checksums), mask_attributes.take(masks.indices, axis=0)]
    )


# CRC-32 is linear, so precompute what each byte of a checksum contributes after n more input bytes.
_CRC_SHIFT_TABLE = np.array(
    [
        crc32(bytes(n), value << shift) ^ crc32(bytes(n))
        for shift, n, value in product(
            (0, 8, 16, 24), range(4 * MAX_SHAPE_LENGTH + 2), range(256)
        )
    ]
).reshape(4, -1)


def _combine_checksums(
    prefix_crcs: np.ndarray, suffix_crcs: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of concatenated strings from their prefix and suffix checksums."""
    row_offsets = suffix_lengths << 8
    for byte_index, table in enumerate(_CRC_SHIFT_TABLE):
        suffix_crcs = suffix_crcs ^ table.take(
            row_offsets | (prefix_crcs >> 8 * byte_index) & 255
        )
    return suffix_crcs


def _tokenize_passage(passage: str) -> tuple[pa.DictionaryArray, pa.Array, str]:
    """Return a passage's pieces, their start offsets and the overlap text for the next passage.

    Tokens never contain spaces, so each distinct word only needs to be tokenized once.
    """
    words = _words(passage)
    parts = pa.array(_PART.findall(_join_words(words.dictionary) + " "), pa.string())
    word_ends = 1 + np.flatnonzero(pc.ends_with(parts, " "))
    indices_by_word = to_list_array(
        np.arange(len(parts), dtype=np.int32), np.diff(word_ends, prepend=0)
    )
    part_indices = indices_by_word.take(words.indices).flatten()

    trimmed = pc.utf8_rtrim(parts, _INLINE_WHITESPACE)
    pieces = (
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        .dictionary_encode()
        .take(part_indices)
    )
    lengths = pc.utf8_length(parts).take(part_indices)
    starts = pc.subtract(pc.cumulative_sum(lengths), lengths).filter(pieces.is_valid())
    return pieces.drop_null(), starts, passage[starts[-_OVERLAP:][0].as_py() :]


def _iter_windows(text: str) -> Iterator[tuple[_TokenAttributes, np.ndarray]]:
    """Yield the attributes and start offsets of each overlapping window of pieces.

    The text is padded with line feeds at both ends. Offsets refer to the original text.
    """
    overlap = "\n" * CUE_DISTANCE
    for passage in _PASSAGE.finditer(text):
        offset = np.int64(passage.start() - len(overlap))
        padding = "\n" * MAX_TOKENS if passage.end() == len(text) else ""
        pieces, starts, overlap = _tokenize_passage(f"{overlap}{passage[0]}{padding}")
        # Arrow would otherwise retain the tokenization buffers while the passage is screened.
        pa.default_memory_pool().release_unused()
        attribute_matrix = _build_attribute_matrix(pieces.dictionary)
        for first in range(0, len(pieces) - _OVERLAP, _PIECES_PER_WINDOW):
            window = slice(first, first + _PIECES_PER_WINDOW + _OVERLAP)
            yield (
                _TokenAttributes(
                    *attribute_matrix.take(pieces.indices[window], axis=0).T.astype(
                        np.int64, order="C"
                    )
                ),
                offset + starts[window].to_numpy(),
            )


def _row_max(scores: np.ndarray) -> np.ndarray:
    """Return the maximum of each row. ``max(axis=1)`` is far slower on rows this short."""
    return reduce(np.maximum, scores.T)


def _content(n_digits: np.ndarray, n_plain: np.ndarray) -> np.ndarray:
    """Return the flat index into a table keyed by digit count, then plain-word count."""
    return (MAX_TOKENS + 1) * n_digits + n_plain


def _build_token_window(
    text: str, cue_start: int, start: int, end: int, next_end: int
) -> TokenWindow:
    cue_start = max(cue_start, text.rfind("\n", cue_start, start) + 1)
    tokens = list(TOKEN_PATTERN.finditer(text, cue_start, next_end))
    first, stop = (
        sum(token.start() < bound for token in tokens) for bound in (start, end)
    )
    return TokenWindow(tokens, first, stop)


class CandidateScreener:
    """Finds the token windows in which a model with these parameters could predict an entity."""

    def __init__(self, weights: np.ndarray, transitions: np.ndarray) -> None:
        self._weights = weights
        entry_gain = (transitions[:, 1:] - transitions[:, :1]).max(axis=0)
        exit_gain = (transitions[1:] - transitions[0]).max(axis=1)
        bias = self._named(["entity"])[0] + entry_gain + exit_gain + _ROUNDING_TOLERANCE
        counts = range(MAX_TOKENS + 1)
        length_scores = [
            bias + self._named([f"tokens {n}"])[0] - (n - 1) * transitions[0, 0]
            for n in counts
        ]
        self._by_characters = self._named(
            f"characters {n // 4} " for n in range(4 * 12 + 1)
        )
        self._by_brackets = self._named(
            f"brackets {n}" for n in range(-MAX_TOKENS, MAX_TOKENS + 1)
        )
        # Score each (digit count, plain-word count) pair with the higher-scoring Luhn check result.
        count_pairs = list(product(range(25), counts))
        luhn_fail_scores, luhn_pass_scores = (
            self._named(
                f"digits {n_digits} {n_plain > 0} {passes}"
                for n_digits, n_plain in count_pairs
            )
            for passes in (False, True)
        )
        plain_scores = self._named(
            f"plain words {n_plain}" for _, n_plain in count_pairs
        )
        # The next three tables are indexed by token count and content index. A segment made only of
        # plain words has a known form, so its exact form weights are used.
        self._by_content = (
            np.array(length_scores)[:, None]
            + plain_scores
            + np.maximum(luhn_fail_scores, luhn_pass_scores)
        )
        self._with_form = self._by_content + 2 * weights.max(axis=0)
        for n in counts:
            form_scores = self._named(["shapes" + " a" * n, "outlines" + " a" * n]).sum(
                axis=0
            )
            self._with_form[n, n] = self._by_content[n, n] + form_scores
        self._best_content = (self._with_form + self._by_brackets.max(axis=0)).max(
            axis=2
        )
        # Lookups with a digit count beyond the table's range are clipped to the last column.
        self._best_content[:, -1] = self._best_content[:, -len(counts) :].max(axis=1)
        self._best_characters = _row_max(self._by_characters)
        self._best_weights = _row_max(weights)

    def _named(self, features: Iterable[str]) -> np.ndarray:
        return self._weights[hash_features(*features)]

    def _summed(self, *checksums: np.ndarray) -> np.ndarray:
        total = self._weights.take(checksums[0] & (N_FEATURES - 1), axis=0)
        for feature_checksums in checksums[1:]:
            total += self._weights.take(feature_checksums & (N_FEATURES - 1), axis=0)
        return total

    def _edges(
        self, attrs: _TokenAttributes, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores for starting and for ending an entity, indexed by piece and kind."""
        indices = np.arange(len(starts))
        prev_indices = indices - 1
        next_indices = np.roll(indices, -1)
        is_adjacent = (starts + attrs.length == starts[next_indices]) & (
            attrs.is_line_feed == 0
        )
        is_adjacent &= attrs.is_line_feed[next_indices] == 0
        cue_indices = np.maximum.accumulate(
            indices * (attrs.is_word | attrs.is_line_feed)
        )[prev_indices]
        has_cue = (indices - cue_indices <= CUE_DISTANCE) & attrs.is_word[cue_indices]
        cue_crcs = np.where(has_cue, attrs.cue[cue_indices], crc32(b"cue "))
        start_crcs = np.where(is_adjacent, attrs.opens_touching, attrs.opens_apart)[
            prev_indices
        ]
        start_crcs = _combine_checksums(start_crcs, attrs.shape, attrs.shape_bytes)
        end_crcs = np.where(is_adjacent, attrs.closes_touching, attrs.closes_apart)
        end_crcs = _combine_checksums(
            end_crcs, attrs.outline[next_indices], attrs.outline_bytes[next_indices]
        )
        start_scores = self._summed(
            cue_crcs, attrs.first, attrs.begins, attrs.before[prev_indices], start_crcs
        )
        end_scores = self._summed(
            attrs.last, attrs.ends, attrs.after[next_indices], end_crcs
        )
        start_scores[attrs.can_open == 0] = end_scores[attrs.is_word == 0] = -np.inf
        return start_scores, end_scores

    def _shortlist(
        self,
        attrs: _TokenAttributes,
        starts: np.ndarray,
        start_scores: np.ndarray,
        end_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune candidates with a bound that maximises each score term over kinds independently.

        Return the first piece indices and lengths of the remaining candidates, shortest first.
        """
        start_scores = _row_max(start_scores)
        end_scores = _row_max(end_scores)
        ends = starts + attrs.length
        stop = len(starts) - MAX_TOKENS
        firsts = slice(CUE_DISTANCE, stop)
        prefix_sums = offsets_of(_content(attrs.n_digits, attrs.is_plain))
        indices_by_length = []
        for n in range(1, MAX_TOKENS + 1):
            lasts = slice(CUE_DISTANCE + n - 1, stop + n - 1)
            bounds = start_scores[firsts] + end_scores[lasts]
            bounds += self._best_content[n].take(
                prefix_sums[1:][lasts] - prefix_sums[firsts], mode="clip"
            )
            if n == 1:
                bounds += self._best_weights.take(
                    attrs.characters[firsts] & (N_FEATURES - 1)
                )
            else:
                bounds += self._best_characters.take(
                    ends[lasts] - starts[firsts], mode="clip"
                )
            indices_by_length.append(np.flatnonzero(bounds >= 0))
        lengths = np.repeat(
            range(1, MAX_TOKENS + 1), [len(indices) for indices in indices_by_length]
        )
        return CUE_DISTANCE + np.concatenate(indices_by_length), lengths

    def _hopefuls(
        self, attrs: _TokenAttributes, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prune candidates with a per-kind bound that assumes the highest-scoring form.

        Return the first piece indices, lengths and gains of the remaining candidates. The gains
        exclude the form features (the shape and outline sequences).
        """
        start_scores, end_scores = self._edges(attrs, starts)
        firsts, lengths = self._shortlist(attrs, starts, start_scores, end_scores)
        lasts = firsts + lengths - 1
        piece_counts = (
            attrs.is_plain,
            attrs.n_digits,
            attrs.is_line_feed,
            attrs.brackets - 1,
        )
        n_plain, n_digits, n_line_feeds, bracket_balance = (
            prefix_sums[1:].take(lasts) - prefix_sums.take(firsts)
            for prefix_sums in map(offsets_of, piece_counts)
        )
        n_characters = (starts + attrs.length).take(lasts) - starts.take(firsts)
        gains = self._by_characters.take(n_characters, axis=0, mode="clip")
        gains[lengths == 1] = self._summed(attrs.characters[firsts[lengths == 1]])
        gains += start_scores.take(firsts, axis=0)
        gains += end_scores.take(lasts, axis=0)
        gains += self._by_brackets.take(MAX_TOKENS + bracket_balance, axis=0)
        content_indices = _content(np.minimum(n_digits, 24), n_plain)
        bounds = _row_max(gains + self._with_form[lengths, content_indices])
        selected = np.flatnonzero((bounds >= 0) & (n_line_feeds == 0))
        firsts, lengths, content_indices = (
            firsts[selected],
            lengths[selected],
            content_indices[selected],
        )
        return (
            firsts,
            lengths,
            gains[selected] + self._by_content[lengths, content_indices],
        )

    def _contenders(
        self, attrs: _TokenAttributes, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last piece indices of candidates with a non-negative gain bound."""
        firsts, lengths, gains = self._hopefuls(attrs, starts)
        form_crcs = np.tile([[crc32(b"shapes")], [crc32(b"outlines")]], len(firsts))
        suffixes = np.array(
            [[attrs.shape, attrs.outline], [attrs.shape_bytes, attrs.outline_bytes]]
        )
        for offset in range(lengths.max(initial=0)):
            active = slice(np.searchsorted(lengths, offset, "right"), None)
            form_crcs[:, active] = _combine_checksums(
                form_crcs[:, active], *suffixes.take(firsts[active] + offset, axis=2)
            )
        keep_mask = _row_max(gains + self._summed(*form_crcs)) >= 0
        return firsts[keep_mask], firsts[keep_mask] + lengths[keep_mask] - 1

    def _reaches(self, attrs: _TokenAttributes, starts: np.ndarray) -> list[list[int]]:
        """Return the sorted text offsets of the remaining candidates and their context.

        Each row holds the earliest cue start, the candidate's start and end, and the end of the
        next piece.
        """
        firsts, lasts = self._contenders(attrs, starts)
        cue_starts = np.maximum(starts[firsts - CUE_DISTANCE], 0)
        ends = starts + attrs.length
        intervals = np.column_stack(
            [cue_starts, starts[firsts], ends[lasts], ends[lasts + 1]]
        )
        return sorted(intervals.tolist())

    def stretches(self, text: str) -> Iterator[TokenWindow]:
        """Merge overlapping or adjacent candidates into independently decodable token windows."""
        merged: list[int] = []
        for intervals in starmap(self._reaches, _iter_windows(text)):
            for interval in intervals:
                if merged and interval[1] < merged[3]:
                    merged[2:] = max(merged[2:], interval[2:])
                    continue
                if merged:
                    yield _build_token_window(text, *merged)
                merged = interval
        if merged:
            yield _build_token_window(text, *merged)
