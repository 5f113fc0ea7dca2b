"""Batch tokenization of texts using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from purser.llm.workers import slice_by_budget, offsets_of, slice_text_batches

ID_TYPE = np.dtype("<u4")
"""Token ids are stored in binary columns as little-endian unsigned 32-bit integers."""

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_REMEMBERED_BYTES = 8 * 2**20
_WORDS_PER_TEXT = 200
_BYTES_PER_CALL = 2**15


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, serialized with each task, and its end-of-document id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        return max(self.end_id, _get_encoder(self.definition).largest_id)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids with ``end_id`` appended. Texts must not be null.

        The ids match the tokenizer's own ``encode`` without added special tokens, padding
        or truncation.
        """
        ids, offsets = _get_encoder(self.definition).encode(
            texts.cast(pa.large_string())
        )
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
            ID_TYPE, copy=False
        )
        bounds = (offsets + np.arange(len(offsets))).tolist()
        return [terminated_ids[start:stop] for start, stop in zip(bounds, bounds[1:])]

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's ``doc_id`` and token ids, encoding the text in size-limited chunks."""
        for batch in batches:
            for chunk in slice_text_batches(batch["text"]):
                yield from zip(
                    batch["doc_id"][chunk].to_pylist(),
                    self.encode(batch["text"][chunk]),
                )


def _respects_word_boundaries(settings: dict) -> bool:
    """Check that the tokenizer always splits between a visible character and a following space."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added_tokens = settings["added_tokens"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )


def _texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's UTF-8 data buffer and the byte offsets that delimit each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data_buffer, np.uint8), offsets


def _bytes_to_texts(utf8: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, utf8))
    )


def _find_word_ends(utf8: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return offsets of spaces after a visible character. Missing one only affects performance."""
    spaces = start + 2 + np.flatnonzero(utf8[start + 2 : stop] == ord(" "))
    prev_byte = utf8[spaces - 1]
    lead_byte = utf8[spaces - 2]
    # Visible ASCII and U+00C0 to U+07FF contain no whitespace.
    return spaces[
        ((prev_byte > 0x20) & (prev_byte < 0x7F))
        | ((lead_byte > 0xC2) & (lead_byte < 0xE0))
    ]


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries and return the words and each text's offsets into them."""
    utf8, offsets = _texts_to_bytes(texts)
    word_ends = _find_word_ends(utf8, offsets[0], offsets[-1])
    indices = np.searchsorted(word_ends, offsets)
    return _bytes_to_texts(
        utf8, np.insert(word_ends, indices, offsets)
    ), indices + np.arange(len(offsets))


class _CachingEncoder:
    """Caches token ids per word, so only the small share of cache misses needs tokenizing."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        settings = json.loads(definition)
        self._by_word = _respects_word_boundaries(settings)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)

        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in settings["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        id_chunks = [pa.array([], _ID_LIST_TYPE)]
        for chunk in slice_by_budget(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            strings = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_chunks)

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Like ``_tokenize``, but concatenate the words first to reduce per-text overhead."""
        utf8, offsets = _texts_to_bytes(words)
        is_merged = np.isin(offsets, _find_word_ends(utf8, offsets[0], offsets[-1]))
        is_merged[::_WORDS_PER_TEXT] = False
        ids = self._tokenize(_bytes_to_texts(utf8, offsets[~is_merged])).values
        token_offsets = offsets[0] + offsets_of(self._token_bytes[ids.to_numpy()])
        if token_offsets[-1] != offsets[-1]:
            # Some bytes are out of vocabulary, so token lengths cannot locate the word boundaries.
            return self._tokenize(words)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            n_retained = 3 * len(self._words) // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        n_cached = len(self._words)
        batch = words.dictionary_encode()
        combined = pa.concat_arrays([self._words, batch.dictionary]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._tokenize_words(combined.dictionary[n_cached:])]
        )
        self._words, self._ids = combined.dictionary, ids
        return ids.take(combined.indices[n_cached:]).take(batch.indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text's ids."""
        if self._by_word:
            words, word_offsets = _split_into_words(texts)
            ids = self._recall(words)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]
        ids = self._tokenize(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
