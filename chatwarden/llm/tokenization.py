"""Tokenize texts with a `tokenizers` file, encoding each distinct word only once.

The library takes microseconds per word, even for words it has already seen. Word-level tokenizers
never merge across a word boundary, so texts are split there, the deduplicated fragments are
encoded by the library, and the token ids are reassembled in bulk.
"""

import os
import string
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chatwarden.llm.arrays import byte_strings, run_offsets

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Together these limits keep each worker's fragment cache below about 100 MB.
_MAX_CACHED_FRAGMENTS = 500_000
_MAX_CACHED_FRAGMENT_LENGTH = 48

# If splitting this text into fragments changes its encoding, fall back to encoding whole texts.
_PROBE_TEXT = "It's  a test,of\nNew York. A\n\n b \u00a0c 12 345; e\u0301!? ΟΔΟΣ.\tEnd of the day. "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that is sent to the executors, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, file: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from `directory`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(directory or os.environ.get(TOKENIZER_FOLDER_VARIABLE, ""), file)
        return cls(path.read_text("utf-8"), end_id)

    def id_bits(self) -> int:
        """Return the minimum bit width that fits every token id."""
        return max(
            _get_encoder(self.definition).highest_id(), self.end_id, 1
        ).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text counts.

        The ids match `Tokenizer.encode(text, add_special_tokens=False)`. Nulls count as empty.
        """
        token_ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), np.diff(offsets) + 1


def _word_starts() -> np.ndarray:
    """Build a lookup table of byte pairs whose second byte always starts a word or punctuation."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[ord("!") : ord("~") + 1, ord(" ")] = True
    is_boundary[np.ix_(list(string.ascii_letters.encode()), list(b"\n!#$%&*,.:;?"))] = (
        True
    )
    return is_boundary.ravel()


class _Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._word_starts = _word_starts()
        self._cuts_texts = True
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._cuts_texts = [probe_ids.tobytes()] == self._through_library(
            [_PROBE_TEXT.encode()]
        )

    def highest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token offsets of the texts."""
        values = byte_strings(texts)
        data = np.frombuffer(b"".join(values), np.uint8)
        text_boundaries = run_offsets([len(value) for value in values])
        boundaries = self._fragment_edges(data, text_boundaries)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        dict_array = fragments.dictionary_encode()
        _, offsets, token_ids = (
            self._ids_of(byte_strings(dict_array.dictionary))
            .take(dict_array.indices)
            .buffers()
        )
        text_offsets = (
            np.frombuffer(offsets, np.int64)[
                np.searchsorted(boundaries, text_boundaries)
            ]
            // 4
        )
        return np.frombuffer(token_ids, np.uint32, text_offsets[-1]), text_offsets

    def _fragment_edges(
        self, data: np.ndarray, text_boundaries: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_texts:
            is_boundary[1:-1] = self._word_starts.take(
                data[:-1].astype(np.intp) << 8 | data[1:]
            )
            # A space before a Latin letter starts a fragment, regardless of what precedes it.
            is_latin = ((data[1:] | 0x20) - np.uint8(ord("a")) < 26) | (
                data[1:] == 0xC3
            )
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_latin
        is_boundary[text_boundaries] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, fragments: np.ndarray) -> pa.Array:
        token_ids = np.fromiter(map(self._known.get, fragments), object, len(fragments))
        is_cache_miss = np.equal(token_ids, None)
        uncached = fragments[is_cache_miss].tolist()
        encoded = self._through_library(uncached)
        token_ids[is_cache_miss] = np.fromiter(encoded, object, len(uncached))
        self._remember(uncached, encoded)
        return pa.array(token_ids, pa.large_binary())

    def _through_library(self, fragments: list[bytes]) -> list[bytes]:
        encoded = []
        for start in range(0, len(fragments), 256):
            texts = [
                part.decode(errors="replace") for part in fragments[start : start + 256]
            ]
            results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            encoded += [array("I", result.ids).tobytes() for result in results]
        return encoded

    def _remember(self, fragments: list[bytes], encoded: list[bytes]) -> None:
        if len(self._known) + len(fragments) > _MAX_CACHED_FRAGMENTS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(len(self._known) // 8):
                self._known.popitem()
        pairs = zip(
            fragments[: _MAX_CACHED_FRAGMENTS - len(self._known)], encoded, strict=False
        )
        self._known.update(
            pair for pair in pairs if len(pair[0]) <= _MAX_CACHED_FRAGMENT_LENGTH
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the per-process encoder, whose fragment cache is reused across tasks."""
    return _Encoder(definition)
