"""A file format for token ids, bit-packed at a fixed width.

All numbers are little-endian. The file layout is:

    blocks          bit-packed tokens of whole documents, each block padded to a multiple of 64 ids
    block_offsets   int64[n_blocks + 1]      byte offset of each block
    block_starts    int64[n_blocks + 1]      token offset of each block
    doc_starts      int64[n_documents + 1]   token offset of each document
    doc_ids         int64[n_documents]       ascending
    footer          int64 n_blocks, int64 n_documents, int64 bits, and the 8 bytes of `MAGIC`
"""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chatwarden.llm.arrays import run_offsets

MAGIC = b"TOKENS01"
_FOOTER = struct.Struct("<qqq8s")


def pack_bits(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids into `bits` bits each (1 to 32). Every 64 ids fill exactly `bits` words."""
    if int(token_ids.max(initial=0)) >> bits:
        raise ValueError(f"id {token_ids.max()} does not fit into {bits} bits")
    lanes = (
        np.pad(token_ids, (0, -len(token_ids) % 64))
        .reshape(-1, 64)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * bits, 64)
        words[word_index] |= lane << shift
        if shift + bits > 64:
            words[word_index + 1] |= lane >> (64 - shift)
    return words.T.tobytes()


def unpack_bits(data: bytes, bits: int) -> np.ndarray:
    """Unpack whole groups of 64 token ids written by `pack_bits`, including any padding."""
    words = np.ascontiguousarray(np.frombuffer(data, "<u8").reshape(-1, bits).T)
    lanes = np.empty((64, words.shape[1]), "<u4")
    for lane_index in range(64):
        word_index, shift = divmod(lane_index * bits, 64)
        lane = words[word_index] >> shift
        if shift + bits > 64:
            lane |= words[word_index + 1] << (64 - shift)
        lanes[lane_index] = lane & (2**bits - 1)
    return lanes.T.ravel()


class TokenWriter:
    """Writes one token file to a stream, block by block."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self.n_tokens = 0
        self._stream = stream
        self._bits = bits
        self._block_sizes: list[int] = []
        self._doc_ids: list[np.ndarray] = []
        self._doc_lengths: list[np.ndarray] = []

    def add_block(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append a block of documents. Documents must be added in ascending id order."""
        self._block_sizes.append(self._stream.write(pack_bits(token_ids, self._bits)))
        self._doc_ids.append(doc_ids.copy())
        self._doc_lengths.append(lengths)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the index tables and the footer. Requires at least one block."""
        doc_ids = np.concatenate(self._doc_ids)
        tables = [
            run_offsets(self._block_sizes),
            run_offsets([lengths.sum() for lengths in self._doc_lengths]),
            run_offsets(np.concatenate(self._doc_lengths)),
            doc_ids,
        ]
        self._stream.write(np.concatenate(tables).astype("<i8").tobytes())
        self._stream.write(
            _FOOTER.pack(len(self._block_sizes), len(doc_ids), self._bits, MAGIC)
        )


class TokenReader:
    """Random-access reader for one token file. Only the index tables are kept in memory."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        if (
            footer_offset < 0
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("not a complete token file")
        n_blocks, n_docs, self.bits, _ = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        ends = np.cumsum([n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs])
        tables = np.frombuffer(
            file.read_at(8 * ends[-1], footer_offset - 8 * ends[-1]), "<i8"
        )
        tables = np.split(tables, ends[:-1])
        self._block_offsets, self._block_starts, self.doc_starts, self.doc_ids = tables
        self._file = file

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the 64-id groups that hold them."""
        if not 0 <= start <= stop <= self._block_starts[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        parts = [np.empty(0, "<u4")]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = min(stop, self._block_starts[block + 1]) - start
            group, offset = divmod(start - self._block_starts[block], 64)
            n_bytes = -(-(offset + count) // 64) * 8 * self.bits
            data = self._file.read_at(
                n_bytes, self._block_offsets[block] + group * 8 * self.bits
            )
            parts.append(unpack_bits(data, self.bits)[offset : offset + count])
            start += count
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this `doc_id`."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[index : index + 1]:
            raise KeyError(doc_id)
        return self.tokens(self.doc_starts[index], self.doc_starts[index + 1])

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's document ids, document offsets (including the end) and token ids."""
        for first_doc, end_doc in pairwise(
            np.searchsorted(self.doc_starts, self._block_starts)
        ):
            offsets = self.doc_starts[first_doc : end_doc + 1]
            yield self.doc_ids[first_doc:end_doc], offsets, self.tokens(
                offsets[0], offsets[-1]
            )
