"""A file format that stores token ids as compressed byte or bit planes.

All numbers are little-endian. A file contains these sections, in order:

    chunks       the planes of each block of ids, least significant first, one zstandard frame each
    chunk index  the byte offset of every plane and of the end of the last one, as uint64
    documents    one `DOCUMENT_DTYPE` record per document
    trailer      the fields of `TRAILER`
"""

import struct
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"TOKPLN01"
# Bytes per id, bits per plane, ids per block, id count, document count, chunk index offset, magic.
TRAILER = struct.Struct("<BBIQQQ8s")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_ids", "<i8")])
OFFSET_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class Layout:
    """Settings for splitting ids into blocks, and blocks into byte planes (8) or bit planes (1)."""

    id_bytes: int
    plane_bits: int
    block_ids: int

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bytes <= 4
            or self.block_ids < 1
        ):
            raise ValueError(f"impossible layout: {self}")

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        byte_planes = [
            (ids >> 8 * index).astype(np.uint8) for index in range(self.id_bytes)
        ]
        if self.plane_bits == 8:
            return byte_planes
        return [
            np.packbits(plane & (1 << bit)) for plane in byte_planes for bit in range(8)
        ]

    def from_planes(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        ids = np.zeros(count, "<u4")
        for index, plane in enumerate(planes):
            values = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            )
            ids |= values.astype("<u4") << index * self.plane_bits
        return ids


class PlaneWriter:
    """Writes documents to a stream, buffering less than one block of ids."""

    def __init__(self, stream: pa.NativeFile, layout: Layout, level: int):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = np.empty(0, np.uint32)
        self._offsets = [0]
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]
        self.n_ids = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        fields = [doc_ids.fill_null(0).to_numpy(), null_mask, lengths]
        self._documents.append(np.rec.fromarrays(fields, DOCUMENT_DTYPE))
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.block_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        documents = np.concatenate(self._documents)
        counts = self.n_ids, len(documents), self._offsets[-1]
        self._stream.write(
            np.array(self._offsets, OFFSET_DTYPE).tobytes() + documents.tobytes()
        )
        self._stream.write(TRAILER.pack(*astuple(self._layout), *counts, MAGIC))

    def _write_chunk(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.to_planes(block):
            bytes_written = self._stream.write(self._compressor.compress(plane))
            self._offsets.append(self._offsets[-1] + bytes_written)


class PlaneReader:
    """Reads any range of a file's ids, fetching only the chunks that overlap it."""

    def __init__(self, file: pa.NativeFile):
        trailer = file.read_at(TRAILER.size, max(0, file.size() - TRAILER.size))
        if len(trailer) < TRAILER.size or not trailer.endswith(MAGIC):
            raise ValueError("not a complete file of token planes")
        *layout_fields, self.n_ids, n_documents, index_offset, _ = TRAILER.unpack(
            trailer
        )
        self.layout = Layout(*layout_fields)
        n_offsets = -(-self.n_ids // self.layout.block_ids) * self.layout.planes + 1
        footer = file.read_at(file.size() - index_offset, index_offset)
        self._offsets = np.frombuffer(footer, OFFSET_DTYPE, n_offsets).tolist()
        self.documents = np.frombuffer(
            footer, DOCUMENT_DTYPE, n_documents, n_offsets * OFFSET_DTYPE.itemsize
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions [`start`, `stop`) as little-endian uint32."""
        if not 0 <= start < stop <= self.n_ids:
            raise IndexError(f"no ids {start} to {stop} in a file of {self.n_ids}")
        block_size = self.layout.block_ids
        chunks = [
            self._chunk(index)
            for index in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate(chunks)[start % block_size :][: stop - start]

    def _chunk(self, index: int) -> np.ndarray:
        layout = self.layout
        offsets = self._offsets[index * layout.planes : (index + 1) * layout.planes + 1]
        compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            compressed[a - offsets[0] : b - offsets[0]]
            for a, b in zip(offsets, offsets[1:])
        )
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        count = min(layout.block_ids, self.n_ids - index * layout.block_ids)
        return layout.from_planes(planes, count)
