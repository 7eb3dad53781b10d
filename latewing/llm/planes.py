"""File format that stores token ids as compressed bit or byte planes.

The ids are split into fixed-size blocks. Each block is transposed so that bits of the same
significance are contiguous, and each plane is compressed as one zstandard frame::

    frames       ordered by block, then from the lowest plane to the highest
    chunk index  little-endian uint64: start offset of each frame, then end offset of the last
    trailer      number of ids, ids per block, bits per id, bits per plane, "LWPLANE1"
"""

import struct
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"LWPLANE1"
_TRAILER = struct.Struct("<QIBB8s")


@dataclass(frozen=True)
class PlaneLayout:
    """Describes how ids of ``id_bits`` bits are split into bit or byte planes."""

    block_ids: int = 1 << 16
    id_bits: int = 32
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
            or self.block_ids < 1
        ):
            raise ValueError(
                f"{self} needs planes of 1 or 8 bits, and ids of at most 32"
            )

    @property
    def shifts(self) -> range:
        """Bit offset of each plane."""
        return range(0, self.id_bits, self.plane_bits)

    def split(self, ids: np.ndarray) -> list[bytes]:
        """Split one block of ids into planes."""
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        if self.plane_bits == 1:
            planes = [np.packbits(plane & 1) for plane in planes]
        return [plane.tobytes() for plane in planes]

    def join(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reassemble a block of ``count`` ids from its planes."""
        ids = np.zeros(count, "<u4")
        for shift, plane in zip(self.shifts, planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=count)
            ids |= values.astype(np.uint32) << shift
        return ids


class PlaneWriter:
    """Writes ids to a stream, buffering at most one block."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout) -> None:
        self.count = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, np.uint32)
        self._index = [0]

    def append(self, ids: np.ndarray) -> None:
        """Append ids and flush any full blocks."""
        if len(ids) and (ids.min() < 0 or int(ids.max()) >> self._layout.id_bits):
            raise ValueError(f"an id does not fit into {self._layout.id_bits} bits")
        self.count += len(ids)
        self._pending = np.concatenate([self._pending, ids.astype(np.uint32)])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Write the last block, the chunk index and the trailer."""
        if len(self._pending):
            self._write_block()
        self._stream.write(np.array(self._index, "<u8").tobytes())
        self._stream.write(_TRAILER.pack(self.count, *astuple(self._layout), _MAGIC))

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.split(block):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._index.append(self._index[-1] + len(frame))


class PlaneReader:
    """Reads arbitrary ranges of ids from a file, decompressing only the blocks needed."""

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = max(file.size() - _TRAILER.size, 0)
        trailer = file.read_at(_TRAILER.size, index_end)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("this is no finished file of token planes")
        self.count, *layout, _ = _TRAILER.unpack(trailer)
        self._file = file
        self._layout = PlaneLayout(*layout)
        num_blocks = -(-self.count // self._layout.block_ids)
        index_bytes = 8 * (num_blocks * len(self._layout.shifts) + 1)
        self._index = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), "<u8"
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._open_number = -1
        self._open_block = np.empty(0, "<u4")

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids from position ``start`` as little-endian uint32."""
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(f"the file holds {self.count} ids")
        ids, num_read = np.empty(count, "<u4"), 0
        while num_read < count:
            block_idx, offset = divmod(start + num_read, self._layout.block_ids)
            chunk = self._block(block_idx)[offset : offset + count - num_read]
            ids[num_read : num_read + len(chunk)] = chunk
            num_read += len(chunk)
        return ids

    def _block(self, block_idx: int) -> np.ndarray:
        if block_idx != self._open_number:
            num_planes = len(self._layout.shifts)
            block_size = self._layout.block_ids
            offsets = self._index[
                block_idx * num_planes : (block_idx + 1) * num_planes + 1
            ].tolist()
            frames = (
                self._file.read_at(end - start, start)
                for start, end in zip(offsets, offsets[1:])
            )
            planes = [self._decompressor.decompress(frame) for frame in frames]
            self._open_block = self._layout.join(
                planes, min(block_size, self.count - block_idx * block_size)
            )
            self._open_number = block_idx
        return self._open_block
