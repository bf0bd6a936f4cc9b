"""Serialise lists into binary values that Spark can sort, shuffle and store without per-element overhead.

Each packing function takes ``offsets``: the start index of every list in the flat values, then the end of the last one.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Counts are varints: seven bits per byte, least significant first. This bit is set on every byte except the last.
_CONTINUATION_BIT = 0x80
_VARINT_WIDTH_LIMITS = _CONTINUATION_BIT ** np.arange(1, 9, dtype=np.int64)

_LINE_BREAK = b"\n"


def pack_keys(offsets: np.ndarray, keys: np.ndarray) -> pa.Array:
    """Pack lists of hashes as fixed-width little-endian integers."""
    return _to_binary_array(
        offsets * keys.itemsize,
        np.ascontiguousarray(keys, keys.dtype.newbyteorder("<")),
    )


def unpack_keys(
    packed: pa.ChunkedArray, dtype: type[np.integer]
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_keys` into offsets and keys."""
    storage_dtype = np.dtype(dtype).newbyteorder("<")
    return _offsets(pc.binary_length(packed)) // storage_dtype.itemsize, np.frombuffer(
        _concat_bytes(packed), storage_dtype
    )


def pack_counts(offsets: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack lists of counts from 0 to 2 ** 63 - 1 as varints. Most n-grams are rare, and a count under 128 takes one byte."""
    widths = np.ones(len(counts), np.int64)
    is_multibyte = counts >= _CONTINUATION_BIT
    widths[is_multibyte] += np.searchsorted(
        _VARINT_WIDTH_LIMITS, counts[is_multibyte], side="right"
    )
    starts = np.append(0, np.cumsum(widths))
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(counts):
        has_more = counts >= _CONTINUATION_BIT
        data[positions] = counts.astype(np.uint8) | has_more * np.uint8(
            _CONTINUATION_BIT
        )
        positions = positions[has_more] + 1
        counts = counts[has_more] >> 7
    return _to_binary_array(starts[offsets], data)


def unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`pack_counts` into a flat array of counts."""
    data = np.frombuffer(_concat_bytes(packed), np.uint8)
    is_continuation = np.roll(data >= _CONTINUATION_BIT, 1)
    positions = np.flatnonzero(data < _CONTINUATION_BIT)
    counts = data[positions].astype(np.int64)
    pending = np.flatnonzero(is_continuation[positions])
    while len(pending):
        positions[pending] -= 1
        counts[pending] = (
            counts[pending] << 7 | data[positions[pending]] - _CONTINUATION_BIT
        )
        pending = pending[is_continuation[positions[pending]]]
    return counts


def pack_lines(offsets: np.ndarray, lines: pa.BinaryArray) -> pa.Array:
    """Pack non-empty lists of byte strings as newline-delimited values. The strings must not contain newlines."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), lines), _LINE_BREAK
    )


def unpack_lines(packed: pa.ChunkedArray) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Decode the output of :func:`pack_lines` into offsets and lines."""
    lists = pc.split_pattern(packed, _LINE_BREAK)
    return _offsets(pc.list_value_length(lists)), pc.list_flatten(lists)


def _to_binary_array(byte_offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.array(byte_offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _concat_bytes(packed: pa.ChunkedArray) -> pa.Buffer:
    single_list = pa.ListArray.from_arrays(
        [0, len(packed)], packed.cast(pa.binary()).combine_chunks()
    )
    return pc.binary_join(single_list, b"")[0].as_buffer()


def _offsets(lengths: pa.ChunkedArray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths.to_numpy()))
