"""Compact binary encoding of small-integer tables, for shuffles where Spark's row overhead would exceed the payload."""

import numpy as np
import zstandard


def pack_block(table: np.ndarray) -> bytes:
    """Serialize a non-negative integer array of shape ``(fields, records)`` that is sorted by its first two fields.

    Those two fields are delta-encoded. All values are then encoded as varints with seven data bits per byte. Each byte
    position of each field is entropy-coded separately, since their distributions differ.
    """
    first_key, second_key, *other_fields = table
    deltas = np.diff(first_key, prepend=0)
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [np.array(table.shape, "<u4").tobytes()]
    for values in (
        deltas,
        np.where(deltas, second_key, np.diff(second_key, prepend=0)),
        *other_fields,
    ):
        while len(values):
            has_more_bytes = values > 127
            chunks.append(
                compressor.compress(
                    values.astype(np.uint8) | has_more_bytes.view(np.uint8) << 7
                )
            )
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            values = values.compress(has_more_bytes) >> 7
    return b"".join([*chunks, compressor.flush()])


def unpack_block(block: bytes) -> np.ndarray:
    """Deserialize a block produced by ``pack_block`` into the original array."""
    table = np.zeros(np.frombuffer(block, "<u4", 2), np.int64)
    payload = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(block[8:]), np.uint8
    )
    for values in table:
        chunk = payload[: len(values)]
        payload = payload[len(values) :]
        values[:], pending_indices, shift = chunk & 127, np.flatnonzero(chunk > 127), 7
        while len(pending_indices):
            chunk = payload[: len(pending_indices)]
            payload = payload[len(pending_indices) :]
            values[pending_indices] |= (chunk & 127).astype(np.int64) << shift
            pending_indices = pending_indices.compress(chunk > 127)
            shift = shift + 7

    record_indices = np.arange(table.shape[1])
    prefix_sums = np.cumsum(table[1])
    table[1] = (
        prefix_sums
        - (prefix_sums - table[1])[
            np.maximum.accumulate(np.where(table[0], record_indices, 0))
        ]
    )
    table[0] = np.cumsum(table[0])
    return table
