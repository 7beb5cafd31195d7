"""Helpers for token id columns, stored as int arrays or packed as little-endian unsigned integers."""

import numpy as np
import pyarrow as pa

from reviewlake.llm import ragged


def token_id_dtype(token_bytes: int) -> np.dtype:
    if token_bytes not in (2, 4):
        raise ValueError("packed token ids have 2 or 4 bytes")
    return np.dtype(f"<u{token_bytes}")


def pack(ids: np.ndarray, offsets: np.ndarray, token_bytes: int) -> pa.BinaryArray:
    packed = ids.astype(token_id_dtype(token_bytes), copy=False)
    if not np.array_equal(packed, ids):
        raise OverflowError(f"a token id does not fit {token_bytes} unsigned bytes")
    return ragged.to_binary_array(packed, offsets)


def unpack(column: pa.Array, token_bytes: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and row offsets of an array or packed column.

    Null rows are treated as empty, and null ids are skipped.
    """
    if pa.types.is_list(column.type):
        ids = column.flatten()
        offsets = ragged.sizes_to_offsets(
            column.value_lengths().fill_null(0).to_numpy()
        )
        if ids.null_count:
            offsets = ragged.sizes_to_offsets(
                ids.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return ids.drop_null().to_numpy(), offsets
    data, offsets = ragged.to_bytes(column.fill_null(b""))
    return data.view(token_id_dtype(token_bytes)), offsets // token_bytes
