"""Serialize arrays as compressed binary values to avoid per-element overhead in Spark."""

import numpy as np
import pyarrow as pa

# Parquet options for tables with multi-megabyte rows. By default, the writer buffers 100 rows.
LARGE_CELL_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}

# Header layout: uncompressed size in bytes, dtype code, and two dimensions.
_HEADER_FIELDS = 4


def pack(values: np.ndarray) -> bytes:
    """Serialize and compress a numeric array (up to 2-D) or newline-free byte strings."""
    if values.dtype == object:
        payload = b"\n".join([*values.tolist(), b""])
    else:
        # Byte shuffle: group bytes by position so the similar high-order bytes compress well.
        payload = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    header = [len(payload), ord(values.dtype.char), *values.shape, -1][:_HEADER_FIELDS]
    return np.array(header, np.int64).tobytes() + pa.compress(
        payload, "zstd", asbytes=True
    )


def pack_narrow(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype that fits, then `pack` them."""
    return pack(values.astype(np.min_scalar_type(values.max(initial=0))))


def unpack(cell: pa.BinaryScalar) -> np.ndarray:
    """Deserialize an array written by `pack`."""
    header = np.frombuffer(cell.as_buffer(), np.int64, _HEADER_FIELDS)
    size, dtype_code, *shape = header.tolist()
    dtype = np.dtype(chr(dtype_code))
    payload = pa.decompress(cell.as_buffer()[header.nbytes :], size, "zstd")
    if dtype == object:
        return np.array(payload.to_pybytes().split(b"\n")[:-1], object)
    unshuffled = np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1).T.ravel()
    return unshuffled.view(dtype).reshape([dim for dim in shape if dim >= 0])


def unpack_all(cells: pa.ChunkedArray) -> np.ndarray:
    """Unpack and concatenate a column of 1-D arrays."""
    return np.concatenate([unpack(cell) for cell in cells] or [np.zeros(0, np.int64)])
