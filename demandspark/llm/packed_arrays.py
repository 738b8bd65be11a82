"""Integer arrays as compressed bytes, for columns that hold a whole array in a row."""

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    # Bytes of equal weight side by side pack better.
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, dtype=np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()
