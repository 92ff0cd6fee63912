"""NumPy array helpers: compact serialization for shuffles, and detection of equal-value runs."""

import pickle

import numpy as np
import pyarrow as pa


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays with lossless compression.

    Bytes of the same significance are often similar, so they are grouped into byte planes first.
    """

    def compress(array: np.ndarray) -> bytes:
        planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T
        return pa.compress(planes.tobytes(), "zstd", asbytes=True)

    return pickle.dumps(
        [(array.dtype.str, array.shape, compress(array)) for array in arrays]
    )


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays serialized by ``pack``."""

    def decompress(dtype: str, shape: tuple[int, ...], compressed: bytes) -> np.ndarray:
        array = np.empty(shape, dtype)
        planes = np.frombuffer(
            pa.decompress(compressed, array.nbytes, "zstd"), np.uint8
        )
        for byte_index, plane in enumerate(planes.reshape(array.itemsize, array.size)):
            array.ravel().view(np.uint8)[byte_index :: array.itemsize] = plane
        return array

    return [decompress(*fields) for fields in pickle.loads(packed)]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
