"""Tests for exchanging embeddings between shards and blocks as packed matrices."""

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import compress_arrays, decompress_matrix


def test_compression_round_trip_is_lossless():
    random_floats = (
        np.random.default_rng(0)
        .integers(2**32, size=(3000, 3), dtype=np.uint32)
        .view(np.float32)
    )
    arrays = [
        random_floats,
        random_floats[::2],
        random_floats[:0],
        np.float32([[-0.0, np.inf, np.nan]]),
    ]
    decompressed = [
        decompress_matrix(payload, 3) for payload in compress_arrays(arrays)
    ]
    assert [(arr.shape, arr.tobytes()) for arr in decompressed] == [
        (arr.shape, arr.tobytes()) for arr in arrays
    ]
