"""Serialize named numeric arrays into one compressed value, which is far cheaper to shuffle than rows."""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Arrays = dict[str, np.ndarray]


def pack_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize the arrays, which may differ in length, into a single binary column value."""
    list_arrays = {
        name: pa.LargeListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    batch = pa.record_batch(list_arrays)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_arrays(packed: pa.Scalar) -> Arrays:
    """Deserialize a value produced by `pack_arrays`."""
    reader = pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    batch = reader.read_next_batch()
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def portions(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of consecutive items whose sizes sum to about `target_size`. Items are never split."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )
