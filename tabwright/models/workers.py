"""Helpers that reduce Python worker overhead across the thousands of short tasks in a fit."""

import gc
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark import cloudpickle

# Serialize these helpers with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_GC_OBJECTS = 20_000
_REUSED_BYTES = 30 * 2**20
_SLICE_BYTES = 60_000


def tune_worker_memory() -> None:
    """Reduce the garbage collection and allocation overhead that dominates short tasks.

    Garbage collection runs after every task, so imported modules are frozen to exclude them;
    reference counting still frees frozen objects. The C allocator maps fresh pages for every large
    array until a larger one has been freed, so a large buffer is allocated and discarded.
    """
    if len(gc.get_objects()) > _MAX_GC_OBJECTS:
        gc.collect()
        gc.freeze()
        np.empty(_REUSED_BYTES, np.uint8)


def pickled_once(work: Callable) -> Callable:
    """Wrap ``work`` with worker memory tuning and pickle it once for cheap reuse across jobs."""

    def wrapper(*args):
        tune_worker_memory()
        return work(*args)

    payload = cloudpickle.dumps(wrapper)
    return lambda *args: pickle.loads(payload)(*args)


def sliced(blocks: Iterable[dict[str, np.ndarray]]) -> Iterator[dict | bytes]:
    """Serialize blocks into small records, which Spark sends to Python faster than large ones."""
    for block in blocks:
        yield {name: (array.shape, array.dtype) for name, array in block.items()}
        for array in block.values():
            data = np.ascontiguousarray(array).ravel().view(np.uint8)
            for start in range(0, len(data), _SLICE_BYTES):
                yield data[start : start + _SLICE_BYTES].tobytes()


def reassemble_blocks(
    records: Iterable[dict | bytes],
) -> Iterator[dict[str, np.ndarray]]:
    """Rebuild the blocks of a partition serialized by :func:`sliced`."""
    records = iter(records)
    for header in records:
        block = {name: np.empty(*array_spec) for name, array_spec in header.items()}
        for array in block.values():
            data = array.ravel().view(np.uint8).data
            for start in range(0, len(data), _SLICE_BYTES):
                data[start : start + _SLICE_BYTES] = next(records)
        yield block
