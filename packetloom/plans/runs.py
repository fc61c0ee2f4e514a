"""Stream sorted groups of any size within a task, keeping one Arrow batch in memory at a time."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def consecutive_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[dict[str, Any], Batches]]:
    """Yield the key values and batches of each run of rows with equal ``keys``, like ``itertools.groupby``."""

    def iter_runs() -> Iterator[tuple[dict[str, Any], pa.RecordBatch]]:
        for batch in batches:
            ends = np.unique(
                np.concatenate([pc.run_end_encode(batch[key]).run_ends for key in keys])
            )
            starts = np.append(0, ends)[:-1]
            key_values = batch.select(keys).take(starts).to_pylist()
            yield from zip(
                key_values, map(batch.slice, starts.tolist(), (ends - starts).tolist())
            )

    for key_values, group in itertools.groupby(iter_runs(), lambda run: run[0]):
        yield key_values, (batch for _, batch in group)


def concat_binary(values: pa.Array, separator: bytes = b"") -> pa.Buffer:
    """Concatenate the values of a binary array into a single buffer."""
    list_array = pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), values)
    return pc.binary_join(list_array, pa.scalar(separator, values.type))[0].as_buffer()
