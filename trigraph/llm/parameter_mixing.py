"""Parameter mixing: average per-task updates to a weight table, row by row (McDonald, Hall and Mann, 2010).

A task emits only the rows that it changed, each with the *mass* of the gradients behind the update.
Updates are partitioned by row range into parts and averaged in Spark, weighted by mass, so the driver
receives each row once regardless of the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from trigraph.llm._arrays import run_start_mask

UPDATES_SCHEMA = "part bigint, tasks bigint, changes binary"
_PART_ROWS = 2048
# A task may emit its updates in blocks of this many rows, because no part crosses a block boundary.
BLOCK_ROWS = 16 * _PART_ROWS


def pack_updates(
    rows: np.ndarray, masses: np.ndarray, steps: np.ndarray, num_tasks: int = 1
) -> pa.RecordBatch:
    """Serialize the ``steps`` for ``rows``, which must be ascending, into a batch with :data:`UPDATES_SCHEMA`."""
    changes = np.empty(len(rows), _update_dtype(steps.shape[1]))
    changes["row"], changes["mass"], changes["step"] = rows, masses, steps
    starts = np.flatnonzero(run_start_mask(rows // _PART_ROWS))
    packed = pa.array(
        [part.tobytes() for part in np.split(changes, starts)[1:]], pa.binary()
    )
    columns = {
        "part": rows[starts] // _PART_ROWS,
        "tasks": np.full(len(starts), num_tasks),
        "changes": packed,
    }
    return pa.record_batch(columns)


def average_updates(
    updates: DataFrame, dimensions: int, groups: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the updated row indices, their mean mass per task and their mass-weighted mean step.

    With several ``groups``, each group of tasks is pre-aggregated, so that no reducer reads from every task.
    """
    average_partition = partial(_average_parts, dimensions=dimensions)
    for partition_keys in [["part", spark_partition_id() % groups]] * (groups > 1) + [
        ["part"]
    ]:
        updates = (
            updates.repartition(*partition_keys)
            .sortWithinPartitions("part")
            .mapInArrow(average_partition, UPDATES_SCHEMA)
        )
    parts = updates.collect()
    dtype = _update_dtype(dimensions)
    changes = np.frombuffer(b"".join(part.changes for part in parts), dtype)
    task_counts = np.repeat(
        [part.tasks for part in parts],
        [len(part.changes) // dtype.itemsize for part in parts],
    )
    return changes["row"], changes["mass"] / task_counts, changes["step"]


def _update_dtype(dimensions: int) -> np.dtype:
    return np.dtype([("row", "<i4"), ("mass", "<f4"), ("step", "<f2", dimensions)])


def _average_parts(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for part, updates in groupby(
        (update for batch in batches for update in batch.to_pylist()),
        itemgetter("part"),
    ):
        masses = np.zeros(_PART_ROWS)
        weighted_steps = np.zeros((_PART_ROWS, dimensions))
        num_tasks = 0
        for update in updates:
            changes = np.frombuffer(update["changes"], _update_dtype(dimensions))
            masses[changes["row"] % _PART_ROWS] += changes["mass"]
            weighted_steps[changes["row"] % _PART_ROWS] += (
                changes["mass"][:, None] * changes["step"]
            )
            num_tasks += update["tasks"]
        rows = np.flatnonzero(masses)
        yield pack_updates(
            part * _PART_ROWS + rows,
            masses[rows],
            weighted_steps[rows] / masses[rows, None],
            num_tasks,
        )
