"""Helpers for building test data and inspecting results, query plans and shuffle metrics."""

from __future__ import annotations

import random
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from uuid import uuid4

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trigraph.graph import Graph
from trigraph.sources.tables import SCHEMAS

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
HUB, SECOND_HUB = 500, -7
START_TIME = datetime(2025, 3, 1)


class Stop(Exception):
    """Raised to simulate a job being interrupted mid-run."""


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_table_df(spark, table_name, rows):
    return make_df(spark, rows, SCHEMAS[table_name])


def make_graph(spark, edges):
    return Graph.from_edges(make_table_df(spark, "raw_edges", edges))


def rows_of(result):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, result.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_executed_plan(result):
    """Execute a DataFrame and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(result):
    """Execute a DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    result.collect()
    return sum_shuffle_bytes(result._jdf.queryExecution().executedPlan())


def measure_shuffle_rows(spark, action):
    """Run ``action`` and return its result and the total number of rows shuffled by its jobs."""
    result, attempts = _run_and_collect_stages(spark, action)
    return result, sum(attempt.shuffleWriteRecords() for attempt in attempts)


def measure_shuffle_and_output_bytes(spark, action):
    """Run ``action`` and return its result and the total shuffle and output bytes written by its jobs."""
    result, attempts = _run_and_collect_stages(spark, action)
    return result, sum(
        attempt.shuffleWriteBytes() + attempt.outputBytes() for attempt in attempts
    )


def _run_and_collect_stages(spark, action):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return result, attempts


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_files(root, contents):
    for name, text in contents.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root)


@contextmanager
def unreadable(files):
    """Temporarily corrupt ``files`` so that any job that reads one fails."""
    original_contents = {path: path.read_bytes() for path in files}
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            if path.exists():
                path.write_bytes(content)


def clique(vertices):
    return list(combinations(vertices, 2))


def make_mixed_edges():
    """Build an edge list that covers a mix of graph structures and edge cases.

    It includes two connected hubs, random communities, cliques, a path, a triangle strip, extreme ids,
    duplicate edges, self-loops and nulls.
    """
    rng = random.Random(4)
    edges = [(HUB, vertex) for vertex in range(1, 160)] + [
        (vertex, SECOND_HUB) for vertex in range(30, 170)
    ]
    edges += [(HUB, SECOND_HUB)] * 90
    for start in (1, 21, 41):
        edges += [
            edge for edge in clique(range(start, start + 22)) if rng.random() < 0.3
        ]
    edges += clique(range(200, 208)) + clique([207, 210, 211, 212]) + [(212, 3)]
    edges += list(pairwise(range(300, 308))) + [(300, 200)]
    edges += [(vertex, vertex + step) for vertex in range(400, 406) for step in (1, 2)]
    edges += clique([LARGEST_ID, LARGEST_ID - 2, SMALLEST_ID, 0]) + [(600, 601)]
    edges += [(dst, src) for src, dst in edges[::7]]
    return edges + [(5, 5), (900, 900), (None, 901), (902, None), (None, None)]


def make_random_changes(count, days):
    """Build a change log for the ``make_mixed_edges`` graph with late, tied, duplicate and invalid rows."""
    rng = random.Random(9)
    vertices = [*range(28, 40), HUB, HUB, SECOND_HUB, LARGEST_ID, SMALLEST_ID]
    changes = []
    for change_id in rng.sample(range(10 * count), count):
        arrived_at = START_TIME + timedelta(hours=6 * rng.randrange(4 * days))
        changed_at = arrived_at - timedelta(hours=rng.choice([0, 0, 0, -6, 24, 30, 72]))
        op = rng.choice(["add"] * 12 + ["remove"] * 6 + ["ADD", None])
        changes.append(
            (
                change_id,
                rng.choice(vertices),
                rng.choice(vertices),
                op,
                changed_at,
                arrived_at,
            )
        )
    special_cases = [
        (-1, None, 3, "add", START_TIME, START_TIME),
        (-2, 1, 3, "add", None, START_TIME),
        (-3, 601, 600, "remove", START_TIME, START_TIME),
    ]
    return changes + changes[::9] + special_cases
