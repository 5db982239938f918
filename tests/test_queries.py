"""Check that each built-in job with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import sys
from datetime import timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    HUB,
    LARGEST_ID,
    SECOND_HUB,
    SMALLEST_ID,
    START_TIME,
    make_arrow_table,
    make_random_changes,
    make_mixed_edges,
)
from trigraph.cli import get_builtin_jobs
from trigraph.sources.tables import SCHEMAS

DEFINED_IN_SQL = {
    name: (job, sql)
    for name, job in get_builtin_jobs().items()
    if (sql := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}

# Synthetic test data: edge-case dataset names and deliberately malformed lines.
EDGE_CASE_DATASETS = {
    "": ["1,2", "2,3", "3,1"],
    "007": ["+01 ,\t2\r", "2,8193", "8193,1"],
    "7": ["4,4"],
    "_Friends/2 %2B+caf\xe9=x": [
        f"{LARGEST_ID},{SMALLEST_ID}",
        f"0,{LARGEST_ID}",
        f"-0,{SMALLEST_ID}",
    ],
    "marked": ["\N{ZERO WIDTH NO-BREAK SPACE}1,2", "2,3"],
    "only_bad": [
        "",
        " \r",
        "#1,2",
        "1,2,3",
        "1_0,2",
        "1,2\N{NEXT LINE}",
        f"{LARGEST_ID + 1},1",
    ],
}
EDGE_CASE_ROWS = {
    "raw_edges": make_mixed_edges(),
    "edge_lines": [
        (dataset, "_a b.txt", line_number, line)
        for dataset, lines in EDGE_CASE_DATASETS.items()
        for line_number, line in enumerate(lines, 1)
    ],
    "edge_changes": [
        *(
            (-10 - change_id, *rest)
            for change_id, *rest in make_random_changes(150, days=4)
        ),
        (-5, 1, 2, "add", START_TIME, START_TIME + timedelta(hours=24, microseconds=1)),
    ],
    "candidate_pairs": [
        (-1, HUB, SECOND_HUB, 1),
        (-2, SECOND_HUB, HUB, None),
        (-3, 5, 5, 0),
        (-4, None, HUB, 0),
        (-5, 9001, 9002, 7),
        (-6, LARGEST_ID, SMALLEST_ID, 1),
    ],
    "vertex_labels": [
        (HUB, 0),
        (HUB, 1),
        (HUB, None),
        (SECOND_HUB, 0),
        (SECOND_HUB, 0),
        (31, None),
        (32, 2),
    ],
    "colorings": [
        (-1, 8191, 8190, 8190, 8191),
        (-2, 3, 2**31 - 2, 2**31 - 2, 2**31 - 1),
        (-3, -4, 1, 0, 2),
    ],
    "job_requests": [
        (-1, "1", "1", "0", ""),
        (-2, "2", "2", "0", "007"),
        (-3, "4", "1", "1", "7"),
        (-4, "4\n", "1", "1", "7"),
        (-5, "\N{FULLWIDTH DIGIT FOUR}", "1", "1", "7"),
        (-6, "4", "1", "1", "only_bad"),
    ],
    "lineitem": [
        (-1, 1, 1),
        (-1, 1, 1),
        (-1, -2, 1),
        (-1, -3, 2),
        (-1, -3, 1),
        (-1, None, 3),
        (-1, -4, None),
    ],
    "basket_items": [],
}
DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "HUGEINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


@pytest.fixture(scope="module")
def data_dir(spark, sample_dir, tmp_path_factory):
    """Return a directory containing the sample tables with the edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        edge_cases = make_arrow_table(rows, SCHEMAS[name])
        sample = pq.read_table(
            f"{sample_dir}/{name}.parquet", columns=edge_cases.column_names
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


def sort_by_non_float_values(rows):
    """Sort rows by their non-float values, since floats may differ slightly between engines."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


@pytest.mark.parametrize("name", DEFINED_IN_SQL)
def test_job_matches_reference_sql(spark, data_dir, database, name):
    job, sql = DEFINED_IN_SQL[name]
    result_df = job(spark, data_dir)
    reference = database.sql(sql)
    expected = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sort_by_non_float_values(reference.fetchall())
    ]
    assert expected
    assert result_df.dtypes == list(
        zip(
            reference.columns,
            (DUCKDB_TO_SPARK_TYPES[str(dtype)] for dtype in reference.types),
        )
    )
    assert sort_by_non_float_values(result_df.collect()) == expected
