"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import make_arrow_table, make_df
from trigraph.llm.tables import SCHEMAS

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "shard slot position score rank key block origin offset size one record template rejected_id "
    "term count part value words votes kept n_words mask good"
).split()


def prose(seed, num_words):
    """Generate deterministic text made of random pronounceable words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(num_words)
    )


def words_of(text):
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(spark, texts):
    """Build a ``doc_id, text`` DataFrame from tuples or plain texts, which get their index as ``doc_id``."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS), "'mine' AS `a.b`"
    )


def read_sample_rows(sample_dir, table_name):
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def copy_sample_with_extra_rows(sample_dir, output_dir, extra_rows):
    """Copy sample tables to ``output_dir`` with ``extra_rows`` appended, and return a DuckDB connection to them."""
    conn = duckdb.connect()
    for table_name, rows in extra_rows.items():
        extra_table = make_arrow_table(rows, SCHEMAS[table_name])
        sample_table = pq.read_table(
            f"{sample_dir}/{table_name}.parquet", columns=extra_table.column_names
        ).cast(extra_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, extra_table]),
            f"{output_dir}/{table_name}.parquet",
        )
        conn.read_parquet(f"{output_dir}/{table_name}.parquet").create_view(table_name)
    return conn
