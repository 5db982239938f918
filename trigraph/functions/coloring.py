"""Vertex colorings: hash functions that map a vertex ID to one of ``num_colors`` colors.

A coloring is a small immutable value. The color is a pure function of the ID, so edges can be colored
without a join and task retries are deterministic.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import reduce
from hashlib import sha256
from itertools import pairwise
from operator import and_
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from trigraph.functions.literals import struct_array

# The prime modulus of the standard coloring ((a*x + b) mod p) mod C.
DEFAULT_MODULUS = 8191
# Below this modulus, a*(x mod p) + b fits in a signed 64-bit integer.
MODULUS_LIMIT = 2**31
# Run numbers are 32-bit integers.
RUN_LIMIT = 2**31
# Hex digits of the digest used per coefficient: the most that fit in a signed 64-bit integer.
_COEFFICIENT_DIGITS = 15


@dataclass(frozen=True)
class Coloring:
    """Base class for a coloring family, defined by a SQL formula over the vertex ``x`` and the subclass's fields."""

    FORMULA: ClassVar[str]
    FIELDS: ClassVar[str]

    num_colors: int

    @property
    def choices(self) -> dict[str, range]:
        """The range that each coefficient is sampled from."""
        raise NotImplementedError

    def color(self, vertex_col: str, num_colors: str | None = None) -> Column:
        """Return the zero-based color of ``vertex_col``. ``num_colors`` names a column overriding the color count."""
        return expr(self._formula(vertex_col, num_colors))

    def same_color(self, left_col: str, right_col: str) -> Column:
        """Return whether the vertex IDs in two columns have the same color."""
        return expr(f"{self._formula(left_col)} = {self._formula(right_col)}")

    @classmethod
    def color_in_row(cls, vertex_col: str) -> Column:
        """Return the color of ``vertex_col``, reading the coloring's parameters from columns of the same row."""
        return expr(
            cls.FORMULA.format(
                x=vertex_col, **{field.name: field.name for field in fields(cls)}
            )
        )

    @classmethod
    def same_color_in_row(cls, *vertex_cols: str) -> Column:
        """Return whether all the given vertices have the same :meth:`color_in_row`."""
        return reduce(
            and_,
            (
                left == right
                for left, right in pairwise(map(cls.color_in_row, vertex_cols))
            ),
        )

    def _formula(self, vertex_col: str, num_colors: str | None = None) -> str:
        literals = {name: f"{value}L" for name, value in asdict(self).items()}
        return self.FORMULA.format(
            x=vertex_col,
            **literals | ({"num_colors": num_colors} if num_colors else {}),
        )


@dataclass(frozen=True)
class LinearColoring(Coloring):
    """Maps ``x`` to the color ``((a*x + b) mod p) mod num_colors``, without overflow for any 64-bit ID.

    The colors are only pairwise independent: triangles whose IDs are congruent or evenly spaced
    modulo ``p`` are monochromatic too often, which inflates estimates. :class:`MixedColoring`
    has no such bias.
    """

    # Both branches are equivalent. The default modulus is inlined because dividing by a
    # constant is several times faster than dividing by a column.
    FORMULA = (
        "int(if({p} = 8191, ({a} * pmod({x}, 8191) + {b}) % 8191, ({a} * pmod({x}, {p}) + {b}) % {p}))"
        " % int({num_colors})"
    )
    FIELDS = "num_colors int, a bigint, b bigint, p bigint"

    a: int
    b: int
    p: int = DEFAULT_MODULUS

    def __post_init__(self) -> None:
        if not 1 <= self.num_colors <= self.p < MODULUS_LIMIT:
            raise ValueError(f"need 1 <= num_colors <= p < 2**31, got {self}")
        if not (1 <= self.a < self.p and 0 <= self.b < self.p):
            raise ValueError(f"need 1 <= a < p and 0 <= b < p, got {self}")

    @property
    def choices(self) -> dict[str, range]:
        return {"a": range(1, self.p), "b": range(self.p)}


@dataclass(frozen=True)
class MixedColoring(Coloring):
    """Assigns colors with a seeded 64-bit mixing hash, which approximates independent sampling per vertex."""

    FORMULA = "int(pmod(xxhash64({seed}, bigint({x})), {num_colors}))"
    FIELDS = "num_colors int, seed bigint"

    seed: int

    def __post_init__(self) -> None:
        if self.num_colors < 1:
            raise ValueError(f"need at least one color, got {self}")

    @property
    def choices(self) -> dict[str, range]:
        return {"seed": range(16**_COEFFICIENT_DIGITS)}


# Every triangle is monochromatic under this coloring, so its estimate is the exact count.
ONE_COLOR = LinearColoring(num_colors=1, a=1, b=0)


@dataclass(frozen=True)
class RandomColorings(Sequence[Coloring]):
    """A lazy sequence of ``size`` colorings based on ``template``, with independent, uniformly sampled coefficients.

    Each coefficient is derived from the SHA-256 digest of ``<seed>/<name>/<run>``. As a result, the
    sequence isn't held in memory, any run can be reproduced on its own, a shorter sequence is a prefix
    of a longer one, and executors generate the same values as the driver.
    """

    template: Coloring
    size: int
    seed: int

    def __post_init__(self) -> None:
        if not 0 <= self.size < RUN_LIMIT:
            raise ValueError(f"need 0 <= repetitions < 2**31, got {self.size}")

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, index: int | slice) -> Coloring | list[Coloring]:
        runs = range(1, self.size + 1)[index]
        return [*map(self._draw, runs)] if isinstance(runs, range) else self._draw(runs)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``run`` with its coloring's fields, generated on the executors."""
        columns = {name: lit(value) for name, value in asdict(self.template).items()}
        for name, values in self.template.choices.items():
            hex_digits = f"left(sha2(concat('{self.seed:d}/{name}/', run), 256), {_COEFFICIENT_DIGITS})"
            columns[name] = expr(
                f"{values.start} + bigint(conv({hex_digits}, 16, 10)) % {len(values)}L"
            )
        return spark.range(1, self.size + 1).toDF("run").withColumns(columns)

    def _draw(self, run: int) -> Coloring:
        coefficients = {}
        for name, values in self.template.choices.items():
            hex_digits = sha256(f"{self.seed:d}/{name}/{run}".encode()).hexdigest()[
                :_COEFFICIENT_DIGITS
            ]
            coefficients[name] = values[int(hex_digits, 16) % len(values)]
        return replace(self.template, **coefficients)


@dataclass(frozen=True)
class Runs:
    """A sequence of colorings from the same family, numbered from 1 and evaluated in a single query plan."""

    colorings: Sequence[Coloring]

    def __post_init__(self) -> None:
        explicit_colorings = (
            () if isinstance(self.colorings, RandomColorings) else self.colorings
        )
        if any(type(coloring) is not self.family for coloring in explicit_colorings):
            raise ValueError("the colorings of a series must be of one family")

    def __len__(self) -> int:
        return len(self.colorings)

    @property
    def family(self) -> type[Coloring]:
        """The class of the colorings."""
        if isinstance(self.colorings, RandomColorings):
            return type(self.colorings.template)
        return type(self.colorings[0]) if self.colorings else LinearColoring

    @property
    def parameters(self) -> Column:
        """An array with one struct per run, holding ``run`` and its coloring's fields. Expand it with ``inline``."""
        records = [
            {"run": run, **asdict(coloring)}
            for run, coloring in enumerate(self.colorings, 1)
        ]
        return struct_array(records, f"run int, {self.family.FIELDS}")

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return :attr:`parameters` as a DataFrame. :class:`RandomColorings` rows never pass through the driver."""
        column_types = dict(
            field.split() for field in f"run int, {self.family.FIELDS}".split(",")
        )
        if isinstance(self.colorings, RandomColorings):
            df = self.colorings.rows(spark)
        else:
            records = [
                {"run": run, **vars(coloring)}
                for run, coloring in enumerate(self.colorings, 1)
            ]
            df = spark.createDataFrame(
                pa.Table.from_pylist(
                    records, pa.schema(dict.fromkeys(column_types, pa.int64()))
                )
            )
        return df.select(
            *(col(name).cast(data_type) for name, data_type in column_types.items())
        )

    def color(self, vertex_col: str) -> Column:
        """Return the color of ``vertex_col``, using the run :attr:`parameters` in the same row."""
        return self.family.color_in_row(vertex_col)

    def same_color(self, *vertex_cols: str) -> Column:
        """Return whether all the given vertices have the same color in the row's run."""
        return self.family.same_color_in_row(*vertex_cols)

    def same_color_in_any(self, runs_col: str, left: str, right: str) -> Column:
        """Return whether two vertices have the same color in any run of the array column ``runs_col``."""
        return expr(
            f"exists({runs_col}, run -> {self._formula(left, 'run.')} = {self._formula(right, 'run.')})"
        )

    def _formula(self, vertex_col: str, prefix: str) -> str:
        columns = {field.name: prefix + field.name for field in fields(self.family)}
        return self.family.FORMULA.format(x=vertex_col, **columns)


def draw_linear_runs(
    num_colors: int, repetitions: int, seed: int | None = None, p: int = DEFAULT_MODULUS
) -> Runs:
    """Sample independent linear colorings uniformly. The result is deterministic for a given seed."""
    return _generate_random_runs(
        LinearColoring(num_colors, a=1, b=0, p=p), repetitions, seed
    )


def draw_mixed_runs(num_colors: int, repetitions: int, seed: int | None = None) -> Runs:
    """Sample independent mixing-hash colorings. The result is deterministic for a given seed."""
    return _generate_random_runs(MixedColoring(num_colors, seed=0), repetitions, seed)


def _generate_random_runs(
    template: Coloring, repetitions: int, seed: int | None
) -> Runs:
    return Runs(
        RandomColorings(
            template,
            repetitions,
            random.SystemRandom().getrandbits(63) if seed is None else seed,
        )
    )
