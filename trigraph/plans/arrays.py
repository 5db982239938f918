"""Sorting, grouping and hashing of 64-bit integer columns inside one task."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = Sequence[np.ndarray]

_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def xxhash64(*columns: np.ndarray, seed: int = 42) -> np.ndarray:
    """The same hashes as the SQL function gives for ``bigint`` columns."""
    first, second, third, fourth, fifth = _PRIMES
    code = np.full(len(columns[0]), seed, np.int64).view(np.uint64)
    for column in columns:
        lane = column.astype(np.uint64) * second
        code = (code + fifth + 8) ^ ((lane << 31 | lane >> 33) * first)
        code = (code << 27 | code >> 37) * first + fourth
        code = (code ^ code >> 33) * second
        code = (code ^ code >> 29) * third
        code ^= code >> 32
    return code.view(np.int64)


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """The stable order of the rows. Sorting digits with the row number attached is much quicker than ``lexsort``."""
    order = np.arange(len(columns[0]))
    places = order.view(np.uint64)
    width = len(order).bit_length()
    for digit in _radix_digits(columns, 64 - width) if width else ():
        order = order[
            np.sort(digit[order] << width | places).view(np.int64) & ((1 << width) - 1)
        ]
    return order


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        first[1:] |= column[1:] != column[:-1]
    return first


def factorize(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct key, in the order of the keys, and the number of every row's key."""
    order = argsort_rows(*keys)
    first = run_start_mask(*(key[order] for key in keys))
    number = np.empty_like(order)
    number[order] = np.cumsum(first) - 1
    return order[first], number


def sum_by_index(number: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the ``values`` of each ``number`` below ``size``."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, number, values.astype(np.int64, copy=False))
    return sums


def sum_by(keys: Columns, *values: np.ndarray) -> list[np.ndarray]:
    """The columns of the distinct ``keys`` in order, and then their sums of each of ``values``."""
    first, number = factorize(*keys)
    return [key[first] for key in keys] + [
        sum_by_index(number, column, len(first)) for column in values
    ]


def argmin_by(key: np.ndarray, *ranks: np.ndarray) -> np.ndarray:
    """For each distinct ``key`` in order, the row with the lowest ``ranks``."""
    rows = argsort_rows(key)
    for rank in ranks:
        first = run_start_mask(key[rows])
        values = rank[rows]
        rows = rows[
            values
            == np.minimum.reduceat(values, np.flatnonzero(first))[np.cumsum(first) - 1]
        ]
    return rows[run_start_mask(key[rows])]


def find_rows(wanted: Columns, keys: Columns) -> np.ndarray:
    """For each ``wanted`` row the first equal row of ``keys``, or their number if there is none."""
    first, number = factorize(*map(np.concatenate, zip(keys, wanted)))
    return np.minimum(first[number[len(keys[0]) :]], len(keys[0]))


def replace_values(values: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The ``values``, with ``new`` in place of those that are among ``old``."""
    return values ^ np.append(old ^ new, 0)[find_rows([values], [old])]


def _radix_digits(columns: Columns, width: int) -> Iterator[np.ndarray]:
    """Read each row as one long number, and cut that into digits of ``width`` bits, lowest first."""
    digit, used = np.uint64(0), 0
    for column in reversed(columns):
        lowest = int(column.min())
        bits = (int(column.max()) - lowest).bit_length()
        rest = (
            (column.astype(np.int64, copy=False) - lowest).view(np.uint64)
            if bits
            else None
        )
        while bits:
            taken = min(bits, width - used)
            digit = digit | (rest & ((1 << taken) - 1)) << used
            rest = rest >> taken
            bits = bits - taken
            used = used + taken
            if used == width:
                yield digit
                digit, used = np.uint64(0), 0
    if used:
        yield digit
