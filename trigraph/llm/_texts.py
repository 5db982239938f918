"""Helpers for running NumPy code over a text column in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from trigraph.llm._arrays import lengths_to_offsets, run_start_mask

# Sanitizes the ``text`` column for code that decodes it: invalid UTF-8 bytes become replacement characters.
VALID_UTF8_TEXT_EXPR = "make_valid_utf8(text) AS text"
# Intermediate arrays take tens of bytes per byte of text. A text longer than this is never split across chunks.
CHUNK_BYTES = 1 << 20
# Added to the size of each row, which bounds the number of empty texts in a chunk.
_ROW_OVERHEAD_BYTES = 128
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit the Arrow batches that the session sends to Python to about ``size`` bytes."""
    previous_value = spark.conf.get(_MAX_BATCH_BYTES_KEY)
    spark.conf.set(_MAX_BATCH_BYTES_KEY, str(size))
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, previous_value)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``size`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in _chunk_slices(batch["text"], size):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a chunk of texts to one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _chunk_slices(texts, size)]
        )

    return arrow_udf(apply_in_chunks, return_type)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, as defined by :class:`TokenizedTexts`. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into words on ASCII whitespace and dictionary-encoded. A null text has no words.

    Attributes:
        vocabulary: The distinct words.
        ids: The vocabulary index of every word, in reading order.
        lengths: The number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = True) -> TokenizedTexts:
        """Tokenize texts, lowercasing ASCII letters first if ``fold_case`` is set."""
        token_lists = pc.ascii_split_whitespace(
            (pc.ascii_lower(texts) if fold_case else texts).fill_null("")
        )
        tokens = token_lists.flatten()
        is_word = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        row_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.bincount(row_indices, minlength=len(texts)),
        )


def _chunk_slices(texts: pa.Array, size: int) -> list[slice]:
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )[:-1]
    chunk_starts = np.flatnonzero(run_start_mask(byte_offsets // size)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)])]
