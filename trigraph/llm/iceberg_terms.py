"""Find terms with a high document frequency by prefix pruning (Beyer and Ramakrishnan, 1999).

A term's document frequency never exceeds that of any of its byte prefixes. Prefixes are therefore
counted level by level, doubling in length each time, and all terms with a prefix below the threshold
are pruned. A term is complete at the first level whose prefix length exceeds the term's length.

The texts are read once. Within each document, a prefix is counted only for the first term, in sorted
order, that starts with it. Summing these counts (``openings``) over terms and tasks gives the
prefix's document frequency, so no level has to rescan the documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, length

from trigraph.llm._arrays import (
    lengths_to_offsets,
    to_list_array,
    lengths_to_segment_ids,
    run_start_mask,
    get_string_buffers,
)
from trigraph.llm._texts import TokenizedTexts, iter_text_chunks
from trigraph.plans.aggregates import union_by_name
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable

FIRST_PREFIX_BYTES = 4
_CHUNK_BYTES = 8 << 20
# Translation table that lowercases ASCII letters, keeps non-ASCII bytes and maps all other bytes to spaces.
_TERM_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
_TALLIES = "lang string, term string, openings array<int>, uses array<struct<source: string, count: bigint>>"


def compute_partial_term_counts(documents: DataFrame) -> DataFrame:
    """Materialize partial term counts for ``text, lang, source``; a ``lang, term`` may have several rows.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. ``uses`` holds
    its occurrence ``count`` per ``source``. For each level up to the one at which the term is complete,
    ``openings`` holds the number of documents in which it is the first sorted term with its prefix.
    Nulls are treated as empty strings.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
            order = np.argsort(lang_ids, kind="stable")
            for rows in np.split(
                order, np.flatnonzero(run_start_mask(lang_ids[order]))
            )[1:]:
                yield from map(
                    _count_language_terms,
                    iter_text_chunks([batch.take(rows)], _CHUNK_BYTES),
                )

    columns = [
        f"make_valid_utf8(coalesce(string({name}), '')) AS {name}"
        for name in ("text", "lang", "source")
    ]
    return materialize(
        documents.selectExpr(*columns).mapInArrow(count_terms, _TALLIES)
    ).rows


def find_frequent_terms(partial_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return each ``lang, term`` whose document frequency, ``documents``, is at least ``min_documents``.

    ``partial_counts`` is the output of :func:`compute_partial_term_counts`.
    """
    if min_documents < 1:
        raise ValueError("expected min_documents >= 1")
    candidates = partial_counts.drop("uses")
    results = []
    for level in itertools.count():
        prefixed = candidates.withColumn(
            "prefix", col("term").cast("binary").substr(1, _prefix_bytes(level))
        )
        prefix_counts = prefixed.groupBy("lang", "prefix").agg(
            expr(f"sum(openings[{level}]) AS documents"), expr("count(1) AS tallies")
        )
        is_complete = length("prefix") < _prefix_bytes(level)
        frequent = prefix_counts.filter(col("documents") >= min_documents)
        lookup = LookupTable(
            frequent, ["lang", "prefix"], load="tallies", open=count_if(~is_complete)
        )
        results.append(
            lookup.rows.filter(is_complete).selectExpr(
                "lang", "string(prefix) AS term", "documents"
            )
        )
        if not (num_incomplete := lookup.stored.metrics["open"]):
            return union_by_name(*results)
        incomplete_prefixes = lookup.view(
            lambda df, is_complete=is_complete: df.filter(~is_complete), num_incomplete
        )
        candidates = incomplete_prefixes.join(
            prefixed.filter(~is_complete), how="left_semi"
        ).drop("prefix")
        if not incomplete_prefixes.fits_broadcast:
            candidates = materialize(candidates).rows


def _prefix_bytes(level: int) -> int:
    return min(FIRST_PREFIX_BYTES << level, 2**31 - 1)


def _tokenize_terms(texts: pa.Array) -> TokenizedTexts:
    data, offsets = get_string_buffers(texts)
    normalized = pa.py_buffer(data.tobytes().translate(_TERM_BYTES))
    return TokenizedTexts.of(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized),
        fold_case=False,
    )


def _count_language_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    tokenized = _tokenize_terms(chunk["text"])
    order = pc.sort_indices(tokenized.vocabulary).to_numpy()
    terms = tokenized.vocabulary.take(order).cast(pa.string())
    ranks = np.argsort(order)[tokenized.ids]
    rows = lengths_to_segment_ids(tokenized.lengths)
    sources = chunk["source"].dictionary_encode()

    term_source_keys, counts = np.unique(
        ranks << 32 | sources.indices.to_numpy()[rows], return_counts=True
    )
    source_counts = pa.StructArray.from_arrays(
        [sources.dictionary.take(term_source_keys & 0xFFFFFFFF), counts],
        ["source", "count"],
    )
    doc_term_keys = np.sort(rows << 32 | ranks)
    doc_term_keys = doc_term_keys[run_start_mask(doc_term_keys)]
    columns = {
        "lang": pa.repeat(chunk["lang"][0], len(terms)),
        "term": terms,
        "openings": _count_prefixes(
            terms, doc_term_keys >> 32, doc_term_keys & 0xFFFFFFFF
        ),
        "uses": to_list_array(
            source_counts, np.bincount(term_source_keys >> 32, minlength=len(terms))
        ),
    }
    return pa.record_batch(columns)


def _count_prefixes(
    terms: pa.Array, rows: np.ndarray, ranks: np.ndarray
) -> pa.ListArray:
    """Compute ``openings`` for the sorted ``terms`` from distinct, ascending pairs of ``rows`` and term ``ranks``."""
    term_bytes = terms.cast(pa.binary())
    sizes = pc.binary_length(terms).to_numpy()
    num_levels = np.frexp(sizes // FIRST_PREFIX_BYTES)[1] + 1
    offsets = lengths_to_offsets(num_levels)
    counts = np.zeros(offsets[-1], np.int32)
    for level in range(num_levels.max(initial=0)):
        is_active = num_levels > level
        rows = rows[is_active[ranks]]
        ranks = ranks[is_active[ranks]]
        prefix_ids = (
            pc.binary_slice(term_bytes, 0, _prefix_bytes(level))
            .dictionary_encode()
            .indices.to_numpy()
        )
        first_ranks = ranks[run_start_mask(rows) | run_start_mask(prefix_ids[ranks])]
        counts[offsets[:-1][is_active] + level] = np.bincount(
            first_ranks, minlength=len(terms)
        )[is_active]
    return to_list_array(counts, num_levels)
