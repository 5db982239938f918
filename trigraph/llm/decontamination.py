"""Detect benchmark passages in documents by approximate string matching (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``e`` edits shares at
least ``m - q + 1 - q * e`` of its q-grams with the text, all on ``e + 1`` adjacent diagonals. Shared
q-grams are counted in a sliding window over overlapping bands of diagonals, so a passage may
start at any offset of its item, and only passages that reach this bound are aligned. The filter
has no false negatives, and the alignment removes all false positives.

Items are sent to the executors as an index that stores each q-gram once, so no document text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, pmod, xxhash64

from trigraph.llm._arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from trigraph.llm._documents import exclude_doc_ids
from trigraph.llm._texts import VALID_UTF8_TEXT_EXPR, iter_text_chunks
from trigraph.plans.aggregates import union_by_name
from trigraph.plans.scratch import materialize

_SPACE = ord(" ")
_BLANKS = "".join(map(chr, range(_SPACE + 1)))
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 18
# Repetitive text can share a very large number of q-grams with the items, so hits are counted in batches.
_HITS_AT_ONCE = 1 << 20
_ALIGNMENTS_AT_ONCE = 1 << 12
_LEAKS = "doc_id bigint, item_id bigint, edits bigint, start bigint, stop bigint"


@dataclass(frozen=True)
class MatchRule:
    """Criteria for a match. Case is ignored, and runs of whitespace or control codes collapse to one space.

    Attributes:
        passage_chars: Maximum passage length. A passage is any substring of an item with at least
            ``quote_chars`` characters. Longer passages allow more edits, which may be clustered together.
        min_bytes: Items with fewer UTF-8 bytes, such as ``yes``, can occur in any text by chance, so they
            match only when they equal the entire text. :func:`find_short_items` lists them.
        edit_rate: Insertions, deletions and substitutions allowed per character of a passage.
        q: Length of a q-gram.
        quote_chars: Minimum passage length, unless ``passage_chars`` or the whole item is shorter.
    """

    passage_chars: int = 80
    min_bytes: int = 16
    edit_rate: float = 0.0875
    q: int = 9
    quote_chars: int = 50

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= min(self.quote_chars, self.passage_chars)
            and 0 <= self.edit_rate * self.q < 1
        ):
            raise ValueError(
                "expected 1 <= q <= quote_chars, q <= passage_chars and 0 <= edit_rate < 1 / q"
            )

    def edit_budget(self, chars: np.ndarray) -> np.ndarray:
        """Return the edits allowed for each passage length, capped so that at least one q-gram stays intact."""
        return np.minimum(
            np.floor(self.edit_rate * chars + 1e-9).astype(np.int64),
            chars // self.q - 1,
        )

    def least_shared(self, min_lengths: np.ndarray) -> np.ndarray:
        """Return the number of q-grams guaranteed to stay intact in any passage of at least each length."""
        chars = np.arange(self.passage_chars, -1, -1)
        return np.minimum.accumulate(
            chars + 1 - self.q * (self.edit_budget(chars) + 1)
        )[::-1][min_lengths]


def find_contaminated_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_chars: int = 4_000_000,
) -> DataFrame:
    """Find the passages of each ``item_id`` that occur in the ``text`` of each ``doc_id``.

    Passages overlap, so those that start in the same segment of an item, a quarter of
    ``passage_chars`` long, are reported as one row. The row holds the longest of the matches with the
    fewest ``edits``, with ``start`` and ``stop`` as 0-based code point offsets into the original text.
    A benchmark with more than about ``index_chars`` characters is sharded by item and searched in one
    scan per shard. An item shorter than a passage must match in full.

    Null and blank texts and items never match, duplicate rows count once, null ids are treated like
    any other id, and extra columns are ignored. A very long text is not split and uses tens of bytes
    of memory per input byte. If either table is empty, the result is empty.
    """
    items = materialize(
        _normalize_benchmark(benchmark), chars=expr("coalesce(sum(length(passage)), 0)")
    )
    num_shards = max(1, math.ceil(items.metrics["chars"] / index_chars))
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", VALID_UTF8_TEXT_EXPR)
    shard_matches = []
    for shard_id in range(num_shards):
        shard = items.rows.filter(
            pmod(xxhash64("passage", "item_id"), lit(num_shards)) == shard_id
        )
        shard_matches.append(
            materialize(
                texts.mapInArrow(_make_passage_matcher(shard.toArrow(), rule), _LEAKS)
            ).rows
        )
    return union_by_name(*shard_matches).distinct()


def find_short_items(benchmark: DataFrame, rule: MatchRule = MatchRule()) -> DataFrame:
    """Return the ``item_id`` and normalized ``passage`` of items too short to match inside a longer text."""
    return _normalize_benchmark(benchmark).filter(
        octet_length("passage") < rule.min_bytes
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, a ``contaminated`` flag and match counts.

    ``n_items`` is the number of matched items and ``n_passages`` the number of matched passages.
    Rows that share an id are evaluated together. See :func:`find_contaminated_passages` for edge cases.
    """
    item_counts = (
        find_contaminated_passages(documents, benchmark, rule)
        .groupBy("doc_id", "item_id")
        .count()
    )
    doc_counts = item_counts.groupBy(col("doc_id").alias("leaky_id")).agg(
        count("*"), F.sum("count")
    )
    doc_counts = doc_counts.toDF("leaky_id", "n_items", "n_passages")
    joined = documents.select("doc_id").join(
        doc_counts, expr("doc_id <=> leaky_id"), "left"
    )
    joined = joined.fillna(0, ["n_items", "n_passages"])
    return joined.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "n_passages"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark match, preserving all columns."""
    return exclude_doc_ids(
        documents, find_contaminated_passages(documents, benchmark, rule)
    )


def _normalize_benchmark(benchmark: DataFrame) -> DataFrame:
    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            normalized = pa.array(
                _CodePointBuffer.of(chunk["text"], gap=1).texts(), pa.string()
            )
            yield pa.record_batch({"item_id": chunk["item_id"], "passage": normalized})

    items = benchmark.selectExpr("bigint(item_id) AS item_id", VALID_UTF8_TEXT_EXPR)
    return (
        items.mapInArrow(normalize, "item_id bigint, passage string")
        .filter("passage != ''")
        .distinct()
    )


def _make_passage_matcher(
    items: pa.Table, rule: MatchRule
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that matches all ``items`` against batches of documents."""
    is_short = pc.binary_length(items["passage"]).to_numpy() < rule.min_bytes
    chars = pc.utf8_length(items["passage"]).to_numpy()
    matchers = []
    # A few ideographs can be distinctive yet shorter than a q-gram, so index such items with a smaller q.
    for mask in (~is_short & (chars >= rule.q), ~is_short & (chars < rule.q)):
        if mask.any():
            ids, passages = (
                column.combine_chunks() for column in items.filter(mask).columns
            )
            matchers.append(
                _QGramIndex.of(
                    ids, passages, replace(rule, q=min(rule.q, int(chars[mask].min())))
                ).scan
            )
    if is_short.any():
        matchers.append(partial(_match_whole_texts, items.filter(is_short)))
    return lambda batches: (
        matches
        for batch in batches
        for matcher in matchers
        for matches in matcher([batch])
    )


def _match_whole_texts(
    items: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a match for each text that equals one of the ``items`` after normalization."""
    max_item_chars = pc.max(pc.utf8_length(items["passage"])).as_py()
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        buffer = _CodePointBuffer.of(chunk["text"], gap=1)
        # In the buffer, each text is followed by at most one space plus the gap.
        candidates = chunk.filter(
            np.diff(buffer.starts, append=len(buffer.codes)) <= max_item_chars + 2
        )
        texts = candidates["text"].fill_null("")
        stop = pc.utf8_length(pc.utf8_rtrim(texts, _BLANKS)).cast(pa.int64())
        columns = {
            "doc_id": candidates["doc_id"],
            "passage": pa.array(_CodePointBuffer.of(texts, gap=1).texts(), pa.string()),
            "edits": np.zeros(len(candidates), np.int64),
            "start": pc.subtract(stop, pc.utf8_length(pc.utf8_trim(texts, _BLANKS))),
            "stop": stop,
        }
        matches = pa.table(columns).join(
            items, "passage", join_type="inner", use_threads=False
        )
        yield from matches.select(
            ["doc_id", "item_id", "edits", "start", "stop"]
        ).to_batches()


@dataclass(frozen=True)
class _CodePointBuffer:
    """Normalized texts as one array of code points, with zero padding before, between and after them.

    Attributes:
        starts: Start offset of each text in ``codes``.
        kept: Mask over the concatenated original texts, true for the characters retained in ``codes``.
        original_starts: Start offset of each text in ``kept``.
    """

    codes: np.ndarray
    starts: np.ndarray
    kept: np.ndarray
    original_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, gap: int) -> _CodePointBuffer:
        lowered = pc.utf8_lower(texts.fill_null("")).to_pylist()
        codes = np.frombuffer(
            (" " * gap).join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
        )
        codes = np.maximum(codes, _SPACE)
        gap_starts = lengths_to_offsets([len(text) + gap for text in lowered])
        codes[concat_ranges(gap_starts, np.full(len(gap_starts), gap))] = 0
        keep_mask = np.ones(len(codes), bool)
        keep_mask[1:] = (codes[1:] != _SPACE) | (codes[:-1] > _SPACE)
        original_starts = gap_starts[:-1] + gap
        starts = original_starts - np.searchsorted(
            np.flatnonzero(~keep_mask), original_starts
        )
        return cls(codes[keep_mask], starts, keep_mask, original_starts)

    def texts(self) -> list[str]:
        return [
            part.tobytes().decode("utf-32-le").rstrip("\0 ")
            for part in np.split(self.codes, self.starts)[1:]
        ]


@dataclass(frozen=True)
class _QGramIndex:
    """An index of the q-grams of benchmark items, sorted by hash.

    Attributes:
        ids: Item ids. ``codes`` holds the items' concatenated normalized code points, delimited by ``bounds``.
        shortest: Minimum passage length per item.
        budgets: Maximum edits allowed in any passage, per item.
        least_shared: Lower bound on the shared q-grams of any passage, per item, from the q-gram lemma.
        grams: Hash of each q-gram; ``places`` holds its offset in ``codes``.
        band: Width of a bin of diagonals, a power of two. Each pair of adjacent bins forms a band.
    """

    rule: MatchRule
    ids: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    shortest: np.ndarray
    budgets: np.ndarray
    least_shared: np.ndarray
    grams: np.ndarray
    places: np.ndarray
    band: int

    @classmethod
    def of(cls, ids: pa.Array, items: pa.Array, rule: MatchRule) -> _QGramIndex:
        codes = np.frombuffer("".join(items.to_pylist()).encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(items).to_numpy().astype(np.int64)
        max_lengths = np.minimum(lengths, rule.passage_chars)
        min_lengths = np.minimum(max_lengths, rule.quote_chars)
        budgets = rule.edit_budget(max_lengths)
        bounds = lengths_to_offsets(lengths)
        offsets = concat_ranges(bounds[:-1], lengths - rule.q + 1).astype(np.int32)
        hashes = _hash_qgrams(codes, rule.q)[offsets]
        order = np.argsort(hashes)
        band = 1 << int(budgets.max(initial=0)).bit_length()
        limits = min_lengths, budgets, rule.least_shared(min_lengths)
        return cls(
            rule, ids, codes, bounds, *limits, hashes[order], offsets[order], band
        )

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the best match for each text and item segment."""
        # Bucket the sorted hashes by their leading bits; most buckets are empty.
        shift = 32 - min(len(self.grams).bit_length() + 3, 24)
        buckets = lengths_to_offsets(
            np.bincount(self.grams >> shift, minlength=1 << (32 - shift))
        ).astype(np.int32)
        occupied = buckets[1:] > buckets[:-1]
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            buffer = _CodePointBuffer.of(
                chunk["text"], gap=self.rule.passage_chars + 4 * self.band
            )
            hashes = _hash_qgrams(buffer.codes, self.rule.q)
            positions = np.flatnonzero(occupied.take(hashes >> shift))
            positions = positions[buffer.codes[positions] != 0]
            hashes = hashes[positions]
            bucket = (hashes >> shift).astype(np.intp)
            candidates = self._promising_starts(
                positions,
                hashes,
                buckets[bucket],
                buckets[bucket + 1] - buckets[bucket],
            )
            results = [
                self._best_per_text(buffer, self._align(buffer.codes, *batch))
                for batch in candidates
            ]
            if any(matches.size for matches in results):
                yield self._report(
                    chunk["doc_id"],
                    buffer,
                    self._best_per_text(buffer, np.hstack(results)),
                )

    def _promising_starts(
        self,
        positions: np.ndarray,
        hashes: np.ndarray,
        first_entries: np.ndarray,
        entry_counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets of passages that meet the q-gram bound, each with its band's lowest diagonal."""
        overlap = self.rule.passage_chars + self.band
        entry_offsets = lengths_to_offsets(entry_counts)
        start = 0
        while start < len(positions):
            next_start = max(
                np.searchsorted(entry_offsets, entry_offsets[start] + _HITS_AT_ONCE),
                start + overlap,
            )
            batch_slice = slice(start, next_start + overlap)
            entries = concat_ranges(
                first_entries[batch_slice], entry_counts[batch_slice]
            )
            hits = start + lengths_to_segment_ids(entry_counts[batch_slice])
            matched = np.flatnonzero(self.grams[entries] == hashes[hits])
            offsets = self.places[entries[matched]]
            keys = self._slide(
                offsets, (positions[hits[matched]] - offsets) // self.band
            )
            for i in range(0, len(keys), _ALIGNMENTS_AT_ONCE):
                batch_keys = keys[i : i + _ALIGNMENTS_AT_ONCE]
                yield batch_keys & 0xFFFFFFFF, (batch_keys >> 32) * self.band
            start = next_start

    def _slide(self, offsets: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return ``lower bin << 32 | start`` for windows with enough hits in a band, at least one in its lower bin."""
        keys = (bins << 32) | offsets
        # Each hit belongs to two bands. The lowest bit is set if it is in the band's lower bin.
        keys = np.sort(np.concatenate([2 * keys + 1, 2 * (keys - (1 << 32))]))
        keys, lower_cumsum = keys >> 1, lengths_to_offsets(keys & 1)
        span = self.rule.passage_chars - self.rule.q
        min_hits = self.least_shared.min(initial=self.rule.passage_chars)
        # Most hits are isolated, so discard those before looking up items.
        lead_keys = keys[min_hits - 1 :]
        first = np.flatnonzero(lead_keys - keys[: len(lead_keys)] <= span)
        item_indices = self._owners_of(keys[first] & 0xFFFFFFFF)
        stop = first + self.least_shared[item_indices]
        is_valid = (stop <= len(keys)) & (
            lower_cumsum.take(stop, mode="clip") > lower_cumsum[first]
        )
        first = keys[first[is_valid]]
        last = keys[stop[is_valid] - 1]
        item_indices = item_indices[is_valid]
        base_keys = first >> 32 << 32
        low = np.maximum(last - span, base_keys + self.bounds[item_indices])
        high = np.minimum(
            first,
            base_keys + self.bounds[item_indices + 1] - self.shortest[item_indices],
        )
        low, high = low[low <= high], high[low <= high]
        low[1:] = np.maximum(low[1:], high[:-1] + 1)
        return concat_ranges(low, high + 1 - low)

    def _align(
        self, codes: np.ndarray, offsets: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run a banded alignment from each offset; return the best matches as rows offset, edits, start, stop, length.

        A match is assigned to the bin of its lowest shared q-gram, so it deviates from that bin by less
        than one bin width. DP cells encode ``edits * width + first diagonal``, so one minimum tracks both.
        """
        width = 3 * self.band
        window_starts = offsets + diagonals - self.band
        item_indices = self._owners_of(offsets)
        min_lengths = self.shortest[item_indices]
        max_lengths = self.bounds[item_indices + 1] - offsets
        edits = self.budgets[item_indices]
        starts, stops, lengths = np.zeros((3, len(offsets)), np.int64)
        window = codes[
            window_starts + np.arange(self.rule.passage_chars + width)[:, None]
        ]
        dp = np.repeat(np.arange(width, dtype=np.int32)[:, None], len(offsets), axis=1)
        edit_cost = np.int32(width)
        active = np.arange(len(offsets))
        for length, budget in enumerate(
            self.rule.edit_budget(np.arange(self.rule.passage_chars) + 1), start=1
        ):
            next_dp = dp + edit_cost * (
                window[:width]
                != self.codes.take(offsets[active] + length - 1, mode="clip")
            )
            np.minimum(next_dp[:-1], dp[1:] + edit_cost, out=next_dp[:-1])
            # A run of insertions within the budget is shorter than a bin, so it is a sum of these powers of two.
            for run in (1 << bit for bit in range(self.band.bit_length() - 1)):
                np.minimum(
                    next_dp[run:], next_dp[:-run] + edit_cost * run, out=next_dp[run:]
                )
            dp, window = next_dp, window[1:]
            distances, first_diagonals = np.divmod(dp.min(axis=0), width)
            viable = (distances <= edits[active]) & (length <= max_lengths[active])
            if (
                improved := np.flatnonzero(
                    viable & (distances <= budget) & (length >= min_lengths[active])
                )
            ).size:
                idx = active[improved]
                edits[idx], lengths[idx], starts[idx] = (
                    distances[improved],
                    length,
                    window_starts[idx] + first_diagonals[improved],
                )
                stops[idx] = (
                    window_starts[idx] + dp[:, improved].argmin(axis=0) + length
                )
            if not viable.any():
                break
            if 4 * viable.sum() <= 3 * len(active):
                active = active[viable]
                dp = dp.compress(viable, axis=1)
                window = window.compress(viable, axis=1)
        return np.stack([offsets, edits, starts, stops, lengths])[:, lengths > 0]

    def _owners_of(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, side="right") - 1

    def _rows_of(self, buffer: _CodePointBuffer, matches: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(buffer.starts, (matches[2] + matches[3]) // 2, side="right")
            - 1
        )

    def _best_per_text(
        self, buffer: _CodePointBuffer, matches: np.ndarray
    ) -> np.ndarray:
        offsets, edits, starts, stops, lengths = matches
        segments = offsets - (offsets - self.bounds[self._owners_of(offsets)]) % max(
            self.rule.passage_chars // 4, 1
        )
        group_keys = self._rows_of(buffer, matches) * len(self.codes) + segments
        order = np.lexsort((stops, starts, -lengths, edits, group_keys))
        return matches[:, order[run_start_mask(group_keys[order])]]

    def _report(
        self, ids: pa.Array, buffer: _CodePointBuffer, matches: np.ndarray
    ) -> pa.RecordBatch:
        rows, (offsets, edits, starts, stops, _) = (
            self._rows_of(buffer, matches),
            matches,
        )
        # An alignment may extend into the padding around its text, so clip the span to the text.
        non_padding = np.flatnonzero(buffer.codes)
        original_pos = np.flatnonzero(buffer.kept)
        first = non_padding[np.searchsorted(non_padding, starts)]
        last = non_padding[np.searchsorted(non_padding, stops) - 1]
        start = original_pos[first] - buffer.original_starts[rows]
        stop = original_pos[last] + 1 - buffer.original_starts[rows]
        id_columns = {
            "doc_id": ids.take(rows),
            "item_id": self.ids.take(self._owners_of(offsets)),
        }
        return pa.record_batch(
            id_columns | {"edits": edits, "start": start, "stop": stop}
        )


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Return a 32-bit hash of the q-gram at each position. Collisions only inflate a band's hit count."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _GRAM_MULTIPLIER
    return hashes
