"""Token counting for a unigram tokenizer (Kudo, 2018), using a trie to share work across prefixes.

A unigram tokenizer picks the segmentation whose pieces have the highest total score. The best score
of a prefix doesn't depend on what follows, so each task inserts its distinct pre-tokens into a trie
and computes the Viterbi forward score once per node. A pre-token's terminal node holds its token count.
No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from trigraph.llm._arrays import lengths_to_offsets, get_string_buffers
from trigraph.llm._texts import make_text_udf

_DEAD, _ROOT = 0, 1
# Byte fallback: a byte that no piece covers becomes its own token, scored this far below the worst piece.
_FALLBACK_PENALTY = 10.0
# Scores are rounded to multiples of this, so sums are exact and ties don't depend on summation order.
_SCORE_STEP = 2.0**-20
_CHUNK_BYTES = 8 << 20
# A vectorized level costs tens of scalar steps, so switch to a scalar loop once this few paths remain at this depth.
_LONE_PATHS, _LONE_DEPTH = 16, 256


@dataclass(frozen=True)
class UnigramModel:
    """A scored vocabulary, compiled into an automaton over UTF-8 bytes.

    Attributes:
        moves: Sorted transition keys, encoded as ``state * 256 + byte``; ``targets`` holds their target states.
        scores: The score of the piece that each state accepts, or negative infinity for non-accepting states.
        joins: Whether any piece contains a given byte pair, indexed by ``byte * 256 + next byte``.
        prefix: The string that the tokenizer prepends to every non-empty text.
    """

    moves: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    joins: np.ndarray
    prefix: str

    @classmethod
    def of(cls, pieces: Mapping[str, float], prefix: str = "") -> UnigramModel:
        """Build a model from a mapping of pieces to log-probabilities."""
        fallback = min(pieces.values(), default=0.0) - _FALLBACK_PENALTY
        vocab = {bytes([byte]): fallback for byte in range(256)} | {
            k.encode(): v for k, v in pieces.items() if k
        }
        transitions = {}
        scores = [-math.inf, -math.inf]
        has_bigram = np.zeros(1 << 16, bool)
        for piece, score in vocab.items():
            state = _ROOT
            for byte in piece:
                state = transitions.setdefault(state * 256 + byte, len(scores))
                if state == len(scores):
                    scores.append(-math.inf)
            scores[state] = round(score / _SCORE_STEP) * _SCORE_STEP
            has_bigram[
                [first * 256 + second for first, second in zip(piece, piece[1:])]
            ] = True
        sorted_keys, targets = np.array(sorted(transitions.items())).T.copy()
        return cls(sorted_keys, targets, np.array(scores), has_bigram, prefix)

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load a local SentencePiece model; see :func:`read_pieces`. Texts are not normalized."""
        return cls.of(read_pieces(path), prefix=" ")

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        texts = texts.fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self.prefix),
        )
        data, text_offsets = get_string_buffers(prefixed)
        # No token can span a byte pair that appears in no piece, so splitting there preserves the counts.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        counts = self._terminal_counts(*get_string_buffers(pre_tokens.dictionary))
        return pa.array(
            np.diff(
                lengths_to_offsets(counts[pre_tokens.indices.to_numpy()])[
                    np.searchsorted(offsets, text_offsets)
                ]
            )
        )

    def _terminal_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Insert distinct pre-tokens into a trie level by level and return the token count at each terminal node."""
        counts = np.zeros(len(offsets) - 1, np.int64)
        lengths = np.diff(offsets)
        active, nodes = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        level = _TrieLevel(
            np.full((1, 1), _ROOT), np.zeros((1, 1)), np.zeros((1, 1), np.int32)
        )
        for depth in range(lengths.max(initial=0)):
            edges, nodes = np.unique(
                nodes * 256 + data[offsets[active] + depth], return_inverse=True
            )
            level = self._descend(level, parents=edges >> 8, letters=edges & 255)
            is_terminal = lengths[active] == depth + 1
            counts[active[is_terminal]] = level.counts[0, nodes[is_terminal]]
            active, nodes = active[~is_terminal], nodes[~is_terminal]
            if depth >= _LONE_DEPTH and len(active) <= _LONE_PATHS:
                suffixes = [
                    data[offsets[i] + depth + 1 : offsets[i + 1]].tobytes()
                    for i in active
                ]
                counts[active] = self._follow_paths(level, nodes, suffixes)
                break
        return counts

    def _follow_paths(
        self, level: _TrieLevel, nodes: np.ndarray, suffixes: list[bytes]
    ) -> list[int]:
        """Return the token count at the end of each node's suffix, using a scalar version of :meth:`_descend`."""
        transitions = dict(zip(self.moves.tolist(), self.targets.tolist()))
        piece_scores = self.scores.tolist()
        counts = []
        for node, suffix in zip(nodes, suffixes):
            # Negate the counts so that a single max() picks the best score and breaks ties by fewest tokens.
            pieces = list(
                zip(
                    *(
                        values[:, node].tolist()
                        for values in (level.states, level.scores, -level.counts)
                    )
                )
            )
            for byte in suffix:
                pieces = [
                    (target, score, count)
                    for state, score, count in pieces
                    if (target := transitions.get(state * 256 + byte))
                ]
                best_score, neg_count = max(
                    [
                        (score + piece_scores[state], count)
                        for state, score, count in pieces
                    ]
                )
                pieces.insert(0, (_ROOT, best_score, neg_count - 1))
            counts.append(-pieces[0][2])
        return counts

    def _descend(
        self, level: _TrieLevel, parents: np.ndarray, letters: np.ndarray
    ) -> _TrieLevel:
        """Build the next level: advance each parent's partial matches by one byte and pick the best complete one."""
        states = level.states[:, parents]
        scores = level.scores[:, parents]
        counts = level.counts[:, parents]
        is_active = states != _DEAD
        keys = (states * 256 + letters)[is_active]
        positions = np.minimum(np.searchsorted(self.moves, keys), len(self.moves) - 1)
        states[is_active] = np.where(
            self.moves[positions] == keys, self.targets[positions], _DEAD
        )

        totals = scores + self.scores[states]
        best_scores = totals.max(axis=0, keepdims=True)
        min_counts = (
            counts.min(
                axis=0,
                keepdims=True,
                where=totals == best_scores,
                initial=np.iinfo(np.int32).max,
            )
            + 1
        )
        active_rows = states.any(axis=1)
        return _TrieLevel(
            np.concatenate([np.full(best_scores.shape, _ROOT), states[active_rows]]),
            np.concatenate([best_scores, scores[active_rows]]),
            np.concatenate([min_counts, counts[active_rows]]),
        )


@dataclass(frozen=True)
class _TrieLevel:
    """The trie nodes at one depth, with a column per node and a row per partially matched piece.

    Each entry holds the piece's automaton state, plus the forward score and token count of the prefix
    before it. Row 0 is the piece that starts at the node, so it holds the node's own score and count.
    """

    states: np.ndarray
    scores: np.ndarray
    counts: np.ndarray


def read_pieces(path: str) -> dict[str, float]:
    """Read the normal (non-special) pieces of a SentencePiece model and their log-probabilities.

    Unigram models store log-probabilities directly. BPE models only rank their pieces with integer scores,
    so probabilities are assigned by Zipf's law, which closely approximates the model's own token counts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add an ``n_tokens`` column with the number of tokens in the best-scoring segmentation of ``text``.

    Ties go to the segmentation with the fewest tokens. Null and empty texts have 0 tokens. All rows and
    columns are preserved, except that an existing ``n_tokens`` is overwritten. Very long texts are tokenized
    in one pass, using tens of bytes of memory per input byte. Empty input yields empty output.
    """
    return documents.withColumn(
        "n_tokens", make_text_udf(model.count, "bigint", _CHUNK_BYTES)("text")
    )
