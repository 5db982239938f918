"""Score documents with a neural language model trained on the whole corpus.

Tokens are words with A to Z lower-cased, followed by one end token per text. Each training token maps
to its own *symbol* (embedding ID) in a log-bilinear network, as long as the network fits in a task.
With a larger vocabulary, the rarest tokens are hashed into shared symbols by suffix and whole word,
and exact corpus counts determine each token's share of its symbol. The shared symbols also reserve
probability mass for unknown words. The probabilities of all tokens given any history sum to one.

In each training round, every task trains a copy of the network on a shard of its texts, and the
updates are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from trigraph.functions.measures import degree_bucket
from trigraph.llm._arrays import (
    lengths_to_offsets,
    hash_strings,
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
)
from trigraph.llm._texts import (
    VALID_UTF8_TEXT_EXPR,
    TokenizedTexts,
    batches_of,
    iter_text_chunks,
)
from trigraph.llm.log_bilinear import (
    INITIAL_ACCUMULATOR_VALUE,
    LogBilinear,
    AdagradTrainer,
)
from trigraph.llm.parameter_mixing import (
    BLOCK_ROWS,
    UPDATES_SCHEMA,
    average_updates,
    pack_updates,
)
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable

# Words never contain whitespace, so a space is a safe end-of-text marker.
END_TOKEN = " "
SMOOTHING = 0.5
_CHUNK_BYTES = 3 << 20
# The JVM and the Python worker each hold several copies of a batch, and long tasks reach the batch size limit.
_BATCH_BYTES = 8 << 20
# Approximate number of dedicated symbols per shared symbol. Each suffix class gets at least one shared symbol.
_OWN_PER_SHARED = 16
# Loading the network and emitting updates costs a task as much as processing a small split, so training
# coalesces splits up to about this many tokens per task.
_TOKENS_PER_TASK = 1 << 24
# Approximate number of tokens whose updates are averaged in one group.
_TOKENS_PER_GROUP = 1 << 34


@dataclass(frozen=True)
class ModelConfig:
    """Model size and training hyperparameters.

    Attributes:
        max_words: Maximum number of tokens with dedicated embeddings. Bounds the data sent to every task,
            at about ``4 * dimensions + 60`` bytes per token. Counts for all other tokens come from a join.
        endings: Number of suffix classes that tokens are hashed into by their last two characters.
        rounds: Number of shards of the training texts. Task updates are averaged after each shard.
    """

    max_words: int = 1 << 18
    endings: int = 256
    context: int = 3
    dimensions: int = 16
    rounds: int = 2
    epochs: int = 1
    seed: int = 0


@dataclass(frozen=True)
class TokenSequences:
    """Tokenized texts, stored as ``ids`` into ``vocabulary`` with per-text token counts in ``lengths``."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenSequences:
        """Split texts into words and append an end token to each. Nulls are treated as empty."""
        words = TokenizedTexts.of(texts)
        ids = np.insert(
            words.ids, lengths_to_offsets(words.lengths)[1:], len(words.vocabulary)
        )
        return cls(
            pa.concat_arrays(
                [words.vocabulary.cast(pa.string()), pa.array([END_TOKEN])]
            ),
            ids,
            words.lengths + 1,
        )


@dataclass(frozen=True)
class SymbolTable:
    """Mapping from tokens to network symbols, ordered so that each suffix class is contiguous.

    Attributes:
        words: Tokens with dedicated symbols. Their frequencies are in ``counts``.
        buckets: Number of shared symbols for each of the ``endings`` suffix classes.
        symbols: Symbol of each table *entry*. Words come first, then the buckets of each suffix class.
        kinds: Suffix class of each symbol.
    """

    words: pa.Array
    counts: np.ndarray
    endings: int
    buckets: int
    symbols: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, top_tokens: pa.Table, num_suffixes: int) -> SymbolTable:
        """Build a symbol table from a table of ``token, count``."""
        words = top_tokens["token"].combine_chunks()
        buckets = max(1, len(top_tokens) // (_OWN_PER_SHARED * num_suffixes))
        suffix_ids = np.append(
            _hash_suffixes(words, num_suffixes),
            np.repeat(np.arange(num_suffixes, dtype=np.int32), buckets),
        )
        order = np.argsort(suffix_ids, kind="stable")
        symbols = np.argsort(order).astype(np.int32)
        return cls(
            words,
            top_tokens["count"].to_numpy(),
            num_suffixes,
            buckets,
            symbols,
            suffix_ids[order],
        )

    @property
    def shared(self) -> int:
        """The number of shared symbols."""
        return self.endings * self.buckets

    def entries_of(self, tokens: pa.Array) -> np.ndarray:
        """Return the entry index of each token."""
        # Build the hash table on the input tokens, which are far fewer than the words.
        encoded = tokens.dictionary_encode()
        indices = pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        entries = np.full(len(encoded.dictionary), -1, np.int32)
        entries[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        entries = entries[encoded.indices.to_numpy()]
        rare_tokens = tokens.filter(entries < 0)
        bucket = (hash_strings(rare_tokens) % np.uint64(self.buckets)).astype(np.int32)
        entries[entries < 0] = (
            len(self.words)
            + _hash_suffixes(rare_tokens, self.endings) * self.buckets
            + bucket
        )
        return entries

    def spell(
        self, tokens: TokenSequences, entries: np.ndarray, context: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol sequence and its token indices, left-padding each text with ``context`` end tokens."""
        starts = lengths_to_offsets(tokens.lengths + context)
        sequence = np.full(starts[-1], self.symbols[entries[-1]])
        indices = concat_ranges(starts[:-1] + context, tokens.lengths)
        sequence[indices] = self.symbols[entries][tokens.ids]
        return sequence, indices


@dataclass(frozen=True, eq=False)
class ModelSnapshot:
    """The form of the network sent to tasks. Kept small because executors keep everything they receive on disk.

    Attributes:
        layout: The symbol table and the network without its weights, pickled with their code and broadcast once.
        weights: The weights in half precision.
    """

    layout: Broadcast[bytes]
    weights: np.ndarray

    def open(self) -> tuple[SymbolTable, LogBilinear]:
        """Return the symbol table and the network, with its own single-precision copy of the weights."""
        symbol_table, network = cloudpickle.loads(self.layout.value)
        return symbol_table, replace(network, weights=self.weights.astype(np.float32))


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained model, with the materialized ``count`` of every training ``token``."""

    alphabet: SymbolTable
    network: LogBilinear
    snapshot: ModelSnapshot
    counts: LookupTable

    @classmethod
    def fit(
        cls, documents: DataFrame, config: ModelConfig = ModelConfig()
    ) -> LanguageModel:
        """Count and train on every token in ``text``, including duplicate rows.

        Task retries are deterministic, but the weights depend slightly on how the input is
        partitioned. With empty input, all symbols are equally likely.
        """
        with batches_of(documents.sparkSession, _BATCH_BYTES):
            return cls._fit(documents.selectExpr(VALID_UTF8_TEXT_EXPR), config)

    @classmethod
    def _fit(cls, texts: DataFrame, config: ModelConfig) -> LanguageModel:
        counts = LookupTable(
            _count_tokens(texts), ["token"], tokens=expr("coalesce(sum(count), 0)")
        )
        symbol_table = SymbolTable.of(
            _get_top_tokens(counts, config.max_words), config.endings
        )
        num_tokens = counts.stored.metrics["tokens"]
        num_cores = texts.sparkSession.sparkContext.defaultParallelism
        num_tasks = num_cores * (
            1 + num_tokens // (config.rounds * num_cores * _TOKENS_PER_TASK)
        )
        prior = _compute_symbol_prior(counts, symbol_table)
        num_groups = 1 + num_tokens // _TOKENS_PER_GROUP
        network = LogBilinear.untrained(
            prior, symbol_table.kinds, config.context, config.dimensions, config.seed
        )
        accumulators = np.full(
            len(network.weights), INITIAL_ACCUMULATOR_VALUE, np.float32
        )
        layout = cloudpickle.dumps(
            (symbol_table, replace(network, weights=np.empty(0)))
        )
        layout = texts.sparkSession.sparkContext.broadcast(layout)
        snapshot = ModelSnapshot(layout, network.weights.astype(np.float16))
        for step in range(config.epochs * config.rounds):
            shard = texts.filter(
                pmod(xxhash64("text"), lit(config.rounds)) == step % config.rounds
            )
            updates = _train_partitions(
                shard.coalesce(num_tasks),
                snapshot,
                accumulators,
                seed=[config.seed, step],
            )
            rows, accumulator_deltas, weight_deltas = average_updates(
                updates, config.dimensions, num_groups
            )
            network.weights[rows] += weight_deltas
            accumulators[rows] += accumulator_deltas
            snapshot = ModelSnapshot(layout, network.weights.astype(np.float16))
        return cls(*snapshot.open(), snapshot, counts)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each ``doc_id, text`` row, including duplicates and nulls. Extra columns are ignored.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (the
        training token count), and two log10 probabilities of the whole text: ``base_score`` under the
        smoothed unigram counts alone, and ``score`` under the model. Null texts are treated as empty. Very
        long texts are scored whole, using tens of bytes of memory per input byte. Empty input yields no rows.
        """
        partial_scores = self._score_in_tasks(documents).withColumn(
            "row", monotonically_increasing_id()
        )
        partial_scores = materialize(partial_scores).rows
        rare_counts = self.counts.join(
            partial_scores.select("row", explode("rare").alias("token"))
        )
        # The tasks scored all rare tokens as unknown. Correct the scores of those seen in training.
        correction = F.sum(log10(col("count") / SMOOTHING + 1)).alias("credit")
        corrections = rare_counts.groupBy("row").agg(
            count("*").alias("known"), correction
        )
        scores = (
            partial_scores.drop("rare")
            .join(corrections, "row", "left")
            .fillna(0, ["known", "credit"])
        )

        train_tokens = self.counts.stored.metrics["tokens"]
        vocab_size = self.counts.size
        log_count_sum = col("weight") + col("credit")
        length = col("n_tokens")
        base_total, total = (
            train_tokens + SMOOTHING * (vocab_size + num_oov)
            for num_oov in (1, self.alphabet.shared)
        )
        return scores.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("known")).alias("n_known"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            (log_count_sum - length * math.log10(base_total)).alias("base_score"),
            (log_count_sum - length * math.log10(total) + col("gain")).alias("score"),
        )

    def _score_in_tasks(self, documents: DataFrame) -> DataFrame:
        """Compute each text's log10 network ``gain``, sum of log10 counts (``weight``) and ``rare`` tokens."""
        snapshot = self.snapshot

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            symbol_table, network = snapshot.open()
            log_counts = np.log10(
                np.append(symbol_table.counts, np.zeros(symbol_table.shared))
                + SMOOTHING
            )
            for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
                tokens = TokenSequences.of(chunk["text"])
                starts = lengths_to_offsets(tokens.lengths)[:-1]
                entries = symbol_table.entries_of(tokens.vocabulary)
                is_rare = (entries >= len(symbol_table.words))[tokens.ids]
                n_rare = np.bincount(
                    lengths_to_segment_ids(tokens.lengths)[is_rare],
                    minlength=len(chunk),
                )
                gains = network.log_gains(
                    *symbol_table.spell(tokens, entries, network.context)
                )
                columns = {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": tokens.lengths,
                    "n_known": tokens.lengths - n_rare,
                    "weight": np.add.reduceat(log_counts[entries][tokens.ids], starts),
                    "gain": np.add.reduceat(gains, starts) / math.log(10),
                    "rare": to_list_array(
                        tokens.vocabulary.take(tokens.ids[is_rare]), n_rare
                    ),
                }
                yield pa.record_batch(columns)

        score_fields = "n_tokens bigint, n_known bigint, weight double, gain double, rare array<string>"
        schema = f"{documents.select('doc_id').schema.toDDL()}, {score_fields}"
        return documents.selectExpr("doc_id", VALID_UTF8_TEXT_EXPR).mapInArrow(
            score_partition, schema
        )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 4 * _CHUNK_BYTES):
            tokens = TokenSequences.of(chunk["text"])
            yield pa.record_batch(
                {"token": tokens.vocabulary, "count": np.bincount(tokens.ids)}
            )

    return (
        texts.mapInArrow(count_partition, "token string, count bigint")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _get_top_tokens(counts: LookupTable, limit: int) -> pa.Table:
    """Return the ``limit`` most frequent tokens in order, prefiltering with a cutoff from a log2 count histogram."""
    min_count, running_total = 0, 0
    for min_count, num_tokens in sorted(
        counts.rows.groupBy(degree_bucket("count")).count().collect(), reverse=True
    ):
        if (running_total := running_total + num_tokens) >= limit:
            break
    return (
        counts.rows.filter(col("count") >= min_count)
        .orderBy(desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _hash_suffixes(tokens: pa.Array, num_suffixes: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(tokens, -2).dictionary_encode()
    return (hash_strings(suffixes.dictionary) % np.uint64(num_suffixes)).astype(
        np.int32
    )[suffixes.indices.to_numpy()]


def _compute_symbol_prior(counts: LookupTable, symbol_table: SymbolTable) -> np.ndarray:
    """Return the prior probability of each symbol, from the smoothed counts."""

    def sum_rare_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masses = np.zeros(len(symbol_table.symbols))
        for batch in batches:
            np.add.at(
                masses,
                symbol_table.entries_of(batch["token"]),
                batch["count"].to_numpy() + SMOOTHING,
            )
        shared_entries = len(symbol_table.words) + np.flatnonzero(
            masses[len(symbol_table.words) :]
        )
        yield pa.record_batch({"entry": shared_entries, "mass": masses[shared_entries]})

    masses = np.append(symbol_table.counts, np.zeros(symbol_table.shared)) + SMOOTHING
    if counts.size > len(symbol_table.words):
        rare_masses = counts.rows.mapInArrow(
            sum_rare_counts, "entry bigint, mass double"
        )
        for entry, mass in rare_masses.groupBy("entry").sum("mass").collect():
            masses[entry] += mass
    return masses[np.argsort(symbol_table.symbols)] / masses.sum()


def _train_partitions(
    texts: DataFrame, snapshot: ModelSnapshot, accumulators: np.ndarray, seed: list[int]
) -> DataFrame:
    """Train a copy of the network on each partition and return the parameter updates."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_table, network = snapshot.open()
        trainer = AdagradTrainer(
            network,
            accumulators,
            np.random.default_rng([*seed, TaskContext.get().partitionId()]),
        )
        network = trainer.model
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            tokens = TokenSequences.of(chunk["text"])
            trainer.learn(
                *symbol_table.spell(
                    tokens, symbol_table.entries_of(tokens.vocabulary), network.context
                )
            )
        accumulator_deltas = trainer.squares - accumulators
        for start in range(0, len(accumulator_deltas), BLOCK_ROWS):
            rows = start + np.flatnonzero(
                accumulator_deltas[start : start + BLOCK_ROWS]
            )
            yield pack_updates(
                rows,
                accumulator_deltas[rows],
                network.weights[rows] - snapshot.weights[rows],
            )

    return texts.mapInArrow(train_partition, UPDATES_SCHEMA)
