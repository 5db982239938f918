"""A document quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Labels apply to whole documents, but low-quality content may be only a small part of one, so each
document is modeled as a bag of passages. Each passage is encoded from its surface statistics and
learned word embeddings, the encodings are pooled with gated attention, and the result is scored.
The attention is learned from the document labels alone.

The model is fitted on a bounded sample. Scoring is a scan that covers every passage of every text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from trigraph.llm._arrays import (
    lengths_to_offsets,
    hash_strings,
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    sigmoid,
    get_string_buffers,
)
from trigraph.llm._texts import TokenizedTexts, iter_text_chunks, make_text_udf
from trigraph.plans.scratch import materialize, scratch_scope
from trigraph.plans.skew import with_join_hint

PASSAGE_WORDS = 64
# Each ASCII code has its own class; other bytes are grouped by their top four bits.
_BYTE_TO_CLASS = np.concatenate([np.arange(128), 128 + np.arange(128) // 16])
_NUM_BYTE_CLASSES = int(_BYTE_TO_CLASS.max()) + 1
_NUM_FEATURES = _NUM_BYTE_CLASSES + 6
# Words are hashed into this many embedding buckets. Bucket 0 is reserved for padding short passages.
_WORD_HASH_BUCKETS = 1 << 14
_EMBEDDING, _HIDDEN, _ATTENTION = 2, 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class PassageBags:
    """Documents as bags of passages: ``features`` and hashed ``words`` per passage, ``sizes`` per document."""

    features: np.ndarray
    words: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PassageBags:
        """Split each text evenly into passages of up to 64 words. A text without words is one empty passage."""
        tokens = TokenizedTexts.of(texts, fold_case=False)
        sizes = np.maximum(-(-tokens.lengths // PASSAGE_WORDS), 1)
        num_passages = int(sizes.sum())
        text_ids = lengths_to_segment_ids(tokens.lengths)
        passage_ids = (
            lengths_to_offsets(sizes)[text_ids]
            + concat_ranges(0, tokens.lengths)
            * sizes[text_ids]
            // tokens.lengths[text_ids]
        )

        data, offsets = get_string_buffers(tokens.vocabulary.take(tokens.ids))
        word_bytes = np.diff(offsets)
        bin_indices = np.repeat(
            passage_ids * _NUM_BYTE_CLASSES, word_bytes
        ) + _BYTE_TO_CLASS.take(data)
        histogram = (
            np.bincount(bin_indices, minlength=num_passages * _NUM_BYTE_CLASSES)
            .reshape(num_passages, -1)
            .astype(np.float32)
        )
        byte_features = np.sqrt(
            histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)
        )

        n_words = np.bincount(passage_ids, minlength=num_passages)

        def mean_per_passage(values: np.ndarray) -> np.ndarray:
            return np.bincount(passage_ids, values, num_passages) / np.maximum(
                n_words, 1
            )

        word_ids = tokens.ids.astype(np.int64)
        vocab_size = len(tokens.vocabulary) + 1
        previous_ids = np.where(
            run_start_mask(text_ids), vocab_size - 1, np.roll(word_ids, 1)
        )
        log_length = np.log1p(word_bytes)
        statistics = [
            np.log1p(n_words),
            mean_per_passage(log_length),
            mean_per_passage(np.square(log_length)),
            mean_per_passage(word_ids == previous_ids),
            mean_per_passage(_duplicate_mask(passage_ids * vocab_size + word_ids)),
            mean_per_passage(
                _duplicate_mask(
                    (text_ids * vocab_size + previous_ids) * vocab_size + word_ids
                )
            ),
        ]
        hash_buckets = 1 + (
            hash_strings(tokens.vocabulary) % np.uint64(_WORD_HASH_BUCKETS - 1)
        ).astype(np.int16)
        hashed_words = np.zeros((num_passages, PASSAGE_WORDS), np.int16)
        hashed_words[np.arange(PASSAGE_WORDS) < n_words[:, None]] = hash_buckets[
            word_ids
        ]
        return cls(
            np.column_stack([byte_features, np.array(statistics, np.float32).T]),
            hashed_words,
            sizes,
        )

    def take(self, doc_indices: np.ndarray) -> PassageBags:
        """Return the bags of the documents at the given indices."""
        sizes = self.sizes[doc_indices]
        passage_indices = concat_ranges(
            lengths_to_offsets(self.sizes)[doc_indices], sizes
        )
        return PassageBags(
            self.features[passage_indices], self.words[passage_indices], sizes
        )


@dataclass(frozen=True)
class QualityModel:
    """The network's ``weights``, and the ``center`` and ``scale`` that standardize its input."""

    center: np.ndarray
    scale: np.ndarray
    weights: Mapping[str, np.ndarray]

    @classmethod
    def train(
        cls, bags: PassageBags, targets: np.ndarray, steps: int = 1500, seed: int = 0
    ) -> QualityModel:
        """Minimize the cross-entropy of the bags' scores with AdamW."""
        rng = np.random.default_rng(seed)
        num_positive = int(targets.sum())
        weights = _init_weights(
            rng, prior=math.log((num_positive + 1) / (len(targets) - num_positive + 1))
        )
        if num_positive in (0, len(targets)):
            return cls(
                np.zeros(_NUM_FEATURES, np.float32),
                np.ones(_NUM_FEATURES, np.float32),
                weights,
            )
        # Floor the scale so that a character that is rare in the sample cannot dominate the other features.
        scale = np.array(
            [max(column.astype(np.float32).std(), 0.1) for column in bags.features.T],
            np.float32,
        )
        model = cls(
            bags.features.mean(axis=0, dtype=np.float64).astype(np.float32),
            scale,
            weights,
        )
        moments = {
            name: np.zeros((2, *value.shape), np.float32)
            for name, value in weights.items()
        }
        for step in range(1, steps + 1):
            batch_indices = rng.choice(
                len(targets), min(_BAGS_PER_STEP, len(targets)), replace=False
            )
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            for name, gradient in model.gradients(
                bags.take(batch_indices), targets[batch_indices]
            ).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (np.square(gradient) - second_moment)
                direction = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-6)
                )
                weights[name] -= learning_rate * (
                    direction + _WEIGHT_DECAY * weights[name]
                )
        return model

    def evaluate(self, bags: PassageBags) -> Activations:
        """Run the forward pass and return its activations."""
        w = self.weights
        starts = lengths_to_offsets(bags.sizes)[:-1]
        bag_ids = lengths_to_segment_ids(bags.sizes)
        mean_embeddings = [
            values.take(bags.words).mean(axis=1) for values in w["embedding"]
        ]
        inputs = np.column_stack(
            [*mean_embeddings, (bags.features - self.center) / self.scale]
        )
        encoded = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = sigmoid(encoded @ w["gate"])
        relevance = (content * gate) @ w["relevance"]
        attention = np.exp(relevance - np.maximum.reduceat(relevance, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = sigmoid((pooled @ w["output"] + w["output_bias"]).astype(np.float64))
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, bags: PassageBags, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the bags' mean cross-entropy with respect to each weight."""
        w = self.weights
        activations = self.evaluate(bags)
        bag_ids = lengths_to_segment_ids(bags.sizes)
        d_logit = ((activations.scores - targets) / len(targets)).astype(
            activations.pooled.dtype
        )
        d_weighted = d_logit[bag_ids] * activations.attention
        d_relevance = d_weighted * (
            (activations.encoded - activations.pooled[bag_ids]) @ w["output"]
        )
        d_gated = d_relevance[:, None] * w["relevance"]
        d_content = d_gated * activations.gate * (1 - np.square(activations.content))
        d_gate = (
            d_gated * activations.content * activations.gate * (1 - activations.gate)
        )
        d_encoded = (
            d_weighted[:, None] * w["output"]
            + d_content @ w["content"].T
            + d_gate @ w["gate"].T
        )
        d_encoded *= 1 - np.square(activations.encoded)
        d_words = np.repeat(
            w["encoder"][:_EMBEDDING] @ d_encoded.T / PASSAGE_WORDS,
            PASSAGE_WORDS,
            axis=1,
        )
        return {
            "embedding": np.array(
                [
                    np.bincount(bags.words.ravel(), values, _WORD_HASH_BUCKETS)
                    for values in d_words
                ]
            ),
            "encoder": activations.inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": activations.encoded.T @ d_content,
            "gate": activations.encoded.T @ d_gate,
            "relevance": (activations.content * activations.gate).T @ d_relevance,
            "output": activations.pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null counts as empty, and empty texts are scored too."""
        return make_text_udf(
            lambda texts: pa.array(self.evaluate(PassageBags.of(texts)).scores),
            "double",
        )(text)

    def attention(self, text: Column | str) -> Column:
        """Return the attention weight of each passage of a text, to help explain its score."""

        def compute_attention(texts: pa.Array) -> pa.Array:
            bags = PassageBags.of(texts)
            return to_list_array(self.evaluate(bags).attention, bags.sizes)

        return make_text_udf(compute_attention, "array<float>")(text)


@dataclass(frozen=True)
class Activations:
    """Forward-pass outputs: ``pooled`` and ``scores`` per document, the others per passage."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    seed: int = 0,
) -> QualityModel:
    """Train a model on documents ``doc_id, text`` and labels ``doc_id, quality``, where 1 is good and 0 is bad.

    The sample is drawn by a hash of the ids and has at most ``max_documents`` labeled documents and
    ``max_passages`` passages. Null ids, other label values and ids with conflicting labels are skipped,
    and duplicate rows count once. Without examples of both classes, every text is scored with the
    smoothed positive rate, which is 0.5 if there are no labels at all.
    """
    return QualityModel.train(
        *_sample_training_data(documents, labels, max_documents, max_passages, seed),
        seed=seed,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` for each ``text``. All rows and columns are preserved, but an existing ``score`` is replaced.

    A null text is scored as an empty one, and identical texts get the same score. A very long text is
    scored whole, using tens of bytes of memory per input byte. Empty input returns no rows.
    """
    return documents.withColumn("score", model.score("text"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``threshold``, preserving all columns."""
    return documents.filter(model.score("text") >= threshold)


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    # Dictionary encoding numbers keys in order of first appearance, so a new key raises the running maximum.
    return ~run_start_mask(
        np.maximum.accumulate(pa.array(keys).dictionary_encode().indices.to_numpy())
    )


def _init_weights(rng: np.random.Generator, prior: float) -> dict[str, np.ndarray]:
    weights = {
        "embedding": np.zeros((_EMBEDDING, _WORD_HASH_BUCKETS)),
        "encoder": rng.normal(0, 0.02, (_EMBEDDING + _NUM_FEATURES, _HIDDEN)),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
        "gate": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
        "relevance": np.zeros(_ATTENTION),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.array([prior]),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_passages: int,
    seed: int,
) -> tuple[PassageBags, np.ndarray]:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            bags = PassageBags.of(chunk["text"])
            # float16 halves the sample's memory use. Spark has no such type, so reinterpret the bits as int16.
            features = to_list_array(
                bags.features.astype(np.float16).ravel().view(np.int16),
                bags.sizes * _NUM_FEATURES,
            )
            words = to_list_array(bags.words.ravel(), bags.sizes * PASSAGE_WORDS)
            passthrough_columns = {"draw": chunk["draw"], "target": chunk["target"]}
            yield pa.record_batch(
                passthrough_columns
                | {"passages": bags.sizes, "features": features, "words": words}
            )

    schema = "draw bigint, target int, passages bigint, features array<smallint>, words array<smallint>"
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality"), F.max("quality"))
    )
    valid_labels = valid_labels.toDF("doc_id", "low", "high").filter("low = high")
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    keyed_labels = valid_labels.select(
        "doc_id",
        xxhash64("doc_id", lit(seed)).alias("draw"),
        expr("int(low) AS target"),
    )
    with scratch_scope():
        sampled_labels = materialize(keyed_labels.orderBy("draw").limit(max_documents))
        examples = (
            documents.select("doc_id", "text")
            .join(with_join_hint(sampled_labels.rows, sampled_labels.count), "doc_id")
            .distinct()
        )
        featurized = materialize(examples.mapInArrow(featurize_batches, schema)).rows
        eligible_docs = (
            featurized.groupBy("draw")
            .agg(F.sum("passages").alias("size"))
            .filter(col("size") <= max_passages)
        )
        running_totals = eligible_docs.select(
            "draw", F.sum("size").over(Window.orderBy("draw")).alias("total")
        )
        within_budget = with_join_hint(
            running_totals.filter(col("total") <= max_passages), sampled_labels.count
        )
        sample = (
            featurized.join(within_budget, "draw", "semi")
            .withColumn("tie", xxhash64("features"))
            .toArrow()
        )
    # Sort the rows while copying them out, so that at most two copies of the sample are in memory.
    order = np.lexsort((sample["tie"].to_numpy(), sample["draw"].to_numpy()))

    def to_sorted_matrix(column_name: str, width: int) -> np.ndarray:
        rows = [row.values.to_numpy() for row in sample[column_name]]
        return np.concatenate(
            [np.empty(0, np.int16), *(rows[index] for index in order)]
        ).reshape(-1, width)

    features = to_sorted_matrix("features", _NUM_FEATURES).view(np.float16)
    words = to_sorted_matrix("words", PASSAGE_WORDS)
    return (
        PassageBags(features, words, sample["passages"].to_numpy()[order]),
        sample["target"].to_numpy()[order],
    )
