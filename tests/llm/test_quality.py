"""Tests the quality classifier's gradients, attention and held-out accuracy. Low-quality texts are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import make_df, rows_of
from tests.llm.helpers import (
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from trigraph.llm import quality, queries
from trigraph.llm.quality import (
    PASSAGE_WORDS,
    PassageBags,
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, quality int")


def make_text_with_noisy_passage(seed, num_passages, noisy_index):
    passages = [prose(f"{seed}/{i}", PASSAGE_WORDS) for i in range(num_passages)]
    return " ".join(
        passage.replace(" ", "$$ ") if i == noisy_index else passage
        for i, passage in enumerate(passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where each odd-numbered document has one noisy passage out of eight."""
    texts = [
        make_text_with_noisy_passage(
            n, 8, random.Random(n).randrange(8) if n % 2 else None
        )
        for n in range(120)
    ]
    return fit_quality_model(
        documents(spark, texts),
        make_labels_df(spark, [(n, 1 - n % 2) for n in range(120)]),
    )


def test_gradients_match_finite_differences():
    bags = PassageBags.of(
        pa.array([prose(1, 200), None, make_text_with_noisy_passage(2, 3, 1)])
    )
    targets = np.array([1, 0, 0])
    initial_model = QualityModel.train(bags, targets, steps=0)
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.2, value.shape)
        for name, value in initial_model.weights.items()
    }

    def compute_loss(name, delta):
        perturbed_model = QualityModel(
            initial_model.center,
            initial_model.scale,
            weights | {name: weights[name] + delta},
        )
        return -np.log(
            np.abs(1 - targets - perturbed_model.evaluate(bags).scores)
        ).mean()

    for name, gradient in (
        QualityModel(initial_model.center, initial_model.scale, weights)
        .gradients(bags, targets)
        .items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-3
        )


def test_scores_match_reference_gated_attention(spark, model):
    texts = [make_text_with_noisy_passage(1, 3, 1), None, prose(2, 70), prose(3, 5)]
    w = model.weights
    expected = []
    for text in texts:
        bag = PassageBags.of(pa.array([text], pa.string()))
        pooled = 0
        total_weight = 0
        for features, words in zip(bag.features, bag.words):
            inputs = np.concatenate(
                [
                    w["embedding"][:, words].mean(axis=1),
                    (features - model.center) / model.scale,
                ]
            )
            encoded = np.tanh(inputs.astype(float) @ w["encoder"] + w["encoder_bias"])
            weight = np.exp(
                np.tanh(encoded @ w["content"])
                / (1 + np.exp(-encoded @ w["gate"]))
                @ w["relevance"]
            )
            pooled = pooled + weight * encoded
            total_weight = total_weight + weight
        expected.append(
            1 / (1 + np.exp(-pooled / total_weight @ w["output"] - w["output_bias"][0]))
        )
    assert [
        row[-1] for row in rows_of(score_quality(documents(spark, texts), model))
    ] == pytest.approx(expected, 1e-3)


def test_attention_peaks_on_trailing_noisy_passage(spark, model):
    docs = documents(
        spark,
        [
            make_text_with_noisy_passage("new", 12, 11),
            make_text_with_noisy_passage("new", 12, None),
        ],
    )
    (_, noisy_score, attention), (_, clean_score, _) = rows_of(
        docs.select("doc_id", model.score("text"), model.attention("text"))
    )
    assert (
        noisy_score < 0.5 < clean_score
        and np.argmax(attention) == 11
        and sum(attention) == pytest.approx(1, abs=1e-5)
    )
    assert [row.doc_id for row in drop_low_quality(docs, model).collect()] == [1]


def test_learns_label_determined_by_single_word():
    # The two marker words are anagrams, so only their embeddings distinguish them.
    bags = PassageBags.of(
        pa.array([prose(n, 40) + [" silent", " listen"][n % 2] * 4 for n in range(400)])
    )
    targets = np.arange(400) % 2
    fitted_model = QualityModel.train(
        bags.take(np.arange(300)), targets[:300], steps=500
    )
    assert (
        np.mean(fitted_model.evaluate(bags).scores[300:].round() == targets[300:]) > 0.9
    )


def test_scores_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, [None, "", " \n", "x" * 500_000, prose(0, 200_000), (None, "a")]
        )
    )
    scored_df = score_quality(docs, model)
    scores = [score for _, score in rows_of(scored_df.select("doc_id", "score"))]
    assert (
        scored_df.columns == docs.columns
        and all(0 <= score <= 1 for score in scores)
        and scores[4] > 0.5
    )
    assert (
        scores[:3] == pytest.approx([scores[0]] * 3)
        and score_quality(docs.limit(0), model).collect() == []
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        (
            [
                (0, 1),
                (0, 1),
                (1, 1),
                (2, 0),
                (2, 1),
                (3, None),
                (3, 7),
                (None, 0),
                (99, 0),
            ],
            0.75,
        ),
    ],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = documents(spark, ["a", None, "c", "d", (0, "a")])
    fitted_model = fit_quality_model(docs, make_labels_df(spark, labels))
    assert [
        row.score for row in score_quality(docs, fitted_model).collect()
    ] == pytest.approx([score] * 5)


def test_training_sample_respects_document_and_passage_limits(spark):
    docs = documents(
        spark, [prose(n, PASSAGE_WORDS * (2 if n else 500)) for n in range(40)]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(40)])
    assert (
        len(
            quality._sample_training_data(
                docs, labels_df, max_documents=9, max_passages=1000, seed=0
            )[1]
        )
        == 9
    )
    assert (
        len(
            quality._sample_training_data(
                docs, labels_df, max_documents=99, max_passages=21, seed=0
            )[0].features
        )
        == 20
    )


def test_job_is_accurate_on_held_out_labels(spark, larger_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, larger_dir).collect()
    }
    assert len(scores) == len(read_sample_rows(larger_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    for label in (0, 1):
        doc_ids = [
            row["doc_id"]
            for row in read_sample_rows(larger_dir, "labels")
            if row["quality"] == label
        ]
        assert (
            np.mean(
                [
                    scores[doc_id].predicted == label
                    for doc_id in doc_ids
                    if scores[doc_id].held_out
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    spark.read.parquet(f"{sample_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_quality = labels_df["quality"].bitwiseXOR(queries.held_out(3).cast("int"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert rows_of(queries.quality_scores(spark, str(tmp_path))) == rows_of(
        queries.quality_scores(spark, sample_dir)
    )
