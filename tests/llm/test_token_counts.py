"""Token counts from the shared trie match a reference that segments each full text independently."""

from __future__ import annotations

import os
from unittest.mock import patch

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import get_executed_plan, rows_of
from tests.llm.helpers import documents, read_sample_rows, with_conflicting_columns
from trigraph.llm import queries
from trigraph.llm.token_counts import UnigramModel, count_tokens, read_pieces


def reference_token_count(text, pieces):
    """Return the token count of the highest-scoring byte segmentation, breaking ties by fewest tokens."""
    scores = {
        bytes([byte]): min(pieces.values(), default=0) - 10 for byte in range(256)
    }
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    data, best = text.encode(), [(0, 0)]
    for stop in range(1, len(data) + 1):
        valid_starts = [start for start in range(stop) if data[start:stop] in scores]
        best.append(
            max(
                (best[start][0] + scores[data[start:stop]], best[start][1] - 1)
                for start in valid_starts
            )
        )
    return -best[-1][1]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab \xe9", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        max_size=15,
    ),
    st.lists(st.text("ab \xe9\N{SNOWMAN}", max_size=14), max_size=8),
)
def test_counts_match_reference_segmentation(pieces, texts):
    counts = UnigramModel.of(pieces).count(pa.array(texts, pa.string()))
    assert counts.to_pylist() == [reference_token_count(text, pieces) for text in texts]


@settings(deadline=None, max_examples=25)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5),
        st.integers(-6, -1).map(float),
        max_size=15,
    ),
    st.text("ab", min_size=250, max_size=260),
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=20),
)
def test_long_pre_tokens_with_shared_prefix_are_counted_exactly(
    pieces, prefix, suffixes
):
    pieces = dict.fromkeys(["aa", "ab", "ba", "bb"], -4.0) | pieces
    texts = [prefix + suffix for suffix in suffixes]
    assert UnigramModel.of(pieces).count(pa.array(texts)).to_pylist() == [
        reference_token_count(text, pieces) for text in texts
    ]


def test_long_pre_token_does_not_descend_one_trie_level_per_byte():
    model = UnigramModel.of({"a": -1.0, "aaaa": -1.5})
    with patch.object(
        UnigramModel, "_descend", autospec=True, side_effect=UnigramModel._descend
    ) as descend_spy:
        assert model.count(
            pa.array(["a" * 200_001, "a" * 200_000, "a"])
        ).to_pylist() == [50_001, 50_000, 1]
    assert descend_spy.call_count < 1000


def test_count_tokens_handles_edge_case_rows(spark):
    model = UnigramModel.of({" ": -1.0, "a": -1.0, "aa": -1.5, " a": -1.25}, prefix=" ")
    texts = [
        None,
        "",
        " ",
        "\N{SNOWMAN}",
        "a" * 20_001,
        " ".join(["aaa"] * 300_000),
        (9, "a"),
        (9, "a"),
        (None, "a"),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "'old' AS n_tokens"
    )
    result_df = count_tokens(docs_df, model)
    assert result_df.columns == docs_df.columns and "Exchange" not in get_executed_plan(
        result_df
    )
    assert [row[-1] for row in rows_of(result_df)] == [
        0,
        0,
        2,
        4,
        10_001,
        600_000,
        1,
        1,
        1,
    ]
    assert count_tokens(docs_df.limit(0), model).collect() == []


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR names no folder of vocabularies",
)
def test_job_matches_independent_unigram_tokenizer(spark, larger_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    pieces = read_pieces(path)
    byte_fallback_pieces = [
        (f"<0x{byte:02X}>", min(pieces.values())) for byte in range(256)
    ]
    unigram = tokenizers.models.Unigram(
        [("<unk>", 0.0), *byte_fallback_pieces, *pieces.items()], 0, byte_fallback=True
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(larger_dir, "documents")
    }
    counts = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, larger_dir).collect()
    }
    assert counts == {
        doc_id: len(unigram.tokenize(f" {text}")) for doc_id, text in texts.items()
    }
    sentencepiece_ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(
        list(texts.values())
    )
    assert sum(counts.values()) == pytest.approx(
        sum(map(len, sentencepiece_ids)), rel=0.03
    )
