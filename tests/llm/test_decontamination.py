"""Test that q-gram filtering with banded alignment exactly matches full alignment. Texts are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest

from tests.helpers import make_df, rows_of
from tests.llm.helpers import (
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from trigraph.llm import decontamination, queries
from trigraph.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contaminated_passages,
    flag_contamination,
    find_short_items,
)

BENCHMARK_ITEM = prose(0, 40)


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, "item_id bigint, text string")


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    costs = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_costs, costs = costs, [costs[0] + 1]
        for pos, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[pos] + (passage_char != text_char),
                    prev_costs[pos + 1] + 1,
                    costs[pos] + 1,
                )
            )
    return min(costs)


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "\xe9"])
    return "".join(chars)


@pytest.mark.parametrize("hits_at_once", [1 << 21, 50])
@pytest.mark.parametrize(
    "rule",
    [MatchRule(24, 8, 0.2, 3), MatchRule(40, 12, 0.1, 6), MatchRule(16, 16, 0, 16)],
)
def test_scan_finds_exactly_the_matches_within_edit_budget(
    monkeypatch, rule, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(3)

    def random_text(length):
        return "".join(rng.choices("ab\xe9\N{SNOWMAN}", k=length))

    passages = [
        random_text(rng.randint(rule.min_bytes, rule.passage_chars)) for _ in range(7)
    ]
    passages.append("a" * rule.passage_chars)
    texts = [
        random_text(rng.choice([0, 0, 30]))
        + apply_random_edits(rng.choice(passages), rng.randrange(7), rng)
        + random_text(n % 2 * 20)
        for n in range(120)
    ]
    index = decontamination._QGramIndex.of(pa.array(passages), pa.array(passages), rule)
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    matches = pa.Table.from_batches(index.scan([batch])).to_pylist()
    assert {(row["doc_id"], row["item_id"]): row["edits"] for row in matches} == {
        (doc_id, passage): edits
        for doc_id, text in enumerate(texts)
        for passage, budget in zip(passages, index.budgets)
        if (edits := min_substring_edit_distance(passage, text)) <= budget
    }
    for row in matches:
        assert (
            min_substring_edit_distance(
                row["item_id"], texts[row["doc_id"]][row["start"] : row["stop"]]
            )
            == row["edits"]
        )


@pytest.mark.parametrize("hits_at_once", [1 << 21, 50])
def test_scan_matches_full_alignment_for_every_offset_and_length(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rule = MatchRule(16, 8, 0.2, 3, quote_chars=11)
    rng = random.Random(5)
    items = ["".join(rng.choices("abc\xe9", k=length)) for length in (9, 15, 30)] + [
        "ab" * 10
    ]
    texts = [
        apply_random_edits(("".join(items) * 2)[start : start + 20], start % 6, rng)
        for start in range(74)
    ]
    expected = {}
    for (doc_id, text), item in product(enumerate(texts), items):
        for start, length in product(range(len(item)), range(min(len(item), 11), 17)):
            if (
                start + length <= len(item)
                and (edits := min_substring_edit_distance(item[start:][:length], text))
                <= length // 5
            ):
                key = doc_id, item, start // 4
                expected[key] = min(edits, expected.get(key, edits))
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    index = decontamination._QGramIndex.of(pa.array(items), pa.array(items), rule)
    matches = pa.Table.from_batches(index.scan([batch])).to_pylist()
    assert sorted(
        (row["doc_id"], row["item_id"], row["edits"]) for row in matches
    ) == sorted((doc_id, item, edits) for (doc_id, item, _), edits in expected.items())


@pytest.mark.parametrize(
    ("length", "edits"), [(50, 0), (50, 4), (58, 5), (69, 6), (80, 3), (80, 7)]
)
def test_drops_quotes_regardless_of_offset_and_edit_positions(spark, length, edits):
    item = BENCHMARK_ITEM.replace(" ", "-")
    rng = random.Random(length)
    quotes = [
        "".join(
            "#" if pos in edit_positions else char
            for pos, char in enumerate(item[start : start + length])
        )
        for start in range(len(item) - length + 1)
        for edit_positions in (
            rng.sample(range(length), edits),
            range(length // 2, length // 2 + edits),
        )
    ]
    docs = documents(
        spark, [f"{prose(1, 20)} {quote} {prose(2, 20)}" for quote in ["", *quotes]]
    )
    assert rows_of(
        drop_contaminated(docs, make_benchmark_df(spark, [(1, item)])).select("doc_id")
    ) == [(0,)]


def test_span_offsets_refer_to_original_text(spark):
    quote = BENCHMARK_ITEM[:60].strip().upper().replace(" ", " \n\t")
    text = f"  \N{GRINNING FACE}\n\n{quote}  end"
    matches_df = find_contaminated_passages(
        documents(spark, [text]), make_benchmark_df(spark, [(7, BENCHMARK_ITEM[:60])])
    )
    assert rows_of(matches_df) == [(0, 7, 0, 5, 5 + len(quote))]


def test_flags_full_partial_and_edited_quotes_and_keeps_clean_documents(spark):
    contaminated_texts = [
        BENCHMARK_ITEM,
        f"{prose(1, 200_000)} {BENCHMARK_ITEM}",
        BENCHMARK_ITEM[50:175],
        apply_random_edits(BENCHMARK_ITEM, 10, random.Random(1)),
    ]
    clean_texts = [
        None,
        "",
        " \n",
        prose(2, 500),
        BENCHMARK_ITEM[:45],
        BENCHMARK_ITEM[45:90],
        "far too short",
        "a" * 300_000,
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (2, None),
            (3, ""),
            (4, "too short"),
        ],
    )
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *contaminated_texts,
                *clean_texts,
                (0, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
            ],
        )
    )
    flagged = [
        (doc_id, n_items)
        for doc_id, is_contaminated, n_items, _ in rows_of(
            flag_contamination(docs, benchmark_df)
        )
        if is_contaminated
    ]
    assert flagged == [(0, 2), (0, 2), (1, 2), (2, 2), (3, 2), (None, 2)]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (
        clean_df.columns == docs.columns
        and [row[1] for row in rows_of(clean_df)] == clean_texts
    )


def test_short_items_require_full_match(spark):
    items = [
        "Who wrote the novel Beloved?",
        "谁写了红楼梦？",
        "长江是中国最长的河流，它的源头在哪一个省？",
        "Yes.",
    ]
    texts_with_items = [f"{prose(1, 9)} {item}{prose(2, 9)}" for item in items]
    docs = documents(
        spark,
        [
            *items,
            *texts_with_items,
            "\n YES. ",
            "Who wrote the novel?",
            "谁写了西游记？",
            None,
        ],
    )
    benchmark_df = make_benchmark_df(spark, list(enumerate(items)))
    prefix_length = len(prose(1, 9)) + 1
    assert rows_of(find_contaminated_passages(docs, benchmark_df)) == [
        *((n, n, 0, 0, len(item)) for n, item in enumerate(items)),
        *(
            (4 + n, n, 0, prefix_length, prefix_length + len(item))
            for n, item in enumerate(items[:3])
        ),
        (8, 3, 0, 2, 6),
    ]
    assert rows_of(find_short_items(benchmark_df)) == [(3, "yes.")]


def test_splitting_benchmark_across_scans_gives_same_matches(spark):
    items = [(item_id, prose(item_id, 30)) for item_id in range(20)]
    docs = documents(spark, items)
    benchmark_df = make_benchmark_df(spark, items)
    matches = rows_of(find_contaminated_passages(docs, benchmark_df, index_chars=2000))
    assert matches == rows_of(find_contaminated_passages(docs, benchmark_df)) and {
        row[:2] for row in matches
    } == {(n, n) for n in range(20)}


def test_empty_tables(spark):
    assert (
        flag_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )
    assert rows_of(
        flag_contamination(
            documents(spark, [BENCHMARK_ITEM]), make_benchmark_df(spark, [])
        )
    ) == [(0, False, 0, 0)]


def test_job_flags_documents_containing_benchmark_items(spark, larger_dir):
    items = [row["text"].lower() for row in read_sample_rows(larger_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].lower()
        for row in read_sample_rows(larger_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    flags_df = queries.benchmark_contamination(spark, larger_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(flags_df.collect()) == expected
