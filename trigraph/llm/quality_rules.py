"""Quality rules as weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule is a labeling function that votes for a document, votes against it, or abstains. No labels are
needed: expectation-maximization (EM) uses the agreement between rules to estimate each rule's accuracy on
good and bad documents, and documents are scored by their posterior probability of being good. Unlike
requiring every rule to pass, this stops one unreliable rule from rejecting a text that all others accept.

The implementation uses only DataFrame functions. Texts are scanned once and never shuffled, and EM runs
on the counts of distinct vote patterns, of which there are at most ``3**k`` for ``k`` rules.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    exp,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from trigraph.llm._documents import exclude_doc_ids
from trigraph.llm.text_measures import (
    distinct_count,
    non_blank_lines,
    count_matches,
    evaluate_once,
    words,
    count_words_in_repeated_ngrams,
)
from trigraph.plans.scratch import materialize

FOR, ABSTAIN, AGAINST = 1, 0, -1
# Prior accuracy of each rule, and the prior's weight as a pseudo-count of documents. The prior breaks
# the symmetry between the good and bad classes, and keeps estimates away from 0 and 1.
_PRIOR_ACCURACY, _PRIOR_DOCUMENTS = 0.8, 5.0
# Target number of vote patterns per task. One task is usually enough, so an EM step needs no shuffle.
_TASK_PATTERNS = 200_000


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function defined by SQL predicates on the columns of :func:`compute_text_stats`.

    It votes against a document if ``bad`` holds, or else for it if ``good`` holds. It abstains
    otherwise, and on texts with fewer than ``min_words`` words, whose ratios are unreliable.
    """

    name: str
    good: str
    bad: str
    min_words: int = 10

    @property
    def vote(self) -> Column:
        """The rule's vote for a row of text statistics."""
        raw_vote = (
            when(expr(self.bad), AGAINST).when(expr(self.good), FOR).otherwise(ABSTAIN)
        )
        return when(col("n_words") >= max(self.min_words, 1), raw_vote).otherwise(
            ABSTAIN
        )


# Common thresholds for prose in space-delimited languages. Votes are assumed to be independent,
# so the two repetition metrics are combined into one rule.
STANDARD_RULES = (
    LabelingRule(
        "symbols", good="n_symbols < 0.02 * n_words", bad="n_symbols > 0.1 * n_words"
    ),
    LabelingRule(
        "word_length",
        good="word_chars / n_words BETWEEN 3.5 AND 7",
        bad="word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    LabelingRule(
        "letters",
        good="n_non_letters < 0.1 * word_chars",
        bad="n_non_letters > 0.2 * word_chars",
    ),
    LabelingRule(
        "real_words",
        good="n_letterless < 0.05 * n_words",
        bad="n_letterless > 0.2 * n_words",
    ),
    LabelingRule(
        "function_words",
        good="n_short_words > 0.15 * n_words",
        bad="n_short_words < 0.05 * n_words",
        min_words=20,
    ),
    LabelingRule(
        "capitals",
        good="n_capitals < 0.1 * word_chars",
        bad="n_capitals > 0.3 * word_chars",
    ),
    LabelingRule(
        "mark_runs",
        good="n_mark_runs < 0.01 * n_words",
        bad="n_mark_runs > 0.1 * n_words",
    ),
    LabelingRule(
        "sentences",
        good="n_sentences / n_words BETWEEN 0.025 AND 0.2",
        bad="n_words > 80 * (n_sentences + 1)",
    ),
    LabelingRule(
        "line_ends",
        good="n_ended_lines >= 0.9 * n_lines",
        bad="n_ended_lines < 0.5 * n_lines",
    ),
    LabelingRule(
        "variety",
        good="n_distinct > pow(n_words, 0.85)",
        bad="n_distinct < pow(n_words, 0.75)",
    ),
    LabelingRule(
        "repetition",
        good="n_dup_lines < 0.1 * n_lines AND n_repeat_words < 0.05 * n_words",
        bad="n_dup_lines > 0.3 * n_lines OR n_repeat_words > 0.2 * n_words",
    ),
)


@dataclass(frozen=True)
class HardLimits:
    """Limits that override all votes: a minimum word count and a maximum share of words in repeated n-grams."""

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8

    @property
    def broken(self) -> Column:
        """Whether a row of text statistics violates a limit."""
        return expr(
            f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )


@dataclass(frozen=True)
class LabelModel:
    """Estimated rule accuracies. Assumes votes are independent given the label and abstentions are uninformative.

    Attributes:
        good_share: The fraction of good documents among those with at least one vote.
        accuracies: For each rule, in vote order, its accuracy on good documents and its accuracy
            on bad documents, excluding abstentions.
    """

    good_share: float
    accuracies: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(
        cls,
        votes_df: DataFrame,
        names: Sequence[str],
        tolerance: float = 1e-3,
        max_steps: int = 100,
    ) -> LabelModel:
        """Run EM on the ``votes`` column until no estimate changes by more than ``tolerance``, up to ``max_steps``."""
        pattern_counts = (
            votes_df.filter(exists("votes", lambda vote: vote != ABSTAIN))
            .groupBy("votes")
            .count()
        )
        materialized, model = materialize(pattern_counts), cls(
            0.5, dict.fromkeys(names, (_PRIOR_ACCURACY, _PRIOR_ACCURACY))
        )
        if not materialized.count:
            return model
        pattern_counts = materialized.rows.coalesce(
            math.ceil(materialized.count / _TASK_PATTERNS)
        )
        for _ in range(max_steps):
            previous, model = model, model._improved(pattern_counts)
            if (
                max(
                    abs(old - new)
                    for old, new in zip(previous._estimates, model._estimates)
                )
                <= tolerance
            ):
                break
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        log_likelihood_ratios = [
            [
                math.log((1 - good_accuracy) / bad_accuracy),
                0.0,
                math.log(good_accuracy / (1 - bad_accuracy)),
            ]
            for good_accuracy, bad_accuracy in self.accuracies.values()
        ]
        weights = zip_with(
            votes,
            lit(log_likelihood_ratios),
            lambda vote, ratios: ratios[vote - AGAINST],
        )
        prior_log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        return 1 / (
            1
            + exp(-aggregate(weights, prior_log_odds, lambda acc, weight: acc + weight))
        )

    @property
    def _estimates(self) -> list[float]:
        return [
            self.good_share,
            *(accuracy for pair in self.accuracies.values() for accuracy in pair),
        ]

    def _improved(self, pattern_counts: DataFrame) -> LabelModel:
        """Run one EM step: compute expected good and bad counts per vote pattern, then re-estimate the model."""

        def estimate_accuracy(label: str, correct_vote: int) -> Column:
            correct = expr(f"sum(if(vote = {correct_vote}, {label}, 0))")
            total = expr(f"sum(abs(vote) * {label})")
            return (correct + _PRIOR_ACCURACY * _PRIOR_DOCUMENTS) / (
                total + _PRIOR_DOCUMENTS
            )

        expected_counts = pattern_counts.withColumn(
            "good", col("count") * self.posterior(col("votes"))
        )
        by_rule = expected_counts.selectExpr(
            "good", "count - good AS bad", "posexplode(votes) AS (rule, vote)"
        ).groupBy("rule")
        good_share = expr("(sum(good) + 1) / (sum(good + bad) + 2) AS good_share")
        rule_stats = sorted(
            by_rule.agg(
                good_share,
                estimate_accuracy("good", FOR),
                estimate_accuracy("bad", AGAINST),
            ).collect()
        )
        return LabelModel(
            rule_stats[0].good_share,
            {name: row[-2:] for name, row in zip(self.accuracies, rule_stats)},
        )


def compute_text_stats(documents: DataFrame, repeat_window: int = 8) -> DataFrame:
    """Compute the counts used by the rules for each ``doc_id, text`` row. All counts are 0 for a null text.

    Words are delimited by ASCII whitespace. Of the ``n_words``, ``n_distinct`` are distinct,
    ``n_short_words`` consist of one to three letters, ``n_letterless`` have no letter, and ``n_repeat_words``
    are in a repeated n-gram of ``repeat_window`` words. Of their ``word_chars`` code points,
    ``n_symbols`` are in ``#*$%&|<>``, ``n_non_letters`` are not letters and ``n_capitals`` are uppercase.
    ``n_sentences`` counts sentence terminators and ``n_mark_runs`` counts punctuation runs. Of the ``n_lines``
    non-blank lines, ``n_dup_lines`` duplicate an earlier line and ``n_ended_lines`` end with terminal punctuation.
    """

    def build_stats_struct(text: Column, parsed: Column) -> Column:
        tokens = parsed["words"]
        lines = parsed["lines"]
        remaining_chars = parsed["rest"]
        padded_text = concat(lit(" "), array_join(tokens, " "), lit(" "))
        counts = {
            "n_words": size(tokens),
            "n_distinct": distinct_count(tokens),
            "n_short_words": count_matches(padded_text, r" \p{L}{1,3}+(?= )"),
            "n_letterless": count_matches(padded_text, r" [^\p{L} ]++(?= )"),
            "n_repeat_words": count_words_in_repeated_ngrams(tokens, repeat_window),
            "n_mark_runs": count_matches(
                text, r"\p{Punct}(?:\p{Punct}{2,}+|(?<=[!?])[!?])"
            ),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": count_matches(remaining_chars, "[#*$%&|<>]"),
            "n_non_letters": count_matches(remaining_chars, r"[^\p{L}\p{M}\s]"),
            "n_capitals": count_matches(remaining_chars, r"\p{Lu}"),
            "n_sentences": count_matches(text, r"[.!?](?!\S)"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - distinct_count(lines),
            "n_ended_lines": count_matches(
                text, r"""(?md)[.!?]["')\p{Pf}]*+[\x20\t\r]*+$"""
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def analyze_text(text: Column) -> Column:
        # Strip lowercase ASCII letters and spaces so that the character counts scan a much shorter string.
        remaining_chars = regexp_replace(text, "[a-z ]++", "").alias("rest")
        parsed = struct(
            words(text).alias("words"),
            non_blank_lines(text).alias("lines"),
            remaining_chars,
        )
        return evaluate_once(parsed, partial(build_stats_struct, text))

    text = make_valid_utf8(coalesce("text", lit("")))
    return documents.select("doc_id", inline(transform(array(text), analyze_text)))


def evaluate_documents(
    documents: DataFrame,
    rules: Sequence[LabelingRule] = STANDARD_RULES,
    limits: HardLimits = HardLimits(),
    threshold: float = 0.5,
    model: LabelModel | None = None,
) -> tuple[DataFrame, LabelModel]:
    """Score each ``doc_id, text`` row with ``model``, fitting one on all rows if none is given.

    Returns the scored rows and the model. The rows have the columns of :func:`compute_text_stats` plus
    ``votes``, the posterior ``quality``, ``base_failed`` (a hard limit is violated) and ``kept`` (no
    limit is violated and the quality is greater than or equal to ``threshold``).

    Null and empty texts have no words, get no votes and fail the minimum word count. Duplicate rows and
    null ids are scored individually, and each contributes to the fit. Long texts are processed whole, using
    tens of bytes of memory per input byte. Extra columns are ignored. Empty input returns no rows and a
    model with the same accuracy for every rule.
    """
    names = [rule.name for rule in rules]
    if (
        not names
        or len(set(names)) < len(names)
        or model
        and list(model.accuracies) != names
    ):
        raise ValueError(
            "expected rules with distinct names, and a model of just those rules"
        )
    stats_df = compute_text_stats(documents, limits.repeat_window)
    votes_df = materialize(
        stats_df.withColumn("votes", array(*(rule.vote for rule in rules)))
    ).rows
    model = model or LabelModel.fit(votes_df, names)
    scored_df = votes_df.withColumns(
        {"quality": model.posterior(col("votes")), "base_failed": limits.broken}
    )
    return (
        scored_df.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= threshold)
        ),
        model,
    )


def drop_rejected(documents: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` has any row in ``scored_df`` with ``kept`` false, preserving all columns."""
    return exclude_doc_ids(documents, scored_df.filter("NOT kept"))
