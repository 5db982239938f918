"""Text statistics as column expressions. They use only built-in Spark functions and need no shuffle."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    get,
    least,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Java regexes treat only ASCII whitespace as whitespace: the space and code points 9 to 13.
WORD_PATTERN = r"\S+"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it in a higher-order function."""
    return transform(array(value), func)[0]


def words(text: Column) -> Column:
    """Split a non-null text into words on ASCII whitespace."""
    # Splitting on a single character skips the regex engine and is several times faster than regex extraction.
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def count_matches(text: Column, pattern: str) -> Column:
    """Count the regex matches in a non-null text. ``pattern`` must consume at least one character."""
    return (size(split(text, pattern)) - 1).cast("bigint")


def non_blank_lines(text: Column) -> Column:
    """Split a text on line feeds and drop the blank lines."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def distinct_count(values: Column) -> Column:
    """Count the distinct values in an array of strings or numbers."""
    return size(array_distinct(values)).cast("bigint")


def count_words_in_repeated_ngrams(tokens: Column, ngram_size: int) -> Column:
    """Count the ``tokens`` covered by an n-gram of ``ngram_size`` words that occurs at least twice.

    N-grams may overlap, and the first occurrence counts too. A hash check rules out most texts in linear
    time. For the rest, n-grams with matching hashes are sorted and compared exactly.
    """

    def find_candidate_starts(hashes: Column) -> Column:
        # Pack 32 bits of each n-gram's hash and its start into one long, since longs sort much faster than structs.
        def filter_hash_matches(packed: Column) -> Column:
            def has_same_hash(entry: Column, i: Column) -> Column:
                return shiftright(entry.bitwiseXOR(get(packed, i)), 32) == 0

            return F.filter(
                packed,
                lambda entry, i: has_same_hash(entry, i - 1)
                | has_same_hash(entry, i + 1),
            )

        packed = sort_array(
            transform(hashes, lambda ngram_hash, i: shiftleft(ngram_hash, 32) + i + 1)
        )
        return transform(
            evaluate_once(packed, filter_hash_matches),
            lambda entry: entry.bitwiseAND(2**31 - 1).cast("int"),
        )

    def build_sorted_ngrams(all_tokens: Column, starts: Column) -> Column:
        def build_ngram(start: Column) -> Column:
            return struct(
                array_join(F.slice(all_tokens, start, ngram_size), " ").alias("words"),
                start.alias("start"),
            )

        return sort_array(transform(starts, build_ngram))

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["words"] == get(ngrams, i - 1)["words"]) | (
                ngram["words"] == get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # Each n-gram contributes only the words that don't overlap the previous one.
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(all_tokens: Column, hashes: Column) -> Column:
        repeated_starts = evaluate_once(
            build_sorted_ngrams(all_tokens, find_candidate_starts(hashes)),
            find_repeated_starts,
        )
        return when(
            distinct_count(hashes) < size(hashes),
            evaluate_once(repeated_starts, count_covered_words),
        ).otherwise(0)

    return evaluate_once(
        tokens,
        lambda arr: evaluate_once(
            _ngram_hashes(arr, ngram_size), partial(count_repeats, arr)
        ),
    ).cast("bigint")


def _ngram_hashes(tokens: Column, ngram_size: int) -> Column:
    """Hash the n-gram of up to ``ngram_size`` words at each position by recursively combining half-length hashes."""

    def combine_halves(halves: Column) -> Column:
        second_halves = F.slice(halves, ngram_size // 2 + 1, size(halves))
        return zip_with(
            halves, second_halves, lambda left, right: xxhash64(left, right)
        )

    return (
        combine_halves(tokens)
        if ngram_size <= 2
        else evaluate_once(
            _ngram_hashes(tokens, ngram_size - ngram_size // 2), combine_halves
        )
    )
