"""Pairwise divergence between the term distributions of corpus sources, and each source's distinctive terms.

Within a language, every source has a smoothed distribution over a shared vocabulary. Two
distributions are compared by their triangular discrimination, the sum of ``(p - q)**2 / (p + q)``
(Topsoe, 2000). Probabilities are fixed-point integers scaled by 1e9 and all divisions round down, so
results are exact and independent of summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, greatest, lit, row_number

from trigraph.llm.iceberg_terms import find_frequent_terms, compute_partial_term_counts
from trigraph.plans.aggregates import union_and_sum, union_by_name
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable

SCALE = 1_000_000_000
# Target sources per tile and terms per block. A task compares two tiles over one block.
TILE_SOURCES, BLOCK_TERMS = 128, 1024


@dataclass(frozen=True, eq=False)
class TermDistributions:
    """The term distributions of all sources and languages.

    Attributes:
        sources: One row per ``lang, source`` with the smoothed probability of an unseen term (``share``),
            and the language's vocabulary size (``terms``) and source count (``peers``).
        used: The probability (``share``) of each observed ``lang, source, term``, with ``terms`` and ``peers``.
        overall: The probability across all sources (``lang_share``) of each ``lang, term`` in the vocabulary.
    """

    sources: DataFrame
    used: DataFrame
    overall: LookupTable

    @classmethod
    def of(
        cls, documents: DataFrame, min_documents: int = 10, smoothing: int = 2
    ) -> TermDistributions:
        """Build distributions over terms in at least ``min_documents`` of a language, with additive ``smoothing``."""
        if smoothing < 1:
            raise ValueError("expected smoothing >= 1")

        def probability_sql(count: str, total: str) -> str:
            numerator = f"CAST({count} + {smoothing} AS decimal(20, 0)) * {SCALE}"
            return f"1 + {numerator} DIV greatest({total} + {smoothing} * terms, 1)"

        partial_counts = compute_partial_term_counts(documents)
        source_keys = ["lang", "source"]
        vocabulary = LookupTable(
            find_frequent_terms(partial_counts, min_documents),
            ["lang", "term"],
            load="documents",
        )
        occurrences = vocabulary.join(partial_counts, how="left_semi").selectExpr(
            "lang", "term", "inline(uses)"
        )
        term_counts = materialize(
            union_and_sum(occurrences, by=[*source_keys, "term"])
        ).rows

        doc_sources = documents.selectExpr(
            *(
                f"make_valid_utf8(coalesce(string({name}), '')) AS {name}"
                for name in source_keys
            )
        )
        totals = materialize(
            union_and_sum(
                doc_sources,
                term_counts.selectExpr(*source_keys, "count AS total", "1 AS used"),
                by=source_keys,
            )
        ).rows
        lang_stats = vocabulary.rows.selectExpr("lang", "1 AS terms")
        lang_stats = union_and_sum(
            lang_stats,
            totals.selectExpr("lang", "1 AS peers", "total AS lang_total"),
            by=["lang"],
        )
        languages = LookupTable(
            lang_stats.withColumn("load", greatest("terms", "peers")),
            ["lang"],
            load="load",
        )
        sources = LookupTable(languages.join(totals), source_keys, load="used")

        overall = union_and_sum(
            term_counts.selectExpr("lang", "term", "count", "1 AS users"),
            by=["lang", "term"],
        )
        overall = languages.join(overall).selectExpr(
            "lang",
            "term",
            "users",
            f"{probability_sql('count', 'lang_total')} AS lang_share",
        )
        return cls(
            sources.rows.selectExpr(
                *source_keys,
                "terms",
                "peers",
                f"{probability_sql('0', 'total')} AS share",
            ),
            sources.join(term_counts).selectExpr(
                *source_keys,
                "terms",
                "peers",
                "term",
                f"{probability_sql('count', 'total')} AS share",
            ),
            LookupTable(overall, ["lang", "term"], load="users"),
        )

    def distances(self) -> DataFrame:
        """Return the divergence (``value``) from each ``lang, source`` to each other source (``item``) in its language.

        Sources are compared as dense matrices, one tile pair and term block at a time. This avoids
        exploding each term into source pairs, and no task processes a whole language or source.
        """
        num_blocks = f"greatest(ceil(terms / {BLOCK_TERMS}), 1)"
        num_tiles = f"ceil(peers / {TILE_SOURCES})"
        cells = union_by_name(
            self.sources.withColumn(
                "block", expr(f"explode(sequence(0, {num_blocks} - 1))")
            ),
            self.used.withColumn("block", expr(f"pmod(xxhash64(term), {num_blocks})")),
        )
        cells = cells.filter("peers > 1").selectExpr(
            "*",
            f"pmod(xxhash64(source), {num_tiles}) AS tile",
            f"explode(sequence(0, {num_tiles} - 1)) AS partner",
        )
        cells = cells.selectExpr(
            "*", "least(tile, partner) AS low", "greatest(tile, partner) AS high"
        )
        tile_groups = cells.drop("peers", "partner").groupBy(
            "lang", "block", "low", "high"
        )
        partial_sums = tile_groups.applyInArrow(
            _compute_tile_divergences,
            "lang string, source string, item string, value bigint",
        )
        return union_and_sum(partial_sums, by=["lang", "source", "item"])

    def typical_terms(self) -> DataFrame:
        """Return terms (``item``) overrepresented in a source relative to its language, with their divergence (``value``)."""
        overrepresented_df = self.overall.join(self.used).filter("share > lang_share")
        divergence_expr = (
            "(share - lang_share) * (share - lang_share) DIV (share + lang_share)"
        )
        return overrepresented_df.selectExpr(
            "lang", "source", "term AS item", f"{divergence_expr} AS value"
        )


def audit_sources(
    documents: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    smoothing: int = 2,
) -> DataFrame:
    """Report pairwise divergences and distinctive terms for each ``lang, source`` in a ``text, lang, source`` table.

    Rows with ``part = 'pair'`` list the other sources in the language, and rows with ``part = 'term'`` list
    the ``top_terms`` most overrepresented terms. Each ``item`` has a ``value`` and a 1-based ``rank``
    by descending value, with ties broken by ascending item in UTF-8 order.

    Nulls are read as empty strings, and invalid UTF-8 bytes as replacement characters. Rows are not
    deduplicated. A source with no vocabulary terms has a uniform distribution, and all distances are 0 in
    a language with an empty vocabulary. Long texts are processed whole, using tens of bytes of memory per
    input byte. Extra columns are ignored, and empty input returns no rows.
    """
    distributions = TermDistributions.of(documents, min_documents, smoothing)
    rank = row_number().over(
        Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    )

    def rank_items(df: DataFrame, section: str) -> DataFrame:
        return df.select(
            "lang",
            "source",
            lit(section).alias("part"),
            "item",
            "value",
            rank.alias("rank"),
        )

    top_terms_df = rank_items(distributions.typical_terms(), "term").filter(
        col("rank") <= top_terms
    )
    return rank_items(distributions.distances(), "pair").union(top_terms_df)


def _compute_tile_divergences(cells: pa.Table) -> pa.Table:
    """Compute one term block's partial divergences between the sources of two tiles, in both directions.

    Block 0 adds a baseline that treats every term as unseen in both sources. Each block then corrects
    the baseline for its terms that occur in at least one source of these tiles.
    """
    source_rows = cells.filter(pc.is_null(cells["term"]))
    term_rows = cells.filter(pc.is_valid(cells["term"]))
    group_info = source_rows.slice(0, 1).to_pylist()[0]
    source_names = source_rows["source"].combine_chunks()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    unseen_probs = source_rows["share"].to_numpy()
    tile_ids = source_rows["tile"].to_numpy()
    probs = np.repeat(unseen_probs[:, None], len(terms.dictionary), axis=1)
    probs[
        pc.index_in(term_rows["source"], source_names).to_numpy(),
        terms.indices.to_numpy(),
    ] = term_rows["share"].to_numpy()
    baseline_weight = (0 if group_info["block"] else group_info["terms"]) - len(
        terms.dictionary
    )

    pair_mask = np.outer(tile_ids == group_info["low"], tile_ids == group_info["high"])
    pair_mask = np.triu(pair_mask | pair_mask.T, 1)
    divergences = baseline_weight * _triangular_discrimination(
        unseen_probs[:, None], unseen_probs
    )
    for source_idx, row_mask in enumerate(pair_mask):
        divergences[source_idx, row_mask] += _triangular_discrimination(
            probs[source_idx], probs[row_mask]
        ).sum(axis=1)
    first, second = np.nonzero(pair_mask)
    columns = {
        "lang": pa.repeat(group_info["lang"], 2 * len(first)),
        "source": source_names.take(np.concatenate([first, second])),
        "item": source_names.take(np.concatenate([second, first])),
        "value": np.tile(divergences[first, second], 2),
    }
    return pa.table(columns)


def _triangular_discrimination(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.square(first - second) // (first + second)
