"""Color estimates are deterministic given their colorings, and sampling estimates stay within their error bounds."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.brute_force import SmallGraph, vertex_color
from tests.helpers import clique, make_graph, rows_of, measure_shuffle_bytes
from trigraph.functions.coloring import (
    ONE_COLOR,
    LinearColoring,
    Runs,
    draw_linear_runs,
    draw_mixed_runs,
)
from trigraph.functions.literals import explode_parameters
from trigraph.graph import Graph
from trigraph.operators import estimates, sampling, structure
from trigraph.operators.triangles import triangles as list_triangles
from trigraph.queries import estimates as jobs
from trigraph.queries.inputs import STANDARD_COLORING, dataset_graphs, social_graph
from trigraph.sources.tables import read_table


def compute_median_estimate(graph, runs):
    return (
        estimates.median_estimate(estimates.run_estimates(graph, runs)).first().estimate
    )


def test_median_includes_runs_with_zero_triangles(spark):
    assert (
        compute_median_estimate(
            make_graph(spark, clique(range(3))),
            Runs([LinearColoring(3, a, 0) for a in (1, 2, 3)]),
        )
        == 0
    )


def test_median_averages_middle_two_for_even_run_count(spark):
    assert (
        compute_median_estimate(
            make_graph(spark, clique(range(6))),
            Runs([LinearColoring(2, a, 0) for a in (1, 2)]),
        )
        == 44
    )


def test_per_run_estimates_match_reference_for_long_series(tangled, tangled_truth):
    runs = draw_linear_runs(num_colors=12, repetitions=300, seed=3)
    actual = rows_of(estimates.run_estimates(tangled, runs).select("run", "estimate"))
    assert actual == list(enumerate(map(tangled_truth.estimate, runs.colorings), 1))


def test_recorded_coefficients_reproduce_estimates(spark, larger_dir, larger_truth):
    actual = rows_of(jobs.random_coloring_runs(spark, larger_dir, seed=11))
    assert [run for run, *_ in actual] == list(range(1, 8))
    assert [(a, b) for _, a, b, _ in actual] == [
        (run.a, run.b) for run in draw_linear_runs(8, 7, seed=11).colorings
    ]
    assert all(
        estimate == larger_truth.estimate(LinearColoring(8, a, b))
        for _, a, b, estimate in actual
    )


@pytest.mark.parametrize("tolerance", [0.15, 0.0001])
def test_adaptive_runs_stop_once_mean_converges(tangled, tangled_truth, tolerance):
    runs = draw_linear_runs(num_colors=2, repetitions=9, seed=5)
    values, expected = [], []
    for coloring in runs.colorings:
        values.append(tangled_truth.estimate(coloring))
        converged = len(values) >= 3 and statistics.stdev(values) / len(
            values
        ) ** 0.5 <= tolerance * statistics.mean(values)
        expected.append((len(values), values[-1], converged))
        if converged:
            break
    colorings_df = explode_parameters(tangled.spark, runs.parameters)
    result_df = estimates.adaptive_estimate(
        tangled, colorings_df, tolerance, first_wave=2
    )
    assert rows_of(result_df.select("run", "estimate", "converged")) == expected


def test_predicted_error_matches_empirical_stddev(tangled, tangled_truth):
    predicted = estimates.predicted_errors(tangled, ONE_COLOR, [3], target=0.1).first()
    estimates_df = estimates.run_estimates(
        tangled, draw_mixed_runs(num_colors=3, repetitions=2000, seed=1)
    )
    ratios = [
        row.estimate / len(tangled_truth.triangles) for row in estimates_df.collect()
    ]
    assert statistics.mean(ratios) == pytest.approx(
        1, abs=4 * predicted.run_error / math.sqrt(2000)
    )
    assert statistics.stdev(ratios) == pytest.approx(predicted.run_error, rel=0.1)


def assert_close_to_simulated_runs(predicted_df, graph, num_runs):
    triangles = list_triangles(graph).toPandas().to_numpy()
    u, v, w = np.unique(triangles, return_inverse=True)[1].reshape(-1, 3).T.copy()
    rng = np.random.default_rng(0)
    for num_colors, error, _ in predicted_df.where(
        "num_colors IN (4, 8, 16)"
    ).collect():
        colorings = (
            rng.integers(num_colors, size=w.max() + 1, dtype=np.int8)
            for _ in range(num_runs)
        )
        ratios = [
            ((color[u] == color[v]) & (color[v] == color[w])).mean() * num_colors**2
            for color in colorings
        ]
        assert error == pytest.approx(np.std(ratios), rel=0.2)


def test_predicted_error_matches_simulation_on_social_graph(spark, largest_dir):
    predicted_df = jobs.predicted_estimate_errors(spark, largest_dir)
    assert_close_to_simulated_runs(predicted_df, social_graph(spark, largest_dir), 500)


def test_predicted_error_matches_simulation_when_pilot_separates_adjacent_hubs(spark):
    assert vertex_color(-1, STANDARD_COLORING) != vertex_color(-2, STANDARD_COLORING)
    graph = make_graph(
        spark,
        [
            (-1, -2),
            *((hub, leaf) for hub in (-1, -2) for leaf in range(2000)),
            *clique(range(12)),
        ],
    )
    assert_close_to_simulated_runs(
        estimates.predicted_errors(graph, STANDARD_COLORING, [4, 8, 16], 0.01),
        graph,
        5000,
    )


def test_short_series_with_many_colors_uses_per_run_search(spark, monkeypatch):
    graph = Graph.from_edges(
        spark.range(200_000).selectExpr(
            "hash(id) % 1000 AS src", "hash(id, 1) % 1000 AS dst"
        )
    )
    runs = draw_linear_runs(num_colors=16, repetitions=5, seed=1)
    per_run_df = estimates.run_estimates(graph, runs)
    monkeypatch.setattr(estimates, "_cheaper_apart", lambda *_: False)
    combined_df = estimates.run_estimates(graph, runs)
    assert rows_of(per_run_df) == rows_of(combined_df) and measure_shuffle_bytes(
        per_run_df
    ) < 0.9 * measure_shuffle_bytes(combined_df)


def test_only_mixing_hash_handles_congruent_ids(spark):
    graph = make_graph(spark, clique(range(0, 40 * 8191, 8191)))
    num_triangles = math.comb(40, 3)
    assert (
        compute_median_estimate(graph, draw_linear_runs(4, 9, seed=1))
        == 16 * num_triangles
    )
    assert compute_median_estimate(
        graph, draw_mixed_runs(4, 9, seed=1)
    ) == pytest.approx(num_triangles, rel=0.25)


def test_robust_estimates_are_within_three_stddevs(spark, larger_dir):
    edges_by_dataset = defaultdict(list)
    for dataset, u, v in dataset_graphs(spark, larger_dir)[0].edges.collect():
        edges_by_dataset[dataset].append((u, v))
    actual = dict(jobs.robust_color_estimate(spark, larger_dir).collect())
    assert actual.keys() == edges_by_dataset.keys()
    for dataset, reference in zip(
        edges_by_dataset, map(SmallGraph, edges_by_dataset.values())
    ):
        stddev = math.sqrt(
            15 * len(reference.triangles) + 3 * reference.overlapping_pairs
        )
        assert abs(actual[dataset] - len(reference.triangles)) <= 3 * stddev


def test_edge_sample_estimate_is_within_five_stddevs(spark, larger_dir, larger_truth):
    sample_size, estimate = jobs.edge_sample_triangle_estimate(
        spark, larger_dir
    ).first()
    num_edges = len(larger_truth.edges)
    num_triangles = len(larger_truth.triangles)
    assert abs(sample_size - num_edges / 4) <= 5 * math.sqrt(3 * num_edges / 16)
    assert abs(estimate - num_triangles) <= 5 * math.sqrt(
        63 * num_triangles + 3 * larger_truth.overlapping_pairs
    )


def test_stored_sample_reproduces_estimate(spark, tangled, tangled_truth, tmp_path):
    sample = sampling.store_edge_sample(
        tangled, str(tmp_path / "sample"), one_in=2, seed=1
    )
    stored_edges = rows_of(spark.read.parquet(str(tmp_path / "sample")))
    assert (
        len(set(stored_edges)) == len(stored_edges)
        and set(stored_edges) < tangled_truth.edges
    )
    expected = (len(stored_edges), 8 * len(SmallGraph(stored_edges).triangles))
    assert rows_of(sampling.estimate_from_edge_sample(sample, one_in=2)) == [expected]


def test_triangle_sample_is_uniform(spark, larger_dir, larger_truth):
    sample = set(rows_of(jobs.uniform_triangle_sample(spark, larger_dir)))
    assert len(sample) == 1000 and sample <= larger_truth.triangles
    for sort_key in (
        None,
        lambda triangle: (max(map(larger_truth.degree.get, triangle)), triangle),
    ):
        ranked = sorted(larger_truth.triangles, key=sort_key)
        decile_counts = Counter(
            10 * rank // len(ranked)
            for rank, triangle in enumerate(ranked)
            if triangle in sample
        )
        assert all(60 <= decile_counts[decile] <= 140 for decile in range(10))


def test_oversized_sample_returns_all_triangles(tangled, tangled_truth):
    assert rows_of(sampling.sample_triangles(tangled, size=10_000)) == sorted(
        tangled_truth.triangles
    )


def expected_clustering_by_degree(reference):
    buckets = defaultdict(list)
    for vertex, degree in reference.degree.items():
        if degree >= 2:
            buckets[1 << degree.bit_length() - 1].append(reference.clustering(vertex))
    return [
        (min_degree, len(values), statistics.mean(values))
        for min_degree, values in sorted(buckets.items())
    ]


def test_wedge_sampling_estimates_clustering_per_degree_bucket(
    spark, larger_dir, larger_truth
):
    expected = [
        (*row[:2], pytest.approx(row[2], abs=0.02))
        for row in expected_clustering_by_degree(larger_truth)
    ]
    assert rows_of(jobs.approx_clustering_by_degree(spark, larger_dir)) == expected


def test_wedge_sampling_with_fewer_samples_than_vertices_or_neighbors(
    tight_limits, tangled, tangled_truth
):
    expected = [
        (*row[:2], pytest.approx(row[2], abs=0.35))
        for row in expected_clustering_by_degree(tangled_truth)
    ]
    assert (
        rows_of(
            sampling.approx_clustering_by_degree(
                tangled, error=0.35, failure_odds=0.001
            )
        )
        == expected
    )


def test_cardinality_sketches_are_accurate_and_ignore_order_and_duplicates(
    spark, larger_dir, larger_truth
):
    edges_df = read_table(spark, larger_dir, "raw_edges")
    row_count, *cardinalities = jobs.approx_graph_size(spark, larger_dir).first()
    assert row_count == edges_df.count()
    assert cardinalities == pytest.approx(
        [len(larger_truth.degree), len(larger_truth.edges)], rel=0.04
    )
    duplicated_df = edges_df.union(edges_df.select("dst", "src")).repartition(7)
    assert rows_of(structure.approx_graph_size(duplicated_df)) == [
        (2 * row_count, *cardinalities)
    ]
