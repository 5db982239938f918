"""Item co-purchase graph built from ``basket, line, item`` rows.

Two items are linked if they appear on different lines of the same basket. Ordinary baskets are
expanded into their links. Large ones, such as placeholder orders, would expand into near-cliques too
big for any cluster to search. Instead, items that appear in the same large baskets form an
equivalence *class*, and those baskets link classes rather than items.

The graph is the class graph plus a sparse list of *corrections*: +1 for a link between items whose
classes aren't linked, and -1 where the classes are linked but the two items only ever share a line.
Expanding the product of this sum over a triangle's three sides gives four terms, one per number of
corrections. All are exact integers, and their total doesn't depend on which baskets count as large.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_intersect,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    struct,
)

from trigraph.functions.coloring import ONE_COLOR, Runs
from trigraph.graph import Graph
from trigraph.operators._class_tiles import (
    CORRECTED,
    FIRST,
    MAX_BITMASK_SLOTS,
    SECOND,
    THIRD,
    count_unit,
)
from trigraph.operators.coloring_table import Colorings
from trigraph.operators.estimates import (
    build_colorings,
    single_color_triangles,
    sparsify_graph,
)
from trigraph.operators.triangles import CORNERS, triangles
from trigraph.plans.aggregates import union_and_sum, count_by, union_by_name
from trigraph.plans.limits import HOT_KEY_ROWS
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable, tiled_self_join

_EXACT = "decimal(38, 0)"
_LAYER = ["run", "num_colors", "color"]
_TILE_CLASSES = 2048


def basket_link_count(entries: DataFrame) -> DataFrame:
    """Count the pairs of rows on different lines of a basket as ``num_edges``, without generating the pairs."""
    lines = count_by(entries.dropna(subset=["basket", "line"]), ["basket", "line"], "n")
    pair_count = f"CAST((sum(n) * sum(n) - sum(n * n)) / 2 AS {_EXACT}) AS num_edges"
    return union_and_sum(
        lines.withColumn("n", col("n").cast(_EXACT))
        .groupBy("basket")
        .agg(expr(pair_count))
        .drop("basket")
    )


@dataclass(frozen=True, eq=False)
class ItemClasses:
    """Equivalence classes of the items in large baskets.

    Attributes:
        members: The ``class`` of each ``vertex`` that is in a large basket.
        places: Each ``class`` with its ``places``: ``(basket, line)`` structs, with a null line unless it is large.
        seats: The number of distinct ``(basket, line)`` values in ``places``.
    """

    members: LookupTable
    places: LookupTable
    seats: int

    @classmethod
    def of(cls, large_entries: DataFrame) -> ItemClasses:
        """Group the items by their ``basket`` and ``line`` values. A class's id is its smallest item."""
        places_agg = expr("sort_array(collect_list(struct(basket, line))) AS places")
        items = materialize(large_entries.groupBy("item").agg(places_agg)).rows
        class_ids = items.groupBy("places").agg(
            expr("min(item) AS class"), expr("count(1) AS size")
        )
        class_ids = LookupTable(class_ids, ["places"], load="size")
        members = LookupTable(
            class_ids.join(items).selectExpr("item AS vertex", "class"), ["vertex"]
        )
        num_places = class_ids.rows.selectExpr("inline(places)").distinct().count()
        return cls(
            members,
            LookupTable(class_ids.rows.select("class", "places"), ["class"]),
            num_places,
        )

    def with_ties(self, pairs: DataFrame) -> DataFrame:
        """Add ``ties``, the number of large baskets that link ``class_u`` and ``class_v``; 0 if either is null."""

        def count_shared(template: str) -> Column:
            return array_size(
                array_intersect(
                    *(expr(template.format(f"places_class_{end}")) for end in "uv")
                )
            )

        basket_count = count_shared("{}.basket") - count_shared(
            "filter({}, place -> place.line IS NOT NULL)"
        )
        joined = self.places.join_each(pairs, ("class_u", "class_v"), "left")
        return joined.select(
            *pairs.columns, coalesce(basket_count, lit(0)).alias("ties")
        )

    def count(
        self, colorings: Colorings, correction_sums: DataFrame | None = None
    ) -> DataFrame:
        """Return partial counts of each ``run``'s ordered single-color ``pairs`` of linked items.

        Given ``correction_sums`` (``n`` per class pair), also count the ordered triangles, ``orders``,
        with at most one correction. A task gets one tile of classes for each item of a triangle. When
        ``seats`` is small, there are few enough classes to use a single tile for the second and third items.
        """
        num_tiles = max(1, math.ceil(self.places.size / _TILE_CLASSES))
        shape = {"first": num_tiles} | dict.fromkeys(
            ("second", "third"), 1 if self.seats <= MAX_BITMASK_SLOTS else num_tiles
        )
        sizes = count_by(
            colorings.colored(self.members.rows, "vertex"), [*_LAYER, "class"], "n"
        )
        sizes = self.places.join(sizes)

        def assign_tiles(df: DataFrame, role: int, **axis_keys: str) -> DataFrame:
            for axis, size in shape.items():
                tile = (
                    f"pmod(hash({axis_keys[axis]}), {size})"
                    if axis in axis_keys
                    else f"explode(sequence(0, {size - 1}))"
                )
                df = df.withColumn(axis, expr(tile))
            return df.withColumn("role", lit(role))

        if correction_sums is None:
            shape["third"], triangle_inputs = 1, []
        else:
            triangle_inputs = [
                assign_tiles(sizes, THIRD, third="class"),
                assign_tiles(
                    correction_sums, CORRECTED, first="class", second="partner"
                ),
            ]
        sides = sizes.withColumn("partner", col("class"))
        units = union_by_name(
            assign_tiles(sides, FIRST, first="class"),
            assign_tiles(sides, SECOND, second="class"),
            *triangle_inputs,
        )
        schema = f"run int, num_colors int, pairs {_EXACT}, orders {_EXACT}"
        # Work units are small but expensive to compute, so their partitions must not be coalesced by size.
        num_partitions = int(
            units.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            units.repartition(num_partitions, *_LAYER, *shape)
            .groupBy(*_LAYER, *shape)
            .applyInArrow(count_unit, schema)
        )


@dataclass(frozen=True, eq=False)
class BasketGraph:
    """The co-purchase graph as ``classes`` plus ``corrections`` with a ``sign``, or as plain links without classes."""

    corrections: Graph
    classes: ItemClasses | None

    @classmethod
    def of(cls, entries: DataFrame, large_above: int | None = None) -> BasketGraph:
        """Build the graph. Baskets and lines with over ``large_above`` items are large; the default minimizes cost."""
        # Deduplicate entries first. An item on several lines gets a null line, which links it to the whole basket.
        grouped = entries.dropna(subset=["basket", "line", "item"]).groupBy(
            "basket", expr("bigint(item) AS item")
        )
        items = materialize(
            grouped.agg(expr("if(min(line) = max(line), min(line), NULL) AS line"))
        )
        floor = (
            math.isqrt(HOT_KEY_ROWS.of(entries)) if large_above is None else large_above
        )
        sizes = count_by(items.rows, ["basket"], "size").filter(col("size") > floor)
        sizes = LookupTable(sizes, ["basket"], load="size", largest=F.max("size"))
        is_linked = expr("item_1 < item_2 AND coalesce(line_1 != line_2, true)")
        if not sizes.size:
            pairs = tiled_self_join(items, "basket", is_linked).selectExpr(
                "item_1 AS u", "item_2 AS v"
            )
            return cls(Graph(materialize(pairs).rows, repeats=True), None)

        threshold = (
            _choose_basket_size_threshold(items.rows, sizes, floor)
            if large_above is None
            else large_above
        )
        large_baskets = sizes.view(lambda df: df.filter(col("size") > threshold))
        large_entries = large_baskets.join(items.rows, how="left_semi")
        large_lines = count_by(
            large_entries.dropna(), ["basket", "line"], "size"
        ).filter(col("size") > threshold)
        large_entries = materialize(
            LookupTable(large_lines, ["basket", "line"], load="size").join(
                large_entries, how="left"
            )
        ).rows
        # A large line is part of its items' class key. Pairs on a small line are corrected individually.
        classes = ItemClasses.of(
            large_entries.withColumn("line", expr("if(size IS NULL, NULL, line)"))
        )
        small_line_items = large_entries.filter(
            "line IS NOT NULL AND size IS NULL"
        ).selectExpr("struct(basket, line) AS place", "item")
        same_line_pairs = tiled_self_join(
            materialize(small_line_items), "place", expr("item_1 < item_2")
        )
        small_basket_pairs = tiled_self_join(
            materialize(large_baskets.join(items.rows, how="left_anti")),
            "basket",
            is_linked,
        )
        return cls(
            _edge_corrections(small_basket_pairs, same_line_pairs, classes), classes
        )

    def edge_count(self) -> DataFrame:
        """Count the distinct linked pairs, as ``simple_edges``."""
        if self.classes:
            pairs = self.classes.count(
                build_colorings(self.corrections.spark, Runs([ONE_COLOR]))
            ).select("pairs")
            total = union_and_sum(
                pairs, self.corrections.edges.selectExpr("2 * sum(sign) AS pairs")
            )
        else:
            total = self.corrections.edges.selectExpr("2 * count(1) AS pairs")
        return total.selectExpr(
            f"CAST(CAST(pairs AS {_EXACT}) / 2 AS {_EXACT}) AS simple_edges"
        )

    def estimates(self, runs: Runs) -> DataFrame:
        """Return each ``run``'s triangle count ``estimate`` for the fully expanded graph, as a 38-digit integer."""
        colorings = build_colorings(self.corrections.spark, runs)
        if self.classes:
            triangles_df = triangles(
                sparsify_graph(self.corrections, runs), carry="sign"
            )
            signed = triangles_df.selectExpr(
                *CORNERS, "6 * sign_1 * sign_2 * sign_3 AS orders"
            )
            terms = [
                colorings.single_color_runs(signed, *CORNERS),
                *self._terms_with_classes(colorings),
            ]
        else:
            terms = [
                single_color_triangles(self.corrections, runs).selectExpr(
                    "*", "6 AS orders"
                )
            ]
        # Every term counts a triangle once for each of the six permutations of its items.
        totals = [
            union_and_sum(
                term.select("run", "num_colors", "orders"), by=["run", "num_colors"]
            )
            for term in terms
        ]
        all_runs = colorings.rows.select("run", "num_colors")
        estimate = f"CAST(CAST(orders AS {_EXACT}) / 6 AS {_EXACT}) * num_colors * num_colors AS estimate"
        return union_and_sum(all_runs, *totals, by=["run", "num_colors"]).selectExpr(
            "run", estimate
        )

    def _terms_with_classes(self, colorings: Colorings) -> list[DataFrame]:
        """Count ordered single-color triangles (``orders``) with two corrections, and those with at most one."""
        pair_key = [*_LAYER, "class_u", "class_v"]
        colored = colorings.colored(self.corrections.edges, "u")
        same_color = Graph(colored.filter(colorings.family.same_color_in_row("u", "v")))
        arcs = same_color.arcs.selectExpr(
            "*", "if(vertex < neighbor, class_v, class_u) AS class"
        )
        arcs = arcs.dropna(subset="class")
        arc_totals = arcs.groupBy(
            struct(*_LAYER, "vertex").alias("corner"), "class"
        ).agg(F.sum("sign"), F.count("*"))
        wedges = tiled_self_join(
            materialize(arc_totals.toDF("corner", "class", "net", "arcs")),
            "corner",
            lit(True),
        )
        wedges = wedges.selectExpr(
            "corner.*",
            "class_1 AS class_u",
            "class_2 AS class_v",
            f"3 * (CAST(net_1 AS {_EXACT}) * net_2 - if(class_1 = class_2, arcs_1, 0)) AS orders",
        )
        wedges = self.classes.with_ties(
            union_and_sum(wedges.drop("vertex"), by=pair_key)
        ).filter("ties > 0")
        correction_sums = union_and_sum(
            same_color.edges.select(*pair_key, "sign").dropna(), by=pair_key
        )
        return [
            wedges,
            self.classes.count(
                colorings, correction_sums.toDF(*_LAYER, "class", "partner", "n")
            ),
        ]


def _choose_basket_size_threshold(
    items: DataFrame, sizes: LookupTable, floor: int
) -> int:
    """Pick the threshold that minimizes the cost of large baskets' classes plus the cubic cost of each small basket."""
    thresholds = [
        floor << shift
        for shift in range((sizes.stored.metrics["largest"] // floor).bit_length() + 1)
    ]
    hash_aggs = [
        expr(f"bit_xor(if(size > {limit}, xxhash64(basket), NULL)) AS above_{limit}")
        for limit in thresholds
    ]
    item_hashes = sizes.join(items).groupBy("item").agg(*hash_aggs)
    class_counts = item_hashes.agg(
        *(approx_count_distinct(f"above_{limit}", 0.2) for limit in thresholds)
    ).first()
    basket_aggs = [
        f"struct(count_if(size > {limit}), sum(if(size <= {limit}, pow(size, 3), 0)))"
        for limit in thresholds
    ]

    def estimate_cost(candidate: tuple[int, int, tuple[int, float]]) -> float:
        # The unit of cost is enumerating one item triple. Matrix multiplication is 50 times faster per triple.
        _, num_classes, (num_large, enumeration_cost) = candidate
        return (
            enumeration_cost
            + 1000 * num_classes**2
            + (num_classes**3 / 50 if num_large > MAX_BITMASK_SLOTS else 0)
        )

    return min(
        zip(thresholds, class_counts, sizes.rows.selectExpr(*basket_aggs).first()),
        key=estimate_cost,
    )[0]


def _edge_corrections(
    small_basket_pairs: DataFrame, same_line_pairs: DataFrame, classes: ItemClasses
) -> Graph:
    """Return a correction ``sign`` for each given pair whose actual link status differs from that of its classes."""
    endpoints = ["item_1 AS u", "item_2 AS v"]
    pairs = union_and_sum(
        small_basket_pairs.selectExpr(*endpoints, "1 AS listed"),
        same_line_pairs.selectExpr(*endpoints, "1 AS apart"),
        by=["u", "v"],
    )
    classified = classes.with_ties(
        classes.members.join_each(materialize(pairs).rows, ("u", "v"), "left")
    )
    sign = "int(listed > 0 OR ties > apart) - int(ties > 0) AS sign"
    return Graph(
        classified.selectExpr("u", "v", "class_u", "class_v", sign).filter("sign != 0")
    ).stored()
