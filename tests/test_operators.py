"""Tests for the general-purpose operators on small, skewed inputs."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations, pairwise, permutations, product

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, lit, spark_partition_id

from jobloom.operators import skew
from jobloom.operators.components import aggregate_over_components
from jobloom.operators.edit_distance import edit_distance_join, build_single_edit_edges
from jobloom.operators.neighbours import find_nearest_neighbours
from jobloom.operators.ordered import (
    with_adjacent_value,
    compute_order_statistics,
    running_total,
    assign_slices,
)
from jobloom.operators.pairs import find_frequent_pairs, generate_basket_pairs
from jobloom.operators.pruning import prune_join_inputs
from jobloom.operators.ranking import number_rows, top_k_per_group
from jobloom.operators.routes import find_shortest_paths
from jobloom.operators.text_joins import pattern_join, phrase_join
from jobloom.workspace import materialize
from tests import brute_force
from tests.support import assert_same_rows, physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("large_scale")


@pytest.fixture
def table(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


def random_texts(alphabet: str, count: int, length: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(length))) for _ in range(count)}
    )


def test_join_many_matches_plain_join_with_hot_keys_on_all_sides(table):
    rng = random.Random(0)
    keys = ["shared"] * 12 + [None] * 12 + list("abcdefgh")
    dfs = [
        table(
            [(key, rng.randrange(3)) for key in keys + [name] * 30],
            f"key string, {name} int",
        )
        for name in "abc"
    ]
    assert all(len(skew.find_hot_keys(df, ["key"])) == 2 for df in dfs)
    expected = dfs[0].join(dfs[1], "key").join(dfs[2], "key")
    assert_same_rows(skew.join_many(dfs, ["key"]), expected.toArrow())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(table, how):
    facts = table(
        enumerate(["hot"] * 40 + ["absent"] * 40 + ["cold", "none", None]),
        "n int, key string",
    )
    lookup = table(
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, value int"
    )
    assert_same_rows(
        skew.join_lookup(facts, lookup, ["key"], how),
        facts.join(lookup, "key", how).toArrow(),
    )


def test_join_many_distributes_duplicate_hot_key_rows_across_partitions(spark):
    duplicates = spark.range(0, 6_400, 1, 64).select(lit("hot").alias("key"))
    joined = skew.join_many(
        [duplicates, spark.createDataFrame([("hot",)], "key string")], ["key"]
    )
    partition_sizes = dict(joined.groupBy(spark_partition_id()).count().collect())
    assert sum(partition_sizes.values()) == 6_400
    assert max(partition_sizes.values()) < 3_600


def test_join_many_distributes_high_fanout_key_across_partitions(spark):
    spark.conf.set(skew.MIN_SLICE_SETTING, 10_000)
    left, right = (
        spark.range(3_000).select(lit("key").alias("key"), col("id").alias(name))
        for name in "ab"
    )
    partition_sizes = dict(
        skew.join_many([left, right], ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(partition_sizes.values()) == 3_000**2
    assert max(partition_sizes.values()) < 0.6 * 3_000**2


def test_left_join_rejects_salting_right_side(spark):
    with pytest.raises(ValueError, match="first frame"):
        skew.salted_join(
            [(spark.range(1), {}), (spark.range(1), {0: 2})], ["id"], "left"
        )


@pytest.mark.parametrize(("max_keys", "remaining"), [(3, "aab"), (2, "aabcd")])
def test_join_inputs_are_pruned_only_when_keys_fit_broadcast_limit(
    table, max_keys, remaining
):
    filter_keys = table(zip("abbz"), "key string")
    join_input = table(zip("aabcd"), "key string")
    assert_same_rows(
        prune_join_inputs(filter_keys, [join_input], ["key"], max_keys)[0],
        zip(remaining),
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    ranked = top_k_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
    )
    assert regex.search(r"WindowGroupLimit .* Partial", physical_plan(ranked))


def test_number_rows_assigns_global_row_numbers_without_single_partition(table):
    values = random.Random(0).sample(range(10_000), 500)
    numbered = number_rows(table(zip(values), "value int"), [desc("value")])
    assert "SinglePartition" not in physical_plan(numbered)
    assert_same_rows(numbered, zip(sorted(values, reverse=True), range(1, 501)))


def test_sliced_windows_propagate_values_across_slice_boundaries(table):
    groups = {"a": range(3), "hot": range(200), "z": range(1)}
    df = table(
        [(key, n) for key, values in groups.items() for n in values],
        "key string, n int",
    )
    sliced = assign_slices(df, ["key"], "n")
    assert sliced.filter("key = 'hot'").select("_slice").distinct().count() == 4
    result = running_total(sliced, ["key"], "n", col("n"), "total")
    result = with_adjacent_value(result, ["key"], "n", "n", "before")
    result = with_adjacent_value(result, ["key"], "n", "n", "after", following=True)
    expected = [
        (key, *row)
        for key, values in groups.items()
        for row in zip(values, accumulate(values), [None, *values], [*values[1:], None])
    ]
    assert_same_rows(result.drop("_slice"), expected)


def test_order_statistics_are_exact(table):
    rng = random.Random(0)
    groups = {
        "hot": [rng.randrange(-20, 80) for _ in range(301)],
        None: [5, 5, 1, 9],
        "one": [3],
    }
    df = table(
        [(key, n) for key, values in groups.items() for n in [*values, None]],
        "key string, n int",
    )
    result = compute_order_statistics(
        df,
        ["key"],
        "n",
        {"third": lambda size: ceil(size / 3)},
        {"negative": col("n") < 0},
    )
    expected = [
        (
            key,
            len(values),
            sum(n < 0 for n in values),
            sorted(values)[math.ceil(len(values) / 3) - 1],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result, expected)


def test_pattern_join_matches_brute_force(table):
    texts = random_texts("aaab🚀\\%_\n.", 300, 16, seed=0)
    patterns = sorted(
        {
            *random_texts("aab🚀\\%_.", 150, 6, seed=1),
            *(text[2:12] for text in texts[::5]),
        }
    )
    result = pattern_join(
        table(zip([*texts, None]), "text string"),
        "text",
        table(zip([*patterns, None]), "pattern string"),
        "pattern",
    )
    expected = [
        pair for pair in product(patterns, texts) if brute_force.matches_pattern(*pair)
    ]
    assert_same_rows(result.select("pattern", "text"), expected)


def test_phrase_join_matches_brute_force(table):
    texts = random_texts("aAbeBE1𐐀  +.\n🚀", 300, 30, seed=0)
    phrases = [
        phrase for phrase in random_texts("abe1𐐨  +.🚀", 400, 6, seed=1) if phrase
    ]
    expected = [
        (key, phrase)
        for phrase in phrases
        for key, text in enumerate(texts)
        if regex.search(
            rf"(?<![\p{{L}}\d]){regex.escape(phrase)}(?![\p{{L}}\d])", text.lower()
        )
    ]
    texts_df = table(enumerate(texts), "key int, text string")
    assert_same_rows(
        phrase_join(texts_df, table(zip(phrases), "phrase string")), expected
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_matches_brute_force(table, limit):
    probes = random_texts("aé🚀", 80, 9, seed=0)
    texts = random_texts("aéè🚀", 300, 9, seed=1)
    scored_pairs = [
        (*pair, brute_force.edit_distance(*pair)) for pair in product(probes, texts)
    ]
    result = edit_distance_join(
        table(zip(probes), "probe string"),
        "probe",
        table(zip(texts), "text string"),
        "text",
        limit,
    )
    assert_same_rows(result, [row for row in scored_pairs if row[2] <= limit])


def test_single_edit_edges_yield_same_components_as_brute_force(table):
    texts = random_texts("abc🚀", 200, 9, seed=0)
    reference_edges = [
        pair for pair in combinations(texts, 2) if brute_force.edit_distance(*pair) == 1
    ]
    edges = collect_rows(
        build_single_edit_edges(table(zip(texts), "text string"), "text")
    )
    assert brute_force.connected_components(
        texts, edges
    ) == brute_force.connected_components(texts, reference_edges)


def test_connected_components_handle_long_chains_and_large_star_graphs(table):
    nodes = random.Random(0).sample(range(5_000), 1_500)
    edges = [
        *pairwise(nodes[:1_000]),
        *((leaf, nodes[1_000]) for leaf in nodes[1_000:1_400]),
    ]
    result = aggregate_over_components(
        table(zip(nodes), "n long"), "n", table(edges * 2, "a long, b long"), F.min("n")
    )
    assert_same_rows(
        result,
        [
            (node, min(group))
            for node, group in brute_force.connected_components(nodes, edges).items()
        ],
    )


def test_shortest_paths_on_cycle_break_ties_by_smallest_next_hop(table):
    def distance(a: int, b: int) -> int:
        return min((a - b) % 8, (b - a) % 8)

    expected = [
        (
            a,
            b,
            distance(a, b),
            min(
                (a - 1) % 8,
                (a + 1) % 8,
                key=lambda next_hop: (distance(next_hop, b), next_hop),
            ),
        )
        for a, b in permutations(range(8), 2)
    ]
    edges = table([*pairwise([*range(8), 0]), (20, 21)], "a int, b int")
    assert_same_rows(
        find_shortest_paths(edges), [*expected, (20, 21, 1, 21), (21, 20, 1, 20)]
    )


@pytest.fixture
def baskets() -> dict[int, list[int]]:
    rng = random.Random(0)
    sizes = [40, 38, 30, 25, 20, 12, 1, *[5] * 60]
    return {
        basket: sorted(rng.sample(range(40), size)) for basket, size in enumerate(sizes)
    }


@pytest.mark.parametrize("min_count", [1, 3, 8])
def test_frequent_pair_counts_include_tiled_and_lookup_baskets(
    table, baskets, min_count
):
    df = table(
        [(basket, item) for basket, items in baskets.items() for item in items],
        "basket long, item long",
    )
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(items, 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= min_count]
    assert_same_rows(find_frequent_pairs(df, min_count, tile_items=8), expected)


def test_tiles_yield_each_pair_once_per_basket(table, baskets):
    df = table(
        [(item, basket) for basket, items in baskets.items() for item in items],
        "item long, basket long",
    )
    expected = [pair for items in baskets.values() for pair in combinations(items, 2)]
    assert_same_rows(generate_basket_pairs(df, tile_items=8), expected)


@pytest.mark.parametrize(("probes", "least_recall"), [(4, 0.85), (100, 1.0)])
def test_nearest_neighbours_maintain_recall_with_skewed_cell(
    table, probes, least_recall
):
    points = np.random.default_rng(0).normal(size=(600, 4))
    points[:200] = 0.05 * points[:200] + 1
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = table(
        [(str(n), point) for n, point in enumerate(points.tolist())],
        "id string, vector array<double>",
    )
    result = collect_rows(
        find_nearest_neighbours(
            vectors, vectors, 5, cell_size=40, probes=probes
        ).select("id", "neighbour")
    )
    nearest = np.argsort(-points @ points.T, axis=1)[:, 1:6]
    expected = {
        (str(n), str(neighbour)) for n, row in enumerate(nearest) for neighbour in row
    }
    assert len(result) == len(expected)
    assert len(expected & set(result)) >= least_recall * len(expected)
