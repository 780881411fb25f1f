"""Test the generic operators against brute-force implementations on skewed inputs."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    row_number,
    spark_partition_id,
)

from forecourt.operators.apportionment import apportion
from forecourt.operators.components import connected_components
from forecourt.operators.hierarchy import build_lineages, get_subtree
from forecourt.operators.itemsets import frequent_itemsets
from forecourt.operators.joins import tiled_join, with_group_aggregates
from forecourt.operators.neighbours import nearest_neighbours
from forecourt.operators.ordering import (
    SortKey,
    desc_nulls_last,
    group_sum,
    with_row_number,
    remaining_min,
    running_count,
    running_max,
    running_sum,
    with_window_aggregates,
)
from forecourt.operators.quantiles import cumulative_histogram, is_quantile
from forecourt.operators.similarity import edit_signatures, find_one_edit_pairs
from forecourt.session import session_settings
from tests.support import (
    NO_BROADCASTS,
    create_df,
    is_one_edit_apart,
    to_sorted_rows,
    get_shuffle_row_counts,
)

CATEGORY_TREE_SCHEMA = "category_id bigint, parent_id bigint"


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Return skewed (key, id, value) rows with one hot key and a long run of null values."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    return [
        (
            rng.choice(keys),
            n,
            None if 50 < n < 250 or n % 7 == 0 else rng.randint(-9, 9),
        )
        for n in range(600)
    ] + [("alone", 600, None)]


@pytest.fixture
def rows(spark, lopsided, many_partitions):
    return create_df(spark, "key string, id int, value bigint", lopsided)


def test_window_aggregates_match_native_window_functions(rows):
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy(desc("id"))
    expected = rows.withColumns(
        {
            "place": row_number().over(ordered_window),
            "so_far": F.sum("value").over(ordered_window),
            "peak": F.max("value").over(ordered_window),
            "total": F.sum("value").over(group_window),
        }
    )
    actual = with_window_aggregates(
        rows,
        ["key"],
        [desc_nulls_last("id")],
        place=running_count(),
        so_far=running_sum("value"),
        peak=running_max("value"),
        total=group_sum("value"),
    )
    assert to_sorted_rows(actual) == to_sorted_rows(expected)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("nulls_last", [False, True])
def test_window_aggregates_support_any_order_reverse_scans_and_subgroups(
    rows, descending, nulls_last
):
    rows = rows.withColumn("kind", col("id") % 5)
    sort_key = SortKey("value", descending, nulls_last)
    window = Window.partitionBy("key").orderBy(sort_key.sort_order(), "id")
    following_window = window.partitionBy("key", "kind").rowsBetween(
        0, Window.unboundedFollowing
    )
    expected = {
        "place": row_number().over(window),
        "least": F.min("id").over(following_window),
    }
    aggregates = {"place": running_count(), "least": remaining_min("id", "kind")}
    actual = with_window_aggregates(rows, ["key"], [sort_key, "id"], **aggregates)
    assert to_sorted_rows(actual) == to_sorted_rows(rows.withColumns(expected))


def test_window_aggregates_shuffle_rows_once_and_split_hot_key(spark):
    df = spark.range(50_000).selectExpr("id", "IF(id % 3 > 0, -1, id % 999) AS key")
    result = with_window_aggregates(df, ["key"], ["id"], place=running_count())
    with session_settings(spark, NO_BROADCASTS):
        assert [count for count in get_shuffle_row_counts(result) if count > 200] == [
            50_000
        ]
    partition_sizes = (
        result.where("key = -1").groupBy(spark_partition_id()).agg(F.count("place"))
    )
    assert max(count for _, count in partition_sizes.collect()) < 50_000 / 5


def test_apportion_uses_largest_remainder_method(rows, lopsided):
    expected = {}
    for key in {key for key, _, _ in lopsided}:
        weights = {n: n % 4 + 1 for row_key, n, _ in lopsided if row_key == key}
        shares = {
            n: divmod(100 * weight, sum(weights.values()))
            for n, weight in weights.items()
        }
        remaining_units = 100 - sum(base_units for base_units, _ in shares.values())
        rounded_up_ids = sorted(shares, key=lambda n: (-shares[n][1], n))[
            :remaining_units
        ]
        expected |= {
            n: base_units + (n in rounded_up_ids)
            for n, (base_units, _) in shares.items()
        }
    actual = apportion(
        rows.withColumn("weight", col("id") % 4 + 1), ["key"], "weight", "id", 100
    )
    assert dict(to_sorted_rows(actual, "id", "units")) == expected


@pytest.mark.parametrize("slack", [1.0, 1.5])
def test_nearest_neighbours_are_within_approximation_factor(spark, slack):
    rng = random.Random(5)
    vectors = [
        {n: rng.random() / n for n in rng.sample(range(1, 30), 9)} for _ in range(250)
    ]
    vectors += [vectors[0]] * 120 + [{-1: 9.0}, {}]
    dense = [[vector.get(axis, 0.0) for axis in range(-1, 30)] for vector in vectors]
    points = create_df(
        spark, "id bigint, vector map<bigint, double>", enumerate(vectors)
    )
    actual = to_sorted_rows(nearest_neighbours(points, 3, slack, cell_size=30))

    assert [row[:2] for row in actual] == [
        (n, k) for n in range(len(vectors)) for k in (1, 2, 3)
    ]
    assert len(
        {(n, neighbour) for n, _, neighbour, _ in actual if neighbour != n}
    ) == len(actual)
    for n, rank, neighbour, distance in actual:
        exact_distance = sorted(math.dist(dense[n], other) for other in dense)[rank]
        assert distance == pytest.approx(math.dist(dense[n], dense[neighbour]))
        assert distance <= slack * exact_distance + 1e-12


def test_rows_are_numbered_without_gaps(rows, lopsided):
    numbered = with_row_number(rows, [asc_nulls_last("key"), "id"], "row_no")
    sorted_rows = sorted(
        lopsided, key=lambda row: (row[0] is None, row[0] or "", row[1])
    )
    assert to_sorted_rows(numbered) == [
        (n, *row) for n, row in enumerate(sorted_rows, start=1)
    ]


def test_quantiles_are_exact(rows, lopsided):
    histogram = cumulative_histogram(rows, ["key"], "value")
    groups = {
        key: sorted(
            value
            for row_key, _, value in lopsided
            if row_key == key and value is not None
        )
        for key in ("hot", "a", "z", None)
    }
    for fraction in (Fraction(1, 1000), Fraction(1, 2), Fraction(99, 100), Fraction(1)):
        expected = {
            key: v[math.ceil(fraction * len(v)) - 1] for key, v in groups.items()
        }
        assert (
            dict(to_sorted_rows(histogram.where(is_quantile(fraction)), "key", "value"))
            == expected
        )


def test_group_aggregates_treat_null_as_a_key(rows, lopsided):
    sizes = Counter(key for key, _, _ in lopsided)
    totals = with_group_aggregates(rows, ["key"], size=F.count("*"))
    assert to_sorted_rows(totals, "id", "size") == [
        (n, sizes[key]) for key, n, _ in lopsided
    ]


def test_tiled_join_matches_plain_join_and_splits_hot_key(rows):
    left = rows.where("id < 200").select("key", "id")
    right = rows.where("id >= 400").selectExpr("key", "id % 150 AS other")
    joined = tiled_join(left, right, ["key"], tile_rows=10)
    assert to_sorted_rows(joined) == to_sorted_rows(left.join(right, "key"))
    partition_sizes = [
        count
        for _, count in to_sorted_rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@given(st.dictionaries(st.integers(0, 30), st.none() | st.integers(0, 33), min_size=15))
def test_lineages_end_at_roots_missing_parents_and_cycles(spark, parents):
    def get_lineage(node: int) -> list[int]:
        lineage = []
        while node in parents and node not in lineage:
            lineage.append(node)
            node = parents[node]
        return lineage

    actual = build_lineages(create_df(spark, CATEGORY_TREE_SCHEMA, parents.items()))
    assert dict(to_sorted_rows(actual, "category_id", "lineage")) == {
        n: get_lineage(n) for n in parents
    }


def test_subtree_has_no_depth_limit_and_handles_cycle_through_root(spark):
    cycle = [(n, (n - 1) % 300) for n in range(300)]
    assert to_sorted_rows(
        get_subtree(create_df(spark, CATEGORY_TREE_SCHEMA, cycle), 0)
    ) == [(n, parent, n + 1) for n, parent in cycle]


def test_subtree_is_empty_when_root_appears_only_as_parent_id(spark):
    assert get_subtree(
        create_df(spark, CATEGORY_TREE_SCHEMA, [(1, 399), (2, 1)]), 399
    ).isEmpty()


def test_connected_components_handle_long_path_star_self_loop_and_duplicate_edges(
    spark,
):
    path = random.Random(2).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *[(900, n) for n in range(500, 600)]]
    edges += [(700, 700), (801, 800), (800, 801)]
    expected = {n: 0 for n in range(1, 200)} | {n: 500 for n in [*range(501, 600), 900]}
    roots = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert to_sorted_rows(roots) == sorted((expected | {801: 800}).items())


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(3)
    baskets = [(sorted(rng.sample(range(12), rng.randint(1, 7))), 1) for _ in range(80)]
    baskets.append((list(range(6, 26)), 9))
    counts = Counter()
    for items, basket_count in baskets:
        for size in (2, 3, 4):
            counts.update(dict.fromkeys(combinations(items, size), basket_count))
    actual = frequent_itemsets(
        create_df(spark, "items array<bigint>, baskets bigint", baskets), 9, 4
    )
    expected = [(list(items), count) for items, count in counts.items() if count >= 9]
    assert sorted(to_sorted_rows(actual)) == sorted(expected)


def test_one_edit_pairs_are_found_at_any_position_and_length(spark):
    rng = random.Random(4)
    alphabet = "abß字😀"
    texts = set()
    for length in (1, 2, 3, 9, 31, 32, 33, 64, 200):
        text = "".join(rng.choices(alphabet, k=length))
        texts.add(text)
        for pos in {0, length - 1, length, *rng.choices(range(length), k=8)}:
            letter = rng.choice(alphabet)
            texts.add(text[:pos] + letter + text[pos:])
            texts.add(text[:pos] + letter + text[pos + 1 :])
            texts.add(text[:pos] + text[pos + 1 :])
    texts = sorted(texts - {""})
    pairs = find_one_edit_pairs(
        create_df(spark, "name string", [(text,) for text in texts]), "name"
    )
    expected = [
        list(pair) for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(sorted(pair) for pair in to_sorted_rows(pairs)) == expected


def test_edit_signature_buckets_stay_small_with_long_common_prefix(spark):
    suffixes = spark.range(20_000).selectExpr("id", "lpad(id, 5, '0') AS ending")
    texts = suffixes.selectExpr("id", "concat(repeat('x', 60), ending) AS text")
    buckets = edit_signatures(texts).groupBy("signature").count()
    assert buckets.agg({"count": "max"}).first()[0] == 10
