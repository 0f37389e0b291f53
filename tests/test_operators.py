"""Tests for the generic operators: results against brute force, and query plan scalability."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.operators import frames, graph, ordered
from claimflow.operators.itemsets import find_frequent_itemsets
from claimflow.operators.joins import as_of_join, lookup_join, salted_join
from claimflow.operators.latest import greatest_per_key
from claimflow.operators.similarity import (
    generate_candidate_pairs,
    find_overlapping_sets,
    find_pairs_within_one_edit,
)
from tests.compare import assert_same_rows, get_executed_plan
from tests.rows import frame, values


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "global"])
def test_running_aggregates_match_brute_force(session, keys):
    rng = Random(2)
    rows = [
        (rng.choice([1, 1, 1, 2, None, n]), rng.choice([n % 7, None]), n, value)
        for n, value in enumerate(
            rng.choices([-2, 5, 9, None, None, None, None], k=300)
        )
    ]
    result_df = ordered.add_running_aggregates(
        frame(session, "key int, day int, id int, value int", rows),
        keys,
        ["day", "id"],
        {
            "number": ordered.row_number(),
            "sum": ordered.group_sum("value"),
            "last": ordered.previous_non_null("value"),
            "peak": ordered.previous_max("value"),
        },
        {"number_before": ordered.previous_non_null("number")},
    )

    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other[0] == row[0]]
        group.sort(key=lambda other: (other[1] is not None, other[1], other[2]))
        index = group.index(row)
        preceding = [other[3] for other in group[:index] if other[3] is not None]
        non_null = [other[3] for other in group if other[3] is not None]
        prev_value, prev_max = (
            (preceding[-1], max(preceding)) if preceding else (None, None)
        )
        expected.append(
            (
                *row,
                index + 1,
                sum(non_null) if non_null else None,
                prev_value,
                prev_max,
                index or None,
            )
        )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    ("key", "is_split"), [("id div 10", False), ("if(id < 4e4, 0, id)", True)]
)
def test_running_aggregates_split_only_skewed_groups(spark, key, is_split):
    df = spark.range(120_000).selectExpr("id", f"{key} AS key")
    result_df = ordered.add_running_aggregates(
        df, ["key"], ["id"], {"number": ordered.row_number()}
    )
    assert ("_range" in get_executed_plan(result_df.agg(F.max("number")))) == is_split


def test_deduplication_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id div 50 AS key", "id")
    pre_shuffle_plan = get_executed_plan(greatest_per_key(df, ["key"], ["id"])).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan.split("Initial Plan")[0]


def test_lookup_join_between_aggregates_uses_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(50_000).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "sha(string(id)) AS x"
    )
    lookup_df = session.range(50_000).groupBy(F.col("id").alias("key")).count()
    result_df = (
        lookup_join(df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max("x"), F.max("count"))
    )
    assert "skew=true" in get_executed_plan(result_df)


def test_salted_join_returns_each_pair_once(session):
    left_df = frame(
        session,
        "key int, size int, a int",
        [(1, 9, 1), (1, 9, 2), (2, 1, 3), (3, 1, 4)],
    )
    right_df = frame(
        session, "key int, size int, b int", [(1, 9, b) for b in range(9)] + [(2, 1, 9)]
    )
    expected = [(1, a, b) for a in (1, 2) for b in range(9)] + [(2, 3, 9)]
    assert_same_rows(
        salted_join(left_df, right_df, "key", "size", rows_per_salt=2).collect(),
        expected,
    )


def test_as_of_join_respects_boundaries_and_gaps(session):
    times = {
        "early": 0,
        "start": 1,
        "boundary": 3,
        "gap": 5,
        "open": 99,
        "undated": None,
    }
    events = [(name, 1, time) for name, time in times.items()]
    events += [("other", 2, 3), ("none", None, 3)]
    versions = [(1, 1, 3, "a"), (1, 3, 5, "b"), (1, 7, None, "c"), (None, 1, None, "x")]
    result_df = as_of_join(
        frame(session, "id string, key int, time int", events),
        frame(session, "key int, since int, until int, name string", versions),
        "key",
        event_time="time",
        valid_from="since",
        valid_to="until",
    )
    matched = {"start": "a", "boundary": "b", "open": "c"}
    assert dict(values(result_df, "id", "name")) == {
        name: matched.get(name) for name, _, _ in events
    }


@pytest.mark.parametrize(("min_shared", "min_overlap"), [(2, 0), (3, 0.25), (4, 0)])
def test_overlapping_sets_match_brute_force(session, min_shared, min_overlap):
    rng = Random(3)
    # Every set has element 0, and half of them have element 1.
    sets = {n: {0, n % 2, *rng.sample(range(25), rng.randint(0, 9))} for n in range(40)}
    rows = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    memberships_df = frame(session, "owner int, element int", rows)
    result_df = find_overlapping_sets(memberships_df, min_shared, min_overlap)
    expected = [
        (a, b, len(x & y), len(x), len(y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if len(x & y) >= max(min_shared, min_overlap * len(x | y))
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("hubs", [3, 5])
def test_elements_common_to_all_sets_generate_no_candidate_pairs(spark, hubs):
    # Build 8,000 sets of 30 elements. All sets have `hubs` elements in common, and adjacent
    # sets share one more.
    element_expr = (
        f"if(id % 30 < {hubs}, -1 - id % 30, id div 30 * {29 - hubs} + id % 30)"
    )
    memberships_df = spark.range(240_000).selectExpr(
        "id div 30 AS owner", f"{element_expr} AS element"
    )
    pairs_df, _ = generate_candidate_pairs(memberships_df, 3, 0.25)
    assert pairs_df.selectExpr("count(*)", "ifnull(sum(met), 0)").first() <= (
        8_000,
        8_000,
    )


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


@pytest.mark.parametrize("places", [512, 2], ids=["short texts", "long texts"])
def test_pairs_within_one_edit_match_brute_force(session, monkeypatch, places):
    monkeypatch.setattr("claimflow.operators.similarity._WILDCARD_PLACES", places)
    rng = Random(4)
    rows = [
        (n, n % 2, "".join(rng.choices("añ😀", k=rng.randint(0, 4)))) for n in range(70)
    ]
    result_df = find_pairs_within_one_edit(
        frame(session, "id int, age int, s string", rows), "id", "s", ["age"]
    )
    distances = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    expected = [pair for pair in distances if pair[2] <= 1]
    assert_same_rows(values(result_df, "a.id", "b.id", "edits"), expected)


def test_frequent_itemsets_match_brute_force_across_blocks_and_chunks(spark):
    rng = Random(6)
    items, weights = "abcdefghij", range(10, 0, -1)
    baskets = [rng.choices(items, weights, k=rng.randint(1, 7)) for _ in range(5_000)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = frame(spark, "basket bigint, item string", rows)
    result_df = find_frequent_itemsets(
        basket_items_df, 4, Fraction(1, 100), sets_per_chunk=20
    )
    counts = Counter(
        subset
        for b in baskets
        for n in range(1, 5)
        for subset in combinations(sorted(set(b)), n)
    )
    expected = [
        (list(subset), count) for subset, count in counts.items() if count >= 50
    ]
    assert any(len(subset) == 4 for subset, _ in expected)
    assert_same_rows(values(result_df, "items", "baskets"), expected)


def test_connected_components_handle_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(500, n) for n in range(300, 400)]
    edges_df = frame(spark, "source bigint, target bigint", [*chain, *star, (900, 900)])
    expected = [(n, 0, 201) for n in range(201)] + [
        (n, 300, 101) for n in [*range(300, 400), 500]
    ]
    assert_same_rows(
        graph.connected_components(edges_df).collect(), [*expected, (900, 900, 1)]
    )


def exact_page_rank(edges):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[nodes.index(source), nodes.index(target)] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_vector
    )
    return dict(zip(nodes, scores, strict=True))


def test_page_rank_is_within_tolerance_with_hub_cycle_and_dangling_node(spark):
    edges = [(n, 0, n) for n in range(2, 30)] + [(0, 1, 1), (1, 0, 5)]
    edges += [(n, n + 1, 1) for n in range(29, 45)]
    result_df = graph.page_rank(
        frame(spark, "source int, target int, weight bigint", edges)
    )
    scores = dict(values(result_df, "node", "score"))
    assert scores == pytest.approx(exact_page_rank(edges), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize(
    ("other", "is_same"),
    [
        ([(None, 2), (1, 1), (1, 1)], True),
        ([(None, 2), (1, 1)], False),
        ([(None, 2), (None, 2), (1, 1)], False),
        ([(2, None), (1, 1), (1, 1)], False),
        ([], False),
    ],
)
def test_has_same_rows_respects_duplicates_and_nulls_but_ignores_order(
    spark, other, is_same
):
    left_df = frame(spark, "x int, y int", [(1, 1), (1, 1), (None, 2)])
    assert frames.has_same_rows(left_df, frame(spark, "x int, y int", other)) == is_same
