from random import Random

import pytest
from pyspark.sql.functions import desc

from growthlens.operators import ranking
from growthlens.operators.pairing import swap_pairs
from growthlens.plans.ordering import with_position
from tests.support import assert_rows


@pytest.fixture(scope="module")
def spend(frame):
    return frame(
        "supplier int, spend int", [(2, 9), (1, 9), (3, 7), (4, 7), (5, 1), (6, None)]
    )


@pytest.mark.parametrize(
    "ties, places",
    [("break", [1, 2, 3]), ("rank", [1, 1, 3, 3]), ("dense", [1, 1, 2, 2, 3])],
)
def test_top_n_ranks_by_tie_strategy(spend, ties, places):
    top_df = ranking.top_n(spend, [], "spend", 3, ties, tie_breakers=["supplier"])
    assert_rows(top_df.drop("spend"), enumerate(places, start=1))


def test_nth_highest_uses_dense_rank(spend):
    assert_rows(ranking.nth_highest(spend, [], "spend", 2), [(3, 7), (4, 7)])
    assert_rows(ranking.nth_highest(spend, [], "spend", 4), [])


def test_top_n_rejects_unknown_tie_strategy(spend):
    with pytest.raises(ValueError, match="ties"):
        ranking.top_n(spend, [], "spend", 1, ties="coin")


def test_median_is_one_or_two_rows_with_ties_broken_by_id(frame):
    even_rows = [(1, "even", 40), (2, "even", 10), (3, "even", 30), (4, "even", 20)]
    odd_rows = [(7, None, 5), (5, None, 5), (6, None, 5)]
    employees_df = frame("id int, company string, salary int", even_rows + odd_rows)
    median_df = ranking.median_rows(employees_df, ["company"], ["salary", "id"])
    assert_rows(median_df, [(4, "even", 20, 4), (3, "even", 30, 4), (6, None, 5, 3)])


def test_group_positions_are_contiguous_across_partitions(frame, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(0)
    rows = [
        (rng.choice(["big", "big", None]), rng.randrange(4), key) for key in range(900)
    ]
    expected = []
    for group in ("big", None):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda r: (-r[1], r[2])
        )
        expected += [
            (*row, position, len(group_rows)) for position, row in enumerate(group_rows)
        ]
    df = frame("team string, score int, key int", rows)
    assert_rows(with_position(df, [desc("score"), "key"], ["team"]), expected)


def test_value_tiers_omits_empty_tiers(frame):
    purchases_df = frame(
        "customer int, revenue int", [(1, 5), (1, 1), (2, 2), (None, 50)]
    )
    tiers_df = ranking.value_tiers(purchases_df, 4, entity="customer", amount="revenue")
    assert_rows(tiers_df, [(1, 1, 2, 6, 6, 0.75), (3, 1, 1, 2, 2, 1.0)])


@pytest.mark.parametrize(
    "mode, partners", [("position", [3, 2, 5, 4, 6]), ("id", [2, 4, 3, 6, 5])]
)
def test_swap_pairs_with_ids_starting_at_two(frame, mode, partners):
    departments_df = frame(
        "id int, name string", [(key, f"D{key - 1}") for key in range(2, 7)]
    )
    assert_rows(
        swap_pairs(departments_df, "id", "name", mode),
        [
            (key, partner, f"D{key - 1}", f"D{partner - 1}")
            for key, partner in enumerate(partners, 2)
        ],
    )


def test_swap_pairs_only_swaps_within_group(frame):
    df = frame(
        "floor int, id int, name string", [(0, 1, "a"), (1, 2, "b"), (0, 3, "c")]
    )
    pairs_df = swap_pairs(df, "id", "name", by=["floor"]).select(
        "original_id", "swapped_id"
    )
    assert_rows(pairs_df, [(1, 3), (3, 1), (2, 2)])
