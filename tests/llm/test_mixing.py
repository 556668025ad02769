from random import Random

import pytest

from growthlens.llm.mixing import plan_mix, compute_source_targets
from tests.support import assert_rows, collect_rows

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_budget_from_capped_sources(frame):
    sizes = frame(
        SIZES_SCHEMA,
        [(1, "a", 10), (2, "b", 200), (3, None, 700), (4, "c", 90), (5, "d", 0)],
    )
    weights = frame(WEIGHTS_SCHEMA, [("a", 5), ("b", 2), (None, 1), ("d", 5)])
    # With a 1,500-word budget, "a" is capped at 20, then "b" at 400.
    # "c" has no weight and "d" has no words.
    assert_rows(
        compute_source_targets(sizes, weights, 1.5, 2).select("source", "target"),
        [("a", 20.0), ("b", 400.0), (None, 1080.0), ("c", 0.0), ("d", 0.0)],
    )


def test_mix_is_deterministic_with_exact_quotas_and_unbiased_shards(frame):
    rng = Random(0)
    rows = [
        (doc_id, "big" if doc_id % 4 else None, rng.randint(1, 9))
        for doc_id in range(20_000)
    ]
    sizes = frame(SIZES_SCHEMA, rows)
    targets = compute_source_targets(
        sizes, frame(WEIGHTS_SCHEMA, [("big", 3), (None, 2)]), 1, 2
    )
    plan = plan_mix(sizes, targets, shard_words=1000, block_words=20)
    assert_rows(
        plan_mix(frame(SIZES_SCHEMA, rows[::-1]), targets, 1000, 20), collect_rows(plan)
    )

    mix = plan.toArrow().to_pandas().assign(is_big=lambda df: df.doc_id % 4 > 0)
    total_words = sum(size for _, _, size in rows)
    assert mix.groupby("is_big")["size"].sum().tolist() == pytest.approx(
        [0.4 * total_words, 0.6 * total_words], abs=1
    )
    assert mix[mix.is_big].doc_id.is_unique
    assert set(mix[~mix.is_big].doc_id.value_counts()) == {1, 2}
    assert mix[~mix.is_big].doc_id.nunique() == 5000

    shards = mix.sort_values("position").groupby("shard")
    assert shards["size"].sum().between(950, 1020).all()
    assert (
        shards.cumcount() == shards.position.transform(lambda positions: positions)
    ).all()
    # Sampling 50 blocks with p = 0.6 gives a proportion with a standard deviation of 0.069.
    assert 0.05 < shards.is_big.mean().std() < 0.09
    assert (shards.is_big.shift() != shards.is_big.shift(0)).mean() > 0.4
