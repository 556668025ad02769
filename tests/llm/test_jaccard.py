from itertools import combinations
from random import Random

import numpy as np
import pytest

from growthlens.llm import jaccard_regions, jaccard_space
from growthlens.llm.jaccard import jaccard_join
from growthlens.llm.jaccard_regions import RegionJoin
from growthlens.plans.lineage import Scratch
from tests.llm.corpus import DOCS_SCHEMA, words
from tests.support import assert_rows, collect_rows


def shingles(text: str | None) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
    )


def brute_force_similar_pairs(sets: dict[int, frozenset]) -> list[tuple]:
    return [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(sorted(sets.items()), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Return test documents keyed by ID.

    Covers a dense near-duplicate cluster, a chain of overlapping texts, shared boilerplate, a pair
    exactly at the threshold, and very short, blank and null texts.
    """
    rng = Random(1)
    base = words(rng, 150)
    chain_words = words(rng, 260)
    footer = words(rng, 60)
    docs = []
    for _ in range(90):
        edited = list(base)
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(0, 150, 7)] = rng.choice(["x", "y"])
        docs.append(edited)
    docs += [chain_words[start : start + 100] for start in range(0, 160, 8)]
    docs += [words(rng, rng.randint(1, 40)) + footer for _ in range(40)]
    docs += [
        list("abcdefghi"),
        list("abcdefgh"),
        list("abcdefg"),
        ["Ab", "c"],
        ["aB", "\tC"],
    ]
    docs = [*map(" ".join, docs), "É", "é", "", "", " \n", None, None]
    rng.shuffle(docs)
    return dict(enumerate(docs, -20))


@pytest.mark.parametrize("task_sets", [16, 256])
def test_finds_all_similar_pairs_of_distinct_sets(frame, texts, task_sets):
    result = jaccard_join(
        frame(DOCS_SCHEMA, list(texts.items()) * 2), task_sets=task_sets
    )
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    canonical_ids = {
        members: doc_id for doc_id, members in reversed(sets.items()) if members
    }
    assert_rows(
        result.members,
        [(doc_id, len(s), canonical_ids.get(s, doc_id)) for doc_id, s in sets.items()],
    )
    assert_rows(
        result.links,
        brute_force_similar_pairs(
            {doc_id: members for members, doc_id in canonical_ids.items()}
        ),
    )


def test_spanning_links_preserve_connected_components(frame, texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in sets}
    for left_id, right_id, _ in brute_force_similar_pairs(sets):
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    result = jaccard_join(
        frame(DOCS_SCHEMA, list(texts.items())), spanning=True, task_sets=16
    )
    assert_rows(
        result.classes(),
        [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets],
    )


@pytest.fixture(scope="module")
def line() -> dict[int, frozenset]:
    """Return a chain of overlapping sets, so every Voronoi boundary splits some similar pairs."""
    return {
        set_id: frozenset(range(3 * set_id, 3 * set_id + 60)) for set_id in range(200)
    }


def test_boundary_windows_preserve_pairs_across_tasks(spark, line, monkeypatch):
    original_parts = jaccard_regions._parts
    split_input_counts = []

    def parts_spy(df):
        split_input_counts.append(df.count())
        return original_parts(df)

    monkeypatch.setattr(jaccard_regions, "_parts", parts_spy)
    rows = [(set_id, sorted(members)) for set_id, members in line.items()]
    with Scratch(spark) as scratch:
        sets = scratch.store(
            spark.createDataFrame(rows, "set_id long, shingles array<long>")
        )
        members = sets.selectExpr("0L AS region", "set_id", "size(shingles) AS size")
        actual_links = collect_rows(
            RegionJoin(sets, 80, 32, False, scratch).links(members)
        )
    assert {link[:2] for link in actual_links} == {
        link[:2] for link in brute_force_similar_pairs(line)
    }
    assert split_input_counts[0] == len(line)


def test_boundary_windows_preserve_pairs_within_a_task_and_reduce_comparisons(line):
    sets = np.empty(len(line), object)
    sets[:] = [np.array(sorted(members)) for members in line.values()]
    leaves = list(
        jaccard_space.iter_region_links(jaccard_space.Region(np.arange(200), sets, 80))
    )
    actual_pairs = {
        tuple(ids[pair])
        for ids, _, adjacency in leaves
        for pair in np.argwhere(np.triu(adjacency, 1))
    }
    assert actual_pairs == {link[:2] for link in brute_force_similar_pairs(line)}
    assert sum(len(ids) ** 2 for ids, _, _ in leaves) < len(line) ** 2 / 4
