"""Test hierarchy operators against a naive parent-by-parent traversal from every node."""

from random import Random

import pytest

from growthlens.operators import hierarchy
from tests.support import assert_rows, precompute_in_threads

HIERARCHY_COLUMNS = {"key": "id", "parent": "boss"}


def make_chain(
    start_id: int, length: int, parent_id: int | None
) -> dict[int, int | None]:
    return {
        start_id: parent_id,
        **{node: node - 1 for node in range(start_id + 1, start_id + length)},
    }


def make_cycle(nodes: list[int]) -> dict[int, int]:
    return dict(zip(nodes, [*nodes[1:], nodes[0]]))


def tangle() -> dict[int, int | None]:
    rng = Random(4)
    return {node: rng.choice([None, 999, *range(1, 200)]) for node in range(1, 200)}


HIERARCHY_SHAPES = {
    "depths_at_a_power_of_two": {
        **make_chain(1, 9, None),
        **make_chain(20, 8, 999),
        **make_chain(40, 7, 50),
        50: 50,
    },
    "deep_chain": make_chain(1, 130, None),
    "long_loop_with_lower_ids_below": {
        **make_cycle(Random(1).sample(range(100, 200), 37) + [200]),
        **make_chain(1, 20, 200),
    },
    "only_loops": {
        **make_cycle([3, 1, 2, 4]),
        **make_cycle([7, 8]),
        **make_cycle([15, 11, 18, 12, 13, 17, 16, 14]),
    },
    "tangle": tangle(),
}


def get_ancestor_path(node: int, bosses: dict) -> list[int]:
    """Return the node and its ancestors, stopping at a null or missing parent or a cycle."""
    path = [node]
    while bosses[path[-1]] in bosses and bosses[path[-1]] not in path:
        path.append(bosses[path[-1]])
    return path


def walked_descendants(bosses: dict) -> list[tuple]:
    paths = [get_ancestor_path(node, bosses) for node in bosses if node != 1]
    descendant_paths = [path[: path.index(1)] for path in paths if 1 in path]
    return [
        (
            path[0],
            bosses[path[0]],
            str(path[0]),
            len(path),
            " > ".join(map(str, reversed(path))),
        )
        for path in descendant_paths
    ]


def walked_roots(bosses: dict) -> list[tuple]:
    rows = []
    for node in bosses:
        path = get_ancestor_path(node, bosses)
        next_parent = bosses[path[-1]]
        if next_parent in path:
            cycle_start = path.index(next_parent)
            rows.append(
                (
                    node,
                    "under_loop" if cycle_start else "in_loop",
                    min(path[cycle_start:]),
                    cycle_start,
                )
            )
        else:
            rows.append(
                (
                    node,
                    "rooted" if next_parent is None else "orphaned",
                    path[-1],
                    len(path) - 1,
                )
            )
    return rows


def walked_rollup(bosses: dict) -> list[tuple]:
    descendants_by_node = {node: [] for node in bosses}
    for node in bosses:
        for depth, ancestor in enumerate(get_ancestor_path(node, bosses)[1:], start=1):
            descendants_by_node[ancestor].append((node, depth))
    return [
        (
            node,
            sum(depth == 1 for _, depth in descendants),
            len(descendants),
            sum(descendant for descendant, _ in descendants),
            max((depth for _, depth in descendants), default=0),
        )
        for node, descendants in descendants_by_node.items()
    ]


HIERARCHY_QUERIES = {
    "descendants": (
        lambda nodes: hierarchy.descendants(nodes, 1, name="name", **HIERARCHY_COLUMNS),
        walked_descendants,
    ),
    "roots": (
        lambda nodes: hierarchy.trace_roots(nodes, **HIERARCHY_COLUMNS),
        walked_roots,
    ),
    "rollup": (
        lambda nodes: hierarchy.roll_up_hierarchy(
            nodes, amount="id", arc_length=5, **HIERARCHY_COLUMNS
        ),
        walked_rollup,
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, frame):
    def compare(question: str, shape: str) -> None:
        operator, reference_impl = HIERARCHY_QUERIES[question]
        rows = [
            (node, parent, str(node))
            for node, parent in HIERARCHY_SHAPES[shape].items()
        ]
        assert_rows(
            operator(frame("id int, boss int, name string", rows)),
            reference_impl(HIERARCHY_SHAPES[shape]),
        )

    yield from precompute_in_threads(request, compare)


@pytest.mark.parametrize("question", HIERARCHY_QUERIES)
@pytest.mark.parametrize("shape", HIERARCHY_SHAPES)
def test_matches_naive_traversal(comparisons, question, shape):
    comparisons(question, shape)


def test_root_row_is_optional_and_null_name_gives_null_path(frame):
    rows = [
        ("a", "root", None),
        ("b", "a", "B"),
        ("c", "root", "C"),
        ("d", "elsewhere", "D"),
    ]
    nodes = frame("id string, boss string, name string", rows)
    descendants = hierarchy.descendants(nodes, "root", name="name", **HIERARCHY_COLUMNS)
    assert_rows(
        descendants.drop("boss", "name"),
        [("a", 1, None), ("b", 2, None), ("c", 1, "C")],
    )


def test_max_depth_limits_descendants(frame):
    rows = [(node, parent, "name") for node, parent in make_chain(1, 40, None).items()]
    nodes = frame("id int, boss int, name string", rows)
    descendants = hierarchy.descendants(
        nodes, 1, max_depth=3, name="name", **HIERARCHY_COLUMNS
    )
    assert_rows(descendants.select("id", "level"), [(2, 1), (3, 2), (4, 3)])
