from itertools import pairwise
from pathlib import Path
from random import Random
from urllib.parse import urlparse

from growthlens.operators.components import connected_components
from growthlens.plans.lineage import Scratch
from tests.support import assert_rows


def test_handles_chains_stars_cycles_and_degenerate_edges(frame):
    chain = Random(0).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        (103, 100),
        (103, 101),
        (102, 103),
        (101, 102),
        (101, 102),
    ]
    graph = frame("a bigint, b bigint", [*edges, (7, None), (99, 99)])
    actual = connected_components(graph, "a", "b")
    assert_rows(
        actual,
        [(node, 0) for node in range(1, 40)] + [(n, 100) for n in (101, 102, 103)],
    )


def test_scratch_tables_are_deleted_when_no_longer_needed(spark):
    with Scratch(spark) as scratch:
        tables = [scratch.store(spark.range(1)) for _ in range(2)]
        files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
        scratch.keep_only(tables[1])
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()
