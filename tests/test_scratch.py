"""Test that cleanup deletes only intermediate tables that are no longer needed."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, count

from growthlens.operators.hierarchy import descendants, trace_roots
from growthlens.plans.lineage import Scratch
from growthlens.sources.files import Files
from growthlens.sources.outputs import get_shared_folder
from tests.support import assert_rows

EMPLOYEES_SCHEMA = "id bigint, boss bigint, name string"
# A chain of five employees under root 1, and a two-node cycle with one direct report.
MANAGER_BY_EMPLOYEE = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 8, 8: 7, 9: 8}


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def list_stored_files(spark) -> set[Path]:
    return set(local_path(get_shared_folder(spark)).rglob("*.parquet"))


@pytest.mark.parametrize(
    "operator, options, size",
    [(descendants, {"root": 1, "name": "name"}, 5), (trace_roots, {}, 9)],
)
def test_hierarchy_traversal_keeps_only_result_files(
    spark, frame, operator, options, size
):
    employees = frame(
        EMPLOYEES_SCHEMA,
        [(key, manager, f"n{key}") for key, manager in MANAGER_BY_EMPLOYEE.items()],
    )
    files_before = list_stored_files(spark)
    result = operator(employees, key="id", parent="boss", **options)
    assert list_stored_files(spark) == files_before | set(
        map(local_path, result.inputFiles())
    )
    assert result.count() == size


@pytest.mark.parametrize("bound", [0, 2, 4])
def test_split_off_rows_survive_scratch_cleanup(spark, bound):
    files_before = list_stored_files(spark)
    with Scratch(spark) as scratch:
        matched_df, remaining_df, metrics = scratch.split_off(
            spark.range(4), col("id") < bound, n=count("*")
        )
        assert (remaining_df.count(), metrics["n"]) == (4 - bound, 4)
    assert_rows(matched_df, [(i,) for i in range(bound)])
    assert list_stored_files(spark) == files_before | set(
        map(local_path, matched_df.inputFiles())
    )


def test_client_cannot_claim_subfolder_of_unowned_folder(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    fs = Files(spark, str(tmp_path))
    with pytest.raises(KeyError):
        fs.give_up(str(tmp_path), but="theirs")
    fs.discard_own_folders(keep=set())
    assert (tmp_path / "theirs").is_dir()
