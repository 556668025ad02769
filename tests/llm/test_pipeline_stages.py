"""Run each stage directly on the edge-case table, so no upstream stage filters its input."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES
from growthlens.llm.tables import read_corpus_table
from tests.support import collect_rows, precompute_in_threads

CLEAN, JUNK = set(range(60)), set(range(60, 80))
WORDLESS_DOC_IDS = {-(2**62), 2**62, 105}


def parametrize_stages(*names: str):
    return pytest.mark.parametrize("stage", names)


@pytest.fixture(scope="module")
def outputs(request, spark, corpora):
    def run_stage(stage: str):
        docs = read_corpus_table(spark, corpora["odd"], "documents")
        return dict(STAGES)[stage](spark, docs, corpora["odd"]).toArrow()

    yield from precompute_in_threads(request, run_stage)


@pytest.fixture
def documents(corpora):
    return pq.read_table(f"{corpora['odd']}/documents.parquet")


@pytest.fixture
def given(documents) -> Counter:
    return Counter(documents["doc_id"].to_pylist())


@pytest.fixture
def kept(outputs, stage) -> Counter:
    return Counter(outputs(stage)["doc_id"].to_pylist())


@parametrize_stages("quality", "near_duplicates", "decontamination", "mixing")
def test_stage_preserves_columns_and_row_values(outputs, documents, stage):
    assert outputs(stage).column_names == documents.column_names
    assert set(collect_rows(outputs(stage))) <= set(collect_rows(documents))


@parametrize_stages("quality")
def test_quality_filter_drops_junk_and_keeps_prose(kept, stage):
    assert set(kept) & (CLEAN | JUNK) == CLEAN


@parametrize_stages("near_duplicates")
def test_deduplication_keeps_one_row_per_cluster(given, kept, stage):
    assert kept == Counter(set(given) - {100, 101, None})


@parametrize_stages("decontamination")
def test_benchmark_overlap_drops_short_document_but_not_very_long_one(
    given, kept, stage
):
    del given[102]
    assert kept == given


@parametrize_stages("mixing")
def test_mixing_samples_only_documents_with_words_at_most_twice(kept, stage):
    assert not set(kept) & {*WORDLESS_DOC_IDS, None}
    assert set(kept.values()) == {1, 2}


@parametrize_stages("sharding")
def test_every_row_is_stored_in_a_shard(outputs, documents, stage):
    assert outputs(stage)["shard"].null_count == 0
    assert Counter(collect_rows(outputs(stage).drop_columns("shard"))) == Counter(
        collect_rows(documents)
    )
