"""Tests for every job and the full pipeline on sample, edge-case and empty tables."""

import os
import re
from collections import Counter
from zlib import crc32

import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from growthlens.jobs.catalog import get_reference_sql
from growthlens.llm import jobs
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, query_corpus
from tests.support import assert_rows, collect_rows, precompute_in_threads

PER_ROW_JOBS = [
    "token_counts",
    "document_languages",
    "document_quality",
    "document_licenses",
]
PER_ID_JOBS = ["benchmark_contamination", "near_duplicate_classes", "source_mix"]


def parametrize_cases(names: list[str], *tables: str):
    return pytest.mark.parametrize(
        "name, tables", [(n, t) for n in names for t in tables]
    )


@pytest.fixture(scope="module")
def results(request, spark, corpora):
    def run_job(name: str, tables: str):
        job = corpus_pipeline.run if name == "pipeline" else getattr(jobs, name)
        return job(spark, corpora[tables]).toArrow()

    yield from precompute_in_threads(request, run_job)


@pytest.fixture
def documents(corpora, tables) -> pd.DataFrame:
    sql = "SELECT doc_id, text, lang, source FROM documents"
    return query_corpus(corpora[tables], sql).to_pandas()


@pytest.fixture
def joined(results, documents, name, tables) -> pd.DataFrame:
    result = results(name, tables)
    return documents.merge(
        result.filter(result["doc_id"].is_valid()).to_pandas(), on="doc_id"
    )


@parametrize_cases(["pipeline"], "odd")
def test_pipeline_preserves_clean_documents_and_drops_the_rest(
    results, documents, name, tables
):
    result = results(name, tables)
    id_counts = Counter(result["doc_id"].to_pylist())
    assert set(range(60)) <= set(id_counts)
    assert not set(id_counts) & {*range(60, 80), 100, 101, 102, 105, -(2**62), None}
    assert max(id_counts.values()) == 2
    assert result.column_names == [
        *documents.columns,
        *CONFLICTING_COLUMN_NAMES,
        "shard",
    ]
    input_rows = {
        (*row, *["own"] * len(CONFLICTING_COLUMN_NAMES))
        for row in documents.itertuples(index=False)
    }
    assert set(collect_rows(result.drop_columns("shard"))) <= input_rows


@parametrize_cases(
    ["pipeline", *PER_ID_JOBS, *PER_ROW_JOBS, "document_shards"], "empty"
)
def test_empty_input_returns_empty_result(results, name, tables):
    assert len(results(name, tables)) == 0


@parametrize_cases([*PER_ID_JOBS, *PER_ROW_JOBS, "document_shards"], "odd")
def test_every_edge_case_document_has_an_output_row(results, corpora, name, tables):
    doc_ids = pq.read_table(f"{corpora[tables]}/documents.parquet")[
        "doc_id"
    ].to_pylist()
    expected = set(doc_ids) - {None} if name in PER_ID_JOBS else doc_ids
    assert Counter(results(name, tables)["doc_id"].to_pylist()) == Counter(expected)


@parametrize_cases(
    ["benchmark_contamination", "near_duplicate_classes"], "sample", "odd"
)
def test_job_matches_reference_sql(results, corpora, name, tables):
    expected = query_corpus(corpora[tables], get_reference_sql(getattr(jobs, name)))
    actual = results(name, tables).select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_rows(expected))


@parametrize_cases(["token_counts"], "sample", "odd")
def test_token_counts_match_tokenizer(results, joined, name, tables):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = joined.text.fillna("").tolist()
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert joined.n_tokens.tolist() == list(map(len, encoded))
    assert joined.n_bytes.tolist() == [len(text.encode()) for text in texts]
    assert joined.over_limit.equals(joined.n_tokens > 1024)


@parametrize_cases(["source_mix"], "sample")
def test_source_mix_is_within_tolerance_of_targets(results, joined, name, tables):
    sources = joined.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "sum"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * joined["size"].sum())
    assert ((sources.taken - sources.target).abs() <= 0.03 * sources.target).all()
    assert (joined.taken <= 2 * joined["size"]).all()
    assert joined["size"].tolist() == [
        len(text.encode().split()) for text in joined.text
    ]


@parametrize_cases(["document_languages"], "sample", "odd")
def test_language_accuracy_on_held_out_documents(results, joined, name, tables):
    assert joined.held_out.tolist() == [
        crc32(b"%d" % doc_id) % 3 == 1 for doc_id in joined.doc_id
    ]
    has_letter = joined.text.fillna("").map(lambda text: any(map(str.isalpha, text)))
    assert (joined.lang_pred != "und").equals(has_letter)
    eval_df = joined[joined.held_out & has_letter].dropna(subset="lang")
    assert (eval_df.lang == eval_df.lang_pred).mean() >= 0.95
    assert joined.score.between(0, 1).all()


@parametrize_cases(["document_quality"], "sample")
def test_quality_accuracy_on_held_out_documents(results, joined, corpora, name, tables):
    eval_df = joined[joined.held_out].merge(
        pd.read_parquet(f"{corpora[tables]}/labels.parquet")
    )
    assert (eval_df.quality == eval_df.predicted).mean() >= 0.97
    assert eval_df[eval_df.quality == 1].predicted.all()


@parametrize_cases(["document_licenses"], "sample", "odd")
def test_detects_base_license_phrases(results, joined, name, tables):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    for row in joined.itertuples():
        words = re.findall(rb"[a-z0-9\x80-\xff]+", (row.text or "").encode().lower())
        labels_by_offset = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.encode().split()
        }
        assert (row.n_words, row.n_base) == (len(words), len(labels_by_offset))
        assert row.base_labels == ",".join(sorted(set(labels_by_offset.values())))
        assert set(labels_by_offset.values()) <= set(row.labels.split(","))
        if labels_by_offset:
            assert (row.first_word, row.last_word) == (
                min(labels_by_offset),
                max(labels_by_offset),
            )
        else:
            assert pd.isna([row.first_word, row.last_word]).all()
