from random import Random

import pytest
from pyspark.sql.functions import col, lit, size

from growthlens.llm import fingerprints
from growthlens.llm.fingerprints import (
    containment,
    fingerprint,
    merge,
    estimate_jaccard,
    downsample_fingerprint,
)
from tests.llm.corpus import DOCS_SCHEMA, generate_prose
from tests.support import assert_rows


def test_containment_detects_excerpt_in_long_document(frame):
    rng = Random(0)
    excerpt = generate_prose(rng, 1200)
    page = f"{excerpt} {generate_prose(rng, 800)}"
    book = f"{generate_prose(rng, 100_000)} {excerpt}"
    pair_df = frame("page string, book string", [(page, book)])
    pair_df = pair_df.select(
        *[fingerprint(col(name)).alias(name) for name in pair_df.columns]
    )
    page_fp, book_fp = col("page"), col("book")
    containment_score, jaccard_score, book_fp_size = pair_df.select(
        containment(page_fp, book_fp), estimate_jaccard(page_fp, book_fp), size(book_fp)
    ).first()
    assert containment_score == pytest.approx(0.6, abs=0.1)
    assert jaccard_score < 0.02
    assert book_fp_size == pytest.approx(101_200 / 8, rel=0.05)


def test_merge_and_downsample_match_direct_fingerprint(frame):
    words = generate_prose(Random(1), 600).split()
    row = tuple(" ".join(part) for part in (words, words[:304], words[300:]))
    full_fp, prefix_fp, suffix_fp = (fingerprint(col(name), 1 / 2) for name in "abc")
    comparisons = frame("a string, b string, c string", [row]).select(
        merge(prefix_fp, suffix_fp) == full_fp,
        downsample_fingerprint(full_fp, 1 / 16) == fingerprint(col("a"), 1 / 16),
    )
    assert_rows(comparisons, [(True, True)])


def test_containment_handles_short_and_null_texts(frame):
    pairs = [
        (1, None, "?"),
        (2, "", "a b"),
        (3, "a b", None),
        (4, "A, b", "a b"),
        (5, "a", "a b"),
    ]
    left_fp, right_fp = (fingerprint(col(name), 1) for name in "ab")
    scores = frame("id int, a string, b string", pairs).select(
        "id", containment(left_fp, right_fp)
    )
    assert_rows(scores, [(1, 1.0), (2, 0.0), (3, 0.0), (4, 1.0), (5, 0.0)])


def test_containment_in_a_merged_corpus(frame):
    def build_fingerprinted_docs(rows):
        return frame(DOCS_SCHEMA, rows).withColumn(
            "fingerprint", fingerprint(col("text"), 1)
        )

    corpus = fingerprints.merge_fingerprints(
        build_fingerprinted_docs([(1, "a b c d e"), (2, "c d e f g")])
    )
    query_docs = build_fingerprinted_docs(
        [(3, "a b c d e f g h")] * 2 + [(4, None)]
    ).withColumn("hash", lit("own"))
    assert_rows(
        fingerprints.estimate_containment(query_docs, corpus), [(3, 0.5), (4, None)]
    )
    assert_rows(
        fingerprints.estimate_containment(build_fingerprinted_docs([]), corpus), []
    )
