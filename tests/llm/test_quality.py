from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from growthlens.llm.byte_network import CHUNK_BYTES, Network, init_network
from growthlens.llm.quality import fit_quality_network, quality_score
from tests.llm.corpus import DOCS_SCHEMA, generate_junk_text, generate_prose
from tests.support import assert_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(rng.normal(0, 0.2, w.shape) for w in init_network(rng, 1, 1)))
    texts = rng.integers(257, size=(4, 2, CHUNK_BYTES))
    labels = np.array([0, 1, 1, 0])

    def loss(weights: Network) -> float:
        chunk_features = weights.describe(texts.reshape(8, -1))
        probs = weights.probability(chunk_features.reshape(4, 2, -1).mean(axis=1))
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, grad in network.gradient(texts, labels)._asdict().items():
        delta = rng.normal(0, 1e-8, grad.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_score_uses_full_text_and_training_ignores_row_order(frame):
    rng = Random(0)
    docs = [
        (doc_id, generate_prose(rng, 60) if doc_id % 2 else generate_junk_text(rng, 60))
        for doc_id in range(100)
    ]
    labels = frame(LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id, _ in docs])
    network, retrained_network = (
        fit_quality_network(
            frame(DOCS_SCHEMA, rows), labels, max_examples=60, steps=200
        )
        for rows in (docs, docs[::-1] * 2)
    )
    assert all(map(np.array_equal, network, retrained_network))

    clean_prefix = generate_prose(rng, 5000)
    eval_df = frame(
        DOCS_SCHEMA,
        list(
            enumerate(
                [clean_prefix, clean_prefix + generate_junk_text(rng, 90_000), "", None]
            )
        ),
    )
    scores = dict(
        collect_rows(eval_df.select("doc_id", quality_score(col("text"), network)))
    )
    assert scores[0] > 0.9
    assert scores[1] < 0.1
    assert 0 < scores[2] == scores[3] < 1


def test_single_class_training_predicts_smoothed_prior(frame):
    docs = frame(DOCS_SCHEMA, [(1, "a"), (2, None)])
    network = fit_quality_network(docs, frame(LABELS_SCHEMA, [(1, 1), (2, 1)]))
    assert_rows(docs.select(quality_score(col("text"), network)), [(0.75,), (0.75,)])
