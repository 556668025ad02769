from collections import Counter
from dataclasses import replace
from math import log2
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from growthlens.llm.character_models import (
    count_ngrams,
    estimate_discounted_probs,
    load_models,
    measure,
)
from growthlens.llm.language_id import fit_language_identifier
from tests.llm.corpus import DOCS_SCHEMA, generate_prose
from tests.support import assert_rows, collect_rows

EXAMPLES_SCHEMA = "lang string, text string"


def ngrams(text: str) -> list[str]:
    padded = [f"   {word} " for word in text.lower().replace(",", " ").split()]
    return [
        word[start : start + 4] for word in padded for start in range(len(word) - 3)
    ]


def kneser_ney(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_model_matches_interpolated_kneser_ney_and_is_unpruned_and_normalized(frame):
    train_text = generate_prose(Random(0), 300, "de")
    text = "Schei,UNG  äxß\nverü"
    counts = count_ngrams(frame(EXAMPLES_SCHEMA, [("de", train_text)]), ["lang"])
    model = load_models(estimate_discounted_probs(counts))["de"]
    lengths, bits = measure(pa.array([None, text]), [model])
    expected = -sum(
        log2(kneser_ney(Counter(ngrams(train_text)), ngram)) for ngram in ngrams(text)
    )
    assert lengths.tolist() == [0, len(ngrams(text))]
    assert bits[:, 0] == pytest.approx([0, expected])

    observed_ngrams = {
        ngram[start:] for ngram in ngrams(train_text) for start in range(4)
    }
    continuations = np.array(
        [[*b" sc", code_point] for code_point in range(2**16)], np.uint32
    )
    assert len(model.grams) == len(observed_ngrams)
    assert model.probabilities(continuations).sum() == pytest.approx(1)


def test_rejects_unknown_languages_and_breaks_ties_by_first_language(frame):
    rng = Random(1)
    examples = [
        (lang, generate_prose(rng, 40, lang))
        for lang in ("en", "de")
        for _ in range(400)
    ]
    relabeled_examples = [("en-twin", text) for lang, text in examples if lang == "en"]
    identifier = fit_language_identifier(
        frame(EXAMPLES_SCHEMA, examples + relabeled_examples), false_rejections=0.05
    )
    texts = [
        generate_prose(rng, 40, lang)
        for lang in ("en", "de", "es", "el")
        for _ in range(100)
    ]
    predictions = (
        identifier.identify(frame(DOCS_SCHEMA, list(enumerate(texts))))
        .toArrow()
        .to_pandas()
    )
    predictions = predictions.sort_values("doc_id")
    assert predictions.lang_pred[:200].tolist() == ["en"] * 100 + ["de"] * 100
    assert predictions.score[:200].tolist() == [0.5] * 100 + [1.0] * 100
    assert predictions.rejected[:200].mean() < 0.15
    assert predictions.rejected[200:].all()


def test_models_too_large_to_broadcast_give_the_same_results(frame):
    rng = Random(2)
    rows = [
        (lang, generate_prose(rng, 30, lang))
        for lang in ("en", "de", "el")
        for _ in range(60)
    ]
    examples = frame(
        EXAMPLES_SCHEMA,
        rows + [("en-twin", text) for lang, text in rows if lang == "en"],
    )
    texts = [
        generate_prose(rng, size, lang)
        for lang in ("en", "de", "es", "el")
        for size in (1, 9, 900)
    ]
    texts += [None, "", "12 345", "\U00020000 \U0001f600"] + [texts[1]] * 1500
    docs = frame(
        DOCS_SCHEMA, [*enumerate(texts), (None, texts[4]), (0, texts[0]), (0, texts[4])]
    )

    broadcast_model = fit_language_identifier(examples)
    distributed_model = fit_language_identifier(examples, broadcast_ngrams=60)
    assert distributed_model.shares.count() > 60
    assert (distributed_model.typical, distributed_model.max_surprise) == (
        broadcast_model.typical,
        broadcast_model.max_surprise,
    )
    assert_rows(
        distributed_model.identify(docs), collect_rows(broadcast_model.identify(docs))
    )
    assert (
        replace(broadcast_model, broadcast_ngrams=60)
        .identify(frame(DOCS_SCHEMA, []))
        .isEmpty()
    )
