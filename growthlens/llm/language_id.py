"""Language identification by lowest cross-entropy under per-language character n-gram models."""

from dataclasses import dataclass, field
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    element_at,
    lit,
    map_from_arrays,
    md5,
    monotonically_increasing_id,
    percentile,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from growthlens.llm.character_models import (
    CharacterModel,
    count_ngrams,
    estimate_discounted_probs,
    load_models,
    measure,
    score_with_joins,
)
from growthlens.plans.lineage import Scratch, materialize
from growthlens.plans.skew import hot_keys, salted_join

UNDETERMINED_LANGUAGE = "und"
# Maximum number of n-grams to broadcast, at about 20 bytes each.
MAX_BROADCAST_NGRAMS = 1_000_000

_CALIBRATION_FOLDS = 10
# Sampling noise shrinks with text length. Beyond about this length, topic and style dominate.
_STABLE_LENGTH_CHARS = 400
_PREDICTION_SCHEMA = "lang string, score double, cross_entropy double, characters long"


def _predict_batch(
    texts: pa.Array, languages: list[str], models: list[CharacterModel]
) -> pa.StructArray:
    char_counts, bits = measure(texts, models)
    if not languages:
        bits = np.zeros((len(texts), 1))
        char_counts = np.zeros_like(char_counts)
    # Round before comparing so that floating-point summation order can't break a tie.
    entropies = (bits / np.maximum(char_counts, 1)[:, None]).round(6)
    best_index = pa.array(entropies.argmin(axis=1), mask=char_counts == 0)
    columns = {
        "lang": pa.array(languages, pa.string()).take(best_index),
        "score": (
            1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        ).round(6),
        "cross_entropy": entropies.min(axis=1),
        "characters": char_counts,
    }
    return pa.record_batch(columns).to_struct_array()


def _predict_with_broadcast(rows: DataFrame, shares: DataFrame) -> DataFrame:
    models = load_models(shares)
    languages = list(models)
    broadcast_models = rows.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in models.values()]
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        return _predict_batch(
            texts,
            languages,
            [CharacterModel(*model) for model in broadcast_models.value],
        )

    return rows.withColumn("guess", predict_language("text")).drop("text")


def _predict_with_joins(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the same predictions as ``_predict_with_broadcast`` without loading models in tasks."""
    languages = shares.agg(sort_array(collect_set("lang"))).first()[0]
    min_bits = array_min("bits")
    normalizer = aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    entropies = transform("bits", lambda bits: F.round(bits / col("characters"), 6))
    best_index = array_position(entropies, array_min(entropies)).cast("int")
    prediction = struct(
        element_at(lit(languages), best_index).alias("lang"),
        F.round(1 / normalizer, 6).alias("score"),
        array_min(entropies).alias("cross_entropy"),
        "characters",
    )
    hashed_rows = rows.withColumn("digest", md5("text"))
    with Scratch(rows.sparkSession) as scratch:
        texts = hashed_rows.select("digest", "text").dropna().distinct()
        counts = scratch.store(count_ngrams(texts, ["digest"]))
        scores = score_with_joins(counts, "digest", shares, languages, scratch)
        predictions = scores.select("digest", prediction.alias("guess"))
        # Materialize the generated ids before use so that they are stable across task retries.
        keys = hashed_rows.drop("text").withColumn(
            "number", monotonically_increasing_id()
        )
        keys, metrics = scratch.store_observing(keys, hot=hot_keys("digest"))
        joined = salted_join(
            keys, predictions, "digest", metrics["hot"], "number", "left"
        )
        return materialize(joined.drop("digest", "number"))


def _anomaly_score(prediction: Column, baselines: dict[str, float]) -> Column:
    """Return the cross-entropy in excess of the language's baseline, scaled by expected noise."""
    baseline_map = map_from_arrays(
        lit(list(baselines)).cast("array<string>"),
        lit(list(baselines.values())).cast("array<double>"),
    )
    noise_scale = sqrt(
        try_divide(lit(1), prediction["characters"]) + 1 / _STABLE_LENGTH_CHARS
    )
    return (
        prediction["cross_entropy"] - try_element_at(baseline_map, prediction["lang"])
    ) / noise_scale


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier.

    ``shares`` holds the materialized n-gram models and ``typical`` each language's baseline
    cross-entropy. Texts with an anomaly score above ``max_surprise`` are rejected.
    """

    shares: DataFrame
    broadcast_ngrams: int = MAX_BROADCAST_NGRAMS
    typical: dict[str, float] = field(default_factory=dict)
    max_surprise: float = inf

    def guesses(self, rows: DataFrame) -> DataFrame:
        """Replace ``text`` with a ``guess`` struct: lang, score, cross_entropy and characters."""
        can_broadcast = self.shares.count() <= self.broadcast_ngrams
        return (_predict_with_broadcast if can_broadcast else _predict_with_joins)(
            rows, self.shares
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id and the language predicted from its full text.

        ``lang_pred`` is the language with the lowest ``cross_entropy``, in bits per character; ties
        are broken by name. ``score`` is its probability among the known languages. A text is
        ``rejected`` if it is anomalous even under that model, e.g. when its language is unknown.
        Null texts, texts without letters, and all texts if no language is known, are labeled
        ``und`` with score 0 and are rejected.
        """
        prediction = col("guess")
        has_letter = col("text").rlike(r"\p{L}").alias("has_letter")
        predictions = self.guesses(docs.select("doc_id", has_letter, "text"))
        is_identified = prediction["lang"].isNotNull() & col("has_letter")
        is_anomalous = coalesce(
            _anomaly_score(prediction, self.typical) > self.max_surprise, lit(False)
        )
        return predictions.select(
            "doc_id",
            when(is_identified, prediction["lang"])
            .otherwise(UNDETERMINED_LANGUAGE)
            .alias("lang_pred"),
            when(is_identified, prediction["score"]).otherwise(0.0).alias("score"),
            when(is_identified, prediction["cross_entropy"]).alias("cross_entropy"),
            when(is_identified, is_anomalous).otherwise(True).alias("rejected"),
        )


def fit_language_identifier(
    examples: DataFrame,
    false_rejections: float = 0.01,
    broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a ``lang``, without deduplicating rows.

    The rejection threshold is calibrated on a 10% holdout, using models trained without it, so
    that the fraction ``false_rejections`` of texts in known languages is rejected. A language with
    no text in the holdout is never rejected.

    The models are not pruned. If they have at most ``broadcast_ngrams`` n-grams, they are broadcast
    and no text is shuffled. Larger models use joins, which give the same results but are slower.
    """
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    texts = examples.select("lang", "text").dropna().withColumn("set_aside", is_holdout)
    with Scratch(examples.sparkSession) as scratch:
        counts = scratch.store(count_ngrams(texts, ["lang", "set_aside"]))
        ngram_probs = scratch.store(
            estimate_discounted_probs(counts.filter("NOT set_aside"))
        )
        calibration_model = LanguageIdentifier(ngram_probs, broadcast_ngrams)
        predictions = calibration_model.guesses(
            texts.filter("set_aside").select("lang", "text")
        )
        correct = scratch.store(predictions).filter(col("guess.lang") == col("lang"))
        mean_entropy = avg(col("guess.cross_entropy").cast("decimal(18,6)")).cast(
            "double"
        )
        baselines = dict(correct.groupBy("lang").agg(mean_entropy).collect())
        threshold = _calibrate_rejection_threshold(
            correct, _anomaly_score(col("guess"), baselines), false_rejections
        )
        ngram_probs = materialize(estimate_discounted_probs(counts))
        return LanguageIdentifier(ngram_probs, broadcast_ngrams, baselines, threshold)


def _calibrate_rejection_threshold(
    predictions: DataFrame, anomaly_score: Column, false_rejections: float
) -> float:
    # Rounding up to 0.1 leaves few distinct values, so the exact percentile needs little memory.
    threshold = percentile(ceil(anomaly_score * 10), 1 - false_rejections) / 10
    return predictions.agg(coalesce(threshold, lit(inf))).first()[0]
