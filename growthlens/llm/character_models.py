"""Interpolated Kneser-Ney models of within-word character n-grams (Chen and Goodman, 1999).

Spark counts the n-grams and computes the discounted probabilities. A model is then a pair of sorted
hash arrays that tasks query by binary search. Models too large for a task's memory remain in a
DataFrame and produce the same probabilities through joins.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    left,
    lit,
    log2,
    map_from_entries,
    right,
    sequence,
    struct,
    substr,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from growthlens.llm.batches import (
    iter_byte_batches,
    combine_hashes,
    segment_sums,
    split_after_words,
)
from growthlens.plans.lineage import Scratch

ORDER = 4

_DISCOUNT = 0.75
# The probability mass reserved for unseen characters is spread uniformly over this many symbols.
_ALPHABET_SIZE = 2**16
_MIN_BACKOFF_WEIGHT = 2.0**-52
_WORD_SEPARATOR = ord(" ")
_BATCH_BYTES = 2**22
_POSITIONS_PER_CHUNK = 2**18


def _normalize_code_point(code_point: int) -> int:
    """Lowercase letters and combining marks; map everything else to the word separator."""
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_SEPARATOR
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes = combine_hashes(hashes, code_points)
    return hashes


def _iter_ngrams(
    tokens: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-grams ending at each letter and at each word's end, in bounded-size chunks.

    Each chunk holds the distinct n-grams as rows of code points, plus the n-gram index and token
    index of every occurrence. Positions before the start of a word are padded with separators.
    """
    joined = " " * ORDER + " ".join(tokens.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    char_map = np.zeros(code_points.max() + 1, np.uint32)
    char_map[code_points] = 1
    char_map[char_map > 0] = [
        _normalize_code_point(code_point) for code_point in np.flatnonzero(char_map)
    ]
    code_points = char_map[code_points]
    token_ends = ORDER + np.cumsum(pc.utf8_length(tokens).to_numpy() + 1)
    for start in range(ORDER, len(code_points), _POSITIONS_PER_CHUNK):
        positions = np.arange(
            start, min(start + _POSITIONS_PER_CHUNK, len(code_points))
        )
        positions = positions[
            (code_points[positions] != _WORD_SEPARATOR)
            | (code_points[positions - 1] != _WORD_SEPARATOR)
        ]
        columns = [code_points[positions - 1], code_points[positions]]
        for lag in range(2, ORDER):
            columns.insert(
                0,
                np.where(
                    columns[0] == _WORD_SEPARATOR,
                    _WORD_SEPARATOR,
                    code_points[positions - lag],
                ),
            )
        ngrams = np.array(columns).T
        encoded = pa.array(_hash_ngrams(ngrams)).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy()
        representative_rows = np.zeros(len(encoded.dictionary), np.intp)
        representative_rows[ngram_indices] = np.arange(len(ngram_indices))
        distinct_ngrams = np.ascontiguousarray(ngrams[representative_rows])
        yield distinct_ngrams, ngram_indices, np.searchsorted(
            token_ends, positions, side="right"
        )


def _count_batch_ngrams(
    rows: pa.RecordBatch, by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    indexed_keys = pa.table(rows.select(by)).append_column(
        "row", pa.array(np.arange(len(rows)))
    )
    groups = indexed_keys.group_by(by, use_threads=False).aggregate([("row", "list")])
    for group_index, row_indices in enumerate(groups["row_list"]):
        for batch in iter_byte_batches(
            rows["text"].take(row_indices.values), _BATCH_BYTES
        ):
            tokens = split_after_words(batch)[0].dictionary_encode()
            token_counts = np.bincount(tokens.indices.to_numpy())
            for ngrams, ngram_indices, token_indices in _iter_ngrams(tokens.dictionary):
                columns = {
                    name: pa.repeat(groups[name][group_index], len(ngrams))
                    for name in by
                }
                columns["gram"] = pa.array(
                    ngrams.view(f"<U{ORDER}").ravel(), pa.string()
                )
                columns["count"] = np.bincount(
                    ngram_indices, token_counts[token_indices]
                ).astype(np.int64)
                yield from pa.table(columns).to_batches()


def count_ngrams(texts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each highest-order ``gram`` over the full texts of each group."""
    rows = texts.select(*by, "text")
    schema = f"{rows.select(*by).schema.toDDL()}, gram string, count long"
    partial_counts = rows.mapInArrow(
        lambda batches: (
            counts for batch in batches for counts in _count_batch_ngrams(batch, by)
        ),
        schema,
    )
    return partial_counts.groupBy(*by, "gram").agg(F.sum("count").alias("count"))


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``remainders``)."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    remainders: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "CharacterModel":
        """Build a model from rows of ``gram`` (any order) and discounted probability ``share``."""
        lengths = pc.utf8_length(table["gram"]).to_numpy()
        code_points = (
            table["gram"]
            .to_numpy()
            .astype(f"<U{ORDER}")
            .view(np.uint32)
            .reshape(-1, ORDER)
        )
        ngram_hashes, context_hashes = np.zeros((2, len(table)), np.uint64)
        for length in range(1, ORDER + 1):
            mask = lengths == length
            ngram_hashes[mask] = _hash_ngrams(code_points[mask, :length])
            context_hashes[mask] = _hash_ngrams(code_points[mask, : length - 1])
        sort_order = np.argsort(ngram_hashes)
        discounted_probs = table["share"].to_numpy()[sort_order]
        context_hashes, context_indices = np.unique(
            context_hashes[sort_order], return_inverse=True
        )
        backoff_weights = np.maximum(
            1 - np.bincount(context_indices, discounted_probs), _MIN_BACKOFF_WEIGHT
        )
        return cls(
            ngram_hashes[sort_order], discounted_probs, context_hashes, backoff_weights
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding ones."""
        probs = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for start in reversed(range(ORDER)):
            discounted_probs = _lookup_sorted(
                self.grams, self.shares, _hash_ngrams(ngrams[:, start:]), 0
            )
            backoff_weights = _lookup_sorted(
                self.contexts, self.remainders, _hash_ngrams(ngrams[:, start:-1]), 1
            )
            probs = discounted_probs + backoff_weights * probs
        return probs


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: int
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def _ngram_context() -> Column:
    return left("gram", F.length("gram") - 1)


def estimate_discounted_probs(counts: DataFrame) -> DataFrame:
    """Estimate the discounted probability (``share``) of each ``gram``, at every order.

    ``counts`` is the output of ``count_ngrams`` grouped by ``lang``. Estimates are per language.
    """
    suffixes = counts.select(
        "lang", "gram", "count", explode(sequence(lit(1), lit(ORDER))).alias("length")
    )
    # Lower orders use continuation counts: the number of distinct preceding characters.
    ngrams = (
        suffixes.groupBy(
            "lang", "length", right("gram", col("length") + 1).alias("longer")
        )
        .agg(F.sum("count").alias("count"))
        .groupBy("lang", right("longer", col("length")).alias("gram"))
        .agg(F.sum("count").alias("count"), count("*").alias("continued"))
    )
    adjusted_count = when(F.length("gram") == ORDER, col("count")).otherwise(
        col("continued")
    )
    context_total = F.sum(adjusted_count).over(
        Window.partitionBy("lang", _ngram_context())
    )
    return ngrams.select(
        "lang", "gram", ((adjusted_count - _DISCOUNT) / context_total).alias("share")
    )


def load_models(discounted_probs: DataFrame) -> dict[str, CharacterModel]:
    """Collect one model per language, sorted by language. The input must fit in driver memory."""
    table = discounted_probs.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    return {
        lang: CharacterModel.of(table.filter(pc.field("lang") == lang))
        for lang in languages
    }


def measure(
    texts: pa.Array, models: Sequence[CharacterModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted character count and its surprisal in bits under each model."""
    batch_totals = []
    for batch in iter_byte_batches(texts, _BATCH_BYTES // (1 + len(models) // 16)):
        tokens, offsets = split_after_words(batch)
        tokens = tokens.dictionary_encode()
        token_totals = np.zeros((1 + len(models), len(tokens.dictionary)))
        for ngrams, ngram_indices, token_indices in _iter_ngrams(tokens.dictionary):
            costs = [
                np.ones(len(ngrams)),
                *(-np.log2(m.probabilities(ngrams)) for m in models),
            ]
            for total, cost in zip(token_totals, costs):
                total += np.bincount(token_indices, cost[ngram_indices], len(total))
        batch_totals.append(
            [
                segment_sums(total[tokens.indices.to_numpy()], offsets)
                for total in token_totals
            ]
        )
    lengths, *bits = np.concatenate(batch_totals, axis=1)
    return lengths.astype(np.int64), np.reshape(bits, (len(models), len(texts))).T


def _compute_ngram_probs(
    ngrams: DataFrame, discounted_probs: DataFrame, languages: list[str]
) -> DataFrame:
    """Return each distinct ``gram`` with ``chances``, an array of its probability per language.

    Orders are joined one at a time, which bounds the rows per join key by the alphabet size.
    """

    def collect_language_map(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
        entries = collect_list(struct("lang", value_col))
        return df.groupBy(key_col).agg(map_from_entries(entries).alias(value_col))

    def interpolate(lang: Column, lower_order_prob: Column) -> Column:
        discounted_prob, backoff = (
            try_element_at(name, lang) for name in ("share", "remainder")
        )
        return (
            zeroifnull(discounted_prob) + coalesce(backoff, lit(1.0)) * lower_order_prob
        )

    backoff_weight = greatest(1 - F.sum("share"), lit(_MIN_BACKOFF_WEIGHT)).alias(
        "remainder"
    )
    backoff_weights = discounted_probs.groupBy(
        "lang", _ngram_context().alias("context")
    ).agg(backoff_weight)
    uniform_probs = lit([1 / _ALPHABET_SIZE] * len(languages))
    probs = ngrams.sparkSession.range(1).select(lit(""), uniform_probs)
    for length in range(1, ORDER + 1):
        probs = (
            ngrams.select(right("gram", lit(length)).alias("gram"))
            .distinct()
            .withColumns(
                {"context": _ngram_context(), "shorter": substr("gram", lit(2))}
            )
            .join(
                collect_language_map(discounted_probs, "gram", "share"), "gram", "left"
            )
            .join(
                collect_language_map(backoff_weights, "context", "remainder"),
                "context",
                "left",
            )
            .join(probs.toDF("shorter", "lower"), "shorter")
            .select(
                "gram", zip_with(lit(languages), "lower", interpolate).alias("chances")
            )
        )
    return probs


def score_with_joins(
    counts: DataFrame,
    by: str,
    discounted_probs: DataFrame,
    languages: list[str],
    scratch: Scratch,
) -> DataFrame:
    """Compute each text's ``characters`` and ``bits`` like ``measure``, for models of any size."""
    bits = [
        F.sum(-col("count") * log2(col("chances")[lang_index]))
        for lang_index in range(len(languages))
    ]
    # Materialize first so that Spark can apply skew join handling to very frequent n-grams.
    probs = scratch.store(_compute_ngram_probs(counts, discounted_probs, languages))
    return (
        counts.join(probs, "gram")
        .groupBy(by)
        .agg(F.sum("count").alias("characters"), array(*bits).alias("bits"))
    )
