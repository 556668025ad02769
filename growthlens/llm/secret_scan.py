"""Detect credentials in text using built-in Spark expressions.

A high-recall regex extracts candidates, most of which are long words, IDs or checksums. A random
forest trained on labelled findings filters out these false positives. The forest is fitted with
MLlib and compiled to a single SQL expression, so scanning does not need the MLlib model.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from growthlens.plans.lineage import Scratch

_CANDIDATE_PATTERN = r"""(?x) (?<![\w+/-]) (?:
    -----BEGIN[A-Z\x20]{1,30}PRIVATE\x20KEY(?:\x20BLOCK)?-----            # a key block
        [A-Za-z0-9+/=\s\\]++ -----END[A-Z\x20]{1,50}-----
  | [\w+/-]{16,}+ (?:\.[\w-]{10,}+){0,4}+ (?:={1,2}(?![\w"'=]))?          # a long token
  | (?<=[=:\x20"']) (?:
        (?<=:) [^\s:@/"']{6,}+ (?=@)                                      # a password in a URL
      | (?<==|=\x20|[=:]["']|[=:]\x20["']) [!-~&&[^"',;=]]{8,}+           # an assigned value
    )
)"""
_CONTEXT_CHARS = 48
_DICTIONARY_SIZE = 400

# Documented prefixes of common API keys and tokens.
_ISSUER_PREFIX_PATTERN = (
    r"^(?:AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|npm_|pypi-|hf_"
    r"|eyJ|-----BEGIN)"
)
_SECRET_KEYWORD_PATTERN = (
    "secret|token|passw|pwd|credential|bearer|auth|api_?key|access_?key|private|_key"
)
_IDENTIFIER_KEYWORD_PATTERN = (
    r"commit|sha\d|md5|hash|checksum|digest|uuid|revision|etag|integrity|trace|\bid\b"
)
_PLACEHOLDER_PATTERN = (
    "example|sample|dummy|fake|your|change|placeholder|redacted|xxxx|todo"
)
_SAMPLE_PATH_PATTERN = (
    r"test|fixture|example|sample|mock|\bdocs?\b|readme|\.lock|vendor"
)
_CONFIG_PATH_PATTERN = (
    r"\.env|conf|setting|secret|credential|deploy|\.ya?ml|\.pem|\.ini|\.properties"
)


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one finding per candidate secret, for manual labelling or classification.

    Each finding has doc_id, the document's ``path``, the zero-based character offset ``start``, the
    ``value``, and the context ``before`` and ``after`` it, truncated at adjacent findings. Null and
    empty texts produce no findings. Rows with the same ``doc_id`` are treated as duplicates, and
    rows with a null ``doc_id`` are dropped.
    """
    candidates = regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)

    def with_context(matches: Column) -> Column:
        def build_findings(gaps: Column) -> Column:
            return transform(
                matches,
                lambda value, i: struct(
                    value.alias("value"),
                    F.length(gaps[i]).alias("gap"),
                    right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
                ),
            )

        gaps = array(split("text", _CANDIDATE_PATTERN))
        return when(size(matches) > 0, transform(gaps, build_findings)[0])

    # Bind the matches and the gaps between them as lambda arguments so each is evaluated once.
    findings = transform(array(candidates), with_context)[0]
    end = F.sum(col("gap") + F.length("value")).over(
        Window.partitionBy("doc_id").orderBy("pos")
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", col(path_col).alias("path"), posexplode(findings))
        .repartition("doc_id")
        .dropDuplicates(["doc_id", "pos"])
        .select("doc_id", "path", "pos", "col.*")
        .withColumn("start", end - F.length("value"))
        .select("doc_id", "path", "start", "value", "before", "after")
    )


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value = col("value")
    before, after, path = (
        lower(coalesce(name, lit(""))) for name in ("before", "after", "path")
    )
    context = concat_ws(" ", before, after)
    length = F.length(value)

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    word_pattern = "|".join(sorted(dictionary, key=len, reverse=True)) or "(?!)"
    features = {
        "length": length,
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "letter_digit_changes": match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "syllable_starts": match_rate("(?i)[a-z&&[^aeiou]](?=[aeiou])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "separators": match_rate("[-_./]"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower(value), word_pattern, "")) / length,
        "issuer_prefix": value.rlike(_ISSUER_PREFIX_PATTERN),
        "placeholder_inside": lower(value).rlike(
            rf"{_PLACEHOLDER_PATTERN}|^[$<{{%]|\(|\["
        ),
        "sample_path": path.rlike(_SAMPLE_PATH_PATTERN),
        "settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "named_secret": before.rlike(
            rf"(?:{_SECRET_KEYWORD_PATTERN})\w*\W*\z|://\w+:\z"
        ),
        "named_identifier": before.rlike(rf"(?:{_IDENTIFIER_KEYWORD_PATTERN})\w*\W*\z"),
        "secret_nearby": context.rlike(_SECRET_KEYWORD_PATTERN),
        "identifier_nearby": context.rlike(_IDENTIFIER_KEYWORD_PATTERN),
        "placeholder_nearby": context.rlike(_PLACEHOLDER_PATTERN),
    }
    return {
        name: feature.cast("double").alias(name) for name, feature in features.items()
    }


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree in a tree's debug string to a SQL expression for its prediction."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return str(round(float(line.removeprefix("Predict: "))))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"if(features.{feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"


@dataclass(frozen=True)
class SecretForest:
    """A fitted random forest: a ``dictionary`` of benign words and one SQL expression per tree."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]

    def judge(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Classify findings, adding ``score`` (the fraction of positive votes) and ``is_secret``.

        The threshold is inclusive.
        """
        # Use a generator, not a projection, so Catalyst can't inline features into every branch.
        features = explode(array(struct(*_build_features(self.dictionary).values())))
        score = expr(" + ".join(self.trees)) / len(self.trees)
        return (
            findings.withColumn("features", features)
            .withColumn("score", score)
            .withColumn("is_secret", col("score") >= threshold)
            .drop("features")
        )


def _build_dictionary(findings: DataFrame) -> tuple[str, ...]:
    """Return the most frequent words across all finding contexts and non-secret values."""
    text = concat_ws(" ", "before", "after", when(col("label") == 0, col("value")))
    words = explode(regexp_extract_all(text, lit("[A-Z]?[a-z]{3,20}|[A-Z]{3,20}"), 0))
    counts = (
        findings.select(words.alias("word"))
        .groupBy(lower("word").alias("word"))
        .count()
    )
    top_words = counts.orderBy(desc("count"), "word").limit(_DICTIONARY_SIZE)
    return tuple(row.word for row in top_words.collect())


def fit_secret_forest(
    labelled_findings: DataFrame,
    max_findings: int = 50_000,
    num_trees: int = 25,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretForest:
    """Fit a random forest on findings with path, value, before, after and boolean ``is_secret``.

    Samples at most ``max_findings`` distinct findings by hash, ignoring those with a missing value
    or label. Unless both classes are present, training is skipped and the returned forest
    classifies every candidate as a secret.
    """
    columns = ["path", "value", "before", "after"]
    sample = (
        labelled_findings.select(*columns, col("is_secret").cast("int").alias("label"))
        .filter(col("label").isNotNull() & (col("value") != ""))
        .distinct()
        .orderBy(xxhash64(*columns, "label", lit(seed)))
        .limit(max_findings)
    )
    with Scratch(labelled_findings.sparkSession) as scratch:
        findings, metrics = scratch.store_observing(
            sample, low=F.min("label"), high=F.max("label")
        )
        if metrics["low"] == metrics["high"]:
            return SecretForest((), ("1",))
        dictionary = _build_dictionary(findings)
        features = _build_features(dictionary)
        feature_names = list(features)
        training_data = scratch.store(findings.select("label", *features.values()))
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(training_data)
        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        ).fit(vectors)
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(
        dictionary, tuple(_tree_to_sql(lines, feature_names) for lines in tree_dumps)
    )


def per_document(docs: DataFrame, scored_findings: DataFrame) -> DataFrame:
    """Return doc_id, n_candidates, n_secrets and the maximum ``score`` (or 0) per row of ``docs``.

    ``spans`` lists the secrets in order as ``start-end``, with an exclusive end. Secret values are
    omitted so that the report is safe to share.
    """
    span = struct("start", (col("start") + F.length("value")).alias("end"))
    spans = transform(
        sort_array(collect_list(when(col("is_secret"), span))),
        lambda s: concat_ws("-", s["start"], s["end"]),
    )
    summaries = scored_findings.groupBy("doc_id").agg(
        count("*").alias("n_candidates"),
        count_if("is_secret").alias("n_secrets"),
        F.max("score").alias("score"),
        array_join(spans, ",").alias("spans"),
    )
    defaults = {"n_candidates": 0, "n_secrets": 0, "score": 0.0, "spans": ""}
    return docs.select("doc_id").join(summaries, "doc_id", "left").fillna(defaults)
