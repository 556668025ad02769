"""License detection in text using prioritized signature rules.

The default rules are defined in ``license_rules.txt``, which also documents the rule format.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_SCAN_RESULT_SCHEMA = (
    "n_words long, detections array<struct<first_word: long, n_words: long, label: string, "
    "tier: string, confidence: double, kept: boolean>>"
)
# Byte-level equivalent of ``normalized_words``: lowercases ASCII and maps separators to spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Rule(NamedTuple):
    """A signature rule. Lower ``rank`` takes priority; unlabeled rules only suppress matches."""

    label: str | None
    keywords: tuple[bytes, ...]
    pattern: str
    tier: str
    rank: int
    confidence: float


def parse_rules(text: str) -> list[Rule]:
    """Parse the contents of a rule file, preserving rule order."""
    rules, tiers = [], []
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            tiers.append(line.strip("[]").split())
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            tier, confidence = tiers[-1]
            required_keywords = tuple(keywords.encode().split(b"+"))
            label = None if label == "-" else label
            rules.append(
                Rule(
                    label,
                    required_keywords,
                    pattern,
                    tier,
                    len(tiers),
                    float(confidence),
                )
            )
    return rules


def load_default_rules() -> list[Rule]:
    """Load the rules bundled with the package."""
    return parse_rules(
        (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
    )


class _Match(NamedTuple):
    start: int
    end: int
    rule: Rule


def _find_rule_matches(rule: Rule, normalized_text: bytes) -> Iterator[_Match]:
    """Yield a rule's matches as word index ranges. Every word must be preceded by one space."""
    start = byte_offset = 0
    for match in re.finditer(f" (?:{rule.pattern})(?![^ ])".encode(), normalized_text):
        start += normalized_text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield _Match(start, start + match[0].count(b" "), rule)


def _resolve_overlaps(matches: list[_Match]) -> Iterator[tuple]:
    """Yield matches by priority, then longest first, each flagged as kept or suppressed.

    A match is suppressed if it is contained in a kept match, or overlaps a kept match of higher
    priority. Ties go to the earlier rule.
    """
    best_rank: dict[int, int] = {}
    max_end: dict[int, int] = defaultdict(int)
    for start, end, rule in sorted(
        matches, key=lambda m: (m.rule.rank, m.start - m.end)
    ):
        span = range(start, end)
        is_kept = max_end[start] < end and all(
            best_rank.get(i, rule.rank) == rule.rank for i in span
        )
        for position in span if is_kept else ():
            best_rank[position], max_end[position] = rule.rank, max(
                max_end[position], end
            )
        yield start, end - start, rule.label, rule.tier, rule.confidence, is_kept


def _make_scanner_udf(rules: Sequence[Rule]):
    rule_ids_by_keyword: dict[bytes, list[int]] = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        rule_ids_by_keyword[rule.keywords[0]].append(rule_id)
    keywords = {keyword for rule in rules for keyword in rule.keywords}
    schema = StructType.fromDDL(_SCAN_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
        found_keywords = keywords.intersection(words)
        rule_ids = sorted(
            i
            for keyword in found_keywords
            for i in rule_ids_by_keyword.get(keyword, ())
        )
        candidate_rules = [
            rules[i] for i in rule_ids if found_keywords.issuperset(rules[i].keywords)
        ]
        normalized_text = b" " + b" ".join(words) if candidate_rules else b""
        detections = _resolve_overlaps(
            [
                match
                for rule in candidate_rules
                for match in _find_rule_matches(rule, normalized_text)
            ]
        )
        return len(words), sorted(detections, key=lambda detection: detection[0])

    @arrow_udf(schema)
    def scan_signatures(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary())
        return pa.array(
            [scan_text(content.as_py() or b"") for content in contents], arrow_type
        )

    return scan_signatures


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct, non-null labels in an array of detections."""
    return sort_array(array_distinct(array_compact(detections["label"])))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return each row's doc_id, n_words and the licenses detected in its full text.

    ``detections`` lists every match in position order, with its zero-based first_word, n_words,
    label, tier and confidence, and whether it was ``kept`` or suppressed by a better match.
    ``labels`` holds the labels of the kept matches, and ``score`` is their highest confidence. A
    null or empty text has no words and no detections, and any text without labels scores 0.
    """
    scan_result = _make_scanner_udf(load_default_rules() if rules is None else rules)(
        col("text")
    )
    kept_detections = F.filter("detections", lambda detection: detection["kept"])
    score = coalesce(array_max(kept_detections["confidence"]), lit(0.0))
    scanned = docs.select("doc_id", scan_result.alias("scan")).select(
        "doc_id", "scan.*"
    )
    return scanned.withColumns(
        {"labels": distinct_labels(kept_detections), "score": score}
    )
