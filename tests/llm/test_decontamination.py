from collections import Counter
from random import Random

import pytest

from growthlens.llm import postings
from growthlens.llm.decontamination import find_benchmark_overlap
from growthlens.llm.postings import PositionalIndex
from growthlens.plans import broadcast, tasks
from tests.llm.corpus import BENCHMARK_SCHEMA, DOCS_SCHEMA
from tests.support import assert_rows, count_shuffled_rows


def test_persisted_index_matches_brute_force_search(spark, frame, tmp_path):
    rng = Random(0)
    docs = {
        doc_id: rng.choices("aaabbc", k=rng.randint(0, 120)) for doc_id in range(25)
    }
    phrases = {
        phrase_id: rng.choices("aabbcz", k=rng.randint(1, 6)) for phrase_id in range(40)
    }
    docs_df = frame(
        DOCS_SCHEMA,
        [(doc_id, ", ".join(words).upper()) for doc_id, words in docs.items()],
    )
    PositionalIndex.build(docs_df, str(tmp_path / "index"))

    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    phrases_df = spark.createDataFrame(
        list(phrases.items()), "phrase_id long, words array<string>"
    )
    expected = [
        (phrase_id, doc_id, start, len(phrase), 0)
        for phrase_id, phrase in phrases.items()
        for doc_id, words in docs.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    assert_rows(index.search(phrases_df), expected)
    assert_rows(
        index.lengths(), [(doc_id, len(words)) for doc_id, words in docs.items()]
    )


def brute_force_matches(
    docs: list[tuple], phrases: dict[int, list[str]], slop: int
) -> list[tuple]:
    tokens = [
        (doc_id, position, word)
        for doc_id, text in docs
        for position, word in enumerate((text or "").split())
        if doc_id is not None
    ]
    word_counts = Counter(word for *_, word in tokens)
    token_set = set(tokens)
    matches = []
    for phrase_id, phrase in phrases.items():
        rarest_word = min(phrase, key=lambda word: word_counts[word])
        for doc_id, position, _ in (
            token for token in token_set if token[2] == rarest_word
        ):
            start = position - phrase.index(rarest_word)
            distances = [
                [
                    abs(offset)
                    for offset in range(-slop, slop + 1)
                    if (doc_id, expected_pos + offset, word) in token_set
                ]
                for expected_pos, word in enumerate(phrase, start)
            ]
            if all(distances):
                matches.append(
                    (phrase_id, doc_id, start, len(phrase), max(map(min, distances)))
                )
    return matches


@pytest.mark.parametrize("slop, as_if_huge", [(1, False), (3, True)])
def test_proximity_search_matches_brute_force_on_edge_cases(
    spark, frame, tmp_path, monkeypatch, slop, as_if_huge
):
    if as_if_huge:
        monkeypatch.setattr(broadcast, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1000)
    rng = Random(1)
    texts = [
        " ".join(rng.choices("aaabbcde", k=rng.randint(1, 200))) for _ in range(10)
    ]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (1, texts[2]),
        (None, texts[3]),
        (20, None),
        (21, ""),
    ]
    phrases = {
        phrase_id: rng.choices("aabbccdez", k=1 + phrase_id % 6)
        for phrase_id in range(36)
    }
    index = PositionalIndex.build(frame(DOCS_SCHEMA, docs), str(tmp_path / "index"))
    phrases_df = spark.createDataFrame(
        list(phrases.items()), "phrase_id long, words array<string>"
    )
    assert_rows(
        index.search(phrases_df, slop), brute_force_matches(docs, phrases, slop)
    )


def test_long_posting_lists_are_shuffled_only_near_a_match(
    spark, frame, tmp_path, monkeypatch
):
    phrase = [f"w{i}" for i in range(13)]
    text = " ".join(phrase[2:] * 100 + phrase + phrase[2:] * 100)
    index = PositionalIndex.build(
        frame(DOCS_SCHEMA, [(1, text)]), str(tmp_path / "index")
    )
    phrases_df = spark.createDataFrame(
        [(7, phrase)], "phrase_id long, words array<string>"
    )
    original_materialize = postings.materialize
    shuffled_row_counts = []

    def materialize_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_materialize(df)

    monkeypatch.setattr(postings, "materialize", materialize_spy)
    assert_rows(index.search(phrases_df, slop=1), [(7, 1, 1100, 13, 0)])
    assert 0 < sum(shuffled_row_counts) < 3 * len(phrase)


def test_exact_matches_near_matches_and_contamination_threshold(frame):
    item_text = " ".join(f"w{i}" for i in range(14))
    docs = [
        (1, item_text + " filler" * 266),
        (2, item_text + " filler" * 267),
        (3, item_text.replace("w7", "inserted w7")),
        (4, item_text.replace("w7", "changed")),
        (5, f"{item_text} {item_text}"),
        (6, "ÉCHO Écho écho"),
        (7, None),
    ]
    benchmark = frame(
        BENCHMARK_SCHEMA,
        [(9, item_text), (10, item_text.upper()), (2, "écho"), (3, "?")],
    )
    assert_rows(
        find_benchmark_overlap(frame(DOCS_SCHEMA, docs), benchmark).per_document(),
        [
            (1, 280, 14, True, ["10", "9"], []),
            (2, 281, 14, False, ["10", "9"], []),
            (3, 15, 0, False, [], ["10", "9"]),
            (4, 14, 0, False, [], []),
            (5, 28, 28, True, ["10", "9"], []),
            (6, 3, 1, True, ["2"], []),
            (7, 0, 0, False, [], []),
        ],
    )
