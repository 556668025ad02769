import os
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from growthlens.llm.batches import iter_byte_batches
from growthlens.llm.token_counts import token_count
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import assert_rows

# Fragments that could affect tokenization at a chunk boundary.
TEXT_FRAGMENTS = [*"  \n\n\t\r\x0b\x1c\x85\xa0  　᠎aéà.1'\x00\U0001f600"]
TEXT_FRAGMENTS += ["'s", "the", "<|endoftext|>", "<|", "日本"]


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_full_text_tokenization(spark, frame, file):
    rng = Random(0)
    path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)
    ]
    texts += [None, "x" * 20_000, "".join(texts)]
    if file.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        encoded = [
            tokenizer.encode(text or "", add_special_tokens=False) for text in texts
        ]
    else:
        encoded = SentencePieceProcessor(model_file=path).encode(
            [text or "" for text in texts]
        )
    count_col = token_count(spark, col("text"), path, batch_bytes=500)
    actual = (
        frame(DOCS_SCHEMA, list(enumerate(texts)))
        .coalesce(2)
        .select("doc_id", count_col)
    )
    assert_rows(actual, enumerate(map(len, encoded)))


def test_batches_are_balanced_by_bytes_not_row_count():
    texts = pa.array(["x" * 99] * 2 + ["x"] * 100 + [None])
    assert [len(batch) for batch in iter_byte_batches(texts, 250)] == [3, 100]
    assert [len(batch) for batch in iter_byte_batches(texts[:0], 250)] == [0]
