"""Small test corpora. All texts, labels and benchmark items are synthetic."""

from collections.abc import Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import arrow_table

DOCS_SCHEMA = "doc_id bigint, text string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Extra input columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "words word term position start size set shingles digest row hash slot depth prefix pass "
    "score guess count gram value path scan content features target weight held_out"
).split()

_SYLLABLES = {
    "en": "th e an ing er st wh ly ou".split(),
    "de": "sch ei ung ä ß ch ver keit ü".split(),
    "es": "ción ll os ue ñ a rr ez do".split(),
    "el": "κα λη με ρα το ος ει σύ νη".split(),
}


def words(rng: Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: Random, word_count: int, lang: str = "en") -> str:
    return " ".join(words(rng, word_count, lang))


def generate_junk_text(rng: Random, word_count: int) -> str:
    return rng.choice([" | ", "$$$ ", "!! "]).join(words(rng, word_count))


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate corpus tables with clean, junk, duplicate and contaminated documents.

    The tables also contain nulls, extreme values and duplicate rows.
    """
    rng = Random(0)
    benchmark_items = [
        (9, generate_prose(rng, 30)),
        (10, "Two WORDS"),
        (11, None),
        (None, generate_prose(rng, 20)),
    ]
    sources = ["web", "books", "Ärchiv", None]
    languages = ["en", "de", "es"]
    docs = [
        (
            doc_id,
            generate_prose(rng, 80, languages[doc_id % 3]),
            languages[doc_id % 3],
            sources[doc_id % 4],
        )
        for doc_id in range(60)
    ]
    docs += [
        (doc_id, generate_junk_text(rng, 60), "en", "web") for doc_id in range(60, 80)
    ]
    docs += [
        (100, docs[0][1], "en", "web"),
        (101, docs[0][1] + " more", "en", "books"),
        (
            102,
            f"{generate_prose(rng, 40)} {benchmark_items[0][1].upper()}.",
            "en",
            "web",
        ),
        (
            103,
            f"{generate_prose(rng, 60_000)} two, words {benchmark_items[3][1]}",
            None,
            "long",
        ),
        (104, "Released under the MIT License. é É \U0001f600", "en", None),
        (-(2**62), None, None, None),
        (2**62, "", "en", "empty"),
        (105, " \t\n", "de", "web"),
        (106, "12 345", "es", "web"),
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(80)] + [
        (104, None),
        (None, 1),
        (999, 0),
    ]
    return {
        "documents": docs + [docs[1], docs[-7], (None, "no id", "en", "web")],
        "labels": labels + labels[:2],
        "benchmark": benchmark_items + benchmark_items[:1],
    }


def write_corpus(folder: Path, tables: dict[str, Sequence[tuple]]) -> str:
    schemas = {
        "documents": f"{DOCS_SCHEMA}, lang string, source string",
        "labels": "doc_id bigint, quality int",
        "benchmark": BENCHMARK_SCHEMA,
    }
    for name, schema in schemas.items():
        table = arrow_table(schema, tables.get(name, []))
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column, pa.repeat("own", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def query_corpus(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the benchmark and the deduplicated documents with a non-null ID."""
    with duckdb.connect() as connection:
        documents = connection.read_parquet(f"{data_dir}/documents.parquet")
        documents.filter("doc_id IS NOT NULL").distinct().create_view("documents")
        connection.read_parquet(f"{data_dir}/benchmark.parquet").create_view(
            "benchmark"
        )
        return connection.sql(sql).to_arrow_table()
