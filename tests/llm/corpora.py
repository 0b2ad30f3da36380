"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES_BY_LANGUAGE = {
    "xa": "ba do ki lu me no pa ri so tu",
    "yo": "sch ür gen öff ach zel ßen wäl",
    "zu": "ми ро ка те лу за",
}


def generate_text(seed: int, num_words: int, lang: str = "xa") -> str:
    """Generate text from random syllables, with an English stop word as every fifth word."""
    rng = random.Random(seed)
    syllables = SYLLABLES_BY_LANGUAGE[lang].split()
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if i % 5 == 2
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for i in range(num_words)
    )


BENCHMARK_ITEMS = [
    (1, generate_text(901, 30)),
    (2, generate_text(902, 55)),
    (2, generate_text(902, 55)),
    (3, None),
    (None, "too short"),
]
_EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "two  WORDS"),
    (6, "Éé İ K ß   😀 \x00 \x1f\x85 中文 <|endoftext|> it's\r\n\r\n  end  "),
    (7, "x" * 30_000),
    (8, "la di " * 5_000),
    (9, generate_text(9, 25_000)),
    (10, "1234 " * 10_000),
    (
        11,
        f"{generate_text(11, 70)} {BENCHMARK_ITEMS[0][1]} {generate_text(12, 20)}\nReleased under the MIT License.\nann@mail.example",
    ),
    (12, generate_text(13, 90)),
    (12, generate_text(13, 90)),
    (12, generate_text(14, 90)),
    (None, generate_text(13, 90)),
    (None, generate_text(15, 90)),
    (None, None),
    (-(2**63), generate_text(16, 80, "zu")),
]
EDGE_CASE_DOCUMENTS = [
    (
        doc_id,
        text,
        [None, "xa", "zu"][length % 3],
        [None, "site"][length % 2],
        length or None,
    )
    for doc_id, text in _EDGE_CASE_TEXTS
    for length in [len(text or "")]
]
LABELS = [
    (1, None, 1),
    (2, 1, 0),
    (9, 1, None),
    (12, 1, 0),
    (12, 0, 1),
    (None, 1, 1),
    (77, 0, 0),
]


def write_tables(
    data_dir: Path, documents: list[tuple], items: list[tuple], labels: list[tuple]
) -> str:
    """Write the jobs' three input tables as Parquet and return their directory."""
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "benchmark": (items, pa.schema({"item_id": pa.int64(), "text": pa.string()})),
        "labels": (
            labels,
            pa.schema(
                {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
            ),
        ),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *column_names: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(
                f"{data_dir}/{table_name}.parquet", columns=list(column_names)
            )
            .to_pydict()
            .values()
        )
    )
