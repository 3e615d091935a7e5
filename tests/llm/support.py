"""Small corpora and plain-Python helpers for testing the corpus operators."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from foldwise.runtime import materialize_parquet
from foldwise.sources.tables import create_local_table

UNUSUAL_CHARACTERS = "nul\x00 é e\u0301 İ ΟΔΟΣ 😀 中文\u00a0x\u2003 y\x1cz \u0085 end "
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "Two\x0bwords", UNUSUAL_CHARACTERS]
# Names of the operators' intermediate and output columns, plus two names that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "id",
        "content",
        "digest",
        "slice",
        "slices",
        "run",
        "kept",
        "payload",
        "document",
        "fingerprint",
        "root",
    ),
    *(
        "row_key",
        "repeat",
        "keys",
        "score",
        "secrets",
        "before",
        "length",
        "offset",
        "example",
        "a.b",
        "c`d",
    ),
]


def create_distributed_df(spark, rows, schema: str):
    """Create a DataFrame evaluated in Spark tasks. A local relation would be evaluated, unoptimised, during planning."""
    rows = list(rows)
    return (
        create_local_table(spark, rows, schema).coalesce(8)
        if rows
        else materialize_parquet(create_local_table(spark, rows, schema))
    )


def documents(spark, rows):
    return create_distributed_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def read_documents(data_dir: str) -> list[tuple[int, str | None]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_corpus(data_dir, rows, labels=()) -> str:
    """Write (doc_id, text) rows and (doc_id, quality, toxic) labels as Parquet tables and return their directory."""
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
        for doc_id, text in rows
    ]
    fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    pq.write_table(
        pa.Table.from_pylist(docs, pa.schema(fields)), f"{data_dir}/documents.parquet"
    )
    fields = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    label_records = [dict(zip(fields, row)) for row in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, pa.schema(fields)),
        f"{data_dir}/labels.parquet",
    )
    return str(data_dir)


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, size: int) -> list[str]:
    words = split_words(text)
    return [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def digest(value: str | bytes | None) -> str:
    return hashlib.sha256(
        value if isinstance(value, bytes) else (value or "").encode()
    ).hexdigest()


def capture_return_values(monkeypatch, module, name: str) -> list:
    """Patch a module-level function with a spy and return the list that collects its return values."""
    original, results = getattr(module, name), []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
