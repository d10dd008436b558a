"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "id_key",
    "text_key",
    "size",
    "rate",
    "lines",
    "kept",
    "profile",
    "fingerprint",
    "tokens",
    "a.b",
]


def generate_vocabulary(size=3000):
    rng = random.Random(0)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
        for _ in range(size)
    ]


WORDS = generate_vocabulary()


def generate_text(seed, num_words):
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows():
    """Return rows with nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    return [
        (1, generate_text(1, 80), "b"),
        (1, generate_text(1, 80), "b"),
        (2, generate_text(1, 80), None),
        (2, generate_text(2, 70), "a"),
        (3, None, "a"),
        (4, "", "é"),
        (5, " \t\r\n\x0b\x0c", "Z"),
        (None, generate_text(3, 60), "a"),
        (None, None, None),
        (-6, "ÀB Ab c 漢字 😀 <|endoftext|> #$% a\x00b\nx\n\nx", "a"),
        (7, "\n".join(generate_text(100 + line, 40) for line in range(2500)), "b"),
        (2**62, "one", "b"),
    ]


def documents(spark, rows, clashing=False):
    """Build a DataFrame from (doc_id, text[, source]) rows, adding `CONFLICTING_COLUMNS` if `clashing` is set."""
    extra_columns = CONFLICTING_COLUMNS if clashing else []
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in extra_columns)]
    )
    return spark.createDataFrame(
        [(*row, "s")[:3] + tuple(extra_columns) for row in rows], schema
    ).coalesce(3)


def read_sample_rows(
    data_dir, table_name="documents", columns=("doc_id", "text", "source")
):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or "*")).collect()))


def brute_force_components(items, has_edge):
    """Map each item to the first item in its connected component, using union-find over all pairs."""
    parents = list(range(len(items)))

    def find_root(index):
        while parents[index] != index:
            index = parents[index]
        return index

    for i in range(len(items)):
        for j in range(i):
            if find_root(i) != find_root(j) and has_edge(items[i], items[j]):
                parents[max(find_root(i), find_root(j))] = min(
                    find_root(i), find_root(j)
                )
    return {item: items[find_root(index)] for index, item in enumerate(items)}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
