"""Synthetic text generators and edge-case rows that every operator must handle."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "north": "ka ko ku ta to tu ra ro sk st ng".split(),
    "south": "le li lo me mi na ni ve vi é ai".split(),
    "east": "жи зо ду ба ве го ры шу ча".split(),
}

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "text_hash key document _document _position _salt serial digest fingerprint first start end ids node cluster "
    "lines page draw toxic spans"
).split() + ["odd.name", "odd`name"]


def generate_text(num_words: int, seed: object, language: str = "north") -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Return the text with words randomly inserted, deleted or replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + num_removed] = [
            f"zz{rng.randrange(1000)}"
        ] * num_added
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "?!"),
    (5, "One"),
    (6, "😀 İstanbul STRAßE é nul\0byte <|endoftext|> it's 12,5\x0bend\x1cmore \x01"),
    (7, generate_text(60, "twice")),
    (7, generate_text(60, "twice")),
    (8, generate_text(60, "same id")),
    (8, generate_text(60, "other text")),
    (None, generate_text(60, "no id")),
    (None, None),
    (9, generate_text(70_000, "long")),
    (10, "x" * 200_000),
]


def make_dataframe(spark, rows: Iterable[tuple], columns: str = "doc_id text"):
    """Build a DataFrame from tuples. ``toxic`` and columns ending in ``_id`` are int64; the rest are strings."""
    schema = pa.schema(
        {
            name: "int64" if re.search("_id$|^toxic$", name) else "string"
            for name in columns.split()
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_dataframe_with_collisions(
    spark, rows: Iterable[tuple], columns: str = "doc_id text"
):
    """Like :func:`make_dataframe`, but add every column in ``COLLIDING_COLUMNS`` with the sentinel value 'mine'."""
    extra_columns = (
        f"'mine' AS `{name.replace('`', '``')}`" for name in COLLIDING_COLUMNS
    )
    return make_dataframe(spark, rows, columns).selectExpr("*", *extra_columns)


def colliding_columns_preserved(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def column(source_dir: str, table_name: str, column_name: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def get_vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to its connected component by checking every pair of nodes."""
    components = {node: {node} for node in nodes}
    for first, second in combinations(components, 2):
        if components[first] is not components[second] and has_edge(first, second):
            merged = components[first] | components[second]
            components.update(dict.fromkeys(merged, merged))
    return components
