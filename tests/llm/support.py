"""Synthetic and edge-case documents, plus pure Python reference implementations of logic shared by several operators."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic edge cases: nulls, blanks, unusual whitespace and characters, and very long texts and words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE  two\n",
    "no break wide　space line \x1c \x00 \x85",
    "Été İ 日本語 \U0001f642\U0001f642 é it's we'LL <|endoftext|>",
    "12345 67,8 !!! ###",
    "x" * 20_000,
    "la " * 3_000,
    " ".join(f"w{n}" for n in range(12_000)),
]

# Names that collide with the operators' intermediate columns, and names that need quoting.
CLASHING_COLUMN_NAMES = (
    *(
        "doc",
        "key",
        "_key",
        "_added",
        "_words",
        "_lines",
        "_numbers",
        "_found",
        "_item",
        "_stays",
        "group",
        "row",
    ),
    *(
        "item",
        "node",
        "root",
        "line",
        "lines",
        "word",
        "k",
        "unit",
        "own",
        "n",
        "total",
        "signals",
        "a.b",
        "c `d`",
    ),
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(
    rng: random.Random, n_words: int, syllables: str = "ka to mi ne su ra lo pe vu di"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word.capitalize() if n % 9 == 0 else word + "." * (n % 9 == 8)
        for n, word in enumerate(words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, each with an optional language and source."""
    padded = [(*row, None, None)[:4] for row in rows]
    return table(
        spark, [(*row, len(row[1] or "")) for row in padded], DOCUMENT_SCHEMA
    ).coalesce(3)


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Return the edge-case texts, followed by a duplicate row, a duplicate id, null ids and the bigint boundary ids."""
    text, other_text = (
        generate_prose(random.Random(seed), 70) for seed in ("odd", "other")
    )
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(first_id + 50, text)] * 2,
        (first_id + 50, other_text),
        (None, text),
        (None, None),
        (2**63 - 1, other_text),
        (-(2**63), "ONE two"),
    ]


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*CLASHING_COLUMN_NAMES, *extra_names)}
    )


def assert_clashing_columns_preserved(result_df: DataFrame) -> list:
    rows = result_df.collect()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert rows and all(
        row[name] == name for row in rows for name in CLASHING_COLUMN_NAMES
    )
    return rows


def find_component_ids(ids: list[int | None], edges) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def reference_leaf_hash(*fields) -> str:
    length_prefixed = (
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in fields
    )
    return hex_digest(*length_prefixed)


def hex_digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root of the digests and an inclusion proof for each: its left and right siblings per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, position in zip(proofs, positions):
            siblings = sibling_groups[position // arity]
            proof.append(
                (
                    "".join(siblings[: position % arity]),
                    "".join(siblings[position % arity + 1 :]),
                )
            )
        nodes, positions = [hex_digest(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(docs: list, arity: int = 8) -> list[tuple]:
    """Return (document, leaf hash, language subroot, root, inclusion proof) for each document."""
    shards = []
    for lang in sorted(
        {doc.lang for doc in docs},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    ):
        leaves = [
            (d, reference_leaf_hash(d.doc_id, d.source, d.lang, d.n_chars, d.text))
            for d in docs
            if d.lang == lang
        ]
        leaves.sort(
            key=lambda pair: (pair[0].doc_id is None, pair[0].doc_id or 0, pair[1])
        )
        shards.append(
            (leaves, *reference_merkle_tree([leaf for _, leaf in leaves], arity))
        )
    root, shard_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in shards], arity
    )
    return [
        (doc, leaf, subroot, root, proof + shard_proof)
        for (leaves, subroot, proofs), shard_proof in zip(shards, shard_proofs)
        for (doc, leaf), proof in zip(leaves, proofs)
    ]


@cache
def long_text() -> str:
    """Return synthetic multi-line text longer than the largest slice passed to a kernel."""
    rng = random.Random("long")
    return "\n".join(generate_prose(rng, 100) for _ in range(5_500))
