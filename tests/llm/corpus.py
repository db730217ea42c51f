"""Small corpora for tests. All words, names, numbers and addresses are synthetic."""

import random
import statistics
import zlib

import pyarrow.parquet as pq

from martwatch.llm.inputs import CORPUS_SCHEMAS
from tests.building import make_df
from tests.comparing import collect_rows

_SYLLABLES = "ba ke ni do fu ra vel gon hir wy".split()
_SHORT_WORDS = "the of and to in it".split()
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "row score hits spans size lane slice offset block kept component digest words key rule a.b".split()


def generate_words(chance: random.Random, count: int) -> list[str]:
    """Generate synthetic words, about 30% of which are short stop words."""
    return [
        (
            chance.choice(_SHORT_WORDS)
            if chance.random() < 0.3
            else "".join(chance.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(chance: random.Random, lines: int = 4) -> str:
    """Generate synthetic prose with two sentences per line."""

    def generate_sentence():
        return f"{' '.join(generate_words(chance, 4)).capitalize()}, {' '.join(generate_words(chance, chance.randint(3, 9)))}."

    return "\n".join(
        f"{generate_sentence()} {generate_sentence()}" for _ in range(lines)
    )


def junk(chance: random.Random) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    corrupt = chance.choice(
        [
            lambda words: " ".join(word + chance.choice("#*$%&") * 3 for word in words),
            lambda words: " ".join(f"{word.upper()}!!" for word in words),
            lambda words: " | ".join(word for word in words if len(word) > 3),
            lambda words: " ".join([words[1]] * len(words)),
        ]
    )
    return "\n".join(corrupt(line.split()) for line in prose(chance).split("\n"))


def documents(spark, texts):
    """Build a documents DataFrame from (id, text) tuples or from plain texts, which are numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, CORPUS_SCHEMAS["documents"], rows)


def make_labels(spark, values):
    """Build a labels DataFrame with IDs numbered from 0 to match `documents`."""
    return make_df(spark, "doc_id bigint, label int", enumerate(values))


def with_conflicting_columns(df):
    """Add a column for each name in INTERNAL_COLUMN_NAMES, with the name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in INTERNAL_COLUMN_NAMES)
    )


def uses_python(df, capsys) -> bool:
    """Return whether the physical plan runs Python on the executors."""
    df.explain()
    plan = capsys.readouterr().out
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def held_out_accuracy(spark, job, label_col, fold, sample_dir, work_dir) -> float:
    """Return a classifier job's held-out accuracy, flipping that fold's input labels to expose label leakage."""

    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]

    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    flipped = [
        row | {label_col: row[label_col] ^ is_held_out(row["doc_id"])}
        for row in labels.to_pylist()
    ]
    pq.write_table(
        labels.from_pylist(flipped, labels.schema), work_dir / "labels.parquet"
    )
    (work_dir / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scored = job(spark, str(work_dir)).collect()
    y_true = dict(collect_rows(labels, "doc_id", label_col))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scored
    )
    return statistics.mean(
        row.predicted == y_true[row.doc_id]
        for row in scored
        if row.held_out and row.doc_id in y_true
    )
