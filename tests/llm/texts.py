"""Small document tables for tests of the text jobs. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns that pass through or are ignored; their names are those the jobs might use themselves.
SCHEMA = "doc_id long, text string, row string, key string, n long, lines string"


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]], parts: int = 3) -> DataFrame:
    return spark.createDataFrame([(i, t, f"row of {i}", "k", 1, None) for i, t in rows], SCHEMA).repartition(parts)


def random_rows(seed: int, n: int = 60, vocabulary: int = 40) -> list[tuple[int | None, str | None]]:
    """Texts that share lines and passages, then NULL, empty and blank texts, one long text and a repeated row."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)] + ["Ärger", "ÉTÉ", "日本語", "MiXed"]
    shared = [" ".join(rng.choices(words, k=12)) for _ in range(6)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        lines = [rng.choice(shared) if rng.random() < 0.3 else " ".join(rng.choices(words, k=rng.randint(0, 9)))
                 for _ in range(rng.randint(1, 6))]
        rows.append((i, "\n".join(lines)))
    long_text = "\n".join(" ".join(rng.choices(words, k=50)) for _ in range(400))
    rows += [(n, None), (n + 1, ""), (n + 2, " \t\n\x0b "), (n + 3, long_text), (n + 4, long_text.swapcase()), (n + 5, "a\x00b")]
    return [*rows, rows[3]]
