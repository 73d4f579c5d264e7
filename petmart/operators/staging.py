"""Typing and cleaning of raw sales rows (raw 51 columns -> staged 48)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from petmart.functions.text import checked_sql, malformed_sql, q, read_sql
from petmart.model import RAW_COLUMNS, RAW_KIND, ROW_ID, STAGED_SPEC, TEXT


def stage(raw: DataFrame, strict: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One staged row per raw row, ``source_row_id`` kept.

    Text columns are cleaned; integers, doubles and dates are parsed. With
    ``strict`` a malformed value fails the job; otherwise it becomes NULL.
    The ``sale_*_id`` source ids are dropped; ``keep`` names columns to carry
    along as they are, after the staged ones.

    Trimming, cleaning, reading and checking are projections of their own. Each
    uses the values of the one before more than once, so Spark keeps them apart
    and does every costly step once per value, inside a single generated-code
    stage next to the scan.
    """
    kept = [q(c) for c in keep]
    text = {staged: q(f"_{staged}") for staged, _, _ in STAGED_SPEC}
    trimmed = raw.selectExpr(f"CAST({q(ROW_ID)} AS BIGINT) AS {q(ROW_ID)}", *kept, *[
        f"trim({q(source)}) AS {text[staged]}" for staged, source, _ in STAGED_SPEC])
    cleaned = trimmed.selectExpr(q(ROW_ID), *kept, *[f"nullif({c}, '') AS {c}" for c in text.values()])
    typed = cleaned.selectExpr(q(ROW_ID), *kept, *text.values(), *[
        f"{read_sql(text[staged], kind)} AS {q(staged)}" for staged, _, kind in STAGED_SPEC if kind != TEXT])
    return typed.selectExpr(q(ROW_ID), *[
        f"{text[staged] if kind == TEXT else checked_sql(q(staged), text[staged], kind, strict, source)} AS {q(staged)}"
        for staged, source, kind in STAGED_SPEC], *kept)


CHECKED_COLUMNS: tuple[str, ...] = tuple(c for c in RAW_COLUMNS if RAW_KIND[c] != TEXT)


def malformed_values(raw: DataFrame) -> DataFrame:
    """One row per (source_row_id, raw column) whose cleaned value fails to parse.

    Columns: source_row_id, column_name (raw name), raw_value (untrimmed text).
    The flags are built per row and exploded, so the check is one pass.
    """
    items = ", ".join(
        f"IF({malformed_sql(q(c), RAW_KIND[c])}, named_struct('column_name', '{c}', 'raw_value', {q(c)}), NULL)"
        for c in CHECKED_COLUMNS)
    return (raw.selectExpr(q(ROW_ID), f"explode(filter(array({items}), m -> m IS NOT NULL)) AS m")
            .selectExpr(q(ROW_ID), "m.column_name AS column_name", "m.raw_value AS raw_value"))
