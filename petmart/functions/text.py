"""Cleaning and typed parsing of raw text values.

Cleaning strips U+0020 spaces at both ends and maps empty text to NULL. Tabs,
no-break spaces, inner spaces and case are kept. Parsing accepts exactly the
formats the raw exports use; anything else is malformed. Strict parsing fails
the job on a malformed value (``raise_error`` keeps the check inside the
JVM); lenient parsing turns it into NULL.

The builders return Spark SQL expression text, so a wide projection is sent
to the JVM as one call (``selectExpr``) instead of one call per operator
node; ``*_col`` wrappers give the same expressions as Columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from petmart.model import DATE, DOUBLE, INT, TEXT

# Accepted raw formats: base-10 integers, finite decimal numbers with an
# optional exponent, and month/day/four-digit-year dates. They stand in SQL
# literals, so \\z (the very end, where $ would allow a line feed) is escaped.
INT_PATTERN = r"^[+-]?[0-9]+\\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\\z"


def q(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def clean_sql(expr: str) -> str:
    """Trim U+0020 spaces at both ends; empty text becomes NULL."""
    return f"nullif(trim({expr}), '')"


def read_sql(cleaned: str, kind: str) -> str:
    """The typed value of cleaned text; NULL, or an infinite double, where it is malformed (see ``valid_sql``)."""
    if kind == INT:
        return f"CASE WHEN {cleaned} RLIKE '{INT_PATTERN}' THEN try_cast({cleaned} AS INT) END"
    if kind == DOUBLE:
        return f"CASE WHEN {cleaned} RLIKE '{DOUBLE_PATTERN}' THEN try_cast({cleaned} AS DOUBLE) END"
    if kind == DATE:
        # The pattern admits 1-2 digit month and day and a four-digit year. The cast of
        # yyyy-M-d, much cheaper than parsing by a format, rejects days that do not exist.
        year_first = f"concat(right({cleaned}, 4), '-', replace(left({cleaned}, length({cleaned}) - 5), '/', '-'))"
        return f"CASE WHEN {cleaned} RLIKE '{DATE_PATTERN}' THEN try_cast({year_first} AS DATE) END"
    if kind == TEXT:
        return cleaned
    raise ValueError(f"unknown kind {kind}")


def valid_sql(value: str, kind: str) -> str:
    """True where ``value``, read by ``read_sql``, is a value of ``kind``; else false or NULL."""
    return f"abs({value}) < double('Infinity')" if kind == DOUBLE else f"{value} IS NOT NULL"


def checked_sql(value: str, cleaned: str, kind: str, strict: bool = True, label: str = "value") -> str:
    """``value`` as read from ``cleaned``; a malformed one fails the job when ``strict``, else becomes NULL."""
    if kind == TEXT or (not strict and kind != DOUBLE):
        return value
    failure = ""
    if strict:
        failure = f"WHEN {cleaned} IS NOT NULL THEN raise_error(concat('malformed {kind} in {label}: ', {cleaned})) "
    return f"CASE WHEN {valid_sql(value, kind)} THEN {value} {failure}END"


def parse_sql(cleaned: str, kind: str, strict: bool = True, label: str = "value") -> str:
    """Type cleaned text in one expression; wide tables are typed by ``petmart.operators.staging``."""
    return checked_sql(read_sql(cleaned, kind), cleaned, kind, strict, label)


def malformed_sql(raw: str, kind: str) -> str:
    """True where the cleaned raw value is present but does not parse as ``kind``."""
    if kind == TEXT:
        return "false"
    cleaned = clean_sql(raw)
    return f"({cleaned} IS NOT NULL AND NOT coalesce({valid_sql(f'({read_sql(cleaned, kind)})', kind)}, false))"


def clean(c: Column | str) -> Column:
    """Column form of ``clean_sql``."""
    if isinstance(c, str):
        return F.expr(clean_sql(q(c)))
    return F.nullif(F.btrim(c, F.lit(" ")), F.lit(""))


def parse(c: str, kind: str, strict: bool = True) -> Column:
    """Column form: clean and type the raw column ``c``."""
    return F.expr(parse_sql(clean_sql(q(c)), kind, strict, c))


def is_malformed(c: str, kind: str) -> Column:
    """Column form of ``malformed_sql``."""
    return F.expr(malformed_sql(q(c), kind))
