"""Keys by SHA-256: of an entity's identifying attributes, and of whole raw rows."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import functions as F

from petmart.functions.text import q
from petmart.model import KEY_SEPARATOR, RAW_COLUMNS


def hashed_key_sql(parts: Sequence[str]) -> str:
    """Lower-case hex SHA-256 of the parts joined by '||', a NULL part as empty text.

    Keys are case-sensitive and never NULL: rows whose parts are all NULL share
    one key. Parts holding the separator itself can collide.
    """
    joined = ", ".join(f"coalesce(CAST({q(p)} AS STRING), '')" for p in parts)
    return f"sha2(concat_ws('{KEY_SEPARATOR}', {joined}), 256)"


def empty_key(parts: Sequence[str]) -> str:
    """The natural key that all rows share whose ``parts`` are all NULL."""
    return hashlib.sha256(KEY_SEPARATOR.join("" for _ in parts).encode()).hexdigest()


def row_digest() -> F.Column:
    """SHA-256 of all 50 raw columns as 32 bytes; equal rows (NULL equal to NULL) share it."""
    return F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS), {"ignoreNullFields": "false"}), 256))
