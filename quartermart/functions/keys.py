"""Deterministic surrogate keys.

A key is computed from the natural key alone, so it is the same whatever the row order,
partitioning or number of executors, and a rebuild never invents a change in history.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def surrogate_key(*cols: ColumnOrName, sep: str = "|") -> Column:
    """A 60-bit key: the first 15 hex digits of MD5 over the parts joined by ``sep``, as a long.

    Parts are joined in the given order, so ``surrogate_key("city", "name")`` hashes
    ``city|name``. A NULL part gives a NULL key.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c) if isinstance(c, str) else c)
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
