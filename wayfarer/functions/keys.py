"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts, sep: str = "") -> Column:
    """Lower-case hex MD5 of the parts joined by `sep` (none by default).

    Dates are written as yyyy-MM-dd.  A NULL part makes the key NULL, so a key
    column can be checked for NULLs before a load; `concat_ws` would silently
    skip NULL parts instead.  With the default empty separator, ('ab', 'c') and
    ('a', 'bc') share a key; pass `sep` to keep such parts apart.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    texts = [c.cast("string") for c in cols]
    if sep:
        joined = [texts[0]]
        for t in texts[1:]:
            joined += [F.lit(sep), t]
        texts = joined
    return F.md5(F.concat(*texts))
