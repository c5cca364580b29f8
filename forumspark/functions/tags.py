"""Parsing of the packed tag field, such as ``<python><sql>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_tags(tags: Column | str) -> Column:
    """Array of tags from a packed ``<a><b>`` string.

    One leading ``<`` and one trailing ``>`` are removed and the rest is split
    on ``><``.  Nothing is trimmed, case-folded or de-duplicated.  NULL or an
    empty string gives an empty array; ``<>`` gives one empty tag and a string
    without brackets is a single tag.
    """
    c = F.col(tags) if isinstance(tags, str) else tags
    body = F.regexp_replace(c, r"^<|>\z", "")
    return (F.when(c.isNull() | (c == ""), F.array().cast("array<string>"))
            .otherwise(F.split(body, "><", -1)))
