"""Keeping a caller's columns apart from those that an operator adds for its own use."""

from __future__ import annotations

from pyspark.sql import DataFrame

ASIDE = "caller's "


def set_aside(docs: DataFrame, replaced: tuple[str, ...] = ()) -> DataFrame:
    """Rename columns that start with an underscore, as the operators' own do, and drop ``replaced`` ones."""
    kept = docs.select([docs[f"`{c}`"] for c in docs.columns if c.lower() not in replaced])
    return kept.withColumnsRenamed({c: ASIDE + c for c in kept.columns if c.startswith("_")})


def give_back(result: DataFrame) -> DataFrame:
    """Undo the renaming of ``set_aside``."""
    return result.withColumnsRenamed({c: c.removeprefix(ASIDE) for c in result.columns if c.startswith(ASIDE)})
