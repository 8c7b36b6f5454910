"""Keeps columns that a step does not know out of its way, whatever their names."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keeps_extra_columns(*known: str, adds: tuple[str, ...] = ()) -> Callable:
    """For steps from rows to rows: all columns but ``known`` travel in one struct, and come back unchanged.

    Columns that the step ``adds`` replace those of the same name.
    """
    def wrap(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(step)
        def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
            extra = [c for c in rows.columns if c not in known]
            held = [F.struct(*[F.col(f"`{c}`") for c in extra]).alias("extra")] if extra else []
            done = step(rows.select(*[c for c in rows.columns if c in known], *held), *args, **kwargs)
            return done.select(*[F.col("extra").getField(c).alias(c) if c in extra else F.col(c)
                                 for c in rows.columns if c not in adds], *adds)
        return run
    return wrap
