"""A character-level tag stripper that follows the classic PHP ``strip_tags``.

Unlike the one-line pattern in :mod:`filmtone.functions.text`, it knows about
quoted ``>`` inside tags, ``<!-- -->`` comments, ``<? ?>`` blocks, nested
``<`` and tags left open at the end of the text (which swallow the rest).
It runs per value inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def strip_tags_exact(text: str | None) -> str | None:
    """Remove markup the way PHP's tag stripper does (no allowed tags)."""
    if text is None:
        return None
    out: list[str] = []
    state = 0          # 0 text, 1 tag, 2 <? block, 3 <! declaration, 4 comment
    depth = 0          # nested '<' inside a tag
    quote = ""         # open quote inside a tag
    block_quote = ""   # open quote inside a <? block
    n = len(text)
    for i, c in enumerate(text):
        prev = text[i - 1] if i > 0 else ""
        if c == "\0":
            continue
        if c == "<":
            if quote:
                continue
            if i + 1 < n and text[i + 1].isspace():
                if state == 0:
                    out.append(c)
                continue
            if state == 0:
                state = 1
            elif state == 1:
                depth += 1
            continue
        if c == ">":
            if depth:
                depth -= 1
                continue
            if quote:
                continue
            if state == 1:
                state = 0
            elif state == 2:
                if not block_quote and prev == "?":
                    state = 0
            elif state == 3:
                state = 0
            elif state == 4:
                if i >= 2 and text[i - 1] == "-" and text[i - 2] == "-":
                    state = 0
            else:
                out.append(c)
            continue
        if c in "\"'":
            if state == 0:
                out.append(c)
            elif state == 1 and prev != "\\":
                if quote == c:
                    quote = ""
                elif not quote:
                    quote = c
            elif state == 2 and prev != "\\":
                if block_quote == c:
                    block_quote = ""
                elif not block_quote:
                    block_quote = c
            continue
        if c == "!":
            if state == 1 and prev == "<":
                state = 3
            elif state == 0:
                out.append(c)
            continue
        if c == "-":
            if state == 3 and i >= 2 and prev == "-" and text[i - 2] == "!":
                state = 4
            elif state == 0:
                out.append(c)
            continue
        if c == "?":
            if state == 1 and prev == "<":
                state = 2
            elif state == 0:
                out.append(c)
            continue
        if state == 0:
            out.append(c)
    return "".join(out)


@F.pandas_udf(StringType())
def _strip_udf(values: pd.Series) -> pd.Series:
    return values.map(strip_tags_exact)


def strip_tags_php(col: Column) -> Column:
    """Column version of :func:`strip_tags_exact`."""
    return _strip_udf(col)
