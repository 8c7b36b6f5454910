"""Readers for the ``;``-separated review file.

The file has one review per line and seven positional fields::

    id;"item_id";"url";rating;label;"title";"body"

The input is a table of raw lines ``(file_name, line_no, line)`` so that a
bad line can be reported with its file and line number.  Two readers exist:

* :func:`scan_reviews` honours quotes and sets bad lines aside
  (:func:`bad_lines`), or fails the job on the first one in strict mode.
* :func:`scan_reviews_compat` splits on every ``;`` and ignores quotes (the
  legacy reading), so a title holding ``;`` is cut there.

Both are narrow projections: no shuffle, fully code-generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field preceded by its ';' (the line gets a leading ';').  A field that
# starts with '"' runs to the next '"' (or to the end of the line when the quote
# never closes) and then to the next ';'; any other field runs to the next ';'.
_QUOTED_FIELD = ';("[^"]*"?[^;]*|[^;]*)'

_ID = "\\A-?[0-9]+\\z"
_COMPAT_ID = "\\A[+-]?[0-9]+\\z"
_DECIMAL = "\\A[+-]?[0-9]+(\\.[0-9]+)?\\z"

REVIEW_COLUMNS = ["review_id", "item_id", "url", "rating", "label", "title", "body"]


def _without_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\\r\\z", "")


def _unquote(field: Column) -> Column:
    """Remove an opening quote and the quote that closes it."""
    return F.regexp_replace(field, '\\A"([^"]*)"?', "$1")


def _parsed(lines: DataFrame) -> DataFrame:
    line = _without_trailing_cr(F.col("line"))
    raw = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_QUOTED_FIELD), 1)
    # Spark copies a plain expression to each of its uses, but not past a generator: each line is parsed once.
    # Quotes go later, from the fields that are used; of most jobs, long bodies are none.
    return lines.select("file_name", "line_no", "line", F.explode_outer(F.array(raw)).alias("_f"))


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _unquoted(i: int) -> Column:
    return _unquote(_field(i))


def _reason(review_id: Column, label: Column, id_pattern: str) -> Column:
    id_ok = review_id.rlike(id_pattern) & review_id.try_cast("bigint").isNotNull()
    return (F.when(F.size("_f") < 6, F.lit("short"))
            .when(~id_ok, F.lit("id"))
            .when(~label.rlike(_DECIMAL), F.lit("label")))


def _keep(reason: Column, strict: bool) -> Column:
    """Filter predicate for good lines; in strict mode a bad line fails the job."""
    if not strict:
        return reason.isNull()
    message = F.concat(F.lit("bad review line "), F.col("file_name"), F.lit(":"),
                       F.col("line_no").cast("string"), F.lit(" ("), reason, F.lit(")"))
    return F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True))


def scan_reviews(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed review records, one per good line, repeats kept.

    Columns: file_name, line_no, review_id, item_id, url, rating, label, title, body.
    A good line has at least six fields, an integer id fitting 64 bits and a
    decimal label.  ``rating`` is null when not an integer, ``body`` is ``''``
    when the line has six fields.  With ``strict`` the job fails on a bad line.
    """
    parsed = _parsed(lines).withColumn("_reason", _reason(_unquoted(0), _unquoted(4), _ID))
    good = parsed.filter(_keep(F.col("_reason"), strict))
    rating = _unquoted(3)
    return good.select(
        "file_name", "line_no",
        _unquoted(0).try_cast("bigint").alias("review_id"),
        _unquoted(1).alias("item_id"),
        _unquoted(2).alias("url"),
        F.when(rating.rlike(_ID), rating.try_cast("int")).alias("rating"),
        _unquoted(4).cast("double").alias("label"),
        _unquoted(5).alias("title"),
        F.coalesce(_unquoted(6), F.lit("")).alias("body"),
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that :func:`scan_reviews` cannot read, with the first failing check.

    Columns: file_name, line_no, reason ('short', 'id' or 'label'), line.
    """
    parsed = _parsed(lines).withColumn("reason", _reason(_unquoted(0), _unquoted(4), _ID))
    return (parsed.filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


def scan_reviews_compat(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Id, label and raw title exactly as the legacy split-on-every-';' reader gives them.

    Every ``;`` splits, quotes are ordinary characters and trailing empty
    pieces are dropped.  Lines that are not good are left out, or fail the job
    with ``strict``.  Columns: file_name, line_no, review_id, label, title.
    """
    line = F.regexp_replace(_without_trailing_cr(F.col("line")), ";+\\z", "")
    parsed = lines.select("file_name", "line_no", "line",
                          F.split(line, ";", -1).alias("_f"))
    parsed = parsed.withColumn("_reason", _reason(_field(0), _field(4), _COMPAT_ID))
    return (parsed.filter(_keep(F.col("_reason"), strict))
            .select("file_name", "line_no",
                    _field(0).try_cast("bigint").alias("review_id"),
                    _field(4).cast("double").alias("label"),
                    _field(5).alias("title")))


def training_documents(reviews: DataFrame, text_col: str = "title") -> DataFrame:
    """Labelled documents: doc_id, text ('' never null) and label, per review row."""
    return reviews.select(
        "file_name", "line_no",
        F.col("review_id").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.col("label").cast("double").alias("label"),
    )
