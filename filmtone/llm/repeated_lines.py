r"""Lines that are nearly the same as an earlier line, by an exact set-similarity join.

A line is the set of its words.  Two sets that share 80 % of their union also
share a word among the rarest fifth of each, so lines meet only on those words.
Rarity comes from corpus counts of hash buckets of words, a table of fixed
size; any order gives exact results, and this one keeps the groups small.
Lengths, the places of the shared word and a 64-bit sketch of each set rule
out most pairs, and a 256-bit sketch most of the rest.  What is left is
compared word by word, so few lines are shuffled whole.  The joins only ask
whether an earlier similar line exists, so no pairs are built, however often a
line is repeated.

Lines are in the order of ``doc_id`` and place.  Case and the kind of white
space do not count; blank lines stay.  Rows with equal ``doc_id`` and text are
treated alike, as one document.  Null texts have no lines, and documents
without an id come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.llm.extra_columns import keeps_extra_columns
from filmtone.llm.rarity import ranked, rarity_table
from filmtone.session import stored
from filmtone.sources.tables import read_table

_LARGEST = (1 << 63) - 1


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LARGEST))


def _lines(documents: DataFrame, *keep: str) -> DataFrame:
    """(doc_id, doc, line_no, line): ``doc`` tells texts with the same id apart."""
    docs = documents.select(_id().alias("doc_id"), F.xxhash64("text").alias("doc"), "text", *keep)
    return docs.select("doc_id", "doc", *keep, F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))


def _by_rarity(line: Column, rarity: Column) -> Column:
    """31-bit hashes of the distinct words of a line, rarest first."""
    for blank in "\t\r\x0b\x0c":
        line = F.replace(line, F.lit(blank), F.lit(" "))

    # Hashed first, as a function of an array's items computes its argument again for each use.
    hashes = F.transform(F.array_remove(F.split(F.lower(line), " "), ""), lambda w: F.xxhash64(w))
    words = F.transform(F.array_distinct(hashes), lambda h: ranked(h, rarity))
    return F.transform(F.sort_array(words), lambda w: w.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))


def _keyed_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, doc, line_no, same, line): lines that differ only in case have the same ``same``."""
    return _lines(documents).withColumn("same", F.xxhash64(F.lower("line")))


def _line_sets(documents: DataFrame, rarity: Column) -> DataFrame:
    """(doc_id, doc, line_no, same, words) of every line with a word."""
    # An outer generator keeps the optimizer from computing the words again for each use.
    words = F.explode_outer(F.array(_by_rarity(F.col("line"), rarity)))
    return _keyed_lines(documents).select("doc_id", "doc", "line_no", "same", words.alias("words")).where(F.size("words") > 0)


def _sketch(words: str = "words") -> Column:
    """Parities of 64 classes of words: sets that differ in d words differ in at most d bits."""
    return F.expr(f"aggregate({words}, 0L, (bits, w) -> bits ^ shiftleft(1L, w & 63))")


def _likely(sets: DataFrame) -> DataFrame:
    """(same, word) of the sets that may be similar to another one whose first shared word is ``word``.

    Two sets that share the word before as well are left to that word.
    """
    # Two numbers to a column, as there are many rows: the word before and the word, size and place.
    rare = (sets.select("same", "words", _sketch().alias("sketch"),
                        F.posexplode(F.expr("slice(words, 1, size(words) div 5 + 1)")).alias("at", "word"))
            .select("same", "sketch", F.expr("shiftleft(ifnull(get(words, at - 1), -1L), 32) | word").alias("pair"),
                    F.expr("shiftleft(cast(size(words) as bigint), 32) | at").alias("n_at")))
    n, at = "shiftright({0}.n_at, 32)", "({0}.n_at & 4294967295)"
    both = f"({n.format('a')} + {n.format('b')})"
    rest_a, rest_b = (f"{n} - {at}".format(side) for side in "ab")
    # shared / union >= 0.8 means 9 * shared >= 4 * (a.n + b.n), so the sets differ in a ninth of that sum at most
    possible = f"""(a.pair & 2147483647) = (b.pair & 2147483647) and a.same <> b.same
        and ({at.format("a")} = 0 or shiftright(a.pair, 32) <> shiftright(b.pair, 32))
        and 9 * least({rest_a}, {rest_b}) >= 4 * {both} and 9 * bit_count(a.sketch ^ b.sketch) <= {both}"""
    return (rare.alias("a").join(rare.alias("b"), F.expr(possible), "left_semi")
            .select("same", F.expr("cast(pair & 2147483647 as int)").alias("word")))


def _close(likely: DataFrame, sets: DataFrame) -> DataFrame:
    """Those rows of ``likely`` whose set is also close to another one with the same word by a sketch of 256 bits."""
    parts = [_sketch(f"filter(words, w -> (shiftright(w, 6) & 3) = {i})").alias(f"s{i}") for i in range(4)]
    wide = likely.join(sets, "same").select("same", "word", F.size("words").alias("n"), *parts)
    differ = " + ".join(f"bit_count(a.s{i} ^ b.s{i})" for i in range(4))
    close = f"a.word = b.word and a.same <> b.same and 9 * ({differ}) <= a.n + b.n"
    return wide.alias("a").join(wide.alias("b"), F.expr(close), "left_semi").select("same", "word")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, doc, line_no) of every line that is similar to an earlier one."""
    words = documents.select(F.explode_outer(F.split(F.lower("text"), " ")).alias("word"))
    rarity = rarity_table(words.select(F.xxhash64("word")))
    # One aggregate holds all that is needed of a set, so that Spark computes and shuffles the sets once.
    sets = (_line_sets(documents, rarity).groupBy("same").agg(F.min(F.struct("doc_id", "line_no", "doc", "words")).alias("first"))
            .select("same", F.struct("first.doc_id", "first.line_no", "first.doc").alias("first"), "first.words"))
    compared = _close(_likely(sets), sets).join(sets, "same")
    # that the sets differ follows from the rest, but lets Spark shuffle both sides as one
    similar = """a.word = b.word and a.same <> b.same and b.first < a.first
        and 9 * size(array_intersect(a.words, b.words)) >= 4 * (size(a.words) + size(b.words))"""
    later = compared.alias("a").join(compared.alias("b"), F.expr(similar), "left_semi").select("same").distinct()
    verdicts = stored(sets.select("same", "first").join(later.withColumn("later", F.lit(True)), "same", "left"), "line_sets")
    # Blank lines have no verdict.
    return (_keyed_lines(documents).select("doc_id", "doc", "line_no", "same").join(verdicts, "same")
            .where(F.col("later").isNotNull() | (F.struct("doc_id", "line_no", "doc") != F.col("first")))
            .select("doc_id", "doc", "line_no"))


def with_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents and ``repeated``, the places of their repeated lines (from 0; null if none)."""
    gone = repeated_lines(documents).groupBy("doc_id", "doc").agg(F.sort_array(F.collect_list("line_no")).alias("repeated"))
    gone = stored(gone.withColumnsRenamed({"doc_id": "_id", "doc": "_doc"}), "repeated_lines")
    return (documents.withColumns({"_id": _id(), "_doc": F.xxhash64("text")}).join(gone, ["_id", "_doc"], "left")
            .select(*documents.columns, "repeated"))


@keeps_extra_columns("doc_id", "text", "source", "n_chars")
def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines; those of which nothing is left are gone.

    ``n_chars`` follows the new text.  Other columns may have any name.
    """
    stay = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("repeated", i))
    text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n"))
    blank = F.col("repeated").isNotNull() & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (with_repeated_lines(documents).withColumn("text", text).where(~F.coalesce(blank, F.lit(False)))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*documents.columns))


def document_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and repeated lines of every document of the ``documents`` table."""
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    marked = with_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text", lines.alias("n_lines")))
    return marked.select("doc_id", "n_lines",
                         F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))
