"""Deleting runs of lines that occurred before, anywhere in the corpus.

The corpus is one sequence of line ids. Its suffixes are ranked by prefix
doubling: a rank by the first line, then by pairs of ranks for 2, 4, 8 ...
lines. Only suffixes whose prefix occurs twice go on to the next round, so the
work shrinks to what is repeated. Suffixes with one rank are an interval of the
suffix array with that common prefix.

A run counts when it has ``min_words`` words. From every line the shortest such
run starts and the shortest such run ends; which lines these have depends on
their contents alone, so copies of a longer run consist of copies of these, and
together they cover it. Of each interval all but the first occurrence go; copies
that overlap it go from its end on.

Everything is DataFrame operations. Whole copies of a text are counted once
before lines are ranked, so large groups of copies cost one text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import Workspace, quoted

MIN_WORDS = 50
_TEXT = ["doc", "text_key"]


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``doc``, ``text_key`` and the sorted ``spans`` (first, last) of lines that are later copies.

    ``text_key`` is the text's xxHash64, which tells rows with equal ids apart.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    work = Workspace(docs.sparkSession, "line-dedup")
    text = F.col(quoted(text_col))
    line = F.transform(
        F.split(text, "\n", -1),
        lambda x: F.struct(
            F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"), F.regexp_count(x, F.lit(r"\S+")).alias("words")
        ),
    )
    read = docs.where(text.isNotNull()).select(
        F.col(quoted(id_col)).alias("doc"),
        F.xxhash64(text).alias("text_key"),
        F.xxhash64(F.lit(1), text).alias("text_check"),
        line.alias("lines"),
    )
    rows = work.stage(read, "lines")
    texts = work.stage(
        rows.groupBy("text_key", "text_check").agg(F.min("doc").alias("doc"), F.first("lines").alias("lines")), "texts"
    )
    lines = texts.select("doc", "text_key", F.posexplode("lines").alias("pos", "line")).select(
        "doc", "text_key", "pos", "line.*"
    )
    level = work.stage(
        lines.join(_ranks(lines, ["a", "b"], work), ["a", "b"]).select(*_TEXT, "pos", "words", "rank"), "ranks"
    )
    runs = work.stage(_shortest_runs(level, min_words), "runs")
    longest = runs.agg(F.max("length")).first()[0] or 0
    later, width = [], 1
    while width <= longest:
        later.append(work.stage(_later_copies(runs, level, width, work), "later"))
        ahead = Window.partitionBy(*_TEXT).orderBy("pos").rangeBetween(width, width)
        pairs = level.select(*_TEXT, "pos", F.col("rank").alias("head"), F.max("rank").over(ahead).alias("next"))
        width *= 2
        if width <= longest:
            pairs = work.stage(pairs.where("next is not null"), "pairs")
            ranked = pairs.join(_ranks(pairs, ["head", "next"], work), ["head", "next"])
            level = work.stage(ranked.select(*_TEXT, "pos", "rank"), "ranks")
    whole = _whole_copies(rows, texts, min_words)
    if not later:
        return whole
    spans = later[0]
    for more in later[1:]:
        spans = spans.unionByName(more)
    return _merged(spans).unionByName(whole)


def _ranks(rows: DataFrame, keys: list[str], work: Workspace) -> DataFrame:
    """``keys`` that occur more than once, with their dense ``rank`` in sorted order."""
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1")
    dealt = work.stage(repeated.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "keys")
    # One row for each partition of the sort.
    sizes = dealt.groupBy("part").count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*keys))
    return dealt.join(F.broadcast(offsets), "part").select(*keys, (F.col("offset") + within).alias("rank"))


def _shortest_runs(level: DataFrame, min_words: int) -> DataFrame:
    """From each repeated line, the shortest runs of repeated lines with enough words that start or end there."""
    by_text = Window.partitionBy(*_TEXT)
    stretch = Window.partitionBy(*_TEXT, "stretch")
    placed = (
        level.withColumn("stretch", F.col("pos") - F.row_number().over(by_text.orderBy("pos")))
        .withColumn("after", F.sum("words").over(stretch.orderBy("pos")))
        .withColumn("before", F.col("after") - F.col("words"))
        .withColumn("total", F.sum("words").over(stretch))
        .withColumn("first", F.min("pos").over(stretch))
        .withColumn("last", F.max("pos").over(stretch))
    )
    # Running frames: the nearest line before or after which enough words have passed.
    beyond = stretch.orderBy(F.col("before").desc()).rangeBetween(Window.unboundedPreceding, -min_words)
    behind = stretch.orderBy("after").rangeBetween(Window.unboundedPreceding, -min_words)
    end = F.coalesce(F.min("pos").over(beyond) - 1, F.when(F.col("total") - F.col("before") >= min_words, F.col("last")))
    start = F.coalesce(F.max("pos").over(behind) + 1, F.when(F.col("after") >= min_words, F.col("first")))
    ends = placed.select(*_TEXT, "pos", end.alias("end"), start.alias("start"))
    forward = ends.where("end is not null").select(*_TEXT, F.col("pos").alias("start"), (F.expr("end - pos + 1")).alias("length"))
    backward = ends.where("start is not null").select(*_TEXT, "start", (F.expr("pos - start + 1")).alias("length"))
    return forward.unionByName(backward).distinct()


def _later_copies(runs: DataFrame, level: DataFrame, width: int, work: Workspace) -> DataFrame:
    """Spans of the runs of ``width`` to ``2 * width - 1`` lines that occurred before.

    Two overlapping prefixes of ``width`` lines tell such a run's contents.
    """
    chosen = runs.where(F.col("length").between(width, 2 * width - 1))
    head = level.select(*_TEXT, F.col("pos").alias("start"), F.col("rank").alias("head"))
    tail = level.select(*_TEXT, F.col("pos").alias("tail_start"), F.col("rank").alias("tail"))
    named = (
        chosen.withColumn("tail_start", F.col("start") + F.col("length") - width)
        .join(head, [*_TEXT, "start"])
        .join(tail, [*_TEXT, "tail_start"])
        .select("length", "head", "tail", F.struct("doc", "text_key", "start").alias("place"))
    )
    interval = named.groupBy("length", "head", "tail").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    # Written first, so that the join can split a run which a large part of all texts has.
    repeated = work.stage(interval.where("first < last").drop("last"), "intervals")
    # A copy that overlaps the first occurrence leaves that whole.
    overlaps = (F.col("place.doc") == F.col("first.doc")) & (F.col("place.text_key") == F.col("first.text_key"))
    after_first = F.when(overlaps, F.col("first.start") + F.col("length"))
    return (
        named.join(repeated, ["length", "head", "tail"])
        .where("place > first")
        .select(
            "place.doc",
            "place.text_key",
            F.greatest("place.start", after_first).alias("first"),
            F.expr("place.start + length - 1").alias("last"),
        )
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Per text, the spans joined where they overlap or touch."""
    order = Window.partitionBy(*_TEXT).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.when(F.col("first") <= reach + 1, 0).otherwise(1))
    return (
        opened.withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_TEXT, "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(*_TEXT)
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
    )


def _whole_copies(rows: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """Texts with enough words that a document with a smaller id has as a whole."""
    words = F.aggregate("lines", F.lit(0), lambda total, line: total + line["words"])
    long = texts.where(words >= min_words).select("text_key", "text_check", F.col("doc").alias("first_doc"))
    whole = F.struct(F.lit(0).alias("first"), (F.size("lines") - 1).alias("last"))
    return (
        rows.join(long, ["text_key", "text_check"])
        .where("doc > first_doc")
        .select(*_TEXT, F.array(whole).alias("spans"))
        .dropDuplicates(_TEXT)
    )


def _with_spans(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    spans = repeated_spans(docs, id_col, text_col, min_words)
    spans = Workspace(docs.sparkSession, "line-dedup").stage(spans, "spans")
    whole = docs.select(F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("row"))
    row = F.col("row")
    keyed = whole.select("row", row[id_col].alias("doc"), F.xxhash64(row[text_col]).alias("text_key"))
    kept = F.filter(
        F.split(row[text_col], "\n", -1),
        lambda line, i: ~F.exists("spans", lambda span: i.between(span["first"], span["last"])),
    )
    text = F.when(F.col("spans").isNull(), row[text_col]).otherwise(F.array_join(kept, "\n"))
    # The spans grow with the corpus, so the join never relies on their fitting into a broadcast.
    return keyed.join(spans.hint("merge"), _TEXT, "left").select("row", "spans", text.alias("text"))


def line_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: ``id_col``, the ``text`` without later copies, and the deleted ``spans`` of lines.

    A span has the numbers of its ``first`` and ``last`` line, from 0. Lines
    end at newlines; words are separated by white space. The first occurrence
    by id, then by line, stays. A document that is all copies keeps an empty text, a
    null text stays null, and rows with a null id are left as they are.
    Rows with equal id and text count as one document.
    """
    marked = _with_spans(docs, id_col, text_col, min_words)
    none = F.array().cast(marked.schema["spans"].dataType)
    return marked.select(F.col("row")[id_col].alias(id_col), "text", F.coalesce("spans", none).alias("spans"))


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with the same columns, without later copies of line runs and without documents that are nothing else."""
    marked = _with_spans(docs, id_col, text_col, min_words)
    marked = marked.where(F.col("spans").isNull() | F.col("text").rlike(r"\S"))
    return marked.select(
        *(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns)
    )
