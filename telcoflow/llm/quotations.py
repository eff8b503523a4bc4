"""Quoted passages linked to the messages they come from, giving reply-ordered conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcoflow.llm.common import durable, let

QUOTE_MARKS = r"^(?:[ \t]*>)+ ?"
#: Numbers of neighbouring lines that are looked up as a whole.
RUNS = (1, 2, 4, 8)


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, QUOTE_MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def _digest(line: Column) -> Column:
    """Hash of a line's words without quote marks, letter case and spacing; NULL for a line without words."""
    words = F.lower(F.btrim(F.regexp_replace(F.regexp_replace(line, QUOTE_MARKS, ""), r"\s+", " ")))
    return F.when(words != "", F.xxhash64(words))


def _runs(text: Column) -> Column:
    """`level, place, width, digest` of all runs of neighbouring lines of one quote level; lines without words are left out."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(_level(line).alias("level"), i.alias("i"), _digest(line).alias("digest")))
    ordered = F.sort_array(F.filter(lines, lambda line: line["digest"].isNotNull()))

    def of_width(lines: Column, width: int) -> Column:
        def run(line: Column, i: Column) -> Column:
            digest = F.xxhash64(F.lit(width), *(F.get(lines, i + k)["digest"] for k in range(width)))
            whole = F.get(lines, i + width - 1)["level"] == line["level"]
            return F.when(whole, F.struct(line["level"].alias("level"), i.alias("place"), F.lit(width).alias("width"), digest.alias("digest")))

        return F.array_compact(F.transform(lines, run))

    return let(ordered, lambda lines: F.concat(*(of_width(lines, width) for width in RUNS)))


def link_quotations(messages: DataFrame) -> DataFrame:
    """`conv_id, turn, level, source_turn, lines`: the earlier messages that each quote level was taken from.

    A quoted line belongs to the latest earlier message of the conversation that holds it as its own text, together
    with as many of its neighbours as any does. `lines` counts the lines found there.
    """
    runs = messages.where("turn is not null").select("conv_id", "turn", F.xxhash64("text").alias("message"), F.explode(_runs(F.col("text"))).alias("run"))
    before = Window.partitionBy("conv_id", "run.digest").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    source = F.max(F.when(F.col("run.level") == 0, F.col("turn"))).over(before)
    found = runs.select("conv_id", "turn", "message", "run.*", source.alias("source_turn")).where("level > 0 and source_turn is not null")
    lines = found.withColumn("line", F.explode(F.sequence("place", F.col("place") + F.col("width") - 1)))
    best = lines.groupBy("conv_id", "turn", "message", "level", "line").agg(F.max(F.struct("width", "source_turn"))["source_turn"].alias("source_turn"))
    return best.groupBy("conv_id", "turn", "level", "source_turn").agg(F.count("*").alias("lines"))


def _depths(parents: DataFrame) -> DataFrame:
    """`conv_id, turn, root_turn, depth`, by jumping to the parent's parent; messages that reached their root rest."""
    answers = F.col("parent_turn").isNotNull()
    now = durable(parents.select("conv_id", "turn", F.coalesce("parent_turn", "turn").alias("root_turn"), answers.cast("long").alias("depth"), answers.alias("open")))
    while not (pending := now.where("open")).isEmpty():
        above = now.select("conv_id", F.col("turn").alias("root_turn"), F.col("root_turn").alias("next"), F.col("depth").alias("more")).where("more > 0")
        joined = pending.join(above, ["conv_id", "root_turn"], "left")
        depth = F.col("depth") + F.coalesce("more", F.lit(0))
        moved = joined.select("conv_id", "turn", F.coalesce("next", "root_turn").alias("root_turn"), depth.alias("depth"), F.col("next").isNotNull().alias("open"))
        now = durable(now.where("not open").union(moved))
    return now.drop("open")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order without their quotes: `conv_id, root_turn, depth, turn, parent_turn, role, text`.

    A message replies to the source of its outermost quote level that can be linked; among several sources the one
    with most quoted lines counts, then the latest. `depth` is the number of replies between a message and the
    one that began its thread, `root_turn`. `text` keeps the unquoted lines; `quoted_lines` counts the others. Messages without `turn`
    can't be ordered: they stand alone, as do those without linkable quotes. Repeated rows are merged.
    """
    messages = messages.select("conv_id", "turn", "role", "text").distinct()
    links = link_quotations(messages)
    best = F.max(F.struct(-F.col("level"), "lines", "source_turn"))["source_turn"]
    parents = links.groupBy("conv_id", "turn").agg(best.alias("parent_turn"))
    threads = _depths(messages.select("conv_id", "turn").where("turn is not null").distinct().join(parents, ["conv_id", "turn"], "left"))
    lines = F.split("text", "\n")
    own = F.filter(lines, lambda line: _level(line) == 0)
    clean = messages.withColumns({"text": F.btrim(F.array_join(own, "\n"), F.lit("\n ")), "quoted_lines": F.size(lines) - F.size(own)})
    found = clean.join(threads, ["conv_id", "turn"], "left").join(parents, ["conv_id", "turn"], "left")
    columns = ("conv_id", "root_turn", "depth", "turn", "parent_turn", "role", "text", "quoted_lines")
    return found.select(*columns).orderBy("conv_id", "root_turn", "depth", "turn", "role", "text")
