"""Removal of repeated runs of lines, however they are spread over the documents.

A document is the sequence of its non-blank lines, each named by a hash of its words, so white space makes no
difference.  Prefix doubling names the runs of 2, 4, 8, ... lines from every position, and counts their words.  From
these names follows, for every position, the name of the shortest run from there on (and, read backwards, up to
there) that has ``min_words`` words.  Positions that share such a name are one interval of the suffix array with a
common prefix of that many words.  The runs of an interval other than the first one are copies; together they cover
exactly the later copies of all maximal repeated runs of ``min_words`` words or more.  Sorting suffixes any deeper
would not change what is removed, so the doubling stops there, and it needs no shuffle because a document's lines
lie in one row.

All of it is built-in DataFrame functions.  Documents are told apart by doc_id and text, so repeated rows keep the
same text, and a null doc_id is an id like any other.  Null and blank texts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.groups import saved

_SPACES = "[\\\\x20\\\\x09-\\\\x0D]+"


def _runs(documents: DataFrame, min_words: int) -> DataFrame:
    """The shortest run of ``min_words`` words from each line on, and up to it: name, and its first and last line."""
    levels = max(1, (min_words - 1).bit_length())
    df = documents.select("doc_id", "text_key", F.posexplode(F.array("lines", F.reverse("lines"))).alias("backwards", "lines")).select(
        "doc_id", "text_key", "backwards", F.size("lines").alias("n"), F.expr("transform(lines, l -> l.line)").alias("at"),
        F.expr("transform(lines, l -> l.name)").alias("names0"), F.expr("transform(lines, l -> l.words)").alias("sizes0"))
    for k in range(1, levels):
        step = 1 << (k - 1)
        halves = "slice({0}, 1, greatest(size({0}) - {1}, 0)), slice({0}, {1} + 1, greatest(size({0}) - {1}, 0))"
        df = df.withColumn(f"names{k}", F.expr(f"zip_with({halves.format(f'names{k - 1}', step)}, (a, b) -> xxhash64(a, b))"))
        df = df.withColumn(f"sizes{k}", F.expr(f"zip_with({halves.format(f'sizes{k - 1}', step)}, (a, b) -> a + b)"))
    names, sizes = (", ".join(f"{kind}{k}" for k in range(levels)) for kind in ("names", "sizes"))
    df = df.select("doc_id", "text_key", "backwards", "n", "at", F.expr(f"array({names})").alias("names"),
                   F.expr(f"array({sizes})").alias("sizes"))
    steps = ", ".join(str(k) for k in reversed(range(levels)))
    longest_below = f"""aggregate(array({steps}),
        named_struct('name', cast(backwards as bigint), 'lines', 0, 'words', 0L),
        (run, k) -> if(coalesce(run.words + get(get(sizes, k), i + run.lines) < {min_words}, false),
            named_struct('name', xxhash64(run.name, get(get(names, k), i + run.lines)),
                         'lines', run.lines + shiftleft(1, k),
                         'words', run.words + get(get(sizes, k), i + run.lines)),
            run),
        run -> if(i + run.lines < n, named_struct(
            'name', xxhash64(run.name, get(names[0], i + run.lines)),
            'a', get(at, i), 'b', get(at, i + run.lines)), null))"""
    starts = "if(n > 0, sequence(0, n - 1), cast(array() as array<int>))"
    runs = df.select("doc_id", "text_key", "backwards", F.explode(F.expr(f"transform({starts}, i -> {longest_below})")).alias("run"))
    # A run of one line is the same in both directions.
    return runs.where("run is not null and (backwards = 0 or run.a <> run.b)").select(
        "doc_id", "text_key", F.col("run.name").alias("name"), F.least("run.a", "run.b").alias("first"),
        F.greatest("run.a", "run.b").alias("last"))


def repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, text_key, first, last): the lines of each document that are later copies, as stretches apart.

    The first copy is the one with the smallest doc_id, then line.
    """
    words = f"transform(split(text, '\\n'), l -> filter(split(l, '{_SPACES}'), w -> w <> ''))"
    lines = F.expr(f"""filter(transform({words}, (l, i) -> named_struct(
        'line', i, 'name', xxhash64(l), 'words', cast(size(l) as bigint))), l -> l.words > 0)""")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), lines.alias("lines"))
    runs = saved(_runs(texts, min_words))
    place = F.struct("doc_id", "text_key", "first", "last")
    originals = (runs.groupBy("name").agg(F.min(place).alias("original"), F.max(place).alias("latest"))
                 .where(~F.col("original").eqNullSafe(F.col("latest"))).drop("latest"))
    same = F.col("doc_id").eqNullSafe(F.col("original.doc_id")) & (F.col("text_key") == F.col("original.text_key"))
    copies = (runs.join(originals, "name").where(~place.eqNullSafe(F.col("original")))
              .withColumn("first", F.when(same, F.greatest("first", F.col("original.last") + 1)).otherwise(F.col("first")))
              .where("first <= last").groupBy("doc_id", "text_key", "first").agg(F.max("last").alias("last")))
    return copies


def _stretches(copies: DataFrame) -> DataFrame:
    """Join what overlaps or touches: one row a document, with an array of (first, last)."""
    return copies.selectExpr(
        "doc_id", "text_key", "first", "last",
        "max(last) over (partition by doc_id, text_key order by first rows between unbounded preceding and 1 preceding) as before"
    ).selectExpr(
        "doc_id", "text_key", "first", "last",
        "sum(if(first <= before + 1, 0, 1)) over (partition by doc_id, text_key order by first) as stretch"
    ).groupBy("doc_id", "text_key", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).groupBy(
        "doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("removed"))


def remove_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut later copies of repeated runs of lines out of ``text``; all columns stay.

    Adds removed: the stretches of lines cut out, as (first, last) counted from 0, or null.
    """
    if "removed" in documents.columns:
        documents = documents.drop("removed")
    found = _stretches(repeated_runs(documents, min_words)).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), "removed")
    kept = F.expr("array_join(filter(split(text, '\\n'), (l, i) -> not exists(removed, r -> i between r.first and r.last)), '\\n')")
    return (documents.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key")), "left")
            .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept))
            .drop("_doc_id", "_text_key"))
