"""What each text filter removes, in every order in which the filters could be applied.

A document is fully described by its mask: the set of filters it fails.  Documents are counted once per part and
mask, and only these few counts meet the orders.  In lexicographic order, all orders that start with the same
filters stand next to each other, so the orders in which a mask is removed at a given step form intervals of ranks.
A mask's count is added where an interval starts and taken off where it ends; a running sum over the ranks then
gives the figures of every order.

A null text counts as empty, and a null part as an empty string.  Documents without an id are never copies of another
one.  An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: The filter that a text fails if a document with a smaller id says the same.
COPY = "E"
LETTERS = "ABCDE"
COUNTS = ("removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at nothing but the text."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _bit(letter: str) -> int:
    return 1 << LETTERS.index(letter)


def masks(documents: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents by part and mask: n, and how many of them are labelled as good and as toxic.

    Copies are told by a hash of the whole text.  They are added up for each text and part before texts are compared,
    so one text may make up any share of the table.  A document with several labels is good or toxic if one says so.
    """
    text = F.coalesce("text", F.lit(""))
    fails = sum((F.when(failed, _bit(letter)).otherwise(0) for letter, failed in failures(text).items()), F.lit(0))
    rows = documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                            fails.alias("mask"), F.unhex(F.sha2(text, 256)).alias("text_key"))
    marks = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))))
    ids = rows.join(marks, "doc_id", "left").groupBy("doc_id", "text_key", "part", "mask").agg(
        F.count(F.lit(1)).alias("n"), *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("good", "toxic")))
    named = F.col("doc_id").isNotNull()
    texts = ids.groupBy("text_key", "part", "mask", named.alias("named")).agg(
        F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic")),
        F.min(F.when(named, F.struct("doc_id", "n", "good", "toxic"))).alias("first"))
    # The smallest id of a text may lie in another part.
    leads = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("text_key"))
    originals = [F.when(~F.col("named"), F.col(c)).when(leads, own).otherwise(0).alias(f"{c}_kept")
                 for c, own in (("n", F.col("first.n")), ("good", F.col("first.n") * F.col("first.good")),
                                ("toxic", F.col("first.n") * F.col("first.toxic")))]
    split = texts.select("part", "mask", "n", "good", "toxic", *originals).select("part", F.inline(F.array(
        F.struct("mask", *(F.col(f"{c}_kept").alias(c) for c in ("n", "good", "toxic"))),
        F.struct((F.col("mask") + _bit(COPY)).alias("mask"),
                 *((F.col(c) - F.col(f"{c}_kept")).alias(c) for c in ("n", "good", "toxic"))))))
    return split.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic"))).where("n > 0")


def rank_intervals() -> list[tuple[int, int, bool, int, int]]:
    """(mask, step, whether it was removed before, first rank, rank after the last) wherever a mask fails a step's filter.

    The i-th possible start of an order, of ``step`` filters, covers the ranks from i * (rest)! on.
    """
    found = []
    for step in range(1, len(LETTERS) + 1):
        width = factorial(len(LETTERS) - step)
        for i, start in enumerate(permutations(LETTERS, step)):
            before = sum(map(_bit, start[:-1]))
            found += [(mask, step, bool(mask & before), i * width, (i + 1) * width)
                      for mask in range(1 << len(LETTERS)) if mask & _bit(start[-1])]
    return found


def order_effects(counted: DataFrame) -> DataFrame:
    """From counts by part and mask to one row per part, order of filters and step."""
    spark: SparkSession = counted.sparkSession
    intervals = spark.createDataFrame(rank_intervals(), "mask int, step int, late boolean, start int, stop int")
    here, alone = ~F.col("late"), F.col("mask").isin([_bit(x) for x in LETTERS])
    changes = counted.join(F.broadcast(intervals), "mask").select("part", "step", "start", "stop", *(
        F.when(when, F.col(n)).otherwise(0).alias(name) for name, when, n in (
            ("removed", here, "n"), ("redundant", ~here, "n"), ("unique_fails", alone, "n"),
            ("good_lost", here, "good"), ("toxic_lost", here, "toxic"))))
    ends = changes.select("part", "step", F.inline(F.array(
        F.struct(F.col("start").alias("rank"), *COUNTS),
        F.struct(F.col("stop").alias("rank"), *((-F.col(c)).alias(c) for c in COUNTS)))))
    orders = ["".join(p) for p in permutations(LETTERS)]
    totals = counted.groupBy("part").agg(F.sum("n").alias("total"))
    places = (totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))).alias("step"))
              .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"),
                      *(F.lit(0).cast("long").alias(c) for c in COUNTS)))
    sums = ends.where(F.col("rank") < len(orders)).unionByName(places).groupBy("part", "step", "rank").agg(
        *(F.sum(c).alias(c) for c in COUNTS)).join(totals, "part")
    along = Window.partitionBy("part", "step").orderBy("rank")
    steps = sums.select("part", "step", "rank", "total", *(F.sum(c).over(along).alias(c) for c in COUNTS))
    order = F.element_at(F.array(*map(F.lit, orders)), F.col("rank") + 1)
    steps = steps.withColumn("filter_order", order).withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("removed").over(so_far)).alias("kept"), *COUNTS,
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """The effect of each filter at each step of each order, for each value of ``part``.

    Returns part, filter_order, step, kept (after the step), removed (by it), redundant (failing its filter, but removed
    before), unique_fails (failing its filter only), good_lost and toxic_lost (removed by the step with such a label) and
    shapley (what the step's filter removes, added up over all orders).
    """
    return order_effects(masks(documents, labels, part))
