"""Mix sources to target weights, repeating small sources a bounded number of times.

The budget (all words of the input) is shared among the sources by weight.  A
source can give at most ``max_epochs`` times its own words; what it cannot
take is shared again among the others by weight, until no source is above its
limit.  Whole repetitions take every document; the fraction that remains takes
documents in a seeded order until their words meet it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from flightlake.session import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_filled(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Sources are taken by the share at which they reach their limit: a source
    is held at its limit if the level that the rest could have is at or above
    it.  One row per source passes through one task, never the documents.
    """
    cap = F.col("source_size") * max_epochs
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), zero))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), zero)))
    filled = sources.withColumn("level", level).withColumn("held", F.col("level") >= cap / F.col("weight"))
    final = F.max(F.when(~F.col("held"), F.struct(-cap / F.col("weight"), "level"))).over(everything)["level"]
    return (filled.withColumn("final", final)
            .withColumn("target", F.when(F.col("held"), cap.cast("double")).otherwise(F.col("final") * F.col("weight")))
            .drop("level", "held", "final"))


def mixing_plan(sizes: DataFrame, max_epochs: int = 3, seed: int = 17, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source of (source, size, draw): its target, its whole
    repetitions, and the last draw that is repeated once more.

    The last draw is found in two steps: among 4,096 ranges of draws by their
    sums, then among the rows of one range.  So no task sees a whole source.
    """
    sums = written(sizes.groupBy("source", F.shiftright("draw", 52).alias("range")).agg(F.sum("size").alias("size")),
                   "mixing_sums")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    sources = (sums.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(order)).withColumn("weight", weight).drop("place"))
    size, target = F.col("source_size"), F.col("target")
    plan = (water_filled(sources, max_epochs)
            .withColumn("whole", F.when(size > 0, F.floor(target / size)).otherwise(0))
            .withColumn("rest", target - F.col("whole") * size))
    plan = written(plan, "mixing_targets")

    by_range = Window.partitionBy("source").orderBy("range")
    before = sums.withColumn("before", F.sum("size").over(by_range) - F.col("size"))
    p, b, s = plan.alias("p"), before.alias("b"), sizes.alias("s")
    edge = (b.join(p, F.col("b.source").eqNullSafe(F.col("p.source")))
            .where("rest > before AND rest <= before + size")
            .select(F.col("b.source").alias("source"), "range", "before", "rest").alias("e"))
    by_draw = Window.partitionBy("source").orderBy("draw")
    last = (s.join(edge, F.col("s.source").eqNullSafe(F.col("e.source")) & (F.shiftright("draw", 52) == F.col("range")))
            .select("s.source", "draw", "size", "before", "rest", "range")
            .withColumn("upto", F.col("before") + F.sum("size").over(by_draw))
            .groupBy("source").agg(
                F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("draw"))).alias("taken_draw"),
                (F.shiftleft(F.first("range"), 52) - 1).alias("earlier_draw"))
            .select("source", F.coalesce("taken_draw", "earlier_draw").alias("last_draw")).alias("l"))
    return written(p.join(last, F.col("p.source").eqNullSafe(F.col("l.source")), "left").select("p.*", "last_draw"),
                   "mixing_plan")


def with_repetitions(docs: DataFrame, max_epochs: int = 3, seed: int = 17,
                     weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Rows of (row, size, source_size, target, repetitions), where ``row``
    holds the document's own columns.

    Weights go round over the sources in code-point order, a null source
    last.  Documents without words (null texts too) follow their draw like the
    others and add nothing.  The same input and seed give the same result.
    """
    drawn = docs.select(F.struct("*").alias("row"), "source", n_words(F.col("text")).alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    sizes = written(drawn.select("source", "size", "draw"), "mixing_sizes")
    plan = mixing_plan(sizes, max_epochs, seed, weights).alias("p")
    d = drawn.alias("d")
    again = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)).cast("int")
    return (d.join(plan, F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("row", "size", "source_size", "target", (F.col("whole") + again).cast("int").alias("repetitions")))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it."""
    taken = with_repetitions(docs, **options).where("repetitions > 0")
    return taken.select(F.explode(F.expr("array_repeat(row, repetitions)")).alias("row")).select("row.*")
