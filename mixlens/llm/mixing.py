"""Mix sources to target weights by capped water-filling, with DataFrame operations only.

Each source should fill its weight's share of the mix, but no source is
repeated more often than a maximum number of epochs. Sources that would need
more are held at that maximum, and what they leave is shared among the others
by weight until none is above its maximum. A source's target then fixes how
often each of its documents is taken: a whole number of times, plus once more
for a seeded random part of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixlens.llm.work import saved
from mixlens.sources.tables import read_table

WEIGHTS = (5, 2, 1)    # by code point order of the source names, repeating
MAX_EPOCHS = 3
SEED = 17
SLICES = 1 << 10       # of the draws' range; one slice of a source is ordered in one task


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to (source, source_size), one row per source.

    The targets add up to the sum of all sizes. A source stops at
    ``max_epochs`` times its size; walking the sources from the smallest
    maximum per weight gives the level at which the rest can all be served.
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_epochs))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, Window.unboundedFollowing)
    all_rows = by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The share per weight if exactly the sources before this one are held at their maximum;
    # the first source that it does not lift above its own maximum has the right one.
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    fitting = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.first(fitting, ignorenulls=True).over(all_rows))
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def draw_of(size: str, seed: int = SEED) -> Column:
    """A document's place in the seeded random order, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", size), 1)


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per source: source_size, target, whole repetitions, and the draw up to which one more is taken.

    ``sized`` has source, size and draw. What a source needs beyond whole
    repetitions is filled in draw order. Sums per slice of the draws' range
    find the slice where it is reached, so only that slice's documents are
    ordered, however large the source.
    """
    sources = saved(water_fill(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
                    .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
                    .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
                    .withColumn("key", F.xxhash64("source", F.col("source").isNull())), "sources")
    bits = 63 - (SLICES.bit_length() - 1)
    sliced = sized.withColumn("slice", F.shiftright("draw", bits)).withColumn(
        "key", F.xxhash64("source", F.col("source").isNull()))
    in_order = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    reached = saved(sliced.groupBy("key", "slice").agg(F.sum("size").alias("in_slice"))
                    .withColumn("before", F.sum("in_slice").over(in_order) - F.col("in_slice"))
                    .join(sources.select("key", "rest"), "key")
                    .filter((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("in_slice")))
                    .select("key", "slice", (F.col("rest") - F.col("before")).alias("missing")), "slices")
    so_far = F.sum("size").over(Window.partitionBy("key").orderBy("draw", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0))
    cuts = (sliced.join(reached, ["key", "slice"]).withColumn("middle", so_far - F.col("size") / 2)
            .groupBy("key").agg(F.coalesce(F.max(F.when(F.col("middle") <= F.col("missing"), F.col("draw"))),
                                           F.shiftleft(F.max("slice"), bits) - 1).alias("cut")))
    return (sources.join(cuts, "key", "left")
            .select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")))


def with_repetitions(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
                     seed: int = SEED) -> DataFrame:
    """``docs`` with __size, __source_size, __target and __times, how often the mix takes the row.

    A null source is a source of its own; a null text has size 0. Only ids,
    sources and sizes are shuffled, and the plan has one row per source.
    """
    sized = docs.withColumn("__size", word_count("text")).withColumn("__draw", draw_of("__size", seed))
    narrow = saved(sized.select("doc_id", "source", F.col("__size").alias("size"), F.col("__draw").alias("draw")), "sizes")
    plan = saved(mixing_plan(narrow, weights, max_epochs), "plan")
    plan = plan.select(*(F.col(c).alias(f"__{c}") for c in plan.columns))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("__times", F.col("__whole") + (F.col("__draw") <= F.col("__cut")).cast("int")))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
                  seed: int = SEED) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, all columns, each as often as the mix takes it."""
    mixed = with_repetitions(docs, weights, max_epochs, seed).withColumn(
        "__copy", F.explode(F.array_repeat(F.lit(0), F.col("__times"))))
    return mixed.drop(*(name for name in mixed.columns if name not in docs.columns))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return with_repetitions(docs).select(
        "doc_id", F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"), (F.col("__size") * F.col("__times")).alias("taken"))
