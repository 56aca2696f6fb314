"""Mixing sources to target weights by Pareto order sampling.

Every source has a target number of words.  Its documents first get the whole number of copies nearest to
it; the difference is sampled: documents are ranked by their random odds divided by their odds of
inclusion, and in that order each that still fits gets one copy more, or one less.  Long documents have
higher odds than short ones of their source, as they are more often passed over for not fitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.llm.learning import saved
from homestat.sources.tables import read_table

STEPS = 1 << 16
# Documents of this many words have middling odds of inclusion.
MIDDLE_WORDS = 500


def text_words(text: Column) -> Column:
    """Number of words in a text: runs of anything but ASCII white space. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the rows of ``sources`` the weights in turn, in order of ``source`` with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                     (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add each source's ``target``: its weight's part of ``share`` times all ``source_size``.

    No target exceeds ``most`` times its source's size; what is above is shared again by weight.  That
    fills all sources to one common level per unit of weight, save those that reach their limit below it.
    """
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_first())
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(full), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))))
    levelled = sources.withColumn("level", F.when(level * F.col("weight") <= limit, level))
    return levelled.withColumn("target", F.least(limit, F.col("weight") * F.coalesce(
        F.max("level").over(everything), F.lit(float("inf"))))).drop("level")


def random_share(seed: int) -> Column:
    """A number strictly between 0 and 1, fixed by a document's id and text."""
    return (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def lean(size: Column) -> Column:
    """How much a document's length speaks for its inclusion, from 0 to 1,023. Whole, so that sums are the same on every run."""
    return F.floor(1024 * size / (size + MIDDLE_WORDS))


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Words of each source, and the mean ``lean`` of its words."""
    size = F.col("size")
    return sizes.groupBy("source").agg(F.sum(size).alias("source_size"),
                                       F.coalesce(F.try_divide(F.sum(size * lean(size)), F.sum(size)), F.lit(0.0)).alias("lean"))


def inclusion_odds(size: Column, inclusion: Column, mean_lean: Column) -> Column:
    """A document's own probability of inclusion: between 0 and twice its source's, which is one half at most.

    Over a source, the words expected in the sample are those that the source's ``inclusion`` asks for.
    """
    return inclusion * (1 + (lean(size) - mean_lean) / 1024)


def rank(share: Column, inclusion: Column) -> Column:
    """Random odds over inclusion odds, q, as q / (1 + q): from 0 to 1, smallest first to be taken."""
    return F.coalesce(F.try_divide(share * (1 - inclusion), share * (1 - inclusion) + (1 - share) * inclusion), F.lit(1.0))


def picked(rank: Column, size: Column, passes: Column) -> Column:
    """Whether a document is in the sample: it lies within a pass and is no longer than what the pass had to fill."""
    return (size > 0) & F.exists(passes, lambda p: (rank > p["after"]) & (rank < p["before"]) & (size <= p["missing"]))


def ranked(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents with words of the sources in ``plan``, with their ``rank`` and the plan's columns."""
    return (docs.where("size > 0").withColumnRenamed("source", "from")
            .join(plan, F.col("from").eqNullSafe(F.col("source"))).drop("from")
            .withColumn("rank", rank(F.col("share"), inclusion_odds(F.col("size"), F.col("inclusion"), F.col("lean")))))


def next_pass(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Fill what each source is ``missing`` with documents ranked ``after`` its last pass that are no longer than that.

    The pass ends before the first document that no longer fits, and the next one starts behind it.  Without
    such a document the source is done, and ``after`` is null.  Sizes are first summed over small steps of
    the rank, so only the documents of one step per source are put in order together.  Rows of equal rank
    are the same document repeated; they are taken together.
    """
    fitting = (ranked(docs, plan.where("after is not null")).where("rank > after and size <= missing")
               .select("source", "size", "missing", "rank", F.floor(F.col("rank") * STEPS).alias("step")))
    steps = fitting.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    steps = steps.withColumn("so_far", F.sum("words").over(Window.partitionBy("source").orderBy("step")))
    edge = F.struct("step", (F.col("so_far") - F.col("words")).alias("words"))
    edges = saved(steps.groupBy(F.col("source").alias("of")).agg(
        F.min(F.when(F.col("so_far") > F.col("missing"), edge)).alias("edge"), F.sum("words").alias("all")), "mixing-edges")

    at_edge = fitting.join(edges, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("edge.step")))
    so_far = F.col("edge.words") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    ends = (at_edge.withColumn("so_far", so_far).withColumn("fits", F.col("so_far") <= F.col("missing"))
            .groupBy(F.col("source").alias("at"))
            .agg(F.min(F.when(~F.col("fits"), F.col("rank"))).alias("before"),
                 F.coalesce(F.max(F.when(F.col("fits"), F.col("so_far"))), F.min("edge.words")).alias("taken")))
    done = F.struct("after", F.coalesce("before", F.lit(2.0)).alias("before"), "missing")
    return (plan.join(edges, F.col("source").eqNullSafe(F.col("of")), "left")
            .join(ends, F.col("source").eqNullSafe(F.col("at")), "left")
            .select("source", "source_size", "target", "lean", "whole", "change", "inclusion",
                    (F.col("missing") - F.coalesce("taken", "all", F.lit(0))).alias("missing"), F.col("before").alias("after"),
                    F.when(F.col("all").isNull(), F.col("passes")).otherwise(F.concat("passes", F.array(done))).alias("passes")))


def sampling_plan(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per source: ``whole`` copies of each document, and the sample that gets ``change`` (1 or -1) more.

    The whole copies are those nearest to the target, so at most half of a source is sampled and its other
    documents can make up for a long one that does not fit.  The sample is filled in ``passes`` until no
    document fits; ``closing`` is the rank of one more, if a document's size comes nearer to the words then missing.
    """
    whole = F.coalesce(F.round(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("int")
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    plan = targets.withColumn("whole", whole).select(
        "source", "source_size", "target", "lean", "whole", F.when(rest < 0, -1).otherwise(1).alias("change"),
        F.coalesce(F.try_divide(F.abs(rest), F.col("source_size")), F.lit(0.0)).alias("inclusion"), F.abs(rest).alias("missing"),
        F.lit(-1.0).alias("after"), F.array().cast("array<struct<after:double,before:double,missing:double>>").alias("passes"))
    plan = saved(plan, "mixing-pass")
    while not plan.where("after is not null").isEmpty():
        plan = saved(next_pass(docs, plan), "mixing-pass")

    off = F.abs(F.col("size") - F.col("missing"))
    near = ranked(docs, plan).where((off < F.col("missing")) & ~picked(F.col("rank"), F.col("size"), F.col("passes")))
    closing = (near.groupBy("source", "rank").agg(F.sum("size").alias("size"), F.first("missing").alias("missing"))
               .where(off < F.col("missing")).groupBy(F.col("source").alias("at")).agg(F.min_by("rank", F.struct(off, "rank")).alias("closing")))
    return plan.join(closing, F.col("source").eqNullSafe(F.col("at")), "left").drop("at", "after", "missing")


def with_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 11) -> DataFrame:
    """Add to each document its words ``size``, its source's ``source_size`` and ``target``, and its ``copies``.

    Null is a source of its own.  Documents without words are in the mix as often as their source's whole
    copies.  The same documents get the same copies on every run, in any order.  All are fields of a struct
    column ``mix``, so columns of the input may have any names.
    """
    sizes = saved(docs.select("source", text_words(F.col("text")).alias("size"), random_share(seed).alias("share")), "mixing")
    targets = saved(source_targets(cycled_weights(source_sizes(sizes), weights), share, most), "mixing-targets")
    plan = saved(sampling_plan(sizes, targets), "mixing-plan").select(F.struct("*").alias("plan"))
    size = F.col("size")
    at = F.col("rank")
    sampled = picked(at, size, F.col("plan.passes")) | F.coalesce((at == F.col("plan.closing")) & (size > 0), F.lit(False))
    mix = F.struct(size.alias("size"), F.col("plan.source_size"), F.col("plan.target"),
                   (F.col("plan.whole") + F.col("plan.change") * sampled.cast("int")).alias("copies"))
    # Words are counted once per text, before the many uses of their number.
    own = docs.select(F.struct("*").alias("doc"), "source", text_words(F.col("text")).alias("size"), random_share(seed).alias("share"))
    placed = own.join(plan, F.col("source").eqNullSafe(F.col("plan.source"))).withColumn(
        "rank", rank(F.col("share"), inclusion_odds(size, F.col("plan.inclusion"), F.col("plan.lean"))))
    return placed.select("doc", mix.alias("mix"))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as many times as it has copies, with its columns as they are."""
    copies = F.explode(F.array_repeat("doc", F.col("mix.copies")))
    return with_copies(docs, **settings).select(copies.alias("doc")).select("doc.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of every document: sources weigh 5, 2 and 1 in turn and share 1.5 times all words."""
    mixed = with_copies(read_table(spark, base_dir, "documents"))
    return mixed.select("doc.doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
