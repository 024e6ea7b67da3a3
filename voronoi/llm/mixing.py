"""Mixing sources to target weights by Pareto order sampling.

A source's share of the mix is a number of words. Every document first gets the
whole copies that are certain; the fraction left over is its inclusion
probability for one more copy. Documents are ranked by random odds divided by
inclusion odds, and each source takes documents in that order until its words
are reached. The random number of a document is a hash of its id and text, so the same
input always gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voronoi.llm.storage import stored

# Words are maximal runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Ranks are summed in this many steps per level, so no task sorts a whole source.
_STEPS = 4096


def source_targets(totals: DataFrame, weights: tuple[float, ...], budget: float,
                   most_copies: int) -> DataFrame:
    """Words each source contributes: ``of, source_size, preferred, target``.

    Sources in code point order, null last, take the weights in turn. They share
    ``budget`` times all words by weight; no target exceeds ``most_copies`` times
    the source's own words, and what is cut off is shared again by weight. The
    table has one row per source, so the ordered windows see only those rows.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.withColumn("turn", (F.row_number().over(order) - 1) % len(weights))
    ranked = ranked.withColumn("weight", F.get(cycle, F.col("turn"))) \
        .withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
    # Sources reach their limit in the order of limit per weight. ``level`` is the
    # share per unit of weight if all sources before this one are at their limit.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * budget
             - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = ranked.withColumn("level", level)
    free = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))
    share = F.max(free).over(everything) * F.col("weight")
    return levelled.select(F.col("source").alias("of"), "source_size", "preferred",
                           F.least("most", share).alias("target"))


def _place_in_ranking(rows: DataFrame, sources: DataFrame, most_copies: int) -> DataFrame:
    """Rows with their source's columns, the ``whole`` copies that are certain, and ``rank``, from 0 to 1.

    ``rank`` orders the documents that can get one more copy; it is null for the others.
    """
    expected = F.least(
        F.lit(float(most_copies)),
        F.coalesce(F.try_divide(F.col("target") * F.col("_preference"), "preferred"), F.lit(0.0)))
    # A number strictly between 0 and 1.
    odds = (F.shiftrightunsigned("_draw", 12) + 0.5) / float(1 << 52)
    chance = F.col("expected") - F.col("whole")
    # Random odds over inclusion odds, brought to 0..1 without changing the order.
    rank = odds * (1 - chance) / (odds * (1 - chance) + (1 - odds) * chance)
    # ``sources`` is stored and has one row per source: Spark broadcasts it if it is small.
    return rows.join(sources, F.col("_source").eqNullSafe(F.col("of"))) \
        .withColumn("expected", expected).withColumn("whole", F.floor("expected")) \
        .withColumn("rank", F.when(F.col("whole") < most_copies, rank)).drop("expected")


def _last_taken(ranked: DataFrame) -> DataFrame:
    """``in_source, last``: the last document in each source's ranking that the mix takes.

    Words are first summed in many steps of the ranking. Only the step in which the target is
    reached is ordered document by document, so no task sorts a whole source.
    """
    ranked = ranked.withColumn("step", F.least(F.floor(F.col("rank") * _STEPS), F.lit(_STEPS - 1)))
    by_source = Window.partitionBy("in_source")
    running = by_source.orderBy(F.col("in_step").asc_nulls_first())
    steps = ranked.groupBy(F.col("of").alias("in_source"), F.col("step").alias("in_step")).agg(
        F.sum(F.when(F.col("rank").isNotNull(), F.col("_size")).otherwise(0)).alias("words"),
        F.sum(F.col("whole") * F.col("_size")).alias("certain"))
    steps = steps.withColumn("before", F.sum("words").over(running) - F.col("words")) \
        .withColumn("certain", F.sum("certain").over(by_source))
    placed = ranked.where(F.col("rank").isNotNull()).join(
        steps, F.col("of").eqNullSafe(F.col("in_source")) & (F.col("step") == F.col("in_step"))) \
        .withColumn("rest", F.col("target") - F.col("certain"))
    before_cut = placed.where("before + words <= rest")
    within = Window.partitionBy("in_source", "step").orderBy("rank", "_draw", "_size") \
        .rowsBetween(Window.unboundedPreceding, 0)
    cut = placed.where("before < rest and before + words > rest") \
        .withColumn("upto", F.col("before") + F.sum("_size").over(within)) \
        .where(F.col("upto") - F.col("_size") / 2 <= F.col("rest")).drop("upto")
    return before_cut.unionByName(cut).groupBy("in_source").agg(
        F.max(F.struct("rank", "_draw", "_size")).alias("last"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2),
                budget: float = 1.5, most_copies: int = 2, seed: int = 17,
                preference: str | None = None) -> DataFrame:
    """``documents`` with ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document, from 0 to ``most_copies``.
    ``preference`` names a column of positive numbers; a document's expected
    copies are in proportion to it within its source (missing or not positive:
    1). Without it all documents of a source are equally likely.

    Each source's words differ from its target by at most half of one document, the
    last one taken. A null text has no words. A null source is a source of its own. Null and repeated
    ids are told apart by their texts. Rows that repeat both id and text get the same number of copies
    and count as one document in the limit above. An empty table gives an empty mix. Columns named like the
    results are replaced.
    """
    wanted = F.lit(1.0) if preference is None else F.coalesce(
        F.when(F.col(preference) > 0, F.col(preference).cast("double")), F.lit(1.0))
    keys = {
        "_draw": F.xxhash64(F.lit(seed), "doc_id", "text"), "_source": F.col("source").cast("string"),
        "_size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_preference": wanted}
    sizes = stored(documents.select(*[c.alias(n) for n, c in keys.items()]), "document-sizes")
    totals = sizes.groupBy(F.col("_source").alias("source")).agg(
        F.sum("_size").alias("source_size"),
        F.sum(F.col("_size") * F.col("_preference")).alias("preferred"))
    sources = stored(source_targets(totals, weights, budget, most_copies), "source-targets")
    cuts = _last_taken(_place_in_ranking(sizes, sources, most_copies))
    sources = stored(sources.join(cuts, F.col("of").eqNullSafe(F.col("in_source")), "left")
                     .drop("in_source"), "source-cuts")

    results = ("size", "source_size", "target", "copies")
    kept = [c for c in documents.columns if c not in results]
    extra = F.coalesce(F.struct("rank", "_draw", "_size") <= F.col("last"), F.lit(False)) \
        & F.col("rank").isNotNull()
    # Packed in one column, the documents' columns cannot clash with those of the ranking.
    packed = documents.select(F.struct(*kept).alias("_document"),
                              *[c.alias(n) for n, c in keys.items()])
    return _place_in_ranking(packed, sources, most_copies).select(
        *[F.col("_document")[c].alias(c) for c in kept], F.col("_size").alias("size"), "source_size", "target",
        (F.col("whole") + extra.cast("long")).alias("copies"))
