"""Mix the sources of a corpus to target weights by temperature.

Every source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (shares as they are), and scaled to sum to 1.  The exponent
is found by narrowing an interval until the mixture's entropy meets a target; it
is raised where a small source would have to be repeated more often than
allowed.

The weights are realised within a token budget, by default the smallest one that
reads every document at least once.  A source is read in blocks, each a full pass
over its documents in an order of its own; the last block stops where the
source's share of the budget is reached.  So a source with a budget of 2.3 times
its tokens gives every document twice and 30% of its tokens a third time.

Each copy of a document has a position between 0 and 1 in the mixture.  A source's
blocks follow each other from 0 to 1, so a reader that goes by position meets all
sources at their weights from start to end.

Only DataFrame operations are used.  A source of any size is split into
``SLOTS`` slots by the documents' hashes: slot totals tell where a block stops,
and only the slot that the stop falls in is looked at row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.storage import BROADCAST_ROWS, saved

#: Target entropy as a share of the way from the natural mixture to an even one, and the most passes over a source.
EVENNESS, MAX_PASSES = 0.3, 4.0
SLOTS, GRID, ROUNDS = 4096, 32, 4


def tokens(text: Column) -> Column:
    """Words of a text: the white space runs within it plus one; 0 for a null or blank text."""
    plain = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(plain == "", F.lit(0)).otherwise(F.length(plain) - F.length(F.translate(plain, " ", "")) + 1).cast("long")


def _narrow(sources: DataFrame, measure, target: float, rising: bool) -> float:
    """The exponent in [0, 1] at which ``measure`` meets ``target``.

    Each round evaluates a grid of exponents in one pass over the sources and keeps
    the interval that holds the target.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        grid = [low + (high - low) * k / GRID for k in range(GRID + 1)]
        values = sources.agg(*[measure(x).alias(f"v{k}") for k, x in enumerate(grid)]).first()
        inside = [k for k, v in enumerate(values) if (v <= target if rising else v >= target)]
        last = min(max(inside, default=0), GRID - 1)
        low, high = grid[last], grid[last + 1]
    return high if rising else low


def weights(sources: DataFrame, evenness: float = EVENNESS, max_passes: float = MAX_PASSES, budget: int | None = None) -> DataFrame:
    """``sources(source, tokens)`` with the columns ``weight`` and ``passes``.

    ``weight`` is the source's share of the mixture, ``passes`` how often it is read
    to fill ``budget`` tokens; without a budget the least-read source is read once
    and no source more than ``max_passes`` times.  A source without tokens has no
    weight and is read once.
    """
    some = sources.where("tokens > 0")
    total, count = some.agg(F.sum("tokens"), F.count("*")).first()
    if not total:
        return sources.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(1.0).alias("passes"))
    some = some.withColumn("share", F.col("tokens") / F.lit(float(total)))

    def power(x: float) -> Column:
        return F.exp(F.log("share") * x)

    def entropy(x: float) -> Column:
        return F.log(F.sum(power(x))) - x * F.sum(power(x) * F.log("share")) / F.sum(power(x))

    def spread(x: float) -> Column:
        """Passes over the most repeated source for one over the least repeated."""
        return F.exp((1 - x) * (F.log(F.max("share")) - F.log(F.min("share"))))

    natural = some.agg(entropy(1.0)).first()[0]
    exponent = _narrow(some, entropy, natural + evenness * (math.log(count) - natural), rising=False)
    if some.agg(spread(exponent)).first()[0] > max_passes:
        exponent = _narrow(some, lambda x: -spread(x), -max_passes, rising=True)
    scale, least = some.agg(F.sum(power(exponent)), F.min(power(exponent) / F.col("tokens"))).first()
    per_weight = float(budget) / scale if budget is not None else 1 / least
    raised = F.exp(F.log(F.col("tokens") / F.lit(float(total))) * exponent)
    filled = F.col("tokens") > 0
    return sources.select("source", "tokens", F.when(filled, raised / F.lit(scale)).otherwise(0.0).alias("weight"),
                          F.when(filled, raised * F.lit(per_weight) / F.col("tokens")).otherwise(1.0).alias("passes"))


def _place() -> Column:
    """Where a document stands in its source's order."""
    return F.xxhash64("source", "doc_id", F.lit("place"))


def _slot() -> Column:
    return F.shiftright("place", 64 - (SLOTS - 1).bit_length())


def stops(docs: DataFrame, evenness: float = EVENNESS, max_passes: float = MAX_PASSES, budget: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and per source its ``weight``, its ``passes``, the number of
    ``full`` blocks and ``last``, the place up to which the partial block reads."""
    sized = saved(docs.select("doc_id", "source", tokens(F.col("text")).alias("n_tokens")).withColumn("place", _place()), "mixing-sizes")
    slots = saved(sized.groupBy("source", _slot().alias("slot")).agg(F.sum("n_tokens").alias("tokens")), "mixing-slots")
    sources = saved(slots.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mixing-sources")
    full = F.floor(F.col("passes") + 1e-9)
    sources = saved(weights(sources, evenness, max_passes, budget).select(
        F.col("source").alias("mix_source"), "weight", "passes", full.cast("int").alias("full"),
        (F.greatest(F.col("passes") - full, F.lit(0.0)) * F.col("tokens")).alias("rest")), "mixing-weights")

    # The slot where each source's partial block stops; at most SLOTS rows of a source meet here.
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("slot")) - F.col("tokens")
    cut = (slots.withColumn("before", before).join(_small(sources), F.col("source").eqNullSafe(F.col("mix_source")))
           .where("before <= rest and rest < before + tokens")
           .select("mix_source", F.col("slot").alias("cut"), (F.col("rest") - F.col("before")).alias("left")))
    inside = sized.join(_small(cut), F.col("source").eqNullSafe(F.col("mix_source")) & (_slot() == F.col("cut")))
    upto = F.sum("n_tokens").over(Window.partitionBy("mix_source").orderBy("place"))
    reached = inside.withColumn("upto", upto).where("upto <= left").groupBy("mix_source").agg(F.max("place").alias("place"))
    start = F.shiftleft(F.col("cut").cast("long"), 64 - (SLOTS - 1).bit_length())
    last = cut.select(F.col("mix_source").alias("c"), start.alias("start")).join(
        reached.withColumnRenamed("mix_source", "r"), F.col("c").eqNullSafe(F.col("r")), "left").select("c", "start", "place")
    return sized, saved(sources.join(last, F.col("mix_source").eqNullSafe(F.col("c")), "left").select(
        "mix_source", "weight", "passes", "full", F.col("place").alias("last"), "start"), "mixing-stops")


def _small(sources: DataFrame) -> DataFrame:
    """A table of one row per source, broadcast if it was counted and is small."""
    return F.broadcast(sources) if sources.count() <= BROADCAST_ROWS else sources


def _copies(rows: DataFrame, stop: DataFrame) -> DataFrame:
    """``rows`` (with ``place``), how many ``copies`` of each the mixture has, and their ``positions``."""
    part = F.coalesce(F.col("place") < F.col("start"), F.lit(False)) | F.coalesce(F.col("place") <= F.col("last"), F.lit(False))

    def position(block: Column) -> Column:
        """Blocks lie one after another; each has an order of its own, and the last may be shorter."""
        inside = F.xxhash64("source", "doc_id", block) / F.lit(2.0**64) + 0.5
        return (block - 1 + inside * F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("passes") - block + 1))) / F.col("passes")

    rows = rows.join(_small(stop), rows["source"].eqNullSafe(F.col("mix_source"))).withColumn("copies", F.col("full") + part.cast("int"))
    return rows.withColumn("positions", F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(1), "copies"), position)).otherwise(F.array().cast("array<double>")))


def plan(docs: DataFrame, evenness: float = EVENNESS, max_passes: float = MAX_PASSES, budget: int | None = None) -> DataFrame:
    """How often each document of ``docs(doc_id, text, source)`` is read, and where.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``n_tokens``, ``weight``
    (of the source), ``copies`` and ``positions`` (of the copies in the mixture, one per
    block).  Rows without a source form a source of their own.  Null and empty
    texts have no tokens.  Repeated rows get the same copies and positions.
    """
    sized, stop = stops(docs, evenness, max_passes, budget)
    return _copies(sized, stop).select("doc_id", "source", "n_tokens", "weight", "copies", "positions")


def blocks(docs: DataFrame, evenness: float = EVENNESS, max_passes: float = MAX_PASSES, budget: int | None = None) -> DataFrame:
    """Every copy in the mixture: ``row`` (all columns of ``docs``), its ``block`` (from 1) and its ``position``.

    Sort by ``position``, or partition by ranges of it, to read the mixture in order.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", "source").withColumn("place", _place())
    rows = _copies(rows, stops(docs, evenness, max_passes, budget)[1])
    return rows.select("row", F.posexplode("positions").alias("block", "position")).withColumn("block", F.col("block") + 1)


def mixed(docs: DataFrame, evenness: float = EVENNESS, max_passes: float = MAX_PASSES, budget: int | None = None) -> DataFrame:
    """``docs``, all columns, with each row as often as the mixture reads it."""
    return blocks(docs, evenness, max_passes, budget).select("row.*")
