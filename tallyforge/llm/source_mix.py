"""Mixing the sources of a corpus to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.staging import documents, stored

#: Share of a source in the mix: its number of documents to this power. 1 keeps the corpus as it is, 0 makes all sources equal.
TEMPERATURE = 0.7
SEED = 17
#: One Poisson draw covers at most this rate; a larger rate is the sum of several draws.
LARGEST_RATE = 32
#: Source tables up to this many rows are sent to every executor (some 100 MB at most); larger ones are joined by a shuffle.
FEW_SOURCES = 50_000


def _poisson_steps(rate: Column) -> Column:
    """The cumulative probabilities of a Poisson distribution, up to a remainder below double precision."""
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("steps"))

    def step(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(so_far["steps"], F.array(F.element_at(so_far["steps"], -1) + p)).alias("steps"))

    last = (rate + 12 * F.sqrt(rate) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda done: done["steps"])


def _uniform(*parts: Column) -> Column:
    """An even number in [0, 1) from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mixed_sources(
    docs: DataFrame, weights: DataFrame | None = None, rows: float | None = None, temperature: float = TEMPERATURE, seed: int = SEED
) -> DataFrame:
    """Repeat or leave out documents at random so that each source gets its target share, then shuffle all rows.

    ``weights`` (``source``, ``weight``) gives the shares; sources without a positive weight get no rows. Without it a
    source of n documents weighs n to the power ``temperature``. ``rows`` is the expected size of the mix, by default that
    of ``docs``. A document's number of copies inverts the Poisson distribution with its source's mean repetition rate at a
    point that ``seed``, doc_id and text decide, so a rerun gives the same rows, and documents without an id or with a shared one are
    drawn each on their own. Returns the columns of ``docs``; a null source is a source of its own, and rows equal in id and text are
    repeated alike.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("given")).agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("given"))).drop("given").filter("weight > 0")
    sizes = stored(sizes, "source-sizes")
    whole = sizes.agg(F.sum("weight").alias("weight"), F.sum("n").alias("n"), F.count("*").alias("sources")).first()
    if not whole["sources"]:
        return docs.limit(0)
    rate = F.lit(float(rows if rows is not None else whole["n"])) * F.col("weight") / F.lit(float(whole["weight"])) / F.col("n")
    draws = F.greatest(F.lit(1), F.ceil(rate / LARGEST_RATE)).cast("int")
    plan = sizes.select("source", draws.alias("draws"), _poisson_steps(rate / draws).alias("steps"))
    plan = F.broadcast(plan) if whole["sources"] <= FEW_SOURCES else plan
    times = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda total, i: total + F.size(F.filter("steps", lambda s: s <= _uniform(F.lit(seed), F.col("key"), i))),
    )
    whole_rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))  # one column, so that names can't clash
    copies = whole_rows.join(plan, F.col("row.source").eqNullSafe(F.col("source"))).select("row", "key", times.alias("times")).filter("times > 0")
    copies = copies.select("row", "key", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    ordered = copies.withColumn("place", F.xxhash64(F.lit(seed + 1), F.col("key"), F.col("copy")))
    return ordered.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table mixed so that large sources give way to small ones."""
    return mixed_sources(documents(spark, data_dir))
