"""Sharding documents into parts of near-equal bytes by histogram sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.staging import documents, positioned, stored

SHARDS = 8
#: Distance of a shard border from its ideal place, as a part of a shard's bytes.
TOLERANCE = 0.001
#: Sort keys have 63 bits: 40 of the text's hash, so equal texts lie together, then 23 of the id's, so a large group can be cut.
KEY_BITS = 63
#: Bits that one pass over the keys resolves: up to 4096 candidate borders for each shard border not yet settled.
PASS_BITS = 12


def _borders(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that split the rows into ``shards`` parts of near-equal bytes; a part starts at its border.

    Each pass counts the exact bytes between candidate borders. Where no candidate is close enough, the next
    pass puts finer candidates around the ideal place.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    borders: dict[int, int] = {}
    open_cells = {0: (0, list(range(1, shards)))}  # cell number -> bytes before it, shard borders within
    bits = 0
    while open_cells:
        step = min(PASS_BITS, KEY_BITS - bits)
        rest = KEY_BITS - bits - step
        cells = keys if not bits else keys.filter(F.shiftright("key", KEY_BITS - bits).isin(list(open_cells)))
        counts = {r["cell"]: r["bytes"] for r in cells.groupBy(F.shiftright("key", rest).alias("cell")).agg(F.sum("size").alias("bytes")).collect()}
        finer: dict[int, tuple[int, list[int]]] = {}
        for parent, (below, wanted) in open_cells.items():
            for cell in sorted(c for c in counts if c >> step == parent):
                above = below + counts[cell]
                for shard in [s for s in wanted if s not in borders and total * s / shards <= above]:
                    ideal = total * shard / shards
                    near = min((ideal - below, cell), (above - ideal, cell + 1))
                    if near[0] <= tolerance * total / shards or not rest:
                        borders[shard] = near[1] << rest
                    elif shard not in finer.setdefault(cell, (below, []))[1]:
                        finer[cell][1].append(shard)
                wanted = [s for s in wanted if s not in borders and not any(s in f[1] for f in finer.values())]
                below = above
            for shard in wanted:  # no row left
                borders[shard] = 1 << KEY_BITS
        open_cells, bits = finer, bits + step
    return [borders[s] for s in range(1, shards)]


def sharded(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE, carry: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """Give every document a shard of near-equal bytes and a place in it.

    A document's size is its text's UTF-8 bytes plus one; null texts count as empty. Rows are ordered by a hash of the text, then
    of the doc_id: copies lie together, and only a border may part them. Returns the columns ``carry`` with ``size``,
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard); carried columns of these names give way. Repeated rows
    keep a place each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    by_text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 24), 23)
    by_id = F.xxhash64(F.col("doc_id")).bitwiseAND(F.lit((1 << 23) - 1))
    own = {"size", "text_crc32", "shard", "slot", "key", "row_id"}
    rows = docs.select(
        *[c for c in carry if c.lower() not in own],
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        by_text.bitwiseOR(by_id).alias("key"),
        F.col("doc_id").alias("row_id"),
    )
    keys = stored(rows.select("key", "size"), "shard-keys")
    borders = _borders(keys, shards, tolerance)
    shard = sum((F.when(F.col("key") >= F.lit(b), 1).otherwise(0) for b in borders if b < 1 << KEY_BITS), F.lit(0))
    before, starts = 0, []
    counts = {r["shard"]: r["n"] for r in keys.groupBy(shard.alias("shard")).agg(F.count("*").alias("n")).collect()}
    for s in range(shards):
        starts.append(F.lit(before).cast("long"))
        before += counts.get(s, 0)
    placed = positioned(rows, ["key", "row_id"]).withColumn("shard", shard.cast("int"))
    return placed.withColumn("slot", F.col("position") - F.element_at(F.array(*starts), F.col("shard") + 1)).drop("position", "key", "row_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, in eight shards of near-equal bytes."""
    placed = sharded(documents(spark, data_dir), carry=("doc_id",))
    columns = ["doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"]
    return placed.select(*columns, F.lit(None).cast("int").alias("grown_shard"))
