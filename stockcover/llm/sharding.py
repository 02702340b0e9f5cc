"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells. A row hashes to a cell and belongs to the next virtual node
clockwise; each shard takes its own rows up to its capacity, and what overflows continues
clockwise to the next shard with room. Capacities differ by one row at most and add up to the
number of rows, so that the counts do too, and only overflowing rows leave their place on the ring.

Only the rows per cell pass through the driver, at most ``CELLS`` numbers however many rows there
are. They fix which ranks of each cell go to which shard, and at which place in it.
"""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcover.llm.texts import table, utf8
from stockcover.session import ensure_checkpoint_dir

CELLS = 1 << 15
VIRTUAL_NODES = 256


def place_cells(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES,
                cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """``(cell, first rank, end rank, shard, first slot)`` for the rows counted per cell."""
    ring = sorted((xxhash.xxh64_intdigest(f"{shard}/{node}") % cells, shard)
                  for shard in range(shards) for node in range(virtual_nodes))
    each, more = divmod(sum(counts.values()), shards)
    room = [each + (shard < more) for shard in range(shards)]
    used, out = [0] * shards, []

    def put(cell: int, start: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard] - used[shard])
        if taken:
            out.append((cell, start, start + taken, shard, used[shard]))
            used[shard] += taken
        return taken

    over = []
    for cell, rows in sorted(counts.items()):
        taken = put(cell, 0, rows, ring[bisect_left(ring, (cell, -1)) % len(ring)][1])
        over += [(cell, taken, rows - taken)] if taken < rows else []
    for cell, start, rows in over:
        while rows:
            at = bisect_left(ring, (cell, -1)) % len(ring)
            taken = put(cell, start, rows, ring[at][1])
            start, rows = start + taken, rows - taken
            if not taken:  # this shard is full: its virtual nodes leave the ring
                ring = [node for node in ring if node[1] != ring[at][1]]
    return out


def shard_rows(docs: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Per document row: ``doc_id, size`` (UTF-8 bytes of the text plus 16), ``text_crc32, shard`` and
    ``slot``, its place in the shard without gaps from 0.

    Null texts have no bytes. Ids may be null or repeated: the text takes part in a row's place on
    the ring. An empty table gives no rows. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = utf8()
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("place", F.xxhash64("doc_id", "text_crc32"))
    rows = rows.withColumn("cell", F.pmod("place", F.lit(CELLS)).cast("int")).checkpoint()
    counts = {row.cell: row["count"] for row in rows.groupBy("cell").count().toLocalIterator()}
    placed = docs.sparkSession.createDataFrame(
        place_cells(counts, shards, virtual_nodes), "cell int, first_rank long, end_rank long, shard int, first_slot long")
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("place", "doc_id", "size")) - 1
    ranked = rows.withColumn("rank", rank.cast("long"))
    return (ranked.join(placed, "cell").where("rank >= first_rank and rank < end_rank")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot")))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards whose row counts are at most one apart."""
    return shard_rows(table(spark, data_dir, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
