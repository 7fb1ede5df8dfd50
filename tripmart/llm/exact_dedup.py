"""Exact deduplication: Bloom filtering finds the few rows worth shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import saved, spread_for_join
from tripmart.llm.text import ascii_lower, whole_text

#: Bits in one block of the filter; bitmap_construct_agg fills bitmaps of this size.
BLOCK_BITS = 32768
#: Filter bits for each row: about one distinct text in 1,000 passes by chance.
BITS_PER_ROW = 64
#: Largest filter sent to executors, in bytes. A corpus that needs a larger one
#: keeps exact results; more of its rows then take the shuffled path.
MAX_FILTER_BYTES = 128 << 20


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """One row for each row of docs with the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as empty
    text. The row with the largest id stays, a null id being the smallest; of
    repeated rows with that id one stays. Returns id, keep_id, group_size, kept
    and text_sha256; other columns of docs are ignored, an empty table gives none.

    The first pass counts the filter slots that each text hash sets and keeps the
    slots set more than once. The second tests each row against them: only rows
    whose slots were all set again can have a copy, and only they are shuffled
    and grouped. The rest pass straight through.
    """
    sha = F.sha2(ascii_lower(whole_text(F.col(text_col))), 256)
    hashed = saved(docs.select(F.monotonically_increasing_id().alias("row"),
                               F.col(id_col).alias("id"), F.unhex(sha).alias("sha")), "hashes")
    blocks = _blocks(hashed.count(), max_filter_bytes)
    slots = hashed.select("*", *_slots(F.col("sha"), blocks))

    tested = slots.join(F.broadcast(_repeated_slots(slots)), "block", "left")
    possible = F.coalesce(_is_set("bits", "slot_1") & _is_set("bits", "slot_2"), F.lit(False))
    tested = tested.select("row", "id", "sha", possible.alias("possible"))
    alone = tested.where(~F.col("possible")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "sha")

    possible = tested.where("possible")
    groups = possible.groupBy("sha").agg(F.max(F.struct("id", "row")).alias("keep"),
                                         F.count("*").alias("group_size"))
    grouped = possible.join(spread_for_join(groups), "sha").select(
        "id", F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "sha")
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.lower(F.hex("sha")).alias("text_sha256"))


def _blocks(rows: int, max_filter_bytes: int) -> int:
    most = max(1, max_filter_bytes * 8 // BLOCK_BITS)
    return min(most, max(1, -(-rows * BITS_PER_ROW // BLOCK_BITS)))


def _slots(sha: Column, blocks: int) -> list[Column]:
    """The block of a hash and its two slots there."""
    return [F.pmod(F.xxhash64(sha), F.lit(blocks)).alias("block"),
            *(F.pmod(F.xxhash64(sha, F.lit(n)), F.lit(BLOCK_BITS)).alias(f"slot_{n}") for n in (1, 2))]


def _repeated_slots(slots: DataFrame) -> DataFrame:
    """Bitmaps, by block, of the slots set more than once; at most max_filter_bytes."""
    counted = (slots.select("block", F.explode(F.array("slot_1", "slot_2")).alias("slot"))
               .groupBy("block", "slot").count())
    return (counted.where("count > 1").groupBy("block")
            .agg(F.bitmap_construct_agg("slot").alias("bits")))


def _is_set(bits: str, slot: str) -> Column:
    return F.expr(f"shiftright(int(conv(hex(substring({bits}, int({slot} div 8) + 1, 1)), 16, 10)),"
                  f" int({slot} % 8)) & 1") == 1
