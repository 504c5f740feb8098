"""Exact copies of documents, with a shuffle of the possible copies only.

Texts are compared by a digest, so no text ever moves. Two passes of a Bloom filter then
find the digests that may occur more than once: each pass deals the digests to slots by a
hash of its own, and a digest stays suspect while other rows share its slot. What is
shuffled for the filter is a slot number with a count, summed up within each task first.
All rows whose digest is cleared pass straight through; only suspect rows are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.sources.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Eight slots a row clear seven of eight unrepeated digests in each pass. The filter is
# broadcast, so it never has more than 2**29 bits (64 MiB): beyond 67 million rows it
# clears fewer digests and more rows are grouped, with the same result.
SLOTS_PER_ROW = 8
MOST_SLOTS = 2**29

# Groups of copies with more rows than this take part in a broadcast instead of a
# shuffled join. The limit rises with the table, so that there are at most so many.
LARGE_GROUP = 1000
MOST_LARGE_GROUPS = 500_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased; null counts as the empty text."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256))


def _marked(digests: DataFrame, seed: int, slots: int) -> DataFrame:
    """``digests`` with ``suspect``: whether another row has the same slot.

    The slots that several rows share are kept as pages of bits.
    """
    slot = F.pmod(F.xxhash64("digest", F.lit(seed)), F.lit(slots))
    placed = digests.withColumn("page", F.bitmap_bucket_number(slot)).withColumn("bit", F.bitmap_bit_position(slot))
    shared = placed.groupBy("page", "bit").agg(F.count("*").alias("rows")).where("rows > 1")
    pages = stored(shared.repartition("page").groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")), "shared-slots")
    byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    suspect = F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1
    return placed.join(F.broadcast(pages), "page", "left").select(*digests.columns, F.coalesce(suspect, F.lit(False)).alias("suspect"))


def _with_groups(suspects: DataFrame, rows: int) -> DataFrame:
    """``suspects`` with the largest id and the number of rows of their digest.

    A group of copies may hold a large part of all rows. Its rows are counted within each
    task first, and get their group from a broadcast of the few large groups.
    """
    groups = stored(
        suspects.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups-of-copies"
    )
    large = F.col("group_size") > max(LARGE_GROUP, rows // MOST_LARGE_GROUPS)
    hot = F.broadcast(groups.where(large))
    others = suspects.join(F.broadcast(groups.where(large).select("digest")), "digest", "left_anti")
    return suspects.join(hot, "digest").unionByName(others.join(groups.where(~large), "digest"))


def exact_copies(documents: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``documents``.

    Rows are copies when their texts are equal after lower-casing A-Z only; null counts as
    the empty text. Of each group the row with the largest ``doc_id`` stays: ``keep_id`` is
    its id, and ``kept`` marks it. Rows that repeat this id all count as kept. A null id is
    smaller than any other; a group with no other ids keeps all its rows. Only ``doc_id``
    and ``text`` are read.
    """
    digests = stored(documents.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    rows = digests.count()
    slots = min(MOST_SLOTS, 1 << (SLOTS_PER_ROW * rows).bit_length())
    first = _marked(digests, 1, slots)
    second = _marked(first.where("suspect").drop("suspect"), 2, slots)
    cleared = first.where("not suspect").unionByName(second.where("not suspect")).select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    grouped = _with_groups(second.where("suspect").drop("suspect"), rows)
    return cleared.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
