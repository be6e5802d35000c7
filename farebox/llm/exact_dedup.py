"""Exact deduplication with a two-pass Bloom filter.

Pass one hashes every text and notes which filter bits are set by more than one row. Pass two
tests every row against those bits. A row with a bit that only it sets has no copy and passes
straight through; only rows that may repeat are shuffled and grouped by their full SHA-256.
The filter decides who is shuffled, never who is a copy, so results are exact for any size of
filter.

Defined cases: a null text counts as empty; texts that differ only in ASCII white space are
equal; of equal texts the longest original stays, then the smallest key, with null keys last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import free_name, saved
from farebox.sources.tables import read_table

BITS_PER_BLOCK = 32768
"""Bits in one bitmap of Spark's ``bitmap_construct_agg``; a row's bits all lie in one block."""


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of a text without its ASCII white space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256))


def _bits(digest: Column, blocks: int) -> tuple[Column, Column, Column]:
    """The block of a digest and its two bits there."""
    spread = F.xxhash64(digest, F.lit(1))
    return (F.pmod(F.xxhash64(digest), F.lit(blocks)).cast("int"),
            spread.bitwiseAND(F.lit(BITS_PER_BLOCK - 1)).cast("int"),
            F.shiftright(spread, 20).bitwiseAND(F.lit(BITS_PER_BLOCK - 1)).cast("int"))


def repeat_filter(digests: DataFrame, column: str, bits_per_row: int = 32, max_blocks: int = 8192,
                  least: int = 2) -> tuple[DataFrame, int]:
    """Bits set by ``least`` or more rows: one 4 KiB bitmap per block, and the number of blocks.

    The filter holds at most ``max_blocks`` * 4 KiB (32 MiB), whatever the table's size. Beyond
    about ``max_blocks`` * 1024 rows it fills up and more single rows are shuffled.
    """
    blocks = max(1, min(max_blocks, -(-digests.count() * bits_per_row // BITS_PER_BLOCK)))
    block, first, second = _bits(F.col(column), blocks)
    shared = (digests.select(block.alias("block"), F.explode(F.array_distinct(F.array(first, second))).alias("bit"))
              .groupBy("block", "bit").count().where(F.col("count") >= least))
    return shared.groupBy("block").agg(F.bitmap_construct_agg(F.col("bit").cast("long")).alias("bitmap")), blocks


def may_repeat(rows: DataFrame, column: str, bitmaps: DataFrame, blocks: int, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``: false only where no other row has the same digest."""
    block, first, second = _bits(F.col(column), blocks)
    at, bitmap = free_name(rows, "filter_block"), free_name(rows, "filter_bitmap")

    def is_set(bit: Column) -> Column:
        byte = F.substring(F.col(bitmap), F.shiftright(bit, 3) + 1, F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(F.lit(7))) == 1

    bounded = F.broadcast(bitmaps.select(F.col("block").alias(at), F.col("bitmap").alias(bitmap)))
    return (rows.join(bounded, block == F.col(at), "left")
            .withColumn(flag, F.coalesce(is_set(first) & is_set(second), F.lit(False))).drop(at, bitmap))


def _winners(suspects: DataFrame, key: str, digest: str, chars: str) -> DataFrame:
    """Per digest the key that stays and the number of rows; hot groups shrink before the shuffle."""
    order = F.struct((-F.col(chars)).alias("c"), F.col(key).isNull().alias("n"), F.col(key).alias("k"))
    return (suspects.groupBy(F.col(digest).alias("group_digest"))
            .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_rows"))
            .select("group_digest", F.col("best.k").alias("group_keep"), "group_rows"))


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: key, keep_id, group_size, kept, text_sha256 (lowercase hex)."""
    prints = saved(docs.select(F.col(key).alias("id"), text_digest(F.col(text)).alias("digest"),
                               F.length(F.coalesce(F.col(text), F.lit(""))).alias("chars")), "exact-dedup")
    bitmaps, blocks = repeat_filter(prints, "digest")
    flagged = may_repeat(prints, "digest", saved(bitmaps, "exact-dedup"), blocks, "suspect")
    single = flagged.where(~F.col("suspect")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    suspects = flagged.where("suspect")
    grouped = suspects.join(_winners(suspects, "id", "digest", "chars"), F.col("digest") == F.col("group_digest")).select(
        "id", F.col("group_keep").alias("keep_id"), F.col("group_rows").alias("group_size"), "digest")
    return single.unionByName(grouped).select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts and all its columns.

    Rows repeated under one key with one text leave one row.
    """
    digest, chars, flag = (free_name(docs, n) for n in ("text_digest", "text_chars", "text_suspect"))
    hashed = docs.withColumns({digest: text_digest(F.col(text)),
                               chars: F.length(F.coalesce(F.col(text), F.lit("")))})
    prints = saved(hashed.select(F.col(key).alias("id"), F.col(digest).alias("digest"), F.col(chars).alias("chars")),
                   "exact-dedup")
    bitmaps, blocks = repeat_filter(prints, "digest")
    bitmaps = saved(bitmaps, "exact-dedup")
    flagged = may_repeat(hashed, digest, bitmaps, blocks, flag)
    suspects = may_repeat(prints, "digest", bitmaps, blocks, "suspect").where("suspect")
    winners = _winners(suspects, "id", "digest", "chars")
    best = flagged.where(F.col(flag)).join(
        winners, (F.col(digest) == F.col("group_digest")) & F.col(key).eqNullSafe(F.col("group_keep")), "left_semi")
    return (flagged.where(~F.col(flag)).unionByName(best.dropDuplicates([digest, key]))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return mark_copies(read_table(spark, folder, "documents", ["doc_id", "text"]))
