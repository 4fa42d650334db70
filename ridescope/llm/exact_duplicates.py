"""Exact duplicates by deterministic block naming, in DataFrame operations alone.

A text is cut into blocks of a fixed size. Equal blocks get the same integer name, their place in
the sorted order of distinct blocks. Adjacent names are then paired and the pairs named in the same
way, again and again, until one name is left for each text. Two texts have the same last name
exactly when they are equal: no step relies on a hash to tell texts apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.common import documents, only
from ridescope.session import cut_lineage

#: Bytes of UTF-8 in a block. Most texts have one or two.
BLOCK_BYTES = 4096
#: What tells a row from the others: its doc_id, or that it has none, and a hash of its text.
KEY = ["id_key", "no_id", "text_key"]
#: Bits that mark texts by their hash, a power of two: 8 MB for every task, however many texts there are.
MARKS = 1 << 26


def _blocks(rows: DataFrame) -> DataFrame:
    """A row for each block of each text; an empty text has one empty block."""
    data = F.col("text").cast("binary")
    count = F.greatest(F.ceil(F.octet_length("text") / BLOCK_BYTES), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(data, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    return rows.select(*KEY, count.alias("blocks"), F.posexplode(cut).alias("place", "block"))


def _named(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with `columns` replaced by an integer name: equal values, equal names, in sorted order.

    The order is by hash, then by value, so that the ranges are even and their borders are short.
    """
    hashed = rows.select(*columns).distinct().withColumn("hash", F.xxhash64(*columns))
    distinct = hashed.repartitionByRange("hash").sortWithinPartitions("hash", *columns).drop("hash")
    names = cut_lineage(distinct.withColumn("name", F.monotonically_increasing_id()))
    return rows.join(names, columns).drop(*columns)


def _marked(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """The rows with a text_key among the candidates, and a few others that share a bit with one.

    The bits go to the texts, so that no text is shuffled to find out whether it is wanted.
    """
    bit = F.col("text_key").bitwiseAND(F.lit(MARKS - 1))
    marks = (candidates.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(bit) == F.col("bucket")) & (F.getbit(byte, (place % 8).cast("int")) == 1), "left_semi")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of rows with identical texts, of which the row with the largest doc_id stays.

    `docs` needs doc_id and text; a null text counts as empty. Returns for each row doc_id, keep_id
    (largest doc_id of its group), group_size (rows in it), kept (doc_id = keep_id) and text_sha256.

    A text that holds a block found nowhere else equals no other text, so only the others are sorted
    and named. Blocks are counted by hash for that, which can only send a text to the naming that did
    not need it. Copies are combined before each shuffle, however many there are.

    A missing doc_id is smaller than any other. Rows that repeat both doc_id and text are all kept or
    all dropped.
    """
    rows = (only(docs, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
            .select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("id_key"),
                    F.col("doc_id").isNull().alias("no_id"), F.xxhash64("text").alias("text_key")))
    hashed = cut_lineage(_blocks(rows).select(*KEY, "blocks", F.xxhash64("block", "place").alias("block_key")))
    repeated = cut_lineage(hashed.groupBy("block_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("block_key"))
    candidates = (cut_lineage(hashed.join(repeated, "block_key").groupBy(*KEY, "blocks").agg(F.count(F.lit(1)).alias("n"))
                  .where("n % blocks = 0").select(*KEY, (F.col("n") / F.col("blocks")).cast("bigint").alias("copies"), "blocks")))
    longest = candidates.agg(F.max("blocks")).first()[0] or 0

    # Other texts that this lets through are named too, and left out when the names meet the candidates.
    texts = _marked(rows.select(*KEY, "text"), candidates)
    named = _named(cut_lineage(_blocks(texts).select(*KEY, "place", "block")), ["block"])
    while longest > 1:
        pairs = named.groupBy(*KEY, F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"))
        named = _named(cut_lineage(pairs), ["first", "second"])
        longest = (longest + 1) // 2
    named = cut_lineage(named.select(*KEY, "name").distinct().join(candidates, KEY))

    sizes = named.groupBy("name").agg(F.max(F.when(~F.col("no_id"), F.col("id_key"))).alias("keep_id"), F.sum("copies").alias("group_size"))
    decided = named.select(*KEY, "name").join(cut_lineage(sizes), "name").select(*KEY, "keep_id", "group_size")
    return (rows.select("doc_id", *KEY, F.sha2("text", 256).alias("text_sha256")).join(decided, KEY, "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of identical texts."""
    return exact_duplicates(documents(spark, data_dir))
