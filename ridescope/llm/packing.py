"""Packing tokenised documents into training sequences by non-negative least squares.

Whole windows are cut off the front of long documents. What remains of each document is shorter than
a window, and only the histogram of those lengths matters for the plan: every shallow combination of
lengths that fills a window is a column of a matrix, and non-negative least squares finds how often to
repeat each so that together they use up the histogram. The counts are rounded down, and the documents
left over are packed greedily, end to end, with cuts where a window is full.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridescope.llm.common import documents, map_batches, only
from ridescope.llm.tokens import part_tokenizer
from ridescope.session import cut_lineage

#: Lengths are planned in steps of so many tokens; a planned document wastes less than one step.
STEP = 8
#: A planned sequence holds one length at most so many times.
MOST_REPEATS = 8
#: Cut documents up to this number are sent to every task to find their texts, a few MB; more are joined by key.
MOST_BROADCAST = 100_000


def combinations(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and repeats, three columns each, of the ways to fill `size` steps that the plan considers.

    These are any three lengths once each, and any one length repeated with another for the rest.
    Unused columns hold length 0.
    """
    a, b = np.meshgrid(np.arange(0, size + 1), np.arange(0, size + 1), indexing="ij")
    c = size - a - b
    once = (a <= b) & (b <= c)
    lengths, repeats = [np.stack([a[once], b[once], c[once]], axis=1)], [np.ones((int(once.sum()), 3), int)]
    for length in range(1, size // 3 + 1):
        times = np.arange(3, min(size // length, MOST_REPEATS) + 1)
        lengths.append(np.stack([np.full(len(times), length), size - times * length, np.zeros(len(times), int)], axis=1))
        repeats.append(np.stack([times, np.ones(len(times), int), np.ones(len(times), int)], axis=1))
    lengths, repeats = np.concatenate(lengths), np.concatenate(repeats)
    return lengths, np.where(lengths > 0, repeats, 0)


def plan(histogram: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, repeats and counts of the combinations to pack, for `histogram[length]` documents.

    Accelerated projected gradient descent on the squared error, with columns scaled to length 1. No
    length is used more often than it occurs.
    """
    lengths, repeats = combinations(len(histogram) - 1)
    scale = np.sqrt((repeats ** 2).sum(axis=1))
    columns = repeats / scale[:, None]
    wanted = histogram.astype(float)
    wanted[0] = 0

    def used(counts):
        return np.bincount(lengths.ravel(), (columns * counts[:, None]).ravel(), len(histogram))

    direction = np.ones(len(lengths))
    for _ in range(30):
        direction = (columns * used(direction)[lengths]).sum(axis=1)
        bound = np.linalg.norm(direction)
        direction /= bound
    counts = ahead = np.zeros(len(lengths))
    for turn in range(rounds):
        gap = used(ahead) - wanted
        gap[0] = 0
        after = np.maximum(0, ahead - (columns * gap[lengths]).sum(axis=1) / (1.1 * bound))
        ahead, counts = after + turn / (turn + 3) * (after - counts), after
    counts = counts / scale
    left, chosen = histogram.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
    for j in np.argsort(-counts, kind="stable"):
        if counts[j] < 1:
            break
        need = np.bincount(lengths[j], repeats[j], len(left)).astype(np.int64)
        need[0] = 0
        some = need > 0
        chosen[j] = min(int(counts[j]), int((left[some] // need[some]).min()))
        left -= chosen[j] * need
    return lengths[chosen > 0], repeats[chosen > 0], chosen[chosen > 0]


def _slots(lengths: np.ndarray, repeats: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, the planned places in order: first rank, first sequence, places a sequence, first place there."""
    first = np.cumsum(counts) - counts
    found = [[] for _ in range(size + 1)]
    for row, times, count, sequence in zip(lengths, repeats, counts, first):
        place = 0
        for length, n in zip(row, times):
            if n:
                found[length].append((int(n * count), int(sequence), int(n), place))
                place += int(n)
    out = []
    for slots in found:
        amount, sequence, each, place = np.array(slots, np.int64).reshape(-1, 4).T
        out.append((np.concatenate(([0], np.cumsum(amount))), sequence, each, place))
    return out


def _before(rows: DataFrame, value: str, name: str, *groups: str) -> DataFrame:
    """Add the sum of `value` over all earlier rows, of the same `groups` if any.

    Rows are added up within their partition, and partitions before them as one row each.
    """
    own = Window.partitionBy("part", *groups).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part", *groups).agg(F.sum(value).alias("_sum"))
    parts = parts.select("part", *groups, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    return (rows.withColumn("_own", F.coalesce(F.sum(value).over(own), F.lit(0))).join(parts, ["part", *groups])
            .withColumn(name, F.col("_own") + F.col("_earlier")).drop("_own", "_earlier"))


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096) -> DataFrame:
    """Pieces of documents and where they lie in sequences of at most `window` tokens.

    `docs` needs doc_id and text; a null text counts as empty. Each text is encoded whole and `end_id`
    follows it. Returns for each piece doc_id, start (ids of its document before it), length, ids_crc32
    (of its ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset. Every id lies in
    exactly one piece, and a sequence has no gaps. Sequences are meant to be padded to `window` unless
    their length is a power of two: what is left for the last window is cut into such lengths. Rows
    without doc_id or with a repeated one are packed like any other.
    """
    def ids_of(texts):
        for ids in part_tokenizer(tokenizer_file).encode(texts):
            yield np.append(ids, np.uint32(end_id)).astype("<u4")

    def measure(batch: pa.RecordBatch) -> dict:
        sizes, sums = [], []
        for ids in ids_of(batch["text"].to_pylist()):
            sizes.append(len(ids))
            sums.append([zlib.crc32(ids[at:at + window].tobytes()) for at in range(0, len(ids), window)])
        return {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "tokens": pa.array(sizes, pa.int64()), "sums": pa.array(sums, pa.list_(pa.int64()))}

    texts = only(docs, "doc_id", "text").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    measured = cut_lineage(map_batches(texts, measure, "doc_id bigint, text_key bigint, tokens bigint, sums array<bigint>")
                           .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    steps = window // STEP
    rows = (measured.withColumn("whole", F.floor(F.col("tokens") / window)).withColumn("rest", F.col("tokens") % window)
            .withColumn("steps", F.ceil(F.col("rest") / STEP).cast("int")).withColumn("one", F.lit(1)))

    histogram = np.zeros(steps + 1, np.int64)
    for length, n in rows.groupBy("steps").count().collect():
        histogram[length] = n
    chosen = plan(histogram)
    slots, planned = _slots(*chosen, steps), int(chosen[2].sum())

    def place(batch: pa.RecordBatch) -> dict:
        lengths, ranks = batch["steps"].to_numpy(), batch["rank"].to_numpy()
        sequence, order = np.full(len(ranks), -1), np.zeros(len(ranks), np.int64)
        for length in np.unique(lengths):
            first, sequences, each, places = slots[length]
            own = np.flatnonzero((lengths == length) & (ranks < first[-1]))
            slot = np.searchsorted(first, ranks[own], "right") - 1
            within = ranks[own] - first[slot]
            sequence[own] = sequences[slot] + within // each[slot]
            order[own] = places[slot] + within % each[slot]
        kept = {name: batch[name] for name in ("doc_id", "text_key", "part", "row", "tokens", "rest", "crc")}
        return kept | {"sequence_id": pa.array(sequence, pa.int64()), "place": pa.array(order, pa.int64())}

    ranked = _before(rows.where("rest > 0").withColumn("crc", F.element_at("sums", -1)), "one", "rank", "steps")
    kept = "doc_id bigint, text_key bigint, part int, row bigint, tokens bigint, rest bigint, crc bigint"
    placed = cut_lineage(map_batches(ranked.select("doc_id", "text_key", "part", "row", "tokens", "rest", "crc", "steps", "rank"), place,
                         f"{kept}, sequence_id bigint, place bigint"))
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("tokens") - F.col("rest")
    by_plan = placed.where("sequence_id >= 0").select(
        "doc_id", start.alias("start"), F.col("rest").alias("length"), F.col("crc").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"),
        "sequence_id", F.coalesce(F.sum("rest").over(earlier), F.lit(0)).alias("offset"))

    left = cut_lineage(_before(placed.where("sequence_id < 0"), "rest", "position"))
    total = left.agg(F.sum("rest")).first()[0] or 0
    full, tail = divmod(total, window)
    ends = np.cumsum([1 << bit for bit in reversed(range(window.bit_length())) if tail >> bit & 1]).astype(np.int64) + full * window

    def cuts(position: int, length: int) -> list[tuple[int, int, int]]:
        """(length, sequence, offset) of the pieces of a document that begins at a position of the row of leftovers."""
        out, end = [], position + length
        while position < end:
            if position < full * window:
                sequence, begin = divmod(position, window)[0], position // window * window
                stop = begin + window
            else:
                tail_part = int(np.searchsorted(ends, position, "right"))
                sequence, begin, stop = full + tail_part, int(ends[tail_part - 1]) if tail_part else full * window, int(ends[tail_part])
            out.append((min(end, stop) - position, planned + sequence, position - begin))
            position = min(end, stop)
        return out

    def lay(batch: pa.RecordBatch) -> dict:
        pieces = [cuts(a, b) for a, b in zip(batch["position"].to_pylist(), batch["rest"].to_pylist())]
        return {name: batch[name] for name in ("doc_id", "text_key", "tokens", "rest", "crc")} | {
            name: pa.array([[int(p[i]) for p in x] for x in pieces], pa.list_(pa.int64())) for i, name in enumerate(("lengths", "sequences", "offsets"))}

    laid = cut_lineage(map_batches(left.select("doc_id", "text_key", "tokens", "rest", "crc", "position"), lay,
                       "doc_id bigint, text_key bigint, tokens bigint, rest bigint, crc bigint, lengths array<bigint>, sequences array<bigint>, offsets array<bigint>"))
    uncut = laid.where("size(lengths) = 1").select(
        "doc_id", start.alias("start"), F.col("rest").alias("length"), F.col("crc").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"),
        F.col("sequences")[0].alias("sequence_id"), F.col("offsets")[0].alias("offset"))
    cut = laid.where("size(lengths) > 1")
    wanted = cut.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "tokens", "rest", "lengths", "sequences", "offsets")
    own = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    # Repeated rows are cut each at their own place, but their text is fetched once.
    with_text = texts.join(F.broadcast(wanted) if full < MOST_BROADCAST else wanted, own, "left_semi").dropDuplicates(["doc_id", "text_key"]).join(wanted, own)
    pieces = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"

    def split(batch: pa.RecordBatch) -> dict:
        out = []
        names = ("doc_id", "tokens", "rest", "lengths", "sequences", "offsets")
        for ids, doc_id, tokens, rest, *parts in zip(ids_of(batch["text"].to_pylist()), *[batch[n].to_pylist() for n in names]):
            at = tokens - rest
            for length, sequence, offset in zip(*parts):
                out.append((doc_id, at, length, zlib.crc32(ids[at:at + length].tobytes()), tokens, sequence, offset))
                at += length
        return {part.split()[0]: pa.array([row[i] for row in out], pa.int64()) for i, part in enumerate(pieces.split(", "))}

    recut = map_batches(with_text.select("doc_id", "text", "tokens", "rest", "lengths", "sequences", "offsets"), split, pieces)

    long = _before(rows.where("whole > 0"), "whole", "earlier")
    windows = long.select("doc_id", "tokens", "earlier", F.posexplode(F.slice("sums", F.lit(1), F.col("whole").cast("int"))).alias("number", "ids_crc32"))
    whole = windows.select("doc_id", (F.col("number") * F.lit(window)).cast("bigint").alias("start"), F.lit(window).cast("bigint").alias("length"), "ids_crc32",
                           F.col("tokens").alias("doc_tokens"), (F.col("earlier") + F.col("number") + F.lit(planned + full + len(ends))).alias("sequence_id"),
                           F.lit(0).cast("bigint").alias("offset"))
    return whole.unionByName(by_plan).unionByName(uncut).unionByName(recut)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of at most 4096 tokens; the tokenizer is one of the folder TOKENIZER_DIR."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(documents(spark, data_dir), file, end_id=2)
