"""Compact document fingerprints by one-permutation MinHash.

Every shingle is hashed once. The high bits of the hash choose one of the fingerprint's bins, and
each bin keeps its smallest hash. An empty bin borrows from a filled one that a fixed random
sequence of its own points at (optimal densification), so that two equal sets borrow alike and
borrowing adds no bias. Only the lowest bits of each bin are stored; the share of bins that agree by
chance is taken out of the estimate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridescope.llm.common import documents, map_batches, only
from ridescope.llm.shingles import mix, shingle_set
from ridescope.session import cut_lineage

#: 512 bins of 4 bits: 256 bytes a document, and a standard error of at most 0.024.
BIN_BITS, KEPT_BITS, WORDS = 9, 4, 5
BINS = 1 << BIN_BITS


def _borrowed(attempts: range) -> np.ndarray:
    """The bins that each bin tries to borrow from, one column an attempt."""
    tries = np.arange(attempts.start, attempts.stop, dtype=np.uint64)
    return (mix((np.arange(BINS, dtype=np.uint64)[:, None] << np.uint64(32)) + tries + np.uint64(1)) >> np.uint64(64 - BIN_BITS)).astype(np.int64)


#: Enough attempts for nearly all texts, looked at a few at a time.
_TRIES = [_borrowed(range(at, at + 16)) for at in range(0, 512, 16)]


def fingerprint(text: str | None, words: int = WORDS) -> np.ndarray:
    """The lowest bits of each bin, one number a bin; empty for a text without words."""
    found = shingle_set(text, words)
    if not len(found):
        return np.zeros(0, np.uint8)
    bins = (found >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    source = np.full(BINS, -1)
    source[bins[first]] = first
    filled = source >= 0
    empty, turn = np.flatnonzero(~filled), 0
    while len(empty):
        own = (_TRIES[turn] if turn < len(_TRIES) else _borrowed(range(16 * turn, 16 * turn + 16)))[empty]
        hits = filled[own]
        done = hits.any(axis=1)
        source[empty[done]] = source[own[done, hits[done].argmax(axis=1)]]
        empty, turn = empty[~done], turn + 1
    return (mix(found[source]) & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)


def packed(values: np.ndarray) -> bytes:
    """A fingerprint with two bins a byte."""
    return (values[::2] << KEPT_BITS | values[1::2]).tobytes()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated Jaccard similarity of two shingle sets; 1 for two empty ones, 0 for an empty and another."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    chance = 0.5 ** KEPT_BITS
    return float(max(0.0, ((a == b).mean() - chance) / (1 - chance)))


_RESULT = "n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compare(text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
    """The result columns for a text and the one that follows it."""
    moved = len(text) // 3
    edited = text[:len(text) - moved] + following[:moved]
    changed = own if edited == text else fingerprint(edited)
    return (len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).digest(), packed(own), packed(changed),
            likeness(own, changed), likeness(own, other))


def _columns(rows: list[tuple]) -> list[pa.Array]:
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
    return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, and how alike they are.

    `docs` needs doc_id and text; a null text counts as empty. In the edited version the last third of
    the characters gives way to the beginning of the next document by descending doc_id (of the
    largest doc_id, after the last one). Returns for each row doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (estimated likeness to the edited
    version and to the next document). A missing doc_id is smaller than any other; rows that share one
    follow each other in a fixed order.

    Rows are sorted by ranges of doc_id, so that neighbours meet in a task. The first row of each range
    waits for the last text of the range before; there are as many of those as partitions. Fingerprints
    become hexadecimal text at the end, since that takes twice the space.
    """
    rows = only(docs, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit(""))).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    names = ["doc_id", *[part.split()[0] for part in _RESULT.split(", ")], "range", "edge", "edge_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, before = TaskContext.get().partitionId(), None

        def edge(doc_id, kind, text):
            return pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), *_columns([(None,) * 6]), pa.array([place], pa.int32()),
                                               pa.array([kind], pa.int32()), pa.array([text])], names)

        for batch in batches:
            ids, done = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = before[2] if before and before[1] == text else fingerprint(text)
                if before is None:
                    yield edge(doc_id, 1, text)
                else:
                    ids.append(doc_id)
                    done.append(_compare(text, own, *before[1:]))
                before = (doc_id, text, own)
            if ids:
                blank = pa.nulls(len(ids), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *_columns(done), blank, blank, pa.nulls(len(ids), pa.string())], names)
        if before:
            yield edge(before[0], 2, before[1])

    inner = cut_lineage(ordered.mapInArrow(run, f"doc_id bigint, {_RESULT}, range int, edge int, edge_text string"))
    edges = inner.where("edge is not null").select("doc_id", "range", "edge", "edge_text")
    in_order = Window.orderBy("range", "edge")
    last = F.last("edge_text").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    waiting = (edges.withColumn("following", F.coalesce(F.lag("edge_text").over(in_order), last)).where("edge = 1")
               .select("doc_id", F.col("edge_text").alias("text"), "following"))

    def finish(batch: pa.RecordBatch) -> dict:
        done = [_compare(text, fingerprint(text), following, fingerprint(following))
                for text, following in zip(batch["text"].to_pylist(), batch["following"].to_pylist())]
        return dict(zip(names, [batch["doc_id"], *_columns(done)]))

    found = inner.where("edge is null").drop("range", "edge", "edge_text").unionByName(map_batches(waiting, finish, f"doc_id bigint, {_RESULT}"))
    return found.withColumns({name: F.lower(F.hex(name)) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")})


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, beside that of its edited version."""
    return edited_fingerprints(documents(spark, data_dir))
