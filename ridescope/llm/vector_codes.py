"""Short codes for vectors: each part of a vector becomes the number of the nearest entry of a codebook.

The nearest entry is found by Orchard's search. Every entry has a list of the others, nearest first. A search
looks along the list of the best entry so far; when it meets a better one, it goes on with that one's list.
An entry that lies more than twice as far from the best one as the searched part cannot be nearer, so the
search ends there. Entries already looked at are marked and not measured again.

Spark deals out the vectors. Codebooks have a fixed size (parts x entries), so they go to every task, and the
sums from which the next codebooks follow come back as one row for each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.common import map_batches, only
from ridescope.llm.vectors import embeddings, whole, whole_numbers
from ridescope.session import cut_lineage


class Codebooks:
    """The entries of all parts, as (part, entry, component), with each entry's neighbours in order of distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=3)
        order = np.argsort(gaps, axis=2, kind="stable")
        parts, size = order.shape[:2]
        others = order != np.arange(size)[None, :, None]
        self.neighbours = order[others].reshape(parts, size, size - 1)
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=2)
        middle = ((entries - entries.mean(axis=1, keepdims=True)) ** 2).sum(axis=2)
        self.start = middle.argmin(axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector and part the nearest entry, ties to the lower number, and its squared distance."""
        parts, size, width = self.entries.shape
        x = vectors.reshape(-1, width)
        part = np.tile(np.arange(parts), len(vectors))
        best = self.start[part]
        distance = ((x - self.entries[part, best]) ** 2).sum(axis=1)
        seen = np.zeros((len(x), size), bool)
        seen[np.arange(len(x)), best] = True
        place = np.zeros(len(x), np.int64)
        going = np.arange(len(x)) if size > 1 else np.zeros(0, np.int64)
        while len(going):
            at = (part[going], best[going], place[going])
            near = self.gaps[at] <= 4 * distance[going]
            going, other = going[near], self.neighbours[at][near]
            place[going] += 1
            new = ~seen[going, other]
            row, other = going[new], other[new]
            seen[row, other] = True
            found = ((x[row] - self.entries[part[row], other]) ** 2).sum(axis=1)
            better = (found < distance[row]) | (found == distance[row]) & (other < best[row])
            row = row[better]
            best[row], distance[row], place[row] = other[better], found[better], 0
            going = going[place[going] < size - 1]
        return best.reshape(-1, parts), distance.reshape(-1, parts)

    def digest(self) -> str:
        """SHA-256 of all entries' components in decimal, by part, entry and place, with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def _moved(rows: DataFrame, books: Codebooks, width: int) -> Codebooks:
    """The codebooks with every entry at the mean of its parts, rounded down; unused entries stay."""
    parts, size, part_width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * size, part_width), np.int64), np.zeros(parts * size, np.int64)
        for batch in batches:
            x = whole_numbers(batch["embedding"], width)
            entry = (books.nearest(x)[0] + np.arange(parts) * size).ravel()
            count += np.bincount(entry, minlength=parts * size)
            for place, column in enumerate(x.reshape(-1, part_width).T):
                total[:, place] += np.bincount(entry, column, parts * size).astype(np.int64)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"entry": used, "count": count[used], "total": list(total[used])},
                                         pa.schema([("entry", pa.int64()), ("count", pa.int64()), ("total", pa.list_(pa.int64()))]))

    found = (rows.select("embedding").mapInArrow(sums, "entry bigint, count bigint, total array<bigint>").groupBy("entry")
             .agg(F.sum("count").alias("count"), *[F.sum(F.col("total")[i]).alias(f"total_{i}") for i in range(part_width)]).toArrow())
    entries = books.entries.reshape(parts * size, part_width).copy()
    total = np.stack([found[f"total_{i}"].to_numpy() for i in range(part_width)], axis=1)
    entries[found["entry"].to_numpy()] = total // found["count"].to_numpy()[:, None]
    return Codebooks(entries.reshape(parts, size, part_width))


def vector_codes(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> DataFrame:
    """Codes of `vectors` (vec_id, embedding, label), whose components count as whole 256ths.

    Codebooks start from the vectors with the `size` smallest vec_ids and are fitted to all vectors in `rounds`
    rounds. Returns for each row vec_id, code (two hex digits a part), error (squared distances to the chosen
    entries), label_error (errors summed over rows of the same label, those without label together) and
    codebooks_sha256, the same on all rows.

    Rows whose vector is null or holds null or non-finite components are left out. Vectors shorter than the
    longest are filled up with zeros, as are all when `parts` does not divide their length. Rows without vec_id come after
    all others; repeated rows each get the same code. No vectors, no rows.
    """
    rows = only(vectors, "vec_id", "embedding", "label").where(whole("embedding"))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(size).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(first):
        return rows.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"),
                           F.lit(0).cast("bigint").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    longest = rows.agg(F.max(F.size("embedding"))).first()[0]
    width = max(1, -(-longest // parts)) * parts
    books = Codebooks(whole_numbers(first, width).reshape(len(first), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        books = _moved(rows, books, width)

    def encode(batch: pa.RecordBatch) -> dict:
        entry, distance = books.nearest(whole_numbers(batch["embedding"], width))
        return {"vec_id": batch["vec_id"], "label": batch["label"], "code": pa.array([bytes(row).hex() for row in entry.astype(np.uint8)]),
                "error": pa.array(distance.sum(axis=1).astype(np.int64))}

    kind = dict(rows.dtypes)
    coded = cut_lineage(map_batches(rows, encode, f"vec_id {kind['vec_id']}, label {kind['label']}, code string, error bigint"))
    totals = cut_lineage(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, with what the short form loses."""
    return vector_codes(embeddings(spark, data_dir))
