"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a number whose binary digits say on which side of random planes it lies, and
sorts the vectors by that number. Vectors with a small angle between them lie on the same side of most
planes, so in some pass they come to stand close together. Each is compared with its neighbours in the order,
and the pairs of all passes are united into groups.

Links inside a group are then counted without listing its pairs. Two vectors that are both within half the
allowed angle of the group's first vector are linked for certain. Only vectors farther out are compared with
the whole group, block by block, whichever tasks hold the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.functions.graph import connected_components
from ridescope.llm.common import map_batches, only
from ridescope.llm.vectors import embeddings, matrix, whole
from ridescope.session import cut_lineage

#: Each vector meets at least this many that stand before it and as many behind.
WINDOW = 512
#: Random planes of a pass.
PLANES = 62
#: Vectors of a range of the order, compared by one task.
RANGE = 16_384
#: Vectors in a block when the outer part of a group is compared.
BLOCK = 1024
#: A sum of angles this close to the limit is not trusted, and the vectors are compared.
MARGIN = 1e-6


def passes_needed(n: int, cosine: float, miss: float = 0.01) -> int:
    """Passes after which a pair halfway between the limit and equality is missed with a chance of at most `miss`.

    Two vectors surely meet when the planes that tell ranges of WINDOW vectors apart all have both on one side.
    """
    agree = 1 - math.acos((1 + cosine) / 2) / math.pi
    meet = agree ** max(0.0, math.log2(max(n, 1) / WINDOW))
    return 1 if meet >= 1 else math.ceil(math.log(miss) / math.log(1 - meet))


def unit(x: np.ndarray) -> np.ndarray:
    """The rows scaled to length one; components are scaled first, so that no square is lost or too large."""
    x = x / np.abs(x).max(axis=1, initial=1e-323, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _sides(width: int, turn: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(turn)).standard_normal((width, PLANES))


def _ordered(rows: DataFrame, width: int, passes: int) -> DataFrame:
    """The rows with their number in each pass."""
    def work(batch: pa.RecordBatch) -> dict:
        x = unit(matrix(batch["embedding"], width))
        numbers = np.stack([((x @ _sides(width, turn)) > 0) @ (1 << np.arange(PLANES, dtype=np.int64)[::-1]) for turn in range(passes)], axis=1)
        return {name: batch[name] for name in ("id", "copies", "embedding")} | {"places": pa.FixedSizeListArray.from_arrays(numbers.ravel(), passes).cast(pa.list_(pa.int64()))}

    kinds = dict(rows.dtypes)
    return map_batches(rows, work, f"id bigint, copies bigint, embedding {kinds['embedding']}, places array<bigint>")


def _linked(rows: DataFrame, width: int, cosine: float) -> DataFrame:
    """Links (a, b) that join all similar neighbours of the order in which each partition holds `rows`.

    In a window, a row is linked with the first similar one. Another similar row is linked too unless it has
    that same first one, so a tight group gives one link for each row.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, before = np.zeros(0, np.int64), np.zeros((0, width))
        for batch in batches:
            x = unit(matrix(batch["embedding"], width))
            ids, both = np.concatenate([ids, batch["id"].to_numpy()]), np.concatenate([before, x])
            similar = both @ both.T >= cosine
            np.fill_diagonal(similar, True)
            first = similar.argmax(axis=1)
            a, b = np.nonzero(np.triu(similar[:, len(before):], 1 - len(before)))
            b += len(before)
            keep = (a == first[b]) | (first[a] != first[b])
            yield pa.RecordBatch.from_arrays([pa.array(ids[a[keep]]), pa.array(ids[b[keep]])], ["a", "b"])
            ids, before = ids[-WINDOW:], both[-WINDOW:]

    return rows.mapInArrow(work, "a bigint, b bigint")


def _grouped_links(members: DataFrame, width: int, cosine: float) -> DataFrame:
    """id, near: rows of the same group (id, component, copies, embedding) that are linked with each, itself and copies included."""
    half = math.acos(cosine) / 2 - MARGIN
    centres = members.where("id = component").select(F.col("component").alias("of"), F.col("embedding").alias("centre"))

    def place(batch: pa.RecordBatch) -> dict:
        near = np.clip((unit(matrix(batch["embedding"], width)) * unit(matrix(batch["centre"], width))).sum(axis=1), -1, 1)
        return {name: batch[name] for name in ("id", "component", "copies", "embedding")} | {"outer": pa.array(np.arccos(near) > half)}

    kind = dict(members.dtypes)["embedding"]
    placed = cut_lineage(map_batches(members.join(centres, F.col("component") == F.col("of")).drop("of"), place,
                                     f"id bigint, component bigint, copies bigint, embedding {kind}, outer boolean"))
    groups = cut_lineage(placed.groupBy("component").agg(F.sum(F.when(F.col("outer"), 0).otherwise(F.col("copies"))).alias("inner"),
                                                         F.count(F.lit(1)).alias("rows"), F.max("outer").alias("open")))
    sure = placed.where("not outer").join(groups.select("component", "inner"), "component").select("id", F.col("inner").alias("near"))
    if groups.where("open").isEmpty():
        return sure
    blocks = cut_lineage(placed.join(groups.where("open"), "component")
                         .withColumn("block", F.expr(f"pmod(xxhash64(id), ceil(rows / {BLOCK}))"))
                         .groupBy("component", "block", "outer").agg(F.collect_list("id").alias("ids"), F.collect_list("copies").alias("copies"),
                                                                     F.flatten(F.collect_list(F.expr(f"transform(sequence(0, {width - 1}), i -> cast(coalesce(get(embedding, i), 0) as double))"))).alias("numbers")))
    outer = blocks.where("outer").select("component", F.col("ids").alias("own_ids"), F.col("copies").alias("own_copies"), F.col("numbers").alias("own_numbers"))

    def compare(batch: pa.RecordBatch) -> dict:
        ids, near = [], []
        for row in range(batch.num_rows):
            own, other = (unit(batch[name][row].values.to_numpy().reshape(-1, width)) for name in ("own_numbers", "numbers"))
            own_ids, other_ids = (batch[name][row].values.to_numpy() for name in ("own_ids", "ids"))
            similar = (own @ other.T >= cosine) | (own_ids[:, None] == other_ids)
            ids.append(own_ids)
            near.append(similar @ batch["copies"][row].values.to_numpy())
            if not batch["outer"][row].as_py():
                ids.append(other_ids)
                near.append(batch["own_copies"][row].values.to_numpy() @ similar)
        return {"id": pa.array(np.concatenate(ids)), "near": pa.array(np.concatenate(near))}

    return sure.union(map_batches(outer.join(blocks, "component"), compare, "id bigint, near bigint")).groupBy("id").agg(F.sum("near").alias("near"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Groups of `vectors` (vec_id, embedding) linked by a cosine of at least `cosine`, in double precision.

    Returns for each row vec_id, n_links (other vectors linked with it), component_id (the smallest vec_id
    reachable over links) and kept (vec_id is that smallest one). No pair below the limit is linked. Pairs near
    the limit can be missed; the number of passes follows the number of vectors, so the chance stays the same.

    Equal vectors are one node from the start. Vectors that are null, zero or empty or hold null or non-finite
    components link with nothing; shorter vectors count as filled up with zeros. Rows without vec_id stay as
    they are, with a null component_id.
    """
    rows = only(vectors, "vec_id", "embedding").withColumn("usable", whole("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    usable = rows.where("usable")
    n, width = usable.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    passes = passes_needed(n, cosine)
    classes = cut_lineage(_ordered(usable.groupBy("embedding").agg(F.min("vec_id").cast("bigint").alias("id"), F.count(F.lit(1)).alias("copies")), width, passes))
    found = []
    for turn in range(passes):
        # Ties in another order each time, so that very many of them, dealt over several tasks, still come together.
        order = [F.col("places")[turn], F.xxhash64("id", F.lit(turn))]
        ranged = classes.repartitionByRange(-(-max(n, 1) // RANGE), *order).sortWithinPartitions(*order)
        found.append(cut_lineage(_linked(ranged.select("id", "embedding"), width, cosine)))
    groups = connected_components(reduce(DataFrame.union, found))
    members = cut_lineage(classes.select("id", "copies", "embedding").join(groups.withColumnRenamed("node", "id"), "id"))
    near = _grouped_links(members, width, cosine).join(groups.withColumnRenamed("node", "id"), "id")
    repeated = classes.where("copies > 1").select("id", "copies", F.col("embedding").alias("same"))
    own = rows.join(repeated, F.col("usable") & (F.col("embedding") == F.col("same")), "left").select("vec_id", F.coalesce("id", "vec_id").alias("own"), "copies")
    return (own.join(near, F.col("own") == F.col("id"), "left")
            .select("vec_id", (F.coalesce("near", "copies", F.lit(1)) - 1).cast("bigint").alias("n_links"), F.coalesce("component", "own").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its group of near copies: a cosine of 0.9 or more, whatever the labels."""
    return near_duplicate_vectors(embeddings(spark, data_dir))
