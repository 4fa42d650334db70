"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Scores are inner products. Rows are scanned in place, in buckets of similar length. A bucket keeps, for each
coordinate, its directions in sorted order. From the score that an anchor still needs follows the smallest
cosine that can reach it in a bucket; that cosine in turn limits where a direction can lie in the anchor's
largest coordinates. The rows within all these ranges are scored exactly. Where the needed score is too low for
the ranges to rule out much, the whole bucket is scored.

Anchors go to the tasks in pieces of at most ANCHORS; each piece is met by all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridescope.llm.common import only
from ridescope.llm.vectors import embeddings, whole, whole_numbers
from ridescope.session import cut_lineage

#: Anchors sent to the tasks at a time, 512 bytes each for 64 components.
ANCHORS = 16_384
#: Rows searched at a time, cut into buckets whose shortest row has at least this share of the longest one's length.
ROWS, SHORTEST = 8192, 0.9
#: Coordinates looked at for each anchor, and the share of a bucket that the narrowest range may hold to be worth it.
FOCUS, WORTHWHILE = 4, 0.4
#: Anchors scored in one matrix product.
TOGETHER = 128


class Bucket:
    """Rows of similar length with their directions sorted by each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = float(lengths.max())
        directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0)

    def feasible(self, anchor: np.ndarray, length: float, score: float) -> np.ndarray | None:
        """The rows that can reach `score` with an anchor; None if too few can be ruled out."""
        if score > length * self.longest * (1 + 1e-9):
            return np.zeros(0, np.int64)
        if score <= 0:
            return None
        cosine = min(score / (length * self.longest), 1.0) * (1 - 1e-9)
        ranges = []
        for place in np.argsort(-np.abs(anchor))[:FOCUS]:
            own = anchor[place] / length
            reach = np.sqrt((1 - own * own) * (1 - cosine * cosine)) + 1e-9
            # Beyond these, a direction equal to the anchor's in this coordinate is the nearest possible one.
            low = -1.0 if own <= -cosine else own * cosine - reach
            high = 1.0 if own >= cosine else own * cosine + reach
            ranges.append(self.order[slice(*np.searchsorted(self.sorted[:, place], [low, high + 1e-12])), place])
        ranges.sort(key=len)
        if len(ranges[0]) > WORTHWHILE * len(self.ids):
            return None
        left = np.ones(len(self.ids), np.int8)
        for rows in ranges[1:]:
            left[rows] += 1
        return ranges[0][left[ranges[0]] == len(ranges)]


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        rows = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
    return np.arange(len(scores))


class Search:
    """For each wanted (anchor, low, high), the k best rows of the same or of another label that score within it."""

    def __init__(self, anchors: dict, wanted: dict, k: int, same: bool, width: int):
        self.anchors, self.k, self.same, self.width = anchors, k, same, width
        self.number, self.low, self.high = wanted["number"], wanted["low"].astype(float), wanted["high"]
        self.lengths = np.sqrt((anchors["vector"] ** 2).sum(axis=1))
        order = np.argsort(wanted["anchor"], kind="stable")
        self.own = np.split(order, np.searchsorted(wanted["anchor"][order], np.arange(1, len(anchors["id"]))))
        self.scores: dict[int, np.ndarray] = {}
        self.ids: dict[int, np.ndarray] = {}

    def _offer(self, bucket: Bucket, anchor: int, rows: np.ndarray | slice, scores: np.ndarray) -> None:
        ids, fits = bucket.ids[rows], (bucket.labels[rows] == self.anchors["label"][anchor]) == self.same
        if self.same:
            fits &= ids != self.anchors["id"][anchor]
        for want in self.own[anchor]:
            good = np.flatnonzero(fits & (scores >= self.low[want]) & (scores <= self.high[want]))
            if len(good):
                new = good[_first(scores[good], ids[good], self.k)]
                all_scores = np.concatenate([self.scores.get(want, np.zeros(0)), scores[new]])
                all_ids = np.concatenate([self.ids.get(want, np.zeros(0, np.int64)), ids[new]])
                best = _first(all_scores, all_ids, self.k)
                self.scores[want], self.ids[want] = all_scores[best], all_ids[best]
                if len(best) == self.k:
                    self.low[want] = all_scores[best].min()

    def _scan(self, bucket: Bucket) -> None:
        whole_bucket = []
        for anchor, own in enumerate(self.own):
            if len(own):
                rows = bucket.feasible(self.anchors["vector"][anchor], self.lengths[anchor], self.low[own].min())
                if rows is None:
                    whole_bucket.append(anchor)
                elif len(rows):
                    self._offer(bucket, anchor, rows, bucket.vectors[rows] @ self.anchors["vector"][anchor])
        for at in range(0, len(whole_bucket), TOGETHER):
            some = whole_bucket[at:at + TOGETHER]
            for anchor, scores in zip(some, self.anchors["vector"][some] @ bucket.vectors.T):
                self._offer(bucket, anchor, slice(None), scores)

    def _search(self, batches: list[pa.RecordBatch]) -> None:
        ids, labels = (np.concatenate([b[name].to_numpy() for b in batches]) for name in ("id", "label"))
        vectors = np.concatenate([whole_numbers(b["embedding"], self.width) for b in batches])
        lengths = np.sqrt((vectors ** 2).sum(axis=1))
        order, at = np.argsort(-lengths, kind="stable"), 0
        while at < len(order):
            end = int(np.searchsorted(-lengths[order], -SHORTEST * lengths[order[at]], side="right"))
            rows, at = order[at:end], end
            self._scan(Bucket(ids[rows], labels[rows], vectors[rows], lengths[rows]))

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROWS:
                self._search(held)
                held = []
        if held:
            self._search(held)
        for want, scores in self.scores.items():
            yield pa.RecordBatch.from_pydict({"number": np.full(len(scores), self.number[want]), "id": self.ids[want], "score": scores.astype(np.int64)})


def _best(rows: DataFrame, anchors: dict, wanted: dict, k: int, same: bool, width: int) -> DataFrame:
    """number, id, score and rank of the k best rows for each wanted number over all tasks."""
    search = Search(anchors, wanted, k, same, width)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(search, "number bigint, id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Negatives for each anchor and positive of `vectors` (vec_id, embedding, label).

    Anchors are the rows that `anchor` names. A score is the inner product of two vectors with components in whole
    256ths; higher ones come first, ties by smaller vec_id. An anchor's positives are its first `positives` other
    rows of the same label. For each, the result holds the first `negatives` rows of another label that score
    between `low` and `high` hundredths of the positive's score: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score. Fewer are returned where fewer exist, so negative positive scores have none.

    Rows take no part without a vec_id, a label or a vector of finite components. Shorter vectors count as filled
    up with zeros. Rows that share a vec_id are rows of their own, but none is a positive of itself.
    """
    rows = only(vectors, "vec_id", "embedding", "label").where(whole("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    # Labels of any type, as numbers.
    rows = rows.select(F.col("vec_id").cast("bigint").alias("id"), "embedding", F.xxhash64("label").alias("label"), anchor.alias("anchor"))
    chosen = rows.where("anchor").drop("anchor").dropDuplicates(["id"])
    n, width = chosen.count(), rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    pieces = -(-n * 5 // (4 * ANCHORS)) or 1
    found = []
    for piece in range(pieces):
        own = chosen.where(F.pmod(F.xxhash64("id"), F.lit(pieces)) == piece)
        table = own.toArrow().combine_chunks()
        if not table.num_rows:
            continue
        anchors = {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(), "vector": whole_numbers(table["embedding"].combine_chunks(), width)}
        every = np.arange(table.num_rows)
        nothing, anything = np.full(table.num_rows, -np.inf), np.full(table.num_rows, np.inf)
        # The anchors alone give each a score that its last positive reaches at least.
        wanted = {"number": every, "anchor": every, "low": nothing, "high": anything}
        reached = _best(own, anchors, wanted, positives, True, width).where(F.col("rank") == positives).select("number", "score").toArrow()
        wanted["low"] = nothing.copy()
        wanted["low"][reached["number"].to_numpy()] = reached["score"].to_numpy()
        best = _best(rows.drop("anchor"), anchors, wanted, positives, True, width).toArrow()
        at, score = best["number"].to_numpy(), best["score"].to_numpy()
        pairs = np.arange(len(at))
        wanted = {"number": pairs, "anchor": at, "low": -(-low * score // 100), "high": high * score // 100}
        given = rows.sparkSession.createDataFrame(pa.table({"number": pairs, "anchor_id": anchors["id"][at], "positive_id": best["id"], "positive_score": best["score"]}))
        found.append(cut_lineage(_best(rows.drop("anchor"), anchors, wanted, negatives, False, width).join(F.broadcast(given), "number")))
    columns = ["anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.select(*columns)


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    One label in seven is moved to the next of ten, as labels from a classifier would be: near copies of an anchor
    then turn up among the rows of other labels, and the upper limit has to keep them out.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(embeddings(spark, data_dir).withColumn("label", moved), F.col("vec_id") % 100 == 0)
