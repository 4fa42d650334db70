"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of the shingle hashes gives two signature values, its smallest and its largest
hash. Both agree between two documents with a probability equal to the Jaccard similarity of their
shingle sets, so a signature of n values costs n/2 hash evaluations a shingle. The values are cut
into bands; documents that agree on a whole band are candidates, and every candidate pair is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.functions.graph import connected_components
from ridescope.llm.common import documents, map_batches, only
from ridescope.llm.shingles import mix, shingle_set
from ridescope.session import cut_lineage

#: 40 bands of 8 values, from 160 permutations. A pair of similarity 0.85 shares no band with a
#: chance of 3 in a million, one of 0.8 with a chance of 6 in 10,000.
BANDS, ROWS = 40, 8

#: The bands are looked at in these runs. Copies are mostly in one group after the first, so few of them are compared again.
RUNS = ((0, 4), (4, BANDS))
#: Members of a large group that one text from another group is compared with at a time.
TRIES = 8
#: Another turn of such comparisons follows only if the last one gave a link for so many of those texts.
WORTHWHILE = 10
#: Buckets of up to this size have all their pairs looked at, at most half as many for each member.
SMALL_BUCKET = 16
#: Documents up to this number are sent to every task to find their texts, a few MB; more are joined by key.
MOST_BROADCAST = 200_000
#: Shingles are ordered by how many documents hold one of the same slot; a power of two, 8 bytes each.
SLOTS = 1 << 20

_random = np.random.Generator(np.random.PCG64(7))
_MASKS = _random.integers(0, 1 << 32, (BANDS * ROWS // 2, 1), dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 31, (BANDS * ROWS // 2, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = _random.integers(0, 1 << 63, (1, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_NUMBERS = np.arange(BANDS, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest hash of a shingle set under each permutation, side by side."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[None, :]
    low = np.full(len(_MASKS), 0xFFFFFFFF, np.uint32)
    high = np.zeros(len(_MASKS), np.uint32)
    for at in range(0, values.shape[1], 1024):
        hashed = (values[:, at:at + 1024] ^ _MASKS) * _FACTORS
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.stack([low, high], axis=1).ravel()


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a document's signature."""
    rows = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    return mix((rows * _PLACES).sum(axis=1, dtype=np.uint64) + mix(_BAND_NUMBERS)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets have a Jaccard similarity of at least `percent` hundredths."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, key, n_shingles, set_key (equal for equal sets, null for empty ones) and the band keys."""
    def work(batch: pa.RecordBatch) -> dict:
        sizes, keys, bands, last = [], [], [], (object(), ())
        for text in batch["text"].to_pylist():
            if text != last[0]:
                found = shingle_set(text, words)
                last = (text, (len(found), xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None,
                               band_keys(found) if len(found) else np.zeros(0, np.int64)))
            for column, value in zip((sizes, keys, bands), last[1]):
                column.append(value)
        return {"doc_id": batch["doc_id"], "key": batch["key"], "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(keys, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))}

    return map_batches(docs, work, "doc_id bigint, key bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole texts are similar enough. Only texts that are in a pair are shuffled."""
    pairs = cut_lineage(pairs)
    wanted = cut_lineage(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct())
    texts = docs.join(F.broadcast(wanted) if wanted.count() <= MOST_BROADCAST else wanted, "key", "left_semi")
    left = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    right = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))

    def work(batch: pa.RecordBatch) -> dict:
        sets = lru_cache(64)(lambda text: shingle_set(text, words))
        keep = pa.array([similar(sets(a), sets(b), percent) for a, b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist())], pa.bool_())
        return {"a": batch["a"].filter(keep), "b": batch["b"].filter(keep)}

    return cut_lineage(map_batches(pairs.join(left, "b").join(right, "a").select("a", "b", "text_a", "text_b"), work, "a bigint, b bigint").distinct())


def _possible_pairs(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every pair (a, b) of `members` (id, group) from different groups that can be similar enough.

    With the shingles of all sets in one order, two similar sets share one near the start of both: what
    follows the first shared shingle bounds the overlap. The order starts with the rarest, so that few
    sets meet. The set with fewer shingles has the shared one within a shorter start.
    """
    members = cut_lineage(members)
    texts = docs.join(F.broadcast(members) if members.count() <= MOST_BROADCAST else members, F.col("key") == F.col("id")).select("id", "group", "text")

    def slots(batch: pa.RecordBatch) -> dict:
        found = [(shingle_set(text, words) % np.uint64(SLOTS)).astype(np.int64) for text in batch["text"].to_pylist()]
        slot, n = np.unique(np.concatenate(found), return_counts=True)
        return {"slot": pa.array(slot), "n": pa.array(n)}

    held = map_batches(texts, slots, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    frequency = np.ones(SLOTS, np.int64)
    frequency[held["slot"].to_numpy()] = held["n"].to_numpy()

    def starts(batch: pa.RecordBatch) -> dict:
        rows, shingles, places, sizes = [], [], [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            found = shingle_set(text, words)
            common = frequency[(found % np.uint64(SLOTS)).astype(np.int64)]
            order = np.lexsort((found, common))[:len(found) - -(-percent * len(found) // 100) + 1]
            place = np.flatnonzero(common[order] > 1)
            rows.append(np.full(len(place), row))
            shingles.append(found[order][place].view(np.int64))
            places.append(place)
            sizes.append(np.full(len(place), len(found)))
        rows = pa.array(np.concatenate(rows))
        return {"id": batch["id"].take(rows), "group": batch["group"].take(rows), "shingle": pa.array(np.concatenate(shingles)),
                "place": pa.array(np.concatenate(places)), "n": pa.array(np.concatenate(sizes))}

    entries = cut_lineage(map_batches(texts, starts, "id bigint, group bigint, shingle bigint, place bigint, n bigint"))
    # Members of the largest group at a shingle meet only those of other groups, never each other.
    largest = (entries.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("shingle").agg(F.max_by("group", F.struct("size", "group")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    entries = cut_lineage(entries.join(largest.drop("groups"), "shingle").withColumn("inner", F.col("group") == F.col("largest")).drop("largest"))
    few = entries.where(f"{100 + percent} * (n - place) >= {2 * percent} * n")
    others = entries.toDF("shingle", *[f"other_{c}" for c in entries.columns[1:]])
    near = F.expr(f"""group <> other_group and n <= other_n and {100 + percent} * (n - place) >= {percent} * (n + other_n)
                      and {100 + percent} * (other_n - other_place) >= {percent} * (n + other_n)""")
    met = few.where("not inner").join(others, "shingle").where(near).union(few.where("inner").join(others.where("not other_inner"), "shingle").where(near))
    return met.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least `percent` hundredths.

    `docs` needs doc_id and text. Returns for each of its rows doc_id, n_shingles (distinct runs of
    `words` words), component_id (the smallest doc_id reachable over links) and kept (doc_id is that
    smallest one).

    Documents with equal shingle sets are one node from the start. First, the members of every bucket
    (documents that agree on a band) are compared with one of the bucket's largest group, unless they belong to
    it already. Then small buckets have their other pairs from different groups compared. In large buckets, those
    outside the largest group are compared with more of its members in turn, while that links many of them. Among
    what is left there, every pair from different groups is then ruled out by its rarest shingles or compared.
    So the pairs grow with the number of documents, not with the square of a group.

    A text without words has no shingles and is linked with nothing. Rows without doc_id are kept as
    they are, with a null component_id. Rows that share a doc_id are judged each by its own text.
    """
    # Rows are told apart by doc_id and text, since a doc_id can occur twice.
    docs = only(docs, "doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    sketches = cut_lineage(_sketches(docs, words))
    known = sketches.where("doc_id is not null and set_key is not null")
    classes = cut_lineage(known.groupBy("set_key").agg(F.min("key").alias("id"), F.min("doc_id").alias("lowest"), F.min_by("bands", "key").alias("bands")))

    pair = [F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")]
    links = groups = None

    def labelled_entries(start: int, end: int) -> DataFrame:
        """id, band and group of every node for a run of bands."""
        own = classes.select("id", F.slice("bands", start + 1, end - start).alias("bands"))
        if groups is None:
            return own.select("id", F.explode("bands").alias("band"), F.col("id").alias("group"))
        joined = own.join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
        return joined.select("id", F.explode("bands").alias("band"), F.coalesce("component", "id").alias("group"))

    def buckets(entries: DataFrame) -> DataFrame:
        """The bands of several groups: their size, and the largest group with one of its members."""
        return (entries.groupBy("band", "group").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("other"))
                .groupBy("band").agg(F.sum("size").alias("all"), F.count(F.lit(1)).alias("groups"), F.max(F.struct("size", "other", F.col("group").alias("other_group"))).alias("centre"))
                .where("groups > 1").select(F.col("band").alias("of"), F.col("all").alias("size"), "centre.other", "centre.other_group"))

    def outside(entries: DataFrame, several: DataFrame) -> DataFrame:
        """The entries that are not in the largest group of their band."""
        return entries.join(several, (F.col("band") == F.col("of")) & (F.col("group") != F.col("other_group")))

    for run in RUNS:
        entries = labelled_entries(*run)
        found = _confirmed(outside(entries, buckets(entries)).select(*pair).distinct(), docs, words, percent)
        links = found if links is None else links.union(found)
        groups = connected_components(links)

    entries = labelled_entries(0, BANDS)
    several = cut_lineage(buckets(entries).where("size > 2"))
    small = cut_lineage(entries.join(several.where(F.col("size") <= SMALL_BUCKET).select("of"), F.col("band") == F.col("of")).select("band", "id", "group"))
    pairs = small.join(small.toDF("band", "other", "other_group"), "band").where("id < other and group <> other_group").select(*pair)
    apart = cut_lineage(outside(entries, several.where(F.col("size") > SMALL_BUCKET)).select("id", "group", "other_group").distinct())
    members = classes.select("id").join(groups.select(F.col("node").alias("id"), "component"), "id", "left").select("id", F.coalesce("component", "id").alias("other_group"))
    turn = 0
    while True:
        wanted = members.join(apart.select("other_group").distinct(), "other_group")
        tries = [F.min_by("id", F.xxhash64("id", F.lit(TRIES * turn + i))) for i in range(TRIES)]
        chosen = wanted.groupBy("other_group").agg(F.array_distinct(F.array(*tries)).alias("others")).select("other_group", F.explode("others").alias("other"))
        found = _confirmed(pairs.union(apart.join(chosen, "other_group").select(*pair)).distinct(), docs, words, percent)
        links, turn, waiting = links.union(found), turn + 1, apart.count()
        if not waiting or WORTHWHILE * found.count() < waiting:
            break
        groups, pairs = connected_components(links), pairs.limit(0)
        now = groups.select(F.col("node").alias("id"), F.col("component").alias("group"))
        then = groups.select(F.col("node").alias("other_group"), F.col("component").alias("new_group"))
        members = classes.select("id").join(now, "id", "left").select("id", F.coalesce("group", "id").alias("other_group"))
        # A group is named after one of its members, so its new name is that member's group.
        apart = cut_lineage(apart.drop("group").join(now, "id", "left").join(then, "other_group", "left")
                            .select("id", F.coalesce("group", "id").alias("group"), F.coalesce("new_group", "other_group").alias("other_group"))
                            .where("group <> other_group").distinct())
    if waiting:
        left = apart.select("id", "group").union(members.join(apart.select("other_group").distinct(), "other_group").select("id", F.col("other_group").alias("group")))
        links = links.union(_confirmed(_possible_pairs(left.distinct(), docs, words, percent), docs, words, percent))
    groups = connected_components(links)
    named = cut_lineage(classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("set_key", "lowest", F.coalesce("component", "id").alias("group")))
    joined = cut_lineage(named.join(named.groupBy("group").agg(F.min("lowest").alias("component_id")), "group").select("set_key", "component_id"))
    return (sketches.join(joined, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(documents(spark, data_dir), words=3, percent=85)
