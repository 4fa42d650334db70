"""Passages that repeat across documents, found by hashing sentences.

Each line is cut into sentences. Sentences are normalised and hashed, equal hashes are grouped over
all documents, and of each group only the earliest sentence stays. What is removed is a run of such
repeats that is long enough to be a passage; its place in the original text is kept.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.common import documents, map_batches, only
from ridescope.session import cut_lineage

#: Words in a run of repeated sentences from which on it is a passage. Shorter repeats are common phrases.
LEAST_WORDS = 25

_SENTENCE = re.compile(r"[^\s.!?](?:[^.!?\n]*[^\s.!?])?[.!?]*")


def sentences(text: str) -> list[tuple[int, int]]:
    """(start, end) of the sentences of a text, which end at a full stop, ! or ?, or with the line."""
    return [m.span() for m in _SENTENCE.finditer(text)]


def _normal(sentence: str) -> str:
    return " ".join(sentence.lower().split())


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages of each row that an earlier document, or an earlier place in it, holds already.

    `docs` needs doc_id and text. Earlier means a smaller doc_id, then a smaller place. Upper and lower
    case and the amount of white space make no difference. Returns for each row doc_id, starts and ends
    (in code points of the original text), first_doc_ids (for each passage, the documents that keep its
    sentences) and removed_chars. A null or empty text has no passages; rows without doc_id have none
    and make none; rows that share a doc_id but not a text are separate.
    """
    texts = only(docs, "doc_id", "text").withColumn("text_key", F.xxhash64("text"))

    def units(batch: pa.RecordBatch) -> dict:
        owners, places, starts, ends, words, hashes = [], [], [], [], [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            found = sentences(text or "")
            normal = [_normal(text[a:b]) for a, b in found]
            owners += [row] * len(found)
            places += range(len(found))
            starts += [a for a, _ in found]
            ends += [b for _, b in found]
            words += [n.count(" ") + 1 for n in normal]
            hashes += [xxhash.xxh3_128_digest(n.encode("utf-8", "surrogatepass")) for n in normal]
        halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        owners = pa.array(owners, pa.int64())
        return {"doc_id": batch["doc_id"].take(owners), "text_key": batch["text_key"].take(owners), "place": pa.array(places, pa.int32()),
                "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32()), "words": pa.array(words, pa.int32()),
                "high": pa.array(halves[:, 0]), "low": pa.array(halves[:, 1])}

    rows = map_batches(texts.where("doc_id is not null and text is not null"), units,
                       "doc_id bigint, text_key bigint, place int, start int, end int, words int, high bigint, low bigint")
    first = rows.groupBy("high", "low").agg(F.min(F.struct("doc_id", "text_key", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = cut_lineage(first.where("n > 1").select("high", "low", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"),
                                        F.col("first.place").alias("first_place")))
    repeats = (rows.join(first, ["high", "low"]).where("not (doc_id = first_id and text_key = first_key and place = first_place)")
               .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct("place", "start", "end", "words", "first_id"))).alias("found")))

    def runs(batch: pa.RecordBatch) -> dict:
        out = {"starts": [], "ends": [], "first_doc_ids": []}
        for found in batch["found"].to_pylist():
            passages, run = [], []
            for unit in [*found, None]:
                if run and (unit is None or unit["place"] != run[-1]["place"] + 1):
                    if sum(u["words"] for u in run) >= least_words:
                        passages.append((run[0]["start"], run[-1]["end"], sorted({u["first_id"] for u in run})))
                    run = []
                run.append(unit)
            for name, column in zip(out, zip(*passages) if passages else ((), (), ())):
                out[name].append(list(column))
        kinds = {"starts": pa.list_(pa.int32()), "ends": pa.list_(pa.int32()), "first_doc_ids": pa.list_(pa.list_(pa.int64()))}
        return {"doc_id": batch["doc_id"], "text_key": batch["text_key"]} | {name: pa.array(column, kinds[name]) for name, column in out.items()}

    passages = map_batches(repeats, runs, "doc_id bigint, text_key bigint, starts array<int>, ends array<int>, first_doc_ids array<array<bigint>>")
    none = F.array().cast("array<int>")
    return (texts.select("doc_id", "text_key").join(passages, ["doc_id", "text_key"], "left")
            .select("doc_id", F.coalesce("starts", none).alias("starts"), F.coalesce("ends", none).alias("ends"),
                    F.coalesce("first_doc_ids", F.array().cast("array<array<bigint>>")).alias("first_doc_ids"))
            .withColumn("removed_chars", F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0), lambda x, y: x + y).cast("bigint")))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated passages to remove from every document."""
    return repeated_passages(documents(spark, data_dir))
