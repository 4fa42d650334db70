"""Stupid-backoff language-model scores of documents against the rest of the corpus.

The n-gram counts of the whole corpus are a table partitioned by hash. Documents are dealt into
blocks; each block adds up its own n-grams first and asks the count table for their totals, as one
sorted array for each partition of the table. So an n-gram costs a few bytes in the shuffle however
often it occurs in a block, and no word is too frequent for one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.common import documents, only
from ridescope.llm.shingles import shingle_hashes, word_hashes

#: Longest n-gram, and the factor for each step to a shorter one.
ORDER, BACKOFF = 2, 0.4
#: There are as many blocks as partitions of the count table: one at 30,000 words, and more by the square root,
#: so that the arrays sent between them grow like the corpus; but no block is planned for over 8 million words.
FIRST_BLOCK, MOST_WORDS = 30_000, 8_000_000


def _grams(text: str | None, order: int) -> list[np.ndarray]:
    """For each length, the hash of the n-gram that starts at each word; lengths that do not fit have none."""
    words = word_hashes(text)
    return [shingle_hashes(words, n) if len(words) >= n else words[:0] for n in range(1, order + 1)]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))


def _by_byte(values: np.ndarray) -> bytes:
    """Sorted numbers as differences, first all first bytes, then all second ones: mostly zeros, which compress."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def log_score(grams: list[np.ndarray], known: np.ndarray, totals: np.ndarray, words: int) -> float:
    """The sum of the words' log scores. The document's own n-grams do not count as seen.

    A word scores its n-gram's count over that of the n-gram without it; if nobody else has the n-gram,
    BACKOFF times the score of the next shorter one, down to its share of all words. A word seen nowhere
    else counts as half a word.
    """
    size, order = len(grams[0]), len(grams)
    counts = []
    for gram in grams:
        own, times = _distinct(gram)
        others = totals[np.searchsorted(known, own)] - times
        counts.append(others[np.searchsorted(own, gram)] if len(gram) else np.zeros(0, np.int64))
    rest = max(1, words - size)
    scores, open_ = np.log(np.maximum(counts[0], 0.5) / rest), np.ones(size, bool)
    result = scores + np.log(BACKOFF) * np.minimum(np.arange(size), order - 1)
    for n in range(order, 1, -1):
        at = np.arange(n - 1, size)
        whole, context = counts[n - 1], counts[n - 2][:max(0, size - n + 1)]
        seen = open_[at] & (whole > 0)
        steps = np.minimum(at, order - 1) + 1 - n
        result[at[seen]] = (np.log(whole[seen] / context[seen]) + np.log(BACKOFF) * steps[seen])
        open_[at[seen]] = False
    return float(result.sum())


def language_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """How well the rest of the corpus predicts each document.

    `docs` needs doc_id and text. Returns for each row doc_id, words, log_score (sum over its words) and
    mean_log_score (null without words). Junk scores low, copied and fluent texts high. A null text is
    empty; rows without doc_id are scored too; repeated rows count as often as they occur.
    """
    lengths = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    all_words = only(docs, "text").agg(F.sum(lengths.cast("bigint"))).first()[0] or 0
    parts = 1 + max(math.isqrt(all_words // FIRST_BLOCK), all_words // MOST_WORDS)
    blocks = only(docs, "doc_id", "text").withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
    edges = [(i << 64) // parts for i in range(parts)]

    def ask(table: pa.Table) -> pa.Table:
        grams = [g for text in table["text"].to_pylist() for g in _grams(text, order)]
        keys, counts = _distinct(np.concatenate(grams))
        cuts = [*np.searchsorted(keys, np.array(edges, np.uint64)), len(keys)]
        some = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
        return pa.table({"part": pa.array(some, pa.int32()), "asker": pa.array([table["block"][0].as_py()] * len(some), pa.int32()),
                         "grams": pa.array([_by_byte(keys[cuts[i]:cuts[i + 1]]) for i in some], pa.binary()),
                         "counts": pa.array([counts[cuts[i]:cuts[i + 1]].astype(np.int64).tobytes() for i in some], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        grams = [_from_bytes(x) for x in table["grams"].to_pylist()]
        merged, counts = np.concatenate(grams), np.concatenate([np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()])
        ranks = np.argsort(merged, kind="stable")
        ordered = merged[ranks]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        totals = np.empty(len(merged), np.int64)
        totals[ranks] = np.repeat(np.add.reduceat(counts[ranks], first), np.diff(np.append(first, len(merged))))
        ends = np.cumsum([len(g) for g in grams])
        return pa.table({"block": table["asker"], "part": table["part"], "totals": pa.array([t.tobytes() for t in np.split(totals, ends[:-1])], pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams = [_grams(text, order) for text in texts["text"].to_pylist()]
        known, _ = _distinct(np.concatenate([g for own in grams for g in own] or [np.zeros(0, np.uint64)]))
        parts_in_order = sorted(zip(answers["part"].to_pylist(), answers["totals"].to_pylist()))
        totals = np.concatenate([np.frombuffer(t, np.int64) for _, t in parts_in_order] or [np.zeros(0, np.int64)])
        return pa.table({"doc_id": texts["doc_id"].cast(pa.int64()), "words": pa.array([len(own[0]) for own in grams], pa.int64()),
                         "log_score": pa.array([log_score(own, known, totals, all_words) if len(own[0]) else 0.0 for own in grams], pa.float64())})

    asked = blocks.groupBy("block").applyInArrow(ask, "part int, asker int, grams binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(answer, "block int, part int, totals binary")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id bigint, words bigint, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("words") > 0, F.col("log_score") / F.col("words")))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document."""
    return language_scores(documents(spark, data_dir))
