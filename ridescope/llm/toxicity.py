"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term by itself. A factorization machine also gives each
pair of terms a weight, the product of two short vectors, and so learns that an insult next to the
mention of a group says more than either alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.common import documents, map_batches, only
from ridescope.llm.shingles import BLOCK, byte_run_hashes

#: Hash buckets for terms; labelled rows of each class to learn from; terms and factors of the model.
BUCKETS, SAMPLE_ROWS, MOST_TERMS, FACTORS = 1 << 20, 3000, 768, 6
#: Beside whole words, their first bytes are terms, so that one stem covers its endings.
PREFIXES = (4, 5, 6)

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


def term_buckets(text: str | None) -> np.ndarray:
    """The hash buckets of a text's words and word beginnings: letters of any script, A-Z as a-z."""
    codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(codes):
        end = min(at + BLOCK, len(codes))
        if end < len(codes) and (breaks := np.flatnonzero(~_LETTERS[codes[at:end]])).size:
            end = at + int(breaks[-1]) + 1
        found += byte_run_hashes(codes[at:end], _LETTERS, PREFIXES)
        at = end
    return (np.concatenate(found) >> np.uint64(44)).astype(np.int32)


@dataclass
class FactorizationMachine:
    """Terms (sorted hash buckets) with a weight and a factor vector each; presence is all that counts."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, buckets: np.ndarray) -> float:
        """The probability that a text with these term buckets is toxic."""
        places = np.minimum(np.searchsorted(self.terms, buckets), len(self.terms) - 1) if len(self.terms) else buckets[:0]
        present = np.unique(places[self.terms[places] == buckets]) if len(places) else places
        vectors = self.factors[present]
        pairs = 0.5 * float((vectors.sum(axis=0) ** 2).sum() - (vectors ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[present].sum() + pairs, -30, 30))))


def telling_terms(samples: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The terms that toxic texts hold more often than others, beyond chance; the clearest ones first."""
    counts = np.zeros((2, BUCKETS), np.int32)
    for sample, label in zip(samples, toxic):
        counts[int(label), sample] += 1
    sizes = [max(1, int((toxic == label).sum())) for label in (0, 1)]
    share = (counts[0] + counts[1] + 1) / (sum(sizes) + 2)
    z = (counts[1] / sizes[1] - counts[0] / sizes[0]) / np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]))
    best = np.argsort(-z, kind="stable")[:MOST_TERMS]
    return np.sort(best[z[best] > 4]).astype(np.int32)


def fit(samples: list[np.ndarray], toxic: np.ndarray, steps: int = 1000, penalty: float = 1e-4) -> FactorizationMachine:
    """Fit by Adam on the logistic loss. Without both classes every text scores the share of toxic rows."""
    if not len(toxic) or toxic.min() == toxic.max():
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
        return FactorizationMachine(np.zeros(0, np.int32), float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, FACTORS)))
    terms = telling_terms(samples, toxic)
    x = np.zeros((len(samples), len(terms)), np.float32)
    for row, sample in enumerate(samples):
        x[row, np.flatnonzero(np.isin(terms, sample, assume_unique=True))] = 1
    random = np.random.default_rng(0)
    share = toxic.mean()
    values = [np.array([np.log(share / (1 - share))]), np.zeros(len(terms)), random.normal(0, 0.02, (len(terms), FACTORS))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(samples), 1024)
        batch = x[rows]
        sums = batch @ values[2]
        logit = values[0] + batch @ values[1] + 0.5 * ((sums ** 2).sum(axis=1) - batch @ (values[2] ** 2).sum(axis=1))
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[rows]) / len(rows)
        by_term = error @ batch
        slopes = [np.array([error.sum()]), by_term + penalty * values[1],
                  batch.T @ (error[:, None] * sums) - by_term[:, None] * values[2] + penalty * values[2]]
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            value -= 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(terms, float(values[0][0]), values[1], values[2])


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most `sample_rows` labelled documents of each class, picked by a hash of their doc_id."""
    marked = only(labels, "doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").distinct()
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    picked = [marked.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(sample_rows) for label in (0, 1)]
    texts = only(docs, "doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")

    def work(batch: pa.RecordBatch) -> dict:
        terms = [np.unique(term_buckets(text)).tobytes() for text in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"].cast(pa.int32()), "terms": pa.array(terms, pa.binary())}

    rows = sorted(map_batches(texts.select("doc_id", "toxic", "text"), work, "doc_id bigint, toxic int, terms binary").collect())
    return fit([np.frombuffer(r.terms, np.int32) for r in rows], np.array([r.toxic for r in rows], float))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and score (0 to 1) of each row; a null text scores as an empty one."""
    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "score": pa.array([model.score(term_buckets(text)) for text in batch["text"].to_pylist()], pa.float64())}

    return map_batches(only(docs, "doc_id", "text"), work, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside to measure the model, a third of all."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model learned from the labels of those that are not held out.

    `docs` needs doc_id and text, `labels` doc_id and toxic (0 or 1). Returns for each row doc_id,
    held_out, score and predicted (1 from `threshold` on). Rows without doc_id are scored and are not
    held out. Labels that are missing or not 0 or 1 are not used.
    """
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return (score(docs, model).withColumn("held_out", held_out(F.col("doc_id")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")).select("doc_id", "held_out", "score", "predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document."""
    docs = documents(spark, data_dir)
    return toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
