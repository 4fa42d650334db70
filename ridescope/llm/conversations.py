"""Chat logs as training texts, without the snapshots that longer logs contain.

A chat service often logs a conversation again after every turn. Each log's turns are hashed one after
the other, so that a hash stands for all turns up to there. A log whose last hash is an inner hash of
another log is a snapshot of it and is dropped; equal logs leave one.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.common import map_batches, only, prepare
from ridescope.session import cut_lineage

#: How a turn is written; each conversation is one text.
TURN = "<|{role}|>\n{text}<|end|>\n"


def formatted_conversations(turns: DataFrame, template: str = TURN) -> DataFrame:
    """The conversations that are not the beginning of another one, each as one text.

    `turns` needs conv_id, turn, role and text. Returns conv_id (the smallest, of equal conversations),
    turns, copies (equal conversations, itself included) and text. Turns follow in order of `turn`, then
    role and text, with missing values first; a missing role is written as unknown, a missing text as
    empty. Repeated rows are one turn. Rows without conv_id belong to no conversation and are left out.
    The turns of one conversation must fit into a row, since its text does.
    """
    rows = only(turns, "conv_id", "turn", "role", "text").where("conv_id is not null")
    logs = rows.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("log"))

    def work(batch: pa.RecordBatch) -> dict:
        sizes, prefixes, texts = [], [], []
        for log in batch["log"].to_pylist():
            state, own, written = xxhash.xxh3_128(), [], []
            for turn in log:
                text = template.format(role=turn["role"] if turn["role"] is not None else "unknown", text=turn["text"] or "")
                data = text.encode("utf-8", "surrogatepass")
                state.update(len(data).to_bytes(8, "little") + data)
                own.append(state.digest())
                written.append(text)
            sizes.append(len(log))
            prefixes.append(own)
            texts.append("".join(written))
        return {"conv_id": batch["conv_id"], "turns": pa.array(sizes, pa.int64()), "prefixes": pa.array(prefixes, pa.list_(pa.binary())),
                "text": pa.array(texts, pa.string())}

    hashed = cut_lineage(map_batches(logs, work, "conv_id bigint, turns bigint, prefixes array<binary>, text string"))
    whole = (hashed.groupBy(F.element_at("prefixes", -1).alias("whole")).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    inner = hashed.select(F.explode(F.slice("prefixes", F.lit(1), F.size("prefixes") - 1)).alias("whole")).distinct()
    kept = whole.join(inner, "whole", "left_anti").select("conv_id", "copies")
    return hashed.select("conv_id", "turns", "text").join(kept, "conv_id").select("conv_id", "turns", "copies", "text")


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that no longer one contains, as a training text."""
    return formatted_conversations(prepare(spark).read.parquet(f"{data_dir}/conversations.parquet"))
