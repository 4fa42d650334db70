"""Score churn feature rows as they land, with the saved logistic model.

Scoring is stateless (the fitted pipeline is applied to each micro-batch); scores are appended to
a batch-partitioned table, and a rider scored more than once keeps its latest arrival.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridescope.operators.models import churn_score
from ridescope.streaming.common import read_batches, read_landing, run_batches, write_batch


def score_stream(spark: SparkSession, model: PipelineModel, landing: str, schema: T.StructType,
                 work_dir: str, files_per_batch: int = 1) -> DataFrame:
    scores_dir = f"{work_dir}/stream_scores"

    def score(batch: DataFrame, batch_id: int) -> None:
        seq = F.monotonically_increasing_id()
        write_batch(churn_score(model, batch).select("user_id", "churn_score", "has_history", seq.alias("seq")),
                    scores_dir, batch_id)

    run_batches(spark, read_landing(spark, landing, schema, files_per_batch), score, f"{work_dir}/checkpoints/scores")
    w = Window.partitionBy("user_id").orderBy(F.desc("batch"), F.desc("seq"))
    return (read_batches(spark, scores_dir).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("user_id", "churn_score", "has_history"))
