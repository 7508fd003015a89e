"""Score upload rows continuously with the saved champion model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quarry.plans import features as fp
from quarry.plans import modelling as md
from quarry.session import run_dir
from quarry.streaming.common import run_available, stream_table

OUTPUT_COLUMNS = ["row_id", "upload_id", "error", "predicted_survived", "probability"]


def score_stream(source: DataFrame, model: PipelineModel, out_path: str, checkpoint: str) -> None:
    """Append scored rows to ``out_path``; the file sink's log makes each row land once."""
    scored = md.score_rows(model, fp.coerce_requests(source)).select(*OUTPUT_COLUMNS)
    q = (scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start(out_path))
    run_available(q)


def score_uploads_stream(spark: SparkSession, base: str) -> DataFrame:
    model, _ = md.champion(spark, base)
    root = run_dir(spark, "score-stream")
    score_stream(stream_table(spark, base, "score_requests"), model, f"{root}/scored", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/scored").select(*OUTPUT_COLUMNS)
