"""Shared ML utilities: train/test splitting, feature hashing, fitting and model persistence."""

import json
from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from doorstep.functions.sql import case_when, quote
from doorstep.run import log_counters
from doorstep.scaling.staging import stage
from doorstep.sources.files import HadoopFileSystem, new_scratch_folder, unique_name

HASHED_FEATURES = 1 << 15

# Estimator params that make training stop on convergence rather than at an iteration limit.
CONVERGENCE_PARAMS = {"tol": 1e-4, "maxIter": 2**31 - 1}


def split(is_labelled: str, unlabelled_split: str) -> str:
    """Build a SQL expression that assigns each row to `train`, `test` or `unlabelled_split`.

    IDs end in a random hex digit, which gives a stable holdout of 3/16 of the labelled rows.
    """
    is_test = "right(id, 1) IN ('0', '1', '2')"
    return case_when(
        {f"({is_labelled}) IS NOT TRUE": quote(unlabelled_split), is_test: "'test'"},
        "'train'",
    )


def categorical_tokens(**features: str) -> str:
    """Build a SQL array of `name=value` tokens. Null is treated as its own category."""
    tokens = (
        f"concat_ws('=', '{name}', cast({value} AS string))"
        for name, value in features.items()
    )
    return f"array({', '.join(tokens)})"


def build_hashing_pipeline(tokens_expr: str, estimator: Estimator) -> Pipeline:
    """Build a pipeline that feeds hashed tokens to `estimator`.

    Feature hashing needs no vocabulary to be built or broadcast, and it tolerates unseen tokens.
    """
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {tokens_expr} AS tokens FROM __THIS__"
            ),
            HashingTF(
                inputCol="tokens",
                outputCol="features",
                numFeatures=HASHED_FEATURES,
                binary=True,
            ),
            estimator,
        ]
    )


def fit(pipeline: Pipeline, train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline of transformers followed by one estimator. Empty input yields a model with no stages.

    The estimator scans its input several times, so the features are materialized first. The iteration
    count, final loss and last iteration's improvement are logged.
    """
    *transformers, estimator = pipeline.getStages()
    examples = stage(
        PipelineModel(transformers).transform(train_df).selectExpr("features", "label")
    )
    if not examples.rows:
        return PipelineModel([])
    model = estimator.fit(examples.frame)
    losses = model.summary.objectiveHistory
    log_counters(
        "fit",
        {
            "steps": len(losses) - 1,
            "loss": losses[-1],
            "last_gain": losses[-2:][0] - losses[-1],
        },
    )
    # Save and reload the model to drop its training summary. The summary references the session, which
    # Spark 4.1 cannot serialize for tasks once it has observed metrics.
    scratch_dir = new_scratch_folder(train_df.sparkSession, "fit")
    model.save(scratch_dir)
    HadoopFileSystem(train_df.sparkSession, scratch_dir).discard_on_exit(scratch_dir)
    return PipelineModel([*transformers, type(model).load(scratch_dir)])


def probability(model: PipelineModel) -> Column:
    """Return the probability of label 1 from a classifier's output, or 0.5 if the model has no stages."""
    return get(vector_to_array(col("probability")), 1) if model.stages else lit(0.5)


def save_model(
    spark: SparkSession,
    model_dir: str,
    model: PipelineModel,
    metrics: Mapping[str, float | None],
) -> None:
    """Save a model as the next version in `model_dir`. Its report is written last and acts as the commit marker."""
    fs = HadoopFileSystem(spark, model_dir)
    latest = _read_latest_report(fs, model_dir)
    report = {
        "number": latest["number"] + 1 if latest else 1,
        "model": unique_name("model"),
        "quality": dict(metrics),
    }
    model.save(f"{model_dir}/{report['model']}")
    fs.create_text(
        f"{model_dir}/versions/{report['number']:08d}.json", json.dumps(report)
    )


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest committed model version from `model_dir`."""
    latest = _read_latest_report(HadoopFileSystem(spark, model_dir), model_dir)
    if latest is None:
        raise FileNotFoundError(f"{model_dir} holds no complete model")
    return PipelineModel.load(f"{model_dir}/{latest['model']}")


def _read_latest_report(fs: HadoopFileSystem, model_dir: str) -> dict | None:
    path = fs.last_match(f"{model_dir}/versions/*.json")
    return json.loads(fs.read_text(path)) if path else None
