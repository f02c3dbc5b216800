"""Predict whether an active listing has been removed, using logistic regression on age, staleness and type."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from doorstep.functions.dates import DAY_MICROS, micros_between
from doorstep.functions.sql import timestamp_literal
from doorstep.models import training
from doorstep.operators.probes import is_active_on, summarize_probe_history
from doorstep.settings import BOARD, Site

# Threshold used to infer a missing deal type: monthly rents fall below it and sale prices above.
RENT_CEILING_UZS = 100_000_000

_INPUT_COLUMNS = ["id", "created_at", "updated_at", "deal_type", "price_uzs_normalized"]
_FEATURES = {
    "silence": f"ln(1 + greatest({micros_between('updated_at', 'as_of')} / {DAY_MICROS}L, 0))",
    "age": f"ln(1 + greatest({micros_between('created_at', 'as_of')} / {DAY_MICROS}L, 0))",
    "rental": f"coalesce(deal_type = 'rent', price_uzs_normalized < {RENT_CEILING_UZS}, false)",
    "unpriced": "price_uzs_normalized IS NULL",
}


def build_examples(
    listings: DataFrame, probe_attempts: DataFrame, as_of: datetime, site: Site = BOARD
) -> DataFrame:
    """Return the site's active listings with their `split` and the `gone` label derived from probe results."""
    labelled = listings.filter(is_active_on(site)).join(
        summarize_probe_history(probe_attempts), "source_id", "left"
    )
    split_expr = training.split("gone IS NOT NULL", "unlabelled")
    return labelled.selectExpr(
        *_INPUT_COLUMNS,
        f"{timestamp_literal(as_of)} AS as_of",
        "gone",
        f"{split_expr} AS split",
    )


def train(examples: DataFrame) -> PipelineModel:
    features = ", ".join(f"{sql} AS {name}" for name, sql in _FEATURES.items())
    pipeline = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {features} FROM __THIS__"),
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            LogisticRegression(
                family="binomial", regParam=0.01, **training.CONVERGENCE_PARAMS
            ),
        ]
    )
    return training.fit(
        pipeline,
        examples.filter("split = 'train'").selectExpr(
            "*", "cast(gone AS double) AS label"
        ),
    )


def score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Return (id, split, gone, risk) per example. The risk uses only listing features, never probe results."""
    return (
        model.transform(examples)
        .withColumn("risk", training.probability(model))
        .selectExpr("id", "split", "gone", "risk")
    )


def area_under_roc(scored: DataFrame) -> float:
    """Compute the ROC AUC of the risk score on the test split."""
    test_df = scored.filter("split = 'test'").selectExpr(
        "risk", "cast(gone AS double) AS label"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(test_df)
