"""Classify ads as sales or rentals using logistic regression on text tokens and price magnitude."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from doorstep.functions.money import currency_code
from doorstep.functions.sql import quote
from doorstep.models import training

SPLIT = training.split("deal_type IN ('sale', 'rent')", "unlabelled")

# Per-class accuracy (recall) on the test split.
METRICS = {
    f"{deal}_accuracy": f"avg(if(split = 'test' AND deal_type = '{deal}', cast(predicted = deal_type AS int), NULL))"
    for deal in ("sale", "rent")
}

_TEXT_TOKENS = f"regexp_extract_all(lower(concat_ws(' ', title, description)), {quote(r'\p{L}{3,}+')}, 0)"
_CATEGORICAL_TOKENS = training.categorical_tokens(
    asked=f"struct({currency_code('currency_original')}, floor(2 * log10(price_original)))",
    uzs="floor(2 * log10(price_uzs_normalized))",
    per_m2="floor(log10(try_divide(price_uzs_normalized, living_area_m2)))",
    kind="property_type",
)


def train(listings: DataFrame) -> PipelineModel:
    train_df = listings.filter(f"{SPLIT} = 'train'").selectExpr(
        "*", "cast(deal_type = 'rent' AS double) AS label"
    )
    estimator = LogisticRegression(
        family="binomial",
        regParam=0.001,
        standardization=False,
        **training.CONVERGENCE_PARAMS,
    )
    return training.fit(
        training.build_hashing_pipeline(
            f"concat({_CATEGORICAL_TOKENS}, {_TEXT_TOKENS})", estimator
        ),
        train_df,
    )


def score(listings: DataFrame, model: PipelineModel) -> DataFrame:
    """Return (id, split, predicted, rent_probability, deal_type) per listing. `deal_type` is not a feature."""
    scored = model.transform(listings).withColumn(
        "rent_probability", training.probability(model)
    )
    prediction_expr = "if(rent_probability >= 0.5, 'rent', 'sale') AS predicted"
    return scored.selectExpr(
        "id", f"{SPLIT} AS split", prediction_expr, "rent_probability", "deal_type"
    )
