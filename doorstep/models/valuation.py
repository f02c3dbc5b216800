"""Estimate apartment sale prices using ridge regression of log price per square metre on location, size and time."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from doorstep.functions.scripts import transliterate_to_latin
from doorstep.functions.sql import double
from doorstep.models import training
from doorstep.operators.segments import IS_APARTMENT_FOR_SALE, CREATED_MONTH, UNIT_PRICE

SPLIT = training.split("price_uzs_normalized > 0", "unpriced")

# Median absolute log error on the test split.
QUALITY = {
    "test_error": "percentile_approx(if(split = 'test', abs(ln(estimate / price)), NULL), 0.5)"
}

_ADDRESS_TOKENS = f"""regexp_extract_all({transliterate_to_latin("concat_ws(' ', address_raw, district)")}, '[a-z]{{3,}}', 0)"""
_CATEGORICAL_TOKENS = training.categorical_tokens(
    region="struct(round(location.lon), round(location.lat))",
    quarter="struct(floor(location.lon * 20), floor(location.lat * 20))",
    block="struct(floor(location.lon * 80), floor(location.lat * 80))",
    metro="floor(log2(nearest_metro_meters + 250D))",
    size="floor(3 * ln(living_area_m2))",
    rooms="room_count",
    season=f"trunc({CREATED_MONTH}, 'quarter')",
)


def train(listings: DataFrame) -> PipelineModel:
    """Fit on the training split, excluding outliers beyond Tukey's fences such as fake prices and misparsed areas."""
    train_df = (
        _select_apartments(listings)
        .filter("split = 'train'")
        .selectExpr("*", f"ln({UNIT_PRICE}) AS label")
    )
    q1, q3 = train_df.approxQuantile("label", [0.25, 0.75], 0.001) or (0, 0)
    margin = 1.5 * (q3 - q1)
    inliers = train_df.filter(
        f"label BETWEEN {double(q1 - margin)} AND {double(q3 + margin)}"
    )
    estimator = LinearRegression(
        regParam=0.001,
        standardization=False,
        solver="l-bfgs",
        **training.CONVERGENCE_PARAMS,
    )
    return training.fit(
        training.build_hashing_pipeline(
            f"concat({_CATEGORICAL_TOKENS}, {_ADDRESS_TOKENS})", estimator
        ),
        inliers,
    )


def score(listings: DataFrame, model: PipelineModel) -> DataFrame:
    """Return (id, split, estimate, price) per apartment for sale with a known area. Price is not a feature."""
    estimate_expr = f"exp({'prediction' if model.stages else 0}) * cast(living_area_m2 AS double) AS estimate"
    return model.transform(_select_apartments(listings)).selectExpr(
        "id", "split", estimate_expr, "price_uzs_normalized AS price"
    )


def _select_apartments(listings: DataFrame) -> DataFrame:
    return listings.filter(
        f"{IS_APARTMENT_FOR_SALE} AND living_area_m2 > 0"
    ).selectExpr("*", f"{SPLIT} AS split")
