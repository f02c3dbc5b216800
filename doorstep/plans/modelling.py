"""Jobs that fit models to the listings. Trained models are saved under `<output>/models` with their test metrics."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from doorstep.models import deal_types, gone_risk, regression, valuation, zones
from doorstep.models.training import save_model
from doorstep.run import Run, log_counters
from doorstep.scaling.staging import stage
from doorstep.settings import DEFAULT_RUN_TIME
from doorstep.sources.tables import read_table


def price_valuation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a valuation model and predict a price for each apartment for sale, including unpriced ones."""
    run = Run(spark, input_dir, output_dir)
    listings = run.read("listings")
    model = valuation.train(listings)
    scored = stage(valuation.score(listings, model), **valuation.QUALITY)
    _report_and_save_model(
        run,
        "valuation",
        model,
        {name: scored.totals[name] for name in valuation.QUALITY},
    )
    return scored.frame.drop("price")


def classify_deal_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sale/rental classifier to impute the deal type that ingestion leaves empty."""
    run = Run(spark, input_dir, output_dir)
    listings = run.read("listings")
    model = deal_types.train(listings)
    scored = stage(deal_types.score(listings, model), **deal_types.METRICS)
    _report_and_save_model(
        run,
        "deal_types",
        model,
        {name: scored.totals[name] for name in deal_types.METRICS},
    )
    return scored.frame.drop("deal_type")


def gone_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Train a model to score how likely each active listing is to have been removed, to prioritize limited probes."""
    run = Run(spark, input_dir, output_dir, run_time)
    examples = stage(
        gone_risk.build_examples(
            run.read("listings"), run.read("probe_attempts"), run.time, run.site
        )
    ).frame
    model = gone_risk.train(examples)
    scored = gone_risk.score(examples, model)
    _report_and_save_model(
        run,
        "gone_risk",
        model,
        {"test_area_under_roc": gone_risk.area_under_roc(scored)},
    )
    return scored


def market_zones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster the capital's listings into twelve compact market zones, independent of inconsistent district names."""
    return zones.market_zones(read_table(spark, input_dir, "listings"))


def price_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the effects of area, room count, metro distance and time on apartment prices and rents."""
    return regression.fit_price_regression(read_table(spark, input_dir, "listings"))


def same_location_price_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a monthly apartment price index that controls for location."""
    return regression.same_location_price_index(
        read_table(spark, input_dir, "listings")
    )


def _report_and_save_model(
    run: Run, name: str, model: PipelineModel, metrics: dict[str, float | None]
) -> None:
    save_model(run.spark, f"{run.output_dir}/models/{name}", model, metrics)
    log_counters(name, metrics)
