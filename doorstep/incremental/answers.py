"""Incrementally maintained state for probe and geocoder responses."""

from pyspark.sql import DataFrame

from doorstep.functions.ids import ad_id_range_start, id_range_start
from doorstep.functions.sql import exprs
from doorstep.incremental.archive import SubpartitionedArchive
from doorstep.operators import geocoding, probes
from doorstep.operators.attempts import IS_TERMINAL_PROBE_ATTEMPT
from doorstep.run import Run
from doorstep.scaling.joins import prefilter_by_keys
from doorstep.scaling.staging import Sized, measure, stage
from doorstep.sources.layouts import GEOCODER_ANSWERS
from doorstep.sources.versioned import VersionedTable

_PROBE_KEY = ["sweep_id", "source_id"]
_PROBE_RESPONSE_SCHEMA = (
    "sweep_id bigint, source_id string, attempt int, gone boolean, step bigint"
)

# A sweep covers all ads, so each partition holds few sweeps and is subpartitioned by ad id range.
_PROBE_PARTITION_EXPRS = id_range_start("sweep_id", least_bits=0), ad_id_range_start(
    "coalesce(try_cast(source_id AS bigint), 0)"
)


def find_newly_removed_ids(
    run: Run, name: str, step: int, probe_attempts: DataFrame
) -> DataFrame:
    """Return the ids with a probe that resolves to 404 given the new attempts, but did not after any earlier step.

    Attempts are archived under `<output>/<name>/`, and each step reads only the partitions it appends to. Step
    numbers must increase, but a step can be safely retried with the same rows.
    """
    archive = SubpartitionedArchive(
        run.spark,
        f"{run.output_dir}/{name}/probe_answers",
        _PROBE_RESPONSE_SCHEMA,
        *_PROBE_PARTITION_EXPRS,
    )
    resolved_df = probes.resolve_probe_attempts(
        probe_attempts.filter(IS_TERMINAL_PROBE_ATTEMPT)
    )
    batch = stage(
        resolved_df.selectExpr(
            *_PROBE_KEY, "attempt", f"{probes.IS_GONE} AS gone", f"{step}L AS step"
        )
    )
    affected_partitions = archive.append(batch.frame)
    has_earlier_attempt = "exists(answers, other -> other.attempt < own.attempt AND other.step <= own.step)"
    previously_removed = f"exists(answers, own -> own.gone AND own.step < {step} AND NOT {has_earlier_attempt})"
    return (
        prefilter_by_keys(archive.read(affected_partitions), batch, _PROBE_KEY)
        .groupBy(*_PROBE_KEY, "attempt", "gone")
        .agg(*exprs("min(step) AS step"))
        .groupBy(_PROBE_KEY)
        .agg(*exprs("collect_list(struct(attempt, gone, step)) AS answers"))
        .filter(f"array_min(answers).gone AND NOT {previously_removed}")
        .select("source_id")
        .distinct()
    )


def upsert_geocoder_responses(
    results_table: VersionedTable, responses: DataFrame
) -> Sized:
    """Upsert new geocoder responses into the table of the latest parsed result per query, and return that table."""
    new_results = stage(
        geocoding.parse_geocode_results(geocoding.get_latest_responses(responses))
    )
    if not results_table.version:
        GEOCODER_ANSWERS.publish(results_table, new_results.frame)
    elif new_results.rows:
        existing_df = prefilter_by_keys(
            results_table.read(), new_results, ["query_text"]
        )
        GEOCODER_ANSWERS.upsert(
            results_table,
            geocoding.get_latest_geocode_results(
                new_results.frame.unionByName(existing_df)
            ),
        )
    return measure(results_table.read())
