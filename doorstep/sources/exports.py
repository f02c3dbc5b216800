"""Export changes for a populated PostgreSQL database as `COPY` text records and a `psql` script that applies them.

    <prefix><digest>/records-<random>/job=<job>/part-*
    <prefix><digest>/apply.sql

The script is written last, so an export without it is incomplete. The digest is a content hash,
which makes exports idempotent: exporting the same changes again writes nothing.
"""

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.numbers import format_plain_decimal
from doorstep.functions.sql import case_when, create_local_df, quote
from doorstep.scaling.staging import Sized, stage
from doorstep.schemas import POINT, MAX_TEXT_LENGTHS
from doorstep.sources.dumps import ESCAPES, NULL, replace_all
from doorstep.sources.files import HadoopFileSystem, unique_name

_REQUIRED_ESCAPES = {"\\": "\\\\"} | {
    character: ESCAPES[character] for character in "\t\n\r"
}


@dataclass(frozen=True)
class ChangeSpec:
    """How one job's records, with the schema `columns` (name to type), are merged into `table` on `key`.

    For matched rows, `replaces` columns are always overwritten and `fills` columns only by non-null values.
    Unmatched records are inserted if `inserts` is set. `stamp` sets `updated_at`, and `created_at` on new rows.
    """

    table: str
    key: Sequence[str]
    columns: Mapping[str, str]
    replaces: Sequence[str]
    fills: Sequence[str] = ()
    inserts: bool = False
    stamp: datetime | None = None

    def record(self, values: Sequence[str]) -> list[str]:
        """Build the `line` and `reject_reason` expressions from one value expression per column."""
        fields = [
            field
            for value, data_type in zip(values, self.columns.values())
            for field in _to_copy_fields(value, data_type)
        ]
        line = f"concat_ws('\\t', {', '.join(f'coalesce({field}, {quote(NULL)})' for field in fields)})"
        length_limits = (
            (value, MAX_TEXT_LENGTHS[name])
            for value, name in zip(values, self.columns)
            if name in MAX_TEXT_LENGTHS
        )
        reject_reasons = {f"contains({line}, chr(0))": "'nul_character'"}
        reject_reasons |= {
            f"length({value}) > {limit}": "'too_long'" for value, limit in length_limits
        }
        return [f"{line} AS line", f"{case_when(reject_reasons)} AS reject_reason"]

    def statements(self, job: str, file_glob: str) -> str:
        """Build the SQL that loads the job's files into a temporary table and merges it into the target table."""
        column_defs, values = [], {}
        for name, data_type in self.columns.items():
            column_defs.append(
                "lon float8, lat float8"
                if data_type == POINT
                else f"{name} {data_type.replace('string', 'text')}"
            )
            values[name] = (
                "ST_Point(given.lon, given.lat, 4326)"
                if data_type == POINT
                else f"given.{name}"
            )
        updates = {name: values[name] for name in self.replaces}
        updates |= {
            name: f"coalesce(given.{name}, stored.{name})" for name in self.fills
        }
        if self.stamp:
            timestamp_literal = f"timestamptz '{self.stamp.replace(tzinfo=self.stamp.tzinfo or UTC).isoformat()}'"
            values["created_at"] = values["updated_at"] = updates["updated_at"] = (
                timestamp_literal
            )
        lines = [
            f"CREATE TEMPORARY TABLE {job}_records ({', '.join(column_defs)});",
            f"\\copy {job}_records FROM PROGRAM 'cat {file_glob}' WITH (ENCODING 'UTF8')",
            f"MERGE INTO {self.table} AS stored USING {job}_records AS given",
            f"ON {' AND '.join(f'stored.{name} = given.{name}' for name in self.key)}",
            f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{name} = {value}' for name, value in updates.items())}",
        ]
        if self.inserts:
            lines.append(
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(values)}) VALUES ({', '.join(values.values())})"
            )
        return "\n".join(lines) + ";"


def stage_records(records_df: DataFrame) -> Sized:
    """Stage rows with `job`, `line` and `reject_reason`, computing the totals that `write_export` needs."""
    jobs_expr = "collect_set(if(reject_reason IS NULL, job, NULL))"
    digest_expr = "bit_xor(if(reject_reason IS NULL, xxhash64(job, line), 0))"
    return stage(
        records_df, withheld="count(reject_reason)", jobs=jobs_expr, digest=digest_expr
    )


def write_export(
    prefix: str, records: Sized, change_specs: Mapping[str, ChangeSpec]
) -> str | None:
    """Export the valid records and return the export folder, or None if there are no valid records."""
    valid_df = records.frame.filter("reject_reason IS NULL").select("job", "line")
    change_specs = {
        job: spec for job, spec in change_specs.items() if job in records.totals["jobs"]
    }
    if not change_specs:
        return None
    hash_input = records.totals["digest"], [
        spec.statements(job, "") for job, spec in change_specs.items()
    ]
    folder = prefix + hashlib.sha256(repr(hash_input).encode()).hexdigest()[:16]
    fs = HadoopFileSystem(valid_df.sparkSession, folder)
    script_path = f"{folder}/apply.sql"
    if not fs.exists(script_path):
        data_folder = unique_name("records")
        valid_df.hint("rebalance", "job").write.partitionBy("job").text(
            f"{folder}/{data_folder}", compression="none"
        )
        statements = (
            spec.statements(job, f"{data_folder}/job={job}/part-*")
            for job, spec in change_specs.items()
        )
        fs.create_text(
            script_path,
            "\n\n".join(["\\set ON_ERROR_STOP on\nBEGIN;", *statements, "COMMIT;\n"]),
        )
    return folder


def read_exports(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Read (`export`, `job`, `line`) from the files that each export's script loads. `export` is the folder name."""
    scripts = {
        folder: HadoopFileSystem(spark, folder).read_text(f"{folder}/apply.sql")
        for folder in folders
    }
    paths = [
        f"{folder}/{data_folder}"
        for folder in scripts
        for data_folder in re.findall(r"records-\w+/job=\w+", scripts[folder])
    ]
    if not paths:
        return create_local_df(spark, [], "export string, job string, line string")
    export, job = (
        f"split_part(_metadata.file_path, '/', {depth})" for depth in (-4, -2)
    )
    return spark.read.text(paths).selectExpr(
        f"{export} AS export", f"substr({job}, 5) AS job", "value AS line"
    )


def _to_copy_fields(value: str, data_type: str) -> list[str]:
    if data_type == POINT:
        return [format_plain_decimal(f"{value}.{axis}") for axis in ("lon", "lat")]
    return [
        (
            replace_all(value, _REQUIRED_ESCAPES)
            if data_type == "string"
            else f"cast({value} AS string)"
        )
    ]
