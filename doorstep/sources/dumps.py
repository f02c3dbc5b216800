"""Exchange tables with PostgreSQL and PostGIS as files in the `COPY` text format.

The format has one row per line, tab-separated columns, `\\N` for null and backslash escapes. Values never
span lines, so unlike CSV a dump of any size can be read in parallel. No database connection is needed.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql import quote
from doorstep.functions.text import first_match
from doorstep.schemas import POINT, TABLE_SCHEMAS

NULL = r"\N"

# Characters that the format escapes, in addition to the backslash itself.
ESCAPES = {"\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t", "\v": r"\v"}

# Prefixes of a WGS 84 point as text (EWKT) and as the little-endian hex (EWKB) that PostGIS writes.
POINT_EWKT_PREFIX = "SRID=4326;POINT"
POINT_EWKB_PREFIX = "0101000020E6100000"


def to_dump_lines(table: DataFrame, table_name: str) -> DataFrame:
    """Serialize each row into a `value` column, to be written with `write.text` and loaded with `COPY ... FROM`."""
    field_exprs = (
        f"coalesce({_to_text(column, data_type)}, {quote(NULL)})"
        for column, data_type in TABLE_SCHEMAS[table_name].items()
    )
    return table.selectExpr(f"concat_ws('\\t', {', '.join(field_exprs)}) AS value")


def read_dump(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table from `COPY ... TO` output. A malformed line fails the job instead of being dropped."""
    schema = TABLE_SCHEMAS[table_name]
    column_count_error = f"raise_error('a line of the {table_name} dump does not have {len(schema)} columns: ' || value)"
    field_exprs = (
        f"nullif(fields[{index}], {quote(NULL)}) AS {column}"
        for index, column in enumerate(schema)
    )
    return (
        spark.read.text(path)
        .selectExpr("value", "split(value, '\\t') AS fields")
        .selectExpr(
            f"if(size(fields) = {len(schema)}, fields, {column_count_error}) AS fields"
        )
        .selectExpr(*field_exprs)
        .selectExpr(
            *(
                f"{from_text(column, data_type)} AS {column}"
                for column, data_type in schema.items()
            )
        )
    )


def _to_text(value: str, data_type: str) -> str:
    if data_type == "string":
        return replace_all(value, {"\\": "\\\\", **ESCAPES})
    if data_type == "timestamp":
        since_epoch = f"make_dt_interval(0, 0, 0, unix_micros({value}) * 0.000001)"
        return f"cast(TIMESTAMP_NTZ '1970-01-01' + {since_epoch} AS string) || '+00'"
    if data_type == POINT:
        return f"'{POINT_EWKT_PREFIX}(' || {value}.lon || ' ' || {value}.lat || ')'"
    return f"cast({value} AS string)"


def from_text(text: str, data_type: str) -> str:
    """Build an expression that parses a `COPY` text field as `data_type`."""
    if data_type == "string":
        # Split on escaped backslashes first so that one followed by `n` is not parsed as a newline.
        unescaped_segment = replace_all(
            "piece", {escape: character for character, escape in ESCAPES.items()}
        )
        backslash = quote("\\")
        unescaped = f"array_join(transform(split({text}, {quote(r'\\\\')}), piece -> {unescaped_segment}), {backslash})"
        return f"if(contains({text}, {backslash}), {unescaped}, {text})"
    if data_type == POINT:
        ewkt_coords = [
            f"cast({first_match(text, r'\((\S+) (\S+)\)', group)} AS double)"
            for group in (1, 2)
        ]
        ewkb_coords = [
            _decode_hex_double(f"substr({text}, {len(POINT_EWKB_PREFIX) + start}, 16)")
            for start in (1, 17)
        ]
        return f"""cast(CASE
            WHEN startswith({text}, '{POINT_EWKB_PREFIX}') THEN struct({", ".join(ewkb_coords)})
            WHEN startswith({text}, '{POINT_EWKT_PREFIX}') THEN struct({", ".join(ewkt_coords)})
            WHEN {text} IS NOT NULL THEN raise_error('not a point in WGS 84: ' || {text})
        END AS {POINT})"""
    return f"cast({text} AS {data_type})"


def replace_all(text: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        text = f"replace({text}, {quote(old)}, {quote(new)})"
    return text


def _decode_hex_double(hex_digits: str) -> str:
    """Decode 16 little-endian hex digits into an exact IEEE 754 double from its sign, exponent and significand."""
    bits = f"cast(conv(regexp_replace(reverse({hex_digits}), '(.)(.)', '$2$1'), 16, -10) AS bigint)"
    exponent = f"(shiftright({bits}, 52) & 2047)"
    significand = f"(({bits} & {(1 << 52) - 1}L) + if({exponent} = 0, 0, {1 << 52}L))"
    return f"if({bits} < 0, -1, 1) * {significand} * pow(2, greatest({exponent}, 1) - 1075)"
