"""Helpers for reading semi-structured JSON whose schema varies between rows.

JSON is stored as Spark's VARIANT type, which distinguishes a missing key (SQL null) from an explicit JSON
null (variant null). As a result, `coalesce` over fields returns the value of the first key that is present.
"""

from doorstep.functions.numbers import parse_decimal, format_plain_decimal
from doorstep.functions.sql import quote
from doorstep.functions.text import first_match, trim_whitespace

# JSON path to the document in the result of `parse_envelope`.
DOCUMENT_PATH = "$[0]"


def parse_envelope(text: str) -> str:
    """Parse `[text, checksum]` as a variant, or return null if it is invalid JSON or an object has duplicate keys.

    Spark's parser stops after the first value, so on its own it accepts `{}<html>`. The checksum is the
    second element only if the text is exactly one JSON value, which `is_valid_json` verifies.
    """
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def is_valid_json(envelope: str, text: str) -> str:
    return f"(try_variant_get({envelope}, '$[1]', 'bigint') <=> xxhash64({text}))"


def get_variant_field(value: str, path: str, data_type: str = "variant") -> str:
    """Extract the value at `path` as `data_type`, or return null if it is missing or cannot be cast."""
    return f"try_variant_get({value}, '{path}', '{data_type}')"


def fields(*names: str, **typed_fields: str) -> str:
    """Build a struct type that selects the named fields from a JSON object. Non-object values cast to null."""
    field_types = dict.fromkeys(names, "variant") | typed_fields
    return f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in field_types.items())}>"


def json_type(value: str) -> str:
    """Return the JSON type name: `null`, `boolean`, `number`, `string`, `array` or `object`."""
    return f"""map(
        'VOI', 'null', 'BOO', 'boolean', 'STR', 'string', 'ARR', 'array', 'OBJ', 'object',
        'BIG', 'number', 'DEC', 'number', 'DOU', 'number'
    )[substr(schema_of_variant({value}), 1, 3)]"""


def is_list(value: str) -> str:
    return f"(try_cast({value} AS array<variant>) IS NOT NULL)"


def is_object(value: str) -> str:
    return f"(try_cast({value} AS {fields('_')}) IS NOT NULL)"


def is_missing(value: str) -> str:
    """Check whether a value is absent (SQL null) or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def as_string(value: str) -> str:
    """Return the value of a JSON string. Other types return null instead of being coerced."""
    return f"if(schema_of_variant({value}) = 'STRING', cast({value} AS string), NULL)"


def as_bigint(value: str) -> str:
    """Cast an integral JSON number (including `7.0`) or a digit string to bigint; null if it overflows 64 bits."""
    text = f"cast({value} AS string)"
    return f"""CASE substr(schema_of_variant({value}), 1, 3)
        WHEN 'BIG' THEN cast({value} AS bigint)
        WHEN 'STR' THEN try_cast({first_match(text, r"^[0-9]++\z", 0)} AS bigint)
        WHEN 'DEC' THEN try_cast({text} AS bigint)
        WHEN 'DOU' THEN try_cast({format_plain_decimal(f"cast({value} AS double)")} AS bigint)
    END"""


def as_number(value: str) -> str:
    """Parse a JSON number or numeric string as a double. Other types never stringify to a number, so return null."""
    return parse_decimal(trim_whitespace(f"cast({value} AS string)"))


def as_amount(value: str) -> str:
    """Parse like `as_number`, but treat booleans as 1 and 0 and allow spaces and a decimal comma in strings."""
    normalized_text = (
        f"translate({trim_whitespace(f'cast({value} AS string)')}, ', ', '.')"
    )
    return f"if(schema_of_variant({value}) = 'STRING', {parse_decimal(normalized_text)}, try_cast({value} AS double))"


def unwrap_label_or_value(value: str) -> str:
    """Return an object's `label`, falling back to its `value`. Any other input is returned unchanged."""
    return f"coalesce({_get_label_or_value(value)}, {value})"


def to_display_text(value: str) -> str:
    """Render any JSON value as human-readable text, regardless of nesting depth.

    Objects are rendered as their label or value, and arrays as their non-empty elements joined by commas.
    """
    return f"""CASE
        WHEN schema_of_variant({value}) IN ('STRING', 'BIGINT', 'VOID') THEN cast({value} AS string)
        WHEN {is_list(value)} OR {_get_label_or_value(value)} IS NOT NULL THEN {_flatten_nested_text(value)}
        ELSE {_scalar_to_text(value)}
    END"""


def _flatten_nested_text(value: str) -> str:
    """Flatten nested JSON to text, one level per `aggregate` iteration, because SQL expressions cannot recurse.

    The number of opening brackets in the JSON text is an upper bound on the nesting depth.
    """

    def build_state(elements: str, has_array: str, is_flat: str) -> str:
        return f"named_struct('parts', {elements}, 'listed', {has_array}, 'flat', {is_flat})"

    children = f"coalesce(try_cast(part AS array<variant>), array({unwrap_label_or_value('part')}))"
    flattened = f"flatten(transform(so_far.parts, part -> {children}))"
    return f"""aggregate(
        regexp_extract_all(to_json({value}), {quote(r"[\[{]")}, 0),
        {build_state(f"array({value})", "false", "false")},
        (so_far, bracket) -> CASE
            WHEN so_far.flat THEN so_far
            WHEN exists(so_far.parts, part -> {is_list("part")}) THEN {build_state(flattened, "true", "false")}
            WHEN exists(so_far.parts, part -> {_get_label_or_value("part")} IS NOT NULL)
                THEN {build_state(flattened, "so_far.listed", "false")}
            ELSE {build_state("so_far.parts", "so_far.listed", "true")}
        END,
        result -> if(
            result.listed,
            array_join(array_remove(transform(result.parts, part -> {_scalar_to_text("part")}), ''), ', '),
            {_scalar_to_text("result.parts[0]")}))"""


def _get_label_or_value(value: str) -> str:
    return f"coalesce({get_variant_field(value, '$.label')}, {get_variant_field(value, '$.value')})"


def _scalar_to_text(value: str) -> str:
    return f"""CASE schema_of_variant({value})
        WHEN 'BOOLEAN' THEN if(cast({value} AS boolean), 'True', 'False')
        WHEN 'DOUBLE' THEN {format_plain_decimal(f"cast({value} AS double)")}
        ELSE cast({value} AS string)
    END"""
