"""Strict parsing and lossless serialisation of JSON message payloads.

Spark's JSON parser checks that a payload is well formed and handles nearly all of them. Where its result is
ambiguous, a fallback parser reads the raw payload text. The parsers are built as SQL strings because each
would take about a thousand JVM calls to build with the Column API.
"""

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json

from tallylake.functions import ColumnOrName

_READ_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'fault')"
)
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# Randomised so that producers cannot guess the field name. The random value does not affect any result.
_SENTINEL_FIELD = f"seal{secrets.token_hex(8)}"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a bracket, a comma, or the text between two such delimiters.
_JSON_SEGMENT_PATTERN = rf'(?:{_JSON_STRING_PATTERN}|[^"{{}}\[\],]++)++|.'
# Matches the start of a value that Spark may have reformatted for a string field, e.g. 1.10 to 1.1, or -0 to 0.
_REFORMATTED_VALUE_PATTERN = r'\x00(?:[\[{]|-?[0-9]++[.]|"-?Inf|"NaN|0\b)'


def encode(*columns: ColumnOrName) -> Column:
    """Serialise columns to a JSON object, with explicit nulls and microsecond timestamps."""
    return to_json(struct(*columns), _WRITE_OPTIONS)


def decode(column: str, fields: Mapping[str, str]) -> Column:
    """Parse a payload into a struct of the declared string, double, bigint and boolean fields.

    A field is null if it is missing, has the wrong JSON type or is not finite. For duplicate keys, the last value
    is used. String fields return other non-null values as JSON text. All fields are null unless the payload is
    exactly one JSON object. Unquoted NaN is allowed.
    """
    string_values = [
        f"get(_first.{_SENTINEL_FIELD}, 0).`{name}`"
        for name, dtype in fields.items()
        if dtype == "string"
    ]
    needs_fallback = f"""_first.fault IS NOT NULL OR {_contains_infinity(column)}
        OR concat_ws(char(0), {", ".join(["''", *string_values])}) RLIKE r'{_REFORMATTED_VALUE_PATTERN}'"""
    fallback_fields = {
        name: _let(
            "_json",
            f"get(_members.value, int(array_position(_members.key, '{name}')) - 1)",
            _parse_typed_value(dtype),
        )
        for name, dtype in fields.items()
    }
    fallback_expr = _let(
        "_members",
        f"reverse({_split_top_level_members(column)})",
        _named_struct({**fallback_fields, _SENTINEL_FIELD: "true"}),
    )
    parse_expr = (
        f"if({needs_fallback}, {fallback_expr}, {_extract_single_object('_first')})"
    )
    values = _let(
        "_first", _parse_with_sentinel(column, _struct_type(fields)), parse_expr
    )
    cleaned = _named_struct(
        {
            name: _finite_or_null(f"_read.`{name}`", dtype)
            for name, dtype in fields.items()
        }
    )
    return expr(_let("_read", values, cleaned))


def top_level_types(column: str) -> Column:
    """Return each top-level ``key`` of a payload with the ``json_type`` of its last value.

    The types are string, number, boolean, null, object and array. The result is null unless the payload is
    exactly one JSON object.
    """

    def infer_json_types(members: str, tag_expr: str, type_tags: Iterable[str]) -> str:
        tag_type_pairs = zip(
            type_tags, ("string", "null", "object", "array", "boolean", "boolean")
        )
        map_args = ", ".join(
            f"'{tag}', '{type_name}'" for tag, type_name in tag_type_pairs
        )
        json_type = f"coalesce(try_element_at(map({map_args}), {tag_expr}), 'number')"
        return f"transform({members}, _member -> named_struct('key', _member.key, 'json_type', {json_type}))"

    variant_type = (
        "substring_index(coalesce(schema_of_variant(_member.value), 'VOID'), '<', 1)"
    )
    fast_path_expr = infer_json_types(
        f"map_entries({_extract_single_object('_first')})",
        variant_type,
        ["STRING", "VOID", "OBJECT", "ARRAY", "BOOLEAN"],
    )
    fallback_expr = infer_json_types(
        _split_top_level_members(column), "left(_member.value, 1)", '"n{[tf'
    )
    reversed_members = f"reverse(if(_first.fault IS NOT NULL OR {_contains_infinity(column)}, {fallback_expr}, {fast_path_expr}))"
    deduplicate_expr = """if(size(array_distinct(_all.key)) = size(_all), _all,
        filter(_all, (_member, _index) -> array_position(_all.key, _member.key) = _index + 1))"""
    return expr(
        _let(
            "_all",
            _let(
                "_first",
                _parse_with_sentinel(column, "map<string, variant>"),
                reversed_members,
            ),
            deduplicate_expr,
        )
    )


def _parse_with_sentinel(column: str, object_type: str) -> str:
    """Build SQL that parses the payload as the first element of an array, followed by a sentinel object.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping forces it to consume the whole
    payload to reach the sentinel. The sentinel's name is random, so a payload cannot forge it or reopen the array.
    """
    envelope = f"""concat('{{"{_SENTINEL_FIELD}":[', `{column}`, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    return f"from_json({envelope}, '{_SENTINEL_FIELD} array<{object_type}>, fault string', {_READ_OPTIONS})"


def _extract_single_object(envelope: str) -> str:
    items = f"{envelope}.{_SENTINEL_FIELD}"
    return f"if(size({items}) = 2 AND {items}[1].{_SENTINEL_FIELD} IS NOT NULL, {items}[0], NULL)"


def _struct_type(fields: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in {**fields, _SENTINEL_FIELD: "boolean"}.items()
        )
        + ">"
    )


def _contains_infinity(column: str) -> str:
    return f"(contains(`{column}`, 'INF') OR contains(`{column}`, 'Infinity'))"


def _split_top_level_members(column: str) -> str:
    """Build SQL that splits a payload on its top-level commas into an ordered array of key-value pairs."""
    is_object = _let(
        "_envelope",
        _parse_with_sentinel(column, _struct_type({})),
        f"{_extract_single_object('_envelope')} IS NOT NULL",
    )
    # Spark cannot allow unquoted NaN without also allowing unquoted Infinity, so reject the latter separately.
    has_infinity = f"{_contains_infinity(column)} AND contains(regexp_replace(`{column}`, r'{_JSON_STRING_PATTERN}', ''), 'I')"
    split_positions = f"""aggregate(
        regexp_extract_all(`{column}`, r'{_JSON_SEGMENT_PATTERN}', 0),
        named_struct('depth', 0, 'at', 1, 'cuts', CAST(array() AS array<int>)),
        (_so_far, _next) -> named_struct(
            'depth', _so_far.depth + int(_next IN ('{{', '[')) - int(_next IN ('}}', ']')),
            'at', _so_far.at + length(_next),
            'cuts', if(if(_so_far.depth = 0, _next = '{{', _so_far.depth = 1 AND _next IN (',', '}}')),
                       concat(_so_far.cuts, array(_so_far.at)), _so_far.cuts))).cuts"""
    raw_member = f"substr(`{column}`, _cuts[_place] + 1, _cut - _cuts[_place] - 1)"
    minified_member = (
        rf"regexp_replace({raw_member}, r'({_JSON_STRING_PATTERN})|\s+', '$1')"
    )
    member_texts = f"filter(transform(slice(_cuts, 2, size(_cuts)), (_cut, _place) -> {minified_member}), _text -> _text != '')"
    member = _named_struct(
        {
            "key": _unquote_json_string("_name"),
            "value": "substr(_text, length(_name) + 2)",
        }
    )
    member = _let(
        "_name", f"regexp_extract(_text, r'{_JSON_STRING_PATTERN}', 0)", member
    )
    members = _let(
        "_cuts", split_positions, f"transform({member_texts}, _text -> {member})"
    )
    return f"if({is_object} AND NOT ({has_infinity}), {members}, NULL)"


def _parse_typed_value(dtype: str) -> str:
    """Build SQL that parses the JSON text bound to ``_json`` as the given data type."""
    exprs_by_type = {
        "string": f"""if(startswith(_json, '"'), {_unquote_json_string("_json")}, if(_json = 'null', NULL, _json))""",
        "double": "if(_json RLIKE '^-?[0-9]', try_cast(_json AS double), NULL)",
        "bigint": "if(_json RLIKE '^-?[0-9]+$', try_cast(_json AS bigint), NULL)",
        "boolean": "if(_json IN ('true', 'false'), _json = 'true', NULL)",
    }
    if dtype not in exprs_by_type:
        raise ValueError(f"payload fields cannot be of type {dtype}")
    return exprs_by_type[dtype]


def _unquote_json_string(json_string: str) -> str:
    return f"from_json(concat('[', {json_string}, ']'), 'array<string>')[0]"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` with a SQL lambda, so it is evaluated once however often ``body`` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _named_struct(values: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in values.items())
        + ")"
    )


def _finite_or_null(value: str, dtype: str) -> str:
    return (
        f"if(abs({value}) < double('infinity'), {value}, NULL)"
        if dtype == "double"
        else value
    )
