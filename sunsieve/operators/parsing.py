"""Decode raw messages and validate them against the message contract.

All transformations are narrow projections of built-in functions: there is no shuffle, no per-row
Python, and no payload can raise an error. The same code handles batch and streaming DataFrames.

Nearly all messages are *plain*: a flat object of known keys, with unquoted numbers, a canonical
timestamp, and strings that are neither padded nor escaped. These take a fast path that extracts
their fields with a single regular expression. The rest fall back to the JSON parser, which is
several times more expensive. Both paths return each field as a string and share the same checks.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from sunsieve.contract import MESSAGE_CONTRACT, Contract, Field
from sunsieve.functions import iso_time, json_text, literals
from sunsieve.functions.barrier import computed_once

# The code points with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
NUMBER_PATTERN = r"^[+-]?(\d++\.?+\d*+|\.\d++)([eE][+-]?\d++)?\z"
FULL_TIME_PATTERN = r"T.*[Z+-]"
UUID_PATTERN = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"

# Sentinel for a value of the wrong JSON type. It cannot collide with a trimmed string.
_WRONG_TYPE = "' '"
_VALIDATION_COLUMNS = ("is_valid", "faults", "gaps")


class ParseResult(NamedTuple):
    """Valid readings and rejected messages. Every input row is in exactly one of the two."""

    readings: DataFrame
    rejected: DataFrame


def parse_messages(
    messages: DataFrame, contract: Contract = MESSAGE_CONTRACT, strict: bool = False
) -> ParseResult:
    """Split messages into typed readings and rejected messages with their ``faults``."""
    return split_validated(
        validate(messages, contract=contract, strict=strict), contract
    )


def split_validated(
    validated_df: DataFrame, contract: Contract = MESSAGE_CONTRACT
) -> ParseResult:
    """Split the result of :func:`validate` by validity. Cache it first if using both outputs."""
    return ParseResult(
        readings=validated_df.filter("is_valid").drop("payload", *_VALIDATION_COLUMNS),
        rejected=validated_df.filter("NOT is_valid").drop(
            "is_valid", "gaps", *(field.column for field in contract)
        ),
    )


def validate(
    messages: DataFrame,
    payload: str = "payload",
    contract: Contract = MESSAGE_CONTRACT,
    strict: bool = False,
) -> DataFrame:
    """Add one typed column per contract field, plus the validation columns below.

    ``is_valid``
        Whether the message satisfies the contract. If not, the typed columns are undefined.
    ``faults``
        The validation errors, as ``(field_name, reason)`` pairs. A payload that is not a JSON
        object has a single error under the name ``payload``: ``encoding``, ``json`` or
        ``not_object``. In an object, each invalid key reports the first applicable reason of
        ``extra``, ``missing``, ``type``, ``length``, ``enum``, ``format`` and ``range``.
    ``gaps``
        Violations rejected only in strict mode: ``id_not_uuid``, ``number_as_string``,
        ``number_as_boolean``, ``loose_timestamp`` and ``padded_text``. With ``strict``, these
        invalidate an otherwise valid message and are reported in ``faults``.
    """
    text_exprs, cast_exprs, reason_exprs = [], [], []
    for i, field in enumerate(contract):
        column = literals.name(field.column)
        text_exprs.append(
            f"if(_plain[{i}] <> '', _plain[{i}], _parsed.texts[{i}]) AS _text{i}"
        )
        cast_exprs.append(f"{_cast_field_sql(field, f'_text{i}')} AS {column}")
        reason_exprs.append(
            f"{_reject_reason_sql(field, f'_text{i}', column)} AS _reason{i}"
        )
    fields_valid_sql = " AND ".join(f"_reason{i} IS NULL" for i in range(len(contract)))
    accepted_sql = (
        f"(_plain IS NOT NULL OR size(_parsed.extras) <=> 0) AND {fields_valid_sql}"
    )
    gaps_sql = _contract_gaps_sql(contract)

    return (
        messages.selectExpr("*", f"{json_text.decode_utf8(payload)} AS _json")
        .selectExpr("*", f"{_plain_fields_sql('_json', contract)} AS _plain")
        .selectExpr(
            "*",
            f"if(_plain IS NULL, {_parsed_fields_sql('_json', contract)}, NULL) _parsed",
        )
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *cast_exprs)
        .transform(computed_once, *(field.column for field in contract))
        .selectExpr("*", *reason_exprs)
        .selectExpr("*", f"{accepted_sql} AS _accepted")
        .transform(computed_once, "_accepted")
        .selectExpr(
            *map(literals.name, messages.columns),
            *(literals.name(field.column) for field in contract),
            (
                f"_accepted AND size({gaps_sql}) = 0 AS is_valid"
                if strict
                else "_accepted AS is_valid"
            ),
            f"{_validation_errors_sql(contract, gaps_sql if strict else None)} AS faults",
            f"{gaps_sql} AS gaps",
        )
    )


def parse_json_objects(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Keep rows whose payload is one JSON object and add its ``members``, without validating."""
    members_sql = json_text.parse_object("_json")
    return (
        df.selectExpr("*", f"{json_text.decode_utf8(payload)} AS _json")
        .selectExpr("* EXCEPT (_json)", f"{members_sql} AS members")
        .transform(computed_once, "members")
        .filter("members IS NOT NULL")
    )


def plain_message_pattern(contract: Contract = MESSAGE_CONTRACT) -> str:
    """Build the regex for a plain message, with one capture group per field in contract order.

    A group retains its last match, so duplicate keys resolve to the last value. A JSON null is
    captured as an empty string.
    """
    whitespace = r"[ \t\n\r]*+"
    string = r'"((?!\p{IsWhite_Space})[^"\\\x00-\x1f]++(?<!\p{IsWhite_Space}))"'
    number = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
    nullable_number = rf"(?:(?=[-\d])|null(?![-\d]))({number}|)"
    value_patterns = {
        "text": string,
        "number": nullable_number,
        "time": f'"({iso_time.CANONICAL_TIMESTAMP_PATTERN})"',
    }
    members = "|".join(
        f'{re.escape(field.name)}"{whitespace}:{whitespace}{value_patterns[field.kind]}'
        for field in contract
    )
    separator = rf'{whitespace}(?:,{whitespace}(?=")|(?=\}}))'
    return rf'\A{whitespace}\{{{whitespace}(?:"(?:{members}){separator})*+\}}{whitespace}\z'


def _plain_fields_sql(json_col: str, contract: Contract) -> str:
    """Build SQL for an array of field strings (empty if absent), or null for non-plain messages."""
    pattern = literals.text(plain_message_pattern(contract))
    replacement = '"'.join(f"${i + 1}" for i in range(len(contract)))
    return f"""split(nullif(regexp_replace({json_col}, {pattern}, '{replacement}'), {json_col}), '"')"""


def _parsed_fields_sql(json_col: str, contract: Contract) -> str:
    """Build SQL that parses any JSON object into a struct.

    The struct holds the raw field values (``sent``), their normalized strings (``texts``) and any
    unexpected keys (``extras``).
    """
    field_names_sql = f"array({literals.texts(field.name for field in contract)})"
    trimmed_sql = _trim_sql(json_text.string_value("sent"))
    number_sql = f"""coalesce(
        {json_text.number_text("sent")},
        regexp_substr({trimmed_sql}, {literals.text(NUMBER_PATTERN)}))"""
    text_sql = f"""
        CASE WHEN sent IS NOT NULL THEN coalesce(
            CASE {_field_kind_sql("i", contract)}
                WHEN 'number' THEN {number_sql}
                WHEN 'time' THEN {iso_time.normalize_timestamp(trimmed_sql)}
                ELSE {trimmed_sql}
            END,
            {_WRONG_TYPE})
        END"""
    raw_values_sql = f"transform({field_names_sql}, name -> {json_text.get_member('members', 'name')})"
    return f"""
        transform(array({json_text.parse_object(json_col)}), members ->
            CASE WHEN members IS NOT NULL THEN named_struct(
                'sent', {raw_values_sql},
                'texts', transform({raw_values_sql}, (sent, i) -> {text_sql}),
                'extras', array_except({json_text.keys("members")}, {field_names_sql}))
            END)[0]"""


def _field_kind_sql(index: str, contract: Contract) -> str:
    return f"array({literals.texts(field.kind for field in contract)})[{index}]"


def _trim_sql(expr: str) -> str:
    return f"btrim({expr}, {literals.text(WHITESPACE)})"


def _cast_field_sql(field: Field, text_col: str) -> str:
    if field.kind == "number":
        return f"try_cast({text_col} AS double)"
    return iso_time.parse_timestamp(text_col) if field.kind == "time" else text_col


def _reject_reason_sql(field: Field, text_col: str, value_col: str) -> str:
    cases = [
        (f"{text_col} IS NULL", "'missing'" if field.required else "NULL"),
        (f"{text_col} = {_WRONG_TYPE}", "'type'"),
    ]
    is_number = field.kind == "number"
    checked_expr, bounds_reason = (
        (value_col, "'range'") if is_number else (f"length({text_col})", "'length'")
    )
    violations = [f"isnan({value_col})"] if is_number else []
    if field.minimum is not None:
        violations.append(f"{checked_expr} < {literals.double(field.minimum)}")
    if field.maximum is not None:
        violations.append(f"{checked_expr} > {literals.double(field.maximum)}")
    if violations:
        cases.append((" OR ".join(violations), bounds_reason))
    if field.choices:
        cases.append((f"{text_col} NOT IN ({literals.texts(field.choices)})", "'enum'"))
    if field.kind == "time":
        cases.append((f"{value_col} IS NULL", "'format'"))
    return f"CASE {' '.join(f'WHEN {condition} THEN {reason}' for condition, reason in cases)} END"


def _validation_errors_sql(contract: Contract, strict_gaps_sql: str | None) -> str:
    def error_struct_sql(field_name: str, reason: str) -> str:
        return f"named_struct('field_name', {field_name}, 'reason', {reason})"

    payload_reason = f"""
        CASE WHEN _json IS NULL THEN 'encoding'
             WHEN {json_text.is_single_json_value("_json")} THEN 'not_object'
             ELSE 'json'
        END"""
    field_errors = ", ".join(
        error_struct_sql(literals.text(field.name), f"_reason{i}")
        for i, field in enumerate(contract)
    )
    gap_error = error_struct_sql("'payload'", "gap")
    strict_errors = (
        f"transform({strict_gaps_sql}, gap -> {gap_error})"
        if strict_gaps_sql
        else "array()"
    )
    return f"""
        CASE WHEN _accepted THEN {strict_errors}
             WHEN _plain IS NULL AND _parsed IS NULL
                 THEN array({error_struct_sql("'payload'", payload_reason)})
             ELSE concat(
                 filter(array({field_errors}), fault -> fault.reason IS NOT NULL),
                 transform(coalesce(_parsed.extras, array()), key -> {error_struct_sql("key", "'extra'")}))
        END"""


def _contract_gaps_sql(contract: Contract) -> str:
    def any_mismatch_sql(field_indices: list[int], pattern: str) -> str:
        mismatches = [
            f"_text{i} NOT RLIKE {literals.text(pattern)}" for i in field_indices
        ]
        return " OR ".join(mismatches) or "false"

    def any_raw_value_sql(is_number_field: bool, condition: str) -> str:
        kind_filter = (
            f"({_field_kind_sql('i', contract)} = 'number') = {is_number_field}"
        )
        return f"size(filter(_parsed.sent, (sent, i) -> {kind_filter} AND {condition})) > 0"

    id_indices = [i for i, field in enumerate(contract) if field.name == "event_id"]
    timestamp_indices = [i for i, field in enumerate(contract) if field.kind == "time"]
    conditions = {
        "id_not_uuid": any_mismatch_sql(id_indices, UUID_PATTERN),
        "number_as_string": any_raw_value_sql(
            True, f"{json_text.type_name('sent')} = 'string'"
        ),
        "number_as_boolean": any_raw_value_sql(
            True, f"{json_text.type_name('sent')} = 'boolean'"
        ),
        "loose_timestamp": any_mismatch_sql(timestamp_indices, FULL_TIME_PATTERN),
        "padded_text": any_raw_value_sql(
            False, f"{json_text.string_value('sent')} <> _parsed.texts[i]"
        ),
    }
    checks_sql = ", ".join(
        f"if({condition}, '{gap}', NULL)" for gap, condition in conditions.items()
    )
    return f"array_compact(array({checks_sql}))"
