"""Strict reading of JSON text with built-in functions only.

``from_json`` on its own is too forgiving for a contract check: it takes ``+INF``, ignores whatever
follows the first value, and gives ``"7"`` and ``7`` alike when it reads values as text. Putting a
tag in front of every string, keys included, before parsing closes the last two gaps:

* a value that was a string starts with the tag, and no other value does;
* an untagged end marker placed after the text cannot be forged by the text itself.

Bare ``NaN``, ``Infinity`` and ``-Infinity`` count as numbers, as they do for most JSON writers.
The functions take SQL expressions and return SQL expressions, so that they nest in formulas.
"""

from __future__ import annotations

from sunsieve.functions import literals

_TAG = "s"
_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'true')"
_STRING_TOKEN = literals.text(r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)')


def decode_utf8(payload: str) -> str:
    """Bytes as text, or null if they are not UTF-8."""
    return f"try_validate_utf8(string({payload}))"


def parse_object(text: str) -> str:
    """The members of the one JSON object that ``text`` holds, or null if it holds anything else.

    Read the result with :func:`keys`, :func:`member` and :func:`entries`.
    """
    items = _parse_items(text, "map<string, string>", '{"end": null}')
    return f"""
        transform(array({items}), items ->
            CASE WHEN size(items) = 2 AND items[0] IS NOT NULL AND map_contains_key(items[1], 'end')
            THEN named_struct(
                'names', reverse(map_keys(items[0])), 'tagged', reverse(map_values(items[0])))
            END)[0]"""


def is_single_json_value(text: str) -> str:
    """Whether ``text`` is exactly one JSON value of any type."""
    items = _parse_items(text, "string", '"end"')
    return f"slice({items}, 2, 2) <=> array('end')"


def keys(members: str) -> str:
    """The distinct keys of an object."""
    return (
        f"transform(array_distinct(reverse({members}.names)), name -> substr(name, 2))"
    )


def get_member(members: str, key: str) -> str:
    """The tagged value under ``key``, the last one if the key is repeated; null for JSON null."""
    position = f"array_position({members}.names, concat('{_TAG}', {key}))"
    return f"get({members}.tagged, int({position}) - 1)"


def entries(members: str) -> str:
    """An array of pairs: each distinct key and its last value, both tagged."""
    names = f"{members}.names"
    pairs = f"arrays_zip({names}, {members}.tagged)"
    return f"""
        CASE WHEN size(array_distinct({names})) = size({names}) THEN {pairs}
             ELSE filter({pairs}, (pair, i) -> array_position({names}, pair.names) = i + 1)
        END"""


def string_value(tagged: str) -> str:
    """The content of a key or a JSON string; null for a value of any other type."""
    return f"CASE WHEN startswith({tagged}, '{_TAG}') THEN substr({tagged}, 2) END"


def number_text(tagged: str) -> str:
    """A JSON number as text that casts to double, true as 1, false as 0; otherwise null.

    Only numbers start with a character that sorts before the colon: a digit, a sign, or the quote
    that ``from_json`` puts around NaN and infinity.
    """
    return f"""
        CASE WHEN {tagged} < ':' THEN replace({tagged}, '"')
             WHEN {tagged} = 'true' THEN '1'
             WHEN {tagged} = 'false' THEN '0'
        END"""


def type_name(tagged: str) -> str:
    """The JSON type of a value: string, number, boolean, null, array or object."""
    by_first_character = f"""map(
        '{_TAG}', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null',
        '[', 'array', '{{', 'object')"""
    return f"coalesce({by_first_character}[substr(coalesce({tagged}, 'null'), 1, 1)], 'number')"


def _parse_items(text: str, item_type: str, end_marker: str) -> str:
    tagged = f"""regexp_replace({text}, {_STRING_TOKEN}, '"{_TAG}$1')"""
    foreign_infinity = f"""
        (contains({text}, 'INF') OR contains({text}, '+Inf'))
        AND regexp_replace({text}, {_STRING_TOKEN}, '') RLIKE 'INF|[+]Inf'"""
    return f"""
        CASE WHEN NOT ({foreign_infinity})
        THEN from_json(concat('[', {tagged}, ',{end_marker}]'), 'array<{item_type}>', {_OPTIONS})
        END"""
