"""Parse ISO 8601 timestamps more strictly than a cast, which also accepts ``2025`` or ``12:00``.

The functions take SQL expressions and return SQL expressions.
"""

from __future__ import annotations

from sunsieve.functions import literals

CANONICAL_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[Tt ]\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?+)?+"
)

# Regex rewrites, applied in order, that normalise less common formats: missing separators, a
# decimal comma, missing minutes or seconds, and an abbreviated UTC offset.
_REWRITES = (
    (r"^(\d{4})(\d\d)(\d\d)(?!\d)", "$1-$2-$3"),
    (r"^(.{11}\d\d)(\d\d)(\d\d)", "$1:$2:$3"),
    (r"^(.{11}\d\d)(\d\d)", "$1:$2"),
    (r"^(.{19}),", "$1."),
    (r"^(.{11}\d\d)(?=[Z+-]|\z)", "$1:00"),
    (r"^(.{11}\d\d:\d\d)(?=[Z+-]|\z)", "$1:00"),
    (r"^(.{19}[.\d]*+[+-]\d\d)(\d\d)\z", "$1:$2"),
    (r"^(.{19}[.\d]*+[+-]\d\d)\z", "$1:00"),
)


def normalize_timestamp(text: str) -> str:
    """Rewrite a calendar date and time to match :data:`CANONICAL_TIMESTAMP_PATTERN`.

    Any other input will still fail to match the pattern.
    """
    for pattern, replacement in _REWRITES:
        text = f"regexp_replace({text}, {literals.text(pattern)}, '{replacement}')"
    return text


def parse_timestamp(text: str) -> str:
    """Parse a canonical timestamp string, defaulting to UTC; return null for any other input.

    The offset is subtracted manually because a cast rejects offsets beyond 18 hours.
    """

    def cast_as_utc(local_time: str) -> str:
        return f"try_cast(concat(replace({local_time}, 't', 'T'), 'Z') AS timestamp)"

    def drop_suffix(length: int) -> str:
        return f"substr({text}, 1, length({text}) - {length})"

    sign = f"substr({text}, -6, 1)"
    offset_minutes = (
        f"int(substr({text}, -6, 3)) * 60 + int(concat({sign}, substr({text}, -2)))"
    )
    return f"""
        CASE WHEN {text} RLIKE {literals.text(rf"^{CANONICAL_TIMESTAMP_PATTERN}\z")} THEN
            CASE WHEN endswith({text}, 'Z') THEN {cast_as_utc(drop_suffix(1))}
                 WHEN length({text}) = 10 THEN {cast_as_utc(f"concat({text}, 'T00:00:00')")}
                 WHEN {sign} IN ('+', '-') THEN timestamp_micros(
                     unix_micros({cast_as_utc(drop_suffix(6))}) - ({offset_minutes}) * 60000000L)
                 ELSE {cast_as_utc(text)}
            END
        END"""
