"""Tests for raw message validation. All payloads, including corrupted ones, are synthetic."""

from __future__ import annotations

import json
import random
import re
from datetime import UTC, datetime

import pytest

from sunsieve.contract import MESSAGE_CONTRACT, Field, load_contract
from sunsieve.operators import dead_letters, parsing
from sunsieve.schemas import RAW_MESSAGES, READING
from tests.support import (
    VALID_MESSAGE,
    NOON,
    after_noon,
    create_df,
    make_payload,
    records,
)

VALID_PAYLOAD = make_payload()


def make_payload_with_suffix(suffix: str) -> bytes:
    """Append raw JSON members to the end of the valid payload's object."""
    return VALID_PAYLOAD[:-1] + b", " + suffix.encode() + b"}"


ACCEPTED_CASES = {
    "optional fields absent": (
        VALID_PAYLOAD,
        {"wind_speed_ms": None, "event_ts": NOON, "power_mw": 4.0},
    ),
    "optional fields": (
        make_payload(wind_speed_ms=3, humidity_pct=None),
        {"wind_speed_ms": 3.0},
    ),
    "on the bounds": (
        make_payload(lmd_ghi=1500, module_temp_c=-40),
        {"lmd_ghi": 1500.0},
    ),
    "number as text": (make_payload(power_mw=" +.5e1 "), {"power_mw": 5.0}),
    "booleans": (
        make_payload(power_mw=True, lmd_ghi=False),
        {"power_mw": 1.0, "lmd_ghi": 0.0},
    ),
    "padded": (
        make_payload(plant_id="\u2003 north\t", sensor_type="weather "),
        {"plant_id": "north"},
    ),
    "code points count": (make_payload(plant_id="🔆" * 50), {"plant_id": "🔆" * 50}),
    "escapes": (make_payload(sensor_id='a"b\\c: "'), {"sensor_id": 'a"b\\c: "'}),
    "escaped key": (make_payload_with_suffix('"power\\u005fmw": 7'), {"power_mw": 7.0}),
    "words in text": (
        make_payload(sensor_id="-INF +Infinity "),
        {"sensor_id": "-INF +Infinity"},
    ),
    "last value wins": (
        make_payload_with_suffix('"power_mw": 500, "power_mw": 2'),
        {"power_mw": 2.0},
    ),
    "last is null": (
        make_payload_with_suffix('"humidity_pct": 5, "humidity_pct": null'),
        {"humidity_pct": None},
    ),
    "nested overridden": (
        make_payload_with_suffix('"lmd_ghi": {"a": 1, "a": 2}, "lmd_ghi": 9'),
        {"lmd_ghi": 9.0},
    ),
    "white space around": (b"\n " + VALID_PAYLOAD + b"\r\n", {"plant_id": "north"}),
    "date only": (make_payload(timestamp="2025-06-12"), {"event_ts": after_noon(-720)}),
    "no zone": (
        make_payload(timestamp="2025-06-12 12:00:01.5"),
        {"event_ts": after_noon(0, 1.5)},
    ),
    "small offset": (
        make_payload(timestamp="2025-06-12T11:30:00-00:30"),
        {"event_ts": NOON},
    ),
    "large offset": (
        make_payload(timestamp="2025-06-13T11:00:00+23:00"),
        {"event_ts": NOON},
    ),
    **{
        f"time {text}": (
            make_payload(timestamp=text),
            {"event_ts": datetime.fromisoformat(text)},
        )
        for text in (
            "20250612T120001Z",
            "20250612T1230+0530",
            "2025-06-12t12:00:00Z",
            "2025-06-12T12-03",
            "2025-06-12 12:30+01:00",
            "2025-06-12T12:00:00,25-0100",
            "2025-06-12T12:00:00.123456789Z",
        )
    },
}

REJECTED_CASES = {
    "bad bytes": (b"\xffA", "payload:encoding"),
    "encoded surrogate": (
        VALID_PAYLOAD.replace(b"north", b"\xed\xa0\x80"),
        "payload:encoding",
    ),
    "empty": (b"", "payload:json"),
    "cut": (VALID_PAYLOAD[:-5], "payload:json"),
    "byte order mark": (b"\xef\xbb\xbf" + VALID_PAYLOAD, "payload:json"),
    "trailing text": (VALID_PAYLOAD + b" ok", "payload:json"),
    "trailing comma": (VALID_PAYLOAD[:-1] + b",}", "payload:json"),
    "two objects": (VALID_PAYLOAD + b"," + VALID_PAYLOAD, "payload:json"),
    "bracket splice": (VALID_PAYLOAD + b"],[" + VALID_PAYLOAD, "payload:json"),
    "forged end marker": (VALID_PAYLOAD + b',{"end": null}]', "payload:json"),
    "forged end of a value": (b'1,"end"]', "payload:json"),
    "single quotes": (VALID_PAYLOAD.replace(b'"', b"'"), "payload:json"),
    "leading zero": (make_payload_with_suffix('"power_mw": 04'), "payload:json"),
    "foreign infinity": (
        make_payload_with_suffix('"power_mw": +INF, "power_mw": 1'),
        "payload:json",
    ),
    "array": (b"[" + VALID_PAYLOAD + b"]", "payload:not_object"),
    "null": (b"null", "payload:not_object"),
    "string": (b'"ping"', "payload:not_object"),
    "missing": (
        make_payload(power_mw=..., plant_id=None),
        "plant_id:missing power_mw:missing",
    ),
    "extra": (make_payload(Power_MW=None), "Power_MW:extra"),
    "number for text": (make_payload(sensor_id=7), "sensor_id:type"),
    "no number": (
        make_payload(power_mw="5d", lmd_ghi="nan"),
        "lmd_ghi:type power_mw:type",
    ),
    "blank and long": (
        make_payload(plant_id=" ", sensor_id="x" * 101),
        "plant_id:length sensor_id:length",
    ),
    "unknown type": (make_payload(sensor_type="Inverter"), "sensor_type:enum"),
    "two ranges": (
        make_payload(lmd_ghi=2000, power_mw=-1),
        "lmd_ghi:range power_mw:range",
    ),
    "not finite": (
        make_payload_with_suffix('"power_mw": NaN, "lmd_ghi": -Infinity'),
        "lmd_ghi:range power_mw:range",
    ),
    **{
        f"time {text}": (make_payload(timestamp=text), "timestamp:format")
        for text in (
            "12:00",
            "2025",
            "1750030000",
            "2025-06-12T1",
            "2025-06-12T12:00:00+1",
            "2025-02-30",
            "0000-01-01",
            "2025-06-12T24:00:00",
            "2025-06-12T12:00:60Z",
            "2025-06-12T12:00:00 UTC",
            "2025-06-12T12:00:00+24:00",
        )
    },
}


def messages(spark, payloads):
    return create_df(
        spark, RAW_MESSAGES, [(i, NOON, payload) for i, payload in enumerate(payloads)]
    )


def validate_with_spark(spark, payloads, **options) -> dict[bytes, dict]:
    validated_df = parsing.validate(messages(spark, payloads), **options)
    return {row["payload"]: row for row in records(validated_df)}


def get_fault_codes(row: dict) -> set[str]:
    return {f"{fault['field_name']}:{fault['reason']}" for fault in row["faults"]}


@pytest.fixture(scope="module")
def judged(spark):
    return validate_with_spark(
        spark,
        [
            payload
            for payload, _ in (*ACCEPTED_CASES.values(), *REJECTED_CASES.values())
        ],
    )


@pytest.mark.parametrize("case", ACCEPTED_CASES)
def test_accepts_valid_payload(judged, case):
    payload, expected = ACCEPTED_CASES[case]
    assert judged[payload]["is_valid"] and not judged[payload]["faults"]
    assert {name: judged[payload][name] for name in expected} == expected


@pytest.mark.parametrize("case", REJECTED_CASES)
def test_rejects_invalid_payload(judged, case):
    payload, expected = REJECTED_CASES[case]
    assert judged[payload]["is_valid"] is False
    assert get_fault_codes(judged[payload]) == set(expected.split())


def validate_with_python(payload: bytes) -> tuple[set[str], dict]:
    try:
        document = json.loads(payload.decode())
    except ValueError as error:
        return {
            f"payload:{'encoding' if isinstance(error, UnicodeError) else 'json'}"
        }, {}
    if not isinstance(document, dict):
        return {"payload:not_object"}, {}
    field_results = {
        f: validate_field(f, document.pop(f.name, None)) for f in MESSAGE_CONTRACT
    }
    faults = {
        f"{field.name}:{reason}"
        for field, (reason, _) in field_results.items()
        if reason
    }
    values = {field.column: value for field, (_, value) in field_results.items()}
    return faults | {f"{key}:extra" for key in document}, values


def validate_field(field: Field, value) -> tuple[str | None, object]:
    if value is None:
        return "missing" if field.required else None, None
    if isinstance(value, str):
        value = value.strip(parsing.WHITESPACE)
    if field.kind == "number":
        if isinstance(value, str) and re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value
        ):
            value = float(value)
        if not isinstance(value, (int, float)):
            return "type", None
        return None if field.minimum <= value <= field.maximum else "range", value
    if not isinstance(value, str):
        return "type", None
    if field.kind == "time":
        try:
            timestamp = datetime.fromisoformat(value)
        except ValueError:
            return "format", None
        return None, timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if field.choices:
        return None if value in field.choices else "enum", value
    return None if 1 <= len(value) <= (field.maximum or len(value)) else "length", value


def generate_corrupted_payloads(count: int) -> set[bytes]:
    rng = random.Random(7)
    values = [None, True, 0, -0.0, 1e-7, 99.5, 1e400]
    values += ["", " 8 ", "1.", "x", "weather", [1], {"a": {}}]
    fuzz_tokens = [
        *'{}[]",:\\ \t\x00.-+e0é',
        "null",
        "NaN",
        "-INF",
        '"x":1,',
        "\\u00e9",
        '\\"',
    ]
    payloads = set()
    for _ in range(count):
        keys = rng.sample([*VALID_MESSAGE, "wind_speed_ms", "extra"], rng.randrange(3))
        payload = make_payload(**{key: rng.choice(values) for key in keys})
        # Leave the timestamp string intact: support for uncommon ISO 8601 formats varies by parser.
        parts = payload.split(VALID_MESSAGE["timestamp"].encode())
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(parts))
            offset = rng.randrange(2, len(parts[index]) - 3)
            token = rng.choice(fuzz_tokens).encode()
            parts[index] = (
                parts[index][:offset]
                + token
                + parts[index][offset + rng.randrange(3) :]
            )
        payloads.add(VALID_MESSAGE["timestamp"].encode().join(parts))
    return payloads


def test_validation_matches_python_reference_on_fuzzed_payloads(spark):
    results = validate_with_spark(spark, generate_corrupted_payloads(12_000))
    assert 300 < sum(row["is_valid"] for row in results.values()) < 3000
    for payload, row in results.items():
        faults, values = validate_with_python(payload)
        assert (row["is_valid"], get_fault_codes(row)) == (not faults, faults), payload
        if not faults:
            assert {name: row[name] for name in READING} == values, payload


def test_strict_mode_rejects_payloads_accepted_in_lenient_mode(spark):
    reasons_by_payload = {
        make_payload(event_id="17"): "id_not_uuid",
        make_payload(power_mw="4"): "number_as_string",
        make_payload(power_mw=True): "number_as_boolean",
        make_payload(timestamp="2025-06-12 12:00:00Z"): "loose_timestamp",
        make_payload(plant_id="north "): "padded_text",
    }
    results = validate_with_spark(
        spark, [VALID_PAYLOAD, *reasons_by_payload], strict=True
    )
    assert [payload for payload, row in results.items() if row["is_valid"]] == [
        VALID_PAYLOAD
    ]
    for payload, reason in reasons_by_payload.items():
        assert get_fault_codes(results[payload]) == {f"payload:{reason}"}


def test_dead_letters_truncate_payload_and_error_to_column_limits(spark):
    oversized_payload = make_payload(**{f"key{i}": '\\"🔆' * 40 for i in range(300)})
    payloads = [
        b"\xff A\xf0\x90\x80",
        b"",
        b"\xef\xbb\xbf{} ",
        oversized_payload,
        oversized_payload,
        VALID_PAYLOAD,
    ]
    rejected_df = parsing.parse_messages(messages(spark, payloads)).rejected
    rows = sorted(
        records(dead_letters.from_rejected(rejected_df)),
        key=lambda row: row["message_id"],
    )
    expected = [payload.decode(errors="replace")[:10_000] for payload in payloads[:-1]]
    assert [row["original_payload"] for row in rows] == expected
    assert [len(row["error_message"]) for row in rows[-2:]] == [500, 500]
    assert len({row["event_id"] for row in rows}) == 5
    assert {row["failed_step"] for row in rows} == {dead_letters.PARSE_STEP}


def test_loads_contract_from_json_schema(spark, tmp_path):
    properties = {
        "timestamp": {"type": "string", "format": "date-time"},
        "tilt.deg": {"type": ["number", "null"], "maximum": 90},
        "maker's": {"type": "string", "enum": ["a", "b"]},
    }
    path = tmp_path / "contract.json"
    path.write_text(json.dumps({"required": ["timestamp"], "properties": properties}))
    valid_payload = (
        b'{"timestamp": "2025-06-12T12:00:00Z", "tilt.deg": -5, "maker\'s": "a"}'
    )
    invalid_payload = b'{"tiltxdeg": 5, "maker\'s": "c"}'
    results = validate_with_spark(
        spark, [valid_payload, invalid_payload], contract=load_contract(path)
    )
    assert (results[valid_payload]["is_valid"], results[valid_payload]["tilt.deg"]) == (
        True,
        -5,
    )
    assert get_fault_codes(results[invalid_payload]) == {
        "timestamp:missing",
        "tiltxdeg:extra",
        "maker's:enum",
    }
