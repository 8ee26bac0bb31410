"""The data contract for sensor messages: fields, types and value constraints."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any, Literal


@dataclass(frozen=True)
class Field:
    """A message field and its constraints.

    ``minimum`` and ``maximum`` are inclusive. They bound the value of a number or the length,
    in code points, of a string.
    """

    name: str
    kind: Literal["text", "time", "number"]
    minimum: float | None = None
    maximum: float | None = None
    choices: tuple[str, ...] = ()
    required: bool = True

    @property
    def column(self) -> str:
        """Name of the readings column that this field maps to."""
        return "event_ts" if self.name == "timestamp" else self.name


Contract = tuple[Field, ...]

SENSOR_TYPES = ("irradiance", "inverter", "temperature", "weather")

# Version 1.0.0 of the contract: fields, ID lengths and physically possible ranges.
MESSAGE_CONTRACT: Contract = (
    Field("event_id", "text", 1),
    Field("plant_id", "text", 1, 50),
    Field("sensor_id", "text", 1, 100),
    Field("sensor_type", "text", choices=SENSOR_TYPES),
    Field("timestamp", "time"),
    Field("lmd_ghi", "number", 0, 1500),
    Field("power_mw", "number", 0, 100),
    Field("module_temp_c", "number", -40, 120),
    Field("ambient_temp_c", "number", -50, 65),
    Field("dc_voltage", "number", 0, 1500),
    Field("dc_current", "number", 0, 100),
    Field("wind_speed_ms", "number", 0, 100, required=False),
    Field("humidity_pct", "number", 0, 100, required=False),
)


def load_contract(path: str | Path) -> Contract:
    """Load a contract from a JSON Schema file that describes a single flat object."""
    schema = json.loads(Path(path).read_text(encoding="utf-8"))
    required_fields = set(schema.get("required", ()))
    return tuple(
        _field_from_schema(name, spec, name in required_fields)
        for name, spec in schema["properties"].items()
    )


def _field_from_schema(name: str, spec: Mapping[str, Any], required: bool) -> Field:
    declared_type = spec.get("type", ())
    types = (
        {declared_type} if isinstance(declared_type, str) else set(declared_type)
    ) - {"null"}
    if types == {"number"}:
        return Field(
            name, "number", spec.get("minimum"), spec.get("maximum"), required=required
        )
    if types != {"string"}:
        raise ValueError(
            f"field {name!r} must be a string or a number, not {declared_type!r}"
        )
    if spec.get("format") == "date-time":
        return Field(name, "time", required=required)
    # Other formats, such as uuid, are not enforced beyond requiring a non-empty string.
    min_length = spec.get("minLength", 1 if "format" in spec else None)
    choices = tuple(spec.get("enum", ()))
    return Field(name, "text", min_length, spec.get("maxLength"), choices, required)
