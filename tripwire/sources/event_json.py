"""Strict reading of event objects from JSON text.

Spark's JSON reader forgives trailing text and single quotes, and rewrites numbers
and nested values when they are read as strings.  Here a text must be JSON as a
whole, field types are checked, and values that are not strings keep the characters
they were sent with.  Records are parsed in Arrow batches.
"""

from __future__ import annotations

import json
import re
from functools import partial

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

#: Envelope fields in wire order: name on the wire, name of our column.
WIRE_FIELDS = [
    ("account", "account"), ("appId", "app_id"), ("appVersion", "app_version"),
    ("carrier", "carrier"), ("deviceId", "device_id"), ("deviceType", "device_type"),
    ("ip", "ip"), ("latitude", "latitude"), ("longitude", "longitude"),
    ("netType", "net_type"), ("osName", "os_name"), ("osVersion", "os_version"),
    ("releaseChannel", "release_channel"), ("resolution", "resolution"),
    ("sessionId", "session_id"), ("timeStamp", "ts_ms"), ("eventId", "event_type"),
]
_TYPES = {"latitude": pa.float64(), "longitude": pa.float64(), "ts_ms": pa.int64()}
_EVENT = pa.struct([(ours, _TYPES.get(ours, pa.string())) for _, ours in WIRE_FIELDS]
                   + [("properties", pa.map_(pa.string(), pa.string())), ("reason", pa.string())])


class Number(str):
    """A JSON number, as written."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_no_constant)
_skip_space = re.compile(r"[ \t\n\r]*").match


def decoded(text: str | None):
    """The value of a JSON text, or None if the text as a whole is not JSON (or nested too deeply to read)."""
    try:
        return None if text is None else _DECODER.decode(text)
    except (ValueError, RecursionError):
        return None


def parts(text: str) -> dict:
    """Texts of the members of a valid JSON object by name, or of the elements of an array by place."""
    at = _skip_space(text).end()
    named = text[at] == "{"
    found = {}
    at = _skip_space(text, at + 1).end()
    while text[at] not in "}]":
        name = len(found)
        if named:
            name, at = _DECODER.raw_decode(text, at)
            at = _skip_space(text, _skip_space(text, at).end() + 1).end()
        start = at
        _, at = _DECODER.raw_decode(text, start)
        found[name] = text[start:at]
        at = _skip_space(text, at).end()
        if text[at] == ",":
            at = _skip_space(text, at + 1).end()
    return found


def _texts(values: dict, source) -> dict[str, str | None]:
    """Members as text; ``source()`` gives the JSON text of the object, read only for nested values."""
    nested = parts(source()) if any(isinstance(v, (dict, list)) for v in values.values()) else {}
    plain = {True: "true", False: "false", None: None}
    return {_storable(k): _storable(v) if isinstance(v, str) else _storable(nested[k]) if isinstance(v, (dict, list)) else plain[v]
            for k, v in values.items()}


def _storable(text: str) -> str:
    """Half a surrogate pair, which an escape can spell, has no UTF-8 form and becomes ``?``."""
    return str(text) if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _integer(value) -> int | None:
    digits = r"-?[0-9]+" if isinstance(value, Number) else r"[0-9]+"
    if not isinstance(value, str) or not re.fullmatch(digits, value) or len(value.lstrip("-0")) > 19:
        return None
    number = int(value)
    return number if -(1 << 63) <= number < 1 << 63 else None


def _double(text: str | None) -> float | None:
    number = text is not None and re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text, re.ASCII)
    return float(text) if number else None


def event(text: str | None) -> dict:
    """Typed fields of one event object, and ``reason``: why it is not a valid event, else None.

    The first of these that applies: ``bad_json`` (no JSON object), ``missing_device`` and
    ``missing_type`` (not a non-empty string), ``missing_time`` (not an integer of 64 bits
    written as a number or as a string of digits).  ``properties`` that are no object give
    a null map.
    """
    record = decoded(text)
    if not isinstance(record, dict):
        return {"reason": "bad_json"}

    def named(key: str) -> bool:
        value = record.get(key)
        return isinstance(value, str) and not isinstance(value, Number) and value != ""

    time = _integer(record.get("timeStamp"))
    reason = ("missing_device" if not named("deviceId") else "missing_type" if not named("eventId")
              else "missing_time" if time is None else None)
    if reason:
        return {"reason": reason}
    properties = record.pop("properties", None)
    sent = _texts({wire: record.get(wire) for wire, _ in WIRE_FIELDS}, lambda: text)
    fields = {ours: sent[wire] for wire, ours in WIRE_FIELDS}
    fields |= {"ts_ms": time, "latitude": _double(fields["latitude"]), "longitude": _double(fields["longitude"])}
    if isinstance(properties, dict):
        fields["properties"] = list(_texts(properties, partial(lambda t: parts(t)["properties"], text)).items())
    return fields


def elements(text: str | None) -> list[str] | None:
    """JSON texts of the elements of an array; None if the text is not a JSON array."""
    return list(parts(text).values()) if isinstance(decoded(text), list) else None


# Marked as not deterministic so that a filter on the outcome does not parse a second time.

@F.arrow_udf(from_arrow_type(_EVENT))
def _events(texts: pa.Array) -> pa.Array:
    return pa.array([event(t) for t in texts.to_pylist()], _EVENT)


@F.arrow_udf(T.ArrayType(T.StringType()))
def _elements(texts: pa.Array) -> pa.Array:
    return pa.array([elements(t) for t in texts.to_pylist()], pa.list_(pa.string()))


parse_event = _events.asNondeterministic()
parse_elements = _elements.asNondeterministic()
