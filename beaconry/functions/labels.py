"""Display labels for coded values and threshold-based statuses."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_uppercase

from beaconry.functions.text import matches, quote

# Issuer of the sender's address.
ADDRESS_TYPES = {1: "ICAO", 2: "FLARM", 3: "OGN"}

# Aircraft type as reported by the sender.
AIRCRAFT_TYPES = {
    1: "(MOTOR)GLIDER",
    2: "TOWPLANE",
    3: "HELICOPTER",
    4: "SKYDIVER",
    5: "DROPPLANE",
    6: "HANGGLIDER",
    7: "PARAGLIDER",
    8: "PLANE",
    9: "JET",
    10: "UFO",
    11: "BALLOON",
    12: "AIRSHIP",
    13: "UAV",
    14: "GROUND SUPPORT",
    15: "STATIC OBJECT",
}

# Aircraft model categories used by the device database.
MODEL_CATEGORIES = {
    1: "GLIDERS",
    2: "PLANES",
    3: "ULTRALIGHTS",
    4: "HELICOPTERS",
    5: "DRONES/UAV",
    6: "OTHERS",
}

_REGIONAL_INDICATORS = "".join(
    chr(ord("\N{REGIONAL INDICATOR SYMBOL LETTER A}") + offset) for offset in range(26)
)


def _code_to_name(code: str, names: Mapping[int, str], default: str | None) -> str:
    cases = " ".join(f"WHEN {key} THEN {quote(name)}" for key, name in names.items())
    return (
        f"CASE {code} {cases} ELSE {'NULL' if default is None else quote(default)} END"
    )


def address_type_name(code: str) -> str:
    return _code_to_name(code, ADDRESS_TYPES, "?")


def aircraft_type_name(code: str) -> str:
    return _code_to_name(code, AIRCRAFT_TYPES, "???")


def model_category_name(code: str) -> str:
    return _code_to_name(code, MODEL_CATEGORIES, None)


def flag(iso2: str) -> str:
    """Return the flag emoji for an uppercase two-letter country code, or an empty string for any other value."""
    return f"IF({matches(iso2, '[A-Z]{2}')}, translate({iso2}, '{ascii_uppercase}', '{_REGIONAL_INDICATORS}'), '')"


def classify_by_thresholds(
    value: str, thresholds: Mapping[str, str], default: str, unknown: str = ""
) -> str:
    """Return the first label in ``thresholds``, such as ``{"OK": "< 70"}``, whose comparison the value satisfies.

    Null values map to ``unknown`` and unmatched values to ``default``.
    """
    cases = " ".join(
        f"WHEN {value} {comparison} THEN {quote(label)}"
        for label, comparison in thresholds.items()
    )
    return f"CASE WHEN {value} IS NULL THEN {quote(unknown)} {cases} ELSE {quote(default)} END"
