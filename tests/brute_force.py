"""Pure Python reference implementations of rules that SQL cannot express, used to verify the Spark code."""

import math
import re
from datetime import datetime
from fractions import Fraction

import pyarrow as pa


def trim(text: str | None) -> str:
    return (text or "").strip(" \t\r\n")


def number(text: str | None) -> float | None:
    match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trim(text), re.ASCII)
    return float(match[0]) if match and math.isfinite(float(match[0])) else None


def parse_integer(text: str | None) -> int | None:
    value = None if number(text) is None else Fraction(trim(text))
    return (
        int(value)
        if value is not None and value.denominator == 1 and -(2**63) <= value < 2**63
        else None
    )


def parse_xml_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)", trim(text), re.ASCII
    )
    try:
        return datetime.fromisoformat(match[0]) if match else None
    except ValueError:
        return None


def unit_factor(series: dict) -> float:
    units = (
        (series["units"] or "").lower() if series["measure"] == "wind_speed_mph" else ""
    )
    # Conversion factors from knots and metres per second to miles per hour.
    factors = {"knot": 1.15077945, "m/s": 2.23694, "meter": 2.23694}
    return next(
        (factor for keyword, factor in factors.items() if keyword in units), 1.0
    )
