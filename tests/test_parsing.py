"""Request body and CSV line parsing, checked against Python reference parsers. All test data is synthetic."""

import json
import math
import re

import pytest
from kerbwatch.sources.csv_lines import parse_lines
from kerbwatch.sources.readers import read_table
from kerbwatch.sources.schemas import REQUEST
from tests.support import (
    column,
    data_folder,
    read_rows,
    table,
)

BOUNDS = {"speed_limit": (20, 70), "day_of_week": (1, 7), "hour": (0, 23)}
BOUNDS |= {"number_of_vehicles": (1, 30), "number_of_casualties": (1, 30)}
DEFAULTS = dict.fromkeys(REQUEST.names[3:], 1) | {"road_type": 6, "first_road_class": 6}
DEFAULTS |= {
    "day_of_week": 2,
    "hour": 12,
    "junction_detail": 0,
    "latitude": 51.5,
    "longitude": -0.1,
}


def parse_strict_json(body: str | None):
    try:
        return json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return None


def field_value(name: str, value):
    if isinstance(value, str) and re.fullmatch(r"[-+.eE0-9]+", value):
        value = parse_strict_json(value)
    if type(value) not in (int, float) or not math.isfinite(value):
        return None
    if name in ("latitude", "longitude"):
        return float(value)
    low, high = BOUNDS.get(name, (-(2**31), 2**31 - 1))
    return int(value) if value == int(value) and low <= value <= high else None


def expected_parse_result(payload) -> dict:
    """Return the expected field values and validation errors for a decoded request body."""
    if not isinstance(payload, dict):
        return dict.fromkeys(REQUEST.names) | {"errors": ["body"]}
    fields = {
        name: field_value(name, (DEFAULTS | payload).get(name))
        for name in REQUEST.names
    }
    return fields | {
        "errors": sorted(name for name, value in fields.items() if value is None)
    }


def read_request_bodies(folder: str, route: str) -> dict:
    rows = read_rows(folder, "scoring_requests")
    return {
        row["request_id"]: parse_strict_json(row["body"])
        for row in rows
        if row["route"] == route
    }


@pytest.fixture(params=["shared", "awkward"])
def folder(request, awkward_folder):
    return data_folder("sf0.01") if request.param == "shared" else awkward_folder


def test_vehicle_line_parsing_preserves_text_and_reports_first_error(spark):
    long_text = 'a "quoted", word ' * 20_000
    cases = [
        ("007E1,1", '" Ünï, ""GT"" "', "ok", ' Ünï, "GT" '),
        ('"007E1",+1', '"' + long_text.replace('"', '""') + '"', "ok", long_text),
        ("007E1,9223372036854775807", '"NULL"', "ok", None),
        ("007E1,1", '19"', "field_count", None),
        (",x", "a,b", "field_count", None),
        (",9223372036854775808", "a", "bad_number", None),
        ("007E1, 1", "a", "bad_number", None),
        ("NULL,1", "a", "no_key", None),
    ]
    lines = [
        dict(
            delivery_id=1,
            record_kind="vehicle",
            line_no=n,
            line_text=f"{prefix},,,,,,,,,{text},0\r",
        )
        for n, (prefix, text, _, _) in enumerate(cases, start=2)
    ]
    parsed_df = parse_lines(table(spark, "delivery_lines", lines), "vehicle").orderBy(
        "line_no"
    )
    assert column(parsed_df, "status") == [case[2] for case in cases]
    assert column(parsed_df.select("record.*"), "generic_make_model") == [
        case[3] for case in cases
    ]
