"""Small edge-case tables. All data, including the corrupted text, is synthetic test data."""

import json
import math
import random
from datetime import timedelta

from kerbwatch.sources import schemas
from tests.support import NOON

INVALID_NUMBERS = [None, -1.0, math.nan, math.inf, -math.inf]
DATES = [
    "29/2/2023",
    "29/02/2024",
    "1/1/24",
    "001/01/2024",
    "2024-01-01",
    "",
    " 1/1/2024",
    None,
]
DATES += ["1/1/2024\n", "00/00/0000", "31/4/2024", "١/١/٢٠٢٤", "30/12/2024", "1/1/0000"]
TIMES = [
    "24:00",
    "23:60",
    "8:5",
    "08:30:00",
    "0830",
    "",
    "7:30 ",
    "-1:30",
    None,
    "0:0",
    "23:59",
]
TEXTS = [
    "",
    " padded ",
    "-1",
    "NULL",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf\r",
    "\\",
    None,
]
TEXTS += ["Ünï 交差点 🚧", "#hash", "\ttab", '""', "x" * 3000]
FORCES = [1, 1, 1, 2, 3, 5_000_000_000, -1, None]

# Towns, the date line, the North Pole and the intersection of the equator and prime meridian.
CENTRES = [
    (51.5, -0.1),
    (51.52, -0.1),
    (53.4, -2.2),
    (55.9, -3.2),
    (10, 180),
    (89.999, 0),
    (0, 0),
]


def _random_row(rng: random.Random, schema) -> dict:
    """Generate a row with a random, possibly null or invalid, value in every column."""
    values_by_type = {
        schemas.TEXT: TEXTS,
        schemas.DOUBLE: [*INVALID_NUMBERS, 0.0, 1.0, 2.5, 7.0],
    }
    codes = [None, -1, -2, 0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99]
    return {
        field.name: rng.choice(values_by_type.get(field.dataType, codes))
        for field in schema
    }


def _random_point(rng: random.Random) -> tuple:
    draw = rng.random()
    if draw < 0.08:
        return rng.choice([*INVALID_NUMBERS, 95.0, 52.0]), rng.choice(
            [*INVALID_NUMBERS, 181.0]
        )
    if draw < 0.2:
        return 52.25, 0.125
    if draw < 0.5:
        return 50 + rng.randrange(25) / 10 + round(rng.gauss(0, 0.003), 6), -3.0
    latitude, longitude = rng.choice(CENTRES)
    longitude_stddev = 0.004 / math.cos(math.radians(latitude))
    wrapped_longitude = (longitude + rng.gauss(0, longitude_stddev) + 180) % 360 - 180
    return round(min(90, latitude + rng.gauss(0, 0.004)), 6), round(
        wrapped_longitude, 6
    )


def make_collision(rng: random.Random, key: str) -> dict:
    latitude, longitude = _random_point(rng)
    valid_date = f"{rng.randint(1, 28)}/{rng.randint(1, 12):02d}/2024"
    valid_time = f"{rng.randrange(24)}:{rng.randrange(60):02d}"
    return _random_row(rng, schemas.COLLISIONS) | {
        "collision_index": key,
        "collision_ref_no": key[4:],
        "collision_year": rng.choice([2022, 2023, 2024]),
        "latitude": latitude,
        "longitude": longitude,
        "police_force": rng.choice(FORCES),
        "collision_severity": rng.choice([1, 2, 2, 3, 3, 3, 3, None]),
        "date": rng.choice(DATES) if rng.random() < 0.2 else valid_date,
        "time": rng.choice(TIMES) if rng.random() < 0.2 else valid_time,
        "speed_limit": rng.choice(
            [20, 30, 30, 40, 60, 70, 0, 15, 100, 101, 300, -1, None]
        ),
        "local_authority_district": rng.choice([-1, None]),
        "trunk_road_flag": rng.choice([2, None]),
        "local_authority_highway": "Q72",
        "carriageway_hazards_historic": rng.choice([None, None, None, 4]),
        "collision_injury_based": rng.choice([0.0, 1.0, math.nan]),
    }


def _make_child_rows(
    rng: random.Random, keys: list[str], schema, **choices: list
) -> list[dict]:
    foreign_keys = [
        *keys[20:],
        *["orphan", keys[1] + " ", keys[2].lower()] * 3,
        *[keys[30]] * 300,
    ]
    rows = [
        _random_row(rng, schema)
        | {name: rng.choice(values) for name, values in choices.items()}
        | {"collision_index": rng.choice(foreign_keys)}
        for _ in range(1200)
    ]
    return rows + rows[:50]


def _updates(rng: random.Random, keys: list[str]) -> list[dict]:
    target_keys = [*keys[:60], "orphan", "2025NEW1", "2025NEW2", *[keys[30]] * 30]
    rows = [
        make_collision(rng, rng.choice(target_keys))
        | {
            "update_id": update_id,
            "amended_at": NOON + timedelta(days=rng.randrange(4)),
        }
        | {"collision_severity": rng.choice([1, 2, 3, 3, None, -1, 0, 4])}
        for update_id in range(-1, 200)
    ]
    rows[-1] |= {
        "collision_index": "2025FAR",
        "collision_severity": 1,
        "latitude": 140.0,
    }
    return rows + rows[:40]


def _make_delivery_lines(rng: random.Random) -> list[dict]:
    schemas_by_kind = {"collision": schemas.COLLISIONS, "vehicle": schemas.VEHICLES}
    schemas_by_kind |= {"casualty": schemas.CASUALTIES, "photo": schemas.CASUALTIES}
    valid_values = ["", "NULL", '""', '"NULL"', '"3"', "+2", "003"]
    edge_cases = [
        '"a,""b"""',
        'a"b',
        '"open',
        '"a"b',
        " 1",
        "1 ",
        "1.0",
        "1e2",
        ".5",
        "5.",
        "1d",
    ]
    edge_cases += [
        "NaN",
        "0x1",
        "2147483648",
        "9223372036854775808",
        "-1",
        "7",
        "1,2",
        "É",
        "٣",
    ]
    lines_by_file = {(0, "collision"): ["header"], (1, "photo"): ["header", "x"]}
    for delivery_id in range(2, 14):
        for kind, schema in schemas_by_kind.items():
            lines = lines_by_file[delivery_id, kind] = [
                "﻿" + ",".join(schema.names),
                "",
                "\r",
                "\r\r",
            ]
            for i in range(rng.choice([0, 8, 8, 8, 30])):
                fields = [f"0{delivery_id}E{i % 28}", *["1"] * (len(schema) - 1)]
                fields[rng.randrange(len(fields))] = rng.choice(
                    valid_values + edge_cases * (delivery_id % 2)
                )
                lines.append(",".join(fields) + rng.choice(["", "", "\r"]))
            lines.append(",".join(schema.names))
    return [
        dict(
            delivery_id=delivery_id,
            record_kind=kind,
            line_no=n,
            delivered_at=NOON,
            line_text=line,
        )
        for (delivery_id, kind), lines in lines_by_file.items()
        for n, line in enumerate(lines, start=1)
    ]


def make_request_bodies(rng: random.Random) -> list[str | None]:
    required = '"speed_limit": 60, "number_of_vehicles": 3, "number_of_casualties": 1'
    values = [
        "7",
        "7.0",
        "7e0",
        "0.7E+1",
        '"7"',
        '"7.0"',
        '" 7"',
        '"7\\n"',
        '"+7"',
        '"07"',
        '""',
    ]
    values += [
        "7.5",
        "-1",
        "-0",
        "null",
        "true",
        "[7]",
        '{"a": 7}',
        '"west"',
        "1e400",
        '"1e400"',
    ]
    values += [
        "2147483647",
        "2147483648",
        "-2147483648",
        "9" * 30,
        '"NaN"',
        '"\\u0037"',
    ]
    values += ["NaN", "Infinity", "07", "+7", "7.", ".7", "'7'", "0x7", '"tab\there"']
    fields = [
        "hour",
        "road_type",
        "latitude",
        "police_force",
        "speed_limit",
        "Hour",
        "note",
    ]
    valid_body = "{" + required + "}"
    bodies = [
        f'{{{required}, "{name}": {value}}}' for name in fields for value in values
    ]
    bodies += [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        valid_body[:-1],
        json.dumps(valid_body),
    ]
    bodies += [
        valid_body + suffix
        for suffix in ("", " \n", "x", ",", "]", "}", valid_body, ',"a"', "/* c */")
    ]
    bodies += [
        f"\n\t{valid_body}",
        f"﻿{valid_body}",
        f"[{valid_body}]",
        valid_body[:-1] + ",}",
    ]
    bodies += [
        f'{{"hour": null, {required}, "hour": 3}}',
        f'{{"\\u0068our": 23, {required}}}',
    ]
    bodies += [
        f'{{"inner": {{"hour": 99, "hour": 1}}, {required}}}',
        valid_body.replace('"', "'"),
    ]
    for _ in range(60):
        payload = {
            name: rng.randint(1, 7)
            for name in schemas.REQUEST.names
            if rng.random() < 0.9
        }
        bodies.append(
            json.dumps(payload | {"speed_limit": rng.choice([20, 30, 60, 70])})
        )
    return bodies


def _make_requests(rng: random.Random) -> list[dict]:
    single_bodies = make_request_bodies(rng)
    valid_bodies = [
        body
        for body in single_bodies[-60:]
        if "vehicles" in body and "casualties" in body
    ]
    batch_bodies = [
        None,
        "",
        "[]",
        "[ ]",
        "{}",
        "[null]",
        "[1]",
        "[[]]",
        '[""]',
        valid_bodies[0],
    ]
    batch_bodies += [
        f"[{valid_bodies[0]}] x",
        f"[{valid_bodies[0]},]",
        f"[{', '.join(valid_bodies * 2)}]",
    ]
    batch_bodies += [
        f"[{valid_bodies[1]}, {body}, {valid_bodies[1]}]"
        for body in single_bodies
        if body is not None
    ]
    requests = [
        *(("single", body) for body in single_bodies),
        *(("batch", body) for body in batch_bodies),
    ]
    rows = [
        dict(
            request_id=n,
            received_at=NOON + timedelta(hours=n % 70),
            route=route,
            body=body,
        )
        for n, (route, body) in enumerate([*requests, ("other", valid_bodies[0])])
    ]
    return rows + rows[::7]


def _make_prediction_log(rng: random.Random) -> list[dict]:
    models = ["steady"] * 8 + ["stuck"] * 5 + ["Steady", "blind"]
    rows = []
    for i in range(1300):
        model = "rare" if i in (5, 50) else rng.choice(models)
        is_stuck = model == "stuck" and not 500 < i < 600
        probabilities = {
            key: rng.choice([0.1, 0.2, 0.7, rng.random()])
            for key in ("fatal", "serious")
        }
        probabilities["slight"] = rng.choice(
            [0.3, 0.3, 0.6, rng.random(), None, math.nan]
        )
        features = _random_row(rng, schemas.REQUEST) | dict(
            zip(("latitude", "longitude"), _random_point(rng))
        )
        features |= {
            "note": rng.choice(TEXTS),
            "tags": rng.choice([None, [], ["a", None]]),
        }
        rows.append(
            {
                "entry_id": 3 * i - 1,
                "logged_at": NOON
                + timedelta(minutes=10 * i - rng.randrange(3000), microseconds=7),
                "model_name": model,
                "prediction": (
                    2 * (i < 550) if is_stuck else rng.choice([0, 7, *[1, 2] * 4])
                ),
                "actual": (
                    None if model == "blind" else rng.choice([0, 1, 2, 2, None, -1])
                ),
                "probabilities": None if i % 40 == 0 else probabilities,
                "features": None if i % 50 == 0 else features,
            }
        )
    return rows + rows[::9] + [rows[-1]] * 400


def _make_model_runs(rng: random.Random) -> list[dict]:
    scores = [0.5, 0.5, 0.71235, 0.71245, 0.03125, None, math.nan]
    params = [{"name": "depth", "text": None}, {"name": None, "text": "x"}, None]
    params += [{"name": "depth", "text": " 🚧" * 200}, {"name": "", "text": ""}]
    return [
        {
            "run_id": rng.choice("aAbB") + str(i),
            "experiment": (
                "failed" if i < 3 else rng.choice(["one", "One", "two ", "three"])
            ),
            "run_name": rng.choice(["forest", "Forest", "boosted", "", None]),
            "started_at": NOON + timedelta(days=rng.randrange(3)),
            "params": rng.choice([None, [], params, params[::-1]]),
            "metrics": (
                None
                if i < 8
                else {name: rng.choice(scores) for name in schemas.RUN_METRICS.names}
            ),
        }
        for i in range(90)
    ]


def _make_scenarios(rng: random.Random) -> list[dict]:
    rows = [
        {
            name: rng.choice([-1, 0, 1, 2, 5, 7, 23, 60])
            for name in schemas.SITUATION.names
        }
        | {
            name: rng.choice([None, -1, 15, 16, 65])
            for name in schemas.SCENARIOS.names[-8:-3]
        }
        | {
            name: rng.choice([None, True, False])
            for name in schemas.SCENARIOS.names[-3:]
        }
        | {
            "scenario_id": scenario_id,
            "baseline_id": rng.choice([None, 0, 0, 1, scenario_id, 999]),
        }
        for scenario_id in range(40)
    ]
    return [
        *rows,
        rows[0] | {"scenario_id": 40, "baseline_id": 0, "title": "unchanged"},
    ]


def tables() -> dict[str, list[dict]]:
    """Return all input tables by name. The raw records contain edge cases but pass validation."""
    rng = random.Random(7)
    keys = [f"2024{rng.choice('0aEÉ')}{i:04d}" for i in range(700)]
    ages = [None, -1, -2, 0, 15, 16, 40, 64, 65, 101, 999]
    labels = {
        "collision_severity": {1: "Fatal", 2: "Serious"},
        "urban_or_rural_area": {1: "Urban", 2: "Rural", 3: "urban", -1: "Missing"},
        "first_road_class": {
            1: "M road",
            2: "A road",
            3: "A road",
            4: "B road",
            5: "É road",
        },
        "weather_conditions": {1: "Clear", 2: "Rain", 99: "Unknown", 3: "It's \\ snow"},
        "vehicle_type": {1: "Bicycle"},
    }
    return {
        "collisions": [make_collision(rng, key) for key in keys],
        "vehicles": _make_child_rows(
            rng,
            keys,
            schemas.VEHICLES,
            vehicle_reference=[1, 2, -1],
            vehicle_type=[1, 3, 9, 9, 20, 22, 23, 97, -1, None],
            age_of_driver=ages,
            age_of_vehicle=ages,
            engine_capacity_cc=[None, -1, -5, 1600, 10000, 10001],
        ),
        "casualties": _make_child_rows(
            rng,
            keys,
            schemas.CASUALTIES,
            vehicle_reference=[1],
            casualty_reference=[1, 2],
            age_of_casualty=ages,
            casualty_severity=[1, 2, 3, None],
        ),
        "code_labels": [
            {"field_name": field, "code": code, "label": label}
            for field, entries in labels.items()
            for code, label in entries.items()
        ],
        "collision_updates": _updates(rng, keys),
        "delivery_lines": _make_delivery_lines(rng),
        "scoring_requests": _make_requests(rng),
        "scenarios": _make_scenarios(rng),
        "prediction_log": _make_prediction_log(rng),
        "model_runs": _make_model_runs(rng),
    }
