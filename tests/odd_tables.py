"""Generate small input tables with many edge cases. All values, including the corrupted ones, are synthetic."""

import datetime
import random

import pyarrow.parquet as pq

from pithead.schemas import TABLE_SCHEMAS
from tests.builders import LOG_INSERT, make_arrow_table, make_weather_body

NAN = float("nan")
SITES = [1, 2, 3, 2**40]
MINES = {1: [1, 2, 3], 2: [4], 3: [5, 2**33], 2**40: [1, 99]}
SHIFTS = ["Day", "Night"] * 4 + [
    "day",
    " NIGHT ",
    "\tDay",
    "",
    "NULL",
    "N; it's (2) -- x",
    "Journée",
    "a\nb",
]
STATUSES = ["active"] * 5 + ["idle"] * 3 + ["maintenance"] * 3
STATUSES += [None, "", "Active", "active ", "arrêt", "\U0001f6a7", "\uff21"]
MACHINES = ["A"] * 6 + ["B", "B", "b", "B ", "", None]
FUEL_FIELDS = [None, 7, 2.5, -1.25, " 3e1 ", ".5", "4.", "1e999", "1,5", "1f", "inf"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "no clock",
    "2025-02-30 01:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "2025-03-01",
    "2025-3-1 10:00:00",
    "2025-03-01 10:00:00.1234567",
    "2025-03-01 10:00:00\n",
]
# The dates cover a year boundary, two month boundaries and the start of daylight saving time in North America.
DAYS = [
    datetime.date.fromisoformat(start_date) + datetime.timedelta(offset)
    for start_date in (
        "2024-12-28",
        "2025-02-26",
        "2025-03-07",
        "2025-03-23",
        "2025-03-30",
    )
    for offset in range(6)
]
RESET_CLOCK_DAYS = ["0001-01-02", "1582-10-10", "1969-12-31", "2000-01-01"]
NEW_DAYS = [datetime.date(2025, 5, day) for day in range(10, 16)]


def write_tables(folder, rows_by_table):
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)


def generate_edge_case_rows(seed):
    rng = random.Random(seed)
    mine_statuses = ["Active", " active ", "CLOSED", "ÉTÉ"]
    mine_keys = [(site, mine) for site in SITES[:3] for mine in MINES[site]] + [(2, 50)]
    readings = [_random_reading(rng) for _ in range(2500)]
    dumps = [
        (rng.choice(SITES), f"week {rng.randrange(3)}.sql", _random_dump(rng))
        for _ in range(40)
    ]
    sensor_files = [
        (rng.choice([*SITES, 8]), "fleet.csv", _random_sensor_file(rng))
        for _ in range(30)
    ]
    return {
        "sites": [
            (1, "-0.5", "117.3", "Asia/Jakarta"),
            (2, "0", "-0.0001", "Etc/GMT+7"),
            (3, "9", "9", "UTC"),
        ],
        "mines": [
            (
                mine,
                site,
                f"K{mine}",
                "Pit's; (é)",
                f"Basin {site % 2}",
                rng.choice(mine_statuses),
            )
            for site, mine in mine_keys
        ],
        "production_logs": [(log_id, *_random_log(rng)) for log_id in range(1, 450)],
        "log_changes": [
            (
                change_id,
                rng.randrange(40),
                rng.randrange(380, 480),
                *_random_change(rng),
            )
            for change_id in range(160)
        ],
        "equipment_sensors": readings + rng.sample(readings, 200),
        "weather_daily": [
            (
                site,
                day,
                _random_measure(rng, 20, 30),
                2.5 if site == 2 else _random_rainfall(rng),
            )
            for site in (1, 2, 3, 9)
            for day in DAYS
            if rng.random() < 0.85
        ],
        "weather_responses": [
            (response_id, *_random_response(rng)) for response_id in range(70)
        ],
        "dump_files": [
            (file_id, *file)
            for file_id, file in enumerate(
                dumps + dumps[:5] + [(7, "none.sql", None)] * 2
            )
        ],
        "sensor_files": [
            (file_id, *file)
            for file_id, file in enumerate(sensor_files + sensor_files[:3])
        ],
    }


def _random_measure(rng, min_value, max_value):
    return rng.choice([None, NAN] + [round(rng.uniform(min_value, max_value), 2)] * 12)


def _random_rainfall(rng):
    return rng.choice([0.0, -1.0, _random_measure(rng, 0, 30)])


def _random_log(rng, days=DAYS):
    site = rng.choice(SITES)
    tons = rng.choice(
        [None, "0", "-12.5", "99999.99"] + [f"{rng.uniform(200, 260):.2f}"] * 12
    )
    grade = rng.choice([None, "2.9", "3.0", "4.1", "4.4", "6.0", "6.1", "-1.0"])
    return (
        site,
        rng.choice(days),
        rng.choice(MINES[site]),
        rng.choice(SHIFTS),
        tons,
        grade,
    )


def _random_change(rng):
    values = list(_random_log(rng, DAYS + NEW_DAYS))
    if rng.random() < 0.05:
        values[rng.randint(1, 3)] = None
    return values


def _random_timestamp(rng, days):
    if rng.random() < 0.06:
        return rng.choice(INVALID_TIMESTAMPS)
    hour_minute = f"{rng.choice([0, 1, 2, 2, 2, 10, 14, 16, 23]):02}:{rng.choice([0, 0, 15, 30, 59]):02}"
    seconds = rng.choice(["00", "00", "00.000001", "30.5", "59.999999"])
    tz_suffix = rng.choice(["", "", "Z", "+07:00", "-23:30", "  "])
    return f"{rng.choice(['', '', ' '])}{rng.choice(days)}{rng.choice(' T')}{hour_minute}:{seconds}{tz_suffix}"


def _random_reading(rng):
    days = DAYS[2:20] + DAYS[24:] + RESET_CLOCK_DAYS
    equipment_id = rng.choice(MACHINES)
    fuel = (
        None
        if equipment_id == "b"
        else rng.choice([-3.0, 0.0, 400.0] + [_random_measure(rng, 20, 30)] * 9)
    )
    received_at = datetime.datetime.combine(rng.choice(DAYS), datetime.time(2, 30))
    return (
        rng.choice([1, 1, 2, 3, 8]),
        _random_timestamp(rng, days),
        equipment_id,
        rng.choice(STATUSES),
        fuel,
        received_at,
    )


def _random_response(rng):
    days = [str(rng.choice(NEW_DAYS + DAYS[-2:])) for _ in range(8)] + [
        None,
        "2025-02-30",
        "2025-5-13",
    ]
    values = [[rng.choice([None, 0, 3, 12.5, 1e-3]) for _ in days] for _ in range(2)]
    valid_body = make_weather_body(rng.sample(days, len(days)), *values)
    invalid_bodies = [
        None,
        "",
        "{}",
        "[]",
        '{"daily": null}',
        '{"daily": 3}',
        valid_body[:-1],
        valid_body + " x",
        make_weather_body(days, values[0], values[1][1:]),
        make_weather_body(days, None, values[1]),
        make_weather_body([20250512], [1], [1]),
        make_weather_body(["2025-05-12"], [1], ["1"]),
    ]
    body = rng.choice(invalid_bodies) if rng.random() < 0.35 else valid_body
    status = rng.choice([200] * 12 + [399, 400, 503, None])
    return (
        rng.choice(SITES),
        "2025-05-12",
        rng.choice([NEW_DAYS[0], NEW_DAYS[-1], NEW_DAYS[-1]]),
        status,
        body,
    )


def _sql_tuple(*values):
    return f"({', '.join('NULL' if value is None else str(value) for value in values)})"


def _sql_string_literal(text):
    return "'" + str(text).replace("'", "''") + "'"


def _random_dump(rng):
    def make_log_tuple():
        _, day, mine, shift, tons, grade = _random_log(rng, NEW_DAYS + DAYS[-2:])
        return _sql_tuple(
            _sql_string_literal(day),
            mine % 3 + 1,
            _sql_string_literal(shift),
            tons,
            grade,
        )

    def make_mine_insert(status):
        values = _sql_tuple(
            rng.choice([1, 4, 70, 71]),
            "'K'",
            _sql_string_literal(rng.choice(SHIFTS)),
            "''",
            status,
        )
        return f"INSERT INTO mines(a, b, c, d, e)VALUES{values};"

    statements = [
        LOG_INSERT
        + " ,\n".join(make_log_tuple() for _ in range(rng.randint(1, 3)))
        + ";"
        for _ in range(3)
    ]
    statements += [
        f"-- don't load: {LOG_INSERT}{make_log_tuple()};\n",
        f"{LOG_INSERT} -- it's here;\n{make_log_tuple()};",
        f"INSERT INTO notes (note) VALUES ({_sql_string_literal(';' + chr(10) + LOG_INSERT + make_log_tuple() + ';')});",
        f"INSERT INTO production_logs_old (a) VALUES {make_log_tuple()};",
        make_mine_insert("'Active'"),
    ]
    if rng.random() < 0.3:
        invalid_tuples = [
            "('2025-02-30', 1, 'Day', 1, 1)",
            "('2025-05-12', 1, 'Day', 2*3, 1)",
            "('2025-05-12', 1, 'Day', 1)",
        ]
        statements.append(
            rng.choice(
                [f"{LOG_INSERT}{values};" for values in invalid_tuples]
                + [make_mine_insert("NULL")]
            )
        )
    text = rng.choice(["\n", "\r\n", " "]).join(
        rng.sample(statements, rng.randint(0, len(statements)))
    )
    return text[: rng.randint(0, len(text))] if rng.random() < 0.2 else text


def _random_sensor_file(rng):
    def format_csv_field(value):
        text = rng.choice(["", "NA", "null", "None"]) if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or '"' in text or rng.random() < 0.1
            else text
        )

    column_generators = {
        "timestamp": lambda: (
            _random_timestamp(rng, NEW_DAYS[:-1] * 3 + RESET_CLOCK_DAYS) or ""
        ).replace("\n", ""),
        "equipment_id": lambda: rng.choice(MACHINES),
        "status": lambda: rng.choice([*STATUSES, 'said "stop", twice']),
        "fuel_consumption": lambda: rng.choice(FUEL_FIELDS),
        "coolant": lambda: rng.choice([None, 80, "+81 "]),
        "Status": lambda: None,
        "NA": lambda: rng.choice([1, 1.5]),
    }
    header = list(column_generators)[: 4 if rng.random() < 0.85 else 2] + rng.sample(
        list(column_generators), rng.randrange(3)
    )
    rng.shuffle(header)
    records = [
        [column_generators[name]() for name in header] + ["spare"]
        for _ in range(rng.choice([0, 3, 25, 25]))
    ]
    field_counts = [0, 1, len(header) + 1] + [len(header)] * 12
    lines = [
        ",".join(map(format_csv_field, row))
        for row in [header, *(record[: rng.choice(field_counts)] for record in records)]
    ]
    text = (
        rng.choice(["", "\ufeff", "\n"])
        + rng.choice(["\n", "\r\n"]).join(lines)
        + rng.choice(["", "\n"])
    )
    return rng.choice([text] * 12 + [None, "", "\ufeff\r\n"])
