"""Small test tables in which nearly every row covers an edge case.

All data is synthetic, and much of the text is deliberately malformed. Temperatures
are multiples of 0.25, so ties are exact in floating point.
"""

import random
from datetime import date, timedelta
from itertools import count, product
from pathlib import Path

import pyarrow.parquet as pq

from tests import builders as make
from tests.support import arrow_table, utc

ACTIVE_ZONES = ["ZHUB0", "ALL", "é z/=%", "zhub0", "𝒵", "Ｚ"]

ZONES = [
    make.zone(1, "ZHUB0", 5, "KOLD"),
    make.zone(2, " ZHUB0\t", "1.0", " KA ", "4e1", "-75."),
    make.zone(3, "ALL", "+2", "KB", 40.1),
    make.zone(4, "é z/=%", 3, "KB", 40.1),
    make.zone(5, "zhub0", 3, "KC", 39.9),
    make.zone(6, "𝒵", 4, "KD", 40, -75.2),
    make.zone(7, "Ｚ", 6, "KE", 40, -74.8),
    make.zone(8, "OFF_GLOBE", 7, "KF", 95),
    make.zone(9, "ALL", "2.5"),
    make.zone(10, " ", 8),
    make.zone(11, "NO_STATION", 9, "\r\n"),
    make.zone(12, "NOWHERE", 1, "KG", "NaN", "1d"),
    {"line_no": 13},
]

HOURS = [f"2024-11-03T{hour:02d}:00:00-05:00" for hour in range(4)]
VALID_XML = make.dwml(make.layout("k", *HOURS), make.series(60, 61, 62, 63))
WIND = {"tag": "wind-speed", "kind": "sustained"}
CLOUD = {"tag": "cloud-amount", "kind": "total"}

XML_BODIES = [
    VALID_XML,
    make.dwml(
        make.layout(
            "k", HOURS[0], "soon", "", "2024-02-30T00:00:00Z", f"\n{HOURS[2]} "
        ),
        make.series(1, 2, 3),
    ),
    make.dwml(
        make.layout("k", HOURS[0], "2024-11-03T05:00:00Z"),
        make.series(5, None) + make.series(7, **CLOUD),
    ),
    make.dwml(
        make.layout("k", *HOURS),
        make.series("NaN", " 7 ", "4,5", "1e999", 9) + make.series(**CLOUD),
    ),
    make.dwml(
        make.layout("k", HOURS[0])
        + make.layout(" k ", *HOURS[1:])
        + make.layout("K", HOURS[0]),
        make.series(1, 2),
    ),
    make.dwml(make.layout("k", *HOURS) + make.layout("k"), make.series(1, 2)),
    make.dwml(
        make.layout("k", HOURS[1])
        + make.layout("z", "2024-11-03T05:00:00Z", "2024-11-03T06:00:00Z"),
        make.series(80, 90, key="z", **CLOUD) + make.series(50),
    ),
    make.dwml(
        make.layout(" ", *HOURS) + "<time-layout/>",
        make.series(1, key="") + make.series(2, key=None, **WIND),
    ),
    make.dwml(
        make.layout("k", *HOURS),
        make.series(1, key="x") + make.series(2) + make.series(3, key=" k", **WIND),
    ),
    make.dwml(
        make.layout("k", *HOURS),
        make.series(9, kind="dew point") + make.series(1),
        make.series(3, **WIND),
    ),
    make.dwml(make.layout("k", *HOURS), "", make.series(1)),
    *(
        make.dwml(make.layout("k", *HOURS), make.series(10, units=units, **WIND))
        for units in ("Knots", "m/s", "Kilometers per hour", "furlongs", "")
    ),
    make.dwml(make.layout("k", *HOURS)),
    VALID_XML.replace("<value>60", "<value><![CDATA[6]]><!-- six -->0")
    + "<!-- served in 3 ms -->",
    VALID_XML.replace("dwml", "other-root"),
    VALID_XML[:-9],
    VALID_XML + "Service unavailable",
    VALID_XML + "<dwml/>",
    VALID_XML + VALID_XML,
    VALID_XML + "</dwml>",
    VALID_XML.replace("<data>", "<head>rain & wind</head><data>"),
    "<!DOCTYPE html><html><body><p>No grid here.</p></body></html>",
    "<html><body>Try later.<br></body></html>",
    "<dwml/>",
    "  ",
    "",
    None,
]


def _documents() -> list[dict]:
    start_ts = utc("2024-11-02 23:30")
    rows = [
        make.document("ZHUB0", start_ts + timedelta(hours=index), xml)
        for index, xml in enumerate(XML_BODIES)
    ]
    rows += [
        make.document(name, start_ts, VALID_XML)
        for name in (*ACTIVE_ZONES, "Zhub0", "NOWHERE", "_hidden", "")
    ]
    rows += [
        make.document("ALL", "2024-11-02 01:00", VALID_XML, 503),
        make.document("ALL", "2024-11-02", None, None),
    ]
    return [*rows, *rows[:3], make.document("ALL", "2024-11-01 14:00", VALID_XML)]


def _value_or_none(rng: random.Random, value, probability: float = 0.85):
    return value if rng.random() < probability else None


def _generate_history(rng: random.Random) -> list[dict]:
    times = [
        *(
            "2024-10-18 23:59:59",
            "2024-10-19 00:00",
            "2024-10-20 06:00",
            "2024-10-25 13:59:59",
            "2024-10-25 14:00",
        ),
        *(
            "2024-10-26 14:00",
            "2024-10-26 14:00:30",
            "2024-10-26 23:00",
            "2024-10-27 00:30",
            "2024-10-27 02:00:01",
        ),
        *(
            "2024-10-28 23:59:59",
            "2024-10-29 00:00",
            "2024-11-01 00:00",
            "2024-11-01 14:00",
            "2024-11-02 13:00",
        ),
        *("2024-11-05 00:00", "2024-11-05 22:30", "2024-11-06 00:00:01"),
    ]
    hours = [
        utc(day) + timedelta(hours=hour)
        for day in TRUTH_DAYS[1:]
        for hour in range(0, 24, 2)
    ]
    rows = []
    for name in (*ACTIVE_ZONES[:-1], "retired", "once"):
        snapshot_times = (
            times if name == "ZHUB0" else rng.sample(times, 1 if name == "once" else 9)
        )
        for snapshot, hour in product(snapshot_times, hours):
            extra_fields = {
                "precip_prob_pct": _value_or_none(rng, rng.choice([0, 10]), 0.3),
                "wind_speed_mph": _value_or_none(
                    rng, rng.choice([0.25, 3.75, 11.5077945])
                ),
                "cloud_cover_pct": _value_or_none(rng, 50),
                "lat": _value_or_none(rng, 40.0, 0.5 if name != "once" else 0),
            }
            row = make.forecast(
                name,
                snapshot,
                hour,
                _value_or_none(rng, rng.choice([50, 50, 52, 55.25])),
                **extra_fields,
            )
            rows += [row] * rng.choice([0, 1, 1, 1, 3])
    return rows


TRUTH_DAYS = ["2024-03-10", "2024-10-26", "2024-10-27", "2024-10-31", "2024-11-03"]


def _generate_truth(rng: random.Random) -> list[dict]:
    rows = [
        make.observed("ALL", "2024-10-20", None, readings=0),
        make.observed("retired", "2024-06-01", 70),
    ]
    for name, day, hour in product((*ACTIVE_ZONES, "retired"), TRUTH_DAYS, range(24)):
        tmpf = rng.choices([50, 51, 65, 66.25, 30], [20, 20, 1, 1, 1])[0]
        if rng.random() < 0.95:
            valid_ts = utc(day) + timedelta(hours=hour)
            rows.append(
                make.observed(
                    name,
                    valid_ts,
                    _value_or_none(rng, tmpf, 0.75),
                    readings=rng.randint(0, 1),
                )
            )
    return rows


def _generate_raw_readings(rng: random.Random, day: str) -> list[tuple[str, str]]:
    minutes = [-30, -7, 0, 10, 30, 50, 70, 90, 700, 1410, 1433, 1445]
    times = [
        f"{utc(day) + timedelta(minutes=rng.choice(minutes)):%Y-%m-%d %H:%M}"
        for _ in range(14)
    ]
    times += [
        f" {day} 05:00\t",
        f"{day} 24:00",
        f"{day} 5:00",
        f"{day}T06:00",
        "2024-02-30 00:00",
        "M",
        "",
    ]
    return [
        (
            time,
            rng.choice(
                ["50", "49.5", " 51. ", "-.5e1", "M", "T", "NaN", "inf", "0x1p3", ""]
            ),
        )
        for time in times
    ]


def _generate_station_files(rng: random.Random) -> list[dict]:
    rows, ids = [], count()
    for icao, day in product(
        ("KA", "KB", "KC", "KNONE"), ("2024-10-26", "2024-10-28", "2024-11-03")
    ):
        for fetched in ("2024-12-01", "2024-12-02", "2024-12-02"):
            readings = _generate_raw_readings(rng, day)
            header, lines = rng.choice(
                [
                    (
                        "station,valid,tmpf",
                        [f"S,{time},{tmpf}" for time, tmpf in readings]
                        + [f",{day} 09:00", "", "x"],
                    ),
                    (
                        "tmpf,x,valid,station\r",
                        [f"{tmpf},,{time}, S,more\r" for time, tmpf in readings],
                    ),
                    (
                        "station,valid,tmpf",
                        [f"S,{time},{tmpf}" for time, tmpf in readings],
                    ),
                    ("station,valid,tmpf", []),
                    ("station, valid,tmpf", []),
                    (None, []),
                ]
            )
            status = rng.choice([200, 200, 200, 429, None])
            rows.append(
                make.station_file(
                    next(ids),
                    icao,
                    day,
                    *lines,
                    status=status,
                    header=header,
                    fetched=fetched,
                )
            )
    return [*rows, make.station_file(next(ids), "KA", "2024-10-27", status=500)]


def _generate_vendor_fields(rng: random.Random, capture_date: date) -> list[tuple]:
    lines = []
    hours = (1, 2, 3, 10, 14, 20, "24.0", 0, 25, -1, 7.5, "HE")
    for lead_days, hour, region in product(range(-1, 3), hours, (1, " 2", "3e0", 99)):
        day = capture_date + timedelta(days=lead_days)
        date_variants = [
            f"{day.month}/{day.day}/{day.year}",
            f" {day:%m/%d/%Y} ",
            day,
            "2/30/2024",
        ]
        raw_date = rng.choices(date_variants, [4, 2, 2, 1])[0]
        code = (
            rng.choice([1, 2]) if lead_days < 0 else rng.choice([4, 4, 4, "4.0", 1, ""])
        )
        temperature = rng.choice([10, 12.5, 8.75, " 10 ", 50, "NaN"])
        lines += [(raw_date, hour, temperature, region, code)] * rng.choice([1, 1, 3])
    return lines


def _generate_vendor_raw(rng: random.Random) -> list[dict]:
    days = [
        "2024-03-09",
        "2024-03-10",
        "2024-10-25",
        "2024-10-26",
        "2024-10-30",
        "2024-11-02",
    ]
    file_names = [f"{day}.csv" for day in days] + [
        "2024-10-27_pm.csv",
        "2024-10-27.CSV",
        "2024-10-27.csv ",
    ]
    rows = [
        make.vendor_line(file_name, *fields, feed=feed)
        for feed, file_name in product((1, 2), file_names)
        for fields in _generate_vendor_fields(rng, date.fromisoformat(file_name[:10]))
    ]
    return [
        *rows,
        make.vendor_line("2024-13-01.csv", "1/1/2024", 1, 1),
        {"feed_id": 3, "file_name": "2024-10-27.csv"},
    ]


def _generate_vendor_contents(rng: random.Random, day: str) -> list[bytes]:
    def generate_csv() -> bytes:
        return make.vendor_csv(*_generate_vendor_fields(rng, date.fromisoformat(day)))

    reordered_csv = f'"C_WEATHER_SOURCE",NOTE,,"Q_TEMP",H_TEMP,D_TEMP,C_REGION\n"4","a, ""b""",,"10",20,{day},1,more\n\n \n,'
    return [
        *(generate_csv() for _ in range(4)),
        "\N{ZERO WIDTH NO-BREAK SPACE}".encode() + generate_csv()[:-20],
        reordered_csv.encode(),
        generate_csv().replace(b"Q_TEMP", b"Q_TEMP_C"),
        make.VENDOR_HEADER.encode(),
        b"",
    ]


def _generate_sightings(rng: random.Random) -> list[dict]:
    rows = []
    ids = iter(rng.sample(range(1000), 1000))
    for feed, day in product(range(1, 6), ("2024-10-26", "2024-11-02", "2024-11-03")):
        contents = rng.sample(_generate_vendor_contents(rng, day), 2)
        for _ in range(5):
            seen_ts = rng.choice(
                [
                    "2024-11-04 23:00",
                    "2024-11-04 23:30",
                    "2024-11-05 01:00",
                    "2024-11-07 01:00",
                ]
            )
            modified_ts = f"{day} {rng.choice(['03:59:59', '04:00', '13:00'])}"
            rows.append(
                make.sighting(
                    next(ids), seen_ts, rng.choice(contents), modified_ts, feed
                )
            )
    return rows


def _generate_deliveries(rng: random.Random) -> list[dict]:
    mixed_attachments = [
        None,
        {"file_name": None},
        {"file_name": "a.csv.zip"},
        {"file_name": "b.csv"},
    ]
    edge_cases = [
        *(
            {"subject": subject}
            for subject in (None, " Hourly_Temp_Export", "hourly_temp_export")
        ),
        *({"sender": sender} for sender in (None, "opsXrobot")),
        *(
            {"attachments": attachments}
            for attachments in (None, [], mixed_attachments, mixed_attachments[:3])
        ),
        {"kind": "ReportItem", "sender": None},
    ]
    rows = []
    ids = iter(rng.sample(range(1000), 1000))
    for feed, day in product((1, 2, 3, 4), ("2024-10-26", "2024-10-27", "2024-11-02")):
        contents = _generate_vendor_contents(rng, day)
        for time_of_day in rng.sample(
            ["00:00", "11:59:59", "11:59:59", "12:00", "16:00"], 4
        ):
            overrides = rng.choice(edge_cases) if rng.random() < 0.4 else {}
            rows.append(
                make.delivery(
                    next(ids),
                    f"{day} {time_of_day}",
                    rng.choice(contents),
                    feed,
                    **overrides,
                )
            )
    return rows


def _generate_scores(rng: random.Random) -> list[dict]:
    days = [date(2024, 10, 6) + timedelta(days=offset) for offset in range(22)]
    rows = [
        make.score(day, "tied", source, 100, 2.0)
        for day, source in product(days[:6], ("public", "vendor"))
    ]
    for day, name, source, bucket in product(
        days, ACTIVE_ZONES, ("public", "vendor", "Public"), ("24-48h", "0-6h")
    ):
        mae = (
            40.0
            if (day.day, source) in ((20, "vendor"), (21, "vendor"))
            else rng.choice([1.0, 2.0, 2.25])
        )
        if rng.random() < (0.15 if name == "Ｚ" else 0.7):
            rows.append(
                make.score(day, name, source, rng.choice([1, 10, 29, 30]), mae, bucket)
            )
    return rows


def write_tables(folder: Path, seed: int = 0) -> str:
    """Write all tables to ``folder`` as Parquet, with rows in random order."""
    rng = random.Random(seed)
    station_days = product(("KA", "KB", "KNONE"), ("2024-11-06", "2024-11-09"))
    tables = {
        "zones": list(ZONES),
        "forecast_documents": _documents(),
        "forecast_hourly": _generate_history(rng),
        "station_files": _generate_station_files(rng),
        "observations": [
            make.reading(icao, *fields)
            for icao, day in station_days
            for fields in _generate_raw_readings(rng, day)
        ],
        "observed_hourly": _generate_truth(rng),
        "vendor_raw": _generate_vendor_raw(rng),
        "vendor_files": _generate_sightings(rng),
        "vendor_deliveries": _generate_deliveries(rng),
        "daily_scores": _generate_scores(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)
