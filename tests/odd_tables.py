"""Small synthetic tables covering the data quality issues found in real feeds.

The training timestamps span a leap day, a month boundary and the start of daylight saving time.
"""

import math
import random
from datetime import datetime, timedelta

TRAIN_START = datetime(2016, 2, 27)
TEST_START = datetime(2016, 12, 31)
TRAIN_HOURS = [*range(120), *range(350, 390)]
TEST_HOURS = range(70)

CAMPUS_BUILDING_ID = 7
UNKNOWN_BUILDING_ID = 555
# Site 40 has no weather, site 5 only has weather with a null timestamp, site 6 has no buildings.
BUILDINGS = [
    (CAMPUS_BUILDING_ID, 13, "Teaching", 900_000, 1970, 20),
    (1099, 13, "Teaching", 332_884, None, None),
    (1197, 13, "teaching ", 50_000, 2021, 0),
    (778, 0, "Café", 0, 1900, 1),
    (1021, 0, "Café", 332_885, 1999, 4),
    (1, 0, "", 1200, 1999, 5),
    (2, 2, None, None, 1950, 19),
    (3, 2, "\U0001f3ed plant", 80_000, 2005, 10),
    (4, 40, "～ hall", 400_000, 1980, 2),
    (5, 5, "x" * 2000, -1, 1980, None),
    (-8, 2, "Offices", 7000, 2010, 3),
    (2**40, 13, "Offices", 7000, 1930, 9),
    (9, 2, "Unmetered", 10, 1960, 1),
]
METERS = [
    *[(CAMPUS_BUILDING_ID, 0)] * 4,
    *[(CAMPUS_BUILDING_ID, 2)] * 3,
    *[
        (1099, 2),
        (1099, 0),
        (1197, 2),
        (778, 1),
        (778, None),
        (1021, 3),
        (1021, 2),
        (1, 0),
    ],
    *[
        (1, 1),
        (2, 0),
        (2, 3),
        (3, 0),
        (3, 3),
        (3, 9),
        (4, 0),
        (4, 2),
        (5, 1),
        (-8, 0),
        (-8, -1),
    ],
    *[(2**40, 0), (2**40, 2), (UNKNOWN_BUILDING_ID, 0), (UNKNOWN_BUILDING_ID, 2)],
]

# Synthetic CSV files that are intentionally malformed.
RAW_CSV_FILES = {
    ("north", "train.csv"): [
        "building_id,meter,timestamp,meter_reading",
        "1,0,2016-03-13 02:00:00,1.5",
        "1,0,2016-03-13 02:00:00,1.5",
        '"2", 3 ,"2016-03-13 03:00:00", +1e3 ,surplus,more',
        "1099,2,2016-03-13 03:00:00,9",
        "+2,9,2016-02-30 01:00:00,NaN",
        "2,1.0, 2016-03-13 01:00:00,1e999",
        "2,99999999999,2016-03-13 24:00:00,1d",
        "-3,1,2016-03-13T01:00:00,.5",
        "4,1,2016-3-13 01:00:00,0x1p3",
        "4,2,2016-03-13 01:30:60,5.",
        "4",
        "",
        "  ",
        "1.0,0,2016-03-13 01:00:00,1",
        "9223372036854775808,0,2016-03-13 01:00:00,1",
        "building_id,meter,timestamp,meter_reading",
        "transfer stopped",
    ],
    ("south + east 5%", "train.csv"): [
        'tag,"meter_reading",Meter,timestamp,building_id',
        '"a,b",-inf,1,2016-03-12 05:00:00,2',
        '"say ""hi""",7,1,2016-03-12 05:10:00,"1"',
        'x,"",1,,1',
        "x,7,1",
    ],
    ("north", "test.csv"): [
        "timestamp,meter,building_id,row_id",
        "2017-01-01 05:00:00,0,1,0",
        "2017-01-02 20:00:00,2,1099,0",
        "junk,1,77,",
    ],
    ("west", "test.csv"): ["row_id,meter", "1,1"],
    ("north", "building_metadata.csv"): [
        "site_id,building_id,primary_use,square_feet,year_built,floor_count",
        '0,1,"Hall ""B"", events",1200,1999,""',
        "0,1, Offices ,2147483648,,3",
        '1,2,"back\\slash", 80 ,n/a,-1',
        '1,1099,"",5',
        ",3,No site,1,1,1",
    ],
    ("south + east 5%", "building_metadata.csv"): [
        "building_id,site_id,primary_use",
        "2,0,é",
    ],
    ("north", "weather_train.csv"): [
        "site_id,timestamp,air_temperature,wind_speed,precip_depth_1_hr",
        "0,2016-03-12 00:00:00,3,-1,",
        "0,2016-03-12 19:00:00,12.5,4,0.5",
        "0,2016-03-12 20:00:00,2,inf,25",
        "1,2016-03-13 02:00:00, 8 ,9,-1",
        "unknown,2016-03-13 02:00:00,8,9,0",
    ],
    ("north", "weather_test.csv"): [
        "wind_direction,timestamp,site_id,dew_temperature,cloud_coverage,sea_level_pressure",
        "90,2017-01-01 03:00:00,0,-2,4,1013.2",
        "360,2017-01-02 03:00:00,1",
    ],
    ("west", "weather_test.csv"): ["site_id,timestamp"],
    ("north", "Train.csv"): ["building_id", "1"],
}


def generate_edge_case_rows(seed=7):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    return {
        "readings_train": readings,
        "readings_test": _generate_test_rows(rng),
        "buildings": BUILDINGS,
        "weather_train": _generate_weather(rng, TRAIN_START, TRAIN_HOURS[:-10]),
        "weather_test": _generate_weather(rng, TEST_START, TEST_HOURS),
        "reading_updates": _generate_updates(rng, readings),
        "problem_rules": _generate_rules(rng),
        "site_holidays": _generate_holidays(),
        "csv_lines": [
            (folder, file_name, line_number, line)
            for (folder, file_name), lines in RAW_CSV_FILES.items()
            for line_number, line in enumerate(lines, start=1)
        ],
    }


def _jittered_timestamp(rng, start, hour):
    jitter = rng.choices([0, 1e-6, 0.5, 1800, None], [95, 1, 1, 1, 2])[0]
    return None if jitter is None else start + timedelta(hours=hour, seconds=jitter)


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 15)
    rng.shuffle(rows)
    return rows


def _generate_readings(rng):
    rows = []
    for building, meter in METERS:
        base_load = 5000 if (building, meter) == (1099, 2) else rng.uniform(5, 400)
        for hour in TRAIN_HOURS:
            normal_value = round(
                base_load * (1.5 + math.sin(hour / 3.8 + building) + rng.random()), 2
            )
            anomalies = [0.0, -0.0, -1.0, -0.5, -30.0, 500.0, normal_value * 40, None]
            value = normal_value if rng.random() < 0.92 else rng.choice(anomalies)
            if rng.random() < 0.93:
                rows.append(
                    (
                        building,
                        meter,
                        _jittered_timestamp(rng, TRAIN_START, hour),
                        value,
                    )
                )
    # Add a stuck meter with runs of 23, 24 and 40 hours, and a site that reads zero for a day.
    stuck_values = [1.1] * 23 + [0.1] * 24 + [0.0] * 40
    rows += [
        (3, 1, TRAIN_START + timedelta(hours=5 + n), value)
        for n, value in enumerate(stuck_values)
    ]
    rows += [(1, 3, TRAIN_START + timedelta(days=8, hours=n), 0.0) for n in range(50)]
    return _add_duplicates(rng, rows)


def _generate_test_rows(rng):
    keys = [(*meter, hour) for meter in [*METERS, (9, 0)] for hour in TEST_HOURS[::3]]
    return [
        (n, b, meter, _jittered_timestamp(rng, TEST_START, hour))
        for n, (b, meter, hour) in enumerate(keys)
    ]


def _generate_weather(rng, start, hours):
    rows = [(5, None, 99.0)]
    for site, peak_hour in ((13, 19), (0, 0), (2, 9), (6, 14)):
        for hour in [*hours[site % 13 * 4 :], *rng.choices(hours, k=6)]:
            air_temp = (
                16 + 8 * math.cos((hour - peak_hour) * math.tau / 24) + rng.gauss(0, 1)
            )
            measurements = [
                round(air_temp, 1),
                None if hour < 3 or site == 2 else float(rng.randrange(10)),
                round(air_temp - rng.choices([rng.uniform(0, 6), 40], [50, 1])[0], 1),
                (
                    None
                    if hour < 5
                    else rng.choice([-2.0, -1.0, 0.0, 0.0, 0.5, 1.0, 20.0, 100.0])
                ),
                1013.1 if site == 6 else round(rng.gauss(1013, 4), 1),
                float(rng.randrange(0, 361, 10)),
                rng.choice([-1.0, 0.0, 2.1, 3.6, 9.0]),
            ]
            if hour == 0 or rng.random() < 0.85:
                values = [
                    value if rng.random() < 0.9 else None for value in measurements
                ]
                rows.append((site, _jittered_timestamp(rng, start, hour), *values))
    return _add_duplicates(rng, rows)


def _generate_updates(rng, readings):
    new_keys = [
        (b, m, TRAIN_START + timedelta(days=40 + n)) for n, (b, m) in enumerate(METERS)
    ]
    keys = [row[:3] for row in rng.sample(readings, 90)] + new_keys
    rows = []
    for update_id in rng.sample(range(1000), 260):
        received_at = datetime(2016, rng.choice([3, 4, 6]), rng.choice([1, 15]))
        value = rng.choice([None, 0.0, -3.0, 1e6, round(rng.uniform(0, 900), 2)])
        rows.append((update_id, received_at, *rng.choice(keys), value))
    return _add_duplicates(rng, rows)


def _generate_rules(rng):
    rows = [(900, None, 2, None, None, None), (901, 40, None, 2, None, None), (902,)]
    for rule_id in rng.sample(range(500), 120):
        start = TRAIN_START + timedelta(
            hours=rng.choice(TRAIN_HOURS), minutes=rng.choice([0, 0, 20])
        )
        end = start + timedelta(hours=rng.choice([-5, 0, 0.5, 1, 3, 7, 24, 60]))
        site = rng.choice([None, None, None, 13, 0])
        building = rng.choice(
            [
                None,
                CAMPUS_BUILDING_ID,
                CAMPUS_BUILDING_ID,
                778,
                1,
                3,
                UNKNOWN_BUILDING_ID,
            ]
        )
        bounds = [bound if rng.random() < 0.96 else None for bound in (start, end)]
        rows.append(
            (rule_id, site, building, rng.choice([None, None, 0, 2, 9]), *bounds)
        )
    return rows


def _generate_holidays():
    leap_day = (TRAIN_START + timedelta(days=2)).date()
    return [
        (13, leap_day, "Fair"),
        (13, leap_day, "fair"),
        (0, leap_day, None),
        (2, None, "Any"),
    ]
