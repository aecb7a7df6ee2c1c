"""Builders for small test tables. All rows, including the corrupt ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from cellcast.functions.geohash import ALPHABET, GRID_BITS, GRID_PRECISION
from cellcast.schema import CSV_HEADERS
from cellcast.sources.tables import SCHEMAS, table_path
from cellcast.storage import literal_table

DAY_ZERO = datetime(2025, 3, 2)

DEFAULT_ROW = {
    "geohash": "tdr000",
    "day_no": 1,
    "clock": "8:00",
    "demand": 0.5,
    "road_type": "Local",
    "lanes": 2,
    "large_vehicles": "Allowed",
    "landmarks": "No",
    "temperature": "20",
    "weather": "Clear",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def _column_types(name):
    return dict(field.split(" ") for field in SCHEMAS[name].split(", "))


def complete(rows):
    """Fill missing fields with default values and sequential IDs and timestamps."""
    return [
        {
            **dict.fromkeys(("row_id", "line_no", "delivery_id"), index),
            "received_at": DAY_ZERO + timedelta(minutes=index),
            **DEFAULT_ROW,
            **row,
        }
        for index, row in enumerate(rows)
    ]


def make_df(spark, rows, name="traffic_train"):
    """Build a DataFrame with an input table's schema, filling missing fields with defaults."""
    records = [
        tuple(row[column] for column in _column_types(name)) for row in complete(rows)
    ]
    return literal_table(spark, records, SCHEMAS[name])


def write_table(path, name, rows):
    """Write rows to one Parquet file with an input table's schema, filling in defaults."""
    schema = pa.schema(
        {col: _ARROW_TYPES[dtype] for col, dtype in _column_types(name).items()}
    )
    pq.write_table(pa.Table.from_pylist(complete(rows), schema), path)


def write_data_folder(data_dir, **tables):
    """Write all input tables to `data_dir`. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def write_lines(folder, files):
    """Write text files under `folder` from a mapping of relative paths to lines."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def write_csv(path, rows, headers=tuple(CSV_HEADERS), extra_lines=()):
    """Write rows as a raw observation CSV, filling in defaults. Values must not need quoting."""
    values = (
        [row[CSV_HEADERS.get(name, name)] for name in headers] for row in complete(rows)
    )
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in values
    ]
    write_lines(path.parent, {path.name: [",".join(headers), *lines, *extra_lines]})
    return str(path)


def cell_at(x, y):
    """Return the geohash of the grid cell at column x and row y."""
    x_bits, y_bits = (f"{index:0{GRID_BITS}b}" for index in (x, y))
    bits = "".join(x_bit + y_bit for x_bit, y_bit in zip(x_bits, y_bits, strict=True))
    return "".join(
        ALPHABET[int(bits[5 * i : 5 * i + 5], 2)] for i in range(GRID_PRECISION)
    )


def make_learnable_rows(count, seed=0, days=range(1, 15)):
    """Generate observations whose demand depends on cell, hour and weather, plus slight noise."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        cell_index = rng.randrange(10)
        hour = rng.randrange(6, 12)
        weather = rng.choice(["Clear", "Rain"])
        base_demand = 0.06 * cell_index + 0.04 * (hour - 6) + 0.1 * (weather == "Rain")
        rows.append(
            {
                "geohash": cell_at(100 + cell_index, 200),
                "day_no": rng.choice(days),
                "clock": f"{hour}:{15 * rng.randrange(4)}",
                "weather": weather,
                "demand": base_demand + rng.uniform(0, 0.05),
            }
        )
    return rows


_EDGE_CASE_VALUES = {
    "geohash": [
        *(
            None,
            "",
            "s",
            "tdr",
            "TDR000",
            " tdr000",
            "tdr000\n",
            "tdrail",
            "tdr0001",
            "é" * 7,
        ),
        *("tdr000zzzzzz", "tdr000zzzzzzb", "u4pruydqqvj" * 4, "u4pruydqqvj" * 4 + "a"),
        *(cell_at(0, 500), cell_at(32767, 501), cell_at(7, 0), cell_at(7, 32767)),
    ],
    "day_no": [None, -1, -8, 0, 400],
    "clock": [
        None,
        "",
        "24:00",
        "9:60",
        "7.30",
        " 7:30",
        "7:30\n",
        "7:5:60",
        "007:30",
        "٧:٣٠",
    ],
    "demand": [None, math.nan, 0.0, 1.0],
    "road_type": [
        None,
        "",
        "  ",
        "local",
        "\xa0Local\t",
        "Allée",
        'Ramp, "north"',
        "*",
        "a.`b`",
    ],
    "lanes": [None, 0, -1],
    "large_vehicles": [None, "", "1", "1.0", "Y", " TRUE\u3000", "NOT ALLOWED"],
    "landmarks": [None, "maybe", "0", "yes\r"],
    "temperature": [
        None,
        "",
        "70F",
        "1.5d",
        "21,5",
        "NaN",
        "1e999",
        " +7\t",
        ".5",
        "5.",
        "-2e1",
    ],
    "weather": [None, "nan", "Clear\r", "rain", "Ｆｏｇ", "🌧", "Fog\u2028"],
}


def _make_dirty_observation(rng, days, places=12):
    is_hot_key = rng.random() < 0.4
    cell = (
        "tdr000"
        if is_hot_key
        else cell_at(124 + rng.randrange(places), 4095 + rng.randrange(2))
    )
    row = {
        "geohash": cell,
        "day_no": rng.choice(days),
        "clock": f"{rng.choice([0, 0, 5, 6, 12, 17, 18, 23, 23])}:{rng.randrange(60):02}",
        "demand": rng.uniform(0.75, 0.85) if is_hot_key else rng.random(),
        "road_type": f"Road {rng.randrange(6)}",
        "lanes": rng.randrange(1, 5),
        "large_vehicles": rng.choice(["Allowed", "Not Allowed"]),
        "landmarks": rng.choice(["Yes", "No"]),
        "temperature": f"{rng.uniform(-12, 35):.1f}",
        "weather": rng.choice(["Clear", "Rain", "Fog"]),
    }
    return {
        name: rng.choice(_EDGE_CASE_VALUES[name]) if rng.random() < 0.15 else value
        for name, value in row.items()
    }


def _make_member_predictions(rng, row_id, fold):
    def sample():
        return (
            rng.choice([None, math.nan])
            if rng.random() < 0.05
            else rng.uniform(-0.5, 1.5)
        )

    return {
        "row_id": row_id,
        "fold": fold,
        "pred_a": sample(),
        "pred_b": sample(),
        "pred_c": sample(),
    }


DIRTY_FILES = {
    "train/a.csv": [
        "\ufeffIndex,geohash,day,timestamp,demand,RoadType,lanes,Temperature,Weather\r",
        "1,tdr000,3,7:30,0.25, Local ,2,21.5,Clear\r",
        '2,12e345,today,07:30,NaN,"Ramp, ""north""",2.5,"21,5",NA',
        '"3","","-1","None","1e-3","a ""b"""',
        '4,tdr000,3,7:30,0.5,5" kerb,99999999999,na,"x"y',
        '5,tdr000,3,7:30,0.5,"Ring Ro',
        '6,tdr000,3,7:30,0.5,"cut ""',
        "7,tdr000,3,7:30,0.5,Local,2,20,Clear,",
        "",
        "\r",
        " ",
        "Index,geohash,day",
        "9223372036854775808,tdr000",
        "1,tdr000,3,7:30,0.25, Local ,2,21.5,Clear",
    ],
    "train/b c+d.csv": ["remark,demand,Index", "fine,0.5,2", "fine,inf,-8", ",,"],
    "train/empty.csv": [",".join(CSV_HEADERS)],
    "test/a.csv": ['"Weather","Index","demand"', "Fog,1,0.5", "Fog"],
}


def make_dirty_tables(seed=1):
    """Generate all input tables with many edge cases: bad text, a hot key, duplicates and ties."""
    rng = random.Random(seed)
    train = [
        {**_make_dirty_observation(rng, range(1, 11)), "row_id": i - 50}
        for i in range(900)
    ]
    test = [
        {**_make_dirty_observation(rng, range(10, 14), places=16), "line_no": line_no}
        for line_no in rng.sample(range(1000), 150)
    ]
    feed = [
        {
            **_make_dirty_observation(rng, range(1, 4), places=20),
            "delivery_id": delivery_id,
            "row_id": rng.randrange(780, 950),
            "received_at": DAY_ZERO
            + timedelta(days=rng.randrange(1, 5), hours=rng.randrange(4)),
            **({"weather": "Hail"} if delivery_id % 40 == 0 else {}),
        }
        for delivery_id in rng.sample(range(1000), 400)
    ]
    holdout = [
        _make_member_predictions(rng, i, rng.randrange(1, 6)) for i in range(300, 900)
    ]
    member_test = [
        _make_member_predictions(rng, i, fold)
        for i in range(5, 160)
        for fold in range(1, 1 + i % 6)
    ]
    ordered_ids = [
        row["row_id"] for row in sorted(complete(test), key=lambda row: row["line_no"])
    ]
    submissions = {
        1: [(i, rng.uniform(-1, 2)) for i in ordered_ids],
        2: [
            (i, rng.choice([None, math.nan, 0.5]))
            for i in [*sorted(ordered_ids), None, None, 999]
        ],
        3: [(i, 0.5) for i in [*ordered_ids, ordered_ids[0]]],
        4: [(i, 0.5) for i in ordered_ids[:-3]],
        9: [(None, None)],
    }
    return {
        "traffic_train": train,
        "traffic_test": test,
        "traffic_feed": feed + rng.choices(feed, k=60),
        "traffic_csv": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in DIRTY_FILES.items()
            for line_no, text in enumerate(lines, start=1)
        ],
        "member_holdout": holdout + rng.choices(holdout, k=60),
        "member_test": member_test + rng.choices(member_test, k=60),
        "submission_files": [
            {
                "submission_id": i,
                "file_name": f"{i}.csv",
                "header_names": ["Index", header],
            }
            for i, header in enumerate(
                ["demand", "demand", " demand", "demand", "Demand"], start=1
            )
        ],
        "submission_rows": [
            {
                "submission_id": i,
                "line_no": 3 * line,
                "row_id": row_id,
                "demand": demand,
            }
            for i, lines in submissions.items()
            for line, (row_id, demand) in enumerate(lines)
        ],
    }
