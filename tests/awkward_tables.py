"""Small test tables covering edge cases. All IDs, lines and corrupted payloads are synthetic.

One sensor accounts for over a third of the rows, event times cross zero, and values hit every threshold.
"""

import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

IDS = ["sensor_1"] * 8 + [
    "sensor_1 ",
    "Sensor_1",
    "sensor_10",
    "",
    "__",
    "_a__b_",
    "探头_🌡",
    'r "b"\\',
    "#7",
    "null",
]
TEMPERATURES = [
    -127.0,
    -10.0,
    -0.5,
    -0.0,
    0.0,
    20.0,
    25.0,
    30.0,
    30.0,
    30.5,
    35.0,
    35.5,
    40.0,
    85.0,
]
DELAYS_S = [0] * 12 + [1, 1, 2, 5, 10, 59, 60, 61, 65, 74, 75, 80, 400]
BAD_LINES = [
    *[
        "",
        "   ",
        ",,,",
        "id,timestamp,temperature",
        "a,1",
        "a,1,",
        "a,1,,x",
        "a,,2",
        "a;1;2",
        "a,1.5,2",
        "a,12.0,2",
    ],
    *[
        "a,1,NaN",
        "a,1,Infinity",
        "a,1,1e999",
        "a,1,21.5C",
        "a,1,2d",
        "a,1,0x1p3",
        "a,\t1,2",
        "a,٣,2",
        "a,1_0,2",
    ],
    *[
        "a,9223372036854775808,2",
        '"a,b",1,2',
        '"a,1,2',
        '"a","1","2.5"',
        '"a""b",1e2,.5',
        '"",1,2',
        'a"b,1,2.',
    ],
]
LINE_FORMATS = ["{},{},{}"] * 12 + [
    "{}, {} , {} ",
    "{},{:+},{:+}",
    "{},{},{:.3E}",
    "{},{},{},",
    "{},{},{},battery=7",
]
TEXT_LINES = [
    *["", " ", "   ", " a", "a  b ", "a\tb", "A a a. a", "中文 😀", "a " * 40],
    *["é e\N{COMBINING ACUTE ACCENT}", "a\N{NO-BREAK SPACE}b", "\N{BYTE ORDER MARK}a"],
]
START = datetime(2025, 3, 30, 0, 59, tzinfo=UTC)


def write_edge_case_tables(output_dir: Path, size: int = 600, seed: int = 1) -> str:
    rng = random.Random(seed)
    seqs = sorted(rng.sample(range(-(10**6), 10**12), size))
    arrival_times = [
        START + timedelta(milliseconds=500 * (i - rng.randrange(3)))
        for i in range(size)
    ]

    def write_table(name: str, **columns: tuple[list, pa.DataType]) -> None:
        table = pa.table(
            {
                column: pa.array(values, dtype)
                for column, (values, dtype) in columns.items()
            }
        )
        shuffled_indices = pa.array(
            rng.sample(range(len(table)), len(table)), pa.int64()
        )
        pq.write_table(table.take(shuffled_indices), output_dir / f"{name}.parquet")

    def inject_invalid(values: list, *invalid_values) -> list:
        return [
            rng.choice(invalid_values) if rng.random() < 0.04 else value
            for value in values
        ]

    readings = list(_generate_readings(rng, size))
    ids, times, temperatures = (
        [row[field_index] for row in readings] for field_index in range(3)
    )
    timestamp_type = pa.timestamp("us", "UTC")
    long_type = pa.int64()
    string_type = pa.string()
    write_table(
        "readings",
        seq=(seqs, long_type),
        id=(inject_invalid(ids, None), string_type),
        epoch_s=(inject_invalid(times, None), long_type),
        temperature=(
            inject_invalid(
                temperatures, None, float("nan"), float("inf"), float("-inf")
            ),
            pa.float64(),
        ),
        arrived_at=(arrival_times, timestamp_type),
    )
    write_table(
        "sensor_lines",
        seq=(seqs, long_type),
        file_name=([f"collector-{i % 3}.txt" for i in range(size)], string_type),
        line=(_generate_lines(rng, size), string_type),
        arrived_at=(arrival_times, timestamp_type),
    )
    payloads = inject_invalid(
        [line.encode() for line in _generate_lines(rng, size)],
        None,
        b"",
        b"\xffs,1,2",
        b"s,1,2\xb0C",
    )
    offsets = sorted(rng.sample(range(-70, size + 10), size))
    delivered_indices = [*range(size), *rng.sample(range(size), size // 8)]
    write_table(
        "sensor_topic",
        msg_offset=([offsets[i] for i in delivered_indices], long_type),
        partition_no=([int(i % 29 == 0) for i in delivered_indices], long_type),
        msg_key=([None] * len(delivered_indices), pa.binary()),
        payload=([payloads[i] for i in delivered_indices], pa.binary()),
        appended_at=(
            [
                arrival_times[i] - timedelta(days=i % 4 * 9000)
                for i in delivered_indices
            ],
            timestamp_type,
        ),
    )
    write_table(
        "text_lines",
        seq=(seqs[: size // 5], long_type),
        line=(rng.choices(TEXT_LINES, k=size // 5), string_type),
    )
    stored_ids = ["sensor_1", "sensor_1  ", "retired", "", "sensor_1", "retired"][:size]
    write_table(
        "sensor_temp",
        id=(stored_ids, string_type),
        temperature=([1.0, 2.0, None, None, 1.0, 3.0][:size], pa.float64()),
    )
    write_table(
        "sensor_count",
        id=(stored_ids[:4], string_type),
        num=([2**40, 2, 3, 4][:size], long_type),
    )
    event_timestamps = [
        datetime(1969, 12, 29) + timedelta(hours=i // 4, microseconds=-(i % 2))
        for i in range(size)
    ]
    write_table(
        "events",
        user_id=(inject_invalid([i % 3 for i in range(size)], None), long_type),
        ts=(inject_invalid(event_timestamps, None), pa.timestamp("us")),
        value=(inject_invalid(temperatures, None, float("nan")), pa.float64()),
    )
    return str(output_dir)


def _generate_readings(
    rng: random.Random, size: int
) -> Iterator[tuple[str, int, float]]:
    now_s, last_temperatures = -400, {}
    for _ in range(size):
        now_s += rng.choices(
            [0, 1, 2, 5, 6, 10, 60, 61], [40, 30, 10, 4, 3, 2, 0.5, 0.5]
        )[0]
        sensor_id = rng.choice(IDS)
        continues_trend = sensor_id in last_temperatures and rng.random() < 0.7
        last_temperatures[sensor_id] = (
            last_temperatures[sensor_id] + rng.choice([0, 0.5])
            if continues_trend
            else rng.choice(TEMPERATURES)
        )
        yield sensor_id, now_s - rng.choice(DELAYS_S), last_temperatures[sensor_id]


def _generate_lines(rng: random.Random, size: int) -> list[str]:
    lines = [
        rng.choice(LINE_FORMATS).format(*reading)
        for reading in _generate_readings(rng, size)
    ]
    for i, bad_line in zip(
        rng.sample(range(size // 2, size), size // 4), BAD_LINES * 2
    ):
        lines[i] = bad_line
    return lines
