"""Input tables for the tests. All IDs and payloads, including the corrupt ones, are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
# Midnight UTC on 2025-03-03. All times in the tests are microseconds since the epoch.
START = 20_150 * DAY

_TIME = pa.timestamp("us", "UTC")
_LOG = {"seq": pa.int64(), "ts": _TIME, "payload": pa.binary()}
SCHEMAS = {
    "impression_log": _LOG,
    "click_log": _LOG,
    "ad_events": {
        "seq": pa.int64(),
        "user_id": pa.string(),
        "ad_id": pa.string(),
        "kind": pa.string(),
        "ts": _TIME,
        "arrived_at": _TIME,
    },
    "ad_signals": {
        "seq": pa.int64(),
        "ad_id": pa.string(),
        "clicked": pa.bool_(),
        "ts": _TIME,
    },
    "known_users": {"user_id": pa.string(), "last_seen": _TIME},
    "saved_averages": {
        "ad_id": pa.string(),
        "click_ma": pa.float64(),
        "impression_ma": pa.float64(),
        "saved_at": _TIME,
    },
    "ad_catalog": {"ad_id": pa.string(), "campaign_id": pa.int64()},
}

ADS = ["7"] * 6 + ["07", " 7", "", "3", "3", "é", "\U0001f600", "￮", "rare"]
USERS = ["anonymous"] * 12 + ["", "Ü", "robot", "robot"] + [f"u{n}" for n in range(20)]
CORRUPT_PAYLOADS = [
    None,
    b"",
    b",",
    b",,,",
    b"u1",
    b"u1,",
    b"u1,,",
    b"u1,,x",
    b",7",
    b"u1,7,x",
    b"u1,7,,",
    b"u1,7\n",
    b"u1,\n",
    b"u1;7",
    b'"u1","7"',
    b"u\xff1,7",
    b"u1,\xe2\x82",
    b"\xed\xa0\x80,\xf0\x9f,7",
]


def build_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def history(events: Sequence[tuple]) -> list[tuple]:
    """Build ``ad_events`` rows from ``(user, ad, kind, ts)``, with consecutive ``seq`` and no arrival delay."""
    return [(seq, *event, event[-1]) for seq, event in enumerate(events)]


def _random_boundary_offset(rng: random.Random, step: int, num_steps: int) -> int:
    """Return a random multiple of ``step``, sometimes off by a microsecond, to test boundary conditions."""
    return rng.randrange(num_steps) * step + rng.choice([0, 0, 0, 0, 1, -1])


def _generate_log_rows(rng: random.Random, size: int) -> list[tuple]:
    rows = []
    for seq in rng.sample(range(size), size):
        user = rng.choice([rng.choice(USERS), f"once{rng.randrange(size)}"])
        payload = f"{user},{rng.choice(ADS)}".encode()
        # Span eight minutes across midnight with an outage and one hot timestamp,
        # followed by a sparse tail 30 minutes later.
        offset = _random_boundary_offset(rng, 5 * SECOND, 72)
        offset = rng.choices([offset, MINUTE, offset + 30 * MINUTE], [14, 5, 1])[0]
        ts = START - 2 * MINUTE + offset + (2 * MINUTE if offset > 4 * MINUTE else 0)
        rows.append(
            (seq, ts, rng.choice(CORRUPT_PAYLOADS) if rng.random() < 0.1 else payload)
        )
    return rows


def _generate_history_rows(rng: random.Random, size: int) -> list[tuple]:
    rows = []
    for seq in rng.sample(range(size), size):
        visit_offset = rng.choice(
            [0, 0, 30 * MINUTE, 2 * HOUR, DAY - MINUTE, DAY, DAY + HOUR, 3 * DAY]
        )
        ts = (
            START
            + visit_offset
            + _random_boundary_offset(rng, rng.choice([2, 20]) * SECOND, 5)
            + MINUTE
        )
        arrived_at = ts + rng.choice(
            [0, 0, 0, 1, 20 * SECOND, 45 * SECOND, 80 * SECOND, DAY]
        )
        ts = rng.choices(
            [ts, ts + 5 * HOUR, rng.choice([0, -SECOND, 9]), None], [94, 2, 2, 2]
        )[0]
        user = rng.choices(
            [rng.choice(USERS), f"once{seq}", "a,b", None], [80, 16, 2, 2]
        )[0]
        ad = rng.choices(
            [rng.choice(ADS), "7,8", f"new{seq % 9}", None], [94, 2, 2, 2]
        )[0]
        kind_weights = [20, 70] if visit_offset == 2 * HOUR else [70, 20]
        kind = rng.choices(
            ["impression", "click", "Click", "hover", None], [*kind_weights, 1, 1, 1]
        )[0]
        rows += [(seq, user, ad, kind, ts, arrived_at)] * rng.choice([1] * 9 + [3])
    rows += [(size, "robot", "3", "click", START + MINUTE, START + MINUTE)] * (
        size // 2
    )
    return rng.sample(rows, len(rows))


def _generate_signal_rows(rng: random.Random, size: int) -> list[tuple]:
    rows = [(size, "never shown", True, START)] * (size // 2)
    for seq in rng.sample(range(size), size):
        ts = START + _random_boundary_offset(rng, 20 * SECOND, 36)
        ad = rng.choice([*ADS, None])
        # CTR drops sharply and recovers every few minutes.
        click_probability = 0.01 if (ts - START) // (3 * MINUTE) in (0, 2, 3) else 0.35
        rows += [(seq, ad, False, ts)] * rng.choice([0] + [1] * 20 + [2])
        rows += [(seq, ad, True, ts)] * (rng.random() < click_probability)
    return rng.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate small tables with hot keys, many duplicates, ties, nulls and time gaps at boundary values."""
    rng = random.Random(seed)
    expiry_cutoff = START - 26 * DAY
    return {
        "impression_log": _generate_log_rows(rng, 900),
        "click_log": _generate_log_rows(rng, 300),
        "ad_events": _generate_history_rows(rng, 1_200),
        "ad_signals": _generate_signal_rows(rng, 1_500),
        "known_users": [
            ("u1", START - DAY),
            ("u1", START - 50 * DAY),
            ("u2", None),
            ("", None),
            ("undated", None),
            ("gone", expiry_cutoff - DAY),
            ("idle", expiry_cutoff + DAY),
        ],
        "saved_averages": [
            ("7", 0.1, 0.5, START + 2 * MINUTE),
            ("07", 0.0, 0.0, START - DAY),
            ("3", 0.2, 0.7, START + DAY),
            ("retired", 0.3, 0.0, START),
        ],
        "ad_catalog": [
            ("7", 1),
            ("07", 1),
            ("", 1),
            ("3", None),
            ("é", 2),
            ("￮", 2),
            ("x", 3),
        ],
    }
