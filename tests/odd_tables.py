"""Synthetic input tables with frequent nulls, NaNs, ties, duplicates and hot keys."""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tierlake.queries.inputs import INPUT_SCHEMAS

CODES = [*range(1, 91), 2**40]
YEARS = range(2012, 2019)
LOAD_TIMESTAMPS = [
    datetime(year, 1, 1, tzinfo=UTC) - timedelta(seconds=offset)
    for year in (2017, 2019, 2021)
    for offset in (0, 1)
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "shared",
    " SHARED ",
    "\tplaça 3",
    "placa 4",
    "plaça  5",
    "Plaça 6 ",
]
PRICE_ONLY_NAMES = [None, "Nowhere", "Placa 20", "Plaça\xa021", "shàred"]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, 7.5]


class RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 10)


def _generate_neighbourhoods(rng: RandomDataGenerator) -> list[tuple]:
    keys = [(code, year) for code in CODES for year in YEARS if rng.random() < 0.9]
    return [
        (
            rng.mostly(year, [None], 0.03),
            rng.mostly(code % 4, [None], 0.03),
            rng.mostly("district", [None]),
            rng.mostly(code, [None, 99], 0.05),
            rng.mostly(f"Plaça {code}", EDGE_CASE_NAMES),
            rng.mostly(code % 7 * 100, [None, 0]),
        )
        for code, year in rng.with_copies(keys) + [(1, 2015)] * 12
    ]


def _generate_landing_tables(rng: RandomDataGenerator) -> dict[str, list[tuple]]:
    def generate_measure() -> float | None:
        return rng.mostly(float(rng.randrange(8)), EDGE_CASE_NUMBERS)

    def generate_price_history() -> list | None:
        prices = [
            rng.mostly(
                (rng.mostly(year, [None, 2015]), generate_measure()), [None], 0.05
            )
            for year in YEARS
        ]
        return rng.mostly(prices, [None, []])

    edge_case_indices = [
        None,
        "",
        "-",
        "n/a",
        "87,5",
        " 90.5 ",
        "NaN",
        "Infinity",
        "-1e2",
    ]
    income = [
        (*neighbourhood, rng.mostly(str(rng.randrange(20)), edge_case_indices, 0.25))
        for neighbourhood in _generate_neighbourhoods(rng)
    ]
    density = [
        (*neighbourhood, generate_measure(), generate_measure(), generate_measure())
        for neighbourhood in _generate_neighbourhoods(rng)
    ]
    names = [(code, f"PLAÇA {code}") for code in CODES] + list(
        enumerate(EDGE_CASE_NAMES)
    )
    prices = [
        (
            rng.mostly(code, [None, 5], 0.5),
            name,
            rng.choice([None, 1, 2]),
            "district",
            generate_price_history(),
        )
        for code, name in names
    ]
    tables = {"income_rows": income, "density_rows": density, "price_records": prices}
    landing_tables = {
        name: rng.with_copies([(*row, rng.choice(LOAD_TIMESTAMPS)) for row in rows])
        for name, rows in tables.items()
    }
    for name, ingested_at in zip(PRICE_ONLY_NAMES, LOAD_TIMESTAMPS):
        landing_tables["price_records"].append(
            (
                1,
                name,
                1,
                "district",
                [(2012, 1.0), (2014, nan), (2016, 2.0)],
                ingested_at,
            )
        )
    return landing_tables


def _generate_price_lines(rng: RandomDataGenerator) -> list[tuple]:
    def generate_line(code: int) -> str:
        info = [
            {
                "year": rng.mostly(year, ["2015", None]),
                "PerMeter": rng.mostly(9.5, ["1", 3]),
            }
            for year in YEARS
        ]
        text = json.dumps(
            {
                rng.mostly("neigh_name ", ["neigh_name"]): f"Plaça {code}",
                "info": info,
                "_id": code,
            }
        )
        return rng.mostly(
            text, ["", " ", "not json", text[:-1], text[:60], text + "}"], 0.4
        )

    return [
        ("prices.json", line_number, generate_line(code))
        for line_number, code in enumerate(CODES, start=1)
    ]


def _generate_training_rows(rng: RandomDataGenerator) -> list[tuple]:
    """Generate rows where tier correlates with income, surface is constant, and one district appears only in the last year."""
    rows = []
    for code in CODES:
        for year in range(2013, 2018):
            tier = rng.randrange(3)
            district = 77 if (code, year) == (1, 2017) else (2, 10, 3)[code % 3]
            income = rng.mostly(tier * 10.0 + rng.random(), [nan, inf])
            features = (income, code % 5, rng.random(), rng.random(), 4.0)
            name = rng.mostly(f"Plaça {code}", EDGE_CASE_NAMES, 0.4)
            rows.append(
                (code, name, district, year, *features, ("low", "mid", "high")[tier])
            )
    return rows


def _generate_runs(rng: RandomDataGenerator) -> list[tuple]:
    params = [
        ("seed", "42"),
        ("seed", "42"),
        (None, "x"),
        ("empty", ""),
        ("unset", None),
        None,
    ]
    return [
        (
            run_id,
            rng.choice(["a", "a", "A", "new"]),
            rng.mostly(run_id // 3, [0], 0.3),
            rng.choice(["logistic_regression", "random_forest"]),
            rng.mostly("FINISHED", ["FAILED", "RUNNING", "finished"], 0.3),
            rng.choice(LOAD_TIMESTAMPS),
            rng.choice([None, "", "f1", "F1", f"only {run_id}"]),
            rng.choice(
                [None, "", "low,mid,high", "high, low,mid", "low,,high,", "mid,low"]
            ),
            rng.mostly(rng.sample(params, 3), [None, []], 0.3),
            *(rng.choice([None, nan, 0.0, 0.5, 0.5, 0.75]) for _ in range(4)),
        )
        for run_id in range(60)
    ]


def _generate_scored_rows(rng: RandomDataGenerator) -> list[tuple]:
    return [
        (
            rng.mostly(rng.randrange(70), [1], 0.3),
            rng.choice(CODES),
            rng.choice(YEARS),
            rng.mostly(rng.randrange(3), [None, 3, -1], 0.3),
            rng.mostly(rng.randrange(3), [5, -1]),
            rng.mostly([0.2, 0.5, 0.3], [[], [None, nan]]),
            rng.choice(LOAD_TIMESTAMPS),
        )
        for _ in range(400)
    ]


def registry_events(rng: RandomDataGenerator) -> list[tuple]:
    """Generate registry events. Promotions may precede their target, lack a stage or version, or reference another model's version."""
    events = []
    for event_id in range(200):
        model = ("a", "A", "b", "c", "d")[event_id % 5]
        if event_id < 30:
            details = ("register", rng.mostly(rng.randrange(70), [None]), None, None)
        else:
            target = rng.mostly(event_id % 25, [None, 7, 150, 999], 0.2)
            stage = rng.mostly(
                "Production", [None, "Staging", "Staging", "production"], 0.4
            )
            details = (rng.mostly("promote", ["Promote"]), None, target, stage)
        events.append((event_id, model, *details, rng.choice(LOAD_TIMESTAMPS)))
    return rng.with_copies(events)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = RandomDataGenerator(seed)
    tables = _generate_landing_tables(rng) | {
        "price_json_lines": _generate_price_lines(rng),
        "training_rows": _generate_training_rows(rng),
        "training_runs": _generate_runs(rng),
        "scored_rows": rng.with_copies(_generate_scored_rows(rng)),
        "registry_events": registry_events(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = to_arrow_schema(INPUT_SCHEMAS[name])
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            values = [list(column) for column in zip(*rows[part::2])]
            pq.write_table(
                pa.table(values, schema=schema),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
