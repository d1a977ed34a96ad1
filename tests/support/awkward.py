"""Synthetic tables with a high proportion of edge cases. Malformed payloads are intentional.

Ids and timestamps are sampled from small pools, so key collisions and ties are common. The data is skewed: a third of all
rows belong to one home. Only the real tables' guarantees hold: ids are non-null, and rows sharing an id are exact duplicates.
"""

from __future__ import annotations

import json
import math
from datetime import date, timedelta
from random import Random

from hearthwatt import model
from hearthwatt.sources.table import Table
from tests.support.tables import from_epoch_ms, parse_utc, to_epoch_ms

HOMES = [
    "H0",
    "H1",
    "h1",
    "H1 ",
    "",
    "a,b=c d",
    "Ñ",
    "￮",
    "\U0001f3e0",
    "7",
    *(f"H{n}" for n in range(2, 12)),
]
DEVICE_TYPES = [
    "nevera",
    "nevera",
    "nevera",
    "NEVERA",
    "unknown",
    None,
    "",
    "tab\tand\nline\\",
]
FAULTS = [*model.ANOMALY_TYPES, "voltage_drop", "power_spike", "Voltage_Drop", "", None]
EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0]
VOLTAGES = [-3.0, 190.5, 200.0, 207.0, 209.99, 210.0, 230.0, 230.01, 241.7]
PERIOD_DAYS = [30, 30, 30, 1, 0, -30, 400]
# Midnight boundaries for billing periods, retention, the rollup refresh, a calendar month and the test split.
BOUNDARY_TIMESTAMPS_MS = [
    to_epoch_ms(day)
    for day in ("2023-08-19", "2023-11-17", "2024-01-16", "2024-02-01", "2024-02-15")
]
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    -90_000_000,
    0,
    1_705_000_000,
    253_402_300_800_000,
    2**63 - 1,
    -(2**63),
]
QUARTER_HOUR_MS = 900_000


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    rng = _RandomRowGenerator(seed)
    registered_homes = HOMES[:-3]
    return {
        model.TARIFFS: [
            {"tariff_id": tariff_id, "tariff_name": name, "price_per_kwh": price}
            for tariff_id, name, price in [
                (1, "flat_rate", 0.165),
                (3, "Off_Peak", 0.125),
                (4, "unknown", 0.0),
                (7, "broken", math.nan),
                (9, "unused", 0.3),
            ]
        ],
        model.HOMES: [
            {"home_id": home, "tariff_id": [1, 3, 1, 4, 7, 99][n % 6]}
            for n, home in enumerate(registered_homes)
        ],
        model.DEVICES: [
            {
                "device_id": f"{prefix}-{home}",
                "home_id": home,
                "device_type": rng.choice(DEVICE_TYPES[:4]),
                "max_power": rng.rating(),
            }
            for home in HOMES[:-1]
            for prefix in rng.sample(["D0", "D1", "D2", "D9", "G"], rng.randint(0, 4))
        ],
        model.GENERATORS: [
            {"generator_id": f"G-{home}", "home_id": home, "max_power": rng.rating()}
            for home in HOMES[:7] + HOMES[-2:]
        ],
        model.BATTERIES: [
            {
                "battery_id": f"{'G' if n == 2 else 'B'}-{home}",
                "home_id": home,
                "capacity": rng.rating() if n else 900.0,
            }
            for n, home in enumerate(HOMES[:4] + HOMES[8:10] + HOMES[-3:-2])
        ],
        model.GENERATOR_SHADES: [
            {
                "shade_id": 10 * n + index,
                "generator_id": f"G-{home}",
                "shade_index": index,
                "shade_label": "stored",
            }
            for n, home in enumerate(HOMES[:10])
            for index in rng.sample([1, 2, 3], rng.randint(0, 2))
        ],
        model.READINGS: rng.with_copies([rng.reading(3 * n) for n in range(4_000)]),
        model.TOPIC_RECORDS: rng.with_copies(
            [rng.record(offset) for offset in rng.offsets(700)]
        ),
        model.ANOMALY_LOG: rng.with_copies([rng.report(n) for n in range(500)]),
        model.BILL_DRAFTS: rng.with_copies([rng.draft(n) for n in range(200)]),
        model.REMOVAL_REQUESTS: rng.with_copies([rng.request(n) for n in range(90)]),
    }


class _RandomRowGenerator(Random):
    def rarely(self, alternatives: list, default: object, probability: float = 0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 30
        return self.sample(rows, len(rows))

    def offsets(self, count: int) -> list[int]:
        return [65_200 + n + 200_000 * (n // 600) for n in range(count)]

    def home(self) -> str:
        return self.rarely(HOMES[:1], self.choice(HOMES), 1 / 3)

    def unit(self, home: str, prefixes: str = "D0 D0 D1 D2 G G B B") -> str:
        return f"{self.choice(prefixes.split())}-{self.rarely(HOMES, home)}"

    def rating(self) -> float:
        return self.rarely(
            [0.0, -5.0, math.nan, math.inf], self.choice([150.0, 900.0, 2300.0]), 0.2
        )

    def time(self) -> int:
        midnight_ms = self.rarely(
            [
                BOUNDARY_TIMESTAMPS_MS[2] + n * 96 * QUARTER_HOUR_MS
                for n in range(-12, 12)
            ],
            self.choice(BOUNDARY_TIMESTAMPS_MS),
            0.3,
        )
        return (
            midnight_ms
            + self.randint(-14, 14) * QUARTER_HOUR_MS
            + self.choice([0, 0, 0, -1, 1])
        )

    def reading(self, reading_id: int) -> dict:
        home, event_time_ms = self.home(), self.time()
        delay_ms = self.choice(
            [
                0,
                1,
                -1,
                3_600_000,
                3_600_001,
                7_200_000,
                -7_200_000,
                21_600_000,
                3_000_000_000,
            ]
        )
        return {
            "reading_id": reading_id,
            "hogar": self.rarely([None], home, 0.02),
            "tipo_disp": self.choice(DEVICE_TYPES),
            "id_disp": self.rarely([None, ""], self.unit(home), 0.04),
            "e": self.rarely(
                [*EDGE_CASE_NUMBERS, 0.0015, 1.0005, 5.0],
                round(self.uniform(-700, 900), 1),
            ),
            "pmax": self.rarely(EDGE_CASE_NUMBERS, float(self.randint(1, 3))),
            "v": self.rarely(EDGE_CASE_NUMBERS, self.choice(VOLTAGES)),
            "i": self.rarely(
                EDGE_CASE_NUMBERS,
                self.choice([0.5, 1.0, 10.0, 15.0, -15.0, 18.0, 40.0]),
            ),
            "tm": self.rarely(EDGE_CASE_TIMESTAMPS, event_time_ms, 0.04),
            "received_at": from_epoch_ms(event_time_ms + delay_ms)
            + timedelta(microseconds=self.choice([0, 0, 1, 999])),
        }

    def entry(self) -> object:
        home = self.choice([*HOMES, *(f"N{n}" for n in range(25))])

        def generate_unit(prefix: str, rating_field: str) -> object:
            present = self.rarely(
                [1, "si", "false", [0], 0, 0.0, "", None, [], {}],
                self.random() < 0.7,
                0.3,
            )
            fields = {
                "presente": present,
                "id": self.unit(home, f"{prefix} {prefix} {prefix} {prefix}2"),
                rating_field: 900,
            }
            return self.rarely([None, "yes", [fields]], self.spoiled(fields), 0.05)

        loads = [
            self.spoiled(
                {
                    "id": self.unit(home, "D0 D1 D2"),
                    "tipo": "nevera",
                    "pot_max": self.choice([150, 150.0, 900]),
                }
            )
            for _ in range(self.randint(0, 2))
        ]
        shades = ["muro", "", '{"id": "x"}', 3, 2.5, True, False, None]
        shades += [{"id": "S"}, {"id": 0, "tipo": "grúa"}, {"id": 4}]
        shades += [{}, {"z": [1, {"a": None}], "é": 'a, b: "c"'}]
        fields = {
            "hogar": home,
            "cargas": self.rarely([None, "[]", {"id": "D"}, [*loads, 5]], loads, 0.04),
            "generador": generate_unit("G", "pot_max"),
            "bateria": generate_unit("B", "capacidad"),
            "sombras": self.rarely(
                [None, "muro"], self.choices(shades, k=self.randint(0, 4))
            ),
        }
        return self.rarely([None, json.dumps(fields), []], self.spoiled(fields), 0.01)

    def spoiled(self, fields: dict, probability: float = 0.015) -> dict:
        retained_fields = {
            key: value
            for key, value in fields.items()
            if self.random() > probability / 2
        }
        return {
            key: self.rarely([None, "17", 7, True, [1], 17.5], value, probability)
            for key, value in retained_fields.items()
        }

    def record(self, offset: int) -> dict:
        if self.random() < 0.2:
            entries = self.rarely(
                [None, {}, "[]"],
                [self.entry() for _ in range(self.randint(0, 4))],
                0.05,
            )
            message = {
                "info": self.rarely([False, 1, "true"], True),
                "hogares": entries,
            }
            message |= self.rarely(
                [{"hogar": "H0", "id_disp": "D0-H0", "tm": BOUNDARY_TIMESTAMPS_MS[3]}],
                {},
            )
            topic = f"site{self.randint(0, 30)}"
        else:
            reading = self.reading(0)
            keys = ("hogar", "tipo_disp", "id_disp", "E", "Pmax", "V", "I", "tm")
            message = self.spoiled({key: reading[key.lower()] for key in keys}, 0.03)
            topic = self.choice(["site0", "site0", "site0", "site1", "Site1"])
        payload = json.dumps(message, ensure_ascii=self.random() < 0.5).encode()
        malformed_payloads = [
            None,
            b"",
            b" ",
            b"null",
            b"{}",
            b"\x9c\xf8",
            payload[:25],
            b"[" + payload + b"]",
            payload + b" crc=1",
        ]
        return {
            "topic": topic,
            "partition_no": self.rarely([1], 0, 0.2),
            "msg_offset": offset,
            "arrived_at": parse_utc("2024-01-31 22:00")
            + timedelta(minutes=10 * self.randint(0, 24)),
            "payload": self.rarely(malformed_payloads, payload),
        }

    def report(self, anomaly_id: int) -> dict:
        home = self.home()
        detected_at = from_epoch_ms(
            self.rarely(BOUNDARY_TIMESTAMPS_MS[3:4], self.time(), 0.3)
        ) + timedelta(microseconds=self.choice([0, 0, 1]))
        return {
            "anomaly_id": anomaly_id,
            "home_id": self.rarely([None], home),
            "device_id": self.rarely([None], self.unit(home), 0.3),
            "detected_at": self.rarely([None], detected_at),
            "anomaly_type": self.choice(FAULTS),
            "description": self.choice([None, "", "hums"]),
            "severity": self.rarely([None, 0, 6], self.randint(1, 5), 0.3),
            "resolved": self.choice([None, True, False]),
        }

    def draft(self, bill_id: int) -> dict:
        start = date(2024, 2, 15) - timedelta(
            days=self.choice([0, 1, 14, 30, 30, 60, 90, 180])
        )
        return {
            "bill_id": bill_id,
            "home_id": self.rarely([None], self.home()),
            "tariff_id": self.choice([None, 1, 1, 3, 98]),
            "billing_period_start": self.rarely([None, date(1969, 12, 1)], start),
            "billing_period_end": self.rarely(
                [None], start + timedelta(days=self.choice(PERIOD_DAYS))
            ),
            "total_consumption_kwh": self.rarely(
                EDGE_CASE_NUMBERS, self.choice([2.675, 1.005, 150.02, 0.125, -4.0, 3.0])
            ),
            "generation_kwh": self.rarely(
                EDGE_CASE_NUMBERS, self.choice([0.0, 1.0, 200.0]), 0.4
            ),
            "grid_export_kwh": self.rarely(EDGE_CASE_NUMBERS, 7.25, 0.4),
        }

    def request(self, request_id: int) -> dict:
        home = self.choice(HOMES)
        ids = {
            "home_id": home,
            "device_id": self.unit(home, "D0 D1 D2 D9 G"),
            "generator_id": self.unit(home, "G B"),
            "battery_id": self.unit(home, "G B"),
            "tariff_id": self.choice([1, 4, 7, 9, 99]),
        }
        selected_columns = self.sample(sorted(ids), self.randint(0, 3))
        return {
            "request_id": request_id,
            "requested_at": parse_utc("2024-02-01"),
            **{name: ids[name] for name in selected_columns},
        }
