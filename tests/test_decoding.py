"""Tests for raw payload decoding. All payloads are synthetic, and the malformed ones are intentional."""

import json
import math
from random import Random

import pytest
from pyspark.sql import functions as F

from hearthwatt.functions import json_values
from hearthwatt.model import READING_FIELDS, READINGS, TOPIC_RECORDS
from hearthwatt.plans.config import (
    SHADE,
    extract_announcements,
    parse_config_messages,
    parse_home_entries,
)
from hearthwatt.plans.feed_health import profile_payload_fields
from hearthwatt.plans.telemetry import (
    with_derived_measures,
    with_reading_fields,
    with_reject_reason,
)
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.settings import settings
from tests.support.tables import create_df, readings, records, create_df_from_tuples

NAN, INF = math.nan, math.inf

DECODING_CASES = [
    (
        '{"hogar":"H","tipo_disp":"t","id_disp":"D","E":1.5,"Pmax":2,"V":3e2,"I":-4,"tm":5}',
        None,
        ("H", "t", "D", 1.5, 2.0, 300.0, -4.0, 5),
    ),
    ('{"hogar":"","id_disp":"","tm":0}', None, {"hogar": "", "id_disp": "", "tm": 0}),
    (
        '  {"hogar":" \\u00f3 ","id_disp":"D","tm":1} crc=}',
        None,
        {"hogar": " ó ", "id_disp": "D", "tm": 1},
    ),
    (
        '{"hogar":123,"id_disp":{"a": [true]},"tm":1}',
        None,
        {"hogar": "123", "id_disp": '{"a":[true]}', "tm": 1},
    ),
    (
        '{"hogar":1.50,"id_disp":1e3,"tm":1}',
        None,
        {"hogar": "1.50", "id_disp": "1e3", "tm": 1},
    ),
    (
        '{"hogar":-0,"id_disp":[2.50,"x"],"tm":1}',
        None,
        {"hogar": "-0", "id_disp": '[2.50,"x"]', "tm": 1},
    ),
    (
        '{"hogar":"1.50","id_disp":"{","tm":1} crc',
        None,
        {"hogar": "1.50", "id_disp": "{", "tm": 1},
    ),
    (
        '{"hogar":"H","V":"230","I":[1],"E":true,"Pmax":7,"tm":1}',
        "no_id_disp",
        {"hogar": "H", "pmax": 7.0, "tm": 1},
    ),
    ('{"hogar":"H","tm":17.0}', "no_tm", {"hogar": "H"}),
    ('{"hogar":"H","tm":1.7e12}', "no_tm", {"hogar": "H"}),
    ('{"hogar":"H","tm":"5"}', "no_tm", {"hogar": "H"}),
    ('{"hogar":"H","tm":9223372036854775808}', "no_tm", {"hogar": "H"}),
    (
        '{"V":NaN,"I":-Infinity,"E":"NaN","Pmax":1e999}',
        "no_hogar",
        {"v": NAN, "i": -INF, "pmax": INF},
    ),
    (
        '{"V":1,"V":2,"I":1,"I":"x","E":1,"E":null,"Pmax":"x","Pmax":3}',
        "no_hogar",
        {"v": 2.0, "pmax": 3.0},
    ),
    ('{"Hogar":"H","v":230,"radio":{"V":3.3}}', "no_hogar", {}),
    ('{"info":1,"hogares":[]}', "no_hogar", {}),
    ("{}", "no_hogar", {}),
    ('{"info":true,"hogares":[]}', "config", {}),
    ('{"hogar":"H","id_disp":"D","tm":1', "malformed", {}),
    ('{"hogar":"H","id_disp":"D","V":"x","tm":1,"I":nope}', "malformed", {}),
    ('{"hogar":"H","V":01}', "malformed", {}),
    ('{"hogar":"H",1:2}', "malformed", {}),
    ('[{"hogar":"H","id_disp":"D","tm":1}]', "malformed", {}),
    ("{'hogar':'H'}", "malformed", {}),
    ("null", "malformed", {}),
    (" ", "malformed", {}),
    (b"\x9c\xf8\x00", "malformed", {}),
    ("", "empty", {}),
    (None, "empty", {}),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_payloads_decode_field_by_field(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = create_df(
            spark,
            TOPIC_RECORDS,
            records(*(payload for payload, _, _ in DECODING_CASES)),
        )
        actual = to_sorted_rows(
            with_reject_reason(with_reading_fields(raw_df)).select(
                "msg_offset", "reason", *READING_FIELDS
            )
        )
    expected = [
        (
            offset,
            reason,
            *(values if isinstance(values, tuple) else map(values.get, READING_FIELDS)),
        )
        for offset, (_, reason, values) in enumerate(DECODING_CASES)
    ]
    assert_rows_equal(actual, expected)


def test_flags_use_raw_values_and_exclusive_thresholds(spark):
    cases = {
        (None, 20.0): (0.0, 0, 0, 0),
        (0.0, None): (0.0, 0, 1, 0),
        (209.99, 1.0): (209.99, 1, 1, 0),
        (210.0, 1.0): (210.0, 1, 0, 0),
        (250.0, -12.0): (-3000.0, 1, 0, 0),
        (250.0, -12.01): (-3002.5, 1, 0, 1),
        (NAN, 1.0): (NAN, 1, 0, 1),
    }
    derived_df = with_derived_measures(
        create_df(spark, READINGS, readings(*({"v": v, "i": i} for v, i in cases)))
    )
    actual = to_sorted_rows(
        derived_df.select(
            "reading_id",
            "power",
            "has_measurements",
            "low_voltage_flag",
            "high_power_flag",
        )
    )
    assert_rows_equal([row[1:] for row in actual], list(cases.values()))


def test_config_message_requires_info_true_and_homes_array(spark):
    accepted = [
        '{"info":true,"hogares":[]}',
        '{"hog\\u0061res":[1],"info":0,"info":true} more',
    ]
    rejected = ['{"info":"true","hogares":[]}', '{"info":true,"hogares":"[]"}']
    rejected += ['{"info":true,"hogares":[],"hogares":{}}']
    rejected += [
        '{"Info":true,"hogares":[]}',
        '{"info":true,"hogares":[]',
        '[{"info":true,"hogares":[]}]',
    ]
    messages_df = parse_config_messages(
        create_df(spark, TOPIC_RECORDS, records(*accepted, *rejected) * 2)
    )
    assert to_sorted_rows(messages_df.select("msg_offset", F.size("entries"))) == [
        (0, 0),
        (1, 1),
    ]


def test_generator_presence_flag_uses_python_truthiness(spark):
    values = [
        True,
        1,
        -0.5,
        "false",
        "0",
        [0],
        {"a": 0},
        False,
        0,
        0.0,
        "",
        None,
        [],
        {},
    ]
    entries = [
        {
            "generador": {"presente": value},
            "bateria": {"presente": True},
            "sombras": [1],
        }
        for value in values
    ]
    homes_df = parse_home_entries(
        parse_config_messages(
            create_df(spark, TOPIC_RECORDS, records({"info": True, "hogares": entries}))
        )
    )
    actual = to_sorted_rows(
        homes_df.selectExpr(
            "home_pos",
            "generator IS NOT NULL",
            "battery IS NOT NULL",
            "size(shades) = 1",
        )
    )
    assert actual == [
        (position, *[bool(value)] * 3) for position, value in enumerate(values)
    ]


def test_shade_labels(spark):
    labels = {
        '{"id":"S","tipo":"muro"}': "S",
        '{"id":"","tipo":"muro"}': "muro",
        '{"id":0.0,"tipo":false}': '{"id": 0.0, "tipo": false}',
        '{"id":"0"}': "0",
        '{"id":12}': "12",
        '{"z":1,"a":[2,"b, c: \\"d\\""],"\\u00f1":"\\ud83c\\udf33"}': '{"z": 1, "a": [2, "b, c: \\"d\\""], "ñ": "🌳"}',
        '"{\\"id\\": \\"S\\"}"': '{"id": "S"}',
        '"true"': "true",
        "true": "True",
        "false": "False",
        "null": "None",
        "1.50": "1.50",
        "0.0001": "0.0001",
    }
    message = f'{{"info":true,"hogares":[{{"generador":{{"presente":true}},"sombras":[{",".join(labels)}]}}]}}'
    shades_df = extract_announcements(
        parse_config_messages(create_df(spark, TOPIC_RECORDS, records(message))),
        [SHADE],
    )
    assert to_sorted_rows(shades_df.select("item_pos", "label")) == list(
        enumerate(labels.values(), 1)
    )


def test_large_message_is_parsed_without_truncation(spark):
    loads = [
        {"id": f"D{n}", "tipo": '\\"' * (50_000 if n == 0 else 1), "pot_max": n}
        for n in range(20_000)
    ]
    message = {
        "padding": list(range(50_000)),
        "info": True,
        "hogares": [{"hogar": "H", "cargas": loads}],
    }
    devices_df = extract_announcements(
        parse_config_messages(create_df(spark, TOPIC_RECORDS, records(message))),
        ["device"],
    )
    stats_df = devices_df.agg(
        F.count("item_id"), F.max("amount"), F.max(F.length("label"))
    )
    assert to_sorted_rows(stats_df) == [(20_000, 19_999, 100_000)]


def test_random_json_round_trips_through_type_tagging(spark):
    random = Random(5)

    def random_string():
        return "".join(random.choices('ab"\\:, {}[]\n1ñ🌳', k=random.randint(0, 5)))

    def random_value(depth):
        scalars = [
            random_string(),
            random_string(),
            "null",
            None,
            True,
            False,
            random.randint(-9, 9),
            random.uniform(-1, 1) * 1e-7,
        ]
        if depth == 0 or random.random() < 0.3:
            return random.choice(scalars)
        children = [random_value(depth - 1) for _ in range(random.randint(0, 3))]
        return random.choice([children, {random_string(): child for child in children}])

    values = [[random_value(3)] for _ in range(400)]
    documents = [
        json.dumps({"x": item}, indent=random.choice([None, 1]), ensure_ascii=n % 2)
        for n, item in enumerate(values)
    ]
    field_col = json_values.extract_fields(json_values.tag_json_types("document"), "x")[
        "x"
    ]
    documents_df = create_df_from_tuples(
        spark, "n int, document string", enumerate(documents)
    )
    serialized_df = documents_df.select(
        "n", json_values.as_text(field_col, spaced=True)
    )
    assert to_sorted_rows(serialized_df) == [
        (n, json.dumps(item, ensure_ascii=False)) for n, item in enumerate(values)
    ]


def test_field_profile_counts_duplicate_key_once_with_its_last_type(spark):
    raw_records = (
        records(
            '{"V":1,"V":"1","x":{"a":1,"a":2},"":null} tail', '{"V":NaN,"x":[]}', "[1]"
        )
        * 2
    )
    profile_df = profile_payload_fields(
        create_df(spark, TOPIC_RECORDS, raw_records)
    ).select("field_name", "json_type", "records", "declared")
    assert to_sorted_rows(profile_df) == [
        ("", "null", 1, False),
        ("V", "number", 1, True),
        ("V", "string", 1, True),
        ("x", "array", 1, False),
        ("x", "object", 1, False),
    ]
