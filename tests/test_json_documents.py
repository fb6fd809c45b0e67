"""Compare the strict JSON decoder with Python's parser on synthetic documents, many of them malformed."""

import json
import random
from datetime import UTC, datetime

import pytest

from tests.support import keyed, collect_records
from tickspark.functions.times import parse_timestamp
from tickspark.operators.json_documents import (
    explode_json_array,
    extract_json_path,
    parse_json_object,
)
from tickspark.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    PRICE_TICKS_SCHEMA,
    STRING,
    build_schema,
)

SCHEMA = build_schema(
    text=STRING,
    real=DOUBLE,
    points=PRICE_TICKS_SCHEMA["sparkline_7d"].dataType,
    inner=build_schema(deep=build_schema(real=DOUBLE), whole=LONG),
    small=INT,
)
VALUES = [
    *(None, True, 0, -7, 3.0, 2.5, -0.5, 1e3, 1.5e-7, 2**53 + 1, 1e30),
    *("", "n/a", "12", "NaN", "[1,2]", 'quo"te\n\\', "Ж币😀"),
    *(
        [],
        [1, None, 2.5],
        [1, "n/a", {"a": [2]}, "3", True, 4],
        {},
        {"real": 1},
        [{"real": 1}],
    ),
    *(["1"], [True], [[1]], [None], [0.1, 1e-30, 2**70]),
]


def create_json_df(spark, documents):
    return spark.createDataFrame(list(enumerate(documents)), "id int, body string")


def random_object(rng: random.Random) -> dict:
    def pick_value():
        return rng.choice(VALUES)

    inner = {
        "deep": rng.choice([pick_value(), {"real": pick_value()}]),
        "whole": pick_value(),
    }
    fields = [
        (name, pick_value()) for name in ("text", "real", "points", "small", "unknown")
    ]
    fields.append(("inner", rng.choice([pick_value(), inner, inner])))
    return dict(rng.sample(fields, rng.randint(0, len(fields))))


def maybe_corrupt(text: str, rng: random.Random) -> str:
    pos = rng.randrange(len(text))
    token = rng.choice(["x", "'", '"', ",", "}", "]", "{", "[", "\n", "\\q", "NaN"])
    mutations = [
        text[:pos],
        text + token,
        text + text,
        text[:pos] + token + text[pos:],
        text[:pos] + text[pos + 1 :],
    ]
    return rng.choice([text, f" \n{text}\t", rng.choice(mutations)])


def python_parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def reference_cast(value, data_type):
    type_name = data_type.typeName()
    if type_name == "struct":
        field_values = value if isinstance(value, dict) else {}
        return {
            field.name: reference_cast(field_values.get(field.name), field.dataType)
            for field in data_type
        }
    if type_name == "array":
        return (
            [reference_cast(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    if type_name == "string":
        return value if isinstance(value, str) else None
    if type(value) not in (int, float):
        return None
    if type_name == "double":
        return float(value)
    is_castable = (
        abs(value) < 2**63
        if type_name == "long"
        else abs(value) < 2**31 and value == int(value)
    )
    return int(value) if is_castable else None


def test_parse_json_object_matches_python_parser(spark):
    rng = random.Random(1)
    documents = [
        maybe_corrupt(json.dumps(random_object(rng), ensure_ascii=False), rng)
        for _ in range(6000)
    ]
    documents += [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{},{}",
        "{'real': 1}",
        '{"real": 1, "real": 2}',
    ]
    documents += ['{"real":1}],"x":[1', '{"real":1}]}']
    documents += ['{"real":1,"small":"n/a","a":1,"a":2}', '{"text":{"a":1,"a":2}}']
    for row in collect_records(
        parse_json_object(create_json_df(spark, documents), "body", SCHEMA)
    ):
        parsed = python_parse(row["body"])
        assert row == {
            "id": row["id"],
            "body": row["body"],
            "is_object": isinstance(parsed, dict),
            **reference_cast(parsed, SCHEMA),
        }


def test_explode_json_array_emits_rows_only_when_all_elements_are_objects(spark):
    rng = random.Random(2)
    arrays = (
        [
            random_object(rng) if rng.random() < 0.9 else rng.choice(VALUES)
            for _ in range(rng.randint(0, 4))
        ]
        for _ in range(4000)
    )
    documents = [
        maybe_corrupt(json.dumps(entries, ensure_ascii=False), rng)
        for entries in arrays
    ] + [None, "", "{}"]
    expected = [
        {"id": document_id, "entry_index": index, **reference_cast(entry, SCHEMA)}
        for document_id, entries in enumerate(map(python_parse, documents))
        if isinstance(entries, list)
        and all(isinstance(entry, dict) for entry in entries)
        for index, entry in enumerate(entries)
    ]
    assert (
        collect_records(
            explode_json_array(
                create_json_df(spark, documents), "body", SCHEMA
            ).orderBy("id", "entry_index")
        )
        == expected
    )


def test_extract_json_path_requires_valid_document(spark):
    documents = [
        '{"data": [{"a": 1}, 5]}',
        '{"data": []}',
        '{"data": {"a": 1}}',
        '{"data": [{"a": 1}',
        '{"data": ["{}"]}',
    ]
    extracted = keyed(
        extract_json_path(create_json_df(spark, documents), "body", "data", "$[0]"),
        "id",
        "body",
    )
    assert extracted == {0: '{"a":1}', 1: None, 2: None, 3: None, 4: '"{}"'}


def test_rejects_unsupported_field_types(spark):
    with pytest.raises(TypeError):
        parse_json_object(
            create_json_df(spark, ["{}"]), "body", build_schema(flag=BOOLEAN)
        )


def test_parse_timestamp_accepts_only_full_iso_timestamps(spark):
    timestamp = datetime(2025, 1, 15, 10, 30, tzinfo=UTC)
    expected = {
        "2025-01-15T10:30:00": timestamp,
        "2025-01-15T10:30:00Z": timestamp,
        "2025-01-15T16:00:00+05:30": timestamp,
        "2025-01-15T02:30:00.000-08:00": timestamp,
        "2025-01-15T10:30:00.5": timestamp.replace(microsecond=500_000),
        "2025-01-15T10:30:00.123456789Z": timestamp.replace(microsecond=123_456),
    }
    invalid_inputs = [
        *(
            "",
            "now",
            "2025",
            "2025-01-15",
            "2025-01-15 10:30:00",
            "2025-01-15T10:30",
            " 2025-01-15T10:30:00",
        ),
        *(
            "2025-02-30T08:15:00Z",
            "2025-01-15T27:61:00",
            "2025-01-15T10:30:00ZZ",
            "2025-01-15T10:30:00+0530",
        ),
        "2025-01-15T10:30:00Z\n",
    ]
    parsed_df = create_json_df(spark, [*expected, *invalid_inputs]).withColumn(
        "instant", parse_timestamp("body")
    )
    assert keyed(parsed_df, "body", "instant") == {
        **expected,
        **dict.fromkeys(invalid_inputs),
    }
