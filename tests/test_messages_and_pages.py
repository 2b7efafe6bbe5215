"""Tests for JSON parsing and encoding. Malformed payloads and response bodies are synthetic."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col

from rxmirror.analytics.drift import detect_schema_drift
from rxmirror.layout import DRUG_RECORD
from rxmirror.operators.messages import (
    decode,
    encode_pages,
    explode_records,
    find_invalid_messages,
    recover_truncated_messages,
    with_parsed_records,
)
from rxmirror.operators.pages import (
    plan_offsets,
    explode_items,
    with_item_count,
    with_items,
)
from rxmirror.operators.records import cast_types, flatten
from rxmirror.plans.loads import republish_registry_pages
from rxmirror.sources.dataset import Dataset
from rxmirror.sources.schemas import MESSAGES
from tests.helpers import (
    STAGING_SCHEMA,
    assert_same_rows,
    body,
    collect_dicts,
    make_df,
    message,
    staged,
    collect_tuples,
)


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        MESSAGES,
        [message(message_id, p) for message_id, p in enumerate(payloads)],
    )


def make_fetches_df(spark, bodies):
    return make_df(spark, "fetch_id bigint, body string", list(enumerate(bodies)))


def strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def count_if_records(value):
    is_record_array = isinstance(value, list) and all(
        v is None or isinstance(v, dict) for v in value
    )
    return len(value) if is_record_array else None


def damaged(text):
    """Yield variants of the text with a truncation, deletion or insertion at each position."""
    for pos in range(len(text) + 1):
        yield text[:pos]
        yield text[:pos] + text[pos + 1 :]
        yield from (text[:pos] + char + text[pos:] for char in '{}[]",:\\1 ')


def test_parses_only_valid_record_arrays_and_single_objects(spark):
    valid_counts = {
        b"[]": 0,
        b"[null]": 1,
        b"\n {}": 1,
        b' [{}, null, {"id": [1]}] ': 3,
    }
    invalid_payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"oops",
        b"[{}",
        b"[{}] x",
        b"[{}][]",
        b"{},{}",
        b"[[]]",
    ]
    invalid_payloads += [
        b"[{},1]",
        b'[""]',
        b"[{},]",
        b"[{'a':1}]",
        b'[{"a":NaN}]',
        b'[{"a":"\xff"}]',
    ]
    expected = valid_counts | dict.fromkeys(invalid_payloads)
    counts_df = with_parsed_records(
        make_messages_df(spark, expected), DRUG_RECORD
    ).select("message_id", array_size("records"))
    assert collect_tuples(counts_df) == list(enumerate(expected.values()))


@pytest.mark.parametrize(
    "fields", [DRUG_RECORD.columns, ["sodangky"], []], ids=["all", "one", "none"]
)
def test_malformed_payload_handling_matches_strict_parser(spark, fields):
    payloads = list(
        damaged(
            '[{"soDangKy":"a\\"b","idThuoc":1.50,"x":{"y":[2]}},null,{"dotCap":{"z":1e3}}]'
        )
    )
    payloads += damaged('{"soDangKy":"a","tenThuoc":[true]}')
    values = map(strict_json, payloads)
    expected = [
        1 if isinstance(value, dict) else count_if_records(value) for value in values
    ]
    parsed_df = with_parsed_records(
        make_messages_df(spark, map(str.encode, payloads)), DRUG_RECORD.only(*fields)
    )
    actual = collect_tuples(parsed_df.select("message_id", array_size("records")))
    assert [
        payloads[message_id]
        for message_id, size in actual
        if size != expected[message_id]
    ] == []


def test_malformed_body_handling_matches_strict_parser(spark):
    item = {
        "id": 2.5,
        "congTyDangKy": {"nuocDangKy": "x", "u": [1]},
        "congTySanXuat": [],
        "z": "é",
    }
    bodies = list(
        damaged(
            json.dumps(
                {"result": {"items": [item, None, {}], "totalCount": 3}, "ok": 1}
            )
        )
    )

    def expected_count(text):
        try:
            return count_if_records(strict_json(text)["result"]["items"])
        except (TypeError, KeyError):
            return None

    parsed_df = with_items(with_item_count(make_fetches_df(spark, bodies)), DRUG_RECORD)
    actual = collect_tuples(parsed_df.select("body", "item_count", array_size("items")))
    assert [
        text
        for text, count, size in actual
        if not count == size == expected_count(text)
    ] == []


def test_recovery_returns_all_complete_records_before_truncation(spark):
    records = [None, {"soDangKy": 'ệ"},{'}, None, {"soDangKy": "😀\\", "tags": [1]}]
    records += [
        {"soDangKy": "b", "x": {"y": [{"z": None}, []]}},
        {"soDangKy": "c"},
        None,
    ]
    encoded = [json.dumps(record, ensure_ascii=False).encode() for record in records]
    end_offsets = [
        len(b"[" + b", ".join(encoded[: pos + 1])) for pos in range(len(encoded))
    ]
    payload = b"[" + b", ".join(encoded) + b"]"
    truncated_df = make_messages_df(
        spark, [payload[:length] for length in range(len(payload) + 1)]
    )
    recovered_df = decode(
        recover_truncated_messages(truncated_df, DRUG_RECORD), DRUG_RECORD
    )
    assert collect_tuples(recovered_df, "message_id", "pos", "sodangky") == [
        (length, pos, record and record["soDangKy"])
        for length in range(len(payload))
        for pos, record in enumerate(records)
        if end_offsets[pos] <= length
    ]


def test_recovery_stops_at_first_parse_error(spark):
    nested = b'{"x":' * 200 + b"1" + b"}" * 200
    recoverable = {
        b"[{}, oops, {}, {": b"[{}]",
        b"[{}] [{}, {": b"[{}]",
        b"[%s,{" % nested: b"[%s]" % nested,
    }
    unrecoverable = [None, b"", b"[", b'{"a":{},', b"x[{},", b"[,{},", b"[[{}],"]
    recovered_df = recover_truncated_messages(
        make_messages_df(spark, [*recoverable, *unrecoverable]), DRUG_RECORD
    )
    assert collect_tuples(recovered_df, "message_id", "payload") == list(
        enumerate(recoverable.values())
    )


@pytest.mark.parametrize("fields", [DRUG_RECORD.columns, []], ids=["all", "none"])
def test_injected_json_cannot_escape_parser_wrapper(spark, fields):
    suffixes = [
        '],"x":[1',
        ' ] ,\n"x":[',
        '],"frame_closed":true} junk',
        '],"values":[[{}]',
        "]}",
    ]
    payloads = [
        f'[{{"soDangKy":"a","l":[1],"m":2}}]{suffix}'.encode()
        for suffix in ["", *suffixes]
    ]
    bodies = [
        f'{{"result":{{"items":[{{}}],"n":1}}}}{suffix}' for suffix in ["", *suffixes]
    ]
    layout = DRUG_RECORD.only(*fields)
    valid_messages_df = with_parsed_records(
        make_messages_df(spark, payloads), layout
    ).where("records IS NOT NULL")
    valid_fetches_df = with_items(make_fetches_df(spark, bodies), layout).where(
        "items IS NOT NULL"
    )
    assert (
        collect_tuples(valid_messages_df, "message_id")
        == collect_tuples(valid_fetches_df, "fetch_id")
        == [(0,)]
    )
    invalid_df = find_invalid_messages(make_messages_df(spark, payloads), DRUG_RECORD)
    assert collect_tuples(invalid_df, "faults.reason") == [(["unreadable"],)] * len(
        suffixes
    )


def test_leaf_fields_preserve_raw_json_text(spark):
    leaves = [
        '{"mg":1.50}',
        "[1.50,2e3]",
        "-0",
        "-0.0",
        "1E+2",
        "9" * 30,
        "[]",
        "false",
    ]
    leaves += ['{ "hamLuong" : [ "]\\"}", "\\u1ec7é" ] }', "[" * 50 + "]" * 50]
    json_objects = [
        f'{{"x":[1.0],"hamLuong" :{leaf},"tuoiTho":{leaf}}}' for leaf in leaves
    ]
    bodies = [
        f'{{"result":{{"items":[{{"thongTinThuocCoBan":{obj}}}]}}}}'
        for obj in json_objects
    ]
    records_df = explode_records(
        make_messages_df(spark, map(str.encode, json_objects)), DRUG_RECORD
    )
    items_df = flatten(
        explode_items(make_fetches_df(spark, bodies), DRUG_RECORD, []), DRUG_RECORD
    )
    for df in (records_df, items_df):
        assert collect_tuples(df, "hamluong", "tuoitho") == sorted(zip(leaves, leaves))


def test_non_string_values_are_read_as_json_text(spark):
    payload = (
        b'{"idThuoc": 12345678.0, "congTyDangKyId": 1e3, "hamLuong" : 1.50, "dotCap": true,'
        b' "dongGoi": "a\\": 1.50,", "tenThuoc": "\\u1ec7", "TenThuoc": "other", "SODANGKY": "K"}'
    )
    columns = [
        "idthuoc",
        "congtydangkyid",
        "hamluong",
        "dotcap",
        "donggoi",
        "tenthuoc",
        "sodangky",
    ]
    expected_strings = ("1.50", "true", 'a": 1.50,', "ệ", None)
    messages_df = make_messages_df(spark, [payload])
    assert collect_tuples(explode_records(messages_df, DRUG_RECORD), *columns) == [
        ("12345678.0", "1e3", *expected_strings)
    ]
    assert collect_tuples(decode(messages_df, DRUG_RECORD), *columns) == [
        (12345678, None, *expected_strings)
    ]


def test_flattens_and_casts_nested_item(spark):
    item = {
        "id": 101,
        "congTyDangKy": "no object",
        "congTySanXuat": {"diaChiSanXuat": "2 Phố Mẫu", "nuocSanXuat": "Việt Nam"},
        "thongTinDangKyThuoc": {"ngayCapSoDangKy": "10/01/2025"},
        "thongTinRutSoDangKy": {"urlCongVanRutSoDangKy": "letter.pdf"},
        "thongTinThuocCoBan": {"tieuChuanId": 3},
        "lastModificationTime": "2025-03-01T10:00:00.1234567+07:00",
    }
    items_df = explode_items(make_fetches_df(spark, [body(item)]), DRUG_RECORD, keep=[])
    [record] = collect_dicts(cast_types(flatten(items_df, DRUG_RECORD), DRUG_RECORD))
    assert list(record) == DRUG_RECORD.columns
    assert {name: value for name, value in record.items() if value is not None} == {
        "idthuoc": 101,
        "diachisanxuat": "2 Phố Mẫu",
        "nuocsanxuat": "Việt Nam",
        "fulladdress": "2 Phố Mẫu, Việt Nam",
        "thongtinrutsodangky": "letter.pdf",
        "tieuchuanid": "3",
        "lastmodificationtime": datetime(2025, 3, 1, 3, 0, 0, 123456),
    }


def test_total_count_must_be_json_integer(spark):
    counts = ["7", '"7"', "7.0", "null", "[7]", "9" * 30]
    bodies = [
        f'{{"result":{{"totalCount":{count},"items":[null]}}}}' for count in counts
    ]
    items_df = explode_items(
        make_fetches_df(spark, bodies), DRUG_RECORD, keep=["fetch_id"]
    )
    assert collect_tuples(items_df, "fetch_id", "total_count") == list(
        enumerate([7, *[None] * 5])
    )


def test_plan_offsets_includes_one_extra_page(spark):
    counts = [0, 1, 200, 250, 250_000, -1, None]
    offsets_df = plan_offsets(
        make_df(spark, "run_id bigint, total_count bigint", list(enumerate(counts)))
    )
    expected = [
        (run_id, offset)
        for run_id, n in enumerate(counts[:5])
        for offset in range(0, n + 100, 100)
    ]
    assert collect_tuples(offsets_df) == expected


def test_schema_drift_handles_json_like_strings(spark):
    first_item = {
        "id": '": 5, "x',
        'a"1': -1.5e-7,
        "n": {"deep": {"er": 1}, "t": False},
        "l": ["{", 1],
    }
    second_item = {"id": 0, "n": "{}", "n.t": None}
    drift_df = detect_schema_drift(
        make_fetches_df(
            spark, [body(first_item, None), body(second_item)[:-1], body(second_item)]
        ),
        DRUG_RECORD,
    )
    assert collect_tuples(drift_df) == [
        ('a"1', "number", 1, 1, 0, False),
        ("id", "number", 1, 0, 2, True),
        ("id", "string", 1, 0, 0, True),
        ("l", "array", 1, 1, 0, False),
        ("n", "object", 1, 0, 0, False),
        ("n", "string", 1, 0, 2, False),
        ("n.deep", "object", 1, 1, 0, False),
        ("n.t", "boolean", 1, 0, 0, False),
        ("n.t", "null", 1, 0, 2, False),
    ]


FIELD_VALUES = st.fixed_dictionaries(
    {
        "idthuoc": st.none() | st.integers(-(2**31), 2**31 - 1),
        "tenthuoc": st.none() | st.text(),
        "donggoi": st.text('"\\:, 1.e}\n😀ệ'),
        "creationtime": st.none() | st.datetimes(),
    }
)


@settings(max_examples=5, deadline=None)
@given(st.lists(FIELD_VALUES, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, records):
    staging_df = make_df(
        spark,
        STAGING_SCHEMA,
        [staged(n, "K", **fields) for n, fields in enumerate(records)],
    )
    pages_df = encode_pages(
        staging_df, DRUG_RECORD, page=["batch_id"], order="arrival_id"
    )
    decoded_df = decode(
        pages_df.select(col("payload").cast("binary")), DRUG_RECORD, keep=[]
    )
    expected_df = staging_df.select(
        col("arrival_id").cast("int").alias("pos"), *DRUG_RECORD.columns
    )
    assert_same_rows(decoded_df.toArrow(), expected_df.toArrow())


def test_republished_pages_decode_to_original_registry(spark, data_root, either_scale):
    data_dir = str(data_root / "sf0.01")
    registry_df = Dataset(spark, data_dir).registry().select(DRUG_RECORD.columns)
    pages_df = republish_registry_pages(spark, data_dir)

    keys = sorted(key for (key,) in collect_tuples(registry_df, "sodangky"))
    chunks = [keys[start : start + 100] for start in range(0, len(keys), 100)]
    pages = collect_tuples(pages_df)
    assert [page[:4] for page in pages] == [
        (n, len(c), c[0], c[-1]) for n, c in enumerate(chunks)
    ]
    json_names = [field.json_name for field in DRUG_RECORD.fields]
    for (*_, payload), chunk in zip(pages, chunks, strict=True):
        assert [record["soDangKy"] for record in json.loads(payload)] == chunk
        assert all(list(record) == json_names for record in json.loads(payload))
        assert not payload.isascii()
    decoded_df = decode(
        pages_df.select(col("payload").cast("binary")), DRUG_RECORD, keep=[]
    )
    assert_same_rows(decoded_df.drop("pos").toArrow(), registry_df.toArrow())
