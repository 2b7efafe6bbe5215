"""All keys, passwords and digests in this module are fake test data."""

import hashlib
import random
import re
import string
import uuid

import pytest
from rxmirror.llm.secret_scan import (
    BASE_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from rxmirror.llm.vocabulary import read_byte_ranks
from tests.helpers import collect_dicts, make_df, query, collect_tuples
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FAKE_API_KEY = "q7Zr2LxV9mWk4TbY8nJc3HsD"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_HEX_SECRET = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def found_in():
    scanner = SecretScanner(read_byte_ranks(), BASE_RULES, 20, 1.9)
    return lambda text: [
        (kind, text[start:end]) for kind, start, end in scanner.scan(text)[0]
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂 PassWord\' : "hunter22"', [("assign", "hunter22")]),
        ("my_API_KEY=abc.def apikey:short", [("assign", "abc.def")]),
        ("token:token:abcdefg", []),
        ("ſecret=abcdefg token\t=abcdefg", []),
        (
            f"x{FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:-1]}",
            [("access", FAKE_AWS_ACCESS_KEY)],
        ),
        (f"{FAKE_HEX_SECRET[:-1]} g{FAKE_HEX_SECRET}.", [("hex", FAKE_HEX_SECRET)]),
        (
            f"secret={FAKE_HEX_SECRET}",
            [("assign", FAKE_HEX_SECRET), ("hex", FAKE_HEX_SECRET)],
        ),
        (
            f"send {FAKE_API_KEY}, token={FAKE_API_KEY}",
            [("random", FAKE_API_KEY), ("assign", FAKE_API_KEY)],
        ),
    ],
)
def test_rules_report_expected_matches(found_in, text, expected):
    matches = [
        span
        for span in found_in(text)
        if span[0] != "random" or span[1] == FAKE_API_KEY
    ]
    assert matches == expected


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
    ],
)
def test_detects_random_strings_without_keyword_context(found_in, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 60))) for _ in range(300)]
    num_detected = sum(("random", key) in found_in(f"see {key} there") for key in keys)
    assert num_detected >= 0.95 * len(keys)


@pytest.mark.parametrize(
    "text",
    [
        str(uuid.UUID(int=0x9F1C2B7E4D3A48F6B05E7C81D2A96E34)),
        hashlib.sha256(b"x").hexdigest().upper(),
        f"sha384-{FAKE_API_KEY}{FAKE_API_KEY}",
        f"checksum: {FAKE_API_KEY}",
        f"data:image/png;base64,{FAKE_API_KEY}",
        "AbstractSingletonProxyFactoryBean get_or_create_session_v2 XML_HTTP_REQUEST_TIMEOUT",
        "/usr/lib/x86_64-linux-gnu/libssl 2025-06-30T12-00-00-000001Z 4111-1111-1111-1111-0000",
        "Donaudampfschifffahrtsgesellschaft internationalisation",
        generate_text(1, 2000),
    ],
)
def test_does_not_flag_digests_identifiers_or_prose(found_in, text):
    assert found_in(text) == []


def test_scans_edge_case_rows_without_truncation(spark):
    filler = generate_text(4, 100_000) + " " + "zy" * 200_000 + "Q "
    rows = edge_case_rows(filler + FAKE_API_KEY)
    actual = collect_dicts(
        find_secrets(with_conflicting_columns(documents(spark, rows)))
    )
    trailing_secret = {
        "kind": "random",
        "start": len(filler),
        "end": len(filler + FAKE_API_KEY),
    }
    assert [row["secrets"] for row in actual] == [
        [trailing_secret] if n == -1 else [] for n, _ in rows
    ]
    assert collect_dicts(find_secrets(documents(spark, []))) == []


def test_redaction_masks_overlapping_secrets_once(spark):
    texts = [
        f"🙂 token={FAKE_HEX_SECRET} and {FAKE_API_KEY}!",
        FAKE_API_KEY,
        "clean",
        None,
    ]
    redacted_df = find_secrets(make_numbered_documents(spark, texts)).select(
        "doc_id", redact_secrets("text", "secrets", "*")
    )
    assert [text for _, text in collect_tuples(redacted_df)] == [
        "🙂 token=* and *!",
        "*",
        "clean",
        "",
    ]


def test_redacts_all_secrets_in_long_text(spark):
    num_lines = 100_000
    scanned_df = find_secrets(
        make_numbered_documents(spark, [f"é token={FAKE_HEX_SECRET}\n" * num_lines])
    )
    assert collect_tuples(
        scanned_df.select(redact_secrets("text", "secrets", "*"))
    ) == [("é token=*\n" * num_lines,)]


def test_redaction_returns_null_for_unscanned_text(spark):
    schema = "text string, secrets array<struct<kind: string, start: int, end: int>>"
    unscanned_df = make_df(spark, schema, [(f"token={FAKE_API_KEY}", None)])
    assert collect_tuples(unscanned_df.select(redact_secrets("text", "secrets"))) == [
        (None,)
    ]
