"""All credentials in these tests are fake; most come from a seeded random generator."""

import hashlib
import random
import string

from tests.llm.support import create_documents_df, random_text, with_conflicting_columns
from tests.support import collect_records
from tickspark.llm import jobs, secret_scan

ACCESS_ID = "AKIA" + "MADEUP0000000000"
HEX_KEY = hashlib.sha1(b"made up").hexdigest()


def scan_text(text: str, words: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    (spans,) = secret_scan.scan(words, secret_scan.MIN_NOVELTY, [text])
    return [(span.kind, text[span.start : span.end]) for span in spans]


def random_key(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))
    )


def test_detects_known_secret_patterns():
    text = f"😀 PassWord : 'hunter22' token=short api_key=\"{HEX_KEY}\" x{ACCESS_ID}"
    text += f" AKIA123 {HEX_KEY[:31]} ſecret=12345678"
    assert scan_text(text) == [
        ("assign", "hunter22"),
        ("assign", HEX_KEY),
        ("hex", HEX_KEY),
        ("access", ACCESS_ID),
    ]


def test_rejected_match_still_consumes_input():
    assert scan_text("token=secret: abcdefgh") == []


def test_flags_random_strings_after_sensitive_keyword_as_novel():
    rng = random.Random(1)
    templates = [
        "Authorization: Bearer {}",
        "private_key = '{}'",
        "db://admin:{}@host",
        "the passphrase is {0}, so {0}",
    ]
    detected_count = 0
    for _ in range(200):
        key = random_key(rng)
        text = f"{random_text(rng, rng.randint(0, 20))}\n{rng.choice(templates).format(key)}\n{random_text(rng, rng.randint(0, 20))}"
        detected_count += ("novel", key) in scan_text(text)
    assert detected_count >= 196


def test_ignores_predictable_strings_and_strings_without_sensitive_keyword():
    lines = [
        "auth = DefaultCredentialsProviderFactory()",
        "key_file = '/etc/application/settings/production'",
        "Authorization: Bearer YOUR_ACCESS_TOKEN_HERE",
        "key: xxxxxxxxxxxxxxxxxxxxxxxx1x",
        "key: 0123456789abcdefghijklmnop",
        "session: a1B2a1B2a1B2a1B2a1B2a1B2a1B2",
        f"the picture is at {random_key(random.Random(2))}",
    ]
    assert [line for line in lines if scan_text(line)] == []


def test_ignores_identifiers_built_from_corpus_words_or_surrounding_code(spark):
    identifier = "quorvex2blimthar4wozzlefump"
    assert scan_text(f"key = {identifier}") == [("novel", identifier)]
    assert (
        scan_text(
            f"class quorvex2blimthar(blimthar4wozzlefump): pass\nkey = {identifier}"
        )
        == []
    )
    docs = create_documents_df(
        spark,
        [(n, f"auth quorvex_blimthar Wozzlefump {HEX_KEY}") for n in range(3)]
        + [(4, "plain")] * 2,
    )
    words = secret_scan.find_top_identifier_words(docs)
    assert words == ["auth", "blimthar", "quorvex", "wozzlefump"]
    assert scan_text(f"key = {identifier}", words) == []


def test_edge_case_rows(spark):
    long_text = "word " * 400_000 + "token=abcdefgh"
    rows = [(1, None), (2, ""), (None, HEX_KEY), (3, long_text), (3, long_text)]
    scanned = collect_records(
        secret_scan.find_secrets(
            with_conflicting_columns(create_documents_df(spark, rows)), []
        )
    )
    span_ends = [
        (row["doc_id"], [span["end"] for span in row["spans"]]) for row in scanned
    ]
    assert span_ends == [
        (1, []),
        (2, []),
        (None, [40]),
        (3, [len(long_text)]),
        (3, [len(long_text)]),
    ]
    empty_df = create_documents_df(spark, [])
    assert secret_scan.find_secrets(
        empty_df, secret_scan.find_top_identifier_words(empty_df)
    ).isEmpty()


def test_report(spark, tmp_path):
    text = f"é token={HEX_KEY} Bearer Zq8Lw3Xv9Tb2Nc7Rk5Yh"
    create_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:2:48,hex:8:48"
    assert sorted(
        map(tuple, jobs.document_secrets(spark, str(tmp_path)).collect())
    ) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + ",novel:56:76",
            1,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
    ]


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    expected = {
        "token=abcdefgh": "assign:0:14",
        "password = abcdefg": "",
        "😀 'db_PassWord' : 'hunter22', apikey=12345678": "assign:6:27,assign:30:45",
        f"secret: {ACCESS_ID}": "assign:0:28,access:8:28",
        f"{HEX_KEY}api_key={HEX_KEY}": "hex:0:41,assign:40:88,hex:48:88",
    }
    create_documents_df(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = sorted(jobs.document_secrets(spark, str(tmp_path)).collect())
    assert [(row.spans, row.base_sha256) for row in report] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]
