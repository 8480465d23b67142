import re

from pyspark.sql import functions as F

from taskloom.llm.queries import secret_findings
from taskloom.llm.secret_scan import BASE_RULES, ScanLedger, SecretRule, scan_history
from taskloom.llm.spans import format_spans, mask_spans
from tests.llm.expect import assert_rows, sha256, summarize_spans

# All credentials in this file are fake test data.
HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
EDGE_CASE_TEXTS = [
    f'😀 PassWord\' :  "{HEX}" and {ACCESS_KEY}, {ACCESS_KEY[:-1]}',
    "token=token: abcdefg apikey=12345 API_KEY=123456 ſecret=123456 toKen=123456",
    f"{HEX[:23]} {HEX[:24]} AKIAAKIA{'0' * 24}",
    f"secret={HEX} " * 5_000,
    "a" * 300_000,
]
PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def find_expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    length_rules = {"assign": (2, 6), "access": (0, 20), "hex": (0, 24)}
    spans = [
        (kind, *match.span())
        for kind, (group, min_length) in length_rules.items()
        for match in re.finditer(PATTERNS[kind], text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_findings_match_brute_force(spark, documents, folder, sample_rows, odd_rows):
    rows = [*sample_rows, *odd_rows, *enumerate(EDGE_CASE_TEXTS, start=10_000)]
    findings = secret_findings(spark, folder(documents=documents(*rows))).drop("spans")
    assert_rows(
        findings,
        [
            (n, *summarize_spans(find_expected_spans(text), PATTERNS))
            for n, text in rows
        ],
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, out):
    leaked_text = f"key {HEX}"
    clean_text = "nothing here"
    new_text = "pin 1234"
    history = [
        ("a.py", 1, leaked_text),
        ("a.py", 2, clean_text),
        ("copy.py", 2, leaked_text),
    ]

    def scan(versions: list[tuple], *rules: SecretRule) -> dict:
        df = spark.createDataFrame(versions, "path string, revision int, text string")
        findings = scan_history(df, ScanLedger(spark, out), ["path", "revision"], rules)
        formatted = findings.select("path", "revision", format_spans(F.col("secrets")))
        return {
            (path, revision): spans
            for path, revision, spans in formatted.collect()
            if spans
        }

    hex_rule = BASE_RULES[2]
    pin = SecretRule("pin", "pin [0-9]")
    longer_pin = SecretRule("pin", "pin [0-9]+")
    leaks = {("a.py", 1): "hex:4:36", ("copy.py", 2): "hex:4:36"}
    assert scan(history, hex_rule) == leaks
    history.append(("b.py", 3, new_text))
    assert scan(history, hex_rule, pin) == leaks | {("b.py", 3): "pin:0:5"}
    assert scan(history[-1:], longer_pin) == {("b.py", 3): "pin:0:8"}
    assert scan(history, hex_rule) == leaks

    scans = (
        ScanLedger(spark, out).entries().select("blob_id", F.explode("rule_versions"))
    )
    expected = [
        (sha256(t), rule.version)
        for t in (leaked_text, clean_text, new_text)
        for rule in (hex_rule, pin)
    ]
    assert_rows(scans, [*expected, (sha256(new_text), longer_pin.version)])


def test_detects_and_masks_known_formats_without_broadcast(
    spark, documents, monkeypatch
):
    monkeypatch.setattr("taskloom.llm.secret_scan.MAX_BROADCAST_BLOBS", 0)
    secrets = {
        "PRIVATE_KEY": "-----BEGIN RSA PRIVATE KEY-----\nTUFERQ==\n-----END RSA PRIVATE KEY-----",
        "JWT": f"eyJ{'x' * 10}.eyJ{'y' * 10}.{'z' * 20}",
        "GITHUB_TOKEN": "ghp_" + "X" * 36,
        "SLACK_TOKEN": "xoxb-" + "X" * 24,
        "GOOGLE_KEY": "AIza" + "X" * 35,
        "URL_PASSWORD": "postgres://nobody:madeup@",
    }
    docs = documents(*(f"é {secret} end" for secret in secrets.values()))
    findings = scan_history(docs, ScanLedger(spark)).join(
        docs.select("doc_id", "text"), "doc_id"
    )
    masked = findings.select(mask_spans(F.col("text"), F.col("secrets")))
    assert_rows(masked, [(f"é [{kind}] end",) for kind in secrets])


def test_empty_input_returns_no_rows(spark, documents):
    assert scan_history(documents(), ScanLedger(spark)).collect() == []
