import random
import re

from pyspark.sql import functions as F

from taskloom.llm.personal_data import find_personal_data, redact_personal_data
from taskloom.llm.queries import personal_data_findings
from tests.llm.expect import assert_rows, get_executed_plan, summarize_spans

# All addresses and numbers in this file are synthetic test data.
CARD_NUMBER = "4111 1111 1111 1111"
EDGE_CASE_TEXTS = [
    "😀 a@b.c_d@e.f g@h.i.@j.k x@y",
    "1.2.3.4.5.6.7.8 256.1.1.1 000000000000255.0.00.1 99999999999999999999.1.1.1",
    f"order {CARD_NUMBER}, {CARD_NUMBER}1, 4111-1111-1111-1112, {CARD_NUMBER} {CARD_NUMBER}",
    "+1 (555) 555-0100. +1234567 +1234567890123456 version 1.2.3.4",
    "7" * 200_000 + " " + "a" * 200_000 + " a@b" + ".c" * 100_000,
    "x@example.com 10.0.0.1 " * 3_000,
]


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card(value: str) -> bool:
    digits = extract_digits(value)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    if text == EDGE_CASE_TEXTS[4]:
        # Hard-coded because the naive regexes would take quadratic time on this input.
        return [("email", 400_002, len(text))]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_findings_match_brute_force(spark, documents, folder, sample_rows, odd_rows):
    rng = random.Random(0)
    parts = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "-",
        "+",
        " ",
        "(",
        "0",
        "25",
        "300",
        "4111",
        "é",
        "b.c",
    ]
    fuzz_texts = ["".join(rng.choices(parts, k=200)) for _ in range(300)]
    rows = [
        *sample_rows,
        *odd_rows,
        *enumerate([*EDGE_CASE_TEXTS, *fuzz_texts], start=10_000),
    ]
    findings_df = personal_data_findings(
        spark, folder(documents=documents(*rows))
    ).drop("spans")
    assert_rows(
        findings_df,
        [
            (n, *summarize_spans(find_expected_spans(text), PII_DETECTORS))
            for n, text in rows
        ],
    )


def test_validates_checksums_and_adjusts_scores_by_context(documents):
    cases = {
        "10.0.0.1": [("ip", 0.7)],
        "client 10.0.0.1": [("ip", 1.0)],
        "10.0.0.1 is the latest Version": [("ip", 0.5)],
        f"client {'x' * 60} 10.0.0.1": [("ip", 0.7)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "GB83 WEST 1234 5698 7654 32": [],
        "123-45-6789": [],
        "SSN: 123-45-6789, not 666-45-6789": [("ssn", 0.7)],
        "routing 123456780, not 123456781": [("routing", 0.6)],
        "378282246310005": [],
        "Amex 378282246310005": [("short_card", 0.6)],
        "+1 (555) 555-0100": [("phone", 0.7)],
        f"+1 (555) 555-0100 {CARD_NUMBER}": [
            ("embedded_card", 0.6),
            ("national_phone", 0.6),
        ],
    }
    spans_by_id = dict(find_personal_data(documents(*cases)).collect())
    assert {
        t: [(s.kind, s.score) for s in spans_by_id[n]] for n, t in enumerate(cases)
    } == cases


def test_redaction_replaces_only_detected_spans(documents, odd_rows):
    cases = {
        f"﻿😀 {CARD_NUMBER}﻿, x@example.com": "﻿😀 [CARD]﻿, [EMAIL]",
        "ES91 2100 0418 4502 0005 1332 BIC TESTESMM": "[IBAN] BIC TESTESMM",
        "BE68539007547034 2024, GB82 WEST 1234 5698 7654 32 EUR": "[IBAN] 2024, [IBAN] EUR",
        "root@10.0.0.1.example.com!": "[EMAIL]!",
        "+1 22.33.44.55@example.com.": "[PHONE].",
        EDGE_CASE_TEXTS[5]: "[EMAIL] [IP] " * 3_000,
    }
    redacted = redact_personal_data(documents(*cases, *odd_rows))
    expected = documents(*cases.values(), *odd_rows)
    assert redacted.columns == expected.columns
    assert_rows(redacted, map(tuple, expected.collect()))


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(redact_personal_data(docs))
    )
    assert redact_personal_data(docs.where(F.col("doc_id") < 0)).collect() == []
