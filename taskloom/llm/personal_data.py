"""Detect and redact personal data (PII).

A regular expression finds candidate spans, a validator confirms them by checksum or range, and
context keywords raise or lower their score. All processing is row-local and uses built-in Spark
functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.values import evaluate_once
from taskloom.llm.corpus import unpack_extra_columns, pack_extra_columns, text_or_empty
from taskloom.llm.spans import (
    let,
    mask_spans,
    find_matches,
    prefix_max_ends,
    with_slicer,
)

MIN_SCORE = 0.5

# Context window around a span, in characters, and the score adjustments for keywords found in it.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.3, 0.2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(F.split(digits, "").cast("array<int>"), term_fn)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(min_digits, max_digits)


def passes_luhn(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    """Return a validator for the digit count and Luhn checksum of a payment card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return F.when(index % 2 == 1, doubled).otherwise(digit)

    def validate(value: Column) -> Column:
        checksum = _digit_sum(F.reverse(_digits(value)), luhn_term)
        return has_digits(min_digits, max_digits)(value) & (checksum % 10 == 0)

    return validate


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN's length and mod-97 checksum, with letters mapped to 10 through 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def passes_routing_check(value: Column) -> Column:
    """Validate the checksum of a US bank (ABA) routing number."""
    weights = F.lit([3, 7, 1])
    return _digit_sum(value, lambda digit, index: digit * weights[index % 3]) % 10 == 0


def is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$")
    )


def is_issuable_ssn(value: Column) -> Column:
    """Check that a US Social Security number is outside the ranges that are never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of personal data: matches of `pattern` that pass `is_valid`.

    `score` is the base confidence. Nearby `supporting` keywords raise it and `doubting` keywords
    lower it; both are regex alternations. `clue` is a cheap prefilter pattern that must occur in
    every match. A fallback recognizer's spans are reported only if no other span covers them.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    doubting: str = "order|invoice|serial|tracking|isbn|sku"
    is_valid: Callable[[Column], Column] = F.isnotnull
    clue: str = "[0-9]"
    is_fallback: bool = False

    def find(self, text: Column) -> Column:
        """Return the validated spans, each with its `score`."""

        def score_span(span: Column, slicer: Callable) -> Column:
            start, end = span["start"], span["end"]
            before = slicer(start - _CONTEXT_BEFORE, start)
            after = slicer(end, end + _CONTEXT_AFTER)
            score = let(F.concat_ws(" ", before, after), self._score_in)
            return F.struct(
                start.alias("start"), end.alias("end"), score.alias("score")
            )

        def score_spans(spans: Column) -> Column:
            scored = with_slicer(
                text, lambda slicer: F.transform(spans, lambda s: score_span(s, slicer))
            )
            return F.when(F.size(spans) > 0, scored).otherwise(F.array())

        candidates = find_matches(text, self.pattern)
        return let(
            F.filter(candidates, lambda span: self.is_valid(span["value"])), score_spans
        )

    def _score_in(self, context: Column) -> Column:
        def has_keyword(keywords: str) -> Column:
            return context.rlike(rf"(?iu)(?<!\p{{L}})({keywords})(?!\p{{L}})").cast(
                "int"
            )

        score = (
            self.score
            + _SUPPORT * has_keyword(self.supporting)
            - _DOUBT * has_keyword(self.doubting)
        )
        return F.round(F.least(score, F.lit(1.0)), 2)


_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|cvv|carte|kreditkarte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|mobile|call|fax|téléphone|telefon|teléfono"

# Countries whose IBANs end with a full group of four characters, keyed by IBAN length. When a word
# like BIC follows, the length is the only way to tell where the IBAN ends.
_EVEN_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_FORMS = (
    "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{11,30}",
    *(
        f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, countries in _EVEN_IBAN_COUNTRIES.items()
    ),
    "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
)

# These score at least `MIN_SCORE` in any context. The lookbehinds and possessive quantifiers do not
# affect what matches; they keep matching linear and avoid stack overflows on long alphanumeric runs.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        supporting="e-?mail|mailto|contact|courriel|correo",
        doubting="git|ssh|scp",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        supporting="ip|ipv4|address|host|client|login",
        doubting="version|release|build|section",
        is_valid=is_ip_address,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.8, _CARD_WORDS, is_valid=passes_luhn(16, 19)
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_WORDS,
        is_valid=has_digits(8, 15),
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"\b(?:{'|'.join(_IBAN_FORMS)})\b",
        0.8,
        supporting="iban|account|bank|compte|konto|cuenta",
        is_valid=passes_mod_97,
    ),
    # The next three are prone to false positives, so they need a supporting keyword to be reported.
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        supporting="ssn|social security",
        is_valid=is_issuable_ssn,
    ),
    Recognizer(
        "routing", r"\b[0-9]{9}\b", 0.3, "routing|aba", is_valid=passes_routing_check
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        0.3,
        _CARD_WORDS,
        is_valid=passes_luhn(13, 15),
    ),
    # Fallbacks for card and phone numbers that are adjacent to other numbers or lack a country code.
    Recognizer(
        "embedded_card",
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        0.6,
        _CARD_WORDS,
        is_valid=passes_luhn(16, 16),
        is_fallback=True,
    ),
    Recognizer(
        "national_phone",
        r"(?:\+1 ?)?\([2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
        0.6,
        _PHONE_WORDS,
        is_fallback=True,
    ),
)


def _sort_spans_by(
    spans: Column, key: Callable[[Column], tuple[Column, ...]]
) -> Column:
    keyed = F.transform(
        spans, lambda span: F.struct(F.array(*key(span)), span.alias("span"))
    )
    return F.transform(F.sort_array(keyed), lambda entry: entry["span"])


def _with_findings(
    df: DataFrame, recognizers: Sequence[Recognizer], min_score: float
) -> DataFrame:
    """Add a `personal_data` column with the spans detected in the `text` column."""
    prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))
    df = evaluate_once(df, "has_clue", F.array(*map(text_or_empty().rlike, prefilters)))
    kinds = F.lit([recognizer.kind for recognizer in recognizers])
    is_fallback = F.lit([recognizer.is_fallback for recognizer in recognizers])

    def detect_spans(rank: int, recognizer: Recognizer) -> Column:
        spans = F.filter(
            recognizer.find(text_or_empty()), lambda span: span["score"] >= min_score
        )
        ranked = F.transform(spans, lambda span: span.withField("rank", F.lit(rank)))
        return F.when(
            F.col("has_clue")[prefilters.index(recognizer.clue)], ranked
        ).otherwise(F.array())

    def nullify_covered_fallback(span: Column, prev_max_end: Column) -> Column:
        return F.when(~is_fallback[span["rank"]] | (span["end"] > prev_max_end), span)

    def to_finding(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "score"))
        return F.struct(kinds[span["rank"]].alias("kind"), *fields)

    spans = F.concat(
        *(detect_spans(rank, recognizer) for rank, recognizer in enumerate(recognizers))
    )
    spans = _sort_spans_by(
        spans, lambda span: (span["start"], -span["end"], span["rank"])
    )
    spans = let(
        spans,
        lambda ordered: F.zip_with(
            ordered, prefix_max_ends(ordered), nullify_covered_fallback
        ),
    )
    spans = _sort_spans_by(
        F.filter(spans, F.isnotnull), lambda span: (span["rank"], span["start"])
    )
    return evaluate_once(df, "personal_data", F.transform(spans, to_finding))


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each document's `doc_id` and the `personal_data` spans scoring at least `min_score`.

    Each span has a `kind` and a `score`. Spans are ordered by recognizer, then by start offset.
    Spans of different kinds may overlap.

    Returns one row per input row, including duplicates and null ids; empty input gives empty
    output. Null and empty texts have no spans. Texts are never truncated. Other columns are ignored.
    """
    findings_df = _with_findings(docs.select("doc_id", "text"), recognizers, min_score)
    return findings_df.select("doc_id", "personal_data")


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans detected by `find_personal_data` with placeholders such as `[EMAIL]`.

    All rows and columns are preserved, regardless of column names. Null texts stay null. If an
    `n_chars` column exists, it is updated for texts that change.
    """
    findings_df = _with_findings(pack_extra_columns(docs), recognizers, min_score)
    redacted_df = findings_df.withColumn(
        "redacted", mask_spans(F.col("text"), F.col("personal_data"))
    )
    return unpack_extra_columns(redacted_df, docs, "redacted")
