"""Regex extraction of confirmed and candidate PII spans.

Every pattern runs in linear time and constant stack space: quantifiers are possessive, and a match
is attempted only at the start of a run of characters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    forall,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from sellerhouse.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 32

_LOCAL_PART = "[A-Za-z0-9._%+-]"
# PII kinds confirmed by regex and validation alone. An email may start where the previous one ends.
BASE_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL_PART})|\G){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# PII kinds that must be confirmed by labeler votes.
VOTED_KINDS = (
    "account",
    "identity",
    "birthdate",
    "telephone",
    "secret",
    "address",
    "name",
)
KINDS = (*BASE_PATTERNS, *VOTED_KINDS)

# High-recall patterns for candidate spans: numbers, codes, assigned values, capitalised words.
_NUMBER = r"[(0-9](?<![\w+].)(?:[0-9]{8,}+|[0-9]{0,7}+(?:[ ()./-]{1,2}[0-9]{1,8}+(?![0-9])){1,6}+)(?!\w)"
_CODE = r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{15,}+"
_ASSIGNMENT = r"""[=:] ?["']?"""
_ASSIGNED_VALUE = rf"""{_ASSIGNMENT}(?!//)[^\s"',;]{{6,}}+"""
_CAPITALISED = r"[0-9\p{Lu}](?<![\p{L}0-9].)(?:[0-9]{0,4}+ \p{Lu})?\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}+"

_MATCHES_TYPE = (
    "array<struct<start: int, end: int, value: string, before: string, after: string>>"
)


def base_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches that pass validation, for each base kind.

    IP octets must be at most 255, a card must have 16 to 19 digits and pass the Luhn check, and a
    phone number must have 8 to 15 digits. Invalid matches are dropped and not rescanned.
    """
    validators = {
        "email": lambda value: lit(True),
        "ip": lambda value: forall(
            split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        "card": lambda value: digit_count(value).between(16, 19) & passes_luhn(value),
        "phone": lambda value: digit_count(value).between(8, 15),
    }

    def find_spans(kind: str) -> Column:
        search_text = when(text.contains("@"), text) if kind == "email" else text
        return _spans(
            search_text,
            BASE_PATTERNS[kind],
            lambda value: when(validators[kind](value), kind),
        )

    return concat(*map(find_spans, BASE_PATTERNS))


def candidate_spans(text: Column) -> Column:
    """Return candidate spans for the ``VOTED_KINDS``. Spans may overlap."""

    def classify_number(value: Column) -> Column:
        return (
            when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), "identity")
            .when(
                value.rlike(r"^(\d\d?[./-]\d\d?[./-]\d{4}|\d{4}-\d\d-\d\d)$"),
                "birthdate",
            )
            .when(digit_count(value).between(13, 19), "account")
            .when(digit_count(value).between(7, 12), "telephone")
        )

    def classify_code(value: Column) -> Column:
        return when(value.rlike(r"^[A-Z]{2}\d\d[A-Z0-9]{11,30}$"), "account").otherwise(
            "secret"
        )

    def classify_words(value: Column) -> Column:
        return when(value.rlike(r"^\d"), "address").otherwise("name")

    def strip_assignment_prefix(span: Column) -> Column:
        prefix = regexp_extract(span["value"], f"^{_ASSIGNMENT}", 0)
        return (
            span.withField("start", span["start"] + length(prefix))
            .withField("value", substr(span["value"], length(prefix) + 1))
            .withField("before", concat(span["before"], prefix))
        )

    return concat(
        _spans(text, _NUMBER, classify_number),
        _spans(when(text.rlike("[0-9]"), text), _CODE, classify_code),
        transform(
            _spans(text, _ASSIGNED_VALUE, lambda value: lit("secret")),
            strip_assignment_prefix,
        ),
        _spans(text, _CAPITALISED, classify_words),
    )


def digit_count(value: Column) -> Column:
    """Count the ASCII digits in a value."""
    return length(_digits(value))


def passes_luhn(value: Column) -> Column:
    """Return whether the value's digits pass the Luhn check. Requires at least one digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_digits(value)), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _spans(text: Column, pattern: str, classify: Callable[[Column], Column]) -> Column:
    """Return the matches to which ``classify`` assigns a non-null ``kind``."""
    classified_spans = transform(
        _matches(text, pattern),
        lambda span: span.withField("kind", classify(span["value"])),
    )
    return F.filter(classified_spans, lambda span: span["kind"].isNotNull())


def _matches(text: Column, pattern: str) -> Column:
    """Return every match with its code point offsets and context. Null text has no matches.

    Spark has no function for these offsets, so they are a prefix sum of match and gap lengths.
    """
    width = lit(CONTEXT_CHARS)

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda left, right: left + right),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(concat_ws("", get(values, i - 1), gaps[i]), width).alias(
                    "before"
                ),
                F.left(concat_ws("", gaps[i + 1], get(values, i + 1)), width).alias(
                    "after"
                ),
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(array().cast(_MATCHES_TYPE))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
