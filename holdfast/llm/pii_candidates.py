"""Generate candidate PII spans and their classifier features using only Spark SQL functions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.expressions import let, named_struct, explode_structs
from holdfast.llm.tables import document_key

KINDS = ["email", "ip", "card", "phone", "iban", "national_id", "birth_date"]
CONTEXT_CHARS = 32

# Context keywords that precede each kind of PII, and those that precede or follow a non-PII number.
CUES = {
    "email": ["email", "mail", "contact", "write", "courriel", "correo"],
    "ip": ["ip", "ipv6", "address", "host", "client", "login"],
    "card": ["card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"],
    "phone": [
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ],
    "iban": ["iban", "account", "transfer", "konto", "compte", "cuenta"],
    "national_id": ["ssn", "social security", "taxpayer", "passport"],
    "birth_date": [
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ],
}
NON_PII_CUES = [
    "version",
    "order",
    "invoice",
    "isbn",
    "serial",
    "part",
    "ticket",
    "build",
    "total",
    "published",
]
UNITS = ["km", "kg", "eur", "usd", "people", "items", "bytes"]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"),
    )


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, digit: acc + digit)
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 7064 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the number must equal 1 modulo 97.
    """
    characters = F.split(
        F.regexp_replace(F.replace(value, F.lit(" ")), r"\A(.{4})(.*)", "$2$1"), ""
    )
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


class CandidateGenerator(NamedTuple):
    """A regex and validator for one PII kind. If `strict`, valid matches are accepted regardless of their score."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    strict: bool = False
    needs: str = "[0-9]"


# Lookbehinds and possessive quantifiers keep matching linear-time and non-recursive on arbitrarily long runs.
_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
GENERATORS = [
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        F.isnotnull,
        True,
        "@",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card, True),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        True,
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}++(?:{_DOT}{_LABEL}++)++",
        _regex_validator(r"[\[(]at"),
        needs=r"dot[ )\]]",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _regex_validator(r"\w::|(?::\w+){7}"),
    ),
    CandidateGenerator(
        "card", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])", _is_card
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        _regex_validator(r"\A(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"),
    ),
    CandidateGenerator(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        _is_iban,
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        _regex_validator("-..-"),
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<![0-9])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}(?![0-9])",
        lambda _: F.lit(False),
    ),
]


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per generator match, with columns doc, kind, start, end, certain and features.

    Each generator's matches are leftmost and disjoint, but matches from different generators may overlap. Offsets are
    in code points, computed as a running sum of the lengths of the matches and the gaps between them.
    """
    text = F.col("text")

    def find_matches(generator_index: int, generator: CandidateGenerator) -> Column:
        def add_context(values: Column, gaps: Column) -> Column:
            return F.transform(
                values,
                lambda value, index: named_struct(
                    generator=F.lit(generator_index),
                    at=index,
                    value=value,
                    skipped=F.length(gaps[index]),
                    before=F.right(gaps[index], F.lit(CONTEXT_CHARS)),
                    after=F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)),
                ),
            )

        gaps = F.split(text, generator.pattern)
        matches = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
        return let(
            matches,
            lambda values: F.when(
                F.size(values) > 0, let(gaps, lambda parts: add_context(values, parts))
            ),
        )

    def concat_non_null(arrays: list[Column]) -> Column:
        return F.flatten(F.array_compact(F.array(*arrays)))

    matches_by_prefilter = [
        F.when(
            text.rlike(prefilter),
            concat_non_null(
                [
                    find_matches(*entry)
                    for entry in enumerate(GENERATORS)
                    if entry[1].needs == prefilter
                ]
            ),
        )
        for prefilter in dict.fromkeys(generator.needs for generator in GENERATORS)
    ]
    running_window = (
        Window.partitionBy("doc", "generator")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        explode_structs(docs, concat_non_null(matches_by_prefilter), doc=document_key())
        .distinct()
        .withColumn(
            "end", F.sum(F.col("skipped") + F.length("value")).over(running_window)
        )
        .withColumn(
            "valid", _by_generator(lambda generator: generator.is_valid(F.col("value")))
        )
        .select(
            "doc",
            _by_generator(lambda generator: F.lit(generator.kind)).alias("kind"),
            (F.col("end") - F.length("value")).alias("start"),
            "end",
            (
                F.col("valid")
                & _by_generator(lambda generator: F.lit(generator.strict))
            ).alias("certain"),
            F.array(*[feature.cast("double") for feature in _features()]).alias(
                "features"
            ),
        )
    )


def _by_generator(build_expr: Callable[[CandidateGenerator], Column]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("generator") == i, build_expr(generator))
            for i, generator in enumerate(GENERATORS)
        ]
    )


def _features() -> list[Column]:
    """Return a match's format features, followed by its context features."""
    value = F.col("value")
    before = F.lower("before")
    after = F.lower("after")

    def keyword_pattern(words: list[str]) -> str:
        return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"

    return [
        F.col("generator"),
        F.col("valid"),
        F.length(value),
        *[
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]", "[A-Za-z]", " ", "-", r"\.", ":", r"[\[(]")
        ],
        _by_generator(
            lambda generator: before.rlike(keyword_pattern(CUES[generator.kind]))
        ),
        before.rlike(keyword_pattern(NON_PII_CUES)),
        after.rlike(rf"\A ?{keyword_pattern(UNITS)}"),
        before.rlike(r"(?:[\p{L}_]|[0-9][.,/-])\z")
        | after.rlike(r"\A(?:[\p{L}_]|[.,/-][0-9])"),
    ]
