"""Labeled sentences with synthetic PII and hard negatives, for training when no annotated corpus is available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.encoding import typed_literal
from holdfast.llm.expressions import named_struct
from holdfast.llm.pii_candidates import CUES, NON_PII_CUES, UNITS

# In a template, # is a digit, ? a letter and * a hex digit. The hard-coded numbers are published test values.
PLACEHOLDERS = {
    "#": "0123456789",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "*": "0123456789abcdef",
}
UNAMBIGUOUS_PII_TEMPLATES = {
    "email": [
        "?????.????@?????.com",
        "????##@????.org",
        "????? [at] ????? [dot] com",
        "??????(at)????(dot)org",
    ],
    "ip": [
        "1##.##.#.1##",
        "##.1##.##.#",
        "2001:db8:****:***::****",
        "2001:db8:****:****:****:****:****:****",
    ],
    "card": [
        "4111 1111 1111 1111",
        "5555-5555-5555-4444",
        "4012888888881881",
        "4242.4242.4242.4242",
    ],
    "phone": [
        "+1 (###) ###-####",
        "+49 ## #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ],
    "iban": [
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
        "NL91 ABNA 0417 1643 00",
    ],
    "national_id": ["###-##-####"],
}
CONTEXTUAL_PII_TEMPLATES = {
    "email": ["???? at ????? dot com", "??????? at ??? dot ?? dot ??"],
    "card": ["#### #### #### ####", "################", "####-####-####-####"],
    "phone": ["### ### ####", "0## #######", "0#/### ###", "0## #### ####"],
    "iban": ["DE## #### #### #### #### ##", "AT##################"],
    "national_id": ["#########", "### ## ####"],
    "birth_date": ["19##-0#-1#", "1#/0#/19##", "2#.0#.19##", "#/#/19##"],
}
NON_PII_TEMPLATES = [
    "#.#.#",
    "#.##.####",
    "##",
    "####",
    "######",
    "### ### ###",
    "1#:3#:2#",
    "978-#-###-#####",
    "+#.##",
]
NEUTRAL_WORDS = ["", "and", "it was", "see", "then", "with", "on", "le", "und", "con"]


def generate_synthetic_examples(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Deterministically generate `count` sentences with doc_id, text and ground-truth `spans` (kind, start, end)."""
    neutral, specs = NEUTRAL_WORDS, []
    for kind, templates in UNAMBIGUOUS_PII_TEMPLATES.items():
        specs += [
            (kind, template, CUES[kind] + neutral, neutral) for template in templates
        ]
    for kind, templates in CONTEXTUAL_PII_TEMPLATES.items():
        specs += [(kind, template, CUES[kind], neutral) for template in templates]
        specs += [
            (None, template, NON_PII_CUES + neutral, UNITS + neutral)
            for template in templates
        ]
    specs += [
        (None, template, NON_PII_CUES, UNITS + neutral)
        for template in ("###-###-####", "###-##-####")
    ]
    specs += [
        (
            None,
            template,
            [*NON_PII_CUES, *neutral, "card", "call", "host"],
            UNITS + neutral,
        )
        for template in NON_PII_TEMPLATES
    ]
    spec_array = typed_literal(
        [dict(zip(["kind", "form", "leads", "tails"], spec)) for spec in specs],
        "array<struct<kind: string, form: string, leads: array<string>, tails: array<string>>>",
    )

    def pick(choices: Column, salt: Column | str) -> Column:
        return choices[F.pmod(F.xxhash64("id", F.lit(salt)), F.size(choices))]

    alphabets = typed_literal(
        {symbol: list(chars) for symbol, chars in PLACEHOLDERS.items()},
        "map<string, array<string>>",
    )
    value_chars = F.transform(
        F.split("form", ""),
        lambda char, i: pick(F.coalesce(alphabets[char], F.array(char)), i),
    )
    sentences = (
        spark.range(0, count, numPartitions=1)
        .select("id", F.inline(F.array(pick(spec_array, "recipe"))))
        .withColumn(
            "lead",
            F.concat(
                pick(F.col("leads"), "lead"), pick(F.lit([" ", ": ", " is "]), "link")
            ),
        )
        .withColumn(
            "tail",
            F.concat(
                pick(F.lit([" ", ", ", ". "]), "pause"), pick(F.col("tails"), "tail")
            ),
        )
    )
    span = named_struct(
        kind=F.col("kind"),
        start=F.length("lead"),
        end=F.length("lead") + F.length("form"),
    )
    return sentences.select(
        F.col("id").alias("doc_id"),
        F.concat("lead", F.array_join(value_chars, ""), "tail").alias("text"),
        F.array_compact(F.array(F.when(F.isnotnull("kind"), span))).alias("spans"),
    )
