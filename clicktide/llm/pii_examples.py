"""Synthetic labeled sentences for training a PII model before real annotations are available.

Each contains one or two random values, either PII or non-PII look-alikes, optionally preceded by a context phrase.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicktide.llm.columnar import arrow_schema
from clicktide.llm.pii import is_card_number

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Value templates and their context phrases. Placeholders: # is a digit, ^ a digit from 1 to 9, % a hex group, * a word.
# A PII template allows the empty phrase only if its values can be identified without context.
PII_TEMPLATES = (
    ("email", "*@*.com|*.*##@*.*.org|*.##@*#.*.net", "|email|write to|contact|from:"),
    (
        "email",
        "* [at] * [dot] com|*(at)*.org|*.* at * dot net|* (at) * (dot) de|*[at]*.com",
        "|email|write to|contact",
    ),
    (
        "phone",
        "(^##) ###-####|^##-###-####|^##.###.####|+^ (^##) ###-####|+^# ### #### ###",
        "|call|phone:|tel.|fax",
    ),
    (
        "phone",
        "0^ ## ## ## ##|0^## ######|^#########|^##-####|^## ### ####",
        "call me on|phone:|tel.|fax|mobile",
    ),
    ("national_id", "^##-##-####", "|ssn|social security number|taxpayer"),
    ("national_id", "^########|^## ## ####", "ssn:|social security number|passport"),
    (
        "card",
        "4### #### #### ####|5###-####-####-####|^###############|3##############",
        "|card|card number|visa:",
    ),
    ("card", "4############", "card|visa:"),
    (
        "iban",
        "DE## #### #### #### #### ##|GB##BANK##############|FR## #### #### #### #### ###",
        "|iban|bank account",
    ),
    (
        "ip",
        "1##.^#.^.1##|^#.^#.1##.^#|2001:%:%:%:%:%:%:%|2a02:%::%:%",
        "|logged in from|ip|client",
    ),
)
NON_PII_TEMPLATES = (
    (
        "20##-0^-1#|1#.0^.19##|0^-2#-20##|19##-20##|20##0^1#|20##-0^-1# 1#",
        "|on|dated|since|called on",
    ),
    (
        "^ ### ###|^##.###.###|^.######|^####.##|^# ### ### ###|^#.#########",
        "|total|price|population",
    ),
    (
        "^######|^#######|^########|^#########|^###########|^############|^###############",
        "|order|invoice|serial",
    ),
    (
        "^##-####|^###-####|978-#-###-#####-#|#-###-#####-#|^####-####|^## ### ###",
        "|isbn|sku|pages|part",
    ),
    (
        "^# ^# ^# ^# ^#|^ ^ ^ ^ ^ ^ ^ ^|19## 19## 20## 20##|^## ^# ^## ^",
        "|scores|table",
    ),
    ("^##-###-####|^###-####-####-####|^##-##-####", "order|tracking|serial|invoice"),
    ("^.#.^###.^|^#.#.^####.^##|^##.#.^###.^#", "|version|build"),
    ("1#:3#:4#|*::add|a::b::c|0#:1#:2#:1#|* at *.com", "|time|see"),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with labeled PII ``spans``. Half of the rows contain no PII."""
    rng = random.Random(seed)
    rows = [_generate_example(rng, is_personal=i % 2 == 0) for i in range(count)]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(EXAMPLE_SCHEMA))
    )


def _generate_example(rng: random.Random, is_personal: bool) -> dict:
    text = _fill_template(rng, " *" * rng.randrange(8))
    spans = []
    for _ in range(rng.choice([1, 1, 2])):
        kind, formats, phrases = (
            rng.choice(PII_TEMPLATES)
            if is_personal
            else (None, *rng.choice(NON_PII_TEMPLATES))
        )
        phrase = rng.choice([str.lower, str.capitalize])(rng.choice(phrases.split("|")))
        value = _fill_template(rng, rng.choice(formats.split("|")))
        if kind == "card" and not phrase:
            # Without context, only a valid check digit distinguishes a card number from any other number.
            value = next(
                filter(is_card_number, (value[:-1] + digit for digit in string.digits))
            )
        text = " ".join(filter(None, [text, phrase, value]))
        spans += [(kind, len(text) - len(value), len(text))] if kind else []
    return {
        "text": text
        + rng.choice(["", ".", ",", "\n"])
        + _fill_template(rng, " *" * rng.randrange(8)),
        "spans": spans,
    }


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "^": lambda: str(rng.randrange(1, 10)),
        "%": lambda: f"{rng.randrange(2**16):x}",
        "*": lambda: "".join(
            rng.choices(string.ascii_lowercase, k=rng.randrange(2, 10))
        ),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
