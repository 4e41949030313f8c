"""Synthetic annotated sentences for training the PII detector when no labelled data is available.

Real PII should not be retained for training, so these sentences are generated at random from
format templates. In a format, ``#`` is a digit, ``N`` a non-zero digit, ``X`` a hexadecimal digit,
``O`` an octet (0-255), ``W`` a word and ``L`` the Luhn check digit of the preceding digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql_text import array_literal
from riskframe.llm.pii_candidates import extract_digits, passes_luhn

GENERIC_PREFIXES = [
    "",
    "and then ",
    "see: ",
    "(",
    "was in 2019. ",
    "und die ",
    "of the\n",
]
EMAIL_PREFIXES = ["mail ", "e-mail: ", "write to ", "contact "]
PHONE_PREFIXES = ["phone: ", "Tel. ", "call us on ", "mobile ", "fax "]
CARD_PREFIXES = ["card ", "card number: ", "paid with Visa ", "carte "]
IDENTIFIER_PREFIXES = [
    "order ",
    "invoice no. ",
    "tracking id ",
    "serial: ",
    "ref ",
    "timestamp ",
]
VERSION_PREFIXES = ["version ", "build ", "upgrade to version "]
NUMERIC_PREFIXES = ["173 ", "12 ", "2.77 "]
GENERIC_SUFFIXES = ["", ".", " and so on", ", thanks", ")", "\nThe", " 2020", " und"]
UNIT_SUFFIXES = [" EUR", " km", " bytes", " ms"]

# Each template is (kind, formats, prefixes, suffixes). A kind of None marks a hard negative.
EXAMPLE_TEMPLATES = [
    (
        "email",
        ["W@W.com", "W.W##@W.W.org", "Wé.W@W.fr", "W@Wü.de"],
        GENERIC_PREFIXES + EMAIL_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        "email",
        ["W [at] W [dot] com", "W.W(at)W.org", "W at W dot net", "W#[AT]W.W.com"],
        GENERIC_PREFIXES + EMAIL_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        None,
        ["W@W", "W@#", "W at W.com", "W at #.##", "W at www.W.org"],
        GENERIC_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        "ip",
        ["O.O.O.O", "O[.]O[.]O[.]O", "O.O.O[.]O"],
        GENERIC_PREFIXES + NUMERIC_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        "ip",
        ["2XXX:XXX:XXXX:X:XX:XXXX:XXXX:XXXX", "2XXX:XXX::XX:XXXX", "2XXX:XXXX:X::N"],
        GENERIC_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (None, ["#.##.#.##", "#.#.#.#"], VERSION_PREFIXES, GENERIC_SUFFIXES),
    (
        None,
        ["9##.O.O.O", "O.O.4##.O", "N.###.7##.###", "#.#.#.#.#.###"],
        GENERIC_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        None,
        ["1#:3#:4#", "N:2#:0#", "XX:XX:XX:XX:XX:XX"],
        GENERIC_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        "card",
        [
            "N##############L",
            "N### #### #### ###L",
            "N###-####-####-###L",
            "N###.####.####.###L",
        ],
        GENERIC_PREFIXES + CARD_PREFIXES + NUMERIC_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        "card",
        ["37############L", "34## ###### ####L"],
        GENERIC_PREFIXES + CARD_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    # A mistyped card number fails the Luhn check but is nearly as sensitive.
    (
        "card",
        ["################", "#### #### #### ####"],
        GENERIC_PREFIXES + CARD_PREFIXES + NUMERIC_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        None,
        ["################", "####-####-####-####", "##########"],
        IDENTIFIER_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        None,
        ["978##########", "1############", "N#################"],
        GENERIC_PREFIXES + IDENTIFIER_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        None,
        ["N###############", "N## ### ####", "N#########"],
        GENERIC_PREFIXES,
        UNIT_SUFFIXES,
    ),
    (
        "phone",
        ["+1 (###) ###-####", "(###) ###-####", "N##-###-####", "N##.###.####"],
        GENERIC_PREFIXES + PHONE_PREFIXES + NUMERIC_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        "phone",
        [
            "+N# ## #### ####",
            "+N##########",
            "0N ## ## ## ##",
            "0N# #### ####",
            "00N# ### #######",
        ],
        GENERIC_PREFIXES + PHONE_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        "phone",
        ["N#########", "N##-####", "0N#/#######", "N## ## ## ##"],
        PHONE_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        None,
        ["N##-###-####", "N##-####", "0N# #### ####"],
        IDENTIFIER_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        None,
        ["20##-0N-1#", "1#.0N.19##", "0N/1#/20##", "19##-20##", "(20##)"],
        GENERIC_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        None,
        ["N##", "20##", "#####", "N#.##", "N#######", "N#########"],
        GENERIC_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        None,
        ["N##", "20##", "N#.##", "20##-0N-1#"],
        PHONE_PREFIXES + CARD_PREFIXES + EMAIL_PREFIXES,
        GENERIC_SUFFIXES,
    ),
    (
        None,
        [
            "N ### ###",
            "N#.###.###",
            "0.########",
            "N# N# N# N#",
            "978-#-##-######-#",
            "#.#.##",
        ],
        GENERIC_PREFIXES,
        GENERIC_SUFFIXES,
    ),
]


def generate_synthetic_examples(spark: SparkSession, n_examples: int) -> DataFrame:
    """Generate deterministic ``(text, spans)`` rows, each with one PII value or hard negative."""

    def rand_int(upper_bound: str | int, salt: str) -> str:
        return f"int(pmod(xxhash64(id, {salt}), {upper_bound}))"

    def rand_choice(choices: str, salt: str) -> str:
        return f"{choices}[{rand_int(f'size({choices})', repr(salt))}]"

    fields = ("kind", "formats", "befores", "afters")
    templates = array_literal(
        (dict(zip(fields, template, strict=True)) for template in EXAMPLE_TEMPLATES),
        "struct<kind string, formats array<string>, befores array<string>, afters array<string>>",
    )
    rendered = f"""array_join(transform(split({rand_choice("pattern.formats", "format")}, ''), (_sign, _i) ->
        CASE _sign WHEN '#' THEN string({rand_int(10, "_i")})
            WHEN 'N' THEN string(1 + {rand_int(9, "_i")})
            WHEN 'X' THEN lower(hex({rand_int(16, "_i")}))
            WHEN 'O' THEN string({rand_int(256, "_i")})
            WHEN 'W' THEN right(translate(string(xxhash64(id, _i)), '0123456789', 'aeioulmnrs'),
                3 + {rand_int(8, "-1 - _i")})
            ELSE _sign END), '')"""
    is_luhn_valid = passes_luhn(f"concat({extract_digits('filled')}, string(_check))")
    check_digit = f"string(filter(sequence(0, 9), _check -> {is_luhn_valid})[0])"
    span = "named_struct('kind', kind, 'start', length(before), 'end', length(before || value))"
    return (
        spark.range(n_examples)
        .selectExpr("id", f"{rand_choice(templates, 'pattern')} AS pattern")
        .selectExpr(
            "pattern.kind",
            f"{rendered} AS filled",
            f"{rand_choice('pattern.befores', 'before')} AS before",
            f"{rand_choice('pattern.afters', 'after')} AS after",
        )
        .selectExpr("*", f"replace(filled, 'L', {check_digit}) AS value")
        .selectExpr(
            "before || value || after AS text",
            f"IF(kind IS NULL, array(), array({span})) AS spans",
        )
    )
