"""PII regexes: strict rules that are always accepted, and loose patterns that generate candidates.

Quantifiers are possessive and lookbehinds anchor matches to the start of a run. This does not
change the matches, but keeps the search linear and avoids stack overflows on very long runs of
digits or letters.
"""

from __future__ import annotations

from riskframe.functions.arrays import let_binding
from riskframe.functions.sql_text import array_of, text_literal
from riskframe.llm.span_sql import cut, find_match_spans, to_fixed_width

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 24


def extract_digits(value: str) -> str:
    """Return SQL that strips all non-digit characters from a string."""
    return f"regexp_replace({value}, '[^0-9]+', '')"


def passes_luhn(digits: str) -> str:
    """Return SQL that validates the Luhn checksum of a non-empty digit string."""
    terms = f"""transform(split(reverse({digits}), ''),
        (_digit, _place) -> IF(_place % 2 = 0, int(_digit), int(_digit) * 2 + int(_digit) DIV 5))"""
    return f"aggregate({terms}, 0L, (_sum, _term) -> _sum + _term) % 10 = 0"


_DIGITS = extract_digits("_span.value")

# Maps each PII kind to its strict regex and the SQL predicate that validates a match.
BASE_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(_span.value, '[.]'), _part -> try_cast(_part AS INT) <= 255)",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS}) IN (16, 17, 18, 19) AND {passes_luhn(_DIGITS)}",
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) >= 8 AND length({_DIGITS}) <= 15",
    ),
}

# High-recall patterns. Each is matched independently, so candidates may overlap.
CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)*+",
    ),
    (
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"),
    ("card", r"(?<!\p{Alnum})[0-9]{13,19}(?!\p{Alnum})"),
    (
        "card",
        r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\b",
    ),
    (
        "phone",
        r"(?<![\w+])\+?\(?[0-9]{1,4}\)?(?:[ ./-]?\(?[0-9]{1,4}\)?){1,5}[ .-]?[0-9]{2,4}\b",
    ),
    (
        "phone",
        r"(?<![0-9])(?:\+1[ .-]?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
)

# Context keywords that indicate whether the number or address after them is PII.
PII_KEYWORDS = "mail|contact|write|reach|phone|tel|call|mobile|fax|whatsapp|card|visa|amex|karte|carte|tarjeta"
NON_PII_KEYWORDS = "order|invoice|tracking|serial|isbn|ean|ref|id|version|build|total|timestamp|patent|part|mac"


def base_spans(text: str) -> str:
    """Return SQL for the strict matches as ``(kind, start, end)``, ordered by kind, then start."""
    spans_by_kind = (
        f"""transform(filter({find_match_spans(text, pattern)}, _span -> {predicate}),
            _span -> named_struct('kind', '{kind}', 'start', _span.start, 'end', _span.end))"""
        for kind, (pattern, predicate) in BASE_RULES.items()
    )
    return f"IF({text} RLIKE '[0-9@]', concat({', '.join(spans_by_kind)}), array())"


def find_candidates(text: str) -> str:
    """Return SQL for all candidate spans as ``(kind, start, end, features)``.

    A prefilter requires a digit, ``@``, a bracket or the word "dot", so most texts are scanned
    only once.
    """
    candidates = (
        f"""transform({find_match_spans(text, pattern)}, _span -> named_struct('kind', '{kind}',
            'generator', {index}, 'start', _span.start, 'end', _span.end, 'value', _span.value))"""
        for index, (kind, pattern) in enumerate(CANDIDATE_PATTERNS)
    )
    before = cut("_wide", f"greatest(_span.start - {CONTEXT_CHARS}, 0)", "_span.start")
    after = cut("_wide", "_span.end", f"_span.end + {CONTEXT_CHARS}")
    features = array_of(
        [*FORMAT_FEATURES.values(), *CONTEXT_FEATURES.values()], "double"
    )
    featurized = f"""transform(concat({", ".join(candidates)}), _span -> named_struct(
        'kind', _span.kind, 'start', _span.start, 'end', _span.end,
        'features', {let_binding("_before", before, let_binding("_after", after, features))}))"""
    prefilter = rf"{text} RLIKE r'[0-9@(\[]' OR contains(lower({text}), ' dot ')"
    return f"IF({prefilter}, {let_binding('_wide', to_fixed_width(text), featurized)}, array())"


def _count_matches(pattern: str) -> str:
    return f"regexp_count(_span.value, {text_literal(pattern)})"


def _has_match(text: str, pattern: str) -> str:
    return f"{text} RLIKE {text_literal(pattern)}"


FORMAT_FEATURES = {
    "generator": "_span.generator",
    "length": "length(_span.value)",
    "digits": f"length({_DIGITS})",
    "digit_groups": _count_matches("[0-9]+"),
    "first_group": "length(regexp_extract(_span.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(_span.value), '^[0-9]+', 0))",
    "spaces": _count_matches(" "),
    "dots": _count_matches(r"\."),
    "dashes": _count_matches("[-/]"),
    "colons": _count_matches(":"),
    "brackets": _count_matches(r"[\[(]"),
    "dial_prefix": _has_match("_span.value", r"^(\+|\(?0)"),
    "spelled_or_shortened": _has_match("_span.value", r"(?i)\bdot\b|::"),
    "above_255": _has_match(
        "_span.value", "[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"
    ),
    "check_digit": f"_span.kind = 'card' AND {passes_luhn(_DIGITS)}",
}

CONTEXT_FEATURES = {
    "personal_cue": _has_match("_before", rf"(?i)\b({PII_KEYWORDS})\b"),
    "harmless_cue": _has_match("_before", rf"(?i)\b({NON_PII_KEYWORDS})\b"),
    "inside_number": f"{_has_match('_before', '[0-9][.,:/-]$')} OR {_has_match('_after', '^[.,:/-][0-9]')}",
    "beside_number": f"{_has_match('_before', '[0-9)] $')} OR {_has_match('_after', '^ [0-9]')}",
    "unit_follows": _has_match("_after", r"(?i)^ ?(€|(eur|usd|km|kg|ms|bytes)\b)"),
}
