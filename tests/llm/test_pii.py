import hashlib
import random
import re

import pandas as pd
import pytest

from riskframe.llm import queries
from riskframe.llm.pii import PiiDetector
from riskframe.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import documents, add_conflicting_columns
from tests.support import assert_rows, physical_plan, collect_rows

# All addresses and numbers in this file are synthetic test data.


def digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_luhn_valid(card_digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(card_digits[::-1]))
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(digits(v)) <= 19 and is_luhn_valid(digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def find_reference_spans(text):
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.from_formats(spark)


def test_base_spans_match_reference_regexes_and_are_preserved(spark, detector):
    parts = [
        "a",
        "_",
        "@",
        "b.c",
        "a@b.c",
        ".",
        " ",
        "-",
        "+",
        "(",
        "😀",
        "\n",
        "1",
        "0255",
        "256",
    ]
    parts += [
        "1.2.3.4",
        "4111 1111 1111 1111",
        "4111111111111111",
        "+1 (234) 567",
        "9" * 12,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(2_000)]
    for _, text, base_spans, spans in collect_rows(
        detector.find(documents(spark, [None, *texts]))
    ):
        assert base_spans == find_reference_spans(text), repr(text)
        assert [span for span in spans if span in base_spans] == base_spans, repr(text)


def test_tree_model_redacts_pii_missed_by_rules_without_false_positives(
    spark, detector
):
    redactions = {
        "write to ann [at] example [dot] org today": "write to [EMAIL] today",
        "ask ñandú.7@example.com.": "ask [EMAIL].",
        "ring (212) 555-0187 or 020 7946 0018": "ring [PHONE] or [PHONE]",
        "from 2001:db8::8a2e:7334 and 192[.]0[.]2[.]17": "from [IP] and [IP]",
        "paid with 3782 822463 10005": "paid with [CARD]",
        "4111111111111111 5500005555555559": "[CARD] [CARD]",
        "+1 (212) 555-0187 198.51.100.204": "[PHONE] [IP]",
        "phone: 2125550187": "phone: [PHONE]",
    }
    non_pii = [
        "order 2125550187",
        "on 2021-03-14 at 12:30:45",
        "Version 2.0, ISBN 9783161484100",
    ]
    non_pii += [
        "tracking id 9400111899223197",
        "1 250 000 people",
        "root@localhost",
        "3.14159",
    ]
    expected = enumerate([*redactions.values(), *non_pii])
    assert_rows(detector.redact(documents(spark, [*redactions, *non_pii])), expected)


def test_redacts_spelled_out_emails_case_insensitively(spark, detector):
    addresses = [
        "JOHN AT EXAMPLE DOT COM",
        "john AT example DOT com",
        "John At Example Dot Com",
    ]
    docs = documents(spark, [f"write to {address} today" for address in addresses])
    assert_rows(
        detector.redact(docs), enumerate(["write to [EMAIL] today"] * len(addresses))
    )


def test_accuracy_on_held_out_sentences(spark, detector):
    held_out = generate_synthetic_examples(spark, 14_000).subtract(
        generate_synthetic_examples(spark, 12_000)
    )
    rows = collect_rows(detector.find(held_out.toDF("text", "truth")).drop("text"))
    detected = [bool(spans) for truth, _, spans in rows if truth]
    false_positives = [
        spans != base_spans for truth, base_spans, spans in rows if not truth
    ]
    assert sum(detected) > 0.97 * len(detected) and sum(false_positives) < 0.02 * len(
        false_positives
    )


def test_redact_handles_edge_cases_without_udf_shuffle_or_join(spark, detector):
    texts = [None, "", "a@b.c", "a@b.c", "\ufeff😀 a@b.c\ufeff 1.2.3.4@b.c"]
    texts += [
        "x a@b.c" * 5_000,
        "a" * 300_000 + "1",
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
    ]
    expected = [None, "", "[EMAIL]", "[EMAIL]", "\ufeff😀 [EMAIL]\ufeff [EMAIL]"]
    expected += ["x" + " [EMAIL]" * 5_000, *texts[6:8], "[EMAIL]"]
    docs = add_conflicting_columns(documents(spark, texts), "spans", "row", "_span")
    assert_rows(
        detector.redact(docs), [(*row, *["mine"] * 3) for row in enumerate(expected)]
    )
    assert_rows(
        detector.find(
            add_conflicting_columns(documents(spark, []), "spans", "base_spans")
        ),
        [],
    )
    plan = physical_plan(
        detector.redact(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not re.search("Python|Exchange|Join", plan)


def test_pii_query_reports_every_document(spark, data_dir, detector, monkeypatch):
    monkeypatch.setattr(PiiDetector, "from_formats", lambda _: detector)
    result = queries.personal_data_spans(spark, data_dir).toPandas().set_index("doc_id")
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    for doc_id, text in zip(docs.doc_id, docs.text):
        row = result.loc[doc_id]
        base_spans = [
            "{kind}:{start}:{end}".format(**span) for span in find_reference_spans(text)
        ]
        assert list(row[:4]) == [
            sum(s.startswith(kind) for s in base_spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(row.spans.split(","))
        assert base_spans or re.search(r"\b[0-9]{16}\b", text) or not row.spans
