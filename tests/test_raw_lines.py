import itertools

import pytest
from riskframe.operators import ordering, raw_lines
from tests.support import assert_rows, physical_plan, session_settings, table

FIELDS = {"id": "bigint", "name": "string", "kids": "int", "income": "double"}
REJECTED = (None, None, None, None)

# Synthetic CSV lines, most of them deliberately malformed.
LINES = {
    "1,Ada,2,10.5": ("ok", 1, "Ada", 2, 10.5),
    '"2","a, ""b"" \\", +3 , -.5e1 ': ("ok", 2, 'a, "b" \\', 3, -5.0),
    '3,"NA",n/a,""': ("ok", 3, None, None, None),
    "4, NA ": ("ok", 4, " NA ", None, None),
    "0000000000000000000005,,-0,5.": ("ok", 5, None, 0, 5.0),
    '6,""""': ("ok", 6, '"', None, None),
    '7,"open': ("bad_quoting", *REJECTED),
    '8,in"side"': ("bad_quoting", *REJECTED),
    '9,"closed" late': ("bad_quoting", *REJECTED),
    '10, "spaced",1,1,1': ("bad_quoting", *REJECTED),
    "x,a,1,1,": ("too_many_fields", *REJECTED),
    "12,a,2147483648": ("bad_number", *REJECTED),
    "13,a,1.0": ("bad_number", *REJECTED),
    "14,a,1,Infinity": ("bad_number", *REJECTED),
    "15,a,1,1d": ("bad_number", *REJECTED),
    "16,a,٣": ("bad_number", *REJECTED),
    "17,a,\t1": ("bad_number", *REJECTED),
    "18,a, ": ("bad_number", *REJECTED),
    ",a,one": ("bad_number", *REJECTED),
    "null,a,1,1": ("no_id", *REJECTED),
}


def make_raw_lines_df(spark, *files):
    """Build a raw lines DataFrame from one list of lines per file. None skips a line number."""
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    return table(spark, "file_id bigint, line_no int, raw_line string", rows)


def parse_files(spark, *files):
    return raw_lines.parse_lines(
        make_raw_lines_df(spark, *files), FIELDS, required="id"
    )


def test_each_line_gets_first_matching_parse_outcome(spark):
    result = parse_files(spark, ["ID,NAME,KIDS,INCOME", "", "   ", *LINES])
    assert_rows(
        result.drop("file_id", "line_no"), [(line, *row) for line, row in LINES.items()]
    )


def test_each_file_is_parsed_with_its_own_header(spark):
    result = parse_files(
        spark, [' Kids ,other,"iD"', "1,x,2"], ['id,"name', "3"], [None, "4"]
    )
    expected = [
        (0, "ok", 2, None, 1, None),
        (1, "too_many_fields", *REJECTED),
        (2, "too_many_fields", *REJECTED),
    ]
    assert_rows(result.drop("line_no", "raw_line"), expected)


def test_very_long_lines_are_not_truncated(spark):
    text = 'a,"' * 100_000
    quoted = '"' + text.replace('"', '""') + '"'
    result = parse_files(
        spark, ["id,name", f"1,{quoted}", f"2,{quoted[:-1]}", '"",' * 100_000]
    )
    expected = [("ok", text), ("bad_quoting", None), ("too_many_fields", None)]
    assert_rows(result.select("outcome", "name"), expected)


def test_types_are_inferred_from_all_valid_lines(spark):
    lines = [
        'whole,gaps,huge," text",empty',
        "1,1,9223372036854775808,1,NA",
        " -2 ,,1,x",
        "3,2,1,2,",
        "x,x,x,x,x,overlong",
        'x,"unclosed',
    ]
    expected = [
        (0, 1, "whole", "bigint", 3, 0),
        (0, 2, "gaps", "double", 3, 1),
        (0, 3, "huge", "double", 3, 0),
        (0, 4, " text", "string", 3, 0),
        (0, 5, "empty", "double", 3, 3),
        (1, 1, "alone", "double", 0, 0),
    ]
    assert_rows(
        raw_lines.infer_types(
            make_raw_lines_df(spark, lines, ["alone"], ['"bad', "1"])
        ),
        expected,
    )


@pytest.mark.parametrize("early_limit", ["1000", "1"])
def test_head_lines_skips_header_and_blank_lines(spark, monkeypatch, early_limit):
    monkeypatch.setattr(ordering, "STEPS_PER_BLOCK", 2)
    lines = make_raw_lines_df(spark, ["h", " ", "a", None, "a", "b"], ["h", "c"], ["h"])
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": early_limit}
    ):
        expected = [(0, 1, 3, "a"), (0, 2, 5, "a"), (1, 1, 2, "c")]
        assert_rows(raw_lines.head_lines(lines, 2), expected)


def test_head_lines_applies_limit_before_shuffle(spark):
    plan = physical_plan(
        raw_lines.head_lines(make_raw_lines_df(spark, ["h", *"a" * 100]), 50)
    )
    assert "row_number(), 50, Partial" in plan


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    contents = {"large": [str(i) * (i % 3) for i in range(900)], "small": ["only"]}
    for name, lines in contents.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = raw_lines.read_lines(spark, str(tmp_path))
        result = lines.selectExpr(
            "substring_index(file_id, '/', -1)", "line_no", "raw_line"
        )
        expected = [
            (n, *line) for n, lines in contents.items() for line in enumerate(lines, 1)
        ]
        assert_rows(result, expected)


def reference_split_fields(line):
    """Split a CSV line per RFC 4180, returning None if its quoting is invalid.

    A comma is a delimiter only when preceded by an even number of quotes.
    """
    raw_fields = [""]
    for character in line:
        if character == "," and raw_fields[-1].count('"') % 2 == 0:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = [raw[1:-1].replace('""', '"') if '"' in raw else raw for raw in raw_fields]
    requoted = ['"' + field.replace('"', '""') + '"' for field in fields]
    is_valid = all(
        '"' not in raw or raw == quoted for raw, quoted in zip(raw_fields, requoted)
    )
    return fields if is_valid else None
