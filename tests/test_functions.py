"""Tests for text, time, identity and JSON column expressions."""

from datetime import date, datetime

from pyspark.sql import functions as F

from seatkeeper.functions import identity, text, times
from seatkeeper.functions.json_values import with_json_scalar
from tests.rows import AS_OF, TICK, ago


def check(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def extract_json_scalars(spark, documents) -> dict:
    df = spark.createDataFrame(
        [(document,) for document in documents], "document string"
    )
    return dict(
        with_json_scalar(df, "scalar", F.col("document"), "$.parts[0].t").collect()
    )


def test_strip_removes_only_unicode_whitespace(spark):
    padded = "\t\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}a b\N{LINE SEPARATOR}\r\n"
    zero_width = "\N{ZERO WIDTH SPACE}a"
    check(
        spark,
        text.strip,
        {padded: "a b", " \n": "", zero_width: zero_width, None: None},
    )


def test_squeeze_trims_and_collapses_whitespace(spark):
    check(spark, text.squeeze, {" a \t\n b\N{EM SPACE}c ": "a b c", "\n": ""})


def test_tidy_identifier_converts_to_title_case(spark):
    cases = {
        "crew_PACK-3x": "Crew Pack 3X",
        "équipe-NORD_v2b": "Équipe Nord V2B",
        " o'k": " O'K",
    }
    check(spark, text.tidy_identifier, cases)


def test_subject_name_extracts_text_after_first_delimiter(spark):
    cases = {
        "p/subject/a/subject/B": "a/subject/B",
        "p/subject/": "",
        "p/group/a": None,
    }
    check(spark, identity.subject_name, cases | {"p/subject/a\nb": "a\nb", None: None})


def test_iso_instant_omits_fractional_seconds_only_when_zero(spark):
    cases = {
        AS_OF: "2024-01-30T21:00:00+00:00",
        AS_OF + 500_000 * TICK: "2024-01-30T21:00:00.500000+00:00",
        None: "never",
    }
    check(spark, times.iso_instant, cases, "timestamp")


def test_parse_day_is_strict(spark):
    invalid = [
        "2023-02-29",
        "2024-1-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024",
        "0000-01-01",
    ]
    check(
        spark,
        times.parse_day,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_instant_is_strict(spark):
    valid = {
        "2024-01-30T21:00:00Z": AS_OF,
        "2024-01-31T02:30:00.000001+05:30": AS_OF + TICK,
        "2024-01-30T16:00:00.5-05:00": AS_OF + 500_000 * TICK,
    }
    invalid = [
        "2024-01-30T21:00:00",
        "2024-01-30 21:00:00Z",
        "2024-01-30T21:00Z",
        "2024-01-30T24:00:00Z",
        "2024-01-30T21:00:60Z",
        "2024-02-30T21:00:00Z",
        "2024-01-30T21:00:00.1234567Z",
        "2024-01-30T21:00:00+0100",
        "2024-01-30T21:00:00+01:60",
    ]
    check(spark, times.parse_instant, valid | dict.fromkeys(invalid))


def test_next_report_time_boundary_is_inclusive(spark):
    cases = {
        AS_OF: AS_OF,
        AS_OF - TICK: AS_OF,
        AS_OF + TICK: ago(days=-1),
        datetime(1969, 7, 20, 3): datetime(1969, 7, 20, 21),
    }
    check(
        spark,
        lambda timestamp: times.next_report_time(timestamp, 21),
        cases,
        "timestamp",
    )


def test_floor_div_is_exact_and_rounds_down(spark):
    cases = {-1: -1, 0: 0, 999: 0, 10**18 - 1: 10**15 - 1}
    check(spark, lambda number: times.floor_div(number, 1000), cases, "bigint")


def test_json_scalar_preserves_literal_formatting(spark):
    literals = [
        "1.50",
        "1E+3",
        "-0",
        "1e999",
        "123456789012345678901234567890123456789012",
        "true",
    ]
    cases = {
        f'{{"n":-1,"s":"2\\"3","parts":[{{"t":{value}}},4]}}': value
        for value in literals
    }
    cases['{"parts":[{"t":"a\\n\\"b\\""}]}'] = 'a\n"b"'
    cases['{"parts":[{"t":"{\\"a\\":1}"}]}'] = '{"a":1}'
    cases[' {"parts":[{"t":""}],"x":1,"x":2}\n'] = ""
    assert extract_json_scalars(spark, cases) == cases


def test_json_scalar_extracts_number_after_very_long_string(spark):
    document = '{"s":"' + 'ab\\"' * 100_000 + '","parts":[{"t":2.50}]}'
    assert extract_json_scalars(spark, [document]) == {document: "2.50"}


def test_json_scalar_is_null_for_malformed_json_or_missing_scalar(spark):
    valid = '{"parts":[{"t":"a"}]}'
    # These documents are intentionally malformed.
    invalid = [
        valid[:-1],
        f"{valid} x",
        f"{valid}{valid}",
        f"{valid},1",
        f"{valid}]",
        "",
        None,
    ]
    invalid += [valid.replace('"', "'"), valid.replace('"a"', "NaN")]
    no_scalar = [valid.replace('"a"', value) for value in ("null", "{}", '["a"]')]
    no_scalar += [
        '{"parts":[]}',
        '{"parts":[{},{"t":"b"}]}',
        valid.upper(),
        f"[{valid}]",
    ]
    assert extract_json_scalars(spark, invalid + no_scalar) == dict.fromkeys(
        invalid + no_scalar
    )
