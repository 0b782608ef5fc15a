"""Unit tests for column expressions, using input-to-expected-value mappings."""

import pytest
from pyspark.sql.functions import explode, lit, struct, transform

from labqc.functions import cells, codes, csv_text, dates, records, text
from tests.support import day


def assert_maps(spark, function, cases, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    results = [row[0] for row in input_df.select(function("value")).collect()]
    assert dict(zip(cases, results, strict=True)) == cases


def test_record_ids_split_into_plate_well_and_position(spark):
    def parse_record_id(value):
        return struct(
            records.extract_plate_id(value),
            records.extract_well_number(value),
            records.extract_well_position(value),
        )

    cases = {
        "P|02": ("P", "02", 2),
        "P|X|7": ("P|X", "7", 7),
        "P|1|2": ("P|1", "2", 2),
        "P|٣": ("P", "٣", None),
        "P|1000": ("P", "1000", None),
        "|5": ("", "5", 5),
        "P|A1": ("P|A1", None, None),
        "P|": ("P|", None, None),
        "P|7\n": ("P|7\n", None, None),
        "7": ("7", None, None),
        None: (None, None, None),
    }
    assert_maps(spark, parse_record_id, cases)


def test_cell_text_trims_spaces_but_not_tabs(spark):
    cases = {
        " a b ": "a b",
        "\ta": "\ta",
        " NA ": None,
        "na": "na",
        "  ": None,
        None: None,
    }
    assert_maps(spark, cells.cell_text, cases)


def test_parse_number_accepts_only_ascii_decimals(spark):
    valid = {"0101": 101.0, "1e3": 1000.0, "-.5": -0.5, "+5.": 5.0}
    invalid = ["12F", "1d", "1_0", "NaN", "Infinity", "0x10", "٣", "1e", ".", "1\n", ""]
    assert_maps(spark, cells.parse_number, valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid = {
        "+7": 7,
        "0" * 30 + "7": 7,
        str(-(2**63)): -(2**63),
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [str(2**63), "1.0", "1e2", "7L", "\t7", "-"]
    assert_maps(spark, cells.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_flag_accepts_boolean_words_letters_and_digits(spark):
    cases = {
        "TRUE": True,
        "t": True,
        "1": True,
        "fAlSe": False,
        "0": False,
        "yes": None,
        "2": None,
    }
    assert_maps(spark, cells.parse_flag, cases)


def test_parse_date_accepts_only_valid_year_first_dates(spark):
    date_strings = ["2024-02-29", "2024-2-29", "2024/2/29", "20240229"]
    valid = dict.fromkeys(date_strings, day("2024-02-29"))
    invalid = ["2023-02-29", "2023-1/5", "05/01/2023", "2023", "2023115", "0000-01-01"]
    timestamps = {"2023-01-05 10:00:00": None}
    assert_maps(spark, cells.parse_date, valid | dict.fromkeys(invalid) | timestamps)


def test_parse_date_truncates_timestamps_with_allow_time(spark):
    cases = {
        "2023/1/5 23:59:59": day("2023-01-05"),
        "20230105 00:00:00": day("2023-01-05"),
        "2023-01-05 10:00": None,
        "2023-01-05 25:00:00": None,
    }
    assert_maps(spark, lambda value: cells.parse_date(value, allow_time=True), cases)


def test_numbers_are_formatted_without_exponent_or_trailing_zero(spark):
    cases = {
        4457.0: "4457",
        6282.36: "6282.36",
        31122977.0: "31122977",
        1e21: "1" + "0" * 21,
        -1.5e-7: "-0.00000015",
        -0.0: "0",
        float("inf"): "Infinity",
        None: None,
    }
    assert_maps(spark, text.plain_number, cases, "double")


def test_model_name_normalisation_preserves_spaces(spark):
    assert_maps(
        spark, text.model_name, {"évo ® 24®": "ÉVO  24", " m ": " M ", None: None}
    )


def test_composite_key_uses_placeholder_for_null(spark):
    assert_maps(
        spark,
        lambda value: text.build_composite_key(lit(1), value),
        {"x": "1-x", None: "1-NA"},
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (dates.iso_text, "2023-03-12"),
        (dates.month_label, "03-2023"),
        (dates.month_name_label, "Mar 2023"),
        (dates.week_start, day("2023-03-06")),
        (dates.month_start, day("2023-03-01")),
        (dates.quarter_start, day("2023-01-01")),
    ],
)
def test_calendar_periods_and_labels(spark, function, expected):
    assert_maps(spark, function, {day("2023-03-12"): expected, None: None}, "date")


def test_distinct_codes_deduplicates_first_nine_slots(spark):
    cases = {
        "B, A,,B,": ["B", " A", ""],
        "X," * 8 + "Y,Z": ["X", "Y"],
        "": [""],
        None: None,
    }
    assert_maps(spark, codes.distinct_codes, cases)


def test_csv_text_splits_into_records_and_cells(spark):
    cases = {
        '\ufeff"a",b\r\n\r\n1,"x,""y""\r\nz"': [["a", "b"], ["1", 'x,"y"\r\nz']],
        '\n,\n""\n \n': [["", ""], [""], [" "]],
        ' "padded, quoted" ,5" tube\nnext': [["padded, quoted", '5" tube'], ["next"]],
        "\ufeff": [],
        None: None,
    }
    assert_maps(
        spark,
        lambda v: transform(csv_text.split_csv_records(v), csv_text.csv_cells),
        cases,
    )


def test_very_long_records_are_not_truncated(spark):
    record = ",".join(['"' + 'a""\n' * 100_000 + '"'] + ["b"] * 100_000)
    content_df = spark.createDataFrame([(f"{record}\n{record}",)], "content string")
    lines_df = content_df.select(
        explode(csv_text.split_csv_records("content")).alias("line")
    )
    parsed = [row[0] for row in lines_df.select(csv_text.csv_cells("line")).collect()]
    assert parsed == [['a"\n' * 100_000] + ["b"] * 100_000] * 2
