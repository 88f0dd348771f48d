"""Tests for cell-level cleaning rules, using fixed examples and Python references. All phone numbers are fake."""

import re
from datetime import date, timedelta
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from casemill.functions.cells import parse_date, parse_whole_number
from casemill.functions.identifiers import fallback_id, fingerprint, ulid_of
from casemill.functions.measures import month_label_sql, percentage_sql
from casemill.functions.phones import format_phone
from casemill.functions.regions import OFFICIAL_REGIONS, RegionRule
from casemill.functions.similarity import (
    lcs_length,
    token_set_similarity,
    token_set_score,
)
from casemill.functions.text import (
    WHITE_SPACE,
    strip_space,
    tidy_name,
    tidy_text,
    normalized_text_keys,
    title_case,
)
from tests.support import make_df, rows

spark_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply(spark, rule, cells) -> dict:
    return dict(
        rows(
            make_df(spark, "cell string", [(cell,) for cell in cells]).select(
                "cell", rule(col("cell"))
            )
        )
    )


def assert_rule_output(spark, rule, expected: dict) -> None:
    assert apply(spark, rule, expected) == expected


def batch_strategy(text_strategy):
    return st.lists(text_strategy, min_size=100, max_size=100)


def test_title_case_capitalizes_after_any_uncased_character(spark):
    expected = {
        "o'neil": "O'Neil",
        "3rd FLOOR": "3Rd Floor",
        "mc-DONALD": "Mc-Donald",
        "ABC123def": "Abc123Def",
        "ɔsei\tɛFUA\r\né": "Ɔsei\tƐfua\r\nÉ",
        "a\x01 b\x01c": "A\x01 B\x01C",
        "ßa ǆa": "Ssa ǅa",
        "": "",
        None: None,
    }
    assert_rule_output(spark, title_case, expected)


@spark_test_settings
@given(
    cells=batch_strategy(
        st.text(
            "aBz ßǄǅǆªİıŉéÉɔ\u4e2d'-3$\\\x01\u0301\U0001f64f\U00010428" + WHITE_SPACE,
            max_size=12,
        )
    )
)
def test_tidy_text_matches_python_strip_and_title(spark, cells):
    assert apply(spark, tidy_text, cells) == {
        cell: cell.strip().title() for cell in cells
    }


def test_text_keys_are_equal_iff_normalized_texts_are_equal(spark):
    cells = [
        "".join(chars)
        for length in range(4)
        for chars in product("sSßiIİı\u0307 \xa0'éÉ", repeat=length)
    ]
    keys = apply(spark, lambda cell: normalized_text_keys(array(cell))[0], cells)
    pairs = {(keys[cell], cell.strip().title()) for cell in cells}
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({normalized for _, normalized in pairs})
    )


def test_tidy_text_normalizes_long_text_in_full(spark):
    text = "it's  the 3rd call, \r\n" * 20_000
    assert_rule_output(spark, tidy_text, {text: text.strip().title()})


def test_strips_only_leading_and_trailing_whitespace(spark):
    assert_rule_output(
        spark,
        strip_space,
        {
            f"{WHITE_SPACE}a \t b{WHITE_SPACE}": "a \t b",
            WHITE_SPACE: "",
            "\u200ba": "\u200ba",
        },
    )


def test_missing_names_become_unknown(spark):
    missing = dict.fromkeys([None, "", "\xa0", " NaN ", "None", "NULL\n"], "Unknown")
    assert_rule_output(spark, tidy_name, {**missing, "nana": "Nana", "no ne": "No Ne"})


def test_format_phone(spark):
    valid = [
        "0241234567",
        "233241234567",
        "241234567",
        "+233 (24) 123-4567",
        "Tel: 024 123 4567",
    ]
    invalid = [
        None,
        "",
        "n/a",
        "12345678",
        "1234567890",
        "00233241234567",
        "241234567.0",
        "0241234567/0241234568",
    ]
    edge_cases = {
        "012345678": "+233012345678",
        "233123456": "+233233123456",
        "\u0660241234567": "+233241234567",
    }
    assert_rule_output(
        spark,
        format_phone,
        {
            **dict.fromkeys(valid, "+233241234567"),
            **dict.fromkeys(invalid),
            **edge_cases,
        },
    )


@spark_test_settings
@given(
    cells=batch_strategy(
        st.builds(
            "{}{:,}".format,
            st.sampled_from(["", "0", "+233 ", "Tel. "]),
            st.integers(10**7, 10**9),
        )
    )
)
def test_format_phone_is_idempotent(spark, cells):
    formatted = apply(spark, format_phone, cells)
    assert all(
        number is None or re.fullmatch(r"\+233\d{9}", number)
        for number in formatted.values()
    )
    assert (
        apply(spark, lambda cell: format_phone(format_phone(cell)), cells) == formatted
    )


def test_parse_date(spark):
    march_4 = [
        "2025-03-04",
        " 2025-03-04 23:59:59\n",
        "2025-03-04T00:00:00",
        "3/4/2025",
        "03/04/2025",
        "04-mAR-2025",
    ]
    invalid = [
        *(
            None,
            "",
            "-",
            "45000",
            "2025-3-4",
            "2025-03-04 24:00:00",
            "2025-03-04 10:00",
            "2025-02-29",
            "31/4/2025",
        ),
        *(
            "13/13/2025",
            "0/4/2025",
            "3/4/25",
            "4-Mar-2025",
            "04-March-2025",
            "31-Feb-2025",
            "1677-12-31",
            "2262-01-01",
        ),
    ]
    edge_cases = {
        "24/03/2025": date(2025, 3, 24),
        "1678-01-01": date(1678, 1, 1),
        "12/31/2261": date(2261, 12, 31),
    }
    assert_rule_output(
        spark,
        parse_date,
        {
            **dict.fromkeys(march_4, date(2025, 3, 4)),
            **dict.fromkeys(invalid),
            **edge_cases,
        },
    )


def test_parses_every_day_of_a_leap_year_in_each_format(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    assert_rule_output(
        spark,
        parse_date,
        {
            f"{day:{fmt}}": day
            for day in days
            for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y")
        },
    )


def test_parse_whole_number(spark):
    invalid = [None, "", "2.5", "4.", ".0", "1e3", "3 days", "- 4", "9" * 19, "\u0664"]
    valid = {"4": 4, "\t+4.000 ": 4, "-007": -7, "9" * 18 + ".0": 10**18 - 1}
    assert_rule_output(spark, parse_whole_number, {**valid, **dict.fromkeys(invalid)})


@given(st.text("abé ", max_size=80), st.text("abé ", max_size=80))
@settings(database=None)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    prev_row = [0] * (len(right) + 1)
    for left_char in left:
        row = [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(row[-1], prev_row[j + 1])
            )
        prev_row = row
    assert lcs_length(left, right) == prev_row[-1]


@pytest.mark.parametrize(
    ("left", "right", "score"),
    [
        ("Accra", "Greater Accra Region", 100),
        ("Region  Volta Volta", "Volta\xa0Region", 100),
        ("Greater Acra Region", "Greater Accra Region", 97.44),
        ("Volta Reg", "Volta Region", 85.71),
        ("Ho Region", "Ashanti Region", 80),
        ("Savanah", "Savannah Region", 63.64),
        (" ", "Volta Region", 0),
    ],
)
def test_token_set_scores(left, right, score):
    assert (
        token_set_similarity(left, right)
        == token_set_similarity(right, left)
        == pytest.approx(score, abs=0.005)
    )


def test_token_set_score_propagates_null(spark):
    assert_rule_output(
        spark, lambda cell: token_set_score(cell, lit("Oti")), {None: None, "Oti": 100}
    )


def test_region_rule(spark):
    expected = {name: name for name in OFFICIAL_REGIONS} | {
        "Western North Region": "Western Region",
        "Ahafo Region": "Brong Ahafo Region",
        "Ahaf Region": "Ahafo Region",
        "North": "Western North Region",
        "East": "Upper East Region",
        "Region": "Ashanti Region",
        "Ho Region": "Ashanti Region",
        **dict.fromkeys(["Xyz Region", "Kumasi", "Asante", "", None], "Unknown"),
    }
    assert_rule_output(spark, RegionRule().correct, expected)
    assert_rule_output(spark, RegionRule().correct, {None: "Unknown"})


def test_region_rule_settings(spark):
    assert_rule_output(
        spark,
        RegionRule(exact_first=True).correct,
        {name: name for name in OFFICIAL_REGIONS} | {None: "Unknown"},
    )
    assert_rule_output(
        spark, RegionRule(threshold=60).correct, {"Asante": "Ashanti Region"}
    )
    assert_rule_output(
        spark,
        RegionRule(names=["Coast"]).correct,
        {"Coasst": "Coast", "Volta Region": "Unknown"},
    )


def test_ids_are_unique_and_well_formed(spark):
    keys = [f"number:{n}" for n in range(3000)] + [""]
    for generate_id, pattern in (
        (ulid_of, "[0-7][0-9A-HJKMNP-TV-Z]{25}"),
        (fallback_id, "ULID_[0-9a-f]{32}"),
    ):
        ids = set(apply(spark, generate_id, keys).values())
        assert len(ids) == len(keys)
        assert all(re.fullmatch(pattern, value) for value in ids)


def test_fingerprint_avoids_concatenation_collisions(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        ("null", "a"),
        (None, None),
    ]
    assert make_df(spark, "x string, y string", pairs * 2).select(
        fingerprint("x", "y")
    ).distinct().count() == len(pairs)


def test_percentages_round_half_up_and_month_labels_are_padded(spark):
    expressions = [
        percentage_sql("1", "32"),
        percentage_sql("201", "20000"),
        month_label_sql("DATE '2025-05-01'"),
    ]
    assert tuple(spark.range(1).selectExpr(*expressions).first()) == (
        3.13,
        1.01,
        "May       2025",
    )
