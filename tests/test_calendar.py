import json
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.batches import Biweek
from shelfcast.errors import InvalidPayloadError
from shelfcast.functions import calendar, object_keys, values
from tests.awkward import days
from tests.support import make_df

live_days = st.dates(date(2017, 7, 1), date(9998, 12, 31))


def evaluate(spark, expression, texts):
    df = make_df(spark, "text string", ((text,) for text in texts))
    return dict(df.select("text", expression(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("day", "label", "first", "last"),
    [
        (date(2017, 7, 1), "2017-BW-13", 1, 15),
        (date(2019, 1, 15), "2019-BW-1", 1, 15),
        (date(2020, 2, 16), "2020-BW-4", 16, 29),
        (date(2100, 2, 28), "2100-BW-4", 16, 28),
        (date(2018, 12, 31), "2018-BW-24", 16, 31),
    ],
)
def test_biweek_label_and_bounds_for_known_dates(day, label, first, last):
    biweek = Biweek.containing(day)
    assert (biweek.label, biweek.start.day, biweek.end.day) == (label, first, last)


@given(live_days)
def test_biweeks_have_no_gaps_or_overlaps(day):
    biweek = Biweek.containing(day)
    next_biweek = Biweek.containing(biweek.end + timedelta(days=1))
    assert biweek.start <= day <= biweek.end
    assert next_biweek > biweek and next_biweek.start == biweek.end + timedelta(days=1)


@given(live_days)
def test_biweek_round_trips_through_payload(day):
    biweek = Biweek.containing(day)
    assert Biweek.from_payload(json.dumps(biweek.payload(day))) == biweek


@pytest.mark.parametrize(
    "change",
    [
        {"year": None},
        {"date": ""},
        {"date": "20170715"},
        {"date": "2017-07-16"},
        {"biweek_start": "2017-7-1"},
        {"biweek_end": "2017-07-32"},
        {"biweek_num": "25"},
        {"biweek_num": "14"},
        {"year": "next"},
        Biweek(2017, 12).payload(),
    ],
)
def test_rejects_invalid_payload_fields(change):
    with pytest.raises(InvalidPayloadError):
        Biweek.from_payload(Biweek(2017, 13).payload() | change)


@pytest.mark.parametrize("text", ["", "{", "[]", "{}"])
def test_rejects_invalid_payload_json(text):
    with pytest.raises(InvalidPayloadError):
        Biweek.from_payload(text)


def test_column_expressions_match_biweek_objects(spark):
    date_col = F.col("date")
    dates_df = make_df(
        spark, "date date", zip(days(date(2019, 12, 1), date(2021, 3, 5)))
    )
    result_df = dates_df.select(
        date_col,
        calendar.biweek_label(date_col),
        calendar.biweek_length(date_col),
        calendar.job_payload(date_col),
        calendar.biweek_start_from_period(
            *calendar.parse_biweek_label(calendar.biweek_label(date_col))
        ),
        object_keys.biweek_prefix(date_col),
    )
    for day, label, length, payload, start, prefix in result_df.collect():
        biweek = Biweek.containing(day)
        assert (label, start) == (biweek.label, biweek.start)
        assert length == biweek.end.day - start.day + 1
        assert payload == json.dumps(biweek.payload(day), separators=(",", ":"))
        assert f"biweekly/{prefix}" == f"{biweek.folder}/"


def test_upload_date_is_parsed_from_any_key_under_valid_daily_prefix(spark):
    expected = {
        "raw/daily/2019/04/09/oil.csv": date(2019, 4, 9),
        "raw/daily/2019/4/9/notes.txt": date(2019, 4, 9),
        "raw/daily/2019/04/09/": date(2019, 4, 9),
        "raw/daily/2019/04/09": None,
        "raw/daily/2019/04/31/oil.csv": None,
        "raw/monthly/2019/04/09/oil.csv": None,
        "raw/daily/y/m/d/oil.csv": None,
        None: None,
    }
    assert evaluate(spark, object_keys.upload_date, expected) == expected


def test_daily_file_date_requires_exact_key_format(spark):
    expected = {
        "raw/daily/2019/04/09/oil.csv": date(2019, 4, 9),
        "raw/daily/2019/4/9/oil.csv": None,
        "raw/daily/2019/04/09/Oil.csv": None,
        "raw/daily/2019/04/09/oil.csv.tmp": None,
        "raw/daily/2019/04/09/oilxcsv": None,
        "raw/daily/2019/02/29/oil.csv": None,
    }
    assert evaluate(spark, object_keys.daily_file_date, expected) == expected


def test_family_codes_replace_only_spaces_and_slashes(spark):
    expected = {"TEA / COFFEE": "TEA___COFFEE", 'a,"é"\t': 'a,"é"\t', "A_B": "A_B"}
    assert evaluate(spark, values.family_code, expected) == expected


def test_store_codes_are_zero_padded_and_round_trip(spark):
    code = values.store_code(F.col("n"))
    result_df = make_df(spark, "n bigint", [(7,), (123,)]).select(
        code, values.store_number(code)
    )
    assert sorted(result_df.collect()) == [("store_07", 7), ("store_123", 123)]
    assert evaluate(spark, values.store_number, ["store_x"]) == {"store_x": None}
