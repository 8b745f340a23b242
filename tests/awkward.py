"""Small input tables covering valid edge cases.

All data is synthetic, including the malformed CSV and JSON.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count, product

from shelfcast.config import DAILY_DATASETS

FAMILIES = ("A B", "A/B", "a b", ' "Q", x ', "line\r\nbreak", "", "7", "Ｚ", "😀")
STORE_NUMBERS = (-3, 2, 7, 10, 104, 2**40)


def days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def daily_file_key(day: date, dataset: str) -> str:
    return f"raw/daily/{day:%Y/%m/%d}/{dataset}.csv"


def _export(rng: random.Random) -> dict:
    dates = days(date(2017, 5, 20), date(2017, 8, 16)) + days(
        date(2017, 12, 30), date(2018, 1, 2)
    )
    dates = [date(2016, 2, 29), date(2016, 7, 20), *dates]
    dates.remove(date(2017, 7, 4))
    sales = []
    transactions = []
    ids = count(-(2**62), 2**50 + 1)
    for day, store in product(dates, STORE_NUMBERS):
        if (
            store == 104
            and day < date(2017, 7, 10)
            or store == -3
            and day.day in (2, 17)
        ):
            continue
        for _ in range(rng.choice((0, 1, 1, 1, 1, 2))):
            transactions.append(
                (day, store, rng.choice((None, 0, -1, 5, 80, 70_000, 2**31 - 1)))
            )
        for family in rng.choices(FAMILIES, k=6):
            amount = rng.choice(
                (None, 0.0, -0.005, -4.0, 1e8, *[rng.uniform(1, 90)] * 12)
            )
            amount = None if day == date(2017, 6, 12) else amount
            promotions = rng.choice((None, 0, -2, 1, 2, 3, 200_000, 300_000))
            sales += [(next(ids), day, store, family, amount, promotions)] * rng.choice(
                (1, 1, 3)
            )
    prices = (None, 40.25, 60.0, 71.5, 71.51, 99.0, 120.5)
    national_holiday = ("Holiday", "National", "Land")
    return {
        "daily_sales": rng.sample(sales, len(sales)),
        "store_transactions": [
            *transactions,
            (dates[5], None, None),
            (dates[5], None, 9),
        ],
        "oil_prices": [
            (day, rng.choice(prices))
            for day in days(date(2017, 5, 1), date(2017, 8, 20))
            if day.weekday() < 5
        ],
        "stores": [
            (-3, "Town", "Town", "A", 1),
            (2, "town", "Shire", "a", 10),
            (7, None, None, None, None),
            (10, "", "Shire ", "E", 2),
            (104, "New", "Shire", "F", 127),
        ],
        "holidays_events": [
            *[(date(2017, 6, 1), *national_holiday, 'Say "hi", \\ 😀', False)] * 2,
            (date(2017, 6, 1), "Event", "Local", "Town", "Fair", None),
            (date(2017, 6, 5), "Holiday", "Regional", "Shire", "Moved", True),
            (date(2017, 6, 6), "Bridge", "Regional", None, "Nowhere", True),
            (date(2017, 6, 7), None, "National", None, None, True),
            (date(2017, 6, 8), "Work Day", "Local", "", "", False),
            (date(2017, 6, 9), None, None, None, None, None),
            (date(2017, 6, 12), *national_holiday, "No sales", False),
            (date(2017, 7, 4), *national_holiday, "Closed", False),
            (date(2017, 7, 15), *national_holiday, "New, too early", False),
            (date(2017, 7, 20), "Additional", "Local", "Town", "Fair", False),
            (date(2017, 7, 30), *national_holiday, "No sales", False),
            (date(2017, 7, 31), "Transfer", "Regional", "Town", "New, in time", False),
        ],
        "family_rules": [
            *((family, date(2017, 5, 20)) for family in FAMILIES[:2] + FAMILIES[3:-1]),
            ("😀", date(2017, 6, 26)),
            ("UNSOLD", date(2010, 1, 1)),
        ],
        "store_rules": [
            (store, date(2016, 2, 29)) for store in (-3, 7, 10, 104, 2**40, 555)
        ],
    }


_HEADERS = {
    "train": "id,date,store_nbr,family,sales,onpromotion",
    "oil": "date,dcoilwtico",
    "holidays_events": "date,type,locale,locale_name,description,transferred",
    "transactions": "date,store_nbr,transactions",
}
_LINES = {
    "train": [
        "1,2017-07-01,2,A B,1.5,3",
        "01,2017-07-01,2,A B,1.50,3",
        '2,2017-06-29,-3,"x, ""y""",-2,',
        '"3","2017-07-01","7","7","",""',
        "4,2017-07-02,10, spaced\\ ,0,0",
        f'5,2017-07-01,2,"{"long, " * 4000}",7,2147483647',
        "6,2017-07-01,2,#null,3,1",
        "",
        " ",
        _HEADERS["train"],
        "7,2017-07-01,2,A,1,2147483648",
        "9223372036854775808,2017-07-01,2,A,1,1",
        "8,2017-02-30,2,A,1,1",
        "8,2017-7-1,2,A,1,1",
        "8,2017-07-01,2,,1,1",
        '8,2017-07-01,2,"",1,1',
        ",2017-07-01,2,A,1,1",
        '8,2017-07-01,2,"A,1,1',
        '8,2017-07-01,2,A,1,"1',
        "8,2017-07-01,2,A,1",
        "8,2017-07-01,2,A,1,1,",
        *(
            f"8,2017-07-01,2,A,{number},1"
            for number in ("1e3", "+1", " 1", "1.", ".5", "NaN", "١")
        ),
        "8,2017-07-01,2,A,1,1.0",
    ],
    "oil": [
        "2017-07-01,71.5",
        "2017-07-01,80",
        "2017-07-02,",
        "2017-07-02",
        "x,1",
        ",3",
    ],
    "holidays_events": [
        "2017-07-01,,,,,",
        '2017-07-01,Holiday,Local,town,"a,b",True',
        "2017-07-02,Event,National,Land,Fête,",
        "2017-07-02,Event,National,Land,Fête,true",
    ],
    "transactions": [
        "2017-07-01,2,5",
        "2017-07-01,2,0",
        "2017-07-01,,",
        "2017-07-01,7,-",
    ],
}


def _make_daily_files() -> list[tuple]:
    def make_csv(dataset: str, lines=None, eol: str = "\n") -> str:
        return eol.join(
            [_HEADERS[dataset], *(_LINES[dataset] if lines is None else lines)]
        )

    noon = datetime(2017, 8, 1, 12)
    first_day = date(2017, 7, 1)
    later_day = date(2017, 8, 3)
    single_sale_csv = make_csv("train", ["50,2017-07-03,2,DRAFT,1,1"])
    files = [
        *(
            (1, daily_file_key(first_day, name), noon, make_csv(name))
            for name in DAILY_DATASETS
        ),
        *(
            (
                2,
                daily_file_key(first_day, name),
                noon,
                make_csv(name, eol="\r\n") + "\r\n",
            )
            for name in _LINES
        ),
        (1, daily_file_key(date(2017, 7, 3), "train"), noon, single_sale_csv),
        (1, daily_file_key(date(2017, 7, 3), "train"), noon, ""),
        (2, daily_file_key(date(2017, 7, 3), "train"), noon, make_csv("train")),
        (
            2,
            daily_file_key(date(2017, 7, 3), "train"),
            noon - timedelta(hours=1),
            single_sale_csv,
        ),
        (1, daily_file_key(date(2017, 7, 16), "train"), noon, single_sale_csv),
        *(
            (1, daily_file_key(later_day, name), noon, make_csv(name, []))
            for name in DAILY_DATASETS
        ),
        *(
            (1, daily_file_key(date(2018, 1, 1), name), noon, "")
            for name in DAILY_DATASETS
        ),
        (2, daily_file_key(date(2018, 1, 1), "train"), noon, single_sale_csv),
        *(
            (1, f"raw/daily/{key}", noon, single_sale_csv)
            for key in (
                "2017/06/30/train.csv",
                "2017/09/31/train.csv",
                "2017/7/05/train.csv",
                "2017/07/05/train.csv\n",
                "2017/07/05/stores.csv",
            )
        ),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _make_object_events(rng: random.Random) -> list[tuple]:
    start, events = datetime(2018, 3, 11, 1), []

    def to_timestamp(seconds: float) -> datetime:
        return start + timedelta(seconds=seconds)

    biweek_dates = {
        "2017/BW-13": days(date(2017, 7, 1), date(2017, 7, 15)),
        "2017/BW-24": days(date(2017, 12, 16), date(2017, 12, 31)),
        "2020/BW-4": days(date(2020, 2, 16), date(2020, 2, 29)),
    }
    marker_offsets = {"early": 0.75, "tied": 9, "later": 9.5, "never": None, "short": 3}
    for (env, marker_offset), (biweek, dates) in product(
        marker_offsets.items(), biweek_dates.items()
    ):
        keys = [daily_file_key(day, name) for day in dates for name in DAILY_DATASETS]
        for key in keys[:-1] if env == "short" else keys:
            offsets = [
                rng.randint(0, 9),
                *rng.sample((9, 10, 7200.25), rng.choice((0, 0, 1))),
            ]
            events += [(env, to_timestamp(seconds), key) for seconds in offsets]
        if marker_offset:
            marker = f"processed/sarimax-subprime/biweekly/{biweek}/_COMPLETE"
            events += [
                (env, to_timestamp(seconds), marker)
                for seconds in (marker_offset, 9000)
            ]
    extra_keys = [
        "sarimax/historical/_COMPLETE",
        "sarimax/biweekly/2017/BW-9/_COMPLETE",
        "sarimax/biweekly/2017/BW-24/_COMPLETE",
        "processed/sarimax-prime/biweekly/2017/BW-13/_COMPLETE",
        "processed/sarimax-subprime/historical/_COMPLETE",
        "processed/sarimax-subprime/biweekly/2016/BW-1/_COMPLETE",
        *(
            f"xgboost/biweekly/2017/BW-{number}/_COMPLETE"
            for number in ("0", "01", "25", "13")
        ),
        "my/sarimax/historical/_COMPLETE",
        "xgboost/historical/_COMPLETE\n",
        *(
            f"raw/daily/{suffix}"
            for suffix in (
                "2017/7/1/x",
                "0002017/007/015/",
                "17/1/1/a/b",
                "9999/12/31/oil.csv",
                "0/1/1/x",
                "12017/1/1/x",
                "2017/13/01/oil.csv",
                "2018/02/29/oil.csv",
                "2017/07/01",
                "2017/07//x",
                "2017/+7/01/x",
                "2017/06/30/oil.csv",
            )
        ),
    ]
    events += [("tied", to_timestamp(20), key) for key in extra_keys]
    events += [("idle", to_timestamp(0), None), ("idle", to_timestamp(0), "")]
    rows = [(event_id, *event) for event_id, event in enumerate(events)]
    rows += rng.sample(rows, 60)
    return rng.sample(rows, len(rows))


def _make_log_tables() -> dict:
    result_payloads = [
        '{"rmsle": 0.5}',
        ' {"rmsle": 2, "family_metrics": {"a\\"\\u00e9\\/": 1e-3, "": -0, "n": null, "s": "1"}} ',
        '{"store_metrics": {"7": 1.25, "8": [1], "9": true, "a.b": 12345678901234567890123}}',
        '{"rmsle": "0.5", "family_metrics": [1], "store_metrics": "{}", "x": {"rmsle": 1}}',
        '{"rmsle": 0.5, "family_metrics": {"a": 1',
        '{"rmsle": 0.5} trailing',
        '{"rmsle": 0.5}, {"rmsle": 0.6}',
        '{"rmsle": NaN}',
        "{'rmsle': 0.5}",
        '[{"rmsle": 0.5}]',
        "{}",
        "",
        None,
    ]
    first_model_fields = ("2017-BW-24", None, "m1", None, None)
    entries = [
        (
            f"e{n}",
            "prod",
            "eval",
            f"2018-01-01 00:00:{n:02}",
            *first_model_fields,
            payload,
        )
        for n, payload in enumerate(result_payloads)
    ]
    tied_ts = "2018-03-11 02:30:00.000001"
    score_json = '{"rmsle": 0.25}'
    max_decimal = Decimal("9" * 16 + ".99")
    entries += [
        ("e", "prod", "eval", tied_ts, "2018-BW-5", None, "m2", None, None, score_json),
        (
            "e",
            "prod",
            "Eval",
            tied_ts,
            "2018-BW-5",
            None,
            "m2",
            None,
            None,
            '{"rmsle": 9}',
        ),
        ("e", "dev", "eval", tied_ts, "2018-BW-5", None, "m1", None, None, score_json),
        ("e", "qa", "eval", tied_ts, "2018-BW-5", None, None, None, None, score_json),
        (
            "m1",
            "prod",
            "fit",
            "2017-07-01 00:00:00",
            "2017-BW-1",
            None,
            None,
            "p",
            "{",
            None,
        ),
        (
            "m1",
            "prod",
            "fit",
            "2017-07-01 00:00:00.500000",
            "historical",
            max_decimal,
            None,
            "p",
        ),
        (
            "m3",
            "dev",
            "fit",
            "2017-07-01 00:00:00",
            "historical",
            max_decimal,
            None,
            "p",
            None,
            None,
        ),
    ]
    base_time = datetime(2018, 3, 11, 2)
    minute = timedelta(minutes=1)
    writes = [
        (1, "prod", "xgbsr", "m2", "2017-BW-14", "b", base_time),
        (2, "prod", "xgbsr", "m1", "historical", "a", base_time),
        (3, "prod", "xgbsr", "m2", "2017-BW-15", "c", base_time - minute),
        (4, "prod", "XGBSR", "m2", None, "d", base_time),
        (5, "dev", "xgbsr", "m1", "historical", "e", base_time),
        (6, "dev", "xgbsr", None, None, "f", base_time + minute),
    ]
    readings = [
        (0, 9.0),
        (4.99999, 1.0),
        (5, 3.0),
        (5, 3.0),
        (7, -1.0),
        (7, 2.0),
        (12, None),
    ]
    return {
        "job_log": entries + entries[::3],
        "model_updates": writes + writes[::2],
        "metric_points": [
            *(
                ("prod", base_time + minutes * minute, value)
                for minutes, value in readings
            ),
            ("Prod", datetime(1969, 12, 31, 23, 58), 0.0),
            ("silent", base_time, None),
        ],
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    return {
        **_export(rng),
        "daily_files": _make_daily_files(),
        "object_events": _make_object_events(rng),
        **_make_log_tables(),
    }
