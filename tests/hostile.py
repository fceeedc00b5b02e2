"""Fuzzed feeds with many ties, nulls, duplicates, hot keys and values at threshold boundaries.

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import random
from datetime import timedelta

from leaktrace.days import shift_day, expand_days
from tests.feeds import make_timestamp, make_order_event

ORDER_DAYS = [
    "20141017",
    "20141018",
    "20141019",
    *expand_days(["20141021"], 0, 9),
    "20141101",
]
LOCATION_DAYS = ["20141224", *expand_days(["20141226"], 0, 4), "20150101"]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
APPS = ["900000001", "a", "b", "B", "c ", "d", "e", "", "～", "\U00020000"]
ADDRESSES = [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.1.255",
    "10.1.0.0",
    "10.0.0.256",
    "10.00.0.1",
    "10.0.0.1 ",
    "10.0.0.3\n",
]
ADDRESSES += ["::1", "", "unknown"]
RATIOS = [
    "15%",
    "14.99%",
    "20%",
    "19.999%",
    "20.00%",
    "23.90%",
    "23.88%",
    "17.925%",
    "17.924%",
    " 16 %",
    "18",
    "9%",
]
RATIOS += [
    "25.05%",
    "24.949%",
    "50%x",
    "N/A",
    "",
    "%",
    "3,5%",
    "35％",
    "-20%",
    "2e1%",
    ".5%",
    "25.%",
    "25\n",
    "\t25%",
]
COUNTS = [
    "0",
    "1",
    "3",
    "8",
    "9",
    "199",
    "200",
    "201",
    " 12 ",
    "0012",
    "",
    "-",
    "-3",
    "+3",
    "1.0",
    "7\n",
    "９",
]
CITIES = [
    "甲市",
    "乙市",
    "丙丁市",
    "甲县",
    "市",
    "",
    " 甲市",
    "甲市 ",
    '"甲市',
    "a\\tb市",
    "a\tb\n市",
    "甲\U00020000",
]
CITIES += ["～市", "\U00020000市", "\\N市"]


class _FuzzRandom(random.Random):
    def pick(self, values, nulls=0.05):
        """Return null with probability ``nulls``, otherwise a random item from ``values``.

        To create skew, a third of the non-null draws are forced to the first item.
        """
        if self.random() < nulls:
            return None
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def time_near(self, day):
        """Return a timestamp within a second of a half-hour boundary, on or near ``day``, or occasionally null."""
        if self.random() < 0.05:
            return None
        midnight = make_timestamp(
            shift_day(day, self.choice([0, 0, 0, 0, 0, -1, -3, 1])), "00:00:00"
        )
        return midnight + timedelta(
            minutes=30 * self.randrange(14), seconds=self.choice([0, 0, 0, 1, -1])
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _random_order_events(rng: _FuzzRandom) -> list[dict]:
    rows = []
    for _ in range(1500):
        ds = rng.choice(ORDER_DAYS)
        owner = rng.pick(range(1, 25))
        overrides = {
            "user_id": rng.pick([owner, owner, owner, 901, 902, 903]),
            "event_time": rng.time_near(ds),
            "url": rng.pick(
                ["/a", "/b", "/B", "/a?x=1", "/～", "/\U00020000"], nulls=0.3
            ),
            "city": rng.pick(["甲市", "乙市"], nulls=0.6),
            "event_type": rng.pick(["order_id"] * 5 + ["phone", "address"], nulls=0.02),
            "dest_type": rng.pick(["IP"] * 6 + ["ip", "APPKEY"], nulls=0.02),
            "src_channel": rng.pick(["WEB_A"] * 9 + ["WEB_B"], nulls=0.02),
        }
        rows.append(
            make_order_event(
                rng.pick(ADDRESSES), owner, rng.pick(range(1, 160)), ds, **overrides
            )
        )
    for address in ADDRESSES[1:4]:
        for ds in rng.sample(ORDER_DAYS[7:11], 3):
            first_owner = rng.choice([100, 102, 300])
            num_owners = rng.choice([48, 49, 50, 52])
            for order in range(rng.choice([98, 104, 110])):
                owner = first_owner + order % num_owners
                rows.append(
                    make_order_event(
                        address,
                        owner,
                        order,
                        ds,
                        user_id=999,
                        event_time=rng.time_near(ds),
                    )
                )
    return [{**row, "event_id": event_id} for event_id, row in enumerate(rows)]


def _random_case_call(rng: _FuzzRandom) -> dict:
    ds = rng.choice(ORDER_DAYS)
    seller = rng.pick(range(1, 25))
    return {
        "appkey": rng.pick(APPS + ["late"] * (ds > "20141025")),
        "title": rng.pick(["app", "app", "APP"]),
        "seller_id": seller,
        "seller_nick": (
            rng.pick(["nick", "NICK "]) if seller in (None, 1, 2, 3, 4) else "nick"
        ),
        "order_id": None if seller == 4 else rng.pick(range(1, 120)),
        "gmt_create": rng.time_near(ds),
        "call_time": rng.time_near(ds),
        "ds": "20141028" if seller == 5 else ds,
    }


def _random_app_day_report(rng: _FuzzRandom) -> dict:
    return {
        "event_date": rng.pick(["20141025", "20141026", "20141026", *ORDER_DAYS]),
        "appkey": rng.pick(APPS + list("fghijk")),
        "title": rng.pick(["app", "app", "APP"]),
        "appkey_total_order_day": rng.pick([25, 20, 15, 0, -1, 101]),
        "total_order_day": rng.pick([100, 100, 100, 0]),
        "caseo_ratio": rng.pick(RATIOS[rng.randrange(8) :]),
        "total_seller_day": rng.pick([1, 0, 2, 3, 4, 99, 100, -1]),
        "avg_call_time": rng.pick(["10:00:00"]),
        "ds": rng.choice(["20141026", "20141027", "20141027", "20141031", "20141101"]),
    }


def _random_monitor_row(rng: _FuzzRandom) -> dict:
    return {
        "src_ip": rng.pick(ADDRESSES + ["only monitored"]),
        "city": rng.pick(["甲市"]),
        "order_id_cnt_uv": rng.pick([1, 8, 12, 200, 4999, 5000]),
        "owner_id_cnt": rng.pick([8, 0, 40, 200, 799, 800]),
        "diff_owner_cnt": rng.pick([0, 0, 99, 100]),
        "max_order_url": rng.pick(["/a"]),
        "ds": rng.choice(ORDER_DAYS + ["20141027"] * 2),
    }


def _random_series_row(rng: _FuzzRandom) -> dict:
    return {
        "src_ip": rng.pick(ADDRESSES + ["only counted"]),
        "event_date": rng.choice(ORDER_DAYS + expand_days(["20141001"], 0, 30)),
        "order_id_cnt_uv": rng.pick(COUNTS[rng.randrange(4) :]),
    }


def _random_device_location(rng: _FuzzRandom) -> dict:
    day = rng.choice(LOCATION_DAYS)
    return {
        "cuid": rng.pick(
            ["0" * 32, "", " ", "x\\", "X", *(f"device{i}" for i in range(25))]
        ),
        "location_city": rng.pick(CITIES),
        "event_day": day,
        "event_product": rng.pick(["lbs", "lbs", "LBS", "nav"]),
        "event_time": rng.time_near(day),
    }


def _random_dump_line(rng: _FuzzRandom) -> str | None:
    days = [
        "20141229",
        "20141230",
        "20160229",
        "20150229",
        "20141301",
        "2014123",
        "201412290",
        "\\N",
        "",
        "+2014122",
    ]
    times = [
        "2014-12-29 23:59:59",
        "\\N",
        "2014-10-19 00:30:00",
        "2014-12-29 24:00:00",
        "2014-12-29 1:00:00",
        "",
    ]
    times += [
        "2014-02-30 10:00:00",
        "2014-12-29 23:59:60",
        "2014-12-29T10:00:00",
        "2014-12-29 10:00:00\n",
    ]
    fields = [
        rng.pick(values, nulls=0)
        for values in (["x", "", "\\N", " "], CITIES, days, ["lbs", "\\N"], times)
    ]
    return rng.pick(
        ["\t".join(fields)] * 8
        + ["", ",".join(fields), "\t".join(fields[:4]), "\t".join(fields) + "\t"]
    )


def generate_fuzz_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every feed, honouring only the data contracts: non-null day columns and unique verdict ids."""
    rng = _FuzzRandom(seed)
    return {
        "order_events": rng.with_copies(_random_order_events(rng)),
        "case_calls": rng.with_copies([_random_case_call(rng) for _ in range(700)]),
        "app_day_reports": rng.with_copies(
            [_random_app_day_report(rng) for _ in range(1400)]
        ),
        "source_day_monitor": rng.with_copies(
            [_random_monitor_row(rng) for _ in range(350)]
        ),
        "source_day_series": rng.with_copies(
            [_random_series_row(rng) for _ in range(900)]
        ),
        "device_locations": rng.with_copies(
            [_random_device_location(rng) for _ in range(900)]
        ),
        "location_dump": [
            {"line_id": i, "file_name": "a.tsv", "raw_line": _random_dump_line(rng)}
            for i in range(400)
        ],
        "source_verdicts": [
            {
                "review_id": i,
                "src_ip": rng.choice(ADDRESSES),
                "ds": rng.choice(ORDER_DAYS),
                "abusive": rng.pick([False, True], nulls=0.2),
            }
            for i in range(200)
        ],
        "case_verdicts": [
            {
                "verdict_id": i,
                "seller_id": rng.randrange(1, 30),
                "appkey": rng.pick(APPS, nulls=0.2),
                "closed_ds": rng.choice(["20141028", "20141030", "20141031"]),
            }
            for i in range(40)
        ],
    }
