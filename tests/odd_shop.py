"""Generate a small synthetic shop dataset with many edge cases, ties and duplicates.

Values are sampled from short lists, so keys collide often. The malformed text is intentional.
"""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clicksieve.datasets import CLICKS, ENRICHED_COLUMNS, ITEMS

MISSING = [None, "", " ", "null", " Null ", "NULL", "(null)", "Annulled"]
EDGE_CASE_ITEM_IDS = [" i1", "I2 ", "\ti3", "i4\u00a0", "é5", "\U0001f600", "\uffee"]
ITEM_IDS = [*(f"i{n}" for n in range(45)), *EDGE_CASE_ITEM_IDS]
CLICK_IDS = [
    "7",
    "007",
    "10",
    "9" * 18,
    "1" + "0" * 18,
    "tmp-1",
    "-3",
    " 8 ",
    "1\n",
    "١٢",
]
BAD_TIMES = [
    None,
    "",
    "  ",
    "pending",
    "1/5/2026 9:05",
    "02/30/2026 9:05",
    "01/05/2026 24:00",
    "01/05/2026 9:60",
    "01/05/2026 009:05",
    "01/05/2026 9:05:01",
    "01/05/2026 9:05\n",
    "\t01/05/2026 9:05",
    "01/05/0000 9:05",
    "2026-01-05T09:05:00",
]
EDGE_CASE_TIMES = [
    "12/31/1969 23:59",
    "01/01/1970 0:00",
    "02/29/2036 12:00",
    " 01/05/2026 09:05 ",
]
PRICES = [
    "1",
    "1.0",
    "2.5e+01",
    "+.5",
    "7.",
    "0",
    "-1",
    "0.005",
    "-0.005",
    "9999999999.995",
    " 3 ",
]
BAD_PRICES = [
    None,
    "",
    "$4",
    "33,95",
    "NaN",
    "Infinity",
    "1e39",
    "1.5f",
    "0x10",
    "\t2",
    "1e",
    ".",
]
SPECIAL_CHAR_TEXTS = ['say "hi"', "a,b", "a\\", "a\nb", "\tc"]
TEXTS = [None, "", " ", "a", "A ", "b", "Été", "文具", *SPECIAL_CHAR_TEXTS, "null"]
STORED_PRICES = [None, 0.0, 1.0, 1.0, 2.5, 19.99, -1.0, 1e6, float("nan"), float("inf")]

# The production data spans the end of daylight saving time in North America.
_PRODUCTION_START = dt.datetime(2025, 10, 31, 22, tzinfo=dt.timezone.utc)
_TOPIC_START = dt.datetime(2026, 1, 27, tzinfo=dt.timezone.utc)
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RAW_COLUMN_TYPES = {
    "file_date": pa.date32(),
    "load_date": pa.date32(),
    "msg_offset": pa.int64(),
    "msg_partition": pa.int64(),
    "msg_time": _TIMESTAMP_TYPE,
    "msg_value": pa.binary(),
}
_PARSED_COLUMN_TYPES = {
    **_RAW_COLUMN_TYPES,
    "event_timestamp": _TIMESTAMP_TYPE,
    "item_price": pa.float32(),
}


def write_edge_case_shop(folder: Path, seed: int = 0) -> str:
    """Write all six tables as Parquet and return the folder path."""
    shop = _EdgeCaseShop(seed)
    message_columns = ("msg_offset", "msg_partition", "msg_time", "msg_value")
    tables = {
        "click_log": (
            (*CLICKS.columns, "file_date"),
            _RAW_COLUMN_TYPES,
            shop.click_log(),
        ),
        "item_catalog": (
            (*ITEMS.columns, "file_date"),
            _RAW_COLUMN_TYPES,
            shop.item_catalog(),
        ),
        "click_topic": (
            message_columns,
            _RAW_COLUMN_TYPES,
            shop.topic(600, shop.delayed_click),
        ),
        "item_topic": (
            message_columns,
            _RAW_COLUMN_TYPES,
            shop.topic(200, lambda _: shop.listing()),
        ),
        "prod_clicks": (ENRICHED_COLUMNS, _PARSED_COLUMN_TYPES, shop.production),
        "staged_clicks": (
            (*ENRICHED_COLUMNS, "load_date"),
            _PARSED_COLUMN_TYPES,
            shop.staging(),
        ),
    }
    for name, (columns, types, rows) in tables.items():
        schema = pa.schema(
            [(column, types.get(column, pa.string())) for column in columns]
        )
        table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class _EdgeCaseShop(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.production = list(
            {(row[0], row[4]): row for row in self.views(700)}.values()
        )

    def mostly(self, default, alternatives: list, default_prob: float = 0.85):
        return default if self.random() < default_prob else self.choice(alternatives)

    def skewed(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if self.random() < 0.33 else self.randrange(cardinality)}"

    def item_id(self) -> str:
        return self.mostly("i0", ITEM_IDS, 0.33)

    def minutes(self) -> dt.timedelta:
        hours = self.randrange(0, 96, 3)
        return dt.timedelta(hours=hours, minutes=self.choice([0, 0, 1, 30, 31, 61]))

    def click(self, event_time: dt.datetime) -> tuple:
        session_id = self.skewed("s", 60)
        return (
            self.mostly(str(self.randrange(30)), CLICK_IDS + MISSING, 0.6),
            self.mostly(
                f"{event_time:%m/%d/%Y} {event_time.hour}:{event_time:%M}",
                BAD_TIMES + EDGE_CASE_TIMES,
            ),
            self.mostly("phone", TEXTS, 0.6),
            self.mostly(session_id, [*MISSING, " S1", "v1"]),
            self.mostly(
                session_id.replace("s", "v"), [*MISSING, "s1", f"v{self.randrange(90)}"]
            ),
            self.mostly(self.item_id(), [*MISSING, "unlisted"]),
            self.mostly("direct", TEXTS, 0.5),
        )

    def delayed_click(self, publish_time: dt.datetime) -> tuple:
        delay = self.mostly(0, [-1, 30, 60, 61, 24 * 60, 24 * 60 + 1, 5000], 0.6)
        return self.click(publish_time - dt.timedelta(minutes=delay))

    def listing(self) -> tuple:
        return (
            self.mostly(self.item_id(), [*MISSING, "unclicked"]),
            self.mostly(self.choice(PRICES), BAD_PRICES, 0.7),
            self.choice(TEXTS),
            self.choice(TEXTS),
        )

    def file_date(self) -> dt.date:
        return dt.date(2026, 1, self.choice([1, 2, 3, 5, 6, 20, 21]))

    def click_log(self) -> list[tuple]:
        start = dt.datetime(2026, 1, 2)
        clicks = [
            self.click(start + self.minutes() * self.choice([1, 1, 9]))
            for _ in range(900)
        ]
        bot_clicks = [
            (
                str(n),
                f"01/04/2026 23:{50 + n % 7}",
                "bot",
                "crawl",
                "crawler",
                f"i{n}",
                "direct",
            )
            for n in range(45)
        ]
        rows = [*clicks, *clicks[:100], *bot_clicks, (None,) * 7]
        return [(*row, self.file_date()) for row in rows]

    def item_catalog(self) -> list[tuple]:
        listings = [self.listing() for _ in range(200)]
        return [
            (*row, self.file_date()) for row in [*listings, *listings[:60], (None,) * 4]
        ]

    def topic(self, count: int, make_fields) -> list[tuple]:
        offsets, messages = [0, 4090, 2**32], []
        for _ in range(count):
            partition = self.randrange(len(offsets))
            offsets[partition] += self.mostly(1, [2, 3, 5000], 0.95)
            publish_time = (
                _TOPIC_START
                + self.minutes()
                + dt.timedelta(microseconds=self.choice([0, 0, 1]))
            )
            payload = ",".join(
                field for field in make_fields(publish_time) if field is not None
            )
            recent_values = [message[3] for message in messages[-3:]]
            value = self.mostly(
                payload.encode(), [None, b"", payload[:9].encode(), *recent_values]
            )
            messages.append((offsets[partition], partition, publish_time, value))
        return messages

    def views(self, count: int) -> list[tuple]:
        rows = []
        for _ in range(count):
            session_id = self.skewed("S", 120)
            week_offset = dt.timedelta(weeks=int(session_id[1:]) % 3)
            rows.append(
                (
                    self.item_id(),
                    str(self.randrange(5)),
                    self.mostly(
                        _PRODUCTION_START + week_offset + self.minutes(), [None]
                    ),
                    self.choice(TEXTS[:5]),
                    session_id,
                    self.skewed("V", 70),
                    self.choice(TEXTS),
                    self.choice(STORED_PRICES),
                    self.choice(TEXTS),
                    self.choice(TEXTS),
                )
            )
        return rows

    def staging(self) -> list[tuple]:
        first_load_date = dt.date(2025, 11, 23)
        rows = [
            (*row, first_load_date + dt.timedelta(1)) for row in self.production[:40]
        ]
        for row in [*self.views(150), *self.production[30:60], *self.production[30:40]]:
            staged_row = list(row)
            if self.random() < 0.3:
                staged_row[self.choice([1, 4, 5])] = self.choice(MISSING)
            rows.append(
                (*staged_row, first_load_date + dt.timedelta(self.choice([0, 3, 4])))
            )
        return rows
