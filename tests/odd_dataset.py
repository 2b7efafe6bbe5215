"""A small test dataset consisting mostly of edge cases.

All names, addresses and URLs are synthetic, and the malformed strings are intentional. Values
are drawn from small pools, so ties, duplicates and nulls are frequent.
"""

import json
import random
import unicodedata
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql.types import DoubleType

from rxmirror.layout import BIGINT, DRUG_RECORD, TEXT, TIME
from rxmirror.sources import schemas
from tests.helpers import MAIN_SCHEMA, STAGING_SCHEMA, make_arrow_table, body, june

SCHEMAS = {
    "crawl_cursors": schemas.CURSORS,
    "crawl_runs": schemas.RUNS,
    "portal_pages": schemas.FETCHES,
    "portal_records": schemas.archive_schema(DRUG_RECORD),
    "topic_messages": schemas.MESSAGES,
    "drug_staging": STAGING_SCHEMA,
    "drug_registry": MAIN_SCHEMA,
    "events": schemas.columns(
        event_id=BIGINT,
        ts=TIME,
        user_id=BIGINT,
        event_type=TEXT,
        value=DoubleType(),
        props=TEXT,
    ),
}

FIRST_ID = 1 << 40
ONE_MICROSECOND = timedelta(microseconds=1)
HOT_KEY = "CHỜ CẤP SỐ"
KEYS = [
    HOT_KEY,
    "",
    " \t",
    "k-1",
    "K-1",
    "K-1 ",
    "😀",
    "￮",
    *(f"K-{n}" for n in range(2, 60)),
]
TIMES = [
    None,
    datetime(1999, 12, 31, 23, 59, 59, 999999),
    datetime(2015, 1, 1),
    datetime(2020, 2, 29, 12),
    datetime(2025, 3, 9, 2, 30),
    june(1),
    june(8) + ONE_MICROSECOND,
    june(14, 9),
    june(22),
    june(28),
    june(28) + ONE_MICROSECOND,
    datetime(2025, 7, 1),
    datetime(2025, 7, 1) + ONE_MICROSECOND,
    datetime(2025, 12, 28),
    datetime(2999, 1, 1),
]
TIME_TEXTS = [
    *(time and time.isoformat() for time in TIMES),
    *(
        "2025-06-28T07:00:00+07:00",
        "2025-06-27T20:30:00.0000019-03:30",
        "2025-06-29T00:00:00Z",
    ),
    *(
        "2025-06-29",
        "",
        "29/06/2025",
        "2025-02-30",
        "2025-06-29 10:00:00",
        "2025-06-29T24:00:00",
    ),
]
NUMBERS = [None, 1, 2, 3, 4, 5, 10, -7]
NUMBER_TEXTS = [
    *NUMBERS,
    *NUMBERS,
    "3",
    " 4\t",
    "2.9",
    "-0.5",
    "1e3",
    "",
    "n/a",
    2147483648,
]
COMPANIES = [
    "Dược Đông Á",
    "DUOC  DONG-A",
    unicodedata.normalize("NFD", "Dược Đông Á"),
    "Beta",
    "…",
]
TEXTS = {
    "tenthuoc": [
        "Amolin",
        " amoline 5",
        "AMOLLIN\tforte",
        "Amolni",
        "Ámolin",
        "Siro Forte",
        "ab",
    ],
    "hoatchatchinh": ["Alfa; Beta", "beta;ALFA ;alfa", " ; ", "Natri clorid", "Alfa"],
    "hamluong": ["5mg; 2,5 G", "10 mcg", "5%", "10mg/5ml", "1.5g;;3MG; 4"],
    "dangbaoche": ["Viên nang mềm", " viên nang MỀM\n", "Hoàn cứng", "Dung dịch tiêm"],
    "tuoitho": ["36 tháng", "2,5 năm", "3years", " 24 ", "1. năm", "ba năm"],
    "nuocsanxuat": ["Ấn Độ", " ấn độ ", "India"],
    "diachisanxuat": ["Indiana Road", "Pune, INDIA"],
    "thongtinrutsodangky": [
        None,
        "https://letters.example/1",
        "https://letters.example/2",
    ],
    "tencongtydangky": COMPANIES,
    "tencongtysanxuat": COMPANIES,
    "sodangkycu": [*KEYS, "unknown"],
    "donggoi": ["hộp " * 9000, 'a "quoted" \\ text: 1.50,\n😀 '],
}


def write_dataset(output_dir, tables):
    """Write every dataset table as Parquet; tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.typed_stock = [self.record(TIMES, NUMBERS) for _ in range(5)]
        self.raw_stock = [self.record(TIME_TEXTS, NUMBER_TEXTS) for _ in range(4)]

    def record(self, times, numbers):
        def pick_value(field):
            if field.is_time or field.is_number:
                return self.pick(times if field.is_time else numbers)
            return self.pick([None, "", *TEXTS.get(field.column, ["x", "007"])])

        return {field.column: pick_value(field) for field in DRUG_RECORD.fields}

    def version(self, templates, times, numbers, keys=KEYS[:14]):
        """Return a record with a random key and version; reused templates cause duplicates and conflicts."""
        content = (
            self.pick(templates)
            if self.random.random() < 0.8
            else self.record(times, numbers)
        )
        key = self.pick([HOT_KEY, self.pick(keys), self.pick(keys)])
        return {**content, "sodangky": key, "lastmodificationtime": self.pick(times)}

    def raw_record(self):
        return self.version(
            self.raw_stock, TIME_TEXTS, NUMBER_TEXTS, [None, "new", *KEYS[:12]]
        )

    def item(self, name=str, format_value=lambda value: value):
        record, item = self.raw_record(), {}
        for field in DRUG_RECORD.raw_fields:
            parent = item.setdefault(name(field.parent), {}) if field.parent else item
            parent[name(field.raw_path[-1])] = format_value(record[field.column])
        if self.random.random() < 0.2:
            item[name(self.pick(DRUG_RECORD.parents))] = None
        return item

    def spoil(self, record):
        overrides = [{}] * 6 + [
            {"SODANGKY": "x", "extra": {"a": [1], "b": True}},
            {"congTySanXuat": 7},
        ]
        return (
            None if self.random.random() < 0.05 else {**record, **self.pick(overrides)}
        )

    def crawl(self):
        runs, pages, archive = [], [], []
        for i in range(40):
            run_id = FIRST_ID + 3 * i
            start = june(21) + timedelta(hours=6 * i)
            end = self.pick(
                [None, start + timedelta(seconds=self.pick([0, 30, 40])), june(29)]
            )
            total_count = self.pick([None, -1, 0, 1, 100, 101])
            runs.append(
                (
                    run_id,
                    self.pick(["a", "A", "", "b", "c", "d"]),
                    start,
                    end,
                    total_count,
                )
            )
            for _ in range(self.pick([0, 12])):
                item = self.item(str.lower, lambda value: value and str(value))
                page_key = {
                    "run_id": self.pick([run_id] * 9 + [5]),
                    "skip_count": self.pick([0, 100]),
                }
                archive.append(
                    {"record_id": FIRST_ID + len(archive), **page_key, **item}
                )
            for offset in self.pick(
                [[], [0, 0, 100, 100, 200, 200], [200, 100, 50, 0, -100, 900]]
            ):
                valid = body(
                    *(self.spoil(self.item()) for _ in range(self.pick([0, 2, 5])))
                )
                malformed = [
                    None,
                    "",
                    "<html>",
                    '{"result":null}',
                    valid[:-1],
                    valid + "x",
                    body({}, 1),
                ]
                response_body = (
                    valid if self.random.random() < 0.8 else self.pick(malformed)
                )
                time_and_status = (
                    start + timedelta(minutes=self.pick([1, 59, 60])),
                    self.pick([200, 500, None]),
                )
                elapsed = self.pick([None, 5, 80, 900])
                pages.append(
                    (
                        FIRST_ID + len(pages),
                        run_id,
                        offset,
                        *time_and_status,
                        elapsed,
                        response_body,
                    )
                )
        cursors = [
            ("a", june(29)),
            ("b", None),
            ("", june(23)),
            ("c", june(1)),
            ("idle", june(22)),
        ]
        return {
            "crawl_runs": runs,
            "crawl_cursors": cursors,
            "portal_pages": pages,
            "portal_records": archive,
        }

    def messages(self):
        rows, clock = [], june(21)
        for i in range(90):
            clock += self.pick(
                [timedelta(minutes=m) for m in (0, 30, 30, 45, 360)] + [ONE_MICROSECOND]
            )
            flat_records = (
                {field.json_name: record[field.column] for field in DRUG_RECORD.fields}
                for record in (
                    self.raw_record() for _ in range(self.pick([0, 1, 3, 6]))
                )
            )
            records = [self.spoil(record) for record in flat_records]
            valid = json.dumps(records, ensure_ascii=self.pick([True, False])).encode()
            single_record = b" " + json.dumps((records or [{}])[0]).encode()
            malformed = [
                None,
                b"",
                b"ping",
                b"[1]",
                valid[:-1],
                valid + b"]",
                b'[{"soDangKy":"\xff"}]',
            ]
            payload = self.pick(
                [
                    valid,
                    valid,
                    valid,
                    single_record,
                    self.pick(malformed),
                    rows and self.pick(rows)[2],
                ]
            )
            delay = timedelta(hours=self.pick([0, 0, 0, 0, 3, 24, 40]))
            rows.append(
                (FIRST_ID + 7 * i, clock - delay, valid if payload == [] else payload)
            )
        return rows

    def staging(self):
        rows = []
        for i in range(240):
            staged_at = june(self.pick([1, 2, 9, 14, 15, 20])) - self.pick(
                [timedelta(0), ONE_MICROSECOND]
            )
            arrival = {
                "arrival_id": FIRST_ID + i,
                "batch_id": i // 2,
                "staged_at": staged_at,
            }
            row = {
                **arrival,
                **self.version(self.typed_stock, TIMES, NUMBERS, ["new", *KEYS[:30]]),
            }
            if row["sodangky"] == HOT_KEY and i % 4 == 0:
                row["idthuoc"] = 100 + i
            rows += [row] * self.pick([1, 1, 1, 2])
        return rows

    def registry(self):
        rows = [{**self.record(TIMES, NUMBERS), "sodangky": key} for key in KEYS]
        # Add one non-withdrawn registration per expiry date, with its own key as its previous number.
        for i, expiry in enumerate(TIMES):
            key = f"S-{i}"
            overrides = {
                "sodangky": key,
                "sodangkycu": key,
                "thongtinrutsodangky": None,
            }
            rows.append({**self.pick(rows), **overrides, "ngayhethansodangky": expiry})
        return rows

    def events(self):
        times = [
            None,
            *(
                datetime(2024, 1, day) + offset
                for day in (20, 28, 29)
                for offset in (ONE_MICROSECOND * 0, ONE_MICROSECOND)
            ),
        ]
        return [
            (
                self.pick([1, 2]),
                self.pick(times),
                self.pick([None, *range(40)]),
                self.pick([None, "a"]),
            )
            + (self.pick([None, 1.5, float("nan")]), self.pick([None, "{}"]))
            for _ in range(120)
        ]

    def all(self):
        tables = {
            **self.crawl(),
            "topic_messages": self.messages(),
            "drug_staging": self.staging(),
            "drug_registry": self.registry(),
            "events": self.events(),
        }
        return {
            name: self.random.sample(rows, len(rows)) for name, rows in tables.items()
        }
