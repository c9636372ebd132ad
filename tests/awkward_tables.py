"""Small input tables with nulls, ties, duplicates, boundary values and hard-to-parse strings.

All names, ids, emails and malformed lines are synthetic test data. Values are sampled from
small pools to force every kind of collision between rows.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrace.jobs.bronze.exports import EXPORT_COLUMNS
from terrace.jobs.inputs import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
TEXTS = [
    *(
        None,
        "",
        " ",
        "\t",
        NBSP,
        "Ana",
        "ana",
        " Ana",
        f"Ana{NBSP}",
        "Ana\n",
        "a\r\nb",
        "NULL",
    ),
    *('say "hi", O\'Neil', "back\\slash", "a;--b", "null", "~", "1:a", "x" * 3000),
    *("Zo\N{LATIN SMALL LETTER E WITH ACUTE}", "Zoe\N{COMBINING ACUTE ACCENT}"),
    *("\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"),
]
STUDENTS = [
    None,
    -5,
    0,
    1,
    2,
    3,
    12,
    23,
    123,
    2**31,
    2**53 + 1,
    2**63 - 1,
    *range(100, 125),
]
SCHOOLS = [None, -1, 0, 1, 3, 12, 23, 2**40]
ENROLLMENTS = [None, "", " ", "E1", "e1", "E1 ", "a/b=c", *(f"K{n}" for n in range(25))]
STATUSES = [
    None,
    "",
    " ",
    "ACTIVE",
    " active ",
    "ACTIVE\t",
    "GRADUATED",
    "graduated",
    "ON_LEAVE",
]
PUBLIC_IDS = [
    *(
        None,
        "",
        "0",
        " 000 ",
        "007",
        " 007",
        "7",
        "+7",
        "-0",
        "1e3",
        "7\n",
        "T1",
        "0" * 25 + "1",
    ),
    *("9223372036854775807", "9223372036854775808", "\N{ARABIC-INDIC DIGIT SEVEN}"),
]
DATE_TEXTS = [
    *(
        None,
        "",
        "2010-02-28",
        " 2010-02-28 ",
        "2010-02-30",
        "2012-02-29",
        "2010-2-3",
        "2010",
    ),
    *(
        "02/28/2010",
        "2010-02-28\n",
        "2010-02-28T00:00",
        "0000-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
]
CAPACITIES = [
    None,
    "",
    " 450 ",
    "1,200",
    "450.5",
    "-2147483648",
    "2147483648",
    "+0012",
    "-",
]
CODES = [None, 1, 2, 3, 4, 5, 6, 7, 99]
BATCHES = [
    "b1",
    "B1",
    "b1 ",
    "",
    "007",
    "7",
    "a/b",
    "__HIVE_DEFAULT_PARTITION__",
    "y" * 300,
]
FLOWS = [None, "", "enrollment_daily", "Enrollment_daily"]
STEPS = [None, "", "enrollments", "a", "A", "b", "c", "d", "e"]
EVENTS = [
    None,
    "step_end",
    "PIPELINE_START",
    "PIPELINE_END",
    "STEP_START",
    "STEP_FAIL",
    "STEP_END",
]
DURATIONS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -1.0,
    0.0,
    0.5,
    1.0,
    1.5,
    3.0,
    40.0,
]
MESSAGES = [
    None,
    "",
    "(none)",
    "lost 12\nat 3",
    "lost 7",
    "\nlate",
    "a\r\nb",
    *TEXTS[-2:],
]

LOAD_DATES = [date(2025, month, day) for month in (5, 6, 7, 8) for day in (1, 30)] + [
    *(date(2025, 7, 31), date(2025, 8, 31), date(2025, 9, 2)),
    *(date(2025, 6, day) for day in range(2, 10)),
]
DAYS = [
    *(
        date(1900, 1, 1),
        date(2019, 10, 1),
        date(2023, 8, 31),
        date(2023, 9, 1),
        date(2023, 9, 2),
    ),
    *(date(2023, 12, 30), date(2023, 12, 31), date(2024, 2, 29), date(2024, 7, 31)),
    *(
        date(2024, 8, 1),
        date(2024, 10, 1),
        date(2025, 6, 1),
        date(2025, 9, 1),
        date(2099, 12, 31),
    ),
]
# Midnights before the Unix epoch, on a daylight saving transition, and around the job cutoffs.
MIDNIGHTS = [
    datetime(*day)
    for day in [(1969, 12, 31), (2025, 3, 9), (2025, 7, 28), (2025, 8, 1)]
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet, empty if not in `tables`. Requires a Spark session."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema_def in SCHEMAS.items():
        schema = (
            StructType.fromDDL(schema_def)
            if isinstance(schema_def, str)
            else schema_def
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[tuple]]:
        dates = [None, *DAYS]
        few_texts = TEXTS[:2] + TEXTS[5:6]
        recent_dates = [None, *DAYS[2:8]]
        public_ids = PUBLIC_IDS + [f"{n:010d}" for n in range(1, 900)]
        students = (
            STUDENTS[:-6],
            public_ids,
            TEXTS,
            TEXTS,
            few_texts,
            DATE_TEXTS,
            TEXTS,
            CODES,
        )
        stable_students = (
            STUDENTS[-6:-2],
            PUBLIC_IDS,
            few_texts,
            TEXTS,
            [None],
            [None],
            few_texts,
            [1],
        )
        schools = (
            SCHOOLS[:-1],
            few_texts * 8 + TEXTS,
            few_texts,
            CODES[:3],
            CODES,
            CAPACITIES,
        )
        enrollments = (
            ENROLLMENTS[:-3],
            STUDENTS,
            SCHOOLS,
            STATUSES,
            dates,
            dates,
            TEXTS,
        )
        clean_enrollments = (
            ENROLLMENTS[3:5],
            STUDENTS[1:],
            SCHOOLS[1:],
            STATUSES[:2],
            dates[:2],
            [None],
            TEXTS,
        )
        years = [None, 2024, 2025, 2026]
        grades = [None, 0, 12]
        labels = [None, 0, 1, 2]
        associations = (
            STUDENTS[:16],
            SCHOOLS[:4],
            years,
            dates,
            dates,
            grades,
            CODES,
            CODES,
            labels,
        )
        return {
            "source_students": self.feed(0, 150, students)
            + self.feed(1000, 60, stable_students),
            "source_schools": self.feed(0, 120, schools),
            "source_enrollments": (
                self.feed(0, 400, enrollments, BATCHES[:-3])
                + self.feed(1000, 60, clean_enrollments)
            ),
            "school_associations": self.numbered(300, associations),
            "target_students": [
                (
                    key,
                    *self.draw(TEXTS, TEXTS, TEXTS),
                    self.time(),
                    *self.draw(CODES[1:], DAYS),
                )
                for key in STUDENTS[2::2]
            ],
            "target_schools": self.numbered(
                150,
                (
                    SCHOOLS[2:] + [1] * 6,
                    few_texts,
                    few_texts,
                    DAYS,
                    dates,
                    [0, 0, 1, 2],
                ),
            ),
            "target_enrollments": [
                (
                    key,
                    *self.draw(STUDENTS[:4], SCHOOLS, STATUSES, recent_dates),
                    self.time(),
                )
                for key in ENROLLMENTS[1::2]
            ],
            "csv_lines": self.csv_lines(),
            "run_log": self.run_log(),
            "flow_steps": self.flow_steps(),
            "dq_rules": self.rules(),
            "code_values": [
                (code, "set", *self.draw(TEXTS[1:])) for code in CODES[1:-1]
            ],
            "student_registrations": self.numbered(
                120,
                (TEXTS, TEXTS, few_texts, DATE_TEXTS, TEXTS, SCHOOLS, CODES[:3], CODES),
            ),
        }

    def draw(self, *pools) -> tuple:
        return tuple(self.random.choice(pool) for pool in pools)

    def time(self) -> datetime:
        midnight, minutes, micros = self.draw(
            MIDNIGHTS, [0, 30, 60, 120, 150, 210], [-1, 0, 0, 1]
        )
        return midnight + timedelta(minutes=minutes, microseconds=micros)

    def numbered(self, row_count: int, pools: tuple) -> list[tuple]:
        return [(row_id, *self.draw(*pools)) for row_id in range(row_count)]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        return self.random.sample(rows, len(rows))

    def feed(
        self, first_id: int, row_count: int, pools: tuple, batch_ids=BATCHES
    ) -> list[tuple]:
        changes = [
            (
                first_id + offset,
                *self.draw(*pools),
                self.time(),
                *self.draw(LOAD_DATES, batch_ids),
            )
            for offset in range(row_count)
        ]
        return self.with_copies(changes)

    def run_log(self) -> list[tuple]:
        row_counts = [None, -1, 0, 10, 2**62]
        full_pools = (
            BATCHES + [None],
            FLOWS,
            STEPS,
            EVENTS,
            DURATIONS,
            MESSAGES,
            row_counts,
        )
        hot_key_pools = (
            BATCHES[:2],
            FLOWS[1:3],
            STEPS[3:5],
            EVENTS[4:],
            DURATIONS[5:],
            MESSAGES,
            row_counts,
        )
        row_pools = [full_pools] * 600 + [hot_key_pools] * 120
        return self.with_copies(
            [(self.time(), *self.draw(*pools)) for pools in row_pools]
        )

    def flow_steps(self) -> list[tuple]:
        dependencies = [
            None,
            *(self.random.choices([*STEPS, "undefined"], k=n % 3) for n in range(30)),
        ]
        return self.numbered(30, (FLOWS[1:], STEPS[1:], TEXTS, dependencies, [None, 1]))

    def rules(self) -> list[tuple]:
        tables = [
            None,
            "Source_students",
            "run_log",
            "target_students",
            *list(SCHEMAS)[:3] * 3,
        ]
        columns = [
            None,
            "*",
            "EMAIL",
            "1) --",
            "email",
            "address",
            "modified_at",
            "load_date",
        ]
        metrics = [
            None,
            "ROW_COUNT",
            "row_count",
            "null_count",
            "distinct_count",
            "duplicate_keys",
        ]
        operators = [None, "=", "in", "==", "!=", "<", "<=", ">", ">="]
        return self.numbered(
            300, (tables, columns, metrics, operators, [None, -1, 0, 19, 100])
        )

    def csv_lines(self) -> list[tuple]:
        file_names = [
            "a.csv",
            "A.csv",
            "_hidden.csv",
            "",
            "sub/dir é%41.csv",
            "n" * 300,
        ]
        lines = []
        for entity in (*EXPORT_COLUMNS, "Student"):
            columns = list(EXPORT_COLUMNS[entity.lower()])
            headers = [
                columns,
                columns,
                columns[::-1],
                columns[:2],
                [*columns, "Homeroom", "email"],
            ]
            headers.append(["", "Email", "Email", "a.b `c`", *columns])
            for name, header in zip(
                self.random.sample(file_names, len(file_names)), headers
            ):
                header_line_numbers = self.random.choice(
                    [[1], [1], [1], [1, 1], [], [0]]
                )
                texts = [",".join(header)] * len(header_line_numbers)
                record_count = self.random.choice([0, 40, 60])
                texts += [self.csv_line(len(columns)) for _ in range(record_count)]
                line_numbers = header_line_numbers + [
                    2 + n // 2 for n in range(len(texts))
                ]
                lines += [
                    (name, entity, n, text, self.time())
                    for n, text in zip(line_numbers, texts)
                ]
        return [(line_id, *line) for line_id, line in enumerate(lines)]

    def csv_line(self, column_count: int) -> str:
        if self.random.random() < 0.1:
            return self.random.choice(["", "  ", "\t", ",", '""', "#1,2"])
        values = [
            text
            for text in TEXTS + DATE_TEXTS * 2
            if text is not None and "\n" not in text
        ]
        field_count = column_count + self.random.choice([-2, 0, 0, 0, 0, 1])
        fields = [
            *self.draw(
                ["", "7", "007", " 7", "-7", "1" * 18, "1" * 19], ["", "01", "-2"]
            )
        ]
        fields += self.random.choices(values, k=field_count - 2)
        return ",".join(map(self.csv_field, fields))

    def csv_field(self, value: str) -> str:
        needs_quotes = '"' in value or "," in value or self.random.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value
