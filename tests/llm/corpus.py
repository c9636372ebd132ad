"""Small test corpora. All texts, hosts and labels are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

SYLLABLES = {
    "aa": "ba da ka la ma na ra sa ta va ni ri".split(),
    "bb": "sch tz öl üm pf ech ung ei ck ß ent orf".split(),
    "cc": "ж ши по ст ра ов ен ки ло ть ба ю".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "12 34 !!",
    "nul\x00inside and a no-break space or\x1c\x85others",
    "İstanbul ΟΔΟΣ Éa é ́x 😀😀 漢字かな",
    "### <|endoftext|> it's <b>50%</b> & $3 | *",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "a " * 300,
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "https://EXAMPLE.org/es/1?x=/en/1#y",
    "https://example.org",
    "https://example.org?/es/",
    "https://notexample.org/es/",
    "http://a.b.example.org/en/10",
    "http://org/",
    "http://ÉX.com/de/\nx",
    "http://x.com/DE/",
    "http://x.com:80/de/",
    "see?http://x.com/fr/?u=http://y.org/",
    "http://user:pw@M.Casino-Win.example.net.:8080/x",
    "http://casino-win.example.com/fr/1",
    "http://notcasino-win.example.net/",
]

# Names that collide with the operators' output and intermediate columns.
CLASHING_NAMES = (
    "_record _removal _removal_key _words _source _id _found _verdict _listing key row set size"
    " count digest label draw line rate copies origin Score predicted n_words kept matches spans"
    " licenses host rule a.b"
).split()


def generate_prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def generate_junk_text(seed: int, n_words: int) -> str:
    return " ".join(
        f"{word.upper()}!! $$$" for word in generate_prose(seed, n_words).split()
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_df(spark, "doc_id long, text string", list(rows)).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case and very long texts, a duplicate row, an ID with two texts, and null IDs."""
    duplicate_row = (40, generate_prose(40, 30))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (30, generate_prose(30, 30_000)),
        duplicate_row,
        duplicate_row,
        (41, generate_prose(41, 25)),
        (41, generate_prose(42, 25)),
        (None, generate_prose(43, 25)),
        (None, None),
        (-5, duplicate_row[1]),
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    langs = ["bb", "aa"]
    clean_rows = [
        (100 + n, generate_prose(n, 60, langs[n % 2]) + "\nRead more!")
        for n in range(40)
    ]
    junk_rows = [(200 + n, generate_junk_text(n, 40)) for n in range(15)]
    sources = ["b", None, "a", "É", "a"]
    return {
        "documents": [
            *(
                (i, text, None, sources[(i or 0) % 5], None)
                for i, text in edge_case_rows() + junk_rows
            ),
            *(
                (i, text, langs[i % 2], sources[i % 5], len(text))
                for i, text in clean_rows
            ),
        ],
        "labels": [
            *((i, 1, 0) for i, _ in clean_rows),
            *((i, 0, None) for i, _ in junk_rows),
            *[(None, 1, 0), (0, 0, 0), (4, None, 0), (101, 1, 0), (999, 1, 0)],
        ],
        "benchmark": [
            (1, generate_prose(41, 12)),
            (10, "One."),
            (9, "one"),
            (2, None),
            (None, "same line"),
        ],
        "pages": [
            *((n, url, None) for n, url in enumerate(EDGE_CASE_URLS)),
            *[(None, None, "")] * 2,
        ],
    }


def write_corpus(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
