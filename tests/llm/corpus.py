"""Small test corpora. All text defined here is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es of or nt ea ti to it st ing ly wh".split(),
    "south": "ra co mi os as ar ue ie ción ñ ll rr ez ado que ga ja bo ta do ci í".split(),
    "east": "ст но ко ра ли ва не по ен ов ть ка да ми ло ры жи чу".split(),
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """key row kept size score verdict digest part copies origin draw weight target rank
    prompt ids length start block counts home root found secrets n_words n_tokens a.b""".split()

DOCUMENTS_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    """Generate text from random syllables, with twelve words per line."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"new{rng.randrange(50)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(80, 1), "north", "web"),
    (1, generate_text(80, 1), "north", "web"),
    (1, generate_text(60, 2), "north", "books"),
    (2, generate_text(80, 1), None, None),
    (None, generate_text(80, 1), "north", "web"),
    (None, generate_text(70, 3, "south"), "south", None),
    (None, None, None, None),
    (3, None, "north", "web"),
    (4, "", "north", "empty"),
    (5, " \t\n\x0b\x0c\r ", "south", "web"),
    (6, "one", "north", "web"),
    (7, "ONE\n", "north", "books"),
    (8, "12 + 34 = 46 !", "north", "web"),
    (9, "É é  \U0001f600 \x00 é ΟΔΟΣ <|endoftext|> it's\x85x  \x1c y", "south", "é"),
    (-(2**62), generate_text(60_000, 4), "north", "books"),
    (2**62, "x" * 100_000 + " " + "x" * 99_999 + "y", "north", "web"),
]


def table(spark: SparkSession, rows: Iterable[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (id, text[, lang[, source]]) rows, adding the conflicting columns."""
    records = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_ARROW_SCHEMA.names, row)) for row in rows],
        DOCUMENTS_ARROW_SCHEMA,
    )
    docs = spark.createDataFrame(records).repartition(partitions)
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def load_sample_rows(data_dir: str) -> list[tuple]:
    """Load the sample documents as (id, text, lang, source) tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENTS_ARROW_SCHEMA.names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row over the given columns (all by default)."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())
