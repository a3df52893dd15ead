"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne ru ta vo pé sü dra ñu zi be gor fen".split()

# Column names the operators use themselves, included to catch name collisions.
CLASHING_COLUMNS = (
    "bucket component_id copy count cut digest fingerprint kept key label leaking lines n_tokens "
    "rank score shard source_doc_id start text_hash text_key verdict"
).split()


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, long and unusual texts, a null ID and a duplicate."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two  WORDS\n",
        "ÄÖÜ İstanbul 漢字 かな 🙂 a\x00b  <|endoftext|> it's",
        "x" * 30_000,
        generate_text(60_000, seed=first_id),
    ]
    duplicate_row = (first_id - 1, generate_text(120, seed=first_id + 1))
    null_id_row = (None, generate_text(90, seed=first_id + 2))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        null_id_row,
        (-7, generate_text(70, first_id + 3)),
    ]


def make_documents_df(spark: SparkSession, rows, id_col: str = "doc_id") -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, plus all `CLASHING_COLUMNS`."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({id_col: ids, "text": texts}))
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("theirs")))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
