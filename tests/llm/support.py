"""Small test corpora and helpers. All text is synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc _doc key _key _found _fields row _added place order hash one before total _block _salt "
    "_rank _share _copy group size features component variant a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "\nthree\x0bword  text\r\n",
    "nul\x00and\x1cother\x85controls\xa0stay inside words",
    "ÀÉÎ İstanbul ǅ ſ K 漢字かな 😀😀 é",
    "12345 !!! #*$%&|<> ...",
    "same line\nsame line\n\n\nsame line \nsame line",
    "la la la la la la la la la la la la la la la la",
]


def make_random_text(seed: int, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate random words so that texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows, with optional language and source."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}


def assert_passes_columns_through(
    operator, docs: DataFrame, overwritten_cols: tuple = ()
) -> None:
    """Assert that extra columns do not affect results and are preserved unless overwritten."""
    baseline_df = operator(docs)
    extended_df = operator(
        docs.withColumns(
            {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *overwritten_cols)}
        )
    )
    assert sorted(extended_df.columns) == sorted(
        [*baseline_df.columns, *CONFLICTING_COLUMNS]
    )
    rows = extended_df.collect()
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
    actual = [str([row[name] for name in baseline_df.columns]) for row in rows]
    assert sorted(actual) == sorted(str(list(row)) for row in baseline_df.collect())


def run_query(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.execute(sql).fetchall()
