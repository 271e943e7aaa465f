"""Helpers for building small synthetic test corpora."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept score spans counts size component group payload summary verdict graded secrets doc "
    "bucket offset length start host lot grade n_tokens words seeds found_in item_id weight "
    "digest node row"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "123 456 !!!",
    "nul\x00inside and no-break space\x1cor\x85next line",
    "😀 émoji é İstanbul ΣΟΦΟΣ straße 中文字符 ▁marked",
]


def make_random_text(seed, n_words, vocabulary=5000):
    """Generate seeded random text. The default vocabulary makes repeated phrases unlikely."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_words(text, positions, prefix="changed"):
    """Replace the word at each of the given positions with a placeholder."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame from texts or tuples, adding conflicting column names."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df, id_col="doc_id"):
    """Collect rows into a dictionary keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    assert len(rows) == len({row[id_col] for row in rows})
    return {row[id_col]: row for row in rows}


def read_records(data_dir, table_name="documents"):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
