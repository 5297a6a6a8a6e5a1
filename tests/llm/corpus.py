"""Small test corpora. All text is synthetic."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = {
    "de": ["sch", "ung", "keit", "ü", "ein", "ber", "ch", "ß"],
    "en": ["th", "ing", "wh", "ed", "ly", "ou", "sh", "ea"],
    "es": ["ción", "ll", "ar", "os", "ñ", "que", "í", "do"],
    "ru": ["ов", "ни", "ст", "ра", "ко", "ть", "я", "же"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "It's O'Hara's 3,141st café — naïve spaces\x1f\x00 and\x85controls\n\n",
    "é ́ İSTANBUL ΟΔΟΣ ǅ ß ẞ ﬁ ½ ٣ 薬局で買う \N{HERB}\N{ZERO WIDTH JOINER}\N{HERB}",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "1 2 3 ### $$$ |",
]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    row new document number count shard score rank line lines first place key part bucket start
    spans dropped fingerprint root leader class word block held_out n_words content _salt a.b
""".split()

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(seed, num_words=60, lang="en"):
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def all_strings(alphabet, lengths):
    return [
        "".join(letters) for n in lengths for letters in product(alphabet, repeat=n)
    ]


def create_test_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with up to three partitions and extra columns to test name collisions."""
    base_df = spark.createDataFrame(list(rows), schema).coalesce(3)
    extra_cols = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in base_df.columns
    )
    return base_df.select("*", *extra_cols)


def write_documents(folder, rows):
    """Write ``(doc_id, text, lang)`` tuples to ``documents.parquet`` in ``folder``."""
    records = [
        dict(
            zip(
                DOCUMENT_SCHEMA.names,
                (*row, "web", row[1] and len(row[1]) or 0),
                strict=True,
            )
        )
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA), f"{folder}/documents.parquet"
    )
    return str(folder)


def read_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
