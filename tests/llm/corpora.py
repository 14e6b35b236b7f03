"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c",
    "one",
    "Two  WORDS ",
    "nul\x00 inside\x00",
    "İstanbul ÉCOLE Straße ǅ K",
    "emoji 😀😀 and 𐀀 beyond the plane",
    "no break   wide　   spaces\x1c \x85 end",
    "漢字だけの文章には空白がありません",
    "carriage\r\nreturns;\r\n\r\r  \r ",
    "﻿<s> </s> <unk> <0x41> <|endoftext|>",
    "a" * 700,
    " " * 75 + "x" + " " * 40,
]

# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = [
    *(
        "document",
        "_document",
        "_key",
        "_part",
        "_match",
        "_dropped",
        "_salt",
        "text_hash",
        "line",
        "line_hash",
    ),
    *(
        "term",
        "content",
        "position",
        "first",
        "last",
        "block",
        "order",
        "part",
        "row",
        "rest",
        "count",
        "word",
        "a.b",
    ),
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tus",
    "ea",
    "on",
    "sti",
    "ber",
    "nu",
    "phy",
    "gad",
    "ce",
    "wo",
]


def generate_text(seed, num_words, syllables=tuple(_SYLLABLES)):
    """Generate sentences of synthetic words with a skewed word frequency distribution."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def corpus(spark, texts, ids=None, langs=None):
    """Build a `documents` DataFrame with three partitions. IDs are sequential from 0 unless `ids` is given."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["xx"] * len(texts) if langs is None else langs, pa.string()),
        "source": pa.array(
            [None if index % 2 else "crawl" for index in range(len(texts))], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(docs_df, *output_names):
    """Add columns whose names collide with the operators' internal and output columns."""
    return docs_df.withColumns(
        {name: lit("extra") for name in [*INTERNAL_COLUMN_NAMES, *output_names]}
    )


def collect_by_id(df, *columns):
    """Collect `columns` ordered by `doc_id` (nulls first) as tuples, or as plain values for a single column."""
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def assert_extra_columns_preserved(df):
    assert {row[name] for row in df.collect() for name in INTERNAL_COLUMN_NAMES} == {
        "extra"
    }


def physical_plan(df):
    return df.select("*")._jdf.queryExecution().executedPlan().toString()
