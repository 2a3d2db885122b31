"""Small test corpora and helpers. All texts are synthetic, and the malformed ones are intentional."""

import random
import string
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from kerbline.operators.execution import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "it's we'll they'VE 'r ''s !'re  two  spaces \n\n\n end ",
    "a<|endoftext|>b \n <|endoftext|><|endoftext|> <|endoftext",
    "Größe naïve 漢字かな \U0001f600\U0001f3f3\ufe0f\u200d "
    "\U0001d400\U0001d401c \u0558x \xa0\u2003 \x1c\x00 ٣٤²",
    "\ufeffmarked",
    "a" * 5001,
    "-" * 3000 + " " * 700 + "1234567890" * 120,
    "long line of words. " * 3000,
]

_FRAGMENTS = [
    *(
        "a",
        "the",
        "s",
        "r",
        "e",
        "l",
        "v",
        "é",
        "\U0001d400",
        "\u0558",
        "1",
        "23",
        "'",
        "!",
        "-",
        "\U0001f600",
    ),
    *(" ", "  ", "\n", "\t", "\xa0", "\x1c", "<", "<|end", "oftext|>", "<|endoftext|>"),
]
edge_case_text_strategy = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(3, 9)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed):
    return " ".join(words(num_words, seed))


def documents(spark, texts, ids=None, langs=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        lengths,
        strict=True,
    )
    return create_local_df(
        spark,
        list(rows),
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def pages(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string, html string")


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: lit("own") for name in (*column_names, "odd.name")})


def read_sample_rows(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))


def max_task_share(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
