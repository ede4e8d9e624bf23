"""Small corpora that the tests build for themselves. All texts are made up for the tests."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key row hash lines removed start score fingerprint component leader copy words seeds labels "
    "weight fold n payload content lot lane count shard dimension _lookup_0 a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "12 + 34 = 46",
    "one",
    "Two  Words\t",
    "ÄÖÜ İstanbul ß ﬁn e\u0301\xa0x\u2028y\x0bz\x1c\r\n",
    "汉字没有空格，かなもない。",
    "\x00 🙂 👩\u200d👩\u200d👧 \U0010ffff",
    "it's <|endoftext|> they'LL   go  \n\n  on ",
]


def prose(seed: int, n_words: int, letters: str = "abcdefghilmnoprstu") -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    vocab_rng = random.Random(letters)
    rng = random.Random(seed)
    vocab = [
        "".join(vocab_rng.choices(letters, k=vocab_rng.randint(2, 8)))
        for _ in range(500)
    ]
    return " ".join(rng.choices(vocab, [1 / rank for rank in range(5, 505)], k=n_words))


def documents(
    spark: SparkSession, records: Iterable[tuple], *extra_fields: str
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and `extra_fields` (DDL), plus conflicting columns."""
    return with_conflicting_columns(
        make_df(
            spark, records, ", ".join(["doc_id long", "text string", *extra_fields])
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(3)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
