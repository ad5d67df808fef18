"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from marketlake.sources.summaries import create_summary_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row digest score values features label ids batch block shard rule start a.b".split()

EDGE_CASE_DOCUMENT_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "One",
    "  two  words \n\n and\tmore,  here. ",
    "It's 12.50, isn't it?.. 'll\n's",
    "Ünïcödé e\u0301 ΣΟΦΟΣ. İ ﬁne ½ Ｗide\u00a0space\u2003here \u3000x \x85y \x1cz",
    "日本語のテキスト 😀👩\u200d👩\u200d👧 \U000e0041 \x00 \ufffd ▁mark▁",
    "<|endoftext|> </s> <s> <unk> <0x41> a<|startoftext|>.b",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark, rows, schema=DOCUMENT_SCHEMA, num_partitions=3):
    """Create a repartitioned DataFrame with extra columns that collide with internal column names."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_summary_df(spark, rows, schema)
        .withColumns(extra_columns)
        .repartition(num_partitions)
    )
