"""Small test corpora. All texts and addresses, valid or malformed, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
PAGE_SCHEMA = "page_id long, url string, html string"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "_in0 digest ids kept key lang_pred layout margin n_chars n_tokens node payload row score "
    "text_hash weight"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "it's  Don'T\n\n\nwe'll   x ",
    "a  b   c\x1c d\x85\te　",
    "<|endoftext|>x <|startoftext|> \n<|endoftext|><|endoftext",
    "ΟΔΟΣ İstanbul é ́ ẞ 😀👍🏽 \x00 日本語のテキスト 12345",
    "a" * 20_000,
    "ab " * 5_000,
]


def make_random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_fuzz_text(rng: random.Random, num_fragments: int) -> str:
    """Concatenate short random substrings of the edge-case texts and generated prose."""
    sources = [*EDGE_CASE_TEXTS[2:8], make_random_text(rng, 30)]
    sampled_texts = (rng.choice(sources) for _ in range(num_fragments))
    return "".join(
        text[rng.randrange(len(text)) :][: rng.randint(1, 15)] for text in sampled_texts
    )


def create_df_with_extra_columns(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns to check that operators tolerate name collisions."""
    return create_df(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))
    )


def with_edge_case_ids(texts: list[str | None]) -> list[tuple]:
    """Assign IDs, then append a duplicate row, a duplicate ID with different text and a null ID."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (0, texts[-2]), (None, texts[-1])]
