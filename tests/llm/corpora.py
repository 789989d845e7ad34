"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "th ing er st nd wh ou ea".split(),
    "south": "ción ña os ll que ar ado í".split(),
    "east": "sch keit ung ü tz pf ein ß".split(),
}

# Output and temporary column names used by the operators.
CONFLICTING_COLUMNS = (
    "a b bucket chars_encoded class_id contaminated count edited fingerprint found ids lang_pred "
    "matches n n_tokens part place predicted rank root score shard size slot start toxic tree trip "
    "word _place _salt"
).split()


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int, language: str = "north") -> str:
    return " ".join(words(rng, count, language))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "x",
    "12 345 ?!",
    "  Leading and trailing,  twice.  ",
    "It's two\n\nlines.\r\nTabs\tand\x0bcontrols\x00\x1c here",
    "İstanbul ΟΔΟΣ Straße e\u0301 \u0301 no\u00a0 break\u3000 wide\u2003 \n x",
    "日本語のテキスト、空白なし。🙂🙂",
    "<|endoftext|> <s> <0x0A> <unk>",
    "a" * 3_000 + " " * 333 + "=" * 77,
    "same " * 500,
    prose(random.Random(0), 60_000),
]


def documents(spark: SparkSession, texts, ids=None, languages=None) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    rows = list(zip(ids, texts, languages or [None] * len(texts)))
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
