import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from riskpanel.llm import token_counts
from riskpanel.llm.documents import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns

EDIT_TYPE = "struct<start: long, length: int, replacement: string>"
SCHEMA = f"doc_id long, text string, edits array<{EDIT_TYPE}>"
FRAGMENTS = [" ", "  ", "\n", "\u00a0", "\x1c", *"'s ' t re . , 42 é 🙂 word".split()]


@pytest.fixture(scope="module")
def ranks():
    return resolve_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def count_whole():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def collect_edited_rows(spark, ranks, rows):
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    index_df = token_counts.index_documents(docs, ranks)
    return token_counts.apply_edits(
        index_df.withColumn("before", index_df.n_tokens), ranks
    ).collect()


def test_counts_match_full_encoding_after_random_edits(spark, ranks, count_whole):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=200)) for _ in range(150)),
    ]
    rows, expected = [], []
    for original in texts:
        text, edits = original or "", []
        for _ in range(rng.randint(1, 25)):
            start = rng.randint(0, len(text))
            length = rng.choice([0, 1, 1, 3, 90])
            replacement = "".join(
                rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 2, 400]))
            )
            edits.append((start, length, replacement))
            text = text[:start] + replacement + text[start + length :]
        rows.append((rng.choice([None, 1]), original, edits))
        expected.append((count_whole(original), text, count_whole(text)))
    edited_rows = collect_edited_rows(spark, ranks, rows)
    assert [(row.before, row.text, row.n_tokens) for row in edited_rows] == expected
    for nodes in (nodes for row in edited_rows for nodes in row.tree):
        assert all(
            nodes[i] == sum(nodes[2 * i : 2 * i + 2]) for i in range(1, len(nodes) // 2)
        )


def test_small_edit_reencodes_few_characters(spark, ranks):
    [row] = collect_edited_rows(
        spark, ranks, [(1, prose(random.Random(3), 20_000), [(50_000, 4, "new words")])]
    )
    assert 0 < row.chars_encoded < 400


def test_long_whitespace_run(spark, ranks, count_whole):
    [row] = collect_edited_rows(
        spark, ranks, [(1, "It's" + "\n" * 1_100_000 + "end.", [(7, 1, " x")])]
    )
    assert row.n_tokens == count_whole(row.text)


def test_null_empty_and_out_of_range_edits(spark, ranks, count_whole):
    edit_lists = [
        None,
        [],
        [None, (None, 2, "x")],
        [(99, 5, "!")],
        [(-2, 3, None)],
        [(0, 99, "")],
    ]
    edited_rows = collect_edited_rows(
        spark, ranks, [(1, "one two", edits) for edits in edit_lists]
    )
    assert [row.text for row in edited_rows] == [
        *["one two"] * 3,
        "one two!",
        "ne two",
        "",
    ]
    assert all(row.n_tokens == count_whole(row.text) for row in edited_rows)


def test_stale_tree_is_rebuilt(spark, ranks):
    index_df = token_counts.index_documents(
        spark.createDataFrame([(1, "old", [])], SCHEMA), ranks
    )
    [row] = token_counts.apply_edits(
        index_df.replace("old", "a new text", "text"), ranks
    ).collect()
    assert row.n_tokens == token_counts.TokenCounter(Path(ranks).read_bytes()).count(
        "a new text"
    )


def test_empty_table(spark, ranks):
    assert collect_edited_rows(spark, ranks, []) == []
