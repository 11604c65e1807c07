"""Compare the relational lattice tokenizer against SentencePiece and check round trips."""

import random
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest

from clicksieve.llm.corpus import read_table
from clicksieve.llm.lattice import Vocabulary, segment_words
from clicksieve.llm.tokenization import decode, encode, tokenized_documents
from tests.build import make_df
from tests.compare import get_physical_plan, collect_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_df_with_colliding_columns,
    generate_text,
    check_and_drop_colliding_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_token_ids_match_sentencepiece_on_sample_dataset(spark, small_shop, vocabulary):
    texts = dict(
        collect_rows(
            read_table(spark, small_shop, "documents").select("doc_id", "text")
        )
    )
    result = tokenized_documents(spark, small_shop)
    rows = collect_rows(result)
    assert sorted(row[0] for row in rows) == sorted(
        texts
    ) and "ReusedExchange" in get_physical_plan(result)
    for doc_id, ids, n_tokens, round_trip in rows:
        assert list(ids) == vocabulary.model.encode(texts[doc_id])
        assert n_tokens == len(ids) and round_trip


def test_token_ids_match_sentencepiece_on_edge_cases(spark, vocabulary):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a▁b",
        "<s> <0x41>",
        "日本語のテキスト🙂\x00",
        "x;\r\n\ty",
        generate_text(1, 20_000) * 10,
    ]
    texts += [f"{char * count}end" for char in " -=a" for count in range(1, 70)]
    for alphabet in ("ab ", "thein ", " -=*./\r\n", "абвг де"):
        texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(100)]
    rows = [(i % 50 or None, text) for i, text in enumerate(texts)] + [(1, ""), (1, "")]
    actual = check_and_drop_colliding_columns(
        encode(
            make_df_with_colliding_columns(spark, DOCS_SCHEMA, rows),
            vocabulary,
            block_bytes=1_000,
        )
    )
    expected = [
        (doc_id, None if text is None else vocabulary.model.encode(text))
        for doc_id, text in rows
    ]
    assert Counter(str((row["doc_id"], row["ids"])) for row in actual) == Counter(
        map(str, expected)
    )


def test_token_ids_match_sentencepiece_on_long_runs_without_word_boundaries(
    spark, vocabulary
):
    rng = random.Random(1)
    texts = [
        f"{prefix}{pattern * 1_001}."
        for prefix in ("", "a b")
        for pattern in ("ere", "-", " ", "=")
    ]
    for alphabet in ("thein", "ACGT", "абвгде", "-=*"):
        texts += [
            "".join(rng.choices(alphabet, k=length)) for length in (512, 513, 5_000)
        ]
    encoded_df = encode(
        make_df(spark, DOCS_SCHEMA, list(enumerate(texts))), vocabulary
    ).orderBy("doc_id")
    assert [row.ids for row in encoded_df.collect()] == vocabulary.model.encode(texts)


def test_round_trips(spark, vocabulary):
    texts = [None, "", "  two  spaces ", "er" * 3_000, "\U0010ffff", "a▁b"]
    rows = check_and_drop_colliding_columns(
        encode(
            make_df_with_colliding_columns(spark, DOCS_SCHEMA, list(enumerate(texts))),
            vocabulary,
        )
    )
    assert {row["doc_id"] for row in rows if row["round_trip"]} == {0, 1, 2, 3, 4}
    assert {row["doc_id"] for row in rows if row["n_tokens"] == 0} == {0, 1}


def test_decode_matches_sentencepiece_on_special_and_invalid_ids(spark, vocabulary):
    id_lists = [
        [],
        [1, 22557, 1526, 2],
        [22557, 0],
        [22557, 3 + 0xC3],
        [22557, None, -1, 10**6],
        None,
    ]
    decoded_df = decode(make_df(spark, "ids array<int>", zip(id_lists)), vocabulary)
    texts = [text for _, text in collect_rows(decoded_df)]
    assert texts == [
        *map(vocabulary.model.decode, [*id_lists[:4], [22557, 0, 0, 0]]),
        None,
    ]


def test_unigram_segmentation_minimizes_cost(spark, vocabulary):
    rng = random.Random(2)
    pieces = ["a", "b", "ab", "ba", "aa", "aba", "bab", "abab"]
    costs = [rng.uniform(1, 4) for _ in pieces]
    table = pa.table(
        {"piece": pieces, "id": pa.array(range(1, 9), pa.int32()), "cost": costs}
    )

    @cache
    def compute_min_cost(word):
        prefix_matches = (
            pair for pair in zip(pieces, costs) if word.startswith(pair[0])
        )
        return min(
            (
                cost + compute_min_cost(word[len(piece) :])
                for piece, cost in prefix_matches
            ),
            default=0.0,
        )

    words = make_df(
        spark, "word string", zip({generate_text(seed, 1, "ab") for seed in range(200)})
    )
    for word, ids in collect_rows(
        segment_words(words, Vocabulary(vocabulary.model, table))
    ):
        assert "".join(pieces[i - 1] for i in ids) == word
        assert sum(costs[i - 1] for i in ids) == pytest.approx(compute_min_cost(word))
