"""Trie encoding against the tokenizers library, and decoding as a round trip."""

import hashlib
import random
import re
from functools import lru_cache

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from pedalytics.llm import bpe_trie, queries
from pedalytics.llm.encoding import tokenizer_path


@lru_cache
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def tokenizer():
    return library()


def library_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encoded(texts):
    return [memoryview(ids).cast("i").tolist() for ids in bpe_trie.trie_encoder(tokenizer_path()).encode(texts)]


def test_words_encode_like_the_library(tokenizer):
    random.seed(8)
    letters = ["ab", "aeinrst", "esz =-", "the andion", "äöüé sch", "漢字かЖд́ a", "0123 .,'sl\n"]
    words = ["".join(random.choices(random.choice(letters), k=random.randint(1, 30))) for _ in range(20_000)]
    assert encoded(words) == [library_ids(tokenizer, w) for w in words]


def test_every_token_encodes_as_the_library_says(tokenizer):
    merges = bpe_trie.trie_encoder(tokenizer_path()).merges
    texts = [t.decode() for t in merges.ids if t.isascii()]
    assert encoded(texts) == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_any_text_encodes_like_the_library(text):
    texts = [text, text + "<|endoftext|>" + text]
    assert encoded(texts) == [library_ids(library(), t) for t in texts]


def test_words_are_forgotten_without_changing_results(tokenizer):
    small = bpe_trie.TrieEncoder(tokenizer_path(), remember=3)
    for text in ("one two three four", "two five", "six two seven", "eight nine"):
        assert memoryview(small.encode([text])[0]).cast("i").tolist() == library_ids(tokenizer, text)
    assert len(small.known) < 10


def test_damaged_and_unknown_ids_decode_like_the_library(tokenizer):
    encoder = bpe_trie.trie_encoder(tokenizer_path())
    random.seed(4)
    for _ in range(500):
        ids = random.choices([*range(94, 256), 50256, 60000, 262], k=6)
        assert encoder.decode(ids) == tokenizer.decode([i for i in ids if i < 50257], skip_special_tokens=False)


def test_documents_round_trip_through_spark(spark, tmp_path, tokenizer):
    texts = [(3, "The quick  brown fox.\n\n It's here\t"), (1, None), (2, ""), (7, "naïve café 漢字 <|endoftext|> x"), (7, "again"), (None, "no id"), (9, "long words " * 9000), (9, "long words " * 9000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, ids string")
    found = bpe_trie.encode_documents(docs.repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.decoded, r.ids) for r in found) == sorted((i or 0, t or "", library_ids(tokenizer, t)) for i, t in texts)
    assert bpe_trie.encode_documents(docs.limit(0)).count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(i or 0, len(ids), sha(",".join(map(str, ids))), sha(t or "")) for i, t in texts for ids in [library_ids(tokenizer, t)]]
    assert sorted((r.doc_id or 0, *r[1:]) for r in queries.encoded_documents(spark, str(tmp_path)).collect()) == sorted(expected)


def test_texts_are_encoded_once_for_ids_and_decoded_text(spark, tmp_path):
    spark.createDataFrame([(1, "one two")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    plan = queries.encoded_documents(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert [len(re.findall(r"\(text#", calls)) for calls in re.findall(r"ArrowEvalPython \[(.*?)\], \[", plan)] == [1]


def test_columns_of_ids_decode_like_the_library(spark, tokenizer):
    random.seed(5)
    # made up for the test: most of these ids are single bytes that give damaged text
    rows = [random.choices([*range(94, 256), 50256, 262], k=n % 7) for n in range(200)]
    given = [*rows, [60000, 262, -1, None, 2**31 - 1], None, []]
    found = spark.createDataFrame(list(enumerate(given)), "n int, ids array<int>").repartition(3).select("n", bpe_trie.decoded_text("ids")).collect()
    assert [text for _, text in sorted(found)] == [*(tokenizer.decode(r, skip_special_tokens=False) for r in rows), tokenizer.decode([262]), None, ""]
    texts = ["It's  one <|endoftext|>", None, ""]
    found = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", bpe_trie.token_ids("text")).collect()
    assert [ids for _, ids in sorted(found)] == [library_ids(tokenizer, t) for t in texts]
