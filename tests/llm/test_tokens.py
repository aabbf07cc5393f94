"""Encoding, token files and packing, by exact round trips."""

import io
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from pedalytics.llm import encoding, packing, token_store

TEXTS = [(3, "The quick  brown fox.\n\n It's here\t"), (1, None), (2, ""), (7, "naïve café 漢字 <|endoftext|> x"), (7, "again"), (None, "no id"), (9, "long words " * 900)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(encoding.tokenizer_path())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB é1²ªß.,!'sl \n\t\r\x0b\x1c\x85\xa0\u2003\u3000_-×ɏɐЖ漢\u0301🚲"), max_size=20), max_size=4))
def test_words_encode_like_whole_texts(texts):
    encoder = encoding.encoder(encoding.tokenizer_path())
    texts.append("".join(texts) + "<|endoftext|>it's")
    whole = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == whole


def test_encoder_forgets_words_beyond_its_limit(tokenizer):
    small = encoding.Encoder(encoding.tokenizer_path(), remember=2)
    for text in ("one two three", " two", "four five", " two six"):
        assert small.encode([text]) == [np.array(tokenizer.encode(text).ids, "<u4").tobytes()]
    assert len(small.known) <= 2 and len(small.known.older) <= 2
    assert " two" in {*small.known, *small.known.older}


def test_other_tokenizers_encode_whole_texts():
    path = os.path.join(os.path.dirname(encoding.tokenizer_path()), "word_bpe_49k.json")
    text = "The Quick  brown fox's 42 wheels"
    assert encoding.Encoder(path).encode([text]) == [np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()]


def expected(tokenizer):
    return sorted((-1 if i is None else i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, encoding.END_ID]) for i, t in TEXTS)


def test_token_files_round_trip(spark, tmp_path, tokenizer):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, part int").repartition(3)
    files = token_store.write_token_files(docs, str(tmp_path / "files"))
    rows = sorted(token_store.read_token_files(files).collect(), key=lambda r: r.start)
    found = [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert sorted(found) == expected(tokenizer) and [i for i, _ in found] == sorted(i for i, _ in found)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()
    assert [r.ids_crc32 for r in sorted(token_store.read_token_files(files, digest=True).collect(), key=lambda r: r.start)] == [zlib.crc32(r.ids) for r in rows]
    assert token_store.find_documents(files, [3, 12345])[3].tolist() == dict(expected(tokenizer))[3]
    assert token_store.read_token_files(token_store.write_token_files(docs.limit(0), str(tmp_path / "none"))).count() == 0


def test_only_needed_frames_are_read_and_damage_is_found():
    out = io.BytesIO()
    writer = token_store.TokenFileWriter(out, frame_ids=10)
    docs = {i: np.arange(7 * i, dtype="<u4") for i in range(6)}
    for i, ids in docs.items():
        writer.add(i, ids.tobytes())
    writer.close()
    data = bytearray(out.getvalue())
    reader = token_store.TokenFileReader(io.BytesIO(data))
    assert {i: ids for i, _, ids in reader.documents()} == {i: ids.tobytes() for i, ids in docs.items()}
    data[int(reader.places[0]) + 12] ^= 255  # made-up damage in the first frame
    damaged = token_store.TokenFileReader(io.BytesIO(data))
    assert [ids for *_, ids in damaged.documents({5})] == [docs[5].tobytes()]
    with pytest.raises(Exception):
        list(damaged.documents({1}))


def test_plan_fills_every_sequence_without_gaps():
    random.seed(2)
    for _ in range(200):
        capacity = random.randint(1, 30)
        counts = {n: random.randint(1, 20) for n in random.sample(range(1, capacity + 1), random.randint(1, capacity))}
        placed, sequences = dict.fromkeys(counts, 0), {}
        for length, rank, n, sequence, offset in packing.plan_slots(counts, capacity):
            assert rank == placed[length]
            placed[length] += n
            for k in range(n):
                sequences.setdefault(sequence + k, []).append((offset, length))
        assert placed == counts
        for parts in sequences.values():
            parts.sort()
            assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts[:-1]]).tolist() and sum(parts[-1]) <= capacity


def test_packed_pieces_rebuild_every_document(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, rank int").repartition(2)
    rows = packing.pack(docs, capacity=64, with_ids=True).toPandas()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == np.cumsum([0, *own["length"][:-1]]).tolist()
    assert [zlib.crc32(b) for b in rows["ids"]] == rows["ids_crc32"].tolist()
    once = rows[rows["doc_id"] != 7].fillna({"doc_id": -1}).sort_values(["doc_id", "piece"])
    rebuilt = [(int(i), np.frombuffer(b"".join(own["ids"]), "<u4").tolist()) for i, own in once.groupby("doc_id")]
    assert rebuilt == [(i, ids) for i, ids in expected(tokenizer) if i != 7]
    assert (rows[rows["piece"] > 0]["length"] == 64).all()
    assert packing.pack(docs.limit(0)).count() == 0
