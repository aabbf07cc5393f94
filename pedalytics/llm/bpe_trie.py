"""Byte-pair encoding that works out shared beginnings of words once, and decoding.

Byte-pair encoding has a useful property: a sequence of tokens is the
encoding of its text exactly if every two neighbours are the encoding of
theirs. So the encoding of a word is that of some beginning of it plus one
last token, and the last token of every beginning is enough to read off the
whole. Distinct words go into a trie, whose nodes are beginnings. One
depth-first walk finds each node's last token from those of its ancestors.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.batches import in_small_batches
from pedalytics.llm.encoding import LAST_LATIN, WORD, byte_characters, tokenizer_path

#: Texts whose words share a trie.
TEXTS_AT_ONCE = 1000
#: Key of a trie node for the word that ends there; the other keys are the bytes that lead on.
WORD_END = -1
BYTES = [bytes([b]) for b in range(256)]


def build_trie(words: set[bytes]) -> dict:
    """A trie as nested dictionaries by byte.

    A word stands as a whole below the last byte that it needs to differ
    from all others, or under ``WORD_END`` if another word continues it.
    """
    trie: dict = {}
    for word in words:
        node, at, end = trie, 0, len(word)
        while True:
            byte = word[at] if at < end else WORD_END
            at += 1
            below = node.get(byte)
            if below is None:
                node[byte] = word
                break
            if type(below) is bytes:  # two words share this byte, so the one here moves down
                below = node[byte] = {below[at] if at < len(below) else WORD_END: below}
            node = below
    return trie


class Endings(dict):
    """What a text ends with, looked up once per text.

    Gives its longest ending that a longer token could continue, and the
    tokens that it ends with, longest first. Each comes as its length, its
    id and the tokens met on its left, with whether the two stay apart.
    """

    def __init__(self, ids: dict[bytes, int]):
        self.ids, self.lefts = ids, {}
        self.beginnings = {token[:n] for token in ids for n in range(len(token) + 1)}

    def __missing__(self, text: bytes) -> tuple[bytes, list[tuple[int, int, dict[int, bool]]]]:
        kept = text
        while kept not in self.beginnings:
            kept = kept[1:]
        tokens = [self.ids[kept[at:]] for at in range(len(kept)) if kept[at:] in self.ids]
        lengths = [len(kept) - at for at in range(len(kept)) if kept[at:] in self.ids]
        found = self[text] = kept, [(n, token, self.lefts.setdefault(token, {})) for n, token in zip(lengths, tokens)]
        return found

    def forget(self) -> None:
        self.clear()
        self.lefts.clear()


class Merges:
    """The vocabulary of a byte-level BPE tokenizer file, and which tokens may stand side by side."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        as_byte = {c: b for b, c in enumerate(byte_characters())}
        vocabulary, merges = settings["model"]["vocab"], settings["model"]["merges"]
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.bytes_of = {i: bytes(map(as_byte.__getitem__, token)) for token, i in vocabulary.items() if token not in self.special}
        self.ids = {token: i for i, token in self.bytes_of.items()}
        self.endings, self.compared = Endings(self.ids), 0
        self.packed = {i: struct.pack("<i", i) for i in self.bytes_of}
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: (rank of its merge, left half, right half)
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.made[vocabulary[left + right]] = (rank, *pair)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the texts of two tokens, joined, are encoded as these two tokens.

        Runs the merges backwards from the two tokens, latest first. At each
        point the pieces that meet at the border must not have merged before
        the next merge took one of them away. Equal merges run from left to
        right, so a piece on the left is taken before an equal merge across
        the border, and one on the right after it.
        """
        never = len(self.rank)
        left_taken = right_taken = never
        while True:
            across = self.rank.get((left, right), never)
            if across < left_taken and across <= right_taken and across < never:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or (left_made is not None and left_made[0] > right_made[0]):
                left_taken, _, left = left_made
            else:
                right_taken, right, _ = right_made

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Token ids of every word as little-endian 32-bit integers; words are byte strings without a word border inside."""
        endings, packed = self.endings, self.packed
        depth = max(map(len, words), default=0) + 1
        last, start_of_last = [0] * depth, [0] * depth  # for the beginning of each length on the current path
        found: dict[bytes, bytes] = {}
        waiting = [(0, b"", b"", build_trie(words))]
        while waiting:
            end, recent, steps, node = waiting.pop()
            for byte in steps:
                end += 1
                recent, candidates = endings[recent + BYTES[byte]]
                for length, token, lefts in candidates:
                    start = end - length
                    if start:
                        left = last[start]
                        apart = lefts.get(left)
                        if apart is None:
                            apart = lefts[left] = self.stay_apart(left, token)
                            self.compared += 1
                        if not apart:
                            continue
                    last[end], start_of_last[end] = token, start
                    break
            if type(node) is bytes:
                tokens = []
                while end:
                    tokens.append(packed[last[end]])
                    end = start_of_last[end]
                tokens.reverse()
                found[node] = b"".join(tokens)
                continue
            for byte, below in node.items():
                waiting.append((end, recent, below[end:] if type(below) is bytes else BYTES[byte], below))
        if self.compared > 1_000_000:
            self.endings.forget()
            self.compared = 0
        return found


class TrieEncoder:
    """Token ids of whole texts as little-endian 32-bit integers, and back.

    At most ``remember`` words and those of one batch are kept. When there
    are more, the words that have come back since the last time stay.
    """

    def __init__(self, path: str, remember: int = 300_000):
        from tokenizers import pre_tokenizers

        self.merges, self.remember = Merges(path), remember
        self.split_word = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.special = {token: np.array([i], "<i4").tobytes() for token, i in self.merges.special.items()}
        self.border = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = dict(self.special)
        self.came_back: set[str] = set()
        self.texts = {i: token.encode() for token, i in self.merges.special.items()} | self.merges.bytes_of
        #: Bytes of the token with each id, and last those of an unknown one: none.
        self.texts_by_id = pa.array([self.texts.get(i, b"") for i in range(max(self.texts) + 2)], pa.binary())

    def _words(self, text: str | None) -> list[str]:
        if not text:
            return []
        if not any(token in text for token in self.special):
            return WORD.findall(text)
        parts = self.border.split(text)
        return [word for part in parts for word in ([part] if part in self.special else WORD.findall(part))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null encodes like an empty text."""
        split = [self._words(text) for text in texts]
        distinct = set().union(*split)
        self.came_back |= distinct.intersection(self.known)
        new = distinct.difference(self.known)
        single = {word: word.encode() for word in new if word.isascii() or max(word) <= LAST_LATIN}
        # with characters beyond Latin, there may be several words in one
        several = {word: [word[a:b].encode() for _, (a, b) in self.split_word(word)] for word in new.difference(single)}
        ids = self.merges.encode_words({*single.values(), *(part for parts in several.values() for part in parts)})
        self.known |= {word: ids[part] for word, part in single.items()}
        self.known |= {word: b"".join(map(ids.__getitem__, parts)) for word, parts in several.items()}
        found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > self.remember:
            self.known = {word: self.known[word] for word in self.came_back} | self.special
            self.came_back = set()
        return found

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of ids; bytes that are no UTF-8 become replacement characters, and unknown ids nothing."""
        return b"".join(map(self.texts.get, ids, repeat(b""))).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def trie_encoder(path: str) -> TrieEncoder:
    """The encoder of this Python worker."""
    return TrieEncoder(path)


def _encoded(texts: pa.Array, path: str) -> pa.ListArray:
    found = [ids for at in range(0, len(texts), TEXTS_AT_ONCE) for ids in trie_encoder(path).encode(texts[at : at + TEXTS_AT_ONCE].to_pylist())]
    ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))


def _decoded(rows: pa.ListArray, path: str) -> pa.StringArray:
    encoder = trie_encoder(path)
    ids, unknown = rows.values.fill_null(-1).to_numpy(), len(encoder.texts_by_id) - 1
    parts = encoder.texts_by_id.take(pa.array(np.where((ids >= 0) & (ids < unknown), ids, unknown)))
    joined = pc.binary_join(pa.ListArray.from_arrays(rows.offsets, parts), b"")
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:  # some ids give no UTF-8
        texts = pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())
    return pc.if_else(rows.is_valid(), texts, None)


def token_ids(text: Column | str, tokenizer: str | None = None) -> Column:
    """Token ids of a text column as ``array<int>``, without added special tokens.

    They equal those of the tokenizers library for the byte-level BPE file
    ``tokenizer``. A special token's string in a text becomes that token.
    Null and empty texts give an empty array.
    """
    path = tokenizer_path(tokenizer)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(texts, path)

    return encode(text)


def decoded_text(ids: Column | str, tokenizer: str | None = None) -> Column:
    """Text of a column of token ids, special tokens included; null ids give null."""
    path = tokenizer_path(tokenizer)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _decoded(rows, path)

    return decode(ids)


def ids_and_decoded(text: Column | str, tokenizer: str | None = None) -> Column:
    """Token ids of a text column and the text that they decode to, as a struct of ``ids`` and ``decoded``.

    Use it where both are needed. Spark runs nested Python functions within
    one call, so ``decoded_text`` of ``token_ids`` beside ``token_ids``
    encodes every text twice.
    """
    path = tokenizer_path(tokenizer)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, path)
        return pa.StructArray.from_arrays([ids, _decoded(ids, path)], ["ids", "decoded"])

    return encode_and_decode(text)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, ids, decoded)``: every document's token ids, and the text that they decode to.

    Rows are encoded where they are, so nothing is shuffled, and repeated
    rows each get a result. Other columns are ignored.
    """
    rows = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.select("doc_id", ids_and_decoded("text", tokenizer).alias("found")).select("doc_id", "found.ids", "found.decoded")
