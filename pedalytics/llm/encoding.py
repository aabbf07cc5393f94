"""Encode texts to token ids with a public tokenizer, inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

#: Tokenizer file used unless a path is given, within the folder that TOKENIZER_DIR names.
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
#: Token id that ends every document.
END_ID = 2
#: Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters beyond the Latin scripts. Which of them are letters depends on the Unicode version.
BEYOND_LATIN = r"\u0250-\U0010ffff"
LAST_LATIN = "\u024f"


def _word_pattern() -> re.Pattern[str]:
    """Splits a text where byte-level BPE starts a new word.

    Words are English endings such as 's, runs of letters, of digits and of
    other characters, each with a blank before it, and runs of white space.
    A stretch without white space stays whole from the run on that meets a
    character beyond the Latin scripts.
    """
    kinds = (rf"[^\W\d_²³¹¼½¾{BEYOND_LATIN}]", "[0-9²³¹¼½¾]", rf"(?:[^\w{SPACE}{BEYOND_LATIN}]|_)")
    runs = [f" ?{kind}++(?![{BEYOND_LATIN}])" for kind in kinds]
    return re.compile("|".join(["'(?:[stmd]|re|ve|ll)", *runs, f" ?[^{SPACE}]+", f"[{SPACE}]+(?![^{SPACE}])", f"[{SPACE}]"]))


WORD = _word_pattern()


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else the next one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in prints]
    return [chr(b) if b in prints else chr(256 + hidden.index(b)) for b in range(256)]


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default file in the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class WordIds(dict):
    """Token ids of words as bytes, encoded when first asked for.

    Once ``limit`` words are held, they become the older half and a new half
    starts. Words that come back move over from the older half, and those
    that don't are dropped with it.
    """

    def __init__(self, encode, limit: int):
        self.encode, self.limit, self.older = encode, limit, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            found = self.encode(word)
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    The ids are those that the tokenizers library gives for the whole text,
    without added special tokens; a special token's string within a text
    becomes that token. For byte-level BPE with the usual word pattern, the
    library encodes each word once, and at most twice ``remember`` words
    are kept for later texts. Other tokenizers encode text by text.
    """

    def __init__(self, path: str, remember: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        split = settings["pre_tokenizer"] or {}
        usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        self.by_word = usual and not settings["normalizer"] and settings["model"]["type"] == "BPE"
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.characters = dict(enumerate(byte_characters()))
        self.known = WordIds(self._word, remember)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word(self, word: str) -> list[int]:
        if not word.isascii() and max(word) > LAST_LATIN:
            return self._whole(word)
        return [token.id for token in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.characters))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null encodes like an empty text."""
        found = []
        for text in texts:
            if self.by_word and not any(token in (text or "") for token in self.special):
                found.append(b"".join(map(self.known.__getitem__, WORD.findall(text or ""))))
            else:
                ids = self._whole(text or "")
                found.append(struct.pack(f"<{len(ids)}I", *ids))
        return found


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker."""
    return Encoder(path)
