"""BPE encoding of whole texts through a trie of their distinct words.

The BPE encoding of a prefix of a word ends in exactly one token, and all but that token is
the encoding of a shorter prefix.  So the last token of every prefix is enough to spell out the
encoding of any word.  Distinct words are put in a trie and walked depth first, which settles the
last token of each shared prefix once.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabaudit.llm.texts import utf8_blocks

#: Encoded strings that a task remembers; beyond that it starts afresh, which only costs time.
REMEMBERED = 150_000
#: Texts whose new words go into one trie.
BLOCK_BYTES = 3_000_000


def widest(tokens: Iterable[str]) -> dict[str, int]:
    """The length of the longest token with each ending of two characters."""
    found: dict[str, int] = {}
    for token in tokens:
        found[token[-2:]] = max(found.get(token[-2:], 1), len(token))
    return found


class TrieEncoder:
    """Encodes texts as the tokenizer in ``definition`` (its JSON) does, without special tokens added.

    The tokenizer must be a BPE with a word-end suffix that drops white space.
    """

    def __init__(self, definition: str):
        spec, tokenizer = json.loads(definition), Tokenizer.from_str(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {left + right: (left, right) for left, right in merges}
        self.bytes = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        self.inner = {token: token for token in self.ids}
        self.final = {token.removesuffix(self.suffix): token for token in self.ids if token.endswith(self.suffix)}
        self.inner_widths, self.final_widths = widest(self.inner), widest(self.final)
        self.edges: tuple[dict, dict] = ({}, {})
        self.follows: dict[tuple[str, str], bool] = {}
        self.reached: dict[str, bool] = {}
        # Latin letters as the tokenizer spells them, and the marks that it parts from a word before them.
        self.spelling = {code: self.split(chr(code))[0][0] for code in range(0xAA, 0x250) if chr(code).isalpha()}
        self.marks = {mark for mark in ".,;:!?" if [word for word, _ in self.split(f"ab{mark}")] == ["ab", mark]}
        self.words: dict[str, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stood at the token's left (0) or right (1) end while it was built, and the merge that ended it."""
        found = self.edges[side].get(token)
        if found is None:
            found, part = [(token, math.inf)], token
            while part in self.parts:
                pair = self.parts[part]
                part = pair[side]
                found.append((part, self.rank[pair]))
            self.edges[side][token] = found
        return found

    def merges_across(self, left: str, right: str, before: float) -> bool:
        """Whether some merge joins the two tokens' neighbouring ends before both tokens are complete.

        Of equal merges the leftmost comes first, hence the different comparisons.
        """
        for a, a_ends in self.edge(left, 1):
            for b, b_ends in self.edge(right, 0):
                rank = self.rank.get((a, b), math.inf)
                if rank < min(a_ends, before) and rank <= b_ends:
                    return True
        return False

    def reachable(self, token: str) -> bool:
        """Whether encoding the token's own text gives that token."""
        found = self.reached.get(token)
        if found is None:
            pair = self.parts.get(token)
            found = self.reached[token] = pair is None or (
                self.reachable(pair[0]) and self.reachable(pair[1]) and not self.merges_across(*pair, self.rank[pair]))
        return found

    def can_follow(self, left: str, right: str) -> bool:
        """Whether ``right`` can come after ``left`` in an encoding; an empty ``left`` is the word's start."""
        return self.reachable(right) and not (left and self.merges_across(left, right, math.inf))

    def last_token(self, word: str, depth: int, last: list[str], tokens: dict[str, str], widths: dict[str, int]) -> str:
        """The one token that can end the word's prefix of ``depth`` characters; ``last`` has the shorter ones'."""
        follows = self.follows
        for start in range(max(0, depth - widths.get(word[max(0, depth - 2):depth], 1)), depth):
            token = tokens.get(word[start:depth])
            if token is not None:
                pair = (last[start], token)
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.can_follow(*pair)
                if fits:
                    return token
        raise ValueError(f"no token ends {word[:depth]!r}")

    def encode_words(self, words: Iterable[str]) -> None:
        """Adds the ids of each distinct word to ``words``.

        In sorted order, words are the leaves of their trie from first to last: what a word shares with
        the one before it is the path to the node where they part, whose states are still in ``last``.
        """
        last, before = [""], ""
        for word in sorted(words):
            shared = 0
            for shared, (old, new) in enumerate(zip(before, word)):
                if old != new:
                    break
            else:
                shared = min(len(before), len(word))
            del last[shared + 1:]
            for depth in range(len(last), len(word)):
                last.append(self.last_token(word, depth, last, self.inner, self.inner_widths))
            ids, at = [], len(word)
            token = self.last_token(word, at, last, self.final, self.final_widths)
            at -= len(token) - len(self.suffix)
            ids.append(self.bytes[token])
            while at:
                token = last[at]
                ids.append(self.bytes[token])
                at -= len(token)
            self.words[word] = b"".join(reversed(ids))
            before = word

    def pieces(self, chunk: bytes) -> list[str]:
        """The words and special tokens in a string without ASCII white space."""
        text, out = chunk.decode(), []
        mark = text[-1] if text[-1] in self.marks else ""
        word = text.removesuffix(mark).lower()
        if word.isalpha() and text.removesuffix(mark).isalpha() and max(word) < "\u0250":
            return [word.translate(self.spelling), mark] if mark else [word.translate(self.spelling)]
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                out.append(part)
            elif part:
                out += [word for word, _ in self.split(self.normalize(part))]
        return out

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        for block in utf8_blocks(texts, BLOCK_BYTES):
            if len(self.chunks) > REMEMBERED:
                self.chunks.clear()
                self.follows.clear()
                self.words.clear()
            self.words.update((token, i.to_bytes(4, "little")) for token, i in self.special.items())
            fresh = {chunk: self.pieces(chunk) for chunk in set().union(*(data.split() for data in block)) - self.chunks.keys()}
            self.encode_words({word for found in fresh.values() for word in found} - self.words.keys())
            for chunk, found in fresh.items():
                self.chunks[chunk] = b"".join([self.words[word] for word in found])
            for data in block:
                yield b"".join(map(self.chunks.__getitem__, data.split()))


class TokenNames:
    """Token ids back to text, special tokens included, for tokenizers without a decoder of their own."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["decoder"] is not None:
            raise ValueError("only tokenizers without a decoder of their own are supported")
        self.names = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def round_trip(definition: str) -> Callable[..., Column]:
    """A column function from text to its token ids and to the text that these decode to."""

    @F.pandas_udf("token_ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, names = TrieEncoder(definition), TokenNames(definition)
        for texts in batches:
            ids = pd.Series(list(encoder.encode(texts)), dtype=object)
            yield pd.DataFrame({"token_ids": ids, "decoded": ids.map(names.decode).astype(object)})

    return encode.asNondeterministic()


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``token_ids`` (binary, little-endian unsigned 32-bit integers) and ``decoded`` for every row.

    Other columns are left behind.  A null or empty text has no tokens.  Rows are independent: repeated rows and null
    keys stay as they are.  The tokenizer file is read on the driver and travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    return docs.select(F.col(key), round_trip(definition)(F.col(text)).alias("codes")).select(key, "codes.*")


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the decoded text."""
    return encode_texts(docs, tokenizer_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def default_tokenizer() -> str:
    """The word-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, by the word-level BPE."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
