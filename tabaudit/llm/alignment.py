"""Which tokens of one tokenizer stand for the same text as which tokens of another.

Both tokenizers' tokens cover a text's bytes.  Written as sparse 0/1 matrices of tokens by bytes, the product of one
with the other transposed has an entry for every two tokens that overlap.  Where no overlap crosses an
offset, the text falls into groups, and the product of the matrices of tokens by groups links all tokens that
share a group.  The documents that hold a linked pair of ids are counted over the whole corpus.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.llm.texts import utf8_blocks
from tabaudit.session import materialize

#: How the byte-level vocabulary splits texts before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: UTF-8 bytes of text whose links are kept together in one row.
CHUNK_BYTES = 8_000_000
#: Ids of the second tokenizer are below 2 ** 24.
ID_BITS = 24
#: What is known of a text before pairs are counted over the corpus.
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


class Sparse:
    """A matrix in compressed rows: row i has ``columns`` and ``values`` from ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.starts, self.columns, self.values, self.width = starts, columns, values, width

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Sparse:
        """From entries in any order; entries at the same place are added up."""
        places = rows * width + columns
        if (places[1:] < places[:-1]).any():
            order = np.argsort(places, kind="stable")
            places, values, rows, columns = places[order], values[order], rows[order], columns[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(places)), bool), places[1:] != places[:-1])))
        if len(first) < len(places):
            values, rows, columns = np.add.reduceat(values, first), rows[first], columns[first]
        return cls(np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=height)))), columns, values, width)

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Sparse:
        return Sparse.of(self.columns, self.rows(), self.values, self.width, len(self.starts) - 1)

    def times(self, other: Sparse) -> Sparse:
        """The product, row by row: each is the sum of those rows of ``other`` that its entries name."""
        begin, size = other.starts[self.columns], np.diff(other.starts)[self.columns]
        entry = np.repeat(np.arange(len(size)), size)
        taken = np.arange(len(entry)) - np.repeat(np.cumsum(size) - size, size) + begin[entry]
        return Sparse.of(self.rows()[entry], other.columns[taken], self.values[entry] * other.values[taken], len(self.starts) - 1, other.width)


def tokens_by_bytes(lengths: np.ndarray) -> Sparse:
    """The matrix of consecutive tokens with these lengths by the bytes of their text."""
    total = int(lengths.sum())
    return Sparse(np.concatenate(([0], np.cumsum(lengths))), np.arange(total), np.ones(total, np.int64), total)


def shared_groups(overlaps: Sparse) -> tuple[np.ndarray, np.ndarray]:
    """The group of every row and of every column: a new one begins where the next overlap has both a new row and a new column."""
    rows = overlaps.rows()
    group = np.concatenate(([0], np.cumsum((np.diff(rows) > 0) & (np.diff(overlaps.columns) > 0)))) if len(rows) else rows
    of_column = np.zeros(overlaps.width, np.int64)
    of_column[overlaps.columns] = group
    return group[overlaps.starts[:-1]], of_column


class Side:
    """One tokenizer: texts to ids, and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.lengths = np.array([len(piece) for piece in pieces], np.int64)
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(len(pieces))]

    def spells(self, ids: list[int], data: bytes) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids)) == data


def byte_side(folder: str) -> Side:
    """The byte-level BPE of 50,000 merges; its added token is never used for texts."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], sorted(ranks, key=ranks.get))


def piece_side(folder: str) -> Side:
    """The sentence-piece BPE with byte fallback, which puts a space before each text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.get_piece_size())]
    return Side(lambda texts: model.encode(texts, num_threads=1), pieces)


class Block:
    """The aligned tokens of a block of texts."""

    def __init__(self, texts: list[bytes], left: Side, right: Side):
        strings = [text.decode() for text in texts]
        a, b = left.encode(strings), right.encode(strings)
        for i, text in enumerate(texts):
            if not text or not left.spells(a[i], b" " + text) or not right.spells(b[i], b" " + text):
                a[i], b[i] = [], []
        self.n_a, self.n_b = np.array([len(ids) for ids in a], np.int64), np.array([len(ids) for ids in b], np.int64)
        self.a = np.fromiter(chain.from_iterable(a), np.int64, self.n_a.sum())
        self.b = np.fromiter(chain.from_iterable(b), np.int64, self.n_b.sum())
        self.overlaps = tokens_by_bytes(left.lengths[self.a]).times(tokens_by_bytes(right.lengths[self.b]).transposed())
        self.group_a, self.group_b = shared_groups(self.overlaps)
        self.text_a = np.repeat(np.arange(len(texts)), self.n_a)
        self.text_b = np.repeat(np.arange(len(texts)), self.n_b)
        self.n_groups = np.bincount(self.text_a[np.flatnonzero(np.diff(self.group_a, prepend=-1))], minlength=len(texts))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair of ids and number of links between the two, one for each text and pair.

        A group's equal ids share one entry with their number, so a long group of the same few tokens stays small.
        """
        groups = int(self.group_a[-1]) + 1 if len(self.group_a) else 0
        ones_a, ones_b = np.ones_like(self.a), np.ones_like(self.b)
        # Rows are the different ids of each text.
        rows, row = np.unique(self.text_a << ID_BITS | self.a, return_inverse=True)
        shared = Sparse.of(row, self.group_a, ones_a, len(rows), max(1, groups)).times(
            Sparse.of(self.group_b, self.b, ones_b, max(1, groups), 1 << ID_BITS))
        key = rows[shared.rows()]
        return key >> ID_BITS, (key & ((1 << ID_BITS) - 1)) << ID_BITS | shared.columns, shared.values

    def digests(self, left: Side, right: Side) -> list[str]:
        """SHA-256 of each text's groups: ids of both sides, parted by a bar, groups by a semicolon."""
        last_a = np.diff(self.group_a, append=-1) != 0
        last_b = np.diff(self.group_b, append=-1) != 0
        names_a, names_b = len(left.pieces), len(right.pieces)
        name = np.concatenate((self.a + last_a * names_a, self.b + last_b * 2 * names_b + 3 * names_a))
        order = np.argsort(np.concatenate((self.group_a * 2, self.group_b * 2 + 1)), kind="stable")
        spelled = list(map((left.names + right.names).__getitem__, name[order].tolist()))
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        texts = ("".join(spelled[start:end])[:-1] for start, end in zip([0, *ends], ends))
        return [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts]


def chunk_rows(left: Side, right: Side, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for every ``CHUNK_BYTES`` of text: its texts' figures, the pairs of ids linked there with how many texts hold them, and each text's links."""
    task, number, blocks, size = TaskContext.get().partitionId() << 32, 0, [], 0
    for batch in batches:
        at = 0
        for texts in utf8_blocks(batch["text"]):
            block = Block(texts, left, right)
            text, pair, links = block.links()
            own = {"n_a": block.n_a, "n_b": block.n_b, "n_groups": block.n_groups, "digests": np.array(block.digests(left, right), object),
                   "keys": batch["key"].iloc[at:at + len(texts)].to_numpy(object), "sizes": np.bincount(text, minlength=len(texts))}
            own["n_links"] = np.bincount(text, weights=links, minlength=len(texts)).astype(np.int64)
            blocks.append(own | {"pair": pair, "links": links})
            size, at = size + sum(map(len, texts)), at + len(texts)
            if size >= CHUNK_BYTES:
                yield joined_blocks(task + number, blocks)
                number, blocks, size = number + 1, [], 0
    if blocks:
        yield joined_blocks(task + number, blocks)


def joined_blocks(chunk: int, blocks: list[dict]) -> pd.DataFrame:
    whole = {name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]}
    pairs, place, holders = np.unique(whole.pop("pair"), return_inverse=True, return_counts=True)
    packed = {"places": place.astype("<u4").tobytes(), "links": whole.pop("links").astype("<u4").tobytes()}
    return pd.DataFrame([{"chunk": chunk, "pairs": pairs, "holders": holders} | packed | whole])


def judged(chunk: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """A chunk's texts with their links weighed by the corpus-wide counts of their pairs."""
    row = chunk.iloc[0]
    n, best = np.zeros(len(row["pairs"]), np.int64), np.zeros(len(row["pairs"]), np.int64)
    n[counts["place"]], best[counts["place"]] = counts["n"], counts["best"]
    place, links = np.frombuffer(row["places"], "<u4"), np.frombuffer(row["links"], "<u4").astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(row["sizes"])))
    total = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[ends])
    return pd.DataFrame({"key": row["keys"], **{name: row[name] for name in FIGURES}, "n_best": total(links * best[place]),
                         "count_sum": total(links * n[place]), "groups_sha256": row["digests"]})


def align_tokens(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers, whose files are in ``folder``, line up in every text.

    Columns: ``key``; n_a and n_b, tokens of either side; n_groups, the pieces between offsets where tokens of both sides end;
    n_links, pairs of tokens that share a group; n_best, links whose pair of ids is found in as many documents as any
    pair of its first id; count_sum, those documents summed over links; groups_sha256.  Null and empty texts, and texts that a
    tokenizer does not give back, have no tokens.  Rows are independent: repeated rows and null keys stay, and count each time.
    Other columns are left behind.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return chunk_rows(byte_side(folder), piece_side(folder), batches)

    arrays = ", ".join(f"{name} array<long>" for name in ["pairs", "holders", "sizes", *FIGURES])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    chunks = materialize(texts.mapInPandas(cut, f"chunk long, keys array<{kind}>, digests array<string>, places binary, links binary, {arrays}"), spark, "links")
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "own")).select("chunk", "place", "own.*")
    counts = materialize(held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("n")), spark, "pairs")
    first = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    known = counts.join(most, first == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    told = held.join(known, F.col("pairs") == F.col("pair")).select(F.col("chunk").alias("of_chunk"), "place", "n", "best")
    figures = ", ".join(f"{name} long" for name in [*FIGURES, "n_best", "count_sum"])
    out = chunks.groupBy("chunk").cogroup(told.groupBy("of_chunk")).applyInPandas(judged, f"key {kind}, {figures}, groups_sha256 string")
    return out.withColumnRenamed("key", key)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of every document's tokens, by the tokenizers in the folder that TOKENIZER_DIR names."""
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])
