"""Packing of tokenised texts into fixed-length sequences as vector bin packing.

Every example has a demand in three dimensions: tokens, segments (one each) and loss-bearing
tokens. A sequence is filled by the dot-product heuristic: of the waiting examples that fit, the
one whose demand points most along what is left goes in. Where texts may be cut, the best example
that does not fit is cut to fill the sequence; the rest waits on.

Each task packs its own rows through a bounded pool, so nothing is shuffled. The last tokens of a
task fill sequences of falling powers of two, which need no padding.

Defined cases: a null text counts as empty and still has its end token; rows repeated under one
key are packed each; an example that cannot be cut and exceeds a limit alone is refused.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import read_table

END_ID = 1
TAIL = ".,;:!?|*#$%&\")"


class WordIds(dict):
    """Little-endian 32-bit ids of white-space separated words, for a tokenizer that never joins words.

    Words are looked up in lower case and without trailing punctuation first, which most share.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        core = lower.rstrip(TAIL)
        if core.isalpha() and "Σ" not in word and (core != word):
            found = self[core] + (self[lower[len(core):]] if len(core) < len(lower) else b"")
        else:
            found = self.encode(word)
        self[word] = found
        return found

    def of(self, text: str) -> bytes:
        """Ids of a whole text. Separators that only Python counts as white space need the slow way."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_ids(path: str) -> WordIds:
    """One table of words for each Python worker, kept from task to task."""
    return WordIds(path)


class Packer:
    """Fills sequences from a pool of pieces (key, start, ids, doc_tokens, loss_tokens)."""

    def __init__(self, tokens: int, segments: int, loss: int, cut: bool, emit: Callable) -> None:
        self.limits, self.cut, self.emit = np.array([tokens, segments, loss], float), cut, emit
        self.pool: list[tuple] = []

    def add(self, piece: tuple) -> None:
        demand = np.array([len(piece[2]) // 4, 1, piece[4]])
        if not self.cut and (demand > self.limits).any():
            raise ValueError(f"an example of {demand[0]} tokens exceeds the limits of a sequence")
        self.pool.append(piece)

    def fill(self, size: int | None = None) -> None:
        """Close one sequence, of ``size`` tokens if given."""
        limits = self.limits if size is None else np.array([size, self.limits[1], min(size, self.limits[2])])
        left, chosen = limits.copy(), []
        demand = np.array([(len(p[2]) // 4, 1, p[4]) for p in self.pool], float)
        open_ = np.ones(len(self.pool), bool)
        rest = []
        while open_.any() and (left >= 1).all():
            gain = (demand / limits) @ (left / limits)
            fits = open_ & (demand <= left).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, gain, -1)))
                chosen.append(self.pool[best])
                left -= demand[best]
            elif self.cut:
                best = int(np.argmax(np.where(open_, gain, -1)))
                key, start, ids, doc_tokens, loss = self.pool[best]
                n = int(min(left[0], left[2]))
                chosen.append((key, start, ids[:4 * n], doc_tokens, min(n, loss)))
                rest.append((key, start + n, ids[4 * n:], doc_tokens, loss - min(n, loss)))
                left = left * 0
            else:
                break
            open_[best] = False
        self.pool = [p for p, o in zip(self.pool, open_) if o] + rest
        self.emit(chosen)

    def waiting(self) -> int:
        return sum(len(p[2]) // 4 for p in self.pool)

    def finish(self) -> None:
        while self.pool:
            n = self.waiting()
            self.fill(None if not self.cut or n >= self.limits[0] else 1 << (n.bit_length() - 1))


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", tokens: int = 2048, segments: int = 512,
         loss_tokens: int | None = None, loss_column: str | None = None, cut: bool = True, pool: int = 256) -> DataFrame:
    """Pieces with their place: key, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``loss_column`` holds how many tokens of a row bear loss (all, if not given; read only for uncut
    examples). ``pool`` is how many pieces wait for a place at most before sequences are closed.
    """
    # Keys travel as text, which keeps long ones exact beside nulls.
    plain = docs.select(F.col(key).cast("string").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body"),
                        (F.col(loss_column).cast("long") if loss_column else F.lit(None).cast("long")).alias("loss"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, rows = word_ids(tokenizer), []
        sequence = TaskContext.get().partitionId() << 40

        def emit(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for name, start, ids, doc_tokens, _ in pieces:
                rows.append((name, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, sequence, offset))
                offset += len(ids) // 4
            sequence += 1

        def flushed() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            rows.clear()
            return out

        packer = Packer(tokens, segments, loss_tokens or tokens, cut, emit)
        for batch in batches:
            for name, body, loss in zip(batch["id"], batch["body"], batch["loss"]):
                ids = words.of(body) + np.array([END_ID], "<u4").tobytes()
                n, start = len(ids) // 4, 0
                if cut and loss_tokens is None:
                    while n - start >= tokens:
                        emit([(name, start, ids[4 * start:4 * (start + tokens)], n, tokens)])
                        start += tokens
                if start < n:
                    packer.add((name, start, ids[4 * start:], n, n - start if pd.isna(loss) or cut else int(loss)))
                while len(packer.pool) > pool:
                    packer.fill()
            if len(words) > 1_000_000:
                words.clear()
            yield flushed()
        packer.finish()
        yield flushed()

    placed = plain.mapInPandas(run, "id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return placed.withColumn("id", F.col("id").cast(docs.schema[key].dataType)).withColumnRenamed("id", key)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer_file("word_bpe_49k.json"))
