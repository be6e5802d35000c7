"""Alignment of two tokenizers' tokens, with corpus counts of the pairs that end together.

A byte-level and a piece vocabulary cut the same bytes differently. Where a token of each ends at
the same byte, the two are linked; between such places lie the groups of tokens that cover the
same bytes. Pass one aligns all texts and counts each linked pair in a dense vector, indexed by a
minimal perfect hash; the tasks' vectors are summed as a tree. Pass two aligns the texts again and
looks the counts up. Stored keys verify every look-up.

Of two tokens that end together the shorter one is the end of the longer. So the vocabularies
alone say which pairs can occur: at most one for each byte of all their tokens, whatever the corpus.

Neither tokenizer joins what lies on both sides of a space after a word, so texts are cut there and
each distinct stretch is tokenised once for a batch of tasks, together with other new ones.

Defined cases: a null or empty text has no tokens, nor has one that either tokenizer changes, as by
normalising it; ties for a token's most frequent partner all count as such.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import summed_vectors
from farebox.llm.packing import tokenizer_file
from farebox.sources.tables import read_table

SPACE = "▁"
_STRETCH = re.compile(r" \s*+\S++(?:[^\S ]\s*+\S++)*+(?:\s++\Z)?")
"""A space and what follows up to the next space after a word; white space at the end belongs to the last."""


class PerfectHash:
    """Maps n distinct keys to 0..n-1. Keys that collide at one level go on to the next."""

    def __init__(self, keys: np.ndarray) -> None:
        self.levels, self.keys, given, rest = [], np.zeros_like(keys), 0, keys
        while len(rest):
            place = self._place(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + given, -1))
            self.keys[self.levels[-1][place[alone[place]]]] = rest[alone[place]]
            given, rest = given + alone.sum(), rest[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``keys``; a key that was not given is refused."""
        found = np.full(len(keys), -1)
        for level, table in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            found[open_] = table[self._place(keys[open_], level, len(table))]
        if (found < 0).any() or (self.keys[found] != keys).any():
            raise KeyError("a key is not among those that were hashed")
        return found


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers, the pairs that their tokens can form, and the stretches aligned so far."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.left = Tokenizer.from_file(byte_file)
        self.left.encode_special_tokens = True
        self.right = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        value = _byte_values()
        names = self.left.get_vocab()
        self.left_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.left_bytes[i] = bytes(value[c] for c in name) if all(c in value for c in name) else b""
        model, pieces = self.right, [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        self.right_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                            else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.cuts = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.pairs = PerfectHash(self._possible())
        self.left_size, self.right_size = (np.array([*map(len, tokens)]) for tokens in (self.left_bytes, self.right_bytes))
        self.written = [f"{i}{end}" for tokens, ends in ((self.left_bytes, ",|"), (self.right_bytes, ",;"))
                        for i in range(len(tokens)) for end in ends]
        self.written_size = np.array([*map(len, self.written)])
        self.clear()

    def clear(self) -> None:
        """Forget all stretches. Compact arrays hold what is known of them, by their number."""
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.groups: list[str] = []
        self.refused: list[int] = []
        self.left_count, self.right_count, self.link_count, self.link = (array("i") for _ in range(4))

    def _possible(self) -> np.ndarray:
        """Pairs (left id, right id) of which one token is the end of the other."""
        by_bytes: tuple[dict, dict] = {}, {}
        for table, tokens in zip(by_bytes, (self.left_bytes, self.right_bytes)):
            for i, token in enumerate(tokens):
                if token:
                    table.setdefault(token, []).append(i)
        lefts, rights = by_bytes
        found = {(a, b) for token, ids in lefts.items() for n in range(len(token)) for b in rights.get(token[n:], ()) for a in ids}
        found |= {(a, b) for token, ids in rights.items() for n in range(len(token)) for a in lefts.get(token[n:], ()) for b in ids}
        return np.array([a << 32 | b for a, b in found], np.uint64)

    def stretches(self, text: str) -> list[str]:
        """The text, after a space, cut where neither tokenizer joins anything."""
        body = " " + text
        return (_STRETCH.findall(body) if self.cuts else None) or [body]

    def encode(self, stretches: list[str], together: int = 50) -> tuple[list[list[int]], list[list[int]], list[int]]:
        """Both tokenizers' ids of all stretches in a row, and how many bytes each stretch has.

        Up to ``together`` stretches are encoded as one text, which ends after white space. One that a tokenizer
        changes has neither ids nor bytes.
        """
        ends = [i for i, s in enumerate(stretches, 1) if i % together == 0 or s[-1].isspace() or not self.cuts]
        runs = [stretches[a:b] for a, b in pairwise([0, *ends, len(stretches)]) if a < b]
        texts = ["".join(run) for run in runs]
        lefts = [e.ids for e in self.left.encode_batch(texts, add_special_tokens=False)]
        rights, sizes = self.right.encode([t[1:] for t in texts], num_threads=1), []
        for i, (run, text) in enumerate(zip(runs, texts)):
            if b"".join(map(self.left_bytes.__getitem__, lefts[i])) == b"".join(map(self.right_bytes.__getitem__, rights[i])) == text.encode():
                sizes.extend([len(s.encode()) for s in run])
            elif len(run) == 1:
                lefts[i], rights[i] = [], []
                sizes.append(0)
            else:
                *ids, own = self.encode(run, 1)
                lefts[i], rights[i] = (list(chain.from_iterable(part)) for part in ids)
                sizes.extend(own)
        return lefts, rights, sizes

    def align(self, write: bool) -> None:
        """Note the tokens and links of every stretch numbered since the last call, and its groups as text if asked to.

        Links are numbers of pairs. The numbers of stretches that a tokenizer changes go to ``refused``.
        """
        known = len(self.left_count)
        new = list(islice(self.number, known, None))
        if not new:
            return
        lefts, rights, sizes = self.encode(new)
        self.refused.extend(known + i for i, size in enumerate(sizes) if not size)
        # All stretches are aligned at once: both tokenizers end a token at the end of each.
        left, right = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (lefts, rights))
        left_at, right_at, ends = np.cumsum(self.left_size[left]), np.cumsum(self.right_size[right]), np.cumsum(sizes)
        both, left_end, right_end = np.intersect1d(left_at, right_at, True, True)
        links = self.pairs((left[left_end] << 32 | right[right_end]).astype(np.uint64))
        left_count, right_count, link_count = (np.diff(np.searchsorted(at, ends, "right"), prepend=0) for at in (left_at, right_at, both))
        if write:
            left_last, right_last = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
            left_last[left_end], right_last[right_end] = 1, 1
            # A group's left tokens stand before its right ones.
            group = np.cumsum(left_last) - left_last
            order = np.empty(len(left) + len(right), np.int64)
            order[np.arange(len(left)) + np.append(0, right_end + 1)[group]] = 2 * left + left_last
            group = np.cumsum(right_last) - right_last
            order[np.arange(len(right)) + left_end[group] + 1] = 2 * (len(self.left_size) + right) + right_last
            text = "".join(map(self.written.__getitem__, order.tolist()))
            text_ends = np.append(0, np.cumsum(self.written_size[order]))[np.cumsum(left_count + right_count)].tolist()
            self.groups.extend([text[a:b] for a, b in pairwise([0, *text_ends])])
        for kept_in, values in ((self.left_count, left_count), (self.right_count, right_count), (self.link_count, link_count), (self.link, links)):
            kept_in.frombytes(values.astype(np.int32).tobytes())


@cache
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner for each Python worker, kept from task to task."""
    return Aligner(byte_file, piece_file)


def _cut(aligner: Aligner, texts: pa.Array, write: bool, rows: int = 1000, most: int = 300_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the stretches of some texts at a time, and where each text's end. A text without tokens has none."""
    for start in range(0, len(texts), rows):
        if len(aligner.number) > most or write and len(aligner.groups) < len(aligner.number):
            aligner.clear()
        cut = [aligner.stretches(t) if t else [] for t in texts.slice(start, rows).to_pylist()]
        numbers, sizes = np.fromiter(map(aligner.number.__getitem__, chain.from_iterable(cut)), np.int64), np.array([*map(len, cut)])
        aligner.align(write)
        if aligner.refused:
            of_text, refused = np.repeat(np.arange(len(cut)), sizes), np.zeros(len(aligner.number), bool)
            refused[aligner.refused] = True
            sizes[of_text[refused[numbers]]] = 0
            numbers = numbers[sizes[of_text] > 0]
        yield numbers, np.cumsum(sizes)


def pair_counts(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> np.ndarray:
    """How often each possible pair is linked in all texts, by its number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, piece_file)
        total = np.zeros(len(aligner.pairs.keys), np.int64)
        for batch in batches:
            for numbers, _ in _cut(aligner, batch.column(0), False):
                seen = np.bincount(numbers, minlength=len(aligner.number))
                total += np.bincount(np.array(aligner.link, np.int64), np.repeat(seen, aligner.link_count), len(total)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    total = summed_vectors(docs.select(F.col(text)).mapInArrow(count, "counts binary"), "counts", np.int64)
    return np.zeros(len(_aligner(byte_file, piece_file).pairs.keys), np.int64) if total is None else total


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The aligned groups of every text, and how common its links are in the corpus.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of the byte-level and of the piece vocabulary that cover
    the same bytes. ``n_best`` counts links whose pair is the most frequent one of its piece, ``count_sum``
    adds up the counts of all links' pairs.
    """
    counts = docs.sparkSession.sparkContext.broadcast(pair_counts(docs, byte_file, piece_file, text))
    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, count = _aligner(byte_file, piece_file), counts.value
        piece = (aligner.pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        highest = np.zeros(len(aligner.right_bytes), np.int64)
        np.maximum.at(highest, piece, count)
        best = count == highest[piece]
        for batch in batches:
            done = 0
            for numbers, ends in _cut(aligner, batch.column(1), True):
                size, link = np.array(aligner.link_count, np.int64), np.array(aligner.link, np.int64)
                upto = np.append(0, np.cumsum(size))
                by_link = (np.diff(np.append(0, np.cumsum(v[link]))[upto]) for v in (best, count))
                columns = [pa.array(np.diff(np.append(0, np.cumsum(np.asarray(values, np.int64)[numbers]))[np.append(0, ends)]))
                           for values in (aligner.left_count, aligner.right_count, size, *by_link)]
                written = numbers.tolist()
                groups = ["".join(map(aligner.groups.__getitem__, written[a:b]))[:-1] for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(ends)), *columns, pa.array(groups, pa.string())],
                                                 ["key", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups"])
                done += len(ends)

    kind = plain.schema["key"].dataType.simpleString()
    return plain.mapInArrow(run, f"key {kind}, n_a long, n_b long, n_links long, n_best long, count_sum long, groups string"
                            ).withColumnRenamed("key", key)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of every document in a byte-level and a piece vocabulary, with a checksum of its groups."""
    found = align_texts(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer_file("byte_bpe_50k.json"),
                        tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
