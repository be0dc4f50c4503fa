"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizations of a text end tokens at byte offsets in rising order. Where both end one
together, the text is cut into groups: the smallest stretches that whole tokens of either side
cover. Finding the common ends is a merge of two sorted lists. Diagonal binary searches divide
the merge into pieces of equal work, whatever the lengths of the texts or the share of either
side; each piece emits the common ends among its own tokens, and a tie that a border parts is
found by the piece after it. Numbering the ends over all pieces stitches groups that reach over
borders.

Of two tokens that end together, one is a suffix of the other. All pairs that can ever be linked
therefore follow from the two vocabularies (some hundred thousand), so counts of links over a
whole corpus are an array of known size, which every task can hold.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches, pieces, texts_of
from strata.llm.bpe import byte_symbols
from strata.session import fresh_folder

#: Steps of the merge (tokens of both sides) in one piece.
PIECE_STEPS = 1 << 15
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder's pattern search overflows its stack on much longer runs of white space.
_LONG_SPACE = re.compile(r"\s{2000}")


class ByteLevel:
    """Encoder for a ``tokenizers`` JSON file of byte-level BPE whose ids follow the order of its merges."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added = {t["id"] for t in spec["added_tokens"]}
        code = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        texts = {i: bytes(code[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in added}
        self.texts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.fast = tiktoken.Encoding(path, pat_str=_WORDS, mergeable_ranks={t: i for i, t in texts.items()}, special_tokens={})
        self.rules = Tokenizer.from_file(path)
        self.rules.encode_special_tokens = True  # their strings in a text are plain text

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self.rules.encode(" " + t, add_special_tokens=False).ids if len(t) > 2000 and _LONG_SPACE.search(t) else self.fast.encode_ordinary(" " + t)
            for t in texts
        ]


class Pieces:
    """Encoder for a ``sentencepiece`` model that puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        self.texts = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Vocabularies:
    """Both encoders and every pair of tokens that can end together.

    ``keys`` holds the pairs as ``a * width + b`` in rising order; a pair's place there is its number."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteLevel(a_path), Pieces(b_path)
        self.width = len(self.b.texts)
        ids: dict[bytes, tuple[list[int], list[int]]] = {}
        for side, texts in enumerate((self.a.texts, self.b.texts)):
            for i, text in enumerate(texts):
                ids.setdefault(text, ([], []))[side].append(i)
        keys = set()
        for text, own in ids.items():
            for start in range(len(text)):
                a_ids, b_ids = ids.get(text[start:], ((), ()))
                keys.update(a * self.width + b for a in own[0] for b in b_ids)
                keys.update(a * self.width + b for a in a_ids for b in own[1])
        self.keys = np.array(sorted(keys), dtype=np.int64)
        self.lengths = [np.array([len(t) for t in side.texts], dtype=np.int64) for side in (self.a, self.b)]
        # The text of an id and what follows it: another token of its side, or the end of the side's part of a group.
        self.names = np.array([f"{i}{end}" for side, ends in ((self.a, ",|"), (self.b, ",;")) for i in range(len(side.texts)) for end in ends], dtype=object)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side the ids of all texts in one array, and the offsets of the texts in it.

        A text that is empty, or that a side does not give back byte for byte, has no tokens."""
        sides = [side.encode(texts) for side in (self.a, self.b)]
        for row, text in enumerate(texts):
            whole = (" " + text).encode()
            if not text or any(b"".join(map(side.texts.__getitem__, ids[row])) != whole for side, ids in zip((self.a, self.b), sides)):
                sides[0][row] = sides[1][row] = []
        offsets = [np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)]) for ids in sides]
        return [(np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=o[-1]), o) for ids, o in zip(sides, offsets)]


@functools.lru_cache(maxsize=1)
def vocabularies(a_path: str, b_path: str) -> Vocabularies:
    """The two vocabularies, read once in each Python worker."""
    return Vocabularies(a_path, b_path)


def merge_borders(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``steps`` steps of the merge of two rising arrays start and end in each array.

    All diagonals are searched at once; of equal values, that of ``a`` comes first."""
    diagonals = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        taken = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(taken | (low >= high), high, middle)
    return low, diagonals - low


def common_ends(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Places in two strictly rising arrays at which both hold the same value."""
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    if not len(a) or not len(b):
        return found[0]
    a_cuts, b_cuts = merge_borders(a, b, steps)
    for a_first, a_last, b_first, b_last in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:]):
        a_first = max(a_first - 1, 0)  # its equal in ``b`` may lie behind the border
        own = b[b_first:b_last]
        if len(own) and a_last > a_first:
            at = np.searchsorted(own, a[a_first:a_last])
            same = np.flatnonzero(own[np.minimum(at, len(own) - 1)] == a[a_first:a_last])
            found.append((same + a_first, at[same] + b_first))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


class Alignment:
    """The groups of a batch of texts: ``a_last`` and ``b_last`` are the places of their last tokens."""

    def __init__(self, coder: Vocabularies, texts: list[str]):
        self.coder = coder
        (self.a, self.a_offsets), (self.b, self.b_offsets) = coder.encode(texts)
        # Texts follow one another in one row of bytes, so one merge serves the batch.
        self.a_last, self.b_last = common_ends(np.cumsum(coder.lengths[0][self.a]), np.cumsum(coder.lengths[1][self.b]))
        self.offsets = np.searchsorted(self.a_last, self.a_offsets)

    def links(self) -> np.ndarray:
        """The number of the pair of tokens that end each group."""
        return np.searchsorted(self.coder.keys, self.a[self.a_last] * self.coder.width + self.b[self.b_last]).astype(np.int32)

    def written(self) -> list[str]:
        """Each text's groups, as ``a1,a2|b1;a3|b2,b3``."""
        order = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        for ids, last, other, first_name in ((self.a, self.a_last, np.append(-1, self.b_last), 0), (self.b, self.b_last, np.append(self.a_last, -1), 2 * len(self.coder.a.texts))):
            names = first_name + 2 * ids
            names[last] += 1
            group = np.zeros(len(ids), dtype=np.int64)
            group[last[:-1] + 1] = 1  # in ``a`` and ``b`` alike, a new group starts after the last token of one
            order[np.arange(len(ids)) + other[np.cumsum(group)] + 1] = names
        ends = self.a_offsets + self.b_offsets
        return ["".join(self.coder.names[order[start:end]].tolist())[:-1] for start, end in zip(ends, ends[1:])]


def align_documents(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The tokens of every document under both tokenizers, and where their groups end.

    Returns ``doc_id``, ``a_ids`` and ``b_ids`` (token ids), ``a_ends`` and ``b_ends`` (how many
    tokens of the side lie before the end of each group). Texts that are NULL or empty, or that
    one side does not give back byte for byte, have no tokens. Repeated rows are aligned each;
    other columns of ``documents`` are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabularies(a_path, b_path)
        for batch in pieces(batches):
            found = Alignment(coder, batch.column("text").to_pylist())
            columns = [batch.column("doc_id")]
            for ids, offsets in ((found.a, found.a_offsets), (found.b, found.b_offsets)):
                columns.append(pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32)))
            for last, offsets in ((found.a_last, found.a_offsets), (found.b_last, found.b_offsets)):
                ends = last + 1 - np.repeat(offsets[:-1], np.diff(found.offsets))
                columns.append(pa.ListArray.from_arrays(found.offsets.astype(np.int32), ends.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a_ids", "b_ids", "a_ends", "b_ends"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(texts_of(documents, "doc_id"), run, f"doc_id {key}, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>")


def alignment_digests(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document how its tokens align and how usual its links are in the corpus.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that
    end together), ``n_best`` (links that no other partner of their second token has more often
    in the corpus), ``count_sum`` (over the links, how often the corpus links the same two ids)
    and ``groups_sha256``. Documents without tokens (see ``align_documents``) have zeros and ''.
    The links are written once to the session's shared folder, counted there, and read again."""
    spark = documents.sparkSession
    key = documents.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabularies(a_path, b_path)
        for batch in pieces(batches):
            found = Alignment(coder, batch.column("text").to_pylist())
            links, cuts = found.links(), found.offsets
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.a_offsets)), pa.array(np.diff(found.b_offsets)), pa.array(np.diff(cuts)),
                 pa.array([hashlib.sha256(w.encode()).hexdigest() if w else "" for w in found.written()], pa.string()),
                 pa.array([links[start:end].tobytes() for start, end in zip(cuts, cuts[1:])], pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    path = fresh_folder(spark, "token-links")
    map_batches(texts_of(documents, "doc_id"), align, f"doc_id {key}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary").write.parquet(path)
    aligned = spark.read.parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabularies(a_path, b_path).keys), dtype=np.int64)
        for batch in batches:
            for links in batch.column("links"):
                counts += np.bincount(np.frombuffer(links.as_buffer(), dtype=np.int32), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "count"])

    counted = map_batches(aligned.select("links"), count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    totals = spark.sparkContext.broadcast((counted["pair"].to_numpy(), counted["count"].to_numpy()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabularies(a_path, b_path)
        counts, highest = np.zeros(len(coder.keys), dtype=np.int64), np.zeros(coder.width, dtype=np.int64)
        counts[totals.value[0]] = totals.value[1]
        second = coder.keys % coder.width
        np.maximum.at(highest, second, counts)
        best = counts == highest[second]
        for batch in batches:
            links = [np.frombuffer(x.as_buffer(), dtype=np.int32) for x in batch.column("links")]
            sums = [pa.array([int(values[x].sum()) for x in links], pa.int64()) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")), *sums, batch.column("groups_sha256")],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return map_batches(aligned, weigh, f"doc_id {key}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
