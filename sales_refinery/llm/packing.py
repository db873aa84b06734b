"""Pack tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared piece lengths,
as attention stays within a document). Pieces are placed longest first. Of the sequences with room for a
piece under every constraint, the one is chosen whose remaining capacities fit it best: by default the
smallest weighted norm of what would be left, else the largest weighted dot product with the piece.

Documents are dealt into groups of about the same number by a hash, and each group is packed by itself. A
task holds only the open sequences of one group, so packing needs no more memory for a larger corpus,
and each group wastes at most about one sequence.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_bpe import byte_characters
from .pretokens import PATTERN, unsettled

# Documents packed together; about 8,000 keep the waste of a group below a thousandth.
GROUP_DOCUMENTS = 8_000

PIECE = "piece int, start long, length long, ids_crc32 long"


def text_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Function from a text to its token ids, for the JSON definition of a byte-level BPE tokenizer.

    tiktoken encodes by the same ranks several times faster than the tokenizer library, which still
    takes texts with characters that the two may class differently.
    """
    import tiktoken
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library, parsed = Tokenizer.from_str(definition), json.loads(definition)
    back = {ord(c): b for b, c in enumerate(byte_characters())}
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    vocabulary = parsed["model"]["vocab"].items()
    ranks = {token.translate(back).encode("latin-1"): i for token, i in vocabulary if token not in special}
    fast = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if unsettled(text):
            return np.array(library.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    return encode


def cut_lengths(total: int, most: int) -> list[int]:
    """Lengths of a document's pieces: all have ``most`` tokens, except that the first may be shorter."""
    rest = total % most
    return [rest] * (rest > 0) + [most] * (total // most)


def token_pieces(docs: DataFrame, definition: str, end_id: int, most: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of the pieces of every document, ``end_id`` after its text."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids, start = np.concatenate([encode(text.as_py()), end]), 0
                for piece, length in enumerate(cut_lengths(len(ids), most)):
                    rows.append((row, piece, start, length, zlib.crc32(ids[start : start + length])))
                    start += length
            row, piece, *rest = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(pieces, f"doc_id {kind}, {PIECE}")


class OpenSequences:
    """Sequences with room left, and where the next piece goes."""

    def __init__(self, capacities: tuple[int, int, int], weights: tuple[float, float, float], rule: str):
        self.capacities = np.array(capacities, dtype=np.int64)[:, None]
        self.weights = np.array(weights) / self.capacities[:, 0].astype(float) ** 2
        self.rule = rule
        self.left = np.empty((3, 0), dtype=np.int64)  # remaining capacities, one column for each open sequence
        self.numbers = np.empty(0, dtype=np.int64)
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece of ``length`` tokens, and the piece's offset there."""
        need = np.array([[length], [1], [length * length]])
        fits = np.flatnonzero((self.left >= need).all(axis=0))
        if len(fits):
            left = self.left[:, fits]
            score = -self.weights @ (left - need).astype(float) ** 2 if self.rule == "norm" else self.weights @ (left * need)
            at = fits[np.argmax(score)]
        else:
            at = len(self.numbers)
            self.left = np.hstack([self.left, self.capacities])
            self.numbers = np.append(self.numbers, self.opened)
            self.opened += 1
        number, offset = int(self.numbers[at]), int(self.capacities[0, 0] - self.left[0, at])
        self.left[:, at] -= need[:, 0]
        if not self.left[:, at].all():  # full under one constraint
            self.left, self.numbers = np.delete(self.left, at, axis=1), np.delete(self.numbers, at)
        return number, offset


def pack_documents(
    docs: DataFrame,
    definition: str,
    max_tokens: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
    rule: str = "norm",
    end_id: int = 0,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """Place every document of ``docs`` in a sequence, in as few sequences as best-fit finds.

    ``definition`` is the JSON text of a byte-level BPE tokenizer; a document is its text's ids and then
    ``end_id``. By default the limits on documents and attention cost never bind before that on tokens.
    A document longer than a sequence is cut into full pieces, of which the first may be shorter.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, one row for each piece: its
    place in the document and in its sequence, whose pieces follow each other without a gap. A null
    text counts as empty (one token). Repeated rows are packed as often as they occur. Other columns are
    ignored; an empty table gives an empty result. Reruns over the same rows agree.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"rule must be 'norm' or 'dot', not {rule!r}")
    capacities = (max_tokens, max_documents or max_tokens, max_attention or max_tokens**2)
    most = min(max_tokens, math.isqrt(capacities[2]))
    groups = docs.count() // group_documents + 1
    pieces = token_pieces(docs, definition, end_id, most)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, current = None, None
        for batch in batches:
            placed = []
            for group, length in zip(batch.column("_group").to_pylist(), batch.column("length").to_pylist()):
                if group != current:
                    sequences, current = OpenSequences(capacities, weights, rule), group
                number, offset = sequences.place(length)
                placed.append((group << 32 | number, offset))
            places = np.array(placed, dtype=np.int64).reshape(-1, 2).T
            names = [f for f in batch.schema.names if f != "_group"]
            columns = [*map(batch.column, names), *map(pa.array, places)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    order = ["_group", F.desc("length"), "doc_id", "piece", "ids_crc32"]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.repartition("_group").sortWithinPartitions(*order).mapInArrow(
        packed, f"doc_id {kind}, {PIECE}, sequence_id long, offset long"
    )
