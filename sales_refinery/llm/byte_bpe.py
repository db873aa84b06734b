"""Byte-level BPE encoding and decoding through a sentencepiece model built from the vocabulary.

sentencepiece merges the adjacent pair whose joined piece scores highest, leftmost first. With
one piece for each vocabulary entry, its bytes mapped to printable characters and its score the
negative rank, that is byte-level BPE: the pair of lowest rank merges first. The model therefore
needs no merge list and no training; it is serialised straight from the ranks.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pretokens import split_pretokens

# Pre-tokens that a worker's cache may hold before it starts afresh (about 120 MB).
CACHE_ENTRIES = 600_000

# Texts whose ids a worker holds before it hands them back.
TEXTS_HELD = 1_000


def read_ranks(content: bytes) -> list[bytes]:
    """Token bytes by id, from the lines of a rank file (base64 token, space, rank)."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> str:
    """A printable character for each byte value: its own where Latin-1 prints it, else one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in own else next(spare)) for b in range(256))


def build_model(tokens: list[bytes]) -> bytes:
    """Serialised sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    characters = byte_characters()
    model = pb.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(characters), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    normalizer = model.normalizer_spec
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


class ByteBPE:
    """Encoder and decoder for one vocabulary; each worker builds its own from the model."""

    def __init__(self, model: bytes, cache_entries: int = CACHE_ENTRIES):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.characters = byte_characters()
        back = {ord(c): b for b, c in enumerate(self.characters)}
        size = self.processor.get_piece_size() - 1
        self.tokens = [self.processor.id_to_piece(i).translate(back).encode("latin-1") for i in range(size)]
        self.cache: dict[str, bytes] = {}
        self.cache_entries = cache_entries

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` (little-endian unsigned 32-bit); special strings are ordinary text."""
        words = split_pretokens(text)
        misses = list({w for w in words if w not in self.cache})
        if len(self.cache) + len(misses) > self.cache_entries:
            self.cache.clear()
            misses = list(set(words))
        if misses:
            mapped = [w.encode().decode("latin-1").translate(self.characters) for w in misses]
            ids = self.processor.encode(mapped, num_threads=1)
            self.cache.update((w, np.array(i, dtype="<u4").tobytes()) for w, i in zip(misses, ids))
        return np.frombuffer(b"".join(map(self.cache.__getitem__, words)), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, ranks: bytes, keep_ids: bool = False, cache_entries: int = CACHE_ENTRIES) -> DataFrame:
    """Encode every whole text of ``docs`` by the rank file content ``ranks``, then decode the ids.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row for each input row, repeated
    or not: digests of the ids as little-endian unsigned 32-bit integers and of the decoded bytes.
    ``keep_ids`` adds ``token_ids`` (those integers as binary); ``cache_entries`` bounds each worker's cache. A null text counts as empty: no
    tokens, digests of no bytes. Other columns are ignored; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(build_model(read_ranks(ranks)))
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids binary" * keep_ids

    @F.pandas_udf(fields)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = ByteBPE(model.value, cache_entries)
        for texts in (batch[i : i + TEXTS_HELD] for batch in batches for i in range(0, len(batch), TEXTS_HELD)):
            rows = []
            for text in texts:
                ids = bpe.encode(text)
                packed = ids.tobytes()
                digests = hashlib.sha256(packed).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()
                rows.append((len(ids), *digests, packed)[: 3 + keep_ids])
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "token_ids"][: 3 + keep_ids])

    return docs.select("doc_id", encoded(F.coalesce("text", F.lit(""))).alias("e")).select("doc_id", "e.*")
