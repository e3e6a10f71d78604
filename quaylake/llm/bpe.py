"""Byte-level BPE encoding and decoding from a file of token ranks.

The ranks become a sentencepiece BPE model without any training: each token's
bytes are written as letters, one letter a byte, and its score is its negative
rank, so sentencepiece merges the pair of lowest rank first, as byte-level BPE
does.  Texts are cut into pre-tokens, each is encoded on its own, and decoding
maps the ids' letters back to bytes.

Null and empty texts have no ids.  Every other text decodes to its own UTF-8
bytes, whatever it holds.  Tokens that look like control tokens are ordinary
text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from quaylake.llm.tables import read, texts, whole_text

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Unicode's white space.  Python's own \s also holds the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0  -     　"
#: A contraction, a run of letters and numbers, of other marks, or white space.
CHUNK = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[^\W_]+| ?(?:_|[^\w{SPACE}])+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Pre-tokens part letters from numbers; a space before the first goes with it.
PRE_TOKEN = regex.compile(r" ?\p{L}+| ?\p{N}+")
#: Byte b is written as the letter U+0100 + b, which sentencepiece gives no meaning of its own.
FIRST_LETTER = 0x100
#: Stands between pre-tokens that are encoded in one call; no piece holds it.
BREAK = "\n"

#: Beyond so many pre-tokens a worker starts anew, which bounds its memory.
REMEMBERED = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def as_letters(tokens: list[bytes]) -> str:
    """The tokens' bytes as letters, with a break between tokens."""
    letters = np.frombuffer(b" ".join(tokens), np.uint8).astype("<u2") + FIRST_LETTER
    letters[np.cumsum([len(token) + 1 for token in tokens[:-1]], dtype=int) - 1] = ord(BREAK)
    return letters.tobytes().decode("utf-16-le")


def as_bytes(letters: str) -> bytes:
    return bytes(ord(letter) - FIRST_LETTER for letter in letters)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece model whose piece i is the token of rank i."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"no token for the bytes {missing}")
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_letters([token]), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes and decodes with one model and remembers the ids of pre-tokens it has met."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [as_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size() - 1)]
        ids = np.arange(len(self.tokens), dtype=np.int32)
        self.whole = {token: ids[i].tobytes() for i, token in enumerate(self.tokens)}
        self.known: dict[str, bytes] = {}

    def encode(self, batch: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers."""
        split = [CHUNK.findall(text) for text in batch]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]

    def learn(self, chunks: set[str]) -> None:
        """Remember the ids of new chunks."""
        mixed = {}
        for chunk in [chunk for chunk in chunks if (run := chunk.lstrip(" ")).isalnum() and not run.isalpha()]:
            mixed[chunk] = PRE_TOKEN.findall(chunk)
            chunks.remove(chunk)
            chunks.update(token for token in mixed[chunk] if token not in self.known)
        merged = []
        for token in chunks:
            if own := self.whole.get(data := token.encode()):
                self.known[token] = own
            else:
                merged.append((token, data))
        for start in range(0, len(merged), 100):
            part, data = zip(*merged[start : start + 100])
            ids = self.pieces.encode(as_letters(data), return_type="numpy")
            packed, begin = ids.tobytes(), 0
            for token, end in zip(part, [*np.flatnonzero(ids == len(self.tokens)).tolist(), len(ids)], strict=True):
                self.known[token] = packed[4 * begin : 4 * end]
                begin = end + 1
        for chunk, tokens in mixed.items():
            self.known[chunk] = b"".join([self.known[token] for token in tokens])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """One codec a worker process, kept between batches and tasks."""
    return Codec(model)


def as_lists(packed: list[bytes], width: int = 4) -> pa.Array:
    """Packed integers as an Arrow array of lists."""
    ends = np.cumsum([0, *(len(ids) // width for ids in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), dtype=f"i{width}"))


def encode(text: Column, model: bytes) -> Column:
    """The token ids of each text as array<int>."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for batch in batches:
            yield as_lists([ids for part in texts(batch) for ids in own.encode(part)])

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The bytes that each array of token ids stands for; null ids count as none."""

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for batch in batches:
            yield pa.array((own.decode(row.as_py() or []) for row in batch), pa.binary())

    return data(ids)


def load_model(folder: str | None = None) -> bytes:
    """The model of the rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return serialise_model(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with each text's ids and the bytes these decode to; columns of these names are replaced."""
    return docs.withColumn("ids", encode(whole_text(), model)).withColumn("decoded", decode(F.col("ids"), model))


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of the ids and of the decoded bytes."""
    return round_trip(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    return token_digests(read(spark, lake_dir, "documents"), load_model())
