"""Byte-level BPE encoding and decoding of whole texts with a local rank file.

Long texts are cut where no match of the split pattern can cross, so the
pieces give the same ids as the whole text, and no single call has to match a
text of unbounded length. Ids decode to raw bytes, which need not be cut at
character bounds.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.common import packed, prepare, read_table, unpacked

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 50_000

# White space as the split pattern sees it.
_SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A match never goes on from a character that is not white space into white space, nor from a letter or digit
# into a mark. The last white space before a word starts a match of its own.
_SAFE_CUT = re.compile(rf"(?<=[^{_SPACES}])(?=[{_SPACES}])|(?<=[{_SPACES}])(?=[{_SPACES}][^{_SPACES}])|(?<=[^\W_])(?=[^\w'])")
_ALL_SPACES = re.compile(f"[{_SPACES}]+")


@functools.lru_cache(maxsize=4)
def _encoding(rank_lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_lines.splitlines() if line)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``piece_chars``, cut only where no token can cross.

    A longer stretch without any safe cut, such as one endless word or run of
    spaces, is a piece of its own.
    """
    start = 0
    while start < len(text):
        cut = _SAFE_CUT.search(text, start + piece_chars) if len(text) - start > piece_chars else None
        end = cut.start() if cut else len(text)
        if end - start > 2 * piece_chars:
            for cut in _SAFE_CUT.finditer(text, start + 1, start + piece_chars):
                end = cut.start()
        yield text[start:end]
        start = end


def encode_text(encoding: tiktoken.Encoding, text: str, piece_chars: int = PIECE_CHARS) -> Iterator[list[int]]:
    """The ids of ``text``, piece by piece."""
    for piece in safe_pieces(text, piece_chars):
        if len(piece) > piece_chars and _ALL_SPACES.fullmatch(piece):
            # One match; the split pattern's look-ahead would overflow its stack on it.
            yield encoding._encode_single_piece(piece)
        else:
            yield encoding.encode_ordinary(piece)


def _rank_lines(rank_file: str | None) -> bytes:
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, text_col: str = "text", rank_file: str | None = None) -> DataFrame:
    """``docs`` plus ``n_tokens`` and ``token_ids``, the ids as little-endian unsigned 32-bit integers.

    ``rank_file`` is a path on the machine that plans the job and defaults to
    the 50k ranks in the folder TOKENIZER_DIR names. Texts of special tokens
    are ordinary text. Null and empty texts have no tokens. Columns named
    ``n_tokens`` or ``token_ids`` are replaced.
    """
    prepare(docs.sparkSession)
    rank_lines = _rank_lines(rank_file)

    def encode(texts: pa.Array) -> Iterator[bytes]:
        encoding = _encoding(rank_lines)
        for text in texts:
            text = (text.as_py() or b"").decode("utf-8", "replace")
            yield b"".join(np.array(ids, dtype="<u4").tobytes() for ids in encode_text(encoding, text))

    coded = _with_bytes(docs, F.col("row")[text_col].cast("binary"), encode)
    n_tokens = (F.octet_length("value") / 4).cast("long")
    return unpacked(coded, docs.columns, n_tokens=n_tokens, token_ids=F.col("value"))


def decode_tokens(coded: DataFrame, ids_col: str = "token_ids", rank_file: str | None = None) -> DataFrame:
    """``coded`` plus ``decoded``, the raw bytes of the ids; null ids give no bytes."""
    prepare(coded.sparkSession)
    rank_lines = _rank_lines(rank_file)

    def decode(ids: pa.Array) -> Iterator[bytes]:
        encoding = _encoding(rank_lines)
        for packed_ids in ids:
            yield encoding.decode_bytes(np.frombuffer(packed_ids.as_py() or b"", dtype="<u4").tolist())

    return unpacked(_with_bytes(coded, F.col("row")[ids_col], decode), coded.columns, decoded=F.col("value"))


def _with_bytes(df: DataFrame, source, convert) -> DataFrame:
    """The packed rows of ``df`` with a binary ``value`` made from ``source`` in Arrow batches."""

    @F.arrow_udf("binary")
    def value(column: pa.Array) -> pa.Array:
        return pa.array(convert(column), pa.binary())

    return packed(df).withColumn("value", value(source))


def document_token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    coded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), rank_file=rank_file)
    return decode_tokens(coded.drop("text"), rank_file=rank_file).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
