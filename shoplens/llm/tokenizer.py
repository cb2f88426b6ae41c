"""Byte-level BPE: texts to token ids and back to the exact bytes.

Each executor process loads the rank file once and encodes whole texts with
tiktoken. Texts longer than :data:`CHUNK_CHARS` are cut where the split pattern
always ends a match (before a space or line feed that follows a character that
is not white space), so the ids are those of the uncut text while the regular
expression never sees more than one chunk plus one word. White space that goes on
longer than a chunk is one match but for its last character, and is encoded as such:
the library's regular expression gives up on a million characters of it.

Ids travel as packed little-endian unsigned 32-bit integers (a binary column),
a quarter of the cost of an array column between the JVM and Python.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
CHUNK_CHARS = 65_536
# Matches a whole piece, white space included, where SPLIT_PATTERN would look ahead.
_ONE_PIECE = r"(?s).+"
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
# The characters that \s stands for in SPLIT_PATTERN.
_WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def default_rank_file() -> str:
    """The 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a local rank file, without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=pattern,
                             mergeable_ranks=ranks, special_tokens={})


def safe_chunks(text: str, chunk: int = CHUNK_CHARS) -> Iterator[str]:
    """Cut a text into pieces that can be encoded one by one."""
    start = 0
    while len(text) - start > chunk:
        cut = _SAFE_CUT.search(text, start + chunk)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def split_long_space(text: str, longest: int = CHUNK_CHARS) -> Iterator[tuple[str, bool]]:
    """Parts of a text, each with whether it is one match of more than ``longest`` white spaces."""
    start = 0
    if len(text) > longest:
        for run in re.finditer(f"[{_WHITE_SPACE}]{{{longest + 1},}}", text):
            # The last white space before a word belongs to what follows.
            end = run.end() if run.end() == len(text) else run.end() - 1
            yield text[start:run.start()], False
            yield text[run.start():end], True
            start = end
    yield text[start:], False


def encode_text(rank_file: str, text: str | None) -> bytes:
    """Packed ids of one whole text; a null text has none."""
    ids = []
    for part, is_piece in split_long_space(text or ""):
        encoding = load_encoding(rank_file, _ONE_PIECE if is_piece else SPLIT_PATTERN)
        ids += [encoding.encode_to_numpy(chunk).astype("<u4").tobytes()
                for chunk in ([part] if is_piece else safe_chunks(part))]
    return b"".join(ids)


def decode_ids(encoding: tiktoken.Encoding, ids: bytes | None) -> bytes:
    """The bytes that packed ids stand for."""
    return encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist())


def encode(text: Column, rank_file: str | None = None) -> Column:
    """Packed token ids of a text column; null and empty texts give zero ids.

    ``rank_file`` must be readable under this path on every executor.
    """
    path = rank_file or default_rank_file()

    @F.pandas_udf("binary")
    def token_ids(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_text(path, t) for t in texts], dtype=object)

    # Marked so that the optimizer does not encode again for each use of the ids.
    return token_ids.asNondeterministic()(text)


def decode(ids: Column, rank_file: str | None = None) -> Column:
    """The exact bytes that packed token ids stand for.

    Bytes rather than text: a cut through a character leaves bytes that are no
    valid UTF-8, and these must survive. Null ids decode to no bytes.
    """
    path = rank_file or default_rank_file()

    @F.pandas_udf("binary")
    def token_bytes(packed: pd.Series) -> pd.Series:
        encoding = load_encoding(path)
        return pd.Series([decode_ids(encoding, own) for own in packed], dtype=object)

    return token_bytes(ids)


def encode_and_decode(text: Column, rank_file: str | None = None) -> Column:
    """Struct of ``ids`` and the ``decoded`` bytes, both made in one Python process."""
    path = rank_file or default_rank_file()

    @F.pandas_udf("ids binary, decoded binary")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        encoding = load_encoding(path)
        ids = [encode_text(path, text) for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [decode_ids(encoding, own) for own in ids]})

    return round_trip.asNondeterministic()(text)


def token_round_trip(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes per document.

    One row per input row, repeated rows included. Equal digests of
    ``decoded_sha256`` and of the text prove that nothing was lost. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), rank_file).alias("coded"))
    return coded.select(
        "doc_id",
        F.expr("octet_length(coded.ids) div 4").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))
