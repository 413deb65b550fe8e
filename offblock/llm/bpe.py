"""Byte-level BPE encoding and decoding with a given vocabulary.

Text is split into pre-tokens, which are encoded in two tiers. Pre-tokens that are already in the
vocabulary are looked up in a minimal perfect hash table. The rest go through BPE merging, using a
linked list of bytes and a min-heap of pairs ordered by rank. Neither encoding nor decoding shuffles.

Letter and number classes follow Unicode 16 to match tiktoken, although ``regex`` supports later
versions.
"""

import base64
import os
import re
import struct
from collections.abc import Mapping, Sequence
from copy import copy
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit

from offblock.llm.columns import utf8
from offblock.llm.perfect_hash import PerfectHashTable
from offblock.llm.workers import (
    apply_arrow_udf,
    broadcast_once,
    pack_binary,
    unpack_binary,
)

# GPT-2 pre-tokenization pattern: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Code points of letters and numbers added after Unicode 16. These are pre-tokenized as symbols.
NEWER_UNICODE_ALPHANUMERICS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D "
    "107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F "
    "12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA "
    "18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 "
    "1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)

# Token IDs are packed in the format that training jobs memory-map.
ID_TYPE = np.dtype("<u4")

# Building a list of pre-tokens is faster than streaming them, but uses 30x the text's memory.
MAX_LISTED_CHARS = 500_000

MAX_CACHE_ENTRIES = 600_000
MAX_CACHE_KEY_CHARS = 40


@cache
def _newer_alphanumeric_pattern() -> re.Pattern:
    ranges = re.sub(
        r"(\w+) ?", lambda match: chr(int(match[1], 16)), NEWER_UNICODE_ALPHANUMERICS
    )
    # Check one wide range first: it rejects most characters much faster than the narrow ranges.
    return re.compile(f"[{ranges[0]}-{ranges[-1]}](?<=[{ranges}])")


class _PreTokenCache(dict):
    """Cache of packed token IDs by pre-token, computed on first access.

    Only short pre-tokens are cached. When the cache is full, the newest half is evicted, since
    frequent pre-tokens tend to appear early.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        if None in self._byte_ids:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._whole_tokens = PerfectHashTable(ranks)
        # Merge table: _merges[left_id][right_id] is the rank of the merged token.
        self._merges: list[dict[int, int]] = [
            {} for _ in range(max(ranks.values()) + 1)
        ]
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self._merges[ranks[token[:split]]][ranks[token[split:]]] = rank

    def __missing__(self, pre_token: str) -> bytes:
        piece = pre_token.encode(errors="surrogateescape")
        token_id = self._whole_tokens.get(piece)
        ids = self._merge(piece) if token_id is None else [token_id]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= MAX_CACHE_ENTRIES:
            for _ in range(MAX_CACHE_ENTRIES // 2):
                self.popitem()
        if len(pre_token) <= MAX_CACHE_KEY_CHARS:
            self[pre_token] = packed
        return packed

    def _merge(self, piece: bytes) -> list[int]:
        """Apply all BPE merges in O(n log n), lowest rank first and leftmost on ties."""
        size, merges = len(piece), self._merges
        # Tokens are indexed by their starting byte offset. ids[i] becomes None when a token is
        # merged into its predecessor; pair_ranks[i] is the rank of merging it with its successor.
        ids = [*map(self._byte_ids.__getitem__, piece), None]
        pair_ranks = [merges[left].get(right) for left, right in pairwise(ids)]
        successors = list(range(1, size + 1))
        predecessors = list(range(-1, size))
        heap = [
            rank * size + start
            for start, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, start = divmod(heappop(heap), size)
            if pair_ranks[start] != rank:
                continue
            prev_start = predecessors[start]
            right_start = successors[start]
            next_start = successors[start] = successors[right_start]
            predecessors[next_start], ids[start] = start, rank
            ids[right_start] = pair_ranks[right_start] = None
            pair_ranks[start] = pair_rank = merges[rank].get(ids[next_start])
            if pair_rank is not None:
                heappush(heap, pair_rank * size + start)
            if prev_start >= 0:
                pair_ranks[prev_start] = pair_rank = merges[ids[prev_start]].get(rank)
                if pair_rank is not None:
                    heappush(heap, pair_rank * size + prev_start)
        return [token_id for token_id in ids if token_id is not None]


class Tokenizer:
    """Byte-level BPE tokenizer. ``ranks`` defines both the token IDs and the merge order."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ids = _PreTokenCache(ranks)
        self.size = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(self.size)), pa.large_binary()
        )
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups.")

    def with_special_tokens(self, tokens: Sequence[str]) -> "Tokenizer":
        """Return a copy with decode-only special ``tokens``, whose IDs start at ``size``."""
        extended = copy(self)
        extended._tokens = pa.concat_arrays(
            [self._tokens, pa.array(tokens, pa.large_binary())]
        )
        extended.size = len(extended._tokens)
        return extended

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed token IDs, treating special tokens as ordinary text."""
        masked, num_replaced = _newer_alphanumeric_pattern().subn(
            "\N{REPLACEMENT CHARACTER}", text
        )
        if not num_replaced and len(text) <= MAX_LISTED_CHARS:
            pre_tokens = self._pattern.findall(text, concurrent=False)
            return b"".join(map(self._ids.__getitem__, pre_tokens))
        packed = bytearray()
        for match in self._pattern.finditer(masked, concurrent=False):
            packed += self._ids[text[match.start() : match.end()]]
        return bytes(packed)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode ``ids`` into concatenated bytes and token boundary offsets."""
        if (
            ids.max(initial=0) >= self.size
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("An id is not in the vocabulary.")
        return unpack_binary(tokens)


def read_ranks(
    filename: str = MULTILINGUAL_RANKS, folder: str | None = None
) -> dict[bytes, int]:
    """Read ``<base64 token> <rank>`` lines. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Give the folder of the rank file, or set TOKENIZER_DIR.")
    lines = Path(folder, filename).read_bytes().splitlines()
    fields = (line.rsplit(b" ", 1) for line in lines if line)
    return {base64.b64decode(token): int(rank) for token, rank in fields}


def encode_texts(documents_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` (packed little-endian uint32) and ``n_tokens``.

    Null and empty texts produce no tokens. Rows are encoded independently, without truncation or
    deduplication. Empty input returns an empty DataFrame.
    """
    broadcast = broadcast_once(documents_df.sparkSession.sparkContext, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        strings = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(list(map(broadcast.value.encode, strings)), pa.binary())

    df = documents_df.withColumn(
        "token_ids", apply_arrow_udf(encode, "binary", utf8("text"))
    )
    return df.withColumn(
        "n_tokens", (length("token_ids") / ID_TYPE.itemsize).cast("long")
    )


def decode_ids(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Nulls decode to empty bytes.

    An out-of-vocabulary ID fails the job, since it means the wrong vocabulary is being used.
    """
    broadcast = broadcast_once(encoded_df.sparkSession.sparkContext, tokenizer)

    def decode(packed: pa.Array) -> pa.Array:
        ids, row_offsets = unpack_binary(packed)
        data, token_offsets = broadcast.value.decode(ids.view(ID_TYPE))
        return pack_binary(data, token_offsets[row_offsets // ID_TYPE.itemsize])

    token_ids = coalesce("token_ids", lit(b""))
    return encoded_df.withColumn(
        "decoded", apply_arrow_udf(decode, "binary", token_ids)
    )
