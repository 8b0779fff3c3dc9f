"""Token ids of whole texts under a stored byte-level BPE vocabulary.

Tokens added to the vocabulary as whole strings, such as ``<|endoftext|>``, part
a text before all else, and each has its one id.
"""

from __future__ import annotations

import base64
import json
import os
import re
from weakref import WeakKeyDictionary

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# How the vocabulary was trained to split a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: WeakKeyDictionary[Broadcast, Encoder] = WeakKeyDictionary()


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A rank file (about 1 MB) and the added tokens, read once and sent to every executor.

    The default is ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names.
    The added tokens stand in the ``.json`` file of the same name, if there is one.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    added = ()
    described = os.path.splitext(path)[0] + ".json"
    if os.path.exists(described):
        with open(described, encoding="utf-8") as file:
            added = tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])
    return spark.sparkContext.broadcast((ranks, added))


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, ranks: bytes, added: tuple[tuple[str, int], ...] = ()):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "stored", pat_str=SPLIT, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={}
        )
        self.added = {token: number.to_bytes(4, "little") for token, number in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.parts = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None

    def encode(self, text: str) -> bytes:
        if self.parts is None or not self.parts.search(text):
            return self._encode_plain(text)
        return b"".join(self.added.get(part) or self._encode_plain(part) for part in self.parts.split(text))

    def _encode_plain(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text).tobytes()


def worker_encoder(vocabulary: Broadcast) -> Encoder:
    """This Python worker's encoder for the vocabulary, kept from task to task until no job needs the vocabulary."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = Encoder(*vocabulary.value)
    return _encoders[vocabulary]
