"""Token ids of texts by a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np

#: Split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@cache
def encoder(folder: str):
    """Text to token ids, set up once per worker.

    ``byte_bpe_50k.tiktoken`` holds the same vocabulary as ``byte_bpe_50k.json``
    and encodes several times faster.  It refuses some texts with millions of
    spaces in a row; the JSON file's library encodes those.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
            return np.array(slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode
