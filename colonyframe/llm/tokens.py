"""Token ids of whole texts by a byte-level BPE tokenizer file, fast enough for a whole corpus.

Such tokenizers never join a space to the word before it, so a text without double spaces can be
tokenized word by word. Most words recur; a bounded cache keeps their ids.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words whose ids a worker remembers.
CACHED_WORDS = 400_000

#: How byte-level BPE splits a text before merging.
_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def _bytes_by_character() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: itself, or one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _WordIds(dict):
    """Ids of `` word`` as little-endian bytes, by word."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(" " + word), "<u4").tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class BytePairIds:
    """``ids(text)``: what ``tokenizers`` gives without added special tokens, as little-endian uint32 bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        if (described.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or described.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special = [t["content"] for t in described["added_tokens"]]
        byte = _bytes_by_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in described["model"]["vocab"].items()
                 if token not in self.special}
        self.whole = Tokenizer.from_file(path)
        self.encoding = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words = _WordIds(self.encoding)

    def ids(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if "  " in text:
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return b"".join([np.array(self.encoding.encode_ordinary(first), "<u4").tobytes(),
                         *map(self.words.__getitem__, rest)])
