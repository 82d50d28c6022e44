"""Token ids of whole texts from a public byte-pair vocabulary."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space beside other white space can merge with it, so such texts are encoded in one go.
MERGING_SPACE = re.compile(r"\s \s|^ |  ")
REMEMBERED = 300_000
#: The vocabulary's one special token; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default the byte-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class Encoder(dict):
    """Encodes texts as little-endian unsigned 32-bit ids and remembers the words it has met.

    Tokens never reach across a single space, so a text's ids are those of its
    space-separated words, each with the space before it.
    """

    def __init__(self, vocabulary: bytes):
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = np.array([len(ranks)], dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = self.encode(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        """Ids of a whole text; the special token, where a text spells it out, is one id."""
        return self.end_of_text.join(map(self.plain_ids, text.split(END_OF_TEXT)))

    def plain_ids(self, text: str) -> bytes:
        if MERGING_SPACE.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))
