"""The byte-level vocabulary of 50,257 ids, and its ids for any text."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import tiktoken
import tokenizers

#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: From this many white-space characters in a row on, the fast encoder may run out of stack.
GAP = 10_000
LONG_GAP = re.compile(rf"\s{{{GAP}}}")


class Vocabulary:
    """Encodes texts with the vocabulary files in ``folder``.

    ``tiktoken`` does the work; it cannot split very long runs of white space, so texts that hold one go
    to ``tokenizers``, which gives the same ids from the same vocabulary.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}
        self.fast = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self.folder = folder
        self.size = len(ranks) + 1
        #: The bytes that each id stands for.
        self.spelled = [b""] * self.size
        for token, rank in ranks.items():
            self.spelled[rank] = token
        self.spelled[-1] = END_OF_TEXT.encode()

    def slow(self, special: bool) -> tokenizers.Tokenizer:
        return _tokenizer(self.folder, special)

    def encode(self, text: str, special: bool = False) -> list[int]:
        """The ids of ``text``; with ``special``, the end-of-text string inside it is one id."""
        if len(text) >= GAP and LONG_GAP.search(text):
            return self.slow(special).encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all") if special else self.fast.encode_ordinary(text)


@functools.cache
def _tokenizer(folder: str, special: bool) -> tokenizers.Tokenizer:
    found = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found.encode_special_tokens = not special
    return found


@functools.cache
def vocabulary(folder: str) -> Vocabulary:
    """The vocabulary in ``folder``, once per Python process."""
    return Vocabulary(folder)
