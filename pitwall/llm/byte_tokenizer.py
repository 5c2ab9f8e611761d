"""Exact encoding with a byte-level BPE vocabulary, safe for any text.

The splitting pattern looks ahead at the end of white space, which exhausts the
stack of the regular-expression engine on runs of about a million characters.
Long runs are therefore cut out at the places where the pattern would split
them anyway, and encoded as the single pieces that they are.
"""

from __future__ import annotations

import base64
import json
import re
from functools import lru_cache

import tiktoken

from pitwall.llm.word_tokenizer import byte_names

#: How text is split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space, as the pattern understands it, that the pattern should not meet.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


class ByteTokenizer:
    """Encodes texts into token ids; ``tokens`` maps the bytes of every token to its id."""

    def __init__(self, tokens: dict[bytes, int]) -> None:
        self.tokens = tokens
        self._text = tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self._piece = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=tokens, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The token ids of ``text``; the marks of special tokens are plain text."""
        ids: list[int] = []
        done = 0
        for run in _LONG_SPACE.finditer(text):
            # The last white-space character before a word is split off, as it may belong to the word.
            end = run.end() - (run.end() < len(text))
            ids += self._text.encode_ordinary(text[done:run.start()])
            ids += self._piece.encode_ordinary(text[run.start():end])
            done = end
        return ids + self._text.encode_ordinary(text[done:]) if done else self._text.encode_ordinary(text)


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """Load a file of byte-pair ranks (``.tiktoken``) or a tokenizer file (``.json``) whose ids follow its merges."""
    if path.endswith(".json"):
        names = byte_names()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        return ByteTokenizer({bytes(names[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special})
    with open(path, "rb") as file:
        return ByteTokenizer({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})
