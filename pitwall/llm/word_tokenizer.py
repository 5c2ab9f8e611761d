"""Fast exact encoding with a lower-casing word-level BPE tokenizer file.

White space separates tokens in this kind of tokenizer, so each distinct word
needs encoding once per worker. New words go through a byte-pair encoder made
from the same vocabulary and merges. Texts with characters outside the common
Latin range, where normalisation could matter, or with the marks of special
tokens, go through the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7e\xc0-įı-ſ]|<\|")
#: How the tokenizer splits lower-case text, for the characters that _UNUSUAL lets through.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-ſ]+|[0-9]|[^\sa-z0-9\xdf-\xf6\xf8-ſ]+")
_END = "\x7f"
#: Words kept per worker; beyond it the memory starts anew.
_KNOWN = 1_000_000


def byte_names() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, without special tokens added."""
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocab, names = model["vocab"], byte_names()
    ranks: dict[bytes, int] = {}
    ids: list[int] = []

    def add(token: str) -> None:
        ends = token.endswith("</w>")
        raw = bytes(names[c] for c in token.removesuffix("</w>")) + _END.encode() * ends
        if raw not in ranks:
            ranks[raw] = len(ids)
            ids.append(vocab[token])

    for name in names:
        add(name)
    for name in names:
        add(name + "</w>")
    for merge in model["merges"]:
        add("".join(merge.split(" ") if isinstance(merge, str) else merge))
    pairs = tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})
    known: dict[str, list[int]] = {}

    def encode(text: str) -> np.ndarray:
        if _UNUSUAL.search(text):
            return np.array(whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        if len(known) > _KNOWN:
            known.clear()
        out: list[int] = []
        for word in text.lower().split():
            found = known.get(word)
            if found is None:
                marked = "".join(part + _END for part in _PARTS.findall(word))
                found = known[word] = [ids[i] for i in pairs.encode_ordinary(marked)]
            out += found
        return np.array(out, dtype=np.uint32)

    return encode
