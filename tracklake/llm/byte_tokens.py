"""Token ids of a byte-level BPE tokenizer, given by its JSON definition."""

from __future__ import annotations

import json

#: How byte-level BPE cuts a text before it merges bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_character() -> dict[str, int]:
    """The byte that each character of the vocabulary stands for: printable ones stand for themselves."""
    same = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in same]
    return {chr(b): b for b in same} | {chr(0x100 + n): b for n, b in enumerate(others)}


def byte_encoding(definition: str):
    """An encoder with ``encode_to_numpy(text, allowed_special="all")``, which is several times faster than the tokenizer itself."""
    import tiktoken

    tokenizer = json.loads(definition)
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    byte_of = byte_of_character()
    ranks = {bytes(byte_of[c] for c in token): n for token, n in tokenizer["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=special)
