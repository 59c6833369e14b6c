"""Token ids of a BPE tokenizer with word ends, given by its JSON definition."""

from __future__ import annotations

import json
import re

import numpy as np

from tracklake.llm.byte_tokens import byte_of_character

_END = "\0"  # stands for the end of a word
_LETTERS = "a-zªµºß-öø-ÿā-ſ"
_NUMBERS = "0-9²³¹¼-¾"
_SPACES = " \t\n\r\xa0"
#: A word, number or run of marks, as the tokenizer cuts lower-cased text, and the white space after it.
_PART = re.compile(f"('s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+)[{_SPACES}]*")
#: Characters that the classes above don't cover, or that change when a text is normalised.
_OTHER = re.compile("[^\t\n\r -~\xa0-įı-ſ‐-‧€]")


class WordEndEncoder:
    """The ids that the tokenizer gives for a text, found several times faster for Latin script.

    The vocabulary's ids follow the order in which its pairs are merged, so that they
    serve as ranks once the end of a word is a byte of its own. Texts with characters of
    other scripts, or with the tokenizer's special strings, go through the tokenizer itself.
    """

    def __init__(self, definition: str) -> None:
        import tiktoken

        tokenizer = json.loads(definition)
        suffix = tokenizer["model"]["end_of_word_suffix"]
        special = [re.escape(t["content"]) for t in tokenizer["added_tokens"]]
        self.definition, self.tokenizer = definition, None
        self.special = re.compile("|".join(special) or r"(?!)")
        byte_of, ranks = byte_of_character(), {}
        for token, n in tokenizer["model"]["vocab"].items():
            if not self.special.fullmatch(token):
                word = token.removesuffix(suffix)
                ranks[bytes(byte_of[c] for c in word) + _END.encode() * (word != token)] = n
        self.fast = tiktoken.Encoding("word-ends", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if not _OTHER.search(text) and not self.special.search(text):
            return self.fast.encode_to_numpy(_PART.sub(rf"\1{_END}", text.lower().lstrip(_SPACES))).astype("<u4")
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.definition)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
