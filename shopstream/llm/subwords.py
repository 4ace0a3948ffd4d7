"""Byte-level BPE ids of whole texts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: How byte-level BPE cuts a text before merging: contractions, letters, numbers, symbols, white space.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = {b for b in range(256) if chr(b).isprintable() and b != 32}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """Encodes texts as the vocabulary file of the `tokenizers` library does, without adding special tokens.

    The ids of a byte-level vocabulary rise in the order of its merges and so serve as merge ranks
    for the faster `tiktoken`. Texts that hold the string of a special token go the slower way.
    """

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        self._special = [token.content for token in self._whole.get_added_tokens_decoder().values()]
        byte_of = _byte_of()
        ranks = {
            bytes(map(byte_of.__getitem__, token)): rank
            for token, rank in self._whole.get_vocab(with_added_tokens=False).items()
            if token not in self._special
        }
        self._merge = Encoding(path, pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self._special):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.array(self._merge.encode_ordinary(text), dtype=np.uint32)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process for a vocabulary file."""
    return TextEncoder(path)
