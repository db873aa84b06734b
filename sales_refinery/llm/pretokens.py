"""Split text into the pre-tokens that byte-level BPE vocabularies encode one by one."""

from __future__ import annotations

import regex
from tokenizers import Regex, pre_tokenizers

# Split pattern of the byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters whose letter, number and space classes are the same in every Unicode version that
# the tokenizer libraries and ``regex`` were built with. Other characters may be unassigned for
# one and a letter for the other, so texts that hold any are split by the tokenizer library.
SETTLED = "\x00-\u0557\u2000-\u203a\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5"

_split = regex.compile(PATTERN).findall
unsettled = regex.compile(f"[^{SETTLED}]").search
_library_split = pre_tokenizers.Split(Regex(PATTERN), "isolated")


def split_pretokens(text: str) -> list[str]:
    """Pre-tokens of ``text`` in order; joined together they are ``text`` again."""
    if unsettled(text):
        return [piece for piece, _ in _library_split.pre_tokenize_str(text)]
    return _split(text)
