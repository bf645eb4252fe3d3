"""Uncased WordPiece tokenization with a given vocabulary.

Tokens never span a space, so text is tokenized word by word and each task caches the results.
Nearly every word then costs a single dictionary lookup.
"""

import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

from talkshelf.functions.text import WHITE_SPACE

UNKNOWN_TOKEN = "[UNK]"
CONTINUATION_PREFIX = "##"

# A longer run of letters becomes one unknown token, so this also caps the tokens per run.
MAX_WORD_CHARS = 100

_MAX_CACHE_CHARS = 4_000_000
# Cap the entry count too: each entry takes well over 100 bytes, regardless of key length.
_MAX_CACHE_ENTRIES = 100_000
_CJK_NAME_PREFIXES = ("CJK UNIFIED IDEOGRAPH", "CJK COMPATIBILITY IDEOGRAPH")


class BoundedCache(dict):
    """Memoizes a function of strings, clearing the cache when full to bound task memory."""

    def __init__(self, function: Callable[[str], object]) -> None:
        self.function = function
        self.characters = 0

    def __missing__(self, key: str) -> object:
        if self.characters > _MAX_CACHE_CHARS or len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
            self.characters = 0
        self.characters += len(key)
        value = self[key] = self.function(key)
        return value


def fold(character: str) -> str:
    """Normalize a character to match the vocabulary, marking pre-token boundaries with spaces."""
    is_control = (
        unicodedata.category(character) in ("Cc", "Cf") and character not in "\t\n\r"
    )
    if is_control or character == "\ufffd":
        return ""
    if character in WHITE_SPACE:
        return " "
    return "".join(
        f" {part} " if _is_punctuation_or_cjk(part) else part
        for part in unicodedata.normalize("NFD", character.lower())
        if unicodedata.category(part) != "Mn"
    )


def _is_punctuation_or_cjk(character: str) -> bool:
    return (
        character in string.punctuation
        or unicodedata.category(character).startswith("P")
        or unicodedata.name(character, "").startswith(_CJK_NAME_PREFIXES)
    )


class Tokenizer:
    """Encodes text as indices into ``vocabulary``, with no start or end tokens or truncation."""

    def __init__(self, vocabulary: Sequence[str]) -> None:
        self._ids = {token: token_id for token_id, token in enumerate(vocabulary)}
        self._beginnings = {
            token[:end] for token in vocabulary for end in range(1, len(token))
        }
        self.unknown_id = self._ids.get(UNKNOWN_TOKEN, len(vocabulary))
        self._folded = BoundedCache(fold)
        self._by_unit = BoundedCache(self._longest_pieces)
        self._by_word = BoundedCache(self.encode_word)

    def encode(self, text: str) -> list[int]:
        """Return the token ids for the full text."""
        words = text.replace("\n", " ").split(" ")
        return list(chain.from_iterable(map(self._by_word.__getitem__, words)))

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Return the token ids for one word, which may include punctuation and whitespace."""
        pretokens = "".join(map(self._folded.__getitem__, word)).split()
        return tuple(chain.from_iterable(map(self._by_unit.__getitem__, pretokens)))

    def split_between_units(self, word: str) -> Iterator[str]:
        """Split a word after each punctuation mark or ideograph, without changing its tokens."""
        start, can_split = 0, False
        for position, character in enumerate(word):
            if can_split and character not in WHITE_SPACE:
                yield word[start:position]
                start, can_split = position, False
            can_split = can_split or self._folded[character].endswith(" ")
        yield word[start:]

    def _longest_pieces(self, pretoken: str) -> list[int]:
        if len(pretoken) > MAX_WORD_CHARS:
            return [self.unknown_id]
        token_ids, prefix = [], ""
        while pretoken:
            candidate, match_length = prefix, 0
            for num_chars, character in enumerate(pretoken, 1):
                candidate += character
                if candidate in self._ids:
                    match_length = num_chars
                elif candidate not in self._beginnings:
                    break
            if not match_length:
                return [self.unknown_id]
            token_ids.append(self._ids[prefix + pretoken[:match_length]])
            pretoken = pretoken[match_length:]
            prefix = CONTINUATION_PREFIX
        return token_ids
