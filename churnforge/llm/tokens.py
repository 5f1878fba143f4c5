"""Turn texts into token ids with a tokenizer file, a cached word at a time."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

#: Distinct words with their punctuation whose ids a worker keeps, and twice as many runs of letters; about 300 bytes each.
CACHED_WORDS = 200_000
#: A space that doesn't begin a word: pre-tokenizers treat runs of white space as a whole.
_LOOSE_SPACE = re.compile(r" (?!\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: as itself if it is printable, else as a character from 256 on."""
    hidden = [b for b in range(256) if not chr(b).isprintable() or b == 0x20]
    return {b: chr(256 + n) for n, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def text_encoder(path: str, plain_names: bool = False, cached_words: int = CACHED_WORDS) -> Callable[[str], bytes]:
    """A function from a text to its ids in the byte-level BPE file ``path``, as little-endian unsigned 32-bit integers.

    The result is that of the tokenizer on the whole text, without adding special tokens. A special token's name in a
    text becomes that token, or with ``plain_names`` ordinary text, so that no document can end itself. No pre-token crosses a space or line break that is followed by a word, or the end of a run of
    letters, so parts that end there can be encoded by themselves, and each distinct part only once. Runs of Latin letters
    are single pre-tokens and go straight to the model; anything unusual goes through the whole tokenizer. The cache lives as
    long as the worker, so a job with other work to do there asks for fewer ``cached_words``.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_names
    names = [str(token) for token in tokenizer.get_added_tokens_decoder().values()]
    model, letters_of = tokenizer.model, _byte_letters()

    def whole(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    lowers, spaced, line_break = whole("A") == whole("a"), whole(" a") != whole("a"), whole("\n")
    marks = lru_cache(1_000)(whole)

    @lru_cache(2 * cached_words)
    def letters(word: str) -> bytes:
        own = word if spaced else word.lstrip()
        # Plain letters stand for themselves; translating each character takes as long as the model.
        own = own.replace(" ", letters_of[0x20]) if own.isascii() else own.encode().decode("latin-1").translate(letters_of)
        return array("I", [token.id for token in model.tokenize(own)]).tobytes()

    def part(text: str, space: str) -> bytes:
        head, found, tail = text.partition("\n")
        if found and head and tail and not head[-1].isspace() and not tail[0].isspace():
            return part(head, space) + line_break + part(tail, "")
        word = text.rstrip(".,")
        if word.isalpha() and (word.isascii() or max(word) <= "ÿ"):
            return letters(space + (word.lower() if lowers else word)) + marks(text[len(word):])
        return whole(space + text)

    first = lru_cache(1_000)(lambda text: part(text, ""))
    later = lru_cache(cached_words)(lambda text: part(text, " "))

    def encode(text: str) -> bytes:
        if _LOOSE_SPACE.search(text) or any(name in text for name in names):
            return whole(text)
        head, *words = text.split(" ")
        return first(head) + b"".join(map(later, words))

    return encode
