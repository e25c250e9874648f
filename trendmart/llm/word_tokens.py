"""Token ids of texts through a cache of words.

For tokenizers that drop white space and never merge across it, such as the
lower-casing BPE with word ends: the ids of a text are those of its words in
order.  Most words recur, so most are encoded once per Python process.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

MAX_CACHED_WORDS = 200_000
# Punctuation after an ASCII letter starts a token of its own: split there, so that the word alone is looked up.
# An apostrophe may belong to the letters after it.
PUNCTUATION = re.compile(rb"[!-&(-/:-@\[-`{-~](?<=[a-z].)")
# ASCII and Latin-1 letters in lower case, which normalisation leaves as they are.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


class _Words(dict):
    """Ids by word, as bytes; an unknown word is encoded when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.to_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if LETTERS.fullmatch(word):  # one pre-token, so the merges alone are needed
            symbols = text if text.isascii() else self.to_symbols.pre_tokenize_str(text)[0][0]
            ids = [token.id for token in self.tokenizer.model.tokenize(symbols)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found


class WordTokens:
    """Little-endian 32-bit ids of texts, as bytes."""

    _shared: "dict[str, WordTokens]" = {}

    def __init__(self, tokenizer_file: str):
        self.known = _Words(Tokenizer.from_file(tokenizer_file))

    @classmethod
    def shared(cls, tokenizer_file: str) -> "WordTokens":
        """One instance per file and Python process, which keeps its cache between tasks."""
        if tokenizer_file not in cls._shared:
            cls._shared[tokenizer_file] = cls(tokenizer_file)
        return cls._shared[tokenizer_file]

    def encoded(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        for text in texts:
            raw = (text or "").encode()
            # A special token in a text counts only as it is written, so such a text is neither lower-cased nor split.
            words = (raw if b"<|" in raw else PUNCTUATION.sub(rb" \g<0>", raw.lower())).split()
            if len(self.known) > MAX_CACHED_WORDS:
                self.known.clear()
            yield b"".join(map(self.known.__getitem__, words))
