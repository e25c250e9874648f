"""Token counts that follow edits without counting a text anew.

Tokens never cross a pre-token, so a text's count is the sum over its
pre-tokens.  A text is kept as leaves of consecutive pre-tokens under a segment
tree of characters and tokens.  An edit is found by its position from the root.
Only the leaves that it touches are encoded again, with the leaf before them,
whose end may depend on what follows, and as many leaves after them as it takes
until an old boundary is one again.  Then the sums above these leaves are
updated.
"""

import base64
from collections.abc import Iterator, Sequence

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame

from trendmart.llm.word_tokens import MAX_CACHED_WORDS

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
LEAF_PRETOKENS = 64
# The most characters that a match looks at beyond its end.
LOOKAHEAD = 3

LEAVES = "array<struct<text: string, tokens: int>>"


class TokenCounter:
    """Tokens per pre-token, cached for the process."""

    _shared: "dict[str, TokenCounter]" = {}

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    @classmethod
    def shared(cls, rank_file: str) -> "TokenCounter":
        if rank_file not in cls._shared:
            cls._shared[rank_file] = cls(rank_file)
        return cls._shared[rank_file]

    def count(self, pretokens: list[str]) -> int:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        known = self.known
        try:
            return sum([known[p] for p in pretokens])
        except KeyError:
            for p in set(pretokens).difference(known):
                known[p] = len(self.encoding.encode_ordinary(p))
            return sum([known[p] for p in pretokens])

    def leaves(self, text: str) -> list[tuple[str, int]]:
        pretokens = SPLIT.findall(text)
        parts = (pretokens[i : i + LEAF_PRETOKENS] for i in range(0, len(pretokens), LEAF_PRETOKENS))
        return [("".join(part), self.count(part)) for part in parts]


class TokenTree:
    """A text as leaves, and sums of (characters, tokens) over them in a binary tree with its root at 1."""

    def __init__(self, leaves: Sequence[tuple[str, int]], counter: TokenCounter):
        self.counter = counter
        self.encoded_chars = 0
        self._plant(list(leaves) or [("", 0)])

    def _plant(self, leaves: list[tuple[str, int]]) -> None:
        self.texts = [text for text, _ in leaves]
        self.size = 1 << (len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, (text, tokens) in enumerate(leaves):
            self.chars[self.size + i], self.tokens[self.size + i] = len(text), tokens
        for node in range(self.size - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.texts[leaf] = text
        node = self.size + leaf
        self.chars[node], self.tokens[node] = len(text), tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it; the end of the text is in the last leaf."""
        node = 1
        while node < self.size:
            node *= 2
            if position >= self.chars[node] and 2 * self.size > node + 1 and self.chars[node + 1]:
                position -= self.chars[node]
                node += 1
        return min(node - self.size, len(self.texts) - 1), position

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.texts)

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at``; both are cut to the text's length."""
        at = min(max(at, 0), self.chars[1])
        removed = min(max(removed, 0), self.chars[1] - at)
        first, place = self._find(at)
        last, _ = self._find(at + removed)
        while first > 0 and place < LOOKAHEAD:
            first -= 1
            place += len(self.texts[first])
        old = "".join(self.texts[first : last + 1])
        changed = old[:place] + inserted + old[place + removed :]
        while True:
            follows = ""
            for text in self.texts[last + 1 :]:
                follows += text
                if len(follows) >= LOOKAHEAD:
                    break
            pretokens, end = [], 0
            for match in SPLIT.finditer(changed + follows):
                if end >= len(changed):
                    break
                pretokens.append(match[0])
                end = match.end()
            if end <= len(changed):
                break
            last += 1  # the last match runs on into the next leaf
            changed += self.texts[last]
        self.encoded_chars += len(changed)
        self._replace(first, last, pretokens)

    def _replace(self, first: int, last: int, pretokens: list[str]) -> None:
        """Spread the pre-tokens over the leaves that held them before; a large insertion plants the tree anew."""
        slots = last - first + 1
        each = max(LEAF_PRETOKENS, -(-len(pretokens) // slots))
        if each > 4 * LEAF_PRETOKENS:
            parts = [pretokens[i : i + LEAF_PRETOKENS] for i in range(0, len(pretokens), LEAF_PRETOKENS)]
            kept = [(text, self.tokens[self.size + i]) for i, text in enumerate(self.texts)]
            self._plant(kept[:first] + [("".join(p), self.counter.count(p)) for p in parts] + kept[last + 1 :])
            return
        for i in range(slots):
            part = pretokens[i * each : (i + 1) * each]
            self._set(first + i, "".join(part), self.counter.count(part))


def count_tokens(documents: DataFrame, rank_file: str) -> DataFrame:
    """``documents`` with ``leaves``, the counted leaves of each text, in place of ``text``.  A null text counts as empty."""
    kept = [field for field in documents.schema.fields if field.name not in ("text", "leaves")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"leaves {LEAVES}"])

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter.shared(rank_file)
        for batch in batches:
            leaves = [[{"text": t, "tokens": n} for t, n in counter.leaves(text or "")] for text in batch["text"]]
            yield batch.drop(columns=["text", "leaves"], errors="ignore").assign(leaves=leaves)

    return documents.mapInPandas(counted, schema)


def _whole(number: float | None) -> int:
    """A position or length; null counts as 0, which pandas may show as NaN."""
    return 0 if number is None or number != number else int(number)


def apply_edits(counted: DataFrame, rank_file: str) -> DataFrame:
    """Token counts after each document's edits, from its counted leaves.

    ``counted`` holds doc_id, leaves and edits: structs of at, removed and
    inserted, in the order of their making, with positions in the text as it
    then is.  Null edits change nothing.  The result has doc_id, the counts
    before and after, the characters encoded again, and the new leaves.
    """

    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter.shared(rank_file)
        names = ["doc_id", "tokens_before", "tokens_after", "encoded_chars", "leaves"]
        for batch in batches:
            rows = []
            for doc_id, leaves, edits in zip(batch["doc_id"], batch["leaves"], batch["edits"]):
                tree = TokenTree([(leaf["text"], leaf["tokens"]) for leaf in leaves], counter)
                before = tree.n_tokens
                for edit in edits if edits is not None else ():
                    if edit is not None:
                        tree.edit(_whole(edit["at"]), _whole(edit["removed"]), edit["inserted"] or "")
                new = [{"text": t, "tokens": tree.tokens[tree.size + i]} for i, t in enumerate(tree.texts) if t]
                rows.append((doc_id, before, tree.n_tokens, tree.encoded_chars, new))
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = f"doc_id long, tokens_before long, tokens_after long, encoded_chars long, leaves {LEAVES}"
    return counted.select("doc_id", "leaves", "edits").mapInPandas(edited, schema)
