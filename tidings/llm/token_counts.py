"""Token counts by greedy longest match, in time linear in the text.

The vocabulary forms a trie. Where a longest match breaks off, a failure link
leads to the place in the trie where matching goes on, and a stored number says
how many tokens are complete by then. So each byte of a word moves through the
trie once, and no token is ever built. Each distinct word is walked once per task.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.text_blocks import IS_WORD, LOWER, per_text_sum, text_blocks

END = 256  # symbol after the last byte of a word
REMEMBERED_WORDS = 1_000_000  # per task; counts of further words are computed anew
IS_SIGN = ~IS_WORD
IS_SIGN[:33] = False
IS_SIGN[127] = False


class LongestMatch:
    """Trie with failure links over tokens given as tuples of symbols."""

    def __init__(self, tokens: Iterable[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        is_token = [False]
        for token in tokens:
            node = 0
            for symbol in token:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    is_token.append(False)
                node = self.next[node][symbol]
            is_token[node] = node > 0
        self.fail = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for node in level:
                for symbol, child in self.next[node].items():
                    below.append(child)
                    if is_token[child]:
                        self.fail[child], self.popped[child] = 0, 1
                        continue
                    # The longest token before this point, then what follows it.
                    at, popped = self.fail[node], self.popped[node]
                    while at >= 0 and symbol not in self.next[at]:
                        popped += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[child], self.popped[child] = self.next[at][symbol], popped
            level = below

    def count(self, word: Iterable[int]) -> int:
        """Tokens of a word; 1 for a word that the vocabulary cannot spell."""
        following, fail, popped = self.next, self.fail, self.popped
        node = tokens = 0
        for symbol in word:
            while symbol not in following[node]:
                tokens += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = following[node][symbol]
        while node > 0:
            tokens += popped[node]
            node = fail[node]
        return tokens if node == 0 else 1


def byte_letters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies spell bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """Tokens of a byte-level tokenizer file with word ends, as symbols."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters, ending = byte_letters(), model.get("end_of_word_suffix") or "</w>"
    tokens = []
    for token in model["vocab"]:
        stem = token.removesuffix(ending) if token != ending else token
        if all(c in letters for c in stem):
            tokens.append(tuple(letters[c] for c in stem) + ((END,) if stem != token else ()))
    return tokens


def token_counts(text: Column, vocabulary: list[tuple[int, ...]]) -> Column:
    """Number of tokens of each text as a long column.

    Words are runs of letters, digits and non-ASCII characters, or runs of other
    visible signs; A-Z counts as lower case and white space as a break. Each word
    is cut greedily into the longest tokens, ended by ``END``. A word that the
    vocabulary cannot spell is one token. Null and empty texts have none.
    """

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, known = LongestMatch(vocabulary), {}
        for batch in texts:
            totals = [np.zeros(0, dtype=np.int64)]
            for block in text_blocks(batch):
                lower = LOWER[block.data].tobytes()
                total = np.zeros(len(block), dtype=np.int64)
                for kind in (IS_WORD, IS_SIGN):
                    begin, end, first = block.words(kind)
                    keys, where, back = np.unique(block.hash(begin, end), return_index=True, return_inverse=True)
                    tokens = np.empty(len(keys), dtype=np.int64)
                    for k, (key, at) in enumerate(zip(keys.tolist(), where.tolist())):
                        n = known.get(key)
                        if n is None:
                            n = automaton.count([*lower[begin[at] : end[at]], END])
                            if len(known) < REMEMBERED_WORDS:
                                known[key] = n
                        tokens[k] = n
                    total += per_text_sum(tokens[back], first).astype(np.int64)
                totals.append(total)
            yield pa.array(np.concatenate(totals))

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: list[tuple[int, ...]]) -> DataFrame:
    """Add ``n_tokens`` to ``docs``; an existing column of that name is replaced."""
    return docs.withColumn("n_tokens", token_counts(F.col("text"), vocabulary))
