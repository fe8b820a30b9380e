"""Token counts of a byte-level BPE tokenizer by rank-synchronous merging of ragged arrays.

Texts are cut into pre-tokens, and each distinct pre-token of a task is merged once: all of them
lie in one flat numpy array of symbols, and every step merges, in all pre-tokens at the same time,
the pair that has the lowest rank there. What counts is how many symbols are left when no pair
has a rank.

The counts equal those of the ``tokenizers`` library for the same file, without begin, end or
padding: special tokens found inside a text count as one token each. Null and empty texts have no
tokens. Texts are read whole; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exposure_stats.llm.text import encoded, text_groups

#: Distinct pre-tokens whose counts a task remembers before it starts anew.
REMEMBERED = 1_000_000
#: Texts whose new pre-tokens are merged together.
GROUP_BYTES = 1 << 21

# The split pattern of byte-level BPE vocabularies of this kind.
_PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Characters that every Unicode version classes alike. A text with others is split by the
# tokenizer's own pre-tokenizer, as its Unicode tables are older than those of ``regex``.
_UNSURE = regex.compile(r"[^\x00-՗ -₎]")


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in such vocabularies.

    Printable Latin-1 bytes stand for themselves, the others follow from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class MergeTable:
    """The ranks of all mergeable pairs, looked up for whole arrays at once."""

    def __init__(self, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        self.special = [token["content"] for token in model["added_tokens"]]
        letters = byte_letters()
        self.symbols = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.symbols[byte] = vocabulary[letter]
        pairs = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in merges]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, len(keys))
        self.merged = np.array([vocabulary[a + b] for a, b in pairs] + [0], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of merges where there is none."""
        keys = left * self.size + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], len(self.merged) - 1)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Number of symbols left of each piece after all merges."""
        none = len(self.merged) - 1
        result = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.symbols[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), result)
        while len(symbols) > 1:
            rank = self.rank(symbols[:-1], symbols[1:])
            rank[owner[:-1] != owner[1:]] = none
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(np.append(rank, none), firsts)
            runs = np.diff(np.append(firsts, len(owner)))
            mergeable = np.repeat(lowest < none, runs)
            chosen = np.flatnonzero((rank == np.repeat(lowest, runs)[:-1]) & mergeable[:-1])
            # In a run such as "aaaa" the pairs overlap: every second one, from the left, merges.
            run = np.cumsum(np.diff(chosen, prepend=-2) != 1)
            place = np.arange(len(chosen)) - np.searchsorted(run, run)
            chosen = chosen[place % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            result -= np.bincount(owner[chosen], minlength=len(result))
            mergeable[chosen + 1] = False
            symbols, owner = symbols[mergeable], owner[mergeable]  # finished pieces leave
        return result


class TokenCounter:
    """Counts the tokens of texts and remembers the pre-tokens it has merged."""

    def __init__(self, tokenizer_json: str) -> None:
        self.table = MergeTable(tokenizer_json)
        self.splitter = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        special = sorted(self.table.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.letters = byte_letters()
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text and the number of special tokens between them."""
        parts = self.special.split(text)
        found: list[str] = []
        for part in parts:
            if not _UNSURE.search(part):
                found += _PRE_TOKEN.findall(part)
            else:
                for piece, _ in self.splitter.pre_tokenize_str(part):
                    found.append(bytes(self.letters[c] for c in piece).decode("utf-8", "surrogateescape"))
        return found, len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.pieces(text) for text in texts]
        new = list(set().union(*(found for found, _ in split)).difference(self.known))
        if new:
            counts = self.table.count([piece.encode("utf-8", "surrogateescape") for piece in new])
            self.known.update(zip(new, counts.tolist(), strict=True))
        return [sum(map(self.known.__getitem__, found)) + special for found, special in split]


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """One counter per worker process."""
    with open(path, encoding="utf-8") as file:
        return TokenCounter(file.read())


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the machine that starts the job; Spark
    ships it to the executors.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rstrip("/").rpartition("/")[2]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(SparkFiles.get(name))
        for batch in batches:
            columns: list[list[int]] = [[], []]
            for group in text_groups(encoded(batch.column(1)), GROUP_BYTES):
                columns[0] += map(len, group)
                columns[1] += counter.count([text.decode("utf-8", "surrogatepass") for text in group])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, pa.int64()) for column in columns)],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
