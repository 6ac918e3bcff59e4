"""Token counts of whole texts from a tokenizer compiled into a counting transducer.

The tokenizers this serves drop white space before they merge, so no token spans it. That makes
counting a finite-state job: reading a text, the machine is either between words or inside one, and
each word it completes emits a fixed number of tokens. Transitions are compiled on demand: the first
time a word is met the tokenizer library counts its tokens, after that the count is a table look-up.

A text is read in chunks. A chunk may start or end inside a word, so it is summed up as a state map
(open word at its start, tokens in between, open word at its end). Joining two maps is associative,
and the maps of a text are joined pairwise, as in a parallel prefix scan, so the longest text needs
memory for one chunk at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 20
#: Compiled words per worker; beyond it the table starts afresh.
MAX_WORDS = 1_000_000
#: Longer words are counted each time and not kept.
MAX_KEPT_CHARS = 40
#: ASCII punctuation after a letter always starts a token of its own.
PUNCTUATION = "!\"#$%&'()*+,-./:;=>?@[\\]^_`{|}~"


def words_of(text: str) -> list[str]:
    """Split at common white space; rarer kinds stay inside a word, where the tokenizer itself splits them."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


@dataclass(frozen=True)
class StateMap:
    """What a chunk does to the machine: `head` and `tail` are open words; a chunk without white
    space is one open word, kept in `head` with `open` set."""

    head: str
    tokens: int = 0
    tail: str = ""
    open: bool = False


class Transitions(dict):
    """Word -> emitted tokens; a word that is not compiled is counted by the library."""

    def __init__(self, count):
        super().__init__({"": 0})
        self.count = count

    def __missing__(self, word: str) -> int:
        return self.count(word)


class CountingTransducer:
    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts = Transitions(self.encoded)
        self.emits = Transitions(self.encoded)

    def encoded(self, word: str) -> int:
        return len(self.tokenizer.encode(word, add_special_tokens=False))

    def split(self, word: str) -> tuple[str, str]:
        """A word as letters and the punctuation after them, where these are tokenized apart."""
        core = word.rstrip(PUNCTUATION)
        if not core or not core[-1].isalpha() or any(t in word for t in self.special):
            return word, ""
        return core.lower() if core.isascii() else core, word[len(core) :]

    def compile(self, words: set[str]) -> None:
        """Add the transitions of new words."""
        if len(self.emits) + len(words) > MAX_WORDS:
            self.emits, self.parts = Transitions(self.encoded), Transitions(self.encoded)
        new = {w: self.split(w) for w in words if w not in self.emits}
        parts = list({part for pair in new.values() for part in pair} - self.parts.keys())
        for at in range(0, len(parts), 10_000):
            some = parts[at : at + 10_000]
            self.parts.update(zip(some, map(len, self.tokenizer.encode_batch_fast(some, add_special_tokens=False))))
        self.emits.update((w, self.parts[a] + self.parts[b]) for w, (a, b) in new.items())

    def read(self, chunk: str) -> StateMap:
        words = words_of(chunk)
        if len(words) == 1:
            return StateMap(words[0], open=True)
        return StateMap(words[0], sum(map(self.emits.__getitem__, words[1:-1])), words[-1])

    def join(self, a: StateMap, b: StateMap) -> StateMap:
        if a.open:
            return StateMap(a.head + b.head, b.tokens, b.tail, b.open)
        if b.open:
            return StateMap(a.head, a.tokens, a.tail + b.head)
        return StateMap(a.head, a.tokens + self.emits[a.tail + b.head] + b.tokens, b.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        maps = [self.read(text[at : at + chunk_chars]) for at in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.join(*maps[k : k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
        return sum(self.emits[w] for m in maps for w in (m.head, m.tail)) + sum(m.tokens for m in maps)

    def count_all(self, texts: list[str]) -> list[int]:
        words: set[str] = set()
        for text in texts:
            if len(text) <= CHUNK_CHARS:
                words.update(words_of(text))
        self.compile({w for w in words if len(w) <= MAX_KEPT_CHARS})
        return [self.count(text) for text in texts]


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > `limit`).

    `tokenizer_path` names a `tokenizers` JSON file that drops white space. Special strings inside a
    text count as the library's default has it; none are added. NULL and empty texts have 0 bytes and
    0 tokens; repeated rows each get their row; other columns of `docs` are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = CountingTransducer(model.value)
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                "n_tokens": machine.count_all(batch["text"].tolist()),
            })

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInPandas(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
