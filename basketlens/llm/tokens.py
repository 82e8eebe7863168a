"""Token ids and token counts of whole texts, as the ``tokenizers`` library gives them.

Counting needs no ids.  A word-level vocabulary holds many strings that encode
alone as a single token.  That is proven once, before any text is read: each
vocabulary string that ends a word is encoded by itself.  In a text, a piece
that is one of these counts as 1 at once; only the others go through the
tokenizer's merges, and each distinct word goes there once as long as it is
remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.texts import text_of

MOST_TOKENS = 2048
_REMEMBERED = 300_000
#: The characters with the Unicode property White_Space, at which the tokenizers cut words.
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[^{_SPACES}]+")
#: How the byte-level vocabulary cuts a text into pieces.
_BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer runs without a space go to the library whose time doesn't grow with their square.
_LONG_RUN = re.compile(f"[^{_SPACES}]{{2000}}|[{_SPACES}]{{2000}}")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load(path: str):
    """The tokenizer of a ``.json`` file, which every machine must find under this path."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCounter(dict):
    """Tokens of each word, learnt as words are looked up; for tokenizers that drop white space."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")
        ends = self.tokenizer.model.end_of_word_suffix or ""
        strings = [s.removesuffix(ends) for s in self.tokenizer.get_vocab() if s.endswith(ends)]
        self.whole = {s for s in strings if s and len(self.tokenizer.model.tokenize(s)) == 1}

    def __missing__(self, word: str) -> int:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
        count = sum(1 if p in self.whole else len(self.tokenizer.model.tokenize(p)) for p, _ in pieces)
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = count
        return count

    def count(self, text: str) -> int:
        """Number of tokens; special strings in the text count as one each, as the library takes them."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, _WORDS.findall(p))) for p in parts)


def token_counts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 most_tokens: int = MOST_TOKENS) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for each row, without begin or end tokens.

    Null texts count as empty and have no tokens.  ``over_limit`` tells whether
    there are more than ``most_tokens``.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(path)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), counts],
                                             ["id", "n_bytes", "n_tokens"])

    text = text_of(docs[text_col])
    rows = docs.select(docs[id_col].alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return (rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > most_tokens))


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_level_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids for a byte-level ``.json`` vocabulary.

    Its ids are those of ``tokenizers`` without added begin or end tokens.  The
    merging itself is done by ``tiktoken``, which takes a third of the time.
    """
    import tiktoken

    slow = load(path)
    special = {t.content: i for i, t in slow.get_added_tokens_decoder().items()}
    byte = _byte_characters()
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    ranks = {bytes(byte[c] for c in s): i for s, i in vocabulary.items() if s not in special}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=_BYTE_LEVEL_PIECES, mergeable_ranks=ranks,
                             special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if _LONG_RUN.search(text):
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode
