"""Log probabilities of whole texts under a word trigram model of the corpus.

The counts of all n-grams of the corpus are too many for one machine, but the
documents of a block can only ask for their own.  So each block of documents sends the
keys of its distinct n-grams to slices of the key space, with the counts of its
training texts; each slice adds them up and answers with what the other blocks have.
Words and pairs go first.  A triple can only stand in another block if both of its pairs
do, so few triples need to follow.  The block then holds the part of the model that it
needs as a trie, and scores its documents with it.

The trie has a level for words, one for pairs and one for triples.  Each level keeps the
last words of its n-grams as one rising sequence in Elias-Fano form, where the children of
a node stand together, with monotone pointers to the first child of each node, and
quantised probabilities and back-off weights.  In the last level a word is written as its
place among the words that follow the shorter context, which are far fewer than all words.

Probabilities are smoothed with the shorter context as a prior: ``p(w|h) = (c(hw) + m p(w|h'))
/ (c(h) + m)``, down to ``(c(w) + 1) / (N + V + 1)`` for single words.  They add up to one
over all known words and one unknown word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.elias_fano import EliasFano
from basketlens.llm.texts import text_of

#: Text in a block, which takes some 40 times as much memory.  With larger blocks, common n-grams are sent less often.
BLOCK_BYTES = 6_500_000
#: Text for each slice of the keys; a slice gets about one n-gram for four bytes.  For very large corpora, raise both.
SLICE_BYTES = 10_000_000
#: Weight of the shorter context's probability, in occurrences, for pairs and triples.
PRIORS = (1000.0, 20.0)
#: Quantised steps in a decade of probability; a double byte holds 16 decades.
STEPS = 4096
_END = pd.util.hash_array(np.array([""], object))[0]


def _mixed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One key from a context's and a word's."""
    key = (context * np.uint64(0x9E3779B97F4A7C15)) ^ word
    key = (key ^ key >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ key >> np.uint64(32)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in order, A-Z lower-cased, and the number of words of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.large_string()))))
    sizes, words = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64), split.flatten()
    empty = pc.equal(pc.binary_length(words), 0)  # only a text without words has an empty one
    if pc.any(empty).as_py():
        words = words.filter(pc.invert(empty))
        sizes[pc.equal(pc.binary_length(pc.ascii_trim_whitespace(texts)), 0).to_numpy(zero_copy_only=False)] = 0
    return words.dictionary_encode(), sizes


def _hashes(words: pa.DictionaryArray) -> np.ndarray:
    return pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)


def _an_example(numbers: np.ndarray, tokens: np.ndarray, count: int) -> np.ndarray:
    """For each n-gram number, one of the tokens that have it."""
    found = np.empty(count, np.int64)
    found[numbers] = tokens
    return found


@dataclass
class Grams:
    """The distinct words, pairs and triples of a block of texts, each text closed by an end marker.

    The end marker of the text before also stands for the beginning of a text.
    """

    tokens: np.ndarray  # number of each token's word
    firsts: np.ndarray  # index of each text's first token
    inner: np.ndarray  # tokens that are not the first of their text; these have triples
    pair_of: np.ndarray  # of each token: number of its pair
    pairs: tuple[np.ndarray, np.ndarray]  # of each pair: numbers of its two words
    keys: list[np.ndarray]  # keys of the words, pairs and triples
    triple_of: np.ndarray | None = None  # of each inner token: number of its triple
    triples: tuple[np.ndarray, np.ndarray] | None = None  # of each triple: numbers of its first and its last pair

    @classmethod
    def of(cls, texts: pa.Array, longest: int = 3) -> Grams:
        """The n-grams of ``texts``; without triples if ``longest`` is 2."""
        words, sizes = _words(texts)
        hashes = np.r_[_hashes(words), _END]
        order = np.argsort(hashes)
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        ends = (sizes + 1).cumsum() - 1
        tokens = np.full(ends[-1] + 1, number[-1])
        is_word = np.ones(len(tokens), bool)
        is_word[ends] = False
        tokens[is_word] = number[:-1][words.indices.to_numpy()]
        hashes, firsts = hashes[order], ends - sizes
        found, pair_of = np.unique(np.roll(tokens, 1) * len(hashes) + tokens, return_inverse=True)
        pairs = found // len(hashes), found % len(hashes)
        is_first = np.zeros(len(tokens), bool)
        is_first[firsts] = True
        inner = np.flatnonzero(~is_first)
        pair_keys = _mixed(hashes[pairs[0]], hashes[pairs[1]])
        if longest < 3:
            return cls(tokens, firsts, inner, pair_of, pairs, [hashes, pair_keys])
        found, triple_of = np.unique(pair_of[inner - 1] * len(hashes) + tokens[inner], return_inverse=True)
        triples = found // len(hashes), pair_of[_an_example(triple_of, inner, len(found))]
        triple_keys = _mixed(pair_keys[triples[0]], hashes[pairs[1][triples[1]]])
        return cls(tokens, firsts, inner, pair_of, pairs, [hashes, pair_keys, triple_keys], triple_of, triples)

    def counts(self, training: np.ndarray) -> list[np.ndarray]:
        """How often each word, pair and triple occurs in the training texts."""
        learnt = np.repeat(training, np.diff(np.r_[self.firsts, len(self.tokens)]))
        return [np.bincount(numbers[use], minlength=len(keys)) for numbers, use, keys in
                zip((self.tokens, self.pair_of, self.triple_of), (learnt, learnt, learnt[self.inner]), self.keys)]

    def shared_triples(self, shared: np.ndarray) -> np.ndarray:
        """The triples that other blocks can have too, if they have the pairs that are ``shared``."""
        return np.flatnonzero(shared[self.triples[0]] & shared[self.triples[1]])


def _grams(table: pa.Table, longest: int = 3) -> Grams:
    """The n-grams of a block's compressed texts."""
    return Grams.of(pa.array([zlib.decompress(t.as_buffer()) for t in table.column("text")], pa.large_binary()).cast(pa.large_string()), longest)


def _quantised(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log10(probabilities) * STEPS), 2**16 - 1).astype(np.uint16)


def _level(values: np.ndarray, at: np.ndarray, missing: float | np.ndarray) -> np.ndarray:
    """The logs that ``values`` hold at ``at``, ``missing`` where that is -1."""
    return np.where(at >= 0, np.r_[values, np.uint16(0)][at] / -STEPS, missing)


class Trie:
    """N-grams seen in training, with probabilities and back-off weights.

    ``counts`` has the number of occurrences of each n-gram of ``grams`` in the whole
    corpus; those without any are left out.
    """

    def __init__(self, grams: Grams, counts: list[np.ndarray], total: int, vocabulary: int):
        seen = [np.flatnonzero(c) for c in counts]
        node = [np.cumsum(c > 0) - 1 for c in counts]
        words, pairs, triples = (c[s].astype(float) for c, s in zip(counts, seen))
        self.unknown = -np.log10(total + vocabulary + 1)
        self.words = EliasFano(grams.keys[0][seen[0]])
        context, word = (node[0][w[seen[1]]] for w in grams.pairs)
        self.pairs = EliasFano(context * len(words) + word)
        first_pair = np.searchsorted(context, np.arange(len(words) + 1))
        self.first_pair, self.fan_out = EliasFano(first_pair), int(np.diff(first_pair).max(initial=1))
        longer, shorter = (node[1][p[seen[2]]] for p in grams.triples)
        self.triples = EliasFano(longer * self.fan_out + shorter - first_pair[context[shorter]])
        p = (words + 1) / (total + vocabulary + 1)
        p_pair = (pairs + PRIORS[0] * p[word]) / (words[context] + PRIORS[0])
        p_triple = (triples + PRIORS[1] * p_pair[shorter]) / (pairs[longer] + PRIORS[1])
        self.probabilities = [_quantised(x) for x in (p, p_pair, p_triple)]
        self.backoffs = [_quantised(m / (c + m)) for m, c in zip(PRIORS, (words, pairs))]

    def logs(self, grams: Grams) -> np.ndarray:
        """The log10 probability of each token after the two before it."""
        word = self.words.find(grams.keys[0])
        context, last = (word[w] for w in grams.pairs)
        pair, known = np.full(len(last), -1), np.flatnonzero((context >= 0) & (last >= 0))
        pair[known] = self.pairs.find(context[known] * self.words.size + last[known])
        p_pair = _level(self.probabilities[1], pair, _level(self.backoffs[0], context, 0) + _level(self.probabilities[0], last, self.unknown))
        longer, shorter = (pair[p] for p in grams.triples)
        triple, known = np.full(len(longer), -1), np.flatnonzero((longer >= 0) & (shorter >= 0))
        first_pair = self.first_pair.get(np.arange(self.words.size)).astype(np.int64)
        place = shorter[known] - first_pair[context[grams.triples[1][known]]]
        triple[known] = self.triples.find(longer[known] * self.fan_out + place)
        p_triple = _level(self.probabilities[2], triple, _level(self.backoffs[1], longer, 0) + p_pair[grams.triples[1]])
        found = p_pair[grams.pair_of]
        found[grams.inner] = p_triple[grams.triple_of]
        return found


def _columns_of_bytes(values: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes side by side, then their second ones ..., compressed: those that are all zero take nothing."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _numbers(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The rows of a column that :func:`_columns_of_bytes` wrote."""
    rows = (pa.CompressedInputStream(pa.BufferReader(row.as_buffer()), "zstd").read() for row in column)
    return [np.ascontiguousarray(np.frombuffer(row, np.uint8).reshape(8, -1).T).view(np.int64).ravel() for row in rows]


def _question(block: int, keys: np.ndarray, counts: np.ndarray, slices: int) -> pa.Table:
    """A block's n-grams and their counts in it, one row for each slice of the keys."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    number = ((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    parts = list(zip(starts, [*starts[1:], len(keys)]))
    # Neighbouring keys are closer to each other than to zero.
    return pa.table({"slice": number[starts], "block": np.full(len(starts), block),
                     "keys": pa.array([_columns_of_bytes(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                     "counts": pa.array([_columns_of_bytes(counts[a:b]) for a, b in parts], pa.binary())})


def _asked(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """The keys of each row that :func:`_question` wrote, and the counts of all rows."""
    return [part.view(np.uint64).cumsum(dtype=np.uint64) for part in _numbers(table.column("keys"))], np.concatenate(_numbers(table.column("counts")))


def _answer(table: pa.Table) -> pa.Table:
    """For each row of questions about one slice, how often the n-grams occur in the training texts of all other blocks.

    The counts are doubled; they are odd if any other block asks for the n-gram.
    """
    parts, counts = _asked(table)
    keys = np.concatenate(parts)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) > 0])
    others, blocks = np.empty(len(keys), np.int64), np.diff(np.r_[starts, len(keys)])
    others[order] = np.repeat(np.add.reduceat(counts[order], starts) * 2 + (blocks > 1), blocks)
    others = np.split(others - counts * 2, np.cumsum([len(part) for part in parts])[:-1])
    return pa.table({"block": table.column("block"), "slice": table.column("slice"),
                     "others": pa.array([_columns_of_bytes(part) for part in others], pa.binary())})


def _others(keys: np.ndarray, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The answers to the question about ``keys``, in their order: counts in other blocks, and whether any asked for them."""
    found = np.empty(len(keys), np.int64)
    found[np.argsort(keys)] = np.concatenate([np.empty(0, np.int64), *_numbers(answers.sort_by("slice").column("others"))])
    return found >> 1, (found & 1).astype(bool)


def text_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The log10 probability of each whole text, from a model of the texts where ``training`` is true.

    Returns ``(id, training, n_tokens, n_known, train_tokens, base_score, score)``, one row for each
    row of ``docs``.  Tokens are words between ASCII white space, A-Z lower-cased, and one end of the
    text; known ones occur in training.  ``base_score`` takes each token by itself, with one added to
    every count.  Null texts count as empty and still have their end; rows with a null ``training``
    are not learnt from; repeated rows count each time.  An empty table gives an empty result.
    """
    text = text_of(docs[text_col])
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"), text.alias("text"))

    size, texts = rows.agg(F.sum(F.octet_length("text")), F.count_if("training")).first()
    blocks, slices = (size or 0) // block_bytes + 1, (size or 0) // slice_bytes + 1

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = _words(batch.column("text"))
            counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield from _question(0, _hashes(words), counts, slices).to_batches()

    def tally(table: pa.Table) -> pa.Table:
        keys, counts = _asked(table)
        return pa.table({"words": [len(np.unique(np.concatenate(keys)))], "tokens": [int(counts.sum())]})

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [zlib.compress(t.as_buffer(), 1) for t in batch.column("text")]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))

    question, reply = "slice long, block long, keys binary, counts binary", "block long, slice long, others binary"
    known = (rows.where("training").select("text").mapInArrow(single, question).groupBy("slice")
             .applyInArrow(tally, "words long, tokens long").agg(F.sum("words"), F.sum("tokens")).first())
    vocabulary, total = (known[0] or 0) + (texts > 0), (known[1] or 0) + texts

    def ask(table: pa.Table) -> pa.Table:
        grams = _grams(table, longest=2)
        counts = grams.counts(table.column("training").to_numpy())
        return _question(table.column("block")[0].as_py(), np.concatenate(grams.keys), np.concatenate(counts), slices)

    def ask_more(table: pa.Table, answers: pa.Table) -> pa.Table:
        grams = _grams(table)
        _, shared = _others(np.concatenate(grams.keys[:2]), answers)
        shared, counts = grams.shared_triples(shared[len(grams.keys[0]):]), grams.counts(table.column("training").to_numpy())[2]
        return _question(table.column("block")[0].as_py(), grams.keys[2][shared], counts[shared], slices)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        grams = _grams(table)
        counts = grams.counts(table.column("training").to_numpy())
        others, shared = _others(np.concatenate(grams.keys[:2]), answers.filter(pc.field("size") == 2))
        words = len(grams.keys[0])
        shared = grams.shared_triples(shared[words:])
        counts[0] += others[:words]
        counts[1] += others[words:]
        counts[2][shared] += _others(grams.keys[2][shared], answers.filter(pc.field("size") == 3))[0]
        logs = Trie(grams, counts, total, vocabulary).logs(grams)
        base = np.log10((counts[0] + 1) / (total + vocabulary + 1))
        return pa.table({
            "id": table.column("id"), "training": table.column("training"),
            "n_tokens": pa.array(np.diff(np.r_[grams.firsts, len(grams.tokens)])),
            "n_known": pa.array(np.add.reduceat((counts[0] > 0)[grams.tokens].astype(np.int64), grams.firsts)),
            "base_score": pa.array(np.add.reduceat(base[grams.tokens], grams.firsts)),
            "score": pa.array(np.add.reduceat(logs, grams.firsts))})

    dealt = (rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
             .mapInArrow(compressed, "id long, training boolean, text binary, block long").groupBy("block"))
    first = dealt.applyInArrow(ask, question).groupBy("slice").applyInArrow(_answer, reply)
    second = dealt.cogroup(first.groupBy("block")).applyInArrow(ask_more, question).groupBy("slice").applyInArrow(_answer, reply)
    answers = first.withColumn("size", F.lit(2)).union(second.withColumn("size", F.lit(3)))
    return (dealt.cogroup(answers.groupBy("block"))
            .applyInArrow(score, "id long, training boolean, n_tokens long, n_known long, base_score double, score double")
            .select("id", "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))
