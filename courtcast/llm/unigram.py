"""Encode texts as subword ids and decode them again, by the best path over scored pieces.

The pieces lie in a double-array trie. For a text, the sequence of pieces with the highest sum of
log scores is found by dynamic programming (Viterbi). A character that no piece covers is written
as the ids of its UTF-8 bytes. A space belongs to the piece that follows it, and one more space is
put before the text, so decoding gives back every text exactly.

The work is done for a batch of texts at once: no piece continues past a word, so each distinct
word is looked up once, and the steps of the search run over all words together.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from courtcast.llm.common import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"  # how piece files write a space
CHARS = 1 << 18  # characters encoded at once
UNKNOWN_PENALTY = 10.0  # an uncovered character scores this much below the lowest piece


def zipf_scores(ranks: np.ndarray) -> np.ndarray:
    """Log probabilities by Zipf's law for pieces known only by rank (0 is the most frequent)."""
    weights = 1 / (ranks + 2.7)
    return np.log(weights / weights.sum())


class DoubleArray:
    """A trie of strings in two arrays: from state s, letter c leads to base[s] + c, provided that
    this slot's owner is s. ``value`` holds the string's number where one ends, else -1."""

    def __init__(self, strings: list[str]):
        self.letters = np.array(sorted({ord(c) for s in strings for c in s}), np.uint32)
        number = {chr(c): i + 1 for i, c in enumerate(self.letters)}
        tree: dict = {}
        for i, s in enumerate(strings):
            node = tree
            for c in s:
                node = node.setdefault(number[c], {})
            node[0] = i
        base, owner, value = [1, 0], [0, 0], [-1, -1]  # no letter leads to slots 0 and 1
        free, todo = 2, deque([(0, tree)])
        while todo:
            state, node = todo.popleft()
            value[state] = node.pop(0, -1)
            if not node:
                continue
            codes = sorted(node)
            while free < len(owner) and owner[free] >= 0:
                free += 1
            start = max(1, free - codes[0])
            while any(start + c < len(owner) and owner[start + c] >= 0 for c in codes):
                start += 1
            grow = start + codes[-1] + 1 - len(owner)
            if grow > 0:
                base += [0] * grow
                owner += [-1] * grow
                value += [-1] * grow
            base[state] = start
            for c in codes:
                owner[start + c] = state
                todo.append((start + c, node[c]))
        pad = len(self.letters) + 1  # so that base + letter is always a slot
        self.base = np.array(base + [0] * pad, np.int32)
        self.owner = np.array(owner + [-1] * pad, np.int32)
        self.value = np.array(value + [-1] * pad, np.int32)

    def codes(self, text: str) -> np.ndarray:
        """Each character's letter number; 0 for characters of no string."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[at] == points, at + 1, 0)


class UnigramCodec:
    """Pieces with ids and log scores. ``byte_ids`` are the ids of the 256 byte pieces."""

    def __init__(self, pieces: list[str], ids: np.ndarray, scores: np.ndarray, byte_ids: np.ndarray):
        self.trie = DoubleArray(pieces)
        self.ids, self.scores, self.byte_ids = ids, scores, byte_ids
        self.longest = max(map(len, pieces))
        self.unknown = float(scores.min()) - UNKNOWN_PENALTY
        self.written = {int(i): p.encode() for i, p in zip(ids, pieces)}
        self.written |= {int(i): bytes([b]) for b, i in enumerate(byte_ids)}
        # Where no piece has a space after another character, words can be encoded apart. A line
        # feed that no piece holds always stands alone.
        if any(re.search("[^ ] ", p) for p in pieces):
            self.words = re.compile(r"(?s).+")
        elif ord("\n") in self.trie.letters:
            self.words = re.compile(r" *[^ ]+| +")
        else:
            self.words = re.compile(r" *[^ \n]+| +|\n")

    @classmethod
    def load(cls, path: str) -> UnigramCodec:
        """Read a SentencePiece file. Merge-based vocabularies store ranks instead of log scores;
        these become log scores by Zipf's law."""
        model = SentencePieceProcessor(model_file=path)
        everything = range(model.get_piece_size())
        byte_ids = np.array([i for i in everything if model.is_byte(i)], np.int32)
        plain = [i for i in everything if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            scores = zipf_scores(-scores)
        pieces = [model.id_to_piece(i).replace(MARKER, " ") for i in plain]
        return cls(pieces, np.array(plain, np.int32), scores, byte_ids)

    def _matches(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place and piece length, the score and number of the piece that starts there."""
        scores = np.full((len(codes), self.longest + 1), -np.inf, np.float32)
        found = np.full((len(codes), self.longest + 1), -1, np.int32)
        at, state = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for length in range(1, self.longest + 1):
            letter = codes[at + length - 1]
            following = self.trie.base[state] + letter
            ok = (letter > 0) & (self.trie.owner[following] == state)
            at, state = at[ok], following[ok]
            piece = self.trie.value[state]
            ends = piece >= 0
            scores[at[ends], length] = self.scores[piece[ends]]
            found[at[ends], length] = piece[ends]
            more = left[at] > length
            at, state = at[more], state[more]
        alone = found[:, 1] < 0
        scores[alone, 1] = self.unknown
        return scores, found

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        text = "".join(words)
        codes = self.trie.codes(text)
        size = np.array([len(w) for w in words])
        start = np.cumsum(size) - size
        left = np.repeat(start + size, size) - np.arange(len(codes))
        scores, found = self._matches(codes, left)

        order = np.argsort(-size, kind="stable")  # at step j, the words of j letters or more
        first, place = start[order], start[order] + order  # a word has one more place than letters
        active = np.searchsorted(-size[order], -np.arange(1, size.max() + 1), side="right")
        best = np.zeros(len(codes) + len(words))
        last = np.zeros(len(codes) + len(words), np.int32)
        lengths = np.arange(1, self.longest + 1)
        for j, count in enumerate(active, 1):
            span = lengths[:j]
            paths = best[place[:count, None] + (j - span)] + scores[first[:count, None] + (j - span), span]
            pick = paths.argmax(1)
            best[place[:count] + j] = paths[np.arange(count), pick]
            last[place[:count] + j] = pick + 1

        starts_here = np.full(len(codes), -2, np.int32)
        word, end = np.arange(len(words)), size.copy()
        while len(word):
            length = last[start[word] + word + end]
            end = end - length
            starts_here[start[word] + end] = found[start[word] + end, length]
            word, end = word[end > 0], end[end > 0]
        at = np.flatnonzero(starts_here > -2)
        piece = starts_here[at]
        ids = self.ids[piece]
        per_piece = np.ones(len(at), np.int64)
        if (piece < 0).any():
            spelled = [text[i].encode("utf-8", "surrogatepass") for i in at[piece < 0]]
            per_piece[piece < 0] = [len(b) for b in spelled]
            known = np.repeat(piece >= 0, per_piece)
            ids = np.repeat(ids, per_piece)
            ids[~known] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        owner = np.searchsorted(start, at, side="right") - 1
        return ids, np.bincount(owner, per_piece, len(words)).astype(np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        numbers: dict[str, int] = {}
        used, per_text = [], []
        for text in texts:
            found = self.words.findall(" " + text) if text else []
            used.extend(numbers.setdefault(w, len(numbers)) for w in found)
            per_text.append(len(found))
        if not numbers:
            return [np.empty(0, np.int32) for _ in texts]
        ids, count = self._encode_words(list(numbers))
        start = np.cumsum(count) - count
        used = np.array(used)
        many = count[used]
        shift = start[used] - (np.cumsum(many) - many)
        everything = ids[np.repeat(shift, many) + np.arange(many.sum())]
        ends = np.append(0, np.cumsum(many))[np.cumsum(per_text)]
        return np.split(everything, ends[:-1])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def decoded(spark: SparkSession, codec: UnigramCodec, ids: str = "ids") -> Column:
    """The text of each list of ids; NULL counts as no ids."""
    shared = spark.sparkContext.broadcast(codec)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            yield pd.Series(["" if x is None else shared.value.decode(x) for x in lists], dtype=object)

    return decode(ids)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(documents: DataFrame, model_path: str | None = None, verify: bool = False) -> DataFrame:
    """``documents`` with ``ids`` and ``n_ids``; columns of these names are replaced.

    A NULL or empty text has no ids. With ``verify``, ``restored`` tells whether decoding gives back
    the text. ``model_path`` is a SentencePiece file with byte pieces; by default the one in the
    folder that TOKENIZER_DIR names.
    """
    codec = UnigramCodec.load(model_path or default_model())
    shared = documents.sparkSession.sparkContext.broadcast(codec)
    added = [T.StructField("ids", T.ArrayType(T.IntegerType(), False))]
    added += [T.StructField("restored", T.BooleanType())] if verify else []
    replaced = {f.name for f in added} | {"n_ids"}
    rows = documents.select([c for c in documents.columns if c not in replaced])
    schema = T.StructType([*rows.schema.fields, *added])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = schema.names.index("text")
        for batch in batches:
            # Few characters at a time: ids and search tables take many times a text's size.
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(at)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // CHARS)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(start, end - start)
                texts = [t or "" for t in part.column(at).to_pylist()]
                found = shared.value.encode(texts)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                columns = [*part.columns, pa.ListArray.from_arrays(ends, np.concatenate([*found, ends[:0]]))]
                if verify:
                    columns.append(pa.array([shared.value.decode(i) == t for i, t in zip(found, texts)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(encode, schema).withColumn("n_ids", F.size("ids"))


def subwords_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of every document, and whether decoding them gives back its text."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_documents(documents, verify=True).select("doc_id", "ids", "n_ids", "restored")
