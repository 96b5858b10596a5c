"""Token ids in compressed binary shards (Re-Pair), with random access by document.

Texts are encoded in ascending order of their ids. A shard replaces frequent
pairs of ids by new symbols, round by round, and stores the rules with the length
each one expands to, so one document decodes without the rest.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldsync.llm.common import file_store, spread_files, stored
from fieldsync.session import scratch_path

END_ID = 0
SHARD_IDS = 1_000_000
MAGIC = b"RPAIR1\0\0"

ROUNDS = 6
PAIRS_PER_ROUND = 2_048
MIN_COUNT = 16
_SLOTS = 18  # bits of the table that counts pairs

# A space begins a new word unless white space stands before it. Words are looked up; only new ones need the vocabulary.
_WORD_START = re.compile(r"(?<=\S) ")
_SPACE_RUN = re.compile(r" (?:\s|\Z)")
# Where byte-level vocabularies split text of Latin letters; the vocabulary itself splits other text, which takes longer.
_LATIN = re.compile(r"[\x00-\x7FÀ-ɏ]*")
_SPLIT_LATIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[^\t-\r A-Za-zÀ-ÖØ-öø-ɏ0-9]+"
                          r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
REMEMBERED = 1_000_000  # words, about 220 MB
_LONGEST_REMEMBERED = 64  # characters


class _Spelling(dict):
    """How the vocabulary spells a character: one letter for each of its bytes."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = spelled = self.split(chr(code))[0][0]
        return spelled


class _Words(dict):
    """Token ids of words with the white space before them, as bytes; encodes a word when it is first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model, self.spelling = tokenizer.model, _Spelling(tokenizer)

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def _encoded(self, part: str) -> bytes:
        tokens = self.model.tokenize(part.translate(self.spelling))
        return self._remember(part, array("I", [token.id for token in tokens]).tobytes())

    def __missing__(self, word: str) -> bytes:
        # A mark right behind a letter or digit stands alone, so words need not be remembered with every mark.
        if word[-1] in ",.;:!?" and "/" < word[-2:-1] < "\u0250" and word[-2].isalnum():
            return self[word[:-1]] + self[word[-1]]
        if _LATIN.fullmatch(word):
            parts = _SPLIT_LATIN.findall(word)
        else:
            parts = [word[start:end] for _, (start, end) in self.spelling.split(word)]
        if len(parts) == 1:
            return self._encoded(word)
        return self._remember(word, b"".join([self.get(part) or self._encoded(part) for part in parts]))


class TextEncoder:
    """Encodes whole texts with a byte-level vocabulary; a word is encoded once and remembered."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = _Words(self.tokenizer)

    def __call__(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        first, *others = _WORD_START.split(text) if _SPACE_RUN.search(text) else text.split(" ")
        ids = [self.known[first]] if first else []
        ids += map(self.known.__getitem__, [" " + word for word in others])
        return np.frombuffer(b"".join(ids), dtype=np.uint32)


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this process, which later tasks use again with the words it knows."""
    return TextEncoder(vocabulary)


def _frequent_pairs(keys: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, the places where they stand, and which pair stands there.

    Pairs are counted in a table without sorting. Of pairs that fall into the
    same slot of the table, one is taken; another has its turn in a later round.
    """
    bits = keys.dtype.itemsize * 8
    slot = ((keys * keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1)) >> keys.dtype.type(bits - _SLOTS)).astype(np.int64)
    counts = np.bincount(slot, minlength=1 << _SLOTS)
    top = np.argpartition(counts, -PAIRS_PER_ROUND)[-PAIRS_PER_ROUND:]
    top = np.sort(top[counts[top] >= MIN_COUNT])
    number = np.full(1 << _SLOTS, -1, dtype=np.int16)
    number[top] = np.arange(len(top))
    rule = number[slot]
    at = np.flatnonzero((rule >= 0) & inside)
    rule, keys = rule[at], keys[at]
    owner = np.zeros(len(top), dtype=keys.dtype)
    owner[rule] = keys
    own = owner[rule] == keys
    often = np.bincount(rule[own], minlength=len(top)) >= MIN_COUNT
    own &= often[rule]
    return owner[often], at[own], (np.cumsum(often) - 1)[rule[own]]


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Replace frequent pairs: the sequence left, where documents end in it, the rules, and rules after each round.

    A pair never crosses the end of a document. Of overlapping places the first one counts.
    """
    rules, marks = [], []
    first = int(ids.max(initial=0)) + 1
    following = first
    short = first + ROUNDS * PAIRS_PER_ROUND <= 1 << 16
    symbol, pair, half = (np.uint16, np.uint32, 16) if short else (np.uint32, np.uint64, 32)
    sequence = ids.astype(symbol)
    last = np.zeros(len(sequence), dtype=bool)
    last[ends - 1] = True
    for _ in range(ROUNDS):
        if len(sequence) < 2:
            break
        pairs, at, rule = _frequent_pairs((sequence[:-1].astype(pair) << pair(half)) | sequence[1:], ~last[:-1])
        if not len(pairs):
            break
        new_run = np.concatenate([[True], np.diff(at) > 1])
        begin = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
        chosen = (np.arange(len(at)) - begin) % 2 == 0
        at, rule = at[chosen], rule[chosen]
        sequence[at] = following + rule
        last[at] = last[at + 1]
        keep = np.ones(len(sequence), dtype=bool)
        keep[at + 1] = False
        sequence, last = sequence[keep], last[keep]
        rules.append(np.stack([pairs >> pair(half), pairs & pair((1 << half) - 1)], axis=1).astype(np.uint32))
        following += len(pairs)
        marks.append(following)
    table = np.concatenate(rules) if rules else np.empty((0, 2), np.uint32)
    return sequence.astype(np.uint32), np.flatnonzero(last) + 1, table, [first, *marks]


def expand(sequence: np.ndarray, rules: np.ndarray, marks: list[int]) -> np.ndarray:
    """Undo ``compress`` for any stretch of the sequence, latest rules first."""
    for low in reversed(marks[:-1]):
        made = sequence >= low
        out = np.repeat(sequence, 1 + made)
        at = np.flatnonzero(made) + np.arange(int(made.sum()))
        pair = rules[sequence[made] - marks[0]]
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        sequence = out
    return sequence


def shard_bytes(doc_ids: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> bytes:
    """One shard: header, document ids, places in the sequence and in the ids, rules, expansion lengths, sequence."""
    sequence, places, rules, marks = compress(ids, ends)
    lengths = np.ones(marks[0] + len(rules), dtype=np.uint32)
    for low, high in zip(marks, marks[1:]):
        lengths[low:high] = lengths[rules[low - marks[0]:high - marks[0]]].sum(axis=1)
    head = struct.pack("<8sQQQQ", MAGIC, len(doc_ids), len(rules), len(sequence), len(marks))
    wide = np.uint16 if marks[-1] <= 1 << 16 else np.uint32
    return b"".join([head, struct.pack("<Q", np.dtype(wide).itemsize), np.array(marks, "<u8").tobytes(),
                     doc_ids.astype("<i8").tobytes(), places.astype("<u8").tobytes(), ends.astype("<u8").tobytes(),
                     rules.astype("<u4").tobytes(), lengths[marks[0]:].astype("<u4").tobytes(),
                     sequence.astype(np.dtype(wide).newbyteorder("<")).tobytes()])


class Shard:
    """A shard in memory; ``document(i)`` decodes only the i-th document."""

    def __init__(self, data: bytes):
        magic, docs, rules, size, marks, wide = struct.unpack_from("<8sQQQQQ", data)
        if magic != MAGIC:
            raise ValueError("not a shard of compressed token ids")
        self._at = 48
        take = lambda kind, n: self._take(data, kind, n)
        self.marks = take("<u8", marks).tolist()
        self.doc_ids, self.places, self.ends = take("<i8", docs), take("<u8", docs), take("<u8", docs)
        self.rules = take("<u4", 2 * rules).reshape(-1, 2)
        self.lengths = take("<u4", rules)
        self.sequence = take(f"<u{wide}", size)

    def _take(self, data: bytes, kind: str, n: int) -> np.ndarray:
        out = np.frombuffer(data, dtype=kind, count=n, offset=self._at)
        self._at += out.nbytes
        return out

    def document(self, i: int) -> np.ndarray:
        start = int(self.places[i - 1]) if i else 0
        return expand(self.sequence[start:int(self.places[i])].astype(np.uint32), self.rules, self.marks)

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """All documents in order. Every rule is expanded once and copied to where its symbol stands."""
        first = self.marks[0]
        ids = np.arange(self.marks[-1], dtype=np.uint32)
        ids = np.concatenate([ids[:first], expand(ids[first:], self.rules, self.marks)])
        lengths = np.concatenate([np.ones(first, np.int64), self.lengths])
        size = lengths[self.sequence]
        shift = (np.cumsum(lengths) - lengths)[self.sequence] - (np.cumsum(size) - size)
        ids, start = ids[np.repeat(shift, size) + np.arange(size.sum())], 0
        for doc_id, end in zip(self.doc_ids.tolist(), self.ends.tolist()):
            yield doc_id, ids[start:end]
            start = end


def write_shards(documents: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Encode every text in ascending ``doc_id`` order and write shards.

    Returns ``part``, ``number``, ``path`` and ``ids`` of every shard; parts and
    numbers follow the order of the documents. Every document ends with id 0. A
    null or empty text is that id alone. Rows without an id come first, as -1.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = text_encoder(vocabulary), TaskContext.get()
        store, base = file_store(folder)
        store.create_dir(base, recursive=True)
        part, rows, held = task.partitionId(), [], 0
        doc_ids: list[int] = []
        found: list[np.ndarray] = []
        end = np.array([END_ID], np.uint32)

        def finish() -> None:
            name = f"part-{part:05d}-{len(rows):04d}.ids"
            ends = np.cumsum([len(f) + 1 for f in found])
            data = shard_bytes(np.array(doc_ids), np.concatenate([x for f in found for x in (f, end)]), ends)
            with store.open_output_stream(f"{base}/{name}.{task.taskAttemptId()}") as out:
                out.write(data)
            store.move(f"{base}/{name}.{task.taskAttemptId()}", f"{base}/{name}")
            rows.append((part, len(rows), f"{folder}/{name}", int(ends[-1])))
            doc_ids.clear()
            found.clear()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id)
                found.append(encode(text))
                held += len(found[-1]) + 1
                if held >= SHARD_IDS:
                    finish()
                    held = 0
        if doc_ids:
            finish()
        yield pd.DataFrame(rows, columns=["part", "number", "path", "ids"])

    ordered = documents.select(F.coalesce("doc_id", F.lit(-1).cast("long")).alias("doc_id"),
                               F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ordered.mapInPandas(write, "part int, number int, path string, ids long"), "token-shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """Per document of the listed shards: its first id's position in all ids, how many it has, and their checksum."""
    parts = shards.groupBy("part").agg(F.sum("ids").alias("all"))
    before_part = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("base"))
    within = Window.partitionBy("part").orderBy("number")
    placed = shards.join(before_part, "part").select(
        "path", (F.col("base") + F.sum("ids").over(within) - F.col("ids")).alias("first"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["first"]):
                store, name = file_store(path)
                with store.open_input_stream(name) as stream:
                    shard = Shard(stream.read())
                rows = []
                for doc_id, ids in shard.documents():
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4", copy=False))))
                    start += len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return spread_files(placed).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as compressed shards and report each one as read back from them."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_shards(write_shards(documents, vocabulary, scratch_path(documents.sparkSession, "token-ids")))
