"""Encoding whole texts to token ids and back, reusing chunks that documents share."""

from __future__ import annotations

import functools
import os
import re
import string
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import read_table

#: Texts are worked on in groups of about so many bytes, to bound a task's memory.
GROUP_BYTES = 2_000_000
#: Remembered words and chunks are forgotten beyond these numbers; results do not depend on them.
MAX_WORDS = 900_000
MAX_CHUNKS = 60_000
#: A chunk ends where the rolling hash of the last 16 bytes has this many zero bits on top.
CUT_BITS = 9

#: Latin letters with one plain lower-case form; to such tokenizers, marks after them are a word of their own.
MARKS = string.punctuation.encode()
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-įĹ-ň]+")


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def newer_half(known: dict[bytes, bytes]) -> dict[bytes, bytes]:
    """``known``, without the older half of its entries if there are too many."""
    if len(known) <= MAX_WORDS:
        return known
    return {b"": b"", **dict(islice(known.items(), len(known) // 2, None))}


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space.

    Such a tokenizer never looks across a space, tab or line break, so a text's
    ids are those of its words in a row and each distinct word is encoded once.
    Ids are little-endian unsigned 32-bit integers in bytes.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        apart = self._ids(["a", "b", "?!"])
        if self._ids(["a b\tb?!"]) != [apart[0] + 2 * apart[1] + apart[2]]:
            raise ValueError(f"{path} does not take words and marks apart and drop white space")
        self.folds_case = self._ids(["A"]) == apart[:1]
        # Plain words need none of the tokenizer's other steps, if its model alone gives the same ids.
        self.model = self.tokenizer.model
        added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        probes = ["a", "the", "international", "zqxjkvbw"]
        self.plain = not any(x.isalpha() for x in added) and self._ids(probes) == list(map(self._model_ids, probes))
        special = [(i, x.content) for i, x in self.tokenizer.get_added_tokens_decoder().items() if x.special]
        self.divider = special[-1] if special else None
        self.words: dict[bytes, bytes] = {b"": b""}
        self.parts: dict[bytes, bytes] = {b"": b""}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _model_ids(self, word: str) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(word)])

    def _ids_of_many(self, words: list[str]) -> list[bytes]:
        """Like ``_ids``, with one call for hundreds of words around a special token."""
        if not self.divider:
            return self._ids(words)
        number, mark = self.divider
        found = []
        for at in range(0, len(words), 400):
            some = words[at : at + 400]
            ids = np.array(self.tokenizer.encode(mark.join(some), add_special_tokens=False).ids, "<u4")
            ends = [*np.flatnonzero(ids == number).tolist(), len(ids)]
            if len(ends) == len(some):
                data, starts = ids.tobytes(), [0, *(end + 1 for end in ends)]
                found += [data[4 * a : 4 * b] for a, b in zip(starts, ends)]
            else:  # a word holds the special token itself
                found += self._ids(some)
        return found

    def learn(self, words: set[bytes]) -> None:
        """Encode words not met before; letters and closing marks are looked up apart."""
        parts, heads, tails = self.parts, [], []
        for word in words:
            letters = word if word.isalpha() else word.rstrip(MARKS)
            marks = word[len(letters) :]
            if letters.isalpha():  # ASCII letters only
                letters = letters.lower() if self.folds_case else letters
            elif PLAIN_WORD.fullmatch(text := letters.decode()):
                letters = text.lower().encode() if self.folds_case else letters
            else:
                letters, marks = word, b""
            heads.append(letters)
            tails.append(marks)
        fresh = set(heads).union(tails).difference(parts)
        if self.plain:
            plain = [part for part in fresh if part.isalpha()]
            parts.update(zip(plain, [self._model_ids(part.decode()) for part in plain]))
            fresh.difference_update(plain)
        new = list(fresh)
        parts.update(zip(new, self._ids_of_many([part.decode() for part in new])))
        look_up = parts.__getitem__
        self.words.update(zip(words, map(bytes.__add__, map(look_up, heads), map(look_up, tails))))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of every text. Each distinct word of the texts is looked up once."""
        self.words, self.parts = newer_half(self.words), newer_half(self.parts)
        rows = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        words = rows.values.dictionary_encode()
        distinct = words.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        self.learn(set(distinct).difference(self.words))
        ids = pa.array(map(self.words.__getitem__, distinct), pa.large_binary()).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(rows.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker process's own encoder."""
    return WordEncoder(path)


def cut_places(data: bytes) -> np.ndarray:
    """Where content-defined chunks of ``data`` end.

    The rolling hash depends on the last 16 bytes alone, so a passage is cut
    at the same places in every document that holds it.
    """
    table = np.random.RandomState(7).randint(0, 2**32, 256, dtype=np.uint64).astype(np.uint32)
    h = table[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):
        h[width:] += h[:-width].copy() << np.uint32(width)
    return np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0) + 1


class ChunkEncoder:
    """Encodes each distinct chunk once and repairs the joins between chunks.

    A cut may fall inside a word. The ids of a chunk therefore cover only what
    lies between its first and last white space; the open ends that meet at a
    join are re-encoded together, over as many chunks as it takes to reach
    white space on both sides. There the ids agree exactly with those of the
    whole text.
    """

    def __init__(self, words: WordEncoder):
        self.words = words
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}

    def _learn(self, chunks: set[bytes]) -> None:
        if len(self.chunks) > MAX_CHUNKS:
            self.chunks = {}
        ends = []
        for chunk in chunks.difference(self.chunks):
            parts = chunk.split(None, 1)
            if len(parts) == 1 and parts[0] == chunk:
                self.chunks[chunk] = (chunk, None, b"")  # no white space: an open end throughout
                continue
            head = parts[0] if parts and chunk.startswith(parts[0]) else b""
            last = chunk.rsplit(None, 1)[-1:]
            tail = last[0] if last and chunk.endswith(last[0]) else b""
            ends.append((chunk, head, chunk[len(head) : len(chunk) - len(tail)], tail))
        for (chunk, head, _, tail), ids in zip(ends, self.words.encode([x[2] for x in ends])):
            self.chunks[chunk] = (head, ids, tail)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        cut = []
        for text in texts:
            places = [0, *cut_places(text).tolist(), len(text)]
            cut.append([text[a:b] for a, b in zip(places, places[1:]) if a < b])
        self._learn(set().union(*cut))
        rows = []
        for chunks in cut:
            joins, inner, open_end = [], [], b""
            for head, ids, tail in map(self.chunks.__getitem__, chunks):
                open_end += head
                if ids is not None:
                    joins.append(open_end)
                    inner.append(ids)
                    open_end = tail
            rows.append(([*joins, open_end], [*inner, b""]))
        self.words.learn({word for joins, _ in rows for word in joins}.difference(self.words.words))
        look_up = self.words.words.__getitem__
        return [b"".join(x for pair in zip(map(look_up, joins), inner) for x in pair) for joins, inner in rows]


@functools.lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker process's own encoder with its remembered chunks."""
    return ChunkEncoder(word_encoder(path))


def text_groups(batches: Iterator[pa.RecordBatch], limit: int = GROUP_BYTES) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Small groups of (first column, texts in UTF-8) of two-column batches; a null text is empty."""
    for batch in batches:
        start = size = 0
        texts: list[bytes] = []
        for text in batch.column(1).cast(pa.large_binary()):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= limit:
                yield batch.column(0).slice(start, len(texts)), texts
                start, size, texts = start + len(texts), 0, []
        if texts:
            yield batch.column(0).slice(start, len(texts)), texts


def token_texts(tokenizer) -> list[bytes]:
    """The text of every token id."""
    return [(tokenizer.id_to_token(i) or "").encode() for i in range(tokenizer.get_vocab_size())]


def decode_rows(tokenizer, tokens: list[bytes], rows: list[bytes]) -> pa.Array:
    """Texts of rows of ids, as the tokenizer decodes them with special tokens kept."""
    if tokenizer.decoder is None:  # such a tokenizer puts a space between tokens
        texts = [b" ".join(map(tokens.__getitem__, memoryview(ids).cast("I"))) for ids in rows]
    else:
        lists = [np.frombuffer(ids, "<u4").tolist() for ids in rows]
        texts = [x.encode() for x in tokenizer.decode_batch(lists, skip_special_tokens=False)]
    return pa.array(texts, pa.binary()).cast(pa.string())


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The token ids of every text of ``docs`` (doc_id, text): doc_id and binary ``ids``.

    Ids are those of the tokenizer over the whole text without special tokens
    added. A null or empty text has no ids; repeated rows stay; other columns
    are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_path)
        for doc_ids, texts in text_groups(batches):
            yield pa.record_batch([doc_ids, pa.array(encoder.encode(texts), pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The text of every row of token ids (doc_id, ids), special tokens included."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_encoder(tokenizer_path).tokenizer
        tokens = token_texts(tokenizer)
        for doc_ids, rows in text_groups(batches):
            decoded = decode_rows(tokenizer, tokens, rows)
            yield pa.record_batch([doc_ids, decoded], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def token_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Ids and decoded text of every document: doc_id, ids, text.

    Both directions run in one pass, so neither ids nor texts are shuffled to
    bring them together.
    """

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_path)
        tokenizer = encoder.words.tokenizer
        tokens = token_texts(tokenizer)
        for doc_ids, texts in text_groups(batches):
            ids = encoder.encode(texts)
            decoded = decode_rows(tokenizer, tokens, ids)
            yield pa.record_batch([doc_ids, pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(both, "doc_id long, ids binary, text string")


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    both = token_round_trip(read_table(spark, data_dir, "documents"), default_tokenizer())
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
