"""Text to token ids and back with a SentencePiece BPE vocabulary, in linear time.

For each prefix of a text there is exactly one last token that the merges of
the vocabulary can leave.  A table of these last tokens is filled from left to
right: an automaton lists the pieces that end at a position, and the one that
fits is compatible with the last token of the prefix before it, that is, the
two side by side stay as they are when merged on their own.  The ids are then
read off backwards.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, tokenizer_path

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_PARTS = 300_000
ROWS_PER_BATCH = 256


class PieceCoder:
    """Encoder and decoder for one vocabulary without text normalisation."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("Ａ  b ") != f"{SPACE}Ａ{SPACE}{SPACE}b{SPACE}":
            raise ValueError("only vocabularies that leave the text as it is are supported")
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.ids, self.scores, self.surface, self.byte_ids = {}, {}, [], {}
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i):
                self.surface.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.surface.append(piece.replace(SPACE, " ").encode())
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # No merge crosses these borders: a space opens a new part, and so does a line end.
        spaced = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        lines = any("\n" in piece for piece in self.ids)
        self.parts = re.compile("(?s).+" if spaced or lines else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
        self.compatible = lru_cache(1 << 20)(lambda left, right: self.merge(left + right) == [left, right])
        self.stable = lru_cache(None)(lambda piece: self.merge(piece) == [piece])
        self.cache: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The definition: merge the neighbours with the best score, the leftmost first."""
        symbols, after, before = list(text), [*range(1, len(text)), -1], [*range(-1, len(text) - 1)]
        waiting: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (joined := symbols[left] + symbols[right]) in self.ids:
                heapq.heappush(waiting, (-self.scores[joined], left, right, joined))

        for i in range(len(text) - 1):
            offer(i, i + 1)
        while waiting:
            _, left, right, joined = heapq.heappop(waiting)
            if not symbols[left] or after[left] != right or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s]

    def last_tokens(self, part: str) -> list[str]:
        """The last token of every prefix; a character outside the vocabulary stands for itself."""
        table = [""] * len(part)
        for end, piece in self.automaton.iter(part):
            start = end - len(piece)
            if start < -1 or table[end]:
                continue
            if self.stable(piece) if start < 0 else self.compatible(table[start] or part[start], piece):
                table[end] = piece
        return table

    def encode_part(self, part: str) -> bytes:
        """Ids of a part as little-endian unsigned 32-bit integers."""
        if part.startswith(SPACE * 2):  # pieces of spaces share one score, so their place decides
            tokens = self.merge(part)
        else:
            table, tokens, at = self.last_tokens(part), [], len(part) - 1
            while at >= 0:
                tokens.append(table[at] or part[at])
                at -= len(tokens[-1])
            tokens.reverse()
        ids: list[int] = []
        for token in tokens:
            if token in self.ids:
                ids.append(self.ids[token])
            else:
                ids.extend(self.byte_ids[b] for b in token.encode())
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text with begin and end, as little-endian unsigned 32-bit integers."""
        cache, found = self.cache, [np.array([self.begin], "<u4").tobytes()]
        for part in self.parts(SPACE + text.replace(" ", SPACE)) if text else ():
            ids = cache.get(part)
            if ids is None:
                if len(cache) >= CACHED_PARTS:
                    cache.clear()
                ids = self.encode_part(part)
                if len(part) < 64:
                    cache[part] = ids
            found.append(ids)
        found.append(np.array([self.end], "<u4").tobytes())
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids, without the space that encoding puts in front."""
        line = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return line.decode("utf-8", "replace").removeprefix(" ")


_coders: dict[int, PieceCoder] = {}


def coder_for(model: bytes) -> PieceCoder:
    """One coder per Python worker and vocabulary."""
    key = hash(model)
    if key not in _coders:
        _coders[key] = PieceCoder(model)
    return _coders[key]


def encode_documents(documents: DataFrame, model_file: str, id_col: str = "doc_id",
                     text_col: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every whole text, with begin and end ids.

    Returns doc_id and ids, packed as little-endian unsigned 32-bit integers;
    with ``decode`` also decoded, the text read back from the ids.  A NULL
    text counts as empty and has just the begin and end ids.  Rows keep their
    number, repeated or not; other columns of the input are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    names = ["doc_id", "ids", "decoded"] if decode else ["doc_id", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_for(model)
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                rows = batch.slice(start, ROWS_PER_BATCH)
                ids = [coder.encode(t.as_py() or "") for t in rows.column(1)]
                columns = [rows.column(0), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array(map(coder.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col))
    return source.mapInArrow(encode, "doc_id long, ids binary" + ", decoded string" * decode)


def encoded_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text for the whole documents table."""
    coded = encode_documents(read_table(spark, root, "documents"), tokenizer_path(MODEL), decode=True)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
