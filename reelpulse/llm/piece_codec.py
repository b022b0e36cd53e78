"""SentencePiece encoding and decoding for merge-type vocabularies."""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Characters of new word forms after which a worker forgets those it hasn't used for as long.
REMEMBERED_CHARACTERS = 1_000_000
CHECKED_AT_ONCE = 2_000


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a model file.

    Pieces must be merge-type (byte-pair) with byte fallback and no normalisation. Text is cut where
    no piece can reach across (before a space that follows another character); each form is merged
    once and remembered.
    """

    def __init__(self, model_file: str) -> None:
        self.library = SentencePieceProcessor(model_file=model_file)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {piece: i for i, piece in enumerate(pieces) if i not in special}
        #: Ranks of all pieces that a merge can give; the best score comes first.
        self.ranks = {piece: -self.library.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self.bytes = {int(pieces[i][3:5], 16): i for i in special if self.library.is_byte(i)}
        self.byte_of = {i: byte for byte, i in self.bytes.items()}
        self.texts = ["" if i in special else piece.replace(SPACE, " ") for i, piece in enumerate(pieces)]
        #: Bytes below 128 are characters by themselves; only texts with others need joining bytes.
        self.partial = np.zeros(size, bool)
        for byte, i in self.bytes.items():
            if byte < 128:
                self.texts[i] = chr(byte)
            else:
                self.partial[i] = True
        if len(self.bytes) < 256 or any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ranks):
            raise ValueError(f"{model_file}: pieces with inner spaces or without byte fallback aren't supported")
        self.forms = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        # Where no piece joins a line break to anything, it is a form of its own.
        self.line_break = "\n" if any("\n" in piece for piece in self.ranks) else " \n "
        self.remembered = _Remembered(self)

    def merged(self, form: str) -> list[int]:
        """Ids of one form: the agenda yields the best-scored pair of neighbours, the left one first."""
        size, rank_of = len(form), self.ranks.get
        symbols = [*form, ""]
        after, before = list(range(1, size + 2)), list(range(-1, size))
        agenda = [(rank, left, pair) for left in range(size - 1) if (rank := rank_of(pair := form[left : left + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if right >= size or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # a neighbour has merged meanwhile
            symbols[left], symbols[right] = pair, ""
            right = after[left] = after[right]
            before[right] = left
            if right < size and (rank := rank_of(joined := pair + symbols[right])) is not None:
                heapq.heappush(agenda, (rank, left, joined))
            left = before[left]
            if left >= 0 and (rank := rank_of(joined := symbols[left] + pair)) is not None:
                heapq.heappush(agenda, (rank, left, joined))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += [self.bytes[byte] for byte in symbol.encode("utf-8")]
        return ids

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without begin or end ids.

        Forms new to this worker are also encoded by the library, as a text of their own; a
        difference stops the job, since it means that the model is not of the supported kind.
        """
        if self.remembered.characters > REMEMBERED_CHARACTERS:
            self.remembered.age()
        ids = []
        for text in texts:
            if SPACE in text or "  " in text or text[:1] == " " or text[-1:] == " ":
                forms = self.forms.findall(SPACE + text.replace(" ", SPACE))
            else:
                forms = (SPACE + text.replace(" ", f" {SPACE}").replace("\n", self.line_break)).split(" ") if text else []
            ids.append(np.frombuffer(b"".join(map(self.remembered.__getitem__, forms)), np.int32))
        new = [form for form in self.remembered.new if len(form) > 1 and form[0] == SPACE]
        self.remembered.new.clear()
        for start in range(0, len(new), CHECKED_AT_ONCE):
            part = new[start : start + CHECKED_AT_ONCE]
            for form, right in zip(part, self.library.encode([form[1:] for form in part], num_threads=1), strict=True):
                if np.array(right, np.int32).tobytes() != self.remembered[form]:
                    raise ValueError(f"{form!r}: merged to {self.merged(form)}, but the library gives {right}")
        return ids

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """The text of a list of ids; bytes that are no valid UTF-8 become U+FFFD one by one."""
        ids = np.asarray(ids, np.int32)
        joins_bytes, ids = self.partial[ids].any(), ids.tolist()
        parts, pending = [], bytearray()
        if not joins_bytes:
            parts = map(self.texts.__getitem__, ids)
        else:
            for i in [*ids, -1]:
                if i in self.byte_of:
                    pending.append(self.byte_of[i])
                    continue
                if pending:
                    parts.append(pending.decode("utf-8", "replace"))
                    pending = bytearray()
                if i >= 0:
                    parts.append(self.texts[i])
        text = "".join(parts)
        return text[1:] if ids and ids[0] not in self.byte_of and self.texts[ids[0]][:1] == " " else text


class _Remembered(dict):
    """The ids of each form as the bytes of 32-bit integers, which join without an object per id.

    Most forms of a large corpus occur once. Ageing keeps those used since the last time, and drops the others.
    """

    def __init__(self, codec: PieceCodec) -> None:
        super().__init__()
        self.codec = codec
        self.new: list[str] = []
        self.older: dict[str, bytes] = {}
        self.characters = 0

    def __missing__(self, form: str) -> bytes:
        ids = self.older.pop(form, None)
        if ids is None:
            ids = np.array(self.codec.merged(form), np.int32).tobytes()
            self.new.append(form)
        self[form] = ids
        self.characters += len(form)
        return ids

    def age(self) -> None:
        self.older = dict(self)
        self.clear()
        self.characters = 0


@cache
def codec_of(model_file: str) -> PieceCodec:
    """One codec per worker process and model, so that forms stay remembered from task to task."""
    return PieceCodec(model_file)


def encode_and_decode(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids ARRAY<INT>, decoded) for every row of documents.

    The ids equal those of the sentencepiece library for the same model, without begin or end ids;
    decoded is the text made from the ids. A null text counts as empty and has no ids. The model
    file is sent to the executors.
    """
    context = documents.sparkSession.sparkContext
    context.addFile(model_file)
    name = model_file.rstrip("/").rsplit("/", 1)[-1]
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = codec.encode_batch([text or "" for text in part.column("text").to_pylist()])
                decoded = [codec.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], names=["id", "ids", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)
