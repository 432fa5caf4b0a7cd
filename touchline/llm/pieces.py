"""Encoding texts into the pieces of a SentencePiece model, and decoding them again.

The distinct words of a run of texts are sorted, which lays them out as a trie, and are
walked depth-first: what the forward pass found for a prefix serves every word that shares
it. The models read here merge pairs by rank, so the best split of a word is the one that
those merges give and not the one with the largest sum of scores. It is found in the same
forward way: a prefix ends in exactly one piece, the one that stays whole next to the last
piece of what stands before it.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.chunks import ChunkIds
from touchline.llm.text import runs
from touchline.llm.workers import batch, ship_package

MARK = "▁"
_PIECES = pa.schema([("doc_id", pa.int64()), ("n_pieces", pa.int64()), ("ids", pa.list_(pa.int32())), ("round_trip", pa.bool_())])

#: What each worker keeps between tasks: models by their file's content, with the words seen.
_LOADED: dict[tuple, tuple] = {}


class PieceModel:
    """The pieces of a merging SentencePiece model with byte fallback."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=definition)
        count = model.get_piece_size()
        self.bytes_at = model.piece_to_id("<0x00>")
        self.rank: dict[str, float] = {}
        self.id: dict[str, int] = {}
        self.text = [b""] * count
        for i in range(count):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.text[i] = bytes([i - self.bytes_at])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.id[piece], self.rank[piece] = i, -model.get_score(i)
                self.text[i] = piece.replace(MARK, " ").encode()
        self.longest = max(map(len, self.id))
        # Bytes that follow each other inside a piece or a character; between any others no piece reaches across.
        self.joined = np.zeros((256, 256), bool)
        for text in [*self.text, *map(str.encode, self.id), f" {MARK} {MARK}{MARK}".encode()]:
            self.joined[list(text[:-1]), list(text[1:])] = True
        self.joined[:, 0x80:0xC0] = True
        self.whole: dict[tuple[str, str], bool] = {}

    def merged(self, word: str) -> list[str]:
        """The pieces of a short string, by merging the adjacent pair of the least rank again and again."""
        parts = list(word)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            least = min(ranks)
            if least == np.inf:
                break
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether a piece stays whole behind another."""
        pair = before, piece
        if pair not in self.whole:
            if len(self.whole) > 1_000_000:
                self.whole.clear()
            self.whole[pair] = self.merged(before + piece) == [x for x in pair if x]
        return self.whole[pair]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether each byte starts a chunk that is encoded on its own."""
        cuts = np.zeros(len(data), bool)
        cuts[1:] = ~self.joined[data[:-1], data[1:]]
        return cuts

    def encode(self, chunks: list[str]) -> list[list[int]]:
        """The ids of each chunk, in which spaces are marks."""
        words = [chunk.replace(" ", MARK) for chunk in chunks]
        out: list[list[int]] = [[]] * len(words)
        last, before, shared = [""], "", 0
        for i in sorted(range(len(words)), key=words.__getitem__):
            word = words[i]
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    piece = word[start:end]
                    if (piece in self.id or end - start == 1) and self.fits(last[start], piece):
                        last.append(piece)
                        break
            before, end, ids = word, len(word), []
            while end:
                piece = last[end]
                ids += [self.id[piece]] if piece in self.id else [self.bytes_at + b for b in reversed(piece.encode())]
                end -= len(piece)
            out[i] = ids[::-1]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that marks its start."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """The piece ids of each document: doc_id, n_pieces, ids, and whether decoding gives the text back.

    `model` is the path of a model file, read on the driver: a merging model without text
    normalization that marks the start of a text with a space. Null and empty texts have no pieces.
    """
    ship_package(documents.sparkSession)
    with open(model, "rb") as file:
        definition = file.read()

    def pieces(batches):
        key = zlib.crc32(definition), len(definition)
        if key not in _LOADED:
            loaded = PieceModel(definition)
            _LOADED[key] = loaded, ChunkIds(loaded.cuts, loaded.encode)
        loaded, encoder = _LOADED[key]
        for rows in batches:
            for first, data, offsets in runs(rows.column(1), 1 << 20):
                # Every text that is not empty gets the space that marks its start.
                marked = np.diff(offsets) > 0
                data = np.insert(data, offsets[:-1][marked], 32)
                ids, at = encoder(data, offsets + np.concatenate([[0], np.cumsum(marked)]))
                raw, texts = ids.tolist(), rows.column(1).slice(first, len(at) - 1).fill_null("").to_pylist()
                same = [loaded.decode(raw[a:b]) == text for a, b, text in zip(at[:-1].tolist(), at[1:].tolist(), texts, strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
                yield batch(_PIECES, rows.column(0).slice(first, len(texts)), np.diff(at), lists, same)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, "doc_id bigint, n_pieces bigint, ids array<int>, round_trip boolean")


def piece_model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """A model's path in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
