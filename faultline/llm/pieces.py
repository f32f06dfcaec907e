"""Encoding text as vocabulary pieces by a streaming Viterbi search, and decoding it.

A vocabulary of merged pieces allows one piece after another only if merging the two
together, best score first, leaves them as they are. Of all paths through the pieces
of a text, those that keep to this rule at every step are the encodings of its
beginnings, one for each length. The search keeps back-pointers only for the positions
that the longest piece can still reach. As soon as all of them lead back to one
boundary, the pieces before it can no longer change: their ids are committed and
forgotten, so a text of any length takes the same memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from operator import add
from struct import pack

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from faultline.llm.batches import ids_crc32, map_texts

SPACE = "▁"
PIECE_MODEL = "piece_bpe_32k.model"
CHECK_EVERY = 64
"""Characters between two looks for a boundary that all paths share."""


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a public vocabulary file."""

    def __init__(self, model_file: str, limit: int = 600_000):
        sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces, self.scores, self.bytes = {}, {}, {}
        self.text_of: list[bytes] = []
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            plain = not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))
            if sp.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
            if plain:
                self.pieces[i] = piece
                self.scores[piece] = sp.get_score(i)
            self.text_of.append(bytes([int(piece[3:-1], 16)]) if sp.is_byte(i) else piece.replace(SPACE, " ").encode() if plain else b"")
        self.outside = len(self.text_of)
        """Stands for a character outside the vocabulary, and for the start of a text."""
        # By character: the piece that ends with it, if any, and the characters that go on from it.
        self.begins: dict[str, tuple] = {}
        numbers = {piece: i for i, piece in self.pieces.items()}
        places = {"": self.begins}
        for begin in sorted({piece[:n] for piece in numbers for n in range(1, len(piece) + 1)}):
            places[begin] = {}
            places[begin[:-1]][begin[-1]] = (numbers.get(begin), places[begin])
        self.joined = {piece[n:n + 2] for piece in numbers for n in range(len(piece) - 1)}
        """Neighbouring characters that some piece holds together."""
        self.spans_words = any(SPACE in p.lstrip(SPACE) for p in numbers)
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.apart: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short `text`, found by merging its characters, best score first."""
        parts = [*text]
        while True:
            scored = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not scored:
                return parts
            i = -max(scored)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, last: int, piece: int) -> bool:
        """Whether merging leaves `piece` as it is behind `last`."""
        if len(self.apart) >= self.limit:
            self.apart.clear()
        before = [self.pieces[last]] if last != self.outside else []
        found = self.merge("".join([*before, self.pieces[piece]])) == [*before, self.pieces[piece]]
        self.apart[last * self.outside + piece] = found
        return found

    def search(self, text: str) -> Iterator[list[int]]:
        """Committed ids of `text`, in which spaces are marked, part by part."""
        # By position from `base` on: where the last piece up to there began, and that piece.
        base, starts, lasts = 0, [0], [self.outside]
        known, outside = self.apart.get, self.outside
        for start in range(len(text)):
            at = start - base
            row, follows, end = lasts[at] * outside, self.begins, at
            for n in range(start, len(text)):
                found = follows.get(text[n])
                if found is None:
                    break
                piece, follows = found
                end += 1
                if end == len(lasts):
                    starts.append(None)
                    lasts.append(None)
                if piece is not None and lasts[end] is None:
                    fits = known(row + piece)
                    if fits or fits is None and self._may_follow(lasts[at], piece):
                        starts[end], lasts[end] = start, piece
            if at + 1 == len(lasts):
                starts.append(None)
                lasts.append(None)
            if lasts[at + 1] is None:  # a character outside the vocabulary
                starts[at + 1], lasts[at + 1] = start, outside
            if start % CHECK_EVERY == CHECK_EVERY - 1 and (shared := self._shared_boundary(start, base, starts)) > base:
                yield self._ids_between(text, base, shared, starts, lasts)
                starts, lasts, base = starts[shared - base:], lasts[shared - base:], shared
        yield self._ids_between(text, base, len(text), starts, lasts)

    def _shared_boundary(self, start: int, base: int, starts: list) -> int:
        """The last boundary on the best paths to all positions behind `start`, one of
        which the text's best path passes."""
        alive = {i + base for i in range(start + 1 - base, len(starts)) if starts[i] is not None}
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(starts[last - base])
        return alive.pop()

    def _ids_between(self, text: str, base: int, end: int, starts: list, lasts: list) -> list[int]:
        ids = []
        while end > base:
            piece, end = lasts[end - base], starts[end - base]
            if piece == self.outside:
                ids += [self.bytes[b] for b in reversed(text[end].encode("utf-8", "replace"))]
            else:
                ids.append(piece)
        ids.reverse()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text. Null counts as empty, which has no ids. The character that
        marks spaces in pieces is written as bytes where a text itself holds it."""
        if not text:
            return np.zeros(0, "<u4")
        first, *others = (part.replace(" ", SPACE) for part in text.split(SPACE))
        own_mark = np.array([self.bytes[b] for b in SPACE.encode()], "<u4").tobytes()
        return np.frombuffer(own_mark.join(map(self._marked, [SPACE + first, *others])), "<u4")

    def _marked(self, marked: str) -> bytes:
        if self.spans_words:
            return self._word(marked)
        # No piece goes on behind a space mark, so every path has a boundary before
        # the first mark of a run, and words between runs can be kept.
        first, *words = marked.split(SPACE)
        found, marks = [self._word(first)] if first else [], ""
        for word in words:
            marks += SPACE
            if word:
                found.append(self._word(marks + word))
                marks = ""
        if marks:
            found.append(self._word(marks))
        return b"".join(found)

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            # Every path has a boundary between characters that no piece holds together.
            cuts = [n for n, pair in enumerate(map(add, word, word[1:]), 1) if pair not in self.joined]
            if cuts:
                ids = b"".join([self._part(word[a:b]) for a, b in zip([0, *cuts], [*cuts, len(word)])])
                self._keep(word, ids)
            else:
                ids = self._part(word)
        return ids

    def _part(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            found = [i for ids in self.search(part) for i in ids]
            ids = pack(f"<{len(found)}I", *found)
            self._keep(part, ids)
        return ids

    def _keep(self, word: str, ids: bytes) -> None:
        if len(word) <= 64:
            if len(self.known) >= self.limit:
                self.known.clear()
            self.known[word] = ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that `encode` was given. The space it puts in front is taken away."""
        return b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@cache
def codec(model_file: str) -> PieceCodec:
    """The Python worker's codec; the words it has encoded serve its later tasks too."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """`docs` with the `piece_ids` of each whole text, their number `n_pieces` and checksum
    `ids_crc32`, and `restored`: whether decoding them gives the same text again. Null and
    empty texts have no ids, and are restored as an empty text."""
    def start():
        words = codec(model_file)

        def apply(texts):
            encoded = [words.encode(t) for t in texts]
            return ([ids.astype(np.int32) for ids in encoded], [len(ids) for ids in encoded], [ids_crc32(ids) for ids in encoded],
                    [words.decode(ids) == (t or "") for ids, t in zip(encoded, texts)])

        return apply

    return map_texts(docs, text, "piece_ids array<int>, n_pieces long, ids_crc32 long, restored boolean", start)
