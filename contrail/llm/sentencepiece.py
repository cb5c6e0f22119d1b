"""SentencePiece encoding and decoding that shares work between words with a common beginning.

The distinct words of a block of text, each with the mark for the space before
it, are walked in sorted order, which is a depth-first walk of their trie. For
every letter on the current path the forward table holds the last piece of the
encoding up to there, so a word pays only for the letters that the word before
it did not have.

A unigram model would pick the piece with the best summed score. A
byte-pair model, which merges the best-scored neighbours first, has no such
sum; there the piece to pick is the only one that merging would also leave
standing next to the piece before it. That makes the identifiers equal to those
of the model's own encoder.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from contrail.llm.common import in_pieces, tidied

SPACE = "▁"
#: Words remembered from one block of text to the next; those not met again for so many new words are forgotten.
MOST_WORDS = 250_000
#: The same for workers that have to leave memory to others.
FEW_WORDS = 30_000


#: The pieces that may follow one: whether merging leaves both, by piece.
Neighbours = dict[str | None, str | bool]
#: A piece that a text ends with, minus its length, its packed identifiers and its neighbours.
Ending = tuple[str, int, bytes, Neighbours]
#: A beginning of pieces: by the next letter, what it turns into and the pieces that end there; under None, its text.
Tail = dict[str | None, object]

_kept: dict[bytes, Codec] = {}


def _codec(model: bytes, keep_words: bool) -> Codec:
    if not keep_words:
        return Codec(model, FEW_WORDS)
    if model not in _kept:
        _kept[model] = Codec(model)
    return _kept[model]


def marked_words(text: str) -> list[str]:
    """The words of a text, each owning the spaces before it but one; no piece reaches from a word into the next."""
    words = text.replace(SPACE, " ").split(" ")
    if "" not in words:
        return words
    joined, spaces = [], 0
    for word in words:
        if word:
            joined.append(" " * spaces + word)
            spaces = 0
        else:
            spaces += 1
    return [*joined, " " * (spaces - 1)] if spaces else joined


class Codec:
    """Pieces of a byte-pair SentencePiece model with byte fallback, and encodings of words."""

    def __init__(self, model: bytes, most_words: int = MOST_WORDS) -> None:
        from sentencepiece import SentencePieceProcessor

        own = SentencePieceProcessor(model_proto=model)
        probe = " ﬁ  x\n½ "
        if own.decode(own.encode(probe)) != probe:
            raise ValueError("the model changes texts before it encodes them; only models that keep them are supported")
        ids = range(own.get_piece_size())
        plain = [i for i in ids if not (own.is_control(i) or own.is_byte(i) or own.is_unknown(i) or own.is_unused(i))]
        self._ids = {own.id_to_piece(i): i for i in plain}
        self._scores = {own.id_to_piece(i): own.get_score(i) for i in plain}
        self._bytes = {int(own.id_to_piece(i)[3:5], 16): i for i in ids if own.is_byte(i)}
        self._beginnings = {piece[:i] for piece in self._ids for i in range(1, len(piece) + 1)}
        self._raw = [b"" if own.is_control(i) else own.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in self._bytes.items():
            self._raw[i] = bytes([value])
        self._bytes_of: pa.Array | None = None
        self._packed = {piece: array("i", [i]).tobytes() for piece, i in self._ids.items()}
        self._forget_steps()
        self._known: dict[str, bytes] = {}
        self._most = most_words
        self._older: dict[str, bytes] = {}

    def merged(self, unit: str) -> list[str]:
        """The pieces that merging neighbours leaves, best score first and leftmost among equals."""
        get, never = self._scores.get, -float("inf")
        parts = list(unit)
        scores = [get(a + b, never) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > never:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i < len(scores):
                scores[i] = get(parts[i] + parts[i + 1], never)
            if i:
                scores[i - 1] = get(parts[i - 1] + parts[i], never)
        return parts

    def _forget_steps(self) -> None:
        """Start the walk's tables anew; both only remember what can be worked out again."""
        self._after: dict[str, Neighbours] = {}
        self._tails: dict[str, Tail] = {}
        self._remembered = 0

    def _neighbours(self, piece: str) -> Neighbours:
        """Which pieces merging leaves next to ``piece``, as far as known; under None, ``piece`` itself."""
        if piece not in self._after:
            self._after[piece] = {None: piece}
        return self._after[piece]

    def _stand_apart(self, near: Neighbours, piece: str) -> bool:
        pair = near[None], piece
        self._remembered += 1
        found = near[piece] = self.merged("".join(pair)) == [x for x in pair if x]
        return found

    def _step(self, tail: Tail, letter: str) -> tuple[Tail, tuple[Ending, ...]]:
        """The longest end of the text so far that begins a piece, and the pieces that the text ends with, longest first.

        The letter alone comes last, whether it is a piece or not.
        """
        text = tail[None] + letter
        ends = [text[i:] for i in range(len(text))]
        longest = next((x for x in ends if x in self._beginnings), "")
        fitting = tuple((x, -len(x), self._pack(x), self._neighbours(x)) for x in ends if x in self._ids or x == letter)
        self._remembered += 1
        found = tail[letter] = self._tails.setdefault(longest, {None: longest}), fitting
        return found

    def _pack(self, piece: str) -> bytes:
        return self._packed.get(piece) or array("i", map(self._bytes.__getitem__, piece.encode())).tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Encode words, given without the mark of the space before them, in one walk of their trie."""
        if self._remembered > 3 * self._most:
            self._forget_steps()
        known, step, stand_apart = self._known, self._step, self._stand_apart
        # What is known at every letter of the path: the last piece's neighbours, the encoding, the tail.
        before, last, encoded, tails = "", [self._neighbours("")], [b""], [self._tails.setdefault("", {None: ""})]
        for plain in sorted(words):
            word = SPACE + plain
            if plain.startswith(" "):  # runs of spaces have pieces of equal score
                known[plain] = b"".join(map(self._pack, self.merged(word.replace(" ", SPACE))))
                continue
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], encoded[shared + 1 :], tails[shared + 1 :]
            tail = tails[shared]
            for letter in word[shared:]:
                tail, fitting = tail.get(letter) or step(tail, letter)
                for piece, start, packed, after in fitting:
                    near = last[start]
                    if (fits := near.get(piece)) is None:
                        fits = stand_apart(near, piece)
                    if fits:
                        break
                last.append(after)
                tails.append(tail)
                encoded.append(encoded[start] + packed)
            before = word
            known[plain] = encoded[-1]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The identifiers of each text as packed 32-bit numbers; none for an empty or null one."""
        split = [marked_words(x) if x else [] for x in texts]
        if len(self._known) > self._most:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        new = set().union(*split) - known.keys()
        known.update((w, older[w]) for w in new if w in older)
        self.learn(w for w in new if w not in older)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self._raw.__getitem__, ids)).decode("utf-8", "replace")[1:]

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """The text of each row of identifiers; none for a null row."""
        if self._bytes_of is None:
            self._bytes_of = pa.array(self._raw, pa.large_binary())
        found = self._bytes_of.take(lists.flatten())
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        letters = np.frombuffer(found.buffers()[1], np.int64)[found.offset :] if len(found) else np.zeros(1, np.int64)
        edges = letters[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
        texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(edges), found.buffers()[2])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # pieces of letters that do not make up a whole one
            return pa.array([self.decode(x or ()) for x in lists.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(texts, 1).cast(pa.string())


def encode(
    docs: DataFrame, model: bytes, text: str = "text", tokens: str = "tokens", keep_text: bool = True, keep_words: bool = True
) -> DataFrame:
    """``docs`` with the identifiers of each whole text in the array column ``tokens``.

    ``model`` is the content of a model file. Empty and null texts have empty
    arrays. A column already named ``tokens`` is replaced, and the text is left
    out unless ``keep_text`` is set. With ``keep_words`` a Python worker keeps
    the words of one task for the next: faster, for some 200 MB a worker.
    """
    kept = [c for c in docs.columns if c != tokens and (keep_text or c != text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _codec(model, keep_words)
        for batch in in_pieces(batches, text, 1 << 21):
            rows = own.encode(batch.column(text).to_pylist())
            edges = [0, *accumulate(len(row) // 4 for row in rows)]
            flat = pa.Array.from_buffers(pa.int32(), edges[-1], [None, pa.py_buffer(b"".join(rows))])
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], names=[*kept, tokens])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run if keep_words else tidied(run), f"{fields}, `{tokens}` array<int>")


def decode(encoded: DataFrame, model: bytes, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each array of identifiers in the column ``text``; null arrays give empty texts.

    Texts come back as they were, except that the space mark itself (U+2581)
    comes back as a space.
    """
    kept = [c for c in encoded.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _codec(model, True)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = own.decode_all(batch.column(tokens))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], names=[*kept, text])

    fields = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept)
    return encoded.select(*kept).mapInArrow(run, f"{fields}, `{text}` string")
