"""Toxicity scores that see through disguised spelling.

Writers hide abuse from word filters by swapping letters for look-alikes
(``1d10t``), spacing words out (``i d i o t``) or repeating letters
(``idiooot``). Such a span is read as a noisy channel: every character becomes
the few letters it may stand for, and a Viterbi search through that lattice
picks the spelling that a character model of the same corpus finds likeliest.
Scores are then taken from the restored words.

Steps: ``character_model`` counts letter triples over all documents,
``fit_lexicon`` learns from labelled documents which words and word beginnings
mark the toxic ones, and ``score_toxicity`` restores and scores whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import in_pieces, sample_by_hash, stored, tidied

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xDF, 0x100))).replace("÷", "")
EDGE, OTHER = 0, len(LETTERS) + 1
KINDS = OTHER + 1

#: Look-alike characters and the letters they stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "£": "l",
}

#: Log-probabilities of what the channel does to a character.
DOUBLED_TO_ONE, PUNCTUATION, NO_LETTER, KEPT_AS_IS = -3.0, -1.0, -10.0, -9.0
#: What it costs to read on over a gap that is wider than others between spaced letters.
WIDE_GAP = -4.0
#: So many ways to cut spaced letters into words are scored, if their log-probability is at most so much below the best.
SPLITS, LESS_LIKELY = 8, 4.0

#: Three or more single characters, each set apart from the next by one or more of the same separator.
SPACED = re.compile(r"(?<![^\W_])[^\s.\-_*](?:([ .\-_*])\1*[^\s.\-_*])(?:\1+[^\s.\-_*])+(?![^\W_])")
GAP = re.compile(r"([ .\-_*])\1*")
DOUBLED = re.compile(r"(.)\1")
REPEATED = re.compile(r"(.)\1\1")
RUN = re.compile(r"(.)\1+")
WORD = re.compile(r"[^\W\d_]+")
EDGES = ".,;:?\"'()[]{}<>*#&%~^=/\\`-_«»…"
PREFIXES = (4, 5, 6, 7)


def _codes() -> np.ndarray:
    table = np.full(256, EDGE, dtype=np.int64)
    for i, c in enumerate(LETTERS, 1):
        table[ord(c)] = i
    return table


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each letter after the two before it, counted over every document.

    Tasks count whole texts; the counts are summed across the cluster, and only
    the finished table, whose size is set by the alphabet, reaches the driver.
    A table without any letter gives a uniform model.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = _codes(), np.zeros(KINDS**3, dtype=np.int64)
        for batch in in_pieces(batches, text, 1 << 20):
            joined = "  ".join(x.lower() for x in batch.column(text).to_pylist() if x)
            points = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
            codes = np.where(points < 256, table[np.minimum(points, 255)], EDGE)
            if len(codes) > 2:
                total += np.bincount((codes[:-2] * KINDS + codes[1:-1]) * KINDS + codes[2:], minlength=KINDS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    counted = docs.select(text).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    got = counted.toArrow()
    n = np.zeros(KINDS**3)
    n[got["triple"].to_numpy()] = got["n"].to_numpy()
    n = n.reshape(KINDS, KINDS, KINDS)
    single = n.sum((0, 1)) + 1.0
    pair = n.sum(0) + 5 * single / single.sum()
    after_one = pair / pair.sum(1, keepdims=True)
    after_two = n + 5 * after_one[None]
    return np.log(after_two / after_two.sum(2, keepdims=True)).astype(np.float32)


class Restorer:
    """Reads disguised spans as the words they most likely stand for."""

    def __init__(self, model: np.ndarray) -> None:
        self._model = model.tolist()
        self._code = {c: i for i, c in enumerate(LETTERS, 1)} | {" ": EDGE}

    def _choices(self, span: str, boundaries: bool) -> Iterator[list[tuple[str, float]]]:
        spaced = boundaries and SPACED.fullmatch(span)
        narrow = min(len(m[0]) for m in GAP.finditer(span)) if spaced else 0
        for run in re.finditer(r"(.)\1*", span, re.DOTALL):
            c, n = run[1], len(run[0])
            if spaced and GAP.match(c):
                yield [("", WIDE_GAP if n > narrow else 0.0), (" ", 0.0)]
                continue
            letters = c if c.isalpha() else LOOKALIKES.get(c, "")
            once = DOUBLED_TO_ONE if n == 2 else 0.0
            choices = [(x, once) for x in letters] + [(x * 2, 0.0) for x in letters if n > 1]
            if c.isalpha():
                yield choices
            elif letters:
                ends = c == "!" and run.end() == len(span)
                yield [*choices, ("", PUNCTUATION if ends else NO_LETTER), (c, KEPT_AS_IS)]
            else:
                yield [("", 0.0)]

    def spellings(self, span: str, most: int, boundaries: bool = True) -> list[str]:
        """Up to ``most`` spellings of one span, likeliest first, in lower case, letters and kept digits only.

        Spaced-out letters may make several words, unless ``boundaries`` is off.
        """
        by_score = lambda way: way[0]
        best: dict[tuple[int, int], list[tuple[float, tuple | None]]] = {(EDGE, EDGE): [(0.0, None)]}
        for choices in self._choices(span, boundaries):
            after: dict[tuple[int, int], list[tuple[float, tuple | None]]] = {}
            for (a, b), ways in best.items():
                for piece, cost in choices:
                    x, y = a, b
                    for c in piece:
                        z = self._code.get(c, OTHER)
                        cost += self._model[x][y][z]
                        x, y = y, z
                    after.setdefault((x, y), []).extend([(s + cost, (path, piece) if piece else path) for s, path in ways])
            best = {k: ways if len(ways) <= most else sorted(ways, key=by_score, reverse=True)[:most] for k, ways in after.items()}
        ends = [(s + self._model[a][b][EDGE], path) for (a, b), ways in best.items() for s, path in ways]
        ends, found = sorted(ends, key=by_score, reverse=True)[:most], []
        for _, path in (way for way in ends if way[0] >= ends[0][0] - LESS_LIKELY):
            pieces = []
            while path:
                path, piece = path
                pieces.append(piece)
            found.append("".join(reversed(pieces)))
        return found

    def restore(self, span: str) -> str:
        """The likeliest spelling of one span."""
        return RUN.sub(self._once_or_twice, span) if span.isalpha() else self.spellings(span, 1)[0]

    def _once_or_twice(self, run: re.Match[str]) -> str:
        """A repeated letter as it is likeliest meant.

        In a span of letters alone these are the only choices. What the model
        says of one depends on the letters around it, but not on how often they
        are meant, so the best path through the lattice takes each at its best.
        """
        span, start, end = run.string, run.start(), run.end()
        code, model = self._code.get, self._model
        before, own, after = code(span[start - 1], OTHER) if start else EDGE, code(run[1], OTHER), code(span[end], OTHER) if end < len(span) else EDGE
        once = model[before][own][after] + (DOUBLED_TO_ONE if end - start == 2 else 0.0)
        return run[1] if once >= model[before][own][own] + model[own][own][after] else run[1] * 2

    def words(self, token: str) -> list[str]:
        """The words that one lower-case token holds, after restoring what is disguised in it."""
        token = token.strip(EDGES)
        if token.isalpha():
            return [token] if not REPEATED.search(token) else [self.restore(token)]
        if not any(c.isalpha() for c in token):
            return []
        if any(c in LOOKALIKES for c in token) or SPACED.fullmatch(token):
            return WORD.findall(self.restore(token))
        return [w if not REPEATED.search(w) else self.restore(w) for w in WORD.findall(token)]

    def readings(self, token: str) -> set[str]:
        """Every word that one lower-case token may be meant as: as written, joined over inner punctuation, and restored."""
        token = token.strip(EDGES)
        if token.isalpha():
            return {token, self.restore(token)}
        if SPACED.fullmatch(token):
            ways = self.spellings(token, SPLITS) + self.spellings(token, 1, boundaries=False)
            return {w for way in ways for w in WORD.findall(way)}
        written = WORD.findall(token)
        found = {*self.words(token), *written, "".join(written)} - {""}
        return found | {self.restore(w) for w in found if DOUBLED.search(w)}

    def text(self, text: str | None) -> str:
        """A whole text in lower case with every disguised span restored; a null text is empty."""
        spaced = SPACED.sub(lambda m: self.restore(m[0]), (text or "").lower())
        return re.sub(r"\S+", lambda m: " ".join(self.words(m[0])), spaced)


def tokens(text: str | None) -> set[str]:
    """Distinct tokens of a text in lower case; a spelled-out word counts as one token as well."""
    text = (text or "").lower()
    found = set(text.split())
    found.update(m[0] for m in SPACED.finditer(text))
    return found


def marks(word: str) -> list[str]:
    """What a word can be recognised by: itself (ending in a space) and its beginnings."""
    return [word + " ", *(word[:k] for k in PREFIXES if k <= len(word))]


@dataclass
class Lexicon:
    """Marks with the share of toxic documents among those that show them, and the share among the rest."""

    weights: dict[str, float]
    otherwise: float

    def surest(self, words: set[str]) -> float:
        """The weight of the surest mark that any of the words has, 0 without one."""
        weight, best = self.weights.get, 0.0
        for word in words:
            best = max(best, weight(word + " ", 0.0), weight(word[:4], 0.0), weight(word[:5], 0.0), weight(word[:6], 0.0), weight(word[:7], 0.0))
        return best


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, model: np.ndarray, text: str = "text", key: str = "doc_id",
    label: str = "toxic", most_documents: int = 20_000,
) -> Lexicon:
    """Learn which words and beginnings of words mark toxic documents.

    ``most_documents`` bounds the labelled sample. A mark counts only if it is
    in more toxic documents than chance explains, given how many marks were
    tried. Marks are then taken greedily; a document counts a quarter for each
    mark it already has, so words that merely travel with insults, as in copies
    of one text, earn next to nothing. Repeated texts count once, as toxic if any
    of them is. Null labels are left out; without toxic examples every score is the same small value.
    """
    wanted = sample_by_hash(labels.where(F.col(label).isNotNull()).select(key, label), key, most_documents)
    sample = stored(
        docs.select(key, text).join(F.broadcast(wanted), key).groupBy(text).agg(F.max(label).alias(label)), "toxic-sample"
    )
    sizes = {r[0]: r[1] for r in sample.groupBy(label).count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Lexicon({}, 1 / (clean + 2))

    def shown(readings: Callable[[str], set[str]], x: str | None) -> set[str]:
        return {m for t in tokens(x) for w in readings(t) if len(w) > 2 for m in marks(w)}

    def marks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings = lru_cache(1 << 16)(Restorer(model).readings)
        for batch in in_pieces(batches, text, 1 << 18):
            found = [m for x in batch.column(text).to_pylist() for m in shown(readings, x)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["mark"])

    counted = sample.where(F.col(label) == 1).select(text).mapInArrow(marks_of, "mark string").groupBy("mark").count()
    counted = stored(counted.where(F.col("count") > 2), "toxic-marks")
    share = toxic / (toxic + clean + 1)
    least = max(3, int(log(1 / (counted.count() + 2)) / log(share)) + 1)
    in_toxic = {r[0]: r[1] for r in counted.where(F.col("count") >= least).toLocalIterator()}

    def known_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings = lru_cache(1 << 16)(Restorer(model).readings)
        for batch in in_pieces(batches, text, 1 << 18):
            rows = [sorted(shown(readings, x) & in_toxic.keys()) for x in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.string())), batch.column(label)], names=["marks", label])

    kind = sample.schema[label].dataType.simpleString()
    held = stored(sample.mapInArrow(known_in, f"marks array<string>, {label} {kind}"), "toxic-known")
    each = held.where(F.col(label) == 0).select(F.explode("marks").alias("mark")).groupBy("mark").count()
    in_clean = {r[0]: r[1] for r in each.toLocalIterator()}
    sure = {m: (n + 0.5) / (n + in_clean.get(m, 0) + 1) for m, n in in_toxic.items()}
    sure = {m: p for m, p in sure.items() if p >= 0.8}
    left = [{m for m in r[0] if m in sure} for r in held.where(F.col(label) == 1).select("marks").toLocalIterator()]
    weights: dict[str, float] = {}
    gains = Counter(m for marked in left for m in marked)
    credit = [1.0] * len(left)
    while gains:
        mark = max(gains, key=lambda m: (gains[m] * sure[m] ** 4, len(m), m))
        if gains.pop(mark) < max(3, least // 2):
            break
        weights[mark] = sure[mark]
        for i, marked in enumerate(left):
            if mark in marked:
                for m in marked & gains.keys():
                    gains[m] -= 0.75 * credit[i]
                credit[i] /= 4
    missed = sum(weights.keys().isdisjoint(marked) for marked in left)
    return Lexicon(weights, (missed + 0.5) / (missed + clean + 1))


def score_toxicity(docs: DataFrame, model: np.ndarray, lexicon: Lexicon, text: str = "text", score: str = "score", keep_text: bool = False) -> DataFrame:
    """Every row of ``docs`` with a score from 0 to 1, in place of the text unless ``keep_text`` is set.

    A column that already has the score's name is replaced.

    A text scores as its surest mark does; one without any mark, an empty or a
    null text too, scores the small share of toxic documents that show none.
    """
    kept = [c for c in docs.columns if c != score and (keep_text or c != text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, seen = Restorer(model), {}
        for batch in in_pieces(batches, text, 1 << 22):
            scores = []
            for x in batch.column(text).to_pylist():
                found = tokens(x)
                for t in (t for t in found if t not in seen):
                    seen[t] = lexicon.surest(restorer.readings(t))
                scores.append(max(map(seen.__getitem__, found), default=0.0) or lexicon.otherwise)
                if len(seen) > 100_000:
                    seen = {}
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], names=[*kept, score])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept)
    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(tidied(run), f"{fields}, `{score}` double" if fields else f"`{score}` double")
