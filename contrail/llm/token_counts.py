"""Token counts for the parts of a document, from one encoding of the whole.

Encoding each part on its own gives other tokens than the whole text has, and
costs an encoding for each division. Here a document is encoded once. Every
token knows the characters it covers, and an interval join with the parts'
boundaries tells whose it is. A token that reaches over a boundary goes to one
part by a stated rule, so the parts' counts always sum up to the document's.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contrail.llm.common import in_pieces

#: How text is split before byte pairs are merged, for vocabularies in rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space too long for the splitting pattern to match; it is one piece by that pattern, but for its last character before a word.
LONG_BLANK = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{50000,}")

RULES = ("first", "last", "most")

_encoders: dict[int, tuple] = {}


def _encoder(ranks: bytes):
    import tiktoken

    name = hash(ranks)
    if name not in _encoders:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        lengths = np.zeros(max(table.values()) + 1, dtype=np.int64)
        lengths[list(table.values())] = [len(x) for x in table]
        _encoders[name] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), lengths
    return _encoders[name]


def token_ends(text: str, ranks: bytes) -> np.ndarray:
    """Where each token of the text ends, in bytes of its UTF-8 form."""
    encoding, lengths = _encoder(ranks)
    ids, start = [], 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        ids += encoding.encode_ordinary(text[start : blank.start()])
        ids += encoding._encode_single_piece(text[blank.start() : end])
        start = end
    ids += encoding.encode_ordinary(text[start:])
    return np.cumsum(lengths[np.asarray(ids, dtype=np.int64)])


def allocate(ends: np.ndarray, bounds: np.ndarray, rule: str = "first") -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each part, and how many of them reach over one of its boundaries.

    ``ends`` has the end of each token, ``bounds`` the end of each part, both
    in the same unit and both up to the end of the text. By the rule ``first``
    a token belongs to the part of its first character, by ``last`` to that of
    its last, by ``most`` to the part that holds most of it, the earlier one
    if two hold as much.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    first, last = np.searchsorted(bounds, starts, "right"), np.searchsorted(bounds, ends, "left")
    owner = first if rule == "first" else last.copy()
    over = np.flatnonzero(first != last)
    if rule == "most":
        for i in over:
            cuts = np.concatenate([[starts[i]], bounds[first[i] : last[i]], [ends[i]]])
            owner[i] = first[i] + int(np.argmax(np.diff(cuts)))
    counts = np.bincount(owner, minlength=len(bounds))
    return counts, np.bincount(owner[over], minlength=len(bounds))


def section_tokens(
    docs: DataFrame, ranks: bytes, separator: str = r"\n+", rule: str = "first", text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """One row for each section of each document with its number of tokens.

    A section reaches up to and including the next match of ``separator``.
    Returned are the id, ``section`` from 0, its ``start`` and ``end`` in
    characters, ``tokens``, and ``shared``, those of them that another section
    holds a part of. An empty or null text has one section without tokens.
    ``ranks`` is the content of a vocabulary's rank file.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = re.compile(separator)
        for batch in in_pieces(batches, text, 1 << 22):
            columns: list[list[np.ndarray]] = [[] for _ in range(6)]
            for row, x in enumerate(batch.column(text).to_pylist()):
                x = x or ""
                ends = [m.end() for m in splits.finditer(x) if m.end() > m.start()]
                if not ends or ends[-1] < len(x):
                    ends.append(len(x))
                chars = np.array(ends)
                bounds = chars
                if not x.isascii():
                    first_bytes = np.flatnonzero((np.frombuffer(x.encode(), dtype=np.uint8) & 0xC0) != 0x80)
                    bounds = np.append(first_bytes, len(x.encode()))[chars]
                counts, shared = allocate(token_ends(x, ranks), bounds, rule) if x else (np.zeros(1, int), np.zeros(1, int))
                starts = np.concatenate([[0], chars[:-1]])
                for column, values in zip(columns, (np.full(len(chars), row), np.arange(len(chars)), starts, chars, counts, shared), strict=True):
                    column.append(values)
            rows, *rest = map(np.concatenate, columns)
            names = [key, "section", "start", "end", "tokens", "shared"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(rows)), *(pa.array(x, t) for x, t in zip(rest, [pa.int32()] + 4 * [pa.int64()], strict=True))],
                names=names,
            )

    fields = f"`{key}` {kind}, section int, start long, end long, tokens long, shared long"
    return docs.select(key, text).mapInArrow(run, fields)
