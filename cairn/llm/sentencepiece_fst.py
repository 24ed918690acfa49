"""SentencePiece encoding and decoding as a shortest path through a transducer.

The transducer composes three parts: the normaliser (spaces become a visible
mark, with one in front), the pieces, and a fallback that spells other
characters in bytes.  Its state is the last piece.  For a unigram model an arc
costs the piece's negative log probability.  For a merge model (BPE) an arc is
free if merging the two neighbouring pieces' characters gives just these pieces,
and infinitely dear otherwise: the only path of finite cost is the merged result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
NORMAL, UNKNOWN, BYTE, MERGES = 1, 2, 6, 2
#: Pieces at a place are looked up by so many characters at once.
HEAD = 4


def _units(pieces: Iterable[str], most: int = 8) -> str:
    """Pattern of the parts of a text that can be encoded one by one, since no piece reaches from one into the next.

    Characters that stand side by side in a piece are of one kind, such as the
    letters of an alphabet.  A part has characters of one kind, with the marks
    before them.  All but the ``most`` largest kinds count as one.
    """
    kinds: dict[str, set[str]] = {}
    for piece in pieces:
        signs = set(piece.lstrip(MARK))
        if MARK in signs:
            return ".+"
        whole = signs.union(*(kinds[c] for c in signs if c in kinds))
        if any(kinds.get(c) is None or len(kinds[c]) < len(whole) for c in signs):
            kinds.update(dict.fromkeys(whole, whole))
    largest = sorted({id(k): k for k in kinds.values()}.values(), key=len, reverse=True)[:most]
    classes = [re.escape("".join(sorted(k))) for k in largest]
    runs = "|".join([*(f"[{c}]+" for c in classes), f"[^{MARK}{''.join(classes)}]+"])
    return f"{MARK}*(?:{runs})|{MARK}+"


class Transducer:
    """Encodes and decodes by one model file's content."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as schema

        proto = schema.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only models with the identity normaliser are supported")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.merges = proto.trainer_spec.model_type == MERGES
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = [p.score for p in proto.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next((i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN), 0)
        #: Every beginning of a piece, with the piece's id if it is one itself and -1 if not.
        self.starts = {p[:k]: -1 for p in self.ids for k in range(1, len(p))} | self.ids
        self.text = [p.piece.replace(MARK, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]
        self.text[self.unknown] = " ⁇ ".encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        self.units = re.compile(_units(self.ids), re.DOTALL)
        self.names = {i: p for p, i in self.ids.items()}
        self._edges: dict[int, tuple[list, list] | None] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._heads: dict[str, tuple[list[tuple[int, int]], bool]] = {}
        self._known: dict[str, bytes] = {}

    def _sides(self, piece: int) -> tuple[list, list] | None:
        """What stands at the left and right edge of a piece while it is merged.

        Each side is a list of (characters, time), from a single character to
        the whole piece.  Times are scores: merges run from high to low ones,
        and a part waits for the lowest merge inside it.  None if merging the
        piece's characters gives something else.
        """
        if piece not in self._edges:
            parts = [(c, inf, [(c, inf)], [(c, inf)]) for c in self.names[piece]]
            while len(parts) > 1:
                options = [(-self.scores[i], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k][0] + parts[k + 1][0])) is not None]
                if not options:
                    break
                cost, k = min(options)
                (a, at, a_left, _), (b, bt, _, b_right) = parts[k : k + 2]
                own = (a + b, min(-cost, at, bt))
                parts[k : k + 2] = [(*own, [*a_left, own], [*b_right, own])]
            self._edges[piece] = parts[0][2:] if len(parts) == 1 else None
        return self._edges[piece]

    def _fit(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces stay apart when their characters are merged.

        They don't if, at some time, a merge across their border comes before
        the next merge on either side of it.
        """
        a, b, found = self._sides(left), self._sides(right), False
        if a and b:
            a, b, i, k, found = a[1], b[0], 0, 0, True
            while found:
                across = self.ids.get(a[i][0] + b[k][0])
                next_a = a[i + 1][1] if i + 1 < len(a) else -inf
                next_b = b[k + 1][1] if k + 1 < len(b) else -inf
                if across is not None and self.scores[across] > next_a and self.scores[across] >= next_b:
                    found = False
                elif next_a == next_b == -inf:
                    break
                elif next_a >= next_b:
                    i += 1
                else:
                    k += 1
        if len(self._fits) > 200_000:
            self._fits.clear()
        self._fits[left, right] = found
        return found

    def _spell(self, sign: str) -> list[int]:
        return [self.bytes[b] for b in sign.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def _cheapest(self, unit: str) -> list[int]:
        """Shortest path where arcs cost their piece's negative log probability."""
        n, starts = len(unit), self.starts
        cost, back = [0.0] + [inf] * n, [(0, -1)] * (n + 1)
        for i in range(n):
            j = i + 1
            if cost[i] + 100.0 < cost[j]:
                cost[j], back[j] = cost[i] + 100.0, (i, -1)  # spell the character in bytes
            while j <= n and (piece := starts.get(unit[i:j])) is not None:
                if piece >= 0 and cost[i] - self.scores[piece] < cost[j]:
                    cost[j], back[j] = cost[i] - self.scores[piece], (i, piece)
                j += 1
        out: list[list[int]] = []
        while n:
            i, piece = back[n]
            out.append([piece] if piece >= 0 else self._spell(unit[i:n]))
            n = i
        return [x for part in reversed(out) for x in part]

    def _pieces(self, unit: str, i: int, size: int = 1) -> list[tuple[int, int]]:
        """Sizes and ids of the pieces at place ``i`` with ``size`` characters or more."""
        found, n, starts = [], len(unit) - i, self.starts
        while size <= n and (piece := starts.get(unit[i : i + size])) is not None:
            if piece >= 0:
                found.append((size, piece))
            size += 1
        return found

    def _begun(self, head: str) -> tuple[list[tuple[int, int]], bool]:
        """The pieces that ``head`` begins with, and whether longer ones may begin with all of it."""
        if len(self._heads) > 200_000:
            self._heads.clear()
        self._heads[head] = found = self._pieces(head, 0), len(head) == HEAD and head in self.starts
        return found

    def _only(self, unit: str) -> list[int]:
        """The only path of free arcs, searched depth first with the longest pieces first.

        One sequence of fitting pieces at most leads to each place, so a place
        that led nowhere once need not be tried again.
        """
        n, heads, fits = len(unit), self._heads, self._fits
        out: list[int] = []
        i, before, dead, taken, left = 0, -1, set(), [], []
        while i < n:
            if len(left) == len(taken):
                head = unit[i : i + HEAD]
                short, longer = heads.get(head) or self._begun(head)
                options = [*short, *self._pieces(unit, i, HEAD + 1)] if longer else [*short]
                if not options:  # no piece has this character, so nothing merges across it
                    out += [piece for _, piece in taken] + self._spell(unit[i])
                    i, before, taken, left = i + 1, -1, [], []
                    continue
                left.append(options)
            options = left[-1]
            while options:
                size, piece = options.pop()
                j = i + size
                if j not in dead and (before < 0 or (fit if (fit := fits.get((before, piece))) is not None else self._fit(before, piece))):
                    taken.append((i, piece))
                    i, before = j, piece
                    break
            else:
                dead.add(i)
                left.pop()
                i, _ = taken.pop()
                before = taken[-1][1] if taken else -1
        return out + [piece for _, piece in taken]

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text; NULL and empty texts have none."""
        if not text:
            return np.empty(0, np.int32)
        known, out = self._known, []
        for unit in self.units.findall(self.prefix + text.replace(" ", MARK)):
            found = known.get(unit)
            if found is None:
                found = array("i", self._only(unit) if self.merges else self._cheapest(unit)).tobytes()
                if len(unit) <= 40:
                    if len(known) > 300_000:
                        known.clear()
                    known[unit] = found
            out.append(found)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding put in front."""
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """Add to each row ``piece_ids``, ``n_pieces`` and whether decoding gives the text again (``round_trip``).

    Columns of these names are replaced.  A NULL or empty text has no pieces.
    The visible space mark itself, if a text has it, decodes to a space and
    counts as given back.
    """
    names = [c for c in docs.columns if c not in ("piece_ids", "n_pieces", "round_trip")]

    def per_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = Transducer(model)  # goes with the task, since workers live on
        for text in batches:
            yield coded(machine, text)

    def coded(machine: Transducer, text: pa.Array) -> pa.Array:
        ids, same = [], []
        for t in text:
            own = machine.encode(t.as_py())
            ids.append(own)
            same.append(machine.decode(own) == (t.as_py() or "").replace(MARK, " "))
        bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "same"])

    found = F.arrow_udf(per_task, "ids array<int>, same boolean")(F.col(text_column))
    rows = docs.select(*names, found.alias("_coded"))
    return rows.select(*names, F.col("_coded.ids").alias("piece_ids"), F.size("_coded.ids").alias("n_pieces"), F.col("_coded.same").alias("round_trip"))
