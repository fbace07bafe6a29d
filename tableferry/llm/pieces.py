"""SentencePiece encoding with the N best segmentations, and decoding.

A text is a lattice of vocabulary pieces.  No piece reaches over the start of a new blank, a line
break or the end of a Latin word before a punctuation mark that never follows one in a piece, so the
lattice falls into small chunks that are solved on their own and remembered.  In a chunk, forward
Viterbi scores give the best way to reach each place.  They are the exact remaining cost for an A*
search that runs backward from the end, which therefore finds the segmentations in order of score.
The N best of a whole text differ from the best one only in the few chunks where a second choice
costs least.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableferry.llm.words import mix

BLANK = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_REMEMBERED = 500_000
_LONG = 48
_GROUP_CHARS = 4_000_000
_SLOTS = 20
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")

Edge = tuple[int, float, tuple[int, ...]]


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, in the order of their ids."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class _Numbers(dict):
    """Numbers chunks in the order in which they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self.new.append(chunk)
        self[chunk] = number = len(self)
        return number


class PieceCoder:
    """Encodes and decodes with the pieces and scores of a vocabulary that has all 256 byte pieces."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.bytes = {int(m[1], 16): i for i, (p, _) in enumerate(vocabulary) if (m := _BYTE.fullmatch(p))}
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary lacks byte pieces")
        self.pieces = {p: (i, s) for i, (p, s) in enumerate(vocabulary) if p and not re.fullmatch(r"<[^>]+>", p)}
        self.longest = max(map(len, self.pieces))
        self.unknown = min(s for _, s in self.pieces.values()) - 10
        self.spelled = [p.replace(BLANK, " ").encode() for p, _ in vocabulary]
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.chunks = re.compile(self._chunk_pattern())
        self._make_table()
        self._forget()

    def _chunk_pattern(self) -> str:
        if any("\n" in p[1:] or "\n" in p[:-1] or BLANK in p.lstrip(BLANK) for p in self.pieces):
            return r"(?s:.+)"
        follows = {b for p in self.pieces for a, b in zip(p, p[1:]) if re.match(f"[{LATIN}]", a)}
        ends = "".join(re.escape(c) for c in ".,;:!?)]|\"" if c not in follows)
        word = f"{BLANK}*[{LATIN}]+(?=[{ends}{BLANK}\n]|\\Z)|" if ends else ""
        return word + f"{BLANK}*[^{BLANK}\n]+|\n|{BLANK}+"

    # Pieces are found by a hash of their characters in two tables; the second holds those whose
    # place in the first is taken.

    def _make_table(self) -> None:
        self._power = np.full(self.longest + 1, 0x9E3779B97F4A7C13, np.uint64)
        self._power[0] = 1
        self._power = np.multiply.accumulate(self._power)
        self._keys = np.zeros((2, 1 << _SLOTS), np.uint64)
        self._found = np.zeros((2, 1 << _SLOTS), np.int32)
        self._single = np.zeros(0x110000, bool)
        self._score = np.full(max(i for i, _ in self.pieces.values()) + 1, -np.inf)
        for piece, (i, score) in self.pieces.items():
            codes = mix(np.array([ord(c) + 1 for c in piece[::-1]], np.uint64))
            key = np.add.reduce(codes * self._power[:len(codes)])
            slots = self._slot(key)
            table = next(k for k in (0, 1) if not self._keys[k, slots[k]])
            self._keys[table, slots[table]], self._found[table, slots[table]], self._score[i] = key, i, score
            if len(piece) == 1:
                self._single[ord(piece)] = True

    @staticmethod
    def _slot(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        with np.errstate(over="ignore"):
            return ((key * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _SLOTS),
                    (key * np.uint64(0xA0761D6478BD642F)) >> np.uint64(64 - _SLOTS))

    def _forget(self) -> None:
        self._index, self._ranked = _Numbers(), {}
        sign = [self.bytes[b] for b in BLANK.encode()]
        self._index[""] = 0  # a blank sign that the text itself holds, spelled in bytes
        self._ids, self._begin, self._size = np.array(sign, np.int32), np.array([0]), np.array([len(sign)])
        self._best, self._gap = np.array([self.unknown]), np.array([np.inf])

    def _same_length(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Viterbi over many chunks of one length at once: ids, pieces per chunk, best scores, gaps."""
        n, length = codes.shape
        terms = mix(codes.T.astype(np.uint64) + np.uint64(1))
        forward, gap = np.zeros((length + 1, n)), np.full((length + 1, n), np.inf)
        chosen, back = np.zeros((length + 1, n), np.int32), np.zeros((length + 1, n), np.int8)
        every = np.arange(n)
        for end in range(1, length + 1):
            key, best, loser = np.zeros(n, np.uint64), np.full(n, -np.inf), np.full(n, -np.inf)
            for size in range(1, min(self.longest, end) + 1):
                key = key + terms[end - size] * self._power[size - 1]
                one, two = self._slot(key)
                second = self._keys[1, two] == key
                hit = np.flatnonzero((self._keys[0, one] == key) | second)
                if not len(hit):
                    continue
                piece = np.where(second[hit], self._found[1, two[hit]], self._found[0, one[hit]])
                score = forward[end - size, hit] + self._score[piece]
                better = score > best[hit]
                loser[hit] = np.where(better, best[hit], np.maximum(loser[hit], score))
                hit, piece = hit[better], piece[better]
                best[hit], chosen[end, hit], back[end, hit] = score[better], piece, size
            forward[end] = best
            with np.errstate(invalid="ignore"):
                gap[end] = np.minimum(gap[end - back[end], every], best - loser)
        made, at = [], np.full(n, length)
        while at.any():
            made.append(np.where(at > 0, chosen[at, every], -1))
            at = at - np.where(at > 0, back[at, every], 0)
        ids = np.array(made[::-1]).T
        return ids[ids >= 0], (ids >= 0).sum(1), forward[length], gap[length]

    def _learn(self, chunks: list[str]) -> None:
        """Solve the chunks numbered last and remember their best segmentation."""
        groups: dict[int, list[int]] = {}
        for k, chunk in enumerate(chunks):
            groups.setdefault(len(chunk) if len(chunk) <= _LONG else 0, []).append(k)
        alone = groups.pop(0, [])
        flat, done = [self._ids], len(self._ids)
        begin, size = np.empty(len(chunks), np.int64), np.empty(len(chunks), np.int64)
        best, gap = np.empty(len(chunks)), np.empty(len(chunks))
        for length, group in groups.items():
            for at in range(0, len(group), 50_000):
                part = np.array(group[at:at + 50_000])
                codes = np.frombuffer("".join([chunks[k] for k in part]).encode("utf-32-le", "surrogatepass"), np.uint32)
                plain = self._single[codes.reshape(-1, length)].all(1)
                alone += part[~plain].tolist()
                part = part[plain]
                if len(part):
                    ids, size[part], best[part], gap[part] = self._same_length(codes.reshape(-1, length)[plain])
                    begin[part] = done + np.cumsum(size[part]) - size[part]
                    flat.append(ids)
                    done += len(ids)
        for k in alone:
            ends = self._edges(chunks[k])
            forward, last, gap[k] = _viterbi(ends)
            steps, at = [], len(chunks[k])
            while at:
                steps.append(last[at][2])
                at = last[at][0]
            ids = np.array([i for piece in reversed(steps) for i in piece], np.int32)
            begin[k], size[k], best[k] = done, len(ids), forward[-1]
            flat.append(ids)
            done += len(ids)
        self._ids = np.concatenate(flat)
        self._begin, self._size = np.concatenate([self._begin, begin]), np.concatenate([self._size, size])
        self._best, self._gap = np.concatenate([self._best, best]), np.concatenate([self._gap, gap])

    def _edges(self, chunk: str) -> list[list[Edge]]:
        """For each place of a chunk, the pieces that end there."""
        ends: list[list[Edge]] = [[] for _ in range(len(chunk) + 1)]
        for i in range(len(chunk)):
            for j in range(i + 1, min(i + self.longest, len(chunk)) + 1):
                found = self.pieces.get(chunk[i:j])
                if found:
                    ends[j].append((i, found[1], (found[0],)))
            if chunk[i] not in self.pieces:
                raw = chunk[i].encode("utf-8", "surrogatepass")
                ends[i + 1].append((i, self.unknown, tuple(self.bytes[b] for b in raw)))
        return ends

    def segmentations(self, chunk: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of one chunk with their scores, best first.

        The search starts at the end.  The priority of a partial path is its own score plus the
        forward score of the place it has reached, the exact best that can still be added.  Of equal
        priorities the newest path goes on first, or ever more paths would tie in runs of one letter.
        """
        ends = self._edges(chunk)
        forward = _viterbi(ends)[0]
        found: list[tuple[float, tuple[int, ...]]] = []
        queue, order = [(-forward[-1], 0, len(chunk), 0.0, None)], 0
        while queue and len(found) < n:
            _, _, at, score, path = heapq.heappop(queue)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((score, tuple(ids)))
                continue
            for start, gain, piece in ends[at]:
                order -= 1
                heapq.heappush(queue, (-round(score + gain + forward[start], 9), order, start, score + gain, (piece, path)))
        return found

    def _split(self, text: str) -> list[str]:
        """The chunks of a text; an empty one stands for a blank sign that the text itself holds."""
        if BLANK not in text:
            return self.chunks.findall(BLANK + text.replace(" ", BLANK))
        out = []
        for k, part in enumerate(text.split(BLANK)):
            out += [""] * (k > 0) + self.chunks.findall((BLANK if not k else "") + part.replace(" ", BLANK))
        return out

    def encode(self, texts: list[str | None], n: int = 1) -> list[tuple[np.ndarray, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]]:
        """For each text the ids of its best segmentation, and score and changes of the ``n`` best ones.

        A change (at, size, ids) puts ``ids`` in the place of ``size`` ids of the best segmentation from
        index ``at`` on; the first entry has none.  A text with fewer segmentations gets fewer.  Null and
        empty texts have no pieces and score 0.
        """
        if len(self._index) > _REMEMBERED:
            self._forget()
        split = [self._split(t) if t else [] for t in texts]
        numbers = [np.fromiter(map(self._index.__getitem__, chunks), np.int64, len(chunks)) for chunks in split]
        if self._index.new:
            self._learn(self._index.new)
            self._index.new = []
        out = []
        for chunks, at in zip(split, numbers):
            size = self._size[at]
            first = np.cumsum(size) - size
            ids = self._ids[np.repeat(self._begin[at] - first, size) + np.arange(size.sum())]
            best = [(float(self._best[at].sum()), [])]
            if n > 1 and len(at):
                best = self._others(chunks, at, first, n, best[0][0])
            out.append((ids, best))
        return out

    def _others(self, chunks: list[str], at: np.ndarray, first: np.ndarray, n: int, score: float) -> list:
        # Whatever the n best change lies in the n - 1 chunks whose second choice costs least.
        gap = self._gap[at]
        near = np.argpartition(gap, n - 2)[:n - 1] if len(gap) >= n else np.arange(len(gap))
        choices: list[tuple[float, list]] = [(0.0, [])]
        for k in sorted(int(k) for k in near if gap[k] < np.inf):
            found = self._ranked.get((chunks[k], n))
            if found is None:
                found = self._ranked[chunks[k], n] = self.segmentations(chunks[k], n)
            # Of segmentations that tie for the best score, the text has the one that was remembered.
            size = int(self._size[at[k]])
            chosen = tuple(self._ids[self._begin[at[k]]:][:size].tolist())
            change = [(0.0, [])] + [(max(0.0, found[0][0] - s), [(int(first[k]), size, ids)]) for s, ids in found if ids != chosen][:n - 1]
            choices = heapq.nsmallest(n, ((loss + more, made + [*swap]) for loss, made in choices for more, swap in change), key=lambda c: c[0])
        return [(score - loss, made) for loss, made in choices]

    def decode(self, ids) -> str:
        """The text of a sequence of ids, exactly as it was encoded."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def _viterbi(ends: list[list[Edge]]) -> tuple[list[float], list[Edge | None], float]:
    """Best score to reach each place, the last piece on that way, and the loss of the second best path.

    Of equal scores the one with the shortest last piece counts, as everywhere.
    """
    forward, last, gap = [0.0], [None], [float("inf")]
    for edges in ends[1:]:
        ranked = heapq.nlargest(2, ((forward[e[0]] + e[1], e[0], k) for k, e in enumerate(edges)))
        edge = edges[ranked[0][2]]
        forward.append(ranked[0][0])
        last.append(edge)
        gap.append(min(gap[edge[0]], ranked[0][0] - ranked[1][0] if len(ranked) > 1 else float("inf")))
    return forward, last, gap[-1]


_coders: dict[int, PieceCoder] = {}


def encode_documents(docs: DataFrame, vocabulary: list[tuple[str, float]], n: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its segmentations and whether decoding restores it.

    Returns doc_id, n_pieces, pieces (ids of the best segmentation), ranked (the ``n`` best, each with
    its score and the changes that turn the best one into it) and restored (whether the best one
    decodes to the text, byte by byte).  A null text counts as empty and has no pieces.  Whole texts
    are encoded; repeated rows are encoded each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    change = pa.struct([("at", pa.int32()), ("size", pa.int32()), ("pieces", pa.list_(pa.int32()))])
    ranked = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tuple(shared.value[-1000:]))
        coder = _coders.get(key) or _coders.setdefault(key, PieceCoder(shared.value))
        for batch in batches:
            sizes = np.cumsum([len(t.as_py() or "") if t.is_valid else 0 for t in batch.column(1)])
            cuts = np.flatnonzero(np.diff(sizes // _GROUP_CHARS)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                texts = batch.column(1).slice(a, b - a).to_pylist()
                found = coder.encode(texts, n)
                lengths = [len(ids) for ids, _ in found]
                flat = np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in found)])
                pieces = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(flat, pa.int32()))
                best = [[{"score": s, "changes": [dict(zip(("at", "size", "pieces"), c)) for c in made]} for s, made in r] for _, r in found]
                restored = [coder.decode(ids.tolist()) == (t or "") for (ids, _), t in zip(found, texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(lengths, pa.int32()), pieces,
                                                  pa.array(best, ranked), pa.array(restored, pa.bool_())],
                                                 ["doc_id", "n_pieces", "pieces", "ranked", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_pieces int, pieces array<int>, "
             "ranked array<struct<score double, changes array<struct<at int, size int, pieces array<int>>>>>, restored boolean")
