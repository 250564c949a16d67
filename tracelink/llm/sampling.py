"""Sampled SentencePiece segmentations without replacement, and decoding them.

A text can be cut into pieces in very many ways. Training on several of them
makes a model robust, and drawing them without replacement wastes no sample on
a repetition. Every segmentation gets its log-probability plus Gumbel noise,
and the best k are the sample. A best-first search finds them without listing
the rest: a set of segmentations carries the noisy value of its best member as
an exact bound, the set with the best bound is opened, its best member is
emitted, and what is left of it is split at the first word that differs.
"""

from __future__ import annotations

import heapq
import math
import random
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tracelink.llm.tables import corpus_table, file_bytes

SAMPLES = 3
SPACE_MARK = "▁"
#: Powers below 1 flatten the piece probabilities, so that samples differ from the best segmentation.
FLATTENING = 0.3
#: Lattices are built anew once those of the words seen have this many edges.
REMEMBERED_EDGES = 2_000_000
#: Shares are rounded to this many steps, so that a node's number does not change how they compare.
SHARE_STEPS = 2.0**30
#: Bytes of characters without a piece stand as code points from here on, which no valid text has.
BYTE_MARK = 0xDC00
#: A share of segmentations this small counts as none left.
USED_UP = 1e-9


def log_inclusion(above: float) -> float:
    """The log-chance that a segmentation is drawn, from its log-probability above the first value not drawn."""
    return above if above < -30 else math.log(-math.expm1(-math.exp(min(700.0, above))))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _uniform(seeds: np.ndarray, *counters: np.ndarray | int) -> np.ndarray:
    """Numbers from 0 to 1 that depend on the seeds and counters alone, not on what is drawn together."""
    for counter in counters:
        seeds = _mix(seeds + np.atleast_1d(counter + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (seeds >> np.uint64(11)) * 2.0**-53


class Segmenter:
    """Draws segmentations under piece probabilities that fall with the rank of a piece (Zipf's law).

    The lattices of all words seen lie in flat arrays. A node is a place in a
    word, and its edges are the pieces that start there; ``cumulative`` holds
    the node's number plus the running share of its edges, so that one sorted
    search moves any number of words on by a piece.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = processor = SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(processor.get_piece_size()) if not (processor.is_control(i) or processor.is_unknown(i))]
        usable.sort(key=lambda i: (-processor.get_score(i), i))
        total = math.log(sum(1 / (rank + 1) for rank in range(len(usable))))
        self.score = np.zeros(processor.get_piece_size())
        self.score[usable] = [FLATTENING * (-math.log(rank + 1) - total) for rank in range(len(usable))]
        self.pieces = {processor.id_to_piece(i): i for i in usable if not processor.is_byte(i)}
        in_bytes = {chr(BYTE_MARK + int(processor.id_to_piece(i)[1:-1], 16)): i for i in usable if processor.is_byte(i)}
        if len(in_bytes) < 256:
            raise ValueError("the model has no pieces for single bytes, so some characters cannot be written")
        # A prefix tree over the pieces: (node, character) leads to the next node, and a node may complete a piece.
        tree: dict[int, int] = {}
        ends = {}
        for piece, i in (self.pieces | in_bytes).items():
            node = 0
            for c in piece:
                node = tree.setdefault(node << 21 | ord(c), len(tree) + 1)
            ends[node] = i
        steps = np.array(sorted(tree.items()), np.int64)
        self.tree_key, self.tree_next = steps[:, 0].copy(), steps[:, 1].copy()
        self.tree_piece = np.full(len(tree) + 1, -1)
        self.tree_piece[list(ends)] = list(ends.values())
        self.forget()

    def forget(self) -> None:
        self.first_node: dict[str, int] = {}
        self.cumulative, self.log_share = array("d"), array("d")
        self.piece, self.target, self.edges_end = array("i"), array("q"), array("q")

    def add_words(self, words: list[str]) -> None:
        """Append the lattices of ``words``. Characters without a piece of their own are spelled in bytes."""
        if not words:
            return
        unknown = {ord(c): "".join(chr(BYTE_MARK + b) for b in c.encode()) for c in set("".join(words)).difference(self.pieces)}
        spelled = [w.translate(unknown) for w in words] if unknown else words
        codes = np.frombuffer("\0".join([*spelled, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        start, piece, end = self._edges(codes)
        breaks = np.flatnonzero(codes == 0)
        to_go = np.repeat(breaks, np.diff(breaks, prepend=-1)) - np.arange(len(codes))
        # The mass of all ways from a place to the end of its word, from the last characters backwards.
        ahead, log_share = np.zeros(len(codes)), np.zeros(len(start))
        order = np.argsort(to_go[start], kind="stable")
        for edges in np.split(order, np.flatnonzero(np.diff(to_go[start][order])) + 1):
            at, mass = start[edges], self.score[piece[edges]] + ahead[end[edges]]
            first = np.flatnonzero(np.diff(at, prepend=-1))
            ahead[at[first]] = np.logaddexp.reduceat(mass, first)
            log_share[edges] = mass - ahead[at]
        count = np.bincount(start, minlength=len(codes))
        running, rank = np.exp(log_share), np.arange(len(start)) - (np.cumsum(count) - count)[start]
        for r in range(1, rank.max() + 1):
            later = np.flatnonzero(rank == r)
            running[later] += running[later - 1]
        base = len(self.edges_end)
        ends = len(self.piece) + np.cumsum(count)
        self.cumulative.frombytes((base + start + np.minimum(np.round(running * SHARE_STEPS) / SHARE_STEPS, 1.0)).tobytes())
        self.log_share.frombytes(log_share.tobytes())
        self.piece.frombytes(piece.astype(np.int32).tobytes())
        self.target.frombytes(np.where(codes[end] == 0, -1, base + end).tobytes())
        self.edges_end.frombytes(ends.tobytes())
        self.first_node.update(zip(words, (base + np.append(0, breaks[:-1] + 1)).tolist()))

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, piece and end of every piece in ``codes``, where 0 ends a word; in the order of starts, then ends."""
        at, found, depth = np.flatnonzero(codes), [], 0
        node = np.zeros(len(at), np.int64)
        while len(at):
            key = node << 21 | codes[at + depth]
            step = np.minimum(np.searchsorted(self.tree_key, key), len(self.tree_key) - 1)
            alive = self.tree_key[step] == key
            at, node, depth = at[alive], self.tree_next[step[alive]], depth + 1
            piece = self.tree_piece[node]
            found.append(np.stack([at, piece, at + depth])[:, piece >= 0])
        start, piece, end = np.concatenate(found, axis=1)
        order = np.argsort(start, kind="stable")
        return start[order], piece[order], end[order]

    def draw(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A segmentation of each word by its probability: all ids in order, ids per word, log-probability per word."""
        cumulative, log_share, piece, target, end = map(
            np.asarray, (self.cumulative, self.log_share, self.piece, self.target, self.edges_end)
        )
        log_p, active, step = np.zeros(len(nodes)), np.arange(len(nodes)), 0
        words, ids = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        while len(active):
            at = np.floor(_uniform(seeds[active], step) * SHARE_STEPS) / SHARE_STEPS
            edge = np.searchsorted(cumulative, nodes + at, side="right")
            edge = np.minimum(edge, end[nodes] - 1)
            words.append(active)
            ids.append(piece[edge])
            log_p[active] += log_share[edge]
            nodes = target[edge]
            active, nodes, step = active[nodes >= 0], nodes[nodes >= 0], step + 1
        word = np.concatenate(words)
        return np.concatenate(ids)[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(log_p)), log_p

    def draw_other(self, word: str, barred: dict[tuple[int, ...], float], rng: random.Random) -> tuple[tuple[int, ...], float]:
        """One segmentation of a word by its probability, given that it is none of the ``barred`` ones."""
        node, ids, log_p = self.first_node[word], (), 0.0
        while node >= 0:
            edges = range(self.edges_end[node - 1] if node else 0, self.edges_end[node])
            shares = {self.piece[e]: math.exp(self.log_share[e]) for e in edges}
            least = {piece: share * USED_UP / 10 for piece, share in shares.items()}
            for way, way_p in barred.items():  # take away what the barred ways have of each edge
                shares[way[len(ids)]] -= math.exp(way_p - log_p)
            edge = rng.choices(edges, [s if s > least[p] else 0.0 for p, s in shares.items()])[0] if len(edges) > 1 else edges[0]
            ids += (self.piece[edge],)
            log_p += self.log_share[edge]
            node = self.target[edge]
            barred = {w: p for w, p in barred.items() if w[: len(ids)] == ids}
        return ids, log_p

    def sample(self, texts: list[str], count: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to ``count`` different segmentations per text: ids, log-probability, and the log-chance of being in the sample.

        The searches of all texts advance together, one sample a pass.
        """
        if len(self.piece) > REMEMBERED_EDGES:
            self.forget()
        words = [re.findall(f"{SPACE_MARK}+[^{SPACE_MARK}]*", SPACE_MARK + t.replace(" ", SPACE_MARK)) if t else [] for t in texts]
        self.add_words(list({w for found in words for w in found}.difference(self.first_node)))
        sizes = np.array([len(w) for w in words], np.int64)
        nodes = np.fromiter((self.first_node[w] for found in words for w in found), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(nodes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        text_seeds = np.array(seeds, np.uint64)
        rngs = [random.Random(seed) for seed in seeds]
        # Sets of segmentations: the bound, a sample to take the words before the first free one from, that word's place,
        # and what it may not be.
        heaps: list[list[tuple]] = [[(math.log(rng.expovariate(1)), 0, None, -1, {})] if t else [] for rng, t in zip(rngs, texts)]
        out: list[list[tuple]] = [[] for _ in texts]
        for turn in range(count):
            opened = {i: heapq.heappop(heap) for i, heap in enumerate(heaps) if heap}
            start = np.full(len(texts), len(nodes))
            start[list(opened)] = [item[3] for item in opened.values()]
            fresh = np.flatnonzero(place > start[owner])
            draw_number = place[fresh].astype(np.uint64) * np.uint64(count) + np.uint64(turn)
            drawn, lengths, logs = self.draw(nodes[fresh], _mix(text_seeds[owner[fresh]] + _mix(draw_number)))
            ends, word_at, id_at = np.append(0, np.cumsum(lengths)), 0, 0
            for i, (bound, _, parent, at, barred) in opened.items():
                upto = word_at + len(words[i]) - at - 1
                ids, length, log_p = drawn[id_at : ends[upto]], lengths[word_at:upto], logs[word_at:upto]
                word_at, id_at = upto, ends[upto]
                if parent:
                    other, other_p = self.draw_other(words[i][at], barred, rngs[i])
                    ids = np.concatenate([parent[0][: parent[1][:at].sum()], np.array(other, np.int32), ids])
                    length = np.concatenate([parent[1][:at], [len(other)], length])
                    log_p = np.concatenate([parent[2][:at], [other_p], log_p])
                one = ids, length, log_p
                out[i].append(one)
                # What is left of the set, split at the first word that differs from this sample.
                at = max(at, 0)
                free = -np.expm1(log_p[at:])
                free[0] -= sum(map(math.exp, barred.values()))
                split = np.flatnonzero(free > USED_UP)
                # Gumbel noise on the mass of each part, given that it stays below the bound of the whole.
                mass = (np.cumsum(log_p) - log_p)[at:][split] + np.log(free[split])
                noise = -np.log1p(-_uniform(text_seeds[i : i + 1], turn, split))
                values = np.log(np.exp(np.minimum(700.0, mass + bound)) + noise) - mass
                for k in np.argsort(values, kind="stable")[: count - turn].tolist():
                    word = at + int(split[k])
                    start_id = int(length[:word].sum())
                    way = tuple(ids[start_id : start_id + int(length[word])].tolist())
                    taken = (barred if word == at else {}) | {way: float(log_p[word])}
                    heapq.heappush(heaps[i], (float(values[k]), turn * count + k + 1, one, word, taken))
        found = []
        for text, samples, heap in zip(texts, out, heaps):
            limit = -heap[0][0] if heap else -math.inf
            sums = [(ids, float(log_p.sum())) for ids, _, log_p in samples]
            found.append([(ids, s, log_inclusion(s - limit)) for ids, s in sums] if text else [(np.empty(0, np.int32), 0.0, 0.0)])
        return found


@lru_cache(maxsize=2)
def _segmenter(model: bytes) -> Segmenter:
    return Segmenter(model)


def sample_segmentations(rows: DataFrame, key: list[str], model: bytes, count: int = SAMPLES) -> DataFrame:
    """Up to ``count`` different segmentations per row of ``rows`` (key columns, text).

    Adds sample (from 0), ids, log_prob, log_inclusion (the log-chance of being drawn)
    and restored (whether the ids decode to the text). The draw depends on the
    key alone, so it is the same in every run. A null or empty text has one
    segmentation, without ids. Rows with equal keys and texts get equal samples.
    """
    rows = rows.select(*key, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):  # a batch of texts grows by the samples
                batch = whole.slice(at, 500)
                keys = list(zip(*(batch.column(k).to_pylist() for k in key)))
                texts = [text or "" for text in batch.column("text").to_pylist()]
                seeds = [xxhash.xxh3_64_intdigest(repr(k)) for k in keys]
                source, samples = [], []
                for i, drawn in enumerate(segmenter.sample(texts, count, seeds)):
                    for n, (ids, log_p, chance) in enumerate(drawn):
                        source.append(i)
                        samples.append((n, ids, log_p, chance, segmenter.processor.decode(ids.tolist()) == texts[i] if len(ids) else not texts[i]))
                types = [pa.int32(), pa.list_(pa.int32()), pa.float64(), pa.float64(), pa.bool_()]
                columns = [batch.column(k).take(pa.array(source, pa.int64())) for k in key]
                columns += [pa.array(c, t) for c, t in zip(zip(*samples), types)]
                yield pa.RecordBatch.from_arrays(columns, [*key, "sample", "ids", "log_prob", "log_inclusion", "restored"])

    schema = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in key)
    return rows.mapInArrow(run, f"{schema}, sample int, ids array<int>, log_prob double, log_inclusion double, restored boolean")


def sampled_segmentations(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Three segmentations of every conversation turn, for fine-tuning on varied tokens."""
    turns = corpus_table(spark, data_dir, "conversations")
    return sample_segmentations(turns, ["conv_id", "turn"], file_bytes(model_path, "piece_bpe_32k.model"))
