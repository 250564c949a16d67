"""Secrets in texts: known forms by pattern, and others by the format that known ones have.

Patterns find assignments to words like ``password``, access keys and long hex
strings. What they find are labelled examples, from which one automaton per kind
is inferred. The examples form a prefix tree with counts. States of the tree
are merged if their symbols are spread alike, as far as the counts can tell,
until a small automaton with probabilities is left. Another automaton is
inferred from the other long strings of the texts. A string is taken for a
secret if a credential automaton makes it more likely than that one.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm.tables import corpus_table, saved

#: kind: pattern, group with the secret, its least length. Spans cover whole matches.
PATTERNS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        2, 8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
LEARNED = "learned"
KINDS = [*PATTERNS, LEARNED]
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
EXAMPLES = 1000
EXAMPLE_CHARS = 128
SIGNIFICANCE = 0.05
SYMBOLS = 67  # characters of LONG_STRING, the dot and the end
SPAN = "struct<kind:string,start:int,end:int>"
FOUND = f"doc_id long, spans array<{SPAN}>, secrets array<struct<kind:string,text:string>>, others array<struct<start:int,text:string>>"


class Automaton:
    """A deterministic automaton with counts, inferred from examples by merging states of their prefix tree."""

    def __init__(self, examples: Iterable[str], significance: float = SIGNIFICANCE):
        self.bound = math.sqrt(0.5 * math.log(2 / significance))
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]  # per symbol; the empty one is the end
        for text in examples:
            state = 0
            for c in text:
                self.seen[state][c] = self.seen[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.seen.append({})
                state = self.next[state][c]
            self.seen[state][""] = self.seen[state].get("", 0) + 1
        self._merge_states()
        self.total = [sum(s.values()) for s in self.seen]

    def _merge_states(self) -> None:
        """Go through the tree from its root; each state joins the most similar kept one if they are compatible, or is kept."""
        kept, waiting = [0], deque((0, c) for c in self.next[0])
        while waiting:
            parent, symbol = waiting.popleft()
            state = self.next[parent][symbol]
            if state in kept:
                continue
            apart = {k: self._distance(k, state) for k in kept}
            match = min((k for k in kept if apart[k] is not None), key=apart.get, default=None)
            if match is None:
                kept.append(state)
                waiting.extend((state, c) for c in self.next[state])
            else:
                self.next[parent][symbol] = match
                waiting.extend(self._fold(match, state, set(kept)))

    def _distance(self, a: int, b: int) -> float | None:
        """How differently symbols are spread in a state and a subtree, in all; None if counts this large rule out chance."""
        pairs, distance = [(a, b)], 0.0
        while pairs:
            a, b = pairs.pop()
            seen_a, seen_b = self.seen[a], self.seen[b]
            n_a, n_b = sum(seen_a.values()), sum(seen_b.values())
            bound = self.bound * (n_a**-0.5 + n_b**-0.5)
            gaps = [abs(seen_a.get(c, 0) / n_a - k / n_b) for c, k in seen_b.items()]
            if max(gaps) > bound or any(k / n_a > bound for c, k in seen_a.items() if c not in seen_b):
                return None
            distance += n_b * sum(gaps)
            distance += sum(self.seen[t][c] for c0, t in self.next[b].items() if c0 not in self.next[a] for c in self.seen[t])
            pairs += [(self.next[a][c], t) for c, t in self.next[b].items() if c in self.next[a]]
        return distance

    def _fold(self, into: int, tree: int, kept: set[int]) -> list[tuple[int, str]]:
        """Add the counts of a subtree to the states on its ways from ``into``; returns the new ways out of kept states."""
        new, pairs = [], [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            for c, k in self.seen[b].items():
                self.seen[a][c] = self.seen[a].get(c, 0) + k
            for c, t in self.next[b].items():
                if c in self.next[a]:
                    pairs.append((self.next[a][c], t))
                else:
                    self.next[a][c] = t
                    if a in kept:
                        new.append((a, c))
        return new

    def bits(self, text: str) -> float:
        """How many bits the automaton needs for ``text``; symbols not seen in a state are possible, but rare."""
        state, bits = 0, 0.0
        for c in text:
            bits -= math.log2((self.seen[state].get(c, 0) + 0.1) / (self.total[state] + 0.1 * SYMBOLS))
            state = self.next[state].get(c, state)
        return bits - math.log2((self.seen[state].get("", 0) + 0.1) / (self.total[state] + 0.1 * SYMBOLS))


def known_secrets(docs: DataFrame) -> DataFrame:
    """Spans that the patterns match in ``docs`` (doc_id, text), their secrets, and the other long strings."""

    def scan(text: str) -> tuple[list, list, list]:
        spans, secrets = [], []
        for kind, (pattern, group, least) in PATTERNS.items():
            for m in pattern.finditer(text):
                if len(m[group]) >= least:
                    spans.append((m.start(), KINDS.index(kind), m.end()))
                    secrets.append({"kind": kind, "text": m[group]})
        spans.sort()
        others, i, reach = [], 0, 0
        for m in LONG_STRING.finditer(text):
            while i < len(spans) and spans[i][0] < m.end():
                reach, i = max(reach, spans[i][2]), i + 1
            if reach <= m.start() and not m[0].isdigit():  # digits alone are numbers of other kinds
                others.append({"start": m.start(), "text": m[0]})
        return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans], secrets, others

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        secret, other = pa.struct([("kind", pa.string()), ("text", pa.string())]), pa.struct([("start", pa.int32()), ("text", pa.string())])
        for batch in batches:
            found = [scan(text or "") for text in batch.column("text").to_pylist()]
            columns = [pa.array([f[i] for f in found], pa.list_(t)) for i, t in enumerate((span, secret, other))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "spans", "secrets", "others"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND)


def learn_formats(found: DataFrame, examples: int = EXAMPLES) -> dict[str, Automaton]:
    """One automaton per kind of secret and one for other strings, each from at most ``examples`` different strings.

    The strings are chosen by a hash from all of ``found``; those longer than EXAMPLE_CHARS are not learned from.
    """
    secrets = found.select(F.explode("secrets").alias("s")).select("s.kind", "s.text")
    others = found.select(F.explode("others").alias("s")).select(F.lit("").alias("kind"), "s.text")
    strings = secrets.unionByName(others).where(F.length("text") <= EXAMPLE_CHARS).distinct()
    strings = saved(strings, "secret-examples")
    chosen = {}
    for kind in [*PATTERNS, ""]:
        rows = strings.where(F.col("kind") == kind).orderBy(F.xxhash64("text"), "text").limit(examples).collect()
        if rows:
            chosen[kind] = Automaton(r.text for r in rows)
    return chosen


def find_secrets(docs: DataFrame, examples: int = EXAMPLES, margin: float = 0.0) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in characters, by start) for each row of ``docs`` (doc_id, text).

    Kinds are those of PATTERNS, and ``learned`` for strings found by their
    format alone. A null or empty text has no spans, an empty table gives an
    empty result, and texts are searched whole. Without any known secret in
    ``docs`` there is no format to learn, and only the patterns count. With a
    ``margin``, a credential format must be likelier by so many bits per
    character. Other columns are not looked at.
    """
    found = saved(known_secrets(docs), "known-secrets")
    formats = learn_formats(found, examples)
    plain = formats.pop("", None)

    def likely(text: str) -> bool:
        limit = plain.bits(text) - margin * len(text)
        return any(a.bits(text) < limit for a in formats.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = [
                [{"kind": LEARNED, "start": o["start"], "end": o["start"] + len(o["text"])} for o in others if likely(o["text"])]
                for others in batch.column("others").to_pylist()
            ]
            both = [sorted(a + b, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for a, b in zip(batch.column("spans").to_pylist(), added)]
            spans = pa.array(both, batch.schema.field("spans").type)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])

    rows = found.select("doc_id", "spans", "others")
    if plain is None or not formats:
        return rows.drop("others")
    return rows.mapInArrow(run, f"doc_id long, spans array<{SPAN}>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the documents table: counts per known kind, a digest of the known spans, and all spans."""
    rows = find_secrets(corpus_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != LEARNED)
    return rows.select("doc_id", *map(count, PATTERNS), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
