"""Secrets in whole texts, found by one automaton that runs all rules at once.

The rules' regular expressions are compiled together: position sets of the
joined expression become states by subset construction, equal states are merged
by minimisation, and the result is one transition array over byte classes.  A
pass over the bytes then tells, for every position, which rules can end there.
numpy runs many stretches of text side by side.  A stretch starts in the
automaton's first state; where the stretch before it ended in another one, it
is run again from there, so the outcome equals one pass from front to back.

A trigger's end is followed back to its start by an automaton of the reversed
trigger, and from there the rule's own automaton goes forward to the end of the
span.  Only bytes of spans and triggers are read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import slices, text_bytes


@dataclass(frozen=True)
class Rule:
    """A span is the longest match of ``pattern``, which takes ASCII only.  It counts
    when it has ``least`` characters or more after its ``lead``.

    The joint automaton looks for ``trigger``, with which every span of the rule
    begins.  One trigger can't lie within another that begins earlier.  Long counts
    stay out of triggers: counts of several rules that run at once would multiply
    the automaton's states."""

    kind: str
    pattern: str
    trigger: str
    lead: str = ""
    least: int = 0
    base: bool = False


_ASSIGNED = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?"""

RULES = (
    Rule("assign", _ASSIGNED + r"[A-Za-z0-9+/_.=-]+", _ASSIGNED + r"[A-Za-z0-9+/_.=-]", _ASSIGNED, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]", "", 20, True),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{24}", "", 24, True),
    # Formats that providers publish for their tokens and key files.
    Rule("repository", r"gh[opsur]_[A-Za-z0-9]{36,}", r"gh[opsur]_[A-Za-z0-9]"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", r"xox[abprs]-"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{24,}", r"[rs]k_live_"),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]"),
    Rule("keyfile", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"-----BEGIN "),
)


class _Positions:
    """Positions of an expression with the bytes they take and what follows."""

    def __init__(self) -> None:
        self.takes: list[frozenset[int]] = []
        self.follows: list[set[int]] = []

    def place(self, values: frozenset[int]) -> tuple[bool, set[int], set[int]]:
        self.takes.append(values)
        self.follows.append(set())
        return False, {len(self.takes) - 1}, {len(self.takes) - 1}

    def join(self, a: tuple, b: tuple) -> tuple:
        for p in a[2]:
            self.follows[p] |= b[1]
        return a[0] and b[0], a[1] | (b[1] if a[0] else set()), b[2] | (a[2] if b[0] else set())

    def items(self, parsed) -> tuple:
        out = (True, set(), set())
        for item in parsed:
            out = self.join(out, self.item(*item))
        return out

    def item(self, kind, value) -> tuple:
        """``(can be empty, first positions, last positions)`` of one part."""
        if kind is op.LITERAL:
            return self.place(frozenset([value]))
        if kind is op.IN:
            taken: set[int] = set()
            for k, v in value:
                taken |= {v} if k is op.LITERAL else set(range(v[0], v[1] + 1))
            return self.place(frozenset(taken))
        if kind is op.SUBPATTERN:
            return self.items(value[3])
        if kind is op.BRANCH:
            parts = [self.items(x) for x in value[1]]
            return any(p[0] for p in parts), set().union(*(p[1] for p in parts)), set().union(*(p[2] for p in parts))
        if kind is op.MAX_REPEAT:
            low, high, parsed = value
            out = (True, set(), set())
            for _ in range(low):
                out = self.join(out, self.items(parsed))
            if high is op.MAXREPEAT:
                more = self.items(parsed)
                for p in more[2]:
                    self.follows[p] |= more[1]
                return self.join(out, (True, *more[1:]))
            for _ in range(high - low):
                out = self.join(out, (True, *self.items(parsed)[1:]))
            return out
        raise ValueError(f"a scan rule can't use {kind}")


@dataclass(frozen=True)
class Automaton:
    classes: np.ndarray  # byte -> class
    moves: np.ndarray  # state * number of classes + class -> state * number of classes
    ends: np.ndarray  # state -> bits of the rules that end there

    @cached_property
    def _steps(self) -> tuple[bytes, list[int], list[int], int]:
        width = len(self.moves) // len(self.ends)
        rows = self.moves.reshape(-1, width)
        stuck = (rows == np.arange(len(rows))[:, None] * width).all(axis=1) & (self.ends == 0)
        dead = int(np.flatnonzero(stuck)[0]) * width if stuck.any() else -1
        return self.classes.tobytes(), self.moves.tolist(), self.ends.repeat(width).tolist(), dead

    def farthest(self, data: bytes, at: int, stop: int) -> int | None:
        """Where the longest match that begins at the border ``at`` ends.  It is
        read towards the border ``stop``, which may lie before ``at``."""
        classes, moves, ends, dead = self._steps
        state, found = 0, None
        step, behind = (1, 0) if stop >= at else (-1, 1)
        for i in range(at, stop, step):
            state = moves[state + classes[data[i - behind]]]
            if state == dead:
                break
            if ends[state]:
                found = i + step
        return found


def compile_rules(patterns: list[str], anywhere: bool = True, backward: bool = False) -> Automaton:
    """One minimal automaton that finds every pattern anywhere in a text, or only
    from where it starts to read; ``backward`` reads texts from their end."""
    positions, first, last = _Positions(), set(), []
    for pattern in patterns:
        _, begins, ends = positions.items(regex_parser.parse(pattern))
        first |= ends if backward else begins
        last.append(begins if backward else ends)
    if backward:
        before: list[set[int]] = [set() for _ in positions.follows]
        for p, after in enumerate(positions.follows):
            for q in after:
                before[q].add(p)
        positions.follows = before
    used = [tuple(i for i, t in enumerate(positions.takes) if byte in t) for byte in range(256)]
    kinds = {u: k for k, u in enumerate(dict.fromkeys(used))}
    taken = [frozenset(u) for u in kinds]
    start = frozenset() if anywhere else frozenset([-1])  # -1: nothing read yet
    names, todo, moves = {start: 0}, [start], []
    for state in todo:
        reach = set(first) if anywhere or state is start else set()
        reach = reach.union(*(positions.follows[p] for p in state if p >= 0))
        row = []
        for positions_of_class in taken:
            after = frozenset(reach & positions_of_class)
            if after not in names:
                names[after] = len(names)
                todo.append(after)
            row.append(names[after])
        moves.append(row)
    table = np.array(moves)
    ends = np.array([sum(1 << r for r, e in enumerate(last) if not e.isdisjoint(s)) for s in todo])
    # States stay together while they end the same rules and move to the same blocks.
    block, count = np.unique(ends, return_inverse=True)[1], 0
    while block.max() + 1 != count:
        count = block.max() + 1
        block = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
    keep = np.unique(block, return_index=True)[1]
    order = np.argsort(keep)  # the first state keeps number 0
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    width = len(taken)
    return Automaton(
        np.array([kinds[u] for u in used], np.uint8),
        (rank[block[table[keep[order]]]] * width).astype(np.int32).ravel(),
        ends[keep[order]],
    )


def rule_ends(machine: Automaton, data: np.ndarray, offsets: np.ndarray, steps: int = 512) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where rules end in the texts of ``data``, in order: the text, the border
    after the last byte and the bits of the rules."""
    width = len(machine.moves) // len(machine.ends)
    # A byte that no rule takes parts the texts; it leads every state to the first one.
    parting = machine.classes[0]
    n = len(data) + len(offsets) - 1
    lanes = -(-n // steps)
    tape = np.full(lanes * steps, parting, np.uint8)
    shift = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    tape[np.arange(len(data)) + shift] = machine.classes[data]
    tape = np.ascontiguousarray(tape.reshape(lanes, steps).T)
    entry, which = np.zeros(lanes, np.int32), np.arange(lanes)
    last = np.zeros(lanes, np.int32)
    hits: dict[int, np.ndarray] = {}
    ending = (machine.ends > 0).repeat(width)
    while len(which):
        state = entry[which]
        own = tape[:, which] if len(which) < lanes else tape
        hit = []
        for k in range(steps):
            state = machine.moves[state + own[k]]
            at = np.flatnonzero(ending[state])
            if len(at):
                hit.append(np.column_stack([which[at], np.full(len(at), k), state[at]]))
        last[which] = state
        for lane in which:
            hits.pop(int(lane), None)
        if hit:
            hit = np.concatenate(hit)
            hit = hit[np.argsort(hit[:, 0], kind="stable")]
            cut = np.flatnonzero(np.diff(hit[:, 0])) + 1
            hits |= {int(part[0, 0]): part for part in np.split(hit, cut)}
        before = np.r_[np.int32(0), last[:-1]]
        which = np.flatnonzero(before != entry)
        entry = before
    found = np.concatenate([hits[lane] for lane in sorted(hits)]) if hits else np.zeros((0, 3), int)
    at = found[:, 0] * steps + found[:, 1]
    text = np.searchsorted(offsets[:-1] + np.arange(len(offsets) - 1), at, side="right") - 1
    return text, at - text + 1, machine.ends[found[:, 2] // width]


class Scanner:
    """The joint automaton of the rules, and those that measure single spans."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.joint = compile_rules([r.trigger for r in rules])
        self.starts = [compile_rules([r.trigger], anywhere=False, backward=True) for r in rules]
        self.spans = [compile_rules([r.pattern], anywhere=False) for r in rules]
        self.leads = [compile_rules([r.lead], anywhere=False) if r.lead else None for r in rules]

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(text, start, rank of the rule, end)`` of all spans, as places in
        ``data``: per rule leftmost and without overlaps, in order."""
        text, end, bits = rule_ends(self.joint, data, offsets)
        held, found = data.tobytes() if len(text) else b"", []
        for k, rule in enumerate(self.rules):
            mine = np.flatnonzero(bits >> k & 1)
            ends, texts = end[mine], text[mine]
            i = done = 0
            while i < len(ends):
                t, at = int(texts[i]), int(ends[i])
                i += 1
                start = self.starts[k].farthest(held, at, max(done, int(offsets[t])))
                stop = None if start is None else self.spans[k].farthest(held, start, int(offsets[t + 1]))
                if stop is None:
                    continue
                lead = self.leads[k].farthest(held, start, stop) if self.leads[k] else start
                if stop - lead >= rule.least:
                    found.append((t, start, k, stop))
                done = stop
                i = max(i, int(np.searchsorted(ends, done, side="right")))
        return sorted(found)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _scanned(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[tuple[pa.RecordBatch, list[list[dict]]]]:
    """Slices of the batches, each with the spans of its ``text`` column."""
    scanner = Scanner(rules)
    for batch in batches:
        for a, b in slices(batch.column("text")):
            part = batch.slice(a, b - a)
            spans: list[list[dict]] = [[] for _ in range(b - a)]
            data, offsets = text_bytes(part.column("text"))
            found = scanner.scan(data, offsets)
            points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)] if found else None
            for t, start, k, end in found:
                zero = points[offsets[t]]
                spans[t].append({"kind": rules[k].kind, "start": int(points[start] - zero), "end": int(points[end] - zero)})
            yield part, spans


def masked(text: str, spans: list[dict]) -> str:
    """``text`` with each span replaced by its kind; overlapping spans count once."""
    out, done = [], 0
    for s in spans:
        if s["start"] >= done:
            out += [text[done : s["start"]], f"[{s['kind']}]"]
        done = max(done, s["end"])
    return "".join(out) + text[done:]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``: the secrets of each whole
    text with their kind and code points, end exclusive.  A null or empty text
    has none; equal rows get equal results; other columns are ignored."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, spans in _scanned(batches, rules):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(find, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows and columns of ``docs``, with each secret in ``text`` replaced
    by its kind in brackets.  Null texts stay null."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, spans in _scanned(batches, rules):
            if any(spans):
                at = part.schema.get_field_index("text")
                texts = [masked(t, s) if s else t for t, s in zip(part.column(at).to_pylist(), spans)]
                part = part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))
            yield part

    return docs.mapInArrow(mask, docs.schema)


def secret_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of the base
    spans and the list of all spans as ``kind:start:end``."""
    base = [r.kind for r in rules if r.base]

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs, rules).select(
        "doc_id",
        *map(number, base),
        F.sha2(written(F.filter("spans", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def secret_report_job(spark, source_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return secret_report(spark.read.parquet(f"{source_dir}/documents.parquet"))
