"""All ways to cut words into the pieces of a fixed subword vocabulary.

The edges of the lattice, one for each place where a piece fits, are found for
many words at once by hashes; recursions then run over the edges in order of
their end, for all words side by side.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

import numpy as np

from orderlake.llm.words import U64, mix, range_hashes, running_sums

SPACE = np.frombuffer("▁".encode(), np.uint8)  # stands for the space before a word
FILTER_BITS = 20


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Vocabulary:
    keys: np.ndarray  # sorted hashes of the pieces' bytes
    ids: np.ndarray
    weights: np.ndarray  # natural log probability of each piece, in the order of keys
    end: float  # natural log probability of the end of a text
    longest: int
    filter: np.ndarray


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The pieces of a SentencePiece model file with weights from its scores.

    The scores of a merge-based file are ranks, not probabilities; a piece of
    rank r then weighs as 1 / (r + 10), as word frequencies fall.  Single bytes
    stand for all characters without a piece."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or default_vocabulary())
    texts, ids, scores = [], [], []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_control(i) or model.is_unknown(i) or set(piece) == {"▁"} and len(piece) > 1:
            continue
        texts.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.encode())
        ids.append(i)
        scores.append(-40_000.0 if model.is_byte(i) else model.get_score(i))
    scores = np.array(scores)
    weights = -np.log(10 - scores) if scores.max() - scores.min() > 1000 else scores
    data = np.frombuffer(b"".join(texts), np.uint8)
    stop = np.cumsum([len(t) for t in texts])
    keys = range_hashes(data, np.r_[0, stop[:-1]], stop)
    # A one-byte character has a piece of its own and one as a byte; the first is used.
    order = np.lexsort((-weights, keys))
    order = order[np.r_[True, keys[order][1:] != keys[order][:-1]]]
    weights = weights[order]
    end = float(np.log(1e-3))
    weights -= np.log(np.exp(weights).sum()) - np.log1p(-np.exp(end))
    known = np.zeros(1 << FILTER_BITS, bool)
    known[(keys >> U64(64 - FILTER_BITS)).astype(np.int64)] = True
    return Vocabulary(keys[order], np.array(ids)[order], weights, end, max(map(len, texts)), known)


def piece_bytes(path: str | None = None) -> list[bytes]:
    """The bytes that each id stands for; control ids stand for none."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or default_vocabulary())
    pieces = ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    return [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i) else p.encode() for i, p in pieces]


@dataclass(frozen=True)
class Lattice:
    first: np.ndarray  # node where each word starts; a word of n bytes has n + 1 nodes
    last: np.ndarray
    source: np.ndarray  # edges, sorted by the place of their end within the word
    target: np.ndarray
    piece: np.ndarray  # index into the vocabulary
    steps: np.ndarray  # borders between the places among the edges
    nodes: int


def lattice(data: np.ndarray, start: np.ndarray, end: np.ndarray, words: Vocabulary) -> Lattice:
    """The lattice of the byte strings ``data[start:end]``, which follow one another."""
    n = len(data)
    number = np.repeat(np.arange(len(start)), end - start)
    left = end[number] - np.arange(n)
    sums, factors = running_sums(data)
    found = []
    at = np.arange(n)
    for size in range(1, words.longest + 1):
        at = at[left[at] >= size]
        if not len(at):
            break
        key = mix((sums[at + size] - sums[at]) * factors[at])
        likely = np.flatnonzero(words.filter[(key >> U64(64 - FILTER_BITS)).astype(np.int64)])
        piece = np.minimum(np.searchsorted(words.keys, key[likely]), len(words.keys) - 1)
        right = words.keys[piece] == key[likely]
        found.append((at[likely[right]], np.full(right.sum(), size), piece[right]))
    source, size, piece = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(3))
    place = source + size - start[number[source]] if len(source) else source
    shift = number[source] if len(source) else source
    order = np.lexsort((source + size, place))
    place = place[order]
    steps = np.r_[np.flatnonzero(np.r_[True, place[1:] != place[:-1]]), len(place)] if len(place) else np.zeros(1, np.int64)
    words_before = np.arange(len(start))
    return Lattice(start + words_before, end + words_before, (source + shift)[order], (source + size + shift)[order], piece[order], steps, n + len(start))


def log_likelihoods(graph: Lattice, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of the summed probability of all ways to each node, and to each word's end."""
    ahead = np.full(graph.nodes, -np.inf)
    ahead[graph.first] = 0
    for a, b in zip(graph.steps[:-1], graph.steps[1:]):
        target = graph.target[a:b]
        group = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
        ahead[target[group]] = np.logaddexp.reduceat(ahead[graph.source[a:b]] + weights[graph.piece[a:b]], group)
    return ahead, ahead[graph.last]


def expected_pieces(graph: Lattice, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece in words that occur ``counts`` times."""
    ahead, _ = log_likelihoods(graph, weights)
    # Each edge hands back its share of the uses that reach its end.
    uses = np.zeros(graph.nodes)
    uses[graph.last] = counts
    out = np.zeros(len(weights))
    for a, b in zip(graph.steps[-2::-1], graph.steps[:0:-1]):
        source, target, piece = graph.source[a:b], graph.target[a:b], graph.piece[a:b]
        share = uses[target] * np.exp(ahead[source] + weights[piece] - ahead[target])
        np.add.at(out, piece, share)
        np.add.at(uses, source, share)
    return out


def reweighted(words: Vocabulary, uses: np.ndarray, ends: float, prior: float = 1.0) -> Vocabulary:
    """The vocabulary with weights from expected uses and from ``prior`` uses
    that are spread as the present weights are."""
    total = uses.sum() + ends + prior * len(uses)
    weights = np.log((uses + prior * len(uses) * np.exp(words.weights)) / total)
    return replace(words, weights=weights, end=float(np.log((ends + prior * len(uses) * np.exp(words.end)) / total)))
