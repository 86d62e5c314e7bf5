"""Word-piece counts of whole texts in time linear in their length.

Greedy longest-match splitting normally restarts after every piece. Here the
vocabulary is a byte trie whose nodes carry a failure link and the number of
pieces that are complete when the link is taken, so each byte moves the state
forward once and the count of pieces falls out without building any piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repolens.llm.words import Words, blocks, distinct, per_text, split_words

#: What the vocabulary writes in front of a word's first piece.
WORD_MARK = "▁".encode()


class Automaton(NamedTuple):
    """Trie edges sorted by ``node * 256 + byte``, failure links and pieces popped by them."""

    edges: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    pops: np.ndarray
    word_start: int


def sentencepiece_pieces(path: str) -> list[bytes]:
    """Ordinary pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = (model.is_unknown, model.is_control, model.is_byte, model.is_unused)
    return [model.id_to_piece(i).encode() for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    """The matching automaton of a vocabulary; every single byte and the word mark count as pieces too."""
    children: list[dict[int, int]] = [{}]
    is_piece = [False]
    for piece in {*pieces, WORD_MARK, *(bytes([b]) for b in range(256))} - {b""}:
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                is_piece.append(False)
            node = children[node][byte]
        is_piece[node] = True
    link, pops = np.zeros(len(children), np.int64), np.zeros(len(children), np.int64)
    level = [0]
    while level:
        below = []
        for parent in level:
            for byte, node in children[parent].items():
                below.append(node)
                if is_piece[node]:
                    pops[node] = 1
                    continue
                at, popped = link[parent], pops[parent]
                while byte not in children[at]:  # ends at the root, which has every byte
                    at, popped = link[at], popped + pops[at]
                link[node], pops[node] = children[at][byte], popped
        level = below
    edges = sorted((node * 256 + byte, to) for node, out in enumerate(children) for byte, to in out.items())
    keys, targets = np.array(edges, np.int64).T
    start = 0
    for byte in WORD_MARK:
        start = children[start][byte]
    return Automaton(np.ascontiguousarray(keys), np.ascontiguousarray(targets), link, pops, start)


def count_pieces(automaton: Automaton, words: Words, chosen: np.ndarray) -> np.ndarray:
    """Pieces of each chosen word; all words advance by one byte per step."""
    length = words.end[chosen] - words.start[chosen]
    order = np.argsort(-length, kind="stable")
    start, length = words.start[chosen][order], length[order]
    state = np.full(len(order), automaton.word_start)
    count = np.zeros(len(order), np.int64)
    going = len(order)
    for step in range(int(length[0]) if len(length) else 0):
        while length[going - 1] <= step:
            going = int(np.searchsorted(-length, -step, "left"))
        byte = words.data[start[:going] + step].astype(np.int64)
        todo = np.arange(going)
        while len(todo):
            wanted = state[todo] * 256 + byte[todo]
            edge = np.minimum(np.searchsorted(automaton.edges, wanted), len(automaton.edges) - 1)
            found = automaton.edges[edge] == wanted
            state[todo[found]] = automaton.targets[edge[found]]
            todo = todo[~found]
            count[todo] += automaton.pops[state[todo]]
            state[todo] = automaton.link[state[todo]]
    while state.any():
        count += automaton.pops[state]
        state = automaton.link[state]
    out = np.empty(len(order), np.int64)
    out[order] = count
    return out


def token_counts(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """One row per document: its words and the word pieces a greedy longest-match tokenizer makes of them.

    A word is a run of characters other than ASCII white space; its first piece
    carries the vocabulary's word mark. Bytes that no longer piece covers count
    one piece each. Empty and null texts have zero of both; a null ``doc_id``
    and repeated rows are returned as they are, and other columns are ignored.
    The vocabulary travels with the tasks, as a few arrays of its own size.
    """
    automaton = build_automaton(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_tokens = (np.zeros(len(batch), np.int64) for _ in range(2))
            for rows, data, at in blocks(batch.column(1)):
                words = split_words(data, at)
                example, number = distinct(words)
                n_words[rows] = np.diff(words.first)
                n_tokens[rows] = per_text(words, count_pieces(automaton, words, example)[number])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words), pa.array(n_tokens)], ["doc_id", "n_words", "n_tokens"]
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
