"""Forward filtering and backward sampling over the lattice of a SentencePiece vocabulary (Kudo, 2018).

Lattice nodes are the byte offsets of a text, and each matching piece is an edge. The forward pass sums the weights
of all paths to each node. The backward pass starts at the end and samples each edge in proportion to its share of
that sum, which samples a full segmentation with probability exactly proportional to its weight.

Every path passes through the cut nodes (nodes that no edge crosses), so they split the lattice into independent
spans. Processing is vectorised across spans, and the forward pass runs once per distinct word.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from candlemill.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    deduplicate_segments,
    mix64,
    concat_ranges,
    from_binary_array,
)

_SPACE = ord(" ")
# Switch from the vectorised forward pass to a scalar loop once at most this many spans remain.
_FEW_SPANS_THRESHOLD = 16


@dataclass(frozen=True)
class PieceVocabulary:
    """The vocabulary of a SentencePiece model with byte fallback, stored as arrays indexed by piece id.

    Texts are not normalised. A byte at which no piece ends falls back to its byte piece, as do the bytes of a literal
    U+2581, which SentencePiece uses for a space. Any byte sequence therefore round-trips losslessly.
    """

    spellings: pa.Array  # the bytes of each piece; empty for control ids
    sizes: np.ndarray
    log_probabilities: np.ndarray
    shorter: (
        np.ndarray
    )  # id of the longest piece that is a proper suffix of this one, or -1
    byte_ids: np.ndarray
    trie_steps: (
        pa.Array
    )  # transitions encoded as 256 * state + byte; entry i leads to state i + 1
    trie_pieces: np.ndarray  # id of the piece matched at each state, or -1

    @classmethod
    def load(cls, path: str) -> "PieceVocabulary":
        """Load a model file. BPE scores are merge ranks, so they are converted to probabilities using Zipf's law."""
        model = SentencePieceProcessor(model_file=path)
        all_ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_to_id = {
            model.id_to_piece(i).replace("▁", " ").encode(): i
            for i in all_ids
            if not any(f(i) for f in special_checks)
        }
        if not all(map(model.is_byte, byte_ids.tolist())) or any(
            b" " in piece.lstrip(b" ") for piece in piece_to_id
        ):
            raise ValueError(
                "The model needs byte fallback, and pieces that do not reach across the start of a word."
            )

        piece_bytes = [b""] * len(all_ids)
        suffix_ids = np.full(len(all_ids), -1, np.int32)
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        states = {b"": 0}
        for piece, piece_id in piece_to_id.items():
            piece_bytes[piece_id] = piece
            suffix_ids[piece_id] = next(
                (
                    piece_to_id[piece[i:]]
                    for i in range(1, len(piece))
                    if piece[i:] in piece_to_id
                ),
                -1,
            )
            for size in range(1, len(piece) + 1):
                states.setdefault(piece[:size], len(states))

        scores = np.array([model.get_score(piece_id) for piece_id in all_ids])
        if (scores == scores.round()).all():
            ranks = np.arange(1, len(piece_to_id) + 1)
            scores[list(piece_to_id.values())] = -np.log(ranks * np.sum(1 / ranks))
        scores[byte_ids] = scores[list(piece_to_id.values())].min()
        return cls(
            spellings=pa.array(piece_bytes, pa.large_binary()),
            sizes=np.array([len(piece) for piece in piece_bytes], np.int32),
            log_probabilities=scores,
            shorter=suffix_ids,
            byte_ids=byte_ids,
            trie_steps=pa.array(
                [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix],
                pa.int32(),
            ),
            trie_pieces=np.array(
                [piece_to_id.get(prefix, -1) for prefix in states], np.int32
            ),
        )

    def sample(
        self, texts: Sequence[bytes], seeds: np.ndarray, alpha: float
    ) -> pa.ListArray:
        """Sample one segmentation per text, weighted by its probability raised to the power ``alpha``.

        Random values are hashed from the text's unsigned seed and the byte offset, so other texts do not affect them.
        """
        prefixed_texts = [b" " + text if text else b"" for text in texts]
        content = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in prefixed_texts])
        is_word_start = np.append(
            (content == _SPACE) & (np.roll(content, 1) != _SPACE), True
        )
        is_word_start[text_offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        word_bytes, word_offsets, word_ids = deduplicate_segments(content, word_starts)
        lattice = _Lattice(self, word_bytes, word_offsets, alpha)

        # Sample each span once per occurrence of its word. ``shifts`` maps lattice nodes to offsets in ``content``.
        first_spans = np.searchsorted(lattice.cuts, word_offsets)
        span_counts = np.diff(first_spans)[word_ids]
        shifts = word_starts[:-1] - word_offsets[word_ids]
        rng_offsets = mix64(seeds).view(np.int64) - text_offsets[:-1]
        rng_offsets = (
            np.repeat(rng_offsets, np.diff(np.searchsorted(word_starts, text_offsets)))
            + shifts
        )
        nodes = lattice.cuts[concat_ranges(first_spans[word_ids], span_counts) + 1]
        shifts = np.repeat(shifts, span_counts)
        rng_offsets = np.repeat(rng_offsets, span_counts)

        piece_ending_at = np.full(len(content) + 1, -1, np.int32)
        while len(nodes):
            pieces = lattice.draw(
                nodes, (mix64((rng_offsets + nodes).view(np.uint64)) >> 11) * 2.0**-53
            )
            piece_ending_at[nodes + shifts] = pieces
            nodes = nodes - self.sizes[pieces]
            active = np.flatnonzero(lattice.spanned[nodes])
            nodes = nodes[active]
            shifts = shifts[active]
            rng_offsets = rng_offsets[active]
        ends = np.flatnonzero(piece_ending_at >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, text_offsets, "right").astype(np.int32),
            piece_ending_at[ends],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists, null ids and out-of-range ids decode to empty bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        piece_bytes = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.sizes)))
        )
        content, offsets = from_binary_array(piece_bytes, np.uint8)
        texts = to_binary_array(
            content,
            offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [text.removeprefix(b" ") for text in texts.to_pylist()], pa.binary()
        )


class _Lattice:
    """The forward-filtered lattice of concatenated distinct words.

    A node's incoming edges are the longest piece that ends there and each of its suffixes that is also a piece.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        word_bytes: np.ndarray,
        word_offsets: np.ndarray,
        alpha: float,
    ) -> None:
        self.vocabulary = vocabulary
        self.weights = alpha * vocabulary.log_probabilities
        self.longest = self._match(word_bytes, word_offsets)
        nodes = np.arange(len(word_bytes) + 1)
        min_edge_starts = np.minimum.accumulate(
            (nodes - vocabulary.sizes[self.longest])[:0:-1]
        )[::-1]
        self.spanned = np.append(min_edge_starts < nodes[:-1], False)
        self.cuts = np.flatnonzero(~self.spanned)
        # Forward scores: the log of the total weight of all paths from the start of a node's span. ``arriving`` treats
        # a cut node as the end of one span, and ``leaving`` treats it as the start of the next.
        self.arriving = np.zeros(len(nodes))
        self.leaving = np.zeros(len(nodes))
        self._filter()

    def draw(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample an incoming edge for each node by inverse transform sampling, given one uniform value per node."""
        sampled = self.longest[nodes]
        pending, pieces = np.arange(len(nodes)), sampled
        while len(pending):
            uniforms = uniforms - np.exp(
                self._through(nodes, pieces) - self.arriving[nodes]
            )
            pieces = self.vocabulary.shorter[pieces]
            active = np.flatnonzero((uniforms >= 0) & (pieces >= 0))
            pending = pending[active]
            nodes = nodes[active]
            pieces = pieces[active]
            uniforms = uniforms[active]
            sampled[pending] = pieces
        return sampled

    def _through(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            self.leaving[nodes - self.vocabulary.sizes[pieces]] + self.weights[pieces]
        )

    def _match(self, word_bytes: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Find the longest piece ending at each node by traversing the trie from all offsets at once."""
        longest = self.vocabulary.byte_ids[np.append(0, word_bytes)]
        is_word_boundary = np.zeros(len(longest), bool)
        is_word_boundary[word_offsets] = True
        nodes = np.arange(len(word_bytes))
        states = np.zeros(len(word_bytes), np.int32)
        while len(nodes):
            states = (
                pc.index_in(
                    256 * states + word_bytes[nodes], self.vocabulary.trie_steps
                )
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            nodes = nodes + 1
            pieces = self.vocabulary.trie_pieces[states]
            matched = np.flatnonzero(pieces >= 0)
            longest[nodes[matched]] = pieces[matched]
            active = np.flatnonzero((states > 0) & ~is_word_boundary[nodes])
            nodes, states = nodes[active], states[active]
        return longest

    def _filter(self) -> None:
        nodes = self.cuts[:-1] + 1
        while len(nodes) > _FEW_SPANS_THRESHOLD:
            pieces = self.longest[nodes]
            totals = self._through(nodes, pieces)
            pending = np.arange(len(nodes))
            while len(
                active := np.flatnonzero(
                    (pieces := self.vocabulary.shorter[pieces]) >= 0
                )
            ):
                pending, pieces = pending[active], pieces[active]
                totals[pending] = np.logaddexp(
                    totals[pending], self._through(nodes[pending], pieces)
                )
            self.arriving[nodes] = totals
            nodes = nodes[self.spanned[nodes]]
            self.leaving[nodes] = self.arriving[nodes]
            nodes = nodes + 1
        for node in nodes.tolist():
            self._finish_stretch(node)

    def _finish_stretch(self, first_node: int) -> None:
        """Finish one span's forward pass in a scalar loop, as NumPy overhead dominates on long runs of one character."""
        suffix_ids, sizes, weights = map(
            memoryview, (self.vocabulary.shorter, self.vocabulary.sizes, self.weights)
        )
        longest, incoming_scores, outgoing_scores = map(
            memoryview, (self.longest, self.arriving, self.leaving)
        )
        last_node = int(self.cuts[np.searchsorted(self.cuts, first_node)])
        for node in range(first_node, last_node + 1):
            piece, total = longest[node], -math.inf
            while piece >= 0:
                path_score = outgoing_scores[node - sizes[piece]] + weights[piece]
                total = max(total, path_score) + math.log1p(
                    math.exp(-abs(total - path_score))
                )
                piece = suffix_ids[piece]
            incoming_scores[node], outgoing_scores[node] = total, (
                total if node < last_node else 0.0
            )
