"""SentencePiece vocabulary and the lattice of all possible segmentations of a block of texts."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskloom.llm import blocks

_SPACE_MARK = "▁"
_DEAD_END, _ROOT = 0, 1
# UTF-8 character length in bytes, indexed by leading byte; 1 for continuation bytes.
_CHARACTER_BYTES = np.repeat(np.array([1, 2, 3, 4], np.uint8), [0xC0, 0x20, 0x10, 0x10])
_WALKS_PER_STEP = 1 << 15


class PieceVocabulary:
    """A model's pieces as bytes, with their log probabilities. The model must have byte fallback.

    Unigram scores are used as is. BPE scores are only ranks, so those pieces are assigned a Zipf distribution.
    Texts get the usual leading space but are not normalized, so encoding and decoding round-trip exactly.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                "the model has no byte fallback, so it can't spell every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([is_special(ids) for is_special in special_checks], axis=0)
        ).tolist()
        vocab = {
            processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode(): piece
            for piece in normal_ids
        }

        surfaces = {piece: text for text, piece in vocab.items()}
        surfaces |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [*(surfaces.get(piece, b"") for piece in ids), b""], pa.binary()
        )
        self.lengths = pc.binary_length(self.surfaces).to_numpy()
        self.log_probs = np.array(processor.get_score(ids))
        if not (self.log_probs % 1).any():
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            self.log_probs[normal_ids] = np.log(zipf / zipf.sum())

        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for first, second in {
            pair for text in vocab for pair in zip(text, text[1:], strict=False)
        }:
            self.joinable[first, second] = True

        # Store the trie as a transition table. Only non-leaf states need a row, and they are numbered first.
        prefixes = sorted({text[:end] for text in vocab for end in range(len(text))})
        states = {
            text: state
            for state, text in enumerate(
                [*prefixes, *sorted(vocab.keys() - prefixes)], _ROOT
            )
        }
        self.transitions = np.full((_ROOT + len(prefixes), 256), _DEAD_END, np.int32)
        self.piece_at = np.array(
            [-1, *(vocab.get(text, -1) for text in states)], np.int32
        )
        for text, state in states.items():
            if text:
                self.transitions[states[text[:-1]], text[-1]] = state

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode lists of piece ids to bytes. Control, null and out-of-range ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.surfaces) - 1
        data, offsets = blocks.to_byte_buffer(
            self.surfaces.take(
                np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id)
            )
        )
        list_offsets = blocks.lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        texts = blocks.split_bytes(data, offsets[list_offsets])
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
        return pc.if_else(ids.is_valid(), texts, None)


@lru_cache(maxsize=1)
def load_pieces(model: bytes) -> PieceVocabulary:
    """Load the vocabulary of a serialized model, cached per process."""
    return PieceVocabulary(model)


class Lattice:
    """All segmentations of a block of texts.

    A node is a byte boundary, and an edge is a piece that starts there. Each edge stores its transition probability,
    conditioned on the remaining text. Texts are split into independent words at byte pairs that no piece spans, and
    identical words share their nodes.

    Attributes:
        offsets: The byte offsets that delimit each text.
        first_edges: CSR offsets of each node's edges, ending with the total edge count. The longest piece comes last.
    """

    def __init__(
        self, vocab: PieceVocabulary, texts: pa.StringArray, alpha: float
    ) -> None:
        self.pieces = vocab
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, self.offsets = blocks.to_byte_buffer(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocab.joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self.offsets] = True
        self._cuts = np.flatnonzero(is_boundary)
        words = blocks.split_bytes(data, self._cuts).dictionary_encode()
        word_bytes, node_offsets = blocks.to_byte_buffer(words.dictionary)
        self._first_nodes = node_offsets[words.indices.to_numpy()]

        remaining = np.repeat(node_offsets[1:], np.diff(node_offsets)) - np.arange(
            len(word_bytes)
        )
        self.first_edges, self.edge_pieces = _match_pieces(vocab, word_bytes, remaining)
        self.edge_log_probs = self._condition(alpha * vocab.log_probs, node_offsets)
        self.edge_probs = np.exp(self.edge_log_probs)

    def edges_at(self, position: int) -> range:
        """Return the edges that start at a byte position in the texts."""
        word_index = self._cuts.searchsorted(position, side="right") - 1
        node = self._first_nodes[word_index] + position - self._cuts[word_index]
        return range(self.first_edges[node], self.first_edges[node + 1])

    def sample(self, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text, given a uniform draw per position, and return the paths' positions and edges."""
        sampled_edges = np.full(len(draws), -1, np.int32)
        for start in range(0, len(self._first_nodes), _WALKS_PER_STEP):
            boundaries = self._cuts[start : start + _WALKS_PER_STEP + 1]
            nodes = self._first_nodes[start : start + _WALKS_PER_STEP]
            positions = boundaries[:-1]
            ends = boundaries[1:]
            while len(nodes):
                edges = sampled_edges[positions] = self._choose(nodes, draws[positions])
                piece_lengths = self.pieces.lengths[self.edge_pieces[edges]]
                nodes = nodes + piece_lengths
                positions = positions + piece_lengths
                active = np.flatnonzero(positions < ends)
                nodes = nodes[active]
                positions = positions[active]
                ends = ends[active]
        positions = np.flatnonzero(sampled_edges >= 0)
        return positions.astype(np.int32), sampled_edges[positions]

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Pick one edge per node by inverse CDF sampling, starting from the longest piece (usually the most likely)."""
        edges = self.first_edges[nodes + 1] - 1
        draws -= self.edge_probs[edges]
        pending = np.flatnonzero(draws >= 0)
        while len(
            pending := pending[edges[pending] > self.first_edges[nodes[pending]]]
        ):
            edges[pending] -= 1
            draws[pending] -= self.edge_probs[edges[pending]]
            pending = pending[draws[pending] >= 0]
        return edges

    def _condition(self, scores: np.ndarray, node_offsets: np.ndarray) -> np.ndarray:
        """Compute conditional edge log probabilities with the backward algorithm, vectorized over all words."""
        word_lengths = np.diff(node_offsets)
        order = np.argsort(-word_lengths, kind="stable")
        ends = node_offsets[1:][order]
        active_counts = np.cumsum(np.bincount(word_lengths)[::-1])[::-1]
        backward_scores = np.zeros(node_offsets[-1] + 1)
        log_probs = np.zeros(len(self.edge_pieces))
        for distance in range(1, len(active_counts)):
            nodes = ends[: active_counts[distance]] - distance
            first_edges = self.first_edges[nodes]
            degrees = self.first_edges[nodes + 1] - first_edges
            run_starts = degrees.cumsum() - degrees
            run_ids = np.arange(len(nodes)).repeat(degrees)
            edges = np.arange(len(run_ids)) + (first_edges - run_starts)[run_ids]
            ids = self.edge_pieces[edges]
            piece_lengths = self.pieces.lengths[ids]
            edge_scores = scores[ids] + backward_scores[
                nodes[run_ids] + piece_lengths
            ] * (piece_lengths < distance)
            log_normalizers = backward_scores[nodes] = np.logaddexp.reduceat(
                edge_scores, run_starts
            )
            log_probs[edges] = edge_scores - log_normalizers[run_ids]
        return log_probs


def _match_pieces(
    vocab: PieceVocabulary, data: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build edges by traversing the trie from all nodes at once. Out-of-vocabulary characters use byte fallback."""
    nodes = np.arange(len(data))
    states = np.full(len(data), _ROOT)
    needs_fallback = np.ones(len(data), bool)
    matches = []
    length = 0
    while len(nodes):
        states = vocab.transitions.ravel()[states * 256 + data[nodes + length]]
        length += 1
        ids = vocab.piece_at[states]
        hits = np.flatnonzero(ids >= 0)
        matches.append((nodes[hits], ids[hits]))
        if length <= 4:
            needs_fallback[nodes[hits]] &= _CHARACTER_BYTES[data[nodes[hits]]] != length
        active = np.flatnonzero(
            (states != _DEAD_END)
            & (states < len(vocab.transitions))
            & (remaining[nodes] > length)
        )
        nodes, states = nodes[active], states[active]
    matches.insert(
        0, (np.flatnonzero(needs_fallback), vocab.byte_ids[data[needs_fallback]])
    )

    degrees = np.zeros(len(data), np.int32)
    for nodes, _ in matches:
        degrees[nodes] += 1
    first_edges = blocks.lengths_to_offsets(degrees)
    edge_pieces = np.zeros(first_edges[-1], np.int32)
    write_offsets = first_edges[:-1].copy()
    for nodes, ids in matches:
        edge_pieces[write_offsets[nodes]] = ids
        write_offsets[nodes] += 1
    return first_edges, edge_pieces
