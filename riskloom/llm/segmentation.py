"""Sample distinct SentencePiece segmentations of each text for subword regularization, and decode ids back to text.

Adding Gumbel noise to the log probability of every lattice path and taking the top k samples k paths without
replacement (Kool, van Hoof and Welling, "Stochastic beams and where to find them"). A* search finds them without
enumerating all paths (Maddison, Tarlow and Minka, "A* sampling"). Its priority queue holds disjoint sets of paths, each
keyed by its maximum perturbed value, which is Gumbel-distributed around the set's exact log probability. The best path
of the best set is an ordinary sample from that set. The set's remaining paths are then partitioned by the step at which
they diverge from that path.
"""

import heapq
import math
import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from riskloom.llm import blocks
from riskloom.llm.piece_lattice import Lattice, load_pieces
from riskloom.storage.shipping import ship_library

DEFAULT_MODEL = "piece_bpe_32k.model"
_SAMPLES_SCHEMA = "doc_id long, rank int, ids array<int>, log_prob double, log_inclusion double, decodes_exactly boolean"


def sample_segmentations(
    docs: DataFrame,
    model_file: str | None = None,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, or return all of them if fewer exist.

    Each row has ``doc_id``, ``rank`` (1-based sampling order), ``ids``, ``log_prob`` (conditional on the text),
    ``log_inclusion`` and ``decodes_exactly``. ``log_inclusion`` is the log inclusion probability; weighting the samples
    by ``exp(log_prob - log_inclusion)`` gives an unbiased estimate of a mean over all segmentations.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so it is deterministic across retries, partitionings and
    duplicate rows. A null id is treated like any other key. A null or empty text has a single, empty segmentation.
    Extra columns are ignored, and empty input produces empty output.

    Args:
        model_file: Path to a model with byte fallback. Defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
        alpha: Smoothing exponent applied to the probabilities. Lower values give more diverse samples.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    model = _read_model(model_file)

    def sample_block(_: int, block: pa.Table) -> pa.Table:
        vocab = load_pieces(model)
        texts = blocks.get_texts(block)
        lattice = Lattice(vocab, texts, alpha)
        rngs = [
            np.random.default_rng(key)
            for key in block["key"].to_numpy().view(np.uint64).tolist()
        ]
        proposals = [_sample_proposals(lattice, rngs) for _ in range(samples)]
        sampled = [
            _sample_distinct_paths(lattice, *args)
            for args in zip(zip(*proposals, strict=True), rngs, strict=True)
        ]

        offsets = blocks.lengths_to_offsets(
            [len(doc_samples) for doc_samples in sampled]
        )
        doc_indices = blocks.offsets_to_run_ids(offsets)
        edges, log_probs, log_inclusions = zip(
            *(sample for doc_samples in sampled for sample in doc_samples), strict=True
        )
        flat_ids = lattice.edge_pieces[np.concatenate(edges)]
        ids = pa.ListArray.from_arrays(
            blocks.lengths_to_offsets([len(path) for path in edges]), flat_ids
        )
        result = {
            "doc_id": block["doc_id"].take(doc_indices),
            "rank": (np.arange(len(doc_indices)) - offsets[doc_indices] + 1).astype(
                np.int32
            ),
            "ids": ids,
            "log_prob": np.array(log_probs),
            "log_inclusion": np.array(log_inclusions),
            "decodes_exactly": pc.equal(
                vocab.decode(ids), texts.cast(pa.binary()).take(doc_indices)
            ),
        }
        return pa.table(result)

    doc_id = col("doc_id").cast("long")
    df = docs.select(doc_id, "text", xxhash64(lit(seed), doc_id).alias("key"))
    return blocks.map_blocks(df, sample_block, _SAMPLES_SCHEMA, block_bytes=2 << 20)


def decode_ids(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode the ``ids`` array column into ``text``. A null array decodes to null.

    Control, null and out-of-range ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = _read_model(model_file)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        raw_texts = load_pieces(model).decode(ids).to_pylist()
        return pa.array(
            [
                None if text is None else text.decode(errors="replace")
                for text in raw_texts
            ],
            pa.string(),
        )

    ship_library(df.sparkSession)
    return df.withColumn("text", decode("ids"))


class _Path(NamedTuple):
    """The edges of a segmentation and their start positions."""

    positions: np.ndarray
    edges: np.ndarray


@dataclass(order=True)
class _Branch:
    """The set of paths that match ``path`` before ``step`` and use none of the edges in ``taken`` at that step."""

    negative_value: float
    path: _Path | None = field(default=None, compare=False)
    step: int = field(default=0, compare=False)
    taken: tuple[int, ...] = field(default=(), compare=False)


def _read_model(model_file: str | None) -> bytes:
    return Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


def _sample_proposals(
    lattice: Lattice, rngs: Sequence[np.random.Generator]
) -> list[_Path]:
    """Sample one independent path per text in a single vectorized pass."""
    draws = np.empty(lattice.offsets[-1])
    for rng, text_draws in zip(
        rngs, np.split(draws, lattice.offsets[1:-1]), strict=True
    ):
        rng.random(out=text_draws)
    positions, edges = lattice.sample(draws)
    split_indices = np.searchsorted(positions, lattice.offsets[1:-1])
    return list(
        map(_Path, np.split(positions, split_indices), np.split(edges, split_indices))
    )


def _sample_distinct_paths(
    lattice: Lattice, proposals: Sequence[_Path], rng: np.random.Generator
) -> list[tuple[np.ndarray, float, float]]:
    """Sample up to ``len(proposals)`` distinct paths, each as (edges, log probability, log inclusion probability)."""
    queue, sampled = [_Branch(-rng.gumbel())], []
    while queue and len(sampled) < len(proposals):
        branch = heapq.heappop(queue)
        path = _sample_branch_path(lattice, branch, proposals[len(sampled)], rng)
        log_probs = lattice.edge_log_probs[path.edges]
        cum_log_probs = log_probs.cumsum()
        sampled.append(
            (path.edges, float(cum_log_probs[-1]) if len(cum_log_probs) else 0.0)
        )
        if not len(cum_log_probs):
            break

        # Compute the log probability of following the path up to each step and diverging there.
        excluded = (*branch.taken, int(path.edges[branch.step]))
        alternatives = [
            edge
            for edge in lattice.edges_at(path.positions[branch.step])
            if edge not in excluded
        ]
        diverge_probs = -np.expm1(log_probs[branch.step :])
        diverge_probs[0] = lattice.edge_probs[alternatives].sum()
        with np.errstate(divide="ignore"):
            perturbed = np.log(
                diverge_probs / rng.standard_exponential(len(diverge_probs))
            )
        scores = (cum_log_probs - log_probs)[branch.step :] + perturbed
        # Push one branch per remaining sample, plus one for the threshold; no others can reach the front of the queue.
        for _ in range(len(proposals) - len(sampled) + 1):
            best = int(scores.argmax())
            if scores[best] == -np.inf:
                break
            step = branch.step + best
            truncated = np.logaddexp(branch.negative_value, -scores[best])
            heapq.heappush(
                queue,
                _Branch(
                    truncated,
                    path,
                    step,
                    (int(path.edges[step]),) if best else excluded,
                ),
            )
            scores[best] = -np.inf

    threshold = -queue[0].negative_value if queue else -math.inf
    return [
        (edges, log_prob, _gumbel_log_survival(log_prob - threshold))
        for edges, log_prob in sampled
    ]


def _sample_branch_path(
    lattice: Lattice, branch: _Branch, proposal: _Path, rng: np.random.Generator
) -> _Path:
    """Sample a path from a branch. Once it meets the proposal, reuse the proposal's suffix, which is a valid sample."""
    if branch.path is None:
        return proposal
    lengths = lattice.pieces.lengths
    end = proposal.positions[-1] + lengths[lattice.edge_pieces[proposal.edges[-1]]]
    position, excluded, new_steps = branch.path.positions[branch.step], branch.taken, []
    while True:
        edges = [edge for edge in lattice.edges_at(position) if edge not in excluded]
        edge = edges[
            (lattice.edge_log_probs[edges] + rng.gumbel(size=len(edges))).argmax()
        ]
        new_steps.append((position, edge))
        position, excluded = position + lengths[lattice.edge_pieces[edge]], ()
        merge_step = proposal.positions.searchsorted(position)
        if position == (
            proposal.positions[merge_step]
            if merge_step < len(proposal.positions)
            else end
        ):
            parts = zip(
                branch.path, np.array(new_steps, np.int32).T, proposal, strict=True
            )
            return _Path(
                *[
                    np.concatenate([old[: branch.step], new, rest[merge_step:]])
                    for old, new, rest in parts
                ]
            )


def _gumbel_log_survival(margin: float) -> float:
    """Return the log probability that a value ``margin`` above a threshold exceeds it after adding Gumbel noise."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
