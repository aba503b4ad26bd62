import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm.cutting_stock import solve_cutting_stock
from riskloom.llm.packing import assemble_sequences, pack_documents, place_pieces
from riskloom.llm.tokenizing import BlockTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text


def definition(filename: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(name):
    rng = random.Random(1)
    parts = [
        *"  \n\n\t,.!?;:'aZé1\u00a0\u2003🙂",
        "'s",
        "'ll",
        "word",
        "íàßЯ×",
        "<|endoftext|>",
        "...",
        "\r\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)),
    ]
    reference_tokenizer = Tokenizer.from_str(definition(name))
    block_tokenizer = BlockTokenizer(definition(name))
    for block in (texts[:1000], texts[1000:], [""]):
        ids, offsets = block_tokenizer.encode(pa.array(block))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in block
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    ("capacity", "items"), [(1, 5), (16, 3), (100, 400), (257, 10**5), (64, 10**11)]
)
def test_plans_meet_demand_exactly_and_are_near_lower_bound(capacity, items):
    demand = np.append(
        0,
        np.random.default_rng(capacity).multinomial(
            items, np.ones(capacity) / capacity
        ),
    )
    plan = solve_cutting_stock(demand)
    packed_counts = Counter()
    for pattern, num_bins in plan.bins.items():
        assert sum(pattern) <= capacity and num_bins > 0
        for length in pattern:
            packed_counts[length] += num_bins
    assert [packed_counts[length] for length in range(capacity + 1)] == demand.tolist()
    assert (
        plan.lower_bound * (1 - 1e-9)
        <= sum(plan.bins.values())
        <= plan.lower_bound * 1.0002 + 4
    )


def test_column_generation_beats_first_fit_on_adversarial_input():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [600, 600, 600, 1200]
    plan = solve_cutting_stock(demand)
    assert plan.bins == {(51, 26, 23): 600, (27, 27, 23, 23): 300}
    assert plan.generated_columns > 0


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 20_000),
                *(generate_text(n, n % 45) for n in range(200)),
            ]
        )
    ]
    rows += [rows[3], (None, "a")]
    packed_df = pack_documents(documents(spark, rows), capacity=48)
    reordered_df = pack_documents(documents(spark, rows[::-1], 1), capacity=48)
    assert sort_rows(reordered_df.collect()) == sort_rows(packed_df.collect())

    sequences = assemble_sequences(packed_df, 48, pad_id=70_000).collect()
    reconstructed = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 48 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [70_000] * padding
        for doc_id, start, length in zip(
            sequence.doc_ids, sequence.starts, sequence.lengths, strict=True
        ):
            reconstructed[doc_id] += enumerate(ids[:length], start)
            ids = ids[length:]
    tokenizer = Tokenizer.from_str(definition())
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        )
    assert {key: sorted(ids) for key, ids in reconstructed.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) <= 1.01 * math.ceil(sum(map(len, expected.values())) / 48)


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        place_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            8,
        )
