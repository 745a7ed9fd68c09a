"""Tests that sequence packing preserves every token ID and chooses minimum-cost splits."""

import os
import zlib
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spindlebook.llm.packing import SequencePacker, find_optimal_splits
from spindlebook.llm.queries import END_ID, TOKENIZER_FILE, packed_pieces
from spindlebook.llm.text_blocks import split_into_blocks
from spindlebook.llm.token_ids import TokenEncoder
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    query_duckdb,
    with_clashing_columns,
)
from tests.support import configured, physical_plan

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "\0",
    "'s",
    "'",
    ".",
    "12",
    "a",
    "the",
]
FRAGMENTS += ["é", "я", "語", "😀", "<", "<|endoftext|>"]


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def unpadded_token_ids(sequence):
    return np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens].tolist()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoder = TokenEncoder(spark, tokenizer_file(name))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ((ids, bounds),) = map(encoder.encode, split_into_blocks(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected

    assert_encodings_match()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_splits_minimize_cost(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = np.array([0, *(penalty for _, penalty in steps)])
    penalty_by_position = dict(zip(positions, penalties, strict=True))

    def compute_cost(splits):
        return sum(
            10 - (b - a) + penalty_by_position[b] if b - a <= 10 else np.inf
            for a, b in pairwise(splits)
        )

    candidates = [
        (0, *inner, positions[-1])
        for size in range(len(steps))
        for inner in combinations(positions[1:-1], size)
    ]
    splits = tuple(find_optimal_splits(positions, penalties, 10))
    assert splits in candidates and compute_cost(splits) == min(
        map(compute_cost, candidates)
    )


def test_splits_prefer_document_then_sentence_then_word_boundaries(spark):
    docs = make_documents(
        spark, (1, "a b c."), (2, "a b. a b c d."), (3, "a b c d e f g. a b c d e f g.")
    )
    sequences = (
        SequencePacker(tokenizer_file(), END_ID, window=12)
        .pack(docs)
        .orderBy("sequence_id")
        .collect()
    )
    pieces = [
        [(piece.doc_id, piece.start, piece.length) for piece in row.pieces]
        for row in sequences
    ]
    assert pieces == [[(1, 0, 5)], [(2, 0, 9)], [(3, 0, 8)], [(3, 8, 9)]]


def test_edge_case_rows_are_packed_losslessly_in_order_and_padded(spark, ids_of):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, generate_prose(1, 30))] * 2,
        (4, "x" * 30_000),
        (5, generate_prose(2, 40_000)),
    ]
    packer = SequencePacker(
        tokenizer_file(), END_ID, pad_id=7, window=100, stretch_bytes=500
    )
    sequences = (
        packer.pack(with_clashing_columns(make_documents(spark, *reversed(rows))))
        .orderBy("sequence_id")
        .collect()
    )
    token_ids = [token for row in sequences for token in unpadded_token_ids(row)]
    assert token_ids == [token for _, text in rows for token in ids_of(text)]
    for row in sequences:
        padding = [] if row.n_tokens.bit_count() == 1 else [7] * (100 - row.n_tokens)
        assert (
            row.n_tokens <= 100
            and np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == padding
        )
    assert packer.pack(make_documents(spark)).isEmpty()


def test_packing_is_independent_of_partitioning_and_batch_size(spark):
    rows = [(n // 2, generate_prose(n // 2, n // 2 % 90)) for n in range(1200)] + [
        (None, generate_prose(n, 9)) for n in range(50)
    ]
    packer = SequencePacker(
        tokenizer_file(), END_ID, window=200, stretch_bytes=9000, ranges=5
    )
    sequences = packer.pack(make_documents(spark, *rows)).collect()
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, conf_overrides):
        assert (
            packer.pack(
                make_documents(spark, *reversed(rows)).repartition(11)
            ).collect()
            == sequences
        )


def test_empty_order_by_preserves_input_order_without_shuffle(spark, ids_of):
    sequences = SequencePacker(tokenizer_file(), END_ID).pack(
        make_documents(spark, (2, "b"), (1, "a")).coalesce(1), order_by=[]
    )
    assert "Exchange" not in physical_plan(sequences)
    assert unpadded_token_ids(sequences.first()) == ids_of("b") + ids_of("a")


def test_packs_every_corpus_token_exactly_once_with_little_padding(
    spark, medium_dir, ids_of
):
    expected = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in query_duckdb(medium_dir, "FROM documents").to_pylist()
    }
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in (
        packed_pieces(spark, medium_dir).orderBy("sequence_id", "offset").collect()
    ):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids),
        )
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes()
        )
        tokens_per_doc[piece.doc_id] += piece.length
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(tokens_per_sequence.values()) <= 2048 and sum(
        tokens_per_sequence.values()
    ) > 0.97 * 2048 * len(tokens_per_sequence)
