"""Test encoding against the tokenizer, bin packing against brute force, and sequence and shard round trips."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from landfall.errors import ConcurrentWriteError
from landfall.llm import encoder
from landfall.llm.encoder import shared_encoder
from landfall.llm.packing import solve_subset_sum, pack_minimum_slack, pack_sequences
from landfall.llm.token_shards import best_fit_decreasing, read_shard, write_shards
from landfall.llm.tokens import Tokenization, default_tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, with_doc_ids
from tests.support import rows

TOKENIZER_JSON = Path(default_tokenizer_file()).read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
SMALL_POOLS = Tokenization(sequence_length=64, pool_pieces=1500)
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "'s",
    "a",
    "7",
    "<|endoftext|>",
    "日本",
]


def encode_to_lists(tokenizer_json, texts):
    ids, offsets = shared_encoder(tokenizer_json).encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def values():
    generator = TextGenerator(0)
    return [
        *with_doc_ids(
            EDGE_CASE_TEXTS
            + [generator.prose(generator.randint(1, 60)) for _ in range(900)]
        ),
        (None, "no id"),
    ]


def token_ids_by_document(values):
    return {
        doc_id: [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in values
    }


def reassemble_documents(pieces):
    ids_by_doc = defaultdict(list)
    for doc_id, start, piece in sorted(pieces, key=lambda item: item[1]):
        assert len(ids_by_doc[doc_id]) == start
        ids_by_doc[doc_id] += piece.tolist()
    return ids_by_doc


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_to_lists(TOKENIZER_JSON, texts) == [
        TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_one_and_two_byte_characters_match_tokenizer_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(encoder, "_MEMO_BYTES", 1000)
    for pattern in ("a{0}a 1{0}1", "{0}{0} !{0}'s  {0} \n{0}"):
        texts = [pattern.format(chr(code_point)) for code_point in range(0x800)]
        assert encode_to_lists(TOKENIZER_JSON, texts) == [
            TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_encodes_very_long_whitespace_run():
    text = "a" + " " * 1_500_000 + "b"
    assert encode_to_lists(TOKENIZER_JSON, [text]) == [
        TOKENIZER.encode(text, add_special_tokens=False).ids
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = EDGE_CASE_TEXTS[1:]
    assert encode_to_lists(tokenizer_json, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 70),
)
def test_subset_sum_matches_brute_force(counts_by_size, capacity):
    selected = solve_subset_sum(counts_by_size.items(), capacity)
    assert selected <= Counter(counts_by_size)
    sums = map(
        sum,
        product(
            *[
                range(0, size * count + 1, size)
                for size, count in counts_by_size.items()
            ]
        ),
    )
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_minimum_slack_can_use_fewer_bins_than_best_fit_decreasing():
    lengths = [5, 4, 3, 3, 3, 2]
    assert [
        [lengths[item] for item in items] for items in pack_minimum_slack(lengths, 10)
    ] == [[5, 3, 2], [4, 3, 3]]
    assert len(best_fit_decreasing(lengths, 10)) == 3


@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([16, 17, 31]))
def test_segment_tree_best_fit_matches_linear_scan(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert sorted(sum(lengths[item] for item in items) for items in bins) == sorted(
        bin_loads
    )


def test_packed_sequences_round_trip_and_have_no_gaps(spark, values):
    pieces = pack_sequences(documents(spark, values), SMALL_POOLS).collect()
    expected = token_ids_by_document(values)
    assert (
        reassemble_documents(
            (piece.doc_id, piece.start, np.frombuffer(piece.ids, "<u4"))
            for piece in pieces
        )
        == expected
    )
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.doc_tokens, 4 * piece.length) == (
            len(expected[piece.doc_id]),
            len(piece.ids),
        )
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets and end <= 64
    assert sum(piece.length for piece in pieces) > 0.98 * 64 * len(sequences)


def test_packing_is_deterministic_across_task_retries_and_preserves_duplicates(
    spark, values
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made to fail")

    input_df = documents(spark, values * 2).select("doc_id", "text")
    packed = rows(pack_sequences(input_df, SMALL_POOLS))
    assert (
        rows(
            pack_sequences(
                input_df.repartition(2).mapInArrow(fail_first_attempt, input_df.schema),
                SMALL_POOLS,
            )
        )
        == packed
    )
    assert sum(piece[2] for piece in packed) == 2 * sum(
        map(len, token_ids_by_document(values).values())
    )


def test_shards_round_trip_and_reset_position_ids_per_segment(spark, values, folder):
    output_dir, pad_id = folder / "shards 50%", 50256
    index = write_shards(
        documents(spark, values), output_dir, SMALL_POOLS, pad_id
    ).collect()
    shards = {
        name: read_shard(output_dir.path, name) for name in {row.shard for row in index}
    }
    assert len(shards) > 1 and sum(
        len(shard["input_ids"]) for shard in shards.values()
    ) == len(index)
    segments = []
    for row in index:
        ids, positions = (
            shards[row.shard][name][row.row_no]
            for name in ("input_ids", "position_ids")
        )
        assert zlib.crc32(ids) == row.ids_crc32 and set(ids[row.n_tokens :]) <= {pad_id}
        assert positions.tolist() == [
            n for length in np.diff([*row.cu_seqlens, 64]) for n in range(length)
        ]
        segments += zip(row.doc_ids, row.doc_starts, np.split(ids, row.cu_seqlens[1:]))
    assert reassemble_documents(segments) == token_ids_by_document(values)
    for shard in shards.values():
        assert shard["cu_seqlens"].tolist() == [
            *np.flatnonzero(shard["position_ids"] == 0),
            shard["input_ids"].size,
        ]
    with pytest.raises(ConcurrentWriteError):
        write_shards(documents(spark, values), output_dir, SMALL_POOLS)
