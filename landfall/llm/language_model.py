"""Document likelihood scoring with a recurrent language model trained on the corpus itself.

Tokens are the words with A-Z lower-cased, plus one end token per document. Frequent words get their own symbol
in the network. Every other word maps to the symbol of its suffix bucket and gets a share of that symbol's
probability based on its corpus count. The model therefore has a fixed size, while the word counts, which stay
distributed, cover the whole vocabulary.

Training makes one pass over the training tokens, split into rounds (``turns``). In each round, every block
trains a copy of the network by truncated backpropagation, and the copies' parameters are averaged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    when,
)

from landfall.llm.arrays import Groups, distinct, lengths_to_offsets, hash_spans
from landfall.llm.blocks import BLOCK_BYTES, Block, Blocks, Values
from landfall.llm.gru import END, NetworkDimensions, Network
from landfall.llm.runtime import (
    VECTOR_SCHEMA,
    Columns,
    stored,
    sum_vectors,
    select_texts,
    to_vector_chunks,
)
from landfall.llm.words import Words

_END_HASH = 0
_COUNTS = 0
_SUFFIX_BYTES = 3
# Smoothing: rare words' counts are discounted, and unseen words get a small pseudo-count.
_DISCOUNT, _UNSEEN_COUNT = 0.5, 0.25

_SCORE_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"""


class _Tokens:
    """A tokenised batch: token ``counts`` per text, distinct ``words``, and their suffix buckets (``endings``)."""

    def __init__(self, texts: pa.ChunkedArray, n_suffix_buckets: int):
        words = Words(texts, lower_ascii=True)
        self.counts = words.counts + 1
        self.words = Groups(np.insert(words.hashes, words.offsets[1:], _END_HASH))
        # The end token has the smallest hash, so it sorts first among the distinct words; it needs no suffix.
        occurrence_idx = np.zeros(len(self.words.keys), np.int64)
        occurrence_idx[
            np.delete(self.words.index, lengths_to_offsets(self.counts)[1:] - 1)
        ] = np.arange(len(words))
        starts = words.starts[occurrence_idx[1:]]
        lengths = words.lengths[occurrence_idx[1:]]
        suffix_lengths = np.minimum(lengths, _SUFFIX_BYTES)
        suffix_buckets = (
            hash_spans(words.data, starts + lengths - suffix_lengths, suffix_lengths)
            % n_suffix_buckets
        )
        self.endings = np.append(0, suffix_buckets.view(np.int64))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` within each text."""
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1])


@dataclass(frozen=True)
class Vocabulary:
    """Symbols for frequent words and suffix buckets, numbered by descending frequency after the end token."""

    n_tokens: int
    n_distinct: int
    word_hashes: np.ndarray
    word_symbols: np.ndarray
    ending_symbols: np.ndarray
    symbol_counts: np.ndarray

    def symbols(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's symbol and an in-vocabulary mask; other words use their suffix symbol."""
        idx = np.searchsorted(self.word_hashes, tokens.words.keys, side="right") - 1
        found = self.word_hashes[idx] == tokens.words.keys
        return (
            np.where(
                found, self.word_symbols[idx], self.ending_symbols[tokens.endings]
            ).astype(np.int32),
            found,
        )

    def class_offsets(self, n_classes: int) -> np.ndarray:
        """Return class boundaries that balance the sums of sqrt(count), so frequent symbols get small classes."""
        cumulative_mass = np.cumsum(np.sqrt(self.symbol_counts + 1))
        boundaries = np.searchsorted(
            cumulative_mass, np.arange(n_classes) * cumulative_mass[-1] / n_classes
        )
        return distinct(np.append(boundaries, len(cumulative_mass)))


@dataclass(frozen=True)
class LanguageModel:
    """Network dimensions and training hyperparameters. Backpropagation is truncated to ``window`` tokens."""

    hidden: int = 16
    n_words: int = 2048
    min_count: int = 20
    n_endings: int = 1024
    n_classes: int = 40
    window: int = 16
    turns: int = 4
    min_steps: int = 100
    learning_rate: float = 0.02
    seed: int = 0
    block_bytes: int = BLOCK_BYTES

    def score(self, documents: DataFrame, held_out: Column) -> DataFrame:
        """Train on the rows where ``held_out`` is false or null, then score the full text of every row.

        Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` and ``score``. ``score`` is the model's log10 probability of the text, with the hidden state
        carried through the whole document. ``base_score`` is the same for a unigram baseline with add-one
        smoothing. A null text consists of only the end token. Duplicate rows and null ids are trained on and
        scored like any other. With no training rows, the network keeps its initial parameters.
        """
        texts = select_texts(
            documents, coalesce(held_out, lit(False)).alias("held_out")
        )
        blocks = Blocks.of(texts, self.block_bytes)
        requests = blocks.ask(
            self._tally, {"key": "u8", "count": "u4", "ending": "u4"}
        ).stored()
        vocabulary = self._vocabulary(
            stored(requests.summarize(_count_words, "word long, ending int, n long"))
        )
        network = self._train(blocks.texts.filter(~col("held_out")), vocabulary)
        broadcast_model = texts.sparkSession.sparkContext.broadcast(
            (vocabulary, network.layout, network.parameters)
        )
        counts = requests.answer(
            lambda words, asked: words.reduce(np.add, asked["count"])[words.index],
            _COUNTS,
            "i8",
        )
        return blocks.map(
            lambda block: self._score(block, *broadcast_model.value),
            _SCORE_SCHEMA,
            counts,
        )

    def _tally(self, block: Block) -> Values:
        tokens = _Tokens(block.rows["text"], self.n_endings)
        train_mask = np.repeat(~block.rows["held_out"].to_numpy(), tokens.counts)
        counts = np.bincount(
            tokens.words.index[train_mask], minlength=len(tokens.words.keys)
        )
        return {"key": tokens.words.keys, "count": counts, "ending": tokens.endings}

    def _vocabulary(self, word_counts: DataFrame) -> Vocabulary:
        is_end = col("word") == _END_HASH
        top_words = word_counts.filter(~is_end & (col("n") >= self.min_count)).orderBy(
            desc("n"), "word"
        )
        top_words = top_words.limit(self.n_words).toArrow()
        # Count the end token in an extra bucket after the suffix buckets.
        by_suffix = word_counts.groupBy(
            when(is_end, self.n_endings).otherwise(col("ending"))
        )
        totals = np.zeros(self.n_endings + 1, np.int64)
        n_distinct = 0
        for bucket, n_tokens, n_words in by_suffix.agg(
            F.sum("n"), count("*")
        ).collect():
            totals[bucket], n_distinct = n_tokens, n_distinct + n_words

        suffix_counts = totals[:-1].copy()
        np.subtract.at(
            suffix_counts, top_words["ending"].to_numpy(), top_words["n"].to_numpy()
        )
        frequencies = np.concatenate([top_words["n"].to_numpy(), suffix_counts])
        frequency_order = np.argsort(-frequencies, kind="stable")
        word_symbols, suffix_symbols = np.split(
            np.argsort(frequency_order) + 1, [len(top_words)]
        )
        hashes = np.append(_END_HASH, top_words["word"].to_numpy()).view(np.uint64)
        hash_order = np.argsort(hashes)
        return Vocabulary(
            n_tokens=int(totals.sum()),
            n_distinct=n_distinct,
            word_hashes=hashes[hash_order],
            word_symbols=np.append(END, word_symbols)[hash_order],
            ending_symbols=suffix_symbols,
            symbol_counts=np.append(totals[-1], frequencies[frequency_order]),
        )

    def _train(self, texts: DataFrame, vocabulary: Vocabulary) -> Network:
        dims = NetworkDimensions(self.hidden, vocabulary.class_offsets(self.n_classes))
        parameters = Network.initial(
            dims, vocabulary.symbol_counts, self.seed
        ).parameters
        for round_idx, blocks in self._deal_turns(texts).items():
            parameters = self._train_turn(
                blocks, round_idx, vocabulary, dims, parameters
            )
        return Network(dims, parameters)

    def _deal_turns(self, texts: DataFrame) -> dict[int, Blocks]:
        """Assign rows to training rounds by hash and return the blocks of each non-empty round, in order.

        The block count is based on the round's size in bytes: in a script without spaces, a token is a whole line.
        """
        round_expr = pmod(F.hash("doc_id", "copy_no"), lit(self.turns))
        round_sizes = (
            texts.groupBy(round_expr).agg(F.sum(octet_length("text") + 1)).collect()
        )
        return {
            round_idx: Blocks(
                texts.filter(round_expr == round_idx),
                math.ceil(n_bytes / self.block_bytes),
            )
            for round_idx, n_bytes in sorted(round_sizes)
        }

    def _train_turn(
        self,
        blocks: Blocks,
        round_idx: int,
        vocabulary: Vocabulary,
        dims: NetworkDimensions,
        parameters: np.ndarray,
    ) -> np.ndarray:
        """Train one network copy per block and return the average parameters, weighted by token count."""
        learning_rates = tuple(
            self.learning_rate * (1 - i / self.turns)
            for i in (round_idx, round_idx + 1)
        )

        def train_block(block: Block) -> Columns:
            rows = block.rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            tokens = _Tokens(rows["text"], self.n_endings)
            symbols = vocabulary.symbols(tokens)[0][tokens.words.index]
            network = Network(dims, parameters.copy())
            network.train(symbols, self.window, self.min_steps, learning_rates)
            return to_vector_chunks(np.append(network.parameters, 1.0) * len(symbols))

        weighted_sums = sum_vectors(
            blocks.map(train_block, VECTOR_SCHEMA), len(parameters) + 1
        )
        return (
            (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)
            if weighted_sums[-1]
            else parameters
        )

    def _score(
        self,
        block: Block,
        vocabulary: Vocabulary,
        dims: NetworkDimensions,
        parameters: np.ndarray,
    ) -> Columns:
        tokens = _Tokens(block.rows["text"], self.n_endings)
        counts = block.answer(_COUNTS, "i8")
        word_idx = tokens.words.index
        unigram_log_probs = np.log10(
            (counts + 1) / (vocabulary.n_tokens + vocabulary.n_distinct + 1)
        )
        symbols, in_vocab = vocabulary.symbols(tokens)
        shares = np.maximum(counts - _DISCOUNT, _UNSEEN_COUNT) / (
            vocabulary.symbol_counts[symbols] + _UNSEEN_COUNT
        )
        log_probs = Network(dims, parameters).log_probabilities(
            symbols[word_idx], tokens.counts
        )
        return {
            "doc_id": block.rows["doc_id"],
            "held_out": block.rows["held_out"],
            "n_tokens": tokens.counts,
            "n_known": tokens.per_text((counts > 0)[word_idx]),
            "train_tokens": np.full(len(block.rows), vocabulary.n_tokens),
            "base_score": tokens.per_text(unigram_log_probs[word_idx]),
            "score": tokens.per_text(
                log_probs / math.log(10)
                + np.where(in_vocab, 0, np.log10(shares))[word_idx]
            ),
        }


def _count_words(words: Groups, asked: Values) -> Columns:
    counts = words.reduce(np.add, asked["count"])
    seen = counts > 0
    suffix_buckets = words.reduce(np.minimum, asked["ending"])
    return {
        "word": words.keys[seen].view(np.int64),
        "ending": suffix_buckets[seen],
        "n": counts[seen],
    }
