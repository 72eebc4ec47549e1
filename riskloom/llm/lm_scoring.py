"""Score documents with an interpolated Kneser-Ney n-gram model trained on the corpus itself.

The model is unpruned, so it is about as large as the corpus and is never collected to one node.

1. Texts are partitioned into blocks and stored as token IDs.
2. From the highest order down, each block sends its distinct n-grams through a ``KeyExchange`` and
   receives their corpus-wide weights. Each n-gram is owned by one block, which adds it to the next
   lower order's statistics: its suffix's continuation count and its prefix's successor count.
3. Each block builds and traverses a ``BackoffAutomaton`` of the states reachable from its texts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.llm import ragged
from riskloom.llm.backoff_automaton import (
    END,
    BackoffAutomaton,
    NgramCorpusStats,
    Grams,
    build_ngrams,
)
from riskloom.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Columns, Digest
from riskloom.llm.documents import restore_passthrough_columns
from riskloom.llm.key_exchange import (
    MESSAGE_SCHEMA,
    Answers,
    KeyExchange,
    union_by_topic,
    select_wave,
    filter_by_topic,
)
from riskloom.llm.texts import Texts
from riskloom.models.sums import sum_over_batches
from riskloom.session import checkpoint_and_release

# Clip the discount to this range in case too few n-grams occur once or twice to estimate it.
_DISCOUNT_RANGE = (0.1, 0.95)

_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    training: Column | bool = True,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    waves: int | None = None,
) -> DataFrame:
    """Train an n-gram model on the rows matching ``training`` and use it to score every row.

    To score a crawl against a trusted corpus, union the two and flag the trusted rows for training.
    ASCII letters are lowercased, texts are split on ASCII whitespace, and an end-of-text token is
    appended. N-grams are compared by 64-bit hash.

    Returns every input row, without ``text``. The following columns are added or overwritten:

    * ``n_tokens``, the token count, and ``n_known``, how many of them occur in the training data;
    * ``train_tokens``, the total number of training tokens;
    * ``score``, the text's log10 probability, and its per-token ``perplexity``;
    * ``base_score``, a baseline log10 probability under an add-one smoothed unigram model.

    A null or empty text has only the end-of-text token. Rows where ``training`` is null are
    excluded from training. IDs are ignored, so they may be null, duplicated or of any type.
    Duplicate rows are each counted and get the same score. With no training rows, all scores are 0.
    Empty input produces empty output. Texts are never split, so task memory scales with the longest
    text or ``block_bytes``, whichever is larger.

    ``waves`` is the number of rounds in which n-grams are exchanged. More waves use less scratch
    disk but need more passes. The default is one per exchange level, which keeps disk usage
    proportional to corpus size. Neither ``block_bytes`` nor ``waves`` affects the results.
    """
    if order < 1 or (waves is not None and waves < 1):
        raise ValueError("the order and the number of waves must be at least 1")
    flagged_df = docs.select("*", lit(training).eqNullSafe(True).alias("is_training"))
    corpus = BlockedCorpus.of(flagged_df, block_bytes, any_ids=True).digested(_tokenise)
    exchange = KeyExchange(corpus.blocks)
    model = _NgramModelPasses(order, exchange, waves or exchange.levels)

    responses = []
    for length in range(order, 0, -1):
        wave_responses = []
        for wave in range(model.waves):
            build_requests = partial(model.ask, length, wave)
            requests_df = (
                corpus.revisit(responses[0], build_requests, MESSAGE_SCHEMA)
                if responses
                else corpus.scan(build_requests, MESSAGE_SCHEMA)
            )
            wave_responses.append(checkpoint_and_release(exchange.answers(requests_df)))
        responses.insert(0, exchange.joined(wave_responses))
    totals = [model.totals(length, df) for length, df in enumerate(responses, 1)]

    scored_df = corpus.annotate(
        union_by_topic(*responses), partial(model.score, totals), _SCORES_SCHEMA
    )
    results = {
        "doc_id": "doc_id",
        "text": lit(None),
        "n_tokens": "n_tokens",
        "n_known": "n_known",
        "train_tokens": lit(totals[0].occurrences).cast("long"),
        "base_score": "base_score",
        "score": "score",
        "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
    }
    return restore_passthrough_columns(scored_df, docs, results).drop("text")


def _tokenise(block: Block) -> Columns:
    """Tokenize a block into delta-encoded word hashes, token IDs, lengths and training flags."""
    texts = Texts.of(pc.ascii_lower(block.rows["text"]))
    spans = texts.words()
    # The end-of-text token has hash 0, so it gets the lowest token ID.
    hashes = np.insert(
        texts.hash_slices(spans.starts, spans.ends), spans.bounds[1:], END
    )
    vocab, tokens = ragged.rank_hashes(hashes)
    return {
        "word_gaps": np.diff(vocab, prepend=np.uint64(0)),
        "tokens": tokens,
        "lengths": np.diff(spans.bounds) + 1,
        "is_training": block.rows["stowed"].flatten()[-1].to_numpy().astype(np.int64),
    }


@dataclass(frozen=True)
class _NgramTotals:
    """Corpus-wide statistics for one n-gram order.

    Holds the distinct count, the total weight, and the numbers of n-grams with weight 1 and 2.
    ``occurrences`` is the raw count and is only available for unigrams.
    """

    distinct: int
    mass: int
    once: int
    twice: int
    occurrences: int

    @property
    def discount(self) -> float:
        """The discount estimate from Ney, Essen and Kneser (1994)."""
        return float(
            np.clip(self.once / max(self.once + 2 * self.twice, 1), *_DISCOUNT_RANGE)
        )


@dataclass(frozen=True)
class _NgramModelPasses:
    """Per-block training and scoring passes.

    Each n-gram's values are, in order: its weight, its successor count and total successor weight
    (except at the highest order), and its raw count (unigrams only).
    """

    order: int
    exchange: KeyExchange
    waves: int

    def ask(
        self, length: int, wave: int, block: Digest, responses: pa.Table | None = None
    ) -> pa.Table:
        """Build requests with the block's partial n-gram counts, using higher-order responses."""
        ngrams_by_order = self._grams(block, min(length + 1, self.order))
        ngrams = ngrams_by_order[length - 1]
        values = [ngrams.counts]
        if length < self.order:
            (weights, *_), owned = self._answers(length + 1, responses)
            owned_indices = np.flatnonzero(owned & (weights > 0))
            prefixes = ngrams_by_order[length].prefixes[owned_indices]
            suffixes = ngrams_by_order[length].suffixes[owned_indices]
            bincount = partial(np.bincount, minlength=len(ngrams.hashes))
            # N-grams at the start of a text have no left context, so they keep their raw counts.
            continuation_counts = bincount(suffixes) + ngrams.counts * ngrams.opens_text
            values = [
                continuation_counts,
                bincount(prefixes),
                bincount(prefixes, weights[owned_indices]),
            ]
        values += [ngrams.counts] * (length == 1)
        payload = select_wave(
            ngrams.hashes[None], np.array(values, np.int64), wave, self.waves
        )
        return self.exchange.send(block.number, *payload)

    def totals(self, length: int, responses_df: DataFrame) -> _NgramTotals:
        """Aggregate the responses for one order, counting each n-gram only in its owning block."""

        def sum_messages(messages: pa.RecordBatch) -> np.ndarray:
            values, owned = self._answers(length, messages)
            weights = values[0, owned]
            counts = values[-1, owned] * (length == 1)
            metrics = weights > 0, weights, weights == 1, weights == 2, counts
            return np.array([metric.sum() for metric in metrics], float)

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                sum_messages(batch[start : start + 16])
                for start in range(0, len(batch), 16)
            )

        return _NgramTotals(*map(int, sum_over_batches(responses_df, sum_batch, 5)))

    def score(
        self, totals: list[_NgramTotals], block: Digest, responses: pa.Table
    ) -> Columns:
        """Score each text in the block."""
        unigrams, corpus_stats = totals[0], []
        context_stats = np.array([[unigrams.distinct], [unigrams.mass]])
        for length, total in enumerate(totals, 1):
            values = self._answers(
                length, filter_by_topic(responses, length - 1)
            ).values
            corpus_stats.append(
                NgramCorpusStats(values[0], *context_stats, total.discount)
            )
            context_stats = values[1:3]
            if length == 1:
                counts = values[-1]
        ngrams_by_order = self._grams(block, self.order)
        automaton = BackoffAutomaton.smoothed(
            ngrams_by_order, corpus_stats, unigrams.distinct
        )

        tokens = block["tokens"]
        lengths = block["lengths"]
        base_log_probs = np.log10(
            (counts + 1) / (unigrams.occurrences + unigrams.distinct + 1)
        )
        sum_per_text = partial(
            np.add.reduceat, indices=ragged.lengths_to_bounds(lengths)[:-1]
        )
        return {
            "n_tokens": lengths,
            "n_known": sum_per_text(np.sign(counts)[tokens]),
            "base_score": sum_per_text(base_log_probs[tokens]),
            "score": sum_per_text(automaton.traverse(tokens)),
        }

    def _grams(self, block: Digest, order: int) -> list[Grams]:
        vocab = np.cumsum(block["word_gaps"]).view(np.uint64)
        training_mask = np.repeat(block["is_training"] == 1, block["lengths"])
        return build_ngrams(vocab, block["tokens"], training_mask, order)

    def _answers(self, length: int, messages: pa.Table | pa.RecordBatch) -> Answers:
        return Answers.of(messages, 1 + 2 * (length < self.order) + (length == 1))
