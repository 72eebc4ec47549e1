"""Language identification by logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all labelled documents and scores every text in full. Only
the weights are fitted on a sample, whose size is bounded regardless of corpus size.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    least,
    lit,
    map_from_arrays,
    octet_length,
    row_number,
    xxhash64,
    zeroifnull,
)

from riskloom.llm import ragged
from riskloom.llm.documents import pack_passthrough_columns, restore_passthrough_columns
from riskloom.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from riskloom.llm.texts import ROW_OVERHEAD, text_chunks
from riskloom.operators.ordering import preceding_frame
from riskloom.session import broadcast_object, checkpoint

UNDETERMINED = "und"

_LONGEST_NGRAM = 3
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
# Limit the rows per chunk so that a row index and a feature index fit in 32 bits together.
_CHUNK_BYTES = ROW_OVERHEAD << (31 - _FEATURE_BITS)
_CALIBRATE_ON_EVERY = 5
# Longer texts are processed in overlapping segments of this many characters.
_PIECE = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one row per entry in ``features``; all other features have zero weight.

    Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts if
    there was no training data. Ties go to the language that sorts first. Each prediction depends
    only on the row's full text, regardless of length, so duplicate rows get the same result. Empty
    input produces empty output.
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 4000,
        max_sample_bytes: int = 32 << 20,
        learner: Ftrl = Ftrl(),
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Fit the model on rows with a non-empty ``text`` and a non-null ``lang``.

        The weights are fitted on a stratified sample. For each language, texts are deduplicated and
        taken in ascending hash order until they fill an equal share of ``max_examples`` or
        ``max_sample_bytes``, with a minimum of one text. One fifth of the sample is held out to
        calibrate the temperature.

        Fitting uses about 4 MB of memory per language. Exceeding ``max_languages`` raises
        ``ValueError``, since it usually means that ``lang`` is the wrong column.
        """
        labelled = labelled.selectExpr("string(text)", "string(lang)")
        labelled = labelled.filter("text != '' AND lang IS NOT NULL")
        labelled = labelled.withColumn("draw", xxhash64("text"))
        # An example stores each feature at most once, which caps the memory used by a long text.
        size = least(octet_length("text"), lit(_FEATURES // _LONGEST_NGRAM)).alias(
            "size"
        )
        distinct_df = checkpoint(labelled.groupBy("lang", "draw", size).count())
        lang_counts = distinct_df.groupBy("lang").agg(F.sum("count"), F.count("*"))
        lang_counts = lang_counts.orderBy("lang").take(max_languages + 1)
        if len(lang_counts) > max_languages:
            raise ValueError(
                f"lang has more than max_languages = {max_languages} values"
            )
        if not lang_counts:
            return cls(
                [],
                np.ones(_FEATURES, np.float32),
                np.zeros(0, int),
                np.zeros((0, 0)),
                1.0,
            )

        languages = [lang for lang, _, _ in lang_counts]
        idf = _compute_idf(labelled, sum(num_rows for _, num_rows, _ in lang_counts))
        example_quota, byte_quota = (
            max(limit // len(lang_counts), 1)
            for limit in (max_examples, max_sample_bytes)
        )
        candidates_df = _prefilter_lowest_hashes(
            distinct_df,
            {lang: num_texts for lang, _, num_texts in lang_counts},
            example_quota,
        )
        sample = _sample_ngram_counts(
            labelled, candidates_df, example_quota, byte_quota
        )
        training, held_out = [], []
        for label, lang in enumerate(languages):
            lang_sample = sample.filter(pc.equal(sample["lang"], lang)).sort_by("draw")
            for index, example in enumerate(_iter_examples(lang_sample, label, idf), 1):
                (training if index % _CALIBRATE_ON_EVERY else held_out).append(example)

        weights = learner.fit(training, _FEATURES, len(languages))
        logits = np.reshape(
            [e.values @ weights[e.features] for e in held_out], (-1, len(lang_counts))
        )
        temperature = fit_temperature(logits, np.array([e.label for e in held_out]))
        active_features = np.flatnonzero(weights.any(axis=1))
        return cls(
            languages, idf, active_features, weights[active_features], temperature
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability, ``score``, overwriting them if already present."""
        model = broadcast_object(docs.sparkSession, self)

        def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return model.value._identify(columns)

        prediction = arrow_udf(identify, "lang string, score double")("text")
        predicted_df = pack_passthrough_columns(docs, text="string").withColumn(
            "guess", prediction
        )
        results = {
            "text": "text",
            "lang_pred": col("guess.lang"),
            "score": col("guess.score"),
        }
        return restore_passthrough_columns(predicted_df, docs, results)

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        above: float = 0.5,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score greater than ``above``.

        ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
        """
        predicted_df = self.predict(pack_passthrough_columns(docs, text="string"))
        allowed = set(self.languages if languages is None else languages) - {
            UNDETERMINED
        }
        filtered_df = predicted_df.filter(
            col("lang_pred").isin(sorted(allowed)) & (col("score") > above)
        )
        return restore_passthrough_columns(filtered_df, docs, {"text": "text"})

    def _identify(self, columns: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        labels = pa.array([*self.languages, UNDETERMINED])
        has_letter = regex.compile(r"\p{L}").search
        feature_to_column = np.zeros(_FEATURES, np.intp)
        feature_to_column[self.features] = np.arange(1, len(self.features) + 1)
        lang_weights = np.pad(self.weights.T, [(0, 0), (1, 0)]).copy()
        for texts in text_chunks(columns, _CHUNK_BYTES):
            label_ids = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            if self.languages:
                bounds, features, values = _compute_tfidf(
                    *_count_ngrams(texts), self.idf
                )
                weight_indices = feature_to_column[features]
                logits = [
                    np.add.reduceat(row[weight_indices] * values, bounds[:-1])
                    for row in lang_weights
                ]
                probs = softmax(
                    np.column_stack(logits).astype(float) / self.temperature
                )
                valid = np.array([bool(has_letter(text)) for text in texts.to_pylist()])
                label_ids[valid], scores[valid] = probs[valid].argmax(1), probs[
                    valid
                ].max(1)
            yield pa.StructArray.from_arrays(
                [labels.take(label_ids), scores], ["lang", "score"]
            )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text, returning row offsets, feature indices and counts.

    Texts are lowercased and padded with a space on both sides, so every text has n-grams.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    keys, counts = np.unique(
        _ngram_keys([text[:_PIECE] for text in padded]), return_counts=True
    )
    for row, text in enumerate(padded):
        for start in range(_PIECE, len(text), _PIECE):
            overlap = _LONGEST_NGRAM - 1
            segment_keys = (
                _ngram_keys([text[start - overlap : start + _PIECE]], overlap)
                | row << _FEATURE_BITS
            )
            segment_keys, segment_counts = np.unique(segment_keys, return_counts=True)
            keys, inverse = np.unique(
                np.append(keys, segment_keys), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, segment_counts))
    row_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    features = (keys & (_FEATURES - 1)).astype(np.int32)
    return np.searchsorted(keys, row_keys), features, counts.astype(np.float32)


def _ngram_keys(texts: list[str], overlap: int = 0) -> np.ndarray:
    """Pack each n-gram's row index and hash into a single key.

    N-grams that lie entirely within the first ``overlap`` characters are skipped.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, [*map(len, texts)]
    )
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(_LONGEST_NGRAM):
        hashes = hashes[:-1]
        hashes = (hashes ^ (hashes >> 15) ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        valid = rows[: len(hashes)] == rows[offset:]
        valid[: max(overlap - offset, 0)] = False
        keys.append((rows[offset:] | hashes >> (32 - _FEATURE_BITS))[valid])
    return np.concatenate(keys)


def _compute_tfidf(
    bounds: np.ndarray, features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert n-gram counts to log-scaled TF-IDF values, L2-normalized per text."""
    values = (1 + np.log(counts)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values**2, bounds[:-1]))
    return bounds, features, values / np.repeat(norms, np.diff(bounds))


def _iter_examples(
    ngram_counts: pa.Table, label: int, idf: np.ndarray
) -> Iterator[Example]:
    for batch in ngram_counts.to_batches(max_chunksize=256):
        columns = (ragged.flatten(batch[name]) for name in ("features", "counts"))
        bounds, features, values = _compute_tfidf(
            ragged.list_bounds(batch["counts"]), *columns, idf
        )
        yield from (
            Example(features[a:b], values[a:b], label) for a, b in pairwise(bounds)
        )


def _compute_idf(docs: DataFrame, total: int) -> np.ndarray:
    """Compute each feature's smoothed inverse document frequency over all of ``docs``."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_FEATURES, np.int64)
        for texts in text_chunks((batch["text"] for batch in batches), _CHUNK_BYTES):
            np.add.at(doc_freqs, _count_ngrams(texts)[1], 1)
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": seen, "holders": doc_freqs[seen]})

    partial_counts_df = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    feature_counts = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_FEATURES)
    doc_freqs[feature_counts["feature"].to_numpy()] = feature_counts[
        "holders"
    ].to_numpy()
    return (1 + np.log((1 + total) / (1 + doc_freqs))).astype(np.float32)


def _prefilter_lowest_hashes(
    distinct_df: DataFrame, text_counts: dict[str, int], example_quota: int
) -> DataFrame:
    """Select each language's lowest hashes by threshold, avoiding a full sort.

    The threshold leaves a generous margin over ``example_quota``.
    """
    counts = lit([float(count) for count in text_counts.values()])
    lang_count = map_from_arrays(lit(list(text_counts)), counts)[col("lang")]
    return distinct_df.filter(
        (col("draw") / 2.0**64 + 0.5) * lang_count <= 2 * example_quota + 64
    )


def _sample_ngram_counts(
    labelled: DataFrame, candidates_df: DataFrame, example_quota: int, size: int
) -> pa.Table:
    """Sample each language's texts in hash order and return their n-gram counts.

    Sampling stops once a language reaches ``example_quota`` texts or ``size`` bytes.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD
            for chunk in (
                batch[rows] for rows in ragged.chunk_by_size(sizes, _CHUNK_BYTES)
            ):
                bounds, *ngram_arrays = _count_ngrams(chunk["text"])
                lists = (ragged.to_lists(bounds, values) for values in ngram_arrays)
                names = ["lang", "draw", "features", "counts"]
                yield pa.record_batch([chunk["lang"], chunk["draw"], *lists], names)

    window = Window.partitionBy("lang").orderBy("draw")
    ranked_df = candidates_df.withColumn("n", row_number().over(window)).filter(
        col("n") <= example_quota
    )
    preceding_bytes = zeroifnull(F.sum("size").over(preceding_frame(window)))
    sample_keys_df = broadcast(
        ranked_df.withColumn("used", preceding_bytes).filter(col("used") < size)
    )
    sample_df = labelled.join(
        sample_keys_df, ["lang", "draw"], "left_semi"
    ).dropDuplicates(["lang", "draw"])
    schema = "lang string, draw long, features array<int>, counts array<float>"
    return sample_df.mapInArrow(extract_features, schema).toArrow()
