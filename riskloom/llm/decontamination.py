"""Detect and remove benchmark contamination in training documents, entirely in the JVM.

The benchmark's normalised word n-grams (windows) are hashed into a broadcast set. A single scan of
the documents probes the set with every n-gram, and the few candidates are verified by exact match.
A very large benchmark is sharded into several sets with one scan each, so only candidate n-grams
are shuffled, regardless of benchmark size.

Items shorter than a window are also indexed by a prefix as long as the shortest item. Each document
position therefore takes two probes, with more needed only where such a prefix matches.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_prepend,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.documents import (
    SPANS,
    row_key,
    pack_passthrough_columns,
    total_span_length,
    restore_passthrough_columns,
)
from riskloom.operators.joins import Lookup
from riskloom.session import checkpoint

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_SEPARATOR_RANGES = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Maximum buckets (rows) per set. A hash's low bits select the bucket that stores its upper 32 bits.
_HASH_SET_BUCKETS = 1 << 17


def normalised_words(text: Column | str) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null gives an empty array."""
    normalised = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalised, " "), "")


@dataclass(frozen=True)
class BenchmarkIndex:
    """An n-gram index of benchmark items that can be reused across corpora.

    A word in a document is a hit if it is part of a matching n-gram. Matching runs on the original
    text only, so new matches created by removing a span are not detected.

    Null texts and texts without words never match. Matching depends only on a row's text, even if
    its id is null or duplicated. Texts are never truncated, and empty input produces empty output.
    """

    hash_sets: list[DataFrame]
    windows: Lookup
    lengths: list[int]

    @classmethod
    def of(
        cls, benchmark: DataFrame, window: int = 10, windows_per_scan: int = 4_000_000
    ) -> "BenchmarkIndex":
        """Build an index from a DataFrame of ``item_id`` and ``text``.

        An item shorter than ``window`` is a single n-gram, and items without words are ignored.
        Items with a null id still match documents but are not listed in ``items``. Beyond the fixed
        bucket overhead, a hash set takes 4 bytes per n-gram or 8 per short item, so
        ``windows_per_scan`` bounds the broadcast size. It does not affect the results.
        """
        if window < 1:
            raise ValueError("a window needs at least one word")
        items = benchmark.select(
            col("item_id").cast("string"), normalised_words("text").alias("words")
        ).withColumn("length", greatest(least(size("words"), lit(window)), lit(1)))
        ngrams = _explode_window_starts(items, "length").withColumn(
            "gram", concat_ws(" ", _window_words())
        )
        windows = Lookup.of(
            ngrams.groupBy("gram", "length").agg(collect_set("item_id").alias("items"))
        )
        n_windows, lengths = windows.table.agg(
            count("*"), collect_set("length")
        ).first()
        n_scans = 1 + n_windows // windows_per_scan
        lengths = sorted(lengths) or [window]
        words = split("gram", " ")
        prefix_len = when(col("length") < lengths[-1], lengths[0]).otherwise(
            col("length")
        )
        full_and_prefix = array(
            xxhash64(words), xxhash64(F.slice(words, 1, prefix_len))
        )
        hashes = windows.table.select(
            pmod(F.hash("gram"), n_scans).alias("scan"),
            explode(full_and_prefix).alias("hash"),
        )
        grouped = hashes.groupBy("scan", _hash_bucket().alias("set_row"))
        buckets = checkpoint(
            grouped.agg(collect_set(_hash_upper_bits()).alias("listed"))
        )
        hash_sets = [buckets.filter(col("scan") == scan) for scan in range(n_scans)]
        return cls(hash_sets, windows.part(lambda df: df.drop("length")), lengths)

    @property
    def widths(self) -> list[int]:
        """The n-gram lengths probed at every document position."""
        return sorted({self.lengths[0], self.lengths[-1]})

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``hit_spans`` (half-open word ranges) and ``items`` (matched
        item ids, as sorted strings) to every row, overwriting any columns with those names.
        """
        rows = _with_row_key(docs).withColumn(
            "n_words", size(normalised_words("text")).cast("long")
        )
        spans = coalesce("spans", array().cast(SPANS))
        output_cols = {
            "doc_id": "doc_id",
            "text": "text",
            "n_words": "n_words",
            "n_hit": total_span_length(spans),
            "hit_spans": spans,
            "items": coalesce("items", array().cast("array<string>")),
        }
        return restore_passthrough_columns(
            rows.join(self._hits(docs), "row", "left"), docs, output_cols
        )

    def remove_documents(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated documents and return the remaining rows unchanged."""
        clean = Lookup.of(self._hits(docs).select("row")).attach(
            _with_row_key(docs), ["row"], "left_anti"
        )
        return restore_passthrough_columns(
            clean, docs, {"doc_id": "doc_id", "text": "text"}
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matched words and their trailing separators from ``text``, keeping all rows."""
        rows = Lookup.of(self._hits(docs).drop("items")).attach(
            _with_row_key(docs), ["row"]
        )
        has_hits = isnotnull("spans")
        pattern = lit(f"[^{_SEPARATOR_RANGES}]+[{_SEPARATOR_RANGES}]*")
        rows = rows.withColumn(
            "pieces", when(has_hits, regexp_extract_all("text", pattern, 0))
        )
        clean_segments = zip_with(
            array_prepend("spans.end", lit(0).cast("long")),
            array_append("spans.start", size("pieces").cast("long")),
            lambda start, end: F.slice("pieces", start + 1, end - start),
        )
        leading_seps = regexp_extract("text", f"^[{_SEPARATOR_RANGES}]*", 0)
        clean_text = when(
            has_hits, concat_ws("", leading_seps, flatten(clean_segments))
        ).otherwise(col("text"))
        return restore_passthrough_columns(
            rows, docs, {"doc_id": "doc_id", "text": clean_text}
        )

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Return the matched ``spans`` and ``items`` for each contaminated ``row``."""
        words = _with_row_key(docs).select(
            "row", normalised_words("text").alias("words")
        )
        starts = _explode_window_starts(
            words.withColumn("length", explode(lit(self.widths))), "length"
        )
        candidates = [self._passed(starts, hash_set) for hash_set in self.hash_sets]
        if len(candidates) > 1 or not self.windows.fits_broadcast:
            # Checkpoint so only one set is in memory at a time and salting avoids a corpus rescan.
            candidates = [checkpoint(ngrams) for ngrams in candidates]
        verified = self.windows.attach(
            reduce(DataFrame.union, candidates), ["gram"], "inner"
        )

        def union_arrays(arrays: Column | str) -> Column:
            return sort_array(array_distinct(flatten(collect_set(arrays))))

        hit_positions = sequence("start", col("start") + col("length") - 1)
        hits = verified.groupBy("row").agg(
            union_arrays(hit_positions).alias("hit"),
            union_arrays("items").alias("items"),
        )
        shifted = transform("hit", lambda position: position + 1)
        spans = arrays_zip(array_except("hit", shifted), array_except(shifted, "hit"))
        return hits.select("row", spans.cast(SPANS).alias("spans"), "items")

    def _passed(self, starts: DataFrame, hash_set: DataFrame) -> DataFrame:
        """Return the candidate n-grams in ``hash_set``, building ``gram`` strings only for those."""
        candidates = _filter_by_hash_set(starts, hash_set)
        if len(self.lengths) > 2:
            is_prefix = col("length") < self.lengths[-1]
            probe_lengths = when(is_prefix, lit(self.lengths[:-1])).otherwise(
                array("length")
            )
            expanded = candidates.withColumn("length", explode(probe_lengths))
            candidates = _filter_by_hash_set(
                expanded.filter("start + length <= size(words)"), hash_set
            )
        return candidates.select(
            "row", "start", "length", concat_ws(" ", _window_words()).alias("gram")
        )


def _filter_by_hash_set(ngrams: DataFrame, hash_set: DataFrame) -> DataFrame:
    in_set = (_hash_bucket() == col("set_row")) & array_contains(
        "listed", _hash_upper_bits()
    )
    hashed = ngrams.withColumn("hash", xxhash64(_window_words()))
    return hashed.join(broadcast(hash_set), in_set).select(*ngrams.columns)


def _hash_bucket() -> Column:
    return col("hash").bitwiseAND(_HASH_SET_BUCKETS - 1)


def _hash_upper_bits() -> Column:
    return shiftright("hash", 32).cast("int")


def _with_row_key(docs: DataFrame) -> DataFrame:
    return pack_passthrough_columns(docs, doc_id="long", text="string").select(
        "*", row_key()
    )


def _explode_window_starts(df: DataFrame, length_col: str) -> DataFrame:
    """Emit one row per ``start`` index where an n-gram of ``length_col`` words fits in ``words``."""
    max_start = size("words") - col(length_col)
    return df.withColumn(
        "start", explode(when(max_start >= 0, sequence(lit(0), max_start)))
    )


def _window_words() -> Column:
    return F.slice("words", col("start") + 1, "length")
