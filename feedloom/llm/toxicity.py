"""Toxicity scoring with a weighted k-nearest-neighbours (kNN) classifier.

A text's vector includes all of its words. However, a few words can make a long text toxic, and plain cosine similarity
would mostly measure topic, so words associated with the toxic label (indicative terms) are boosted. An extra term
counts a text's pairs of such words, so that two abusive texts are similar even if their insults differ, and dissimilar
to a text with one isolated use of such a word.

Every document becomes a TF-IDF vector, with document frequencies from the whole corpus. A block-max index finds its
nearest labelled examples by exact cosine similarity, and their votes are weighted by similarity. Platt scaling, fitted
to the examples' leave-one-out votes, converts votes to probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_lists,
    row_slices,
    row_sums,
    sigmoid,
    unpack_lists,
)
from feedloom.llm.block_max import NO_NEIGHBOUR, BlockMaxIndex, SparseVectors
from feedloom.llm.documents import text_digest, exclude_documents
from feedloom.llm.examples import labelled_sample
from feedloom.llm.shingles import (
    Words,
    build_shingle_sets,
    compute_signatures,
    split_words,
)
from feedloom.llm.tasks import map_texts, release_memory, broadcast_with_code
from feedloom.operators.joins import join_lookup
from feedloom.operators.ordering import top_per_group
from feedloom.scratch import materialize, materialize_result

# The vocabulary is the words of the examples. Out-of-vocabulary (OOV) words go in `unseen`: they match no example, but
# still contribute to the vector's norm.
_COUNTS_SCHEMA = "terms array<int>, counts array<int>, unseen array<struct<word: string, times: int>>"
_SCORES_SCHEMA = "score double, terms array<string>, evidence array<struct<doc_id: bigint, cosine: double, toxic: boolean>>"
_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN ]+"

# Id and name of the synthetic term that counts pairs of indicative words. The name can't collide with a real word.
_PAIRS, _PAIRS_NAME = 0, "(pairs)"

# Two indicative words outweigh a paragraph of other words, but not many pages.
_INDICATIVE_TERM_BOOST = 10.0
# Unit vectors quantized to this step have exact dot products, so results don't depend on summation order.
_WEIGHT_STEP = 2.0**-26
_COSINE_DECIMALS = 6
_MAX_TERMS_PER_BATCH = 250_000

# Critical value of the log-likelihood ratio at p = 0.005.
_SIGNIFICANCE_THRESHOLD = 7.88
_TERMS_PER_EXAMPLE = 4
_MIN_RELATIVE_STRENGTH = 0.25
_MAX_EVIDENCE_EXAMPLES = 3
_CROWD_SHINGLE_WORDS, _CROWD_COORDINATES = 2, 3


@dataclass(frozen=True)
class KnnSettings:
    """The number of neighbours (`voters`) and size limits for the model, which is collected and broadcast.

    The model is fitted on at most `max_examples` labelled documents. All are indexed with all their words, in shards
    of at most `max_postings` postings; a longer example gets its own shard. Every shard is searched.
    """

    voters: int = 15
    max_examples: int = 20_000
    max_postings: int = 2_000_000


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: KnnSettings = KnnSettings()
) -> DataFrame:
    """Train on the `docs` that have `labels` (`doc_id`, `label`; 1 is toxic), and score all `docs`.

    Each output row has `doc_id`, `digest`, a `score` from 0 to 1, the document's indicative words as `terms`, and its
    nearest examples as `evidence`. Identical texts get identical scores, regardless of id. A text that shares no word
    with any example, such as a null or empty one, gets no votes and hence the lowest score. If there are no toxic
    examples, every score is 0.
    """

    def compute() -> DataFrame:
        spark = docs.sparkSession
        sample = materialize(
            labelled_sample(docs, labels, settings.max_examples), "examples"
        )
        indicative_terms = _select_indicative_terms(_deduplicate_examples(sample))
        vocabulary = _build_vocabulary(sample, indicative_terms)
        vocabulary_bc = broadcast_with_code(spark, vocabulary)

        def count_terms(texts: pa.Array) -> list[pa.Array]:
            return _count_terms(texts, vocabulary_bc.value, len(indicative_terms))

        term_counts = materialize(
            map_texts(docs, count_terms, _COUNTS_SCHEMA, ["doc_id", text_digest()]),
            "counts",
        )
        examples = materialize(
            map_texts(
                sample, count_terms, _COUNTS_SCHEMA, ["digest", "doc_id", "label"]
            ),
            "example_counts",
        )
        num_docs = term_counts.count()
        weights = _compute_term_weights(
            term_counts, num_docs, len(vocabulary), len(indicative_terms)
        )
        model_bc = broadcast_with_code(
            spark,
            KnnModel(
                indicative_terms,
                weights,
                _collect_in_batches(examples, settings.max_postings),
                settings.voters,
            ),
        )
        release_memory()

        def leave_one_out_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                yield pa.record_batch(
                    {
                        "vote": model_bc.value.votes_of_the_others(batch),
                        "label": batch["label"],
                    }
                )
            release_memory()

        votes_pdf = (
            examples.mapInArrow(leave_one_out_votes, "vote double, label int")
            .toPandas()
            .sort_values(["vote", "label"])
        )
        calibration = _calibrate(
            votes_pdf["vote"].to_numpy(), votes_pdf["label"].to_numpy() == 1
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                predictions = model_bc.value.judge(batch, *calibration)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "digest": batch["digest"],
                        **predictions,
                    }
                )
            release_memory()

        schema = (
            f"{term_counts.select('doc_id', 'digest').schema.toDDL()}, {_SCORES_SCHEMA}"
        )
        return _with_oov_squared_norm(term_counts, num_docs).mapInArrow(
            score_batches, schema
        )

    return materialize_result(docs.sparkSession, compute, "toxicity")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    settings: KnnSettings = KnnSettings(),
) -> DataFrame:
    """Return the rows that score below `threshold`, with all their columns."""
    return exclude_documents(
        docs, score_toxicity(docs, labels, settings).where(F.col("score") >= threshold)
    )


class KnnModel:
    """A kNN classifier over labelled examples, which are broadcast compressed and indexed lazily on the workers."""

    def __init__(
        self,
        indicative_terms: pa.Array,
        weights: np.ndarray,
        parts: Iterable[pa.RecordBatch],
        num_neighbours: int,
    ):
        self._telling = indicative_terms
        self._weights = weights
        self._voters = num_neighbours
        self._parts, doc_ids, labels = [], [], []
        for shard in parts:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, shard.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write(shard)
            self._parts.append((len(doc_ids), sink.getvalue().to_pybytes()))
            doc_ids += shard["doc_id"].to_pylist()
            labels += shard["label"].to_pylist()
        # Append sentinel entries for NO_NEIGHBOUR to index.
        self._doc_ids = np.array([*doc_ids, 0], np.int64)
        self._is_toxic = np.array([*labels, 0]) == 1

    def votes_of_the_others(self, examples: pa.RecordBatch) -> np.ndarray:
        neighbours, cosines = self._search(self._vectors(examples), self._voters + 1)
        is_self_match = (
            self._doc_ids[neighbours] == examples["doc_id"].to_numpy()[:, None]
        )
        other_indices = np.argsort(is_self_match, axis=1, kind="stable")[
            :, : self._voters
        ]
        return self._votes(
            np.take_along_axis(neighbours, other_indices, 1),
            np.take_along_axis(cosines, other_indices, 1),
        )

    def judge(
        self, texts: pa.RecordBatch, slope: float, intercept: float
    ) -> dict[str, pa.Array]:
        vectors = self._vectors(texts, texts["unseen_squares"].to_numpy())
        neighbours, cosines = self._search(vectors, self._voters)
        is_evidence = (neighbours != NO_NEIGHBOUR) & (
            np.arange(self._voters) < _MAX_EVIDENCE_EXAMPLES
        )
        example_indices = neighbours[is_evidence]
        evidence = [
            self._doc_ids[example_indices],
            cosines[is_evidence].round(_COSINE_DECIMALS),
            self._is_toxic[example_indices],
        ]
        is_indicative = (vectors.terms != _PAIRS) & (vectors.terms < len(self._telling))
        return {
            "score": pa.array(
                sigmoid(slope * self._votes(neighbours, cosines) + intercept)
            ),
            "terms": pack_lists(
                self._telling.take(vectors.terms[is_indicative]),
                lengths_to_offsets(is_indicative)[vectors.offsets],
            ),
            "evidence": pack_lists(
                pa.StructArray.from_arrays(evidence, ["doc_id", "cosine", "toxic"]),
                lengths_to_offsets(is_evidence.sum(axis=1)),
            ),
        }

    @cached_property
    def _indexes(self) -> list[tuple[int, BlockMaxIndex]]:
        """The offset of each shard's first example, paired with the shard's search index."""
        shards = (
            (offset, pa.ipc.open_stream(compressed).read_next_batch())
            for offset, compressed in self._parts
        )
        indexes = [
            (offset, BlockMaxIndex(self._in_steps(shard), len(self._weights)))
            for offset, shard in shards
        ]
        release_memory()
        return indexes

    def _in_steps(self, examples: pa.RecordBatch) -> SparseVectors:
        """Build vectors with weights stored as integer multiples of `_WEIGHT_STEP`, which take half the memory."""
        quantized = [
            (self._vectors(batch).weights / _WEIGHT_STEP).astype(np.int32)
            for batch in _split_batches([examples])
        ]
        term_ids, offsets = unpack_lists(examples["terms"])
        return SparseVectors(term_ids, np.concatenate(quantized), offsets)

    def _vectors(
        self, texts: pa.RecordBatch, oov_squared_norm: np.ndarray | float = 0.0
    ) -> SparseVectors:
        """Build vectors of (1 + log count) * weight, L2-normalized with OOV words included in the norm."""
        term_ids, offsets = unpack_lists(texts["terms"])
        weights = (1 + np.log(unpack_lists(texts["counts"])[0])) * self._weights[
            term_ids
        ]
        row_indices = offsets_to_row_indices(offsets)
        norms = np.sqrt(
            np.bincount(row_indices, np.square(weights), len(offsets) - 1)
            + oov_squared_norm
        )
        quantized = np.rint(weights / norms[row_indices] / _WEIGHT_STEP)
        return SparseVectors(
            term_ids.astype(np.int64), quantized * _WEIGHT_STEP, offsets
        )

    def _search(
        self, vectors: SparseVectors, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `count` nearest examples across all shards, and their cosine similarities."""
        shape = (len(vectors.offsets) - 1, count)
        neighbours = np.full(shape, NO_NEIGHBOUR)
        cosines = np.zeros(shape)
        for offset, index in self._indexes:
            shard_neighbours, dot_products = index.search(vectors, count)
            candidates, scores = np.hstack(
                [neighbours, shard_neighbours + offset]
            ), np.hstack([cosines, dot_products * _WEIGHT_STEP])
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            neighbours, cosines = (
                np.take_along_axis(values, top_k, 1) for values in (candidates, scores)
            )
        return neighbours, cosines

    def _votes(self, neighbours: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the weighted toxic vote share. One extra clean vote stops a few distant neighbours flagging a text."""
        weights = np.square(cosines)
        return (weights * self._is_toxic[neighbours]).sum(axis=1) / (
            weights.sum(axis=1) + 1
        )


def _calibrate(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit an increasing logistic curve to Platt's smoothed targets by Newton's method; return slope and intercept."""
    num_toxic = is_toxic.sum()
    num_clean = (~is_toxic).sum()
    if not num_toxic:
        return 0.0, -np.inf
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.column_stack([votes, np.ones_like(votes)])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(features @ coefficients)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, features.T @ (targets - probabilities))
    return (
        tuple(coefficients)
        if coefficients[0] > 0
        else (0.0, np.log((num_toxic + 1) / (num_clean + 1)))
    )


def _tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters, marks and digits."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WORD_SEPARATOR_PATTERN, " ")
    )


def _count_values_per_row(
    values: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values, their counts, and the row offsets."""
    packed_keys, counts = np.unique(row_indices << 32 | values, return_counts=True)
    return (
        packed_keys.astype(np.int32),
        counts.astype(np.int32),
        np.searchsorted(packed_keys >> 32, np.arange(num_rows + 1)),
    )


def _distinct_words(texts: pa.Array) -> list[pa.Array]:
    words = _tokenize_words(texts)
    word_ids, _, offsets = _count_values_per_row(
        words.numbers, offsets_to_row_indices(words.offsets), len(texts)
    )
    return [pack_lists(words.spellings.take(word_ids), offsets)]


def _lookup_term_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the vocabulary index of each distinct word, or -1 if it is out of vocabulary."""
    # Arrow builds a hash table of the second argument on every call, and a batch has far fewer words than the model.
    word_indices = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
    term_ids = np.full(len(words), -1, np.int32)
    matched_ids = np.flatnonzero(word_indices >= 0)
    term_ids[word_indices[matched_ids]] = matched_ids
    return term_ids


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array, num_indicative: int
) -> list[pa.Array]:
    words = _tokenize_words(texts)
    word_ids, counts, offsets = _count_values_per_row(
        words.numbers, offsets_to_row_indices(words.offsets), len(texts)
    )
    term_ids = _lookup_term_ids(words.spellings, vocabulary)[word_ids]
    in_vocabulary = term_ids >= 0
    oov = pa.StructArray.from_arrays(
        [words.spellings.take(word_ids[~in_vocabulary]), counts[~in_vocabulary]],
        ["word", "times"],
    )
    oov = pack_lists(oov, lengths_to_offsets(~in_vocabulary)[offsets])
    offsets = lengths_to_offsets(in_vocabulary)[offsets]
    order = np.argsort(offsets_to_row_indices(offsets) << 32 | term_ids[in_vocabulary])
    term_ids = term_ids[in_vocabulary][order]
    counts = counts[in_vocabulary][order]
    indicative_counts = row_sums(term_ids < num_indicative, offsets)
    pair_counts = indicative_counts * (indicative_counts - 1) // 2
    row_starts = offsets[:-1][pair_counts > 0]
    term_ids = np.insert(term_ids, row_starts, _PAIRS)
    counts = np.insert(counts, row_starts, pair_counts[pair_counts > 0])
    offsets = offsets + lengths_to_offsets(pair_counts > 0)
    return [pack_lists(term_ids, offsets), pack_lists(counts, offsets), oov]


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in row_slices(
            lengths_to_offsets(batch["terms"].value_lengths().to_numpy()),
            _MAX_TERMS_PER_BATCH,
        ):
            yield batch[row_slice]


def _collect_in_batches(
    examples: DataFrame, max_postings: int
) -> Iterator[pa.RecordBatch]:
    """Collect all examples to the driver in digest order, `max_postings` postings at a time."""
    sizes = sorted(examples.select("digest", F.size("terms")).collect())
    for row_slice in row_slices(
        lengths_to_offsets([size for _, size in sizes]), max_postings
    ):
        shard = examples.where(
            F.col("digest").between(
                F.lit(sizes[row_slice][0].digest), F.lit(sizes[row_slice][-1].digest)
            )
        )
        table = shard.drop("unseen").toArrow().sort_by("digest")
        release_memory()
        yield pa.record_batch(
            {name: table[name].combine_chunks() for name in table.column_names}
        )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and short MinHash signature. Near-duplicates would make harmless words look indicative."""

    def minhash(texts: pa.Array) -> list[np.ndarray]:
        return [
            compute_signatures(
                build_shingle_sets(texts, _CROWD_SHINGLE_WORDS), _CROWD_COORDINATES
            ).sum(axis=1)
        ]

    duplicate_groups = map_texts(
        sample, minhash, "signature bigint", ["doc_id", "label"]
    ).groupBy("label", "signature")
    representative_ids = materialize(
        duplicate_groups.agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "firsts"
    )
    return sample.join(F.broadcast(representative_ids), "doc_id")


def _select_indicative_terms(sample: DataFrame) -> pa.Array:
    """Select the words most strongly associated with toxicity from each toxic example.

    Strength is the log-likelihood ratio of word and label. Each example contributes only a few words, so a long text
    can't boost words that are significant by chance. Words that are not selected keep their unboosted weight.
    """
    num_examples, num_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()

    def explode_words(examples: DataFrame) -> DataFrame:
        word_arrays = map_texts(
            examples, _distinct_words, "words array<string>", ["doc_id", "label"]
        )
        return word_arrays.select("doc_id", "label", F.explode("words").alias("word"))

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
            for n in (successes, trials - successes)
        )

    toxic_freq = F.col("hits")
    doc_freq = F.col("tries")
    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, num_examples - doc_freq
    )
    strength = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(num_toxic), F.lit(num_examples))
    )
    counts = (
        explode_words(sample)
        .groupBy("word")
        .agg(F.sum("label").alias("hits"), F.count("*").alias("tries"))
    )
    candidates = counts.where(toxic_freq * num_examples > doc_freq * num_toxic).select(
        "word", strength.alias("strength")
    )
    occurrences = join_lookup(
        explode_words(sample.where("label = 1")),
        candidates.where(F.col("strength") >= _SIGNIFICANCE_THRESHOLD),
        ["word"],
    )
    top_by_doc = top_per_group(
        occurrences, ["doc_id"], [F.desc("strength"), "word"], _TERMS_PER_EXAMPLE
    ).groupBy("doc_id")
    selected = top_by_doc.agg(
        F.max("strength").alias("best"),
        F.collect_list(F.struct("word", "strength")).alias("signs"),
    )
    selected = selected.select("best", F.inline("signs")).where(
        F.col("strength") >= _MIN_RELATIVE_STRENGTH * F.col("best")
    )
    return pa.array(
        [
            _PAIRS_NAME,
            *sorted(word for (word,) in selected.select("word").distinct().collect()),
        ]
    )


def _build_vocabulary(sample: DataFrame, indicative_terms: pa.Array) -> pa.Array:
    """Return the indicative terms, followed by every other word in the examples."""
    word_arrays = map_texts(sample, _distinct_words, "words array<string>")
    words = (
        word_arrays.select(F.explode("words"))
        .distinct()
        .toArrow()[0]
        .combine_chunks()
        .cast(indicative_terms.type)
    )
    return pa.concat_arrays(
        [
            indicative_terms,
            words.filter(pc.invert(pc.is_in(words, indicative_terms))).sort(),
        ]
    )


def _smoothed_idf(doc_freq: Column, num_docs: int) -> Column:
    """Return the smoothed inverse document frequency."""
    return 1 + F.log((1 + num_docs) / (1 + doc_freq))


def _compute_term_weights(
    term_counts: DataFrame, num_docs: int, num_terms: int, num_indicative: int
) -> np.ndarray:
    """Compute each term's IDF over all documents, boosted for indicative terms."""
    doc_freqs = (
        term_counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    idf_table = doc_freqs.select(
        "term", _smoothed_idf(F.col("count"), num_docs).alias("rarity")
    ).toArrow()
    weights = np.ones(num_terms)
    weights[idf_table["term"].to_numpy()] = idf_table["rarity"].to_numpy()
    weights[:num_indicative] *= _INDICATIVE_TERM_BOOST
    return weights


def _with_oov_squared_norm(term_counts: DataFrame, num_docs: int) -> DataFrame:
    """Replace `unseen` with its sum of squared weights. OOV words grow with the corpus, so they are never collected."""
    oov_words = term_counts.select("digest", F.inline("unseen"))
    repeated_words = oov_words.groupBy("word").count().where(F.col("count") > 1)
    weight = (1 + F.log("times")) * _smoothed_idf(
        F.coalesce("count", F.lit(1)), num_docs
    )
    # Decimal sums are order-independent. Duplicate texts contribute the same squares, so take the mean, not the sum.
    mean_square = (
        F.avg((weight * weight).cast("decimal(14, 8)"))
        .cast("double")
        .alias("mean_square")
    )
    means_by_digest = (
        join_lookup(oov_words, repeated_words, ["word"], "left")
        .groupBy("digest")
        .agg(mean_square)
    )
    with_oov_count = term_counts.withColumn("unseen", F.size("unseen"))
    squared_norm = F.coalesce(F.col("mean_square") * F.col("unseen"), F.lit(0.0)).alias(
        "unseen_squares"
    )
    return join_lookup(with_oov_count, means_by_digest, ["digest"], "left").select(
        "doc_id", "digest", "terms", "counts", squared_norm
    )
