"""Tests for ML jobs, checking held-out accuracy and recovery of known patterns. All chat messages are synthetic."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.operators import chat_lines
from feedloom.operators.joins import HOT_KEY_SETTING
from feedloom.operators.sizing import SMALL_TABLE_SETTING
from feedloom.plans.learning import intents, issue_clusters, queries, related
from feedloom.plans.learning.intents import IntentModel
from feedloom.sources.tables import Tables
from feedloom.streaming.queries import stream_intent_scoring
from tests.helpers import make_df, rows_of


def _labelled_messages(tables: Tables):
    return intents.with_labels(
        chat_lines.customer_messages(tables.chat_lines()), tables.chat_intents()
    )


def _keyword_arrays(tables: Tables):
    return chat_lines.with_keyword_arrays(
        chat_lines.customer_messages(tables.chat_lines()), tables.stopwords()
    )


def test_classifier_scores_every_message_and_meets_held_out_accuracy(
    on_all_inputs, sample_dir
):
    def check(spark, data_dir):
        predictions = queries.chat_intent_classifier(spark, data_dir)
        messages = chat_lines.customer_messages(Tables(spark, data_dir).chat_lines())
        assert rows_of(predictions, "line_id") == rows_of(messages, "line_id")
        rows = predictions.collect()
        assert {row.predicted_intent for row in rows} <= {
            row.intent for row in rows if row.intent and not row.held_out
        }
        if data_dir == sample_dir:
            is_correct = [
                row.intent == row.predicted_intent
                for row in rows
                if row.intent and row.held_out
            ]
            assert sum(is_correct) >= 0.75 * len(is_correct) > 0
            overall = (
                queries.chat_intent_accuracy(spark, data_dir)
                .where(F.isnull("intent"))
                .first()
            )
            assert (overall.messages, overall.correct) == (
                len(is_correct),
                sum(is_correct),
            )

    on_all_inputs(check)


def test_held_out_labels_do_not_leak_and_reloaded_model_predictions_match(
    spark, output
):
    rows = [
        (1, "Card lost!", "card", False),
        (2, "claim denied", "claim", False),
        (3, "", None, False),
    ]
    rows += [(line_id, "lost my card", "cancel", True) for line_id in range(4, 10)]
    messages = make_df(
        spark, rows, "line_id int, chat string, intent string, held_out boolean"
    )
    predictions = intents.train_and_predict(messages, output)
    assert set(rows_of(predictions.where("held_out"), "predicted_intent")) == {
        ("card",)
    }
    reloaded_predictions = IntentModel.load(output).predict(messages)
    assert rows_of(reloaded_predictions, "line_id", "predicted_intent") == rows_of(
        predictions, "line_id", "predicted_intent"
    )


@pytest.mark.parametrize("intent", [None, "card"])
def test_model_handles_zero_or_one_intent(spark, output, intent):
    messages = make_df(spark, [("card lost", intent)], "chat string, intent string")
    IntentModel.train(messages).save(output)
    assert rows_of(IntentModel.load(output).predict(messages), "predicted_intent") == [
        (intent,)
    ]


def test_daily_mix_counts_labels_with_fallback_to_predictions(on_all_inputs):
    def check(spark, data_dir):
        messages = _labelled_messages(Tables(spark, data_dir))
        predictions = IntentModel.train(messages).predict(messages).collect()
        expected = Counter(
            (row.received_at.date(), row.intent or row.predicted_intent)
            for row in predictions
        )
        daily_totals = Counter(day for day, _ in expected.elements())
        daily_mix = queries.chat_intent_daily_mix(spark, data_dir).collect()
        assert {row[:2]: row.messages for row in daily_mix} == expected
        assert sum(row.labelled for row in daily_mix) == sum(
            row.intent is not None for row in predictions
        )
        assert all(
            row.day_share == row.messages / daily_totals[row.chat_date]
            for row in daily_mix
        )

    on_all_inputs(check)


def test_stream_scores_each_record_once_and_matches_batch_predictions(on_all_inputs):
    def check(spark, data_dir):
        tables = Tables(spark, data_dir)
        labelled_df = _labelled_messages(tables)
        messages = chat_lines.customer_messages(
            tables.chat_topic().distinct(), "record_value"
        )
        scored_df = stream_intent_scoring(spark, data_dir)
        assert rows_of(scored_df) == rows_of(
            IntentModel.train(labelled_df).predict(messages), *scored_df.columns
        )

    on_all_inputs(check)


def test_most_stream_predictions_match_token_based_intents(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    intent_counts_by_token = defaultdict(Counter)
    for row in _labelled_messages(tables).where(F.isnotnull("intent")).collect():
        for token in set(row.chat.split()):
            intent_counts_by_token[token][row.intent] += 1
    frequent_token_counts = {
        token: counts
        for token, counts in intent_counts_by_token.items()
        if counts.total() >= 20
    }
    intent_by_token = {
        token: max(counts, key=counts.get)
        for token, counts in frequent_token_counts.items()
        if max(counts.values()) >= 0.8 * counts.total()
    }
    messages = chat_lines.customer_messages(
        tables.chat_topic().distinct(), "record_value"
    )
    scored_rows = (
        stream_intent_scoring(spark, sample_dir)
        .join(messages, list(chat_lines.TOPIC_RECORD_KEY))
        .collect()
    )
    candidate_intents = [
        {
            intent_by_token[token]
            for token in row.chat.split()
            if token in intent_by_token
        }
        for row in scored_rows
    ]
    is_correct = [
        {row.predicted_intent} == expected
        for row, expected in zip(scored_rows, candidate_intents)
        if len(expected) == 1
    ]
    assert sum(is_correct) >= 0.75 * len(is_correct) > 100


def test_model_supports_many_intents_and_persists_feature_dimension(spark, output):
    messages = make_df(
        spark,
        [(f"a{n} b{n}", f"intent {n}") for n in range(300)],
        "chat string, intent string",
    )
    IntentModel.train(messages, features=2**12).save(output)
    assert (
        IntentModel.load(output)
        .predict(messages)
        .where("predicted_intent = intent")
        .count()
        == 300
    )


def test_cluster_themes_are_robust_to_100_000_unique_noise_tokens(spark, sample_dir):
    messages = _keyword_arrays(Tables(spark, sample_dir)).where(F.size("keywords") > 0)
    noise_tokens = F.expr(
        f"transform(sequence(0, {100_000 // messages.count()}), n -> concat('#', line_id, '-', n))"
    )
    noisy_df = messages.select(
        F.col("keywords").alias("words"),
        F.concat("keywords", noise_tokens).alias("keywords"),
    )
    clusters = defaultdict(list)
    for row in issue_clusters.cluster_messages(noisy_df).collect():
        clusters[row.cluster_id].append(row.words)
    _assert_themes(clusters)


def _assert_themes(clusters: dict[int, list]):
    assert len(clusters) >= 10
    assert max(map(len, clusters.values())) <= 0.25 * sum(map(len, clusters.values()))
    large_clusters = [bags for bags in clusters.values() if len(bags) >= 20]
    top_keyword_shares = [
        max(Counter(word for bag in bags for word in set(bag)).values()) / len(bags)
        for bags in large_clusters
    ]
    assert sum(share > 1 / 3 for share in top_keyword_shares) >= 5


def test_clusters_cover_every_message_and_have_themes(on_all_inputs, sample_dir):
    def check(spark, data_dir):
        messages = _keyword_arrays(Tables(spark, data_dir)).collect()
        keywords_by_line = {
            row.line_id: row.keywords for row in messages if row.keywords
        }
        assignments = queries.chat_issue_clusters(spark, data_dir).collect()
        assert sorted(row[:2] for row in assignments) == sorted(
            (line_id, len(words)) for line_id, words in keywords_by_line.items()
        )
        clusters = defaultdict(list)
        for row in assignments:
            clusters[row.cluster_id].append(
                tuple(sorted(keywords_by_line[row.line_id]))
            )
        assert clusters.keys() <= set(range(20))
        assert set(
            Counter(bag for bags in clusters.values() for bag in set(bags)).values()
        ) <= {1}
        if data_dir == sample_dir:
            _assert_themes(clusters)

    on_all_inputs(check)


def test_clustering_is_independent_of_partitioning(spark, awkward_dir):
    messages = _keyword_arrays(Tables(spark, awkward_dir)).select("line_id", "keywords")
    clustered_df = issue_clusters.cluster_messages(messages.repartition(5, "line_id"))
    summary = queries.chat_issue_summary(spark, awkward_dir)
    assert rows_of(issue_clusters.describe_clusters(clustered_df)) == rows_of(summary)


def test_cluster_assignments_propagate_along_long_keyword_chains(spark):
    chains = [
        (name, [f"{name}{n}", f"{name}{n + 1}"]) for name in "ab" for n in range(15)
    ]
    messages = make_df(
        spark,
        chains + [("a", ["a0"]), ("b", ["b0"])] * 5,
        "chain string, keywords array<string>",
    )
    clustered_df = issue_clusters.cluster_messages(messages, clusters=2)
    assert set(rows_of(clustered_df, "chain", "cluster_id")) == {("a", 0), ("b", 1)}


def test_in_memory_and_distributed_clustering_match(spark):
    rng = random.Random(1)
    distributed_session = spark.newSession()
    distributed_session.conf.set(SMALL_TABLE_SETTING, 0)
    rows = [(n, [f"w{rng.randrange(30)}" for _ in range(3)]) for n in range(60)]
    rows += [(100 + n, [f"w{n}", f"w{n + 1}"]) for n in range(29, 35)]
    in_memory_df, distributed_df = (
        make_df(session, rows, "line_id bigint, keywords array<string>")
        for session in (spark, distributed_session)
    )
    assert rows_of(issue_clusters.cluster_messages(in_memory_df, 3)) == rows_of(
        issue_clusters.cluster_messages(distributed_df, 3)
    )


def test_clustering_iterations_do_not_materialize_per_message_rows(spark, monkeypatch):
    rng = random.Random(2)
    blockwise_session = spark.newSession()
    blockwise_session.conf.set(SMALL_TABLE_SETTING, 20_000)
    blockwise_session.conf.set(HOT_KEY_SETTING, 1000)
    rows = [
        (n, [f"#{n}", *(f"{'ab'[n % 2]}{rng.randrange(9)}" for _ in range(3))])
        for n in range(1000)
    ]
    in_memory_df, blockwise_df = (
        make_df(session, rows, "line_id bigint, keywords array<string>")
        for session in (spark, blockwise_session)
    )
    expected = rows_of(issue_clusters.cluster_messages(in_memory_df, 4))
    materialized_dfs = []
    original_materialize = issue_clusters.materialize
    monkeypatch.setattr(
        issue_clusters,
        "materialize",
        lambda *args: materialized_dfs.append(original_materialize(*args))
        or materialized_dfs[-1],
    )
    monkeypatch.setattr(
        issue_clusters,
        "materialize_result",
        lambda session, compute, purpose: compute(),
    )
    assert rows_of(issue_clusters.cluster_messages(blockwise_df, 4)) == expected
    assert sum(df.count() >= len(rows) for df in materialized_dfs) == len(
        ["bags", "entries", "result"]
    )


def test_single_message_produces_single_cluster(spark):
    clustered_df = issue_clusters.cluster_messages(
        make_df(spark, [(["lost", "card"],), ([],)], "keywords array<string>")
    )
    assert rows_of(issue_clusters.describe_clusters(clustered_df)) == [
        (0, 1, ["card", "lost"])
    ]


def test_synonyms_are_nearest_neighbours(spark):
    context_by_synonyms = {
        ("bill", "invoice"): "late high wrong",
        ("doctor", "physician"): "find near visit",
        ("app", "site"): "slow login error",
    }
    rng = random.Random(1)
    messages = [
        ([rng.choice(synonyms), *rng.sample(context.split(), 2)],)
        for synonyms, context in [*context_by_synonyms.items()] * 100
    ]
    related_df = related.find_related_keywords(
        make_df(spark, messages, "keywords array<string>")
    )
    nearest = dict(
        rows_of(related_df.where("seqno = 1"), "chatkeywords", "related_keyword")
    )
    assert all(
        nearest[word] == synonym and nearest[synonym] == word
        for word, synonym in context_by_synonyms
    )


def test_rare_pair_is_found_among_40_000_other_messages(spark):
    rng = random.Random(1)
    background_rows = [
        ([f"w{int(rng.paretovariate(1))}" for _ in range(4)],) for _ in range(40_000)
    ]
    rare_pair_rows = [
        ([word, "ramp", "battery", "w1"],) for word in ("wheelchair", "scooter")
    ] * 25
    related_df = related.find_related_keywords(
        make_df(spark, background_rows + rare_pair_rows, "keywords array<string>")
    )
    nearest = rows_of(
        related_df.where("seqno = 1 AND chatkeywords IN ('wheelchair', 'scooter')")
    )
    assert nearest == [
        ("scooter", 1, "wheelchair", 1.0),
        ("wheelchair", 1, "scooter", 1.0),
    ]


@pytest.mark.parametrize(
    ("bucket_keywords", "least_recall"),
    [(related.KEYWORDS_PER_BUCKET, 0.97), (64, 0.9)],
)
def test_related_keywords_meet_minimum_recall_against_brute_force(
    spark, sample_dir, bucket_keywords, least_recall
):
    messages = _keyword_arrays(Tables(spark, sample_dir))
    entries = related.build_context_vectors(messages, reach=3).toPandas()
    vectors = entries.pivot(
        index="chatkeywords", columns="context", values="weight"
    ).fillna(0)
    similarities = (
        vectors.to_numpy() @ vectors.to_numpy().T * (1 - np.eye(len(vectors)))
    )
    top_similarities = -np.sort(-similarities)[:, :5]
    related_pdf = related.find_related_keywords(
        messages, bucket_keywords=bucket_keywords
    ).toPandas()
    keyword_idx, neighbour_idx = (
        vectors.index.get_indexer(related_pdf[column])
        for column in ("chatkeywords", "related_keyword")
    )
    assert np.allclose(
        related_pdf["similarity"], similarities[keyword_idx, neighbour_idx], atol=1e-8
    )
    assert (
        similarities[keyword_idx, neighbour_idx]
        >= top_similarities[keyword_idx, -1] - 1e-8
    ).sum() / np.count_nonzero(top_similarities) >= least_recall


def test_search_over_codes_with_shared_context_is_exact_with_bounded_replication(
    spark, monkeypatch
):
    rng = random.Random(3)
    code_rows = [
        ([f"a{rng.randrange(60)}", f"b{rng.randrange(60)}", "ref", f"#{n}"],)
        for n in range(4000)
    ]
    code_rows += [(["last", "week", "ref", f"+{n}"],) for n in range(20_000)] + [
        (["ref", "alone"],)
    ]
    messages = make_df(
        spark, code_rows + [(["kind", "regards"],)] * 300_000, "keywords array<string>"
    )
    tile_dfs, original_tiles = [], related._tiles
    monkeypatch.setattr(
        related,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    related_rows = rows_of(
        related.find_related_keywords(
            messages, bucket_keywords=2000, index_weights=50_000
        )
    )
    assert (
        tile_dfs[0].count() < len(code_rows)
        and tile_dfs[0].select("tile").distinct().count() == 4
    )
    entries = related.build_context_vectors(messages, reach=3).toPandas()
    row_indices, vocabulary = entries["chatkeywords"].factorize(sort=True)
    for word in ["alone", "ref", "a1", "+0", "+19999", *(f"#{n}" for n in range(25))]:
        query_vector = entries[entries["chatkeywords"] == word].set_index("context")[
            "weight"
        ]
        similarities = np.bincount(
            row_indices,
            entries["weight"] * entries["context"].map(query_vector).fillna(0),
        ).round(9)
        similarities[vocabulary.get_loc(word)] = 0
        expected = [
            vocabulary[idx]
            for idx in np.argsort(-similarities, kind="stable")[:5]
            if similarities[idx]
        ]
        assert [
            neighbour for keyword, _, neighbour, _ in related_rows if keyword == word
        ] == expected


def test_frequent_and_rare_keywords_get_exact_nearest_neighbours(spark):
    messages = _keyword_arrays(
        Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    )
    entries = related.build_context_vectors(messages, reach=3).toPandas()
    (keyword_indices, vocabulary), (context_indices, contexts) = (
        entries[column].factorize(sort=True) for column in ("chatkeywords", "context")
    )
    weight_matrix = np.zeros((len(contexts), len(vocabulary)))
    weight_matrix[context_indices, keyword_indices] = entries["weight"]
    neighbours_by_word = defaultdict(list)
    for word, _, neighbour, _ in sorted(
        related.find_related_keywords(messages).collect()
    ):
        neighbours_by_word[word].append(neighbour)
    frequent_matches, rare_matches = [], []
    for word, entry_indices in entries.groupby("chatkeywords").indices.items():
        similarities = (
            entries["weight"].to_numpy()[entry_indices]
            @ weight_matrix[context_indices[entry_indices]]
        ).round(9)
        similarities[keyword_indices[entry_indices[0]]] = 0
        expected = [
            vocabulary[idx]
            for idx in np.argsort(-similarities, kind="stable")[:5]
            if similarities[idx]
        ]
        (frequent_matches if len(entry_indices) > 96 else rare_matches).append(
            neighbours_by_word[word] == expected
        )
    assert sum(frequent_matches) == len(frequent_matches) > 100
    assert sum(rare_matches) == len(rare_matches) > 5000


def test_related_keywords_are_ranked_by_similarity(on_all_inputs):
    def check(spark, data_dir):
        similarities_by_word = defaultdict(list)
        for word, seqno, neighbour, similarity in rows_of(
            queries.related_keywords(spark, data_dir)
        ):
            similarities_by_word[word].append(similarity)
            assert word != neighbour and seqno == len(similarities_by_word[word]) <= 5
            assert 0 < similarity == min(similarities_by_word[word]) <= 1
        assert similarities_by_word or Tables(spark, data_dir).chat_lines().isEmpty()

    on_all_inputs(check)
