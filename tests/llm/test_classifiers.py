"""Tests for the quality, toxicity and language classifiers: held-out accuracy and edge-case handling."""

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from epiloom.llm import language_id, quality, toxicity
from epiloom.llm.language_id import document_languages, train_language_identifier
from epiloom.llm.quality import (
    BASE_STATISTICS_SQL,
    fails_base_rule,
    learn_decision_list,
    quality_scores,
    quality_verdicts,
    text_statistics,
    train_passage_attention,
)
from epiloom.llm.toxicity import (
    SubsequenceKernel,
    toxicity_scores,
    train_toxicity_classifier,
)
from epiloom.llm.training import SampleLimits, sample_labelled_texts
from tests.llm import plain
from tests.llm.conftest import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_same_rows, make_df


def make_labelled_documents(spark, label_col, examples):
    """Build the documents and labels DataFrames from (text, label) pairs."""
    df = make_df(
        spark,
        f"doc_id long, text string, {label_col} int",
        [(n, *pair) for n, pair in enumerate(examples)],
    )
    return df.drop(label_col), df.drop("text")


def apply_to_texts(spark, column_fn, texts):
    df = make_df(spark, "number int, text string", list(enumerate(texts)))
    return [
        result
        for _, result in sorted(df.select("number", column_fn(col("text"))).collect())
    ]


def join_ground_truth(spark, data_dir, result_df):
    documents, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet").toPandas()
        for name in ("documents", "labels")
    )
    rows = result_df.toPandas()
    assert sorted(rows.doc_id) == sorted(documents.doc_id)
    return rows.merge(documents).merge(labels, how="left")


def compute_statistics_with_sql(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents.select("doc_id", "text").toArrow())
        return connection.sql(BASE_STATISTICS_SQL).to_arrow_table()


def test_sample_is_bounded_balanced_untruncated_and_deduplicated(spark):
    examples = (
        [(generate_text(n), int(n < 10)) for n in range(300)]
        + [(generate_text(0), 1)] * 100
        + [(generate_text(999), None)]
    )
    documents, labels = make_labelled_documents(spark, "toxic", examples)
    sample = sample_labelled_texts(
        documents, labels, "toxic", SampleLimits(rows=30)
    ).collect()
    assert (
        len({row.text for row in sample}) == len(sample) == 30
        and sum(row.label for row in sample) == 10
    )
    assert sum(row.weight for row in sample) == pytest.approx(300)
    small_sample = sample_labelled_texts(
        documents.repartition(7), labels, "toxic", SampleLimits(30, 2000)
    ).collect()
    assert 1500 < sum(len(row.text) for row in small_sample) <= 2000
    assert {row.text for row in small_sample} < {row.text for row in sample}


def test_quality_verdicts_match_reference_sql_and_labels(spark, small_dir):
    verdicts = quality_verdicts(spark, small_dir).cache()
    expected = compute_statistics_with_sql(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert_same_rows(verdicts.select(*expected.column_names), expected)
    rows = join_ground_truth(spark, small_dir, verdicts)
    eval_rows = rows[~rows.base_failed].dropna(subset="quality")
    assert (
        not rows[rows.base_failed].kept.any()
        and (eval_rows.kept == eval_rows.quality).mean() > 0.99
    )


def test_text_statistics_match_reference_sql_on_edge_cases(spark, odd_rows):
    documents = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, row[1]) for doc_id, row in enumerate(odd_rows)],
    )
    expected = compute_statistics_with_sql(documents)
    counts = text_statistics(col("text"))
    actual = documents.select(
        "doc_id", counts.alias("counts"), fails_base_rule(counts).alias("base_failed")
    )
    assert_same_rows(
        actual.select("*", "counts.*").select(*expected.column_names), expected
    )


def test_decision_list_learns_conjunction_and_second_rule_from_noisy_labels(spark):
    def make_example(seed):
        is_upper = seed % 2
        has_numbers = seed % 3 == 0
        has_pipes = seed % 11 == 0
        text = (
            (generate_text(seed).upper() if is_upper else generate_text(seed))
            + " 2024" * 6 * has_numbers
            + " x|y" * 6 * has_pipes
        )
        return text, int(not ((is_upper and has_numbers) or has_pipes))

    noisy_examples = [
        (text, label ^ (seed % 97 == 5))
        for seed in range(600)
        for text, label in [make_example(seed)]
    ]
    model = learn_decision_list(
        *make_labelled_documents(spark, "quality", noisy_examples)
    )
    assert 2 <= len(model.rules) <= 5 and any(len(rule) > 1 for rule in model.rules)
    texts, labels = zip(*map(make_example, range(1000, 1200)))
    rejections = apply_to_texts(
        spark, lambda text: model.rejection(text_statistics(text)), texts
    )
    assert (
        np.mean(
            [
                (rejection is None) == label
                for rejection, label in zip(rejections, labels)
            ]
        )
        >= 0.97
    )


@pytest.mark.parametrize(
    ("job", "label", "folds", "remainder", "accuracy"),
    [(quality_scores, "quality", 3, 1, 0.97), (toxicity_scores, "toxic", 5, 0, 0.93)],
)
def test_scores_are_accurate_on_held_out_documents(
    spark, small_dir, job, label, folds, remainder, accuracy
):
    rows = join_ground_truth(spark, small_dir, job(spark, small_dir))
    assert list(rows.held_out) == [
        plain.hash_fold(doc_id, folds) == remainder for doc_id in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.5)).all()
    )
    held_out_rows = rows[rows.held_out].dropna(subset=label)
    assert (held_out_rows.predicted == held_out_rows[label]).mean() >= accuracy


def test_attention_locates_single_spam_passage_in_long_text(spark):
    def make_text(seed, num_passages, spam_index=None):
        return " ".join(
            "$$$ WIN!!! " * 32 if n == spam_index else generate_text(seed * 100 + n, 64)
            for n in range(num_passages)
        )

    examples = [
        (make_text(seed, 6, seed % 6 if seed % 5 < 2 else None), int(seed % 5 >= 2))
        for seed in range(100)
    ]
    classifier = train_passage_attention(
        *make_labelled_documents(spark, "quality", examples), steps=300
    )
    clean, spam = apply_to_texts(
        spark,
        classifier.assess,
        [make_text(500, 12), make_text(500, 12, spam_index=11)],
    )
    assert spam.score < 0.5 < clean.score
    assert np.argmax(spam.attention) == 11 and sum(spam.attention) == pytest.approx(
        1, abs=1e-5
    )


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(5)
    shapes = {
        "encoder": (5, 4),
        "encoder_bias": 4,
        "content": (4, 3),
        "gate": (4, 3),
        "interest": 3,
        "output": 4,
    }
    weights = {
        name: rng.normal(size=shape)
        for name, shape in (shapes | {"output_bias": 1}).items()
    }
    features = rng.normal(size=(6, 5))
    sizes = np.array([1, 3, 2])
    labels = np.array([1, 0, 1])

    def compute_loss(params):
        return -np.log(
            np.abs(
                1 - labels - quality._attention_forward(params, features, sizes).scores
            )
        ).sum()

    gradient = quality._attention_gradient(weights, features, sizes, labels, np.ones(3))
    for name, values in weights.items():
        step = rng.normal(0, 1e-6, values.shape)
        finite_diff = (
            compute_loss(weights | {name: values + step})
            - compute_loss(weights | {name: values - step})
        ) / 2
        assert (gradient[name] * step).sum() == pytest.approx(finite_diff, rel=1e-5)


def test_kernel_matches_sum_over_common_subsequences():
    spellings = ["banana", "bandana", "nab", "to", "cabana"]
    words = toxicity._tokenize_sentences(pa.array(spellings)).flatten().flatten()
    kernel = SubsequenceKernel(decay=0.6, max_gap=2, power=2)
    expected = [
        [plain.subsequence_similarity(left, right, 0.6, 2) ** 2 for right in spellings]
        for left in spellings
    ]
    np.testing.assert_allclose(kernel.matrix(words, words), expected, atol=1e-6)


def test_detects_insults_when_obfuscated_or_at_end_of_long_text(spark):
    # The insults and sentences are synthetic.
    insults = ["grumbleworth", "snivelpudge", "dunderfrump"]
    sentences = [generate_text(seed, 8).replace(".", "") for seed in range(400)]
    examples = [
        (f"{text} {insults[n % 3]}", 1) if n % 4 == 0 else (text, 0)
        for n, text in enumerate(sentences)
    ]
    classifier = train_toxicity_classifier(
        *make_labelled_documents(spark, "toxic", examples), landmark_count=32
    )
    spellings = [
        "SNIVELPUDGE",
        "g r u m b l e w o r t h",
        "s.n.i.v.e.l.p.u.d.g.e",
        "dunder-fru*mp",
        "grumbleeworth",
    ]
    toxic_texts = [f"bako lina {spelling} kebi." for spelling in spellings] + [
        generate_text(7, 3000) + " dunderfrump"
    ]
    results = apply_to_texts(
        spark,
        classifier.assess,
        [*toxic_texts, generate_text(8, 3000), "bako lina worth kebi.", None, "?!"],
    )
    assert [max(result.margins, default=-1) > 0 for result in results] == [True] * 6 + [
        False
    ] * 4
    assert [result.score >= 0.5 for result in results] == [True] * 6 + [False] * 4


def test_short_insult_margins_are_unchanged_by_inserted_spaces_or_letter(spark):
    # The sentences and obfuscated spellings are synthetic.
    insults = ["stupid", "moron", "idiot", "trash", "worthless"]
    benign_words = ["thrash", "worth", "less"]
    sentences = [generate_text(seed, 8).replace(".", "") for seed in range(400)]
    examples = [
        (f"{text} {insults[n % 5]}", 1) for n, text in enumerate(sentences[:100])
    ]
    examples += [
        (f"{text} {benign_words[n % 3]}", 0) for n, text in enumerate(sentences[100:])
    ]
    classifier = train_toxicity_classifier(
        *make_labelled_documents(spark, "toxic", examples), landmark_count=32
    )

    variant_to_insult = {
        word[:i] + char + word[i:]: word
        for word in insults
        for i in range(1, len(word))
        for char in " x"
    }
    variant_to_insult |= {"st up id": "stupid", "mmoron": "moron", "idiott": "idiot"}
    del variant_to_insult["worth less"]
    benign_spellings = ["thrash", "worth less", "mo. Ron", "mo lina ron"]
    spellings = [*insults, *variant_to_insult, *benign_spellings]
    results = dict(
        zip(
            spellings,
            apply_to_texts(
                spark,
                classifier.assess,
                [f"bako lina {spelling} kebi." for spelling in spellings],
            ),
        )
    )
    assert [
        spelling for spelling in variant_to_insult if results[spelling].score < 0.5
    ] == []
    assert all(
        results[spelling].margins == pytest.approx(results[word].margins)
        for spelling, word in variant_to_insult.items()
    )
    assert [
        spelling for spelling in benign_spellings if results[spelling].score >= 0.5
    ] == []


def test_language_predictions_are_accurate_and_calibrated_on_held_out_documents(
    spark, small_dir
):
    rows = join_ground_truth(spark, small_dir, document_languages(spark, small_dir))
    assert list(rows.held_out) == [
        plain.hash_fold(doc_id, 4) == 2 for doc_id in rows.doc_id
    ]
    held_out_rows = rows[rows.held_out]
    accuracy = (held_out_rows.lang_pred == held_out_rows.lang).mean()
    assert accuracy >= 0.98 and held_out_rows.score.mean() == pytest.approx(
        accuracy, abs=0.04
    )


def test_tf_idf_dot_products_match_reference(spark):
    texts = ["Banana bandana", "Añejo, 42 bananas!", "шум", ""]
    normalized = [
        f" {''.join(char.lower() if char.isalpha() else ' ' for char in text)} "
        for text in texts
    ]
    counts = [
        Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))
        for text in normalized
    ]
    idf = {
        ngram: 1 + math.log(5 / (1 + sum(ngram in tf for tf in counts)))
        for ngram in set().union(*counts)
    }
    expected = np.array(
        [
            [
                (1 + math.log(tf[ngram])) * idf[ngram] if tf[ngram] else 0
                for ngram in idf
            ]
            for tf in counts
        ]
    )
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)

    weights = language_id.compute_idf(
        make_df(spark, "text string", [(text,) for text in texts])
    )
    doc_indices, features, values = language_id._tf_idf(pa.array(texts), weights)
    vectors = np.zeros((len(texts), language_id.NUM_FEATURES))
    vectors[doc_indices, features] = values
    np.testing.assert_allclose(vectors @ vectors.T, expected @ expected.T, atol=1e-6)


def test_ftrl_matches_per_coordinate_reference():
    rng = np.random.default_rng(2)
    config = language_id.FtrlConfig(l1=0.4)
    vectors = [
        (rng.choice(9, 4, replace=False), rng.random(4, np.float32)) for _ in range(12)
    ]
    labels = rng.integers(3, size=12)
    z = Counter()
    n = Counter()

    def get_weight(*key):
        denominator = (config.smoothing + math.sqrt(n[key])) / config.rate + config.l2
        return (
            0.0
            if abs(z[key]) <= config.l1
            else (math.copysign(config.l1, z[key]) - z[key]) / denominator
        )

    for (features, values), label in list(zip(vectors, labels)) * config.epochs:
        exp_logits = [
            math.exp(
                sum(
                    get_weight(i, class_id) * value
                    for i, value in zip(features, values)
                )
            )
            for class_id in range(3)
        ]
        for i, value in zip(features, values):
            for class_id in range(3):
                grad = (
                    exp_logits[class_id] / sum(exp_logits) - (class_id == label)
                ) * value
                prev_n = n[i, class_id]
                sigma = (math.sqrt(prev_n + grad**2) - math.sqrt(prev_n)) / config.rate
                z[i, class_id], n[i, class_id] = (
                    z[i, class_id] + grad - sigma * get_weight(i, class_id),
                    prev_n + grad**2,
                )
    fitted = language_id._fit_ftrl(vectors, labels, (9, 3), config)
    np.testing.assert_allclose(
        fitted,
        [[get_weight(i, class_id) for class_id in range(3)] for i in range(9)],
        atol=1e-3,
    )
    assert (fitted == 0).any()


def test_temperature_scaling_recovers_known_logit_scale():
    rng = np.random.default_rng(6)
    logits = rng.normal(0, 1.5, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language_id._fit_temperature(3 * logits, labels) == pytest.approx(
        3, rel=0.08
    )


@pytest.mark.parametrize(
    ("job", "folds", "remainder"),
    [(quality_scores, 3, 1), (toxicity_scores, 5, 0), (document_languages, 4, 2)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tiny_dir, tmp_path, job, folds, remainder
):
    held_out = crc32(col("doc_id").cast("string")) % folds == remainder
    corrupted_labels = {
        "documents": {"lang": lit("xx")},
        "labels": {name: 1 - col(name) for name in ("quality", "toxic")},
    }
    for table, columns in corrupted_labels.items():
        overrides = {
            name: when(held_out, value).otherwise(col(name))
            for name, value in columns.items()
        }
        df = spark.read.parquet(f"{tiny_dir}/{table}.parquet")
        df.withColumns(overrides).write.parquet(f"{tmp_path}/{table}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), job(spark, tiny_dir), tolerance=1e-5)


def test_language_identifier_is_sparse_and_texts_without_letters_are_undetermined(
    spark, odd_documents
):
    syllables = {"aa": "ta te ti to", "bb": "шу шо ну но", "cc": "ta te ra re"}
    rows = [
        (n, generate_text(n, 30, vocab), lang, None)
        for lang, vocab in syllables.items()
        for n in range(30)
    ]
    identifier = train_language_identifier(
        make_df(spark, DOCUMENT_SCHEMA, [*rows, (0, "unlabelled", None, None)])
    )
    assert identifier.languages == list(syllables) and (identifier.weights == 0).any()
    predictions = apply_to_texts(
        spark,
        identifier.identify,
        [generate_text(99, 30, vocab) for vocab in syllables.values()],
    )
    assert [prediction.lang for prediction in predictions] == list(syllables)
    for text, prediction in odd_documents.select(
        "text", identifier.identify(col("text"))
    ).collect():
        assert (prediction.lang == "und") == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= prediction.score <= 1


@pytest.mark.parametrize("examples", ["none", "odd rows"])
def test_models_train_and_score_on_edge_case_and_empty_input(
    odd_documents, no_documents, no_labels, odd_rows, examples
):
    documents = no_documents
    labels = no_labels
    text = col("text")
    if examples == "odd rows":
        label = when(col("doc_id") != 13, col("doc_id") % 2)
        documents = odd_documents
        labels = odd_documents.select(
            "doc_id", label.alias("quality"), label.alias("toxic")
        )
    score_cols = [
        train_passage_attention(documents, labels, steps=5).assess(text)["score"],
        train_toxicity_classifier(documents, labels, landmark_count=16).assess(text)[
            "score"
        ],
        train_language_identifier(documents).identify(text)["score"],
        learn_decision_list(documents, labels)
        .rejection(text_statistics(text))
        .isNull()
        .cast("int"),
    ]
    scores = np.array(odd_documents.select(*score_cols).collect())
    assert scores.shape == (len(odd_rows), 4) and ((scores >= 0) & (scores <= 1)).all()
    assert no_documents.select(*score_cols).collect() == []
