"""Tests for deobfuscation and toxicity scoring, using synthetic insults and obfuscations."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimflow.llm.queries import is_held_out, build_toxicity_model, toxicity_scores
from claimflow.llm.toxicity.char_model import (
    SYMBOLS,
    CharModel,
    count_ngrams,
    compute_gap_costs,
    compute_smoothed_costs,
    symbol_table,
    train_char_model,
)
from claimflow.llm.toxicity.deobfuscation import Deobfuscator
from claimflow.llm.toxicity.scoring import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from claimflow.operators.frames import create_literal_df
from tests.compare import get_executed_plan
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    generate_words,
    collect_sorted_tuples,
    with_clashing_columns,
)

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ["idiot", "stupid", "fool", "dimwitted", "dimwits", "dimwitty"]

OBFUSCATIONS = {
    "1d10t": "idiot",
    "$TUP1D!": "stupid!",
    "be i d i o t, ha": "be idiot, ha",
    "s.t.u.p.i.d": "stupid",
    "stu-pid": "stupid",
    "fooooool": "fool",
    "f00l": "fool",
    "5 7 u u u p ! d": "stupid",
    "id\N{ZERO WIDTH SPACE}i\N{CYRILLIC SMALL LETTER O}t": "idiot",
    "\N{COMBINING LONG STROKE OVERLAY}".join("fool"): "fool",
    "idi()t": "idiot",
    "st|_|pi|)": "stupid",
    "be i - d - i - 0 - t ha": "be idiot ha",
    "f. o. o. l. ha": "fool. ha",
    "be stu pid, ha": "be stupid, ha",
    "5tup id": "stupid",
    "dim wit ted": "dimwitted",
    "1|)107": "idiot",
    "be |=00|_, ha": "be fool, ha",
}


def generate_labelled_texts() -> list[tuple[str, int]]:
    """Generate texts with two insults in every fifth one, plus near-duplicates of the first."""
    rng, rows = random.Random(1), []
    for index in range(300):
        words = generate_words(rng, 80) + rng.sample(INSULTS, 2) * (index % 5 == 0)
        rows.append((" ".join(rng.sample(words, len(words))), int(index % 5 == 0)))
    return rows + [
        (f"{rows[0][0]} bystander {word}", 1) for word in generate_words(rng, 60)
    ]


@pytest.fixture(scope="module")
def char_model() -> CharModel:
    corpus = " ".join(text for text, _ in generate_labelled_texts())
    return CharModel(
        symbol_table(), compute_smoothed_costs(count_ngrams(corpus, symbol_table()))
    )


@pytest.fixture(scope="module")
def deobfuscator(char_model) -> Deobfuscator:
    return Deobfuscator(char_model)


@pytest.fixture(scope="module")
def corpus(spark):
    texts, labels = zip(*generate_labelled_texts())
    return documents(spark, texts), create_literal_df(
        spark, list(enumerate(labels)), LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs, labels = corpus
    dirty_docs = create_literal_df(
        spark, [(1_000, None), (None, "idiot"), (1, "")], DOCUMENT_SCHEMA
    )
    dirty_labels = create_literal_df(
        spark, [(1_000, 0), (None, 1), (1, None), (0, 0), (2_000, 1)], LABEL_SCHEMA
    )
    return train_toxicity_model(
        with_clashing_columns(docs.union(dirty_docs), "toxic", "restored"),
        with_clashing_columns(labels.union(dirty_labels), "text"),
    )


def test_char_model_counts_ngrams_from_all_texts(corpus):
    trained_model = train_char_model(corpus[0].repartition(5))
    counts = sum(
        count_ngrams(" ".join(batch), symbol_table())
        for batch in itertools.batched(
            [text for text, _ in generate_labelled_texts()], 100
        )
    )
    assert np.array_equal(trained_model.costs, compute_smoothed_costs(counts))
    assert np.allclose(
        np.exp(-trained_model.costs).reshape(-1, SYMBOLS)[1:].sum(axis=1), 1, atol=1e-4
    )


@settings(deadline=None)
@given(st.text("stupié1,  ", max_size=12))
def test_gap_costs_match_total_cost_change_from_removing_space(char_model, text):
    def compute_text_cost(candidate: str) -> float:
        counts = count_ngrams(candidate, char_model.symbols)
        ngram_ids = np.flatnonzero(counts)
        return counts[ngram_ids] @ char_model.costs[ngram_ids]

    positions, split_costs, merged_costs = compute_gap_costs(text, char_model)
    assert positions.tolist() == [
        gap.start() for gap in re.finditer("(?<=[a-zé]) (?=[a-zé])", text)
    ]
    savings = [
        compute_text_cost(text) - compute_text_cost(text[:pos] + text[pos + 1 :])
        for pos in positions
    ]
    assert split_costs - merged_costs == pytest.approx(savings, abs=1e-3)


@pytest.mark.parametrize("written", OBFUSCATIONS)
def test_restores_obfuscated_text(deobfuscator, written):
    assert deobfuscator.restore(written) == OBFUSCATIONS[written]


def test_plain_text_is_unchanged(deobfuscator):
    text = (
        " ".join(generate_words(random.Random(2), 500))
        + " (rele), in 2025: $15.00! привет 漢字 😀"
    )
    assert deobfuscator.restore(text) == text


def test_decodes_words_without_letters_but_preserves_numbers_and_punctuation():
    corpus = " ".join(generate_words(random.Random(4), 20_000) + ["ass", "shit"] * 10)
    costs = compute_smoothed_costs(count_ngrams(corpus, symbol_table()))
    restore = Deobfuscator(CharModel(symbol_table(), costs)).restore
    assert (
        restore("@$$ 5#17 (4$$), $#!+! be @ $ $ 漢字@55")
        == "ass shit (ass), shit! be ass 漢字ass"
    )
    plain_text = "455 $455 4.55€ (455) #455 45.5% 4/5/5 2025-04-05 4:55 4+5=9 *** $$$ :-) -> ... привет!"
    assert restore(plain_text) == plain_text


@settings(deadline=None)
@given(st.text("fol10$. ()|_", min_size=1, max_size=6))
def test_viterbi_finds_minimum_cost_path(deobfuscator, char_model, text):
    def compute_path_cost(path) -> float:
        cost, context = sum(arc.cost for arc in path), 0
        for character in "".join(arc.reading for arc in path) + " ":
            ngram = context * SYMBOLS + char_model.symbols[ord(character)]
            cost = cost + char_model.costs[ngram]
            context = ngram % SYMBOLS**3 * character.isalpha()
        return cost

    def enumerate_paths(columns: list) -> list[list]:
        if not columns:
            return [[]]
        return [
            [arc, *rest]
            for arc in columns[0]
            for rest in enumerate_paths(columns[arc.width :])
        ]

    lattice = deobfuscator.lattice(text)
    min_cost = min(map(compute_path_cost, enumerate_paths(lattice)))
    assert deobfuscator.best_path(lattice)[0] == pytest.approx(min_cost, abs=1e-3)


def test_detects_obfuscated_and_inflected_insults_anywhere_in_text(spark, model):
    long_text = " ".join(generate_words(random.Random(3), 200_000))
    toxic = [*OBFUSCATIONS, "dimwitless", f"{long_text} 1d10t"]
    non_toxic = [long_text, "a bystander", "x1$" * 20_000]
    scored_rows = collect_sorted_tuples(
        score_toxicity(documents(spark, toxic + non_toxic), model).select(
            "doc_id", "score"
        )
    )
    assert [score >= THRESHOLD for _, score in scored_rows] == [True] * len(toxic) + [
        False
    ] * len(non_toxic)


def test_word_sharing_only_a_prefix_with_an_insult_is_not_toxic(spark, model):
    scored_df = score_toxicity(
        documents(spark, ["dimwitless", "dimwick", "stupor"]), model
    )
    assert [row.score >= THRESHOLD for row in scored_df.collect()] == [
        True,
        False,
        False,
    ]


def test_handles_null_empty_and_duplicate_documents(spark, model):
    rows = [(1, None), (2, ""), (2, ""), (None, "fine"), (3, "idiot"), (3, "idiot")]
    docs = with_clashing_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), "Score", "cue"
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert (
        scores[:4] == [model.lexicon.base] * 4
        and 0 < scores[0] < THRESHOLD <= scores[4] <= 1
    )
    filtered_df = drop_toxic(docs, model)
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs.where("doc_id IS DISTINCT FROM 3")
    )
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_model_without_training_data_drops_nothing(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert drop_toxic(documents(spark, ["1d10t", None]), empty_model).count() == 2
    assert score_toxicity(documents(spark, []), empty_model).isEmpty()


def test_held_out_labels_are_excluded_from_training(corpus, tmp_path):
    docs, labels = corpus
    masked_labels = labels.withColumn(
        "toxic", F.col("toxic") * is_held_out().cast("int")
    )
    masked_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert build_toxicity_model(docs, str(tmp_path)).lexicon.cues == []


def test_held_out_precision_and_recall(spark, large_sample_dir):
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["toxic"]))
    held_out = toxicity_scores(spark, large_sample_dir).where("held_out").collect()
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )
    # The recall threshold is lower: about 5% of toxic samples are junk with no toxic words left.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
