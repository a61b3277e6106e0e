"""Test Viterbi decoding against exhaustive search, and accuracy on held-out and obfuscated text."""

import itertools
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from bounceback.llm import queries, toxicity
from bounceback.llm.deobfuscation import BREAK, advance, build_lattice
from bounceback.llm.learning import is_held_out
from bounceback.llm.texts import to_code_points
from bounceback.llm.toxicity import THRESHOLD, ToxicityModel
from bounceback.sources.tables import read_all_columns
from tests.llm.samples import BLANK_TEXTS, evaluate_column, documents, table
from tests.support import as_pandas, read_pandas_table

# Insults found in the sample corpus, and synthetic obfuscations to apply to them.
INSULT_PATTERN = re.compile(
    r"\b(idiot|stupid|moron|loser|trash|scum|clown|pathetic|worthless|disgusting)\b"
)
OBFUSCATIONS = {
    "leetspeak": lambda word: word.translate(str.maketrans("aeiost", "4310$7")),
    "spacing": " ".join,
    "dots": ".".join,
    "stretching": lambda word: re.sub("[aeiou]", lambda vowel: vowel[0] * 4, word),
    "all": lambda word: "-".join(word.replace("o", "000").replace("i", "1")).upper(),
}


@pytest.fixture(scope="module")
def model(spark, data_dirs):
    docs_df, labels_df = (
        read_all_columns(spark, data_dirs["sf0.1"], name)
        for name in ("documents", "labels")
    )
    return ToxicityModel.fit(
        docs_df.repartition(4), labels_df.where(~is_held_out("doc_id"))
    )


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id="bigint", toxic="int")


def generate_random_words(count):
    rng = random.Random(2)
    return ["".join(rng.sample(string.ascii_lowercase, 10)) for _ in range(count)]


def fit_toxicity_model(spark, toxic_texts, non_toxic_texts):
    labels = enumerate([1] * len(toxic_texts) + [0] * len(non_toxic_texts))
    return ToxicityModel.fit(
        documents(spark, [*toxic_texts, *non_toxic_texts]),
        make_labels_df(spark, labels),
    )


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(1)
    units = [
        "".join(rng.choices("ttoosi10$.*!", k=rng.randint(1, 6))) for _ in range(150)
    ]
    code_points, offsets = to_code_points(pa.array(units))
    lattice = build_lattice(code_points, offsets)
    best_arcs = model.deobfuscator.best_arcs(lattice, offsets)

    def compute_path_costs(positions, paths):
        total = lattice.costs[positions, paths].sum(axis=1)
        history = np.zeros(len(paths), np.uint64)
        for symbols in [
            *lattice.symbols[positions, paths].T,
            np.full(len(paths), BREAK),
        ]:
            total = total + model.deobfuscator.surprise(
                history, symbols.astype(np.uint64)
            )
            history = advance(history, symbols.astype(np.uint64))
        return total

    for positions in map(np.arange, offsets, offsets[1:]):
        valid_arcs = [
            np.flatnonzero(np.isfinite(lattice.costs[position]))
            for position in positions
        ]
        min_cost = compute_path_costs(
            positions, np.array(list(itertools.product(*valid_arcs)))
        ).min()
        assert compute_path_costs(
            positions, best_arcs[None, positions]
        ) == pytest.approx([min_cost], abs=1e-4)


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    expected = {
        "You 1d10t!": "you idiot!",
        "the s t u p i d one": "the stupid one",
        "m.o.r.o.n, looooser": "moron, loser",
        "tr@$h and p*thetic": "trash and pathetic",
        "sc\u200bum": "scum",
        "WORTHLESS!!  It is 1000 or 3.50,\nété": "worthless!! it is 1000 or 3.50, été",
        None: "",
    }
    assert evaluate_column(
        spark, model.deobfuscator.restored_text(), list(expected)
    ) == list(expected.values())


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_detects_obfuscated_insults(spark, corpus_dir, model, disguise):
    texts = [
        text
        for text in read_pandas_table(corpus_dir, "documents")["text"]
        if len(INSULT_PATTERN.findall(text)) > 1
    ]
    toxic_texts = [
        INSULT_PATTERN.sub(lambda match: OBFUSCATIONS[disguise](match[0]), text)
        for text in texts
    ]
    non_toxic_texts = [
        " ".join(map(OBFUSCATIONS[disguise], INSULT_PATTERN.sub("", text).split()))
        for text in texts
    ]
    assert np.mean(evaluate_column(spark, model.accepts(), toxic_texts)) < 0.05
    assert np.mean(evaluate_column(spark, model.accepts(), non_toxic_texts)) > 0.95


def test_scores_every_word_within_a_unit(spark, model):
    # Synthetic insults, each written once in plain spelling and once as a single decoding unit.
    plain = [
        "stupid idiot",
        "idiot moron scum",
        "idiot idiot",
        "the idiot and the moron",
    ]
    joined = [
        "s t u p i d i d i o t",
        "idiot,moron,scum",
        "idiot/idiot",
        "the,idiot,and,the,moron",
    ]
    scores = evaluate_column(spark, model.score(), joined)
    assert scores == pytest.approx(evaluate_column(spark, model.score(), plain))
    assert min(scores) >= THRESHOLD


def test_classifies_held_out_documents_correctly(spark, data_dirs):
    pdf = as_pandas(queries.toxicity_scores(spark, data_dirs["sf0.1"]))
    assert len(pdf) == len(read_pandas_table(data_dirs["sf0.1"], "documents"))
    assert (
        pdf["score"].between(0, 1).all()
        and (pdf["predicted"] == (pdf["score"] >= 0.7)).all()
    )
    held_out = pdf.merge(read_pandas_table(data_dirs["sf0.1"], "labels")).query(
        "held_out"
    )
    assert held_out.query("toxic == 0")["predicted"].mean() < 0.002
    # Some low-quality documents inherit their source text's toxic label but none of its words.
    assert held_out.query("toxic == 1 and quality == 1")["predicted"].mean() > 0.98


def test_handles_blank_and_long_texts(spark, corpus_dir, model):
    labelled = read_pandas_table(corpus_dir, "documents").merge(
        read_pandas_table(corpus_dir, "labels")
    )
    non_toxic_text = "\n".join(labelled.query("toxic == 0")["text"])
    texts = [
        *BLANK_TEXTS,
        non_toxic_text * 6,
        "x1*" * 70_000,
        non_toxic_text[:100_000] + " you 1d10t" * 10,
    ]
    *non_toxic_scores, toxic_suffix_score = evaluate_column(spark, model.score(), texts)
    assert (
        max(non_toxic_scores) < 0.1
        and non_toxic_scores[0] == non_toxic_scores[1]
        and toxic_suffix_score >= THRESHOLD
    )


def test_handles_invalid_labels_and_duplicate_rows(spark):
    texts = [f"note {i} is {'grotty' if i < 10 else 'lovely'}" for i in range(40)]
    docs_df = documents(
        spark, [*texts, texts[20], None, "grotty"], [*range(40), 20, 40, None]
    )
    labels = [(doc_id, int(doc_id < 10)) for doc_id in range(41)]
    labels += [labels[0], (1, 0), (30, None), (31, 7), (None, 1), (99, 1)]
    model = ToxicityModel.fit(docs_df, make_labels_df(spark, labels))
    assert evaluate_column(spark, model.accepts(), ["so gr0tty", "so lovely"]) == [
        False,
        True,
    ]


def test_score_is_constant_for_empty_or_single_class_training_set(spark):
    empty_df = documents(spark, [])
    texts = ["idiot", "fine", None]
    untrained = ToxicityModel.fit(empty_df, make_labels_df(spark, []))
    assert empty_df.select(untrained.score()).collect() == []
    assert evaluate_column(spark, untrained.score(), texts) == [0.5] * 3
    model = ToxicityModel.fit(
        documents(spark, texts), make_labels_df(spark, [(0, 0), (1, 0)])
    )
    (score,) = set(evaluate_column(spark, model.score(), texts))
    assert score < 0.5


def test_near_duplicates_of_long_toxic_text_count_once(spark):
    # All texts are synthetic. A third of them are near-duplicates with a single word replaced.
    words = generate_random_words(800)
    near_duplicates = [
        " ".join([*words[:position], "grotty", *words[position + 1 :]])
        for position in range(60)
    ]
    insults = [f"note {i} is grotty" for i in range(20)]
    non_toxic_texts = [
        f"note {i} is " + " ".join(string.ascii_lowercase) for i in range(100)
    ]
    non_toxic_texts = [
        text.replace(" ", f" {i}00 ") for i, text in enumerate(non_toxic_texts)
    ]
    model = fit_toxicity_model(spark, near_duplicates + insults, non_toxic_texts)
    assert model.lexicon.cues == ("grotty ",)
    assert evaluate_column(spark, model.accepts(), ["so grotty", " ".join(words)]) == [
        False,
        True,
    ]


def test_learns_rare_cue_among_thousands_of_more_frequent_stems(spark):
    # These synthetic texts share words but not word order, so they are not near-duplicates.
    rng = random.Random(3)
    words = generate_random_words(900)
    long_toxic_texts = [" ".join(rng.sample(words[:300], 300)) for _ in range(6)]
    non_toxic_texts = [
        " ".join(rng.sample(words[300:], 100)) + " note is" for _ in range(80)
    ]
    model = fit_toxicity_model(
        spark,
        long_toxic_texts + [f"note {i} is grotty" for i in range(5)],
        non_toxic_texts,
    )
    assert "grotty " in model.lexicon.cues


def test_cues_are_independent_of_stem_batch_size(spark, monkeypatch):
    rng = random.Random(4)
    words = generate_random_words(200)
    toxic_texts = [
        " ".join(rng.sample(words[:4], 2) + rng.sample(words[4:], 9)) for _ in range(20)
    ]
    non_toxic_texts = [" ".join(rng.sample(words[3:], 12)) for _ in range(60)]
    expected = fit_toxicity_model(spark, toxic_texts, non_toxic_texts).lexicon.cues
    monkeypatch.setattr(toxicity, "_STEMS_AT_ONCE", 10)
    assert (
        len(expected) > 2
        and fit_toxicity_model(spark, toxic_texts, non_toxic_texts).lexicon.cues
        == expected
    )
