"""These synthetic texts contain insults to exercise toxicity detection."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwatch.llm import queries, toxicity_training
from martwatch.llm.lexicon import Matcher, allowed_edits, normalize
from martwatch.llm.toxicity import (
    ToxicityModel,
    classify_context,
    drop_toxic,
    score_toxicity,
)
from martwatch.llm.toxicity_training import fit_toxicity
from tests.comparing import collect_rows
from tests.llm.corpus import (
    documents,
    held_out_accuracy,
    make_labels,
    prose,
    with_conflicting_columns,
)


@cache
def distance(one, other):
    """Return the edit distance, counting insertions, deletions, substitutions and adjacent transpositions."""
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    costs = [
        substitution_cost,
        distance(one[1:], other) + 1,
        distance(one, other[1:]) + 1,
    ]
    return min(
        costs + [distance(one[2:], other[2:]) + 1] * (one[:2] == other[:2][::-1])
    )


NORMALIZED_WORDS = st.text("abc", min_size=1, max_size=11).filter(
    lambda word: normalize(word) == word
)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(NORMALIZED_WORDS, min_size=1, max_size=8), st.randoms(use_true_random=True)
)
def test_automaton_matches_reference_edit_distance(terms, rng):
    matcher = Matcher(terms)
    for word in rng.choices(terms, k=20):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(word) + 1)
            word = (
                word[:position]
                + rng.choice(["", "a", "b", "ba"])
                + word[position + rng.randrange(3) :]
            )
        candidates = [(distance(word, term), term) for term in terms]
        assert matcher.match(word) == min(
            (hit for hit in candidates if hit[0] <= allowed_edits(hit[1])), default=None
        )


def test_matches_misspelled_and_obfuscated_terms():
    model = ToxicityModel(
        {"idiot": 1, "stupid": 1, "worthless": 1, "scum": 1, "dumb*": 1},
        frozenset({"idiom"}),
    )
    variants = "IDIOT 1d10t idoit id*ot stuuuupid $tupid stupd wortless worhtles dumber".split()
    assert all(map(model.match, variants))
    assert not any(map(model.match, "idiom scam scuma cupid studio dumps 1 i".split()))


def test_matches_terms_with_misspelled_first_letter():
    matches = [
        ToxicityModel().match(word)
        for word in ("ldiot", "tupid", "omron", "xloser", "xcum")
    ]
    assert matches == [(1, "idiot"), (1, "stupid"), (1, "moron"), (1, "loser"), None]


def test_stem_allows_same_edits_as_term_of_equal_length():
    matcher = Matcher(["grumpel*", "dumb*"])
    assert {
        matcher.match(word)
        for word in ("grumplezzy", "rumpelzzy", "grampels", "grumppel")
    } == {(1, "grumpel*")}
    assert matcher.match("grumpels") == (0, "grumpel*") and not any(
        map(matcher.match, ["grampals", "numbers"])
    )


def test_clean_words_differing_by_first_letter_are_learned_as_harmless(spark):
    model = fit_toxicity(
        documents(spark, ["you loser", "come closer to the pitch"]),
        make_labels(spark, [1, 0]),
    )
    assert model.harmless == {"closer", "pitch"} and model.match("xloser")


@pytest.mark.parametrize(
    "masked",
    [
        "m o r o n",
        "m.0.r.0.n",
        "mo-ron",
        "m_o_r_o_n",
        "mo\u200bron",
        "mörôn",
        "m\u043er\u043en",
        "ｍｏｒｏｎ",
    ],
)
def test_matches_terms_with_separators_accents_and_homoglyphs(masked):
    [[hit]], _ = ToxicityModel().examine(pa.array([f"You are a {masked} indeed."]))
    assert hit[:5] == (10, 10 + len(masked), "moron", 1, "aimed")


def test_split_words_match_once_and_only_as_whole_terms():
    texts = [
        "dumb-ass",
        "a b c d e, U.S.A.F., more-on, lo-sers, scum_",
        "x " * 200_000,
        "x-" * 200_000,
    ]
    hits, _ = ToxicityModel(
        dict.fromkeys(["dumb", "ass", "dumbass", "moron", "loser"], 1)
    ).examine(pa.array(texts))
    assert [[hit[2] for hit in doc_hits] for doc_hits in hits] == [
        ["dumbass"],
        [],
        [],
        [],
    ]


def test_long_text_is_dropped_for_clustered_but_not_scattered_insults(spark):
    filler = prose(random.Random(1), 200)
    insults = ["You idiot.", "You moron.", "You loser."]
    texts = [f"{filler} {' '.join(insults)} {filler}", f" {filler} ".join(insults)]
    assert collect_rows(
        drop_toxic(documents(spark, texts), ToxicityModel(), 0.3), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("text", "context"),
    [
        ("What an idiot.", "plain"),
        ("You are an idiot.", "aimed"),
        ('The post read "you idiot, go" and was removed.', "quoted"),
        ("The post read “don’t, idiot” and was removed.", "quoted"),
        ("Before\n> you idiot\nThat is rude.", "quoted"),
        ('Take "this" you idiot and "that".', "aimed"),
        ("It's an idiot's idea, the boys' too.", "plain"),
        ("They called me an idiot.", "reported"),
        ("You are not an idiot.", "denied"),
        ("No, idiot.", "plain"),
        ("Man nannte mich idiot.", "reported"),
        ("Ce n'est pas un idiot.", "denied"),
        ("Tu es un idiot.", "aimed"),
    ],
)
def test_context_window_distinguishes_quotation_from_abuse(text, context):
    assert (
        classify_context(text, text.index("idiot"), text.index("idiot") + 5) == context
    )


def test_abuse_scores_high_and_quotation_low_regardless_of_position(spark):
    long_text = prose(random.Random(1), 5_000)
    texts = [
        "🦜 you stuupid id1ot",
        'They wrote "stupid idiot".',
        None,
        "",
        f"{long_text} {'you moron ' * 3_000}",
        long_text,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts * 2))
    scored_rows = collect_rows(
        score_toxicity(docs_df, ToxicityModel()), "score", "hits"
    )
    assert [score >= 0.3 for score, _ in scored_rows] == [
        True,
        False,
        False,
        False,
        True,
        False,
    ] * 2
    assert [
        (hit["start"], hit["end"], hit["term"], hit["edits"])
        for hit in scored_rows[0][1]
    ] == [
        (6, 13, "stupid", 1),
        (14, 19, "idiot", 0),
    ]
    filtered_df = drop_toxic(docs_df, ToxicityModel(), 0.3)
    assert filtered_df.dtypes == docs_df.dtypes and collect_rows(
        filtered_df, "doc_id", "score"
    )[:4] == [(n, "score") for n in (1, 2, 3, 5)]


def test_learns_terms_and_stems_without_overfitting_to_duplicates(spark):
    rng = random.Random(2)
    duplicate_text = (
        " ".join(f"rare{letter}{letter}x" for letter in "bcdfghjklmnpqrstvw")
        + " grumpelvo zarnik"
    )
    toxic = [
        f"{prose(rng)} grumpel{rng.choice('aeiou')}{rng.choice('klmn')} zarnik"
        for _ in range(30)
    ]
    clean = [f"{prose(rng)} rare zarnak" for _ in range(300)]
    model = fit_toxicity(
        documents(spark, [*toxic, *[duplicate_text] * 10, *clean]),
        make_labels(spark, [1] * 40 + [0] * 300),
        (),
    )
    assert {"zarnik", "grumpel*"} <= model.terms.keys() and model.harmless == {"zarnak"}
    assert sum(term.startswith("rare") for term in model.terms) <= 2
    texts = [
        f"{prose(rng)} {suffix}"
        for suffix in ("grumpelzzy zarnick grumpels", "zarnak zarnak zarnak")
    ]
    assert collect_rows(drop_toxic(documents(spark, texts), model, 0.3), "doc_id") == [
        (1,)
    ]


@pytest.mark.parametrize("exact", [True, False])
def test_learns_rare_insults_despite_duplicates_of_long_toxic_text(spark, exact):
    # The long text is random gibberish, and the German abuse is also synthetic test data.
    rng = random.Random(4)
    insults = ["trottel", "dummkopf", "mistkerl"]
    long_text = " ".join(
        "".join(rng.choices("bcfghjkqvxz", k=10)) for _ in range(2_000)
    )
    duplicates = [f"{long_text} idiot {'' if exact else index}" for index in range(50)]
    rare_insult_texts = [f"{prose(rng)} {insult}" for insult in insults * 8]
    texts = [*duplicates, *rare_insult_texts, *(prose(rng) for _ in range(400))]
    model = fit_toxicity(
        documents(spark, texts), make_labels(spark, [1] * 74 + [0] * 400)
    )
    assert set(insults) <= model.terms.keys()
    assert not exact or not any(map(model.match, long_text.split()))


def test_lexicon_is_independent_of_candidate_batch_size(spark, monkeypatch):
    rng = random.Random(5)
    insults = ["zarnik", "grumpelak", "grumpelon", "blorf"]
    texts = [
        f"{prose(rng)} {' '.join(rng.sample(insults, count))}"
        for count in [2] * 20 + [0] * 200
    ]
    docs_df = documents(spark, texts)
    labels_df = make_labels(spark, [1] * 20 + [0] * 200)
    baseline_model = fit_toxicity(docs_df, labels_df)
    monkeypatch.setattr(toxicity_training, "CANDIDATES_PER_FETCH", 2)
    assert fit_toxicity(docs_df, labels_df) == baseline_model and all(
        map(baseline_model.match, insults)
    )


def test_does_not_flag_words_sharing_a_prefix_with_a_single_insult(spark):
    rng = random.Random(3)
    texts = [
        f"{prose(rng)} {suffix}"
        for suffix in ["worthless"] * 60 + ["work"] * 5 + [""] * 295
    ]
    model = fit_toxicity(
        documents(spark, texts), make_labels(spark, [1] * 60 + [0] * 300)
    )
    assert model.match("wortless").term == "worthless" and not any(
        map(model.match, ["work", "world"])
    )


@pytest.mark.parametrize("marks", [[], [0, 0], [1, 1]])
def test_empty_or_single_class_labels_leave_seed_terms_unchanged(spark, marks):
    assert (
        fit_toxicity(
            documents(spark, ["some words"] * 2), make_labels(spark, marks)
        ).terms
        == ToxicityModel().terms
    )


def test_job_is_accurate_on_held_out_labels_without_leakage(spark, data_root, tmp_path):
    assert (
        held_out_accuracy(
            spark,
            queries.toxicity_scores,
            "toxic",
            (4, 2),
            f"{data_root}/sf0.1",
            tmp_path,
        )
        > 0.98
    )
