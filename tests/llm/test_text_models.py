"""Toxicity, language and personal data on small made-up tables."""

import random
import re

import numpy as np

from tests.llm.helpers import ODD_TEXTS, docs, words, work
from tidemark.llm.language_id import calibrate, hashes, identify, train
from tidemark.llm.personal_data import IDENTIFIER, SIGNS, USES, emails, find_personal_data, pattern_of, redact, use_before
from tidemark.llm.toxicity import Lexicon, fold, learn, score_toxicity

#: Stand-ins for insults and for a harmless phrase that holds one.
BAD = ["blargh", "snorfel", "grumpox"]


def labelled(spark):
    rng, texts, labels = random.Random(4), {}, []
    for i in range(400):
        text, toxic = words(i, 60, 300), int(i % 5 == 0)
        if toxic:
            for _ in range(3):
                text.insert(rng.randrange(60), rng.choice(BAD) + rng.choice(["", "s", "ed"]))
        elif i % 3 == 0:
            text.insert(rng.randrange(60), "gentle blargh")
        texts[i] = " ".join(text)
        labels.append((i, toxic))
    return docs(spark, texts), spark.createDataFrame([*labels, (None, 1), (9999, 1), (3, None)], "doc_id long, toxic int")


def test_toxicity(spark):
    table, labels = labelled(spark)
    lexicon = learn(table, labels)
    plain = " ".join(words(1000, 50, 300))
    new = {
        1: f"{plain} blargh {plain}",
        2: f"{plain} BLARGH! {plain}",
        3: f"{plain} bl4rgh {plain}",
        4: f"{plain} blаrgh {plain}",  # Cyrillic а
        5: f"{plain} snor­fels {plain}",  # soft hyphen
        6: plain,
        7: f"{plain} gentle blargh {plain}",
        8: f"{plain} preblargh {plain}",
    }
    scored = score_toxicity(docs(spark, new).selectExpr("*", "'x' AS toxicity"), lexicon)
    found = {r["doc_id"]: r["toxicity"] >= 0.5 for r in scored.collect()}
    assert found == {1: True, 2: True, 3: True, 4: True, 5: True, 6: False, 7: False, 8: False}
    odd = score_toxicity(docs(spark, [*ODD_TEXTS.items(), (None, "no id")]), lexicon).collect()
    assert len(odd) == len(ODD_TEXTS) + 1 and all(0 <= r["toxicity"] < 0.5 for r in odd)


def test_toxicity_without_labels_is_low(spark):
    lexicon = learn(docs(spark, {}), spark.createDataFrame([], "doc_id long, toxic int"))
    assert lexicon.weights == {}
    assert all(r["toxicity"] < 0.5 for r in score_toxicity(docs(spark, ODD_TEXTS), lexicon).collect())


def test_exception_covers_only_its_own_term():
    lexicon = Lexicon({" bad": 1.0}, [" not bad "], (0.0, 1.0, 0.0))
    found = lexicon.features(lexicon.automaton(), ["not bad", "bad", "not bad bad", None])[:, 0]
    assert found[0] == 0 and found[1] == found[2] > 0 and found[3] == 0
    assert fold("Ѕ0 BAD!") == " so bad  "


SYLLABLES = {"xa": ["ka", "lo", "mi", "tu", "ra"], "xb": ["schen", "grü", "zung", "ber"], "xc": ["漢", "字", "語", "文"]}


def speech(lang, seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rows = [(i, speech(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    known = spark.createDataFrame([*rows, (900, None, "xa"), (901, "!!", "xb"), (902, "kalo", None)], "doc_id long, text string, lang string")
    model = train(known)
    assert model.languages == sorted(SYLLABLES)
    new = {i: speech(lang, 5000 + i, 6) for i, lang in enumerate(list(SYLLABLES) * 20)}
    found = {r["doc_id"]: r for r in identify(docs(spark, new), model).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 < found[i]["score"] <= 1 for i, lang in enumerate(list(SYLLABLES) * 20))
    odd = {r["doc_id"]: r["lang_pred"] for r in identify(docs(spark, ODD_TEXTS), model).collect()}
    assert odd[2] == odd[3] == "und" and odd[1] in SYLLABLES
    limit = calibrate(known, model)
    strange = identify(docs(spark, {1: "qqqq xxxx vvvv", 2: speech("xa", 1)}), model, reject_above=limit).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in strange} == {1: "und", 2: "xa"}


def test_models_used_in_turn_keep_their_own_scores(spark):
    """The same texts under swapped names: what workers remember of one model must not reach another."""
    langs = list(SYLLABLES)
    texts = [(i, speech(lang, i), lang) for i, lang in enumerate(langs * 20)]
    swapped = dict(zip(langs, langs[1:] + langs[:1]))
    kind = "doc_id long, text string, lang string"
    for _ in range(3):
        for rows in (texts, [(i, t, swapped[lang]) for i, t, lang in texts]):
            table = spark.createDataFrame(rows, kind)
            found = {r["doc_id"]: r["lang_pred"] for r in identify(table, train(table)).collect()}
            assert found == {i: lang for i, _, lang in rows}


def test_models_are_distributions(spark):
    """What may follow the start of a word, its end included, has probabilities that sum to one."""
    text = speech("xa", 1, 400)
    model = train(spark.createDataFrame([(1, text, "xa")], "doc_id long, text string, lang string"))
    letters = [*sorted(set(text)), "Q"]  # a space ends the word, Q stands for all unseen letters
    for before in ("", "k", "ka", "kal", "zz"):
        windows = np.array([[ord(c) for c in f"   {before}{a}"[-4:]] for a in letters], np.uint32)
        assert abs(model.probabilities(windows).sum() - 1) < 1e-4


def test_calibration_covers_all_texts(spark):
    """A table that starts with many copies of one text says as much about the others."""
    rows = [(i, "kalo kalo", "xa") for i in range(2500)] + [(3000 + i, speech("xb", i), "xb") for i in range(500)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    model = train(known)
    entropies = [r["cross_entropy"] for r in identify(known, model).collect()]
    assert np.quantile(entropies, 0.998) <= calibrate(known, model) <= max(entropies)


def test_every_ngram_enters_the_model(spark):
    """Also the rarest of a large alphabet: most of the made-up words occur once, a hundred twice."""
    letters = [chr(c) for c in [*range(0x4E00, 0x9FA6), *range(0x20000, 0x2A6D7), *range(0xAC00, 0xD7A4)]]
    pairs = [a + b for a, b in zip(letters, letters[1:])]
    rows = [(i, " ".join(pairs[i::50]), "xa") for i in range(50)] + [(50, " ".join(pairs[:100]), "xa")]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    # Each pair of letters gives the windows "   a", "  ab" and " ab ".
    assert len(model.orders[-1][0]) == 3 * len(pairs)
    once, twice = 3 * (len(pairs) - 100), 3 * 100
    discount, total = once / (once + 2 * twice), len(pairs) + 100
    last = np.array([[ord(c) for c in f"   {pairs[-1][0]}"]], np.uint32)
    _, seen, _, _ = model.orders[-1]
    assert abs(seen[model._rows(model.orders[-1][0], hashes(last).view(np.int64)), 0][0] * total - (1 - discount)) < 1e-4


def test_no_labels_means_no_language(spark):
    model = train(docs(spark, {}))
    assert {r["lang_pred"] for r in identify(docs(spark, ODD_TEXTS), model).collect()} == {"und"}


def test_emails_equal_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1._-@@  é") for _ in range(rng.randrange(20)))
        assert list(emails(text)) == [m.span() for m in pattern.finditer(text)], text
    assert list(emails("a" * 200_000 + "@")) == []


def test_personal_data(spark, scratch):
    # Addresses and numbers made up for the test; the card number is a published test number.
    texts = {i: f"Please reach me at user{i}@mail.example or later" for i in range(30)}
    texts |= {
        100: "Then reach me at handle_77x instead",
        101: "Server 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        102: "Call +1 (555) 010-9999 now",
        103: "In 2024 we sold item ab1234 to nobody",
    } | {200 + i: t for i, t in ODD_TEXTS.items()}
    table = docs(spark, [*texts.items(), (100, texts[100]), (None, "x@y.zz")])
    found = find_personal_data(table, work(scratch))
    clean = {r["doc_id"]: r["text"] for r in redact(table, found).collect()}
    assert clean[3] == "Please reach me at <email> or later"
    assert clean[100] == "Then reach me at <id> instead"
    assert clean[101] == "Server <ip> not 10.0.0.256; card <card> not 4111 1111 1111 1112"
    assert clean[102] == "Call <phone> now"
    assert clean[103] == texts[103] and clean[None] == "<email>"
    assert all(clean[200 + i] == (t and t.replace("6.7.8.9", "<ip>")) for i, t in ODD_TEXTS.items())
    assert redact(table, found).count() == len(texts) + 2
    assert find_personal_data(docs(spark, {}), work(scratch)).count() == 0


def test_long_identifiers_are_found_whole(spark, scratch):
    # Addresses and access tokens made up for the test.
    tokens = {100: "k" * 100 + "7", 101: "a1" * 500, 102: "Z9_" * 43}
    texts = {i: f"Please reach me at user{i}@mail.example or later" for i in range(30)}
    table = docs(spark, texts | {i: f"Then reach me at {t} instead" for i, t in tokens.items()})
    clean = {r["doc_id"]: r["text"] for r in redact(table, find_personal_data(table, work(scratch))).collect()}
    assert all(clean[i] == "Then reach me at <id> instead" for i in tokens)
    assert not IDENTIFIER.search("a" * 2_000_000)


def test_identifiers_are_found_where_no_seed_stands(spark, scratch):
    """Access tokens and addresses made up for the test; a number behind a common word is no identifier."""
    rng = random.Random(8)
    tokens = {i: "".join(rng.choices("0123456789abcdef", k=40)) for i in range(100, 130)}
    texts = {i: f"Please write the office at user{i}@mail.example about the bill" for i in range(60)}
    texts |= {i: f'Then set token = "{t}" and the rest' for i, t in tokens.items()}
    texts |= {i: f"We moved the {i}778899001122 to the shelf" for i in range(200, 220)}
    table = docs(spark, texts)
    clean = {r["doc_id"]: r["text"] for r in redact(table, find_personal_data(table, work(scratch))).collect()}
    assert all(clean[i] == 'Then set token = "<id>" and the rest' for i in tokens)
    assert all(clean[i] == texts[i] for i in range(200, 220))


def test_uses_of_words_are_counted_as_they_stand_before_identifiers():
    text = 'The id: 5 of token = "x", ab1cd  e\' f     g ' + "h" * 50_000 + " i"
    ends = {m.end(): m[0] for m in USES.finditer(text)}
    assert all(use_before(text, at) == ends.get(at, "") for at in range(len(text)) if text[at] not in SIGNS)
    assert pattern_of('Token = "') == pattern_of('token ="') == 'token="_'
