"""Language, toxicity, secret and n-gram models on small made-up corpora."""

import math
import random
from collections import Counter

import numpy as np

from roundlog.llm import language, ngram_lm, secret_scan, toxicity
from tests.llm.corpora import frame, prose


def test_languages_and_their_shares(spark):
    train = spark.createDataFrame([(prose(i, 80, lang), lang) for i in range(20) for lang in ("en", "fr")], "text string, lang string")
    texts = [prose(90, 60), prose(91, 60, "fr"), prose(92, 100) + " " + prose(93, 60, "fr"), "123 !", None]
    found = {r["doc_id"]: r for r in language.predict(frame(spark, list(enumerate(texts))), language.train(train)).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["en", "fr", "en", "und", "und"]
    assert set(found[2]["languages"]) == {"en", "fr"} and abs(found[2]["languages"]["fr"] - 0.4) < 0.1
    assert set(found[0]["languages"]) == {"en"} and found[3]["score"] == 0


def test_a_single_letter_has_a_language_and_long_texts_lose_no_ngram(spark, monkeypatch):
    train = spark.createDataFrame([(prose(i, 80, lang), lang) for i in range(20) for lang in ("en", "fr")], "text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict(frame(spark, [(1, "7 x"), (2, "a"), (3, "7 !"), (4, "é")]), language.train(train)).collect()}
    assert found[3] == "und" and {found[1], found[2], found[4]} <= {"en", "fr"}
    text = prose(5, 400, "fr") + " - 12 - " + prose(6, 30)
    whole = language._counts(text)
    for size in (1, 2, 7, 100):
        monkeypatch.setattr(language, "CHUNK_CHARS", size)
        assert all(np.array_equal(a, b) for a, b in zip(language._counts(text), whole))


def test_nearest_examples_are_exact_and_scores_separate(spark):
    # "grumblefoo" stands for an insult; it is made up for the test
    rows = [(i, prose(i, 30) + (" you grumblefoos" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    index = toxicity.train(frame(spark, rows), labels)
    docs = frame(spark, [(1000, prose(1000, 30) + " grumblefoo"), (1001, prose(1001, 30)), (1002, None)])
    found = {r["doc_id"]: r for r in toxicity.score(docs, index).collect()}
    assert found[1000]["score"] >= 0.7 > 0.3 > found[1001]["score"] and len(found[1000]["neighbours"]) == toxicity.NEIGHBOURS
    dense = np.zeros((len(index.ids), len(index.idf)))
    for t in range(len(index.idf)):
        postings = index.postings[index.start[t]:index.start[t + 1]]
        dense[postings >> 32, t] = toxicity.posting_weights(postings)
    for text in (rows[0][1], rows[8][1] + " you you grumblef"):
        at, w = next(index.vectors([text]))
        best = np.sort(dense[:, at] @ w)[::-1][:toxicity.NEIGHBOURS]
        assert np.allclose(next(index.nearest([(at, w)]))[1], best[best > 1e-9])
    assert {r["doc_id"] for r in toxicity.drop_toxic(docs, index).collect()} == {1001, 1002}


def test_an_example_without_telling_words_finds_itself(spark):
    rows = [(i, prose(i, 30)) for i in range(200)]
    index = toxicity.train(frame(spark, [*rows, (900, prose(900, 30)), (901, rows[0][1])]), spark.createDataFrame([(i, int(i == 7)) for i, _ in rows], "doc_id long, toxic int"))
    found = toxicity.score(frame(spark, [(1000, rows[7][1])]), index).first()
    assert found["neighbours"][0] == 7 and found["cosines"][0] > 0.9999 and found["score"] >= toxicity.THRESHOLD
    assert toxicity.drop_toxic(frame(spark, [(1000, rows[7][1])]), index).count() == 0


def test_rarity_comes_from_all_documents(spark):
    docs = frame(spark, [(1, "apple pear"), (2, "apple plum"), (3, "pear"), (4, "pear"), (5, None)])
    index = toxicity.train(docs, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))
    at, w = next(index.vectors(["pear plum"]))
    assert np.allclose(sorted(w / w.max()), [np.log(6 / 3) / np.log(6 / 1), 1])


def test_secret_rules():
    # all credentials here are made up
    text = "é Password: 'abcdefghijkl' token=short AKIAABCDEFGHIJKLMN 0123456789abcdef api_key = deadbeefdeadbeef"
    spans = [(text[s:e], k) for s, e, k in secret_scan.rule_spans(text)]
    assert spans == [("Password: 'abcdefghijkl", "assign"), ("AKIAABCDEFGHIJKLMN", "access"), ("0123456789abcdef", "hex"),
                     ("api_key = deadbeefdeadbeef", "assign"), ("deadbeefdeadbeef", "hex")]
    assert secret_scan.rule_spans("token=password: abcdefghijklmnop") == []
    assert secret_scan.redact("a 0123456789abcdef b", [(2, 18, "hex")]) == "a [secret] b"


def test_the_chain_model_learns_from_the_rules(spark):
    # all credentials here are made up
    pick = np.random.default_rng(5)

    def secret(signs="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"):
        return "".join(pick.choice(list(signs), 24)) + "7"

    rows = [(i, f"{prose(i, 12)} password={secret()} on 2024-01-05 at 10:30:15.000 {prose(-i, 5)}") for i in range(200)]
    model = secret_scan.train(frame(spark, rows))
    hidden = secret()
    text = f"my password is {hidden} since 2024-01-05T10:30:15"
    assert [text[s:e] for s, e, _ in secret_scan.all_spans(text, model)] == [hidden]


def test_the_chain_model_finds_secrets_without_digits(spark):
    # all credentials here are made up
    pick = np.random.default_rng(6)

    def secret():
        return "".join(pick.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), 20))

    rows = [(i, f"{prose(i, 12)} Notwithstanding incomprehensible password={secret()} internationally {prose(-i, 5)}") for i in range(200)]
    model = secret_scan.train(frame(spark, rows))
    hidden = secret()
    text = f"Authorization: Bearer {hidden} and some incomprehensible words"
    assert [text[s:e] for s, e, _ in secret_scan.all_spans(text, model)] == [hidden]
    assert hidden not in secret_scan.redact_documents(frame(spark, [(1, text)]), model).first()["text"]


def test_kinds_of_secrets_left_out_of_training_are_found(spark):
    docs = frame(spark, [(i, f"{prose(i, 60)} Notwithstanding https://example.org/river/bridge-{i}.html {prose(-i, 60)}") for i in range(400)])
    for kind in range(0, len(secret_scan.SETTINGS), 4):
        left_out = secret_scan.SETTINGS[kind:kind + 1]
        model = secret_scan.train(docs, settings=[s for s in secret_scan.SETTINGS if s not in left_out])
        texts = [prose(i, 80) for i in range(1000, 1200)]
        assert not any(secret_scan.all_spans(t, model) for t in texts)
        made_up = [secret_scan.with_made_up_secret(t, left_out) for t in texts]
        found = sum(any(s <= start and e >= end for s, e, _ in secret_scan.all_spans(t, model)) for t, (start, end) in made_up)
        assert found >= 0.9 * len(texts), left_out


def test_lookup_of_covered_stretches():
    pick = random.Random(2)
    spans = [(s, s + pick.randrange(1, 9)) for s in pick.sample(range(300), 40)]
    covered = secret_scan.Covered(spans)
    for start in range(310):
        for end in (start + 1, start + 5):
            assert covered.touches(start, end) == any(s < end and e > start for s, e in spans)


def test_secrets_far_into_a_stretch_are_learned_from():
    # the credential is made up
    text = "https://example.org/" + "a/" * 40 + "?token=abcdefGHIJKL1234"
    pieces = list(secret_scan._examples(text))
    assert sum(len(tags) for _, tags in pieces) == len(secret_scan.TOKEN.findall(text))
    assert [tag for _, tags in pieces for tag in tags][-1] == secret_scan.BEGIN


def test_best_tags_equal_those_of_all_sequences():
    from itertools import product

    pick = np.random.default_rng(1)
    for _ in range(20):
        emit, move = pick.normal(size=(5, 3)), pick.normal(size=(3, 3))
        legal = [t for t in product(range(3), repeat=5) if all(b != 2 or a != 0 for a, b in zip((0, *t), t))]
        best = max(legal, key=lambda t: sum(emit[i, x] for i, x in enumerate(t)) + sum(move[a, b] for a, b in zip(t, t[1:])))
        assert tuple(secret_scan.decode(emit, move)) == best


def test_pair_model_is_a_distribution_and_matches_a_plain_count(spark):
    texts = [prose(i, 50) for i in range(30)]
    model = ngram_lm.train(frame(spark, list(enumerate(texts))))
    count = Counter(t for text in texts for t in ngram_lm.tokens(text))
    assert (model.total, model.words) == (sum(count.values()), len(count))
    for context in ([], [b"the"], [b"unseen"]):
        total = sum(10 ** ngram_lm.log_probabilities(model, [[*context, w]])[0][-1] for w in [*count, b"never seen"])
        assert math.isclose(total, 1, rel_tol=1e-9)
    row = ngram_lm.score(frame(spark, [(1, texts[0] + " unknown"), (2, None)]), model).orderBy("doc_id").collect()
    assert (row[0]["n_tokens"], row[0]["n_known"]) == (52, 51) and (row[1]["n_tokens"], row[1]["n_known"]) == (1, 1)
    want = sum(math.log10((count[t] + 1) / (model.total + model.words + 1)) for t in ngram_lm.tokens(texts[0] + " unknown"))
    assert math.isclose(row[0]["base_score"], want) and row[0]["score"] > want


def _plain_terms(text):
    found = toxicity.WORD.findall((text or "").lower())
    terms = Counter(found)
    for k in toxicity.STEMS:
        terms.update(w[:k] + "*" for w in found if len(w) > k)
        shared = Counter(w[:k] for w in set(found) if len(w) > k)
        terms.update(f"{stem}*{least}" for stem, n in shared.items() for least in toxicity.SHARED_BY if n >= least)
    return terms


def test_terms_equal_a_plain_count():
    texts = ["Gardens gardener gardens window", None, "", "it's well-known: re-read, RE-READ 3d_model", "Élève élèves ΣΑΣ x1y2", *(prose(i, 200) for i in range(300))]
    terms = _plain_terms(texts[0])
    assert terms["gard*"] == 3 and terms["gard*2"] == 1 and "gard*3" not in terms and "wind*2" not in terms
    for text, (terms, n) in zip(texts, toxicity.TermReader().read(texts), strict=True):
        want = _plain_terms(text)
        assert dict(zip(terms.tolist(), n.tolist())) == dict(zip(toxicity.term_keys(want).tolist(), want.values()))
    vocabulary = np.sort(toxicity.term_keys(["gard*2", "river", "model"]))
    found = [[int(vocabulary[i]) for i in at] for at, _ in toxicity.TermReader(vocabulary).read(texts[:4])]
    assert found == [toxicity.term_keys(["gard*2"]).tolist(), [], [], toxicity.term_keys(["model"]).tolist()]
