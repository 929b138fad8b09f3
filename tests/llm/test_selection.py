"""Decontamination, licence scans and mixing against plain versions."""

import re

from pyspark.sql import functions as F

from roundlog.llm import decontamination, licenses, mixing
from tests.llm.corpora import frame, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_contamination_matches_every_window(spark):
    item = [prose(i, 30) for i in range(6)] + ["short item", "the", "", None]
    docs = [prose(50, 40), f"{prose(51, 20)} {item[0]} {prose(52, 9)}", " ".join(item[1].split()[3:16]).upper(), "a short, ITEM! short item",
            " ".join(item[2].split()[:12]), f"{item[3]} {item[3]}", None, f"{item[4]} {prose(53, 900)}"]
    found = decontamination.contamination(frame(spark, list(enumerate(docs))), spark.createDataFrame(list(enumerate(item)), "item_id long, text string"))
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, text in enumerate(docs):
        words, hit, items = re.findall(WORD, (text or "").lower()), set(), set()
        for k, t in enumerate(item):
            w = re.findall(WORD, (t or "").lower())
            for s in range(max(1, len(w) - 12)) if w else ():
                part = w[s:s + 13]
                for at in range(len(words)):
                    if words[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        items.add(str(k))
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) == (len(words), len(hit), sorted(items)), i
        assert rows[i]["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_repeated_documents_and_ids_are_judged_by_their_own_text(spark):
    item = prose(1, 20)
    docs = frame(spark, [(1, f"x {item} y"), (1, f"x {item} y"), (2, item), (2, prose(3, 20)), (None, item), (3, prose(4, 20))])
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = [(r["doc_id"], r["n_hit"], r["items"]) for r in decontamination.contamination(docs, items).collect()]
    assert sorted(found, key=str) == sorted([(1, 20, ["7"])] * 2 + [(2, 20, ["7"]), (2, 0, []), (None, 20, ["7"]), (3, 0, [])], key=str)
    kept = decontamination.drop_contaminated(docs, items).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(2, prose(3, 20)), (3, prose(4, 20))]


def test_proximity_allows_moved_words(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu".split()
    docs = frame(spark, [(1, " ".join(words)), (2, " ".join([*words[:6], "extra", *words[6:]])), (3, " ".join(words[:5]))])
    items = spark.createDataFrame([(9, " ".join(words))], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.near_matches(docs, items).collect()} == {(1, 9), (2, 9)}


def test_licence_phrases_and_notices(spark):
    texts = ["CC-BY, cc by cc by!", "x\nReleased under the M.I.T. License", "released today under the MIT licence; License", "All rights\nreserved. GNU General Public License",
             "all rights", None]
    rows = {r["doc_id"]: r for r in licenses.scan(frame(spark, list(enumerate(texts)))).collect()}
    assert (rows[0]["n_words"], rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"], rows[0]["base_labels"]) == (6, 3, 0, 4, ["cc-by"])
    assert (rows[3]["n_base"], rows[3]["first_word"], rows[3]["last_word"], rows[3]["base_labels"]) == (2, 0, 4, ["gpl", "reserved"])
    assert rows[1]["labels"] == [] and rows[2]["labels"] == ["mit"] and rows[2]["score"] == 1
    assert (rows[4]["n_base"], rows[4]["first_word"], rows[4]["score"], rows[5]["n_words"]) == (0, None, 0, 0)


def test_wrapped_notices_are_found(spark):
    texts = [" * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files",
             "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
             "Released\nunder\n\nthe\nMIT\nLicense", f"released under the\n{prose(1, 30)}\nMIT License", f"{prose(2, 50)}\n// Licensed to you under the Apache\n// License"]
    rows = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.scan(frame(spark, list(enumerate(texts)))).collect()}
    assert rows == {0: (["mit"], 1), 1: (["bsd"], 1), 2: (["mit"], 1), 3: ([], 0), 4: (["apache-2.0"], 1)}


def test_notices_match_as_by_brute_force(spark):
    notices = [("a", prose(1, 12)), ("b", prose(2, 20)), ("c", "the river")]
    texts = [f"{prose(i, 15)}\n{notices[i % 3][1]} {prose(-i, i)}" for i in range(40)]
    found = {(r["doc_id"], r["line"], r["label"]) for r in
             licenses.notice_matches(frame(spark, list(enumerate(texts))), spark.createDataFrame(notices, "label string, notice string"), 0.7).collect()}
    want = {(i, k, label) for i, t in enumerate(texts) for k, line in enumerate(t.split("\n")) for label, n in notices
            if len({*n.split()} & {*line.split()}) >= 0.7 * len({*n.split()}) - 1e-9}
    assert found == want


def test_budgets_flow_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "x", 20), ("c", "x", 500)], "top string, low string, tokens long")
    got = {(r[0], r[1]): r[3] for r in mixing.budgets(leaves, ["top", "low"], {"top": {"c": 2}}, 200.0, 1).collect()}
    # b can fill 20 of its 50; the other 30 go to a and c by weight; in a, x can fill 10 and y takes the rest
    assert got == {("a", "x"): 10, ("a", "y"): 50, ("b", "x"): 20, ("c", "x"): 120}


def test_mixture_takes_whole_epochs_and_a_prefix(spark):
    rows = [(i, "one two three", "en", "big" if i % 10 else "small", None, None, None) for i in range(2000)]
    docs = frame(spark, rows)
    levels = {"source": F.col("source")}
    got = {r[0]: (r[1], r[2], r[3]) for r in mixing.mix(docs, levels, {}, 0.5, max_epochs=3, seed=1).groupBy("source").agg(
        F.sum("copies"), F.min("copies"), F.max("copies")).collect()}
    assert got == {"small": (500, 2, 3), "big": (500, 0, 1)}
    assert mixing.mix(docs, levels, {"source": {"small": 0}}, 1.0).where("copies > 0 and source = 'small'").count() == 0
    again = mixing.mix(docs.repartition(7), levels, {}, 0.5, max_epochs=3, seed=1).where("copies > 0").select("doc_id")
    assert again.exceptAll(mixing.mix(docs, levels, {}, 0.5, max_epochs=3, seed=1).where("copies > 0").select("doc_id")).count() == 0
