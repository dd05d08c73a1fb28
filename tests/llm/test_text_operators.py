"""Text operators on small made-up rows, compared with plain Python."""

import pickle
import time

import pytest
from pyspark.sql import functions as F

from helpdesk_lake.llm import chunks, decontamination, licenses, lines, main_text, mixing, similar, token_counts, toxicity


def test_benchmark_windows_match_brute_force(spark, make_docs, words):
    item = words(1, 14)
    short = words(2, 3)
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (8, None), (9, ""), (70, " ".join(item))],
                                  "item_id bigint, text string")
    long_text = " ".join(words(3, 700) + item + words(4, 300))
    docs = make_docs(None, "", "!!!", " ".join(item[:9]), " ".join(item[:10]).upper(), "-".join(["x", *short, "y"]), long_text)
    rows = decontamination.find_items(docs, items).orderBy("doc_id").collect()
    assert [r["n_words"] for r in rows] == [0, 0, 0, 9, 10, 5, 1014]
    assert [{h["item_id"] for h in r["hits"]} for r in rows] == [set()] * 4 + [{"7", "70"}, {"8"}, {"7", "70"}]
    assert {(h["start"], h["end"]) for h in rows[6]["hits"]} == {(k, k + 10) for k in range(700, 705)}
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == 4
    assert decontamination.find_items(docs.limit(0), items.limit(0)).count() == 0


def test_benchmark_tables_need_no_package(words):
    tables = decontamination.shared_tables([(1, " ".join(words(1, 14))), (2, "two words")], 10)
    assert len(tables) == 2 and b"helpdesk_lake" not in pickle.dumps(tables)


def test_near_lines_match_edit_distance(make_docs):
    base = "A line that many texts share, ä word for word."
    texts = [base, base.replace("many", "mAny"), base.replace("many", "any"), base.replace("ä", "ö") + "\nshort",
             base.replace("many", "some"), "short\nshort", None, "", base]
    removed = {r["doc_id"]: r["spans"] for r in lines.repeated_lines(make_docs(*texts)).collect()}
    assert set(removed) == {1, 2, 3, 5, 8}
    kept = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(make_docs(*texts)).collect()}
    assert set(kept) == {0, 3, 4, 6, 7} and kept[3] == "short" and kept[6] is None


def test_short_lines_are_removed_if_equal(make_docs):
    texts = ["Home\n\nNews\n \nfirst text", "Home\n\nNew\n \nsecond text", "Ä\nHome", "Ä\nlast"]
    kept = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(make_docs(*texts)).collect()}
    assert kept == {0: texts[0], 1: "\nNew\n \nsecond text", 2: "Ä\n", 3: "last"}


def test_repeated_passages_survive_insertions(make_docs, words):
    passage = " ".join(words(5, 60))
    docs = make_docs(" ".join(words(6, 40)) + " " + passage, "odd start " + passage + " " + " ".join(words(7, 40)),
                     " ".join(words(8, 80)), None, "")
    found = {r["doc_id"]: r["spans"] for r in chunks.repeated_passages(docs).collect()}
    assert set(found) == {1}
    span = found[1][0]
    assert span["start"] >= 10 and span["stop"] <= 10 + len(passage) + 1 and span["stop"] - span["start"] > 250
    rest = {r["doc_id"]: r["text"] for r in chunks.remove_repeats(docs).collect()}
    assert len(rest) == 5 and len(rest[1]) < 200 + 280 and rest[3] is None


def test_similar_documents_match_brute_force(make_docs, words):
    base = words(9, 100)
    texts = [" ".join(base), " ".join(base[:97]).upper(), " ".join(base[:50] + words(10, 50)), "a b", "A  b", "", None,
             "\n".join(base[3:]), *(" ".join([*base[:60], *words(20 + k, 60)]) for k in range(8))]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
            for w in ((t or "").lower().split() for t in texts)]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = similar.similar_documents(make_docs(*texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), r) for s, r in zip(sets, root, strict=True)]
    assert similar.one_of_each(make_docs(*texts)).count() == len(set(root))
    assert similar.similar_documents(make_docs(*texts).limit(0)).count() == 0


def test_token_counts_match_a_plain_search(make_docs, tmp_path):
    import base64
    tokens = [bytes([b]) for b in range(256)] + [b"th", b"the", b" the", b"re", b"there", "ä".encode(), b"er"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    scores = token_counts.unigram_scores(str(path))

    def best(word):
        return max(((s + best(word[len(t):])[0], best(word[len(t):])[1] - 1) for t, s in scores.items()
                    if word.startswith(t)), default=(0.0, 0)) if word else (0.0, 0)

    words = [b"there", b"the", b"there there", "thä".encode(), b"errere"]
    counts = token_counts.segment_counts(words, scores)
    assert counts == {w: -best(w)[1] for w in words}
    rows = token_counts.count_tokens(make_docs("the there", None, ""), str(path)).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_pretokens"]) for r in rows] == [(counts[b"the"] + -best(b" there")[1], 2), (0, 0), (0, 0)]


def test_main_text_keeps_the_article_only():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home, sweet.</a></ul>"
            "</nav><div class='ad'>Buy now, buy more, buy all of it.</div><article><h1>Title &amp; more</h1><p>First  <b>bold</b>\n"
            "text,&nbsp;with marks.<p>Second, 1 < 2.<div class='comments'><p>A reader, writing.</div></article>"
            "<footer>&copy; Someone</footer>")
    assert main_text.main_text(page) == "Title & more\n\nFirst bold text, with marks.\n\nSecond, 1 < 2."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>Menu</nav>") == ""


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_main_text_keeps_what_stands_before_sections(outer):
    intro = "An intro, " + "word " * 17 + "end."
    sections = [("Heading of a section", "Text, more, and more, " + "word " * 54 + f"end {k}.") for k in range(5)]
    page = (f"<html><body><nav><a>Home</a></nav><{outer}><h1>The title of the whole article</h1><p>{intro}</p>"
            + "".join(f"<section><h2>{h}</h2><p>{p}</p></section>" for h, p in sections) + f"</{outer}><footer>Someone</footer>")
    assert main_text.main_text(page).split("\n\n") == ["The title of the whole article", intro, *(t for s in sections for t in s)]


@pytest.mark.parametrize("wrapper", ["div class='with-sidebar'", "div class='no-comments'", "div class='sidebar'", "form id='page'"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_main_text_in_marked_wrappers(wrapper, inner):
    text = "A long enough sentence, with some punctuation, that is the article."
    reply = "A reader writes a long reply, longer than the article itself, " * 3 + "and ends."
    page = (f"<body><{wrapper}><{inner}><div class='entry-header'><h1>Title</h1></div><p>{text}</p></{inner}>"
            f"<div class='comments'><p>{reply}</p></div></{wrapper.split()[0]}><footer>Someone</footer>")
    assert main_text.main_text(page) == f"Title\n\n{text}"


def test_main_text_of_a_short_article_leaves_out_a_longer_advert():
    page = "<div class='ad'>Buy now, buy more, buy all of it, and then buy it again.</div><article><h1>Short</h1><p>Done.</article>"
    assert main_text.main_text(page) == "Short\n\nDone."


def test_licenses_name_the_nearest_template(make_docs):
    docs = make_docs("Some text.\nLicensed under the Apache License, Version 2.0.\nMore.", "The driving license was lost.", None,
                     "This work is licensed under the GNU General Public License, version 2.")
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in licenses.find_licenses(docs).collect()}
    assert found == {0: ["Apache-2.0"], 1: [], 2: [], 3: ["GPL-2.0"]}


def test_license_texts_headers_and_tags(make_docs):
    # The holders are made up for the test.
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation "
           "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to "
           "permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:")
    bsd = ("Copyright (c) 2020, A. Holder\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or "
           "without\nmodification, are permitted provided that the following conditions are met:\n\n* Redistributions of source "
           "code must retain the above copyright notice, this\n  list of conditions and the following disclaimer.\n\n* "
           "Redistributions in binary form must reproduce the above copyright notice,\n  this list of conditions and the following "
           "disclaimer in the documentation\n  and/or other materials provided with the distribution.\n")
    gpl = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
           "License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any "
           "later version.")
    docs = make_docs(mit, bsd, gpl, "// SPDX-License-Identifier: MIT OR Zlib\nint x;", "Copyright 2020 A. Holder. All rights reserved.",
                     "A long line that has no full stop\nThis work is licensed under the GNU\nGeneral Public License, version 3.",
                     "Released under the License.")
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in licenses.find_licenses(docs).collect()}
    assert found == {0: ["MIT"], 1: ["BSD-2-Clause"], 2: ["GPL-2.0"], 3: ["MIT", "Zlib"], 4: ["proprietary"], 5: ["GPL-3.0"], 6: []}


def test_mix_meets_targets(spark, make_docs, words):
    docs = make_docs(None, "", *(" ".join(words(k, 3 + k % 40, 3)) for k in range(300)), source="a").union(
        make_docs(*(" ".join(words(k, 5 + k % 60, 3)) for k in range(400)), source=None).withColumn("doc_id", F.col("doc_id") + 1000)).union(
        make_docs("one two three", source="b").withColumn("doc_id", F.lit(5000).cast("bigint")))
    rows = mixing.copies(docs).collect()
    assert rows and sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.copies(docs).collect()), key=str)
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert target <= 2 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= max(r["size"] for r in own)
        assert all(0 <= r["copies"] <= 2 for r in own)
    mixed = mixing.mix(docs)
    assert mixed.columns.count("copies") == 1 and mixed.where("copies = 0").count() == 0
    assert mixing.copies(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark, make_docs, words):
    # Made-up insults stand for toxic language.
    texts = [" ".join(words(k, 120, 4)[:60] + (["blargtoad"] if k % 3 == 0 else []) + words(k, 120, 4)[60:]) for k in range(240)]
    docs = make_docs(*texts, None, "")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(180)] + [(181, None)], "doc_id bigint, toxic int")
    scored = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    right = [(scored[k] >= 0.5) == (k % 3 == 0) for k in range(180, 240)]
    assert sum(right) >= 57 and all(0 <= s <= 1 for s in scored.values()) and scored[240] < 0.5 and scored[241] < 0.5
    nothing = toxicity.train(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score(docs, nothing).collect()} == {0.0}


MENU = "<div>Home News Contact</div>"
PARTS = ["A title", "The first paragraph, which says something.", "Another one. It says more, at some length."]


def _page(*parts):
    return f"<html><body>{''.join(parts)}</body></html>"


def test_pages_of_plain_elements_lose_menu_and_footer():
    body = f"<div><h1>{PARTS[0]}</h1><div>{PARTS[1]}</div><div>{PARTS[2]}</div></div>"
    for foot in ("Imprint Privacy", "© 2024 Example Ltd. All rights reserved, everywhere."):
        assert main_text.main_text(_page(MENU, body, f"<div>{foot}</div>")) == "\n\n".join(PARTS)


@pytest.mark.parametrize("name", ["search", "related-work", "navigation"])
def test_sections_of_an_article_stay_whatever_their_id(name):
    text = main_text.main_text(_page(
        f"<article><h1>{PARTS[0]}</h1><p>{PARTS[1]}</p><section id={name}><h2>More</h2><p>{PARTS[2]}</p></section>",
        f"<ul class={name}><li>One link</li><li>Other link</li></ul><section id=comments><p>{PARTS[1]}</p></section></article>"))
    assert text == "\n\n".join([*PARTS[:2], "More", PARTS[2]])


def test_broken_markup_is_removed_in_little_time():
    assert main_text.main_text(_page(f'<article><p title="open>{PARTS[1]}</p><p>{PARTS[2]}</p></article>')) == "\n\n".join(PARTS[1:])
    assert main_text.main_text(_page(f'<article><p title="a < b > c">{PARTS[1]}</p></article>')) == PARTS[1]
    start = time.process_time()
    for piece in ("<a ", "<script ", "<div>text, and more. ", '<p title="', "<!", "<div class=ad>", "</div>"):
        main_text.main_text(f"<article><p>{PARTS[1]}</p></article>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 60
