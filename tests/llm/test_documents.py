"""Document operators on small made-up rows, odd ones included."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlake.llm import decontaminate, language_id, line_templates, mixing, near_dedup
from demandlake.llm.components import connected_components

DOCS = "doc_id long, text string, source string, id string"


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def classes(rows):
    """Smallest reachable id by comparing every pair of texts."""
    sets, label = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, rng.randint(1, 60))) for i in range(30)]
    for i in range(30, 70):
        w = rng.choice(rows)[1].split()
        w[rng.randrange(len(w))] = "changed"
        rows.append((i, " ".join(w)))
    rows += [(80, None), (81, " \n"), (82, ""), (83, "One  two"), (84, "ONE TWO"), (85, rows[0][1] * 300)]
    df = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], DOCS)
    got = {r.id: r for r in near_dedup.near_duplicates(df).collect()}
    assert {i: r.component_id for i, r in got.items()} == classes(rows)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_near_duplicates_of_blocks(spark, monkeypatch):
    """Groups cut into several blocks give the same classes; a row without an id is kept."""
    monkeypatch.setattr(near_dedup, "BUCKET_BLOCK", 7)
    monkeypatch.setattr(near_dedup, "CLUSTER_BLOCK_SHINGLES", 300)
    rng = random.Random(5)
    base = words(rng, 50).split()
    rows = []
    for i in range(60):
        w = list(base)
        w[rng.randrange(50)] = f"w{i}"
        rows.append((i, " ".join(w)))
    df = spark.createDataFrame([(i, t, "s", "x") for i, t in [*rows, (None, rows[0][1])]], DOCS)
    got = {r.id: (r.component_id, r.kept) for r in near_dedup.near_duplicates(df).collect()}
    want = classes(rows)
    assert got == {i: (c, c == i) for i, c in want.items()} | {None: (None, True)}


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(links).collect()
    assert {r.id for r in got} == set(range(1, 201)) and {r.component for r in got} == {0}


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 30, ("abcde", "cdefg")[i % 2]), ("aa", "bb")[i % 2]) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(df.where("doc_id < 200"))
    got = language_id.predict(df.where("doc_id >= 200"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97 and all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 !? _", None)], df.schema)
    assert {(r.lang_pred, r.score) for r in language_id.predict(odd, model).collect()} == {("und", 0.0)}
    assert language_id.predict(df.limit(1), language_id.fit(odd)).first().lang_pred == "und"


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, rng.randint(0, 40)), rng.choice(["a", "b", "c", None]) if i % 3 else "a", "x") for i in range(400)]
    rows += [(500, None, "a", "x"), (501, "", None, "x")]
    df = spark.createDataFrame(rows, DOCS)
    got = mixing.curriculum(df).collect()
    total = sum(len((t or "").split()) for _, t, _, _ in rows)
    by_source = {}
    for r in got:
        assert r.taken <= 2 * r["size"] and all(0 <= c.position <= 1 for c in r.copies)
        assert r.target <= 2 * r.source_size
        by_source.setdefault((r.source, r.target), []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * total)
    assert sorted(map(str, mixing.curriculum(df).collect())) == sorted(map(str, got))
    assert mixing.curriculum(df.limit(0)).count() == 0


def test_benchmark_found_with_other_values(spark):
    question = "Tom has 12 apples and gives 5 apples to his sister how many of the 12 apples are left"
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    rng = random.Random(8)
    around = lambda t: f"{words(rng, 20)} {t} {words(rng, 20)}"
    other, mixed = question.replace("12", "94").replace("5", "31"), question.replace("12", "94", 1).replace("5", "31")
    docs = spark.createDataFrame([(1, around(question), "s", "x"), (2, around(other), "s", "x"), (3, around(mixed), "s", "x"), (4, words(rng, 60), "s", "x"),
                                  (5, None, "s", "x"), (6, "1 2 3 4 5 6 7 8 9 10 11 12", "s", "x"), (None, question, "s", "x")], DOCS)
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()} == {(1, 1), (2, 1)}
    kept = decontaminate.decontaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, None}


def test_benchmark_found_with_other_names_numbers_and_units(spark):
    # Made-up questions for the test.
    question = "{0} has {2} apples in a box. {0} gives {3} apples to {1} and walks {4} {5} home. How many apples does {0} have left in the box?"
    items = spark.createDataFrame([(1, question.format("Tom", "Ann", 12, 5, 3, "km"))], "item_id long, text string")
    other = question.format("Max", "Eve", 40, 11, 2, "miles")
    swapped = "Max has 40 apples in a box. Eve gives 11 apples to Max and walks 2 miles home. How many apples does Bob have left in the box?"
    title = "The Old Man And The Sea By Ernest Hemingway In Ten Short Parts"
    docs = spark.createDataFrame([(1, other, "s", "x"), (2, f"it says here that {other} Nobody knows", "s", "x"), (3, swapped, "s", "x"), (4, title, "s", "x"),
                                  (5, "Tom and Ann went home. The box of apples was left in the street. How many people have seen it there?", "s", "x")], DOCS)
    assert {r.doc_id for r in decontaminate.contaminated(docs, items).collect()} == {1, 2}
    titles = spark.createDataFrame([(7, title), (8, title.replace("Old", "New").replace("Sea", "Lake").replace("Ten", "Six"))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, titles).collect()} == {(4, 7)}


def test_benchmark_found_after_words_that_hold_digits(spark):
    question = "Tom has 12 apples and gives 5 apples to his sister how many of the 12 apples are left"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"the 2nd {word} was here {question}", "s", "x") for i, word in enumerate(["mp3", "3kg", "b2b", "x"])], DOCS)
    assert {r.doc_id for r in decontaminate.contaminated(docs, items).collect()} == {0, 1, 2, 3}


def test_benchmark_found_in_near_copies_and_long_passages(spark):
    """Every place where one word is changed, left out or put in, for short and long items."""
    rng = random.Random(12)
    items = {n: words(rng, n).split() for n in (16, 18, 22, 59)}
    copies = []
    for n, w in items.items():
        for k in range(n):
            copies += [(n, [*w[:k], "other", *w[k + 1:]]), (n, [*w[:k], *w[k + 1:]]), (n, [*w[:k], "other", *w[k:]])]
    copies += [(59, items[59][20:40]), (59, [*items[59][:9], "other", *items[59][9:18]]), (None, items[59][30:40]), (None, items[22][:8])]
    docs = spark.createDataFrame([(i, f"{words(rng, 20)} {' '.join(w)} {words(rng, 20)}", "s", "x") for i, (_, w) in enumerate(copies)], DOCS)
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    got = {r.doc_id: r.item_id for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert got == {i: n for i, (n, _) in enumerate(copies) if n}


def test_template_has_a_token_for_each_word_and_number(spark):
    odd = ["an mp3 of 3kg, 3 kg or 1.5m² by McDonald", "İstanbul and İzmir 2nd", "e\u0301te\u0301 in Jose\u0301 4x4", "", "½kg Ⅷth Ⓐ1a ᴺ km", "a Bc1De 12:30h"]
    texts = spark.createDataFrame([(t,) for t in odd], "text string")
    got = texts.select(decontaminate.template(F.col("text")).alias("a"), decontaminate._tokens(F.col("text")).alias("b")).collect()
    assert [len(r.a) for r in got] == [len(r.b) for r in got]


def test_recurring_line_templates_are_dropped(spark):
    rng = random.Random(9)
    body = [words(rng, 12) for _ in range(12)]
    rows = [(i, f"{b}\nCopyright 20{i:02d} by the authors of this site all rights reserved\n\nend {b}", "s", "x") for i, b in enumerate(body)]
    rows += [(50, None, "s", "x"), (51, "", "s", "x"), (None, "Copyright 2001 by the authors of this site all rights reserved", "s", "x")]
    got = {r.doc_id: r for r in line_templates.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i].text == f"{b}\n\nend {b}" and (got[i].n_lines, got[i].n_dropped) == (4, 1) for i, b in enumerate(body))
    assert got[50].text is None and got[51].text == "" and re.match("Copyright", got[None].text)


def test_a_line_repeated_word_for_word_is_dropped_among_many_that_begin_like_it(spark):
    rng = random.Random(11)
    rows = [(i, f"we met again in {words(rng, 9)}", "s", "x") for i in range(40)]
    rows += [(i, "we met again in order to thank all partners who sponsor this page", "s", "x") for i in range(40, 46)]
    got = {r.doc_id: r.n_dropped for r in line_templates.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: int(i >= 40) for i in range(46)}


def test_every_recurring_template_of_lines_that_begin_alike_is_dropped(spark):
    rng = random.Random(13)
    begin = "we met again in"
    rows = [f"{begin} {words(rng, 9)}" for _ in range(60)]
    rows += [f"{begin} order to thank {words(rng, 1)} who sponsors this page again" for _ in range(8)]
    rows += [f"{begin} spring with {words(rng, 1)} as guest of our small club" for _ in range(7)]
    got = {r.doc_id: r.n_dropped for r in line_templates.without_boilerplate(spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(rows)], DOCS)).collect()}
    assert got == {i: int(i >= 60) for i in range(75)}


def test_ordinary_short_lines_and_rows_of_numbers_stay(spark):
    rng = random.Random(14)
    texts = [f"it was one of {'abcdefghijkl'[i]}s\nthis is how we {'abcdefghijkl'[i]}o {'abcdefghijkl'[i]}a\n{i}\n{i} 2.5 {i * 7}\n| {i} | {i + 3} |\nPage {i}\n---" for i in range(12)]
    got = line_templates.without_boilerplate(spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(texts))


def test_code_and_dialogue_stay_and_short_lines_go_with_the_footer_beside_them(spark):
    rng = random.Random(15)
    code = "def {0}(x):\n    if x > 3:\n        return None\n    else:\n        return {0}(x - 1)\n}}"
    footer = "Page {0}\nThis page was printed from the archive of our society\n---"
    rows = [code.format(words(rng, 1)) for _ in range(8)] + [f"{words(rng, 9)}\nThank you very much.\n{words(rng, 8)}" for _ in range(8)]
    rows += [f"{words(rng, 12)}\nThank you very much.\n{words(rng, 12)}\n{footer.format(i)}" for i in range(8)]
    got = {r.doc_id: r.text for r in line_templates.without_boilerplate(spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(rows)], DOCS)).collect()}
    assert got == {i: t if i < 16 else "\n".join(t.split("\n")[:3]) for i, t in enumerate(rows)}


def test_a_text_of_very_many_boilerplate_lines(spark):
    line = "All rights reserved by the authors of this page and their heirs"
    rows = [(i, "\n".join(f"{i}x{n}\n{line}" for n in range(50_000)), "s", "x") for i in range(5)]
    got = line_templates.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.text, r.n_dropped) for r in got} == {i: ("\n".join(f"{i}x{n}" for n in range(50_000)), 50_000) for i in range(5)}
