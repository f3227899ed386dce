from answerlens.llm import decontamination as d

QUESTION = "A train leaves the old station with 40 people and at the next stop Maria counts 12 more before 40 of them go home"
SHORT = "which of these nine tiny rivers flows north into the sea"


def leaks(spark, documents, rows):
    items = spark.createDataFrame([(7, QUESTION), (8, SHORT), (9, None), (10, ""), (None, "x")], "item_id bigint, text string")
    got = d.leaked_items(documents(rows), items).collect()
    assert len(got) == len(rows)
    return [r.leaked_items for r in sorted(got, key=lambda r: r.doc_id)]


def test_same_question_with_other_values_is_found(spark, documents):
    other = QUESTION.replace("40", "1,350").replace("12", "7").replace("Maria", "Jean Luc")
    mixed_up = QUESTION.replace("with 40", "with 41")
    reworded = QUESTION.replace("old", "new").replace("next", "last").replace("before", "after")
    rows = [QUESTION, f"Intro here. {other}. And more text", mixed_up, reworded, SHORT.upper(), f"so, {SHORT}?", None, "", "40 40 40"]
    got = leaks(spark, documents, list(enumerate(rows)))
    # The third text has another first number, but keeps 16 words in a row as they are.
    assert got == [[7], [7], [7], [], [8], [8], [], [], []]
    assert not d.consistent(*map(d.np.array, ([1, 2, 1], [5, 6, 7])))
    assert d.consistent(*map(d.np.array, ([1, 2, 1], [5, 6, 5])))


def test_letter_case_hides_no_copy(spark, documents):
    named = "then Anna Berg and Carl Dahl meet Eva Falk near Gävle where Hans Ivar sells warm bread to Jon Krok"
    items = spark.createDataFrame([(1, named), (2, QUESTION.upper())], "item_id bigint, text string")
    rows = [named.upper(), f"so {named.lower()} again", QUESTION, QUESTION.lower(), named.replace("meet", "see").replace("sells", "eats").upper()]
    got = sorted(d.leaked_items(documents(list(enumerate(rows))), items).collect(), key=lambda r: r.doc_id)
    assert [r.leaked_items for r in got] == [[1], [1], [2], [2], []]


def test_changed_values_hide_no_copied_window(spark, documents):
    # Long numbers leave too few other words in a row for any 13 words to match as they stand.
    item = "the old pump moves 1 2 3 4 5 6 litres into tank 7 8 9 1 2 3 while rain adds 4 4 4 to the same big tank again each night"
    items = spark.createDataFrame([(1, item), (2, QUESTION)], "item_id bigint, text string")
    rows = [item.replace("4 4 4", "5 5"), QUESTION.replace("40", "15").replace("12", "15").replace("Maria", "Eva")]
    got = sorted(d.leaked_items(documents(list(enumerate(rows))), items).collect(), key=lambda r: r.doc_id)
    assert [r.leaked_items for r in got] == [[1], [2]]


def test_items_of_few_plain_words_match_as_a_whole(spark, documents):
    numbers = "add " + " ".join(map(str, range(1, 30)))
    items = spark.createDataFrame([(1, "What is 12 times 15?"), (2, numbers), (3, "?!")], "item_id bigint, text string")
    rows = ["He asks: what is 12 times 15? 180", "what is 12 times 16?", f"now {numbers} 30", numbers[:-1], "?!", "what is 12"]
    got = sorted(d.leaked_items(documents(list(enumerate(rows))), items).collect(), key=lambda r: r.doc_id)
    assert [r.leaked_items for r in got] == [[1], [], [2], [], [], []]


def test_several_passes_find_the_same(spark, documents, monkeypatch):
    torn = QUESTION.replace("with 40", "with 3").replace("12", "5").replace("before 40", "before 4")
    rows = [(1, QUESTION + ". " + SHORT), (2, "nothing of the kind"), (3, torn)]
    once = leaks(spark, documents, rows)
    monkeypatch.setattr(d, "PASS_WINDOWS", 3)
    assert leaks(spark, documents, rows) == once == [[7, 8], [], []]


def test_empty_tables(spark, documents):
    assert leaks(spark, documents, []) == []
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert d.leaked_items(documents([(1, QUESTION)]), items).first().leaked_items == []
