import random

from answerlens.llm import language_id


def rows(n=240, seed=1):
    """Made-up languages that differ in their syllables."""
    r, out = random.Random(seed), []
    kinds = {"aa": ["ba", "do", "ki", "lu"], "bb": ["ßen", "tüm", "ark", "lu"], "cc": ["éo", "ki", "ñas", "oul"]}
    for i in range(n):
        lang = r.choice(list(kinds))
        words = ["".join(r.choices(kinds[lang], k=r.randint(1, 5))) for _ in range(r.choice([4, 30, 300]))]
        out.append((i, " ".join(words), lang, "s", 1))
    return out


def test_held_out_texts_are_recognised(documents):
    given = rows()
    model = language_id.train(documents(given[:160]))
    got = language_id.predict(documents(given[160:]), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) / len(got) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts_have_a_defined_result(documents):
    model = language_id.train(documents([*rows(), (None, None, None, None, None), (999, "x", None, "s", 1)]))
    odd = [(1, None), (2, ""), (3, "12 -- 3_4!"), (5, "½ ² 3 ①"), (4, "ba " * 60_000), (4, "中文"), (None, "TÜMßen")]
    got = {r.text: r for r in language_id.predict(documents(odd), model).collect()}
    assert [got[t].lang_pred for t in (None, "", odd[2][1], odd[3][1])] == ["und"] * 4
    assert got[odd[4][1]].lang_pred == "aa" and got["TÜMßen"].lang_pred == "bb"
    assert got["中文"].lang_pred in {"aa", "bb", "cc"}


def test_without_training_rows_nothing_is_recognised(documents):
    model = language_id.train(documents([]))
    assert language_id.predict(documents([(1, "ba do")]), model).first().lang_pred == "und"
