import random
import re

from answerlens.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def plain_spans(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if passes(k, m.group())] for k, p in PLAIN.items()}


def made_up_texts():
    r = random.Random(9)
    bits = list("0123456789.+-() @a%_\n") + ["1.2.3.4", "a@b.c", "4111 1111 1111 1111", "+1 (555) 010-9999", "é😀", "255.", "000000000000000000000000000001.2.3.4"]
    rows = ["".join(r.choices(bits, k=r.randint(1, 60))) for _ in range(600)]
    rows += [None, "", "a" * 60_000, "1" * 60_000, "1 " * 30_000 + "x@y.z", "a@b.c_x@y.z.q", "1.2.3.4.5.6.7.8", "x" * 40_000 + "@", "+1" + "(" * 50_000, "9.9.9." * 9_000]
    return list(enumerate(rows))


def test_fixed_kinds_equal_plain_patterns(documents):
    rows = made_up_texts()
    got = pd_.fixed_kinds(documents(rows)).collect()
    for r in got:
        want = plain_spans(r.text)
        for kind in pd_.KINDS:
            assert [(m.start, m.end) for m in r[kind]] == want[kind], (kind, r.text[:200] if r.text else r.text)
            assert all(r.text[m.start : m.end] == m.value for m in r[kind])


def test_labels_of_seeds_find_other_identifiers(documents):
    # Made-up contact lines.
    rows = [f"Write to Mail: person{i}@mail.example or Mobile: +1 (555) 010-{1000 + i}. Room: {100000 + i}" for i in range(12)]
    rows += ["Mobile: 0171/2345678 is new", "mobile = 0049-171-55", "Room: 778899 is free", "no label 0171/2345678", None, ""]
    got = pd_.find_personal_data(documents(list(enumerate(rows))))
    found = {r.doc_id: [m.value for m in r.learned] for r in got.collect()}
    assert found[12] == ["0171/2345678"] and found[13] == ["0049-171-55"]
    assert not any(v for d, v in found.items() if d not in (12, 13)) and len(found) == len(rows)
    texts = {r.doc_id: r.t for r in got.select("doc_id", pd_.masked().alias("t")).collect()}
    assert texts[0] == "Write to Mail: <EMAIL> or Mobile: <PHONE>. Room: 100000"
    assert texts[12] == "Mobile: <LEARNED> is new" and texts[15] == rows[15] and texts[16] is None and texts[17] == ""


def test_learned_values_are_whole(documents):
    # Made-up contact lines.
    rows = [f"Mobile: +1 (555) 010-{1000 + i}" for i in range(60)]
    values = ["0171 555 7713", "(0171) 555-7713", "0171 - 555 77 13", "DE00 1234 5678 90", "x1" * 50, "0171.555.7713", "1 " * 20_000 + "1"]
    rows += [f"Mobile: {v} is new" for v in values] + ["Mobile: 0171 555 7713. 12 people", "Mobile: 0171 555 3rd"]
    got = pd_.find_personal_data(documents(list(enumerate(rows))))
    found = {r.doc_id: [m.value for m in r.learned] for r in got.collect()}
    assert [found[60 + i] for i in range(len(values))] == [[v] for v in values]
    assert found[60 + len(values)] == ["0171 555 7713"] and found[61 + len(values)] == ["0171 555"]


def test_empty_table(documents):
    assert pd_.find_personal_data(documents([])).collect() == []
