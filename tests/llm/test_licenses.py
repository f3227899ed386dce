"""Licence finds: phrases against a plain search over words, rules on hand-written lines."""

import random
import re

import pytest

from answerlens.llm.licenses import PHRASES, find_licenses, rules
from answerlens.llm.queries import license_mentions


@pytest.mark.parametrize(
    "line, labels",
    [
        ("Licensed under the Apache License, Version 2.0 (the License)", ["apache-2"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3"]),
        ("released under the terms of the GNU Lesser General Public License", ["lgpl"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
        ("License: MIT", ["mit"]),
        ("GPLv3 or CC BY-SA 4.0", ["gpl-3", "cc-by-sa"]),
        ("available under the Creative Commons Attribution-NonCommercial licence", ["cc-by-nc"]),
        ("Ich gehe mit dem Apache nach Hause, ruby red, boost", []),
        ("smit license, mitt license", []),
    ],
)
def test_rules_name_the_licence(spark, documents, line, labels):
    found = find_licenses(documents([(1, line), (2, f"x {line} y")])).collect()
    assert [[m.label for m in r.licenses] for r in found] == [labels] * 2


def test_phrases_are_found_wherever_their_words_stand(spark, documents, tmp_path):
    rng = random.Random(3)
    words = "under the mit license apache version 2 cc by nc Ünder x".split()
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=rng.randint(0, 400))) for _ in range(60)]
    texts += [None, "", "!?", "Under THE Mit\nLicense " * 3000, "cc by nc", "cc by nc"]
    documents(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    for row in license_mentions(spark, str(tmp_path)).collect():
        read = re.findall("[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = []
        for label, phrase in PHRASES:
            wanted = phrase.replace(">", "").split()
            places += [(i, label) for i in range(len(read)) if read[i : i + len(wanted)] == wanted]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(read), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")


def test_other_columns_stay(spark):
    given = spark.createDataFrame([("GPLv3", 1, "a"), (None, None, None)], "text string, `n.x` int, label string")
    found = find_licenses(given)
    assert found.columns == ["text", "n.x", "label", "n_words", "licenses"]
    assert [r["licenses"] and r["licenses"][0].label for r in found.collect()] == ["gpl-3", []]
    assert len(rules()) > 300 and all(re.compile(pattern) for _, _, pattern, _, _ in rules())
    assert find_licenses(given.limit(0)).collect() == []
