"""Dump comparison against comparing sets of lines."""

import datetime as dt
import os
import random
import re

from answerlens import queries as q
from dumpdata import write_tables


def test_counts_equal_comparing_sets(spark, scratch_dir):
    rng = random.Random(8)
    dumps = [dt.datetime(2026, month, 1) for month in (1, 3, 5)]
    # Made-up lines: some repeat, some are damaged, some have text behind them or an Id that is no number.
    texts = ['  <row Id="{}" Score="{}" />', '  <row Id="{}" Score="{}" /> tail', '<row Id="{}" Score="{}" />', '  <row Id="{}" Score={} />', '  <row Id="{}x" Score="{}" />']

    def lines():
        return [rng.choice(texts[:1] * 9 + texts).format(rng.randint(1, 30), rng.randint(1, 2)) for _ in range(50)]

    files = {"post": [("a.com", at, lines()) for at in dumps] + [("b.com", dumps[0], lines())],
             "vote": [("a.com", dumps[0], []), ("a.com", dumps[1], lines())]}
    expected = set()
    for entity, parts in files.items():
        sets = []
        for site, at, found in parts:
            ids = {}
            for line in found:
                if match := re.fullmatch(r'  <row Id="(\d+)" Score="\d" />.*', line):
                    ids.setdefault(match[1], set()).add(line)
            sets.append((site, at, ids))
        for (site, before, old), (other, at, new) in zip(sets, sets[1:]):
            if site == other:
                both = old.keys() & new.keys()
                changed = sum(old[i] != new[i] for i in both)
                expected.add((site, entity, at, before, len(new.keys() - old), len(old.keys() - new), changed, len(both) - changed))
    tables = write_tables(spark, os.path.join(scratch_dir, "t"), files)
    assert {tuple(r) for r in q.dump_changes(spark, tables).collect()} == expected
