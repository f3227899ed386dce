"""The table kept answer by answer against recomputing it after every dump."""

import datetime as dt
import os
import random
from collections import Counter

from answerlens.operators.features import FEATURE_NAMES
from answerlens.plans import answer_updates
from answerlens.tables import DumpTables
from dumpdata import write_tables

TIMES = [dt.datetime(2026, month, 1) for month in (1, 2, 3)]


def made_up_dump(rng, changes):
    """Lines of one dump of a made-up site; about ``changes`` of its rows differ from those of other dumps."""
    day = 'CreationDate="2018-01-0{}T00:00:00.000"'
    posts, users, votes, comments, badges = [], [], [], [], []
    for i in range(1, 41):
        if rng.random() < changes / 4:
            continue
        score = rng.randint(5, 9) if rng.random() < changes else 1
        kind = f'PostTypeId="2" ParentId="{i % 7 + 1}"' if i > 7 else 'PostTypeId="1"'
        posts.append(f'  <row Id="{i}" {kind} {day.format(2 if i > 7 else 1)} Score="{score}" OwnerUserId="{i % 9}" />')
        if rng.random() < changes / 4:
            posts.append(posts[-1])
        votes += [f'  <row Id="{i}" PostId="{i}" VoteTypeId="{1 if rng.random() < changes else 2}" />']
        if rng.random() < changes:
            comments.append(f'  <row Id="{i}" PostId="{i}" Score="{i}" UserId="1" {day.format(3)} />')
    for i in range(8):
        views = 7 if rng.random() < changes / 2 else 0
        users.append(f'  <row Id="{i}" Reputation="1" {day.format(1)} Views="{views}" UpVotes="0" DownVotes="0" />')
        if rng.random() < changes / 2:
            badges.append(f'  <row Id="{i}" UserId="{i}" Name="Explainer" />')
    return {"post": posts, "user": users, "vote": votes, "comment": comments, "badge": badges}


def test_equals_recomputing_after_every_dump(spark, scratch_dir):
    rng = random.Random(6)
    landed = []
    for site, times in (("a.com", TIMES), ("b.com", TIMES[1:]), ("c.com", TIMES[:1])):
        for at in times:
            for entity, lines in made_up_dump(rng, 0.15).items():
                # Some updates renew some tables only; a.com's last dump repeats all lines of the one before.
                if at == times[0] or rng.random() < 0.7:
                    landed.append((site, at, entity, lines))
    last = {e: lines for site, at, e, lines in landed if site == "a.com"}
    landed += [("a.com", dt.datetime(2026, 4, 1), e, lines) for e, lines in last.items()]

    def tables(name, until):
        files = {}
        for site, at, entity, lines in landed:
            if at <= until:
                files.setdefault(entity, []).append((site, at, lines))
        return write_tables(spark, os.path.join(scratch_dir, name), files)

    out, states, expected = os.path.join(scratch_dir, "out"), {}, {}
    for until in [*TIMES, dt.datetime(2026, 4, 1)]:
        folder = tables(f"t{until:%m}", until)
        current = {}
        for row in DumpTables(spark, folder).answer_features().collect():
            current.setdefault((row.site_id, row.AnswerId), Counter())[tuple(row)] += 1
        updated = {site for site, at, *_ in landed if at == until}
        for key in current:
            if key[0] in updated and current[key] != states.get(key):
                expected[key] = until
        states = current
        # Two dumps at once the first time, one at a time later.
        if until != TIMES[0]:
            assert answer_updates.update_answers(spark, folder, out) > 0
            rows = answer_updates.read_answers(spark, out).collect()
            assert Counter(tuple(r)[: len(FEATURE_NAMES)] for r in rows) == sum(current.values(), Counter())
            assert {(r.site_id, r.AnswerId): r.changed_at for r in rows} == {k: expected[k] for k in current}
    assert len(set(expected.values())) == 3
    assert answer_updates.update_answers(spark, folder, out) == 0
