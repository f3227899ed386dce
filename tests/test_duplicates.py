"""Answers of duplicates against a plain walk along the links. All rows are made up."""

import random

from answerlens.operators.duplicates import answers_from_duplicates

FACTS = (
    "site_id string, line_no bigint, Id int, PostTypeId int, ParentId int, CreationDate bigint, Score int, ViewCount int, "
    "BodyLength int, OwnerUserId int, ClosedDate bigint, CommentCount int, FavoriteCount int"
)
LINKS = "site_id string, LinkPostId int, RelatedPostId int, LinkTypeId int"


def plain(facts, votes, links):
    questions = {(f[0], f[2]) for f in facts if f[3] == 1}
    near = {q: {q} for q in questions}
    for site, a, b, kind in links:
        if kind == 3 and {(site, a), (site, b)} <= questions:
            near[site, a].add((site, b))
            near[site, b].add((site, a))
    accepted = {(s, p) for s, p, kind in votes if kind == 1}
    won = [f for f in facts if f[3] == 2 and f[4] is not None and (f[0], f[2]) in accepted]
    has_own = {(f[0], f[4]) for f in won}
    found = set()
    for question in questions - has_own:
        group, new = {question}, {question}
        while new:
            new = set().union(*(near[q] for q in new)) - group
            group |= new
        best = min(((-f[6], f[2], f[4]) for f in won if (f[0], f[4]) in group), default=None)
        if best:
            found.add((*question, best[1], best[2], -best[0], len(group)))
    return found


def test_best_answer_of_all_linked_questions(spark):
    rng = random.Random(5)
    facts, votes, links = [], [], []
    for site in ("a", "b"):
        for n in range(1, 121):
            kind = 1 if n <= 80 else 2
            parent = rng.choice([None, *range(1, 90)]) if kind == 2 else None
            facts.append((site, n, n, kind, parent, 0, rng.randint(-1, 2), 0, 1, 1, rng.choice([None, 5]), 0, 0))
        facts += [facts[-1], (site, 500, 90, 2, 7, 0, 2, 0, 1, 1, None, 0, 0)]  # a repeated line, a repeated id
        votes += [(site, rng.randint(81, 120), rng.choice([1, 1, 2])) for _ in range(30)]
        links += [(site, rng.randint(1, 85), rng.randint(1, 85), rng.choice([1, 3, 3])) for _ in range(60)]
        links += [(site, 3, 3, 3), links[-1], (site, 70, 999, 3)]
    args = (
        spark.createDataFrame(facts, FACTS),
        spark.createDataFrame(votes, "site_id string, VotePostId int, VoteTypeId int"),
        spark.createDataFrame(links, LINKS),
    )
    expected = plain(facts, votes, links)
    got = [tuple(r) for r in answers_from_duplicates(*args).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 10
    assert answers_from_duplicates(*(a.limit(0) for a in args)).collect() == []
