"""Licences named in texts, by ordered signature rules.

A text is read as its words in a row. Each licence name starts with a keyword,
and only where such a keyword stands are the rules of that keyword tried on the
words around it, in order: exact phrases always count, of the other rules the
first that matches. Of overlapping finds, one that lies within another of equal
or better priority is dropped. All of this happens within a row, without a shuffle.

A text that is null, empty or without words has no finds; equal rows give equal
results, and columns of other names pass through.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places of these words are always reported: label, words with > before the keyword.
PHRASES = (("mit", "under the >mit license"), ("apache-2", ">apache license version 2"), ("cc-by-nc", ">cc by nc"))

#: Where a name counts as a licence: the words around it, and how sure that makes it.
FRAMES = (
    ("spdx license identifier >{}", 1.0),
    (r"(licen[cs]ed|released|distributed|available|published|provided|covered|governed|shared|used)( \S+){{0,3}} (under|by)"
     r"( the)?( terms of)?( the)? >{}( licen[cs]e)?", 0.95),
    (r">{}( public| software)? licen[cs]e", 0.8),
    (r"licen[cs]e[ds]?( is| type| name| under| under the)? >{}", 0.7),
)
#: How sure a name is by itself, if marked with ! in the list.
ALONE = (">{}", 0.6)

#: Label and name of each licence in words; the first word is the keyword, special names stand before general ones.
NAMES = """
apache-1.1: apache( software)?( license)?( version)? (1|v1) 1 !
apache-2: apache( software)?( license)?( version)? (2|v2)( 0)? !
apache: apache( software)?
agpl-3: gnu affero general public license( version| v)? (3|v3)( 0)? !
agpl-3: agpl( version)? (3|v3)( 0)? !
agpl-3: agplv3 !
agpl: gnu affero general public license !
agpl: affero general public license !
agpl: agpl
lgpl-2.1: gnu (lesser|library) general public license( version)? (2|v2) 1 !
lgpl-2.1: lgpl( version)? (2|v2) 1 !
lgpl-3: gnu lesser general public license( version)? (3|v3)( 0)? !
lgpl-3: lgpl( version)? (3|v3)( 0)? !
lgpl-3: lgplv3 !
lgpl-2: gnu library general public license( version)? (2|v2)( 0)? !
lgpl: gnu (lesser|library) general public license !
lgpl: lgpl !
gfdl: gnu free documentation license !
gfdl: gfdl !
gpl-3: gnu general public license( as published by the free software foundation)?( either)?( version)? (3|v3)( 0)? !
gpl-3: gnu gpl( version)? (3|v3)( 0)? !
gpl-3: gpl( version)? (3|v3)( 0)? !
gpl-3: gplv3 !
gpl-2: gnu general public license( as published by the free software foundation)?( either)?( version)? (2|v2)( 0)? !
gpl-2: gnu gpl( version)? (2|v2)( 0)? !
gpl-2: gpl( version)? (2|v2)( 0)? !
gpl-2: gplv2 !
gpl: gnu general public license !
gpl: gnu gpl !
gpl: gpl !
cc-by-nc-nd: cc by nc nd !
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(ative)?s !
cc-by-nc-sa: cc by nc sa !
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike !
cc-by-nc: cc by nc !
cc-by-nc: creative commons attribution non ?commercial !
cc-by-nd: cc by nd !
cc-by-nd: creative commons attribution no ?deriv(ative)?s !
cc-by-sa: cc by sa !
cc-by-sa: creative commons attribution share ?alike !
cc-by: cc by (1|2|2 5|3|4) 0 !
cc-by: cc by
cc-by: creative commons attribution !
cc0: cc0 !
cc0: creative commons zero !
cc: creative commons
bsd-2-clause: bsd 2 clause !
bsd-2-clause: simplified bsd
bsd-2-clause: freebsd
bsd-3-clause: bsd 3 clause !
bsd-3-clause: new bsd
bsd-3-clause: modified bsd
bsd-3-clause: revised bsd
bsd-4-clause: bsd 4 clause !
bsd-0-clause: 0bsd !
bsd: bsd( style)?
mit-0: mit no attribution !
mit-0: mit 0
mit: mit( style)?
mit: expat
mit: x11
isc: isc
mpl-1.1: mozilla public license( version)? (1|v1) 1 !
mpl-1.1: mpl( version)? (1|v1) 1
mpl-2: mozilla public license( version)? (2|v2)( 0)? !
mpl-2: mpl( version)? (2|v2)( 0)? !
mpl: mozilla public license !
mpl: mpl
epl-1: eclipse public license( version)? (1|v1)( 0)? !
epl-2: eclipse public license( version)? (2|v2)( 0)? !
epl: eclipse public license !
epl: epl( (1|2) 0)?
edl: eclipse distribution license !
cddl: common development and distribution license !
cddl: cddl( 1 (0|1))? !
cpl: common public license !
eupl: european union public licen[cs]e !
eupl: eupl( 1 2)? !
artistic-2: artistic license 2( 0)? !
artistic: artistic
perl: perl artistic
boost: boost software license !
boost: bsl 1 0
busl: business source license !
sspl: server side public license !
sspl: sspl !
elastic: elastic license !
zlib: zlib( libpng)?
libpng: libpng
unlicense: unlicense
wtfpl: wtfpl !
wtfpl: do what the fuck you want to public license !
python: python software foundation license !
python: psf( 2 0)?
ruby: ruby
php: php( 3 01)?
postgresql: postgresql
openssl: openssl
odbl: open database license !
odbl: odbl !
odc-by: open data commons attribution !
pddl: open data commons public domain dedication !
ofl: sil open font license !
ofl: ofl 1 1
ms-pl: microsoft public license !
ms-pl: ms pl
ms-rl: microsoft reciprocal license !
afl: academic free license !
osl: open software license !
cecill: cecill( (b|c|2 1))? !
ecl: educational community license !
ncsa: university of illinois ncsa open source license !
ncsa: ncsa
upl: universal permissive license !
openrail: openrail( m)? !
llama: llama( \\S+)? community license !
"""

#: Words looked at before and after a keyword. A find has a keyword in it, so finds that overlap are this near.
BEFORE, AFTER = 12, 14


def rules() -> list[tuple[str, str, str, int, float]]:
    """``keyword, label, pattern, priority, score`` of all rules in order; a lower priority is a better one.

    Patterns meet whole words and have > before the keyword.
    """
    out = [(re.search(r">(\w+)", text)[1], label, text, 0, 1.0) for label, text in PHRASES]
    for line in NAMES.strip().splitlines():
        label, name = line.removesuffix("!").strip().split(": ")
        for number, (frame, score) in enumerate((*FRAMES, ALONE) if line.endswith("!") else FRAMES, start=1):
            out.append((re.match(r"\w+", name)[0], label, frame.format(name), number, score))
    return [(k, label, f"(?<![^ ]){text}(?![^ ])", number, score) for k, label, text, number, score in out]


def _rules_sql() -> str:
    """A map from each keyword to its rules."""
    by_keyword: dict[str, list[str]] = {}
    for number, (keyword, label, pattern, priority, score) in enumerate(rules()):
        by_keyword.setdefault(keyword, []).append(
            f"struct({number} as rule, '{label}' as label, r'{pattern}' as pattern, {priority} as priority, {score}D as score)"
        )
    return "map(" + ", ".join(f"'{k}', array({', '.join(v)})" for k, v in by_keyword.items()) + ")"


def find_licenses(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``n_words`` and ``licenses``: label, start and end word, priority and score of each find."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.coalesce(text_col, F.lit("")), upper, lower)
    spaced = F.trim(F.regexp_replace(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    keywords = ", ".join(f"'{k}'" for k in sorted({rule[0] for rule in rules()}))
    kept = [F.col(f"`{c}`") for c in documents.columns]
    words = documents.select(*kept, F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " ")).alias("_words"))
    hits = words.select(
        "*", F.expr(f"array_compact(transform(_words, (w, i) -> CASE WHEN w IN ({keywords}) THEN i END))").alias("_hits")
    )
    around = hits.select("*", F.expr(f"""
        transform(_hits, i -> struct(i as at, _words[i] as word, concat(
            array_join(slice(_words, greatest(i - {BEFORE}, 0) + 1, least(i, {BEFORE})), ' '), ' >',
            array_join(slice(_words, i + 1, {AFTER}), ' ')) as text))""").alias("_around"))
    # The phrases that match, and the first of the other rules.
    matched = around.select("*", F.expr(f"""
        flatten(transform(_around, h -> transform(
            filter(filter({_rules_sql()}[h.word], r -> h.text RLIKE r.pattern), (r, n) -> r.priority = 0 OR n = 0),
            r -> struct(h.at as at, r as rule, regexp_extract(h.text, r.pattern, 0) as text))))""").alias("_matched"))
    placed = matched.select("*", F.expr("""
        transform(_matched, m -> struct(
            m.rule.label as label,
            m.at - regexp_count(substring_index(m.text, '>', 1), ' ') as start,
            m.at + 1 + regexp_count(substring_index(m.text, '>', -1), ' ') as end,
            m.rule.priority as priority, m.rule.score as score, m.rule.rule as rule))""").alias("_placed"))
    reach = 2 * (BEFORE + AFTER)
    return placed.select(*kept, F.size("_words").cast("bigint").alias("n_words"), F.expr(f"""
        transform(filter(_placed, (d, i) -> d.priority = 0 OR NOT exists(
            slice(_placed, greatest(i - {reach}, 0) + 1, {2 * reach}),
            e -> e.start <= d.start AND e.end >= d.end AND e.priority <= d.priority
                AND (e.end - e.start > d.end - d.start OR e.rule < d.rule))),
            d -> struct(d.label, d.start, d.end, d.priority, d.score))""").alias("licenses"))
