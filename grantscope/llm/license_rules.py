"""Signature rules for licences.

Patterns are written over lower-case words with single blanks between them. Every licence
has its names and identifiers; three kinds of wording around a name make three rules of
falling priority. Sentences of the licence texts themselves follow as rules of their own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

# label: (identifiers as words, names)
LICENSES = {
    "mit": ("mit", "mit|expat"),
    "mit-0": ("mit 0", "mit no attribution|mit 0"),
    "apache-1": ("apache 1 [01]", "apache(?: software)?(?: license)?(?: version)? 1(?: [01])?"),
    "apache-2": ("apache 2 0", "apache(?: software)?(?: license)?(?: version| v)? 2(?: 0)?|apache2"),
    "bsd-0": ("0bsd", "zero clause bsd|0bsd|bsd zero clause"),
    "bsd-2": ("bsd 2 clause", "(?:simplified|freebsd|two clause|2 clause) bsd|bsd 2 clause"),
    "bsd-3": ("bsd 3 clause", "(?:new|modified|revised|three clause|3 clause) bsd|bsd 3 clause"),
    "bsd-4": ("bsd 4 clause", "(?:original|four clause|4 clause) bsd|bsd 4 clause"),
    "isc": ("isc", "isc"),
    "zlib": ("zlib", "zlib(?: libpng)?"),
    "libpng": ("libpng(?: 2 0)?", "libpng"),
    "boost": ("bsl 1 0", "boost software(?: license)?(?: version)?(?: 1 0)?"),
    "gpl-1": ("gpl 1 0(?: only| or later)?", "(?:gnu )?(?:general public license|gpl)(?: version| v)? 1(?: 0)?|gplv1"),
    "gpl-2": ("gpl 2 0(?: only| or later)?", "(?:gnu )?(?:general public license|gpl)(?: version| v)? 2(?: 0)?|gplv2"),
    "gpl-3": ("gpl 3 0(?: only| or later)?", "(?:gnu )?(?:general public license|gpl)(?: version| v)? 3(?: 0)?|gplv3"),
    "lgpl-2": ("lgpl 2 [01](?: only| or later)?", "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: version| v)? 2(?: [01])?|lgplv2"),
    "lgpl-3": ("lgpl 3 0(?: only| or later)?", "(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? 3(?: 0)?|lgplv3"),
    "agpl-3": ("agpl 3 0(?: only| or later)?", "(?:gnu )?(?:affero general public license|agpl)(?: version| v)?(?: 3(?: 0)?)?|agplv3"),
    "gfdl": ("gfdl 1 [123](?: only| or later)?", "(?:gnu )?free documentation license(?: version 1 [123])?|gfdl"),
    "mpl-1": ("mpl 1 [01]", "mozilla public license(?: version)? 1(?: [01])?|mpl 1 [01]"),
    "mpl-2": ("mpl 2 0", "mozilla public license(?: version)? 2(?: 0)?|mpl 2 0"),
    "epl-1": ("epl 1 0", "eclipse public license(?: version| v)? 1(?: 0)?|epl 1 0"),
    "epl-2": ("epl 2 0", "eclipse public license(?: version| v)? 2(?: 0)?|epl 2 0"),
    "edl": ("edl 1 0", "eclipse distribution license(?: version| v)?(?: 1 0)?"),
    "cddl": ("cddl 1 [01]", "common development and distribution license(?: version)?(?: 1 [01])?|cddl"),
    "cpl": ("cpl 1 0", "common public license(?: version)?(?: 1 0)?"),
    "ipl": ("ipl 1 0", "ibm public license(?: version)?(?: 1 0)?"),
    "eupl": ("eupl 1 [012]", "european union public licen[cs]e(?: version| v)?(?: 1 [012])?|eupl"),
    "osl-3": ("osl 3 0", "open software license(?: version)?(?: 3 0)?"),
    "afl-3": ("afl 3 0", "academic free license(?: version)?(?: 3 0)?"),
    "artistic-1": ("artistic 1 0", "artistic license(?: version)? 1(?: 0)?"),
    "artistic-2": ("artistic 2 0", "artistic license(?: version)? 2(?: 0)?"),
    "perl": ("artistic 1 0 perl", "same terms as perl(?: itself)?"),
    "psf": ("psf 2 0", "python software foundation(?: license)?(?: version 2)?"),
    "ruby": ("ruby", "ruby"),
    "php": ("php 3 0[01]?", "php license(?: version)?(?: 3 0[01]?)?"),
    "w3c": ("w3c(?: 20150513)?", "w3c(?: software(?: notice)?(?: and document)?)?"),
    "x11": ("x11", "x11|x consortium"),
    "ncsa": ("ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    "postgresql": ("postgresql", "postgresql"),
    "openssl": ("openssl", "openssl(?: ssleay)?"),
    "curl": ("curl", "curl"),
    "ijg": ("ijg", "independent jpeg group"),
    "freetype": ("ftl", "freetype(?: project)?"),
    "ofl": ("ofl 1 [01]", "sil open font license(?: version)?(?: 1 [01])?|open font license"),
    "bitstream-vera": ("bitstream vera", "bitstream vera"),
    "wtfpl": ("wtfpl", "do what the fuck you want to public license|wtfpl"),
    "unlicense": ("unlicense", "unlicense"),
    "beerware": ("beerware", "beer ?ware(?: license)?"),
    "ms-pl": ("ms pl", "microsoft public license|ms pl"),
    "ms-rl": ("ms rl", "microsoft reciprocal license|ms rl"),
    "bsl": ("busl 1 1", "business source license(?: version)?(?: 1 1)?"),
    "sspl": ("sspl 1 0", "server side public license(?: version| v)?(?: 1)?|sspl"),
    "elastic-2": ("elastic 2 0", "elastic license(?: version)?(?: 2 0)?"),
    "odbl": ("odbl 1 0", "open database license|odbl"),
    "odc-by": ("odc by 1 0", "open data commons attribution license|odc by"),
    "pddl": ("pddl 1 0", "public domain dedication and license|pddl"),
    "ogl-uk": ("ogl uk [123] 0", "open government licence(?: version| v)?(?: [123] 0)?"),
    "cecill": ("cecill 2 [01]", "cecill(?: b| c)?"),
    "upl": ("upl 1 0", "universal permissive license(?: version)?(?: 1 0)?"),
    "vim": ("vim", "vim license"),
    "cc0": ("cc0 1 0", "cc0(?: 1 0)?|creative commons zero|cc zero"),
    "cc-by": ("cc by [1234] [05]", "(?:cc by|creative commons attribution)(?: [1234] [05])?(?: international| unported)?"),
    "cc-by-sa": ("cc by sa [1234] [05]", "cc by sa|creative commons attribution share ?alike"),
    "cc-by-nd": ("cc by nd [1234] [05]", "cc by nd|creative commons attribution no ?deriv(?:ative)?s"),
    "cc-by-nc": ("cc by nc [1234] [05]", "cc by nc|creative commons attribution non ?commercial"),
    "cc-by-nc-sa": ("cc by nc sa [1234] [05]", "cc by nc sa|creative commons attribution non ?commercial share ?alike"),
    "cc-by-nc-nd": ("cc by nc nd [1234] [05]", "cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
}

# Names without a version, as in 'under the GNU GPL'; any closer name around one goes before it
FAMILIES = {
    "apache": "apache(?: software| public)? licen[cs]ed?",
    "bsd": "bsd(?: style)? licen[cs]ed?",
    "gpl": "(?:gnu )?(?:general public licen[cs]e|gpl)",
    "lgpl": "(?:gnu )?(?:(?:lesser|library) general public licen[cs]e|lgpl)",
    "mpl": "mozilla public licen[cs]e",
    "epl": "eclipse public licen[cs]e",
    "artistic": "artistic licen[cs]e",
    "cc": "creative commons licen[cs]ed?",
}

# Sentences of licence texts: (label, pattern)
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-3", "redistribution and use in source and binary forms .{0,1200}neither the name of"),
    ("bsd-4", "redistribution and use in source and binary forms .{0,1200}all advertising materials mentioning features"),
    ("bsd-2", "redistribution and use in source and binary forms"),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("gpl-2", "(?:gnu )?general public license as published by the free software foundation either version 2"),
    ("gpl-3", "(?:gnu )?general public license as published by the free software foundation either version 3"),
    ("lgpl-2", "(?:gnu )?lesser general public license as published by the free software foundation either version 2"),
    ("lgpl-3", "(?:gnu )?lesser general public license as published by the free software foundation either version 3"),
    ("agpl-3", "(?:gnu )?affero general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("public-domain", "waives? all copyright .{0,80}public domain"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("cc0", "to the extent possible under law .{0,120}waived all copyright"),
    ("all-rights-reserved", "all rights reserved"),
    ("proprietary", "(?:confidential and proprietary|proprietary and confidential)"),
]

# Phrases whose places are always counted and whose labels always stay.
BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


TOKEN = re.compile(r"\(\?:|\[[^]]*\]|\{[^}]*\}|[^\\^$+*]")


def needed_words(pattern: str) -> list[frozenset[str]]:
    """Sets of strings, of each of which every match of ``pattern`` holds one.

    A blank before a string says that a word begins there. Patterns consist of characters,
    ``.``, ``[...]``, ``(?:...|...)``, ``?`` and ``{m,n}``.
    """
    tokens = TOKEN.findall(pattern)
    if "".join(tokens) != pattern:
        raise ValueError(f"unsupported pattern: {pattern}")
    tokens.append(")")
    at = 0

    def branches(fresh: bool) -> tuple[list[list[frozenset[str]]], bool]:
        """The sets of every alternative up to the closing bracket, and whether all end in a blank."""
        nonlocal at
        found, blank_ends = [], []
        while True:
            sets, run, blank = [], " " if fresh else "", fresh
            while tokens[at] not in ("|", ")"):
                token = tokens[at]
                at += 1
                inner, ends = branches(blank) if token == "(?:" else ([], token == " ")
                optional = tokens[at] == "?" or tokens[at].startswith("{")
                at += optional
                if len(token) == 1 and token != "." and not optional:
                    run, blank = run + token, ends
                    continue
                sets += [frozenset([word]) for word in re.findall(" ?[^ ]+", run)]
                if inner and all(inner) and not optional:
                    sets.append(frozenset().union(*[max(each, key=_strength) for each in inner]))
                blank = ends and (blank or not optional)
                run = " " if blank else ""
            sets += [frozenset([word]) for word in re.findall(" ?[^ ]+", run)]
            found.append(sets)
            blank_ends.append(blank)
            at += 1
            if tokens[at - 1] == ")":
                return found, all(blank_ends)

    found, _ = branches(True)
    if len(found) == 1:
        return found[0]
    return [frozenset().union(*[max(each, key=_strength) for each in found])] if all(found) else []


def _strength(words: frozenset[str]) -> int:
    return min(map(len, words))


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int  # out of 100; a detection yields to one of higher priority around it
    pattern: str

    @cached_property
    def needs(self) -> list[frozenset[str]]:
        """Sets of word beginnings; a text without any of one set cannot match."""
        return needed_words(self.pattern)


def signature_rules() -> list[Rule]:
    """All rules, the strongest first."""
    grant = "(?:licen[cs]ed|released|distributed|available|published|provided|made available) under (?:an? |the )?(?:terms of )?(?:an? |the )?"
    rules = []
    for label, (identifier, names) in LICENSES.items():
        rules.append(Rule(label, 95, f"spdx license identifier (?:{identifier})"))
        rules.append(Rule(label, 80, f"{grant}(?:{names})(?: licen[cs]e)?"))
        own_word = any(word in names for word in ("license", "licence"))
        ending = "(?: licen[cs]ed?)?" if own_word or label.startswith("cc") else " licen[cs]ed?"
        rules.append(Rule(label, 60, f"(?:{names}){ending}"))
    rules += [Rule(label, 50, pattern) for label, pattern in FAMILIES.items()]
    rules += [Rule(label, 90, pattern) for label, pattern in SENTENCES]
    return sorted(rules, key=lambda rule: -rule.priority)
