"""Signature rules for licence mentions.

A rule is a regular expression over a text's words in lower case, parted by
single spaces.  Every licence in ``LICENSES`` gives one rule per form in
``FORMS``, some 270 rules that need the licence's name.  ``SIGNATURES`` know a
licence by sentences of its own text and by its address.  Rules with a lower tier are
surer and take precedence.  A rule is only tried on texts that contain its
keyword.
"""

from __future__ import annotations

from dataclasses import dataclass

# Phrases that always count, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, pattern of the name, keyword that every text with the name contains.
LICENSES = [
    ("agpl-3.0", r"(?:gnu )?affero (?:gnu )?general public", "affero"),
    ("agpl-3.0", r"agpl(?:v3| v3| 3| 3 0)?", "agpl"),
    ("lgpl-2.1", r"(?:gnu )?lesser general public license(?: as published by the free software foundation)? (?:version |v)?2 1", "lesser general"),
    ("lgpl-3.0", r"(?:gnu )?lesser general public license(?: as published by the free software foundation)? (?:version |v)?3(?: 0)?", "lesser general"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public", "general public"),
    ("lgpl", r"lgpl(?:v2|v3| v2| v3| 2 1| 3 0)?", "lgpl"),
    ("gpl-2.0", r"(?:gnu )?general public license (?:version |v)?2(?: 0)?", "general public"),
    ("gpl-3.0", r"(?:gnu )?general public license (?:version |v)?3(?: 0)?", "general public"),
    ("gpl", r"gnu general public", "gnu general"),
    ("gpl-2.0", r"(?:gnu )?gpl(?:v2| v2| 2 0| 2)", "gpl"),
    ("gpl-3.0", r"(?:gnu )?gpl(?:v3| v3| 3 0| 3)", "gpl"),
    ("gpl", r"(?:gnu )?gpl", "gpl"),
    ("gfdl", r"gnu free documentation", "free documentation"),
    ("apache-1.1", r"apache (?:software )?(?:license )?(?:version )?1 1", "apache"),
    ("apache-2.0", r"apache (?:software )?(?:license )?(?:version )?2(?: 0)?", "apache"),
    ("apache", r"apache(?: software)?", "apache"),
    ("mit-0", r"mit no attribution", "mit no"),
    ("mit", r"(?:the )?mit(?: x11| expat)?", "mit"),
    ("x11", r"x11", "x11"),
    ("bsd-0-clause", r"(?:zero|0) clause bsd", "clause bsd"),
    ("bsd-2-clause", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)", "bsd"),
    ("bsd-2-clause", r"freebsd", "freebsd"),
    ("bsd-3-clause", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)", "bsd"),
    ("bsd-4-clause", r"(?:original bsd|bsd 4 clause|4 clause bsd)", "bsd"),
    ("bsd", r"bsd(?: style)?", "bsd"),
    ("bsd", r"berkeley software distribution", "berkeley"),
    ("isc", r"isc", "isc"),
    ("mpl-1.1", r"mozilla public (?:license )?(?:version )?1 1", "mozilla public"),
    ("mpl-2.0", r"mozilla public (?:license )?(?:version )?2(?: 0)?", "mozilla public"),
    ("mpl", r"mozilla public", "mozilla public"),
    ("mpl-2.0", r"mpl 2(?: 0)?", "mpl"),
    ("mpl", r"mpl", "mpl"),
    ("epl-1.0", r"eclipse public (?:license )?(?:version |v)?1(?: 0)?", "eclipse public"),
    ("epl-2.0", r"eclipse public (?:license )?(?:version |v)?2(?: 0)?", "eclipse public"),
    ("epl", r"eclipse public", "eclipse public"),
    ("cddl", r"common development and distribution", "common development"),
    ("cpl", r"common public", "common public"),
    ("eupl", r"european union public", "european union"),
    ("eupl", r"eupl", "eupl"),
    ("artistic-2.0", r"artistic (?:license )?2(?: 0)?", "artistic"),
    ("artistic", r"(?:perl )?artistic", "artistic"),
    ("boost", r"boost software", "boost software"),
    ("zlib", r"zlib(?: libpng)?", "zlib"),
    ("unlicense", r"unlicense", "unlicense"),
    ("wtfpl", r"wtfpl", "wtfpl"),
    ("python", r"python software foundation", "python software"),
    ("python", r"psf", "psf"),
    ("php", r"php", "php"),
    ("ofl", r"(?:sil )?open font", "open font"),
    ("odbl", r"open database", "open database"),
    ("odbl", r"odbl", "odbl"),
    ("postgresql", r"postgresql", "postgresql"),
    ("cc0", r"cc0", "cc0"),
    ("cc0", r"cc zero", "cc zero"),
    ("cc0", r"creative commons zero", "creative commons"),
    ("cc-by-nc-nd", r"cc by nc nd(?: \d \d)?", "cc by"),
    ("cc-by-nc-nd", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: \d \d)?", "creative commons"),
    ("cc-by-nc-sa", r"cc by nc sa(?: \d \d)?", "cc by"),
    ("cc-by-nc-sa", r"creative commons attribution non ?commercial share ?alike(?: \d \d)?", "creative commons"),
    ("cc-by-nc", r"cc by nc(?: \d \d)?", "cc by"),
    ("cc-by-nc", r"creative commons attribution non ?commercial(?: \d \d)?", "creative commons"),
    ("cc-by-nd", r"cc by nd(?: \d \d)?", "cc by"),
    ("cc-by-nd", r"creative commons attribution no ?deriv(?:ative)?s(?: \d \d)?", "creative commons"),
    ("cc-by-sa", r"cc by sa(?: \d \d)?", "cc by"),
    ("cc-by-sa", r"creative commons attribution share ?alike(?: \d \d)?", "creative commons"),
    ("cc-by", r"cc by(?: \d \d)?", "cc by"),
    ("cc-by", r"creative commons attribution(?: \d \d)?", "creative commons"),
    ("creative-commons", r"creative commons", "creative commons"),
    ("public-domain", r"public domain", "public domain"),
    ("proprietary", r"proprietary", "proprietary"),
    ("proprietary", r"commercial", "commercial"),
]

_FSF = "general public license as published by the free software foundation either version"

# Label, characteristic sentence or address, keyword that every text with it contains.
SIGNATURES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy(?: of this software)?", "hereby granted"),
    ("ofl", r"permission is hereby granted free of charge to any person obtaining a copy of the font software", "font software"),
    ("boost", r"permission is hereby granted free of charge to any person or organization obtaining a copy", "hereby granted"),
    ("isc", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
            r" provided that the above copyright notice", "hereby granted"),
    ("bsd-0-clause", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
                     r" the software is provided", "hereby granted"),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee"
                   r" and without a written agreement is hereby granted", "hereby granted"),
    ("bsd", r"redistribution and use in source and binary forms(?: with or without modification)?(?: are permitted)?", "redistribution"),
    ("bsd-3-clause", r"neither the name (?:\S+ ){1,20}?(?:may|can) be used to endorse or promote products", "endorse"),
    ("bsd-4-clause", r"all advertising materials mentioning features or use of this software", "advertising materials"),
    ("zlib", r"in no event will the authors be held liable for any damages arising from the use of this software", "held liable"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("gpl-2.0", rf"gnu {_FSF} 2", "as published"),
    ("gpl-3.0", rf"gnu {_FSF} 3", "as published"),
    ("lgpl-2.1", rf"gnu lesser {_FSF} 2 1", "as published"),
    ("lgpl-3.0", rf"gnu lesser {_FSF} 3", "as published"),
    ("agpl-3.0", rf"gnu affero {_FSF} 3", "as published"),
    ("mpl-2.0", r"subject to the terms of the mozilla public license v 2 0", "mozilla public"),
    ("apache-2.0", r"apache org licenses license 2 0", "apache org"),
    ("mit", r"opensource org licenses? mit", "opensource org"),
    ("isc", r"opensource org licenses? isc", "opensource org"),
    ("bsd-2-clause", r"opensource org licenses? bsd 2 clause", "opensource org"),
    ("bsd-3-clause", r"opensource org licenses? bsd 3 clause", "opensource org"),
    ("gpl-2.0", r"gnu org licenses (?:old licenses )?gpl 2 0", "gnu org"),
    ("gpl-3.0", r"gnu org licenses gpl 3 0", "gnu org"),
    ("gpl", r"gnu org (?:licenses|copyleft) gpl", "gnu org"),
    ("lgpl-2.1", r"gnu org licenses (?:old licenses )?lgpl 2 1", "gnu org"),
    ("lgpl-3.0", r"gnu org licenses lgpl 3 0", "gnu org"),
    ("lgpl", r"gnu org (?:licenses|copyleft) (?:lgpl|lesser)", "gnu org"),
    ("agpl-3.0", r"gnu org licenses agpl(?: 3 0)?", "gnu org"),
    ("gfdl", r"gnu org (?:licenses|copyleft) fdl", "gnu org"),
    ("mpl-2.0", r"mozilla org mpl 2 0", "mozilla org"),
    ("epl-1.0", r"eclipse org legal epl v10", "eclipse org"),
    ("epl-2.0", r"eclipse org legal epl (?:2 0|v20)", "eclipse org"),
    ("boost", r"boost org license 1 0", "boost org"),
    ("ofl", r"scripts sil org ofl", "scripts sil"),
    ("odbl", r"opendatacommons org licenses odbl", "opendatacommons"),
    ("unlicense", r"unlicense org", "unlicense"),
    ("cc0", r"creativecommons org publicdomain zero(?: \d \d)?", "creativecommons"),
    ("public-domain", r"creativecommons org publicdomain mark(?: \d \d)?", "creativecommons"),
    *((f"cc-{kind.replace(' ', '-')}", rf"creativecommons org licenses {kind}(?: \d \d)?", "creativecommons")
      for kind in ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")),
]
SIGNATURE_TIER, SIGNATURE_SURENESS = 2, 0.95

# Tier, what stands around the name, how sure such a mention is.
FORMS = [
    (1, r"spdx license identifier {}(?: only| or later)?", 1.0),
    (2, r"(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the |a )?(?:terms of (?:the )?)?{}(?: licen[sc]e)?(?: (?:version |v)?\d(?: \d)?)?", 0.95),
    (3, r"{}(?: public)? licen[sc]e(?: agreement)?(?: (?:version |v)?\d(?: \d)?)?", 0.8),
    (4, r"{} licen[sc]ed", 0.7),
]

# What parts words: all ASCII characters but letters and digits, one by one, which Java matches faster than ranges.
BETWEEN_WORDS = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
NOT_A_WORD = f"[{BETWEEN_WORDS}]+"

# Every mention, base phrases included, holds one of these: a plain text to look for first, and a pattern that settles it.
GATES = [
    ("licens", None),
    ("licenc", None),
    ("under", rf"(?i)(?:released|distributed|available|published|provided){NOT_A_WORD}under"),
    ("cc", rf"(?i)cc{NOT_A_WORD}by"),
    ("hereby", rf"(?i)hereby{NOT_A_WORD}granted"),
    ("redistribution", None),
    ("endorse", None),
    ("advertising", rf"(?i)advertising{NOT_A_WORD}materials"),
    ("liable", rf"(?i)held{NOT_A_WORD}liable"),
    ("unencumbered", None),
    ("creativecommons", None),
    ("gnu.org", None),
    ("mozilla.org", None),
    ("eclipse.org", None),
    ("scripts.sil.org", None),
]


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: str
    keyword: str
    tier: int
    sureness: float
    base: bool = False


def rules() -> list[Rule]:
    """All rules, the surest first; base phrases come before everything else."""
    base = [Rule(label, phrase, phrase, 0, 0.9, True) for phrase, label in BASE_PHRASES.items()]
    signatures = [Rule(label, f"(?:{text})", keyword, SIGNATURE_TIER, SIGNATURE_SURENESS) for label, text, keyword in SIGNATURES]
    return base + signatures + [
        Rule(label, form.format(f"(?:{name})"), keyword, tier, sure)
        for tier, form, sure in FORMS for label, name, keyword in LICENSES
    ]
