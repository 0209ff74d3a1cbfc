"""Recognise licences from sentences and the order they come in.

A text is normalised (lower case, letters and digits only) and cut at line ends and sentence ends.
Known licence sentences are looked up among the parts and runs of parts. What remains is a short sequence of sentence identifiers. Licence
rules are identifier sequences, tried in order, longer ones first; a rule that matches takes its
sentences out, so a general rule can't claim part of a specific one.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.common import read_table

# Known sentences by identifier, in normalised form.
SENTENCES = {
    "rights-reserved": "all rights reserved",
    "apache-2-short": "licensed under the apache license version 2 0",
    "apache-2-grant": 'licensed under the apache license version 2 0 the license',
    "apache-2-comply": "you may not use this file except in compliance with the license",
    "apache-2-copy": "you may obtain a copy of the license at",
    "mit-short": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "permission-free-of-charge": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions"
    ),
    "notice-in-all-copies": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software"
    ),
    "permission-any-purpose": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "redistribution-conditions": (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met"
    ),
    "source-keeps-notice": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer"
    ),
    "binary-keeps-notice": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and "
        "the following disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "no-endorsement": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission"
    ),
    "mpl-2-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-2-licensed": "licensed under the mozilla public license version 2 0",
    "epl-2-notice": (
        "this program and the accompanying materials are made available under the terms of the eclipse public "
        "license 2 0 which is available at https www eclipse org legal epl 2 0"
    ),
    "unlicense-notice": "this is free and unencumbered software released into the public domain",
    "boost-1-notice": "distributed under the boost software license version 1 0",
    "zlib-permission": (
        "permission is granted to anyone to use this software for any purpose including commercial applications "
        "and to alter it and redistribute it freely subject to the following restrictions"
    ),
}

# GNU licences: (start of the identifiers, licence, its name in a notice, version).
GNU = (
    ("gpl-2", "GPL-2.0", "gnu general public license", "2"),
    ("gpl-3", "GPL-3.0", "gnu general public license", "3"),
    ("lgpl-2", "LGPL-2.0", "gnu library general public license", "2"),
    ("lgpl-2-lesser", "LGPL-2.0", "gnu lesser general public license", "2"),
    ("lgpl-2.1", "LGPL-2.1", "gnu lesser general public license", "2 1"),
    ("lgpl-3", "LGPL-3.0", "gnu lesser general public license", "3"),
    ("agpl-3", "AGPL-3.0", "gnu affero general public license", "3"),
)
# What their notices say. The words before ("This program is free software") end with a colon or semicolon.
_MAY = "you can redistribute it and or modify it under the terms"
_BY = "as published by the free software foundation"
GNU_NOTICES = {
    "or-later": f"{_MAY} of the {{name}} {_BY} either version {{version}} of the license or at your option any later version",
    "only": f"{_MAY} of the {{name}} {_BY} version {{version}} of the license",
    "only-named": f"{_MAY} of the {{name}} version {{version}} {_BY}",
    "only-conditions": f"{_MAY} and conditions of the {{name}} version {{version}} {_BY}",
    "only-version": f"{_MAY} of version {{version}} of the {{name}} {_BY}",
    "short": "this work is licensed under the {name} version {version}",
    "licensed": "licensed under the {name} version {version}",
    "licensed-or-later": "licensed under the {name} version {version} or later",
}
SENTENCES |= {
    f"{start}-{notice}": words.format(name=name, version=version)
    for start, _, name, version in GNU
    for notice, words in GNU_NOTICES.items()
}

# Licences that an SPDX-License-Identifier line may name.
SPDX = """
    0BSD AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-3.0 CC-BY-4.0
    CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0
    EPL-1.0 EPL-2.0 EUPL-1.2 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-1.1 MPL-2.0
    MS-PL OFL-1.1 PostgreSQL PSF-2.0 Python-2.0 Unlicense WTFPL Zlib
""".split()
# GNU identifiers also say which versions may be used; the licence is the same.
SPDX_IDS = {x + end: x for x in SPDX for end in (("", "-only", "-or-later") if "GPL-" in x else ("",))}
SENTENCES |= {
    f"spdx-{x.lower()}": "spdx license identifier " + x.lower().replace("-", " ").replace(".", " ") for x in SPDX_IDS
}

# Further wordings of the sentences above, and the identifier each one gets.
OTHER_WORDINGS = {
    "the asf licenses this file to you under the apache license version 2 0 the license": "apache-2-grant",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-2-copy",
    "you may obtain a copy of the license at https www apache org licenses license 2 0": "apache-2-copy",
    "distributed under the mit license": "mit-licensed",
    "released under the apache license version 2 0": "apache-2-short",
    "distributed under the apache license version 2 0": "apache-2-short",
    "the name of the author may not be used to endorse or promote products derived from this software without "
    "specific prior written permission": "no-endorsement",
}

# Words that a known sentence may hold or have around it: (words that tell where to look, pattern, what
# the sentence is known by). A sentence that denies a licence stays as it is.
_DENIED = r"(?:not|no|never|nor|neither|if|unless|isn|aren|wasn)\b"
VARIABLE = (
    # Whose name may not be used in advertising.
    (
        "neither",
        r"neither_the_name_of(?:_[^ \n]+){1,20}?_nor_the_names_of(?:_its)?_contributors".replace("_", r"[ \n]"),
        "neither the name of the copyright holder nor the names of its contributors",
    ),
    # "This project is licensed under ..."
    (
        "ed under ",
        rf"\n(?:(?!{_DENIED})[^ \n]+ ){{1,10}}?(?:is|are) (?:also |now |dual )?(?=(?:licensed|released|distributed) under )",
        "\n",
    ),
    # "... see the LICENSE file for details"
    ("ed under ", r"((?:licensed|released|distributed) under [^\n]*?) see (?:the )?(?:file )?(?:licen[sc]e|copying)[^\n]*", "$1"),
)

KNOWN = {words: name for name, words in SENTENCES.items()} | OTHER_WORDINGS

# Licences and the sentences that state them, in order.
RULES = (
    ("BSD-3-Clause", ("redistribution-conditions", "source-keeps-notice", "binary-keeps-notice", "no-endorsement")),
    ("BSD-2-Clause", ("redistribution-conditions", "source-keeps-notice", "binary-keeps-notice")),
    ("Apache-2.0", ("apache-2-grant", "apache-2-comply", "apache-2-copy")),
    ("Apache-2.0", ("apache-2-grant", "apache-2-comply")),
    ("Apache-2.0", ("apache-2-grant",)),
    ("MIT", ("permission-free-of-charge", "notice-in-all-copies")),
    ("ISC", ("permission-any-purpose",)),
    ("Apache-2.0", ("apache-2-short",)),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    *[(licence, (f"{start}-{notice}",)) for start, licence, _, _ in GNU for notice in GNU_NOTICES],
    ("MPL-2.0", ("mpl-2-notice",)),
    ("MPL-2.0", ("mpl-2-licensed",)),
    ("EPL-2.0", ("epl-2-notice",)),
    ("Unlicense", ("unlicense-notice",)),
    ("BSL-1.0", ("boost-1-notice",)),
    ("Zlib", ("zlib-permission",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    *[(licence, (f"spdx-{x.lower()}",)) for x, licence in SPDX_IDS.items()],
    ("all-rights-reserved", ("rights-reserved",)),
)

# A part of a text ends at a line's end and at closing punctuation before white space. Licence texts
# are often wrapped, so a known sentence may cover several parts in a row.
PART_END = r"(?<=[.;:!?])\s+|\R"

# An SPDX line may join several licences, or add an exception to one; each name gets a line of its own.
# A match starts at the line's beginning or where the last one ended.
SPDX_LINE = "SPDX-License-Identifier:"
SPDX_JOIN = rf"({SPDX_LINE}|\G(?!\A))([^\n]*?)[ )](?i:or|and|with)[ (]"


def sentence_identifiers(text: Column, sentences: dict[str, str] = KNOWN) -> Column:
    """Identifiers of the known sentences in a text, in order; empty for NULL. ``sentences`` maps
    normalised wordings to identifiers.

    A sentence is found where it fills one part of the text or several in a row. Where several
    sentences start, the longest one counts.
    """
    known = F.from_json(F.lit(json.dumps(sentences)), "map<string, string>")
    joined = F.regexp_replace(text, SPDX_JOIN, f"$1$2\n{SPDX_LINE} ")
    text = F.when(F.contains(text, F.lit(SPDX_LINE)), joined).otherwise(text)
    parts = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), PART_END, "\n")
    parts = F.regexp_replace(parts, r"[^\p{L}\p{N}\n]+", " ")
    parts = F.regexp_replace(parts, r" ?\n[ \n]*", "\n")
    for words, pattern, known_by in VARIABLE:

        def fill_in(p: Column) -> Column:
            return F.when(F.contains(p, F.lit(words)), F.regexp_replace(p, pattern, known_by)).otherwise(p)

        # The variable of a transform is worked out once, however often it is used.
        parts = F.get(F.transform(F.array(parts), fill_in), F.lit(0))
    longest_first = sorted(sentences, key=len, reverse=True)
    pattern = r"\n(" + "|".join(words.replace(" ", r"[ \n]") for words in longest_first) + r")(?=\n)"
    found = F.regexp_extract_all(parts, F.lit(pattern), F.lit(1))
    names = F.transform(found, lambda s: F.element_at(known, F.translate(s, "\n", " ")))
    return F.coalesce(names, F.array().cast("array<string>"))


def matched_rules(identifiers: Column, rules=RULES) -> Column:
    """struct(licences, left): the licences whose rules match the sequence, in the rules' order,
    and the identifiers that no rule took."""
    sequence = F.concat(F.lit("|"), F.array_join(identifiers, "||"), F.lit("|"))
    table = [{"name": name, "ids": "".join(f"|{x}|" for x in ids)} for name, ids in rules]
    table = F.from_json(F.lit(json.dumps(table)), "array<struct<name: string, ids: string>>")
    none = F.array().cast("array<string>")
    return F.aggregate(
        table,
        F.struct(sequence.alias("left"), none.alias("found")),
        lambda state, rule: F.struct(
            # The mark keeps sentences apart that had others between them.
            F.replace(state["left"], rule["ids"], F.lit("|-|")).alias("left"),
            F.when(F.contains(state["left"], rule["ids"]), F.array_append(state["found"], rule["name"]))
            .otherwise(state["found"])
            .alias("found"),
        ),
        lambda state: F.struct(
            F.array_distinct(state["found"]).alias("licences"),
            F.filter(F.split(state["left"], r"\|+"), lambda x: ~x.isin("", "-")).alias("left"),
        ),
    )


def find_licences(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``sentences`` (identifiers in order), ``licences`` and ``unmatched``
    (identifiers that complete no rule). Columns of these names are replaced; texts that state no
    licence, are empty or NULL get empty lists."""
    found = documents.withColumn("sentences", sentence_identifiers(F.col(text)))
    empty = F.array().cast("array<string>")
    none = F.struct(empty.alias("licences"), empty.alias("left"))
    matched = F.when(F.size("sentences") > 0, matched_rules(F.col("sentences"))).otherwise(none)
    found = found.withColumn("_rules", matched)
    return found.withColumns({"licences": F.col("_rules.licences"), "unmatched": F.col("_rules.left")}).drop("_rules")


def licences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document states."""
    found = find_licences(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "sentences", "licences", "unmatched")
