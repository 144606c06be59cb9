"""Recognising licences by their sentences.

A text is cut into sentences, and each is reduced to lower-case words. Sentences
that are known from licence texts become identifiers; all others, such as names
and years, drop out. Some known sentences have a place for a name; whatever stands there
is taken out first, so any holder fits. What is left of a document is a short sequence of
identifiers, which is matched against the rules in order: a rule is the sequence
of sentences that makes up a licence, and longer rules stand before the shorter
ones they contain.

Everything is built-in DataFrame functions. The known sentences and rules are
fixed lists below, so the join with them is a broadcast of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of well-known licences and notices, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-project": "This project is licensed under the MIT License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-licensed": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-text": "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.",
    "gpl2-text": "This License applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this General Public License.",
    "gpl3-text": "\"This License\" refers to version 3 of the GNU General Public License.",
    "agpl3-text": "\"This License\" refers to version 3 of the GNU Affero General Public License.",
    "lgpl21-text": "This License Agreement applies to any software library or other program which contains a notice placed by the copyright holder or other authorized party saying it may be distributed under the terms of this Lesser General Public License (also called \"this License\").",
    "lgpl3-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "mpl2-text": "\"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.",
    "gpl2-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl3-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl3-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl3-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl21-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-warranty": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl2-work": "This work is licensed under the GNU General Public License, version 2.",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3.",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "all-rights": "All rights reserved.",
}

# Licence and the sentences that make it up, in the order in which the rules are tried.
RULES = [
    ("MIT", ["mit-released", "mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-project"]),
    ("ISC", ["isc-grant"]),
    # These texts begin with "All rights reserved", which adds nothing there.
    ("BSD-3-Clause", ["all-rights", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["all-rights", "bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-header", "apache-copy"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-licensed"]),
    ("Apache-2.0", ["apache-text"]),
    # A licence's whole text ends with the notice that it proposes for programs.
    ("GPL-2.0", ["gpl2-text", "gpl2-or-later", "gpl-warranty"]),
    ("GPL-2.0", ["gpl2-text"]),
    ("GPL-3.0", ["gpl3-text", "gpl3-or-later", "gpl-warranty"]),
    ("GPL-3.0", ["gpl3-text"]),
    ("AGPL-3.0", ["agpl3-text", "agpl3-or-later", "gpl-warranty"]),
    ("AGPL-3.0", ["agpl3-text"]),
    ("LGPL-2.1", ["lgpl21-text", "lgpl21-or-later", "lgpl-warranty"]),
    ("LGPL-2.1", ["lgpl21-text"]),
    ("LGPL-3.0", ["lgpl3-text"]),
    ("GPL-2.0-or-later", ["gpl2-or-later", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl2-or-later"]),
    ("GPL-3.0-or-later", ["gpl3-or-later", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl3-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-or-later", "gpl-warranty"]),
    ("LGPL-3.0-or-later", ["lgpl3-or-later"]),
    ("AGPL-3.0-or-later", ["agpl3-or-later", "gpl-warranty"]),
    ("AGPL-3.0-or-later", ["agpl3-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl21-or-later", "lgpl-warranty"]),
    ("LGPL-2.1-or-later", ["lgpl21-or-later"]),
    ("GPL-2.0-only", ["gpl2-work"]),
    ("GPL-3.0-only", ["gpl3-work"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("MPL-2.0", ["mpl2-text"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-work"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-4-work"]),
    ("Unlicense", ["unlicense"]),
    ("all-rights-reserved", ["all-rights"]),
]

# A stop inside "v. 2.0" or "free software: you can" does not end a sentence.
SENTENCE_END = r"(?i)(?<=[.:?!])(?!(?<=\bv\.)\W+\d|(?<=software:)\W+you\W+can\b)\s+|\n\s*\n"
# Places for names in known sentences, and what the sentence says there. Names may hold stops, so they go before the text is cut.
OPEN_PLACES = {
    r"(?is)neither\s+the\s+names?\s+of\s.{1,300}?\snor\s+the\s+names?\s+of\s+(?:its|their|the|any)\s(?:\W*other\s)?\W*contributors": "Neither the name of the copyright holder nor the names of its contributors",
}
# A line that states who holds the copyright, and from when, or that all rights are reserved. It ends without a stop, so an empty line is put after it.
HOLDER_LINE = r"(?im)^\W*(?:copyright\s*(?:\(c\)|©|\d{4})|\(c\)\s*\d{4}|©|all\s+rights\s+reserved\W*$)[^\n]*\n"
NOT_A_WORD = r"[^\p{L}\p{N}]+"


def normalised(sentence: Column) -> Column:
    """Lower-case words with single spaces between them, so layout, comment signs and quotes do not matter."""
    return F.trim(F.regexp_replace(F.lower(sentence), NOT_A_WORD, " "))


def matched(sentences: Column) -> Column:
    """Licences of a sequence of sentence identifiers: at each place the first rule that fits, each licence once."""
    marked = {"".join(f"<{name}>" for name in rule): licence for licence, rule in reversed(RULES)}
    first_fitting = "|".join("".join(f"<{name}>" for name in rule) for _, rule in RULES)
    licence = F.create_map(*(F.lit(x) for pair in marked.items() for x in pair))
    sequence = F.array_join(F.transform(sentences, lambda name: F.concat(F.lit("<"), name, F.lit(">"))), "")
    found = F.regexp_extract_all(sequence, F.lit(f"({first_fitting})"), F.lit(1))
    return F.array_distinct(F.transform(found, lambda rule: licence[rule]))


def scan(docs: DataFrame) -> DataFrame:
    """Licences of ``docs`` (doc_id, text), one row for each document with a known sentence: doc_id, licenses, sentences.

    ``sentences`` holds the identifiers in order and ``licenses`` what the rules make of them, which can be nothing.
    A licence may be wrapped over lines, or stand on a line of its own after text without a full stop. So a sentence that
    is not known as a whole is read line by line, and what is known of both kinds stands in the order of the text. Null and
    empty texts have no sentences. Rows that repeat an id are scanned one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(list(SENTENCES.items()), "name string, full string").select("name", normalised(F.col("full")).alias("words"))
    is_known = normalised(F.col("sentence")).isin([normalised(F.lit(full)) for full in SENTENCES.values()])
    # Rows are numbered before they are cut, so that all sentences of a text share its number.
    text = F.regexp_replace("text", HOLDER_LINE, "$0\n")
    for place, words in OPEN_PLACES.items():
        text = F.regexp_replace(text, place, words)
    numbered = docs.select("doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row"))
    sentences = numbered.select("doc_id", "row", F.posexplode(F.split("text", SENTENCE_END)).alias("place", "sentence"))
    lines = F.when(is_known, F.array("sentence")).otherwise(F.split("sentence", "\n"))
    parts = sentences.select("doc_id", "row", "place", F.posexplode(lines).alias("line", "part"))
    found = parts.withColumn("words", normalised(F.col("part"))).join(F.broadcast(known), "words")
    by_row = found.groupBy("doc_id", "row").agg(F.sort_array(F.collect_list(F.struct("place", "line", "name"))).alias("found"))
    named = by_row.select("doc_id", F.col("found.name").alias("sentences"))
    return named.select("doc_id", matched(F.col("sentences")).alias("licenses"), "sentences")
