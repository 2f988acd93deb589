"""Licence statements in documents, recognised by their sentences.

Texts are cut into sentences, which are normalised (lower case, letters and
digits only) and looked up among the sentences known from licence texts.  What
is found, in order, is matched against rules: a rule names the sentences that
must follow one another, and longer rules win over shorter ones that they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table

# Sentences of licence texts and notices by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-spdx": "SPDX-License-Identifier: Apache-2.0",
    "mit-notice": "Released under the MIT License",
    "mit-notice-licensed": "Licensed under the MIT License",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-spdx": "SPDX-License-Identifier: MIT",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "gpl3-spdx": "SPDX-License-Identifier: GPL-3.0-only",
    "bsd-redistribute": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc0-notice": "This work is dedicated to the public domain under CC0 1.0",
    "asf-header": 'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "asf-header-wrapped": "The ASF licenses this file to you under the Apache License, Version 2.0 (the",
    "apache-date": "Version 2.0, January 2004",
    "apache-title": "Apache License",
    "gpl2-redistribute": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl2-only-redistribute": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2",
    "lgpl2-library": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl2-program": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl21-library": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl21-program": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-library": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "lgpl3-program": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "agpl3-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-title": "GNU GENERAL PUBLIC LICENSE",
    "lgpl-title": "GNU LESSER GENERAL PUBLIC LICENSE",
    "lgpl2-title": "GNU LIBRARY GENERAL PUBLIC LICENSE",
    "agpl-title": "GNU AFFERO GENERAL PUBLIC LICENSE",
    "gnu-1991": "Version 2, June 1991",
    "gnu-1999": "Version 2.1, February 1999",
    "gnu-june-2007": "Version 3, 29 June 2007",
    "gnu-november-2007": "Version 3, 19 November 2007",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "mpl2-header": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    "mpl2-header-http": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    "mpl2-copy": "You can obtain one at https://mozilla.org/MPL/2.0/",
    "mpl2-copy-http": "You can obtain one at http://mozilla.org/MPL/2.0/",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "epl2-title": "Eclipse Public License - v 2.0",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "reserved": "All rights reserved",
}

# Licences named by their identifier in a line of their own.
SPDX = (
    "0BSD AFL-3.0 AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-NC-4.0"
    " CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-or-later ISC"
    " LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later MIT-0"
    " MPL-1.1 MPL-2.0 MS-PL OFL-1.1 PostgreSQL Python-2.0 Unlicense WTFPL Zlib"
).split()
SENTENCES |= {f"spdx-{name}": f"SPDX-License-Identifier: {name}" for name in SPDX}

# Rules: the licence and the sentences that show it, in their order.
RULES = [
    ("Apache-2.0", ["apache-notice-long", "apache-copy"]),
    ("Apache-2.0", ["apache-notice-long"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-spdx"]),
    ("MIT", ["mit-title", "mit-grant"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-title"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("MIT", ["mit-spdx"]),
    ("GPL-3.0-or-later", ["gpl-redistribute", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl-redistribute"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-only", ["gpl3-spdx"]),
    ("BSD-3-Clause", ["bsd-redistribute", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-redistribute", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("Apache-2.0", ["asf-header"]),
    ("Apache-2.0", ["asf-header-wrapped"]),
    ("Apache-2.0", ["apache-title", "apache-date"]),
    ("GPL-2.0-or-later", ["gpl2-redistribute"]),
    ("GPL-2.0-only", ["gpl2-only-redistribute"]),
    ("GPL-2.0-only", ["gpl2-notice"]),
    ("LGPL-2.0-or-later", ["lgpl2-library"]),
    ("LGPL-2.0-or-later", ["lgpl2-program"]),
    ("LGPL-2.1-or-later", ["lgpl21-library"]),
    ("LGPL-2.1-or-later", ["lgpl21-program"]),
    ("LGPL-3.0-or-later", ["lgpl3-library"]),
    ("LGPL-3.0-or-later", ["lgpl3-program"]),
    ("AGPL-3.0-or-later", ["agpl3-redistribute"]),
    ("GPL-2.0-only", ["gpl-title", "gnu-1991"]),
    ("GPL-3.0-only", ["gpl-title", "gnu-june-2007"]),
    ("LGPL-2.0-only", ["lgpl2-title", "gnu-1991"]),
    ("LGPL-2.1-only", ["lgpl-title", "gnu-1999"]),
    ("LGPL-3.0-only", ["lgpl-title", "gnu-june-2007"]),
    ("AGPL-3.0-only", ["agpl-title", "gnu-november-2007"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("MPL-2.0", ["mpl2-header-http"]),
    ("MPL-2.0", ["mpl2-copy"]),
    ("MPL-2.0", ["mpl2-copy-http"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-notice"]),
    ("BSL-1.0", ["boost-title"]),
    ("EPL-2.0", ["epl2-title"]),
    ("CC-BY-4.0", ["cc-by-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-long"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-long"]),
    ("all-rights-reserved", ["reserved"]),
]
# The GNU identifiers without an ending are the older form of those with "only".
RULES += [(f"{name}-only" if name[-4:] in ("-2.0", "-2.1", "-3.0") and "GPL" in name else name, [f"spdx-{name}"]) for name in SPDX]

# A line break that a comment or paragraph of a licence text was wrapped at.
_WRAP = r"\r?\n[ \t]*(?:#+|//+|\*+|--|;+)?[ \t]*(?=[a-z(]|License (?:as published|for more))"
# Any line break within a paragraph, with the comment mark after it, but for one before a list.
_MARK = r"[ \t]*(?:#+|//+|\*+|--|;+)?[ \t]*"
_BREAK = rf"(?<![:\r\n])\r?\n(?!{_MARK}\r?\n){_MARK}(?=\S)"
_SPDX_LINE = r"(SPDX-License-Identifier:[^\r\n]*)"
_SENTENCE_END = r"[.!?][\x22')\]]*\s+|\n+"


def normalised(sentence: Column) -> Column:
    later = F.regexp_replace(F.lower(sentence), r"(gpl-\d\.\d)\+", "$1-or-later")
    return F.btrim(F.regexp_replace(later, r"[^\p{L}\p{N}]+", " "))


def licence_sentences(docs: DataFrame) -> DataFrame:
    """(doc_id, sentences): the known licence sentences of each document, in order.

    Nothing tells whether a line break ends a notice or only wraps it.  So texts are read
    twice: with line breaks as ends, but for those that clearly wrap a sentence, and with
    all lines of a paragraph joined.  The reading that finds more gives the order, and
    the other adds what only it finds.
    """
    table = F.array(*(F.struct(F.lit(name).alias("sentence"), F.lit(words).alias("words")) for name, words in SENTENCES.items()))
    known = docs.sparkSession.range(1).select(F.inline(table)).select("sentence", normalised(F.col("words")).alias("normal"))
    apart = F.regexp_replace("text", _SPDX_LINE, "$1\n\n")  # code in the next line isn't part of it
    readings = [F.split(F.regexp_replace(apart, wrap, " "), _SENTENCE_END) for wrap in (_WRAP, _BREAK)]
    both = F.array(*(F.struct(F.lit(k).alias("reading"), words.alias("words")) for k, words in enumerate(readings)))
    sentences = docs.select("doc_id", F.xxhash64("text").alias("version"), F.inline(both)).select(
        "doc_id", "version", "reading", F.posexplode("words").alias("at", "words")
    )
    found = sentences.select("doc_id", "version", "reading", "at", normalised(F.col("words")).alias("normal")).join(F.broadcast(known), "normal")
    in_order = [F.sort_array(F.collect_set(F.when(F.col("reading") == k, F.struct("at", "sentence")))) for k in (0, 1)]
    by_text = found.groupBy("doc_id", "version").agg(*(c.alias(f"reading{k}") for k, c in enumerate(in_order)))
    first, second = (F.transform(f"reading{k}", lambda s: s["sentence"]) for k in (0, 1))
    merged = F.when(F.size(first) >= F.size(second), F.concat(first, F.array_except(second, first))).otherwise(
        F.concat(second, F.array_except(first, second))
    )
    return by_text.select("doc_id", merged.alias("sentences"))


def licences(docs: DataFrame) -> DataFrame:
    """One row per document with a licence statement: doc_id, ``licences`` in the
    order in which they first appear, and ``sentences``, the known sentences found.

    Null, empty and other texts without a known sentence have no row.  Statements
    repeated in a document count once.  Sentences that no rule accepts by itself
    (a warranty clause alone, say) give a row with an empty list of licences.  Different
    texts under one doc_id have a row each; equal ones share it.
    """
    found = licence_sentences(docs)
    text = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    matches = found.withColumn("left", text)
    rules = sorted(RULES, key=lambda rule: -len(rule[1]))
    longer = [rule for rule in rules if len(rule[1]) > 1]
    single = {names[0]: licence for licence, names in rules if len(names) == 1}
    # Sequences of several sentences are replaced by one mark for their licence, longest first.
    for licence, names in longer:
        matches = matches.withColumn("left", F.replace("left", F.lit(" " + "  ".join(names) + " "), F.lit(f" ={licence} ")))
    marks = F.filter(F.split("left", " +"), lambda mark: mark != "")
    by_sentence = F.create_map(*(F.lit(x) for pair in single.items() for x in pair))
    named = F.transform(marks, lambda mark: F.when(mark.startswith("="), F.substring(mark, 2, 100)).otherwise(F.try_element_at(by_sentence, mark)))
    return matches.select("doc_id", F.array_distinct(F.array_compact(named)).alias("licences"), "sentences")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements found in all documents."""
    return licences(read_table(spark, tables_dir, "documents"))
