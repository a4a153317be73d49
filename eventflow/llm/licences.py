"""Texts and lines that are known licences or licence notices, found by the digest of their plain form.

The plain form ignores case, punctuation, white space, lines that state a copyright, and spellings that
licence guidelines hold to be equivalent. Everything is Spark SQL; the digests of the known texts
are a small table that Spark joins by hash.

Short licences stand below, longer ones in the folder licence_texts, in files named by SPDX identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal in licence texts, each with the form that is kept.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("acknowledgement", "acknowledgment"),
    ("analogue", "analog"),
    ("authorisation", "authorization"),
    ("authorised", "authorized"),
    ("favour", "favor"),
    ("fulfil", "fulfill"),
    ("judgement", "judgment"),
    ("non commercial", "noncommercial"),
    ("organisation", "organization"),
    ("per cent", "percent"),
    ("recognised", "recognized"),
    ("sub license", "sublicense"),
    ("utilisation", "utilization"),
    ("whilst", "while"),
    ("wilful", "willful"),
    ("https", "http"),
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

ZERO_BSD = ISC.replace(", provided that the above copyright notice and this permission notice appear in all copies", "")

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""

_BSD_3 = f"{_BSD_TERMS}\n\n{_BSD_NAMES}\n\n{_BSD_DISCLAIMER}"

#: The wording of the University of California, where the licence comes from.
_BSD_REGENTS = (
    _BSD_3.replace("the copyright holder nor", "the University nor")
    .replace("COPYRIGHT HOLDERS AND", "REGENTS AND")
    .replace("COPYRIGHT HOLDER OR", "REGENTS OR")
)

_SHORT = (
    ("MIT", MIT, ("MIT License", "The MIT License", "The MIT License (MIT)")),
    ("ISC", ISC, ("ISC License", "The ISC License", "ISC License (ISC)")),
    ("0BSD", ZERO_BSD, ("BSD Zero Clause License", "Zero-Clause BSD")),
    ("BSD-2-Clause", f"{_BSD_TERMS}\n\n{_BSD_DISCLAIMER}", ("BSD 2-Clause License", "The BSD 2-Clause License")),
    ("BSD-3-Clause", _BSD_3, ("BSD 3-Clause License", "The BSD 3-Clause License")),
    ("BSD-3-Clause", _BSD_REGENTS, ()),
)

#: Short licence texts without copyright lines, by SPDX identifier: with each usual title or none, and with items numbered or not.
LICENCE_TEXTS = tuple(
    (licence, f"{title}\n\n{form}")
    for licence, text, titles in _SHORT
    for form in dict.fromkeys((text, re.sub(r"^\d\. ", "", text, flags=re.MULTILINE)))
    for title in ("", *titles)
)

#: What follows the terms of a licence tells how to apply it, and is often left out.
_AFTER_TERMS = re.compile(r"^\s*(?:END OF TERMS AND CONDITIONS|ADDENDUM: )", re.MULTILINE)
_FSF_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston, MA\s+02110-1301\s+USA")
_FSF_LETTER = re.compile(rf"write to the Free\s+Software\s+Foundation, Inc\.,\s+{_FSF_ADDRESS.pattern}")
#: The addresses that the Free Software Foundation has had in its licences.
FSF_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)

#: Notices by which a text names its licence, by SPDX identifier.
LICENCE_NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
)


#: Words that follow "Copyright" in the terms of licences, where others name a holder.
_TERMS_AFTER = "Acts?|Holders?|Interests?|Laws?|Licen[cs]es?|Notices?|Owners?|Rights?|Statements?|Treaty"
_YEAR = r"[\[<{(]?(?:\d{4}|(?i:year|yyyy))\b"
#: A line that only states a copyright or reserves rights. Wrapped terms can begin with "copyright" too, and items with "(c)".
STATEMENT = (
    r"^[^\p{L}]*(?:"
    rf"©.*|(?i:\(c\))\s*{_YEAR}.*"
    rf"|(?:(?i:\(c\))\s*)?(?i:copyright)(?:\s*(?:©|(?i:\(c\)))|[\s:,]*{_YEAR}).*"
    rf"|Copyright[\s:]+(?:by\s+)?(?!(?:{_TERMS_AFTER})\b)\p{{Lu}}.*"
    r"|(?i:all rights reserved)[^\p{L}\p{N}]*"
    r")$"
)


def _respelled(words: Column, spellings: Iterable[tuple[str, str]]) -> Column:
    for other, kept in spellings:
        words = F.regexp_replace(words, rf"\b{other}\b", kept)
    return words


def plain_lines(text: Column) -> Column:
    """Each line as lower-case words parted by single spaces, in the kept spellings; without lines that state a copyright."""

    def plain(line: Column) -> Column:
        words = F.lower(F.regexp_replace(line, STATEMENT, ""))
        return _respelled(F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " ")), EQUIVALENT_SPELLINGS)

    return F.filter(F.transform(F.split(text, "\\R"), plain), lambda line: line != "")


def whole_digest(lines: Column) -> Column:
    """Digest of a text from its plain lines, wherever they break."""
    # A line may have ended within a spelling of two words.
    return F.sha2(_respelled(F.array_join(lines, " "), [x for x in EQUIVALENT_SPELLINGS if " " in x[0]]), 256)


def _editions(text: str) -> set[str]:
    """A licence text as it was published over the years, each with and without what follows its terms."""
    editions = {text}
    if _FSF_ADDRESS.search(text):
        editions |= {_FSF_ADDRESS.sub(address, text) for address in FSF_ADDRESSES}
        editions |= {x.replace("GNU Lesser General", "GNU Library General") for x in editions}
        online = _FSF_LETTER.sub("see <https://www.gnu.org/licenses/>", text)
        editions.add(_FSF_ADDRESS.sub("<https://fsf.org/>", online).replace("Ty Coon", "Moe Ghoul"))
    for edition in tuple(editions):
        if end := _AFTER_TERMS.search(edition):
            terms = edition[: end.start()]
            editions |= {terms, f"{terms}\nEND OF TERMS AND CONDITIONS"}
    return editions


def known_texts(spark: SparkSession) -> DataFrame:
    """The licence texts and notices that come with this package: (licence, text)."""
    files = [x for x in resources.files("eventflow.llm").joinpath("licence_texts").iterdir() if x.name.endswith(".txt")]
    long = [(x.name.removesuffix(".txt"), text) for x in files for text in _editions(x.read_text(encoding="utf-8"))]
    names, texts = zip(*LICENCE_TEXTS, *LICENCE_NOTICES, *long, strict=True)
    return spark.createDataFrame(pa.table({"licence": pa.array(names), "text": pa.array(texts)}))


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Which known licences each text is or names: (doc_id, licences, is_licence).

    known holds the texts and notices to look for, (licence, text); without it they are those of known_texts(), to
    which a caller can add others by union. The GNU licences are listed as "-only", as their texts don't
    tell whether later versions may be chosen.

    licences lists the names of known texts that equal the whole text, and of known texts or notices that
    equal one of its lines, all in plain form and sorted. is_licence says that the whole text is one.
    A null or empty text has none. There is a row for each doc_id; rows with equal ids are taken
    together, and so are those without one. Other columns are ignored.
    """
    lines = docs.select("doc_id", plain_lines(F.col("text")).alias("lines"))
    own = F.array_distinct(F.transform("lines", lambda line: F.sha2(line, 256)))
    whole = whole_digest(F.col("lines"))
    every = lines.select("doc_id", whole.alias("whole"), F.explode(F.array_union(F.array(whole), own)).alias("digest"))
    texts = known_texts(docs.sparkSession) if known is None else known
    digests = texts.select(whole_digest(plain_lines(F.col("text"))).alias("digest"), "licence").distinct()
    # The package's own texts are few, so their digests may go to every task; of others Spark sees the size.
    found = (
        every.join(F.broadcast(digests) if known is None else digests, "digest")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("licence")).alias("licences"), F.max(F.col("digest") == F.col("whole")).alias("is_licence"))
    )
    ids = docs.select(F.col("doc_id").alias("id")).distinct()
    return ids.join(found, F.col("id").eqNullSafe(F.col("doc_id")), "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("is_licence", F.lit(False)).alias("is_licence"),
    )
