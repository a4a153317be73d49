"""Credentials in documents, told apart by who holds them.

A task finds strings that look like credentials and keeps only digests of them. Over the whole corpus each digest
is counted by distinct repositories and owners. A value that many owners hold is an example that
people copy; a value that only one owner holds looks live. Strings that nothing but their mix
of characters gives away are reported only if they look live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.interim import written

#: Kinds of findings, in the order in which equal places are listed.
KINDS = ("assign", "access", "hex", "mixed")
#: A value held by at least so many owners is a copied example.
COPIED_OWNERS = 3

_NAMES = r"(?:password|passwd|secret|token|api_?key)"
_ASSIGN = re.compile(rf"(?ai:{_NAMES})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}")
#: Texts that match none of these have no findings; this pattern runs over whole columns at once.
_LIKELY = rf"(?i:{_NAMES})[\"']?\x20*[:=]|AKIA[A-Z0-9]{{12}}|[0-9a-f]{{32}}|[A-Za-z0-9+/_-]{{24}}"

_CANDIDATE = "array<struct<start:long,kind:int,end:long,digest:binary>>"


def _looks_random(value: str) -> bool:
    """Small and capital letters and several digits, changing often, as words and paths don't."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "-" for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    return {"d", "u", "l"} <= set(kinds) and kinds.count("d") >= 3 and changes * 3 >= len(value)


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, value) of everything in a text that looks like a credential.

    Places count characters. The value of an assignment is what is assigned; its place includes the name.
    """
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for start, _, end, _ in found)
    at = reach = 0
    for m in _MIXED.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= m.start() and _looks_random(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("digest", pa.binary())]))
    for batch in batches:
        texts = batch["text"]
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        likely = pc.fill_null(pc.match_substring_regex(texts, _LIKELY), False)
        for row in pc.indices_nonzero(likely).to_pylist():
            found[row] = [
                (start, number, end, hashlib.blake2b(value.encode(), digest_size=16).digest())
                for start, number, end, value in candidates(texts[row].as_py())
            ]
        others = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*others.columns, pa.array(found, kind)], names=[*others.schema.names, "found"])


def find_secrets(docs: DataFrame, repository: str = "repository", owner: str = "owner", copied: int = COPIED_OWNERS) -> DataFrame:
    """Credentials in each document: (doc_id, secrets), one row for each row of docs.

    docs needs doc_id, text and the two columns that name a text's repository and its owner. secrets is a list, by place,
    of kind (assign: a value given to a name such as password; access: an access key id; hex: a long
    hexadecimal string; mixed: another random-looking string), start and end (in characters, end
    exclusive), repositories and owners (how many hold the value), and live (fewer than copied owners
    hold it). mixed strings are listed only if one owner alone holds them. Texts without a repository or
    an owner count as those of one unnamed one. Null and empty texts have no secrets. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        "text",
    )
    found = written(rows.mapInArrow(_find, f"row long, doc_id {kind}, repository string, owner string, found {_CANDIDATE}"), "secrets")
    each = found.select("row", "doc_id", "repository", "owner", F.inline("found"))
    holders = each.groupBy("digest").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )
    # A written table has a known size, and Spark can split the rows of a value that stands everywhere.
    judged = each.drop("repository", "owner").join(written(holders, "secret-holders"), "digest")
    judged = judged.withColumn("live", F.col("owners") < copied).where(f"kind != {KINDS.index('mixed')} or owners = 1")
    listed = judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", "repositories", "owners", "live"))).alias("listed")
    )
    secrets = F.transform(
        F.coalesce("listed", F.array()),
        lambda x: F.struct(
            F.element_at(F.array(*[F.lit(k) for k in KINDS]), x["kind"] + 1).alias("kind"),
            *[x[c].alias(c) for c in ("start", "end", "repositories", "owners", "live")],
        ),
    )
    return found.select("row", "doc_id").join(listed, "row", "left").select("doc_id", secrets.alias("secrets"))
