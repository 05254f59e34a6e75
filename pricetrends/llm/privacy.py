"""Personal data: patterns, and terms that give a protected entity away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Each found value is a protected entity.  A term in a document with
an entity tells something about it: how much is estimated from the corpus,
as the share of the entity's information content that the term reveals
(their pointwise mutual information over the entity's own information, both
from numbers of documents).  Terms above the threshold count as personal data
wherever they stand, also in documents without the entity.  Evidence counts
distinct surroundings of the entity, so copies of one passage prove nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence, Sized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.taskcontext import TaskContext

from pricetrends.llm.text import slices
from pricetrends.llm.words import hashed
from pricetrends.session import stored

KINDS = ("email", "ip", "card", "phone")
#: The mailbox is tried once for each run of its letters: it fails or matches alike from all places in the run.
_MAILBOX = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_HERE, _EMAIL = re.compile(_MAILBOX), re.compile(r"(?<![A-Za-z0-9._%+-])" + _MAILBOX)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")
#: Characters on either side of an entity that tell one passage from another.
REACH = 60
#: Terms are looked up in a table of so many bits before they are joined.
SIEVE_BITS = 24


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    at = 0
    while text.find("@", at) >= 0:
        found = (_EMAIL_HERE.match(text, at) if at else None) or _EMAIL.search(text, at)
        if not found:
            return
        yield found
        at = found.end()


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all patterns in code points, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with the characters of all spans replaced, so that no term is part of personal data."""
    out, at = [], 0
    for start, _, end in spans:
        if end > at:
            out += [text[at:start], "\0" * (end - max(start, at))]
            at = end
    return "".join(out) + text[at:]


def _terms(text: str) -> set[str]:
    """The distinct terms of a text as they stand there; ``lower()`` makes them comparable."""
    return set(_TERM.findall(text))


def _uses(text: str, spans: list[tuple[int, int, int]]) -> dict[str, str]:
    """Each entity of a text and what surrounds it where it stands first."""
    out: dict[str, str] = {}
    for start, _, end in spans:
        out.setdefault(text[start:end].lower(), text[max(0, start - REACH):start] + "\0" + text[end:end + REACH])
    return out


def _document_counts(docs: DataFrame, text: str) -> DataFrame:
    """In how many documents each term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            counts: Counter[str] = Counter()
            for t in part.column(text).to_pylist():
                if t:
                    counts.update({term.lower() for term in _terms(_blanked(t, personal_spans(t)))})
            yield pa.RecordBatch.from_arrays([pa.array(_whole_hashes(list(counts))), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    return docs.select(text).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _with_entities(docs: DataFrame, text: str) -> DataFrame:
    """For each document with personal data, its entities with their surroundings, and its terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches, text):
            uses, terms = [], []
            for t in part.column(text).to_pylist():
                spans = personal_spans(t) if t else []
                if spans:
                    uses.append(_uses(t, spans))
                    terms.append({term.lower() for term in _terms(_blanked(t, spans))})
            entities = pa.StructArray.from_arrays([pa.array(_whole_hashes([v for u in uses for v in side(u)])) for side in (dict.keys, dict.values)],
                                                  ["entity", "around"])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + len(uses))), pa.ListArray.from_arrays(_offsets(uses), entities),
                pa.ListArray.from_arrays(_offsets(terms), pa.array(_whole_hashes([v for found in terms for v in found])))], ["row", "uses", "terms"])
            row += len(uses)

    return docs.select(text).mapInArrow(run, "row long, uses array<struct<entity:long,around:long>>, terms array<long>")


def _telling(docs: DataFrame, threshold: float, surroundings: int, text: str) -> DataFrame:
    """The terms that reveal an entity."""
    found = stored(_with_entities(docs, text), "entities")
    counts = stored(_document_counts(docs, text), "term-counts")
    uses = found.select("row", F.inline("uses"))
    entities = uses.groupBy("entity").agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("around").alias("passages"))
    # Entities and terms in fewer documents than the evidence needs cannot pass, so they are not paired.
    uses = stored(uses.join(entities.where(F.col("passages") >= surroundings).drop("passages"), "entity"), "entity-uses")
    terms = found.join(uses.select("row").distinct(), "row", "left_semi").select("row", F.explode("terms").alias("term"))
    terms = terms.join(counts.where(F.col("n") >= surroundings), "term")
    # PMI over the entity's own information is 1 + log p(entity | term) / own.
    own = F.log(F.lit(float(max(1, docs.count()))) / F.col("uses"))
    reveals = lambda together: (own > 0) & (F.log(together / F.col("n")) >= (threshold - 1) * own)
    return (terms.join(uses, "row").where(reveals(F.least("uses", "n"))).groupBy("entity", "term", "uses", "n")
            .agg(F.count(F.lit(1)).alias("together"), F.count_distinct("around").alias("passages"))
            .where((F.col("passages") >= surroundings) & reveals(F.col("together"))).select("term").distinct())


def personal_data(docs: DataFrame, threshold: float = 0.9, surroundings: int = 3, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Each row's id, ``base`` and ``terms``: spans by pattern, and spans of all terms that reveal an entity.

    Spans are structs of start, kind and end in code points; NULL and empty
    texts have none.  A term must have been seen in documents with the entity
    in at least ``surroundings`` different passages, and reveal ``threshold``
    of it.
    """
    span = "struct<start:int,kind:int,end:int>"
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", docs.schema[row_id].dataType),
                           T.StructField("base", T._parse_datatype_string(f"array<{span}>")),
                           T.StructField("found", T._parse_datatype_string("array<struct<term:long,start:int,end:int>>"))])
    telling = stored(_telling(docs, threshold, surroundings, text), "revealing-terms")
    mask = 2**SIEVE_BITS - 1
    sieve = np.zeros(mask + 1, bool)
    sieve[telling.select(F.col("term").bitwiseAND(F.lit(mask)).alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(sieve))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve = np.unpackbits(shared.value).astype(bool)
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches, text):
            base, blanked = [], []
            for t in part.column(text).to_pylist():
                spans = personal_spans(t) if t else []
                base.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
                blanked.append(_blanked(t or "", spans))
            terms = [_terms(t) for t in blanked]
            distinct = list(set().union(*terms))
            hashes = _whole_hashes([t.lower() for t in distinct])
            passed = np.flatnonzero(sieve[hashes & mask])
            likely = {distinct[i]: int(hashes[i]) for i in passed}
            found = [[(likely[m[0]], m.start(), m.end()) for m in _TERM.finditer(t) if m[0] in likely] if not likely.keys().isdisjoint(own) else []
                     for t, own in zip(blanked, terms)]
            flat = [f for places in found for f in places]
            items = pa.StructArray.from_arrays([pa.array([f[i] for f in flat], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))],
                                               ["term", "start", "end"])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + part.num_rows)), part.column(row_id), pa.array(
                base, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
                pa.ListArray.from_arrays(_offsets(found), items)], schema.names)
            row += part.num_rows

    found = stored(docs.select(row_id, text).mapInArrow(run, schema), "personal-data")
    terms = found.select("row", F.inline("found")).join(telling, "term").groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")).alias("terms"))
    return found.select("row", "id", "base").join(terms, "row", "left").select(
        F.col("id").alias(row_id), "base", F.coalesce("terms", F.array().cast(f"array<{span}>")).alias("terms"))


def _offsets(lists: Sequence[Sized]) -> pa.Array:
    """Where each of several lists begins when they stand after each other."""
    return pa.array(np.append(0, np.cumsum([len(x) for x in lists])).astype(np.int32))


def _whole_hashes(values: list[str]) -> np.ndarray:
    """A signed 64-bit hash of each string, the same as its hash as a single word."""
    joined = [v.translate(_JOINED) for v in values]
    return hashed(pa.array(joined, pa.string())).hashes.view(np.int64)


#: White space inside an entity or its surroundings does not part it.
_JOINED = {9: 1, 10: 1, 11: 1, 12: 1, 13: 1, 32: 1}


def sanitised(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with personal data replaced by its kind in brackets; terms that only give it away are removed."""
    out, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]" if kind < len(KINDS) else ""]
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitised_texts(docs: DataFrame, text: str = "text", **how: int | float) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and terms that reveal it removed.

    NULL texts stay NULL, and repeated rows are all kept.  ``how`` are the
    limits of :func:`personal_data`.
    """
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"),
                              F.monotonically_increasing_id().alias("number")), "documents")
    spans = personal_data(rows.select("number", "text"), text="text", row_id="number", **how).select("number", F.concat("base", "terms").alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            clean = [t if not found else sanitised(t, [(s["start"], s["kind"], s["end"]) for s in found])
                     for t, found in zip(part.column("text").to_pylist(), part.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(clean, pa.string())], ["row", "clean"])

    schema = T.StructType([rows.schema["row"], T.StructField("clean", T.StringType())])
    found = rows.join(spans, "number", "left").select("row", "text", "spans").mapInArrow(run, schema)
    return found.select(*[(F.col("clean") if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
