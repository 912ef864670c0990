"""Personal data in documents, and the terms in the same documents that give it away.

Addresses and numbers are found by their form.  A term in the same document can
reveal such an entity too: someone who reads the term and knows the corpus can tell whose
address was taken out.  How strongly, the corpus shows.  With p the share of
documents, an entity e has information -log p(e), and a term t in the same
documents reveals log(p(t, e) / (p(t) p(e))) of this.  Terms that reveal more than a
given part are reported wherever they stand in a document with the entity, and can
be generalised together with the entities.  Words within entities don't count.  Few
addresses occur in several texts, so the domain of a mail address is an entity too:
it tells for whom someone works.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved, stage_folder, text_hash, whole_text

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A match begins at the start of a run of such characters or where the last match ended: any
# later start would fail as well, and trying each takes too long on very long runs.  Possessive
# repeats are used where giving characters back can't help.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"\p{L}{3,}+"

#: Different texts that must hold both a term and an entity, and the part of its information it must reveal.
LEAST_TEXTS, DISCLOSURE = 2, 0.8


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn checksum."""
    backwards = F.reverse(digits)
    plain = F.regexp_replace(backwards, "(.).?", "$1")
    # every second digit counts twice, as the sum of its digits
    doubled = F.translate(F.regexp_replace(backwards, ".(.?)", "$1"), "0123456789", "0246813579")
    each = F.regexp_extract_all(F.concat(plain, doubled), F.lit("."), F.lit(0))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d.cast("int")) % 10 == 0


def _valid(kind: str, places: Column) -> Column:
    """The places whose value is more than alike in form."""

    def valid(place: Column) -> Column:
        digits = F.regexp_replace(place["value"], "[^0-9]", "")
        if kind == "ip":
            return place["value"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
        if kind == "card":
            return F.length(digits).between(16, 19) & _luhn(digits)
        return F.length(digits).between(8, 15)

    return places if kind == "email" else F.filter(places, valid)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _runs(items: Column) -> Column:
    """An array cut into runs of about the square root of its length.

    Building up one long array or text piece by piece copies it each time.  With runs, only short ones are copied often.
    """

    def cut(whole: Column) -> Column:
        length = F.greatest(F.lit(64), F.ceil(F.sqrt(F.size(whole)))).cast("int")
        starts = F.sequence(F.lit(0), F.greatest(F.size(whole) - 1, F.lit(0)), length)
        return F.transform(starts, lambda start: F.slice(whole, start + 1, length))

    return _bound(items, cut)


def _places(text: Column, matches: Column, pattern: str, wanted: Callable[[Column], Column] = Column.isNotNull) -> Column:
    """Where the wanted matches of a pattern lie in a text: array of (start, end, value), in code points.

    What lies between them comes from splitting the text by the same pattern.
    """
    kind = "array<struct<start:int,end:int,value:string>>"
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    none = F.array().cast(kind)

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        place = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("value"))
        places = F.when(wanted(part["match"]), F.concat(so_far["places"], F.array(place))).otherwise(so_far["places"])
        return F.struct(end.alias("at"), places.alias("places"))

    def add_run(so_far: Column, run: Column) -> Column:
        start = F.struct(so_far["at"].alias("at"), none.alias("places"))
        return F.aggregate(run, start, add, lambda r: F.struct(r["at"].alias("at"), F.concat(so_far["runs"], F.array(r["places"])).alias("runs")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("runs"))
    return F.when(F.size(matches) > 0, F.aggregate(_runs(parts), start, add_run, lambda r: F.flatten(r["runs"]))).otherwise(none)


def _rewritten(text: Column, spans: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """The text with a mark for each span, in order; ``mark`` gets where the last one ended and the span."""

    def rewrite_run(so_far: Column, run: Column) -> Column:
        # counting characters from the start of the whole text for each span would take too long
        reach = F.greatest(F.array_max(run["end"]) - so_far["at"], F.lit(0))
        part = F.struct(so_far["at"].alias("from"), F.substring(text, so_far["at"] + 1, reach).alias("text"))

        def rewrite(part: Column) -> Column:
            def replace(done: Column, s: Column) -> Column:
                between = F.substring(part["text"], done["at"] - part["from"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
                return F.struct(F.greatest(s["end"], done["at"]).alias("at"), F.concat(done["text"], between, mark(done["at"], s)).alias("text"))

            start = F.struct(part["from"].alias("at"), F.lit("").alias("text"))
            return F.aggregate(run, start, replace, lambda r: F.struct(r["at"].alias("at"), F.concat(so_far["text"], r["text"]).alias("text")))

        return _bound(part, rewrite)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(_runs(spans), start, rewrite_run, lambda r: F.concat(r["text"], F.substring(text, r["at"] + 1, F.char_length(text))))


def _words(text: Column) -> Column:
    """The different terms of a text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _entities(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, text and the valid entities of each kind in columns of their names."""
    text = whole_text()
    matches = [F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"{k}_matches") for k, p in PATTERNS.items()]
    found = docs.select("doc_id", text_hash().alias("text_hash"), text.alias("text"), *matches)
    places = [_valid(k, _places(F.col("text"), F.col(f"{k}_matches"), p)).alias(k) for k, p in PATTERNS.items()]
    return found.select("doc_id", "text_hash", "text", *places)


def _revealing(docs: DataFrame, rows: DataFrame, least_texts: int, disclosure: float) -> DataFrame:
    """The terms of each row that reveal too much of an entity in it: row and terms."""
    total = F.lit(float(rows.count()))
    domains = F.transform("email", lambda e: F.regexp_extract(e["value"], "@.*", 0))
    entities = rows.select("row", F.explode(F.array_distinct(F.concat("around.value", domains))).alias("entity"))
    with_entity = entities.groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") >= least_texts)
    entities = saved(entities.join(with_entity, "entity"))

    hidden = rows.select(F.explode("hidden").alias("term"), F.lit(-1).alias("n"))
    with_term = docs.select(F.explode(_words(whole_text())).alias("term"), F.lit(1).alias("n")).union(hidden)
    with_term = with_term.groupBy("term").agg(F.sum("n").alias("with_term")).where(F.col("with_term") >= least_texts)

    def rare_enough(with_entity: str) -> Column:
        """Whether a term could reveal enough if all documents with the entity had it; a little more for rounding."""
        return F.col("with_term") < 1.000001 * total / F.pow(total / F.col(with_entity), F.lit(disclosure))

    most = entities.groupBy("row").agg(F.max("with_entity").alias("most"))
    terms = rows.join(most, "row").select("row", "text_hash", "most", F.explode(_words(F.col("text"))).alias("term"))
    terms = terms.join(with_term, "term").where(rare_enough("most")).drop("most")
    pairs = saved(terms.join(entities, "row").where(rare_enough("with_entity")))
    together = (
        pairs.groupBy("entity", "term", "with_entity", "with_term", "text_hash").agg(F.count("*").alias("n"))
        .groupBy("entity", "term", "with_entity", "with_term").agg(F.sum("n").alias("both"), F.count("*").alias("texts"))
        .where(F.col("texts") >= least_texts)
    )
    reveals = F.log(F.col("both") * total / (F.col("with_term") * F.col("with_entity")))
    revealing = together.where(reveals > disclosure * F.log(total / F.col("with_entity"))).select("entity", "term")
    return pairs.join(revealing, ["entity", "term"]).groupBy("row").agg(F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame, least_texts: int = LEAST_TEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """Find personal data in the whole text of each document.

    Returns a row for each input row: doc_id, text_hash and, for each kind of PATTERNS
    and for ``term``, an array of (start, end, value) in order, counted in code
    points from 0 with the end left out.  Terms that lie in an entity aren't listed
    again.  Null and empty texts have none.
    """
    text = F.col("text")
    blank = lambda at, e: F.repeat(F.lit(" "), F.greatest(e["end"] - F.greatest(at, e["start"]), F.lit(0)))
    found = _entities(docs).withColumn("around", F.sort_array(F.flatten(F.array(*PATTERNS))))
    # blanks keep the places of the other words
    found = found.withColumn("outside", F.when(F.size("around") > 0, _rewritten(text, F.col("around"), blank)))
    hidden = F.when(F.size("around") > 0, F.array_except(_words(text), _words(F.col("outside"))))
    found = found.withColumn("hidden", hidden).withColumn("text", F.col("outside")).drop("outside")
    folder = stage_folder(docs.sparkSession)
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)

    marked = rows.join(_revealing(docs, rows, least_texts, disclosure), "row", "left")
    marked = marked.withColumn("words", F.when(F.col("terms").isNotNull(), F.regexp_extract_all(text, F.lit(TERM), F.lit(0))))
    places = _places(text, F.col("words"), TERM, lambda word: F.array_contains("terms", F.lower(word)))
    terms = F.transform(places, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), F.lower(p["value"]).alias("value")))
    return marked.select("doc_id", "text_hash", *PATTERNS, terms.alias("term"))


def _of_kinds(kinds: tuple[str, ...]) -> Column:
    """The places of some kinds in one array of (start, end, kind)."""

    def of_kind(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.flatten(F.array(*map(of_kind, kinds)))


def span_list(*kinds: str) -> Column:
    """The spans of some kinds as kind:start:end, joined by commas."""
    each = F.transform(_of_kinds(kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(each, ",")


def sanitise(docs: DataFrame, least_texts: int = LEAST_TEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """Replace personal data in ``text`` by its kind, as in [email], and revealing terms by [term].

    Where spans overlap, the first is replaced and what goes beyond it is taken out.
    All columns are kept.
    """
    found = find_personal_data(docs, least_texts, disclosure).dropDuplicates(["doc_id", "text_hash"])
    in_order = F.sort_array(_of_kinds((*PATTERNS, "term")))
    spans = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), in_order.alias("_spans"))

    mark = lambda at, s: F.when(s["start"] >= at, F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
    clean = _rewritten(docs["text"], F.col("_spans"), mark)
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (text_hash() == F.col("_hash"))
    return docs.join(spans, same, "left").select(*[clean.alias(c) if c == "text" else docs[c] for c in docs.columns])
