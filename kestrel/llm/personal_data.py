"""Finding personal data by form, and what the forms miss by the words that announce it.

Identifiers that follow a strict form (`strict_spans`) are the seeds. The two words before them
are patterns such as "call me at": a pattern is as reliable as the share of its uses that announce
identifiers, and something that only looks like an identifier is as credible as the best pattern
that announces it. Each round of scoring lets reliable patterns vouch for new identifiers, which
in turn support further patterns. Reliable patterns then find identifiers that break the form.

Patterns are tables (kind, first, second) of any length. Python code only has a set of bounded
size that tells which words may be a pattern; joins with the tables decide.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.batches import parts, rows
from kestrel.operators.partitioning import cut_lineage

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
# What may be an identifier though it breaks the strict form: words with these characters.
LOOSE = {
    "email": re.compile(r"[^\s@]+@[^\s@]+"),
    "ip": re.compile(r"[0-9a-fA-F]+(?:[.:][0-9a-fA-F]*){3,7}"),
}
# Numbers may span words: groups of digits with blanks, brackets, dots, hyphens or slashes between.
NUMBER = re.compile(r"(?:\(\+?[0-9]{1,6}\)|\+?[0-9])(?:[ \u00a0()./-]{0,3}[0-9]){0,18}")
LAST_DIGIT = re.compile(r"[0-9](?=[.,;:!?\"'()\[\]<>]*(?:\s|$))")
DIGITS = {"card": (12, 19), "phone": (7, 15)}
WORD = re.compile(r"(?<!\S)\S*[0-9@]\S*")
PUNCTUATION = ".,;:!?\"'()[]<>"
OPENING = "\"'([<"
# Characters before an identifier that are searched first for the two words announcing it.
CONTEXT_CHARS = 80

PATTERN = ["kind", "first", "second"]
# Bits of the map of patterns: 2 MB, with few false hits up to some million patterns.
MAP_BITS = 1 << 24
# So many pairs of words are looked up in a plain set, which is faster than the map.
MOST_IN_SET = 50_000

# Candidates are first counted in one text of so many.
FIRST_COUNTED = 64

Span = tuple[str, int, int]
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    searched = 0  # no local part reaches back past this
    at = text.find("@")
    while at >= 0:
        before = text[searched:at]
        start = at - len(before) + len(before.rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield "email", start, found.end()
        searched = found.end() if found else at + 1
        at = text.find("@", searched)


def strict_spans(text: str) -> list[Span]:
    """Identifiers of each kind from left to right, without overlaps within a kind.

    A match that fails its check (address parts over 255, wrong check digit, too few or many
    digits) is dropped whole. Each search takes time in proportion to the text.
    """
    if not MARKED.search(text):
        return []
    spans = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _numbers(text: str, start: int, limit: int) -> Iterator[Span]:
    """The longest card and phone number from ``start`` that end with a word before ``limit``."""
    opened = start > 0 and text[start - 1] == "(" and NUMBER.match(text, start - 1)
    number = opened or NUMBER.match(text, start)
    if not number or number.end() - number.start() < DIGITS["phone"][0]:
        return
    digits, ends = 0, {}
    for i in range(number.start(), min(number.end(), limit)):
        if text[i] in "0123456789":
            digits += 1
            fitting = [k for k, (least, most) in DIGITS.items() if least <= digits <= most]
            if fitting and LAST_DIGIT.match(text, i):
                ends |= dict.fromkeys(fitting, i + 1)
    for kind, end in ends.items():
        yield kind, number.start(), end


def loose_spans(text: str, strict: list[Span]) -> Iterator[Span]:
    """What looks like an identifier, begins a word and touches none of the ``strict`` ones.

    Numbers of one kind may overlap, since each of their words may be the one that is announced.
    """
    taken = sorted((start, end) for _, start, end in strict)
    k = 0
    for m in WORD.finditer(text):
        word = m[0].strip(PUNCTUATION)
        if not word:
            continue
        start = m.start() + m[0].index(word)
        end = start + len(word)
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k < len(taken) and taken[k][0] < end:
            continue
        for kind, form in LOOSE.items():
            if form.fullmatch(word):
                yield kind, start, end
                break
        yield from _numbers(text, start, taken[k][0] if k < len(taken) else len(text))


def announcing(text: str, start: int) -> tuple[str, str] | None:
    """The two words before the one that begins at ``start``, in lower case.

    Quotes and brackets may open the word. Any two words with one after them are found, so that
    the uses of a pattern can be compared with how often its words occur.
    """
    while start and text[start - 1] in OPENING:
        start -= 1
    if not start or not text[start - 1].isspace():
        return None
    searched = CONTEXT_CHARS
    while True:
        words = text[max(0, start - searched) : start].lower().split()
        # The first word may be cut unless the text begins with it.
        if len(words) > 2 or searched >= start:
            return (words[-2], words[-1]) if len(words) >= 2 else None
        searched *= 2


class PatternMap:
    """Tells which two words may be in a table of patterns; it never misses one that is."""

    def __init__(self, patterns: DataFrame) -> None:
        # Spark numbers the bits from 1 and puts 32768 of them in a bucket.
        bit = F.crc32(F.concat_ws(" ", "first", "second")) % MAP_BITS + 1
        buckets = (
            patterns.select(bit.alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
            .collect()
        )
        bits = bytearray(MAP_BITS // 8)
        for r in buckets:
            bits[4096 * (r["bucket"] - 1) : 4096 * r["bucket"]] = r["bits"]
        self.bits = bytes(bits)

    def __contains__(self, words: tuple[str, str]) -> bool:
        bit = zlib.crc32(" ".join(words).encode()) % MAP_BITS
        return bool(self.bits[bit >> 3] >> (bit & 7) & 1)


def _likely(patterns: DataFrame) -> frozenset[tuple[str, str]] | PatternMap | None:
    """Holds the words of all ``patterns``, and few others if they are many; None without any."""
    pairs = patterns.select("first", "second").distinct().limit(MOST_IN_SET + 1).collect()
    if len(pairs) > MOST_IN_SET:
        return PatternMap(patterns)
    return frozenset(map(tuple, pairs)) or None


def _structs(**kinds: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(list(kinds.items())))


def _found(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """``documents`` with ``_strict`` and ``_loose``: the identifiers in ``text`` by their form.

    Both hold kind, start, end and strict. Only documents with words that may be a pattern before
    something like an identifier are moved to meet ``patterns``.
    """
    known = _likely(patterns)
    form = _structs(
        kind=pa.string(), start=pa.int32(), end=pa.int32(), strict=pa.bool_(), first=pa.string(), second=pa.string()
    )
    names = [f.name for f in form.value_type]

    @F.arrow_udf(
        "array<struct<kind: string, start: int, end: int, strict: boolean, first: string, second: string>>"
    )
    def candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            spans = []
            for text in rows(batch):
                strict = strict_spans(text or "")
                found = [(*s, True, None, None) for s in strict]
                if known is not None and text and MARKED.search(text):
                    for span in loose_spans(text, strict):
                        if (words := announcing(text, span[1])) and words in known:
                            found.append((*span, False, *words))
                spans.append([dict(zip(names, f, strict=True)) for f in found])
            yield pa.array(spans, form)

    # Spark would repeat a deterministic function in the filters below.
    marked = documents.withColumn("_all", candidates.asNondeterministic()("text"))
    if known is None:
        return marked.withColumnRenamed("_all", "_strict").withColumn("_loose", F.lit(None).cast(SPANS))
    # Equal texts hold the same identifiers, so the text's digest is the key, not an id.
    unsure = marked.filter("exists(_all, s -> not s.strict)").withColumn("_text", F.sha2("text", 256))
    # Of numbers that overlap, the first is reported.
    by_place = Window.partitionBy("_text", "kind").orderBy("start")
    earlier = by_place.rowsBetween(Window.unboundedPreceding, -1)
    vouched = (
        unsure.select("_text", F.explode(F.expr("filter(_all, s -> not s.strict)")).alias("s"))
        .select("_text", "s.*")
        .distinct()
        .join(patterns, PATTERN, "left_semi")
        .withColumn("_before", F.max("end").over(earlier))
        .filter("_before is null or _before <= start")
        .groupBy("_text")
        .agg(F.collect_list(F.struct("kind", "start", "end", "strict")).alias("_loose"))
    )
    settled = marked.filter("not exists(_all, s -> not s.strict)")
    return (
        settled.withColumn("_loose", F.lit(None).cast(SPANS))
        .unionByName(unsure.join(vouched, "_text", "left").drop("_text"))
        .withColumn("_strict", F.expr("filter(_all, s -> s.strict)"))
        .drop("_all")
    )


def _without(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with each span replaced by its kind; of overlapping ones, the first counts."""
    if text is None:
        return None
    kept, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            kept += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*kept, text[done:]])


def redact(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """``documents`` with each identifier in ``text`` replaced by its kind in angle brackets.

    Null texts stay null, repeated rows stay repeated, no rows give none. Other columns may have any
    names.
    """

    if patterns.isEmpty():

        @F.arrow_udf("string")
        def plainly(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for few in parts(batches):
                texts = few.to_pylist()
                yield pa.array([_without(t, strict_spans(t or "")) for t in texts], pa.string())

        return documents.withColumn("text", plainly("text"))

    @F.arrow_udf("string")
    def redacted(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for few in parts(batches):
            found = (
                (text, [(s["kind"], s["start"], s["end"]) for s in strict + (loose or [])])
                for text, strict, loose in zip(*(c.to_pylist() for c in few), strict=True)
            )
            yield pa.array([_without(*f) for f in found], pa.string())

    document = F.struct(*[F.col(c) for c in documents.columns]).alias("document")
    found = _found(documents.select("text", document), patterns)
    return found.withColumn("text", redacted("text", "_strict", "_loose")).select(
        *["text" if c == "text" else F.col("document").getField(c).alias(c) for c in documents.columns]
    )


def _announced(documents: DataFrame) -> DataFrame:
    """Uses of patterns before strict and loose identifiers: kind, first, second, found, seed, uses."""
    names = ("kind", "first", "second", "found", "seed")

    @F.arrow_udf(
        "array<struct<kind: string, first: string, second: string, found: string, seed: boolean>>"
    )
    def contexts(texts: pa.Array) -> pa.Array:
        found = []
        for text in rows(texts):
            strict = strict_spans(text or "")
            loose = loose_spans(text, strict) if text and MARKED.search(text) else ()
            found.append(
                [
                    dict(zip(names, (kind, *words, text[start:end], seed), strict=True))
                    for spans, seed in ((strict, True), (loose, False))
                    for kind, start, end in spans
                    if (words := announcing(text, start))
                ]
            )
        kinds = [pa.string()] * 4 + [pa.bool_()]
        return pa.array(found, pa.list_(pa.struct(list(zip(names, kinds, strict=True)))))

    found = documents.select(F.explode(contexts("text")).alias("c")).select("c.*")
    return found.groupBy(*names).agg(F.count("*").alias("uses"))


def _uses(documents: DataFrame, pairs: frozenset | PatternMap) -> DataFrame:
    """How often two neighbouring words of ``pairs`` occur: first, second, total."""

    @F.arrow_udf("array<struct<first: string, second: string, uses: bigint>>")
    def counted(texts: pa.Array) -> pa.Array:
        uses: Counter[tuple[str, str]] = Counter()
        for text in rows(texts):
            words = (text or "").lower().split()
            uses.update(filter(pairs.__contains__, zip(words, words[1:], strict=False)))
        # All counts of a batch stand in its first row.
        found = [{"first": a, "second": b, "uses": n} for (a, b), n in uses.items()]
        kind = _structs(first=pa.string(), second=pa.string(), uses=pa.int64())
        return pa.array([found, *[[]] * (len(texts) - 1)][: len(texts)], kind)

    return (
        documents.select(F.explode(counted("text")).alias("p"))
        .groupBy("p.first", "p.second")
        .agg(F.sum("p.uses").alias("total"))
    )


def learn_patterns(
    documents: DataFrame, reliable: float = 0.8, least_seeds: int = 5, rounds: int = 3
) -> DataFrame:
    """Learn from ``documents`` which words announce personal data: kind, first, second.

    A pattern needs ``least_seeds`` different seeds after it. It is accepted if identifiers follow
    in a share of ``reliable`` of all its uses, plain words included.
    """
    edges = cut_lineage(_announced(documents))
    supported = (
        edges.groupBy(*PATTERN)
        .agg(F.sum("uses").alias("announcing"), F.count_if("seed").alias("seeds"))
        .filter(F.col("seeds") >= least_seeds)
        .select(*PATTERN, "announcing")
    )
    # Words that are far too common show it in a few of the texts already, and are not counted in
    # all of them: a pattern's uses can only grow, while those before identifiers are known.
    few = documents.filter(F.pmod(F.xxhash64("text"), F.lit(FIRST_COUNTED)) == 0)
    for counted in (few, documents):
        supported = cut_lineage(supported)
        pairs = _likely(supported)
        if pairs is None:
            return supported.select(*PATTERN)
        supported = (
            supported.join(_uses(counted, pairs), ["first", "second"], "left")
            .filter(F.coalesce("total", F.lit(0)) * reliable <= F.col("announcing"))
            .select(*PATTERN, "announcing", "total")
        )
        if counted is few:
            supported = supported.drop("total")
    known = supported.select(*PATTERN, "total")
    graph = cut_lineage(edges.join(known, PATTERN))
    scored = graph.withColumn("credible", F.when(F.col("seed"), 1.0).otherwise(0.0))
    for _ in range(rounds):
        reliability = scored.groupBy(*PATTERN).agg(
            (F.sum(F.col("uses") * F.col("credible")) / F.first("total")).alias("reliability")
        )
        vouched = graph.join(reliability, PATTERN)
        best = vouched.groupBy("kind", "found").agg(F.max("reliability").alias("best"))
        scored = graph.join(best, ["kind", "found"]).withColumn(
            "credible", F.when(F.col("seed"), 1.0).otherwise(F.least(F.col("best"), F.lit(1.0)))
        )
    return cut_lineage(reliability.filter(F.col("reliability") >= reliable).select(*PATTERN))


def personal_data(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per document how many identifiers of each strict form it has, and where all of them are.

    ``base_sha256`` is the digest of the strict ones written as in ``spans``: ``kind:start:end``,
    joined by commas. A null text has none, repeated rows each get a row, no rows give none. Columns
    other than doc_id and text are left out.
    """
    both = "concat({}, coalesce({}, array()))".format(
        *(f"transform({c}, s -> struct(s.kind, s.start, s.end, s.strict))" for c in ("_strict", "_loose"))
    )
    kinds = ", ".join(f"'{k}'" for k in KINDS)
    by_kind = f"flatten(transform(array({kinds}), k -> array_sort(filter(_both, s -> s.kind = k))))"
    found = (
        _found(documents.select("doc_id", "text"), patterns)
        .withColumn("_both", F.expr(both))
        .select("doc_id", F.expr(by_kind).alias("found"))
    )
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    strict = "filter(found, s -> s.strict)"
    return found.select(
        "doc_id",
        *[
            F.expr(f"cast(size(filter(found, s -> s.strict and s.kind = '{k}')) as bigint)").alias(f"n_{k}")
            for k in KINDS
        ],
        F.expr(f"sha2({written.format(strict)}, 256)").alias("base_sha256"),
        F.expr(written.format("found")).alias("spans"),
    )


def personal_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return personal_data(documents, learn_patterns(documents))
