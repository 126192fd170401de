"""Secrets in texts: key formats, credential assignments, and values that are hard to guess.

Three formats are found by pattern: assignments (``token = "..."``), access key ids and
long hexadecimal runs.  Beyond these, any value in a credential context, such as
``passphrase is ...`` or ``login: ...``, is put to a guess-cost test: the cheapest way to
write it as dictionary words, dates, repeats, keyboard walks and brute-force stretches,
found by dynamic programming over all its segmentations.  Values that cost many guesses
are secrets; ordinary words in the same place are not.  Which words are ordinary is
learned from the documents themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.packed import free_name
from logtide.session import materialize
from logtide.sources.tables import read_table

ASSIGN = re.compile(r"""((?a:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that announce a credential, with what may stand between them and its value.
CONTEXT = re.compile(
    r"""(?ai:\b(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|credentials?|login|auth(?:orization)?|bearer|"""
    r"""(?:api|access|private|secret|signing|encryption)[\x20_-]?key)\b)["']?(?:\x20*[:=]\x20*|\x20+(?:is|was)\x20+)["']?([^\s"'<>,;]{6,})""")
#: A text with none of these has no credential context.
CONTEXT_HINTS = ("pass", "pwd", "pin", "secret", "token", "credential", "login", "auth", "bearer", "key")
#: A text that does not match this holds no secret of any kind.  The first part covers what ASSIGN and CONTEXT ask
#: for before a value: a word with a hint in it, perhaps a quote, and ``:``, ``=``, ``is`` or ``was``.
SUSPECT = f"""(?i:(?:{'|'.join(CONTEXT_HINTS)})[a-z]*["']?(?: *[:=]| +(?:is|was) ))|AKIA|[0-9a-f]{{24}}"""
KINDS = ("assign", "access", "hex", "guess")
#: Decimal logarithm of the guesses from which a value counts as a secret: more than online guessing tries.
LEAST_GUESSES = 8.0

#: Words often found in passwords, most frequent first.
COMMON_WORDS = ("password pass word love admin login welcome monkey dragon master hello letmein secret access user test "
                "shadow sunshine princess football baseball summer winter spring autumn monday friday january march "
                "april june july august october december batman superman freedom whatever trust hunter ranger buster "
                "soccer hockey killer george michael jordan harley charlie andrew thomas robert daniel jessica "
                "computer internet server system root guest default example changeme the and you for with this that "
                "have from your not are was our his her one all new old big red blue green black white house home "
                "dog cat star sun moon fire water money happy lucky magic power super king queen angel baby girl boy").split()
#: Words taken from the documents, those in most documents first, and the longest one taken: a few MB in each task.
DICTIONARY_WORDS = 100_000
LONGEST_WORD = 24
#: Different words that a task counts before it hands its counts on.
COUNTED_WORDS = 200_000
_WORD = re.compile(r"[^\W\d_]+")
#: A space for each ASCII character that is no letter.
_ASCII_GAPS = {code: " " for code in range(128) if not _WORD.match(chr(code))}
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_PLAIN = str.maketrans("@4310$57", "aaelosst")
_DATE = re.compile(r"(?a:(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|"
                   r"(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d)")


def _brute(c: str) -> float:
    """Decimal logarithm of the characters one would try in the place of ``c``."""
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def ranks(words: Iterable[str] = ()) -> dict[str, int]:
    """The rank of each dictionary word: those common in passwords, then ``words`` in their order."""
    return {w: i + 1 for i, w in enumerate(dict.fromkeys([*COMMON_WORDS, *words]))}


_COMMON_RANKS = ranks()


def guess_cost(value: str, rank: dict[str, int] = _COMMON_RANKS) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` needs.

    ``best[j]`` is the least cost of the first ``j`` characters; each segment that can
    end there is tried: a listed word (its rank, doubled for capitals and for signs in
    place of letters), a date, a repeated block, a keyboard or alphabet walk, and one
    brute-force character.  Each segment but single characters adds the choice of its kind.
    """
    low, plain = value.lower(), value.lower().translate(_PLAIN)
    choice = math.log10(5)
    walks = (*KEYBOARD_ROWS, "abcdefghijklmnopqrstuvwxyz", "0123456789")
    steps = {pair for row in walks for pair in zip(row, row[1:])} | {pair[::-1] for row in walks for pair in zip(row, row[1:])}
    best = [0.0] + [math.inf] * len(value)
    walk = 0
    dates = {}
    for i in range(len(value)):
        if m := _DATE.match(value, i):
            dates.setdefault(m.end(), []).append(i)
    for j in range(1, len(value) + 1):
        best[j] = best[j - 1] + _brute(value[j - 1])
        for i in range(max(0, j - LONGEST_WORD), j - 2):
            for form, extra in ((low, 0.0), (plain, math.log10(2))):
                if form[i:j] in rank:
                    case = 0.0 if value[i:j] == low[i:j] else math.log10(2)
                    best[j] = min(best[j], best[i] + choice + math.log10(rank[form[i:j]]) + extra + case)
        for i in dates.get(j, ()):
            best[j] = min(best[j], best[i] + choice + math.log10(365 * 120))
        walk = walk + 1 if j > 1 and (low[j - 2], low[j - 1]) in steps else 0
        for n in range(2, walk + 1):
            best[j] = min(best[j], best[j - n - 1] + choice + math.log10(47 * 2 * n))
        # A block repeated up to here costs its first copy and the number of copies.
        for size in range(1, min(8, j // 2) + 1):
            block, i = value[j - size:j], j - 2 * size
            while i >= 0 and value[i:i + size] == block:
                best[j] = min(best[j], best[i + size] + choice + math.log10((j - i) // size))
                i -= size
    return best[-1]


def _hard_to_guess(value: str, least_guesses: float, cost: Callable[[str], float], piece: int = 256) -> bool:
    """Whether a value, or any ``piece`` characters of a very long one, costs that many guesses."""
    return any(cost(value[i:i + piece]) >= least_guesses for i in range(0, len(value), piece))


def words_of(text: str) -> list[str]:
    """The runs of letters in a text.  In ASCII texts, blanking all else and splitting finds them faster than the pattern."""
    return text.translate(_ASCII_GAPS).split() if text.isascii() else _WORD.findall(text)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word occurs; words of a text's own credential values don't count in it."""
    def rows(count: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(count.keys(), pa.string()), pa.array(count.values(), pa.int64())], ["word", "n"])

    count: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            low = (text.as_py() or "").lower()
            words = set(words_of(low))
            if any(hint in low for hint in CONTEXT_HINTS):
                words.difference_update(*(_WORD.findall(m[1]) for m in CONTEXT.finditer(low)),
                                        *(_WORD.findall(m[2]) for m in ASSIGN.finditer(low)))
            count.update(w for w in words if 3 <= len(w) <= LONGEST_WORD)
            if len(count) > COUNTED_WORDS:
                yield rows(count)
                count.clear()
    yield rows(count)


def ordinary_words(documents: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The words found in most documents, at most ``most``, the most frequent first.

    A word of one document alone is not ordinary.  Words of equal frequency are taken
    all or none, so that no task has to sort more words than the list can hold.
    """
    count = documents.select("text").mapInArrow(_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    count = materialize(count.where("n > 1"))
    least, taken = math.inf, 0
    for n, words in sorted(map(tuple, count.groupBy("n").count().collect()), reverse=True):
        taken += words
        if taken > most:
            break
        least = n
    found = [] if least == math.inf else count.where(F.col("n") >= least).collect()
    return [r.word for r in sorted(found, key=lambda r: (-r.n, r.word))]


def find_secrets(text: str | None, least_guesses: float = LEAST_GUESSES,
                 cost: Callable[[str], float] = guess_cost) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in the text, in code points, by start and then kind.

    ``assign``, ``access`` and ``hex`` are the formats; ``guess`` marks a credential
    value that none of them covers whole and whose guess cost is at least ``least_guesses``.
    """
    text, found = text or "", []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in CONTEXT_HINTS):
        taken = [(a, b) for _, a, b in found]
        for m in CONTEXT.finditer(text):
            start, value = m.start(1), m[1].rstrip(".!?:)")
            end = start + len(value)
            if len(value) >= 6 and not any(a <= start and end <= b for a, b in taken) and _hard_to_guess(value, least_guesses, cost):
                found.append(("guess", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, words: Iterable[str], least_guesses: float = LEAST_GUESSES) -> Column:
    """The secrets of a text as an array of ``kind, start, end``; empty for null and clean texts.

    ``words`` are ordinary words, the most frequent first.
    """
    rank = ranks(words)

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        cost = lru_cache(maxsize=4096)(partial(guess_cost, rank=rank))
        # Arrow rules out most texts, which then never become Python objects.
        suspect = pc.match_substring_regex(texts, SUSPECT).to_pylist()
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py(), least_guesses, cost)]
                         if maybe else [] for t, maybe in zip(texts, suspect, strict=True)], kind)

    return spans(text)


def redact(documents: DataFrame, mark: str = "[SECRET]", least_guesses: float = LEAST_GUESSES) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; all rows and other columns stay.

    Overlapping secrets are replaced together.  Where there is an ``n_chars`` column,
    it follows the new text.
    """
    spans = free_name(documents.columns, "spans")
    found = documents.withColumn(spans, secret_spans(F.col("text"), ordinary_words(documents), least_guesses))
    # Walk the spans from left to right with the text kept so far and the place reached.
    clean = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
            F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(
                done["out"], F.substring("text", done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int")),
                F.lit(mark))).alias("out"), s["end"].alias("at"))),
        lambda done: F.concat(done["out"], F.expr("text").substr(done["at"].cast("int") + 1, F.length("text"))))
    found = found.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        found = found.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast(documents.schema["n_chars"].dataType))
                                 .otherwise(F.col("n_chars")))
    return found.drop(spans)


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of the format spans, and all spans.

    ``spans`` lists ``kind:start:end`` by start, comma-joined; ``base_sha256`` is the
    SHA-256 of that list without the guess-cost spans.
    """
    documents = read_table(spark, root, "documents")
    found = documents.select("doc_id", secret_spans(F.col("text"), ordinary_words(documents)).alias("found"))
    formats = F.filter("found", lambda s: s["kind"] != "guess")
    return found.select("doc_id", _count("assign"), _count("access"), _count("hex"),
                        F.sha2(_listed(formats), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
