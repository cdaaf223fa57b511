"""Search of texts for secrets, and their removal, with built-in expressions only.

Three patterns find named assignments, access keys and long hexadecimal strings. Beside them, a window
slides over every long run of key characters and the Shannon entropy of what it holds is kept up from the
counts of the character that enters and the one that leaves; runs of random characters stand out, by a
threshold for their class of characters. What the allow-list covers of a run does not count. Places count characters.
A null text counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """Matches of ``pattern``, leftmost first, count if ``group`` of the match has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


@dataclass(frozen=True)
class RandomRun:
    """Matches of ``pattern`` count where a ``window`` holds over ``bits`` of entropy, if they hold each of ``needs``."""

    kind: str
    pattern: str
    window: int
    bits: float
    needs: tuple[str, ...] = ()


PATTERNS = (
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)
#: A class's bits lie below what all but a few in a thousand random keys of 24 of its characters reach. Words and
#: paths seldom fill a class with both letters and digits, so its bits may lie lower than those of any text.
RANDOM_RUNS = (
    # Keys may be written in groups; dates and telephone numbers in groups have no letters.
    RandomRun("random_hex", r"(?=[0-9A-Fa-f-]{24})[0-9A-Fa-f]{4,}+(?:-[0-9A-Fa-f]{4,}+)*+", 24, 2.8, ("[0-9]", "[A-Fa-f]")),
    RandomRun("random_upper", r"[A-Z0-9]{24,}", 24, 3.4, ("[0-9]", "[A-Z]")),
    RandomRun("random_lower", r"[a-z0-9]{24,}", 24, 3.5, ("[0-9]", "[a-z]")),
    RandomRun("random_text", r"[A-Za-z0-9+/_=-]{24,}", 24, 4.0),
)
#: What looks random but is harmless: paths of plain words and UUIDs if they are the whole run; counted-up alphabets,
#: also without the letters that some codes leave out, and placeholders anywhere. The rest of the run is still judged.
ALLOWED = (r"^[a-z]++(?:[/_-][a-z]++)++$", r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
           r"(?i)abcdefgh(i?jkl?mno?pqrstu?vwxyz)?", r"0123456789", r"(?i)example|placeholder|changeme")


def _located(text: Column, pattern: str, kept) -> Column:
    """``(start, end, value)`` of every match of ``pattern`` for which ``kept(value)`` holds."""
    values, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pieces = F.arrays_zip(F.slice(between, 1, F.size(values)).alias("gap"), values.alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(kept(piece["value"]), F.concat(state["found"], found)).otherwise(state["found"]).alias("found"))

    located = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda state: state["found"])
    return F.when(text.rlike(pattern), located).otherwise(empty)


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def highest_entropy(value: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits a character, of ``window`` neighbouring characters of an ASCII string."""
    # The window's entropy is log2(size) - sum(n * log2(n)) / size over the counts n of its characters.
    none = F.array_repeat(F.lit(0), 128)
    codes = F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), F.ascii)
    # Each step has its characters at hand; looking them up in the string would take longer the longer it is.
    steps = F.arrays_zip(codes.alias("enters"), F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), F.lit(1), F.length(value)).alias("leaves"),
                         F.sequence(F.lit(1), F.length(value)).alias("place"))

    def shift(state: Column, step: Column) -> Column:
        enters, leaves, place = step["enters"], step["leaves"], step["place"]
        more, less = F.get(state["counts"], enters), F.when(leaves >= 0, F.get(state["counts"], leaves)).otherwise(F.lit(1))
        change = F.when(enters == leaves, F.lit(0.0)).otherwise(_weight(more + 1) - _weight(more) + _weight(less - 1) - _weight(less))
        counts = F.transform(state["counts"], lambda n, code: n + (code == enters).cast("int") - (code == leaves).cast("int"))
        total = state["total"] + change
        bits = F.when(place >= window, F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], bits).alias("best"))

    start = F.struct(none.alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(steps, start, shift, lambda state: state["best"])


def find_secrets(docs: DataFrame, text: str = "text", patterns: tuple[Pattern, ...] = PATTERNS,
                 runs: tuple[RandomRun, ...] = RANDOM_RUNS, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: ``(start, end, kind)`` of each one found, by start, then in the order of the kinds.

    A random run that lies within one found before it is not reported again; one that reaches beyond it is.
    A null text has none. ``secrets`` replaces a column of that name; all others stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found: dict[str, Column] = {}
    for p in patterns:
        def long_enough(value: Column, p: Pattern = p) -> Column:
            return F.length(F.regexp_extract(value, p.pattern, p.group) if p.group else value) >= p.least
        found[p.kind] = _located(whole, p.pattern, long_enough)
    for r in runs:
        def random(value: Column, r: RandomRun = r) -> Column:
            for pattern in allowed:
                value = F.regexp_replace(value, pattern, "")

            def stands_out(rest: Column) -> Column:
                fits = F.length(rest) >= r.window
                for pattern in r.needs:
                    fits &= rest.rlike(pattern)
                return fits & (highest_entropy(rest, r.window) > r.bits)

            # As an array's element, the rest is worked out once and not for each of its characters.
            return F.exists(F.array(value), stands_out)
        found[r.kind] = _located(whole, r.pattern, random)
    docs = docs.withColumns({f"_{kind}": value for kind, value in found.items()})

    def tagged(kind: str, order: int) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    named = F.flatten(F.array(*[tagged(p.kind, k) for k, p in enumerate(patterns)]))
    docs = docs.withColumn("secrets", named)
    for k, r in enumerate(runs, len(patterns)):
        fresh = F.filter(tagged(r.kind, k), lambda s: ~F.exists("secrets", lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"])))
        docs = docs.withColumn("secrets", F.concat("secrets", fresh))
    return docs.withColumn("secrets", F.array_sort("secrets")).drop(*[f"_{kind}" for kind in found])


def redact_secrets(found: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The texts of :func:`find_secrets` with ``mark`` in place of every secret; overlapping ones get one mark. Null texts stay null."""
    whole = F.col(text)

    def step(state: Column, s: Column) -> Column:
        gap = F.substr(whole, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda state: F.concat(state["out"], F.substr(whole, state["at"] + 1, F.length(whole))))
    return found.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(whole))
