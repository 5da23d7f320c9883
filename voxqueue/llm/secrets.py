"""Find secrets in texts by pattern and by tests of randomness.

Passwords and keys that are named as such, cloud access keys and long
hexadecimal strings are found by pattern. Any other run of 20 or more letters
and digits is a candidate. Its encoding (hexadecimal, letters, base 32 or
base 36 in either case, or base 64) is inferred from its characters, and a battery of tests asks whether it could be
random in that encoding:

* chi-squared: all symbols of the alphabet are equally likely;
* runs: values in the upper and lower half of the alphabet alternate freely;
* serial correlation: a value says nothing about the next.

What passes is kept only if no written word or identifier would look like
that. Those change between small letters, capitals and digits at one place
in ten at most, which bounds the chance of the changes seen. And their letters
follow each other as in words, which bounds the chance of the pairs seen by
how much likelier random letters give them. Both bounds multiply; the longer a
string, the smaller they can be. The Benjamini-Hochberg procedure
holds false discoveries to one in twenty, counting every string of that
length for which a text has room.

All of it is Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.llm import spans

NAMED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "random")
LEAST_LENGTH = 20
FALSE_DISCOVERIES = 0.05
WORD_CHANGES = 0.1
REJECTED_Z = 3.1
"""A test rejects randomness beyond so many standard deviations, one random string in a thousand."""

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_HEX, _BASE32, _BASE36 = "0123456789abcdef", "234567" + _LETTERS, "0123456789" + _LETTERS
_BASE64 = "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"

# For each letter and the next, from aa to zz: how much rarer the pair is in words than among random letters, as the
# logarithm of the ratio in fifths, rounded down; n stands for 0. Words are those of a vocabulary of many languages, the frequent ones counting more.
_RARITY = (
    "qplmnsoslwqimhqoxhkhoqtvpvhstsfwuuiuwhtpiuyimpjuwxrxiwpthwuhkymmuqfuxlpimwxxrwjvsodvqtfwwprpjuxllqlrvxpw"
    "ktmjlrqtoxvlnhpqvghlsqsqswiwttgjtufywluqguyjqlkwwxsxjwtsewoijywmslkuyimolwwxqxgvtsewutgywqsoguxmpknwvxpx"
    "mrjnjqnuqxtlnejqwmjjsoxvutgwtsewuumytrupeuyqqqfvxxvxjvtscussfyvnulmtyoiopwvxpxhvsnfstuhythspjtyqnmntwxjx"
    "gnttevuuhywrmpijyqnqmwwxrxkvljhrgtkwrqtnmuxqjgqrwxrworonnsptoxrkkfmnyhlljpnvsxiwtsgwtmkywitqhlygnlnwwxsx"
    "pwttowuuoywruqquxqqqawxxvxhupneupthyrpomisxnkkosvxoxlvmsgutliysprpkmwqjflwtxrxjvqtfvujfywospkuyjlmmwuxnw"
    "momnksnumxujlhqoyghjtvxwtwiwttawuufywruqkuyqqqswxxtxfvsrfvuigyvptkhuymlpswuxtxjvjthvuphywrtqpexqqgowvtqx"
    "kpnpgvsujxvlmlhlynglqvrxvvgvsscwtrhywptpjuxpqomvtxll")


def _tests(found: Column) -> Column:
    """(is random, chance that a word looks like this) of a string."""
    def one_case(symbols: str) -> Column:
        return found.rlike(f"^([{symbols}a-z]+|[{symbols}A-Z]+)$")

    encoding = F.when(found.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit(_HEX)).when(one_case(""), F.lit(_LETTERS)).when(
        one_case("2-7"), F.lit(_BASE32)).when(one_case("0-9"), F.lit(_BASE36)).otherwise(F.lit(_BASE64))
    plain = F.when(encoding == _BASE64, found).otherwise(F.lower(found))
    n = F.length(found).cast("double")
    # Base 64 uses 64 of the 66 characters that occur in its two forms.
    symbols = F.least(F.length(encoding), F.lit(64)).cast("double")
    return F.transform(F.array(F.struct(plain.alias("s"), encoding.alias("e"), n.alias("n"), symbols.alias("a"))), _battery)[0]


def _battery(x: Column) -> Column:
    squares = F.aggregate(F.split(x["e"], ""), F.lit(0.0), lambda s, c: s + F.pow(
        x["n"] - F.length(F.replace(x["s"], c, F.lit(""))), F.lit(2.0)))
    chi_squared = (x["a"] / x["n"] * squares - x["n"] - x["a"] + 1) / F.sqrt(2 * (x["a"] - 1) * (1 - 1 / x["n"]))
    values = F.transform(F.split(x["s"], ""), lambda c: (F.position(c, x["e"]) - 0.5) / F.length(x["e"]) - 0.5)
    last = x["n"].cast("int") - 1
    pairs = F.zip_with(F.slice(values, F.lit(1), last), F.slice(values, F.lit(2), last), lambda a, b: F.struct(
        ((a > 0) != (b > 0)).cast("double").alias("turn"), (a * b).alias("product")))
    sums = F.aggregate(pairs, F.struct(F.lit(0.0).alias("turns"), F.lit(0.0).alias("products")), lambda s, p: F.struct(
        (s["turns"] + p["turn"]).alias("turns"), (s["products"] + p["product"]).alias("products")))
    # Of n - 1 neighbours half differ in half; the product of two uniform values has a variance of 1/144.
    runs = (sums["turns"] - last / 2) / F.sqrt(last / 4)
    serial = sums["products"] * 12 / F.sqrt(last.cast("double"))
    random = (chi_squared < REJECTED_Z) & (F.abs(runs) < REJECTED_Z) & (F.abs(serial) < REJECTED_Z)
    # Chernoff's bound for as many changes of kind among the neighbours.
    kinds = F.translate(x["s"], "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "A" * 26 + "a" * 26 + "0" * 10)
    groups = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
    q = F.least(groups / last, F.lit(0.999999))
    bound = F.exp(-last * (q * F.log(q / WORD_CHANGES) + (1 - q) * F.log((1 - q) / (1 - WORD_CHANGES))))
    changes = F.when(q > WORD_CHANGES, bound).otherwise(1.0)
    # The chance of a likelihood ratio is at most its inverse. Random hexadecimal digits have 6 letters instead of 26.
    more = F.when(x["e"] == _HEX, math.log(26 / 6)).otherwise(0.0)
    places = F.transform(F.split(F.lower(x["s"]), ""), lambda c: F.position(c, F.lit(_LETTERS)))
    rarity = F.zip_with(F.slice(places, F.lit(1), last), F.slice(places, F.lit(2), last), lambda a, b: F.when(
        (a > 0) & (b > 0), (F.ascii(F.substring(F.lit(_RARITY), 26 * (a - 1) + b, 1)) - ord("n")) / 5 + more).otherwise(0.0))
    letters = F.exp(-F.aggregate(rarity, F.lit(0.0), lambda s, r: s + r))
    return F.struct(random.alias("random"), F.least(changes * letters, F.lit(1.0)).alias("chance"))


def secret_spans(text: Column) -> tuple[Column, Column]:
    """Spans found by pattern, and random strings besides them, as arrays."""
    named = spans.matches(text, "assign", NAMED, text.rlike("[:=]"))
    named = F.filter(named, lambda x: F.length(F.regexp_extract(x["found"], NAMED, 1)) >= 6)
    access = spans.matches(text, "access", "AKIA[A-Z0-9]{16,}", F.contains(text, F.lit("AKIA")))
    hexadecimal = spans.matches(text, "hex", "[0-9a-f]{24,}")
    candidates = spans.matches(text, "random", f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}")
    return F.concat(named, access, hexadecimal), candidates


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``patterned`` and ``random``, arrays of (kind, start, end, found), to each row.

    Positions are characters. Spans of one kind don't overlap, and random
    strings overlap no other span. A null text counts as empty. Existing
    columns of these names are replaced.
    """
    patterned, candidates = secret_spans(F.coalesce("text", F.lit("")))
    found = documents.withColumns({"patterned": patterned, "random": candidates})
    tested = F.transform(
        spans.without_overlap(F.col("random"), F.col("patterned")), lambda x: F.struct(x.alias("span"), _tests(x["found"]).alias("test")))
    found = found.withColumn("random", F.filter(tested, lambda x: x["test"]["random"]))
    chances = F.array_sort(F.transform("random", lambda x: x["test"]["chance"]))
    room = F.ceil(F.length("text") / LEAST_LENGTH) + 1
    most = F.array_max(F.transform(chances, lambda p, k: F.when(p <= FALSE_DISCOVERIES * (k + 1) / room, p).otherwise(-1.0)))
    return found.withColumn("random", F.transform(
        F.filter("random", lambda x: x["test"]["chance"] <= most), lambda x: x["span"]))


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in all documents."""
    found = find_secrets(spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", *(spans.count(F.col("patterned"), x).alias(f"n_{x}") for x in KINDS[:3]),
        F.sha2(spans.joined(spans.ordered(F.col("patterned"), KINDS, True)).cast("binary"), 256).alias("base_sha256"),
        spans.joined(spans.ordered(F.concat("patterned", "random"), KINDS, True)).alias("spans"),
        F.size("random").cast("long").alias("n_random"))
