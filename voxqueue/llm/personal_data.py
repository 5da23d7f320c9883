"""Find personal data by labelers that vote and a classifier trained on their votes.

Email and IP addresses, card numbers and phone numbers in international form
are found by pattern and always count. Local phone numbers, identity numbers
and names behind a title are candidates that are often something else.

Three labelers vote on every span, patterned ones included: its form, a
gazetteer (domains, country codes, issuers, given names) and the words before
it. Each may say yes, no or nothing. Expectation-maximisation estimates from
the counts of all combinations of votes in the corpus how far each labeler
can be trusted, without any labelled text. Its verdicts train a logistic
classifier, which decides on the candidates.

Texts are only touched by Spark's own functions. The counts of combinations,
some hundred rows at most, are all that the model needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.llm import spans

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "identity_number", "person")
LABELERS = ("form", "gazetteer", "context")
CONTEXT_CHARS = 40

# A match starts where a run of its characters does, or where the last match ended: from later places in a run it would end alike.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOCAL_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9-])"
IDENTITY_NUMBER = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PERSON = r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.?\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# Top-level domains, country calling codes and given names that the gazetteer knows.
DOMAINS = "com|net|org|edu|gov|info|io|de|fr|es|it|uk|nl|eu|ch|at|be|kr|jp|cn"
CALLING_CODES = "1|7|20|27|3[0-469]|4[0-13-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
GIVEN_NAMES = (
    "Anna|Carlos|Carmen|Charles|Christine|Daniel|David|Elena|Elizabeth|Emma|Hans|James|Jean|Jennifer|Jessica|John|Jose|Joseph|"
    "Juan|Julia|Karl|Karen|Laura|Linda|Luis|Manuel|Maria|Marie|Mark|Martin|Mary|Michael|Monika|Nancy|Patricia|Paul|Peter|Pierre|"
    "Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang")
PERSONAL_WORDS = r"(?i)\b(phone|tel|call|mobile|fax|contact|e-?mail|write|card|visa|ssn|social security|name|signed|address|telefon|teléfono|téléphone)\b"
OTHER_WORDS = r"(?i)\b(order|isbn|invoice|version|part|model|page|serial|figure|section)\b"


def _luhn(found: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(found, "[^0-9]", "")), "")
    values = F.transform(digits, lambda c, k: c.cast("int") * F.when(k % 2 == 1, 2).otherwise(1))
    return F.aggregate(values, F.lit(0), lambda s, v: s + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _n_digits(found: Column) -> Column:
    return F.length(F.regexp_replace(found, "[^0-9]", ""))


def patterned_spans(text: Column) -> Column:
    """Addresses and numbers that count by their pattern, in the order of BASE_KINDS."""
    card = F.filter(
        spans.matches(text, "card", CARD, text.rlike(r"(?:[0-9][\x20-]?){15}[0-9]")),
        lambda x: _n_digits(x["found"]).between(16, 19))
    return F.concat(
        spans.matches(text, "email", EMAIL, F.contains(text, F.lit("@"))),
        F.filter(spans.matches(text, "ip", IP), lambda x: x["found"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        F.filter(card, lambda x: _luhn(x["found"])),
        F.filter(spans.matches(text, "phone", PHONE, F.contains(text, F.lit("+"))), lambda x: _n_digits(x["found"]).between(8, 15)))


def candidate_spans(text: Column) -> Column:
    """Spans that may be personal data."""
    return F.concat(
        spans.matches(text, "local_phone", LOCAL_PHONE), spans.matches(text, "identity_number", IDENTITY_NUMBER),
        spans.matches(text, "person", PERSON))


def _vote(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(-1)


def _with_votes(text: Column, found: Column) -> Column:
    """Add a vote of each labeler to the spans: 1 is yes, -1 no, 0 nothing."""
    def votes(pieces: Column, x: Column) -> Column:
        kind, own = x["kind"], x["found"]
        form = F.when(kind == "email", _vote(own.rlike(r"^[A-Za-z0-9][^@]*@.*\.[A-Za-z]{2,}$"))).when(
            kind == "ip", _vote(~own.rlike(r"^(0|127|255)\."))).when(
            kind == "phone", _vote(_n_digits(own).between(10, 13))).when(
            kind == "local_phone", _vote(own.rlike(r"^\(?[2-9][0-9]{2}.*[2-9][0-9]{2}[-.][0-9]{4}$"))).when(
            kind == "identity_number", _vote(~own.rlike("^(000|666|9)|-00-|-0000$"))).when(
            kind == "person", _vote(own.rlike(r"\x20\S+\x20"))).otherwise(1)
        gazetteer = F.when(kind == "email", _vote(own.rlike(rf"(?i)\.({DOMAINS})$"))).when(
            kind == "phone", _vote(own.rlike(rf"^\+({CALLING_CODES})"))).when(
            kind == "card", _vote(own.rlike("^[3-6]"))).when(
            kind == "person", _vote(own.rlike(rf"\x20({GIVEN_NAMES})\b"))).otherwise(0)
        before = spans.cut(pieces, F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)), x["start"])
        context = F.when(before.rlike(PERSONAL_WORDS), 1).when(before.rlike(OTHER_WORDS), -1).otherwise(0)
        return F.struct(kind.alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                        form.alias("form"), gazetteer.alias("gazetteer"), context.alias("context"))
    return spans.with_pieces(text, lambda pieces: F.transform(found, lambda x: votes(pieces, x)))


@dataclass
class Classifier:
    """``weights`` of the labelers' votes and a ``bias`` for each kind."""

    weights: list[float] = field(default_factory=lambda: [1.0] * len(LABELERS))
    bias: dict[str, float] = field(default_factory=dict)

    def accepts(self, x: Column) -> Column:
        total = F.lit(0.0)
        for name, weight in zip(LABELERS, self.weights, strict=True):
            total = total + x[name] * weight
        for kind, bias in self.bias.items():
            total = total + F.when(x["kind"] == kind, bias).otherwise(0.0)
        return total > 0


def reliabilities(rows: Sequence[tuple[str, tuple[int, ...], int]], steps: int = 50) -> tuple[list[float], list[list[float]]]:
    """Chance that each row (kind, votes, count) is personal data, and that each labeler is right.

    The second has for each labeler its chance of a yes for other spans and
    for personal data, among the spans that it votes on.
    """
    yes = [[0.2, 0.8] for _ in LABELERS]
    prior = {kind: 0.5 for kind, _, _ in rows}
    chance = [0.5] * len(rows)
    for _ in range(steps):
        for k, (kind, votes, _) in enumerate(rows):
            like = [1 - prior[kind], prior[kind]]
            for own, vote in zip(yes, votes, strict=True):
                if vote:
                    like = [x * (p if vote > 0 else 1 - p) for x, p in zip(like, own, strict=True)]
            chance[k] = like[1] / sum(like)
        for kind in prior:  # one span of either sort is added to each count, so that no chance becomes 0 or 1
            own = [(n, p) for (name, _, n), p in zip(rows, chance, strict=True) if name == kind]
            prior[kind] = (sum(n * p for n, p in own) + 1) / (sum(n for n, _ in own) + 2)
        for j, own in enumerate(yes):
            for z in (0, 1):
                cast = [(n * (p if z else 1 - p), votes[j]) for (_, votes, n), p in zip(rows, chance, strict=True) if votes[j]]
                own[z] = (sum(w for w, vote in cast if vote > 0) + (4 if z else 1)) / (sum(w for w, _ in cast) + 5)
    return chance, yes


def fit(rows: Sequence[tuple[str, tuple[int, ...], int]], steps: int = 500) -> Classifier:
    """Train the classifier on the verdicts of the weighed labelers."""
    rows = sorted(rows)
    chance, _ = reliabilities(rows)
    model = Classifier(bias={kind: 0.0 for kind, _, _ in rows})
    # A combination counts by the logarithm of its spans: rare ones must be learned as well.
    heft = [math.log1p(n) for _, _, n in rows]
    whole = sum(heft) or 1.0
    for _ in range(steps):
        slopes, shifts = [0.0] * len(LABELERS), dict.fromkeys(model.bias, 0.0)
        for (kind, votes, _), p, n in zip(rows, chance, heft, strict=True):
            score = sum(w * v for w, v in zip(model.weights, votes, strict=True)) + model.bias[kind]
            error = n / whole * (p - 1 / (1 + math.exp(-max(-30.0, min(30.0, score)))))
            slopes = [s + error * v for s, v in zip(slopes, votes, strict=True)]
            shifts[kind] += error
        model.weights = [w + 2 * s for w, s in zip(model.weights, slopes, strict=True)]
        model.bias = {kind: b + 2 * shifts[kind] for kind, b in model.bias.items()}
    return model


def _voted(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    documents = documents.withColumns({"patterned": patterned_spans(text), "candidates": candidate_spans(text)})
    return documents.withColumns({
        "patterned": _with_votes(text, F.col("patterned")),
        "candidates": _with_votes(text, spans.without_overlap(F.col("candidates"), F.col("patterned")))})


def _train(voted: DataFrame) -> Classifier:
    votes = voted.select(F.explode(F.concat("patterned", "candidates")).alias("x")).groupBy("x.kind", *(f"x.{v}" for v in LABELERS)).count()
    return fit([(x[0], tuple(x[1:-1]), x[-1]) for x in votes.collect()])


def _decided(voted: DataFrame, model: Classifier) -> DataFrame:
    return voted.withColumn("candidates", F.filter("candidates", model.accepts))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, patterned, candidates): spans by pattern, and those that the classifier adds.

    Spans have a kind, a start and an end in characters, and the votes. A
    null text counts as empty. Rows stay as they are, repeated ones too.
    """
    voted = _voted(documents.select("doc_id", "text")).select("doc_id", "patterned", "candidates").checkpoint()
    return _decided(voted, _train(voted))


def redact(documents: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    All other columns stay. Texts are read twice, which spares a shuffle of
    them: once to train the classifier, once to replace. A null text stays null.
    """
    model = _train(_voted(documents.select("text")))
    columns = documents.columns
    found = _decided(_voted(documents.select(F.struct("*").alias("row"), "text")), model)
    text = spans.replaced(F.col("text"), F.concat("patterned", "candidates"), lambda x: F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]")))
    return found.select("row", text.alias("text")).select(*(
        F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in columns))


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in all documents."""
    found = find_personal_data(spark.read.parquet(f"{table_dir}/documents.parquet"))
    base = spans.ordered(F.col("patterned"), KINDS, False)
    return found.select(
        "doc_id", *(spans.count(F.col("patterned"), x).alias(f"n_{x}") for x in BASE_KINDS),
        F.sha2(spans.joined(base).cast("binary"), 256).alias("base_sha256"),
        spans.joined(spans.ordered(F.concat("patterned", "candidates"), KINDS, False)).alias("spans"))
